"""Test the graph jobs against pure-Python reference implementations on several graph topologies."""

import functools
import itertools
import random

import numpy as np
import pytest

from loadlens.graph.components import connected_components
from loadlens.graph.cycles import strong_components
from loadlens.graph.edges import dependency_edges
from loadlens.graph.layers import dependency_layers
from loadlens.graph.load_rank import load_rank
from loadlens.graph.mentions import reconcile_dependencies
from loadlens.graph.paths import (
    deeply_nested_objects,
    dependency_closure,
    procedure_roots,
    with_name_path,
)
from loadlens.graph.reach import (
    routes_to_nearest,
    routes_to_tables,
    table_change_impact,
    tables_below,
)
from loadlens.graph.shared_tables import shared_table_pairs
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

FIRST_TABLE_ID = 1_000


class Graph:
    """Test dependency graph in which IDs >= ``FIRST_TABLE_ID`` are tables and the rest are procedures."""

    def __init__(self, spark, pairs):
        self.pairs = set(pairs)
        self.nodes = sorted({node for pair in pairs for node in pair} | {999, 1_999})
        catalog = [
            (node, "dbo", f"o{node}", "U" if node >= FIRST_TABLE_ID else "P")
            for node in self.nodes
        ]
        self.objects = make_df(spark, "catalog_objects", catalog)
        self.dependencies = make_df(
            spark,
            "catalog_dependencies",
            [*pairs, *pairs[:5], (999, None), (999, 5_000)],
        )
        self.edges = dependency_edges(self.dependencies, self.objects)
        self.uses = {
            node: {b for a, b in self.pairs if a == node} for node in self.nodes
        }
        self.reach = {
            node: compute_hop_distances(self.uses, node) for node in self.nodes
        }


def compute_hop_distances(adjacency, start):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            neighbour for node in frontier for neighbour in adjacency[node]
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def tangle():
    rng = random.Random(3)
    random_edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(75)]
    cycle_edges = [
        (n + step, n + (step + 1) % 3) for n in range(100, 115, 3) for step in range(3)
    ]
    bridge_edges = [(n, n + 4) for n in range(100, 112, 3)] + [(113, 200), (200, 200)]
    return (
        random_edges
        + cycle_edges
        + bridge_edges
        + [(n, rng.choice([1_000, 1_000, 1_001, 1_002])) for n in range(0, 60, 2)]
    )


def deep():
    chain_edges = [(n + 1, n) for n in range(150)] + [
        (0, 1_000),
        (70, 1_001),
        (150, 3),
        (90, 88),
    ]
    return (
        chain_edges
        + [(200 + n, 200 + (n + 1) % 130) for n in range(130)]
        + [(400, 200), (260, 1_002)]
    )


@pytest.fixture(
    scope="module", params=[tangle, deep, list], ids=["tangle", "deep", "no_edges"]
)
def graph(request, spark):
    return Graph(spark, request.param())


def expected_table_routes(graph):
    return [
        (a, b, hops)
        for a, distances in graph.reach.items()
        for b, hops in distances.items()
        if b >= FIRST_TABLE_ID
    ]


def test_routes_to_tables(graph):
    assert_rows_equal(routes_to_tables(graph.edges), expected_table_routes(graph))


@pytest.mark.parametrize("budget", [0, 150])
def test_routes_are_independent_of_shortcut_budget(spark, budget):
    graph = Graph(spark, tangle())
    assert_rows_equal(
        routes_to_tables(graph.edges, budget), expected_table_routes(graph)
    )


def test_forward_search_returns_routes_from_start_nodes(spark, graph):
    start_nodes = graph.nodes[::7]
    result = tables_below(
        graph.edges, make_df(spark, "object_id long", zip(start_nodes))
    )
    assert_rows_equal(
        result,
        [route for route in expected_table_routes(graph) if route[0] in start_nodes],
    )


def test_change_impact_counts_hub_dependents_once_per_table(spark):
    hub_edges = (
        [(caller, 500) for caller in range(30)]
        + [(caller, 501) for caller in range(20, 50)]
        + [(500, 501), (501, 55)]
    )
    hub_edges += (
        [(500, 1_000 + n) for n in range(20)]
        + [(501, 1_010 + n) for n in range(20)]
        + [(700, 1_015), (25, 1_040)]
    )
    graph = Graph(spark, tangle() + hub_edges)
    dependents_by_table = {
        t: [a for a in graph.nodes if t in graph.reach[a]]
        for t in graph.nodes
        if t >= FIRST_TABLE_ID
    }
    expected = [
        (t, sum(b == t for _, b in graph.pairs), 0, len(dependents), sum(dependents))
        for t, dependents in dependents_by_table.items()
    ]
    load = make_df(
        spark, "object_id long, executions long", zip(graph.nodes, graph.nodes)
    )
    assert_rows_equal(table_change_impact(graph.edges, graph.objects, load), expected)


def test_mentions_match_only_two_part_names_outside_comments_and_strings(spark):
    names = ["p", "a", "b c", "é#1", "hidden", "it's--", "unfiled"]
    catalog = [
        (n, "dbo", name, "P" if n % 6 == 0 else "U") for n, name in enumerate(names)
    ]
    objects = make_df(spark, "catalog_objects", catalog)
    body = """dbo.p dbo.a,[dbo].[a] dbo.[b c] -- dbo.hidden\rdbo.é#1 /* dbo.hidden\n' */ 'dbo.hidden''--' dbo.[it's--]
              x.dbo.hidden dbo.hidden.x dbo. hidden DBO.hidden @dbo.hidden dbo.hidden2 dbo.a. /* dbo.hidden"""
    sources = make_df(
        spark,
        "base_name string, body string",
        [("dbo.p", body), ("p", "dbo.a 'dbo.hidden")],
    )
    dependencies = make_df(
        spark,
        "catalog_dependencies",
        [(0, 1), (0, 1), (0, 4), (0, 0), (0, 99), (0, None), (6, 1)],
    )
    expected = [
        (0, 1, 4, "confirmed"),
        (0, 4, 0, "export_only"),
        *((0, n, 1, "source_only") for n in (2, 3, 5)),
    ]
    assert_rows_equal(reconcile_dependencies(sources, objects, dependencies), expected)


def test_routes_to_nearest_target(spark, graph):
    targets = {node for node in graph.nodes if node in (1, 5, 9, 14, 21, 200)}
    routes_by_node = {
        a: [(hops, b) for b, hops in (graph.reach[a] | {a: 0}).items() if b in targets]
        for a in graph.nodes
    }
    result = routes_to_nearest(
        graph.edges, make_df(spark, "object_id long", [(target,) for target in targets])
    )
    assert_rows_equal(
        result,
        [
            (node, *reversed(min(routes)))
            for node, routes in routes_by_node.items()
            if routes
        ],
    )


def test_strongly_connected_components(graph):
    components = {
        a: [b for b in graph.reach[a] if a in graph.reach[b]] for a in graph.nodes
    }
    assert_rows_equal(
        strong_components(graph.edges),
        [
            (a, min(members), len(members))
            for a, members in components.items()
            if members
        ],
    )


def test_connected_components(graph):
    undirected_adjacency = {
        node: graph.uses[node] | {a for a, b in graph.pairs if b == node}
        for node in graph.nodes
    }
    components = {
        node: {node, *compute_hop_distances(undirected_adjacency, node)}
        for node in graph.nodes
    }
    expected = [
        (node, min(members), len(members), sum(n >= FIRST_TABLE_ID for n in members))
        for node, members in components.items()
    ]
    assert_rows_equal(connected_components(graph.edges, graph.objects), expected)


def test_dependency_layers(graph):
    cyclic_nodes = {
        a for a in graph.nodes for b in graph.reach[a] if a != b and a in graph.reach[b]
    }

    @functools.cache
    def compute_layer(node):
        return max(
            (compute_layer(dependency) + 1 for dependency in graph.uses[node] - {node}),
            default=0,
        )

    expected = [
        (
            (n, None, True)
            if cyclic_nodes & graph.reach[n].keys()
            else (n, compute_layer(n), False)
        )
        for n in graph.nodes
    ]
    assert_rows_equal(
        dependency_layers(graph.edges, graph.objects).drop("object_type"), expected
    )


def solve_expected_ranks(graph, load, damping):
    teleport = np.array(
        [
            load.get(node, 0) if any(load.get(n) for n in graph.nodes) else 1
            for node in graph.nodes
        ],
        float,
    )
    teleport /= teleport.sum()
    adjacency = np.array(
        [[b in graph.uses[a] for b in graph.nodes] for a in graph.nodes]
    )
    transitions = [row / row.sum() if row.any() else teleport for row in adjacency]
    ranks = np.linalg.solve(
        np.eye(len(teleport)) - damping * np.array(transitions).T,
        (1 - damping) * teleport,
    )
    return list(zip(graph.nodes, ranks.tolist()))


def test_load_rank_converges_to_exact_solution(spark, graph):
    load = {3: 10**12, 7: 5 * 10**11, 100: 10**10, 150: 10**9, 400: 10**9, 5_000: 7}
    result = load_rank(
        graph.edges,
        graph.objects,
        make_df(spark, "object_id long, worker_time long", load.items()),
    )
    ranks = result.drop("object_type").toArrow()
    assert_rows_equal(ranks, solve_expected_ranks(graph, load, 0.85))
    assert (dict(collect_sorted_rows(ranks))[999] == 0) == bool(graph.pairs)


def test_load_rank_is_unchanged_without_matrix_squaring(spark):
    graph = Graph(spark, tangle())
    load = make_df(spark, "object_id long, worker_time long", [(3, 0)])
    result = load_rank(graph.edges, graph.objects, load, damping=0.1, budget=0)
    assert_rows_equal(result.drop("object_type"), solve_expected_ranks(graph, {}, 0.1))


def test_load_rank_is_unchanged_when_hub_exceeds_budget(spark):
    graph = Graph(
        spark,
        tangle()
        + [(n, 500) for n in range(300, 400)]
        + [(500, n) for n in (3, *range(300, 400))],
    )
    load = make_df(spark, "object_id long, worker_time long")
    result = load_rank(graph.edges, graph.objects, load, budget=5_000)
    assert_rows_equal(result.drop("object_type"), solve_expected_ranks(graph, {}, 0.85))


@pytest.mark.parametrize(("min_shared", "min_jaccard"), [(2, 0.5), (1, 0.3)])
def test_shared_table_pairs_match_brute_force(
    spark, several_partitions, min_shared, min_jaccard
):
    rng = random.Random(4)
    tables = [1_000] * 8 + [1_001] * 4 + list(range(1_002, 1_016))
    graph = Graph(
        spark,
        [
            (n, table)
            for n in range(120)
            for table in rng.choices(tables, k=rng.randint(1, 14))
        ],
    )
    expected = []
    for a, b in itertools.combinations(range(120), 2):
        shared_count = len(graph.uses[a] & graph.uses[b])
        union_count = len(graph.uses[a] | graph.uses[b])
        if shared_count >= min_shared and shared_count / union_count >= min_jaccard:
            expected.append((a, b, shared_count, shared_count / union_count))
    assert_rows_equal(
        shared_table_pairs(graph.dependencies, graph.objects, min_shared, min_jaccard),
        expected,
    )


def test_diamond_dependency_yields_one_row_per_path_in_report_order(spark):
    graph = Graph(
        spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 1_001), (4, 1_000), (0, 1), (4, 1)]
    )
    report = deeply_nested_objects(
        dependency_closure(graph.edges, procedure_roots(graph.objects, ["o1", "o0"]))
    )
    tables = ["o1000", "o1000", "o1001", "o1001"]
    expected = [
        (root, table, level)
        for root, level in [("o0", 4), ("o1", 3)]
        for table in tables
    ]
    assert [tuple(row) for row in report.collect()] == expected


def test_paths_stop_at_max_depth(spark):
    graph = Graph(spark, [(n, n + 1) for n in range(9)])
    paths = with_name_path(
        dependency_closure(
            graph.edges, procedure_roots(graph.objects, "o2"), max_depth=5
        )
    )
    assert collect_sorted_rows(paths, "nesting_level", "name_path")[-1] == (
        5,
        "o2 > o3 > o4 > o5 > o6 > o7",
    )
