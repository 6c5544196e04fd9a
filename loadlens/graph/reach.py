"""Reachability and shortest paths in the dependency graph."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.text import fingerprint
from loadlens.graph.edges import (
    compose_links,
    count_composed_links,
    find_hubs,
    non_terminal_links,
    to_links,
    reverse_links,
    shortcut_budget,
)
from loadlens.operators.catalog import get_procedures, get_user_tables
from loadlens.schemas import PROCEDURE_KEY
from loadlens.settings import PROCEDURE, TABLE, VIEW
from loadlens.storage.scratch import IterationState, keeps_only_result, materialize


def _shortest_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("source", "target").agg(F.min("hops").alias("hops"))


def _nearest_targets(routes: DataFrame) -> DataFrame:
    nearest = routes.groupBy("source").agg(
        F.min(F.struct("hops", "target")).alias("best")
    )
    return nearest.select("source", "best.target", "best.hops")


def _build_shortcuts(links: DataFrame, budget: int | None) -> tuple[DataFrame, int]:
    """Build all shortest routes of up to ``span`` hops, doubling the span until it covers all routes or hits the budget."""
    state, span = IterationState(), 1
    edge_count = state.update(links.withColumn("hops", F.lit(1)), F.count("*"))
    budget = shortcut_budget(edge_count) if budget is None else budget
    max_hops = span if edge_count else 0
    while max_hops == span:
        frontier = state.rows.filter(F.col("hops") == span)
        if count_composed_links(frontier, state.rows) > budget:
            break
        extended = compose_links(frontier, state.rows, "hops", operator.add).filter(
            F.col("source") != F.col("target")
        )
        max_hops = state.update(
            _shortest_routes(state.rows.union(extended)), F.max("hops")
        )
        span = span * 2
    return state.rows, span


def _reverse_bfs(
    links: DataFrame,
    seeds: DataFrame,
    hops: int,
    deduplicate: Callable[[DataFrame], DataFrame],
    budget: int | None,
) -> DataFrame:
    """Run a reverse breadth-first search, prepending ``links`` to ``seeds``, which are routes of length ``hops``.

    Each iteration materializes only the newly discovered routes.
    """
    shortcuts, span = _build_shortcuts(links, budget)
    join_keys = ["source", "target"] if deduplicate is _shortest_routes else ["source"]
    routes = new_routes = materialize(seeds.withColumn("hops", F.lit(hops)))
    while not (frontier := new_routes.filter(F.col("hops") == hops)).isEmpty():
        new_routes = materialize(
            deduplicate(compose_links(shortcuts, frontier, "hops", operator.add)).join(
                routes, join_keys, "left_anti"
            )
        )
        routes = routes.unionByName(new_routes)
        hops = hops + span
    return routes


def _table_links(edges: DataFrame) -> DataFrame:
    return to_links(edges.filter(F.col("referenced_type") == TABLE))


def routes_to_tables(edges: DataFrame, budget: int | None = None) -> DataFrame:
    """Return the minimum ``hops`` from each object (``source``) to each reachable table (``target``).

    ``budget`` caps the rows generated for shortcuts. It affects the number of iterations, not the result.
    """
    return _reverse_bfs(
        non_terminal_links(edges), _table_links(edges), 1, _shortest_routes, budget
    )


def _self_loops(objects: DataFrame) -> DataFrame:
    return objects.select(
        F.col("object_id").alias("source"), F.col("object_id").alias("target")
    ).distinct()


@keeps_only_result
def tables_below(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute :func:`routes_to_tables` for a small set of ``starts``, searching forward to skip other objects' routes."""
    edges = materialize(edges)
    descendants = _reverse_bfs(
        reverse_links(non_terminal_links(edges)),
        _self_loops(starts),
        0,
        _shortest_routes,
        None,
    )
    routes = descendants.select("target", "source", "hops").toDF(
        "source", "target", "hops"
    )
    return _shortest_routes(
        compose_links(
            routes,
            _table_links(edges).withColumn("hops", F.lit(1)),
            "hops",
            operator.add,
        )
    )


def routes_to_nearest(
    edges: DataFrame, targets: DataFrame, budget: int | None = None
) -> DataFrame:
    """Return the nearest target for each object that is or reaches one of ``targets``, breaking ties by smallest id."""
    return _reverse_bfs(
        non_terminal_links(edges), _self_loops(targets), 0, _nearest_targets, budget
    )


def find_reachable_objects(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the ``object_id`` of each object in ``starts`` and of all their transitive dependencies."""
    routes = _reverse_bfs(
        reverse_links(to_links(edges)), _self_loops(starts), 0, _nearest_targets, None
    )
    return routes.select(F.col("source").alias("object_id"))


def transitive_dependent_tables(edges: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each procedure's direct and transitive table dependencies, with their minimum nesting level."""
    procedures = get_procedures(objects).select(F.col("object_id").alias("source"))
    return (
        routes_to_tables(edges)
        .join(procedures, "source", "left_semi")
        .toDF("procedure_id", "table_id", "min_level")
    )


def _upstream_weights_by_table(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Return weight rows that, summed per table (``target``), count each object (``source``) reaching it exactly once.

    A hub, such as a view with many dependents and many tables, would produce the cross product of the two. To avoid
    this, objects that reach the same set of hubs are pre-aggregated into one row before joining to those hubs' tables.
    Individual object-table pairs are generated only for routes that do not pass through a hub.
    """
    hubs = materialize(find_hubs(to_links(edges)).toDF("object_id"))
    non_hub_weights = (
        routes_to_tables(edges.join(hubs, "object_id", "left_anti"))
        .drop("hops")
        .join(weights, "source")
    )
    if hubs.isEmpty():
        return non_hub_weights

    hub_routes = _reverse_bfs(
        non_terminal_links(edges), _self_loops(hubs), 0, _shortest_routes, None
    )
    reachable_hubs = F.sort_array(F.collect_list("target"))
    group_key = fingerprint(F.to_json(reachable_hubs))
    source_groups = materialize(
        hub_routes.groupBy("source").agg(
            reachable_hubs.alias("hubs"), group_key.alias("kind")
        )
    )
    group_hubs = (
        source_groups.drop("source")
        .distinct()
        .select("kind", F.explode("hubs").alias("source"))
    )
    group_tables = materialize(
        group_hubs.join(tables_below(edges, hubs), "source")
        .select("kind", "target")
        .distinct()
    )
    group_weights = (
        source_groups.join(weights, "source")
        .groupBy("kind")
        .agg(*(F.sum(name).alias(name) for name in weights.columns[1:]))
    )
    non_hub_weights = non_hub_weights.join(
        source_groups.drop("hubs"), "source", "left"
    ).join(group_tables, ["kind", "target"], "left_anti")
    return non_hub_weights.drop("source").unionByName(
        group_tables.join(group_weights, "kind")
    )


@keeps_only_result
def table_change_impact(
    edges: DataFrame, objects: DataFrame, load: DataFrame
) -> DataFrame:
    """Count each table's direct dependents, all its dependent views and procedures, and those procedures' executions."""
    edges = materialize(edges)
    is_procedure = F.col("object_type") == PROCEDURE
    weights = objects.join(load, "object_id", "left").select(
        F.col("object_id").alias("source"),
        (F.col("object_type") == VIEW).cast("long").alias("dependent_views"),
        is_procedure.cast("long").alias("dependent_procedures"),
        F.when(is_procedure, F.col("executions")).alias("dependent_executions"),
    )
    weights_by_table = _upstream_weights_by_table(edges, materialize(weights)).groupBy(
        "target"
    )
    return (
        get_user_tables(objects)
        .select(F.col("object_id").alias("target"))
        .join(
            _table_links(edges)
            .groupBy("target")
            .agg(F.count("*").alias("direct_users")),
            "target",
            "left",
        )
        .join(
            weights_by_table.agg(
                *(F.sum(name).alias(name) for name in weights.columns[1:])
            ),
            "target",
            "left",
        )
        .withColumnRenamed("target", "table_id")
        .fillna(0)
    )


def find_indirect_writers(
    edges: DataFrame, objects: DataFrame, screening_results: DataFrame
) -> DataFrame:
    """Find procedures that pass screening but transitively call one that writes, along with the nearest such writer.

    ``screening_results`` is the output of :func:`~loadlens.operators.candidates.summarize_screening_results`.
    """
    screened = materialize(
        get_procedures(objects)
        .join(screening_results, PROCEDURE_KEY)
        .drop(*PROCEDURE_KEY)
    )
    passing = screened.filter(F.col("survives") & ~F.col("writes")).select(
        F.col("object_id").alias("source")
    )
    routes = routes_to_nearest(edges, screened.filter("writes"))
    return routes.join(passing, "source", "left_semi").toDF(
        "procedure_id", "writer_id", "hops"
    )
