import itertools
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadlens.llm import queries
from loadlens.llm.mixing import (
    COST_STEPS,
    apply_mix,
    min_cost_max_flow,
    cyclic_weights,
    fixed_weights,
    plan_mix,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents,
    split_words,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


def compute_production_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = dict(zip(names, itertools.cycle([3, 1, 2])))
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                name
                for name in weights
                if weights[name] * words_per_weight > 2 * sizes[name]
            ]
        ):
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2.0 * sizes[name]
            del weights[name]


def test_each_corpus_source_meets_its_target(spark, sample_export):
    rows = queries.source_mix(spark, sample_export).collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_production_targets(sizes)
    assert_rows_equal(
        queries.read_table(spark, sample_export, "documents").select("doc_id"),
        [row[:1] for row in rows],
    )
    assert all(row.source_size == sizes[row.source] for row in rows)
    assert all(row.target == pytest.approx(targets[row.source]) for row in rows)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert dict(sampled_words) == pytest.approx(targets, rel=0.03)


def test_large_document_is_sampled_regardless_of_position_in_seeded_order(spark):
    sizes = [1] * 20 + [80]
    rows = [
        (100 * source + n, "", str(source), size)
        for source in range(8)
        for n, size in enumerate(sizes)
    ]
    docs = make_df(spark, f"{DOCUMENT_SCHEMA}, words long", rows)
    mix = plan_mix(
        docs, F.array("source"), F.col("words"), cyclic_weights([1]), volume=0.82
    )
    sampled_words = mix.choices.groupBy("sources").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken")
    )
    assert collect_sorted_rows(sampled_words, "taken") == [(82,)] * 8


def test_plans_and_applies_mix_for_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    sizes = Counter()
    for _, text, source in EDGE_CASE_DOCUMENTS:
        sizes[source] += len(split_words(text))
    mix = queries.production_mix(docs)
    assert_rows_equal(
        mix.sources.select("source", "target"),
        compute_production_targets(sizes).items(),
    )
    assert_rows_equal(
        mix.choices.select("doc_id", "size"),
        [(i, len(split_words(text))) for i, text, _ in EDGE_CASE_DOCUMENTS],
    )
    mixed = apply_mix(docs, F.array("source"), mix)
    assert mixed.columns == docs.columns
    assert_rows_equal(
        mixed.select("doc_id"),
        [
            (i,)
            for i, n in collect_sorted_rows(mix.choices, "doc_id", "copies")
            for _ in range(n)
        ],
    )


def test_empty_input_returns_empty_mix(spark):
    docs = make_df(spark, DOCUMENT_SCHEMA)
    assert apply_mix(docs, F.array("source"), queries.production_mix(docs)).isEmpty()


def test_shared_documents_fill_source_deficit_and_sampling_is_deterministic_per_seed(
    spark, several_partitions
):
    patterns = (
        [["web"]] * 60 + [["code", "web", "code"]] * 30 + [["code"]] * 10 + [None, []]
    )
    tagged_rows = [(n, "", tags) for n, tags in enumerate(patterns)]
    docs = make_df(spark, "doc_id long, text string, tags array<string>", tagged_rows)

    def build_plan(df, seed):
        return plan_mix(
            df,
            F.col("tags"),
            F.lit(8),
            fixed_weights({"web": 1, "code": 1}),
            100 / 102,
            seed=seed,
        )

    mix = build_plan(docs, seed=1)
    expected_flows = {
        ("web",): ("web", 400),
        ("code", "web"): ("code", 300),
        ("code",): ("code", 100),
    }
    assert {
        tuple(row.sources): (row.source, row.words)
        for row in mix.flows.filter("words > 0").collect()
    } == expected_flows
    copy_counts = collect_sorted_rows(mix.choices, "doc_id", "copies")
    assert sum(copies for _, copies in copy_counts[:60]) == 50
    assert (
        collect_sorted_rows(
            build_plan(docs.repartition(3), seed=1).choices, "doc_id", "copies"
        )
        == copy_counts
    )
    assert (
        collect_sorted_rows(build_plan(docs, seed=2).choices, "doc_id", "copies")
        != copy_counts
    )


@settings(database=None, deadline=None, max_examples=150)
@given(
    st.lists(st.sets(st.sampled_from("abc"), min_size=1), min_size=1, max_size=3),
    st.tuples(*[st.integers(0, 9)] * 3),
)
def test_min_cost_max_flow_matches_brute_force(memberships, quota_values):
    quotas = dict(zip("abc", quota_values))
    pattern_sources = dict(enumerate(map(sorted, memberships)))
    flow = min_cost_max_flow(
        dict.fromkeys(pattern_sources, COST_STEPS),
        pattern_sources,
        quotas,
        max_repeats=1,
    )
    assert all(
        words >= 0 and source in pattern_sources[pattern]
        for (pattern, source), words in flow.items()
    )
    assert all(
        sum(words for (_, dst), words in flow.items() if dst == source)
        <= quotas[source]
        for source in quotas
    )

    def is_feasible(outflows):
        subsets = (
            subset
            for size in (1, 2, 3)
            for subset in itertools.combinations(pattern_sources, size)
        )
        reachable_sources = {
            subset: {
                source for pattern in subset for source in pattern_sources[pattern]
            }
            for subset in subsets
        }
        return all(
            sum(outflows[p] for p in subset)
            <= sum(map(quotas.get, reachable_sources[subset]))
            for subset in reachable_sources
        )

    def compute_objective(outflows):
        return sum(outflows), -sum(words**2 for words in outflows)

    feasible_outflows = filter(
        is_feasible,
        itertools.product(range(COST_STEPS + 1), repeat=len(pattern_sources)),
    )
    actual_outflows = [
        sum(words for (src, _), words in flow.items() if src == pattern)
        for pattern in pattern_sources
    ]
    assert compute_objective(actual_outflows) == max(
        map(compute_objective, feasible_outflows)
    )
