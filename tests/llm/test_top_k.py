import numpy as np
import pytest

from loadlens.llm import queries, queries_sql
from loadlens.llm.top_k import BlockIndex, quantize, top_inner_products
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

WEIGHTS_SCHEMA = "vec_id long, weights array<long>"


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), i)
            for i, candidate in vectors
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        )


def test_nearest_vectors_match_sql(spark, large_export):
    expected = run_sql(large_export, queries_sql.NEAREST_VECTORS)
    assert_rows_equal(
        queries.nearest_vectors(spark, large_export), collect_sorted_rows(expected)
    )


@pytest.mark.parametrize(
    "largest", [2, 10**5, 10**8], ids=["many_ties", "beyond_floats", "beyond_doubles"]
)
def test_top_k_is_exact_across_segments_and_batches(spark, largest):
    vectors = list(
        enumerate(
            np.random.default_rng(1).integers(-largest, largest, (900, 3)).tolist()
        )
    )
    query_vectors = [*vectors[::30], (-1, [0, 0, 0])]
    result = top_inner_products(
        make_df(spark, WEIGHTS_SCHEMA, query_vectors),
        make_df(spark, WEIGHTS_SCHEMA, vectors),
        5,
        1_500,
        40,
    )
    assert_rows_equal(result, brute_force_top_k(query_vectors, vectors, 5))


@pytest.mark.parametrize(
    "segment_size", [3, 60], ids=["too_few_for_a_bar", "ties_with_the_bar"]
)
def test_top_k_is_exact_with_many_small_segments(spark, segment_size):
    vectors = list(
        enumerate(np.random.default_rng(4).integers(-2, 2, (200, 3)).tolist(), -100)
    )
    query_vectors = vectors[::20]
    result = top_inner_products(
        make_df(spark, WEIGHTS_SCHEMA, query_vectors),
        make_df(spark, WEIGHTS_SCHEMA, vectors),
        25,
        segment_size,
    )
    assert_rows_equal(result, brute_force_top_k(query_vectors, vectors, 25))


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-200, 200, (32, 16))[np.arange(4_096) % 32] + rng.integers(
        -5, 5, (4_096, 16)
    )
    index = BlockIndex(np.arange(4_096), vectors)
    _, scores, scored_blocks = index.search(np.full(20, -1), vectors[:20], 5)
    assert (scores == -np.sort(-vectors[:20] @ vectors.T)[:, :5]).all()
    assert scored_blocks.mean() < 0.25 * len(index.ids)


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [1.0]),
        (4, [1.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [-float("inf")]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<float>", valid_rows + invalid_rows
    )
    vectors_df = with_conflicting_columns(embeddings_df).withColumn(
        "weights", quantize("embedding", 256)
    )
    expected = [
        (0, [128, -1]),
        (1, [0, 0]),
        (2, []),
        (3, [256]),
        (4, [256, 256, 2_304]),
    ]
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 5),
        brute_force_top_k(expected, expected, 5),
    )


def test_top_k_is_empty_without_queries_or_candidates(spark):
    single_row_df = make_df(spark, WEIGHTS_SCHEMA, [(1, [1])])
    empty_df = make_df(spark, WEIGHTS_SCHEMA)
    for queries_df, vectors_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert top_inner_products(queries_df, vectors_df, 5).isEmpty()


def test_cross_segment_threshold_prunes_more_blocks_and_keeps_higher_scores():
    rng = np.random.default_rng(3)
    vectors = 100 * np.eye(16, dtype=np.int64)[
        rng.integers(16, size=4_000)
    ] + rng.integers(-9, 10, (4_000, 16))
    index = BlockIndex(np.arange(len(vectors)), vectors)
    query_ids = np.arange(50)
    ids, scores, scored_blocks = index.search(query_ids, vectors[query_ids], 200)
    thresholds = scores[:, 0] - 1
    thresholded_ids, thresholded_scores, thresholded_scored_blocks = index.search(
        query_ids, vectors[query_ids], 200, thresholds
    )
    assert (
        thresholded_ids[thresholded_scores > thresholds[:, None]].tolist()
        == ids[scores > thresholds[:, None]].tolist()
    )
    assert thresholded_scored_blocks.sum() < scored_blocks.sum()
