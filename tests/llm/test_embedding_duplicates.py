import numpy as np
import pytest

from loadlens.llm import embedding_duplicates, queries
from loadlens.llm.embedding_duplicates import SHARD_ROWS, embedding_duplicate_classes
from loadlens.llm.pruned_graph import build_graph, range_search
from loadlens.llm.tiles import per_tile
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_with_duplicates():
    """Generate random vectors, neighbors near the similarity threshold, a near-duplicate cluster and exact duplicates."""
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(700, 32)))
    neighbors = base_vectors[:400] + rng.uniform(0.025, 0.04, (400, 1)) * rng.normal(
        size=(400, 32)
    )
    cluster = base_vectors[500] + 0.022 * rng.normal(size=(450, 32))
    return np.vstack(
        [base_vectors, neighbors, cluster, np.tile(base_vectors[3], (50, 1))]
    )


@pytest.mark.parametrize(
    "shard_rows", [2 * SHARD_ROWS, 200], ids=["whole_labels", "overlapping_shards"]
)
def test_finds_links_with_high_recall_and_no_false_positives(spark, shard_rows):
    vectors = generate_vectors_with_duplicates()
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    expected_components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = make_df(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    result = collect_sorted_rows(
        embedding_duplicate_classes(
            df, 0.98, "label", shard_rows, audited_nodes=len(vectors)
        )
    )
    ids, link_counts, component_ids, is_representative, audited_recall = map(
        np.array, zip(*result)
    )
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.97 * adjacency.sum()
    assert link_counts[:400].sum() >= 0.97 * adjacency[:400].sum()
    assert audited_recall[0] == pytest.approx(
        link_counts.sum() / adjacency.sum(), abs=0.005
    )
    assert all(component_ids[n] in expected_components[n] for n in ids)
    assert np.mean(component_ids == [min(expected_components[n]) for n in ids]) > 0.98
    assert (is_representative == (ids == component_ids)).all()


def test_dense_cluster_link_counts_are_exact_without_cross_block_comparisons(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    paired_block_counts = []
    noise_scale = np.repeat([0.002, 0.03, 1.0], [1_500, 40, 30])[:, None]
    vectors = normalize_vectors(rng.normal(size=(1, 32))) + noise_scale * rng.normal(
        size=(len(noise_scale), 32)
    )
    vectors = np.vstack([vectors, vectors[:20]])
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98

    def per_tile_spy(members, max_paired_blocks, *args):
        paired_block_counts.extend(
            count for (count,) in members.select(max_paired_blocks).collect()
        )
        return per_tile(members, max_paired_blocks, *args)

    monkeypatch.setattr(embedding_duplicates, "per_tile", per_tile_spy)
    result = embedding_duplicate_classes(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), 0.98, shard_rows=100
    )
    expected = [
        (n, n_links, 0 if n_links else n)
        for n, n_links in enumerate((adjacency.sum(axis=1) - 1).tolist())
    ]
    assert_rows_equal(result.select("vec_id", "n_links", "component_id"), expected)
    assert np.mean(paired_block_counts) < 2


def test_range_search_from_medoid_finds_neighbors_of_unindexed_queries():
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.normal(size=(SHARD_ROWS, 64)))
    matches = range_search(
        normalize_vectors(vectors + 0.015 * rng.normal(size=vectors.shape)),
        vectors,
        build_graph(vectors),
        0.98,
    )
    assert matches.sum() == matches.trace() > 0.9 * len(vectors)


def test_handles_edge_case_rows(spark):
    nan, infinity = float("nan"), float("inf")
    singletons = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, infinity]] * 2
    singletons += [[1.0, 0.0, 0.0], [0.97, 0.25], [-1.0, 0.0]]
    rows = [(100 + n, vector, 1) for n, vector in enumerate(singletons)] + [
        (90, [1.0, 0.0], None),
        (91, [1.0, 0.0], None),
    ]
    rows += [(92, [1.0, 0.0], 2), (None, [0.0, 1.0], 1)]
    duplicates = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (7, [1e300, 0.0]),
        (6, [1e-300, 0.0]),
        (None, [2.0, -0.1]),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows + [(*row, 1) for row in duplicates])
    )
    expected = [(i, 0, i, True, 1.0) for i, *_ in rows] + [
        (i, 4, 5, i == 5, 1.0) for i, _ in duplicates
    ]
    assert_rows_equal(embedding_duplicate_classes(vectors, 0.98, "label"), expected)


def test_empty_input_returns_no_classes(spark):
    assert embedding_duplicate_classes(make_df(spark, VECTOR_SCHEMA), 0.98).isEmpty()


def test_corpus_link_counts_match_brute_force_for_every_vector(spark, sample_export):
    embeddings = queries.read_table(spark, sample_export, "embeddings")
    ids, vectors, labels = map(
        np.array, zip(*collect_sorted_rows(embeddings, "vec_id", "embedding", "label"))
    )
    link_counts = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98)
        & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    assert_rows_equal(
        queries.embedding_duplicates(spark, sample_export).select("vec_id", "n_links"),
        zip(ids, link_counts),
    )
