"""Group near-duplicate embeddings into connected components by cosine similarity.

1. Deduplicate identical vectors into nodes, and split each label's nodes into overlapping cluster shards.
2. Build a robust-pruned graph per shard, and merge each node's adjacency lists across its shards.
3. Query the merged graph with every node, within each of its shards, starting from the shard's medoid.
4. Verify candidates in double precision. Each task returns link counts and only the links needed to connect its nodes.
5. Estimate recall by comparing a sample of nodes against all other nodes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.batches import to_list_array, lengths_to_offsets, broadcast_with_code
from loadlens.llm.cluster_shards import cluster_shards
from loadlens.llm.crowds import core_links, crowd_cores
from loadlens.llm.pruned_graph import build_graph, cosine_similarities, range_search
from loadlens.llm.tiles import (
    apply_per_group,
    per_tile,
    with_blocks,
    with_component_ids,
)
from loadlens.llm.vectors import to_padded_matrix, l2_normalize, is_finite
from loadlens.storage.scratch import keeps_only_result, materialize

SHARD_ROWS = 1024
RECALL_SAMPLE_NODES = 2048
EXPECTED_RECALL = 0.9
# The search runs in single precision, so its threshold is relaxed slightly to allow for rounding error.
_SEARCH_TOLERANCE = 1e-4

_log = logging.getLogger(__name__)


def _build_adjacency_lists(block: pa.Table) -> pa.Table:
    block = block.sort_by("draw")
    graph = build_graph(l2_normalize(block["vector"]))
    nodes = block["node"].to_numpy()
    is_edge = graph != np.arange(len(graph))[:, None]
    return pa.table(
        {
            "node": nodes,
            "neighbours": to_list_array(
                nodes[graph[is_edge]], lengths_to_offsets(is_edge.sum(axis=1))
            ),
        }
    )


def _induced_subgraph(block: pa.Table) -> np.ndarray:
    """Return the edges of the merged graph that have both endpoints in the block, as row indices."""
    nodes = block["node"].to_numpy()
    neighbours = to_padded_matrix(block["neighbours"], fill=-1)
    order = np.argsort(nodes)
    row_idx = order[
        np.minimum(np.searchsorted(nodes[order], neighbours), len(nodes) - 1)
    ]
    in_block = nodes[row_idx] == neighbours
    col_idx = np.argsort(~in_block, axis=1, kind="stable")[
        :, : in_block.sum(axis=1).max()
    ]
    return np.take_along_axis(
        np.where(in_block, row_idx, np.arange(len(nodes))[:, None]), col_idx, 1
    )


def _component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(count)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _search_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each ``node`` that has links in this tile, with its component ``root`` and count of ``linked`` rows."""
    tile = tile.sort_by([("block", "ascending"), ("draw", "ascending")])
    vecs64 = l2_normalize(tile["vector"])
    split = np.searchsorted(tile["block"].to_numpy(), tile["high"][0].as_py())
    vecs32 = vecs64.astype(np.float32)
    if tile["low"][0] == tile["high"][0]:
        hits = range_search(
            vecs32, vecs32, _induced_subgraph(tile), threshold - _SEARCH_TOLERANCE
        )
        left, right = np.nonzero(np.triu(hits | hits.T, 1))
    elif 0 < split < len(tile):
        hits = range_search(
            vecs32[:split],
            vecs32[split:],
            _induced_subgraph(tile[split:]),
            threshold - _SEARCH_TOLERANCE,
        )
        hits |= range_search(
            vecs32[split:],
            vecs32[:split],
            _induced_subgraph(tile[:split]),
            threshold - _SEARCH_TOLERANCE,
        ).T
        left, right = np.nonzero(hits)
        right = right + split
    else:
        left = right = np.empty(0, np.int64)
    verified = cosine_similarities(vecs64, vecs64, left, right) >= threshold
    left, right = left[verified], right[verified]
    roots = _component_roots(len(tile), left, right)
    linked_idx = np.union1d(left, right)

    # A pair can appear in several shards. Count its link only once: in the first shard, or in the core they share.
    counted_in = to_padded_matrix(tile["counted_in"])
    should_count = np.ones(len(left), bool)
    for left_groups in counted_in.T:
        for right_groups in counted_in.T:
            should_count &= (left_groups[left] != right_groups[right]) | (
                left_groups[left] == 0
            )
    endpoints = np.stack([left[should_count], right[should_count]])
    copies = tile["copies"].to_numpy()
    counts = np.bincount(
        endpoints.ravel(), copies[endpoints[::-1].ravel()], len(tile)
    ).astype(np.int64)
    nodes = tile["node"].to_numpy()
    return pa.table(
        {
            "node": nodes[linked_idx],
            "root": nodes[roots[linked_idx]],
            "linked": counts[linked_idx],
        }
    )


def _split_oversized_shards(
    shards: DataFrame, cores: DataFrame, shard_rows: int
) -> DataFrame:
    """Split oversized shards into blocks for pairwise search, skipping pairs within the shard's largest core."""
    members = shards.join(cores, "node", "left")
    oversized = members.filter(F.col("size") > shard_rows).groupBy("group")
    largest_cores = materialize(
        oversized.agg(F.mode("core", deterministic=True).alias("largest"))
    )
    in_largest_core = F.coalesce(F.col("core") == F.col("largest"), F.lit(False))
    members = members.join(largest_cores, "group", "left").withColumn(
        "settled", in_largest_core
    )
    return with_blocks(members, F.lit(1), shard_rows, F.xxhash64("draw", "group")).drop(
        "largest", "settled"
    )


def _search_blocks(
    blocks: DataFrame, copy_counts: DataFrame, threshold: float
) -> DataFrame:
    adjacency = apply_per_group(
        blocks,
        ["group", "block"],
        _build_adjacency_lists,
        "node long, neighbours array<long>",
    )
    merged_neighbours = F.array_sort(
        F.array_distinct(F.flatten(F.collect_list("neighbours")))
    ).alias("neighbours")
    graph = adjacency.groupBy("node").agg(merged_neighbours)
    node_shards = blocks.groupBy("node").agg(F.collect_list("group").alias("groups"))
    counted_in = F.filter(
        "groups",
        lambda other: (other < F.col("group")) | other.eqNullSafe(F.col("core")),
    )
    members = (
        blocks.join(graph, "node").join(node_shards, "node").join(copy_counts, "node")
    )
    members = members.withColumn("counted_in", counted_in).drop("groups", "core")
    schema = "node long, root long, linked long"
    return per_tile(
        members, F.col("partners"), lambda tile: _search_tile(tile, threshold), schema
    )


def _search(nodes: DataFrame, threshold: float, shard_rows: int) -> DataFrame:
    """Return each linked ``node`` with a connected ``root`` and partial ``linked`` counts, counting each row once."""
    radius = math.sqrt(2 - 2 * threshold)
    copy_counts = nodes.select("node", "copies")
    shards = cluster_shards(
        nodes.select("node", "draw", "vector", "group"), radius, shard_rows
    )
    oversized = shards.filter(F.col("size") > shard_rows)
    if oversized.isEmpty():
        single_block_cols = {
            "block": F.lit(0),
            "partners": F.lit(1),
            "core": F.lit(None).cast("long"),
        }
        return _search_blocks(
            shards.withColumns(single_block_cols), copy_counts, threshold
        )
    cores = crowd_cores(oversized, threshold)
    block_links = _search_blocks(
        _split_oversized_shards(shards, cores, shard_rows), copy_counts, threshold
    )
    return block_links.union(core_links(cores.join(copy_counts, "node")))


def audited_recall(
    nodes: DataFrame, threshold: float, audited_nodes: int
) -> float | None:
    """Estimate recall as ``linked`` over true links for a random node sample. Return None if it has no true links."""
    sample = (
        nodes.orderBy("draw")
        .limit(audited_nodes)
        .select("node", "group", "vector", "linked")
        .toArrow()
    )
    sample_bc = broadcast_with_code(nodes.sparkSession, sample)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_links = 0
        sample_groups = sample_bc.value["group"].to_numpy()
        for rows in (
            batch[start : start + 2048]
            for batch in batches
            for start in range(0, len(batch), 2048)
        ):
            for group in np.intersect1d(sample_groups, rows["group"].to_numpy()):
                queries = sample_bc.value.filter(sample_groups == group)
                candidates = rows.filter(rows["group"].to_numpy() == group)
                is_match = (
                    l2_normalize(queries["vector"])
                    @ l2_normalize(candidates["vector"]).T
                    >= threshold
                )
                is_match &= (
                    queries["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
                )
                num_links += int(is_match.sum(axis=0) @ candidates["copies"].to_numpy())
        yield pa.record_batch({"links": [num_links]})

    counts = nodes.select("node", "group", "vector", "copies").mapInArrow(
        count_links, "links long"
    )
    true_links = counts.agg(F.sum("links")).first()[0]
    return sum(sample["linked"].to_pylist()) / true_links if true_links else None


@keeps_only_result
def embedding_duplicate_classes(
    vectors: DataFrame,
    threshold: float,
    label: str | None = None,
    shard_rows: int = SHARD_ROWS,
    audited_nodes: int = RECALL_SAMPLE_NODES,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag, plus the run's ``audited_recall``.

    Two rows are linked if their ``embedding`` cosine similarity is at least ``threshold`` and they match on the
    ``label`` column, if given. There are no false positives, but the index may miss links: ``audited_recall`` is the
    recall on ``audited_nodes`` random vectors, and a warning is logged if it is below 0.9. ``component_id`` is the
    smallest id in the connected component, and the row with that id is marked ``kept``.

    A row has no links if its label is null, or its vector is null, zero or has a null or non-finite element. Vectors of
    different dimensions never link. Duplicate rows link to each other. A null id is never the id of a component that
    has a non-null id. Exact duplicates add no cost, and a dense cluster within half the threshold angle of its centroid
    takes linear time. Each member outside that angle searches the whole cluster, in tasks of bounded size.
    """
    vector = F.col("embedding").cast("array<double>")
    label_key = F.col(label).cast("string") if label else F.lit("")
    is_valid = (
        label_key.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    hashes = (
        F.xxhash64(F.lit(seed), label_key, vector).alias(name)
        for seed, name in enumerate(("draw", "check"))
    )
    rows = vectors.select(
        "vec_id",
        F.when(is_valid, F.struct(*hashes)).alias("digest"),
        vector.alias("vector"),
        F.xxhash64(label_key, F.size(vector)).alias("group"),
    )
    nodes = rows.filter(F.col("digest").isNotNull()).groupBy(
        "digest", "group", "vector"
    )
    nodes = nodes.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = materialize(
        nodes.withColumns(
            {"node": F.monotonically_increasing_id(), "draw": F.col("digest.draw")}
        )
    )

    matches = materialize(_search(nodes, threshold, shard_rows))
    link_counts = matches.groupBy("node").agg(F.sum("linked").alias("linked"))
    node_stats = nodes.join(link_counts, "node", "left").fillna({"linked": 0})
    recall = audited_recall(node_stats, threshold, audited_nodes)
    if recall is not None and recall < EXPECTED_RECALL:
        _log.warning(
            "only %.1f%% of the audited links were found; try larger shards",
            100 * recall,
        )

    links = matches.filter("node != root").select("node", "root")
    components = node_stats.select(
        "node",
        "digest",
        "first_id",
        (F.col("linked") + F.col("copies") - 1).alias("n_links"),
    )
    components = materialize(
        with_component_ids(components.filter("n_links > 0"), links)
    )
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(components, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )
