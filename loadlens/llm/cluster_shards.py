"""Partition vectors into overlapping, size-bounded shards so that near neighbours almost always share a shard.

Oversized shards are split with hierarchical k-means. Each vector is assigned to its nearest centroid, and also to the
next nearest ones if it is close enough to the cluster boundary that a neighbour could be on the other side.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.batches import to_list_array
from loadlens.llm.tiles import apply_per_group
from loadlens.llm.vectors import l2_normalize
from loadlens.storage.scratch import keeps_only_result, materialize

OVERLAP = 3
MAX_CENTROIDS = 256
SAMPLE_ROWS = 8192
_KMEANS_ITERATIONS = 8
_ROWS_PER_TASK = 4096
# With fewer centroids, nearly every vector would be replicated to nearly every child shard.
_MIN_CENTROIDS = 4 * OVERLAP
# A child shard with more than this fraction of its parent's rows consists of near-duplicates and should not be split.
_SHRINK_RATIO = 0.9


def fit_centroids(sample: np.ndarray, num_centroids: int, radius: float) -> np.ndarray:
    """Fit spherical k-means, deduplicating centroids within ``2 * radius`` so that near-duplicates share a centroid."""
    centroids = sample[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (sample @ centroids.T).argmax(axis=1), sample)
        norms = np.linalg.norm(sums, axis=1)
        centroids = (
            sums[norms > 0] / norms[norms > 0, None] if norms.any() else sample[:1]
        )
        too_close = centroids @ centroids.T > 1 - 2 * radius**2
        retained_ids = []
        for centroid_id in range(len(centroids)):
            if not too_close[centroid_id, retained_ids].any():
                retained_ids.append(centroid_id)
        centroids = centroids[retained_ids]
    return centroids


def assign_to_centroids(
    vectors: np.ndarray, centroids: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the assignments as parallel arrays of vector and centroid indices.

    If a cluster boundary separates two vectors ``radius`` apart, at least one is within ``radius / 2`` of it.
    """
    similarities = vectors @ centroids.T
    nearest = np.argsort(-similarities, axis=1)[:, :OVERLAP]
    similarities = np.take_along_axis(similarities, nearest, 1)
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * (centroids @ centroids.T)[nearest[:, :1], nearest], 0)
    )
    row_indices, ranks = np.nonzero(
        similarities[:, :1] - similarities <= centroid_distances * radius / 2
    )
    return row_indices, nearest[row_indices, ranks]


def _split(
    members: DataFrame, radius: float, shard_rows: int, sample_rows: int
) -> DataFrame:
    """Split shards of known ``size``, assigning each member to up to ``OVERLAP`` child shards."""

    def fit_shard_centroids(sample: pa.Table) -> pa.Table:
        shard_size = sample["size"][0].as_py()
        num_centroids = min(
            MAX_CENTROIDS,
            max(_MIN_CENTROIDS, math.ceil(1.5 * OVERLAP * shard_size / shard_rows)),
        )
        centroids = fit_centroids(
            l2_normalize(sample.sort_by("draw")["vector"]), num_centroids, radius
        )
        vectors = to_list_array(
            centroids.ravel(), np.arange(len(centroids) + 1) * centroids.shape[1]
        )
        shard_info = sample.select(["group", "size"]).take(
            np.zeros(len(centroids), int)
        )
        return shard_info.append_column("vector", vectors).append_column(
            "centre", pa.array(np.arange(len(centroids)))
        )

    def assign_rows(rows: pa.Table) -> pa.Table:
        is_centroid = rows["centre"].is_valid()
        centroids = rows.filter(is_centroid).sort_by("centre")
        rows = rows.filter(rows["centre"].is_null())
        if not len(rows):
            return rows
        row_indices, centroid_ids = assign_to_centroids(
            l2_normalize(rows["vector"]), l2_normalize(centroids["vector"]), radius
        )
        return (
            rows.take(row_indices)
            .drop_columns("centre")
            .append_column("centre", pa.array(centroid_ids))
        )

    row_hash = F.xxhash64("group", "draw")
    sample = members.filter(F.pmod(row_hash, F.col("size")) < sample_rows)
    centroids = apply_per_group(
        sample,
        ["group"],
        fit_shard_centroids,
        "group long, size long, vector array<double>, centre long",
    )

    num_tasks = F.ceil(F.col("size") / _ROWS_PER_TASK)
    centroids = centroids.withColumn(
        "task", F.explode(F.sequence(F.lit(0), num_tasks - 1))
    )
    combined = members.withColumn(
        "task", F.pmod(F.xxhash64(row_hash), num_tasks)
    ).unionByName(centroids, allowMissingColumns=True)
    assigned = apply_per_group(
        combined, ["group", "task"], assign_rows, combined.schema.simpleString()
    )
    child_shard_id = F.xxhash64("group", "centre")
    return assigned.select(
        "node",
        "draw",
        "vector",
        child_shard_id.alias("group"),
        F.col("size").alias("parent"),
    )


@keeps_only_result
def cluster_shards(
    members: DataFrame, radius: float, shard_rows: int, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Split each ``group`` of rows (``node``, a random ``draw``, ``vector``) into shards and add the shard ``size``.

    ``radius`` is the maximum distance at which unit vectors should share a shard. Each split fits centroids on about
    ``sample_rows`` vectors and then assigns every vector. Only clusters of near-duplicates can exceed ``shard_rows``.
    """
    members = members.withColumn("parent", F.lit(None).cast("long"))
    result = None
    while True:
        sizes = members.groupBy("group").agg(
            F.count("*").alias("size"), F.max("parent").alias("parent")
        )
        has_shrunk = F.coalesce(
            F.col("size") <= _SHRINK_RATIO * F.col("parent"), F.lit(True)
        )
        sizes = materialize(
            sizes.select(
                "group",
                "size",
                (has_shrunk & (F.col("size") > shard_rows)).alias("splits"),
            )
        )
        members = members.join(sizes, "group").select(
            "node", "draw", "vector", "group", "size", "splits"
        )
        leaf_shards = members.filter(~F.col("splits")).drop("splits")
        result = result.union(leaf_shards) if result else leaf_shards
        if sizes.filter("splits").isEmpty():
            return result
        members = materialize(
            _split(
                members.filter("splits").drop("splits"), radius, shard_rows, sample_rows
            )
        )
