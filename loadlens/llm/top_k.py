"""Exact maximum inner product search over integer vectors, with block-max pruning.

Each dimension is treated as a term. Vectors are ordered so that similar ones are adjacent, then split into small blocks
that store each term's minimum and maximum. A query uses these to compute an upper bound per block, scans blocks in
descending bound order, and stops when a bound falls below its k-th score. See Mallia, Suel and Tonellotto, "Faster
Learned Sparse Retrieval with Block-Max Pruning" (2024).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.tiles import apply_per_group
from loadlens.llm.vectors import to_padded_matrix, is_finite
from loadlens.storage.scratch import keeps_only_result, materialize

BLOCK_ROWS = 16
# Each task searches one vector segment for one query batch. Both sizes are measured in vector components.
SEGMENT_SIZE = 1 << 19
BATCH_SIZE = 1 << 19
_BLOCKS_PER_STEP = 8
_MAX_GATHER_ELEMENTS = 1 << 20
_MAX_SQUARED_NORM = 2.0**58
_NO_SCORE = -(1 << 62)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null unless all components are finite."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    return F.when(
        is_finite(doubles), F.transform(doubles, lambda x: F.floor(x * scale))
    )


def _kd_tree_order(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows by recursively splitting on the highest-variance dimension, which keeps block bounds tight."""
    if len(rows) <= BLOCK_ROWS or not vectors.shape[1]:
        return rows
    rows = rows[
        np.argsort(vectors[rows, vectors[rows].var(axis=0).argmax()], kind="stable")
    ]
    middle = math.ceil(len(rows) / BLOCK_ROWS) // 2 * BLOCK_ROWS
    return np.concatenate(
        [_kd_tree_order(vectors, half) for half in (rows[:middle], rows[middle:])]
    )


class BlockIndex:
    """Blocked forward index for one segment, with each term's minimum and maximum weight per block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = _kd_tree_order(vectors, np.arange(len(ids)))
        order = np.pad(order, (0, -len(ids) % BLOCK_ROWS), "edge").reshape(
            -1, BLOCK_ROWS
        )
        self.ids = ids[order]
        self.forward = vectors[order]
        self.real = np.arange(order.size).reshape(order.shape) < len(ids)
        self.highest, self.lowest = self.forward.max(axis=1), self.forward.min(axis=1)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | int = _NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` ids, their scores and the number of blocks scored for each query.

        Only scores above a query's threshold count as results. Unfilled positions hold the threshold as their score.
        """
        bounds = (
            np.maximum(queries, 0) @ self.highest.T
            + np.minimum(queries, 0) @ self.lowest.T
        ).astype(np.int64)
        block_order = np.argsort(-bounds, axis=1)
        top_scores = np.full((len(queries), k), np.reshape(thresholds, (-1, 1)))
        top_ids = np.zeros_like(top_scores)
        active, blocks_scored = np.arange(len(queries)), np.zeros(
            len(queries), np.int64
        )
        for start in range(0, block_order.shape[1], _BLOCKS_PER_STEP):
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, block_order[active, start]] >= top_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = block_order[active, start : start + _BLOCKS_PER_STEP]
            blocks_scored[active] += blocks.shape[1]
            ids, is_valid = (
                values[blocks].reshape(len(active), -1)
                for values in (self.ids, self.real)
            )
            vectors = self.forward[blocks].reshape(*ids.shape, queries.shape[1])
            scores = (vectors @ queries[active, :, None])[:, :, 0].astype(np.int64)
            scores[~is_valid | (ids == query_ids[active, None])] = _NO_SCORE

            can_improve = scores.max(axis=1) >= top_scores[active, -1]
            rows = active[can_improve]
            ids = np.hstack([top_ids[rows], ids[can_improve]])
            scores = np.hstack([top_scores[rows], scores[can_improve]])
            top_indices = np.lexsort((ids, -scores))[:, :k]
            top_ids[rows], top_scores[rows] = np.take_along_axis(
                ids, top_indices, 1
            ), np.take_along_axis(scores, top_indices, 1)
        return top_ids, top_scores, blocks_scored


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    is_query = tile["is_query"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    vectors = to_padded_matrix(tile["weights"])
    thresholds = tile["to_beat"].fill_null(_NO_SCORE).to_numpy()
    results = [np.empty((3, 0), np.int64)]
    if not pc.all(tile["is_query"]).as_py():
        # Floating-point products are much faster, and exact as long as every sum fits in the mantissa.
        score_bound = (
            np.abs(vectors[is_query]).astype(float)
            @ np.abs(vectors[~is_query]).max(axis=0)
        ).max(initial=0)
        vectors = vectors.astype(
            np.float32
            if score_bound < 2**23
            else np.float64 if score_bound < 2**52 else np.int64
        )
        index = BlockIndex(ids[~is_query], vectors[~is_query])
        query_rows = np.flatnonzero(is_query)
        elements_per_query = max(
            _BLOCKS_PER_STEP * BLOCK_ROWS * vectors.shape[1], len(index.ids)
        )
        for rows in np.array_split(
            query_rows, 1 + len(query_rows) * elements_per_query // _MAX_GATHER_ELEMENTS
        ):
            top_ids, top_scores, _ = index.search(
                ids[rows], vectors[rows], k, thresholds[rows]
            )
            candidates = np.stack(
                [
                    np.broadcast_to(ids[rows, None], top_scores.shape),
                    top_ids,
                    top_scores,
                ]
            )
            results.append(candidates[:, top_scores > thresholds[rows, None]])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _filter_valid_vectors(df: DataFrame, partition_size: int) -> tuple[DataFrame, int]:
    """Return the distinct valid vectors and the number of partitions needed at ``partition_size`` components each."""
    squared_norm = F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + weight.cast("double") * weight
    )
    df = df.select(F.col("vec_id").cast("long"), F.col("weights").cast("array<long>"))
    df = df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    ).distinct()
    df = materialize(df)
    count, max_dim = df.agg(F.count("*"), F.max(F.size("weights"))).first()
    return df, max(1, math.ceil(count * (max_dim or 1) / partition_size))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "weights"), F.lit(num_partitions)).cast("int")


def _search_segments(
    queries: DataFrame, vectors: DataFrame, batches: range, segments: range, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches per segment that score above its ``to_beat`` threshold."""

    def explode_range(partition_ids: range) -> Column:
        return F.explode(F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1])))

    tiled_vectors = vectors.filter(F.col("segment").between(segments[0], segments[-1]))
    tiled_vectors = tiled_vectors.withColumn(
        "batch", explode_range(batches)
    ).withColumn("is_query", F.lit(False))
    tiled_queries = queries.withColumn("segment", explode_range(segments)).withColumn(
        "is_query", F.lit(True)
    )
    tiles = tiled_vectors.unionByName(tiled_queries, allowMissingColumns=True)
    schema = "query_id long, vec_id long, score long"
    return apply_per_group(
        tiles, ["segment", "batch"], lambda tile: _search_tile(tile, k), schema
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@keeps_only_result
def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    segment_size: int = SEGMENT_SIZE,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and integer ``weights``; see :func:`quantize`. Ties go to the smaller id, and vectors
    with the query's own id are excluded. Each query batch is searched against each vector segment in a bounded-size
    task. A first pass searches ``isqrt(n)`` of the ``n`` segments. Each query's k-th score from that pass becomes its
    threshold for the remaining segments, which then prune more blocks and emit few rows. Pruning helps most on sparse
    or clustered vectors, and not at all on random ones.

    Rows are dropped if the id, the weights array or any weight is null, or if the norm is too large for 64-bit scores
    (2 ** 29 or more). Vectors with fewer dimensions are zero-padded. Duplicate rows are removed. Different vectors with
    the same id are separate candidates, but share one ranking when used as queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (vectors, num_segments), (queries, num_batches) = _filter_valid_vectors(
        vectors, segment_size
    ), _filter_valid_vectors(queries, batch_size)
    vectors = vectors.withColumn("segment", _hash_partition_id(num_segments))
    queries = queries.withColumn("batch", _hash_partition_id(num_batches))
    num_initial_segments = math.isqrt(num_segments)
    initial_queries = queries.withColumn("to_beat", F.lit(_NO_SCORE))
    initial_top_k = _top_k_per_query(
        _search_segments(
            initial_queries, vectors, range(num_batches), range(num_initial_segments), k
        ),
        k,
    )
    if num_initial_segments == num_segments:
        return initial_top_k

    # Set the threshold just below the k-th score, since an equal score may still win the tie-break on id.
    initial_top_k = materialize(initial_top_k)
    thresholds = (
        initial_top_k.filter(F.col("rank") == k)
        .select("query_id", F.col("score") - 1)
        .toDF("vec_id", "to_beat")
    )
    candidates = _search_segments(
        queries.join(thresholds, "vec_id", "left"),
        vectors,
        range(num_batches),
        range(num_initial_segments, num_segments),
        k,
    )
    return _top_k_per_query(candidates.unionByName(initial_top_k.drop("rank")), k)
