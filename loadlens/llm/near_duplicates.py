"""Cluster near-duplicate documents using MinHash LSH over word shingles.

1. Compute a signature for each text and collapse exact duplicates into one node.
2. Drop half keys that occur in only one node. Pair the rest into LSH table keys, whose buckets hold the candidates.
3. Merge overlapping buckets into groups, so that each pair is verified once rather than once per table.
4. Verify each group against the full shingle sets, in tiles of bounded size. Each tile returns only a spanning forest
   of its members, so the full list of pairs is never materialized.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.batches import to_list_array, lengths_to_offsets, with_text_columns
from loadlens.llm.columns import null_to_empty
from loadlens.llm.minhash import LshBanding, shingle_sets
from loadlens.llm.rows import replicate_rows
from loadlens.llm.tiles import per_tile, with_blocks, with_component_ids
from loadlens.storage.scratch import keeps_only_result, materialize

JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 5
FALSE_NEGATIVE_RATE = 1e-4
BLOCK_DOCUMENTS = 1024
# When sizing blocks, a document with more shingles than this counts as more than one document.
_TYPICAL_SHINGLE_COUNT = 1024
_MEMBER_COLUMNS = ("node", "centrality", "n_shingles", "halves", "shingles")


def _meets_jaccard_threshold[N: (Column, np.ndarray)](
    overlap: N, size: N, other_size: N, threshold: Fraction
) -> N:
    """Check whether the Jaccard similarity is at least ``threshold``, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(null_to_empty("text")))


@keeps_only_result
def _candidate_groups(nodes: DataFrame, banding: LshBanding) -> DataFrame:
    """Return each ``node`` that shares an LSH bucket, with its ``centrality`` and ``groups``.

    Buckets are never split across groups. Each is assigned to the most central node that shares a bucket with one of
    its members. Among edited copies of a text, this is the copy closest to the original, because its half keys are the
    most frequent, so nearly all of their buckets end up in the same group.
    """
    half_keys = nodes.select("node", F.posexplode("halves").alias("place", "half"))
    shared = materialize(half_keys.groupBy("half").count().filter("count > 1"))
    is_left = F.col("place") < banding.width
    # The high bits encode the frequency of the node's half keys; the low bits break ties.
    centrality = F.shiftleft(F.floor(F.log2(F.sum("count")) * 1024), 46) + F.pmod(
        F.xxhash64("node"), F.lit(1 << 46)
    )
    sides = (
        F.collect_list(F.when(side, F.col("half"))) for side in (is_left, ~is_left)
    )
    paired = (
        half_keys.join(shared, "half")
        .groupBy("node")
        .agg(centrality, *sides)
        .toDF("node", "centrality", "a", "b")
    )
    bucket_keys = (
        materialize(paired.filter((F.size("a") > 0) & (F.size("b") > 0)))
        .withColumn("a", F.explode("a"))
        .withColumn("b", F.explode("b"))
        .select("node", "centrality", F.xxhash64("a", "b").alias("bucket"))
    )

    leaders = bucket_keys.groupBy("bucket").agg(
        F.max("centrality").alias("leader"), F.count("*").alias("members")
    )
    members = bucket_keys.join(
        materialize(leaders.filter("members > 1")), "bucket"
    ).groupBy("node", "centrality")
    members = materialize(
        members.agg(
            F.max("leader").alias("leader"), F.collect_list("bucket").alias("buckets")
        )
    )
    members = members.withColumn("bucket", F.explode("buckets"))
    groups = materialize(members.groupBy("bucket").agg(F.max("leader").alias("group")))
    return (
        members.join(groups, "bucket")
        .groupBy("node", "centrality")
        .agg(F.collect_set("group").alias("groups"))
    )


def _spanning_links(
    tile: pa.Table, banding: LshBanding, threshold: Fraction
) -> pa.Table:
    """Return the edges of a spanning forest over the tile's verified near-duplicate pairs."""
    tile = tile.sort_by([("centrality", "descending")])
    nodes, sizes, blocks = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "block")
    )
    half_keys = (
        tile["halves"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), 2, banding.width)
    )
    encoded = tile["shingles"].combine_chunks().flatten().dictionary_encode()
    shingles = to_list_array(encoded.indices, lengths_to_offsets(sizes))
    mask = np.zeros(len(encoded.dictionary), bool)
    is_diagonal = tile["low"][0] == tile["high"][0]

    components, edges = np.arange(len(tile)), []
    for i in range(len(tile) - 1):
        candidates = np.flatnonzero(
            (components != components[i]) & (is_diagonal | (blocks != blocks[i]))
        )
        candidates = candidates[candidates > i]
        candidates = candidates[
            (half_keys[candidates] == half_keys[i]).any(axis=2).all(axis=1)
        ]
        if not len(candidates):
            continue
        current_shingles = shingles[i].values.to_numpy()
        mask[current_shingles] = True
        hits = mask[shingles.take(candidates).flatten().to_numpy()]
        mask[current_shingles] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            _meets_jaccard_threshold(overlap, sizes[i], sizes[candidates], threshold)
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += ((nodes[i], other) for other in nodes[matches[first_indices]])
        components[np.isin(components, matched_components)] = components[i]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "other"]
    )


def _split_large_groups(
    members: DataFrame, threshold: Fraction, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members that still need tiling, with ``block`` and ``partners``, and the edges to group centres.

    Two exact optimizations keep the cost linear for typical large groups. Members that match the group's centre are
    already connected and need no comparison with each other. Members with too many unique shingles, such as a text
    that only quotes a common passage, cannot reach the threshold and are pruned.
    """
    centres = members.filter(F.col("node") == F.col("centre")).select(
        "group", F.col("shingles").alias("central")
    )
    overlap = F.size(F.array_intersect("shingles", "central")).cast("long")
    matches_centre = _meets_jaccard_threshold(
        overlap, F.col("n_shingles"), F.size("central"), threshold
    )
    by_shingle = members.select(
        "group", "node", F.explode("shingles").alias("shingle")
    ).groupBy("group", "shingle")
    unique_shingles = by_shingle.agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    ).filter("holders = 1")
    unique_shingles = materialize(
        unique_shingles.groupBy("group", "node").agg(F.count("*").alias("unshared"))
    )
    max_overlap = F.col("n_shingles") - F.coalesce("unshared", F.lit(0))
    members = materialize(
        members.join(unique_shingles, ["group", "node"], "left")
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("n_shingles"), max_overlap, threshold
            )
        )
        .join(materialize(centres), "group")
        .select(*members.columns, matches_centre.alias("settled"))
    )

    edges = members.filter(
        F.col("settled") & (F.col("node") != F.col("centre"))
    ).select("node", "centre")
    return (
        with_blocks(members, F.col("room"), block_size, F.xxhash64("group", "node")),
        edges,
    )


@keeps_only_result
def _verified_links(
    members: DataFrame, banding: LshBanding, threshold: Fraction, block_documents: int
) -> DataFrame:
    members = materialize(
        members.withColumn(
            "room", F.greatest("n_shingles", F.lit(_TYPICAL_SHINGLE_COUNT))
        )
    )
    block_size = block_documents * _TYPICAL_SHINGLE_COUNT
    groups = members.groupBy("group").agg(
        F.sum("room").alias("room"), F.max_by("node", "centrality").alias("centre")
    )
    large = materialize(groups.filter(F.col("room") > block_size).drop("room"))

    def find_edges(tiled: DataFrame) -> DataFrame:
        tiled = tiled.select("group", "block", "partners", *_MEMBER_COLUMNS)
        return per_tile(
            tiled,
            F.col("partners"),
            lambda tile: _spanning_links(tile, banding, threshold),
            "node long, other long",
        )

    edges = find_edges(
        members.join(large, "group", "left_anti").withColumns(
            {"block": F.lit(0), "partners": F.lit(1)}
        )
    )
    if large.isEmpty():
        return edges
    tiled, centre_edges = _split_large_groups(
        members.join(large, "group"), threshold, block_size
    )
    return edges.union(find_edges(tiled)).union(centre_edges)


@keeps_only_result
def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = FALSE_NEGATIVE_RATE,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the text's MD5 ``digest`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard similarity of their
    shingle sets is at least ``threshold``. There are no false positives. A pair exactly at the threshold is missed
    with probability ``miss_rate``, and more similar pairs far less often. ``component_id`` is the smallest ID in the
    connected component, and the document with that ID is marked ``kept``.

    Null texts and texts without words have no shingles and never match. Duplicate rows get the same result. Rows with
    the same ID but different text are evaluated separately. ``component_id`` is null only if the component has no
    non-null ID.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    banding = LshBanding.for_threshold(threshold, miss_rate)
    exact_threshold = Fraction(threshold).limit_denominator()
    texts = docs.select("doc_id", "text", _text_digest().alias("digest"))

    def hash_batch(batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, shingle_words)
        half_keys = banding.half_keys(shingles, offsets)
        return [
            np.diff(offsets),
            to_list_array(
                half_keys.ravel(), np.arange(len(offsets)) * half_keys.shape[1]
            ),
        ]

    signatures = materialize(
        with_text_columns(
            texts, hash_batch, "n_shingles long, halves array<long>"
        ).drop("text")
    )
    by_digest = signatures.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "halves"
    )
    nodes = by_digest.agg(F.min("doc_id").alias("first_id"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    # Recompute shingle sets for the candidates, since storing every set would take more space than the corpus itself.
    candidates = _candidate_groups(nodes, banding).join(nodes, "node")
    candidates = candidates.withColumn(
        "source", F.struct(F.col("first_id").alias("doc_id"), "digest")
    )
    keyed_texts = texts.select(F.struct("doc_id", "digest").alias("source"), "text")
    candidates = keyed_texts.join(
        candidates.hint("shuffle_hash"), "source"
    ).dropDuplicates(["source"])
    candidates = with_text_columns(
        candidates,
        lambda batch: [to_list_array(*shingle_sets(batch, shingle_words))],
        "shingles array<long>",
    )
    members = candidates.select(F.explode("groups").alias("group"), *_MEMBER_COLUMNS)
    edges = _verified_links(members, banding, exact_threshold, block_documents)

    components = with_component_ids(
        nodes.select("node", "digest", "first_id"), edges
    ).select("digest", "component_id")
    component_id = F.coalesce("component_id", "doc_id")
    is_canonical = F.col("doc_id").eqNullSafe(component_id)
    return signatures.join(materialize(components), "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Deduplicate ``docs``, returning one copy of each row that :func:`near_duplicate_classes` marks ``kept``."""
    canonical = near_duplicate_classes(docs, threshold).filter("kept")
    row_counts = canonical.groupBy(F.struct("doc_id", "digest").alias("identity")).agg(
        F.count("*").alias("rows")
    )
    return replicate_rows(
        docs,
        F.struct("doc_id", _text_digest()),
        row_counts.withColumn("copies", F.lit(1)),
    )
