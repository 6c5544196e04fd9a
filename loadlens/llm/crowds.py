"""Link dense clusters (crowds) of near-duplicate vectors without pairwise comparisons.

Angular distance satisfies the triangle inequality, so all vectors within half the threshold angle of a centroid are
linked to each other. Links within this *core* are counted in aggregate, and only vectors outside it need to search it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.tiles import apply_per_group
from loadlens.llm.vectors import l2_normalize
from loadlens.storage.scratch import keeps_only_result, materialize

# Approximate sample size for fitting a centroid. A poor fit shrinks the core but never produces false links.
SAMPLE_ROWS = 512
_ROUNDING_MARGIN = 1e-12


@keeps_only_result
def crowd_cores(crowds: DataFrame, threshold: float) -> DataFrame:
    """Return each ``node`` in the core of a ``group`` of known ``size``, with the lowest such group id as ``core``."""
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN

    def fit_centroid(sample: pa.Table) -> pa.Table:
        vectors = l2_normalize(sample.sort_by("draw")["vector"])
        adjacency = (vectors @ vectors.T >= threshold) | np.eye(
            len(vectors), dtype=bool
        )
        densest_neighbourhood = vectors[adjacency[adjacency.sum(axis=1).argmax()]]
        return pa.table(
            {
                "group": sample["group"][:1],
                "centre": [densest_neighbourhood.mean(axis=0)],
            }
        )

    def is_in_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum("ij,ij->i", l2_normalize(vectors), l2_normalize(centroids))
            >= min_cosine
        )

    sample = crowds.filter(
        F.pmod(F.xxhash64("group", "draw"), F.col("size")) < SAMPLE_ROWS
    )
    centroids = materialize(
        apply_per_group(
            sample, ["group"], fit_centroid, "group long, centre array<double>"
        )
    )
    flagged = crowds.join(centroids, "group").withColumn(
        "inside", F.arrow_udf(is_in_core, "boolean")("vector", "centre")
    )
    return flagged.filter("inside").groupBy("node").agg(F.min("group").alias("core"))


def core_links(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its core's ``root`` and, as ``linked``, the total ``copies`` of the other members."""
    cores = materialize(
        members.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
    )
    return members.join(cores, "core").select(
        "node", "root", (F.col("rows") - F.col("copies")).alias("linked")
    )
