"""Find procedure pairs with similar table dependencies using an exact set-similarity join with prefix filtering.

Each procedure's tables are sorted by ascending frequency. If two sets share ``k`` tables, the first shared table is
followed by at least ``k - 1`` others in both. Only these prefixes generate candidate pairs, so a table used by every
procedure sorts last and generates none. See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (WWW 2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.joins import salted_join
from loadlens.distributed.ranking import with_rank
from loadlens.operators.catalog import get_procedures, get_table_dependencies
from loadlens.storage.scratch import materialize


def shared_table_pairs(
    dependencies: DataFrame,
    objects: DataFrame,
    min_shared: int = 2,
    min_jaccard: float = 0.5,
) -> DataFrame:
    """Return all procedure pairs that meet both the shared table count and Jaccard similarity thresholds."""
    threshold = Fraction(str(min_jaccard))

    def meets_thresholds(overlap: Column, size: Column, other_size: Column) -> Column:
        union_size = size + other_size - overlap
        return (overlap >= min_shared) & (
            overlap * threshold.denominator >= union_size * threshold.numerator
        )

    table_refs = (
        get_table_dependencies(dependencies, objects)
        .join(get_procedures(objects), "object_id", "left_semi")
        .drop("table_name")
    )
    table_frequencies = materialize(table_refs.groupBy("table_id").count())
    ranked_refs = with_rank(
        table_refs.join(table_frequencies, "table_id"),
        ["count", "table_id"],
        by=["object_id"],
    )
    ranked_refs = ranked_refs.select(
        "table_id", "object_id", "group_size", F.col("group_size") - F.col("rank") + 1
    )
    small = ranked_refs.toDF("table_id", "small_id", "small_size", "small_rest")
    large = ranked_refs.toDF("table_id", "large_id", "large_size", "large_rest")

    # Prefix filter: a table can be the first match only if it and all later tables meet the thresholds in the best case.
    small_size = F.col("small_size")
    small_rest = F.col("small_rest")
    large_size = F.col("large_size")
    large_rest = F.col("large_rest")
    pair_columns = ["small_id", "small_size", "large_id", "large_size"]
    candidate_pairs = (
        salted_join(
            large.filter(meets_thresholds(large_rest, large_size, large_rest)),
            small.filter(meets_thresholds(small_rest, small_size, small_size)),
            ["table_id"],
        )
        .filter(
            (small_size < large_size)
            | ((small_size == large_size) & (F.col("small_id") < F.col("large_id")))
        )
        .filter(
            meets_thresholds(F.least(small_rest, large_rest), small_size, large_size)
        )
        .select(pair_columns)
        .distinct()
    )
    overlap = F.col("shared_tables")
    return (
        candidate_pairs.join(small.select("small_id", "table_id"), "small_id")
        .join(large, ["large_id", "table_id"], "left_semi")
        .groupBy(pair_columns)
        .agg(F.count("*").alias("shared_tables"))
        .filter(meets_thresholds(overlap, small_size, large_size))
        .select(
            F.least("small_id", "large_id").alias("procedure_id"),
            F.greatest("small_id", "large_id").alias("other_id"),
            overlap,
            (overlap / (small_size + large_size - overlap)).alias("jaccard"),
        )
    )
