"""Exact ranks and medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.storage.scratch import materialize

# Buckets per doubling of the value in the median's first pass; each bucket is about one percent wide.
_BUCKETS_PER_OCTAVE = 64


def with_rank(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its ``by`` group, and ``group_size``. ``order`` must break all ties.

    A window function would sort each group in a single task. Instead, this numbers the rows within each partition of
    a range-partitioned sort, then collects one row count per partition to convert those numbers to global positions.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_number": F.monotonically_increasing_id(),
    }
    numbered_df = materialize(df.orderBy(*by, *order).withColumns(id_cols))
    partition_stats = sorted(
        numbered_df.groupBy("_range").agg(F.min("_number"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    row_count = 0
    for partition_id, min_row_id, partition_size in partition_stats:
        offsets[partition_id] = row_count + 1 - min_row_id
        row_count += partition_size
    global_rank = F.col("_number") + F.lit(offsets)[F.col("_range")]
    ranked_df = numbered_df.withColumn("rank", global_rank).drop(*id_cols)
    if not by:
        return ranked_df.withColumn("group_size", F.lit(row_count).cast("long"))

    groups = materialize(
        ranked_df.groupBy(*by).agg(
            F.min("rank").alias("_first"), F.count("*").alias("group_size")
        )
    )
    return (
        ranked_df.join(groups, list(by))
        .withColumn("rank", F.col("rank") - F.col("_first") + 1)
        .drop("_first")
    )


def log_scale_bucket(value_col: str) -> Column:
    """Return an integer log-scale bucket that is non-decreasing in the value. Buckets are about one percent wide."""
    return F.floor(
        F.signum(value_col)
        * F.log2(F.abs(F.col(value_col).cast("double")) + 1)
        * _BUCKETS_PER_OCTAVE
    )


def exact_median(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null column and the ``group_size`` for each key.

    For an even count, the median is the mean of the two middle values. Spark's built-in median buffers all values of
    a key in one task. This builds a log-scale histogram first and inspects individual values only in the one or two
    buckets that contain the median. ``df`` is scanned twice.
    """
    values = df.select(key_col, value_col).toDF(key_col, "value")
    values = values.withColumn("bucket", log_scale_bucket("value"))

    group_size = F.col("group_size")
    count = F.col("count")
    count_below = F.col("below")
    contains_median = (2 * count_below <= group_size) & (
        2 * (count_below + count) >= group_size
    )
    median_buckets = (
        values.groupBy(key_col, "bucket")
        .count()
        .withColumn("group_size", F.sum(count).over(Window.partitionBy(key_col)))
        .withColumn(
            "below",
            F.sum(count).over(Window.partitionBy(key_col).orderBy("bucket")) - count,
        )
        .filter(contains_median)
        .drop("count")
    )
    return (
        values.groupBy(key_col, "bucket", "value")
        .count()
        .join(median_buckets, [key_col, "bucket"])
        .withColumn(
            "below",
            count_below
            + F.sum(count).over(Window.partitionBy(key_col, "bucket").orderBy("value"))
            - count,
        )
        .filter(contains_median)
        .groupBy(key_col)
        .agg(F.avg("value").alias("median"), F.max(group_size).alias("group_size"))
    )
