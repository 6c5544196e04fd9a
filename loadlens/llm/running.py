"""Distributed running totals over an entire table or arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.columns import long_array_literal
from loadlens.storage.scratch import materialize


def with_running_totals(
    df: DataFrame, order: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``place``, the zero-based row index in ``order``, and ``before``, the exclusive prefix sum of ``weight_col``.

    Rows are range-partitioned, sorted and summed within each partition. Only each partition's row count and total
    weight are collected to the driver.
    """
    index_cols = {
        "_range": F.spark_partition_id(),
        "_number": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order).withColumns(index_cols))
    stats = {
        index: sums
        for index, *sums in indexed.groupBy("_range")
        .agg(F.count("*"), F.sum(weight_col))
        .collect()
    }
    counts, weights = zip(
        *(stats.get(index, (0, 0)) for index in range(max(stats, default=0) + 1))
    )

    window = (
        Window.partitionBy("_range")
        .orderBy("_number")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_offset, weight_offset = (
        long_array_literal(accumulate(x, initial=0))[F.col("_range")]
        for x in (counts, weights)
    )
    totals = {
        "place": row_offset + F.row_number().over(window) - 1,
        "before": weight_offset + F.sum(weight_col).over(window) - F.col(weight_col),
    }
    return indexed.withColumns(totals).drop(*index_cols)
