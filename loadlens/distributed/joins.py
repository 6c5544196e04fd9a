"""Salted many-to-many join that distributes skewed keys across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.parallelism import get_parallelism
from loadlens.storage.scratch import materialize

BLOCK_ROWS = 128


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Inner join by salting each key's right rows into blocks and replicating its left rows to every block.

    Spark's built-in skew handling is based on input size, so it misses keys with a small input but a large output.
    """
    block_counts = right.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    block_counts = materialize(block_counts.filter(F.col("_blocks") > 1))
    num_blocks = F.coalesce("_blocks", F.lit(1))
    left = left.join(block_counts, join_keys, "left").withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    right = right.join(block_counts, join_keys, "left").withColumn(
        "_block", F.pmod(F.xxhash64(*right.columns), num_blocks)
    )
    salted_keys = [*join_keys, "_block"]
    num_partitions = get_parallelism(left.sparkSession)
    left, right = (
        df.drop("_blocks").repartition(num_partitions, *salted_keys)
        for df in (left, right)
    )
    return left.join(right, salted_keys).drop("_block")
