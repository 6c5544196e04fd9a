"""Pairwise comparison within groups of any size using bounded-size tiles, and connected component labelling."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.components import label_connected_components
from loadlens.distributed.parallelism import get_parallelism
from loadlens.storage.scratch import materialize


def apply_per_group(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Repartition and run ``applyInArrow``, so Spark does not coalesce small, compute-heavy input into a few tasks."""
    return (
        df.repartition(get_parallelism(df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(func, schema)
    )


def with_blocks(
    members: DataFrame, row_size: Column, capacity: int, salt: Column
) -> DataFrame:
    """Add ``block`` and ``partners`` so that any two members of a ``group`` share a tile, unless both are ``settled``.

    A random ``salt`` distributes members across blocks, each with a total ``row_size`` of about ``capacity``.
    """
    settled = F.col("settled")
    block_counts = (
        F.ceil(F.sum(F.when(condition, row_size).otherwise(0)) / capacity)
        for condition in (~settled, settled)
    )
    block_counts = materialize(
        members.groupBy("group")
        .agg(*block_counts)
        .toDF("group", "open_blocks", "settled_blocks")
    )
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    block_cols = {
        "block": F.when(settled, open_blocks + F.pmod(salt, settled_blocks)).otherwise(
            F.pmod(salt, open_blocks)
        ),
        "partners": F.when(settled, open_blocks).otherwise(
            open_blocks + settled_blocks
        ),
    }
    return (
        members.join(block_counts, "group")
        .withColumns(block_cols)
        .drop("open_blocks", "settled_blocks")
    )


def per_tile(
    members: DataFrame,
    num_partners: Column,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile: a single ``block`` or a pair of blocks from the same ``group``.

    Each block is paired with the blocks numbered below ``num_partners``; the pairing must be symmetric. Rows in a tile
    get ``low`` and ``high`` columns holding the tile's block ids.
    """
    replicated = members.withColumn(
        "other",
        F.explode(F.when(num_partners > 0, F.sequence(F.lit(0), num_partners - 1))),
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")
    return apply_per_group(tiles, ["group", "low", "high"], compare, schema)


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``."""
    labelled = materialize(label_connected_components(nodes, "node", edges))
    component_ids = materialize(
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return labelled.join(component_ids, "component").drop("component")
