"""Compute the Pareto front of the most expensive procedures by CPU, reads and wait cost.

The usual approach of merging local fronts in a single task does not scale to large fronts. Instead, distinct points are
range-partitioned into slabs along x, and the locally non-dominated points again along y. Any point that dominates
another either shares a slab with it, where a sweep detects it, or lies in a higher-valued slab on both axes, where only
z matters. The latter case reduces to comparing grid cells, whose count depends on the partition count, not the data.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.schemas import PROCEDURE_KEY
from loadlens.storage.scratch import materialize

COST_COLUMNS = ["cpu_per_call", "reads_per_call", "wait_cost"]


def _sweep_slabs(points: DataFrame, axis: str, other_axis: str) -> DataFrame:
    """Range-partition points by descending ``axis`` into zero-indexed slabs and drop those dominated within a slab."""

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Earlier points are at least as high on ``axis``. Track their 2D front: ``other_axis`` ascending, z descending.
        front_coords, front_neg_z = [], []

        def try_add_to_front(coord: int, z: int) -> bool:
            index = bisect_left(front_coords, coord)
            if index < len(front_coords) and -front_neg_z[index] >= z:
                return False
            dominated = slice(
                bisect_left(front_neg_z, -z), bisect_right(front_coords, coord)
            )
            front_coords[dominated], front_neg_z[dominated] = [coord], [-z]
            return True

        for batch in batches:
            yield batch.filter(
                pa.array(
                    map(
                        try_add_to_front,
                        batch[other_axis].to_pylist(),
                        batch["z"].to_pylist(),
                    ),
                    pa.bool_(),
                )
            )

    sort_order = [F.desc(axis), F.desc(other_axis), F.desc("z")]
    local_fronts = (
        points.repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .mapInArrow(sweep_partition, points.schema)
    )
    return materialize(local_fronts.withColumn(f"{axis}_slab", F.spark_partition_id()))


def _max_z_of_dominating_cells(points: DataFrame) -> DataFrame:
    """Compute ``rival_z`` for each grid cell: the maximum z among cells with a lower slab index on both axes."""
    cells = points.groupBy("x_slab", "y_slab").agg(F.max("z").alias("z"))
    y_window = Window.partitionBy("x_slab").orderBy("y_slab")
    prefix_maxima = (
        cells.withColumn("last_slab", cells.agg(F.max("y_slab") + 1).scalar())
        .withColumn("until", F.coalesce(F.lead("y_slab").over(y_window), "last_slab"))
        .withColumn("z", F.max("z").over(y_window))
        .select(
            "x_slab",
            F.explode(F.sequence(F.col("y_slab") + 1, "until")).alias("y_slab"),
            "z",
        )
    )
    preceding_x_window = (
        Window.partitionBy("y_slab")
        .orderBy("x_slab")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        prefix_maxima.unionByName(cells.drop("z"), allowMissingColumns=True)
        .withColumn("rival_z", F.max("z").over(preceding_x_window))
        .filter(F.isnull("z"))
        .drop("z")
    )


def compute_pareto_front(rates: DataFrame) -> DataFrame:
    """Return the non-dominated procedures and their three costs. Ties on all costs are kept or dropped together."""
    costs = materialize(rates.select(*PROCEDURE_KEY, *COST_COLUMNS))
    points = costs.select(COST_COLUMNS).distinct().toDF("x", "y", "z")
    points = _sweep_slabs(_sweep_slabs(points, "x", "y"), "y", "x")
    front = (
        points.join(_max_z_of_dominating_cells(points), ["x_slab", "y_slab"])
        .filter(F.isnull("rival_z") | (F.col("rival_z") < F.col("z")))
        .select("x", "y", "z")
        .toDF(*COST_COLUMNS)
    )
    return costs.join(front, COST_COLUMNS, "left_semi").select(costs.columns)
