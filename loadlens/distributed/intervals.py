"""Overlap join for intervals whose lengths range from microseconds to days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell width grows by a factor of 2 ** _GRID_STEP between consecutive grid levels.
_GRID_STEP = 2


def _grid_level(start: Column, end: Column) -> Column:
    """Return the finest level with cell width ``2 ** level`` >= the interval length, so it spans at most two cells."""
    return (F.ceil(F.log2(end - start) / _GRID_STEP) * _GRID_STEP).cast("int")


def _grid_cell(point: Column) -> Column:
    return F.call_function("shiftright", point, F.col("_grid"))


def overlap_join(
    left: DataFrame,
    left_bounds: tuple[str, str],
    right: DataFrame,
    right_bounds: tuple[str, str],
) -> DataFrame:
    """Join rows whose integer intervals overlap, returning each pair once with its positive ``overlap`` length.

    Each pair is matched at the grid level of its longer interval, in the cell where the overlap starts. An interval
    therefore spans at most two cells per level, and short intervals are only compared with nearby ones. Both inputs
    are scanned twice.
    """
    sides = [(left, *map(F.col, left_bounds)), (right, *map(F.col, right_bounds))]
    sides = [(df.filter(end > start), start, end) for df, start, end in sides]
    levels = [
        df.agg(F.collect_set(_grid_level(start, end))).first()[0]
        for df, start, end in sides
    ]

    binned_dfs = []
    for side, (df, start, end) in enumerate(sides):
        base_level = _grid_level(start, end)
        # When both intervals have the same level, treat the right one as the longer.
        probe_levels = F.filter(
            F.lit(levels[1 - side]).cast("array<int>"),
            lambda level: level >= base_level + side,
        )
        probe_keys = F.transform(
            probe_levels,
            lambda level: F.struct(
                level.alias("_grid"), F.lit(1 - side).alias("_host")
            ),
        )
        base_key = F.struct(base_level.alias("_grid"), F.lit(side).alias("_host"))
        exploded_df = df.select("*", F.inline(F.array_append(probe_keys, base_key)))
        binned_dfs.append(
            exploded_df.withColumn(
                "_cell", F.explode(F.sequence(_grid_cell(start), _grid_cell(end - 1)))
            )
        )

    overlap_start = F.greatest(left_bounds[0], right_bounds[0])
    overlap_end = F.least(left_bounds[1], right_bounds[1])
    join_keys = ["_grid", "_host", "_cell"]
    pairs = (
        binned_dfs[0]
        .join(binned_dfs[1], join_keys)
        .filter(
            (overlap_start < overlap_end)
            & (_grid_cell(overlap_start) == F.col("_cell"))
        )
    )
    return pairs.withColumn("overlap", overlap_end - overlap_start).drop(*join_keys)
