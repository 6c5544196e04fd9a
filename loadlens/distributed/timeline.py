"""Running aggregates over ordered rows, without shuffling all rows of a key to one task.

A plain window partitioned by table, server or session processes a skewed key in a single task. A :class:`Timeline`
splits each key into slices, such as hours, and works in three steps:

1. aggregate each slice into one summary row, using map-side partial aggregation;
2. compute the running aggregate over those summaries to get each slice's initial value;
3. prepend that value to the slice as a seed row, and compute the running aggregate within the slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadlens.functions.clock import HOUR, period_number

_SLICE_COL = "_slice"
_IS_ROW_COL = "_is_row"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative ``aggregate`` of ``value``, or the nearest value if ``aggregate`` is None. Nulls are ignored."""

    value: Column | str
    aggregate: Callable[[str], Column] | None


def highest(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max)


def lowest(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min)


def total(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum)


def nearest_non_null(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, None)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` in ascending ``order``. ``slice_by`` must be non-decreasing in that order."""

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        time_col: str,
        *tie_breakers: str,
        slice_seconds: int = HOUR,
    ) -> Timeline:
        return cls(
            keys, (time_col, *tie_breakers), period_number(time_col, slice_seconds)
        )

    def before(self, rows: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add one column per measure, aggregated over the key's preceding rows; null if there are none."""
        return self._run(rows, measures, backwards=False)

    def after(self, rows: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add one column per measure, aggregated over the key's following rows; null if there are none."""
        return self._run(rows, measures, backwards=True)

    def _run(
        self, rows: DataFrame, measures: dict[str, RunningAggregate], backwards: bool
    ) -> DataFrame:
        direction, last_by = (F.desc, F.min_by) if backwards else (F.asc, F.max_by)
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )

        def aggregate_slice(name: str) -> Column:
            aggregate = measures[name].aggregate
            return (
                aggregate(name)
                if aggregate
                else last_by(name, F.when(F.isnotnull(name), sort_key))
            )

        def build_running_aggregates(window: WindowSpec) -> dict[str, Column]:
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: (
                    measure.aggregate(name) if measure.aggregate else F.last(name, True)
                ).over(preceding)
                for name, measure in measures.items()
            }

        value_cols = {
            name: F.col(m.value) if isinstance(m.value, str) else m.value
            for name, m in measures.items()
        }
        sliced_df = rows.withColumns(
            {_SLICE_COL: self.slice_by, _IS_ROW_COL: F.lit(True), **value_cols}
        )
        key_window = Window.partitionBy(*self.keys).orderBy(direction(_SLICE_COL))
        slice_window = Window.partitionBy(*self.keys, _SLICE_COL).orderBy(
            _IS_ROW_COL, *map(direction, self.order)
        )
        seed_df = (
            sliced_df.groupBy(*self.keys, _SLICE_COL)
            .agg(*[aggregate_slice(name).alias(name) for name in measures])
            .withColumns(
                {**build_running_aggregates(key_window), _IS_ROW_COL: F.lit(False)}
            )
            .dropna("all", subset=list(measures))
        )
        return (
            sliced_df.unionByName(seed_df, allowMissingColumns=True)
            .withColumns(build_running_aggregates(slice_window))
            .filter(F.col(_IS_ROW_COL))
            .drop(_SLICE_COL, _IS_ROW_COL)
        )
