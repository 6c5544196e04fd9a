"""Compute writes to the tables that shortlisted procedures depend on, using only actively read indexes.

An index is included in a poll if it had a recent *seek*, but the row is timestamped by its last *update*. Action times
can therefore tie or decrease, and a poll's baselines depend on which earlier polls emitted rows. Window functions cannot
express this, so polls are aggregated to one row per table and poll, then folded sequentially for each table.

Tables with many polls are split into time slices that are folded in parallel, each from an estimated initial state.
Slices whose initial state changes are recomputed until convergence, which exactly matches a single sequential fold.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.distributed.parallelism import get_parallelism
from loadlens.distributed.ranking import with_rank
from loadlens.functions.clock import (
    MICROS_PER_SECOND,
    from_micros,
    add_seconds,
    to_micros,
)
from loadlens.operators.usage import is_recent, sum_over_indexes
from loadlens.schemas import LONG, STRING, build_schema
from loadlens.storage.scratch import keeps_only_result, materialize

# Maximum number of polls per table slice: just over one day at the usual polling interval.
SLICE_POLLS = 20_000

# Sentinel for null timestamps in the fold, where timestamps are non-negative microsecond counts.
NEVER = -1

_SLICE_KEY = ["table_name", "slice"]
_READING_COLUMNS = ["poll_ts", "last_action_time", "total_rows_affected"]
_FOLD_OUTPUT_SCHEMA = build_schema(
    table_name=STRING,
    slice=LONG,
    **dict.fromkeys(_READING_COLUMNS, LONG),
    delta_rows_affected=LONG,
)


@dataclass
class WriteBaselines:
    """Per-table state needed to compute deltas for subsequent polls.

    ``totals`` holds the totals at the latest action time before the last cutoff, and ``waiting`` is a min-heap of rows
    the cutoff has not yet passed. Cutoffs increase monotonically, so older rows can never become baselines again.
    """

    last_poll: int = NEVER
    action_time: int = NEVER
    totals: set[int] = field(default_factory=lambda: {0})
    waiting: list[tuple[int, int]] = field(default_factory=list)

    def remember(self, poll_ts: int, action_time: int, total: int) -> None:
        """Add a history row to the state."""
        self.last_poll = max(self.last_poll, poll_ts)
        if action_time != NEVER:
            heapq.heappush(self.waiting, (action_time, total))

    def deltas(
        self, poll_ts: int, action_time: int, total: int, interval_s: float
    ) -> list[int]:
        """Apply a poll and return its positive deltas from the baselines. Duplicate and late polls are ignored."""
        if poll_ts <= self.last_poll:
            return []
        self.last_poll = poll_ts
        cutoff = poll_ts - round(interval_s * MICROS_PER_SECOND)
        while self.waiting and self.waiting[0][0] < cutoff:
            stored_time, stored_total = heapq.heappop(self.waiting)
            if stored_time > self.action_time:
                self.action_time, self.totals = stored_time, set()
            if stored_time == self.action_time:
                self.totals.add(stored_total)
        positive_deltas = [
            total - baseline for baseline in self.totals if baseline < total
        ]
        if positive_deltas:
            self.remember(poll_ts, action_time, total)
        return positive_deltas


def _encode_timestamps(df: DataFrame) -> DataFrame:
    """Convert both timestamp columns to microseconds, replacing null action times with ``NEVER``."""
    action_time = F.coalesce(to_micros("last_action_time"), F.lit(NEVER))
    return df.withColumns(
        {"poll_ts": to_micros("poll_ts"), "last_action_time": action_time}
    )


def _decode_timestamps(df: DataFrame) -> DataFrame:
    """Convert microseconds back to timestamps, reversing :func:`_encode_timestamps`."""
    action_time = from_micros(F.nullif("last_action_time", F.lit(NEVER)))
    return df.withColumns(
        {"poll_ts": from_micros("poll_ts"), "last_action_time": action_time}
    )


def dependent_write_totals(index_usage: DataFrame, interval_s: float) -> DataFrame:
    """Return the update count and last update time per table and poll, over updated indexes with a recent seek."""
    active_indexes = index_usage.filter(
        (F.col("user_updates") > 0) & is_recent("last_user_seek", interval_s)
    )
    activity = active_indexes.withColumnsRenamed(
        {"last_user_update": "last_action_time", "user_updates": "operations"}
    )
    return sum_over_indexes(activity, ["table_name"])


def prune_history(
    history: DataFrame, interval_s: float, by: Sequence[str] = ("table_name",)
) -> DataFrame:
    """Keep only the history that later polls need: each table's last poll and the rows at or after its baseline."""
    by = list(by)
    action_time = F.col("last_action_time")
    with_last_poll = history.join(
        materialize(history.groupBy(by).agg(F.max("poll_ts").alias("last_poll"))), by
    )
    time_before_cutoff = F.when(
        action_time < add_seconds("last_poll", -interval_s), action_time
    )
    return (
        history.join(
            materialize(
                with_last_poll.groupBy(*by, "last_poll").agg(
                    F.max(time_before_cutoff).alias("since")
                )
            ),
            by,
        )
        .filter(
            (F.col("poll_ts") == F.col("last_poll"))
            | (action_time >= F.coalesce("since", action_time))
        )
        .groupBy(*by, "last_action_time", "total_rows_affected")
        .agg(F.max("poll_ts").alias("poll_ts"))
    )


def _fold_polls(
    polls: DataFrame,
    earlier: DataFrame | None,
    interval_s: float,
    repartition_args: Sequence[int] = (),
) -> DataFrame:
    """Compute the deltas for each slice. Tasks stream sorted rows and hold one :class:`WriteBaselines` at a time."""

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, baselines = None, WriteBaselines()
        for batch in batches:
            rows = []
            for *key, poll_ts, action_time, total, is_new in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if key != current_key:
                    current_key, baselines = key, WriteBaselines()
                if is_new:
                    deltas = baselines.deltas(poll_ts, action_time, total, interval_s)
                    rows += [
                        (*key, poll_ts, action_time, total, delta) for delta in deltas
                    ]
                else:
                    baselines.remember(poll_ts, action_time, total)
            if rows:
                yield pa.record_batch(list(zip(*rows)), names=_FOLD_OUTPUT_SCHEMA.names)

    fold_input = polls.select(
        *_SLICE_KEY, *_READING_COLUMNS, F.lit(True).alias("is_new")
    )
    if earlier is not None:
        fold_input = fold_input.union(
            earlier.select(*_SLICE_KEY, *_READING_COLUMNS, F.lit(False))
        )
    return _decode_timestamps(
        _encode_timestamps(fold_input)
        .repartition(*repartition_args, *_SLICE_KEY)
        .sortWithinPartitions(*_SLICE_KEY, "is_new", "poll_ts")
        .mapInArrow(fold_partition, _FOLD_OUTPUT_SCHEMA)
    )


def _build_slice_initial_states(
    slices: DataFrame, history: DataFrame, interval_s: float
) -> DataFrame:
    """Build each slice's initial state: a sorted array of the ``history`` rows it needs from preceding slices."""
    carryover = prune_history(history, interval_s, _SLICE_KEY).groupBy(_SLICE_KEY)
    carryover = carryover.agg(F.collect_list(F.struct(*_READING_COLUMNS)).alias("left"))
    preceding_window = (
        Window.partitionBy("table_name")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    times_before_cutoff = F.filter(
        "inherited.last_action_time",
        lambda ts: ts < add_seconds("first_poll", -interval_s),
    )
    state_rows = F.filter(
        "inherited",
        lambda row: row.last_action_time >= F.coalesce("since", row.last_action_time),
    )
    return (
        slices.join(carryover, _SLICE_KEY, "full")
        .withColumn(
            "inherited", F.flatten(F.collect_list("left").over(preceding_window))
        )
        .filter(F.isnotnull("first_poll"))
        .withColumn("since", F.explode(F.array(F.array_max(times_before_cutoff))))
        .select(*_SLICE_KEY, F.sort_array(state_rows).alias("inherited"))
    )


@keeps_only_result
def _fold_in_slices(
    totals: DataFrame, earlier: DataFrame | None, interval_s: float, slice_polls: int
) -> DataFrame:
    """Fold slices in parallel until their initial states converge.

    Each iteration finalizes at least the first unconverged slice of every table, and usually all but a few.
    """
    ranked = with_rank(totals, ["poll_ts"], by=["table_name"])
    polls = ranked.withColumn("slice", F.floor((F.col("rank") - 1) / slice_polls))
    polls = materialize(polls.select(*_SLICE_KEY, *_READING_COLUMNS))
    max_reading = F.max(F.struct(*reversed(_READING_COLUMNS))).alias("peak")
    slices = materialize(
        polls.groupBy(_SLICE_KEY).agg(F.min("poll_ts").alias("first_poll"), max_reading)
    )

    # Initial estimate: a slice's maximum total emits a row if it equals the table's running maximum.
    running_max = F.max("peak.total_rows_affected").over(
        Window.partitionBy("table_name").orderBy("slice")
    )
    deltas = slices.select(*_SLICE_KEY, "peak.*", running_max.alias("so_far")).filter(
        "total_rows_affected = so_far"
    )
    deltas = deltas.select(
        *_SLICE_KEY,
        *_READING_COLUMNS,
        F.lit(None).cast(LONG).alias("delta_rows_affected"),
    )
    history = (
        deltas.limit(0)
        if earlier is None
        else earlier.select("table_name", F.lit(-1).alias("slice"), *_READING_COLUMNS)
    )
    previous_states = None
    repartition_args = [get_parallelism(totals.sparkSession)]
    while True:
        states = materialize(
            _build_slice_initial_states(
                slices,
                deltas.unionByName(history, allowMissingColumns=True),
                interval_s,
            )
        )
        changed_states = (
            states
            if previous_states is None
            else materialize(states.exceptAll(previous_states))
        )
        if changed_states.isEmpty():
            return deltas
        seed_rows = changed_states.select(*_SLICE_KEY, F.inline("inherited"))
        recomputed = _fold_polls(
            polls.join(changed_states, _SLICE_KEY, "left_semi"),
            seed_rows,
            interval_s,
            repartition_args,
        )
        deltas = materialize(
            deltas.join(changed_states, _SLICE_KEY, "left_anti").unionByName(recomputed)
        )
        previous_states = states


def compute_dependent_write_deltas(
    totals: DataFrame,
    interval_s: float,
    earlier: DataFrame | None = None,
    slice_polls: int = SLICE_POLLS,
) -> DataFrame:
    """Return one delta per table, poll and baseline that the total exceeds. ``totals`` is read twice.

    ``earlier`` is the history to resume from, optionally reduced by :func:`prune_history`, and must end before the
    first poll. ``slice_polls`` affects only partitioning, not the result.
    """
    if (
        not totals.groupBy("table_name")
        .count()
        .filter(F.col("count") > slice_polls)
        .isEmpty()
    ):
        return _fold_in_slices(totals, earlier, interval_s, slice_polls).drop("slice")
    single_slice = {"slice": F.lit(0).cast(LONG)}
    return _fold_polls(
        totals.withColumns(single_slice),
        earlier and earlier.withColumns(single_slice),
        interval_s,
    ).drop("slice")
