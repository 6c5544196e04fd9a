"""Analyses of completed calls in a trace: query templates, duration outliers and cacheable repeat calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.ranking import exact_median
from loadlens.distributed.timeline import Timeline, highest
from loadlens.functions.clock import MINUTE, period_start
from loadlens.functions.numbers import or_zero, sum_or_zero
from loadlens.functions.text import fingerprint, mask_arguments
from loadlens.operators.traces import BATCH_COMPLETED, CALL_COMPLETED
from loadlens.storage.scratch import keeps_only_result, materialize

CALL_WINDOW_S = 5 * MINUTE

# Calls are much more frequent than polls, so their timelines use smaller time slices.
CALL_SLICE_S = 10 * MINUTE


def filter_completion_events(
    events: DataFrame,
    required_cols: Sequence[str],
    event_classes: Sequence[int] = (CALL_COMPLETED,),
) -> DataFrame:
    """Filter to completion events with no nulls in ``required_cols``. Keeps duplicates and supports streaming input."""
    events = events.filter(F.col("event_class").isin(*event_classes))
    for column in required_cols:
        events = events.filter(F.isnotnull(column))
    return events


def get_completed_calls(
    events: DataFrame, required_cols: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated calls, selecting only ``event_id`` and the given columns to keep the shuffle small."""
    return (
        filter_completion_events(events, required_cols)
        .select("event_id", *required_cols, *also)
        .distinct()
    )


def fingerprint_calls(events: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated calls that have an ``object_id``, with a case-insensitive text fingerprint as ``text_id``."""
    text_id = fingerprint(F.lower("text_data")).alias("text_id")
    calls = filter_completion_events(events, ["object_id", "text_data"])
    return calls.select("event_id", "event_ts", "object_id", text_id, *also).distinct()


def call_timeline(*keys: str) -> Timeline:
    """Build a timeline partitioned by ``keys`` and ordered by event time, with the event id as tiebreaker."""
    return Timeline.by_time(keys, "event_ts", "event_id", slice_seconds=CALL_SLICE_S)


def get_calls_with_previous_ts(events: DataFrame) -> DataFrame:
    """Return each call's duration and ``previous_ts``, the time of the previous call with the same object and text."""
    calls = materialize(fingerprint_calls(events, also=["duration_us"]))
    return (
        call_timeline("object_id", "text_id")
        .before(calls, previous_ts=highest("event_ts"))
        .drop("text_id")
    )


def aggregate_call_templates(events: DataFrame) -> DataFrame:
    """Aggregate calls and batches by template (text with arguments masked). Each distinct text is masked only once."""
    return (
        filter_completion_events(
            events, ["text_data"], [CALL_COMPLETED, BATCH_COMPLETED]
        )
        .select(
            "event_id",
            F.lower("text_data").alias("text"),
            "duration_us",
            "logical_reads",
        )
        .distinct()
        .groupBy("text")
        .agg(
            F.count("*").alias("calls"),
            F.sum("duration_us").alias("duration"),
            F.sum("logical_reads").alias("reads"),
        )
        .groupBy(mask_arguments("text").alias("template"))
        .agg(
            F.sum("calls").alias("calls"),
            F.count("*").alias("distinct_texts"),
            sum_or_zero("duration").alias("total_duration_us"),
            sum_or_zero("reads").alias("total_logical_reads"),
        )
    )


def call_windows(calls: DataFrame, window_s: int = CALL_WINDOW_S) -> DataFrame:
    """Aggregate the count and duration of already deduplicated ``calls`` per procedure and event-time window."""
    return calls.groupBy(
        "object_id", period_start("event_ts", window_s).alias("window_start")
    ).agg(
        F.count("*").alias("calls"),
        sum_or_zero("duration_us").alias("total_duration_us"),
        F.max("duration_us").alias("max_duration_us"),
    )


@keeps_only_result
def slow_outliers(
    events: DataFrame, deviations: float = 10, min_calls: int = 20
) -> DataFrame:
    """Return calls more than ``deviations`` median absolute deviations (MADs) slower than their procedure's median."""
    calls = materialize(get_completed_calls(events, ["object_id", "duration_us"]))
    medians = materialize(
        exact_median(calls, "object_id", "duration_us")
        .filter(F.col("group_size") >= min_calls)
        .select("object_id", F.col("median").alias("median_us"))
    )
    excess_us = F.col("duration_us") - F.col("median_us")
    abs_deviations = materialize(
        calls.join(medians, "object_id").select(
            "object_id", F.abs(excess_us).alias("distance")
        )
    )
    baselines = materialize(
        exact_median(abs_deviations, "object_id", "distance")
        .filter(F.col("median") > 0)
        .select("object_id", F.col("median").alias("mad_us"))
        .join(medians, "object_id")
    )
    return (
        calls.join(baselines, "object_id")
        .filter(excess_us > deviations * F.col("mad_us"))
        .select("event_id", "object_id", "duration_us", "median_us", "mad_us")
    )


def _find_repeats_after_write(
    repeats: DataFrame, writes: DataFrame, uses: DataFrame
) -> DataFrame:
    """Return repeat calls where one of the procedure's tables has been written to since ``previous_ts``.

    This is an as-of join: repeats and writes are unioned under a shared partition key (the lane columns), and each
    repeat looks up the latest preceding write. For each table dependency, the smaller side is replicated: the table's
    writes to the procedure's partition, or the procedure's repeats to the table's. This avoids row explosion from
    a write-heavy table that all procedures use, or from a frequently called procedure with many tables.
    """
    replicate_writes = F.col("writes") <= F.col("repeats")
    partition_map = materialize(
        uses.join(
            repeats.groupBy("object_id").agg(F.count("*").alias("repeats")), "object_id"
        )
        .join(writes.groupBy("table_id").agg(F.count("*").alias("writes")), "table_id")
        .select(
            "object_id",
            "table_id",
            replicate_writes.alias("is_procedure_lane"),
            F.when(replicate_writes, F.col("object_id"))
            .otherwise(F.col("table_id"))
            .alias("lane_id"),
        )
    )
    partition_cols = ["is_procedure_lane", "lane_id"]
    keyed_writes = writes.join(
        partition_map.drop("object_id").distinct(), "table_id"
    ).select(*partition_cols, "event_ts")
    keyed_repeats = repeats.join(partition_map.drop("table_id").distinct(), "object_id")
    # Writes have a null event id, so they sort before calls with the same timestamp.
    combined = keyed_repeats.unionByName(keyed_writes, allowMissingColumns=True)
    return (
        call_timeline(*partition_cols)
        .before(
            combined,
            last_write_ts=highest(F.when(F.isnull("event_id"), F.col("event_ts"))),
        )
        .filter(F.col("last_write_ts") >= F.col("previous_ts"))
        .select("event_id", "object_id", "duration_us")
        .distinct()
    )


@keeps_only_result
def repeats_between_writes(
    events: DataFrame, index_snapshots: DataFrame, uses: DataFrame
) -> DataFrame:
    """Return per-procedure counts of calls, exact repeats and cacheable repeats, and the time a cache would have saved.

    ``uses`` is the output of :func:`~loadlens.operators.catalog.get_table_dependencies`. A write to any of a
    procedure's tables invalidates its simulated cache.
    """
    calls = materialize(get_calls_with_previous_ts(events))
    writes = materialize(
        index_snapshots.filter(F.isnotnull("last_user_update"))
        .select(
            F.col("object_id").alias("table_id"),
            F.col("last_user_update").alias("event_ts"),
        )
        .distinct()
    )
    is_repeat = F.isnotnull("previous_ts")
    stale_totals = (
        _find_repeats_after_write(calls.filter(is_repeat), writes, uses)
        .groupBy("object_id")
        .agg(
            F.count("*").alias("stale_repeats"), F.sum("duration_us").alias("stale_us")
        )
    )
    return (
        calls.groupBy("object_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_repeat).alias("repeats"),
            sum_or_zero(F.when(is_repeat, F.col("duration_us"))).alias("repeated_us"),
        )
        .join(stale_totals, "object_id", "left")
        .select(
            "object_id",
            "calls",
            "repeats",
            (F.col("repeats") - or_zero("stale_repeats")).alias("reusable_repeats"),
            (F.col("repeated_us") - or_zero("stale_us")).alias("reusable_duration_us"),
        )
    )
