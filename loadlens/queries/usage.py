"""Queries for the size and read/write activity of monitored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.jobs import usage as jobs
from loadlens.operators import usage_reports
from loadlens.operators.catalog import build_row_count_report
from loadlens.operators.polls import (
    find_late_polls,
    get_poll_arrivals,
    split_at_last_day,
)
from loadlens.operators.usage import USAGE_KEY, get_end_of_day_readings
from loadlens.queries.workload import DEFAULT_SCOPE, Scope, Workload
from loadlens.settings import READ, WRITE
from loadlens.storage.scratch import materialize
from loadlens.storage.tracking import TrackingStore


def _run_usage_capture_job(
    workload: Workload,
    store: TrackingStore,
    polls: DataFrame,
    actions: Sequence[int] = (READ, WRITE),
) -> DataFrame:
    scope = workload.scope
    return jobs.capture_table_usage(
        store,
        polls,
        workload.tracked_indexes,
        database=scope.database,
        interval_s=scope.interval_s,
        actions=actions,
    )


def capture_table_reads(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Store and return the read history of each tracked table."""
    workload = Workload(spark, folder, scope)
    return _run_usage_capture_job(
        workload, TrackingStore.temporary(spark), workload.index_snapshots, [READ]
    )


def capture_table_writes(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Store and return the write history of each tracked table."""
    workload = Workload(spark, folder, scope)
    return _run_usage_capture_job(
        workload, TrackingStore.temporary(spark), workload.index_snapshots, [WRITE]
    )


def resume_usage_history(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Store usage history for earlier days, then load the last day incrementally and flag new rows as ``appended``."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    earlier_polls, last_day_polls = split_at_last_day(workload.index_snapshots)
    join_keys = [*USAGE_KEY, "poll_ts"]
    existing = _run_usage_capture_job(workload, store, earlier_polls).select(
        *join_keys, F.lit(False).alias("appended")
    )
    return (
        _run_usage_capture_job(workload, store, last_day_polls)
        .join(existing, join_keys, "left")
        .fillna({"appended": True})
    )


def backfill_late_polls(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the usage history without late-arriving polls, then backfill them and return the changes."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    polls = workload.index_snapshots
    late_polls = materialize(find_late_polls(get_poll_arrivals(polls)))
    _run_usage_capture_job(
        workload, store, polls.join(late_polls, "poll_ts", "left_anti")
    )
    return jobs.backfill_usage(
        store,
        polls,
        workload.tracked_indexes,
        database=scope.database,
        interval_s=scope.interval_s,
        late=late_polls,
    )


def track_dependent_writes(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Store and return the write history of the tables that the stage-2 candidates depend on."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    inputs = workload.index_snapshots, workload.dependent_indexes
    return jobs.track_dependent_writes(
        store, *inputs, database=scope.database, interval_s=scope.interval_s
    )


def prior_table_readings(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each tracked table's end-of-day read and write totals for every polled day."""
    workload = Workload(spark, folder, scope)
    return get_end_of_day_readings(workload.usage_history(), workload.index_snapshots)


def tracked_table_row_counts(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the tracked tables' row counts in ascending order."""
    workload = Workload(spark, folder, scope)
    return build_row_count_report(
        workload.objects, workload.partitions, workload.tracked_tables
    )


def table_read_write_profile(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report each tracked table's size, reads and writes, to identify read-heavy tables."""
    workload = Workload(spark, folder, scope)
    return usage_reports.build_read_write_profile(
        workload.usage_history(),
        workload.objects,
        workload.partitions,
        workload.tracked_tables,
    )


def table_usage_rollup(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Roll up reads and writes by hour and day, per tracked table and overall."""
    return usage_reports.build_usage_rollup(
        Workload(spark, folder, scope).usage_history()
    )


def index_usefulness(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum each index's reads and updates across counter resets, to identify indexes that are updated but never read."""
    workload = Workload(spark, folder, scope)
    return usage_reports.classify_index_usage(
        workload.index_polls(), workload.objects, workload.partitions
    )
