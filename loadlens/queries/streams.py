"""Queries that replay an export through the streaming jobs and return each job's final stored output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadlens.jobs.funnel import load_candidate_stages
from loadlens.operators.memory import SAMPLE_COLUMNS
from loadlens.operators.traces import REPLAY_COLUMNS
from loadlens.queries.workload import DEFAULT_SCOPE, Scope, Workload
from loadlens.schemas import PROCEDURE_KEY
from loadlens.settings import MEASURED, SHORTLISTED
from loadlens.storage.scratch import materialize
from loadlens.storage.tracking import TrackingStore
from loadlens.streaming import funnel, lag, memory, procedures, traces, usage
from loadlens.streaming.replay import TableReplay, run_replays


def stream_procedure_stats(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Update the stage-1 candidates' cache epochs as polls arrive."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    polls = TableReplay.polls_as_they_arrived(
        workload.procedure_snapshots, "procedure_snapshots"
    )
    job = partial(
        procedures.stream_procedure_stats,
        store,
        polls.stream,
        workload.objects,
        workload.listed(MEASURED),
    )
    run_replays(
        lambda: job(database=scope.database, peak_hours=scope.peak_hours, drain=True),
        polls,
    )
    return store["procedure_stats"].read()


def stream_costliest_procedures(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Recompute the stage-2 shortlist as polls arrive."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    polls = TableReplay.polls_as_they_arrived(
        workload.procedure_snapshots, "procedure_snapshots"
    )
    job = partial(
        procedures.stream_shortlist,
        store,
        polls.stream,
        workload.objects,
        workload.listed(MEASURED),
    )
    run_replays(
        lambda: job(database=scope.database, peak_hours=scope.peak_hours, drain=True),
        polls,
    )
    return store.stage(SHORTLISTED).select(
        *PROCEDURE_KEY, "stage", "objective_value", "objective_weight"
    )


def stream_table_usage(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Emit the tracked tables' read and write deltas from polls replayed in event-time order."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    polls = TableReplay.polls_in_order(workload.index_snapshots, "index_snapshots")
    job = partial(
        usage.stream_table_usage, store, polls.stream, workload.tracked_indexes
    )
    run_replays(
        lambda: job(database=scope.database, interval_s=scope.interval_s, drain=True),
        polls,
    )
    return store["usage_stats"].read()


def stream_usage_with_late_polls(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Emit the tracked tables' usage deltas from polls replayed in arrival order, quarantining out-of-order polls."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    polls = TableReplay.polls_as_they_arrived(
        workload.index_snapshots, "index_snapshots"
    )
    job = partial(
        usage.stream_usage_with_late_polls,
        store,
        polls.stream,
        workload.tracked_indexes,
    )
    run_replays(
        lambda: job(database=scope.database, interval_s=scope.interval_s, drain=True),
        polls,
    )
    return store["usage_stats"].read()


def stream_delivery_lag(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report hourly index snapshot arrivals: total count, count delayed by over a minute, and maximum lag."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    polls = TableReplay.rows_as_they_landed(workload.index_snapshots, "index_snapshots")
    run_replays(
        lambda: lag.stream_delivery_lag(
            store, polls.stream, database=scope.database, drain=True
        ),
        polls,
    )
    return store["delivery_lag"].read()


def stream_dependent_writes(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Emit write deltas for the stage-2 candidates' tables from polls replayed in event-time order."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    polls = TableReplay.polls_in_order(workload.index_snapshots, "index_snapshots")
    job = partial(
        usage.stream_dependent_writes, store, polls.stream, workload.dependent_indexes
    )
    run_replays(
        lambda: job(database=scope.database, interval_s=scope.interval_s, drain=True),
        polls,
    )
    return store["table_usage_stats"].read()


def stream_live_funnel(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Emit each table's write deltas, starting at the midnight a nightly selection first adds it to the watch list."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    load_candidate_stages(store, workload.candidate_lines.filter(f"stage = {MEASURED}"))
    polls = {
        "procedure_snapshots": workload.procedure_snapshots,
        "index_snapshots": workload.index_snapshots,
    }
    replays = TableReplay.polls_together(polls)
    job = partial(
        funnel.stream_live_funnel,
        store,
        *(replay.stream for replay in replays),
        workload,
        drain=True,
    )
    settings = {
        "database": scope.database,
        "peak_hours": scope.peak_hours,
        "interval_s": scope.interval_s,
    }
    run_replays(lambda: job(**settings), *replays)
    return (
        store["table_usage_stats"]
        .read()
        .join(store["watch_starts"].read(), "table_name")
    )


def stream_page_life(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sample page life expectancy with the memory monitor, which also tracks cache epochs for all procedures."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    counters = TableReplay.polls_as_they_arrived(
        workload.counter_snapshots, "counter_snapshots"
    )
    polls = TableReplay.polls_as_they_arrived(
        workload.procedure_snapshots, "procedure_snapshots"
    )
    job = partial(
        memory.stream_page_life, store, counters.stream, polls.stream, workload.objects
    )
    run_replays(lambda: job(database=scope.database, drain=True), counters, polls)
    return store["ple_tracking"].read().select(SAMPLE_COLUMNS)


def stream_page_life_alerts(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Emit an alert whenever a server's page life expectancy drops by more than half."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    counters = TableReplay.polls_in_order(
        workload.counter_snapshots, "counter_snapshots"
    )
    run_replays(
        lambda: memory.stream_page_life_alerts(store, counters.stream, drain=True),
        counters,
    )
    return store["page_life_alerts"].read()


def stream_finalist_trace(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Store the finalists' trace events as they arrive."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    events = TableReplay.rows_as_they_landed(
        workload.trace_events.select("landed_ts", *REPLAY_COLUMNS), "trace_events"
    )
    job = partial(
        traces.stream_finalist_trace, store, events.stream, workload.finalist_names()
    )
    run_replays(lambda: job(database=scope.database, drain=True), events)
    return store["finalist_trace"].read()


def stream_call_windows(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate call counts and durations per procedure in five-minute windows, updating them as late events arrive."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    columns = [
        "landed_ts",
        "database_name",
        "event_class",
        *store["counted_calls"].layout.schema.names,
    ]
    events = TableReplay.rows_as_they_landed(
        workload.trace_events.select(columns), "trace_events"
    )
    run_replays(
        lambda: traces.stream_call_windows(
            store, events.stream, database=scope.database, drain=True
        ),
        events,
    )
    return store["call_windows"].read()


def stream_request_repetition(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Update each finalist's total and distinct request counts as logs roll over."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    logs = TableReplay.request_logs(workload.request_files)
    names = materialize(workload.finalist_names())
    run_replays(
        lambda: traces.stream_request_repetition(store, logs.stream, names, drain=True),
        logs,
    )
    return store["request_counts"].read()
