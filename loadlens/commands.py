"""CLI commands that run the jobs on exports and raw file folders, sharing results through a tracking store."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadlens.functions.markup import describe_documents
from loadlens.jobs import funnel as funnel_jobs
from loadlens.jobs import ingest as ingest_jobs
from loadlens.jobs import study
from loadlens.jobs import traces as trace_jobs
from loadlens.jobs import usage as usage_jobs
from loadlens.operators.candidates import get_unqualified_names
from loadlens.operators.finalists import FINALIST_PERCENT
from loadlens.operators.repetition import compute_request_repetition
from loadlens.operators.request_logs import extract_requests
from loadlens.operators.scoring import (
    EQUAL_WEIGHTS,
    SHORTLIST_PERCENT,
    score_procedures,
)
from loadlens.operators.usage import POLL_INTERVAL_S, get_watched_indexes
from loadlens.plans.attributes import extract_leaf_attributes
from loadlens.plans.costs import extract_leaf_operators
from loadlens.queries import (
    dependencies,
    documents,
    funnel,
    health,
    predictions,
    steps,
    streams,
    traces,
    usage,
)
from loadlens.queries.workload import DEFAULT_SCOPE, Scope
from loadlens.settings import FINALIST, MEASURED, SHORTLISTED, PeakHours, Weights
from loadlens.sources.export import Export
from loadlens.sources.files import stream_file_listing, list_files
from loadlens.sources.folders import (
    REQUEST_LOG_PATTERN,
    scan_procedure_sources,
    scan_xml_documents,
)
from loadlens.sources.landed import stream_table
from loadlens.storage.tracking import TrackingStore
from loadlens.streaming import memory as memory_streams
from loadlens.streaming import procedures as procedure_streams
from loadlens.streaming import traces as trace_streams
from loadlens.streaming import usage as usage_streams
from loadlens.streaming.funnel import stream_live_funnel
from loadlens.streaming.lag import stream_delivery_lag

QUERIES = {
    name: function
    for module in (
        funnel,
        usage,
        health,
        traces,
        documents,
        dependencies,
        predictions,
        streams,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a CLI command."""
    COMMANDS.append(function)
    return function


def _get_tracked_indexes(export: Export) -> DataFrame:
    return get_watched_indexes(export.objects, export.partitions, export.tracked_tables)


def _get_dependent_indexes(store: TrackingStore, export: Export) -> DataFrame:
    return get_watched_indexes(
        export.objects,
        export.partitions,
        store["dependent_tables"].read(),
        user_tables_only=False,
    )


def _read_landing_stream(store: TrackingStore, landing: str, table: str) -> DataFrame:
    return stream_table(store.spark, f"{landing}/{table}", table)


@command
def query(
    export: Export,
    name: str,
    database: str = DEFAULT_SCOPE.database,
    server: str = DEFAULT_SCOPE.server,
    peak_hours: PeakHours = DEFAULT_SCOPE.peak_hours,
    interval: float = DEFAULT_SCOPE.interval_s,
) -> DataFrame:
    """Run a predefined query against an export."""
    return QUERIES[name](
        export.spark, export.folder, Scope(database, server, peak_hours, interval)
    )


@command
def show(store: TrackingStore, table: str) -> DataFrame:
    """Read a tracking table."""
    return store[table].read()


@command
def ingest(store: TrackingStore, export: Export, kind: str, database: str) -> DataFrame:
    """Ingest one kind of raw counter snapshots into a cleaned history table."""
    return ingest_jobs.ingest_telemetry(
        store, export.path_of(f"{kind}_snapshots"), kind, database=database
    )


@command
def screen(spark: SparkSession, folder: str, name_list: str) -> DataFrame:
    """List the read-only procedures in a source folder."""
    return funnel_jobs.screen_source_folder(spark, folder, name_list)


@command
def load_candidates(store: TrackingStore, name_list: str, stage: int) -> DataFrame:
    """Replace one stage's candidates with a list of names, and report which were kept, added and removed."""
    return funnel_jobs.reload_candidate_list(store, name_list, stage)


@command
def collect(
    store: TrackingStore, export: Export, database: str, peak_hours: PeakHours
) -> DataFrame:
    """Merge the stage-1 candidates' snapshots into their statistics."""
    inputs = export.procedure_snapshots, export.objects, store.stage(MEASURED)
    return funnel_jobs.collect_procedure_stats(
        store, *inputs, database=database, peak_hours=peak_hours
    )


@command
def select(
    store: TrackingStore,
    export: Export,
    weights: Weights = EQUAL_WEIGHTS,
    percent: float = SHORTLIST_PERCENT,
) -> DataFrame:
    """Promote the most expensive measured procedures to stage 2 and track the tables they depend on."""
    inputs = (
        funnel_jobs.read_candidate_stats(store),
        export.objects,
        export.dependencies,
    )
    return funnel_jobs.select_costliest_procedures(store, *inputs, weights, percent)


@command
def run_funnel(
    store: TrackingStore,
    export: Export,
    database: str,
    peak_hours: PeakHours,
    folder: str | None = None,
) -> DataFrame:
    """Run the screen, collect and select steps on a source folder or the export's source files."""
    sources = scan_procedure_sources(store.spark, folder) if folder else export.sources
    inputs = sources, export.procedure_snapshots, export.objects, export.dependencies
    return funnel_jobs.run_tuning_funnel(
        store, *inputs, database=database, peak_hours=peak_hours
    ).orderBy("score_rank")


@command
def choose_finalists(
    store: TrackingStore,
    export: Export,
    database: str,
    interval: float = POLL_INTERVAL_S,
    percent: float = FINALIST_PERCENT,
) -> DataFrame:
    """Count writes to the stage-2 procedures' tables and promote the best caching candidates to stage 3."""
    inputs = export.index_snapshots, export.objects, export.partitions
    funnel_jobs.update_write_exposure(
        store, *inputs, database=database, interval_s=interval
    )
    scores = score_procedures(funnel_jobs.read_candidate_stats(store))
    return funnel_jobs.select_finalists(
        store, store.stage(SHORTLISTED), scores, percent
    )


@command
def run_study(
    store: TrackingStore,
    export: Export,
    database: str,
    peak_hours: PeakHours,
    interval: float = POLL_INTERVAL_S,
) -> DataFrame:
    """Run all three stages, save the finalists' trace and requests, and count repeated requests."""
    finalists = study.run_caching_study(
        store, export, database=database, peak_hours=peak_hours, interval_s=interval
    )
    return finalists.orderBy("finalist_rank")


@command
def tuning_effect(export: Export, database: str, release: datetime) -> DataFrame:
    """Compare each procedure's calls before and after a release."""
    return traces.measure_tuning_effect(
        export.spark, export.folder, Scope(database), release
    )


@command
def track_usage(
    store: TrackingStore,
    export: Export,
    database: str,
    interval: float = POLL_INTERVAL_S,
) -> DataFrame:
    """Incrementally update the read and write history of the tracked tables."""
    inputs = export.index_snapshots, _get_tracked_indexes(export)
    return usage_jobs.capture_table_usage(
        store, *inputs, database=database, interval_s=interval
    )


@command
def backfill_usage(
    store: TrackingStore,
    export: Export,
    database: str,
    since: date,
    interval: float = POLL_INTERVAL_S,
) -> DataFrame:
    """Backfill table usage history from an export that contains every poll since a date, including late arrivals."""
    inputs = export.index_snapshots, _get_tracked_indexes(export)
    return usage_jobs.backfill_usage(
        store, *inputs, database=database, interval_s=interval, since=since
    )


@command
def track_dependent_writes(
    store: TrackingStore, export: Export, database: str, interval: float
) -> DataFrame:
    """Incrementally update the write history of the shortlisted procedures' tables."""
    inputs = export.index_snapshots, _get_dependent_indexes(store, export)
    return usage_jobs.track_dependent_writes(
        store, *inputs, database=database, interval_s=interval
    )


@command
def track_memory(store: TrackingStore, export: Export, database: str) -> DataFrame:
    """Record page life expectancy and statistics for all procedures. Use a separate store from the funnel's."""
    funnel_jobs.collect_all_procedure_stats(
        store, export.procedure_snapshots, export.objects, database=database
    )
    return ingest_jobs.track_page_life(store, export.counter_snapshots)


@command
def capture_trace(store: TrackingStore, export: Export, database: str) -> DataFrame:
    """Save the trace events of the stage-3 finalists."""
    return trace_jobs.capture_finalist_trace(
        store, export.trace_events, store.stage(FINALIST), database=database
    )


@command
def export_requests(store: TrackingStore, folder: str) -> DataFrame:
    """Export the saved trace to a folder of request logs and count the requests per file."""
    trace_jobs.export_request_logs(store["finalist_trace"].read(), folder)
    return (
        extract_requests(list_files(store.spark, folder)).groupBy("file_name").count()
    )


@command
def count_requests(
    spark: SparkSession, folder: str, procedures: Sequence[str]
) -> DataFrame:
    """Count total and distinct requests for the given procedures in a folder of request logs."""
    names = get_unqualified_names(
        spark.createDataFrame([(name,) for name in procedures], "procedure_name string")
    )
    return compute_request_repetition(
        extract_requests(list_files(spark, folder, REQUEST_LOG_PATTERN)), names
    )


@command
def plan_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """List the leaf operators of each execution plan in a folder, in ascending order of cost."""
    return extract_leaf_operators(scan_xml_documents(spark, folder)).orderBy(
        "file_name", "cost_rank"
    )


@command
def plan_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """List every attribute of the leaf operators in a folder of execution plans."""
    return extract_leaf_attributes(list_files(spark, folder))


@command
def malformed_xml(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's malformed XML files, which the other commands skip, with their parse errors."""
    parsed_df = describe_documents(list_files(spark, folder))
    return parsed_df.filter("NOT well_formed").select("file_name", "xml_error")


@command
def nested_objects(
    export: Export, procedures: Sequence[str] | None = None
) -> DataFrame:
    """List the tables and views three or more dependency levels below the given procedures (default: all)."""
    return dependencies.detect_nested_objects(
        export.spark, export.folder, roots=procedures
    )


@command
def stream_stats(
    store: TrackingStore,
    export: Export,
    landing: str,
    database: str,
    peak_hours: PeakHours,
    interval: float = procedure_streams.POLL_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Continuously update the stage-1 candidates' statistics."""
    inputs = (
        _read_landing_stream(store, landing, "procedure_snapshots"),
        export.objects,
        store.stage(MEASURED),
    )
    return procedure_streams.stream_procedure_stats(
        store,
        *inputs,
        database=database,
        peak_hours=peak_hours,
        interval_s=interval,
        drain=drain,
    )


@command
def stream_shortlist(
    store: TrackingStore,
    export: Export,
    landing: str,
    database: str,
    peak_hours: PeakHours,
    interval: float = procedure_streams.POLL_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Continuously update the stage-1 candidates' statistics and the stage-2 shortlist."""
    inputs = (
        _read_landing_stream(store, landing, "procedure_snapshots"),
        export.objects,
        store.stage(MEASURED),
    )
    return procedure_streams.stream_shortlist(
        store,
        *inputs,
        database=database,
        peak_hours=peak_hours,
        interval_s=interval,
        drain=drain,
    )


@command
def stream_funnel(
    store: TrackingStore,
    export: Export,
    landing: str,
    database: str,
    peak_hours: PeakHours,
    interval: float = POLL_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Collect statistics, select stage 2 each midnight and track writes to its tables, picking up list changes."""
    polls = _read_landing_stream(
        store, landing, "procedure_snapshots"
    ), _read_landing_stream(store, landing, "index_snapshots")
    return stream_live_funnel(
        store,
        *polls,
        export,
        database=database,
        peak_hours=peak_hours,
        interval_s=interval,
        drain=drain,
    )


@command
def stream_usage(
    store: TrackingStore,
    export: Export,
    landing: str,
    database: str,
    interval: float = POLL_INTERVAL_S,
    drain: bool = False,
) -> list[StreamingQuery]:
    """Stream the tracked tables' reads and writes, quarantining late polls and recording delivery lag."""
    polls = _read_landing_stream(store, landing, "index_snapshots")
    options = {"database": database, "drain": drain}
    indexes = _get_tracked_indexes(export)
    return [
        usage_streams.stream_usage_with_late_polls(
            store, polls, indexes, interval_s=interval, **options
        ),
        stream_delivery_lag(store, polls, **options),
    ]


@command
def stream_dependent_writes(
    store: TrackingStore,
    export: Export,
    landing: str,
    database: str,
    interval: float,
    drain: bool = False,
) -> StreamingQuery:
    """Stream write activity for the shortlisted procedures' tables."""
    inputs = _read_landing_stream(
        store, landing, "index_snapshots"
    ), _get_dependent_indexes(store, export)
    return usage_streams.stream_dependent_writes(
        store, *inputs, database=database, interval_s=interval, drain=drain
    )


@command
def stream_memory(
    store: TrackingStore,
    export: Export,
    landing: str,
    database: str,
    interval: float = memory_streams.POLL_INTERVAL_S,
    drain: bool = False,
) -> list[StreamingQuery]:
    """Run the memory monitoring and alerting streams. Use a separate store from the funnel's."""
    counters = _read_landing_stream(store, landing, "counter_snapshots")
    polls = _read_landing_stream(store, landing, "procedure_snapshots")
    options = {"interval_s": interval, "drain": drain}
    return [
        *memory_streams.stream_page_life(
            store, counters, polls, export.objects, database=database, **options
        ),
        memory_streams.stream_page_life_alerts(store, counters, **options),
    ]


@command
def stream_trace(
    store: TrackingStore, landing: str, database: str, drain: bool = False
) -> list[StreamingQuery]:
    """Save the finalists' events from a live trace and count all calls in five-minute windows."""
    events = _read_landing_stream(store, landing, "trace_events")
    return [
        trace_streams.stream_finalist_trace(
            store, events, store.stage(FINALIST), database=database, drain=drain
        ),
        trace_streams.stream_call_windows(
            store, events, database=database, drain=drain
        ),
    ]


@command
def stream_requests(
    store: TrackingStore, folder: str, drain: bool = False
) -> StreamingQuery:
    """Continuously update the finalists' request counts as logs are moved into a folder."""
    logs = stream_file_listing(store.spark, folder, REQUEST_LOG_PATTERN)
    names = get_unqualified_names(store.stage(FINALIST))
    return trace_streams.stream_request_repetition(store, logs, names, drain=drain)
