"""Run the caching study end to end, without a manually maintained candidate list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.jobs import funnel
from loadlens.jobs.traces import export_request_logs, export_trace
from loadlens.operators.candidates import get_unqualified_names
from loadlens.operators.repetition import compute_request_repetition
from loadlens.operators.request_logs import extract_requests
from loadlens.operators.scoring import score_procedures
from loadlens.operators.traces import filter_trace_events, build_finalist_finder
from loadlens.operators.usage import POLL_INTERVAL_S
from loadlens.schemas import PROCEDURE_KEY
from loadlens.settings import SHORTLISTED, PeakHours
from loadlens.sources.export import Export
from loadlens.sources.files import list_files
from loadlens.sources.landed import filter_by_database
from loadlens.storage.scratch import keeps_only_result, materialize
from loadlens.storage.tracking import TrackingStore


@keeps_only_result
def run_caching_study(
    store: TrackingStore,
    export: Export,
    *,
    database: str,
    peak_hours: PeakHours,
    interval_s: float = POLL_INTERVAL_S,
) -> DataFrame:
    """Overwrite all three stages and return each finalist with its score, writes, traced events and repeated requests.

    The finalists' trace is written to the store's ``study_trace`` as plain Parquet, and their requests to
    ``study_logs``. Both are overwritten on each run.
    """
    funnel_inputs = (
        export.sources,
        export.procedure_snapshots,
        export.objects,
        export.dependencies,
    )
    funnel.run_tuning_funnel(
        store, *funnel_inputs, database=database, peak_hours=peak_hours
    )
    exposure_inputs = export.index_snapshots, export.objects, export.partitions
    funnel.update_write_exposure(
        store, *exposure_inputs, database=database, interval_s=interval_s
    )
    scores = score_procedures(funnel.read_candidate_stats(store))
    finalists = materialize(
        funnel.select_finalists(store, store.stage(SHORTLISTED), scores)
    )

    finder = build_finalist_finder(finalists)
    log_dir = (store.root / "study_logs").path
    trace = materialize(
        filter_trace_events(filter_by_database(export.trace_events, database), finder)
    )
    export_trace(trace, (store.root / "study_trace").path)
    export_request_logs(trace, log_dir)

    object_counts = trace.groupBy(F.lower("object_name").alias("object_name")).count()
    event_counts = (
        finder.each_match(object_counts, "object_name")
        .groupBy("name")
        .agg(F.sum("count").alias("traced_events"))
    )
    request_stats = compute_request_repetition(
        extract_requests(list_files(store.spark, log_dir)),
        get_unqualified_names(finalists),
    )
    count_columns = ["traced_events", "total_requests", "unique_requests"]
    repeat_share = F.try_divide(
        F.col("total_requests") - F.col("unique_requests"), "total_requests"
    )
    return (
        finalists.join(event_counts, F.lower("procedure_name") == F.col("name"), "left")
        .join(request_stats, "procedure_name", "left")
        .fillna(0, count_columns)
        .select(
            *PROCEDURE_KEY,
            "finalist_rank",
            "objective_value",
            "table_writes",
            *count_columns,
        )
        .withColumn("repeat_share", repeat_share)
    )
