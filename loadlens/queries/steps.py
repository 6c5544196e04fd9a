"""Queries that run individual job steps on a full export, for debugging unexpected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions.clock import add_seconds
from loadlens.jobs import funnel as funnel_jobs
from loadlens.operators import (
    candidates,
    dependent_writes,
    epochs,
    memory,
    scoring,
    screening,
    traces,
    usage,
)
from loadlens.operators.polls import split_at_last_day
from loadlens.queries.workload import DEFAULT_SCOPE, Scope, Workload
from loadlens.settings import MEASURED, SHORTLISTED
from loadlens.sources.folders import scan_name_list
from loadlens.storage.scratch import materialize, allocate_scratch_folder
from loadlens.storage.tracking import TrackingStore


def screen_read_only(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the source files that pass the read-only check, regardless of file name."""
    return screening.screen_read_only(Workload(spark, folder, scope).sources).drop(
        "body"
    )


def exclude_by_name(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the source files that pass the file name filter, regardless of content."""
    return screening.exclude_by_name(Workload(spark, folder, scope).sources).drop(
        "body"
    )


def screened_name_list(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Write the screened name list and read its lines back as the next step would."""
    path = allocate_scratch_folder(spark, "names").path
    funnel_jobs.screen_sources(Workload(spark, folder, scope).sources, path)
    return scan_name_list(spark, path)


def parse_candidates(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Parse candidates from the manually maintained lists without storing them."""
    return candidates.parse_candidates(
        Workload(spark, folder, scope).candidate_lines
    ).drop("objective_value")


def candidates_after_selection(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the candidates table after replacing the manual stage-2 list with the computed shortlist."""
    workload = Workload(spark, folder, scope)
    store = TrackingStore.temporary(spark)
    funnel_jobs.load_candidate_stages(store, workload.candidate_lines)
    funnel_jobs.replace_shortlist(store, workload.procedure_stats())
    return store["candidates"].read()


def resolve_procedures(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the stage-1 candidates' cached plans per poll, with procedure names resolved."""
    workload = Workload(spark, folder, scope)
    return epochs.resolve_procedures(
        workload.procedure_polls(), workload.objects, workload.listed(MEASURED)
    )


def procedure_snapshot_totals(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum the counters across plans for each candidate and poll."""
    return epochs.aggregate_procedure_snapshots(
        resolve_procedures(spark, folder, scope)
    )


def flag_peak_hours(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the procedure snapshot totals, flagging polls that recorded an execution during peak hours."""
    return epochs.flag_peak_hours(
        procedure_snapshot_totals(spark, folder, scope), scope.peak_hours
    )


def _collect_epochs_split_at_last_day(workload: Workload) -> list[DataFrame]:
    return [
        epochs.collect_procedure_stats(
            polls,
            workload.objects,
            workload.listed(MEASURED),
            workload.scope.peak_hours,
        )
        for polls in split_at_last_day(workload.procedure_polls())
    ]


def new_cache_epochs(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the cache epochs that first appear in the last day's polls."""
    existing_epochs, incoming_epochs = _collect_epochs_split_at_last_day(
        Workload(spark, folder, scope)
    )
    return epochs.find_new_cache_epochs(incoming_epochs, existing_epochs)


def refresh_cache_epochs(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the cache epochs from earlier days, updated with the last day's polls."""
    existing_epochs, incoming_epochs = _collect_epochs_split_at_last_day(
        Workload(spark, folder, scope)
    )
    return epochs.refresh_cache_epochs(existing_epochs, incoming_epochs)


def eligible_epochs(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the cache epochs that are eligible for scoring."""
    return scoring.filter_eligible_epochs(
        Workload(spark, folder, scope).procedure_stats()
    )


def procedure_totals(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each candidate's totals across its eligible epochs."""
    return scoring.compute_procedure_totals(eligible_epochs(spark, folder, scope))


def procedure_rates(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each candidate's costs per call and calls per minute."""
    return scoring.compute_procedure_rates(procedure_totals(spark, folder, scope))


def normalize_costs(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the procedure rates with the three cost metrics normalized to [0, 1]."""
    return scoring.normalize_costs(procedure_rates(spark, folder, scope))


def top_percent_candidates(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Select and rank the top 10% of candidates by score without storing them."""
    return scoring.select_top_percent_candidates(
        scoring.score_procedures(Workload(spark, folder, scope).procedure_stats())
    )


def dependent_tables(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the stage-2 candidates' table dependencies without storing them."""
    return Workload(spark, folder, scope).tables_of_stage(SHORTLISTED)


def resolve_index_usage(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the raw index snapshots for the tracked tables, with table names resolved."""
    return Workload(spark, folder, scope).tracked_usage()


def table_read_totals(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum reads per tracked table and poll across indexes with a recent seek."""
    return usage.compute_table_read_totals(
        resolve_index_usage(spark, folder, scope), scope.interval_s
    )


def table_write_totals(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum writes per tracked table and poll across indexes with a recent update."""
    return usage.compute_table_write_totals(
        resolve_index_usage(spark, folder, scope), scope.interval_s
    )


def read_deltas(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute deltas of the read totals without storing them."""
    return usage.compute_read_deltas(
        resolve_index_usage(spark, folder, scope), scope.interval_s
    )


def write_deltas(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute deltas of the write totals without storing them."""
    return usage.compute_write_deltas(
        resolve_index_usage(spark, folder, scope), scope.interval_s
    )


def usage_history(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the combined history of read and write deltas."""
    return Workload(spark, folder, scope).usage_history()


def prior_reading(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each table's totals as of one interval before the last poll."""
    workload = Workload(spark, folder, scope)
    last_poll_ts = workload.index_polls().agg(F.max("poll_ts")).scalar()
    return usage.get_prior_reading(
        workload.usage_history(), add_seconds(last_poll_ts, -scope.interval_s)
    )


def dependent_write_totals(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sum writes per dependent table and poll across indexes with a recent seek."""
    workload = Workload(spark, folder, scope)
    index_usage = usage.resolve_index_usage(
        workload.index_polls(), workload.dependent_indexes
    )
    return dependent_writes.dependent_write_totals(index_usage, scope.interval_s)


def dependent_write_deltas(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute deltas of the dependent tables' write totals without storing them."""
    totals = materialize(dependent_write_totals(spark, folder, scope))
    return dependent_writes.compute_dependent_write_deltas(totals, scope.interval_s)


def sample_page_life(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the page life expectancy samples with their source counter names."""
    return memory.sample_page_life(Workload(spark, folder, scope).counter_snapshots)


def filter_trace_events(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the finalists' replayable trace events without storing them."""
    workload = Workload(spark, folder, scope)
    return traces.filter_trace_events(
        workload.events(), traces.build_finalist_finder(workload.finalist_names())
    )
