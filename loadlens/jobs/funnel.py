"""Individual steps and the end-to-end job for the tuning funnel, which selects the procedures most worth caching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import epochs, finalists, scoring
from loadlens.operators.candidates import parse_candidates
from loadlens.operators.catalog import dependent_tables
from loadlens.operators.screening import surviving_sources
from loadlens.schemas import PROCEDURE_KEY
from loadlens.settings import (
    FINALIST,
    MEASURED,
    SHORTLISTED,
    PeakHours,
    Weights,
    require_parameters,
)
from loadlens.sources.folders import (
    scan_name_list,
    scan_procedure_sources,
    write_name_list,
)
from loadlens.sources.landed import filter_by_database
from loadlens.storage.scratch import materialize
from loadlens.storage.tracking import (
    TrackingStore,
    append_history,
    ensure_tracking_tables,
    replace_stage,
)


def screen_sources(sources: DataFrame, output_path: str) -> DataFrame:
    """Return the read-only procedure sources and overwrite the list at ``output_path`` with their names."""
    require_parameters(sources=sources, output_path=output_path)
    read_only = materialize(surviving_sources(sources))
    write_name_list(read_only, output_path)
    return read_only


def screen_source_folder(
    spark: SparkSession, source_folder: str, output_path: str
) -> DataFrame:
    """Run :func:`screen_sources` on the files in a folder (non-recursive)."""
    require_parameters(source_folder=source_folder, output_path=output_path)
    return screen_sources(scan_procedure_sources(spark, source_folder), output_path)


def load_candidate_list(store: TrackingStore, list_path: str, stage: int) -> DataFrame:
    """Overwrite a stage with the names in a text file or folder and return the candidates table."""
    require_parameters(list_path=list_path, stage=stage)
    candidates = parse_candidates(scan_name_list(store.spark, list_path), stage)
    ensure_tracking_tables(store)
    replace_stage(store, candidates, stage)
    return store["candidates"].read()


def reload_candidate_list(
    store: TrackingStore, list_path: str, stage: int
) -> DataFrame:
    """Rerun :func:`load_candidate_list` and return each name with its ``list_change``: kept, added or removed."""
    before = store.stage(stage).select(*PROCEDURE_KEY, F.lit(True).alias("was_listed"))
    after = load_candidate_list(store, list_path, stage).filter(F.col("stage") == stage)
    change = (
        F.when(F.isnull("was_listed"), "added")
        .when(F.isnull("stage"), "removed")
        .otherwise("kept")
    )
    return before.join(after, PROCEDURE_KEY, "full").select(
        *PROCEDURE_KEY, change.alias("list_change")
    )


def load_candidate_stages(store: TrackingStore, lines: DataFrame) -> DataFrame:
    """Overwrite every stage present in ``lines`` in a single write and return the candidates table."""
    ensure_tracking_tables(store)
    table = store["candidates"]
    table.replace(parse_candidates(lines), table.partitions_of(lines))
    return table.read()


def upsert_epochs(store: TrackingStore, updates: DataFrame) -> None:
    """Upsert epochs into ``procedure_stats``, rewriting only the affected cache date partitions.

    This invalidates the shortlist stream's aggregates of that table. The stream rebuilds them on its next run.
    """
    store["daily_epoch_totals"].clear()
    store["procedure_stats"].upsert(updates, epochs.merge_cache_epochs)


def collect_procedure_stats(
    store: TrackingStore,
    snapshots: DataFrame,
    objects: DataFrame,
    candidates: DataFrame,
    *,
    database: str,
    peak_hours: PeakHours,
) -> DataFrame:
    """Merge the candidates' polls into ``procedure_stats`` and return that table."""
    require_parameters(database=database, peak_hours=peak_hours)
    snapshots = filter_by_database(snapshots, database)
    upsert_epochs(
        store,
        epochs.collect_procedure_stats(snapshots, objects, candidates, peak_hours),
    )
    return store["procedure_stats"].read()


def collect_all_procedure_stats(
    store: TrackingStore, snapshots: DataFrame, objects: DataFrame, *, database: str
) -> DataFrame:
    """Merge the polls of all procedures into ``procedure_stats`` and return that table.

    Every epoch is flagged as peak, so use a dedicated store for this job.
    """
    upsert_epochs(
        store,
        epochs.collect_all_procedure_stats(
            filter_by_database(snapshots, database), objects
        ),
    )
    return store["procedure_stats"].read()


def merge_new_polls(
    store: TrackingStore,
    snapshots: DataFrame,
    objects: DataFrame,
    candidates: DataFrame,
    *,
    database: str,
    peak_hours: PeakHours,
) -> DataFrame:
    """Merge polls as in :func:`collect_procedure_stats` and return each stored epoch with its merge action."""
    require_parameters(database=database, peak_hours=peak_hours)
    before = store["procedure_stats"].read()
    snapshots = filter_by_database(snapshots, database)
    updates = materialize(
        epochs.collect_procedure_stats(snapshots, objects, candidates, peak_hours)
    )
    upsert_epochs(store, updates)
    return epochs.label_merge_actions(store["procedure_stats"].read(), before, updates)


def read_candidate_stats(store: TrackingStore) -> DataFrame:
    """Return the stored epochs of the current stage 1 candidates, excluding those retained for former candidates."""
    return (
        store["procedure_stats"]
        .read()
        .join(store.stage(MEASURED), PROCEDURE_KEY, "left_semi")
    )


def register_dependent_tables(
    store: TrackingStore,
    shortlist: DataFrame,
    objects: DataFrame,
    dependencies: DataFrame,
) -> DataFrame:
    """Append the shortlist's direct table dependencies to ``dependent_tables`` (new keys only) and return the table."""
    return append_history(
        store, "dependent_tables", dependent_tables(dependencies, objects, shortlist)
    )


def replace_shortlist(
    store: TrackingStore,
    procedure_stats: DataFrame,
    weights: Weights = scoring.EQUAL_WEIGHTS,
    percent: float = scoring.SHORTLIST_PERCENT,
) -> DataFrame:
    """Overwrite stage 2 with the top ``percent`` of procedures by cost and return them.

    The stage is cleared if no procedure has a score.
    """
    selected = scoring.select_top_percent_candidates(
        scoring.score_procedures(procedure_stats, weights), percent
    )
    replace_stage(store, selected, SHORTLISTED)
    return selected


def select_costliest_procedures(
    store: TrackingStore,
    procedure_stats: DataFrame,
    objects: DataFrame,
    dependencies: DataFrame,
    weights: Weights = scoring.EQUAL_WEIGHTS,
    percent: float = scoring.SHORTLIST_PERCENT,
) -> DataFrame:
    """Run :func:`replace_shortlist` and add the selected procedures' tables to the watch list."""
    selected = replace_shortlist(store, procedure_stats, weights, percent)
    register_dependent_tables(store, store.stage(SHORTLISTED), objects, dependencies)
    return selected


def update_write_exposure(
    store: TrackingStore,
    snapshots: DataFrame,
    objects: DataFrame,
    partitions: DataFrame,
    *,
    database: str,
    interval_s: float,
) -> DataFrame:
    """Recompute ``total_writes`` in ``dependent_tables`` and return its rows with per-procedure totals."""
    require_parameters(database=database, interval_s=interval_s)
    table = store["dependent_tables"]
    snapshots = filter_by_database(snapshots, database)
    table.replace(
        finalists.count_table_writes(
            table.read(), snapshots, objects, partitions, interval_s
        )
    )
    return finalists.add_write_exposure(table.read())


def select_finalists(
    store: TrackingStore,
    shortlist: DataFrame,
    scores: DataFrame,
    percent: float = finalists.FINALIST_PERCENT,
) -> DataFrame:
    """Overwrite stage 3 with the shortlisted procedures that benefit most from caching.

    Run :func:`update_write_exposure` first.
    """
    selected = finalists.choose_finalists(
        shortlist, scores, store["dependent_tables"].read(), percent
    )
    replace_stage(store, selected, FINALIST)
    return selected


def run_tuning_funnel(
    store: TrackingStore,
    sources: DataFrame,
    snapshots: DataFrame,
    objects: DataFrame,
    dependencies: DataFrame,
    *,
    database: str,
    peak_hours: PeakHours,
) -> DataFrame:
    """Screen, measure and select procedures, then return the shortlist with its tables. Stage 3 is not modified.

    The stage-1 name list is written to ``stage_1_names.txt`` in the store.
    """
    require_parameters(
        store=store,
        sources=sources,
        snapshots=snapshots,
        objects=objects,
        dependencies=dependencies,
        database=database,
        peak_hours=peak_hours,
    )
    ensure_tracking_tables(store)
    read_only = screen_sources(sources, (store.root / "stage_1_names.txt").path)
    replace_stage(
        store,
        parse_candidates(
            read_only.select(F.col("base_name").alias("line_text")), MEASURED
        ),
        MEASURED,
    )
    collect_procedure_stats(
        store,
        snapshots,
        objects,
        store.stage(MEASURED),
        database=database,
        peak_hours=peak_hours,
    )
    selected = replace_shortlist(store, read_candidate_stats(store))
    tables = materialize(
        dependent_tables(dependencies, objects, store.stage(SHORTLISTED))
    )
    store["dependent_tables"].append_new(tables)
    return finalists.build_shortlist_report(selected, tables)
