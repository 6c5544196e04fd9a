"""Stream updates to procedure statistics and the shortlist. Polls may arrive out of order, but each must be complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadlens.jobs.funnel import upsert_epochs
from loadlens.operators import scoring
from loadlens.operators.epochs import collect_procedure_stats, merge_cache_epochs
from loadlens.operators.scoring import EQUAL_WEIGHTS, SHORTLIST_PERCENT
from loadlens.schemas import PROCEDURE_KEY
from loadlens.settings import SHORTLISTED, PeakHours, Weights, require_parameters
from loadlens.sources.landed import filter_by_database
from loadlens.storage.scratch import materialize
from loadlens.storage.tracking import TrackingStore, replace_stage
from loadlens.streaming.runner import start_stream

# Typical polling interval for the plan cache.
POLL_INTERVAL_S = 30


def stream_procedure_stats(
    store: TrackingStore,
    polls: DataFrame,
    objects: DataFrame,
    candidates: DataFrame,
    *,
    database: str,
    peak_hours: PeakHours,
    interval_s: float = POLL_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Atomically upsert each micro-batch into ``procedure_stats``, so readers never see a partial poll."""
    require_parameters(peak_hours=peak_hours)

    def write_batch(batch_df: DataFrame) -> None:
        upsert_epochs(
            store, collect_procedure_stats(batch_df, objects, candidates, peak_hours)
        )

    polls = filter_by_database(polls, database)
    return start_stream(
        polls, store, "procedure_stats", write_batch, interval_s=interval_s, drain=drain
    )


def stream_shortlist(
    store: TrackingStore,
    polls: DataFrame,
    objects: DataFrame,
    candidates: DataFrame,
    *,
    database: str,
    peak_hours: PeakHours,
    weights: Weights = EQUAL_WEIGHTS,
    percent: float = SHORTLIST_PERCENT,
    interval_s: float = POLL_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Like :func:`stream_procedure_stats`, but also recompute the stage 2 shortlist after each micro-batch.

    Selection reads ``daily_epoch_totals``, which has one row per procedure and cache date. Each micro-batch
    re-aggregates epochs only for the affected date partitions.
    """
    require_parameters(peak_hours=peak_hours)
    stats_table = store["procedure_stats"]
    daily_table = store["daily_epoch_totals"]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in daily_table.layout.schema.names
        if name not in daily_table.layout.key
    ]

    def write_batch(batch_df: DataFrame) -> None:
        updates_df = materialize(
            collect_procedure_stats(batch_df, objects, candidates, peak_hours)
        )
        stats_table.upsert(updates_df, merge_cache_epochs)
        cache_dates = (
            None if daily_table.is_empty() else stats_table.partitions_of(updates_df)
        )
        epochs_df = stats_table.read(cache_dates).withColumn(
            "cache_date", F.col("cache_creation_date").cast("date")
        )
        daily_table.replace(
            scoring.compute_procedure_totals(
                scoring.filter_eligible_epochs(epochs_df), ["cache_date"]
            ),
            cache_dates,
        )
        totals_df = (
            daily_table.read()
            .groupBy(PROCEDURE_KEY)
            .agg(*sum_exprs)
            .join(candidates, PROCEDURE_KEY, "left_semi")
        )
        scores_df = scoring.score_totals(totals_df, weights)
        replace_stage(
            store,
            scoring.select_top_percent_candidates(scores_df, percent),
            SHORTLISTED,
        )

    return start_stream(
        filter_by_database(polls, database),
        store,
        "shortlist",
        write_batch,
        interval_s=interval_s,
        drain=drain,
    )
