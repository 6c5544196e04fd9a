"""Streaming jobs for page life expectancy (PLE) monitoring and alerting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadlens.jobs.funnel import upsert_epochs
from loadlens.operators.epochs import collect_all_procedure_stats
from loadlens.operators.memory import (
    filter_page_life_counters,
    get_page_life_readings,
    sample_page_life,
    find_sharp_drops,
)
from loadlens.sources.landed import filter_by_database
from loadlens.storage.scratch import materialize
from loadlens.storage.tracking import TrackingStore
from loadlens.streaming.runner import start_stream

# Typical sampling interval for the PLE counter.
POLL_INTERVAL_S = 0.5


def stream_page_life(
    store: TrackingStore,
    counters: DataFrame,
    procedure_polls: DataFrame,
    objects: DataFrame,
    *,
    database: str,
    interval_s: float = POLL_INTERVAL_S,
    drain: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start two queries: one appends to ``ple_tracking``, the other upserts ``procedure_stats`` for all procedures."""
    samples_df = filter_page_life_counters(counters)
    procedure_polls = filter_by_database(procedure_polls, database)
    append = store["ple_tracking"].stream_appender()

    def write_samples(batch_df: DataFrame) -> None:
        append(sample_page_life(batch_df))

    def write_epochs(batch_df: DataFrame) -> None:
        upsert_epochs(store, collect_all_procedure_stats(batch_df, objects))

    return (
        start_stream(
            samples_df,
            store,
            "page_life",
            write_samples,
            interval_s=interval_s,
            drain=drain,
        ),
        start_stream(
            procedure_polls,
            store,
            "all_procedure_stats",
            write_epochs,
            interval_s=interval_s,
            drain=drain,
        ),
    )


def stream_page_life_alerts(
    store: TrackingStore,
    counters: DataFrame,
    *,
    interval_s: float = POLL_INTERVAL_S,
    drain: bool = False,
) -> StreamingQuery:
    """Append to ``page_life_alerts`` when a reading drops below half of the previous reading.

    Polls must arrive complete and in order. The state is the latest reading per server in ``last_page_life``. It is
    updated only after the alerts are written, so a failure between the two writes loses no alerts.
    """
    state_table = store["last_page_life"]

    def write_batch(batch_df: DataFrame) -> None:
        previous_df = state_table.read()
        readings_df = materialize(
            get_page_life_readings(batch_df)
            .join(
                previous_df.select("server_name", F.col("poll_ts").alias("known_ts")),
                "server_name",
                "left",
            )
            .filter(F.isnull("known_ts") | (F.col("poll_ts") > F.col("known_ts")))
            .drop("known_ts")
            .unionByName(previous_df)
        )
        store["page_life_alerts"].append_new(find_sharp_drops(readings_df))
        latest_exprs = [
            F.max_by(column, "poll_ts").alias(column)
            for column in ("poll_ts", "cntr_value")
        ]
        state_table.replace(readings_df.groupBy("server_name").agg(*latest_exprs))

    samples_df = filter_page_life_counters(counters)
    return start_stream(
        samples_df,
        store,
        "page_life_alerts",
        write_batch,
        interval_s=interval_s,
        drain=drain,
    )
