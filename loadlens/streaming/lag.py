"""Monitor telemetry delivery lag to determine when a backfill is needed and from which date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadlens.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_start,
)
from loadlens.sources.landed import filter_by_database
from loadlens.storage.tracking import TrackingStore
from loadlens.streaming.runner import start_stream


def stream_delivery_lag(
    store: TrackingStore,
    polls: DataFrame,
    *,
    database: str,
    tolerated_s: float = MINUTE,
    interval_s: float = MINUTE,
    drain: bool = False,
) -> StreamingQuery:
    """Upsert total and delayed row counts, max lag and oldest poll time per arrival hour into ``delivery_lag``.

    Files may arrive out of order. No watermark is set because it would drop the late data that signals a need for
    backfill, and the state is only one row per hour.
    """
    lag_us = micros_between("poll_ts", "landed_ts")
    hourly_df = (
        filter_by_database(polls, database)
        .groupBy(period_start("landed_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("rows_landed"),
            F.count_if(lag_us > tolerated_s * MICROS_PER_SECOND).alias("delayed_rows"),
            F.max(lag_us).alias("max_lag_us"),
            F.min("poll_ts").alias("oldest_poll_ts"),
        )
    )
    write_batch = store["delivery_lag"].upsert
    return start_stream(
        hourly_df,
        store,
        "delivery_lag",
        write_batch,
        interval_s=interval_s,
        drain=drain,
        output_mode="update",
    )
