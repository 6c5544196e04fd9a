"""Monitor collector health: poll times, arrival times and outages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.timeline import Timeline, lowest, nearest_non_null
from loadlens.functions.clock import start_of_day, seconds_between


def get_poll_arrivals(snapshots: DataFrame) -> DataFrame:
    """Return one row per poll with ``arrived_ts``, the latest landing time of its rows."""
    return snapshots.groupBy("poll_ts").agg(F.max("landed_ts").alias("arrived_ts"))


def find_late_polls(arrivals: DataFrame) -> DataFrame:
    """Return the ``poll_ts`` of polls that arrived out of order, after a newer poll."""
    return (
        Timeline.by_time([], "poll_ts")
        .after(arrivals, overtaken_ts=lowest("arrived_ts"))
        .filter(F.col("overtaken_ts") < F.col("arrived_ts"))
        .select("poll_ts")
    )


def last_day_start(df: DataFrame, time_col: str) -> Column:
    """Return midnight at the start of the latest day in ``time_col``."""
    return start_of_day(df.agg(F.max(time_col).cast("date")).first()[0] or date.max)


def split_at_last_day(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into those before the latest polled day and those on that day."""
    is_before_last_day = F.col("poll_ts") < last_day_start(snapshots, "poll_ts")
    return snapshots.filter(is_before_last_day), snapshots.filter(~is_before_last_day)


def find_collector_outages(
    procedure_snapshots: DataFrame,
    index_snapshots: DataFrame,
    counter_snapshots: DataFrame,
    max_gap_s: float = 120,
) -> DataFrame:
    """Find gaps longer than ``max_gap_s`` between a collector's consecutive polls. Activity in a gap is unreported."""
    polls = (
        procedure_snapshots.select(F.lit("procedure"), "poll_ts")
        .union(index_snapshots.select(F.lit("index"), "poll_ts"))
        .union(
            counter_snapshots.select(
                F.concat(F.lit("counter:"), "server_name"), "poll_ts"
            )
        )
        .toDF("collector", "gap_end")
        .distinct()
    )
    gap = seconds_between("gap_start", "gap_end")
    return (
        Timeline.by_time(["collector"], "gap_end")
        .before(polls, gap_start=nearest_non_null("gap_end"))
        .filter(gap > max_gap_s)
        .select(
            "collector", "gap_start", "gap_end", gap.cast("double").alias("gap_seconds")
        )
    )
