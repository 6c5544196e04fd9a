"""Analyze memory pressure using *page life expectancy*: the seconds a data page is expected to stay in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.distributed.timeline import Timeline, lowest, nearest_non_null
from loadlens.functions.clock import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    add_seconds,
)
from loadlens.operators.plan_cache import (
    compute_hourly_deltas,
    compute_plan_deltas,
    filter_procedure_plans,
)
from loadlens.storage.scratch import materialize

# The counter name, and the ``object_name`` substring that distinguishes the server-wide value from per-node values.
PAGE_LIFE_COUNTER = "Page life expectancy"
SERVER_WIDE_GROUP = "Manager"

LOW_PAGE_LIFE_S = 300
SAMPLE_COLUMNS = ["server_name", "poll_ts", "cntr_value"]


def filter_page_life_counters(counters: DataFrame) -> DataFrame:
    """Filter to the server-wide counter, ignoring case and trailing spaces in names. Supports streaming DataFrames."""
    return counters.filter(
        F.col("counter_name").rlike(rf"(?i)\A{PAGE_LIFE_COUNTER} *\z")
        & F.col("object_name").rlike(f"(?i){SERVER_WIDE_GROUP}")
    )


def sample_page_life(counters: DataFrame) -> DataFrame:
    """Return deduplicated samples. The counter name columns are kept so distinct samples in a poll are not merged."""
    name_columns = ["object_name", "counter_name", "instance_name"]
    return (
        filter_page_life_counters(counters)
        .select(*SAMPLE_COLUMNS, *name_columns)
        .distinct()
    )


def get_page_life_readings(counters: DataFrame) -> DataFrame:
    """Return the minimum sampled value per server and poll, excluding polls with only null values."""
    return (
        filter_page_life_counters(counters)
        .filter(F.isnotnull("cntr_value"))
        .groupBy("server_name", "poll_ts")
        .agg(F.min("cntr_value").alias("cntr_value"))
    )


def _server_timeline() -> Timeline:
    return Timeline.by_time(["server_name"], "poll_ts")


def find_low_page_life_episodes(
    readings: DataFrame, threshold_s: int = LOW_PAGE_LIFE_S
) -> DataFrame:
    """Group consecutive readings below the threshold into episodes, keyed by server and recovery timestamp."""
    is_low = F.col("cntr_value") < threshold_s
    return (
        _server_timeline()
        .after(readings, recovered_ts=lowest(F.when(~is_low, F.col("poll_ts"))))
        .filter(is_low)
        .groupBy("server_name", "recovered_ts")
        .agg(
            F.min("poll_ts").alias("start_ts"),
            F.max("poll_ts").alias("end_ts"),
            F.count("*").alias("readings"),
            F.min("cntr_value").alias("lowest_value"),
        )
        .select(
            "server_name",
            "start_ts",
            "end_ts",
            "readings",
            "lowest_value",
            "recovered_ts",
        )
    )


def find_sharp_drops(readings: DataFrame) -> DataFrame:
    """Return readings below half the previous reading, adding ``previous_ts`` and ``previous_value``."""
    return (
        _server_timeline()
        .before(
            readings,
            previous_ts=nearest_non_null("poll_ts"),
            previous_value=nearest_non_null("cntr_value"),
        )
        .filter(F.col("cntr_value").cast("decimal(20,0)") * 2 < F.col("previous_value"))
    )


def find_memory_pressure_suspects(
    readings: DataFrame,
    snapshots: DataFrame,
    server: str,
    trailing_s: float = 60,
    top_n: int = 3,
) -> DataFrame:
    """Return the top procedures by physical reads for each sharp drop in page life expectancy.

    Each drop's window runs from the previous reading to ``trailing_s`` after the drop. Windows are exploded into
    minute buckets so they can be matched to polls with an equi-join.
    """
    window_end = add_seconds("fall_ts", trailing_s)
    minute_buckets = F.sequence(
        period_number("previous_ts", MINUTE), period_number(window_end, MINUTE)
    )
    drop_windows = materialize(
        find_sharp_drops(readings.filter(F.col("server_name") == server))
        .select("previous_ts", F.col("poll_ts").alias("fall_ts"))
        .withColumn("minute", F.explode(minute_buckets))
    )
    rank_window = Window.partitionBy("fall_ts").orderBy(
        F.desc("physical_reads"), "object_id"
    )
    return (
        compute_plan_deltas(snapshots, "poll_ts", ["physical_reads"])
        .filter(F.col("physical_reads") > 0)
        .withColumn("minute", period_number("poll_ts", MINUTE))
        .join(drop_windows, "minute")
        .filter(
            (F.col("poll_ts") > F.col("previous_ts")) & (F.col("poll_ts") <= window_end)
        )
        .groupBy("fall_ts", "object_id")
        .agg(F.sum("physical_reads").alias("physical_reads"))
        .withColumn("suspect_rank", F.row_number().over(rank_window))
        .filter(F.col("suspect_rank") <= top_n)
    )


def compute_read_correlation(
    readings: DataFrame, snapshots: DataFrame, server: str
) -> DataFrame:
    """Compute the Pearson correlation of each procedure's hourly physical reads with the hourly minimum page life.

    Observed hours with no row for a procedure count as zero reads. These zeros are accounted for in the moment
    formulas, which avoids a cross join of procedures and hours.
    """
    hour = period_start("poll_ts", HOUR).alias("hour_start")
    hourly_page_life = materialize(
        readings.filter(F.col("server_name") == server)
        .groupBy(hour)
        .agg(F.min("cntr_value").alias("page_life"))
        .join(filter_procedure_plans(snapshots).select(hour).distinct(), "hour_start")
    )
    moments = [
        F.count("*").alias("hours"),
        F.avg("page_life").alias("mean"),
        F.var_pop("page_life").alias("var"),
    ]

    reads = F.when(F.isnotnull("page_life"), F.col("physical_reads"))
    coverage_ratio = F.try_divide(F.count(reads), F.max("gauge.hours"))
    covariance = coverage_ratio * F.avg(
        reads * (F.col("page_life") - F.col("gauge.mean"))
    )
    variance = coverage_ratio * (
        F.var_pop(reads) + (1 - coverage_ratio) * F.avg(reads) ** 2
    )
    return (
        compute_hourly_deltas(snapshots, ["physical_reads"])
        .join(hourly_page_life, "hour_start", "left")
        .withColumn("gauge", hourly_page_life.agg(F.struct(*moments)).scalar())
        .groupBy("object_id")
        .agg(
            F.count_if(reads > 0).alias("active_hours"),
            F.try_divide(covariance, F.sqrt(variance * F.max("gauge.var"))).alias(
                "correlation"
            ),
        )
    )
