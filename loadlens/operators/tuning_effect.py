"""Measure whether a release changed each procedure's latency, using the Mann-Whitney U test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.ranking import log_scale_bucket
from loadlens.distributed.timeline import Timeline, total
from loadlens.functions.numbers import or_zero
from loadlens.operators.calls import get_completed_calls
from loadlens.storage.scratch import keeps_only_result, materialize


def _median(period: str) -> Column:
    """Compute a period's median: the mean of the one or two durations where the running count reaches 50% of calls."""
    calls = F.col(f"calls_{period}")
    n_shorter = or_zero(f"shorter_{period}")
    n_equal = F.col(period)
    contains_median = (
        (n_equal > 0) & (2 * n_shorter <= calls) & (2 * (n_shorter + n_equal) >= calls)
    )
    return F.avg(F.when(contains_median, F.col("duration_us"))).alias(
        f"median_{period}_us"
    )


@keeps_only_result
def tuning_effect(events: DataFrame, release: datetime) -> DataFrame:
    """Compare each procedure's call count and median duration before and after ``release``.

    ``faster_share`` is the fraction of all (before, after) call pairs in which the later call is faster, with ties
    counted as half. ``z_score`` is positive if calls became faster; a magnitude above about 2 or 3 is unlikely to be
    chance. To avoid a cross join, calls are counted per duration and running totals give the number of shorter calls.
    """
    is_before = F.col("event_ts") < F.lit(release.isoformat()).cast("timestamp_ntz")
    counts = materialize(
        get_completed_calls(events, ["object_id", "duration_us"], also=["event_ts"])
        .groupBy("object_id", "duration_us")
        .agg(
            F.count_if(is_before).alias("before"), F.count_if(~is_before).alias("after")
        )
    )
    sample_sizes = counts.groupBy("object_id").agg(
        *(F.sum(period).alias(f"calls_{period}") for period in ("before", "after"))
    )
    by_duration = Timeline(
        ["object_id"], ["duration_us"], log_scale_bucket("duration_us")
    )
    running_counts = by_duration.before(
        counts, shorter_before=total("before"), shorter_after=total("after")
    )

    n_pairs = F.nullifzero(F.col("calls_before").cast("double") * F.col("calls_after"))
    calls = (F.col("calls_before") + F.col("calls_after")).cast("double")
    n_tied = F.col("before") + F.col("after")
    u_statistic = F.sum(
        F.col("before") * (or_zero("shorter_after") + F.col("after") / 2)
    )
    # Express the tie-corrected variance as a sum of non-negative terms, so it is exactly 0 if all durations are equal.
    variance = F.try_divide(
        n_pairs * F.sum(n_tied * (calls - n_tied) * (calls + n_tied)),
        12 * calls * (calls - 1),
    )
    return (
        running_counts.join(materialize(sample_sizes), "object_id")
        .groupBy(sample_sizes.columns)
        .agg(
            _median("before"),
            _median("after"),
            (u_statistic / n_pairs).alias("faster_share"),
            F.try_divide(u_statistic - n_pairs / 2, F.sqrt(variance)).alias("z_score"),
        )
    )
