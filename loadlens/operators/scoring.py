"""Stage 2 of the funnel: score procedures by CPU, disk reads and wait time, and select the most expensive.

Functions that take ``by`` process each group of those columns, such as each day, independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.ranking import with_rank
from loadlens.functions.clock import minute_boundaries_between
from loadlens.functions.numbers import decimal_literal, min_max_scale, rounded_rate
from loadlens.schemas import PLAN_COUNTERS, PROCEDURE_KEY, SCORE
from loadlens.settings import SHORTLISTED, Weights
from loadlens.storage.scratch import materialize

EQUAL_WEIGHTS = Weights()
SHORTLIST_PERCENT = 10

# Maps each score term to the cost column it normalizes.
SCORE_TERMS = {
    "cpu_term": "cpu_per_call",
    "read_term": "reads_per_call",
    "wait_term": "wait_cost",
}


def _lifetime_minutes() -> Column:
    return minute_boundaries_between("cache_creation_date", "last_execution_date")


def is_eligible() -> Column:
    """Return whether an epoch ran during peak hours and its counters and lifetime in minutes are all positive."""
    eligible = F.col("ran_on_peak") & (_lifetime_minutes() > 0)
    for counter in PLAN_COUNTERS:
        eligible &= F.col(counter) > 0
    return eligible


def filter_eligible_epochs(procedure_stats: DataFrame) -> DataFrame:
    """Return the eligible epochs. An off-peak epoch is dropped even if its procedure also has a peak epoch."""
    return procedure_stats.filter(is_eligible())


def compute_procedure_totals(epochs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the epochs of each procedure and sum their counters and lifetimes."""
    return epochs.groupBy(*by, *PROCEDURE_KEY).agg(
        F.count("*").alias("epochs"),
        F.sum("execution_count").alias("executions"),
        F.sum(_lifetime_minutes()).alias("total_minutes"),
        F.sum("total_physical_reads").alias("physical_reads"),
        F.sum("total_worker_time").alias("worker_time"),
        F.sum("total_elapsed_time").alias("elapsed_time"),
    )


def compute_procedure_rates(totals: DataFrame) -> DataFrame:
    """Compute integer costs per call and calls per minute. ``wait_cost`` is the callers' wait time per minute."""
    executions = F.col("executions")
    rates = {
        "reads_per_call": rounded_rate(F.col("physical_reads"), executions),
        "cpu_per_call": rounded_rate(F.col("worker_time"), executions),
        "elapsed_per_call": rounded_rate(F.col("elapsed_time"), executions),
        "calls_per_minute": rounded_rate(executions, F.col("total_minutes")),
    }
    return (
        totals.withColumns(rates)
        .withColumn("wait_cost", F.col("elapsed_per_call") * F.col("calls_per_minute"))
        .drop("physical_reads", "worker_time", "elapsed_time")
    )


def compute_eligible_rates(
    procedure_stats: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the rates of every procedure with an eligible epoch."""
    return compute_procedure_rates(
        compute_procedure_totals(filter_eligible_epochs(procedure_stats), by)
    )


def normalize_costs(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the three :data:`SCORE_TERMS` columns by min-max scaling each cost to [0, 1] across procedures."""
    ranges = [
        F.struct(F.min(cost).alias("low"), F.max(cost).alias("high")).alias(cost)
        for cost in SCORE_TERMS.values()
    ]
    bounds = rates.groupBy(*by).agg(F.struct(*ranges).alias("bounds"))
    with_bounds = (
        rates.join(bounds, list(by))
        if by
        else rates.withColumn("bounds", bounds.scalar())
    )
    terms = {
        term: min_max_scale(
            F.col(cost), F.col(f"bounds.{cost}.low"), F.col(f"bounds.{cost}.high")
        )
        for term, cost in SCORE_TERMS.items()
    }
    return with_bounds.withColumns(terms).drop("bounds")


def _weighted_sum(weights: Weights) -> Column:
    return (
        F.col("cpu_term") * decimal_literal(weights.cpu)
        + F.col("read_term") * decimal_literal(weights.reads)
        + F.col("wait_term") * decimal_literal(weights.wait)
    )


def add_objective_score(
    normalized: DataFrame, weights: Weights = EQUAL_WEIGHTS
) -> DataFrame:
    """Add ``objective_value``, the weighted sum of the terms. It ranges from 0 to 3 with the default weights."""
    return normalized.withColumn("objective_value", _weighted_sum(weights).cast(SCORE))


def score_totals(
    totals: DataFrame, weights: Weights = EQUAL_WEIGHTS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute rates, terms and scores from the output of :func:`compute_procedure_totals`.

    The rates are materialized because normalization reads them twice.
    """
    return add_objective_score(
        normalize_costs(materialize(compute_procedure_rates(totals)), by), weights
    )


def score_procedures(
    procedure_stats: DataFrame, weights: Weights = EQUAL_WEIGHTS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the rates, terms and score of every procedure with an eligible epoch."""
    return score_totals(
        compute_procedure_totals(filter_eligible_epochs(procedure_stats), by),
        weights,
        by,
    )


def within_top_percent(percent: float) -> Column:
    """Return whether a ranked row is in the top ``percent`` of its group, rounding the row count up."""
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    return (F.col("rank") - 1) * 100 < F.col("group_size") * decimal_literal(percent)


def select_top_percent_candidates(
    scored: DataFrame, percent: float = SHORTLIST_PERCENT, by: Sequence[str] = ()
) -> DataFrame:
    """Select the top-scoring procedures as stage-2 candidates, with ``score_rank``. Break ties by ascending name."""
    is_selected = within_top_percent(percent)
    return (
        with_rank(
            scored.select(*by, *PROCEDURE_KEY, "objective_value"),
            [F.desc("objective_value"), *PROCEDURE_KEY],
            by,
        )
        .filter(is_selected)
        .select(
            *by,
            *PROCEDURE_KEY,
            F.lit(SHORTLISTED).alias("stage"),
            "objective_value",
            F.col("objective_value").cast("int").alias("objective_weight"),
            F.col("rank").cast("int").alias("score_rank"),
        )
    )


def select_daily_costliest(
    procedure_stats: DataFrame, percent: float = SHORTLIST_PERCENT
) -> DataFrame:
    """Select daily candidates from the epochs last executed that day, flagging those not selected the day before."""
    by_day = ["score_date"]
    dated_stats = procedure_stats.withColumn(
        "score_date", F.col("last_execution_date").cast("date")
    )
    candidates = select_top_percent_candidates(
        score_procedures(dated_stats, by=by_day), percent, by_day
    )
    previous_day = candidates.select(
        F.date_add("score_date", 1).alias("score_date"),
        *PROCEDURE_KEY,
        F.lit(1).alias("kept"),
    )
    return candidates.join(previous_day, by_day + PROCEDURE_KEY, "left").select(
        *by_day,
        *PROCEDURE_KEY,
        "objective_value",
        "score_rank",
        F.isnull("kept").alias("is_new"),
    )


def compute_weight_sensitivity(
    normalized: DataFrame,
    levels: Sequence[float] = (0.5, 1, 2),
    percent: float = SHORTLIST_PERCENT,
) -> DataFrame:
    """Repeat the selection over a grid of weights and return each candidate's selection count and rank range."""
    scores = F.array(
        *[
            _weighted_sum(Weights(*weights))
            for weights in product(levels, repeat=len(SCORE_TERMS))
        ]
    )
    grid_scores = normalized.select(
        *PROCEDURE_KEY, F.posexplode(scores).alias("setting", "score")
    )
    return (
        with_rank(grid_scores, [F.desc("score"), *PROCEDURE_KEY], by=["setting"])
        .groupBy(*PROCEDURE_KEY)
        .agg(
            F.count_if(within_top_percent(percent)).cast("int").alias("times_chosen"),
            F.min("rank").cast("int").alias("best_rank"),
            F.max("rank").cast("int").alias("worst_rank"),
        )
        .filter(F.col("times_chosen") > 0)
    )
