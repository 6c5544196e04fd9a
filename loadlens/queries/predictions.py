"""Queries that apply the statistical models to an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.models import forecast
from loadlens.models.duration import predict_durations
from loadlens.models.profiles import cluster_profiles
from loadlens.models.repeats import predict_repeats
from loadlens.operators.scoring import compute_eligible_rates
from loadlens.queries.workload import DEFAULT_SCOPE, Scope, Workload


def cluster_procedure_profiles(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Cluster the measured candidates into five cost profiles."""
    return cluster_profiles(
        compute_eligible_rates(Workload(spark, folder, scope).procedure_stats())
    )


def predict_call_duration(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict the duration of each call on the last day from its resource usage."""
    return predict_durations(Workload(spark, folder, scope).events())


def predict_call_repeat(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the probability that each call on the last day repeats within an hour, along with the actual outcome."""
    return predict_repeats(Workload(spark, folder, scope).events())


def forecast_hourly_calls(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return forecast and actual hourly call counts per procedure for the last day."""
    return forecast.forecast_hourly_calls(Workload(spark, folder, scope).events())
