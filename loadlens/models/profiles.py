"""Cluster procedures by reads, CPU, duration and call rate into cost profiles that can be tuned the same way."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.parallelism import map_concurrently
from loadlens.functions.numbers import or_zero
from loadlens.models.features import build_feature_vector
from loadlens.schemas import PROCEDURE_KEY
from loadlens.storage.scratch import materialize

RATES = ["reads_per_call", "cpu_per_call", "elapsed_per_call", "calls_per_minute"]

_POINTS_PER_TASK = 20_000


def _fit_best_kmeans(
    rates: DataFrame, row_count: int, features: Column, num_clusters: int, seeds: range
) -> KMeansModel:
    """Fit k-means once per seed and return the model with the lowest training cost.

    k-means samples its initial centroids by row position, so the points are partitioned and sorted by value.
    This makes the clusters deterministic regardless of how the input was stored.
    """
    points = (
        rates.groupBy(*RATES)
        .count()
        .repartition(row_count // _POINTS_PER_TASK + 1, *RATES)
        .sortWithinPartitions(*RATES)
        .select(features, "count")
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, weightCol="count", seed=seed).fit(points)

    # Round the cost so floating-point noise does not break ties between runs that converge to the same solution.
    models = map_concurrently(rates.sparkSession, fit, seeds)
    return min(
        models, key=lambda model: round(model.summary.trainingCost / row_count, 6)
    )


def cluster_profiles(
    rates: DataFrame, num_clusters: int = 5, num_runs: int = 4, seed: int = 1
) -> DataFrame:
    """Return each procedure's k-means ``cluster_id`` and its ``distance`` from the centroid.

    Rates span many orders of magnitude, so they are log-transformed and standardised first.
    """
    rates = materialize(rates.select(*PROCEDURE_KEY, *RATES))
    stat_exprs = [
        F.struct(F.avg(F.log1p(rate)), F.stddev_pop(F.log1p(rate))) for rate in RATES
    ]
    row_count, *scaling_stats = rates.agg(F.count("*"), *stat_exprs).first()
    scaled_cols = {
        f"scaled_{rate}": or_zero(
            F.try_divide(F.log1p(rate) - F.lit(mean), F.lit(stddev))
        )
        for rate, (mean, stddev) in zip(RATES, scaling_stats)
    }
    features = build_feature_vector(*scaled_cols.values())
    points = rates.withColumns(scaled_cols)

    if any(stddev for _, stddev in scaling_stats):
        model = _fit_best_kmeans(
            rates, row_count, features, num_clusters, range(seed, seed + num_runs)
        )
        points = model.transform(points.select("*", features)).withColumnRenamed(
            "prediction", "cluster_id"
        )
    else:
        points = points.withColumn("cluster_id", F.lit(0))

    centroids = points.groupBy("cluster_id").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in scaled_cols]
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in scaled_cols)
    )
    # Safe to broadcast: at most one row per cluster.
    with_centroids = points.join(F.broadcast(centroids), "cluster_id")
    return with_centroids.select(
        *PROCEDURE_KEY, "cluster_id", distance.alias("distance")
    )
