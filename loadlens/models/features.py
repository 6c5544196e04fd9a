"""Feature engineering and scoring helpers shared by the models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def build_feature_vector(*features: Column) -> Column:
    """Assemble numeric and boolean columns into a vector column named ``features``."""
    return array_to_vector(
        F.array(*[feature.cast("double") for feature in features])
    ).alias("features")


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the linear predictor as a Column. Unlike ``transform``, this avoids serializing the model to tasks."""
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))


def encode_time_of_day(ts_col: str) -> list[Column]:
    """Encode the hour as cyclical sine and cosine features, so 23:00 is adjacent to midnight."""
    angle = F.hour(ts_col) * (2 * math.pi / 24)
    return [F.sin(angle), F.cos(angle)]
