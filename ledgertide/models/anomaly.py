"""Multivariate anomaly detection on user indicators."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.evaluation import with_pushdown_barrier
from ledgertide.models.base import (
    Moments,
    SavedModel,
    array_literal,
    dot,
    squared_distance,
)

# The 99.9th percentile score for normally distributed 16-dimensional vectors.
ANOMALY_THRESHOLD = 39.25


@dataclass(frozen=True)
class AnomalyModel(SavedModel):
    """Scores by squared Mahalanobis distance: the squared Euclidean distance from `center` after `whitening`."""

    whitening: list[list[float]]
    center: list[float]

    @classmethod
    def fit(
        cls, users: DataFrame, n_features: int, ridge: float = 0.01
    ) -> "AnomalyModel":
        """Fit to the `features` of all users. `ridge` is added to each variance, as indicators are often collinear."""
        mean, covariance = Moments.of(users, F.col("features"), n_features)
        whitening = np.linalg.inv(
            np.linalg.cholesky(covariance + ridge * np.eye(n_features))
        )
        return cls(whitening.tolist(), (whitening @ mean).tolist())

    def score(
        self, users: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        whitened = F.transform(
            array_literal(self.whitening),
            lambda weights: dot(F.col("features"), weights),
        )
        score = squared_distance(whitened, array_literal(self.center)).alias(
            "anomaly_score"
        )
        scores = users.select("user_id", with_pushdown_barrier(score))
        return scores.withColumn("is_anomaly", F.col("anomaly_score") > threshold)
