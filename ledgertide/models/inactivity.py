"""Predict which active users will have no transactions in the next window and so drop out of the snapshot."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.times import seconds_between
from ledgertide.models.base import SavedModel, array_literal, dot, explode_by_as_of
from ledgertide.settings import STANDARD_SPEC
from ledgertide.sources.folders import materialize

FEATURES = ("log_recent_count", "log_earlier_count", "idle_windows")


def build_inactivity_examples(
    transactions: DataFrame,
    as_of_times: Sequence[datetime],
    window: timedelta = STANDARD_SPEC.window,
) -> DataFrame:
    """Build one example per as-of time and active user. Only the `went_inactive` label uses future data."""
    exploded = explode_by_as_of(transactions, as_of_times, 2 * window, window)
    with_age = exploded.withColumn(
        "age",
        seconds_between(F.col("event_timestamp"), F.col("as_of"))
        / window.total_seconds(),
    )
    age = F.col("age")
    examples = with_age.groupBy("user_id", "as_of").agg(
        F.count_if(age.between(0, 1)).alias("recent_txn_count"),
        (F.count_if(age < 0) == 0).alias("went_inactive"),
        F.log1p(F.count_if(age.between(0, 1))).alias("log_recent_count"),
        F.log1p(F.count_if(age > 1)).alias("log_earlier_count"),
        F.min(F.when(age >= 0, age)).alias("idle_windows"),
    )
    return (
        examples.where("recent_txn_count > 0")
        .withColumn("features", F.array(*FEATURES))
        .drop(*FEATURES)
    )


@dataclass(frozen=True)
class InactivityModel(SavedModel):
    """Logistic regression on `FEATURES`: a user's transaction frequency and recency over the last two windows."""

    weights: list[float]
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame, reg_param: float = 0.001) -> "InactivityModel":
        """Fit on historical examples. Fall back to a constant, smoothed probability if either class is missing."""
        training_df = materialize(
            examples.select(array_to_vector("features").alias("features"), _label())
        )
        inactive_count, active_count = training_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not inactive_count or not active_count:
            return cls(
                [0.0] * len(FEATURES),
                math.log((inactive_count + 1) / (active_count + 1)),
            )
        model = LogisticRegression(regParam=reg_param).fit(training_df)
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    def predict(self, examples: DataFrame) -> DataFrame:
        margin = dot(F.col("features"), array_literal(self.weights)) + self.intercept
        probability = 1 / (1 + F.exp(-margin))
        return examples.select(
            "user_id",
            "recent_txn_count",
            "went_inactive",
            probability.alias("inactive_probability"),
        )


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Evaluate labeled predictions: ROC AUC, and mean predicted probability versus the observed inactivity rate."""
    scores_and_labels = predictions.select("inactive_probability", _label())
    metrics_df = scores_and_labels.agg(
        F.count("*").alias("users"),
        F.avg("label").alias("inactive_share"),
        F.avg("inactive_probability").alias("mean_probability"),
    )
    metrics = metrics_df.first().asDict()
    has_both_classes = 0 < (metrics["inactive_share"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="inactive_probability")
    return {
        **metrics,
        "area_under_roc": (
            evaluator.evaluate(scores_and_labels) if has_both_classes else None
        ),
    }


def _label() -> Column:
    return F.col("went_inactive").cast("double").alias("label")
