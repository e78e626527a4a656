"""Forecast each user's total in one category over the next window."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.categories import slot_of
from ledgertide.models.base import (
    Moments,
    SavedModel,
    array_literal,
    dot,
    signed_log_vector,
    explode_by_as_of,
    signed_exp,
)
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec


def build_forecast_examples(
    transactions: DataFrame,
    as_of_times: Sequence[datetime],
    target: tuple[str, str] = ("atm", "credit"),
    spec: IndicatorSpec = STANDARD_SPEC,
) -> DataFrame:
    """Build one log-scaled example per as-of time and user active in the preceding window.

    `features` are that window's sums by category; `target` is the target category's sum in the next window.
    """
    exploded = explode_by_as_of(
        transactions, as_of_times, spec.window, spec.window
    ).withColumn("slot", slot_of(spec))
    is_past = F.col("event_timestamp") <= F.col("as_of")

    def sum_amounts(slot: int, in_period: Column) -> Column:
        return F.sum(
            F.when(in_period & (F.col("slot") == slot), F.col("transaction_amount"))
        )

    examples = exploded.groupBy("user_id", "as_of").agg(
        F.bool_or(is_past).alias("is_active"),
        signed_log_vector(*(sum_amounts(slot, is_past) for slot in spec.slots)).alias(
            "features"
        ),
        signed_log_vector(sum_amounts(spec.categories.index(target), ~is_past))[
            0
        ].alias("target"),
    )
    return examples.where("is_active").drop("is_active")


@dataclass(frozen=True)
class ForecastModel(SavedModel):
    """Ridge regression on unstandardized features, with an unpenalized intercept."""

    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, examples: DataFrame, n_features: int, penalty: float = 0.01
    ) -> "ForecastModel":
        """Minimize the mean squared error plus `penalty` times the squared L2 norm of the weights, in one pass."""
        mean, covariance = Moments.of(
            examples, F.array_append("features", F.col("target")), n_features + 1
        )
        weights = np.linalg.solve(
            covariance[:-1, :-1] + penalty * np.eye(n_features), covariance[:-1, -1]
        )
        return cls(weights.tolist(), float(mean[-1] - mean[:-1] @ weights))

    def predict(self, examples: DataFrame) -> DataFrame:
        predicted_log = (
            dot(F.col("features"), array_literal(self.weights)) + self.intercept
        )
        predictions = examples.select("user_id", predicted_log.alias("predicted_log"))
        return predictions.withColumn(
            "predicted_amount", signed_exp(F.col("predicted_log"))
        )
