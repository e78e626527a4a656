"""Shared model utilities: log-scaled features, their moments, and JSON persistence."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.times import instant
from ledgertide.operators.records import filter_to_window
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.folders import Location


@dataclass(frozen=True)
class SavedModel:
    """Base class for small models saved as JSON. Scoring uses column expressions, so it also works on streams."""

    def save(self, location: Location) -> None:
        location.write_json(asdict(self))

    @classmethod
    def load(cls, location: Location) -> Self:
        return cls(**location.read_json())


class Moments(NamedTuple):
    """The mean and population covariance of a vector column; zeros for empty input."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, vector: Column, n_dims: int) -> "Moments":
        """Compute the moments in a single aggregation that collects one row per dimension."""
        exploded = df.select(vector.alias("v")).select(
            "v", F.posexplode("v").alias("dimension", "x")
        )
        averages = exploded.groupBy("dimension").agg(
            F.avg("x"), *(F.expr(f"avg(x * v[{i}])") for i in range(n_dims))
        )
        raw_moments = np.zeros((n_dims, n_dims + 1))
        for dimension, *values in averages.collect():
            raw_moments[dimension] = values
        mean = raw_moments[:, 0]
        second_moments = raw_moments[:, 1:]
        return cls(mean, second_moments - np.outer(mean, mean))


def signed_log(value: Column) -> Column:
    """Return sign(x) * ln(1 + |x|), which compresses large amounts while preserving zero and the sign."""
    return F.signum(value) * F.log1p(F.abs(value))


def signed_exp(value: Column) -> Column:
    return F.signum(value) * F.expm1(F.abs(value))


def signed_log_vector(*values: Column | str) -> Column:
    """Return an array of the `signed_log` of each value, treating nulls as zero."""
    return F.transform(
        F.array(*values), lambda value: signed_log(F.zeroifnull(value.cast("double")))
    )


def indicator_features(
    snapshot: DataFrame, spec: IndicatorSpec = STANDARD_SPEC
) -> DataFrame:
    """Assemble each user's indicators into a log-scaled `features` vector."""
    return snapshot.select(
        "user_id",
        signed_log_vector(*(f"`{name}`" for name in spec.snapshot_names)).alias(
            "features"
        ),
    )


def explode_by_as_of(
    transactions: DataFrame,
    as_of_times: Sequence[datetime],
    lookback: timedelta,
    lookahead: timedelta,
) -> DataFrame:
    """Return one row per transaction and `as_of` time where it falls in [as_of - lookback, as_of + lookahead]."""
    in_window = filter_to_window(
        transactions, min(as_of_times) - lookback, max(as_of_times) + lookahead
    )
    exploded = in_window.withColumn(
        "as_of", F.explode(F.array(*map(instant, as_of_times)))
    )
    return exploded.where(
        (F.col("event_timestamp") - F.col("as_of")).between(
            F.lit(-lookback), F.lit(lookahead)
        )
    )


def dot(vector: Column, weights: Column) -> Column:
    return F.aggregate(
        F.zip_with(vector, weights, lambda x, weight: x * weight),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def squared_distance(vector: Column, other: Column) -> Column:
    return F.aggregate(
        F.zip_with(vector, other, lambda x, y: x - y),
        F.lit(0.0),
        lambda acc, d: acc + d * d,
    )


def array_literal(values: Sequence[float] | Sequence[Sequence[float]]) -> Column:
    """Build a vector or matrix column from a single literal."""
    data_type = (
        "array<double>"
        if values and not isinstance(values[0], Sequence)
        else "array<array<double>>"
    )
    return F.from_json(F.lit(json.dumps(values)), data_type)
