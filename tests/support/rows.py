"""Helpers for building small test inputs and comparing results. All transactions are synthetic."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgertide.sources.layouts import HISTORY

NOON = datetime(2024, 3, 13, 12)


class Txn(NamedTuple):
    """A transaction and its message metadata."""

    user_id: int | None = 1
    transaction_id: int | None = 1
    amount: Decimal | None = Decimal("10.00")
    time: datetime | None = NOON
    kind: str | None = "atm"
    direction: str | None = "credit"
    arrival: datetime = NOON
    message_id: int = 0

    @property
    def time_text(self) -> str | None:
        return None if self.time is None else f"{self.time:%Y-%m-%d %H:%M:%S}"

    @property
    def record(self) -> str:
        """The JSON payload. Large amounts are quoted so that parsing them as doubles cannot lose precision."""
        amount = (
            None
            if self.amount is None
            else float(self.amount) if abs(self.amount) < 10**12 else str(self.amount)
        )
        fields = {
            "user_id": self.user_id,
            "transaction_amount": amount,
            "dep_or_withdraw": self.direction,
            "timestamp_str": self.time_text,
            "transaction_id": self.transaction_id,
            "transaction_type": self.kind,
        }
        return json.dumps(fields)

    def as_message(self, payload: bytes | None = None) -> tuple:
        return (
            self.message_id,
            self.message_id % 3,
            self.message_id,
            self.arrival,
            payload or self.record.encode(),
        )

    def as_history(self) -> tuple:
        values = (
            self.amount,
            self.time_text,
            self.user_id,
            self.transaction_id,
            self.kind,
            self.direction,
        )
        return *values, self.time, f"{self.arrival:%Y-%m-%d}"


def make_txn(
    transaction_id: int,
    amount: str | int = 10,
    at: timedelta = timedelta(0),
    **overrides: object,
) -> Txn:
    """Build a transaction whose event time and arrival time both default to `NOON + at`."""
    defaults = {"time": NOON + at, "arrival": NOON + at}
    return Txn(
        transaction_id=transaction_id,
        amount=Decimal(amount),
        **{**defaults, **overrides},
    )


def assign_message_ids(transactions: Iterable[Txn], first: int = 1) -> list[Txn]:
    return [
        transaction._replace(message_id=message_id)
        for message_id, transaction in enumerate(transactions, first)
    ]


def make_arrow_table(rows: Iterable[Sequence], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def make_history_df(spark: SparkSession, transactions: Iterable[Txn]) -> DataFrame:
    return make_df(spark, map(Txn.as_history, transactions), HISTORY.columns)


def make_parsed_messages_df(
    spark: SparkSession, transactions: Iterable[Txn]
) -> DataFrame:
    """Build a DataFrame of valid, parsed messages."""
    schema_ddl = (
        "user_id bigint, transaction_id bigint, transaction_amount decimal(18,2), event_timestamp timestamp_ntz, "
        "transaction_type string, dep_or_withdraw string, arrival_time timestamp_ntz, message_id bigint"
    )
    return make_df(spark, transactions, schema_ddl)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as tuples, or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance; other values must match exactly."""
    row_lists = [
        [tuple(row) for row in (x.collect() if isinstance(x, DataFrame) else x)]
        for x in (actual, expected)
    ]
    actual_keys, expected_keys = (
        Counter(map(_exact_comparison_key, rows)) for rows in row_lists
    )
    assert (
        actual_keys == expected_keys
    ), f"unexpected: {list(actual_keys - expected_keys)[:3]}, missing: {list(expected_keys - actual_keys)[:3]}"
    for rows in row_lists:
        rows.sort(
            key=lambda row: (hash(_exact_comparison_key(row)), _non_nan_floats(row))
        )
    for actual_row, expected_row in zip(*row_lists, strict=True):
        assert _non_nan_floats(actual_row) == pytest.approx(
            _non_nan_floats(expected_row), rel=1e-9, abs=1e-9
        ), actual_row


def _exact_comparison_key(row: tuple) -> tuple:
    return tuple(
        (float, math.isnan(value)) if isinstance(value, float) else value
        for value in row
    )


def _non_nan_floats(row: tuple) -> list[float]:
    return [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
