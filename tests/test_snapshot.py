"""Tests for point-in-time indicator snapshots over stored transactions."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgertide.functions.times import DAY, HOUR, SECOND
from ledgertide.operators.records import filter_to_window
from ledgertide.operators.snapshot import snapshot, snapshot_series
from ledgertide.plans.snapshots.queries import indicator_sql_views
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from tests.support import brute_force
from tests.support.awkward import transactions, write_tables
from tests.support.rows import (
    NOON,
    Txn,
    assert_same_rows,
    make_history_df,
    make_txn,
    values,
)

AGGREGATE_COLUMNS = [
    f"last_2d_{metric}_atm_credit" for metric in ("tot", "avg", "max", "min")
]
START = datetime(2024, 3, 8)


def test_net_flow_handles_sums_that_overflow_indicator_precision(spark, tmp_path):
    deposits = [make_txn(i, 6 * 10**15, direction="dep").as_history() for i in (1, 2)]
    flows_df = indicator_sql_views(
        spark, write_tables(tmp_path, {"txn_history": deposits})
    )
    assert flows_df.collect() == [(1, 12 * 10**15, 0, 12 * 10**15)]


def test_window_bounds_are_inclusive(spark):
    offsets = [-2 * DAY - SECOND, -2 * DAY, 0 * DAY, SECOND]
    history_df = make_history_df(
        spark, [make_txn(i, 10**i, offset) for i, offset in enumerate(offsets)]
    )
    assert values(
        snapshot(history_df, NOON), "window_start", "window_end", *AGGREGATE_COLUMNS
    ) == [(NOON - 2 * DAY, NOON, 110, 55, 100, 10)]


def test_users_without_matching_amounts_get_zeros_and_null_user_ids_are_dropped(spark):
    history_df = make_history_df(
        spark, [Txn(1, kind="wire"), Txn(2, kind="ATM"), Txn(3, amount=None), Txn(None)]
    )
    actual = values(
        snapshot(history_df, NOON), "user_id", *STANDARD_SPEC.snapshot_names
    )
    assert actual == [(user, *[0] * 16) for user in (1, 2, 3)]


def test_sum_overflow_returns_null_without_affecting_other_aggregates(spark):
    max_amount = Decimal("9999999999999999.99")
    history_df = make_history_df(spark, [Txn(amount=max_amount)] * 12)
    assert values(snapshot(history_df, NOON), *AGGREGATE_COLUMNS) == [
        (None, max_amount, max_amount, max_amount)
    ]


def test_single_aggregation_matches_per_category_joins(spark):
    as_of = START + 3 * DAY
    history_df = make_history_df(
        spark, transactions(random.Random(2), 300, START, days=4)
    )
    window_df = filter_to_window(history_df, as_of - STANDARD_SPEC.window, as_of)
    joined_df = window_df.select("user_id").distinct()
    for i, (txn_type, direction) in enumerate(STANDARD_SPEC.categories):
        category_df = window_df.where(
            (F.col("transaction_type") == txn_type)
            & (F.col("dep_or_withdraw") == direction)
        )
        agg_exprs = (
            F.expr(f"round({f}(transaction_amount), 2) AS {f}{i}")
            for f in ("sum", "avg", "max", "min")
        )
        joined_df = joined_df.join(
            category_df.groupBy("user_id").agg(*agg_exprs), "user_id", "left"
        )
    assert_same_rows(
        snapshot(history_df, as_of).drop("window_start", "window_end"),
        joined_df.fillna(0),
    )


@pytest.mark.parametrize("step", [6 * HOUR, 7 * HOUR, 3 * DAY])
def test_snapshot_series_matches_reference_at_each_step(spark, step):
    spec = IndicatorSpec(window_days=1, types=("atm", 'a,"b"\\', "x.y"))
    txns = transactions(random.Random(3), 200, START, days=4)
    expected = [
        (
            user,
            end - spec.window,
            end,
            *brute_force.indicators((t for t in txns if t.user_id == user), end, spec),
        )
        for end in (START + i * step for i in range(4 * DAY // step + 1))
        for user in {t.user_id for t in txns if end - spec.window <= t.time <= end}
    ]
    assert_same_rows(
        snapshot_series(
            make_history_df(spark, txns), START, START + 4 * DAY, step, spec
        ),
        expected,
    )
