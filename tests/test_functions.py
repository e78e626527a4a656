"""Tests for the money, time and search column expressions, and for `IndicatorSpec`."""

import bisect
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgertide import IndicatorSpec
from ledgertide.functions.money import (
    average,
    float_to_amount,
    from_limbs,
    to_cents,
    to_limbs,
)
from ledgertide.functions.search import SortedValues
from ledgertide.functions.times import (
    HOUR,
    MICROSECOND,
    TimeGrid,
    hour_start,
    to_ntz_timestamp,
    to_zoned_timestamp,
)
from tests.support.rows import NOON, make_df


def test_average_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("0.03", 2): "0.02",
        ("-0.03", 2): "-0.02",
        ("499.99", 100_000): "0.00",
        ("99999999999999999.90", 10): "9999999999999999.99",
        ("-30000000000000000.02", 4): "-7500000000000000.01",
        ("0.00", 0): None,
    }
    df = make_df(
        spark,
        [(Decimal(total), count) for total, count in cases],
        "total decimal(28,2), n bigint",
    )
    actual = [
        row[0] for row in df.select(average(F.col("total"), F.col("n"))).collect()
    ]
    assert actual == [text and Decimal(text) for text in cases.values()]


def test_float_to_amount_rounds_from_binary_value(spark):
    df = make_df(spark, [(0.125,), (-0.125,), (1.005,), (1234567.89,)], "x float")
    actual = [str(row[0]) for row in df.select(float_to_amount(F.col("x"))).collect()]
    assert actual == ["0.13", "-0.13", "1.00", "1234567.88"]


def test_amounts_round_trip_through_limbs(spark):
    amounts = [
        Decimal(text)
        for text in ("0.00", "-0.01", "10000000.00", "-9999999999999999.99")
    ]
    df = make_df(spark, zip(amounts), "amount decimal(18,2)")
    assert [
        row[0]
        for row in df.select(from_limbs(*to_limbs(to_cents(F.col("amount"))))).collect()
    ] == amounts


def test_time_grid_indexes_ticks_before_and_after_origin(spark):
    grid = TimeGrid(HOUR, origin=NOON)
    time_col = F.col("time")
    offsets = [
        -HOUR - MICROSECOND,
        -HOUR,
        -MICROSECOND,
        timedelta(0),
        MICROSECOND,
        HOUR,
    ]
    df = make_df(spark, [(NOON + offset,) for offset in offsets], "time timestamp_ntz")
    actual = df.select(grid.floor(time_col), grid.ceil(time_col)).collect()
    assert actual == [(-2, -1), (-1, -1), (-1, 0), (0, 0), (0, 1), (1, 1)]
    assert grid.between(NOON - HOUR + MICROSECOND, NOON + HOUR) == range(0, 2)


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    time_col = F.col("time")
    actual = (
        make_df(spark, [(dst_gap_time,)], "time timestamp_ntz")
        .select(to_ntz_timestamp(to_zoned_timestamp(time_col)), hour_start(time_col))
        .first()
    )
    assert actual == (dst_gap_time, datetime(2024, 3, 10, 2))


@pytest.mark.parametrize("known", [[], [3], [1, 3, 3, 6], [0, 1, 2, 3, 4, 5, 6]])
def test_sorted_values_search_matches_bisect(spark, known):
    lookup = SortedValues(list(map(str, reversed(known))), IntegerType())
    id_col = F.col("id")
    actual = (
        spark.range(8)
        .select(lookup.count_below(id_col), lookup.count_up_to(id_col))
        .collect()
    )
    assert actual == [
        (bisect.bisect_left(known, n), bisect.bisect_right(known, n)) for n in range(8)
    ]


def test_column_names_are_derived_from_spec():
    spec = IndicatorSpec(window_days=7, types=("wire", "wire"), directions=("dep",))
    assert spec.snapshot_names == [
        f"last_7d_{metric}_wire_dep" for metric in ("tot", "avg", "max", "min")
    ]
    assert spec.rolling_names == [
        f"last_7d_wire_dep_{metric}" for metric in ("sum", "avg", "max", "min")
    ]


@pytest.mark.parametrize(
    "settings", [{"window_days": 0}, {"types": ()}, {"directions": ()}]
)
def test_spec_rejects_empty_window_or_categories(settings):
    with pytest.raises(ValueError):
        IndicatorSpec(**settings)
