"""Tests for historical and on-arrival rolling indicators, and the rolling limit backtest."""

import random
import re
from datetime import datetime

import pytest

from ledgertide.functions.times import DAY, EPOCH, HOUR, MILLISECOND, MINUTE, SECOND
from ledgertide.operators.arrival import indicators_on_arrival
from ledgertide.operators.limits import simulate_rolling_limit
from ledgertide.operators.rolling import rolling, rolling_windows
from ledgertide.operators.skew import SLICE_ROWS_SETTING
from ledgertide.plans.rolling.queries import CASH_LIMIT, rolling_limit_replay
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from tests.support import brute_force
from tests.support.awkward import transactions
from tests.support.rows import (
    NOON,
    Txn,
    assert_same_rows,
    assign_message_ids,
    make_txn,
    make_parsed_messages_df,
    values,
)
from tests.support.runs import select, create_session

SUM = "last_2d_atm_credit_sum"
MAX = "last_2d_atm_credit_max"
START = datetime(2024, 3, 8)
MAX_AMOUNT = "9999999999999999.99"


def assign_unique_transaction_ids(txns: list[Txn]) -> list[Txn]:
    return [txn._replace(transaction_id=i) for i, txn in enumerate(txns)]


def make_boundary_transactions() -> list[Txn]:
    """Build transactions whose running sum temporarily exceeds 64 bits, plus one whose window starts before 1970."""
    amounts = [MAX_AMOUNT] * 12 + [f"-{MAX_AMOUNT}"] * 12
    overflow_txns = [
        make_txn(1000 + i, amount, i * MINUTE, user_id=7)
        for i, amount in enumerate(amounts)
    ]
    return assign_message_ids(
        [*overflow_txns, make_txn(2000, time=EPOCH, user_id=7)], first=10**6
    )


@pytest.mark.parametrize(
    "spec",
    [STANDARD_SPEC, IndicatorSpec(1, ("wire", "atm"), ("credit",))],
    ids=["usual", "other"],
)
def test_rolling_computes_trailing_window_per_transaction(either_spark, spec):
    txns = assign_unique_transaction_ids(
        transactions(random.Random(4), 300, START, days=6)
        + make_boundary_transactions()
    )
    expected = [
        (t.user_id, t.transaction_id, t.time - spec.window, t.time)
        + tuple(
            brute_force.indicators(
                (other for other in txns if other.user_id == t.user_id), t.time, spec
            )
        )
        for t in txns
    ]
    assert_same_rows(
        rolling(make_parsed_messages_df(either_spark, txns), spec), expected
    )


def test_rolling_windows_rejects_mismatched_categories(spark):
    with pytest.raises(ValueError):
        rolling_windows(
            make_parsed_messages_df(spark, []),
            [STANDARD_SPEC, IndicatorSpec(7, ("wire",))],
        )


def test_indicators_on_arrival_exclude_later_messages(spark):
    messages = assign_message_ids(
        [
            make_txn(1, 1),
            make_txn(2, 10),
            make_txn(3, 100, -HOUR, arrival=NOON),
            make_txn(4, 1000, SECOND),
        ]
    )
    actual = values(
        indicators_on_arrival(make_parsed_messages_df(spark, messages)),
        "message_id",
        SUM,
    )
    assert actual == [(1, 1), (2, 11), (3, 100), (4, 1111)]


def test_correction_retracts_previous_amount_from_sum_and_max(spark):
    messages = assign_message_ids(
        [
            make_txn(1, 900),
            make_txn(2, 10),
            make_txn(1, 5),
            make_txn(2, 10, kind="wire"),
            make_txn(1, 7, user_id=2),
        ]
    )
    actual = values(
        indicators_on_arrival(make_parsed_messages_df(spark, messages)),
        "message_id",
        SUM,
        MAX,
    )
    assert actual == [(1, 900, 900), (2, 910, 900), (3, 15, 10), (4, 5, 5), (5, 7, 7)]


def test_state_entry_expires_exactly_at_ttl(spark):
    arrivals = [NOON, NOON + HOUR - MILLISECOND, NOON + HOUR]
    messages = assign_message_ids(
        make_txn(i, 10**i, arrival=arrival) for i, arrival in enumerate(arrivals)
    )
    assert values(
        indicators_on_arrival(make_parsed_messages_df(spark, messages), ttl=HOUR), SUM
    ) == [1, 11, 110]


@pytest.mark.parametrize("seed", [5, 6])
def test_indicators_on_arrival_match_sequential_reference(either_spark, seed):
    rng = random.Random(seed)
    initial_state = list(
        {t[:2]: t for t in transactions(rng, 150, START, days=2)}.values()
    )
    messages = (
        transactions(rng, 400, START + 2 * DAY + SECOND, days=4)
        + make_boundary_transactions()
    )
    actual_df = indicators_on_arrival(
        make_parsed_messages_df(either_spark, messages),
        STANDARD_SPEC,
        make_parsed_messages_df(either_spark, initial_state),
        ttl=DAY,
    )
    assert_same_rows(
        actual_df,
        brute_force.compute_features_on_arrival(messages, initial_state, ttl=DAY),
    )


def test_declined_withdrawal_does_not_count_toward_limit(spark):
    requests = [
        make_txn(1, 900),
        make_txn(2, 200),
        make_txn(3, 100),
        make_txn(4, 1, 2 * DAY),
        make_txn(5, 1000, 2 * DAY + SECOND),
    ]
    decisions_df = simulate_rolling_limit(
        make_parsed_messages_df(spark, requests), CASH_LIMIT, 2 * DAY
    )
    assert values(decisions_df, "transaction_id", "used_before", "approved") == [
        (1, 0, True),
        (2, 900, False),
        (3, 900, True),
        (4, 1000, False),
        (5, 0, True),
    ]


def test_limit_decisions_match_sequential_reference(either_spark):
    requests = assign_unique_transaction_ids(
        transactions(random.Random(7), 60, START, days=6) + make_boundary_transactions()
    )
    decisions_df = simulate_rolling_limit(
        make_parsed_messages_df(either_spark, requests),
        CASH_LIMIT,
        2 * DAY,
        slices_per_turn=1,
    )
    assert_same_rows(
        decisions_df, brute_force.compute_limit_decisions(requests, CASH_LIMIT, 2 * DAY)
    )


def test_limit_decisions_match_reference_across_inactivity_gaps_and_arrow_batches(
    spark,
):
    session = create_session(
        spark,
        {SLICE_ROWS_SETTING: "20", "spark.sql.execution.arrow.maxRecordsPerBatch": "9"},
    )
    rng = random.Random(9)
    # Insert an inactivity gap longer than the window after every 100 requests.
    requests = [
        make_txn(n, rng.randrange(-50, 400), n * HOUR + n // 100 * 3 * DAY)
        for n in range(400)
    ]
    decisions_df = simulate_rolling_limit(
        make_parsed_messages_df(session, requests),
        CASH_LIMIT,
        2 * DAY,
        slices_per_turn=2,
    )
    assert_same_rows(
        decisions_df, brute_force.compute_limit_decisions(requests, CASH_LIMIT, 2 * DAY)
    )
    assert {
        re.search(r"turn=(\d+)", file)[1] for file in decisions_df.inputFiles()
    } == {"0", "1", "2"}


def test_limit_replay_uses_latest_version_of_cash_withdrawals(spark, sample_dir):
    withdrawals = select(
        "SELECT user_id, transaction_id, transaction_amount, event_timestamp FROM latest_stored "
        "WHERE transaction_type = 'atm' AND dep_or_withdraw = 'credit'",
        sample_dir,
    )
    expected = brute_force.compute_limit_decisions(
        (Txn(*row) for row in withdrawals), CASH_LIMIT, 2 * DAY
    )
    assert_same_rows(rolling_limit_replay(spark, sample_dir), expected)


def test_rows_filtered_from_output_still_contribute_to_aggregates(either_spark):
    txns = [make_txn(i, 1, i * MINUTE) for i in range(30)] + [
        make_txn(n, 1, user_id=2) for n in (0, 29)
    ]
    txns_df = make_parsed_messages_df(either_spark, txns)
    actual_df = rolling(txns_df, only=txns_df["transaction_id"] >= 28)
    assert values(actual_df, "user_id", "transaction_id", SUM) == [
        (1, 28, 29),
        (1, 29, 30),
        (2, 29, 2),
    ]
