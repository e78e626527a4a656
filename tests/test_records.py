"""Tests for parsing messages and stored rows. All records, including malformed ones, are synthetic."""

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from ledgertide.operators.records import (
    WIRE_FIELDS,
    parse_messages,
    parse_text_fields,
    wire_payload,
    with_event_time,
)
from ledgertide.plans.ingest.queries import history_publish_job
from ledgertide.sources.layouts import HISTORY, HISTORY_FIELDS_AS_TEXT
from tests.support.brute_force import CENT
from tests.support.rows import (
    NOON,
    Txn,
    assert_same_rows,
    make_df,
    make_history_df,
    values,
)
from tests.support.runs import select

VALID_FIELDS = {
    "user_id": "7",
    "transaction_amount": "12.5",
    "dep_or_withdraw": '"dep"',
    "timestamp_str": '"2024-03-13 12:00:00"',
    "transaction_id": "8",
    "transaction_type": '"atm"',
}
ID_CASES = {
    "0": 0,
    "-5": -5,
    '" +007 "': 7,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "9223372036854775808": None,
    "7.0": None,
    "1e3": None,
    '"7\\n"': None,
    '"\\u0667"': None,
    '""': None,
    "true": None,
    "[7]": None,
    "null": None,
}
AMOUNT_CASES = {
    "1.005": "1.01",
    "-1.005": "-1.01",
    "2.674999999999999999999": "2.67",
    "0.004": "0.00",
    "5E-3": "0.01",
    "1.5e2": "150.00",
    '" +.5 "': "0.50",
    '"5."': "5.00",
    "1234567890123456.78": "1234567890123456.78",
    "9999999999999999.994": "9999999999999999.99",
    "9999999999999999.995": None,
    "1e-999999999": "0.00",
    "1e999999999": None,
    '"1,000"': None,
    '"NaN"': None,
    '"1d"': None,
    '""': None,
}
TIMESTAMP_CASES = {
    "1970-01-01 00:00:00": datetime(1970, 1, 1),
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    "1969-12-31 23:59:59": None,
    "2023-02-29 00:00:00": None,
    "2024-03-13 24:00:00": None,
    "2024-03-13 23:59:60": None,
    "2024-03-13T12:00:00": None,
    "2024-03-13 12:00:00.5": None,
    "2024-03-13 12:00:00 ": None,
    "2024-3-13 12:00:00": None,
    "2024-03-13": None,
}


def record(**overrides: str) -> str:
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in {**VALID_FIELDS, **overrides}.items()
        )
        + "}"
    )


def parsed(spark, payloads: list[str | bytes | None]) -> list[Row]:
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    return (
        parse_messages(make_df(spark, enumerate(encoded), "place int, payload binary"))
        .orderBy("place")
        .collect()
    )


@pytest.fixture(
    params=[{}, {"memo": '"an extra field"'}], ids=["usual layout", "other layout"]
)
def extra(request) -> dict[str, str]:
    return request.param


def test_ids_must_be_64_bit_integers(spark, extra):
    rows = parsed(
        spark, [record(user_id=text, transaction_id=text, **extra) for text in ID_CASES]
    )
    assert [(row.user_id, row.transaction_id) for row in rows] == [
        (value, value) for value in ID_CASES.values()
    ]


def test_amounts_are_parsed_as_decimals_and_rounded_half_up(spark, extra):
    rows = parsed(
        spark, [record(transaction_amount=text, **extra) for text in AMOUNT_CASES]
    )
    assert [row.transaction_amount for row in rows] == [
        text and Decimal(text) for text in AMOUNT_CASES.values()
    ]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**22), 10**22), st.integers(-24, -7)),
        min_size=40,
        max_size=80,
    )
)
def test_amount_parsing_avoids_floating_point_precision_loss(spark, decimal_parts):
    amounts = [
        Decimal(f"{coefficient}e{exponent}") for coefficient, exponent in decimal_parts
    ]
    rows = parsed(
        spark,
        [
            record(transaction_amount=f"{amount:{fmt}}")
            for amount in amounts
            for fmt in "fe"
        ],
    )
    assert [row.transaction_amount for row in rows] == [
        a.quantize(CENT, ROUND_HALF_UP) for a in amounts for _ in "fe"
    ]


def test_event_timestamps_require_strict_format(spark, extra):
    rows = parsed(
        spark, [record(timestamp_str=f'"{text}"', **extra) for text in TIMESTAMP_CASES]
    )
    assert [(row.timestamp_str, row.event_timestamp) for row in rows] == list(
        TIMESTAMP_CASES.items()
    )


def test_text_is_unescaped_and_otherwise_unchanged(spark, extra):
    cases = {
        '" ATM "': " ATM ",
        '""': "",
        '"a,\\"b\\"\\\\\\n"': 'a,"b"\\\n',
        '"ch\\u00e8que \\ud83d\\udcb6"': "chèque 💶",
        "null": None,
        **{
            number: number
            for number in ("5", "-0", "12345678.9", "1.50", "1e400", "2E-3")
        },
        '"1.50"': "1.50",
        "true": "true",
        **{
            nested: nested
            for nested in (
                '{"a":[1]}',
                '[1.50,"1.50",-2E-3]',
                '{"1":12345678.9,"b":{"c":1e400}}',
            )
        },
        '"[1.50, \\"2\\"]"': '[1.50, "2"]',
    }
    rows = parsed(spark, [record(transaction_type=text, **extra) for text in cases])
    assert [row.transaction_type for row in rows] == list(cases.values())
    assert all(row.reason is None for row in rows)


def test_top_level_keys_match_exactly_and_last_duplicate_wins(spark):
    payloads = [
        record()[:-1] + ', "user_id": 9}',
        record()[:-1] + ', "user_id": null}',
        record(nested='{"user_id": 9}'),
        record().replace("user_id", "\\u0075ser_id"),
        record().replace("user_id", "USER_ID"),
    ]
    assert [row.user_id for row in parsed(spark, payloads)] == [9, None, 7, 7, None]


def test_payload_must_be_a_single_valid_json_object(spark):
    valid_json = record()
    invalid_payloads = [
        valid_json[:-1],
        valid_json + " tail",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json + "]}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        valid_json.replace("12.5", "NaN"),
        valid_json.replace("12.5", "012"),
        valid_json.replace("}", ",}"),
        valid_json.encode().replace(b"atm", b"\xff"),
        "null",
        " ",
    ]
    padded_row, *rows = parsed(spark, [f" \r\n{valid_json}\t", *invalid_payloads])
    assert padded_row.reason is None
    assert {(row.reason, *(row[name] for name in WIRE_FIELDS)) for row in rows} == {
        ("not_a_record", *[None] * 6)
    }


def test_rejection_reason_is_first_failed_validation(spark):
    reasons = {
        None: "no_payload",
        "": "no_payload",
        "{}": "bad_user_id",
        record(transaction_id="null", transaction_amount="null"): "bad_transaction_id",
        record(transaction_amount='"much"', timestamp_str="null"): "bad_amount",
        record(timestamp_str="1710331200"): "bad_time",
        record(transaction_amount="-1", dep_or_withdraw="null"): None,
    }
    assert [row.reason for row in parsed(spark, list(reasons))] == list(
        reasons.values()
    )


def test_csv_fields_use_same_parsing_rules_as_json(spark):
    raw_rows = [(" 1.005 ", "2024-03-13 12:00:00", "+7", "8.0", " atm", None, "never")]
    parsed_df = parse_text_fields(make_df(spark, raw_rows, HISTORY_FIELDS_AS_TEXT))
    assert_same_rows(
        parsed_df,
        [(Decimal("1.01"), "2024-03-13 12:00:00", 7, None, " atm", None, NOON)],
    )


def test_with_event_time_ignores_stored_event_timestamp(spark):
    stale_row = (*Txn().as_history()[:6], datetime(2001, 1, 1), "2024-03-13")
    assert values(
        with_event_time(make_df(spark, [stale_row], HISTORY.columns)), "event_timestamp"
    ) == [NOON]


def test_wire_payload_preserves_null_fields_and_decimal_precision(spark):
    history_df = make_history_df(
        spark, [Txn(amount=Decimal("9999999999999999.99"), kind=None)]
    )
    payload = json.loads(
        history_df.select(wire_payload()).first()[0], parse_float=Decimal
    )
    assert (payload["transaction_amount"], payload["transaction_type"]) == (
        Decimal("9999999999999999.99"),
        None,
    )


def test_published_history_matches_valid_stored_rows(spark, awkward_dir):
    published = history_publish_job(spark, awkward_dir).collect()
    expected = select(
        f"SELECT {', '.join(WIRE_FIELDS)} FROM stored WHERE is_valid", awkward_dir
    )
    assert_same_rows([row[:-1] for row in published], expected)
    for row in published:
        assert list(json.loads(row.payload, parse_float=Decimal).items()) == [
            (name, row[name]) for name in WIRE_FIELDS
        ]
