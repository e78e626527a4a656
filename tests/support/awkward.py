"""Generators for small test tables with a high proportion of edge cases.

Timestamps fall within a second of a coarse grid, so rows tie and land on window, tick and expiry
boundaries. The data is skewed: one user has a third of the rows, and one transaction is duplicated
many times. All data is synthetic, including the corrupted payloads and lines.
"""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from ledgertide.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MILLISECOND,
    MINUTE,
    SECOND,
)
from ledgertide.sources.tables import SCHEMAS
from tests.support.rows import Txn, make_arrow_table

_TYPES = (
    ["atm"] * 8
    + ["check"] * 5
    + ["wire", "plp", None, "", " atm", "ATM", 'a,"b"\\', "two\r\nlines", "chèque"]
)
_DIRECTIONS = ["credit"] * 8 + ["dep"] * 5 + [None, "dep ", "withdraw"]
_USERS = [7] * 6 + [-(2**63), 2**63 - 1, 0, *range(10, 19)]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff\xfe",
    b"null",
    b"[{}]",
    b"{}",
    b'{"user_id": 1',
    b'{"user_id": 1} tail',
    b"{'a': 1}",
]
_PROPS = [
    '{"k": 4}',
    '{"k": -2}',
    '{"k": 7}',
    '{"k": "4"}',
    '{"k": 2.5}',
    '{"j": {"k": 2}}',
    '{"k": 2',
    None,
]
_BLANK_ROW = (*[None] * 7, "2024-03-02")
_SETTINGS = [
    ("standard", 2, ["atm", "check"], ["dep", "credit"], 5, 2),
    ("instant", 0, ["atm", "atm", None, ""], ["credit"], 0, 0),
    (
        "forever",
        2**31 - 1,
        ["wire", "unheard of"],
        ["dep", "credit"],
        2**31 - 1,
        2**31 - 1,
    ),
    ("negative", -1, ["atm"], ["dep"], -1, -1),
    ("paused", 2, [], ["dep"], 360, 1),
    ("blank", None, None, None, None, None),
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in `SCHEMAS` to Parquet, using an empty table for any missing from `tables`."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    history_txns = transactions(rng, 700, datetime(2024, 3, 1), days=12)
    live_txns = transactions(rng, 500, datetime(2024, 3, 13), days=5)
    return {
        "txn_messages": [_make_message(rng, transaction) for transaction in live_txns],
        "txn_history": [
            _make_history_row(rng, transaction) for transaction in history_txns
        ]
        + [_BLANK_ROW] * 2,
        "txn_archive": [
            _make_archive_row(rng, txn)
            for txn in rng.choices(history_txns, k=700)
            if txn.arrival.day >= 9
        ],
        "history_files": _make_history_files(
            rng,
            history_txns[:60] + transactions(rng, 90, datetime(2024, 2, 28), days=2),
        ),
        "batch_runs": [
            _random_batch_run(rng, batch_id) for batch_id in rng.sample(range(100), 25)
        ],
        "indicator_settings": _SETTINGS,
        "events": [_random_event(rng) for _ in range(300)],
    }


def transactions(
    rng: random.Random, count: int, start: datetime, days: int
) -> list[Txn]:
    """Generate valid transactions sorted by arrival time, with out-of-order message IDs."""
    txns = []
    for message_id in rng.sample(range(-count, 10 * count), count):
        grid_time = start + 6 * HOUR * rng.randrange(4 * days)
        lag = rng.choice(
            [0 * DAY] * 12
            + [5 * MINUTE, 5 * MINUTE, 6 * HOUR, DAY, 2 * DAY, -6 * HOUR, 400 * DAY]
        )
        new_txn = Txn(
            rng.choice(_USERS),
            rng.randrange(count // 8),
            Decimal(
                rng.choice(
                    [rng.randrange(-5_000, 60_000)] * 6
                    + [0, 1, 50_000, 100_000, 10**14]
                )
            )
            / 100,
            grid_time - lag + SECOND * rng.choice([0, 0, 1, -1]),
            rng.choice(_TYPES),
            rng.choice(_DIRECTIONS),
        )
        first_txn = new_txn._replace(user_id=7, kind="atm")
        selected_txn = (
            rng.choice([new_txn] * 8 + [txns[0], rng.choice(txns)])
            if txns
            else first_txn
        )
        arrival = grid_time + MILLISECOND * rng.choice([0, 0, 1, -1, 750])
        txns.append(selected_txn._replace(arrival=arrival, message_id=message_id))
    return sorted(
        txns, key=lambda transaction: (transaction.arrival, transaction.message_id)
    )


def _make_record(rng: random.Random, transaction: Txn) -> str:
    text = transaction.record
    variants = [
        text.replace(", ", ",\r\n\t", 1) + "\n",
        '{"user_id": "none", "user_id": [1], "nested": {"user_id": 5, "user_id": 6}, '
        + text[1:],
        text[:-1] + ', "memo": "a \\"quote\\": 1, \\\\ \\u00e9 送金", "flag": true}',
        text.replace('"user_id"', '"\\u0075ser_id"'),
        transaction._replace(transaction_id=f" +{transaction.transaction_id} ").record,
        transaction._replace(amount=transaction.amount + Decimal("0.005")).record,
        transaction._replace(
            **{rng.choice(["user_id", "transaction_id", "amount", "time"]): None}
        ).record,
    ]
    return rng.choice([text] * 14 + variants)


def _make_message(rng: random.Random, transaction: Txn) -> tuple:
    payload = (
        rng.choice(_MALFORMED_PAYLOADS)
        if rng.random() < 0.07
        else _make_record(rng, transaction).encode()
    )
    if payload and transaction.message_id % 23 == 0:
        payload = payload.replace(b'"user_id"', b'"userId"').replace(
            b'"transaction_amount"', b'"amount"'
        )
    return *transaction.as_message()[:-1], payload


def _make_history_row(rng: random.Random, transaction: Txn) -> tuple:
    row = list(transaction.as_history())
    if rng.random() < 0.12:
        row[rng.randrange(7)] = None
    if rng.random() < 0.04:
        row[1] = rng.choice(
            [
                "",
                "2024-03-12",
                "2024-03-11 24:00:00",
                "2024-03-12T10:00:00",
                "1969-12-31 23:59:59",
            ]
        )
    return tuple(row)


def _make_archive_row(rng: random.Random, txn: Txn) -> tuple:
    text = rng.choice([_make_record(rng, txn)] * 20 + [None, txn.record[:40]])
    float_amount = rng.choice(
        [float(txn.amount)] * 20 + [None, float("nan"), float("inf"), 0.125, 1e17]
    )
    return (
        txn.user_id,
        float_amount,
        txn.direction,
        txn.time_text,
        0,
        txn.kind,
        text,
        f"{txn.arrival:%Y-%m-%d}",
    )


def _make_history_files(rng: random.Random, history_txns: list[Txn]) -> list[tuple]:
    def to_csv_line(transaction: Txn) -> str:
        fields = [
            "" if value is None else str(value).replace("\r\n", " ")
            for value in _make_history_row(rng, transaction)
        ]
        quoted = (
            (
                '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'
                if "," in field
                else field
            )
            for field in fields
        )
        return ",".join(list(quoted)[: rng.choice([7] * 8 + [3, 4, 8])])

    names = [
        "part-0.csv",
        "part 1+%41:é.csv",
        "deeper/part-2.csv",
        "_temporary/0/a.csv",
        ".a.csv.tmp",
        "_x=1/a.csv",
    ]
    paths = [f"dt=2024-02-2{day}/{name}" for day in (8, 9) for name in names] + [
        "undated.csv"
    ]
    files = [
        ("dt=2024-02-28/_SUCCESS", ""),
        ("dt=2024-02-28/empty.csv", ""),
        ("dt=2024-02-29/header.csv", "a,b\n"),
    ]
    for path in paths:
        lines = [
            "",
            *map(to_csv_line, rng.choices(history_txns, k=12)),
            "  ",
            "transaction_amount,user_id",
            *map(to_csv_line, history_txns[:3]),
        ]
        files.append(
            (path, rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"]))
        )
    return files


def _random_batch_run(rng: random.Random, batch_id: int) -> tuple:
    start_time = (
        datetime(2024, 3, 13)
        + 6 * HOUR * rng.randrange(16)
        + MILLISECOND * rng.choice([0, 0, 1, 1500])
    )
    return (
        batch_id,
        start_time,
        rng.choice(
            [
                None,
                start_time,
                start_time - SECOND,
                start_time + MINUTE,
                start_time + MINUTE,
            ]
        ),
    )


def _random_event(rng: random.Random) -> tuple:
    return (
        rng.randrange(100),
        datetime(2024, 1, 12)
        + DAY * rng.randrange(5)
        + MICROSECOND * rng.choice([0, 1, -1]),
        rng.choice([*range(8), None]),
        rng.choice(["click", "click", "view", "view", "Click", "atm", None]),
        rng.choice(
            [rng.uniform(-5, 500)] * 5
            + [1.005, 2.675, None, float("nan"), float("inf"), 1e20]
        ),
        rng.choice(_PROPS),
    )
