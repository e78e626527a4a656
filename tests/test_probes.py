"""Tests for the per-task evaluation of probes (range aggregate queries), run without Spark."""

import random

import pyarrow as pa
import pytest

from ledgertide.operators import probes


def random_row(rng: random.Random, row_id: int) -> dict[str, int]:
    """Generate a row that is an entry, a probe, both or neither, with many ties in `place` and validity bounds."""
    valid_from = rng.randrange(40)
    cents = rng.randrange(-50, 50)
    return {
        "number": row_id,
        "user_id": rng.choice([1, 1, 1, 2, 3]),
        "slice": rng.randrange(2),
        "place": rng.randrange(30),
        "slot": rng.randrange(-1, 2),
        "born_at": valid_from,
        "born_id": rng.randrange(3),
        "died_at": valid_from + rng.randrange(40),
        "died_id": rng.randrange(3),
        "amount_count": rng.randrange(3),
        "amount_high": rng.randrange(-2, 3),
        "amount_low": cents,
        "amount_max": cents,
        "amount_min": cents,
        "from_place": rng.randrange(20),
        "to_place": rng.randrange(30),
    }


def answer(probe: dict[str, int], rows: list[dict[str, int]]) -> dict[str, int | None]:
    result = {"number": probe["number"]}
    for slot, prefix in enumerate("ab"):
        matching_rows = [
            row
            for row in rows
            if (row["user_id"], row["slice"], row["slot"])
            == (probe["user_id"], probe["slice"], slot)
            and row["amount_count"]
            and probe["from_place"] <= row["place"] <= probe["to_place"]
            and (row["born_at"], row["born_id"]) <= (probe["born_at"], probe["born_id"])
            and (row["died_at"], row["died_id"]) > (probe["born_at"], probe["born_id"])
        ]
        for name in ("count", "high", "low"):
            result[f"{prefix}_{name}"] = sum(
                row[f"amount_{name}"] for row in matching_rows
            )
        result[f"{prefix}_max"] = max(
            (row["amount_max"] for row in matching_rows), default=None
        )
        result[f"{prefix}_min"] = min(
            (row["amount_min"] for row in matching_rows), default=None
        )
    return result


@pytest.mark.parametrize("batch_rows", [1, 37, 1000])
@pytest.mark.parametrize("row_count", [0, 1, 12, 600])
def test_probe_results_are_independent_of_batch_boundaries(
    monkeypatch, row_count, batch_rows
):
    monkeypatch.setattr(probes, "_CHUNK_ROWS", 50)
    rng = random.Random(row_count)
    rows = [random_row(rng, row_id) for row_id in range(row_count)]
    sorted_rows = sorted(
        rows, key=lambda row: (row["user_id"], row["slice"], row["place"])
    )
    batches = pa.Table.from_pylist(sorted_rows).to_batches(batch_rows)
    actual = [
        row
        for batch in probes.answer_probes(batches, "ab", ["number"])
        for row in batch.to_pylist()
    ]
    expected = [
        answer(row, rows) for row in rows if row["from_place"] <= row["to_place"]
    ]
    assert sorted(actual, key=lambda row: row["number"]) == expected
