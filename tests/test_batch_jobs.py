"""Tests for batch job idempotency, failure recovery and row count reconciliation."""

import random
from datetime import date, datetime

import pytest

from ledgertide.functions.times import DAY, HOUR
from ledgertide.jobs.history import (
    HistoryTable,
    RowCountMismatch,
    load_files,
    migrate_archive,
    refile_by_event_date,
)
from ledgertide.jobs.indicators import (
    MidnightSnapshots,
    ValidityRanges,
    backfill_rolling,
    write_snapshot,
)
from ledgertide.settings import IndicatorSpec
from ledgertide.sources.history import read_bundle, unpack_bundle
from ledgertide.sources.keyed_table import open_table
from ledgertide.sources.layouts import HISTORY, Layout
from ledgertide.sources.tables import Tables
from tests.support.awkward import transactions
from tests.support.rows import (
    NOON,
    Txn,
    assert_same_rows,
    make_history_df,
    make_txn,
    values,
)

FIRST, LAST = date(2024, 3, 9), date(2024, 3, 12)


@pytest.fixture
def history(spark):
    return make_history_df(
        spark, transactions(random.Random(8), 120, datetime(2024, 3, 8), days=5)
    )


def test_snapshot_write_is_idempotent_per_as_of_time(spark, folder):
    HISTORY.write(
        make_history_df(
            spark, [Txn(), Txn(transaction_id=None), Txn(None), Txn(time=None)]
        ),
        folder / "in",
    )
    for as_of in (NOON, NOON, NOON + HOUR):
        table = write_snapshot(folder / "in", folder / "out", folder / "bad", as_of)
    assert values(table.read(), "window_end", "last_2d_tot_atm_credit") == [
        (NOON, 20),
        (NOON + HOUR, 20),
    ]
    assert (folder / "out/dt=2024-03-13/_SUCCESS").exists()
    assert values(open_table(folder / "bad").read(), "reason") == [
        "bad_time",
        "bad_user_id",
    ]


def test_snapshot_rerun_includes_late_data_and_rejects_schema_mismatch(spark, folder):
    for name, txns in {
        "early": [make_txn(1, 1), make_txn(1, 5, user_id=2)],
        "late": [make_txn(1, 1), make_txn(2, 10)],
    }.items():
        HISTORY.write(make_history_df(spark, txns), folder / name)
    for name, as_of in (("early", NOON), ("early", NOON + HOUR), ("late", NOON)):
        table = write_snapshot(folder / name, folder / "out", folder / "bad", as_of)
    with pytest.raises(ValueError, match="other columns"):
        write_snapshot(
            folder / "late", folder / "out", folder / "bad", NOON, IndicatorSpec(7)
        )
    totals = values(table.read(), "window_end", "last_2d_tot_atm_credit")
    assert totals == [(NOON, 11), (NOON + HOUR, 1), (NOON + HOUR, 5)]


def test_rolling_backfill_is_idempotent(spark, folder):
    history_df = make_history_df(
        spark, [make_txn(1, 5), make_txn(1, 3, arrival=NOON + DAY), Txn(amount=None)]
    )
    for _ in range(2):
        table = backfill_rolling(history_df, folder / "out", folder / "bad")
    assert values(table.read(), "last_2d_atm_credit_sum") == [3]
    assert values(open_table(folder / "bad").read(), "reason") == ["bad_amount"]


def test_backfill_overwrites_only_partitions_in_date_range(folder, history):
    snapshots = MidnightSnapshots(folder)
    snapshots.backfill(history, FIRST, LAST)
    other_partition_rows = snapshots.table.read().where(f"dt != '{LAST}'").collect()
    snapshots.backfill(history.limit(0), LAST, LAST)
    assert_same_rows(snapshots.table.read(), other_partition_rows)


def test_restatement_matches_final_snapshots_and_is_idempotent(folder, history):
    published = MidnightSnapshots(folder / "published")
    final = MidnightSnapshots(folder / "final")
    published.backfill(history, FIRST, LAST, as_published=True)
    final.backfill(history, FIRST, LAST)
    assert not published.restate(history, FIRST, LAST).isEmpty()
    assert published.restate(history, FIRST, LAST).isEmpty()
    assert_same_rows(published.table.read(), final.table.read())


def test_incremental_validity_ranges_match_single_run(folder, history):
    start = datetime(2024, 3, 9)
    incremental = ValidityRanges(folder / "stepwise", 6 * HOUR)
    single_run = ValidityRanges(folder / "at_once", 6 * HOUR)
    for hours in (0, 25, 25, 72):
        incremental.extend(history, start, start + hours * HOUR)
    single_run.extend(history, start, start + 72 * HOUR)
    assert_same_rows(incremental.read(), single_run.read())


def test_every_data_line_is_loaded_or_quarantined(spark, folder, awkward_dir):
    bundle = Tables(spark, awkward_dir).history_files()
    unpack_bundle(bundle, folder / "files")
    loaded_df = load_files(folder / "files", folder / "out", folder / "bad").read()
    rejected_df = open_table(folder / "bad").read()
    assert (
        loaded_df.count() + rejected_df.where("file_path IS NOT NULL").count()
        == read_bundle(bundle).count()
    )


def test_every_archive_row_is_migrated_or_quarantined(spark, folder, awkward_dir):
    archive_df = Tables(spark, awkward_dir).archive()
    migrated_df = migrate_archive(archive_df, folder / "out", folder / "bad").read()
    assert (
        migrated_df.count() + open_table(folder / "bad").read().count()
        == archive_df.count()
    )


def test_merge_missing_is_idempotent(spark, folder, awkward_dir):
    table = HistoryTable(folder / "history")
    lines_df = read_bundle(Tables(spark, awkward_dir).history_files())
    table.merge_missing(lines_df, folder / "bad")
    merged_rows = table.read().collect()
    table.merge_missing(lines_df, folder / "bad")
    assert merged_rows
    assert_same_rows(table.read(), merged_rows)


def test_compaction_reduces_file_count_and_preserves_duplicate_counts(folder, history):
    table = HistoryTable(folder)
    for _ in range(2):
        table.add(history.repartition(4))
        files_before = len(table.read().inputFiles())
        table.compact()
    assert len(table.read().inputFiles()) < files_before
    assert sum(values(table.read(), "copies")) == 2 * history.count()


def test_compaction_is_not_committed_on_row_count_mismatch(
    folder, history, monkeypatch
):
    table = HistoryTable(folder)
    original_write = Layout.write
    table.add(history)
    monkeypatch.setattr(
        Layout,
        "write",
        lambda layout, df, target: original_write(layout, df.limit(5), target),
    )
    with pytest.raises(RowCountMismatch):
        table.compact()
    assert_same_rows(HistoryTable(folder).read().select(history.columns), history)


@pytest.mark.parametrize("loads_in_between", [0, 1])
def test_interrupted_purge_retried_with_later_cutoff_does_not_lose_or_duplicate_rows(
    spark, folder, monkeypatch, loads_in_between
):
    working = HistoryTable(folder / "working")
    cold = HistoryTable(folder / "cold")
    txns = [
        make_txn(0, at=-12 * DAY),
        make_txn(1, at=-9 * DAY),
        make_txn(2, at=-DAY, arrival=NOON - 9 * DAY),
        make_txn(3),
    ]
    working.add(make_history_df(spark, txns))
    retained_files = working.table.read_partitions(["2024-03-13"]).inputFiles()

    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(working.table, "replace_partitions", interrupt)
        working.purge(cold, NOON - 10 * DAY)
    for _ in range(loads_in_between):
        working.add(make_history_df(spark, []))
    for _ in range(2):
        working.purge(cold, NOON - 7 * DAY)
    assert (
        values(cold.read(), "transaction_id"),
        values(working.read(), "transaction_id"),
    ) == ([0, 1], [2, 3])
    working.purge(cold, NOON)
    assert (
        values(cold.read(), "transaction_id"),
        values(working.read(), "transaction_id"),
    ) == ([0, 1, 2], [3])
    assert working.table.read_partitions(["2024-03-13"]).inputFiles() == retained_files


def test_repartitioning_by_event_date_is_idempotent(folder, history):
    for _ in range(2):
        table = refile_by_event_date(history, folder)
    assert_same_rows(table.read().drop("event_date"), history)
