"""Tests for the CLI commands, run in the shared test SparkSession."""

import shlex
from pathlib import Path

import pytest

from ledgertide.cli import build_parser, main
from ledgertide.functions.times import DAY, HOUR, MINUTE
from ledgertide.sources.keyed_table import open_table
from ledgertide.sources.layouts import HISTORY
from tests.support.feed import TopicHarness
from tests.support.rows import NOON, make_history_df, make_txn, values


@pytest.fixture
def run(spark, folder, tmp_path: Path, monkeypatch):
    """Seed the test directory with history data and return a CLI runner that expands `@` to that directory."""
    monkeypatch.setattr("ledgertide.cli.build_session", lambda *_: spark)
    txns = [
        make_txn(1, 1, -5 * DAY),
        make_txn(2, 10, -HOUR),
        make_txn(2, 10, -HOUR),
        make_txn(3, 100, kind="wire"),
    ]
    HISTORY.write(make_history_df(spark, txns), folder / "history")
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)]
    )


def test_snapshot_applies_as_of_window_and_category_options(run, spark, tmp_path):
    run(
        "snapshot --history @history --indicators @out --quarantine @bad "
        "--as-of 2024-03-13T13:00:00+01:00 --window-days 7 --types atm wire --directions credit"
    )
    output_df = spark.read.csv(str(tmp_path / "out"), header=True)
    assert values(output_df, "last_7d_tot_atm_credit", "last_7d_tot_wire_credit") == [
        ("21.00", "100.00")
    ]


def test_backfill_and_export_commands(run, spark, folder):
    run("rolling-backfill --history @history --indicators @rolling --quarantine @bad")
    run(
        "snapshot-backfill --history @history --indicators @daily --first 2024-03-12 --last 2024-03-14"
    )
    run("export --table @rolling --output @plain")
    assert values(spark.read.parquet((folder / "plain").uri), "transaction_id") == [
        1,
        2,
        3,
    ]
    assert values(open_table(folder / "daily").read(), "dt") == ["2024-03-14"]


def test_streaming_jobs_consume_published_history(run, spark, tmp_path):
    run("publish --history @history --topic @topic --quarantine @bad")
    consumer_args = "--topic @topic --quarantine @bad --from-oldest --catch-up"
    run(f"history-stream {consumer_args} --checkpoint @c1 --history @copy")
    run(f"archive-stream {consumer_args} --checkpoint @c2 --archive @archive")
    run(
        f"rolling-stream {consumer_args} --checkpoint @c3 --archive @archive --indicators @rolling --metrics @m3"
    )
    all_time_args = "--window-days 99999"
    run(
        f"snapshot-stream {consumer_args} --checkpoint @c4 --history @copy --indicators @now --metrics @m4 {all_time_args}"
    )
    assert [
        spark.read.csv(str(tmp_path / name)).count() for name in ("archive", "rolling")
    ] == [8, 4]
    assert values(
        spark.read.csv(str(tmp_path / "now"), header=True), "last_99999d_tot_atm_credit"
    ) == ["42.00"]


def test_snapshot_stream_emits_final_tick_without_later_message(run, spark, folder):
    TopicHarness(folder).send(make_txn(9, 1000))
    consumer_args = "--topic @topic --quarantine @bad --checkpoint @c --from-oldest --catch-up --arrival-clock"
    run(
        f"snapshot-stream {consumer_args} --history @history --indicators @out --metrics @m --tick-seconds 3600"
    )
    assert values(
        spark.read.csv((folder / "out").uri, header=True), "last_2d_tot_atm_credit"
    ) == ["1020.00"]


@pytest.mark.parametrize(
    "command",
    ["reorder-stream --quarantine @bad --ordered", "late-routing-stream --indicators"],
)
def test_watermark_delay_is_configurable(run, spark, folder, command):
    TopicHarness(folder).send(
        make_txn(1),
        make_txn(2, at=-7 * MINUTE, arrival=NOON),
        make_txn(3, at=-11 * MINUTE, arrival=NOON),
    )
    run(
        f"{command} @out --late @late --topic @topic --checkpoint @c --from-oldest --catch-up --watermark-minutes 10"
    )
    assert values(spark.read.parquet((folder / "late").uri), "transaction_id") == [3]


def test_sql_and_snapshot_from_totals_commands(run, spark, folder):
    TopicHarness(folder).send(make_txn(8, 1000), make_txn(9, 2000, HOUR))
    consumer_args = "--topic @topic --from-oldest --catch-up"
    table_args = "--archive @archive --indicators @rolling"
    run(
        f"rolling-stream {consumer_args} {table_args} --checkpoint @c1 --quarantine @bad --metrics @m --tidy"
    )
    join_sql = "SELECT last_2d_atm_credit_sum AS total FROM rolling_rows JOIN transaction_archive USING (transaction_id)"
    run(f"sql {table_args} --output @answer '{join_sql}'")
    run(
        f"totals-stream {consumer_args} --checkpoint @c2 --history @history --totals @totals"
    )
    run(
        "snapshot-from-totals --totals @totals --end 2024-03-14 --window-days 7 --output @week"
    )
    assert values(spark.read.parquet((folder / "answer").uri), "total") == [1000, 3000]
    assert values(
        spark.read.parquet((folder / "week").uri), "last_7d_tot_atm_credit"
    ) == [3021]


def test_history_maintenance_commands(run, folder):
    run("merge-files --files @history --table @table --quarantine @bad")
    run("compact --table @table")
    run("purge --table @table --cold @cold --before 2024-03-10")
    assert [
        values(open_table(folder / name).read(), "transaction_id")
        for name in ("cold", "table")
    ] == [[1], [2, 3]]


def test_query_command_runs_named_query(run, spark, tmp_path, awkward_dir):
    run(f"query history_load_report --data {awkward_dir} --output @report")
    assert "valid_rows" in spark.read.parquet(str(tmp_path / "report")).columns


@pytest.mark.parametrize(
    "line",
    [
        "",
        "compact",
        "compact --table t --conf x",
        "purge --table t --cold c --before soon",
        "query x --data d",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())
