"""Tests for query plan properties that affect performance on large and skewed datasets."""

import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.times import DAY, HOUR
from ledgertide.operators.audits import emission_drift
from ledgertide.operators.category_reports import category_totals, daily_rollup
from ledgertide.operators.lateness import watermark_advances, with_watermark_passed_at
from ledgertide.operators.rolling import rolling, rolling_windows
from ledgertide.operators.skew import (
    BROADCAST_ROWS_SETTING,
    SLICE_ROWS_SETTING,
    Running,
    Slices,
    join_lookup,
    with_preceding,
)
from ledgertide.operators.snapshot import snapshot_series
from ledgertide.operators.versions import latest_stored
from ledgertide.plans.catalog import all_queries
from ledgertide.plans.staging import StagingArea, stored
from ledgertide.settings import IndicatorSpec
from ledgertide.sources.folders import Location
from ledgertide.sources.history import read_csv_files
from ledgertide.sources.keyed_table import BUCKET_BYTES_SETTING, KeyedTable
from ledgertide.sources.layouts import Layout
from ledgertide.streaming.filters import EnrichmentJob
from ledgertide.streaming.rolling import LateRoutingJob, RollingJob
from tests.support.feed import TopicHarness
from tests.support.rows import (
    NOON,
    assert_same_rows,
    make_history_df,
    assign_message_ids,
    make_txn,
    make_parsed_messages_df,
    values,
)
from tests.support.runs import create_session

ROW_COUNT = 30_000


def make_skewed_df(spark, num_rows: int = ROW_COUNT) -> DataFrame:
    """Build a DataFrame where a third of the rows have key 0 and about a tenth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id % 500 END AS key"
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", key_expr, "nullif(abs(hash(id)) % 9, 0) AS value"
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of each table write."""
    plans, original_write = [], Layout.write

    def write_spy(layout: Layout, df: DataFrame, folder: Location) -> None:
        plans.append(get_query_plan(df))
        original_write(layout, df, folder)

    monkeypatch.setattr(Layout, "write", write_spy)
    return plans


def test_hot_keys_are_split_into_slices_near_target_size(spark):
    df = make_skewed_df(create_session(spark, {SLICE_ROWS_SETTING: "1000"}))
    slices = Slices.measure(df, ["key"], ["id"])
    slice_counts = (
        df.groupBy("key", slices.is_hot.alias("is_hot"), slices.index("id"))
        .count()
        .collect()
    )
    assert {row.key for row in slice_counts if row.is_hot} == {0, None}
    assert max(row["count"] for row in slice_counts) < 2000


@pytest.mark.parametrize(
    ("keys", "descending"), [(["key"], False), (["key"], True), ([], False)]
)
def test_running_aggregates_match_native_window_functions(
    either_spark, keys, descending
):
    df = make_skewed_df(either_spark, 600)
    value = F.col("value")
    aggregates = {
        "sum": Running.sum(value),
        "max": Running.max(value),
        "min": Running.min(value),
    }
    window = Window.partitionBy(*keys).orderBy(F.desc("id") if descending else "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*", *(aggregate(value).over(window) for aggregate in (F.sum, F.max, F.min))
    )
    assert_same_rows(
        with_preceding(df, keys, ["id"], aggregates, descending), expected_df
    )


@pytest.mark.parametrize(
    ("at_most", "is_broadcast"), [(500, True), (501, False), (None, False)]
)
def test_lookup_is_broadcast_when_known_small_and_otherwise_uses_skew_join(
    spark, at_most, is_broadcast
):
    settings = {
        BROADCAST_ROWS_SETTING: "500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    df = make_skewed_df(create_session(spark, settings))
    joined_df = join_lookup(
        df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"], at_most=at_most
    )
    aggregated_df = joined_df.groupBy("key").agg(F.sum(F.col("last") - F.col("id")))
    aggregated_df.collect()
    plan = get_query_plan(aggregated_df)
    assert ("BroadcastHashJoin" in plan, "skew=true" in plan) == (
        is_broadcast,
        not is_broadcast,
    )


def test_snapshot_uses_one_pruned_scan_and_one_shuffle(spark, sample_dir):
    plan = get_query_plan(
        all_queries()["snapshot_weekly_all_types"](spark, sample_dir), "formatted"
    )
    assert re.findall(r"^\(\d+\) (Scan|Exchange|\w*Join)", plan, re.MULTILINE) == [
        "Scan",
        "Exchange",
    ]
    assert "GreaterThanOrEqual(timestamp_str,2024-03-06 00:00:00)" in plan
    assert "transaction_id" not in re.search("ReadSchema.*", plan)[0]


def test_rolling_indicators_without_skew_use_two_shuffles_and_no_join(
    spark, sample_dir
):
    plan = get_query_plan(
        rolling(latest_stored(stored(spark, sample_dir))), "formatted"
    )
    assert re.findall(r"^\(\d+\) (Scan|Exchange|\w*Join)", plan, re.MULTILINE) == [
        "Scan",
        "Exchange",
        "Exchange",
    ]


def test_joins_distribute_duplicate_messages_across_tasks(spark, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = create_session(
        spark,
        settings | {BROADCAST_ROWS_SETTING: "0", "spark.sql.adaptive.enabled": "false"},
    )
    messages = assign_message_ids([make_txn(1)] * 2000 + [make_txn(2)])
    folder = Location(session, str(tmp_path))
    harness = TopicHarness(folder)
    harness.send(*messages)
    job = EnrichmentJob(
        harness.subscription,
        category_totals(make_history_df(session, [make_txn(0)]), NOON),
        folder / "enriched",
    )
    job.run()
    task_id_dfs = {
        "enrichment": job.enriched.read()
        .where("has_baseline")
        .select(F.input_file_name()),
        "drift": emission_drift(make_parsed_messages_df(session, messages)).select(
            F.spark_partition_id()
        ),
    }
    for task_id_df in task_id_dfs.values():
        rows_per_task = Counter(task_id_df.collect())
        assert rows_per_task.total() >= 2000 and max(rows_per_task.values()) < 600


def test_snapshot_prunes_event_date_partitions_outside_window(spark, awkward_dir):
    files = all_queries()["snapshot_from_event_dates"](
        spark, awkward_dir, datetime(2024, 3, 10)
    ).inputFiles()
    assert {re.search(r"event_date=2024-03-(\d+)", file)[1] for file in files} == {
        "08",
        "09",
        "10",
    }


@pytest.mark.parametrize(
    "name",
    [
        "message_parse",
        "snapshot_weekly_all_types",
        "snapshot_changes",
        "rolling_multi_window",
        "amount_spikes",
    ],
)
def test_wide_plans_run_in_jvm_within_jit_method_size_limit(spark, sample_dir, name):
    df = all_queries()[name](
        create_session(spark, {"spark.sql.adaptive.enabled": "false"}), sample_dir
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(df))
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")),
            )
        )
        < 8000
    )


def test_snapshot_series_sizes_partitions_by_output_row_count(spark):
    session = create_session(spark, {SLICE_ROWS_SETTING: "10000"})
    history_df = make_history_df(
        session, [make_txn(1, user_id=user) for user in range(4000)]
    )
    counts_df = (
        snapshot_series(history_df, NOON, NOON + 2 * DAY, HOUR)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 4000 * 49 and max(partition_sizes) < 80_000


def test_large_state_load_uses_one_shuffle_and_no_bucket_search(
    spark, tmp_path, written_plans
):
    session = create_session(spark, {BUCKET_BYTES_SETTING: "3000"})
    table = KeyedTable(Location(session, str(tmp_path)), Layout("id bigint"), ["id"])
    table.load(session.range(2000, numPartitions=1))
    assert len(table.commit().folders) > 1
    assert re.findall("Exchange|lambda", "".join(written_plans)) == ["Exchange"]
    assert_same_rows(table.read(), session.range(2000))


def test_small_files_are_read_into_few_partitions_without_shuffle(
    spark, folder, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    for i in range(100 * cores):
        (tmp_path / f"{i}.csv").write_text(f"header\n{i}\n")
    lines_df = read_csv_files(folder)
    assert "Exchange" not in get_query_plan(lines_df)
    assert (
        lines_df.count() == 100 * cores and lines_df.rdd.getNumPartitions() <= 2 * cores
    )


def test_batch_with_many_users_does_not_join_rolling_state(
    spark, tmp_path, written_plans
):
    folder = Location(
        create_session(spark, {BROADCAST_ROWS_SETTING: "0"}), str(tmp_path)
    )
    harness = TopicHarness(folder)
    job = RollingJob(
        harness.subscription,
        *(folder / name for name in ("archive", "indicators", "bad", "metrics")),
    )
    for messages in ([make_txn(1, 1), make_txn(1, 20, user_id=2)], [make_txn(2, 300)]):
        harness.send(*messages)
        job.run()
    assert values(job.indicators.read(), "user_id", "last_2d_atm_credit_sum") == [
        (1, 1),
        (1, 301),
        (2, 20),
    ]
    assert "Join" not in "".join(written_plans)


def test_topic_replay_preserves_messages_and_uses_zstd_compression(spark, awkward_dir):
    with StagingArea(spark, awkward_dir) as stage:
        replay = stage.replay(pauses=[])
        replay.advance()
        assert_same_rows(replay.topic.read(), stage.tables.messages())
        assert all(
            file.endswith(".zstd.parquet") for file in replay.topic.read().inputFiles()
        )


def test_rollup_counts_distinct_users_at_every_grain_with_one_user_shuffle(spark):
    txns = [
        make_txn(1),
        make_txn(2, direction="dep"),
        make_txn(3, kind=None),
        make_txn(4, at=DAY),
        make_txn(5, user_id=2),
    ]
    rollup_df = daily_rollup(make_history_df(spark, txns))
    assert len(re.findall("Exchange.*user_id", get_query_plan(rollup_df))) == 1
    assert values(
        rollup_df.where("grain != 'direction'"),
        "grain",
        "txn_count",
        "user_count",
        "amount_sum",
    ) == [
        ("day", 1, 1, 10),
        ("day", 4, 2, 40),
        ("total", 5, 2, 50),
        ("type", 1, 1, 10),
        ("type", 1, 1, 10),
        ("type", 3, 2, 30),
    ]


def test_all_window_lengths_share_one_shuffle(spark):
    df = rolling_windows(
        make_parsed_messages_df(spark, [make_txn(1), make_txn(2, at=3 * DAY)]),
        list(map(IndicatorSpec, (1, 2, 7))),
    )
    assert get_query_plan(df).count("Exchange") == 1
    assert values(df, *(f"last_{days}d_atm_credit_sum" for days in (1, 2, 7))) == [
        (10, 10, 10),
        (10, 10, 20),
    ]


def test_watermark_sorts_distinct_event_times_instead_of_all_messages(
    spark, monkeypatch
):
    def with_preceding_spy(df: DataFrame, *args, **kwargs) -> DataFrame:
        input_row_counts.append(df.count())
        return with_preceding(df, *args, **kwargs)

    input_row_counts = []
    monkeypatch.setattr(
        "ledgertide.operators.lateness.with_preceding", with_preceding_spy
    )
    messages_df = make_parsed_messages_df(
        spark, assign_message_ids([make_txn(1)] * 100 + [make_txn(2, at=HOUR)] * 100)
    )
    actual_df = with_watermark_passed_at(
        messages_df, watermark_advances(messages_df, messages_df.limit(0)), HOUR / 2
    )
    assert Counter(
        row[0] for row in actual_df.select("overtaker.message_id").collect()
    ) == {101: 100, None: 100}
    assert input_row_counts == [2, 3]


def test_late_event_detection_uses_earlier_batches_without_joining_them(
    spark, tmp_path, written_plans
):
    folder = Location(
        create_session(spark, {BROADCAST_ROWS_SETTING: "0"}), str(tmp_path)
    )
    harness = TopicHarness(folder)
    job = LateRoutingJob(harness.subscription, folder / "indicators", folder / "late")
    for messages in (
        [make_txn(1, at=HOUR), make_txn(2, user_id=2)],
        [make_txn(3), make_txn(4, user_id=3)],
    ):
        harness.send(*messages)
        job.run()
    assert [
        values(table.read(), "transaction_id") for table in (job.late, job.entries)
    ] == [[3], [1, 2, 4]]
    assert not re.search("LeftOuter|LeftSemi", "".join(written_plans))
