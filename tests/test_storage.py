"""Tests for the storage layer: file system locations, tables and topics."""

import csv
import gzip
from collections import Counter
from datetime import UTC, timedelta
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from ledgertide.sources.commits import RETAINED_COMMITS, CommitLog
from ledgertide.sources.folders import Location, Workspace, materialize, shared_folder
from ledgertide.sources.history import read_bundle, read_csv_files, unpack_bundle
from ledgertide.sources.keyed_table import BUCKET_BYTES_SETTING, KeyedTable, open_table
from ledgertide.sources.layouts import MESSAGES, Layout, partition_value
from ledgertide.sources.tables import Tables
from ledgertide.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from ledgertide.sources.versioned_table import VersionedTable
from tests.support.rows import NOON, assert_same_rows, make_df, values
from tests.support.runs import create_session

KEY_VALUE_SCHEMA = "key int, value string"
VALUE_PARTITIONED_LAYOUT = Layout(KEY_VALUE_SCHEMA, partition_by="value")
SPECIAL_CHAR_STRINGS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product('"\\, \r\n\t\0#送', repeat=length)
]


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, KEY_VALUE_SCHEMA)


def test_workspace_uses_checkpoint_dir_and_removes_only_temp_data(spark, pairs):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with Workspace(spark) as workspace:
        result_path = workspace / "result"
        temp_path = workspace.temporary("draft")
        result_path.write_json({})
        temp_path.write_json({})
    assert (
        checkpoint_dir in result_path.uri
        and result_path.exists()
        and not temp_path.exists()
    )
    assert values(materialize(pairs((1, "a"))), "key") == [1]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_write_json_does_not_overwrite_existing_file(folder):
    (folder / "a").write_json({"n": 1})
    with pytest.raises(FileExistsError):
        (folder / "a").write_json({"n": 2})
    assert (folder / "a").read_json() == {"n": 1}


@pytest.mark.parametrize("kind", [VersionedTable])
def test_metadata_file_count_stays_bounded_across_batches(
    folder, pairs, tmp_path, kind
):
    table = kind(folder, Layout(KEY_VALUE_SCHEMA))
    reader = kind(folder, Layout(KEY_VALUE_SCHEMA))
    reader.append(pairs((0, "a")), "other-0")
    for batch_id in (*range(1, 21), 20):
        table.append(pairs((batch_id, "a")).coalesce(1), f"stream-{batch_id}")
    assert values(reader.read(), "key") == list(range(21))
    assert len(list(tmp_path.glob("_*/[!.]*"))) <= RETAINED_COMMITS + 2


def test_commit_log_detects_commits_from_other_writers(folder):
    first_log = CommitLog(folder)
    second_log = CommitLog(folder)
    for version in range(1, 30):
        (second_log if version == 2 else first_log).add(version, {})
    assert second_log.last_version() == 29
    with pytest.raises(FileExistsError):
        second_log.add(3, {})


@pytest.mark.parametrize(
    "task_bytes", ["300", "1m"], ids=["files split over tasks", "whole files"]
)
def test_a_folder_of_files_reads_as_its_bundle_does(
    spark, tmp_path, awkward_dir, task_bytes
):
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": task_bytes})
    edge_case_files = {
        "lone_return.csv": 'h\n1,t,2,3,"at\rm",dep\n4\r5\n6,t,7,8,atm,dep\r',
        "only_a_mark_first.csv": "\ufeff\n1\n2",
        "marked.csv": "\ufeffh\r\n3\r\n",
        "late_header.csv": "\n" * 1000 + "h\n4\n",
        "b.csv._COPYING_": "h\n5\n",
        "not_compressed.csv.gz": "h\n6\n",
    }
    bundle_df = Tables(session, awkward_dir).history_files()
    bundle_df = bundle_df.union(
        session.createDataFrame(list(edge_case_files.items()), bundle_df.schema)
    )
    csv_dir = Location(session, str(tmp_path / "some files"))
    unpack_bundle(bundle_df, csv_dir)
    lines_df = read_csv_files(csv_dir)
    assert_same_rows(lines_df, read_bundle(bundle_df))
    assert lines_df.where(F.col("file_path").isin(*edge_case_files)).count() == 9


@pytest.mark.parametrize(
    ("whole_bytes", "task_bytes"), [(0, "300"), (0, "1m"), (50, "300")]
)
def test_read_csv_files_matches_bundle_for_large_files(
    spark, tmp_path, awkward_dir, monkeypatch, whole_bytes, task_bytes
):
    monkeypatch.setattr("ledgertide.sources.history.WHOLE_FILE_BYTES", whole_bytes)
    test_a_folder_of_files_reads_as_its_bundle_does(
        spark, tmp_path, awkward_dir, task_bytes
    )


def test_reads_mixed_gzip_and_uncompressed_csv_files(folder, tmp_path):
    (tmp_path / "a.csv").write_text("h\n1\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"h\n2\n"))
    assert values(read_csv_files(folder), "transaction_amount") == ["1", "2"]


def test_unpack_bundle_prevents_path_traversal(spark, folder, tmp_path):
    paths = ["../outside.csv", "a/../../outside.csv", "/rooted.csv"]
    unpack_bundle(
        make_df(
            spark, [(path, "") for path in paths], "file_path string, file_text string"
        ),
        folder / "in",
    )
    assert [path.relative_to(tmp_path) for path in tmp_path.rglob("*.csv")] == [
        Path("in/rooted.csv")
    ]


def test_replace_partitions_does_not_rewrite_other_partitions(folder, pairs):
    table = VersionedTable(folder, VALUE_PARTITIONED_LAYOUT)
    table.replace(pairs((1, "a"), (2, "b/c"), (3, None)))
    original_files = table.read_partitions(["a"]).inputFiles()
    table.replace_partitions(pairs((4, "b/c")), ["b/c", None])
    assert values(open_table(folder).read(), "key", "value") == [(1, "a"), (4, "b/c")]
    assert table.read_partitions(["a"]).inputFiles() == original_files


def test_writes_are_atomic_and_idempotent(folder, pairs):
    table = VersionedTable(folder, Layout(KEY_VALUE_SCHEMA))
    table.append(pairs((1, "a")), "first")
    table.append(pairs((2, "b")), "second")
    table.append(pairs((2, "b")), "second")
    with pytest.raises(Exception, match="the disk is full"):
        table.replace(
            pairs((3, "c"))
            .repartition(2)
            .withColumn("value", F.raise_error("the disk is full"))
        )
    assert values(table.read(), "key") == [1, 2]
    assert values(table.read(before="second"), "key") == [1]


def test_concurrent_write_conflict_fails_later_commit(folder, pairs):
    slow_writer, fast_writer = (
        VersionedTable(folder, Layout(KEY_VALUE_SCHEMA)) for _ in range(2)
    )
    with pytest.raises(FileExistsError):
        slow_writer.replace(
            pairs((1, "slow")), check=lambda _: fast_writer.append(pairs((2, "fast")))
        )
    assert values(open_table(folder).read(), "value") == ["fast"]


def test_retention_cleanup_preserves_files_from_other_writers(folder, pairs):
    VersionedTable(folder, Layout(KEY_VALUE_SCHEMA)).replace(pairs((0, "earlier run")))
    (previous_run_dir,) = folder.names()
    table = VersionedTable(folder, Layout(KEY_VALUE_SCHEMA), retention=timedelta(0))
    for key in range(1, 5):
        table.replace(pairs((key, "this run")))
    assert len(folder.names()) == 3
    assert [location.uri for location in table.unused_folders()] == [
        (folder / previous_run_dir).uri
    ]


@pytest.mark.parametrize("max_writes", [2, 16], ids=["rewritten", "not rewritten"])
def test_upsert_keeps_latest_record_per_key(folder, pairs, monkeypatch, max_writes):
    monkeypatch.setattr("ledgertide.sources.versioned_table.MAX_WRITES", max_writes)
    table = KeyedTable(folder, Layout(KEY_VALUE_SCHEMA), ["key"])
    table.upsert(pairs((1, "a"), (2, "a"), (3, "a"), (None, "a")))
    table.upsert(pairs((2, "b"), (4, "b")))
    table.upsert(
        pairs((2, "c"), (3, "c"), (None, "c")).withColumn(
            "deleted", F.col("key").eqNullSafe(3)
        )
    )
    assert values(open_table(folder).read(), "key", "value") == [
        (None, "c"),
        (1, "a"),
        (2, "c"),
        (4, "b"),
    ]
    matched_df = table.look_up(
        pairs((2, None), (3, None)), lambda df: df.where("key IN (2, 3)")
    )
    assert values(matched_df, "key", "value") == [(2, "c")]


def test_small_upsert_avoids_full_table_scan_and_rewrite(spark, tmp_path, monkeypatch):
    def get_total_bytes(files) -> int:
        return sum(Path(urlsplit(file).path).stat().st_size for file in files)

    monkeypatch.setattr("ledgertide.sources.versioned_table.MAX_WRITES", 4)
    session = create_session(spark, {BUCKET_BYTES_SETTING: "200000"})
    table = KeyedTable(
        Location(session, str(tmp_path)), Layout(KEY_VALUE_SCHEMA), ["key"]
    )
    table.load(
        session.range(80_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    table_bytes = get_total_bytes(table.read().inputFiles())
    expected = {}
    for batch_id in range(40):
        updates = {
            batch_id % 3: f"batch {batch_id}",
            100 + batch_id: f"batch {batch_id}",
        }
        batch_df = make_df(session, updates.items(), KEY_VALUE_SCHEMA)
        existing_files = set(tmp_path.rglob("*.parquet"))
        matched_df = table.look_up(
            batch_df, lambda df, keys=tuple(updates): df.where(F.col("key").isin(*keys))
        )
        assert (
            get_total_bytes(matched_df.inputFiles()) < table_bytes / 8
            and matched_df.count() == 2
        )
        table.upsert(batch_df, f"stream-{batch_id}")
        assert (
            get_total_bytes(map(str, set(tmp_path.rglob("*.parquet")) - existing_files))
            < table_bytes / 8
        )
        assert max(Counter(map(partition_value, table.commit().folders)).values()) <= 6
        expected |= updates
    assert dict(table.read().where("value LIKE 'batch%'").collect()) == expected
    assert table.read().count() == 80_000


def test_compaction_drops_rows_failing_retain_predicate(folder, pairs, monkeypatch):
    monkeypatch.setattr("ledgertide.sources.versioned_table.MAX_WRITES", 1)
    table = KeyedTable(folder, Layout(KEY_VALUE_SCHEMA), ["key"])
    table.upsert(pairs((1, "old"), (2, "new")))
    table.upsert(pairs((3, "new")), retain=F.col("value") == "new")
    assert values(table.read(), "key") == [2, 3]


def test_folder_topic_assigns_unique_message_ids(spark, folder):
    topic = FolderTopic(folder)
    payloads_df = spark.range(6, numPartitions=2).selectExpr("string(id) AS payload")
    topic.publish(payloads_df)
    topic.publish(payloads_df)
    assert len(set(values(topic.read(), "message_id"))) == 12
    assert (topic.start_position(newest=False), topic.start_position(newest=True)) == (
        "0",
        "2",
    )


def test_kafka_options_include_group_id_and_starting_offsets(spark):
    topic = KafkaTopic(
        spark, "broker:9092", "transactions", "rolling", {"maxOffsetsPerTrigger": "5"}
    )
    assert topic.source_options(topic.start_position(newest=True)) == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "rolling",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.sink_options()["topic"] == "transactions"
    assert "maxOffsetsPerTrigger" in KafkaTopic(
        spark, "broker:9092", "transactions"
    ).source_options("latest")


def test_from_kafka_records_converts_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        make_df(
            spark, [(None, b"{}", "t", 1, 5, NOON.replace(tzinfo=UTC))], kafka_schema
        )
    )
    assert messages_df.columns == MESSAGES.schema.names
    assert messages_df.collect() == [(2**48 + 5, 1, 5, NOON, b"{}")]
