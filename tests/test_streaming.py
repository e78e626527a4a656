"""Tests for streaming job state, auxiliary tables, wall-clock behavior and starting offsets."""

import csv
import gzip
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from ledgertide.functions.times import DAY, HOUR, MINUTE, SECOND, utc_now
from ledgertide.plans.monitoring.queries import (
    _LiveFeed,
    broker_topic_ingest,
    job_speed_comparison,
)
from ledgertide.plans.staging import StagingArea
from ledgertide.plans.totals.queries import stream_hourly_totals
from ledgertide.sources.folders import Location
from ledgertide.sources.layouts import HISTORY
from ledgertide.streaming.landing import ValidationJob
from ledgertide.streaming.monitoring import BatchLog, FeedHealthJob
from ledgertide.streaming.rolling import LateRoutingJob, RollingJob
from ledgertide.streaming.snapshots import SnapshotJob
from ledgertide.streaming.windowed import HourlyTotalsJob
from tests.support.feed import TopicHarness
from tests.support.rows import NOON, make_history_df, make_txn, values
from tests.support.runs import select

TOTAL_COLUMN = "last_2d_tot_atm_credit"


@pytest.fixture
def feed(folder) -> TopicHarness:
    return TopicHarness(folder)


def places(folder: Location, store_name: str) -> list[Location]:
    return [
        folder / name for name in (store_name, "indicators", "quarantine", "metrics")
    ]


def test_starts_from_latest_offset_only_without_checkpoint(folder, feed):
    job = ValidationJob(
        replace(feed.subscription, from_newest=True),
        folder / "accepted",
        folder / "quarantine",
    )
    feed.send(make_txn(1))
    job.run()
    feed.send(make_txn(2), b"\xff")
    job.run()
    assert values(job.accepted.read(), "transaction_id") == [2]
    assert values(job.quarantine.read(), "partition_offset", "payload", "reason") == [
        (3, b"\xff", "not_a_record")
    ]


def test_processes_backlog_in_bounded_batches_without_data_loss(folder, feed):
    for txn_id in range(3):
        feed.send(make_txn(txn_id))
    subscription = replace(feed.subscription, topic=replace(feed.topic, batch_bytes=1))
    job = ValidationJob(subscription, folder / "accepted", folder / "quarantine")
    job.run()
    assert job.accepted.version == 3 and values(
        job.accepted.read(), "transaction_id"
    ) == [0, 1, 2]


def test_feed_health_includes_lagging_partitions(folder, feed):
    job = FeedHealthJob(feed.subscription, folder / "metrics")
    for message in (
        make_txn(1, at=-2 * DAY),
        make_txn(2),
        make_txn(3),
        make_txn(4, at=-2 * DAY - SECOND, arrival=NOON - 2 * DAY),
    ):
        feed.send(message)
        job.run()
    hourly_metrics = values(
        job.metrics(), "topic_partition", "message_count", "avg_latency_sec"
    )
    assert hourly_metrics == [(0, 1, 0), (1, 2, 0.5), (2, 1, 0)]


def test_batch_log_stores_multiple_batches_per_file(folder, monkeypatch):
    monkeypatch.setattr("ledgertide.streaming.monitoring._BATCHES_PER_FILE", 20)
    log = BatchLog(folder)
    for batch_id in (*range(50), 49):
        log.add({"batch": f"stream-{batch_id}", "message_count": batch_id})
    assert len(folder.names()) == 3 and values(log.read(), "message_count") == list(
        range(50)
    )


def test_failed_batch_stops_query_and_is_reprocessed_on_restart(folder, feed):
    (folder / "blocked").write_json({})
    feed.send(make_txn(1))
    with pytest.raises(StreamingQueryException):
        ValidationJob(
            feed.subscription, folder / "blocked", folder / "quarantine"
        ).run()
    restarted_job = ValidationJob(
        feed.subscription, folder / "accepted", folder / "quarantine"
    )
    restarted_job.run()
    assert values(restarted_job.accepted.read(), "transaction_id") == [1]


def test_wall_clock_mode_emits_snapshot_immediately_after_each_batch(
    spark, folder, feed
):
    HISTORY.write(
        make_history_df(spark, [make_txn(1, 1, -2 * DAY + 5 * SECOND)]),
        folder / "history",
    )
    subscription = replace(
        feed.subscription, wall_clock=iter([NOON + SECOND, NOON + MINUTE]).__next__
    )
    job = SnapshotJob(subscription, *places(folder, "history"), period=SECOND)
    for message in (make_txn(2, 10), make_txn(3, 100)):
        feed.send(message)
        job.run()
    assert values(job.indicators.read(), "window_end", TOTAL_COLUMN) == [
        (NOON + 2 * SECOND, 11),
        (NOON + 61 * SECOND, 110),
    ]
    assert values(job.history.read(), "transaction_id") == [1, 2, 3]
    assert values(job.monitor.loads.read(), "stored_rows") == [1]
    assert values(job.monitor.batches.read(), "processed_count") == [1, 2]


def test_multiple_batches_per_tick_do_not_advance_snapshots_past_wall_clock(
    folder, feed
):
    clock = iter([NOON + MINUTE, NOON + 2 * MINUTE, NOON + HOUR])
    job = SnapshotJob(
        replace(feed.subscription, wall_clock=clock.__next__),
        *places(folder, "history"),
        period=HOUR,
    )
    for txn_id in range(3):
        feed.send(make_txn(txn_id, 10**txn_id))
        job.run()
    assert values(job.indicators.read(), "window_end", TOTAL_COLUMN) == [
        (NOON + HOUR, 11)
    ]


def test_running_job_emits_snapshot_once_tick_elapses(spark, folder, feed):
    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    clock_times = [NOON + MINUTE]
    subscription = replace(
        feed.subscription, trigger=SECOND, wall_clock=lambda: clock_times[-1]
    )
    job = SnapshotJob(subscription, *places(folder, "history"), period=HOUR)
    feed.send(make_txn(1, 7))
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(job.serve)
        try:
            wait_until(lambda: job.history.version)
            assert not job.indicators.version
            clock_times.append(NOON + HOUR)
            wait_until(lambda: job.indicators.version)
        finally:
            for query in spark.streams.active:
                query.stop()
    job_future.result()
    assert values(job.indicators.read(), "window_end", TOTAL_COLUMN) == [
        (NOON + HOUR, 7)
    ]


def test_empty_window_succeeds_without_emitting_snapshot(spark, folder, feed):
    HISTORY.write(
        make_history_df(spark, [make_txn(0, at=-12 * DAY)]), folder / "history"
    )
    job = SnapshotJob(feed.subscription, *places(folder, "history"), period=DAY)
    feed.send(b"not json", make_txn(1, at=-30 * DAY, arrival=NOON))
    job.run()
    job.close_tick()
    assert job.indicators.read().isEmpty()
    assert values(job.history.read(), "transaction_id", "dt") == [
        (0, "2024-03-01"),
        (1, "2024-03-13"),
    ]
    assert values(job.monitor.loads.read(), "stored_rows") == [1]
    assert values(job.monitor.batches.read(), "message_count", "rejected_count") == [
        (2, 1)
    ]


def test_snapshot_state_compaction_evicts_only_expired_rows(folder, feed, monkeypatch):
    monkeypatch.setattr("ledgertide.sources.versioned_table.MAX_WRITES", 2)
    job = SnapshotJob(feed.subscription, *places(folder, "history"), period=DAY)
    for day in range(4):
        feed.send(make_txn(day, 10**day, day * DAY))
        job.run()
    job.close_tick()
    assert values(job.indicators.read(), TOTAL_COLUMN) == [1, 11, 110, 1100]
    assert job.state.read().count() == 3


def test_message_for_closed_tick_is_assigned_to_next_tick(folder, feed):
    job = SnapshotJob(feed.subscription, *places(folder, "history"), period=HOUR)
    for message in (make_txn(1, 1), make_txn(2, 10)):
        feed.send(message)
        job.run()
        job.close_tick()
    assert values(job.indicators.read(), "window_end", TOTAL_COLUMN) == [
        (NOON + HOUR, 1),
        (NOON + 2 * HOUR, 11),
    ]


def test_rolling_job_writes_archive_quarantine_and_latency_metrics(folder, feed):
    job = RollingJob(feed.subscription, *places(folder, "archive"))
    message = make_txn(1, "12.34", arrival=NOON + 1.5 * SECOND)
    feed.send(message, b"{")
    job.run()
    assert values(job.archive.read(), "raw_json", "dt") == [
        (message.record, "2024-03-13")
    ]
    assert values(job.quarantine.read(), "reason") == ["not_a_record"]
    assert values(job.monitor.latencies.read(), "latency_sec") == [1.5]


def test_late_routing_evicts_only_state_not_needed_by_on_time_messages(folder, feed):
    job = LateRoutingJob(feed.subscription, folder / "indicators", folder / "late")
    for messages in (
        [make_txn(1, at=-SECOND), make_txn(2), make_txn(1, user_id=2)],
        [make_txn(3, at=2 * DAY + 5 * MINUTE)],
    ):
        feed.send(*messages)
        job.run()
    assert values(job.entries.read(), "user_id", "transaction_id") == [
        (1, 2),
        (1, 3),
        (2, 1),
    ]


def test_hourly_window_behind_watermark_is_finalized_and_evicted(spark, folder, feed):
    job = HourlyTotalsJob(feed.subscription, folder / "totals")
    for messages in (
        [make_txn(1, 1), make_txn(2, 10, HOUR + 11 * MINUTE)],
        [make_txn(3, 100), make_txn(4, 1000, HOUR)],
    ):
        feed.send(*messages)
        job.run()
    assert values(job.totals.read(), "hour_start", "amount_sum") == [
        (NOON, 1),
        (NOON + HOUR, 1010),
    ]
    assert (
        spark.read.format("statestore")
        .load((feed.subscription.checkpoint / "query").uri)
        .count()
        == 1
    )


def test_hourly_totals_drop_only_late_messages(spark, awkward_dir):
    messages = select(
        """SELECT date_trunc('hour', event_timestamp) AS hour_start, transaction_type, dep_or_withdraw,
                  transaction_amount, newest >= hour_start + INTERVAL 70 MINUTE
           FROM (SELECT *, max(event_timestamp) OVER (ORDER BY place) AS newest FROM live) NATURAL JOIN listed""",
        awkward_dir,
    )
    totals = {
        row[:3]: row[3:] for row in stream_hourly_totals(spark, awkward_dir).collect()
    }
    group_keys = {message[:3] for message in messages}
    assert set(totals) <= group_keys
    for key in group_keys:
        on_time_amounts, late_amounts = (
            [m[3] for m in messages if m[:3] == key and m[4] == is_late]
            for is_late in (False, True)
        )
        if late_amounts:
            assert (
                len(on_time_amounts)
                <= totals.get(key, [0])[0]
                <= len(on_time_amounts + late_amounts)
            )
        else:
            assert totals[key] == (
                len(on_time_amounts),
                sum(on_time_amounts),
                max(on_time_amounts),
                min(on_time_amounts),
            )


@pytest.mark.parametrize("query", [job_speed_comparison, broker_topic_ingest])
def test_snapshot_and_rolling_metrics_cover_all_messages(spark, awkward_dir, query):
    ((sent_count, valid_count),) = select(
        "SELECT count(*), count(*) FILTER (is_valid) FROM messages", awkward_dir
    )
    start_time = time.monotonic()
    metrics_by_job = {row.job: row for row in query(spark, awkward_dir).collect()}
    for metrics in (metrics_by_job["snapshot"], metrics_by_job["rolling"]):
        assert (metrics.message_count, metrics.rejected_count) == (
            sent_count,
            sent_count - valid_count,
        )
        assert metrics.batch_count == 3 and metrics.messages_per_sec > 0
        assert (
            0
            < metrics.p50_latency_sec
            <= metrics.p95_latency_sec
            < time.monotonic() - start_time
        )
    assert (
        metrics_by_job["rolling"].indicator_rows == valid_count
        and metrics_by_job["snapshot"].indicator_rows > 0
    )


def test_live_feed_preserves_offsets_and_updates_only_arrival_time(spark, awkward_dir):
    with StagingArea(spark, awkward_dir) as stage:
        live_feed = _LiveFeed(stage, batches=2)
        start_time = utc_now()
        job = live_feed.snapshot_job("topic", stage / "history")
        live_feed.publish_to([job])
        published_df = job.subscription.topic.read()
        recorded_df = stage.tables.messages()
        preserved_cols = (
            "message_id",
            "topic_partition",
            "partition_offset",
            "payload",
        )
        assert sorted(published_df.select(*preserved_cols).collect()) == sorted(
            recorded_df.select(*preserved_cols).collect()
        )
        assert all(
            start_time <= arrival <= utc_now()
            for arrival in values(published_df, "arrival_time")
        )


def test_queue_time_counts_toward_latency_but_not_processing_time(spark, folder, feed):
    job = RollingJob(feed.subscription, *places(folder, "archive"))
    job.run()
    feed.topic.publish(spark.createDataFrame([(make_txn(1).record,)], "payload string"))
    time.sleep(3)
    job.run()
    summary = job.monitor.summary().first()
    assert 3 < summary.p50_latency_sec - summary.processing_sec < 100


@pytest.mark.parametrize("store", ["history", "archive"])
def test_snapshot_and_rolling_jobs_write_gzipped_csv(folder, feed, tmp_path, store):
    subscription = replace(feed.subscription, wall_clock=lambda: NOON)
    locations = places(folder, store)
    job = (
        SnapshotJob(subscription, *locations, period=SECOND)
        if store == "history"
        else RollingJob(subscription, *locations)
    )
    feed.send(make_txn(1, "12.25"))
    job.run()
    for table in (store, "indicators"):
        text = "".join(
            gzip.decompress(file.read_bytes()).decode()
            for file in (tmp_path / table).rglob("part-*")
        )
        assert sum("12.25" in row for row in csv.reader(text.splitlines())) == 1
