"""Metrics for message arrival rate and ordering, and for job latency and throughput."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.functions.times import DAY, MINUTE, SECOND, instant, utc_now
from ledgertide.operators import sketches, timing
from ledgertide.operators.lateness import lateness_by_setting
from ledgertide.operators.records import ARRIVAL_ORDER
from ledgertide.plans.staging import CUTOVER, StagingArea, live
from ledgertide.session import run_concurrently
from ledgertide.sources.folders import Location
from ledgertide.sources.layouts import Layout
from ledgertide.sources.tables import Tables
from ledgertide.sources.topics import FolderTopic, KafkaTopic
from ledgertide.sources.versioned_table import VersionedTable
from ledgertide.streaming.filters import LateMessageJob
from ledgertide.streaming.monitoring import FeedHealthJob, LatencySketchJob
from ledgertide.streaming.reorder import ReorderJob
from ledgertide.streaming.rolling import RollingJob
from ledgertide.streaming.runtime import StreamJob, Subscription
from ledgertide.streaming.snapshots import SnapshotJob


def record_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each transaction's latency to the broker and to the batch that consumed it."""
    with StagingArea(spark, data_dir) as stage:
        latencies_df = timing.record_latencies(
            live(spark, data_dir), stage.tables.batch_runs()
        )
        table = VersionedTable(stage / "latencies", Layout(timing.LATENCY_COLUMNS))
        table.replace(latencies_df)
    return table.read()


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, duration and messages per second for each batch in the job's run log."""
    tables = Tables(spark, data_dir)
    return timing.run_throughput(tables.messages(), tables.batch_runs())


def consumer_lag(
    spark: SparkSession,
    data_dir: str,
    first: datetime = CUTOVER,
    last: datetime = CUTOVER + 4 * DAY,
) -> DataFrame:
    """Return the lag of the job's committed offset, in messages and seconds, per topic partition and minute."""
    tables = Tables(spark, data_dir)
    return timing.lag_over_time(tables.messages(), tables.batch_runs(), first, last)


def throughput_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic partition's running throughput every 1,000 messages."""
    return timing.milestones(Tables(spark, data_dir).messages())


def latency_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact hourly latency percentiles for per-event and per-batch processing."""
    return timing.hourly_percentiles(
        live(spark, data_dir), Tables(spark, data_dir).batch_runs()
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall latency percentiles from sketches merged while streaming."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: LatencySketchJob(sub, stage / "sketches")
        )
    return sketches.latency_percentiles(job.sketches.read())


def lateness_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of transactions that each named setting would treat as too late."""
    return lateness_by_setting(
        live(spark, data_dir), Tables(spark, data_dir).settings()
    )


def watermark_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that arrived behind a five-minute watermark, with their lateness."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: LateMessageJob(sub, stage / "passed", stage / "flagged")
        )
    return job.flagged.read()


def watermark_reorder_job(
    spark: SparkSession, data_dir: str, delay_minutes: Sequence[int] = (5, 10)
) -> DataFrame:
    """Classify each transaction, per watermark delay, as emitted in event-time order, late or still buffered."""

    def create_job(minutes: int) -> ReorderJob:
        ordered, late, quarantine, checkpoint = (
            stage / f"{minutes}/{name}" for name in ("ordered", "late", "bad", "state")
        )
        return ReorderJob(
            Subscription(replay.topic, checkpoint),
            ordered,
            late,
            quarantine,
            minutes * MINUTE,
        )

    with StagingArea(spark, data_dir) as stage:
        replay = stage.replay()
        while replay.has_more:
            replay.advance()
            run_concurrently(
                spark, *(create_job(minutes).run for minutes in delay_minutes)
            )
    outcome_dfs = (
        create_job(minutes)
        .outcomes()
        .select(F.lit(minutes).alias("delay_minutes"), "*")
        for minutes in delay_minutes
    )
    return reduce(DataFrame.union, outcome_dfs)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, invalid message count, offsets and latency per topic partition and hour."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(lambda sub: FeedHealthJob(sub, stage / "metrics"))
    return job.metrics()


def job_speed_comparison(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Benchmark load time, throughput and latency of the snapshot and rolling jobs on the same feed.

    The jobs run sequentially to avoid resource contention, using the same clock and trigger.
    Each loads its store before the first message. Latency is measured from publish time until the batch is written.
    """
    with StagingArea(spark, data_dir) as stage:
        history_dir, archive_dir = run_concurrently(
            spark, stage.history_store, stage.archive_store
        )
        feed = _LiveFeed(stage, batches)
        snapshot_job = feed.snapshot_job("first", history_dir)
        rolling_job = feed.rolling_job("second", archive_dir)
        snapshot_job.preload()
        for job in (snapshot_job, rolling_job):
            feed.publish_to([job])
    return _union_job_results(snapshot_job, rolling_job)


def broker_topic_ingest(
    spark: SparkSession,
    data_dir: str,
    servers: str | None = None,
    topic: str = "transactions",
    batches: int = 3,
) -> DataFrame:
    """Run the snapshot and rolling jobs concurrently while publishing recorded messages, and return their metrics.

    Each job has its own consumer group, starts at the latest offset and uses a one-second processing-time trigger.
    If no Kafka `servers` are given, a file-based topic replaces the broker.
    """
    with StagingArea(spark, data_dir) as stage:
        feed = _LiveFeed(stage, batches, servers)
        snapshot_job = feed.snapshot_job(topic, stage / "history")
        rolling_job = feed.rolling_job(topic, stage / "archive")
        snapshot_job.preload()
        feed.publish_to([snapshot_job, rolling_job])
    return _union_job_results(snapshot_job, rolling_job)


class _LiveFeed:
    """Republishes recorded messages to running jobs, split into `batches` arrival-time ranges.

    The jobs' clock is shifted back to the end of the recording so their windows cover the recorded transactions.
    """

    def __init__(self, stage: StagingArea, batches: int, servers: str | None = None):
        self._stage = stage
        self._servers = servers
        self._messages = stage.tables.messages()
        arrival_bounds = self._messages.agg(
            F.min("arrival_time"), F.max("arrival_time")
        ).first()
        start, end = (timestamp or CUTOVER for timestamp in arrival_bounds)
        self._cuts = [
            start + (end + SECOND - start) * i / batches for i in range(batches + 1)
        ]
        self._set_back = utc_now() - end

    def snapshot_job(self, topic: str, history: Location) -> SnapshotJob:
        return SnapshotJob(
            self._subscription("snapshot", topic),
            history,
            *self._outputs("snapshot"),
            period=SECOND,
        )

    def rolling_job(self, topic: str, archive: Location) -> RollingJob:
        return RollingJob(
            self._subscription("rolling", topic), archive, *self._outputs("rolling")
        )

    def publish_to(self, jobs: Sequence[StreamJob]) -> None:
        """Start `jobs`, which share a topic, and publish each batch once all have processed the previous one."""
        with ExitStack() as stack:
            queries, arrival_time = [], F.col("arrival_time")
            for job in jobs:
                queries.append(job.start())
                stack.callback(queries[-1].stop)
                # Wait until the query is idle so its starting offsets are resolved before publishing.
                queries[-1].processAllAvailable()
            for start, end in pairwise(self._cuts):
                batch_df = self._messages.where(
                    (arrival_time >= instant(start)) & (arrival_time < instant(end))
                )
                jobs[0].subscription.topic.republish(batch_df.orderBy(*ARRIVAL_ORDER))
                for query in queries:
                    query.processAllAvailable()

    def _subscription(self, job_name: str, topic: str) -> Subscription:
        group_id = f"ledgertide-{job_name}"
        topic_dir = self._stage.temporary(topic)
        source = (
            KafkaTopic(topic_dir.spark, self._servers, topic, group_id)
            if self._servers
            else FolderTopic(topic_dir)
        )
        checkpoint = self._stage.temporary(group_id)
        return Subscription(
            source,
            checkpoint,
            SECOND,
            from_newest=True,
            wall_clock=lambda: utc_now() - self._set_back,
        )

    def _outputs(self, job_name: str) -> list[Location]:
        return [
            self._stage / f"{job_name}/{name}"
            for name in ("indicators", "quarantine", "metrics")
        ]


def _union_job_results(snapshot_job: SnapshotJob, rolling_job: RollingJob) -> DataFrame:
    snapshot_summary_df, rolling_summary_df = (
        job.monitor.summary().select(
            F.lit(name).alias("job"),
            "*",
            F.lit(job.indicators.read().count()).cast("bigint").alias("indicator_rows"),
        )
        for name, job in {"snapshot": snapshot_job, "rolling": rolling_job}.items()
    )
    return snapshot_summary_df.union(rolling_summary_df)
