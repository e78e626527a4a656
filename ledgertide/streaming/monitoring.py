"""Streaming job metrics stored as tables: load time, latency and throughput."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.times import (
    MICROSECOND,
    hour_start,
    instant,
    seconds_between,
    to_whole_units,
)
from ledgertide.operators.sketches import (
    LATENCY_SKETCH_COLUMNS,
    latency_sketches,
    merge_latency_sketches,
)
from ledgertide.operators.timing import DURATION_EPSILON
from ledgertide.session import count_during_action
from ledgertide.sources.append_table import AppendTable
from ledgertide.sources.folders import Location, remove_owned_path, unique_name
from ledgertide.sources.layouts import Layout
from ledgertide.sources.versioned_table import VersionedTable
from ledgertide.streaming.runtime import Batch, MicroBatchJob, Subscription

log = logging.getLogger(__name__)

_LOADS = Layout("stored_rows bigint, load_sec double", "json")
_LATENCIES = Layout(
    "batch string, message_id bigint, transaction_id bigint, user_id bigint, latency_sec double, waited_sec double"
)
_BATCHES = Layout(
    "batch string, message_count bigint, rejected_count bigint, duration_sec double, messages_per_sec double, "
    "processed_count bigint, running_messages_per_sec double",
    "json",
)
_HOURLY_FEED_HEALTH = Layout(
    "topic_partition int, arrival_hour timestamp_ntz, message_count bigint, invalid_count bigint, "
    "payload_bytes bigint, min_offset bigint, max_offset bigint, total_micros decimal(38,0), max_micros bigint, "
    "arrival_date date",
    partition_by="arrival_date",
)
_BATCHES_PER_FILE = 1000


class BatchLog:
    """Stores per-batch metrics in JSON files. The latest file is rewritten on each batch until it is full."""

    def __init__(self, location: Location):
        self.location = location
        self._page: list[dict] = []
        self._file: Location | None = None

    def add(self, metrics: dict) -> None:
        if len(self._page) == _BATCHES_PER_FILE:
            self._page, self._file = [], None
        self._page.append(metrics)
        previous_file, self._file = self._file, self.location / f"{unique_name()}.json"
        self._file.write_json(self._page)
        if previous_file is not None:
            remove_owned_path(previous_file)

    def read(self) -> DataFrame:
        """Return one row per batch, deduplicating replayed batches."""
        return AppendTable(self.location, _BATCHES).read().dropDuplicates(["batch"])


class Monitor:
    """Writes the `loads`, `latencies` and `batches` metrics tables under one directory."""

    def __init__(self, location: Location):
        self.loads = AppendTable(location / "loads", _LOADS)
        self.latencies = AppendTable(location / "latencies", _LATENCIES.compressed())
        self.batches = BatchLog(location / "batches")
        self._started = time.monotonic()
        self._processed = 0

    def record_load(
        self, stored_df: DataFrame, load: Callable[[DataFrame], None]
    ) -> None:
        """Run the `load` action on `stored_df` and record its duration and row count."""
        start_time = time.monotonic()
        row_count, _ = count_during_action(stored_df, load)
        seconds = time.monotonic() - start_time
        log.info("loaded %d stored rows in %.3f s", row_count, seconds)
        (self.loads.location / f"{unique_name()}.json").write_json(
            {"stored_rows": row_count, "load_sec": seconds}
        )

    def record_latencies(self, batch: Batch, processing_time: Column) -> None:
        """Record each valid message's event-to-processing latency and its wait time on the topic."""
        metrics = {
            "batch": F.lit(batch.token),
            "latency_sec": seconds_between(F.col("event_timestamp"), processing_time),
            "waited_sec": seconds_between(
                F.col("arrival_time"), instant(batch.taken_at)
            ),
        }
        self.latencies.append(batch.valid.withColumns(metrics), batch.token)

    def record_throughput(self, batch: Batch) -> None:
        """Record this batch's throughput and the average throughput since the job started."""
        self._processed += batch.message_count
        duration = batch.elapsed_seconds + DURATION_EPSILON
        metrics = {
            "batch": batch.token,
            "message_count": batch.message_count,
            "rejected_count": batch.rejected_count,
            "duration_sec": duration,
            "messages_per_sec": batch.message_count / duration,
            "processed_count": self._processed,
            "running_messages_per_sec": self._processed
            / (time.monotonic() - self._started),
        }
        log.info(
            "batch %(batch)s: %(message_count)d messages at %(messages_per_sec).0f per second",
            metrics,
        )
        self.batches.add(metrics)

    def summary(self) -> DataFrame:
        """Return a one-row job summary. Latency is measured from message publication until its batch is written."""
        batches_df = self.batches.read()
        latencies_df = self.latencies.read().join(
            batches_df.select("batch", "duration_sec"), "batch"
        )
        end_to_end_df = latencies_df.select(
            (F.col("waited_sec") + F.col("duration_sec")).alias("latency_sec")
        )
        metrics_df = (
            self.loads.read()
            .unionByName(batches_df, True)
            .unionByName(end_to_end_df, True)
        )
        return metrics_df.agg(
            F.max("stored_rows").alias("history_rows"),
            F.sum("load_sec").alias("history_load_sec"),
            F.count("batch").alias("batch_count"),
            F.zeroifnull(F.sum("message_count")).alias("message_count"),
            F.zeroifnull(F.sum("rejected_count")).alias("rejected_count"),
            F.sum("duration_sec").alias("processing_sec"),
            F.try_divide(F.sum("message_count"), F.sum("duration_sec")).alias(
                "messages_per_sec"
            ),
            *(
                F.percentile_approx("latency_sec", p / 100).alias(f"p{p}_latency_sec")
                for p in (50, 95)
            ),
        )


class FeedHealthJob(MicroBatchJob):
    """Tracks volume, invalid messages, offsets and latency per topic partition and arrival hour.

    Batch metrics are merged into the stored hourly aggregates, so a partition is counted however far it lags.
    """

    needs_payload = True

    def __init__(self, subscription: Subscription, metrics: Location):
        super().__init__(subscription)
        self._hours = VersionedTable(metrics, _HOURLY_FEED_HEALTH)

    def process(self, batch: Batch) -> None:
        arrival_time = F.col("arrival_time")
        latency_us = F.when(
            F.isnull("reason"),
            to_whole_units(arrival_time - F.col("event_timestamp"), MICROSECOND),
        )
        aggregations = {
            "message_count": (F.sum, F.lit(1)),
            "invalid_count": (F.sum, F.isnotnull("reason").cast("int")),
            "payload_bytes": (F.sum, F.zeroifnull(F.octet_length("payload"))),
            "min_offset": (F.min, F.col("partition_offset")),
            "max_offset": (F.max, F.col("partition_offset")),
            "total_micros": (F.sum, latency_us),
            "max_micros": (F.max, latency_us),
        }
        time_columns = {
            "arrival_hour": hour_start(arrival_time),
            "arrival_date": arrival_time.cast("date"),
        }
        metric_columns = {name: value for name, (_, value) in aggregations.items()}
        batch_metrics_df = _HOURLY_FEED_HEALTH.conform(
            batch.messages.withColumns(time_columns | metric_columns)
        )
        dates = [
            row[0]
            for row in batch_metrics_df.select("arrival_date").distinct().collect()
        ]
        grouped = (
            self._hours.read_partitions(dates)
            .union(batch_metrics_df)
            .groupBy("topic_partition", *time_columns)
        )
        merged_df = grouped.agg(
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in aggregations.items()
            )
        )
        self._hours.replace_partitions(merged_df, dates, batch.token)

    def metrics(self) -> DataFrame:
        valid_count = F.col("message_count") - F.col("invalid_count")
        latency_columns = {
            "avg_latency_sec": F.try_divide(
                F.col("total_micros").cast("double"), valid_count
            )
            / 1e6,
            "max_latency_sec": F.col("max_micros") / 1e6,
        }
        return (
            self._hours.read()
            .withColumns(latency_columns)
            .drop("total_micros", "max_micros", "arrival_date")
        )


class LatencySketchJob(MicroBatchJob):
    """Maintains one bounded-size latency sketch per arrival date."""

    def __init__(self, subscription: Subscription, sketches: Location):
        super().__init__(subscription)
        self.sketches = VersionedTable(sketches, Layout(LATENCY_SKETCH_COLUMNS))

    def process(self, batch: Batch) -> None:
        combined_df = self.sketches.read().union(latency_sketches(batch.valid))
        self.sketches.replace(merge_latency_sketches(combined_df), batch.token)
