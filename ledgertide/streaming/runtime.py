"""Shared runtime for streaming jobs: topic subscriptions, parsed micro-batches and job base classes."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgertide.functions.times import MILLISECOND, instant, utc_now
from ledgertide.operators.records import parse_messages
from ledgertide.operators.skew import get_broadcast_rows, join_lookup
from ledgertide.operators.versions import TRANSACTION_KEY
from ledgertide.session import default_settings, run_concurrently
from ledgertide.sources.append_table import AppendTable
from ledgertide.sources.folders import Location, unique_name
from ledgertide.sources.keyed_table import KeyedTable
from ledgertide.sources.layouts import REJECTED_MESSAGES
from ledgertide.sources.topics import Topic

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Pre-aggregate bursts of duplicates within each task before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, watermarks and time windows."""
    return f"{duration // MILLISECOND} milliseconds"


@dataclass(frozen=True)
class Subscription:
    """A single consumer of a topic.

    Attributes:
        checkpoint: Location of the consumer's offsets and state. Reuse it to resume after a restart.
        trigger: Interval between micro-batches. If None, the job stops once it has caught up.
        from_newest: Whether a consumer without a checkpoint skips previously published messages.
        wall_clock: Returns the processing time. If None, message arrival times are used
            instead, which makes runs reproducible.
    """

    topic: Topic
    checkpoint: Location
    trigger: timedelta | None = None
    from_newest: bool = False
    wall_clock: Callable[[], datetime] | None = None

    def messages(self) -> DataFrame:
        return self.topic.stream(self._consumer()["position"])

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.trigger is None
            else {"processingTime": format_interval(self.trigger)}
        )
        with default_settings(self.checkpoint.spark, _STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", (self.checkpoint / "query").uri)
                .trigger(**trigger)
                .start()
            )

    def append_to(self, table: AppendTable, df: DataFrame) -> StreamingQuery:
        """Start a query using Spark's built-in file sink. `table` must be unpartitioned and have no other writer."""
        layout = table.layout
        writer = layout.conform(df).writeStream.format(layout.format)
        return self.start(writer.options(path=table.location.uri, **layout.options))

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls `handler` with each batch's new or updated rows and an idempotency token.

        The token is stable across replays of a batch and differs between consumers.
        """
        consumer_id = self._consumer()["id"]
        writer = df.writeStream.outputMode("update")
        return self.start(
            writer.foreachBatch(
                lambda batch_df, batch_id: handler(
                    batch_df, f"{consumer_id}-{batch_id}"
                )
            )
        )

    def _consumer(self) -> dict:
        metadata_file = self.checkpoint / "consumer.json"
        if not metadata_file.exists():
            metadata_file.write_json(
                {
                    "id": unique_name(),
                    "position": self.topic.start_position(self.from_newest),
                }
            )
        return metadata_file.read_json()


class Batch:
    """A micro-batch that is parsed once and cached while a job processes it."""

    def __init__(self, parsed_df: DataFrame, token: str, now: datetime | None):
        self._began = time.monotonic()
        self._cached: list[DataFrame] = []
        self.taken_at = utc_now()
        self.token = token
        self.now = now
        self.messages = self.keep(parsed_df)
        self.valid = self.messages.where("reason IS NULL")
        self.rejected = self.messages.where("reason IS NOT NULL")
        stats_df = self.messages.selectExpr(
            "count(*)", "count(reason)", "min(arrival_time)", "max(arrival_time)"
        )
        (
            self.message_count,
            self.rejected_count,
            self.first_arrival,
            self.last_arrival,
        ) = stats_df.first()

    @property
    def processing_time(self) -> Column:
        """Each message's processing time: the wall-clock time if set, otherwise its arrival time."""
        return F.col("arrival_time") if self.now is None else instant(self.now)

    @property
    def elapsed_seconds(self) -> float:
        return time.monotonic() - self._began

    def recall_users(self, table: KeyedTable, exact: bool = True) -> DataFrame:
        """Look up the pre-batch state in `table` for this batch's users.

        If `exact` is False, other users in the same buckets are included when filtering them would need a shuffle.
        """
        users_df = self.valid.select("user_id")
        if exact or self._users_at_most <= get_broadcast_rows(users_df.sparkSession):
            return self.recall(table, users_df, self._users_at_most)
        return table.look_up(users_df, lambda df: df, before=self.token)

    def recall_transactions(self, table: KeyedTable) -> DataFrame:
        """Look up the pre-batch state in `table` for this batch's transactions."""
        return self.recall(
            table, self.valid.select(*TRANSACTION_KEY), self.message_count
        )

    def recall(self, table: KeyedTable, keys: DataFrame, at_most: int) -> DataFrame:
        """Look up the pre-batch state for `keys`, reading only their buckets. `at_most` bounds their distinct count."""
        filter_by_keys = partial(
            join_lookup,
            lookup=keys.distinct(),
            keys=keys.columns,
            how="semi",
            at_most=at_most,
        )
        return table.look_up(keys, filter_by_keys, before=self.token)

    def join_users(
        self, df: DataFrame, per_user_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `df` with `per_user_df`, which has at most one row for each user in this batch."""
        return join_lookup(df, per_user_df, ["user_id"], how, self._users_at_most)

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the batch completes. Partitions lost by an executor are recomputed from the topic."""
        self._cached.append(df.persist())
        return df

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, *_: object) -> None:
        for df in reversed(self._cached):
            df.unpersist()

    @cached_property
    def _users_at_most(self) -> int:
        """Upper bound on the number of users. Skips the distinct count if the batch is small enough to broadcast."""
        if self.message_count <= get_broadcast_rows(self.messages.sparkSession):
            return self.message_count
        return self.valid.select("user_id").distinct().count()


class StreamJob(ABC):
    """A job that consumes the transaction topic and can be stopped at any point."""

    def __init__(self, subscription: Subscription):
        self.subscription = subscription
        self.spark = subscription.checkpoint.spark

    @abstractmethod
    def start(self) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""

    def run(self) -> None:
        """Start the query and block until it terminates."""
        self.start().awaitTermination()


class MicroBatchJob(StreamJob):
    """A job that applies batch operators to each micro-batch and stores any state in tables.

    Invalid messages go to `quarantine`, if provided. Any other failure stops the query, and the batch
    is replayed on the next start, so `process` must write with the batch's token to be idempotent.
    """

    needs_payload = False

    def __init__(self, subscription: Subscription, quarantine: Location | None = None):
        super().__init__(subscription)
        self.quarantine = (
            None if quarantine is None else AppendTable(quarantine, REJECTED_MESSAGES)
        )
        self._chores: list[Callable[[date], None]] = []

    def after_each_batch(self, callback: Callable[[date], None]) -> Self:
        """Register `callback` to run with the processing date after each batch, while the job writes nothing else."""
        self._chores.append(callback)
        return self

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Process a non-empty batch."""

    def completed(self, batch: Batch) -> None:
        """Hook called after a batch is fully written, just before its offsets are committed."""

    def start(self) -> StreamingQuery:
        parsed_df = parse_messages(self.subscription.messages())
        if not self.needs_payload:
            parsed_df = parsed_df.withColumn(
                "payload", F.when(F.isnotnull("reason"), F.col("payload"))
            ).drop("amount_text")
        return self.subscription.for_each_batch(parsed_df, self._on_batch)

    def state_location(self, name: str) -> Location:
        """Return a state location inside the checkpoint, so state and consumer offsets share a lifecycle."""
        return self.subscription.checkpoint / name

    def _on_batch(self, parsed_df: DataFrame, token: str) -> None:
        clock = self.subscription.wall_clock
        with Batch(parsed_df, token, clock() if clock else None) as batch:
            if batch.message_count:
                run_concurrently(
                    self.spark,
                    lambda: self.process(batch),
                    lambda: self._set_aside(batch),
                )
                for callback in self._chores:
                    callback((batch.now or batch.last_arrival).date())
                self.completed(batch)

    def _set_aside(self, batch: Batch) -> None:
        if self.quarantine is not None and batch.rejected_count:
            self.quarantine.append(batch.rejected.hint("rebalance"), batch.token)
