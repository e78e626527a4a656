"""Transaction message topics, backed by Kafka or by a directory that emulates it.

Both use the `layouts.MESSAGES` schema, so jobs can read from either interchangeably.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.functions.times import instant, to_ntz_timestamp, utc_now
from ledgertide.sources.folders import Location, unique_name
from ledgertide.sources.layouts import MESSAGES

# A message ID stores the partition in its high bits and the offset in its low bits.
_OFFSET_BITS = 48
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
# Approximate micro-batch limits. Any remaining backlog is deferred to later batches, never dropped.
BATCH_MESSAGES = 5_000_000
BATCH_BYTES = 256 << 20


class Topic(Protocol):
    def start_position(self, newest: bool) -> str:
        """Return a new consumer's starting position: after the latest message if `newest`, otherwise the earliest."""

    def stream(self, position: str) -> DataFrame:
        """Stream messages starting at `position`. An existing checkpoint takes precedence."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish the `payload` column as one message per row."""

    def republish(self, messages_df: DataFrame) -> None:
        """Replay recorded messages with the current arrival time. Positions are kept unless a broker reassigns them."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the `spark-sql-kafka-0-10` package."""

    spark: SparkSession
    servers: str
    name: str
    consumer_group: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def start_position(self, newest: bool) -> str:
        return "latest" if newest else "earliest"

    def source_options(self, position: str) -> dict[str, str]:
        group_options = (
            {"kafka.group.id": self.consumer_group} if self.consumer_group else {}
        )
        rate_limit = {"maxOffsetsPerTrigger": str(BATCH_MESSAGES)}
        return {
            **rate_limit,
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": position,
            **group_options,
        }

    def sink_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def stream(self, position: str) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.source_options(position))
        )

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.source_options("earliest"))
        )

    def publish(self, payloads_df: DataFrame) -> None:
        values_df = payloads_df.select(F.col("payload").cast("binary").alias("value"))
        values_df.write.save(format="kafka", **self.sink_options())

    def republish(self, messages_df: DataFrame) -> None:
        self.publish(messages_df)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as numbered Parquet segments, each published atomically by a directory rename.

    Each micro-batch reads the oldest files up to `batch_bytes`, or all available files if it is None.
    """

    location: Location
    batch_bytes: int | None = BATCH_BYTES

    def start_position(self, newest: bool) -> str:
        return str(self._next_segment() if newest else 0)

    def stream(self, position: str) -> DataFrame:
        self.location.make_folder()
        reader = self.location.spark.readStream.schema(
            f"{MESSAGES.columns}, segment bigint"
        )
        if self.batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        return (
            reader.parquet(self.location.uri)
            .where(F.col("segment") >= int(position))
            .drop("segment")
        )

    def read(self) -> DataFrame:
        self.location.make_folder()
        return MESSAGES.conform(
            MESSAGES.reader(self.location.spark).load(self.location.uri)
        )

    def publish(self, payloads_df: DataFrame) -> None:
        next_offset = (
            self.read()
            .agg(F.coalesce(F.max("partition_offset") + 1, F.lit(0)))
            .first()[0]
        )
        row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        messages_df = payloads_df.select(
            F.spark_partition_id().alias("topic_partition"),
            (row_index + next_offset).alias("partition_offset"),
            F.col("payload").cast("binary"),
        )
        self.republish(_with_message_id(messages_df))

    def republish(self, messages_df: DataFrame) -> None:
        staging_dir = self.draft_folder()
        MESSAGES.compressed().write(
            messages_df.withColumn("arrival_time", instant(utc_now())), staging_dir
        )
        self.add_segment(staging_dir)

    def draft_folder(self) -> Location:
        """Return a unique staging path for segments, hidden from consumers."""
        return self.location / f"_drafts/{unique_name()}"

    def add_segment(self, staging_dir: Location) -> None:
        staging_dir.move_to(self.location / f"segment={self._next_segment()}")

    def _next_segment(self) -> int:
        return max(
            (int(name.removeprefix("segment=")) + 1 for name in self.location.names()),
            default=0,
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, using the record timestamp as the arrival time."""
    messages_df = records_df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        to_ntz_timestamp(F.col("timestamp")).alias("arrival_time"),
        F.col("value").alias("payload"),
    )
    return _with_message_id(messages_df)


def _with_message_id(messages_df: DataFrame) -> DataFrame:
    message_id = F.shiftleft(
        F.col("topic_partition").cast("bigint"), _OFFSET_BITS
    ) + F.col("partition_offset")
    return messages_df.select(message_id.alias("message_id"), "*")
