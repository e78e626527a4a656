"""Ingestion jobs that write the topic to tables: history, archive, typed messages or SQL query results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgertide.functions.times import format_partition_date
from ledgertide.operators.records import valid_messages
from ledgertide.sources.append_table import AppendTable
from ledgertide.sources.folders import Location
from ledgertide.sources.layouts import (
    ARCHIVE,
    HISTORY,
    POSITION_COLUMNS,
    TRANSACTION_COLUMNS,
    Layout,
)
from ledgertide.streaming.runtime import Batch, MicroBatchJob, StreamJob, Subscription

TYPED_MESSAGES = Layout(f"{POSITION_COLUMNS}, {TRANSACTION_COLUMNS}")


def history_rows(batch: Batch) -> DataFrame:
    """Return valid messages as history rows, with the load date as the partition column."""
    return batch.valid.withColumn("dt", format_partition_date(batch.processing_time))


def archive_rows(batch: Batch) -> DataFrame:
    """Return valid messages as archive rows, with the raw JSON and the unrounded amount as a 32-bit float."""
    return history_rows(batch).withColumns(
        {
            "transaction_amount": F.col("amount_text").try_cast("float"),
            "raw_json": F.col("payload").cast("string"),
        }
    )


class ValidationJob(MicroBatchJob):
    """Routes each message to exactly one table: the typed table if valid, otherwise the quarantine."""

    def __init__(
        self, subscription: Subscription, accepted: Location, quarantine: Location
    ):
        super().__init__(subscription, quarantine)
        self.accepted = AppendTable(accepted, TYPED_MESSAGES)

    def process(self, batch: Batch) -> None:
        self.accepted.append(batch.valid, batch.token)


class HistoryAppendJob(MicroBatchJob):
    """Appends valid messages to a CSV history directory without modifying existing files."""

    def __init__(
        self, subscription: Subscription, history: Location, quarantine: Location
    ):
        super().__init__(subscription, quarantine)
        self.history = AppendTable(history, HISTORY.compressed())

    def process(self, batch: Batch) -> None:
        self.history.append(history_rows(batch), batch.token)


class ArchiveJob(MicroBatchJob):
    """Appends valid messages and their raw payloads to the archive."""

    needs_payload = True

    def __init__(
        self, subscription: Subscription, archive: Location, quarantine: Location
    ):
        super().__init__(subscription, quarantine)
        self.archive = AppendTable(archive, ARCHIVE.compressed())

    def process(self, batch: Batch) -> None:
        self.archive.append(archive_rows(batch), batch.token)


class SqlJob(StreamJob):
    """Appends the results of a SQL `statement` to a Parquet directory. The `{live}` view exposes valid messages."""

    def __init__(self, subscription: Subscription, statement: str, output: Location):
        super().__init__(subscription)
        self._rows = self.spark.sql(
            statement, live=valid_messages(subscription.messages())
        )
        self.output = AppendTable(output, Layout(self._rows.schema.toDDL()))

    def start(self) -> StreamingQuery:
        return self.subscription.append_to(self.output, self._rows)
