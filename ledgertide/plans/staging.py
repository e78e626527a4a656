"""Stage exported tables as CSV stores and a topic, matching the jobs' production inputs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgertide.operators.records import filter_valid, valid_messages, with_event_time
from ledgertide.operators.versions import TRANSACTION_KEY, VERSION_VALUES
from ledgertide.sources.folders import Location, Workspace
from ledgertide.sources.layouts import ARCHIVE, HISTORY
from ledgertide.sources.tables import Tables
from ledgertide.streaming.replay import Replay

# Default as-of time: when the stores were exported and topic recording began.
CUTOVER = datetime(2024, 3, 13)


class StagingArea(Workspace):
    """A workspace for one job run, with inputs staged from the tables in `data_dir`. Rows are not modified."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self.tables = Tables(spark, data_dir)

    def replay(self, pauses: Sequence[datetime] | None = None) -> Replay:
        return Replay(self.tables.messages(), self.temporary("replay"), pauses)

    def history_store(self, output_dir: Location | None = None) -> Location:
        output_dir = output_dir or self.temporary("history")
        HISTORY.compressed().write(self.tables.history(), output_dir)
        return output_dir

    def archive_store(self, output_dir: Location | None = None) -> Location:
        output_dir = output_dir or self.temporary("archive")
        ARCHIVE.compressed().write(self.tables.archive(), output_dir)
        return output_dir


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all history rows, with their actual event time."""
    return with_event_time(Tables(spark, data_dir).history())


def live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid topic messages."""
    return valid_messages(Tables(spark, data_dir).messages())


def read_all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid transactions from the history and the topic, keeping duplicates."""
    columns = (*TRANSACTION_KEY, *VERSION_VALUES)
    return (
        filter_valid(stored(spark, data_dir))
        .select(*columns)
        .union(live(spark, data_dir).select(*columns))
    )
