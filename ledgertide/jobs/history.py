"""Batch jobs that load and maintain the transaction history. They take and store typed rows."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.categories import CATEGORY_COLUMNS
from ledgertide.functions.money import fill_zero_and_cast
from ledgertide.functions.times import format_partition_date, dates_between, instant
from ledgertide.operators.records import (
    STORED_FIELDS,
    filter_rejected,
    filter_valid,
    parse_archive,
    parse_text_fields,
    wire_payload,
)
from ledgertide.session import run_concurrently
from ledgertide.sources.folders import Location, materialize
from ledgertide.sources.history import read_csv_files
from ledgertide.sources.layouts import (
    COLUMNAR_HISTORY,
    HISTORY,
    REJECTED_ARCHIVE,
    REJECTED_HISTORY,
    REJECTED_LINES,
    Layout,
)
from ledgertide.sources.topics import Topic
from ledgertide.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

# `origin` is the row's source, and `copies` is the number of identical rows it represents.
MAINTAINED_HISTORY = COLUMNAR_HISTORY.with_columns("origin string, copies bigint")
UNKNOWN_DATE = "unknown"


class RowCountMismatch(RuntimeError):
    """Raised when a rewritten table's row count does not match its input. The write is not committed."""


class HistoryTable:
    """Parquet history table partitioned by load date, with merge, compaction and retention jobs.

    Each job ends in a single commit, so readers see the previous version until the new one is complete.
    """

    def __init__(self, location: Location):
        self.table = VersionedTable(location, MAINTAINED_HISTORY)

    def read(self) -> DataFrame:
        return self.table.read()

    def add(self, transactions: DataFrame, origin: str = "history") -> None:
        self.table.append(
            transactions.withColumns({"origin": F.lit(origin), "copies": F.lit(1)})
        )

    def merge_missing(self, lines: DataFrame, quarantine: Location) -> None:
        """Insert valid CSV `lines` missing from the table, deduplicated under their earliest load date."""
        parsed = materialize(_parse_csv_lines(lines))
        candidates = (
            filter_valid(parsed)
            .groupBy(*STORED_FIELDS, "event_timestamp")
            .agg(F.min("dt").alias("dt"))
        )
        # Join on a struct for null-safe equality.
        join_key = F.struct(*STORED_FIELDS).alias("row")
        existing_keys = self.read().select(join_key).distinct()
        missing = candidates.select("*", join_key).join(
            existing_keys.hint("merge"), "row", "left_anti"
        )
        run_concurrently(
            lines.sparkSession,
            lambda: self.add(missing.hint("rebalance", "dt"), origin="files"),
            lambda: VersionedTable(quarantine, REJECTED_LINES).replace(
                filter_rejected(parsed)
            ),
        )

    def compact(self) -> None:
        """Compact the table's files and collapse duplicates into one row under their earliest load date."""
        df = self.read()
        deduplicated = df.groupBy(*STORED_FIELDS, "event_timestamp").agg(
            F.min(F.struct("dt", "origin")).alias("first"),
            F.sum("copies").alias("copies"),
        )
        compacted = deduplicated.select("*", "first.*").hint("rebalance", "dt")
        self.table.replace(
            compacted,
            check=lambda written: _validate_row_count(
                _sum_copies(df), _sum_copies(written)
            ),
        )

    def purge(self, cold: "HistoryTable", cutoff: datetime) -> None:
        """Move rows with an event time before `cutoff` to `cold`, falling back to the load date if it is null.

        The cold table is written first, with a token containing the purge number. If a run is interrupted
        after that step, the next run reuses the number and rolls back that write, regardless of its cutoff.
        """
        purge_number = self.table.commit().notes.get("purges", 0) + 1
        token = f"purge {purge_number} of {self.table.location}"
        cold.table.undo(token)
        is_expired = F.coalesce(
            F.col("event_timestamp") < instant(cutoff),
            F.col("dt") < str(cutoff.date()),
            F.lit(False),
        )
        dates = [
            row.dt
            for row in self.read().where(is_expired).select("dt").distinct().collect()
        ]
        if dates:
            affected = self.table.read_partitions(dates)
            cold.table.append(affected.where(is_expired), token)
            self.table.replace_partitions(
                affected.where(~is_expired), dates, notes={"purges": purge_number}
            )


def retention_report(active: DataFrame, cold: DataFrame) -> DataFrame:
    """Return row counts and total amounts per load date for the active table and cold storage."""
    combined = active.withColumn("place", F.lit("kept")).unionByName(
        cold.withColumn("place", F.lit("moved"))
    )
    aggregates = []
    for tier in ("kept", "moved"):
        is_in_tier = F.col("place") == tier
        amount = fill_zero_and_cast(
            F.sum(F.when(is_in_tier, F.col("transaction_amount")))
        )
        aggregates += [
            F.count_if(is_in_tier).alias(f"{tier}_rows"),
            amount.alias(f"{tier}_amount"),
        ]
    return combined.groupBy("dt").agg(*aggregates)


def load_files(
    source: Location, target: Location, quarantine: Location
) -> VersionedTable:
    """Load a directory of CSV history files into a table, quarantining invalid lines with their file path."""
    parsed = materialize(_parse_csv_lines(read_csv_files(source)))
    table = VersionedTable(target, Layout(f"{HISTORY.columns}, file_path string"))
    run_concurrently(
        source.spark,
        lambda: table.replace(filter_valid(parsed)),
        lambda: VersionedTable(quarantine, REJECTED_LINES).replace(
            filter_rejected(parsed).hint("rebalance")
        ),
    )
    log.info("loaded %d rows from %s", table.read().count(), source)
    return table


def refile_by_event_date(history: DataFrame, target: Location) -> VersionedTable:
    """Write the history partitioned by event date, so that time-window queries can prune partitions."""
    table = VersionedTable(
        target,
        Layout(f"{HISTORY.columns}, event_date string", partition_by="event_date"),
    )
    dated = history.withColumn(
        "event_date",
        F.coalesce(
            format_partition_date(F.col("event_timestamp")), F.lit(UNKNOWN_DATE)
        ),
    )
    rebalanced = dated.hint("rebalance", "event_date")
    table.replace(
        rebalanced,
        check=lambda written: _validate_row_count(history.count(), written.count()),
    )
    return table


def read_event_dates(
    table: VersionedTable, start: datetime, end: datetime
) -> DataFrame:
    """Read only the event-date partitions that overlap the range from `start` to `end`."""
    return table.read_partitions(dates_between(start.date(), end.date()))


def event_date_manifest(df: DataFrame) -> DataFrame:
    """Return summary statistics for each partition of a history partitioned by event date."""
    return df.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_if(F.col("dt") != F.col("event_date")).alias("moved_rows"),
        fill_zero_and_cast(F.sum("transaction_amount")).alias("amount_sum"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )


def migrate_archive(
    archive: DataFrame, history: Location, quarantine: Location
) -> VersionedTable:
    """Migrate the archive to a history table, recovering exact cents from the stored JSON."""
    records = parse_archive(archive)
    records = materialize(
        records.withColumn("raw_json", F.when(F.isnotnull("reason"), F.col("raw_json")))
    )
    empty_to_null = {
        name: F.nullif(F.col(name), F.lit("")) for name in CATEGORY_COLUMNS
    }
    table = VersionedTable(history, COLUMNAR_HISTORY)
    run_concurrently(
        archive.sparkSession,
        lambda: table.replace(filter_valid(records).withColumns(empty_to_null)),
        lambda: VersionedTable(quarantine, REJECTED_ARCHIVE).replace(
            records.where("reason IS NOT NULL")
        ),
    )
    return table


def publish_history(history: DataFrame, topic: Topic, quarantine: Location) -> None:
    """Publish every valid row to `topic` in wire format, so that a new consumer can be backfilled."""
    run_concurrently(
        history.sparkSession,
        lambda: topic.publish(
            filter_valid(history).select(wire_payload().alias("payload"))
        ),
        lambda: VersionedTable(quarantine, REJECTED_HISTORY).replace(
            filter_rejected(history)
        ),
    )


def _parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into typed columns, keeping the raw values in `fields` for the quarantine table."""
    return parse_text_fields(
        lines.withColumn("fields", F.array(*STORED_FIELDS, "event_timestamp"))
    )


def _sum_copies(df: DataFrame) -> int:
    return df.agg(F.sum("copies")).first()[0] or 0


def _validate_row_count(expected: int, actual: int) -> None:
    if actual != expected:
        raise RowCountMismatch(
            f"the new table accounts for {actual} of {expected} rows"
        )
