"""Batch jobs that write indicator tables from typed history."""

import logging
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgertide.functions.search import SortedValues
from ledgertide.functions.times import (
    DAY,
    format_partition_date,
    dates_between,
    instant,
)
from ledgertide.functions.totals import indicator_schema
from ledgertide.operators.records import (
    filter_rejected,
    parse_text_fields,
    rejection_reason,
)
from ledgertide.operators.rolling import rolling
from ledgertide.operators.skew import slice_hot_keys
from ledgertide.operators.snapshot import snapshot, snapshot_series
from ledgertide.operators.snapshot_changes import snapshot_corrections, validity_ranges
from ledgertide.operators.versions import latest_stored
from ledgertide.session import count_during_action, run_concurrently
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.append_table import AppendTable
from ledgertide.sources.folders import Location, materialize
from ledgertide.sources.history import read_history_text
from ledgertide.sources.layouts import (
    REJECTED_HISTORY,
    Layout,
    partition_value,
    rolling_layout,
    snapshot_layout,
)
from ledgertide.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)


def write_snapshot(
    history: Location,
    indicators: Location,
    quarantine: Location,
    as_of: datetime,
    spec: IndicatorSpec = STANDARD_SPEC,
) -> AppendTable:
    """Upsert the snapshot at `as_of` into a CSV indicator table, replacing any snapshot with that timestamp.

    Fails if the table was written with a different window or different categories.
    """
    required_columns = ("user_id", "event_timestamp")
    is_in_window = F.col("event_timestamp").between(
        instant(as_of - spec.window), instant(as_of)
    )
    # CSV is slow to read, so a single scan counts the rows and selects those that either output needs.
    is_needed = is_in_window | rejection_reason(*required_columns).isNotNull()
    raw = read_history_text(history)
    row_count, parsed = count_during_action(
        raw, lambda lines: materialize(parse_text_fields(lines).where(is_needed))
    )
    log.info("loaded %d history rows from %s", row_count, history)
    table = AppendTable(indicators, snapshot_layout(spec))
    run_concurrently(
        history.spark,
        lambda: _upsert_snapshot(
            table, _with_partition_date(snapshot(parsed, as_of, spec)), as_of
        ),
        lambda: VersionedTable(quarantine, REJECTED_HISTORY).replace(
            filter_rejected(parsed, *required_columns)
        ),
    )
    return table


def backfill_rolling(
    history: DataFrame,
    indicators: Location,
    quarantine: Location,
    spec: IndicatorSpec = STANDARD_SPEC,
) -> VersionedTable:
    """Overwrite the rolling table with indicators for the latest version of every stored transaction."""
    table = VersionedTable(indicators, rolling_layout(spec))
    run_concurrently(
        history.sparkSession,
        lambda: table.replace(
            rolling(latest_stored(history), spec, slice_hot_keys(history, ["user_id"]))
        ),
        lambda: VersionedTable(quarantine, REJECTED_HISTORY).replace(
            filter_rejected(history)
        ),
    )
    return table


class MidnightSnapshots:
    """A table of daily snapshots taken at midnight UTC, partitioned by snapshot date."""

    def __init__(self, location: Location, spec: IndicatorSpec = STANDARD_SPEC):
        self.spec = spec
        self.table = VersionedTable(
            location, snapshot_layout(spec, file_format="parquet")
        )

    def backfill(
        self, history: DataFrame, start: date, end: date, as_published: bool = False
    ) -> None:
        """Overwrite only the partitions from `start` to `end`, inclusive.

        With `as_published`, each snapshot uses only rows loaded before its date.
        """
        dates = dates_between(start, end)
        known_from = SortedValues(
            [f'"{day}"' for day in dates], StringType()
        ).count_up_to(F.col("dt"))
        snapshots = self._snapshots(
            history, start, end, known_from if as_published else None
        )
        self.table.replace_partitions(snapshots, dates)

    def restate(self, history: DataFrame, start: date, end: date) -> DataFrame:
        """Correct the stored snapshots for late-arriving rows, and return the corrections."""
        recomputed = materialize(self._snapshots(history, start, end))
        existing = self.table.read().where(F.col("dt").between(str(start), str(end)))
        corrections = materialize(snapshot_corrections(existing, recomputed, self.spec))
        dates = [
            row[0]
            for row in corrections.select(format_partition_date(F.col("window_end")))
            .distinct()
            .collect()
        ]
        if dates:
            self.table.replace_partitions(
                recomputed.where(F.col("dt").isin(dates)), dates
            )
        return corrections

    def _snapshots(
        self,
        history: DataFrame,
        start: date,
        end: date,
        known_from: Column | None = None,
    ) -> DataFrame:
        start_time, end_time = (datetime.combine(day, time.min) for day in (start, end))
        return _with_partition_date(
            snapshot_series(history, start_time, end_time, DAY, self.spec, known_from)
        )


class ValidityRanges:
    """Snapshots taken every `step`, stored as one row per period of unchanged values for a user (SCD Type 2).

    Closed ranges are append-only. Open ranges have their own partition, which is the only one
    that later snapshots read and overwrite.
    """

    def __init__(
        self, location: Location, step: timedelta, spec: IndicatorSpec = STANDARD_SPEC
    ):
        self.step, self.spec = step, spec
        range_schema = (
            "user_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
        )
        schema = (
            f"{range_schema}, {indicator_schema(spec.snapshot_names)}, status string"
        )
        self.table = VersionedTable(location, Layout(schema, partition_by="status"))

    def read(self) -> DataFrame:
        return self.table.read().drop("status")

    def extend(self, history: DataFrame, start: datetime, end: datetime) -> None:
        """Incrementally merge new snapshots up to `end`. An empty table begins at `start`."""
        if high_water_mark := self.table.commit().notes.get("last_snapshot"):
            start = datetime.fromisoformat(high_water_mark) + self.step
        if start > end:
            return
        last_snapshot_time = end - (end - start) % self.step
        snapshots = snapshot_series(
            history, start, last_snapshot_time, self.step, self.spec
        )
        open_ranges = self.table.read_partitions(["open"]).withColumn(
            "window_end", instant(start - self.step)
        )
        combined = snapshots.withColumn("valid_from", F.col("window_end")).unionByName(
            open_ranges, allowMissingColumns=True
        )
        ranges = validity_ranges(combined, self.step, last_snapshot_time, self.spec)
        with_status = ranges.withColumn(
            "status", F.when(F.isnull("valid_to"), "open").otherwise("closed")
        )
        self.table.replace_partitions(
            with_status,
            ["open"],
            notes={"last_snapshot": last_snapshot_time.isoformat()},
        )


def _upsert_snapshot(table: AppendTable, updates: DataFrame, as_of: datetime) -> None:
    """Append the snapshot if it is new, or rewrite only its date partition if it exists with different values."""
    table.recover()
    partitions = [
        name
        for name in table.partitions()
        if partition_value(name) == str(as_of.date())
    ]
    existing = table.read(partitions)
    matches_as_of = F.col("window_end") == instant(as_of)
    if not partitions or existing.where(matches_as_of).isEmpty():
        table.append(updates)
        return
    combined = (
        existing.where(matches_as_of)
        .unionByName(updates)
        .select(F.struct("*").alias("row"))
    )
    if not combined.groupBy("row").count().where("count <> 2").isEmpty():
        table.replace(existing.where(~matches_as_of).unionByName(updates), partitions)


def _with_partition_date(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("dt", format_partition_date(F.col("window_end")))
