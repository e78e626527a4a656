"""History maintenance jobs. Each job works on its own stored copy and never modifies `data_dir`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.functions.categories import CATEGORY_COLUMNS
from ledgertide.functions.times import DAY
from ledgertide.jobs.history import (
    HistoryTable,
    event_date_manifest,
    migrate_archive,
    refile_by_event_date,
    retention_report,
)
from ledgertide.operators.versions import TRANSACTION_KEY, latest_stored
from ledgertide.plans.staging import CUTOVER, StagingArea, stored
from ledgertide.sources.history import read_bundle
from ledgertide.sources.layouts import ARCHIVE


def history_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each stored transaction, with its count of valid rows."""
    latest_df = latest_stored(
        stored(spark, data_dir), F.count("*").alias("stored_rows")
    )
    return latest_df.select(
        *TRANSACTION_KEY,
        "transaction_amount",
        *CATEGORY_COLUMNS,
        "event_timestamp",
        "dt",
        "stored_rows"
    )


def history_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing rows from older CSV files and return the history with each row's origin."""
    with StagingArea(spark, data_dir) as stage:
        history_table = HistoryTable(stage / "history")
        history_table.add(stored(spark, data_dir))
        history_table.merge_missing(
            read_bundle(stage.tables.history_files()), stage / "quarantine"
        )
    return history_table.read().drop("copies")


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left by replays and retries, and return the history with each row's copy count."""
    with StagingArea(spark, data_dir) as stage:
        history_table = HistoryTable(stage / "history")
        history_table.add(stored(spark, data_dir))
        history_table.compact()
    return history_table.read().drop("origin")


def history_event_date_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the history by event date instead of load date and return its manifest."""
    with StagingArea(spark, data_dir) as stage:
        return event_date_manifest(
            refile_by_event_date(
                stored(spark, data_dir), stage / "by_event_date"
            ).read()
        )


def history_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOVER - 7 * DAY
) -> DataFrame:
    """Move history before `cutoff` to cold storage and report what was retained and moved per load date."""
    with StagingArea(spark, data_dir) as stage:
        hot_table = HistoryTable(stage / "history")
        cold_table = HistoryTable(stage / "cold")
        hot_table.add(stored(spark, data_dir))
        hot_table.purge(cold_table, cutoff)
    return retention_report(hot_table.read(), cold_table.read())
