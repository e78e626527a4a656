"""Per-user and bank-wide category totals, computed in batch or updated incrementally from the stream."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgertide.operators import category_reports
from ledgertide.operators.records import filter_to_window
from ledgertide.plans.staging import CUTOVER, StagingArea, stored, read_all_transactions
from ledgertide.settings import STANDARD_SPEC
from ledgertide.streaming.totals import (
    DailyTotalsJob,
    SlidingIndicatorsJob,
    snapshot_from_daily_table,
)
from ledgertide.streaming.windowed import HourlyTotalsJob


def category_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Compute two-day metrics per user for each observed type and direction, in long format."""
    return category_reports.category_metrics(
        filter_to_window(stored(spark, data_dir), as_of - STANDARD_SPEC.window, as_of)
    )


def top_users_by_indicator(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER, count: int = 100
) -> DataFrame:
    """Return the top users by two-day total in each category, with their share of the category total."""
    return category_reports.top_users(stored(spark, data_dir), as_of, count)


def category_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bank-wide volume and distinct users by day, type and direction, with subtotals."""
    return category_reports.daily_rollup(read_all_transactions(spark, data_dir))


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much transaction volume the indicator categories cover and which spellings are unmatched."""
    return category_reports.coverage(read_all_transactions(spark, data_dir))


def daily_totals_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily totals by category, merging late transactions into their event dates."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: DailyTotalsJob(sub, stored(spark, data_dir), stage / "totals")
        )
    return job.totals.read().withColumnRenamed("amount_count", "txn_count")


def snapshot_from_daily_totals(
    spark: SparkSession, data_dir: str, end: date = date(2024, 3, 14)
) -> DataFrame:
    """Compute the snapshot for the two full days before `end` from stored daily totals instead of transactions."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: DailyTotalsJob(sub, stored(spark, data_dir), stage / "totals")
        )
    return snapshot_from_daily_table(job.totals, end)


def stream_sliding_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's indicators over two-day sliding windows starting every midnight."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: SlidingIndicatorsJob(sub, stage / "totals")
        )
    return job.indicators()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals per category with a ten-minute watermark. Messages for finalised windows are dropped."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(lambda sub: HourlyTotalsJob(sub, stage / "totals"))
    return job.totals.read().withColumnRenamed("amount_count", "txn_count")
