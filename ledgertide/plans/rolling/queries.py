"""Streaming and batch rolling indicators, and the analyses built on them."""

from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.functions.categories import CATEGORY_COLUMNS, is_listed_category
from ledgertide.functions.fields import EVENT_TIME_PATTERN
from ledgertide.functions.times import HOUR
from ledgertide.jobs.indicators import backfill_rolling
from ledgertide.operators.audits import run_differences
from ledgertide.operators.limits import simulate_rolling_limit
from ledgertide.operators.rolling import daily_close, rolling_windows
from ledgertide.operators.rolling_patterns import (
    peak_windows,
    detect_spikes,
    threshold_episodes,
)
from ledgertide.operators.skew import slice_hot_keys
from ledgertide.operators.versions import TRANSACTION_KEY, latest_stored
from ledgertide.operators.views import RollingTables
from ledgertide.plans.staging import CUTOVER, StagingArea, stored
from ledgertide.session import run_concurrently
from ledgertide.settings import CASH_WITHDRAWALS_SPEC, STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.folders import Location
from ledgertide.streaming.replay import Replay
from ledgertide.streaming.rolling import LateRoutingJob, RollingJob, ThresholdAlertJob
from ledgertide.streaming.serving import LatestIndicatorsJob, RollingCorrectionsJob

# Review threshold for a user's total cash withdrawals over two days.
CASH_LIMIT = Decimal("1000.00")
# Stop time of the first deployment and start time of the second.
_OUTAGE = (CUTOVER + 36 * HOUR, CUTOVER + 42 * HOUR)
# Pre-aggregate archive rows by user and second before joining to the peaks, to avoid hot keys.
_PEAK_OUTFLOW_SQL = rf"""
    WITH outflows AS (
        SELECT *, CAST(last_2d_atm_credit_sum + last_2d_check_credit_sum AS DECIMAL(28, 2)) AS outflow FROM rolling_rows
    ), peaks AS (
        SELECT user_id, max(struct(outflow, ~message_id AS earliness, message_id, window_start, window_end)) AS peak
        FROM outflows
        GROUP BY user_id
    ), archived AS (
        SELECT user_id, TRY_CAST(timestamp_str AS TIMESTAMP_NTZ) AS event_time,
               count(*) AS copies, min(dt) AS first_dt, max(dt) AS last_dt
        FROM transaction_archive
        WHERE transaction_type IN ('atm', 'check') AND dep_or_withdraw = 'credit'
          AND timestamp_str RLIKE r'\A{EVENT_TIME_PATTERN}\z'
        GROUP BY ALL
    )
    SELECT peaks.user_id, peak.message_id, peak.window_start, peak.window_end, peak.outflow,
           zeroifnull(sum(copies)) AS archived_rows, min(first_dt) AS first_dt, max(last_dt) AS last_dt
    FROM peaks LEFT JOIN archived
      ON archived.user_id = peaks.user_id AND event_time BETWEEN peak.window_start AND peak.window_end
    GROUP BY ALL
"""


def rolling_stream_job(
    spark: SparkSession, data_dir: str, started_at: datetime = CUTOVER
) -> DataFrame:
    """Compute indicators for each live transaction on arrival, bootstrapping state from the CSV archive."""
    with StagingArea(spark, data_dir) as stage:
        replay, archive_dir = run_concurrently(spark, stage.replay, stage.archive_store)
        job = replay.through(
            _rolling_job_factory(stage, archive_dir, started_at=started_at)
        )
    return job.indicators.read().drop("run_number")


def rolling_sql_tables_job(
    spark: SparkSession, data_dir: str, started_at: datetime = CUTOVER
) -> DataFrame:
    """Query the rolling job's tables with SQL for each user's peak two-day outflow and its archive row count."""
    with StagingArea(spark, data_dir) as stage:
        replay, archive_dir = run_concurrently(
            spark, stage.replay, lambda: stage.archive_store(stage / "archive")
        )
        tables = RollingTables(archive_dir, stage / "indicators")
        replay.through(_rolling_job_factory(stage, archive_dir, started_at=started_at))
    return tables.sql(_PEAK_OUTFLOW_SQL)


def rolling_redeploy_job(
    spark: SparkSession, data_dir: str, outage: tuple[datetime, datetime] = _OUTAGE
) -> DataFrame:
    """Return indicators from two deployments. The second starts from the first's archive, without a checkpoint."""
    with StagingArea(spark, data_dir) as stage:
        return _simulate_redeployment(
            stage, stage.replay(pauses=outage), outage[1]
        ).indicators.read()


def rolling_run_comparison(
    spark: SparkSession, data_dir: str, outage: tuple[datetime, datetime] = _OUTAGE
) -> DataFrame:
    """Return the rolling rows lost or changed by a redeployment, compared with an uninterrupted run."""
    with StagingArea(spark, data_dir) as stage:
        replay = stage.replay(pauses=outage)
        baseline_dir = stage / "uninterrupted"
        redeployed_job = _simulate_redeployment(stage, replay, outage[1])
        baseline_job = _rolling_job_factory(baseline_dir, baseline_dir / "archive")(
            replay.subscription("uninterrupted")
        )
        baseline_job.run()
    return run_differences(
        baseline_job.indicators.read(), redeployed_job.indicators.read()
    )


def rolling_stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the indicators for on-time messages with the side output of messages over five minutes late."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: LateRoutingJob(sub, stage / "indicators", stage / "late")
        )
    on_time_df = job.indicators.read().withColumn("is_late", F.lit(False))
    combined_df = on_time_df.unionByName(
        job.late.read().withColumn("is_late", F.lit(True)), allowMissingColumns=True
    )
    return combined_df.select(
        "message_id",
        *TRANSACTION_KEY,
        "is_late",
        "window_start",
        "window_end",
        *STANDARD_SPEC.rolling_names,
    )


def rolling_stream_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rolling indicator table, updating earlier rows for each late or corrected transaction."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: RollingCorrectionsJob(sub, stage / "indicators")
        )
    return job.indicators.read()


def latest_indicators_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest rolling indicators into a serving table."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: LatestIndicatorsJob(sub, stage / "indicators")
        )
    return job.indicators.read()


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, threshold: Decimal = CASH_LIMIT
) -> DataFrame:
    """Emit streaming alerts when two-day cash withdrawals exceed `threshold`, at most one per user per day."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: ThresholdAlertJob(sub, stage / "alerts", threshold)
        )
    return job.alerts.read()


def rolling_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the rolling indicator table for all stored transactions in one batch run."""
    with StagingArea(spark, data_dir) as stage:
        return backfill_rolling(
            stored(spark, data_dir), stage / "indicators", stage / "quarantine"
        ).read()


def rolling_multi_window(
    spark: SparkSession, data_dir: str, window_days: tuple[int, ...] = (1, 2, 7)
) -> DataFrame:
    """Compute rolling indicators over multiple window lengths for each stored transaction."""
    history_df = stored(spark, data_dir)
    specs = [IndicatorSpec(days) for days in window_days]
    return rolling_windows(
        latest_stored(history_df), specs, slice_hot_keys(history_df, ["user_id"])
    )


def rolling_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rolling indicators as of their last transaction of each day."""
    return daily_close(latest_stored(stored(spark, data_dir)))


def peak_window_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's highest two-day total per category and when it occurred."""
    return peak_windows(latest_stored(stored(spark, data_dir)))


def rolling_threshold_episodes(
    spark: SparkSession, data_dir: str, threshold: Decimal = CASH_LIMIT
) -> DataFrame:
    """Return the intervals during which a user's two-day cash withdrawals stayed above `threshold`."""
    return threshold_episodes(latest_stored(stored(spark, data_dir)), threshold).drop(
        *CATEGORY_COLUMNS
    )


def amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions exceeding three times the user's preceding two-day average for the same category."""
    return detect_spikes(latest_stored(stored(spark, data_dir)))


def rolling_limit_replay(
    spark: SparkSession, data_dir: str, limit: Decimal = CASH_LIMIT
) -> DataFrame:
    """Backtest a two-day `limit` to determine which past cash withdrawals would have been approved."""
    withdrawals_df = latest_stored(stored(spark, data_dir)).where(
        is_listed_category(CASH_WITHDRAWALS_SPEC)
    )
    return simulate_rolling_limit(withdrawals_df, limit, CASH_WITHDRAWALS_SPEC.window)


def _rolling_job_factory(
    output_dir: StagingArea | Location, archive: Location, **job_kwargs: object
) -> partial[RollingJob]:
    outputs = {
        name: output_dir / name for name in ("indicators", "quarantine", "metrics")
    }
    return partial(RollingJob, archive=archive, **outputs, **job_kwargs)


def _simulate_redeployment(
    stage: StagingArea, replay: Replay, redeployed_at: datetime
) -> RollingJob:
    """Replay three segments: one deployment consumes the first; the next skips the second and consumes the third."""
    create_job = _rolling_job_factory(stage, stage / "archive")
    replay.advance()
    create_job(replay.subscription("first")).run()

    replay.advance()
    redeployed_job = create_job(
        replay.subscription("second", from_newest=True),
        started_at=redeployed_at,
        run_number=2,
    )
    redeployed_job.run()
    replay.advance()
    redeployed_job.run()
    return redeployed_job
