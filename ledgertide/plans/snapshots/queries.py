"""Streaming, on-demand and backfilled snapshots, and the reports derived from them."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgertide.functions.times import DAY, HOUR
from ledgertide.jobs.history import read_event_dates, refile_by_event_date
from ledgertide.jobs.indicators import MidnightSnapshots, ValidityRanges, write_snapshot
from ledgertide.operators.category_reports import (
    active_users,
    category_totals,
    snapshots_by_setting,
    window_sources,
)
from ledgertide.operators.events import events_as_transactions
from ledgertide.operators.snapshot import snapshot
from ledgertide.operators.snapshot_changes import change_feed
from ledgertide.operators.views import register_views
from ledgertide.plans.staging import CUTOVER, StagingArea, live, stored
from ledgertide.session import run_concurrently
from ledgertide.settings import KNOWN_TYPES, STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.folders import Location, materialize
from ledgertide.sources.tables import Tables
from ledgertide.streaming.filters import EnrichmentJob
from ledgertide.streaming.serving import ActivitySpellsJob
from ledgertide.streaming.snapshots import DeduplicatedSnapshotJob, SnapshotJob

_FIRST_SNAPSHOT = datetime(2024, 3, 2)
_NET_FLOW_SQL = """
    SELECT user_id, money_in, money_out, CAST(money_in - money_out AS DECIMAL(28, 2)) AS net_flow
    FROM (
        SELECT user_id,
               TRY_CAST(sum(if(dep_or_withdraw = 'dep', counted, 0)) AS DECIMAL(28, 2)) AS money_in,
               TRY_CAST(sum(if(dep_or_withdraw = 'credit', counted, 0)) AS DECIMAL(28, 2)) AS money_out
        FROM (
            SELECT *, if(transaction_type IN ('atm', 'check'), zeroifnull(transaction_amount), 0) AS counted
            FROM window_transactions
        )
        GROUP BY user_id
    )
"""


def snapshot_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active user's indicators every midnight and noon from the CSV history and the topic."""
    with StagingArea(spark, data_dir) as stage:
        replay, history_dir = run_concurrently(spark, stage.replay, stage.history_store)
        job = replay.through(
            _snapshot_job_factory(stage, history_dir, period=12 * HOUR)
        )
        job.close_tick()
    return job.indicators.read()


def snapshot_cold_start_job(
    spark: SparkSession, data_dir: str, deployed_at: datetime = CUTOVER + DAY
) -> DataFrame:
    """Compute midnight snapshots from a cold start with no history, skipping messages published before deployment."""
    with StagingArea(spark, data_dir) as stage:
        replay = stage.replay(pauses=[deployed_at, deployed_at + 36 * HOUR])
        create_job = _snapshot_job_factory(stage, stage / "history", period=DAY)
        replay.advance()
        create_job(replay.subscription(from_newest=True)).run()
        job = replay.through(create_job)
        job.close_tick()
    return job.indicators.read().drop("processing_time", "dt")


def snapshot_cached_history_job(
    spark: SparkSession, data_dir: str, restart_at: datetime = CUTOVER + 2 * DAY
) -> DataFrame:
    """Compute midnight snapshots with history cached at each startup, restarting just after the `restart_at` tick."""
    with StagingArea(spark, data_dir) as stage:
        replay, history_dir = run_concurrently(
            spark, lambda: stage.replay(pauses=[restart_at]), stage.history_store
        )
        job = replay.through(
            _snapshot_job_factory(stage, history_dir, period=DAY, frozen_history=True),
            SnapshotJob.close_tick,
        )
    return job.indicators.read().drop("processing_time", "dt")


def snapshot_stream_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute midnight snapshots, deduplicating transactions across retries, corrections and replayed history."""
    with StagingArea(spark, data_dir) as stage:
        history_df = stored(spark, data_dir)
        job = stage.replay().through(
            lambda sub: DeduplicatedSnapshotJob(
                sub, history_df, stage / "indicators", stage / "quarantine", DAY
            )
        )
        job.close_tick()
    return job.indicators.read().drop("processing_time", "dt")


def snapshot_indicators(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER + DAY
) -> DataFrame:
    """Compute the snapshot at `as_of` from the history and messages received by then, without writing output."""
    return snapshot(
        window_sources(stored(spark, data_dir), live(spark, data_dir), as_of), as_of
    )


def snapshot_batch_job(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Compute one on-demand snapshot from the CSV history and write the indicators as CSV."""
    with StagingArea(spark, data_dir) as stage:
        return write_snapshot(
            stage.history_store(), stage / "indicators", stage / "quarantine", as_of
        ).read()


def snapshot_from_event_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Repartition the history by event date, then compute a snapshot that reads only its window's partitions."""
    with StagingArea(spark, data_dir) as stage:
        partitioned_table = refile_by_event_date(
            stored(spark, data_dir), stage / "by_event_date"
        )
    return snapshot(
        read_event_dates(partitioned_table, as_of - STANDARD_SPEC.window, as_of), as_of
    )


def snapshot_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = _FIRST_SNAPSHOT.date(),
    last: date = CUTOVER.date(),
) -> DataFrame:
    """Backfill the indicator table over a date range, with one midnight snapshot per day."""
    with StagingArea(spark, data_dir) as stage:
        snapshots = MidnightSnapshots(stage / "indicators")
        snapshots.backfill(stored(spark, data_dir), first, last)
    return snapshots.table.read()


def snapshot_late_restatement(
    spark: SparkSession,
    data_dir: str,
    first: date = _FIRST_SNAPSHOT.date(),
    last: date = CUTOVER.date(),
) -> DataFrame:
    """Restate published midnight snapshots for late-arriving transactions and return the corrections."""
    with StagingArea(spark, data_dir) as stage:
        snapshots = MidnightSnapshots(stage / "indicators")
        history_df = stored(spark, data_dir)
        snapshots.backfill(history_df, first, last, as_published=True)
        return snapshots.restate(history_df, first, last)


def snapshot_validity_ranges(
    spark: SparkSession,
    data_dir: str,
    first: datetime = _FIRST_SNAPSHOT,
    last: datetime = CUTOVER,
) -> DataFrame:
    """Collapse six-hourly snapshots into SCD Type 2 validity ranges, merging the last day incrementally."""
    with StagingArea(spark, data_dir) as stage:
        ranges = ValidityRanges(stage / "ranges", 6 * HOUR)
        history_df = stored(spark, data_dir)
        ranges.extend(history_df, first, last - DAY)
        ranges.extend(history_df, first, last)
    return ranges.read()


def snapshot_weekly_all_types(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Compute a seven-day snapshot for all four transaction types. Column names are derived from the spec."""
    return snapshot(
        stored(spark, data_dir), as_of, IndicatorSpec(window_days=7, types=KNOWN_TYPES)
    )


def snapshot_by_settings(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Compute a long-format snapshot for each named setting, using its window and categories."""
    return snapshots_by_setting(
        stored(spark, data_dir), Tables(spark, data_dir).settings(), as_of
    )


def snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    old: datetime = CUTOVER - 12 * HOUR,
    new: datetime = CUTOVER,
) -> DataFrame:
    """Return only the users whose indicators changed between two snapshots."""
    history_df = stored(spark, data_dir)
    return change_feed(snapshot(history_df, old), snapshot(history_df, new))


def events_snapshot_indicators(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 1, 15)
) -> DataFrame:
    """Compute a snapshot from the events feed, which has a different schema and microsecond timestamps."""
    return snapshot(events_as_transactions(Tables(spark, data_dir).events()), as_of)


def window_transactions(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER + DAY
) -> DataFrame:
    """Return a snapshot's stored and live source rows, for tracing indicator lineage."""
    return window_sources(stored(spark, data_dir), live(spark, data_dir), as_of)


def window_active_users(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER + DAY
) -> DataFrame:
    """Return the users active in a snapshot's window and the sources each appears in."""
    return active_users(stored(spark, data_dir), live(spark, data_dir), as_of)


def indicator_sql_views(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER + DAY
) -> DataFrame:
    """Query the registered SQL views for each user's inflow, outflow and net flow."""
    register_views(stored(spark, data_dir), live(spark, data_dir), as_of)
    return spark.sql(_NET_FLOW_SQL)


def stream_snapshot_enrichment(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Enrich each live transaction with its user's stored snapshot, flagging amounts above the snapshot maximum."""
    with StagingArea(spark, data_dir) as stage:
        totals_df = category_totals(stored(spark, data_dir), as_of)
        replay, baselines_df = run_concurrently(
            spark, stage.replay, lambda: materialize(totals_df)
        )
        job = replay.through(
            lambda sub: EnrichmentJob(sub, baselines_df, stage / "enriched")
        )
    return job.enriched.read()


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each user was included in the two-day snapshot."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: ActivitySpellsJob(
                sub, stored(spark, data_dir), stage / "spells"
            )
        )
    return job.spells.read()


def _snapshot_job_factory(
    stage: StagingArea, history: Location, **job_kwargs: object
) -> partial[SnapshotJob]:
    outputs = {name: stage / name for name in ("indicators", "quarantine", "metrics")}
    return partial(SnapshotJob, history=history, **outputs, **job_kwargs)
