"""Audit queries for missing, duplicate or incorrect records, and for producer schema drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgertide.operators import audits
from ledgertide.plans.staging import CUTOVER, live, read_all_transactions
from ledgertide.sources.tables import Tables


def history_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, incomplete, stale and duplicate history rows for each load date."""
    return audits.load_report(Tables(spark, data_dir).history())


def history_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are missing, duplicated or mismatched between the history and the archive."""
    tables = Tables(spark, data_dir)
    return audits.reconcile(tables.history(), tables.archive())


def snapshot_rolling_parity(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Compare what the snapshot and rolling jobs would report at `as_of`, each using its own store and rules."""
    tables = Tables(spark, data_dir)
    return audits.job_parity(tables.history(), tables.archive(), as_of)


def rolling_emission_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emitted rolling rows that were later invalidated by late, tied or corrected transactions."""
    return audits.emission_drift(live(spark, data_dir))


def float_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision loss in the archive's 32-bit float amounts for each load date."""
    return audits.float_drift(Tables(spark, data_dir).archive())


def transaction_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retries, corrections and reused IDs, showing where last-write-wins would overwrite another transaction."""
    return audits.id_reuse(read_all_transactions(spark, data_dir))


def wire_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new fields, renamed fields and type changes in message payloads for each day."""
    return audits.schema_drift(Tables(spark, data_dir).messages())
