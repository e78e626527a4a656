"""Parse, land and republish transactions. Every stream is stopped and resumed mid-run."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.functions.times import MILLISECOND, to_epoch
from ledgertide.jobs.history import load_files, publish_history
from ledgertide.jobs.housekeeping import replay_quarantine, tidy_store
from ledgertide.operators.records import (
    STORED_FIELDS,
    WIRE_FIELDS,
    parse_messages,
    parse_text_fields,
)
from ledgertide.plans.staging import StagingArea, stored
from ledgertide.session import run_concurrently
from ledgertide.sources.history import read_history_text, unpack_bundle
from ledgertide.sources.layouts import ARCHIVE
from ledgertide.sources.tables import Tables
from ledgertide.sources.topics import FolderTopic
from ledgertide.streaming.filters import DropRetriesJob
from ledgertide.streaming.landing import (
    ArchiveJob,
    HistoryAppendJob,
    SqlJob,
    ValidationJob,
)
from ledgertide.streaming.replay import crash_before_commit
from ledgertide.streaming.runtime import Subscription
from ledgertide.streaming.serving import TransactionUpsertJob
from ledgertide.streaming.windowed import ExpiringEntriesJob

# Alternative field names used by some producers.
_FIELD_ALIASES = {"user_id": "userId", "transaction_amount": "amount"}
_BALANCE_CHANGES_SQL = """
    SELECT message_id, user_id, transaction_id, event_timestamp,
           CASE dep_or_withdraw WHEN 'dep' THEN transaction_amount
                                WHEN 'credit' THEN -transaction_amount END AS balance_change
    FROM {live}
"""


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into typed fields, with null for unparseable values. No message is dropped."""
    event_millis = F.zeroifnull(to_epoch(F.col("event_timestamp"), MILLISECOND))
    parsed_df = parse_messages(Tables(spark, data_dir).messages())
    return parsed_df.select(
        "message_id",
        *STORED_FIELDS,
        "event_timestamp",
        event_millis.alias("event_millis")
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table: messages quarantined without blocking the stream, with rejection reasons."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: ValidationJob(sub, stage / "accepted", stage / "quarantine")
        )
    payload_bytes = F.zeroifnull(F.octet_length("payload")).cast("bigint")
    return job.quarantine.read().select(
        "message_id", "arrival_time", "reason", payload_bytes.alias("payload_bytes")
    )


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess dead letters with field aliases, append recovered rows to the history and return each outcome."""
    with StagingArea(spark, data_dir) as stage:
        stage.replay().through(
            lambda sub: HistoryAppendJob(sub, stage / "history", stage / "quarantine")
        )
        outcomes_df = replay_quarantine(
            stage / "quarantine", stage / "history", stage / "report", _FIELD_ALIASES
        )
    fields = (
        "user_id",
        "transaction_id",
        "transaction_amount",
        "timestamp_str",
        "transaction_type",
        "dep_or_withdraw",
    )
    return outcomes_df.select("message_id", "outcome", *fields, "dt")


def archive_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic's valid messages and their raw text to a new CSV archive, then read it back."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: ArchiveJob(sub, stage / "archive", stage / "quarantine")
        )
    return job.archive.read()


def stream_sql_balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live transaction's balance change with streaming SQL. An unknown direction yields null."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: SqlJob(sub, _BALANCE_CHANGES_SQL, stage / "balance_changes")
        )
    return job.output.read()


def history_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic to the CSV history, simulating one crash between a write and its commit."""
    with StagingArea(spark, data_dir) as stage:
        replay, history_dir = run_concurrently(
            spark, stage.replay, lambda: stage.history_store(stage / "history")
        )
        replay.advance()
        crash_before_commit(
            HistoryAppendJob(replay.subscription(), history_dir, stage / "quarantine")
        )
        replay.through(
            lambda sub: HistoryAppendJob(sub, history_dir, stage / "quarantine")
        )
    return parse_text_fields(read_history_text(history_dir))


def history_files_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows from a directory of small CSV history files, with each row's load date and source file."""
    with StagingArea(spark, data_dir) as stage:
        unpack_bundle(stage.tables.history_files(), stage.temporary("files"))
        return load_files(
            stage.temporary("files"), stage / "loaded", stage / "quarantine"
        ).read()


def history_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid history rows to a topic and return the messages a new consumer would read."""
    with StagingArea(spark, data_dir) as stage:
        topic = FolderTopic(stage / "topic")
        publish_history(stored(spark, data_dir), topic, stage / "quarantine")
    return parse_messages(topic.read()).select(
        *WIRE_FIELDS, F.col("payload").cast("string")
    )


def transaction_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a table seeded from the archive and return each transaction's current version."""
    with StagingArea(spark, data_dir) as stage:
        archive_df = stage.tables.archive()
        job = stage.replay().through(
            lambda sub: TransactionUpsertJob(
                sub, archive_df, stage / "transactions", stage / "quarantine"
            )
        )
    return job.transactions.read()


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid messages, deduplicating producer retries within two days. Corrections are kept."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(lambda sub: DropRetriesJob(sub, stage / "clean"))
    return job.clean.read()


def state_ttl_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions left in the state store after the run, given a two-day TTL that resets on write."""
    with StagingArea(spark, data_dir) as stage:
        job = stage.replay().through(
            lambda sub: ExpiringEntriesJob(
                replace(sub, checkpoint=stage / "checkpoint")
            )
        )
    return job.entries()
