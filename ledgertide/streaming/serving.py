"""Streaming jobs that upsert into keyed tables, accepting arbitrarily late transactions and corrections."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgertide.functions.categories import slot_of
from ledgertide.functions.times import window_bounds
from ledgertide.functions.totals import (
    indicator_schema,
    own_totals,
    pivot_slots,
    rolling_indicators,
)
from ledgertide.operators.records import ARRIVAL_ORDER, filter_valid
from ledgertide.operators.rolling import rolling
from ledgertide.operators.spells import SPELL_COLUMNS, spell_changes
from ledgertide.operators.versions import (
    TRANSACTION_KEY,
    VERSION_VALUES,
    latest_archived_versions,
    latest_message_versions,
)
from ledgertide.session import run_concurrently
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.folders import Location
from ledgertide.sources.keyed_table import KeyedTable
from ledgertide.sources.layouts import (
    VERSION_COLUMNS,
    WINDOW_COLUMNS,
    Layout,
    rolling_layout,
)
from ledgertide.streaming.runtime import Batch, MicroBatchJob, Subscription


class TransactionUpsertJob(MicroBatchJob):
    """Upserts the latest version of each transaction into a table bootstrapped from the archive."""

    def __init__(
        self,
        subscription: Subscription,
        archive: DataFrame,
        transactions: Location,
        quarantine: Location,
    ):
        super().__init__(subscription, quarantine)
        layout = Layout(
            f"{VERSION_COLUMNS}, last_message_id bigint, live_writes bigint"
        )
        self.transactions = KeyedTable(
            transactions, layout, TRANSACTION_KEY, bucket_by=TRANSACTION_KEY
        )
        self._archive = archive

    def start(self) -> StreamingQuery:
        if not self.transactions.exists():
            audit_defaults = {
                "last_message_id": F.lit(None).cast("bigint"),
                "live_writes": F.lit(0),
            }
            self.transactions.load(
                latest_archived_versions(self._archive).withColumns(audit_defaults)
            )
        return super().start()

    def process(self, batch: Batch) -> None:
        writes_df = _union_writes(batch, batch.recall_transactions(self.transactions))
        merged_df = latest_message_versions(
            writes_df, F.sum(F.coalesce("live_writes", F.lit(1))).alias("live_writes")
        )
        self.transactions.upsert(
            merged_df.withColumnRenamed("message_id", "last_message_id"), batch.token
        )


class _IncrementalUpdateJob(MicroBatchJob):
    """Stores the latest version of each transaction and recomputes indicators for the users in each batch."""

    def __init__(
        self, subscription: Subscription, indicators: KeyedTable, spec: IndicatorSpec
    ):
        super().__init__(subscription)
        self.indicators, self.spec = indicators, spec
        self.entries = KeyedTable(
            self.state_location("entries"), Layout(VERSION_COLUMNS), TRANSACTION_KEY
        )

    @abstractmethod
    def _revised_rows(self, batch: Batch, current_df: DataFrame) -> DataFrame:
        """Return the rows to upsert, given all current transactions of the batch's users in `current_df`.

        Rows written by this batch have a non-null `message_id`. `previous_time` is the event time before the batch.
        """

    def process(self, batch: Batch) -> None:
        stored_df = batch.recall_users(self.entries)
        previous_time = F.max(
            F.when(F.isnull("message_id"), F.col("event_timestamp"))
        ).alias("previous_time")
        current_df = batch.keep(
            latest_message_versions(_union_writes(batch, stored_df), previous_time)
        )
        run_concurrently(
            self.spark,
            lambda: self.indicators.upsert(
                self._revised_rows(batch, current_df), batch.token
            ),
            lambda: self.entries.upsert(
                current_df.where("message_id IS NOT NULL"), batch.token
            ),
        )


class LatestIndicatorsJob(_IncrementalUpdateJob):
    """Maintains one row per user with the indicators for the window ending at their latest transaction."""

    def __init__(
        self,
        subscription: Subscription,
        indicators: Location,
        spec: IndicatorSpec = STANDARD_SPEC,
    ):
        layout = Layout(
            f"user_id bigint, {WINDOW_COLUMNS}, txn_count bigint, {indicator_schema(spec.rolling_names)}"
        )
        super().__init__(
            subscription, KeyedTable(indicators, layout, ["user_id"]), spec
        )

    def _revised_rows(self, batch: Batch, current_df: DataFrame) -> DataFrame:
        latest_times_df = current_df.groupBy("user_id").agg(
            F.max("event_timestamp").alias("newest")
        )
        pivoted_df = (
            batch.join_users(current_df, latest_times_df)
            .where(
                F.col("event_timestamp") >= F.col("newest") - F.lit(self.spec.window)
            )
            .select(
                "user_id", "newest", slot_of(self.spec).alias("slot"), *own_totals()
            )
            .groupBy("user_id", "newest")
            .agg(F.count("*").alias("txn_count"), *pivot_slots(self.spec))
        )
        bounds = window_bounds(F.col("newest"), self.spec.window)
        return pivoted_df.select(
            "user_id", *bounds, "txn_count", *rolling_indicators(self.spec)
        )


class RollingCorrectionsJob(_IncrementalUpdateJob):
    """Maintains one row of rolling indicators per transaction, always matching a full batch recomputation."""

    def __init__(
        self,
        subscription: Subscription,
        indicators: Location,
        spec: IndicatorSpec = STANDARD_SPEC,
    ):
        super().__init__(
            subscription,
            KeyedTable(indicators, rolling_layout(spec), TRANSACTION_KEY),
            spec,
        )

    def _revised_rows(self, batch: Batch, current_df: DataFrame) -> DataFrame:
        # A write affects the windows that end within one window length after its old or new event time.
        event_time = F.col("event_timestamp")
        window_duration = F.lit(self.spec.window)
        affected_ranges_df = (
            current_df.where("message_id IS NOT NULL")
            .groupBy("user_id")
            .agg(
                F.min(F.least(event_time, "previous_time")).alias("affected_from"),
                (
                    F.max(F.greatest(event_time, "previous_time")) + window_duration
                ).alias("affected_to"),
            )
        )
        in_input_range = event_time.between(
            F.col("affected_from") - window_duration, F.col("affected_to")
        )
        input_df = batch.join_users(current_df, affected_ranges_df).where(
            in_input_range
        )
        is_affected = (event_time >= F.col("affected_from")).alias("is_affected")
        flagged_df = batch.keep(
            input_df.select(*TRANSACTION_KEY, *VERSION_VALUES, is_affected)
        )
        return rolling(flagged_df, self.spec, only=F.col("is_affected"))


class ActivitySpellsJob(MicroBatchJob):
    """Maintains each user's activity sessions (spells), merging sessions that a late transaction connects."""

    def __init__(
        self,
        subscription: Subscription,
        history: DataFrame,
        spells: Location,
        gap: timedelta = STANDARD_SPEC.window,
    ):
        super().__init__(subscription)
        self.spells = KeyedTable(
            spells, Layout(SPELL_COLUMNS), ["user_id", "spell_start"]
        )
        self.gap = gap
        self._history = history

    def start(self) -> StreamingQuery:
        if not self.spells.exists():
            self.spells.load(
                spell_changes(self.spells.read(), filter_valid(self._history), self.gap)
            )
        return super().start()

    def process(self, batch: Batch) -> None:
        stored_df = batch.recall_users(self.spells)
        self.spells.upsert(spell_changes(stored_df, batch.valid, self.gap), batch.token)


def _union_writes(batch: Batch, stored_df: DataFrame) -> DataFrame:
    """Union valid messages with stored rows. Stored rows have null arrival columns, so messages take precedence."""
    messages_df = batch.valid.select(*ARRIVAL_ORDER, *TRANSACTION_KEY, *VERSION_VALUES)
    return messages_df.unionByName(stored_df, allowMissingColumns=True)
