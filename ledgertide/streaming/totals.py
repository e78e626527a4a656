"""Running totals in date-partitioned tables, where each batch overwrites only the affected partitions.

There is no watermark: arbitrarily late transactions are counted, and no state is held in memory for them.
"""

from abc import abstractmethod
from datetime import date, datetime, time
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgertide.functions.categories import CATEGORY_COLUMNS, slot_of
from ledgertide.functions.times import DAY, dates_between, instant, window_bounds
from ledgertide.functions.totals import (
    CentTotals,
    Totals,
    own_totals,
    pivot_slots,
    slot_prefix,
    snapshot_indicators,
)
from ledgertide.operators.records import filter_valid
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.folders import Location
from ledgertide.sources.layouts import Layout
from ledgertide.sources.versioned_table import VersionedTable
from ledgertide.streaming.runtime import Batch, MicroBatchJob, Subscription


class _DatedTotalsJob(MicroBatchJob):
    """Maintains one `summary` per prefix in a table keyed by `key_schema`, whose first column is the partition date."""

    summary: type[Totals | CentTotals]

    def __init__(
        self,
        subscription: Subscription,
        location: Location,
        key_schema: str,
        prefixes: list[str],
    ):
        super().__init__(subscription)
        self._keys = Layout(key_schema).schema.names
        self._date = self._keys[0]
        self._merged = [
            column
            for prefix in prefixes
            for column in self.summary.named(prefix).merged().alias(prefix)
        ]
        schema = ", ".join([key_schema, *map(self.summary.schema, prefixes)])
        self.totals = VersionedTable(location, Layout(schema, partition_by=self._date))

    @abstractmethod
    def _totals_of(self, transactions_df: DataFrame) -> DataFrame:
        """Aggregate only the given valid transactions into rows of the totals table."""

    def process(self, batch: Batch) -> None:
        batch_totals_df = batch.keep(self._totals_of(batch.valid))
        dates = [
            row[0] for row in batch_totals_df.select(self._date).distinct().collect()
        ]
        merged_df = (
            self.totals.read_partitions(dates)
            .unionByName(batch_totals_df)
            .groupBy(*self._keys)
            .agg(*self._merged)
        )
        self.totals.replace_partitions(
            merged_df.hint("rebalance", self._date), dates, batch.token
        )


class DailyTotalsJob(_DatedTotalsJob):
    """Aggregates historical and streamed transactions by event date, user, type and direction."""

    summary = Totals

    def __init__(
        self, subscription: Subscription, history: DataFrame, totals: Location
    ):
        key_schema = "event_date date, user_id bigint, transaction_type string, dep_or_withdraw string"
        super().__init__(subscription, totals, key_schema, ["amount"])
        self._history = history

    def start(self) -> StreamingQuery:
        if not self.totals.exists():
            self.totals.replace(
                self._totals_of(filter_valid(self._history)).hint(
                    "rebalance", "event_date"
                )
            )
        return super().start()

    def _totals_of(self, transactions_df: DataFrame) -> DataFrame:
        event_date = F.col("event_timestamp").cast("date").alias("event_date")
        return transactions_df.groupBy(event_date, "user_id", *CATEGORY_COLUMNS).agg(
            *Totals.of().alias()
        )


def snapshot_from_daily_table(
    daily_table: VersionedTable, end: date, spec: IndicatorSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute the snapshot over the full days before `end`, reading only those partitions of a `DailyTotalsJob` table."""
    daily_df = daily_table.read_partitions(
        dates_between(end - spec.window, end - DAY)
    ).withColumn("slot", slot_of(spec))
    slot_aggs = (
        Totals.named().where(F.col("slot") == slot).merged().alias(slot_prefix(slot))
        for slot in spec.slots
    )
    indicator_columns = chain.from_iterable(
        Totals.named(slot_prefix(slot)).indicators() for slot in spec.slots
    )
    return (
        daily_df.groupBy("user_id")
        .agg(*chain.from_iterable(slot_aggs))
        .select(
            "user_id",
            *window_bounds(instant(datetime.combine(end, time.min)), spec.window),
            *(
                column.alias(name)
                for column, name in zip(
                    indicator_columns, spec.snapshot_names, strict=True
                )
            ),
        )
    )


class SlidingIndicatorsJob(_DatedTotalsJob):
    """Maintains one row per user and sliding window. Windows start at every UTC midnight and are end-exclusive."""

    summary = CentTotals

    def __init__(
        self,
        subscription: Subscription,
        totals: Location,
        spec: IndicatorSpec = STANDARD_SPEC,
    ):
        super().__init__(
            subscription,
            totals,
            "start_date date, user_id bigint",
            list(map(slot_prefix, spec.slots)),
        )
        self.spec = spec

    def indicators(self) -> DataFrame:
        bounds = window_bounds(
            F.col("start_date").cast("timestamp_ntz") + F.lit(self.spec.window),
            self.spec.window,
        )
        return self.totals.read().select(
            "user_id", *bounds, *snapshot_indicators(self.spec)
        )

    def _totals_of(self, transactions_df: DataFrame) -> DataFrame:
        event_date = F.col("event_timestamp").cast("date")
        window_starts = F.explode(
            F.array(
                *(F.date_sub(event_date, days) for days in range(self.spec.window_days))
            )
        )
        exploded_df = transactions_df.select(
            window_starts.alias("start_date"),
            "user_id",
            slot_of(self.spec).alias("slot"),
            *own_totals(),
        )
        return exploded_df.groupBy("start_date", "user_id").agg(*pivot_slots(self.spec))
