"""Jobs that use Spark's built-in streaming aggregations, with watermarks to bound their RocksDB state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgertide.functions.categories import CATEGORY_COLUMNS, is_listed_category
from ledgertide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_ntz_timestamp,
    to_zoned_timestamp,
)
from ledgertide.functions.totals import Totals
from ledgertide.operators.records import ARRIVAL_ORDER, parse_messages, valid_messages
from ledgertide.operators.versions import TRANSACTION_KEY, VERSION_VALUES
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.folders import Location
from ledgertide.sources.keyed_table import KeyedTable
from ledgertide.sources.layouts import VERSION_COLUMNS, Layout
from ledgertide.streaming.runtime import StreamJob, Subscription, format_interval

_HOURLY_TOTALS = Layout(
    f"hour_start timestamp_ntz, transaction_type string, dep_or_withdraw string, {Totals.schema()}"
)
_EXPIRING_ENTRIES = Layout(
    f"{VERSION_COLUMNS}, written_at timestamp_ntz, expires_at timestamp_ntz"
)


class HourlyTotalsJob(StreamJob):
    """Maintains bank-wide totals by event hour and category.

    An hourly window is finalised, and its state evicted, once event time is `watermark_delay` past its end.
    Late messages for a finalised window are dropped.
    """

    def __init__(
        self,
        subscription: Subscription,
        totals: Location,
        spec: IndicatorSpec = STANDARD_SPEC,
        watermark_delay: timedelta = 10 * MINUTE,
    ):
        super().__init__(subscription)
        self.spec, self.delay = spec, watermark_delay
        self.totals = KeyedTable(
            totals, _HOURLY_TOTALS, ["hour_start", *CATEGORY_COLUMNS]
        )

    def start(self) -> StreamingQuery:
        hourly_df = (
            valid_messages(self.subscription.messages())
            .where(is_listed_category(self.spec))
            .withColumn("event_instant", to_zoned_timestamp(F.col("event_timestamp")))
            .withWatermark("event_instant", format_interval(self.delay))
            .groupBy(
                F.window("event_instant", format_interval(HOUR)), *CATEGORY_COLUMNS
            )
            .agg(*Totals.of().alias())
            .withColumn("hour_start", to_ntz_timestamp(F.col("window.start")))
        )
        # Upsert replayed batches instead of skipping them: the write is idempotent, and Spark commits a
        # batch's state only if its rows are consumed.
        return self.subscription.for_each_batch(
            hourly_df, lambda batch_df, _: self.totals.upsert(batch_df)
        )


class ExpiringEntriesJob(StreamJob):
    """Keeps the latest version of each transaction in state until `ttl` after its last write.

    Each entry is a session window on arrival time: every write extends it, and the watermark
    evicts it when it ends, whether or not its user is still active.
    """

    def __init__(self, subscription: Subscription, ttl: timedelta = 2 * DAY):
        super().__init__(subscription)
        self.ttl = ttl

    def start(self) -> StreamingQuery:
        # Invalid messages still advance the watermark, but their zero-length sessions are discarded.
        gap_duration = F.when(F.isnull("reason"), format_interval(self.ttl)).otherwise(
            format_interval(timedelta(0))
        )
        entries_df = (
            parse_messages(self.subscription.messages())
            .withColumn("clock", to_zoned_timestamp(F.col("arrival_time")))
            .withWatermark("clock", format_interval(timedelta(0)))
            .groupBy(F.session_window("clock", gap_duration), *TRANSACTION_KEY)
            .agg(F.max(F.struct(*ARRIVAL_ORDER, *VERSION_VALUES)))
        )
        return self.subscription.start(entries_df.writeStream.format("noop"))

    def entries(self) -> DataFrame:
        """Return the entries in the state store as of the last committed batch."""
        query_checkpoint = self.subscription.checkpoint / "query"
        if not (query_checkpoint / "commits").names():
            return _EXPIRING_ENTRIES.empty(self.spark)
        state_df = self.spark.read.format("statestore").load(query_checkpoint.uri)
        latest_df = state_df.select("key.user_id", "key.transaction_id", "value.max.*")
        ttl_columns = {
            "written_at": F.col("arrival_time"),
            "expires_at": F.col("arrival_time") + F.lit(self.ttl),
        }
        return _EXPIRING_ENTRIES.conform(latest_df.withColumns(ttl_columns))
