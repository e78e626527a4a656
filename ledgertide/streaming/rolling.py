"""Streaming rolling indicators: one row per message, computed as of its arrival.

State is stored in a table with one entry per transaction. Spark's keyed state would put all of a user's
entries and messages into one task; a table lets `operators.arrival` split a hot key across tasks.
"""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgertide.functions.categories import UNLISTED_SLOT, is_listed_category, slot_of
from ledgertide.functions.money import AMOUNT_SUM_TYPE
from ledgertide.functions.times import DAY, MINUTE, instant, utc_now, window_bounds
from ledgertide.functions.totals import CentTotals, slot_prefix
from ledgertide.operators.alerts import throttle_alerts
from ledgertide.operators.arrival import indicators_on_arrival, totals_on_arrival
from ledgertide.operators.lateness import with_prior_max_event_time
from ledgertide.operators.records import ARRIVAL_ORDER
from ledgertide.operators.versions import (
    TRANSACTION_KEY,
    VERSION_VALUES,
    latest_archived_versions,
    latest_message_versions,
)
from ledgertide.session import run_concurrently
from ledgertide.settings import CASH_WITHDRAWALS_SPEC, STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.append_table import AppendTable
from ledgertide.sources.folders import Location
from ledgertide.sources.keyed_table import KeyedTable
from ledgertide.sources.layouts import (
    ARCHIVE,
    VERSION_COLUMNS,
    WINDOW_COLUMNS,
    Layout,
    rolling_layout,
    streamed_rolling_layout,
)
from ledgertide.streaming.landing import archive_rows
from ledgertide.streaming.monitoring import Monitor
from ledgertide.streaming.runtime import Batch, MicroBatchJob, Subscription

_STATE_ENTRIES = Layout(f"{VERSION_COLUMNS}, arrival_time timestamp_ntz")
_MAX_EVENT_TIMES = Layout("user_id bigint, newest timestamp_ntz")
_ALERTS = Layout(
    "message_id bigint, user_id bigint, transaction_id bigint, event_timestamp timestamp_ntz, "
    f"alert_time timestamp_ntz, rolling_sum {AMOUNT_SUM_TYPE}, rolling_count bigint"
)


class RollingJob(MicroBatchJob):
    """Archives live transactions and emits rolling indicators for each one.

    Without a checkpoint, the job first bootstraps its state from the archive. Those entries are treated as
    written at `started_at` and produce no output. An entry expires `ttl` after its last write. Late messages
    are never dropped. Output rows include `run_number` to distinguish deployments that share a table.
    """

    needs_payload = True

    def __init__(
        self,
        subscription: Subscription,
        archive: Location,
        indicators: Location,
        quarantine: Location,
        metrics: Location,
        spec: IndicatorSpec = STANDARD_SPEC,
        ttl: timedelta = 2 * DAY,
        started_at: datetime | None = None,
        run_number: int = 1,
    ):
        super().__init__(subscription, quarantine)
        self.spec = spec
        self.ttl = ttl
        self.started_at = started_at
        self.run_number = run_number
        self.indicators = AppendTable(indicators, streamed_rolling_layout(spec))
        self.archive = AppendTable(archive, ARCHIVE.compressed())
        self.entries = KeyedTable(
            self.state_location("entries"), _STATE_ENTRIES, TRANSACTION_KEY
        )
        self.monitor = Monitor(metrics)

    def start(self) -> StreamingQuery:
        if not self.entries.exists():
            self.monitor.record_load(self.archive.read(), self._load)
        return super().start()

    def process(self, batch: Batch) -> None:
        is_unexpired = F.col("arrival_time") > instant(batch.first_arrival - self.ttl)
        state_df = batch.recall_users(self.entries, exact=False).where(is_unexpired)

        def write_indicators() -> None:
            listed_state_df = batch.keep(state_df.where(is_listed_category(self.spec)))
            indicators_df = indicators_on_arrival(
                batch.valid, self.spec, listed_state_df, self.ttl
            )
            self.indicators.append(
                indicators_df.withColumn("run_number", F.lit(self.run_number)),
                batch.token,
            )

        run_concurrently(
            self.spark,
            write_indicators,
            lambda: self.entries.upsert(
                latest_message_versions(batch.valid), batch.token, retain=is_unexpired
            ),
            lambda: self.archive.append(archive_rows(batch), batch.token),
            lambda: self.monitor.record_latencies(batch, batch.processing_time),
        )

    def completed(self, batch: Batch) -> None:
        self.monitor.record_throughput(batch)

    def _load(self, archive: DataFrame) -> None:
        self.entries.load(
            latest_archived_versions(archive).withColumn(
                "arrival_time", instant(self.started_at or utc_now())
            )
        )


class LateRoutingJob(MicroBatchJob):
    """Computes rolling indicators with bounded lateness.

    A message more than `allowed_lateness` behind its user's maximum event time is routed to the `late` table
    and excluded from the indicators. This allows state to be evicted by event time without changing any result.
    """

    def __init__(
        self,
        subscription: Subscription,
        indicators: Location,
        late: Location,
        spec: IndicatorSpec = STANDARD_SPEC,
        allowed_lateness: timedelta = 5 * MINUTE,
    ):
        super().__init__(subscription)
        self.spec, self.lateness = spec, allowed_lateness
        self.indicators = AppendTable(
            indicators, Layout(f"message_id bigint, {rolling_layout(spec).columns}")
        )
        self.late = AppendTable(
            late, Layout(f"message_id bigint, {VERSION_COLUMNS}, {WINDOW_COLUMNS}")
        )
        self.entries = KeyedTable(
            self.state_location("entries"), _STATE_ENTRIES, TRANSACTION_KEY
        )
        self.newest = KeyedTable(
            self.state_location("newest"), _MAX_EVENT_TIMES, ["user_id"]
        )

    def process(self, batch: Batch) -> None:
        event_time = F.col("event_timestamp")
        state_df = batch.keep(batch.recall_users(self.entries, exact=False))
        messages_df = batch.valid.select(
            *ARRIVAL_ORDER, *TRANSACTION_KEY, *VERSION_VALUES
        )
        # The row holding a user's stored maximum event time has a null arrival time, so it sorts first.
        prior_max_df = batch.keep(
            batch.recall_users(self.newest, exact=False).withColumnRenamed(
                "newest", "event_timestamp"
            )
        )
        combined_df = with_prior_max_event_time(
            messages_df.unionByName(prior_max_df, True),
            ["user_id"],
            batch.message_count,
        )
        running_max = F.greatest("newest_before", event_time).alias("newest")
        annotated_df = batch.keep(
            combined_df.where("message_id IS NOT NULL").select(
                *messages_df.columns, running_max
            )
        )
        is_late = event_time < F.col("newest") - F.lit(self.lateness)
        on_time_df = annotated_df.where(~is_late)
        late_df = annotated_df.where(is_late)
        new_max_df = annotated_df.groupBy("user_id").agg(
            F.max("newest").alias("newest")
        )

        # Existing state entries have no message ID. New messages supersede them, and they are only written as deletes.
        candidates_df = on_time_df.drop("newest").unionByName(
            state_df.drop("arrival_time"), allowMissingColumns=True
        )
        is_expired = event_time < F.col("newest") - F.lit(
            self.lateness + self.spec.window
        )
        affected_df = batch.join_users(candidates_df, new_max_df).where(
            is_expired | F.isnotnull("message_id")
        )
        changes_df = latest_message_versions(
            affected_df, F.max("newest").alias("newest")
        ).withColumn("deleted", is_expired)
        run_concurrently(
            self.spark,
            lambda: self.indicators.append(
                indicators_on_arrival(on_time_df, self.spec, state_df), batch.token
            ),
            lambda: self.late.append(
                late_df.select("*", *window_bounds(event_time, self.spec.window)),
                batch.token,
            ),
            lambda: self.entries.upsert(changes_df, batch.token),
            lambda: self.newest.upsert(new_max_df, batch.token),
        )


class ThresholdAlertJob(MicroBatchJob):
    """Emits an alert when a message takes its user's rolling sum in one category above `threshold`.

    Alerts for the same user are at least `cooldown` apart and are never retracted.
    """

    def __init__(
        self,
        subscription: Subscription,
        alerts: Location,
        threshold: Decimal,
        spec: IndicatorSpec = CASH_WITHDRAWALS_SPEC,
        cooldown: timedelta = DAY,
    ):
        if len(spec.categories) != 1:
            raise ValueError("an alert watches exactly one category")
        super().__init__(subscription)
        self.threshold = threshold
        self.spec = spec
        self.wait = cooldown
        self.alerts = KeyedTable(alerts, _ALERTS, ["user_id", "message_id"])
        self.entries = KeyedTable(
            self.state_location("entries"), _STATE_ENTRIES, TRANSACTION_KEY
        )

    def process(self, batch: Batch) -> None:
        state_df = batch.recall_users(self.entries)
        prior_alerts_df = batch.recall_users(self.alerts)

        def write_alerts() -> None:
            window_totals = CentTotals.named(slot_prefix(0)).in_decimals()
            totals_df = totals_on_arrival(batch.valid, self.spec, batch.keep(state_df))
            candidates_df = totals_df.where(
                (F.col("slot") == 0) & (window_totals.sum > self.threshold)
            ).select(
                *ARRIVAL_ORDER,
                *TRANSACTION_KEY,
                "event_timestamp",
                window_totals.sum.try_cast(AMOUNT_SUM_TYPE).alias("rolling_sum"),
                window_totals.count.alias("rolling_count"),
            )
            last_alerts_df = prior_alerts_df.groupBy("user_id").agg(
                F.max("alert_time").alias("alert_time")
            )
            self.alerts.upsert(
                throttle_alerts(candidates_df, last_alerts_df, self.wait), batch.token
            )

        # This state never expires, so a version in another category only deletes the entry it supersedes.
        changes_df = latest_message_versions(batch.valid).withColumn(
            "deleted", slot_of(self.spec) == UNLISTED_SLOT
        )
        run_concurrently(
            self.spark,
            write_alerts,
            lambda: self.entries.upsert(changes_df, batch.token),
        )
