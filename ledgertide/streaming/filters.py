"""Per-message streaming jobs: late message detection, retry deduplication and enrichment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.categories import CATEGORY_COLUMNS
from ledgertide.functions.times import DAY, MINUTE, SECOND, instant, to_whole_units
from ledgertide.functions.totals import Totals, indicator_schema
from ledgertide.operators.lateness import with_prior_max_event_time
from ledgertide.operators.records import ARRIVAL_ORDER
from ledgertide.operators.retries import DEDUP_COLUMNS, flag_retries
from ledgertide.operators.skew import join_lookup, with_salt
from ledgertide.operators.versions import TRANSACTION_KEY
from ledgertide.session import run_concurrently
from ledgertide.settings import SNAPSHOT_METRICS
from ledgertide.sources.append_table import AppendTable
from ledgertide.sources.folders import Location
from ledgertide.sources.keyed_table import KeyedTable
from ledgertide.sources.layouts import VERSION_COLUMNS, Layout
from ledgertide.sources.versioned_table import VersionedTable
from ledgertide.streaming.landing import TYPED_MESSAGES
from ledgertide.streaming.runtime import Batch, MicroBatchJob, Subscription

_BASELINE_NAMES = [f"baseline_{metric}" for metric in SNAPSHOT_METRICS]
_ENRICHED_MESSAGES = Layout(
    "message_id bigint, user_id bigint, transaction_id bigint, transaction_amount decimal(18,2), "
    "transaction_type string, dep_or_withdraw string, has_baseline boolean, "
    f"{indicator_schema(_BASELINE_NAMES)}, above_max boolean"
)
_LATE_MESSAGES = Layout(
    "message_id bigint, user_id bigint, transaction_id bigint, event_timestamp timestamp_ntz, "
    "watermark_time timestamp_ntz, seconds_behind bigint"
)
_DEDUP_STATE = Layout(f"{VERSION_COLUMNS}, last_seen timestamp_ntz")


class LateMessageJob(MicroBatchJob):
    """Forwards all valid messages and also records those that arrive behind the watermark.

    The watermark is the maximum event time of all earlier messages minus `delay`. The maximum is
    committed with each batch, so it survives a restart.
    """

    def __init__(
        self,
        subscription: Subscription,
        passed: Location,
        flagged: Location,
        delay: timedelta = 5 * MINUTE,
    ):
        super().__init__(subscription)
        self.delay = delay
        self.passed = AppendTable(passed, TYPED_MESSAGES)
        self.flagged = AppendTable(flagged, _LATE_MESSAGES)
        self.newest = VersionedTable(
            self.state_location("newest"), Layout("newest timestamp_ntz")
        )

    def process(self, batch: Batch) -> None:
        prior_max_df = self.newest.read(before=batch.token)
        new_max_df = prior_max_df.union(batch.valid.select("event_timestamp")).agg(
            F.max("newest").alias("newest")
        )
        run_concurrently(
            self.spark,
            lambda: self.passed.append(batch.valid, batch.token),
            lambda: self.flagged.append(
                self._late(batch, prior_max_df.scalar()), batch.token
            ),
            lambda: self.newest.replace(new_max_df, batch.token),
        )

    def _late(self, batch: Batch, prior_max_time: Column) -> DataFrame:
        messages_df = batch.valid.select(
            *ARRIVAL_ORDER, *TRANSACTION_KEY, "event_timestamp"
        )
        return (
            with_prior_max_event_time(messages_df, row_count=batch.message_count)
            .withColumn(
                "watermark_time",
                F.greatest("newest_before", prior_max_time) - F.lit(self.delay),
            )
            .where("event_timestamp < watermark_time")
            .withColumn(
                "seconds_behind",
                to_whole_units(
                    F.col("watermark_time") - F.col("event_timestamp"), SECOND
                ),
            )
        )


class DropRetriesJob(MicroBatchJob):
    """Deduplicates messages, dropping any that arrive less than `ttl` after an identical one.

    Unlike `dropDuplicatesWithinWatermark`, a retry resets the TTL, and the first occurrence is
    always the one kept among duplicates within a batch.
    """

    def __init__(
        self, subscription: Subscription, output: Location, ttl: timedelta = 2 * DAY
    ):
        super().__init__(subscription)
        self.memory = ttl
        self.clean = AppendTable(
            output, Layout(f"message_id bigint, {VERSION_COLUMNS}")
        )
        self.seen = KeyedTable(
            self.state_location("seen"),
            _DEDUP_STATE,
            DEDUP_COLUMNS,
            bucket_by=TRANSACTION_KEY,
        )

    def process(self, batch: Batch) -> None:
        seen_df = batch.recall_transactions(self.seen)
        flagged_df = batch.keep(flag_retries(batch.valid, seen_df, self.memory))
        is_unexpired = F.col("last_seen") > instant(batch.last_arrival - self.memory)
        run_concurrently(
            self.spark,
            lambda: self.clean.append(flagged_df.where("passes"), batch.token),
            lambda: self.seen.upsert(
                flagged_df.where(is_unexpired), batch.token, retain=is_unexpired
            ),
        )


class EnrichmentJob(MicroBatchJob):
    """Enriches each valid message with the baseline totals for its user and category.

    `baselines_df` is a stored result of `operators.category_reports.category_totals`. It is first filtered
    to the batch's join keys, so it is not shuffled if the batch can be broadcast. Larger batches use a salted join.
    """

    def __init__(
        self, subscription: Subscription, baselines_df: DataFrame, output: Location
    ):
        super().__init__(subscription)
        self.enriched = AppendTable(output, _ENRICHED_MESSAGES)
        self._baselines = baselines_df

    def process(self, batch: Batch) -> None:
        keys = ["user_id", *CATEGORY_COLUMNS]
        salted_df = with_salt(batch.valid, "message_id")
        baseline = Totals.named()
        batch_keys_df = salted_df.select(*keys, "salt").distinct()
        lookup_df = join_lookup(
            self._baselines, batch_keys_df, keys, at_most=batch.message_count
        )
        joined_df = join_lookup(
            salted_df, lookup_df, [*keys, "salt"], "left", batch.message_count
        )
        enriched_df = joined_df.withColumns(
            {
                "has_baseline": baseline.count.isNotNull(),
                **dict(zip(_BASELINE_NAMES, baseline.indicators(), strict=True)),
                "above_max": F.coalesce(
                    F.col("transaction_amount") > baseline.max, F.lit(False)
                ),
            }
        )
        self.enriched.append(enriched_df, batch.token)
