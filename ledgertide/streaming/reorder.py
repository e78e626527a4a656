"""Reorders live transactions by event time, buffering each until the watermark passes it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.times import MINUTE
from ledgertide.operators.lateness import watermark_advances, with_watermark_passed_at
from ledgertide.operators.records import ARRIVAL_ORDER
from ledgertide.operators.skew import Running, with_preceding
from ledgertide.session import run_concurrently
from ledgertide.sources.append_table import AppendTable
from ledgertide.sources.folders import Location
from ledgertide.sources.keyed_table import KeyedTable
from ledgertide.sources.layouts import VERSION_COLUMNS, Layout
from ledgertide.sources.versioned_table import VersionedTable
from ledgertide.streaming.runtime import Batch, MicroBatchJob, Subscription

_BUFFERED_MESSAGES = Layout(
    f"message_id bigint, {VERSION_COLUMNS}, arrival_time timestamp_ntz"
)
_RELEASED_MESSAGES = Layout(
    f"message_id bigint, {VERSION_COLUMNS}, passed_at timestamp_ntz"
)
_WATERMARK_ADVANCES = Layout(
    "arrival_time timestamp_ntz, message_id bigint, event_timestamp timestamp_ntz"
)


class ReorderJob(MicroBatchJob):
    """Buffers each valid message until another arrives with an event time more than `delay` after its own.

    The message is then written to `ordered`, numbered per user by event time, or to `late` if the other
    message arrived first. `passed_at` is the other message's arrival time. Lateness is evaluated per
    message, so results do not depend on batch sizes or restarts. This requires storing every watermark
    advance, at most one per second of event time.
    """

    def __init__(
        self,
        subscription: Subscription,
        ordered: Location,
        late: Location,
        quarantine: Location,
        delay: timedelta = 5 * MINUTE,
    ):
        if delay < timedelta(0):
            raise ValueError(
                f"a watermark cannot run ahead of the event times: {delay}"
            )
        super().__init__(subscription, quarantine)
        self.delay = delay
        self.ordered = AppendTable(
            ordered, _RELEASED_MESSAGES.with_columns("release_number bigint")
        )
        self.late = AppendTable(late, _RELEASED_MESSAGES)
        self.held = VersionedTable(self.state_location("held"), _BUFFERED_MESSAGES)
        self._advances = VersionedTable(
            self.state_location("advances"), _WATERMARK_ADVANCES
        )
        self._counts = KeyedTable(
            self.state_location("counts"),
            Layout("user_id bigint, released bigint"),
            ["user_id"],
        )

    def process(self, batch: Batch) -> None:
        new_df = _BUFFERED_MESSAGES.conform(batch.valid)
        prior_advances_df = self._advances.read(before=batch.token)
        new_advances_df = batch.keep(watermark_advances(new_df, prior_advances_df))
        pending_df = self.held.read(before=batch.token).union(new_df)
        annotated_df = with_watermark_passed_at(
            pending_df, prior_advances_df.unionByName(new_advances_df), self.delay
        )
        annotated_df = batch.keep(
            annotated_df.withColumn("passed_at", F.col("overtaker.arrival_time"))
        )
        is_late = F.col("overtaker") < F.struct(*ARRIVAL_ORDER)
        released_df = batch.keep(self._numbered(batch, annotated_df.where(~is_late)))
        counts_df = released_df.groupBy("user_id").agg(
            F.max("release_number").alias("released")
        )
        run_concurrently(
            self.spark,
            lambda: self.ordered.append(
                released_df.sortWithinPartitions("event_timestamp", "message_id"),
                batch.token,
            ),
            lambda: self.late.append(annotated_df.where(is_late), batch.token),
            lambda: self.held.replace(
                annotated_df.where("overtaker IS NULL"), batch.token
            ),
            lambda: self._counts.upsert(counts_df, batch.token),
            lambda: self._remember(prior_advances_df, new_advances_df, batch.token),
        )

    def outcomes(self) -> DataFrame:
        """Return every valid message processed so far with its `status`: 'released', 'late' or 'held'."""
        tables = {"released": self.ordered, "late": self.late, "held": self.held}
        released_df, late_df, held_df = (
            table.read().withColumn("status", F.lit(name))
            for name, table in tables.items()
        )
        combined_df = released_df.unionByName(late_df, True).unionByName(held_df, True)
        return combined_df.select(
            *held_df.drop("arrival_time").columns, "passed_at", "release_number"
        )

    def _numbered(self, batch: Batch, released_df: DataFrame) -> DataFrame:
        """Number messages from each user's stored count, whose row has a null event time and so sorts first."""
        row_count = released_df.count()
        aggs = {"ahead": Running.sum(F.coalesce("released", F.lit(1)))}
        prior_counts_df = batch.keep(
            batch.recall(self._counts, released_df.select("user_id"), row_count)
        )
        combined_df = _RELEASED_MESSAGES.conform(released_df).unionByName(
            prior_counts_df, allowMissingColumns=True
        )
        ranked_df = with_preceding(
            combined_df,
            ["user_id"],
            ["event_timestamp", "message_id"],
            aggs,
            row_count=row_count,
        )
        release_number = (F.zeroifnull("ahead") + 1).alias("release_number")
        return ranked_df.where("released IS NULL").select(
            *_RELEASED_MESSAGES.schema.names, release_number
        )

    def _remember(
        self, prior_advances_df: DataFrame, new_advances_df: DataFrame, token: str
    ) -> None:
        if self._advances.is_fragmented():
            self._advances.replace(
                prior_advances_df.unionByName(new_advances_df).hint("rebalance"), token
            )
        else:
            self._advances.append(new_advances_df.hint("rebalance"), token)
