"""Streaming jobs that snapshot every active user's indicators at fixed processing-time intervals (ticks)."""

from abc import abstractmethod
from datetime import datetime, timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgertide.functions.times import (
    SECOND,
    TimeGrid,
    format_partition_date,
    instant,
    utc_now,
)
from ledgertide.operators.records import (
    ARRIVAL_ORDER,
    filter_to_window,
    filter_rejected,
    parse_text_fields,
)
from ledgertide.operators.snapshot import (
    SPAN_COLUMNS,
    merge_spans,
    snapshots_from_spans,
    compact_spans_from,
    window_spans,
)
from ledgertide.operators.versions import (
    TRANSACTION_KEY,
    VERSION_VALUES,
    greatest_per_key,
    latest_stored,
)
from ledgertide.session import run_concurrently
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.append_table import AppendTable
from ledgertide.sources.folders import Location
from ledgertide.sources.history import read_history_text
from ledgertide.sources.layouts import (
    HISTORY,
    REJECTED_HISTORY,
    VERSION_COLUMNS,
    Layout,
    streamed_snapshot_layout,
)
from ledgertide.sources.versioned_table import VersionedTable
from ledgertide.streaming.landing import history_rows
from ledgertide.streaming.monitoring import Monitor
from ledgertide.streaming.runtime import Batch, MicroBatchJob, Subscription


class _PeriodicSnapshotJob(MicroBatchJob):
    """Appends a snapshot for each tick that has messages.

    A message is assigned to the first tick strictly after its processing time. That tick stays open until a
    message for a later tick arrives or `close_tick` is called, so results do not depend on batch sizes or
    restarts. If the wall clock advances to a new tick for every batch, each snapshot is emitted immediately.
    """

    def __init__(
        self,
        subscription: Subscription,
        indicators: Location,
        quarantine: Location,
        period: timedelta,
        spec: IndicatorSpec,
        state_schema: str,
    ):
        super().__init__(subscription, quarantine)
        self.spec = spec
        self.ticks = TimeGrid(period)
        self.indicators = AppendTable(indicators, streamed_snapshot_layout(spec))
        self.state = VersionedTable(self.state_location("window"), Layout(state_schema))
        self._at_work = Lock()

    @abstractmethod
    def _load_history(self, first_tick: int) -> None:
        """Initialise the state with the history needed for snapshots from `first_tick` on, if not already loaded."""

    @abstractmethod
    def _state_of(self, batch: Batch) -> DataFrame:
        """Return the rows that a batch adds to the state."""

    @abstractmethod
    def _needed_from(self, tick: int, state_df: DataFrame) -> DataFrame:
        """Compact the state to the minimum that produces the same snapshots from `tick` on."""

    @abstractmethod
    def _spans(self, state_df: DataFrame) -> DataFrame:
        """Convert the state to the span format used by `operators.snapshot`."""

    def start(self) -> StreamingQuery:
        self.indicators.recover()
        return super().start()

    def process(self, batch: Batch) -> None:
        self._advance(batch, batch.messages)
        self._report_due()

    def close_tick(self) -> None:
        """Emit the open tick's snapshot. Call only between batches, after all of that tick's messages are processed."""
        clock_state = self.state.commit().notes
        if clock_state.get("is_open") and not self._is_reported(clock_state["tick"]):
            self._report([clock_state["tick"]])

    def serve(self) -> None:
        """Like `run`, but emit an elapsed tick's snapshot as soon as no messages are pending.

        With the arrival clock, this machine's time decides when a tick has elapsed. Late messages go to the next tick.
        """
        query, is_terminated = self.start(), False
        while not is_terminated:
            is_terminated = query.awaitTermination(1)
            with self._at_work:
                tick, now = (
                    self.state.commit().notes.get("tick"),
                    (self.subscription.wall_clock or utc_now)(),
                )
                is_idle = query.exception() is None and (
                    is_terminated or not query.status["isDataAvailable"]
                )
                if (
                    is_idle
                    and query.lastProgress
                    and tick is not None
                    and self.ticks.moment(tick) <= now
                ):
                    self.close_tick()

    def _on_batch(self, parsed_df: DataFrame, token: str) -> None:
        with self._at_work:
            super()._on_batch(parsed_df, token)

    def _advance(self, batch: Batch, messages_df: DataFrame) -> None:
        """Advance the clock to the latest tick in `messages_df` and commit the batch to the state."""
        if self.state.has(batch.token):
            return
        clock_state = self.state.commit().notes
        ticks = {
            row[0]
            for row in messages_df.select(self._tick_of(batch)).distinct().collect()
        }
        if clock_state.get("is_open") and not self._is_reported(clock_state["tick"]):
            ticks.add(clock_state["tick"])
        if ticks:
            is_open = batch.now is None or self.ticks.step > (
                self.subscription.trigger or SECOND
            )
            due_ticks = sorted(ticks)[:-1] if is_open else sorted(ticks)
            self._take_in(
                batch,
                min(ticks),
                {"due": due_ticks, "tick": max(ticks), "is_open": is_open},
            )

    def _take_in(self, batch: Batch, first_tick: int, clock_state: dict) -> None:
        """Commit the batch and `clock_state` atomically. Append to the state, compacting it only when fragmented."""
        self._load_history(first_tick)
        new_df = self._state_of(batch)
        if not self.state.is_fragmented():
            self.state.append(new_df, batch.token, clock_state)
        else:
            self.state.replace(
                self._needed_from(first_tick, self.state.read().unionByName(new_df)),
                batch.token,
                clock_state,
            )

    def _window_start(self, tick: int) -> datetime:
        return self.ticks.moment(tick) - self.spec.window

    def _tick_of(self, batch: Batch) -> Column:
        """Return each message's tick. Messages the broker delivers out of order go to the earliest unreported tick."""
        tick = self.ticks.floor(batch.processing_time) + 1
        current_tick = self.state.commit(before=batch.token).notes.get("tick")
        return (
            tick
            if current_tick is None
            else F.greatest(tick, F.lit(current_tick + self._is_reported(current_tick)))
        )

    def _is_reported(self, tick: int) -> bool:
        return self.indicators.has(self._report_token(tick))

    def _report_token(self, first_tick: int) -> str:
        return f"from-{self.ticks.moment(first_tick):%Y%m%dT%H%M%S%f}"

    def _report_due(self) -> None:
        if due_ticks := self.state.commit().notes.get("due"):
            self._report(due_ticks)

    def _report(self, due_ticks: list[int]) -> None:
        snapshots_df = snapshots_from_spans(
            self._spans(self.state.read()), self.ticks, due_ticks, self.spec
        )
        output_df = snapshots_df.withColumns(
            {
                "processing_time": F.col("window_end"),
                "dt": format_partition_date(F.col("window_end")),
            }
        )
        self.indicators.append(output_df, self._report_token(due_ticks[0]))


class SnapshotJob(_PeriodicSnapshotJob):
    """Appends streamed transactions to the history and emits snapshots over both historical and streamed data.

    The history is scanned once. After that, the job stores partial aggregates, adds those of each batch,
    and periodically evicts those that no future window needs. With `frozen_history`, the history is scanned
    on every start instead, and each snapshot covers only that history and its own tick's messages.
    """

    def __init__(
        self,
        subscription: Subscription,
        history: Location,
        indicators: Location,
        quarantine: Location,
        metrics: Location,
        period: timedelta,
        spec: IndicatorSpec = STANDARD_SPEC,
        frozen_history: bool = False,
    ):
        super().__init__(
            subscription, indicators, quarantine, period, spec, SPAN_COLUMNS
        )
        self.history = AppendTable(history, HISTORY.compressed())
        self.monitor = Monitor(metrics)
        self.frozen_history = frozen_history
        self._must_load = frozen_history or not self.state.exists()

    def process(self, batch: Batch) -> None:
        tick_time = self.ticks.time(self.ticks.floor(batch.processing_time) + 1)
        run_concurrently(
            self.spark,
            lambda: self._advance(
                batch, batch.valid if self.frozen_history else batch.messages
            ),
            lambda: self.monitor.record_latencies(batch, tick_time),
        )
        # Append to the history only after the state commit; otherwise a reload could double-count the batch.
        run_concurrently(
            self.spark,
            self._report_due,
            lambda: self.history.append(history_rows(batch), batch.token),
        )

    def completed(self, batch: Batch) -> None:
        self.monitor.record_throughput(batch)

    def preload(self) -> None:
        """When using a wall clock, load the history eagerly so that the scan does not delay the first batch."""
        if clock := self.subscription.wall_clock:
            self._load_history((clock() - self.ticks.origin) // self.ticks.step)

    def _load_history(self, first_tick: int) -> None:
        def init_state(history_df: DataFrame) -> None:
            in_window_df = filter_to_window(
                parse_text_fields(history_df),
                self._window_start(first_tick),
                datetime.max,
            )
            self.state.replace(
                compact_spans_from(
                    window_spans(in_window_df, self.ticks, self.spec), first_tick
                )
            )

        if self._must_load:
            self.monitor.record_load(
                read_history_text(self.history.location), init_state
            )
            self._must_load = False

    def _state_of(self, batch: Batch) -> DataFrame:
        tick = self._tick_of(batch)
        known_until = tick if self.frozen_history else None
        return merge_spans(
            window_spans(batch.valid, self.ticks, self.spec, tick, known_until)
        )

    def _needed_from(self, tick: int, state_df: DataFrame) -> DataFrame:
        return compact_spans_from(state_df, tick)

    def _spans(self, state_df: DataFrame) -> DataFrame:
        return state_df


class DeduplicatedSnapshotJob(_PeriodicSnapshotJob):
    """Emits snapshots that count only the latest version of each transaction across the history and the stream."""

    def __init__(
        self,
        subscription: Subscription,
        history: DataFrame,
        indicators: Location,
        quarantine: Location,
        period: timedelta,
        spec: IndicatorSpec = STANDARD_SPEC,
    ):
        state_schema = f"{VERSION_COLUMNS}, arrival_time timestamp_ntz, message_id bigint, known_from bigint"
        super().__init__(
            subscription,
            indicators,
            quarantine / "messages",
            period,
            spec,
            state_schema,
        )
        self.rejected_history = VersionedTable(quarantine / "history", REJECTED_HISTORY)
        self._history = history

    def _load_history(self, first_tick: int) -> None:
        if not self.state.exists():
            self.rejected_history.replace(filter_rejected(self._history))
            in_window_df = filter_to_window(
                latest_stored(self._history),
                self._window_start(first_tick),
                datetime.max,
            )
            # Historical rows have null arrival columns, so messages always take precedence.
            null_arrival_columns = dict.fromkeys(ARRIVAL_ORDER, F.lit(None))
            self.state.replace(
                in_window_df.withColumns(
                    {"known_from": F.lit(first_tick), **null_arrival_columns}
                )
            )

    def _state_of(self, batch: Batch) -> DataFrame:
        return _last_write_per_tick(
            batch.valid.withColumn("known_from", self._tick_of(batch))
        )

    def _needed_from(self, tick: int, state_df: DataFrame) -> DataFrame:
        writes_df = _last_write_per_tick(
            state_df.withColumn("known_from", F.greatest("known_from", F.lit(tick)))
        )
        # Retain writes from later ticks even if they are outside the window, since they supersede earlier versions.
        in_window = F.col("event_timestamp") >= instant(self._window_start(tick))
        return writes_df.where(in_window | (F.col("known_from") > tick))

    def _spans(self, state_df: DataFrame) -> DataFrame:
        superseded_at = F.lead("known_from").over(
            Window.partitionBy(*TRANSACTION_KEY).orderBy("known_from")
        )
        writes_df = _last_write_per_tick(state_df).withColumn(
            "known_until", superseded_at - 1
        )
        return window_spans(
            writes_df, self.ticks, self.spec, F.col("known_from"), F.col("known_until")
        )


def _last_write_per_tick(writes_df: DataFrame) -> DataFrame:
    return greatest_per_key(
        writes_df, ("known_from", *TRANSACTION_KEY), (*ARRIVAL_ORDER, *VERSION_VALUES)
    )
