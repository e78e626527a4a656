"""Snapshots: one row per active user, with every window ending at the same timestamp."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.categories import slot_of
from ledgertide.functions.evaluation import with_pushdown_barrier
from ledgertide.functions.times import TimeGrid, instant, window_bounds
from ledgertide.functions.totals import (
    CentTotals,
    own_totals,
    pivot_slots,
    snapshot_indicators,
)
from ledgertide.operators.records import filter_to_window
from ledgertide.operators.skew import task_count
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec

SPAN_COLUMNS = f"user_id bigint, slot int, first_tick bigint, last_tick bigint, {CentTotals.schema()}"
# Exploded span rows are aggregated as they are generated, so this many count as one row when sizing tasks.
_COPIES_PER_ROW = 5


def snapshot(
    transactions: DataFrame, as_of: datetime, spec: IndicatorSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute indicators for every user with a transaction in the window ending at `as_of`.

    Duplicates are counted and null amounts are skipped; a user with only categories outside `spec` gets
    zeros. Takes one scan and one shuffle, with map-side aggregation to one row per user.
    """
    in_window = filter_to_window(transactions, as_of - spec.window, as_of)
    slotted = in_window.select("user_id", slot_of(spec).alias("slot"), *own_totals())
    pivoted = slotted.groupBy("user_id").agg(*pivot_slots(spec))
    return pivoted.select(
        "user_id",
        *window_bounds(instant(as_of), spec.window),
        *snapshot_indicators(spec),
    )


def snapshot_series(
    transactions: DataFrame,
    start: datetime,
    end: datetime,
    step: timedelta,
    spec: IndicatorSpec = STANDARD_SPEC,
    visible_from: Column | None = None,
) -> DataFrame:
    """Compute a snapshot every `step` from `start` to `end` in a single scan.

    `visible_from` optionally gives the zero-based index of the first snapshot that may include a row.
    """
    ticks = TimeGrid(step, origin=start)
    spans = window_spans(
        filter_to_window(transactions, start - spec.window, end),
        ticks,
        spec,
        visible_from,
    )
    return snapshots_from_spans(spans, ticks, ticks.between(start, end), spec)


def window_spans(
    transactions: DataFrame,
    ticks: TimeGrid,
    spec: IndicatorSpec,
    visible_from: Column | None = None,
    visible_until: Column | None = None,
) -> DataFrame:
    """Convert each transaction to a *span*: its totals, and the first and last tick whose snapshot includes it.

    These are the ticks whose window covers its event time, clipped to `visible_from` and `visible_until`.
    """
    event_time = F.col("event_timestamp")
    first_tick = ticks.ceil(event_time)
    last_tick = ticks.floor(event_time + F.lit(spec.window))
    bounds = with_pushdown_barrier(
        (
            first_tick if visible_from is None else F.greatest(first_tick, visible_from)
        ).alias("first_tick"),
        (
            last_tick if visible_until is None else F.least(last_tick, visible_until)
        ).alias("last_tick"),
    )
    valid_transactions = transactions.where(
        "user_id IS NOT NULL AND event_timestamp IS NOT NULL"
    )
    spans = valid_transactions.select(
        "user_id", slot_of(spec).alias("slot"), bounds, *own_totals()
    )
    return spans.where("first_tick <= last_tick")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Aggregate spans by user, slot and tick range. The ticks bound the rows per user, regardless of volume."""
    return spans.groupBy("user_id", "slot", "first_tick", "last_tick").agg(
        *CentTotals.named().merged().alias()
    )


def compact_spans_from(spans: DataFrame, tick: int) -> DataFrame:
    """Compact `spans` to the minimal set that produces the same snapshots from `tick` onward."""
    unexpired = spans.where(F.col("last_tick") >= tick)
    return merge_spans(
        unexpired.withColumn("first_tick", F.greatest("first_tick", F.lit(tick)))
    )


def snapshots_from_spans(
    spans: DataFrame, ticks: TimeGrid, due_ticks: Sequence[int], spec: IndicatorSpec
) -> DataFrame:
    """Compute the snapshots at `due_ticks`, which must be in ascending order.

    Spans are exploded to one row per tick only after the last shuffle. Shuffle size is therefore a poor
    estimate of task size, so the task count is derived from the exploded row count.
    """
    if not due_ticks:
        raise ValueError("no snapshot is due")
    min_tick = F.lit(due_ticks[0]).cast("bigint")
    max_tick = F.lit(due_ticks[-1]).cast("bigint")
    clipped = spans.where(
        (F.col("last_tick") >= min_tick) & (F.col("first_tick") <= max_tick)
    ).withColumns(
        {
            "first_tick": F.greatest("first_tick", min_tick),
            "last_tick": F.least("last_tick", max_tick),
        }
    )
    if len(due_ticks) > 1:
        exploded_count = clipped.selectExpr(
            "zeroifnull(sum(last_tick - first_tick + 1))"
        ).first()[0]
        estimated_due_rows = (
            exploded_count * len(due_ticks) // (due_ticks[-1] - due_ticks[0] + 1)
        )
        num_partitions = task_count(
            spans.sparkSession, estimated_due_rows // _COPIES_PER_ROW
        )
        clipped = merge_spans(clipped).repartition(num_partitions, "user_id")
    exploded = clipped.withColumn(
        "tick", F.explode(F.sequence("first_tick", "last_tick"))
    )
    if len(due_ticks) <= due_ticks[-1] - due_ticks[0]:
        exploded = exploded.where(F.col("tick").isin(*due_ticks))
    pivoted = exploded.groupBy("user_id", "tick").agg(*pivot_slots(spec))
    return pivoted.select(
        "user_id",
        *window_bounds(ticks.time(F.col("tick")), spec.window),
        *snapshot_indicators(spec),
    )
