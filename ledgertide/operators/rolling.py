"""Rolling indicators over stored transactions, with one trailing window per transaction.

A sliding `RANGE` frame would put all of a user's rows into one task and re-aggregate the whole frame
for every row. Instead, time is split into blocks of the window length. Each window is then a suffix of
one block plus a prefix of the next, and both are running aggregates, so the work is linear.

Most users' rows are processed without pre-aggregation, in one shuffle for all window lengths. Rows of hot keys are
pre-aggregated by second and category and then joined back, so partition size is bounded by the seconds in two blocks.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.categories import (
    CATEGORY_COLUMNS,
    UNLISTED_SLOT,
    is_listed_category,
    slot_of,
)
from ledgertide.functions.times import MICROSECOND, to_epoch, window_bounds
from ledgertide.functions.totals import (
    CentTotals,
    own_totals,
    rolling_indicators,
    slot_prefix,
)
from ledgertide.operators.skew import Slices, slice_hot_keys, task_count
from ledgertide.operators.versions import TRANSACTION_KEY
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec

_EVENT_TIME_KEYS = ["user_id", "event_timestamp", "slot"]


def rolling(
    transactions: DataFrame,
    spec: IndicatorSpec = STANDARD_SPEC,
    hot_keys: Slices | None = None,
    only: Column | None = None,
) -> DataFrame:
    """For each valid transaction, compute the user's indicators over the window ending at its event time.

    Both bounds are inclusive, so transactions in the same second count toward each other's windows. `hot_keys` may be
    the `skew.slice_hot_keys` of a source that is cheaper to sample than `transactions`; it does not affect results.
    Transactions that fail the `only` predicate count toward other windows but produce no output row.
    """
    indicators = rolling_windows(transactions, [spec], hot_keys, only)
    bounds = window_bounds(F.col("window_end"), spec.window)
    return indicators.select(
        *TRANSACTION_KEY, *bounds, *_quote_identifiers(spec.rolling_names)
    )


def rolling_windows(
    transactions: DataFrame,
    specs: Sequence[IndicatorSpec],
    hot_keys: Slices | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Compute rolling indicator columns for several window lengths. All `specs` must have the same categories."""
    if any(spec.categories != specs[0].categories for spec in specs):
        raise ValueError("all windows must report the same categories")
    hot_keys = hot_keys or slice_hot_keys(transactions, ["user_id"])
    struct_names = {spec: f"last_{spec.window_days}d" for spec in specs}
    indicators = (
        F.col(struct_names[spec])[name].alias(name)
        for spec in specs
        for name in spec.rolling_names
    )
    columns = (
        *TRANSACTION_KEY,
        F.col("event_timestamp").alias("window_end"),
        *indicators,
    )

    def with_indicators(df: DataFrame) -> DataFrame:
        # Rows widen with each pass, so the longest window, which has the largest blocks, goes first.
        # Its indicators are packed into one struct, which later passes copy without unpacking.
        for spec in sorted(struct_names, key=lambda spec: spec.window, reverse=True):
            indicator_struct = F.struct(*rolling_indicators(spec)).alias(
                struct_names[spec]
            )
            df = _with_slot_totals(df, spec).select(
                *_quote_identifiers(df.columns), indicator_struct
            )
        return df

    def repartition_by_user(df: DataFrame) -> DataFrame:
        return df.repartition(
            task_count(df.sparkSession, hot_keys.row_count), "user_id"
        )

    slot = slot_of(specs[0]).alias("slot")
    is_output_row = (F.lit(True) if only is None else only).alias("wanted")
    with_slot = transactions.select(
        *TRANSACTION_KEY, "event_timestamp", slot, is_output_row, *own_totals()
    )
    if not hot_keys.any_hot:
        return (
            with_indicators(repartition_by_user(with_slot))
            .where("wanted")
            .select(*columns)
        )
    hot_indicators = with_indicators(
        _aggregate_by_event_time(transactions.where(hot_keys.is_hot), specs[0])
    )
    hot_results = (
        with_slot.where(hot_keys.is_hot)
        .where("wanted")
        .join(hot_indicators.hint("merge"), _EVENT_TIME_KEYS)
    )
    non_hot_results = with_indicators(
        repartition_by_user(with_slot.where(~hot_keys.is_hot))
    ).where("wanted")
    return hot_results.select(*columns).union(non_hot_results.select(*columns))


def daily_close(
    transactions: DataFrame, spec: IndicatorSpec = STANDARD_SPEC
) -> DataFrame:
    """Return each user's rolling indicators as of their last transaction on each UTC date."""
    totals = rolling_totals(transactions, spec).withColumn(
        "event_date", F.col("event_timestamp").cast("date")
    )
    # A date lies within one block, so including `block` in the partition keys avoids a shuffle.
    day_window = Window.partitionBy("user_id", "block", "event_date").orderBy(
        F.desc("event_timestamp")
    )
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_per_day = totals.withColumns(
        {
            "day_txn_count": F.sum("amount_count").over(full_day_window),
            "from_end": F.row_number().over(day_window),
        }
    ).where("from_end = 1")
    bounds = window_bounds(F.col("event_timestamp"), spec.window)
    return latest_per_day.select(
        "user_id", "event_date", "day_txn_count", *bounds, *rolling_indicators(spec)
    )


def rolling_totals(transactions: DataFrame, spec: IndicatorSpec) -> DataFrame:
    """Return each window's totals in wide format, with one row per user, event time and `slot`."""
    return _with_slot_totals(_aggregate_by_event_time(transactions, spec), spec)


def rolling_by_category(
    transactions: DataFrame, spec: IndicatorSpec, include_end: bool = True
) -> DataFrame:
    """Return rolling totals with one row per user, listed category and event time.

    `amount_*` are the `Totals` at that time and `window_*` are those of the category's trailing window.
    The rows are partitioned by user, category and `block`.
    """
    keys = ("user_id", *CATEGORY_COLUMNS)
    event_totals = _aggregate_by_event_time(
        transactions.where(is_listed_category(spec)), spec, *CATEGORY_COLUMNS
    )
    windows = _with_window_totals(
        event_totals, spec, _window_steps(keys, (("window", None),), include_end)
    )
    amount_columns, window_columns = (
        CentTotals.named(prefix).in_decimals().alias(prefix)
        for prefix in ("amount", "window")
    )
    return windows.select(
        *keys, "event_timestamp", "block", *amount_columns, *window_columns
    )


def _aggregate_by_event_time(
    transactions: DataFrame, spec: IndicatorSpec, *kept: str
) -> DataFrame:
    """Aggregate `CentTotals` by user, event time, slot and any `kept` columns."""
    with_slot = transactions.select(
        "user_id", "event_timestamp", slot_of(spec).alias("slot"), *kept, *own_totals()
    )
    return with_slot.groupBy(*_EVENT_TIME_KEYS, *kept).agg(
        *CentTotals.named().merged().alias()
    )


def _with_slot_totals(event_totals: DataFrame, spec: IndicatorSpec) -> DataFrame:
    outputs = tuple((slot_prefix(slot), slot) for slot in spec.slots)
    return _with_window_totals(
        event_totals, spec, _window_steps(("user_id",), outputs, True)
    )


def _with_window_totals(
    event_totals: DataFrame, spec: IndicatorSpec, steps: tuple[list[Column], ...]
) -> DataFrame:
    """Assign rows to blocks, replicate listed-category rows into the next block (`guest` = 1), and apply both `steps`."""
    block_micros = spec.window // MICROSECOND
    with_micros = event_totals.withColumn(
        "micros", to_epoch(F.col("event_timestamp"), MICROSECOND)
    )
    block_index = F.expr(f"micros div {block_micros}")
    replicated = with_micros.select(
        "*",
        F.expr(f"micros % {block_micros} AS offset"),
        F.posexplode(F.array(block_index, block_index + 1)).alias("guest", "block"),
    ).where(f"guest = 0 OR slot != {UNLISTED_SLOT}")
    previous_block_columns, window_columns = steps
    original_rows = replicated.select("*", *previous_block_columns).where("guest = 0")
    return original_rows.select(
        *_quote_identifiers(event_totals.columns), "block", *window_columns
    )


@cache
def _window_steps(
    keys: tuple[str, ...],
    outputs: tuple[tuple[str, int | None], ...],
    include_end: bool,
) -> tuple[list[Column], list[Column]]:
    """Build the previous-block and full-window columns for each (prefix, optional slot filter) pair in `outputs`."""
    block_window = Window.partitionBy(*keys, "block")
    suffix_frame = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    prefix_frame = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, 0 if include_end else -1
    )
    totals = CentTotals.named()
    previous_block_columns = []
    window_columns = []
    for prefix, slot in outputs:
        matches_slot = F.lit(True) if slot is None else F.col("slot") == slot
        previous_block_totals = totals.where(
            matches_slot & (F.col("guest") == 1)
        ).merged(suffix_frame)
        previous_block_columns += previous_block_totals.alias(f"earlier_{prefix}")
        current_block_totals = totals.where(matches_slot).merged(prefix_frame)
        window_columns += current_block_totals.plus(
            CentTotals.named(f"earlier_{prefix}")
        ).alias(prefix)
    return previous_block_columns, window_columns


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]
