"""Change detection between successive snapshots, and between published and final snapshots."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.money import AMOUNT_TYPE
from ledgertide.functions.times import instant
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec


def change_feed(
    old: DataFrame, new: DataFrame, spec: IndicatorSpec = STANDARD_SPEC
) -> DataFrame:
    """Return the users who 'entered', 'left' or 'changed' between two snapshots, with their new indicators.

    A user missing from either snapshot is treated as all zeros on that side.
    """
    joined = old.select("user_id", _values(spec).alias("old")).join(
        new.select("user_id", _values(spec).alias("new")), "user_id", "full"
    )
    zeros = F.array_repeat(F.lit(0).cast(AMOUNT_TYPE), len(spec.snapshot_names))
    before = F.coalesce("old", zeros)
    after = F.coalesce("new", zeros)
    unchanged = F.zip_with(
        before, after, lambda old_value, new_value: old_value.eqNullSafe(new_value)
    )
    return joined.where("old IS DISTINCT FROM new").select(
        "user_id",
        F.when(F.isnull("old"), "entered")
        .when(F.isnull("new"), "left")
        .otherwise("changed")
        .alias("change_kind"),
        F.size(F.array_remove(unchanged, True)).alias("changed_indicators"),
        *_indicator_columns(after, spec),
    )


def snapshot_corrections(
    published: DataFrame, final: DataFrame, spec: IndicatorSpec = STANDARD_SPEC
) -> DataFrame:
    """Return rows of `final` that are missing from `published` ('insert') or have different indicators ('update')."""
    keys = ["user_id", "window_end"]
    joined = final.select(*keys, _values(spec).alias("new")).join(
        published.select(*keys, _values(spec).alias("old")).hint("merge"), keys, "left"
    )
    kind = F.when(F.isnull("old"), "insert").otherwise("update")
    return joined.where("old IS DISTINCT FROM new").select(
        *keys, kind.alias("change_kind"), *_indicator_columns(F.col("new"), spec)
    )


def validity_ranges(
    snapshots: DataFrame,
    step: timedelta,
    end: datetime,
    spec: IndicatorSpec = STANDARD_SPEC,
) -> DataFrame:
    """Collapse each user's consecutive snapshots with identical indicators into one SCD Type 2 row.

    An input row's `valid_from` equals its `window_end` unless the row represents an earlier range.
    `valid_to` is the time of the first snapshot after the range, or null if the range extends to `end`.
    A user has at most one row per snapshot, so the window partitions are bounded.
    """
    user_window = Window.partitionBy("user_id").orderBy("window_end")
    window_end = F.col("window_end")
    values = F.col("values")

    def matches_adjacent(offset: int) -> Column:
        is_adjacent = (
            F.lead(window_end, offset)
            .over(user_window)
            .eqNullSafe(window_end + F.lit(step * offset))
        )
        return is_adjacent & F.lead(values, offset).over(user_window).eqNullSafe(values)

    packed = snapshots.select(
        "user_id", "window_end", "valid_from", _values(spec).alias("values")
    )
    bounds = packed.withColumns(
        {"opens": ~matches_adjacent(-1), "closes": ~matches_adjacent(1)}
    ).where("opens OR closes")
    range_start = F.when(F.col("opens"), F.col("valid_from")).otherwise(
        F.lag("valid_from").over(user_window)
    )
    ranges = bounds.withColumn("valid_from", range_start).where("closes")
    valid_to = F.when(window_end < instant(end), window_end + F.lit(step))
    return ranges.select(
        "user_id",
        "valid_from",
        valid_to.alias("valid_to"),
        *_indicator_columns(values, spec),
    )


def _values(spec: IndicatorSpec) -> Column:
    return F.array(*(f"`{name}`" for name in spec.snapshot_names))


def _indicator_columns(values: Column, spec: IndicatorSpec) -> list[Column]:
    return [values[index].alias(name) for index, name in enumerate(spec.snapshot_names)]
