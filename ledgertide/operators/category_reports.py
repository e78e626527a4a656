"""Long-form indicators and bank-wide category reports."""

import string
from collections import Counter
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.categories import CATEGORY_COLUMNS, is_listed_category
from ledgertide.functions.money import AMOUNT_SUM_TYPE, fill_zero_and_cast
from ledgertide.functions.times import DAY, EPOCH, instant, ceil_units, window_bounds
from ledgertide.functions.totals import Totals
from ledgertide.operators.records import STORED_FIELDS, filter_to_window
from ledgertide.operators.skew import join_lookup
from ledgertide.settings import (
    KNOWN_DIRECTIONS,
    KNOWN_TYPES,
    STANDARD_SPEC,
    IndicatorSpec,
)
from ledgertide.sources.folders import materialize

# The (type, direction) pairs that a rollup distinguishes. A set of them is encoded as a bitmask.
_ROLLUP_CATEGORIES = list(
    product((*KNOWN_TYPES, "other"), (*KNOWN_DIRECTIONS, "other"))
)


def window_sources(
    history: DataFrame,
    messages: DataFrame,
    as_of: datetime,
    spec: IndicatorSpec = STANDARD_SPEC,
) -> DataFrame:
    """Return the input rows for the snapshot at `as_of`: history rows and valid messages that had arrived by then."""
    sources = {
        "history": history,
        "live": messages.where(F.col("arrival_time") < instant(as_of)),
    }
    columns = (*STORED_FIELDS, "event_timestamp")
    history_df, live_df = (
        df.select(*columns, F.lit(origin).alias("origin"))
        for origin, df in sources.items()
    )
    return filter_to_window(history_df.unionByName(live_df), as_of - spec.window, as_of)


def active_users(
    history: DataFrame,
    messages: DataFrame,
    as_of: datetime,
    spec: IndicatorSpec = STANDARD_SPEC,
) -> DataFrame:
    """Return the users in the snapshot at `as_of`, flagged by source and by whether they have a listed category."""
    flags = {
        "in_history": F.col("origin") == "history",
        "in_live": F.col("origin") == "live",
        "has_listed_category": F.coalesce(is_listed_category(spec), F.lit(False)),
    }
    transactions = window_sources(history, messages, as_of, spec)
    users = transactions.groupBy("user_id").agg(
        *(F.bool_or(flag).alias(name) for name, flag in flags.items())
    )
    return users.select("user_id", *window_bounds(instant(as_of), spec.window), *flags)


def category_totals(
    transactions: DataFrame, as_of: datetime, spec: IndicatorSpec = STANDARD_SPEC
) -> DataFrame:
    """Compute window totals per user and listed category, excluding rows with a null amount."""
    eligible = transactions.where(
        is_listed_category(spec) & F.isnotnull("transaction_amount")
    )
    return (
        filter_to_window(eligible, as_of - spec.window, as_of)
        .groupBy("user_id", *CATEGORY_COLUMNS)
        .agg(*Totals.of().alias())
    )


def category_metrics(transactions: DataFrame) -> DataFrame:
    """Compute indicators per user, type and direction, including unlisted categories."""
    totals = transactions.groupBy("user_id", *CATEGORY_COLUMNS).agg(
        F.count("*").alias("txn_count"), *Totals.of().alias()
    )
    return totals.select(
        "user_id", *CATEGORY_COLUMNS, "txn_count", *_long_form_metrics()
    )


def snapshots_by_setting(
    transactions: DataFrame, settings: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a long-form snapshot for each row of `settings` in a single scan.

    Transactions are pre-aggregated by age in days, and each setting is joined to the ages within its window.
    """
    types, directions = (
        F.array_distinct(F.array_compact(name))
        for name in ("transaction_types", "direction_types")
    )
    valid_settings = settings.select(
        "setting_name",
        "window_days",
        types.alias("types"),
        directions.alias("directions"),
    )
    valid_settings = valid_settings.where(
        "window_days >= 0 AND size(types) > 0 AND size(directions) > 0"
    )
    setting_count, max_days = valid_settings.agg(
        F.count("*"), F.max("window_days")
    ).first()
    # Cap the window at the epoch, since no event time is before 1970.
    max_days = min(max_days or 0, (as_of - EPOCH).days + 1)
    setting_ages = valid_settings.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.least("window_days", F.lit(max_days))))
    )

    age = ceil_units(instant(as_of) - F.col("event_timestamp"), DAY).cast("int")
    by_age = filter_to_window(transactions, as_of - max_days * DAY, as_of).groupBy(
        "user_id", *CATEGORY_COLUMNS, age.alias("age")
    )
    matched = join_lookup(
        by_age.agg(*Totals.of().alias()),
        setting_ages,
        ["age"],
        at_most=setting_count * (max_days + 1),
    )

    # Collapse unlisted categories into one null-keyed group so that the user still appears in the output.
    is_listed = F.array_contains(
        "types", F.col(CATEGORY_COLUMNS[0])
    ) & F.array_contains("directions", F.col(CATEGORY_COLUMNS[1]))
    category = F.struct(
        *(F.when(is_listed, F.col(name)).alias(name) for name in CATEGORY_COLUMNS)
    )
    group_keys = ["setting_name", "types", "directions", "user_id"]
    per_user = (
        matched.groupBy(*group_keys, category.alias("category"))
        .agg(F.struct(*Totals.named().merged().alias()).alias("totals"))
        .groupBy(*group_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("category", "totals"))).alias(
                "by_category"
            )
        )
    )
    per_category = (
        per_user.withColumn("transaction_type", F.explode("types"))
        .withColumn("dep_or_withdraw", F.explode("directions"))
        .withColumn(
            "totals", F.try_element_at("by_category", F.struct(*CATEGORY_COLUMNS))
        )
        .select("setting_name", "user_id", *CATEGORY_COLUMNS, "totals.*")
    )
    return per_category.select(
        "setting_name", "user_id", *CATEGORY_COLUMNS, *_long_form_metrics()
    )


def top_users(
    transactions: DataFrame,
    as_of: datetime,
    top_n: int,
    spec: IndicatorSpec = STANDARD_SPEC,
) -> DataFrame:
    """Return the `top_n` users by total amount in each category, with their share of the category total.

    Spark keeps only each task's `top_n` rows before the shuffle for the ranking.
    """
    user_totals = materialize(category_totals(transactions, as_of, spec))
    rank = F.row_number().over(
        Window.partitionBy(*CATEGORY_COLUMNS).orderBy(F.desc("amount_sum"), "user_id")
    )
    top_ranked = user_totals.withColumn("user_rank", rank).where(
        F.col("user_rank") <= top_n
    )
    category_sums = user_totals.groupBy(*CATEGORY_COLUMNS).agg(
        F.sum("amount_sum").alias("category_sum")
    )
    return join_lookup(
        top_ranked, category_sums, CATEGORY_COLUMNS, at_most=len(spec.categories)
    ).select(
        *CATEGORY_COLUMNS,
        "user_rank",
        "user_id",
        "amount_sum",
        F.col("amount_count").alias("txn_count"),
        F.try_divide(
            F.col("amount_sum").cast("double"), F.col("category_sum").cast("double")
        ).alias("category_share"),
    )


def daily_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up row counts, distinct users and amounts by date, type and direction, with a subtotal at each level.

    Each user-day is reduced to a category bitmask, and users are counted per bitmask. Only these counts
    are replicated to the rollup levels, so that step does not grow with the number of users.
    """
    with_category_bit = transactions.select(
        F.col("event_timestamp").cast("date").alias("day"),
        _category_bit(),
        "user_id",
        "transaction_amount",
    )
    # Each transaction contributes to daily volume, daily distinct users and overall distinct users.
    stacked = with_category_bit.selectExpr(
        """stack(3, false, day,  bit,  NULL,    bit,  1,    transaction_amount,
                    false, day,  NULL, user_id, bit,  NULL, NULL,
                    true,  NULL, NULL, user_id, NULL, NULL, NULL
        ) AS (all_days, event_date, category, user_id, bit, rows, amount)"""
    )
    volume_aggs = [F.sum(name).alias(name) for name in ("rows", "amount")]
    by_bitmask = (
        stacked.groupBy("all_days", "event_date", "category", "user_id")
        .agg(F.bit_or("bit").alias("categories"), *volume_aggs)
        .groupBy("all_days", "event_date", "categories")
        .agg(F.count("user_id").alias("users"), *volume_aggs)
    )
    # A placeholder row ensures the grand total appears even if there are no transactions.
    placeholder = transactions.sparkSession.range(0, 1, 1, 1).select(
        F.col("id").alias("rows")
    )
    is_total = F.col("grain") == "total"
    levels = by_bitmask.unionByName(placeholder, allowMissingColumns=True).select(
        "*", F.inline(_rollup_levels())
    )
    matched = levels.where(
        is_total | (F.col("categories").bitwiseAND(F.col("covered")) != 0)
    )
    return matched.groupBy(
        "grain",
        F.when(~is_total, F.col("event_date")).alias("event_date"),
        *CATEGORY_COLUMNS,
    ).agg(
        F.sum("rows").alias("txn_count"),
        F.zeroifnull(
            F.sum(F.when(F.col("all_days") == is_total, F.col("users")))
        ).alias("user_count"),
        fill_zero_and_cast(F.sum("amount")).alias("amount_sum"),
    )


def coverage(transactions: DataFrame, spec: IndicatorSpec = STANDARD_SPEC) -> DataFrame:
    """Report volume by raw type and direction, classified as 'listed', 'near_miss' (case or padding) or 'unlisted'."""
    category_stats = materialize(
        transactions.groupBy(*CATEGORY_COLUMNS).agg(
            F.count("*").alias("txn_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.try_sum("transaction_amount").alias("amount_sum"),
        )
    )
    total_count = category_stats.agg(F.sum("txn_count")).scalar()
    txn_type, direction = (
        F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)
        for name in CATEGORY_COLUMNS
    )
    is_near_match = txn_type.isin(*spec.types) & direction.isin(*spec.directions)
    return category_stats.select(
        *CATEGORY_COLUMNS,
        F.when(is_listed_category(spec), "listed")
        .when(is_near_match, "near_miss")
        .otherwise("unlisted")
        .alias("coverage"),
        "txn_count",
        "user_count",
        "amount_sum",
        (F.col("txn_count") / total_count).alias("txn_share"),
    )


def _long_form_metrics() -> list[Column]:
    totals = Totals.named()
    return [
        F.zeroifnull(totals.count).alias("amount_count"),
        *totals.indicators(AMOUNT_SUM_TYPE).alias(),
    ]


def _category_bit() -> Column:
    """Return a bitmask with only the bit for the row's type and direction set."""
    type_index, direction_index = (
        F.coalesce(
            *(F.when(F.col(name) == value, index) for index, value in enumerate(known)),
            F.lit(len(known)),
        )
        for name, known in zip(
            CATEGORY_COLUMNS, (KNOWN_TYPES, KNOWN_DIRECTIONS), strict=True
        )
    )
    return F.call_function(
        "shiftleft",
        F.lit(1),
        type_index * (len(KNOWN_DIRECTIONS) + 1) + direction_index,
    ).alias("bit")


def _rollup_levels() -> Column:
    """Return an array of every rollup grain, type and direction, each with a `covered` bitmask of its categories."""
    level_masks = Counter()
    for index, (txn_type, direction) in enumerate(_ROLLUP_CATEGORIES):
        levels = (
            ("direction", txn_type, direction),
            ("type", txn_type, None),
            ("day", None, None),
            ("total", None, None),
        )
        level_masks.update(dict.fromkeys(levels, 1 << index))
    names = ("grain", *CATEGORY_COLUMNS, "covered")
    rows = (
        zip(names, (*level, mask), strict=True) for level, mask in level_masks.items()
    )
    return F.array(
        *(F.struct(*(F.lit(value).alias(name) for name, value in row)) for row in rows)
    )
