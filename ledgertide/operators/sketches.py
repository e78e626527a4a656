"""Mergeable sketches for approximate quantiles, distinct user counts and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.categories import CATEGORY_COLUMNS
from ledgertide.functions.money import AMOUNT_TYPE, from_cents, to_cents
from ledgertide.functions.times import (
    MICROSECOND,
    format_partition_date,
    to_whole_units,
)
from ledgertide.functions.totals import Totals
from ledgertide.settings import SNAPSHOT_METRICS

LATENCY_SKETCH_COLUMNS = "period string, sketch binary"
USER_SKETCH_COLUMNS = "event_date date, txn_count bigint, registers map<int, int>"

# Sized for a rank error of about 0.07%, a distinct-count error of about 0.6%, and a frequency error
# of at most 0.03% of all rows. Each sketch stays within a few hundred kilobytes.
_QUANTILE_K = 4096
_DISTINCT_LOG_K = 15
_REGISTERS = 1 << _DISTINCT_LOG_K
_MAX_RANK = 36
_TRACKED_USERS = 10_000
_MERGE_GROUPS = 500


def latency_sketches(messages: DataFrame) -> DataFrame:
    """Build a KLL sketch of valid message latencies for each arrival date."""
    latency = to_whole_units(
        F.col("arrival_time") - F.col("event_timestamp"), MICROSECOND
    )
    return messages.groupBy(
        format_partition_date(F.col("arrival_time")).alias("period")
    ).agg(_quantile_sketch_agg(latency))


def merge_latency_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("period").agg(
        F.kll_merge_agg_bigint("sketch", _QUANTILE_K).alias("sketch")
    )


def latency_percentiles(
    sketches: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate latency percentiles in seconds, per date and overall (period 'all')."""
    period_sketches = merge_latency_sketches(
        sketches.withColumn("period", F.explode(F.array("period", F.lit("all"))))
    )
    return period_sketches.select("*", _quantiles(percentiles)).select(
        "period",
        "percentile",
        F.kll_sketch_get_n_bigint("sketch").alias("message_count"),
        (F.col("value") / 1e6).alias("latency_sec"),
    )


def indicator_quantiles(
    totals: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each indicator across users from their per-category totals."""
    indicators = zip(SNAPSHOT_METRICS, Totals.named().indicators(), strict=True)
    # A sentinel preserves the rank of a sum that overflows the amount type. It is cast back to null on output.
    overflow_sentinel = F.signum("amount_sum").cast("bigint") * 10**18
    cents = (
        F.coalesce(to_cents(value), overflow_sentinel).alias(name)
        for name, value in indicators
    )
    values = totals.select(*CATEGORY_COLUMNS, *cents).unpivot(
        list(CATEGORY_COLUMNS), None, "metric", "cents"
    )
    sketches = values.groupBy(*CATEGORY_COLUMNS, "metric").agg(
        _quantile_sketch_agg(F.col("cents"))
    )
    return sketches.select("*", _quantiles(percentiles)).select(
        *CATEGORY_COLUMNS,
        "metric",
        "percentile",
        F.kll_sketch_get_n_bigint("sketch").alias("user_count"),
        from_cents(F.col("value")).try_cast(AMOUNT_TYPE).alias("indicator_value"),
    )


def daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the row count and the HyperLogLog registers of user IDs for each event date.

    Each register is a plain maximum, so the sketch depends only on the set of users. The estimate from
    Spark's built-in sketch also depends on insertion and merge order.
    """
    user_hash = F.xxhash64("user_id")
    rank_bits = F.shiftrightunsigned(user_hash, _DISTINCT_LOG_K).bitwiseOR(
        1 << _MAX_RANK - 1
    )
    # One more than the number of trailing zeros.
    rank = F.bit_count(rank_bits.bitwiseXOR(rank_bits - 1))
    register = user_hash.bitwiseAND(_REGISTERS - 1).cast("int").alias("register")
    registers = transactions.groupBy(
        F.col("event_timestamp").cast("date").alias("event_date"), register
    ).agg(F.count("*").alias("rows"), F.max(rank).alias("rank"))
    register_map = F.map_from_entries(F.collect_list(F.struct("register", "rank")))
    return registers.groupBy("event_date").agg(
        F.sum("rows").alias("txn_count"), register_map.alias("registers")
    )


def active_user_estimates(
    sketches: DataFrame, window_days: Sequence[int] = (1, 2, 7)
) -> DataFrame:
    """Count rows and estimate distinct users over trailing calendar-day windows, using only the daily sketches."""
    keys = ["event_date", "window_days"]
    contributions = (
        sketches.withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1))
        )
        .withColumn("event_date", F.date_add("event_date", "days_later"))
    )
    counts = contributions.groupBy(*keys).agg(
        F.sum("txn_count").alias("txn_count"), F.min("days_later").alias("gap")
    )
    ranks = contributions.select(
        *keys, F.explode("registers").alias("register", "rank")
    )
    merged = ranks.groupBy(*keys, "register").agg(F.max("rank").alias("rank"))
    estimates = merged.groupBy(*keys).agg(_distinct_estimate().alias("approx_users"))
    return counts.where("gap = 0").drop("gap").join(estimates, keys)


def heavy_users(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Find users with at least `share` of all rows, in a single pass and without shuffling by user.

    The threshold is 90% of `share`, so that sketch error cannot cause false negatives.
    """
    if share < 0.003:
        raise ValueError(
            f"a share of {share} is too small to tell from the sketch's error"
        )
    cutoff = 0.9 * share
    # Merge the per-task sketches in two stages, so that no single task has to read them all.
    partial = (
        transactions.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(user_id, {_TRACKED_USERS}) AS sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Without a grouping key, an empty task would still emit a sketch, which Spark cannot serialise.
    summary = partial.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_USERS}), {int(2 / cutoff)}) AS leaders"
        ),
        F.sum("rows").alias("total_rows"),
    )
    candidates = summary.select(
        F.inline("leaders").alias("user_id", "approx_rows"), "total_rows"
    )
    return candidates.where(F.col("approx_rows") >= F.col("total_rows") * cutoff)


def _distinct_estimate() -> Column:
    """Return the HyperLogLog estimate (Flajolet et al., 2007), using linear counting when many registers are empty.

    With ranks capped at `_MAX_RANK` the sum is exact in a double, so summation order does not matter.
    """
    empty = _REGISTERS - F.count("*")
    raw_estimate = 0.7213 * _REGISTERS**2 / (empty + F.sum(F.pow(0.5, "rank")))
    estimate = F.when(
        empty > 0.03 * _REGISTERS, _REGISTERS * F.log(_REGISTERS / empty)
    ).otherwise(raw_estimate)
    return F.round(estimate).cast("bigint")


def _quantile_sketch_agg(value: Column) -> Column:
    return F.kll_sketch_agg_bigint(value, _QUANTILE_K).alias("sketch")


def _quantiles(percentiles: Sequence[int]) -> Column:
    values = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    return F.explode(F.map_from_arrays(F.lit(list(percentiles)), values)).alias(
        "percentile", "value"
    )
