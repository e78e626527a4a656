"""Per-user pattern detection over rolling windows: peaks, episodes above a threshold and amount spikes."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.categories import CATEGORY_COLUMNS
from ledgertide.functions.money import AMOUNT_SUM_TYPE, average
from ledgertide.functions.times import window_bounds
from ledgertide.operators.rolling import rolling_by_category
from ledgertide.operators.versions import TRANSACTION_KEY
from ledgertide.settings import CASH_WITHDRAWALS_SPEC, STANDARD_SPEC, IndicatorSpec

_SERIES_KEYS = ("user_id", *CATEGORY_COLUMNS)


def peak_windows(
    transactions: DataFrame, spec: IndicatorSpec = STANDARD_SPEC
) -> DataFrame:
    """Return the window with the largest sum for each user and category, breaking ties by earliest event time."""
    sort_key = F.struct(
        (-F.col("window_sum")).alias("shortfall"), "event_timestamp", "window_count"
    )
    peaks = (
        rolling_by_category(transactions, spec)
        .groupBy(*_SERIES_KEYS)
        .agg(F.min(sort_key).alias("peak"))
    )
    return peaks.select(
        *_SERIES_KEYS,
        *window_bounds(F.col("peak.event_timestamp"), spec.window),
        (-F.col("peak.shortfall")).try_cast(AMOUNT_SUM_TYPE).alias("peak_sum"),
        F.col("peak.window_count").alias("txn_count"),
    )


def threshold_episodes(
    transactions: DataFrame,
    threshold: Decimal,
    spec: IndicatorSpec = CASH_WITHDRAWALS_SPEC,
) -> DataFrame:
    """Find the maximal runs of a user's event times at which a category's rolling sum exceeds `threshold`.

    Runs are detected within each time block (gaps and islands). Only a block's first and last run can
    continue into another block, so only those two are merged across blocks per user.
    """
    is_above = F.col("window_sum") > threshold
    block_window = Window.partitionBy(*_SERIES_KEYS, "block")
    running_gap_count = F.count_if(~is_above).over(
        block_window.orderBy("event_timestamp")
    )
    runs = (
        rolling_by_category(transactions, spec)
        .withColumn("dips", running_gap_count)
        .groupBy(*_SERIES_KEYS, "block", "dips")
        .agg(
            F.min(F.when(is_above, F.col("event_timestamp"))).alias("episode_start"),
            F.max(F.when(is_above, F.col("event_timestamp"))).alias("episode_end"),
            F.sum(F.when(is_above, F.col("amount_count"))).alias("txn_count"),
            F.max(F.when(is_above, F.col("window_sum"))).alias("peak_sum"),
        )
    )
    follows_gap = F.col("dips") > 0
    is_interior_run = follows_gap & (F.col("dips") < F.max("dips").over(block_window))
    scoped_runs = runs.withColumn("scope", F.when(is_interior_run, F.col("block")))
    episode_id = F.count_if(follows_gap).over(
        Window.partitionBy(*_SERIES_KEYS, "scope").orderBy("block", "dips")
    )
    return (
        scoped_runs.withColumn("episode", episode_id)
        .where("txn_count IS NOT NULL")
        .groupBy(*_SERIES_KEYS, "scope", "episode")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("txn_count").alias("txn_count"),
            F.max("peak_sum").try_cast(AMOUNT_SUM_TYPE).alias("peak_sum"),
        )
        .drop("scope", "episode")
    )


def detect_spikes(
    transactions: DataFrame,
    factor: int = 3,
    min_baseline_count: int = 3,
    spec: IndicatorSpec = STANDARD_SPEC,
) -> DataFrame:
    """Return transactions above `factor` times the user's average in that category over the preceding window.

    The baseline excludes the transaction's own second. It requires at least `min_baseline_count`
    transactions and a positive sum.
    """
    count = F.col("window_count")
    total = F.col("window_sum")
    baselines = rolling_by_category(transactions, spec, include_end=False)
    # Pre-filter on each second's maximum amount so that few rows reach the join.
    candidates = baselines.where(
        (count >= min_baseline_count)
        & (total > 0)
        & (F.col("amount_max") * count > total * factor)
    )
    joined = transactions.join(
        candidates.hint("merge"), [*_SERIES_KEYS, "event_timestamp"]
    )
    return joined.where(F.col("transaction_amount") * count > total * factor).select(
        *TRANSACTION_KEY,
        *CATEGORY_COLUMNS,
        "event_timestamp",
        "transaction_amount",
        count.alias("baseline_count"),
        average(total, count).alias("baseline_avg"),
        F.col("window_max").alias("baseline_max"),
    )
