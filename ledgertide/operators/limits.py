"""Backtesting of a rolling spending limit, where declined transactions do not count toward the limit."""

from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.money import (
    AMOUNT_TYPE,
    AMOUNT_SUM_TYPE,
    from_limbs,
    to_cents,
    to_limbs,
)
from ledgertide.functions.times import SECOND, from_epoch, to_epoch
from ledgertide.operators import approvals
from ledgertide.operators.skew import Slices, join_lookup, get_slice_rows
from ledgertide.operators.versions import TRANSACTION_KEY
from ledgertide.sources.folders import Workspace, materialize

cloudpickle.register_pickle_by_value(approvals)

_CHAIN_KEYS = ("user_id", "chain")
_ORDER_COLUMNS = ("second", "transaction_id")
_REQUEST_SCHEMA = "user_id bigint, transaction_id bigint, second bigint, high bigint, low bigint, chain int"
_DECISION_SCHEMA = (
    f"{_REQUEST_SCHEMA}, used_high bigint, used_low bigint, approved boolean"
)


def simulate_rolling_limit(
    transactions: DataFrame,
    limit: Decimal,
    window: timedelta,
    slices_per_turn: int = 25,
) -> DataFrame:
    """Approve or decline each user's transactions in order of event time and id.

    `used_before` is the sum approved in the preceding `window`. A transaction is approved if its
    amount is not positive or still fits within `limit`.

    Each decision depends on all earlier ones since the last gap longer than the window. Users, and the chains
    between such gaps, run in parallel, but each chain is sequential. A long chain is split into slices and processed
    iteratively, carrying over only the last window's approved amounts, summed by second.
    """
    high, low = to_limbs(to_cents(F.col("transaction_amount")))
    epoch_second = to_epoch(F.col("event_timestamp"), SECOND).alias("second")
    requests = materialize(
        transactions.select(
            *TRANSACTION_KEY, epoch_second, high.alias("high"), low.alias("low")
        )
    )
    slices = Slices.measure(
        requests,
        ["user_id"],
        _ORDER_COLUMNS,
        worth_splitting=get_slice_rows(requests.sparkSession),
    )
    if len(slices.cuts) < slices_per_turn:
        decisions = _evaluate_requests(
            requests.withColumn("chain", F.lit(0)), limit, window
        )
    else:
        decisions = _evaluate_iteratively(
            _with_iteration(requests, slices, window, slices_per_turn), limit, window
        )
    return decisions.select(
        *TRANSACTION_KEY,
        from_epoch(F.col("second"), SECOND).alias("event_timestamp"),
        from_limbs(F.col("high"), F.col("low"))
        .cast(AMOUNT_TYPE)
        .alias("transaction_amount"),
        from_limbs(F.col("used_high"), F.col("used_low"))
        .try_cast(AMOUNT_SUM_TYPE)
        .alias("used_before"),
        "approved",
    )


def _with_iteration(
    requests: DataFrame, slices: Slices, window: timedelta, slices_per_turn: int
) -> DataFrame:
    """Add `chain` and its zero-based iteration, `turn`. A gap longer than `window` between slices starts a new chain."""
    sliced = requests.withColumn("slice", slices.index(*_ORDER_COLUMNS))
    slice_window = Window.partitionBy("user_id").orderBy("slice")
    slice_bounds = sliced.where(slices.is_hot).groupBy("user_id", "slice")
    slice_bounds = slice_bounds.agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    continues_chain = (
        F.col("first") - F.lag("last").over(slice_window) <= window // SECOND
    )
    with_chain = slice_bounds.withColumn(
        "chain",
        F.max(F.when(continues_chain, None).otherwise(F.col("slice"))).over(
            slice_window
        ),
    )
    iteration = F.floor((F.col("slice") - F.col("chain")) / slices_per_turn).alias(
        "turn"
    )
    iteration_lookup = with_chain.select(*_CHAIN_KEYS, "slice", iteration)
    joined = join_lookup(
        sliced, iteration_lookup, ["user_id", "slice"], "left", 2 * len(slices.cuts)
    )
    return joined.fillna({"chain": 0, "turn": 0})


def _evaluate_iteratively(
    requests: DataFrame, limit: Decimal, window: timedelta
) -> DataFrame:
    spark = requests.sparkSession
    with Workspace(spark) as workspace:
        requests_dir = workspace.temporary("requests")
        decisions_dir = workspace / "decisions"
        requests.write.parquet(requests_dir.uri, partitionBy="turn")
        previous_decisions = None
        for partition in sorted(
            requests_dir.names(), key=lambda name: int(name.removeprefix("turn="))
        ):
            batch = spark.read.schema(_REQUEST_SCHEMA).parquet(
                (requests_dir / partition).uri
            )
            if previous_decisions is not None:
                active_chain_decisions = previous_decisions.join(
                    batch.select(*_CHAIN_KEYS).distinct(), list(_CHAIN_KEYS), "semi"
                )
                batch = batch.unionByName(
                    _carryover_usage(active_chain_decisions, window),
                    allowMissingColumns=True,
                )
            _evaluate_requests(batch, limit, window).write.parquet(
                (decisions_dir / partition).uri
            )
            previous_decisions = spark.read.schema(_DECISION_SCHEMA).parquet(
                (decisions_dir / partition).uri
            )
    return (
        spark.read.schema(_DECISION_SCHEMA)
        .parquet(decisions_dir.uri)
        .where("transaction_id IS NOT NULL")
    )


def _carryover_usage(decisions: DataFrame, window: timedelta) -> DataFrame:
    """Return the approved amounts in each chain's last window, summed by second."""
    limb_sums = (F.sum(limb).alias(limb) for limb in ("high", "low"))
    by_second = (
        decisions.where("approved").groupBy(*_CHAIN_KEYS, "second").agg(*limb_sums)
    )
    cutoff = F.max("second").over(Window.partitionBy(*_CHAIN_KEYS)) - window // SECOND
    return (
        by_second.withColumn("horizon", cutoff)
        .where("second >= horizon")
        .drop("horizon")
    )


def _evaluate_requests(
    requests: DataFrame, limit: Decimal, window: timedelta
) -> DataFrame:
    sorted_requests = requests.repartition(*_CHAIN_KEYS).sortWithinPartitions(
        "user_id", *_ORDER_COLUMNS
    )
    return sorted_requests.mapInArrow(
        partial(approvals.decide, limit=int(limit * 100), window=window // SECOND),
        _DECISION_SCHEMA,
    )
