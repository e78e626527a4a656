"""Lateness metrics for messages that arrive out of event-time order.

Spark's built-in watermark advances once per micro-batch, so what it considers late depends on the batch size.
Here each message is compared against exactly the messages that arrived before it.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.money import fill_zero_and_cast
from ledgertide.functions.times import DAY, MINUTE, ceil_units
from ledgertide.operators.records import ARRIVAL_ORDER
from ledgertide.operators.skew import Running, join_lookup, with_preceding
from ledgertide.sources.folders import materialize


def with_prior_max_event_time(
    messages: DataFrame, keys: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """Add `newest_before`: the maximum event time among earlier messages with the same `keys`."""
    running_max = {"newest_before": Running.max(F.col("event_timestamp"))}
    return with_preceding(
        messages, keys, ARRIVAL_ORDER, running_max, row_count=row_count
    )


def watermark_advances(messages: DataFrame, prior_advances: DataFrame) -> DataFrame:
    """Return the arrival order and event time of messages newer than all earlier `messages` and `prior_advances`.

    Only the first message per event time can advance the watermark, so the rest are dropped before sorting.
    """
    first_arrivals = messages.groupBy("event_timestamp").agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first")
    )
    candidates = materialize(first_arrivals.select("first.*", "event_timestamp"))
    prior_max = F.greatest(
        "newest_before", prior_advances.agg(F.max("event_timestamp")).scalar()
    )
    with_prior_max = with_prior_max_event_time(candidates)
    return with_prior_max.where(
        F.coalesce(F.col("event_timestamp") > prior_max, F.lit(True))
    ).select(*candidates.columns)


def with_watermark_passed_at(
    messages: DataFrame, advances: DataFrame, delay: timedelta
) -> DataFrame:
    """Add `overtaker`: the arrival of the first of `advances` that is more than `delay` newer than the message, if any.

    The result depends only on event time, so the distinct event times and the advances are unioned into one timeline,
    scanned in descending order in slices, and joined back to the messages. `messages` is read several times.
    """
    event_time = F.col("event_timestamp")
    deadlines = messages.select(
        "event_timestamp", (event_time + F.lit(delay)).alias("at")
    )
    advance_times = advances.select(
        event_time.alias("at"), F.struct(*ARRIVAL_ORDER).alias("advance")
    )
    relevant_advances = advance_times.where(
        F.col("at") > deadlines.agg(F.min("at")).scalar()
    )
    timeline = materialize(
        deadlines.distinct().unionByName(relevant_advances, allowMissingColumns=True)
    )
    row_count, event_time_count = timeline.selectExpr(
        "count(*)", "count(event_timestamp)"
    ).first()
    # In descending order, a deadline sorts before an advance with the same `at`, whose `event_timestamp` is null.
    first_advance = {"overtaker": Running.min(F.col("advance"))}
    scanned = with_preceding(
        timeline,
        [],
        ["at", "event_timestamp"],
        first_advance,
        descending=True,
        row_count=row_count,
    )
    lookup = scanned.where("advance IS NULL").select("event_timestamp", "overtaker")
    return join_lookup(
        messages, lookup, ["event_timestamp"], "left", event_time_count
    ).select(*messages.columns, "overtaker")


def lateness_by_setting(messages: DataFrame, settings: DataFrame) -> DataFrame:
    """Count the valid `messages` that each setting's watermark and state TTL would treat as too late.

    Messages are aggregated into histograms by the smallest threshold that would accept them. Each setting
    then takes the total of the bins above its threshold, which avoids joining settings to individual messages.
    """
    event_time = F.col("event_timestamp")
    messages = materialize(
        messages.select(
            *ARRIVAL_ORDER, "user_id", "transaction_amount", "event_timestamp"
        )
    )
    valid_count = messages.count()
    lateness = materialize(
        with_prior_max_event_time(messages, row_count=valid_count)
        .groupBy(
            "user_id",
            ceil_units(
                F.greatest("newest_before", event_time) - event_time, MINUTE
            ).alias("minutes"),
            ceil_units(F.col("arrival_time") - event_time, DAY).alias("days"),
        )
        .agg(F.count("*").alias("count"), F.sum("transaction_amount").alias("amount"))
    )
    per_message = lateness.selectExpr(
        "stack(2, 'watermark', minutes, 'ttl', days) AS (limit_kind, level)",
        "count",
        "amount",
    )
    per_user = lateness.groupBy("user_id").agg(F.max("minutes").alias("level"))
    histograms = per_message.unionByName(
        per_user.selectExpr("'watermark' AS limit_kind", "level", "1 AS users"),
        allowMissingColumns=True,
    )
    measures = ("count", "amount", "users")
    bins = histograms.groupBy("limit_kind", "level").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    thresholds = settings.selectExpr(
        "setting_name",
        "stack(2, 'watermark', watermark_minutes, 'ttl', state_ttl_days) AS (limit_kind, level)",
    )
    # In descending order, a threshold sorts before the bin at the same level, whose `setting_name` is null.
    cumulative = with_preceding(
        materialize(bins.unionByName(thresholds, allowMissingColumns=True)),
        ["limit_kind"],
        ["level", "setting_name"],
        {f"{name}_above": Running.sum(F.col(name)) for name in measures},
        descending=True,
    )

    def total_above_threshold(limit_kind: str, measure: str) -> Column:
        return F.max(
            F.when(
                (F.col("limit_kind") == limit_kind) & F.isnotnull("level"),
                F.col(f"{measure}_above"),
            )
        )

    return (
        cumulative.where("setting_name IS NOT NULL")
        .groupBy("setting_name")
        .agg(
            F.lit(valid_count).cast("bigint").alias("valid_messages"),
            F.zeroifnull(total_above_threshold("watermark", "count")).alias(
                "late_messages"
            ),
            F.zeroifnull(total_above_threshold("watermark", "users")).alias(
                "late_users"
            ),
            fill_zero_and_cast(total_above_threshold("watermark", "amount")).alias(
                "late_amount"
            ),
            F.zeroifnull(total_above_threshold("ttl", "count")).alias(
                "beyond_ttl_messages"
            ),
        )
    )
