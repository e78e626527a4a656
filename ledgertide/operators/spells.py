"""Sessionization: a spell is a session of a user's transactions with no gap longer than the window."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.money import AMOUNT_SUM_TYPE
from ledgertide.functions.times import to_epoch

SPELL_COLUMNS = (
    "user_id bigint, spell_start timestamp_ntz, last_event timestamp_ntz, visible_until timestamp_ntz, "
    f"txn_count bigint, amount_sum {AMOUNT_SUM_TYPE}"
)


def spell_changes(
    sessions: DataFrame, transactions: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new transactions into existing `sessions`, returning upserts and `deleted` rows for superseded sessions.

    Transactions in the same time bucket of length `gap` always share a session, so they are pre-aggregated
    per bucket. A user's window partition is then bounded by the number of buckets.
    """
    buckets = transactions.groupBy(
        "user_id", to_epoch(F.col("event_timestamp"), gap).alias("period")
    ).agg(
        F.min("event_timestamp").alias("spell_start"),
        F.max("event_timestamp").alias("last_event"),
        F.count("*").alias("txn_count"),
        F.sum("transaction_amount").alias("amount_sum"),
    )
    user_window = Window.partitionBy("user_id").orderBy("spell_start", "period")
    session_expiry = F.max("last_event").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    merged = (
        buckets.unionByName(sessions, allowMissingColumns=True)
        .withColumn("opens", F.col("spell_start") > session_expiry)
        .withColumn("spell", F.count_if("opens").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.min("spell_start").alias("merged_start"),
            F.max("last_event").alias("last_event"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("amount_sum").try_cast(AMOUNT_SUM_TYPE).alias("amount_sum"),
            F.collect_list(F.when(F.isnull("period"), F.col("spell_start"))).alias(
                "known_starts"
            ),
            F.bool_or(F.isnotnull("period")).alias("changed"),
        )
    )
    session_starts = F.explode(F.array_union("known_starts", F.array("merged_start")))
    return (
        merged.where("changed")
        .withColumn("spell_start", session_starts)
        .select(
            "user_id",
            "spell_start",
            "last_event",
            (F.col("last_event") + F.lit(gap)).alias("visible_until"),
            "txn_count",
            "amount_sum",
            (F.col("spell_start") != F.col("merged_start")).alias("deleted"),
        )
    )
