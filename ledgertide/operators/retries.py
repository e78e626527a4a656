"""Detection of producer retries (messages with duplicate content), as distinct from new transactions and corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.times import TimeGrid
from ledgertide.operators.records import ARRIVAL_ORDER
from ledgertide.operators.versions import TRANSACTION_KEY, VERSION_VALUES

DEDUP_COLUMNS = (*TRANSACTION_KEY, *VERSION_VALUES)


def flag_retries(
    messages: DataFrame, dedup_state: DataFrame, ttl: timedelta
) -> DataFrame:
    """Flag duplicates among the valid `messages` and against `dedup_state`, which holds `last_seen` for earlier ones.

    A message is a retry if a duplicate arrived less than `ttl` before it. Within a time bucket of length
    `ttl`, all but the first are therefore retries, so duplicates reduce to one row per bucket: the first
    `message_id`, whether it `passes` deduplication, and `last_seen` if this is the latest bucket.
    """
    buckets = messages.groupBy(
        *DEDUP_COLUMNS, TimeGrid(ttl).floor(F.col("arrival_time")).alias("period")
    ).agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        F.max("arrival_time").alias("last_seen"),
    )
    dedup_window = Window.partitionBy(*DEDUP_COLUMNS).orderBy("period")
    expires_at = F.lag("last_seen").over(dedup_window) + F.lit(ttl)
    flagged = buckets.unionByName(dedup_state, allowMissingColumns=True).select(
        "first.message_id",
        *DEDUP_COLUMNS,
        F.coalesce(F.col("first.arrival_time") >= expires_at, F.lit(True)).alias(
            "passes"
        ),
        F.when(F.lead("period").over(dedup_window).isNull(), F.col("last_seen")).alias(
            "last_seen"
        ),
    )
    return flagged.where("message_id IS NOT NULL")
