"""Per-user alert throttling, so that a burst of large transactions raises only one alert."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.operators.records import ARRIVAL_ORDER
from ledgertide.operators.skew import join_lookup
from ledgertide.sources.folders import materialize


def throttle_alerts(
    candidates: DataFrame, last_alerts: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Return the candidates that arrive at least `cooldown` after their user's previous alert.

    `last_alerts` holds each user's last `alert_time` before these candidates. Each iteration aggregates to
    find the next alert for every user, so there is one iteration per `cooldown` period that the candidates span.
    """
    columns = candidates.columns
    detail_columns = [
        name for name in columns if name not in ("user_id", *ARRIVAL_ORDER)
    ]
    earliest_alert = F.min(F.struct(*ARRIVAL_ORDER, *detail_columns)).alias("alert")
    candidates = materialize(candidates)
    pending = join_lookup(candidates, last_alerts, ["user_id"], "left")
    alert_dfs = []
    while True:
        eligible = pending.where(
            F.isnull("alert_time")
            | (F.col("arrival_time") >= F.col("alert_time") + F.lit(cooldown))
        )
        first_per_user = eligible.groupBy("user_id").agg(
            earliest_alert, F.max("arrival_time").alias("last_candidate")
        )
        alerts = materialize(
            first_per_user.select("user_id", "alert.*", "last_candidate")
        )
        alert_dfs.append(alerts.select(*columns))
        unfinished = alerts.where(
            F.col("last_candidate") >= F.col("arrival_time") + F.lit(cooldown)
        )
        unfinished_count = unfinished.count()
        if not unfinished_count:
            return reduce(DataFrame.unionByName, alert_dfs).withColumnRenamed(
                "arrival_time", "alert_time"
            )
        last_alerts = unfinished.select(
            "user_id", F.col("arrival_time").alias("alert_time")
        )
        pending = join_lookup(
            candidates, last_alerts, ["user_id"], at_most=unfinished_count
        )
