"""Latency and throughput metrics derived from topic arrival times and the batch run log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.evaluation import with_pushdown_barrier
from ledgertide.functions.search import SortedValues
from ledgertide.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    TimeGrid,
    from_epoch,
    hour_start,
    instant,
    seconds_between,
    to_epoch,
)
from ledgertide.operators.records import ARRIVAL_ORDER
from ledgertide.operators.skew import (
    Running,
    get_broadcast_rows,
    join_lookup,
    with_preceding,
)
from ledgertide.sources.folders import materialize

LATENCY_COLUMNS = (
    "message_id bigint, transaction_id bigint, user_id bigint, batch_id bigint, "
    "latency_sec double, arrival_latency_sec double"
)
# Added to a batch's duration to avoid division by zero when computing its rate.
DURATION_EPSILON = 1e-6
_MAX_RUNS_IN_PLAN = 50_000


def with_batch_run(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `batch_id` and `started_at` of the first run to start at or after each arrival; null if none did.

    This is a forward as-of join. A small run log is embedded in the query plan and searched without a
    shuffle. A large one is unioned with the messages and scanned in reverse time order.
    """
    run_starts = runs.select(
        F.struct(
            to_epoch(F.col("started_at"), MICROSECOND).alias("at"), "batch_id"
        ).alias("run")
    )
    arrival = to_epoch(F.col("arrival_time"), MICROSECOND).alias("at")
    if runs.count() <= min(_MAX_RUNS_IN_PLAN, get_broadcast_rows(runs.sparkSession)):
        runs_json = [row[0] for row in run_starts.select(F.to_json("run")).collect()]
        sorted_runs = SortedValues(runs_json, run_starts.schema["run"].dataType)
        run = sorted_runs.at(
            sorted_runs.count_below(
                F.struct(arrival, F.lit(None).cast("bigint").alias("batch_id"))
            )
        )
        matched = messages.select("*", with_pushdown_barrier(run.alias("next_run")))
    else:
        timeline = messages.select(
            "*", arrival, F.lit(False).alias("is_run")
        ).unionByName(
            run_starts.select("run", "run.at", F.lit(True).alias("is_run")),
            allowMissingColumns=True,
        )
        next_run = {"next_run": Running.min(F.col("run"))}
        matched = with_preceding(
            materialize(timeline),
            [],
            ["at", "is_run", "message_id"],
            next_run,
            descending=True,
        )
        matched = matched.where("NOT is_run")
    started_at = from_epoch(F.col("next_run.at"), MICROSECOND)
    return matched.select(
        *messages.columns, "next_run.batch_id", started_at.alias("started_at")
    )


def record_latencies(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each valid message's latency in seconds, from event time to batch start and to arrival."""
    event_time = F.col("event_timestamp")
    seconds = TimeGrid(SECOND)
    return with_batch_run(messages, runs).select(
        "message_id",
        "transaction_id",
        "user_id",
        "batch_id",
        (seconds.floor(F.col("started_at")) - seconds.floor(event_time))
        .cast("double")
        .alias("latency_sec"),
        seconds_between(event_time, F.col("arrival_time")).alias("arrival_latency_sec"),
    )


def run_throughput(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's message count, duration, throughput and status ('done', 'empty' or 'failed')."""
    counts = (
        with_batch_run(messages.select(*ARRIVAL_ORDER), runs)
        .groupBy("batch_id")
        .count()
    )
    started_at = F.col("started_at")
    finished_at = F.col("finished_at")
    duration = F.when(
        finished_at >= started_at,
        seconds_between(started_at, finished_at) + DURATION_EPSILON,
    )
    count = F.coalesce("count", F.lit(0))
    return runs.join(counts, "batch_id", "left").select(
        "batch_id",
        F.when(duration.isNull(), "failed")
        .when(count == 0, "empty")
        .otherwise("done")
        .alias("status"),
        count.alias("message_count"),
        duration.alias("duration_sec"),
        (count / duration).alias("messages_per_sec"),
    )


def lag_over_time(
    messages: DataFrame,
    runs: DataFrame,
    start: datetime,
    end: datetime,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Compute consumer lag for each topic partition at every `step` from `start` to `end`.

    A successful run commits all messages that had arrived by its start. Messages are pre-aggregated by
    arrival and commit tick, so a partition's running totals process one row per tick.
    """
    ticks = TimeGrid(step, origin=start)
    arrival = F.col("arrival_time")
    num_ticks = len(ticks.between(start, end))
    successful_runs = runs.where("finished_at >= started_at")
    min_finish_agg = {"sooner": Running.min(F.col("finished_at"))}
    commits = with_preceding(
        successful_runs, [], ["started_at", "batch_id"], min_finish_agg, descending=True
    )

    def to_tick(timestamp: Column) -> Column:
        return F.greatest(F.least(ticks.ceil(timestamp), F.lit(num_ticks)), F.lit(0))

    batched = with_batch_run(
        messages.select("topic_partition", "partition_offset", *ARRIVAL_ORDER),
        successful_runs,
    )
    arrival_stats = batched.groupBy(
        "topic_partition", "batch_id", to_tick(arrival).alias("arrives")
    ).agg(
        F.count("*").alias("messages"),
        F.min(arrival).alias("oldest"),
        F.max("partition_offset").alias("offset"),
    )
    joined = join_lookup(arrival_stats, commits, ["batch_id"], "left", runs.count())
    events = F.posexplode(
        F.array("arrives", to_tick(F.least("finished_at", "sooner")))
    ).alias("commits", "tick")
    tick_spine = (
        messages.select("topic_partition")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {num_ticks})) AS tick")
    )
    is_arrival = F.col("commits") == 0
    is_commit = F.col("commits") == 1
    per_tick = (
        joined.select("*", events)
        .unionByName(tick_spine, True)
        .groupBy("topic_partition", "tick")
        .agg(
            F.sum(F.when(is_arrival, F.col("messages"))).alias("arrived"),
            F.sum(
                F.when(is_arrival, F.col("messages")).otherwise(-F.col("messages"))
            ).alias("growth"),
            F.max(F.when(is_arrival, F.col("offset"))).alias("newest"),
            F.max(F.when(is_commit, F.col("offset"))).alias("committed"),
            F.min(F.when(is_commit, F.col("oldest"))).alias("oldest"),
        )
    )
    window = Window.partitionBy("topic_partition")
    observed_at = ticks.time(F.col("tick"))
    cumulative = window.orderBy("tick")
    following = window.orderBy(F.desc("tick")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    lag_metrics = per_tick.select(
        observed_at.alias("observed_at"),
        "topic_partition",
        F.sum("arrived").over(cumulative).alias("arrived_messages"),
        F.sum("growth").over(cumulative).alias("lag_messages"),
        F.greatest(
            seconds_between(F.min("oldest").over(following), observed_at), F.lit(0.0)
        ).alias("lag_sec"),
        F.max("newest").over(cumulative).alias("newest_offset"),
        F.max("committed").over(cumulative).alias("committed_offset"),
    )
    return lag_metrics.where(
        F.isnotnull("arrived_messages") & (F.col("observed_at") <= instant(end))
    )


def milestones(messages: DataFrame, interval: int = 1000) -> DataFrame:
    """Report each topic partition's cumulative throughput every `interval` messages and at its last message."""
    positions = messages.select("topic_partition", *ARRIVAL_ORDER)
    partition_stats = materialize(
        positions.groupBy("topic_partition").agg(
            F.count("*").alias("total"), F.min("arrival_time").alias("began")
        )
    )
    numbered = with_preceding(
        positions,
        ["topic_partition"],
        ARRIVAL_ORDER,
        {"earlier": Running.sum(F.lit(1))},
    )
    joined = join_lookup(
        numbered, partition_stats, ["topic_partition"], at_most=partition_stats.count()
    )
    row_number = F.coalesce("earlier", F.lit(0)) + 1
    elapsed = seconds_between(F.col("began"), F.col("arrival_time"))
    return joined.where(
        (row_number % interval == 0) | (row_number == F.col("total"))
    ).select(
        "topic_partition",
        row_number.alias("processed_count"),
        "message_id",
        elapsed.alias("elapsed_sec"),
        F.try_divide(row_number, elapsed).alias("messages_per_sec"),
    )


def hourly_percentiles(
    messages: DataFrame, runs: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact latency percentiles per arrival hour for 'per_event' and 'per_batch' processing.

    The built-in exact percentile would collect an hour's values in one task. This instead counts each
    distinct latency and derives the ranks from a running sum, which can be split across tasks.
    """
    group_keys = ["job_style", "arrival_hour"]
    wide_latencies = with_batch_run(
        messages.select(*ARRIVAL_ORDER, "event_timestamp"), runs
    ).select(
        hour_start(F.col("arrival_time")).alias("arrival_hour"),
        seconds_between(F.col("event_timestamp"), F.col("arrival_time")).alias(
            "per_event"
        ),
        seconds_between(F.col("event_timestamp"), F.col("started_at")).alias(
            "per_batch"
        ),
    )
    latencies = wide_latencies.unpivot(
        "arrival_hour", None, "job_style", "latency"
    ).where("latency IS NOT NULL")
    counts = materialize(latencies.groupBy(*group_keys, "latency").count())
    group_sizes = counts.groupBy(*group_keys).agg(F.sum("count").alias("message_count"))
    ranked = with_preceding(
        counts, group_keys, ["latency"], {"below": Running.sum(F.col("count"))}
    )
    rank = F.zeroifnull("below") + F.col("count")
    group_size = F.col("message_count")
    return (
        join_lookup(ranked, group_sizes, group_keys)
        .groupBy(*group_keys, "message_count")
        .agg(
            *(
                F.min(F.when(rank * 100 >= group_size * p, F.col("latency"))).alias(
                    f"p{p}_sec"
                )
                for p in percentiles
            ),
            F.max("latency").alias("max_sec"),
        )
    )
