"""Point-in-time rolling totals as of each message's arrival.

Processed sequentially, each message would upsert its transaction's entry and then sum its user's
entries in its window, which would limit each user to one task. Instead, every write gets a validity
interval in arrival order, from its own message until it is superseded or expires, and every message
becomes a probe (range query) over the entries valid at its position. All probes can then run in parallel.
"""

from datetime import timedelta
from functools import cache, partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.categories import UNLISTED_SLOT, is_listed_category, slot_of
from ledgertide.functions.times import (
    MICROSECOND,
    SECOND,
    from_epoch,
    to_epoch,
    window_bounds,
)
from ledgertide.functions.totals import (
    CentTotals,
    own_totals,
    rolling_indicators,
    slot_prefix,
)
from ledgertide.operators import probes
from ledgertide.operators.skew import (
    Running,
    Slices,
    get_slice_rows,
    task_count,
    with_preceding,
)
from ledgertide.operators.versions import TRANSACTION_KEY
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.folders import materialize

# Pickle by value so that executors need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(probes)

# A position in arrival order is a timestamp in microseconds and a message id.
_VALID_FROM_COLUMNS = ("born_at", "born_id")
_VALID_TO_COLUMNS = ("died_at", "died_id")
_ALWAYS, _NEVER = -(2**62), 2**62
_FIRST_ID, _LAST_ID = -(2**63), 2**63 - 1

_MESSAGE_COLUMNS = ("user_id", *_VALID_FROM_COLUMNS, "transaction_id", "second", "slot")
_PASSTHROUGH_COLUMNS = (*_MESSAGE_COLUMNS, "slice")
_INPUT_COLUMNS = (
    *_PASSTHROUGH_COLUMNS,
    "place",
    *_VALID_TO_COLUMNS,
    *CentTotals.names(),
    "from_place",
    "to_place",
)


def indicators_on_arrival(
    messages: DataFrame,
    spec: IndicatorSpec = STANDARD_SPEC,
    initial_state: DataFrame | None = None,
    ttl: timedelta | None = None,
) -> DataFrame:
    """Return one row of rolling indicators per valid message; see `totals_on_arrival`."""
    totals = totals_on_arrival(messages, spec, initial_state, ttl)
    bounds = window_bounds(F.col("event_timestamp"), spec.window)
    return totals.select(
        "message_id", *TRANSACTION_KEY, *bounds, *rolling_indicators(spec)
    )


def totals_on_arrival(
    messages: DataFrame,
    spec: IndicatorSpec,
    initial_state: DataFrame | None = None,
    ttl: timedelta | None = None,
) -> DataFrame:
    """Return wide-format rolling totals as of each valid message's arrival, including the message itself.

    `initial_state` holds entries from before these messages, one per transaction. With a `ttl`, an
    entry expires that long after its `arrival_time`. Both inputs are read several times and should
    be cached or materialized.
    """
    writes = messages.select(*_write_columns(spec, ttl, live=True))
    if initial_state is not None:
        writes = writes.union(
            initial_state.where(is_listed_category(spec)).select(
                *_write_columns(spec, ttl, live=False)
            )
        )
    per_user = writes.groupBy("user_id").agg(
        F.count("*").alias("writes"), F.max("born_at").alias("last")
    )
    stats = per_user.selectExpr(
        "zeroifnull(sum(writes))", "zeroifnull(max(writes))", "max(last)"
    )
    row_count, max_user_rows, last_arrival = stats.first()
    if max_user_rows <= get_slice_rows(messages.sparkSession):
        totals = _aggregate_by_user(writes, spec, row_count)
    else:
        # An expiry after the last message cannot affect the results and would only create extra slice summaries.
        writes = writes.withColumn(
            "expiry",
            F.when(F.col("expiry") <= last_arrival, F.col("expiry")).otherwise(_NEVER),
        )
        totals = _aggregate_with_skew_split(writes, spec, row_count)
    return totals.select(
        F.col("born_id").alias("message_id"),
        from_epoch(F.col("born_at"), MICROSECOND).alias("arrival_time"),
        from_epoch(F.col("second"), SECOND).alias("event_timestamp"),
        *TRANSACTION_KEY,
        "slot",
        *_result_column_names(spec),
    )


def _aggregate_by_user(
    writes: DataFrame, spec: IndicatorSpec, row_count: int
) -> DataFrame:
    """Compute totals with a single shuffle, for users whose rows fit in one task."""
    next_write = F.lead(F.struct(*_VALID_FROM_COLUMNS)).over(
        Window.partitionBy(*TRANSACTION_KEY).orderBy(*_VALID_FROM_COLUMNS)
    )
    by_user = writes.repartition(task_count(writes.sparkSession, row_count), "user_id")
    with_next_write = by_user.select(
        "*", F.lit(0).alias("slice"), next_write.alias("next_write")
    )
    return _evaluate_probes(
        with_next_write.select("*", *_entry_and_probe_columns(spec)), spec
    )


def _aggregate_with_skew_split(
    writes: DataFrame, spec: IndicatorSpec, row_count: int
) -> DataFrame:
    """Partition hot users' entries into event-time slices, and aggregate the other users without splitting.

    A message probes the slices in which its window starts and ends, and the summaries of the slices in between.
    """
    # Both ends of every window count towards a slice's size, since each adds a probe to its slice.
    before_window = F.col("second") - (spec.window // SECOND + 1)
    endpoints = F.array_compact(F.array("second", F.when(F.col("live"), before_window)))
    endpoints_df = writes.select(
        "user_id", *_VALID_FROM_COLUMNS, F.explode(endpoints).alias("second")
    )
    by_time = Slices.measure(
        endpoints_df, ["user_id"], ["second", *_VALID_FROM_COLUMNS], 2 * row_count
    )

    next_write = {"next_write": Running.min(F.struct(*_VALID_FROM_COLUMNS))}
    hot_df = writes.where(by_time.is_hot)
    hot_df = with_preceding(
        hot_df,
        TRANSACTION_KEY,
        _VALID_FROM_COLUMNS,
        next_write,
        descending=True,
        row_count=row_count,
    )
    slices = by_time.index("second", *_VALID_FROM_COLUMNS).alias(
        "slice"
    ), by_time.index(before_window, *_VALID_FROM_COLUMNS).alias("first_slice")
    entries = materialize(
        hot_df.select("*", *slices, *_entry_and_probe_columns(spec)).select(
            *_INPUT_COLUMNS, "live", "first_slice"
        )
    )
    messages = entries.where("live").select(
        *_PASSTHROUGH_COLUMNS, "first_slice", "from_place", "to_place"
    )

    start_probes = messages.where("first_slice < slice").withColumn(
        "slice", F.col("first_slice")
    )
    interior_probes = messages.where("first_slice + 1 < slice").withColumns(
        {"from_place": F.col("first_slice") + 1, "to_place": F.col("slice") - 1}
    )
    boundary_totals = _evaluate_probes(
        _union_and_repartition(entries, start_probes, row_count), spec
    )
    interior_totals = _probe_slice_summaries(
        entries.where(F.col("slot") != UNLISTED_SLOT), interior_probes, spec, row_count
    )
    merged = (
        boundary_totals.union(interior_totals)
        .groupBy(*_MESSAGE_COLUMNS)
        .agg(*_merge_probe_results(spec))
    )
    return (
        _aggregate_by_user(writes.where(~by_time.is_hot), spec, row_count)
        .drop("slice")
        .union(merged)
    )


def _probe_slice_summaries(
    entries: DataFrame, messages: DataFrame, spec: IndicatorSpec, row_count: int
) -> DataFrame:
    """Evaluate probes that cover entire event-time slices.

    A slice's totals change only when an entry's validity interval starts or ends. Between two such changes
    they act as a single summary entry whose `place` is the slice index. Few summaries are valid at once, so
    they can be repartitioned by arrival order and replicated to each arrival slice that their interval overlaps.
    """
    # Collapse a slice's initial-state entries into one change, ordered after the last of them.
    valid_from = F.struct(
        "born_at",
        F.when(F.col("live"), F.col("born_id")).otherwise(_LAST_ID).alias("born_id"),
    )
    valid_to = F.struct(
        F.col("died_at").alias("born_at"), F.col("died_id").alias("born_id")
    )
    series_keys = (*probes.GROUP_KEYS, "slot")
    changes = (
        entries.select(*series_keys, F.inline(F.array(valid_from, valid_to)))
        .where(F.col("born_at") < _NEVER)
        .distinct()
    )
    slice_probes = changes.withColumns(
        {"from_place": F.lit(0), "to_place": F.lit(probes.MAX_POSITION)}
    )
    totals = _evaluate_probes(
        _union_and_repartition(
            entries.drop("from_place", "to_place"), slice_probes, row_count
        ),
        spec,
    )

    series_window = Window.partitionBy(*series_keys).orderBy(*_VALID_FROM_COLUMNS)
    names_by_metric = zip(
        *(CentTotals.names(slot_prefix(slot)) for slot in spec.slots), strict=True
    )
    summaries = totals.select(
        "user_id",
        "slot",
        F.col("slice").alias("place"),
        *_VALID_FROM_COLUMNS,
        F.lead("born_at", default=_NEVER).over(series_window).alias("died_at"),
        F.lead("born_id").over(series_window).alias("died_id"),
        *CentTotals(
            *(F.array(*names)[F.col("slot")] for names in names_by_metric)
        ).alias(),
    ).where("amount_count > 0")

    positions = changes.select("user_id", *_VALID_FROM_COLUMNS).union(
        messages.select("user_id", *_VALID_FROM_COLUMNS)
    )
    by_arrival = Slices.measure(positions, ["user_id"], _VALID_FROM_COLUMNS, row_count)
    replicated = summaries.withColumn(
        "slice",
        F.explode(
            F.sequence(
                by_arrival.index(*_VALID_FROM_COLUMNS),
                by_arrival.index(*_VALID_TO_COLUMNS),
            )
        ),
    )
    return _evaluate_probes(
        _union_and_repartition(
            replicated,
            messages.withColumn("slice", by_arrival.index(*_VALID_FROM_COLUMNS)),
            row_count,
        ),
        spec,
    )


def _union_and_repartition(
    entries: DataFrame, extra_probes: DataFrame, row_count: int
) -> DataFrame:
    combined = entries.unionByName(extra_probes, allowMissingColumns=True)
    return combined.repartition(
        task_count(combined.sparkSession, row_count), *probes.GROUP_KEYS
    )


def _evaluate_probes(df: DataFrame, spec: IndicatorSpec) -> DataFrame:
    """Evaluate the probes in `df`. Only rows with a count are entries, and only rows with a range are probes."""
    schema = ", ".join(
        f"{name} bigint"
        for name in (*_PASSTHROUGH_COLUMNS, *_result_column_names(spec))
    )
    evaluate = partial(
        probes.answer_probes,
        prefixes=list(map(slot_prefix, spec.slots)),
        kept=_PASSTHROUGH_COLUMNS,
    )
    return (
        df.select(*_null_filled_input_columns())
        .sortWithinPartitions(*probes.GROUP_KEYS, "place")
        .mapInArrow(evaluate, schema)
    )


def _result_column_names(spec: IndicatorSpec) -> list[str]:
    return [name for slot in spec.slots for name in CentTotals.names(slot_prefix(slot))]


@cache
def _write_columns(
    spec: IndicatorSpec, ttl: timedelta | None, live: bool
) -> tuple[Column, ...]:
    """Encode a transaction as numeric columns. Initial-state entries are ordered before all live ones."""
    written_at = to_epoch(F.col("arrival_time"), MICROSECOND)
    return (
        *map(F.col, TRANSACTION_KEY),
        to_epoch(F.col("event_timestamp"), SECOND).alias("second"),
        slot_of(spec).alias("slot"),
        *own_totals(),
        F.lit(live).alias("live"),
        (written_at if live else F.lit(_ALWAYS)).alias("born_at"),
        F.col("message_id" if live else "transaction_id").alias("born_id"),
        (F.lit(_NEVER) if ttl is None else written_at + ttl // MICROSECOND).alias(
            "expiry"
        ),
    )


@cache
def _entry_and_probe_columns(spec: IndicatorSpec) -> tuple[Column, ...]:
    """Build the entry columns for every write and the probe range for every live write."""
    valid_to = F.least(
        "next_write",
        F.struct(F.col("expiry").alias("born_at"), F.lit(_FIRST_ID).alias("born_id")),
    )
    second, live = F.col("second"), F.col("live")
    return (
        second.alias("place"),
        valid_to["born_at"].alias("died_at"),
        valid_to["born_id"].alias("died_id"),
        F.when(live, F.greatest(second - spec.window // SECOND, F.lit(0))).alias(
            "from_place"
        ),
        F.when(live, second).alias("to_place"),
    )


@cache
def _null_filled_input_columns() -> tuple[Column, ...]:
    """Cast `_INPUT_COLUMNS` to non-null bigints for numpy. A missing range becomes the empty range [1, 0]."""
    return tuple(
        F.expr(f"coalesce(bigint({name}), {int(name == 'from_place')}) AS {name}")
        for name in _INPUT_COLUMNS
    )


@cache
def _merge_probe_results(spec: IndicatorSpec) -> tuple[Column, ...]:
    prefixes = map(slot_prefix, spec.slots)
    return tuple(
        column
        for prefix in prefixes
        for column in CentTotals.named(prefix).merged().alias(prefix)
    )
