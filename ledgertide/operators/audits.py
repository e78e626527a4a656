"""Data quality checks on the stores and the feed: missing records, duplicates, incorrect values and drift."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.categories import (
    CATEGORY_COLUMNS,
    is_listed_category,
    slot_of,
)
from ledgertide.functions.evaluation import with_pushdown_barrier
from ledgertide.functions.fields import parse_event_time
from ledgertide.functions.json_text import (
    blank_strings,
    is_json_object,
    json_kind,
    decode_utf8,
)
from ledgertide.functions.money import (
    AMOUNT_TYPE,
    AMOUNT_SUM_TYPE,
    float_to_amount,
    fill_zero_and_cast,
)
from ledgertide.functions.totals import CentTotals, slot_prefix
from ledgertide.operators.arrival import totals_on_arrival
from ledgertide.operators.records import (
    WIRE_FIELDS,
    filter_to_window,
    filter_valid,
    parse_archive,
    parse_records,
    with_event_time,
)
from ledgertide.operators.rolling import rolling_totals
from ledgertide.operators.skew import join_lookup, with_salt
from ledgertide.operators.versions import (
    TRANSACTION_KEY,
    VERSION_VALUES,
    latest_archived_versions,
    latest_message_versions,
)
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.folders import materialize


def load_report(history: DataFrame) -> DataFrame:
    """Count the total, valid, incomplete, stale and duplicate rows per load date of the raw history."""
    distinct = history.groupBy(*history.columns).agg(F.count("*").alias("copies"))
    parsed = distinct.select(
        "*",
        with_pushdown_barrier(
            parse_event_time(F.col("timestamp_str")).alias("event_time")
        ),
    )
    required = (*TRANSACTION_KEY, "transaction_amount", "event_time")
    conditions = {
        "row_count": "true",
        "valid_rows": " AND ".join(f"{name} IS NOT NULL" for name in required),
        "null_user": "user_id IS NULL",
        "null_transaction_id": "transaction_id IS NULL",
        "null_amount": "transaction_amount IS NULL",
        "bad_time": "event_time IS NULL",
        "stale_timestamp": "event_time IS NOT NULL AND event_time IS DISTINCT FROM event_timestamp",
    }
    counts = (
        F.expr(f"sum(if({condition}, copies, 0)) AS {name}")
        for name, condition in conditions.items()
    )
    return parsed.groupBy("dt").agg(
        *counts, F.sum(F.col("copies") - 1).alias("repeated_rows")
    )


def reconcile(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the transactions that differ between the history and the archive, for load dates present in both."""
    shared_dates = materialize(
        history.select("dt").distinct().join(archive.select("dt").distinct(), "dt")
    )
    date_count = shared_dates.count()
    history, archive = (
        join_lookup(df, shared_dates, ["dt"], "semi", date_count)
        for df in (history, archive)
    )
    valid_history = filter_valid(with_event_time(history))
    valid_archive = filter_valid(parse_archive(archive))
    versions = (
        _union_with_source_flag(valid_history, valid_archive)
        .groupBy(*TRANSACTION_KEY, *VERSION_VALUES)
        .agg(
            F.count_if("in_history").alias("stored"),
            F.count_if(~F.col("in_history")).alias("archived"),
        )
    )
    key_stats = versions.groupBy(*TRANSACTION_KEY).agg(
        F.sum("stored").alias("history_rows"),
        F.sum("archived").alias("archive_rows"),
        F.bool_or(F.least("stored", "archived") == 0).alias("has_one_sided_version"),
    )
    status = (
        F.when(F.col("archive_rows") == 0, "history_only")
        .when(F.col("history_rows") == 0, "archive_only")
        .when(F.col("has_one_sided_version"), "values_differ")
        .when(F.col("history_rows") != F.col("archive_rows"), "counts_differ")
    )
    with_status = key_stats.select(
        *TRANSACTION_KEY, status.alias("status"), "history_rows", "archive_rows"
    )
    return with_status.where("status IS NOT NULL")


def job_parity(
    history: DataFrame,
    archive: DataFrame,
    as_of: datetime,
    spec: IndicatorSpec = STANDARD_SPEC,
) -> DataFrame:
    """Compare counts and sums at `as_of` between the snapshot job (keeps duplicates) and the rolling job (deduplicates)."""
    window = (as_of - spec.window, as_of)
    combined = _union_with_source_flag(
        filter_to_window(with_event_time(history), *window),
        filter_to_window(latest_archived_versions(archive), *window),
    )
    amounts = {
        "snapshot": F.when(F.col("in_history"), F.col("transaction_amount")),
        "rolling": F.when(~F.col("in_history"), F.col("transaction_amount")),
    }
    totals = (
        combined.where(is_listed_category(spec) & F.isnotnull("transaction_amount"))
        .groupBy("user_id", *CATEGORY_COLUMNS)
        .agg(
            *(F.count(amount).alias(f"{job}_count") for job, amount in amounts.items()),
            *(
                fill_zero_and_cast(F.sum(amount)).alias(f"{job}_sum")
                for job, amount in amounts.items()
            ),
        )
    )
    return totals.withColumns(
        {
            "sum_difference": (F.col("snapshot_sum") - F.col("rolling_sum")).try_cast(
                AMOUNT_SUM_TYPE
            ),
            "agrees": F.expr(
                "snapshot_count = rolling_count AND snapshot_sum = rolling_sum"
            ),
        }
    )


def emission_drift(
    messages: DataFrame, spec: IndicatorSpec = STANDARD_SPEC
) -> DataFrame:
    """Return the valid messages whose rolling sums were changed by later arrivals, with the drift per category."""
    messages = materialize(
        messages.select("message_id", "arrival_time", *TRANSACTION_KEY, *VERSION_VALUES)
    )
    # A superseded message still needs the final sums at its event time, but must not contribute to them.
    placeholders = messages.withColumn(
        "transaction_amount", F.lit(None).cast(AMOUNT_TYPE)
    )
    join_keys = ["user_id", "event_timestamp", "slot"]
    sums = F.array(
        *(
            fill_zero_and_cast(CentTotals.named(slot_prefix(slot)).in_decimals().sum)
            for slot in spec.slots
        )
    )
    final = rolling_totals(
        latest_message_versions(messages).unionByName(placeholders), spec
    ).select(*join_keys, sums.alias("final"))
    emitted = totals_on_arrival(messages, spec).select(
        "message_id", "transaction_id", *join_keys, sums.alias("emitted")
    )
    drift_columns = (
        (F.col("final")[slot] - F.col("emitted")[slot])
        .try_cast(AMOUNT_SUM_TYPE)
        .alias(f"{txn_type}_{direction}_drift")
        for slot, (txn_type, direction) in enumerate(spec.categories)
    )
    # Salt the join to avoid skew from heavily duplicated messages. Replicate each final sum only to its messages' salts.
    salts = (
        with_salt(messages.withColumn("slot", slot_of(spec)), "message_id")
        .select(*join_keys, "salt")
        .distinct()
    )
    salted_final = final.join(salts.hint("merge"), join_keys)
    drifted = (
        with_salt(emitted, "message_id")
        .join(salted_final.hint("merge"), [*join_keys, "salt"])
        .where("final != emitted")
    )
    return drifted.select(
        "message_id",
        *TRANSACTION_KEY,
        F.col("event_timestamp").alias("window_end"),
        *drift_columns,
    )


def run_differences(
    baseline: DataFrame, redeployed: DataFrame, spec: IndicatorSpec = STANDARD_SPEC
) -> DataFrame:
    """Return the baseline rolling rows 'lost' or 'changed' in the redeployed run, with diffs (redeployed minus baseline)."""
    indicators = F.array(*(F.col(f"`{name}`") for name in spec.rolling_names))
    before = baseline.select(
        "message_id", *TRANSACTION_KEY, "window_end", indicators.alias("before")
    )
    joined = before.join(
        redeployed.select("message_id", indicators.alias("after")), "message_id", "left"
    )
    changed_count = F.size(
        F.array_remove(F.zip_with("before", "after", F.equal_null), True)
    )
    diff_columns = (
        (F.col("after")[index] - F.col("before")[index])
        .cast(AMOUNT_SUM_TYPE)
        .alias(f"{name}_diff")
        for index, name in enumerate(spec.rolling_names)
    )
    return joined.where("NOT before <=> after").select(
        *before.columns[:-1],
        F.when(F.isnull("after"), "lost").otherwise("changed").alias("change_kind"),
        F.when(F.isnotnull("after"), changed_count).alias("changed_indicators"),
        *diff_columns,
    )


def float_drift(archive: DataFrame) -> DataFrame:
    """Measure precision loss per load date by comparing the archive's float32 amounts with the exact ones in its JSON."""
    float_amounts = archive.select(
        F.col("transaction_amount").alias("narrowed"), "raw_json", "dt"
    )
    records = parse_records(
        float_amounts.where(F.abs(F.col("narrowed").cast("double")) < 1e16), "raw_json"
    )
    exact = F.col("transaction_amount")
    stored = float_to_amount(F.col("narrowed"))
    return (
        records.where(exact.isNotNull())
        .groupBy("dt")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(exact != stored).alias("wrong_rows"),
            F.try_sum(exact).alias("exact_sum"),
            F.try_sum(stored).alias("stored_sum"),
            F.max(F.abs(exact - stored)).cast(AMOUNT_SUM_TYPE).alias("max_abs_error"),
        )
    )


def id_reuse(transactions: DataFrame) -> DataFrame:
    """Classify each user's duplicate transaction ids as 'repeat', 'correction' or 'other_time' (event times differ)."""
    versions = transactions.groupBy(*TRANSACTION_KEY, *VERSION_VALUES).agg(
        F.count("*").alias("copies")
    )
    key_stats = versions.groupBy(*TRANSACTION_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        (F.max("transaction_amount") - F.min("transaction_amount"))
        .cast(AMOUNT_SUM_TYPE)
        .alias("amount_spread"),
    )
    reuse_kind = (
        F.when(F.col("version_count") == 1, "repeat")
        .when(F.col("first_event") == F.col("last_event"), "correction")
        .otherwise("other_time")
    )
    return key_stats.where("row_count > 1").select(
        *TRANSACTION_KEY, reuse_kind.alias("reuse_kind"), *key_stats.columns[2:]
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types seen per arrival date, and whether they match the declared schema."""
    decoded = messages.select(
        "arrival_time",
        with_pushdown_barrier(decode_utf8(F.col("payload")).alias("text")),
    )
    records = decoded.where(is_json_object(F.col("text")))
    members = F.from_json(blank_strings(F.col("text")), "map<string,string>")
    parsed = records.select(
        "arrival_time", with_pushdown_barrier(members.alias("members"))
    )
    # The parsed map retains duplicate keys; use the last occurrence of each.
    keys = F.map_keys("members")
    values = F.map_values("members")

    def get_last_entry(key: Column) -> Column:
        position_from_end = F.array_position(F.reverse(keys), key).cast("int")
        return F.struct(
            key.alias("key"), F.element_at(values, -position_from_end).alias("value")
        )

    deduplicated = F.transform(F.array_distinct(keys), get_last_entry)
    entries = F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), F.map_entries("members")
    ).otherwise(deduplicated)
    fields = parsed.select("arrival_time", F.inline(entries)).groupBy(
        F.col("arrival_time").cast("date").alias("arrival_date"),
        F.col("key").alias("field_name"),
        json_kind(F.col("value")).alias("json_kind"),
    )
    declared_types = F.map_from_arrays(
        F.lit(list(WIRE_FIELDS)), F.lit(list(WIRE_FIELDS.values()))
    )
    return fields.agg(
        F.count("*").alias("message_count"), F.min("arrival_time").alias("first_seen")
    ).withColumn(
        "as_declared",
        F.try_element_at(declared_types, "field_name").eqNullSafe(F.col("json_kind")),
    )


def _union_with_source_flag(history: DataFrame, archive: DataFrame) -> DataFrame:
    columns = (*TRANSACTION_KEY, *VERSION_VALUES)
    from_history = history.select(*columns, F.lit(True).alias("in_history"))
    return from_history.unionByName(
        archive.select(*columns, F.lit(False).alias("in_history"))
    )
