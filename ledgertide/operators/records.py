"""Parsing of message bytes, JSON text and stored rows into typed transactions, and serialization to the wire format."""

from collections.abc import Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.evaluation import with_pushdown_barrier
from ledgertide.functions.fields import (
    EVENT_TIME_PATTERN,
    parse_amount,
    parse_event_time,
    parse_id,
)
from ledgertide.functions.json_text import (
    match_json_object,
    quote_numbers,
    parse_json_object,
    unquote_numbers,
    decode_utf8,
)
from ledgertide.functions.money import AMOUNT_TYPE
from ledgertide.functions.times import instant

# Wire-format fields and their JSON types, in serialization order.
WIRE_FIELDS = {
    "user_id": "number",
    "transaction_amount": "number",
    "dep_or_withdraw": "string",
    "timestamp_str": "string",
    "transaction_id": "number",
    "transaction_type": "string",
}
# The same fields in the column order of the stored history.
STORED_FIELDS = (
    "transaction_amount",
    "timestamp_str",
    "user_id",
    "transaction_id",
    "transaction_type",
    "dep_or_withdraw",
)
ARRIVAL_ORDER = ("arrival_time", "message_id")

# Nearly all records take the fast path: they contain only the wire fields, in a format that is safe to cast directly.
_INTEGER = r"-?(?:0|[1-9][0-9]{0,18}+)"
_WORD = r'"(\w*+)"'
_FAST_PATH_PATTERNS = {
    "user_id": f"({_INTEGER})",
    "transaction_amount": rf"({_INTEGER}(?:\.[0-9]{{1,18}}+)?)",
    "dep_or_withdraw": _WORD,
    "timestamp_str": f'"({EVENT_TIME_PATTERN})"',
    "transaction_id": f"({_INTEGER})",
    "transaction_type": _WORD,
}

# Matches a number that the JSON parser converted to a string, or the start of an array or object that may contain one.
_PARSED_NUMBER_PATTERN = r'\A(-?[0-9]++(\.[0-9E-]++)?|"-?Infinity")\z|\A[\[{]'

# Required transaction fields and their rejection reasons. The first missing field determines the reason.
_REQUIRED_FIELD_REASONS = {
    "user_id": "bad_user_id",
    "transaction_id": "bad_transaction_id",
    "transaction_amount": "bad_amount",
    "event_timestamp": "bad_time",
}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the typed fields of each `payload`; see `parse_records`."""
    return parse_records(messages, "payload")


def parse_archive(archive: DataFrame) -> DataFrame:
    """Parse archived records from `raw_json`. The archive's typed columns have lost cent precision and are ignored."""
    return parse_records(archive.select("raw_json", "dt"), "raw_json")


def parse_records(df: DataFrame, source: str) -> DataFrame:
    """Parse the JSON text or bytes in the `source` column of a batch or streaming DataFrame. Malformed rows never raise.

    Adds the six wire fields, `event_timestamp`, `amount_text` (the amount before rounding) and `reason`,
    which holds the rejection reason, or null for a valid transaction.
    """
    for step in _parsing_steps(source):
        df = df.select("*", step)
    return df.drop("plain", "parsed")


def parse_with_aliases(messages: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Parse like `parse_messages`, falling back to the JSON key given in `aliases` when a field parses as null."""
    if unknown := set(aliases) - set(WIRE_FIELDS):
        raise ValueError(f"not fields of a record: {sorted(unknown)}")
    aliased_fields = _read_members(
        F.col("payload"), {name: aliases.get(name, name) for name in WIRE_FIELDS}
    )
    parsed = parse_messages(messages).select(
        "*", with_pushdown_barrier(aliased_fields.alias("aliased"))
    )
    coalesced = parsed.withColumns(
        {
            name: F.coalesce(name, f"aliased.{name}")
            for name in (*WIRE_FIELDS, "event_timestamp")
        }
    )
    reason = F.when(F.isnull("aliased"), F.col("reason")).otherwise(rejection_reason())
    return coalesced.withColumn("reason", reason).drop("aliased", "amount_text")


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return the parsed messages that contain a valid transaction, without the raw payload."""
    return filter_valid(parse_messages(messages)).drop(
        "payload", "amount_text", "reason"
    )


def parse_text_fields(df: DataFrame) -> DataFrame:
    """Parse the fields of history rows that were read as strings, for example from CSV."""
    typed_columns = with_pushdown_barrier(
        parse_amount(F.col("transaction_amount")).alias("typed_amount"),
        parse_id(F.col("user_id")).alias("typed_user_id"),
        parse_id(F.col("transaction_id")).alias("typed_transaction_id"),
    )
    renames = {
        "typed_amount": "transaction_amount",
        "typed_user_id": "user_id",
        "typed_transaction_id": "transaction_id",
    }
    parsed = (
        df.select("*", typed_columns)
        .drop(*renames.values())
        .withColumnsRenamed(renames)
    )
    return with_event_time(parsed.select(*df.columns))


def with_event_time(history: DataFrame) -> DataFrame:
    """Recompute `event_timestamp` from `timestamp_str`, because the stored value can be stale."""
    event_time = with_pushdown_barrier(
        parse_event_time(F.col("timestamp_str")).alias("event_timestamp")
    )
    return (
        history.drop("event_timestamp").select("*", event_time).select(*history.columns)
    )


def rejection_reason(*required: str) -> Column:
    """Return the rejection reason for a typed row, or null if it is valid. Checks all required fields by default."""
    return F.coalesce(
        *(
            F.when(F.isnull(name), _REQUIRED_FIELD_REASONS[name])
            for name in required or _REQUIRED_FIELD_REASONS
        )
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null user id, transaction id, amount and event time."""
    return df.where(
        " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_FIELD_REASONS)
    )


def filter_rejected(df: DataFrame, *required: str) -> DataFrame:
    """Return the rows that are missing a required value, each with its rejection `reason`."""
    return df.withColumn("reason", rejection_reason(*required)).where(
        "reason IS NOT NULL"
    )


def filter_to_window(
    transactions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the rows with a user id and an event time between `start` and `end`, inclusive."""
    filtered = transactions.where(
        F.isnotnull("user_id")
        & F.col("event_timestamp").between(instant(start), instant(end))
    )
    if "timestamp_str" in filtered.columns:
        # The string sorts chronologically, and a predicate on it is pushed down to the file scan.
        return filtered.where(
            F.col("timestamp_str").between(
                *(t.isoformat(" ", "seconds") for t in (start, end))
            )
        )
    return filtered


def wire_payload() -> Column:
    """Serialize a typed transaction to the JSON payload that a producer would publish."""
    return F.to_json(F.struct(*WIRE_FIELDS), {"ignoreNullFields": "false"})


@cache
def _parsing_steps(source: str) -> tuple[Column, ...]:
    """Build the columns to add, in order. Only records that miss the fast path go through the JSON parser."""
    payload = F.col(source)
    fast_path_fields = {
        name: F.col("plain")[position]
        for position, name in enumerate(_FAST_PATH_PATTERNS)
    }
    is_fast_path = fast_path_fields["user_id"] != ""
    parsed = _read_members(payload, {name: name for name in WIRE_FIELDS})
    reason = (
        F.when(payload.isNull() | (F.octet_length(payload) == 0), "no_payload")
        .when(~is_fast_path & F.isnull("parsed"), "not_a_record")
        .otherwise(rejection_reason())
    )
    return (
        with_pushdown_barrier(
            match_json_object(payload.cast("string"), _FAST_PATH_PATTERNS).alias(
                "plain"
            )
        ),
        with_pushdown_barrier(F.when(~is_fast_path, parsed).alias("parsed")),
        F.inline(
            F.array(
                F.when(is_fast_path, _cast_fields(fast_path_fields)).otherwise(
                    F.col("parsed")
                )
            )
        ),
        reason.alias("reason"),
    )


def _cast_fields(text_fields: Mapping[str, Column]) -> Column:
    return _fields_struct(
        text_fields,
        transaction_amount=text_fields["transaction_amount"].try_cast(AMOUNT_TYPE),
        user_id=text_fields["user_id"].try_cast("bigint"),
        transaction_id=text_fields["transaction_id"].try_cast("bigint"),
        event_timestamp=text_fields["timestamp_str"].try_cast("timestamp_ntz"),
    )


def _read_members(payload: Column, json_keys: Mapping[str, str]) -> Column:
    """Parse each field from its key in `json_keys` into a typed struct; null if the payload is not a JSON object."""
    schema = ", ".join(
        f"`{key.replace('`', '``')}`: string"
        for key in dict.fromkeys(json_keys.values())
    )
    text = payload.cast("string")
    quoted = F.from_json(quote_numbers(text), f"struct<{schema}>")
    verbatim = {
        name: unquote_numbers(quoted[key], text) for name, key in json_keys.items()
    }

    def extract_fields(record: Column) -> Column:
        return _checked_fields(
            {name: record[key] for name, key in json_keys.items()}, verbatim
        )

    return parse_json_object(decode_utf8(payload), schema, extract_fields)


def _checked_fields(
    parsed: Mapping[str, Column], verbatim: Mapping[str, Column]
) -> Column:
    """Validate the parsed fields and convert them to a typed struct.

    The JSON parser round-trips numbers through doubles. `verbatim` preserves their original digits
    and is evaluated only where needed.
    """
    text_fields = dict(parsed)
    verbatim_amount = verbatim["transaction_amount"]
    for name in (
        name for name, json_type in WIRE_FIELDS.items() if json_type == "string"
    ):
        text_fields[name] = F.when(
            parsed[name].rlike(_PARSED_NUMBER_PATTERN), verbatim[name]
        ).otherwise(parsed[name])
    return _fields_struct(
        text_fields,
        transaction_amount=parse_amount(
            text_fields["transaction_amount"], verbatim_amount
        ),
        user_id=parse_id(text_fields["user_id"]),
        transaction_id=parse_id(text_fields["transaction_id"]),
        event_timestamp=parse_event_time(text_fields["timestamp_str"]),
    )


def _fields_struct(text_fields: Mapping[str, Column], **typed_fields: Column) -> Column:
    values = {
        **{name: text_fields[name] for name in STORED_FIELDS},
        **typed_fields,
        "amount_text": text_fields["transaction_amount"],
    }
    return F.struct(*(value.alias(name) for name, value in values.items()))
