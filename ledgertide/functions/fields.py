"""Strict parsers for record fields. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgertide.functions.money import AMOUNT_TYPE

# Spark's casts are more lenient than these patterns (fractions in ids, dates without a time, zone offsets).
_ID_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PLAIN_AMOUNT_PATTERN = r"\A-?[0-9]{1,7}(\.[0-9]{1,2})?\z"
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
EVENT_TIME_PATTERN = (
    r"(?:19[7-9][0-9]|[2-9][0-9]{3})-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
)


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces."""
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def parse_amount(text: Column, raw_text: Column | None = None) -> Column:
    """Parse a decimal amount and round it to cents, half away from zero.

    If `text` was round-tripped through a double, pass the original literal as `raw_text`. It is only
    evaluated for the few numbers where precision loss could have changed the cents.
    """
    exact_text = text if raw_text is None else raw_text
    magnitude = F.abs(text.try_cast("double"))
    # Short-circuit extreme exponents by magnitude, since rescaling them as decimals can take minutes.
    fallback = F.when(magnitude < 1e-3, F.lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e17, exact_text.try_cast(AMOUNT_TYPE)
    )
    return F.when(text.rlike(_PLAIN_AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE)).when(
        text.rlike(_NUMBER_PATTERN), fallback
    )


def parse_event_time(text: Column) -> Column:
    """Parse a valid UTC timestamp from 1970 onwards, formatted exactly as `yyyy-MM-dd HH:mm:ss`."""
    return F.when(
        text.rlike(rf"\A{EVENT_TIME_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )
