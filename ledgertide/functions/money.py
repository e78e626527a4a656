"""Exact arithmetic on monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_SUM_TYPE = "decimal(28,2)"
# To sum cents as 64-bit integers without overflow, split them into two limbs: `high * LIMB_BASE + low`.
LIMB_BASE = 10**9

_CENT = Decimal("0.01")
_HALF_CENT = Decimal("0.005")
# Sums up to this limit fit in 64 bits when counted in half cents. Any single amount is below it.
_SMALL_SUM_LIMIT = 2 * 10**16


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return cents * F.lit(_CENT)


def to_limbs(cents: Column) -> tuple[Column, Column]:
    return _quotient(cents, F.lit(LIMB_BASE)), cents % LIMB_BASE


def from_limbs(high: Column, low: Column) -> Column:
    return from_cents(_limbs_to_decimal_cents(high, low))


def limbs_to_cents(high: Column, low: Column) -> Column:
    """Combine the limbs into integer cents, or return null if the value is far outside the range of an amount."""
    carry, remainder = to_limbs(low)
    return F.when(
        F.abs(high + carry) < _SMALL_SUM_LIMIT * 100 // LIMB_BASE,
        (high + carry) * LIMB_BASE + remainder,
    )


def fill_zero_and_cast(amount: Column, data_type: str = AMOUNT_SUM_TYPE) -> Column:
    """Replace null with zero and cast to `data_type`, returning null on overflow."""
    return F.coalesce(amount, F.lit(0)).try_cast(data_type)


def average(total: Column, count: Column) -> Column:
    """Return `total / count` rounded once to cents, half away from zero, or null if `count` is 0.

    The built-in `avg` rounds to six decimals first, and that double rounding puts some large groups off by a cent.
    """
    return F.when(
        count > 0,
        _average(
            F.when(F.abs(total) < _SMALL_SUM_LIMIT, to_cents(total)), total * 100, count
        ),
    )


def average_of_limbs(high: Column, low: Column, count: Column) -> Column:
    """Compute `average` for a sum stored as limbs. `count` must be positive."""
    return _average(
        limbs_to_cents(high, low), _limbs_to_decimal_cents(high, low), count
    )


def float_to_amount(value: Column) -> Column:
    """Round the exact binary value of a 32-bit float below 1e16 to cents.

    A cast would round the float's shortest decimal representation instead. A double represents the
    float times 100 exactly.
    """
    cents = value.cast("double") * 100
    return from_cents(
        (F.signum(cents) * F.floor(F.abs(cents) + 0.5)).cast("bigint")
    ).cast(AMOUNT_TYPE)


def _average(bigint_cents: Column, decimal_cents: Column, count: Column) -> Column:
    """Truncate the average to half cents, then round. Use slow decimal division only if `bigint_cents` is null."""
    half_cents = F.coalesce(
        _quotient(bigint_cents * 2, count), _quotient(decimal_cents * 2, count)
    )
    return (half_cents * F.lit(_HALF_CENT)).cast(AMOUNT_TYPE)


def _limbs_to_decimal_cents(high: Column, low: Column) -> Column:
    return high.cast("decimal(19,0)") * LIMB_BASE + low


def _quotient(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
