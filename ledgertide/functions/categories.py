"""Match a transaction's type and direction against the configured categories."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgertide.settings import IndicatorSpec

CATEGORY_COLUMNS = ("transaction_type", "dep_or_withdraw")
UNLISTED_SLOT = -1


def is_listed_category(spec: IndicatorSpec) -> Column:
    """Check whether the row's type and direction exactly match a category in `spec`. Nulls never match."""
    return F.col("transaction_type").isin(*spec.types) & F.col("dep_or_withdraw").isin(
        *spec.directions
    )


@cache
def slot_of(spec: IndicatorSpec) -> Column:
    """Return the index of the row's category in `spec.categories`, or `UNLISTED_SLOT` if there is no match."""
    matches = [
        F.when(
            (F.col("transaction_type") == txn_type)
            & (F.col("dep_or_withdraw") == direction),
            slot,
        )
        for slot, (txn_type, direction) in enumerate(spec.categories)
    ]
    return F.coalesce(*matches, F.lit(UNLISTED_SLOT))
