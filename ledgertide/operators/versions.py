"""Last-write-wins deduplication: keep the latest version of each transaction.

Transactions are keyed by both user ID and transaction ID, since producers reset their counters. The
latest version is selected by aggregation rather than ranking, so duplicates are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.operators.records import ARRIVAL_ORDER, filter_valid, parse_archive

TRANSACTION_KEY = ("user_id", "transaction_id")
VERSION_VALUES = (
    "event_timestamp",
    "transaction_amount",
    "transaction_type",
    "dep_or_withdraw",
)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the greatest row per key by `order_by` (nulls lowest), along with any `extra_aggs`."""
    # This is a sort-based aggregation, which is fastest with the highest-cardinality key first.
    aggregated = df.groupBy(*reversed(keys)).agg(
        F.max(F.struct(*order_by)).alias("winner"), *extra_aggs
    )
    return aggregated.select(*keys, "winner.*", *aggregated.columns[len(keys) + 1 :])


def latest_stored(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest version of each valid transaction by load date, breaking ties by its values."""
    return greatest_per_key(
        filter_valid(history), TRANSACTION_KEY, ("dt", *VERSION_VALUES), *extra_aggs
    )


def latest_archived_versions(archive: DataFrame) -> DataFrame:
    """Return the latest version of each valid archive record by load date, breaking ties by its raw JSON."""
    records = filter_valid(parse_archive(archive))
    return greatest_per_key(
        records, TRANSACTION_KEY, ("dt", "raw_json", *VERSION_VALUES)
    ).drop("raw_json")


def latest_message_versions(messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate valid `messages`, keeping the last to arrive for each transaction."""
    return greatest_per_key(
        messages, TRANSACTION_KEY, (*ARRIVAL_ORDER, *VERSION_VALUES), *extra_aggs
    )
