"""Map a generic event feed to the transaction schema, so that the same indicators apply to it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.evaluation import with_pushdown_barrier
from ledgertide.functions.json_text import blank_strings, is_json_object
from ledgertide.functions.money import AMOUNT_TYPE

# Maps event types to transaction types. Unmapped events get a null transaction type.
EVENT_TYPES = {"click": "atm", "view": "check"}


def events_as_transactions(
    events: DataFrame, type_mapping: Mapping[str, str] = EVENT_TYPES
) -> DataFrame:
    """Convert events using `type_mapping`; the direction is 'dep' if `props` has an even integer `k`, else 'credit'."""
    props = F.col("props")
    k = F.from_json(blank_strings(props), "k string")["k"]
    is_deposit = is_json_object(props) & k.rlike(r"\A-?[0-9]*[02468]\z")
    type_lookup = F.map_from_arrays(
        F.lit(list(type_mapping)), F.lit(list(type_mapping.values()))
    )
    return events.select(
        "user_id",
        F.col("event_id").alias("transaction_id"),
        F.col("value").try_cast(AMOUNT_TYPE).alias("transaction_amount"),
        F.col("ts").alias("event_timestamp"),
        with_pushdown_barrier(
            F.try_element_at(type_lookup, "event_type").alias("transaction_type"),
            F.when(is_deposit, "dep").otherwise("credit").alias("dep_or_withdraw"),
        ),
    )
