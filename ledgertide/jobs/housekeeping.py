"""Maintenance jobs for the long-running streaming sinks: the CSV history and the archive."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.times import DAY, format_partition_date
from ledgertide.operators.records import parse_with_aliases
from ledgertide.sources.append_table import WHOLE, AppendTable
from ledgertide.sources.folders import Location
from ledgertide.sources.layouts import (
    HISTORY,
    REJECTED_MESSAGES,
    Layout,
    partition_value,
)
from ledgertide.sources.versioned_table import VersionedTable

_REPLAY_LAYOUT = Layout(f"message_id bigint, outcome string, {HISTORY.columns}")


def tidy_store(
    store: AppendTable, today: date, cold: AppendTable | None = None, keep_days: int = 2
) -> None:
    """Move partitions older than `keep_days` to `cold`, if given, and compact the remaining ones before `today`.

    Row contents are unchanged, and other partitions are not touched. Safe to interrupt at any point.
    It must run as the store's only writer: between micro-batches, or while the stream is stopped.
    """
    store.recover()
    if cold is not None:
        _move_to_cold_storage(store, cold, today - keep_days * DAY)
    if closed_partitions := _partitions_before(
        store.partitions(rewritten=False), today
    ):
        store.replace(
            store.read(closed_partitions).hint("rebalance", "dt"), closed_partitions
        )


def replay_quarantine(
    quarantine: Location,
    history: Location,
    report: Location,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Reparse dead-letter records using field `aliases`, and move those that are now valid to the history.

    Returns a report of each record's fields and `outcome`. The report is committed first and drives the updates
    to both tables, so a later run can complete an interrupted replay before starting its own.
    """
    dead_letters = AppendTable(quarantine, REJECTED_MESSAGES)
    history_table = AppendTable(history, HISTORY)
    report_table = VersionedTable(report, _REPLAY_LAYOUT)

    def apply_report() -> None:
        recovered = report_table.read().where("outcome = 'recovered'")
        token = f"{report}-{report_table.commit().version}"
        if not recovered.isEmpty():
            history_table.append(recovered, token)
            dead_letters.replace(
                dead_letters.read().join(recovered, "message_id", "left_anti"),
                [WHOLE],
                token,
            )

    dead_letters.recover()
    apply_report()
    is_valid = F.isnull("reason")
    outcome_columns = {
        "outcome": F.when(is_valid, "recovered").otherwise("rejected"),
        "dt": F.when(is_valid, format_partition_date(F.col("arrival_time"))),
    }
    report_table.replace(
        parse_with_aliases(dead_letters.read().drop("reason"), aliases).withColumns(
            outcome_columns
        )
    )
    apply_report()
    return report_table.read()


def _move_to_cold_storage(store: AppendTable, cold: AppendTable, cutoff: date) -> None:
    """Move partitions before `cutoff` to `cold`, dropping them from `store` only once the cold commit records them."""

    def drop_moved_partitions() -> None:
        if moved := cold.notes.get(store.location.uri):
            store.drop(**moved)

    cold.recover()
    drop_moved_partitions()
    if expired := _partitions_before(store.partitions(), cutoff):
        commit_notes = {
            store.location.uri: {"partitions": expired, "through": store.version}
        }
        cold.append(store.read(expired).hint("rebalance", "dt"), notes=commit_notes)
        drop_moved_partitions()


def _partitions_before(partitions: list[str], cutoff: date) -> list[str]:
    return [name for name in partitions if (partition_value(name) or "") < str(cutoff)]
