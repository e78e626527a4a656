"""Temporary views for querying transactions and indicators with SQL."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgertide.operators.category_reports import window_sources
from ledgertide.operators.snapshot import snapshot
from ledgertide.settings import STANDARD_SPEC, IndicatorSpec
from ledgertide.sources.append_table import AppendTable
from ledgertide.sources.folders import Location
from ledgertide.sources.layouts import ARCHIVE, streamed_rolling_layout

_ROLLING_ROWS_VIEW_SQL = "CREATE OR REPLACE TEMP VIEW rolling_rows AS SELECT * EXCEPT (run_number) FROM rolling_indicators"


def register_views(
    history: DataFrame,
    messages: DataFrame,
    as_of: datetime,
    spec: IndicatorSpec = STANDARD_SPEC,
) -> None:
    """Create the temporary views `history_transactions` and `live_transactions`, plus two derived views.

    `user_indicators` is the snapshot at `as_of` over typed `history` and the valid `messages` that had
    arrived by then, and `window_transactions` contains its input rows.
    """
    spark = history.sparkSession
    history.createOrReplaceTempView("history_transactions")
    messages.createOrReplaceTempView("live_transactions")
    transactions = window_sources(
        spark.table("history_transactions"),
        spark.table("live_transactions"),
        as_of,
        spec,
    )
    transactions.createOrReplaceTempView("window_transactions")
    snapshot(transactions, as_of, spec).createOrReplaceTempView("user_indicators")


class RollingTables:
    """Exposes the rolling job's headerless CSV directories as views, so queries need no paths or schemas.

    The two tables are `transaction_archive` and `rolling_indicators`. `rolling_rows` is a view of the
    latter without the deployment's `run_number`.
    """

    def __init__(
        self,
        archive: Location,
        indicators: Location,
        spec: IndicatorSpec = STANDARD_SPEC,
    ):
        self._spark = archive.spark
        self._tables = {
            "transaction_archive": AppendTable(archive, ARCHIVE),
            "rolling_indicators": AppendTable(
                indicators, streamed_rolling_layout(spec)
            ),
        }
        self.refresh()

    def refresh(self) -> None:
        """Recreate the views to include all committed rows and date partitions, excluding uncommitted batches."""
        for name, table in self._tables.items():
            table.read().createOrReplaceTempView(name)
        self._spark.sql(_ROLLING_ROWS_VIEW_SQL)

    def sql(self, statement: str) -> DataFrame:
        """Refresh the views and run `statement`."""
        self.refresh()
        return self._spark.sql(statement)
