"""Parquet input tables: recorded topic messages and exports of the two jobs' stores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgertide.sources.layouts import ARCHIVE, HISTORY, MESSAGES

SCHEMAS = {
    "txn_messages": MESSAGES.columns,
    "txn_history": HISTORY.columns,
    "txn_archive": ARCHIVE.columns,
    "history_files": "file_path string, file_text string",
    "batch_runs": "batch_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz",
    "indicator_settings": (
        "setting_name string, window_days int, transaction_types array<string>, "
        "direction_types array<string>, watermark_minutes int, state_ttl_days int"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


@dataclass(frozen=True)
class Tables:
    """Reads `<folder>/<name>.parquet` with the declared schema."""

    spark: SparkSession
    folder: str

    def messages(self) -> DataFrame:
        return self._read("txn_messages")

    def history(self) -> DataFrame:
        return self._read("txn_history")

    def archive(self) -> DataFrame:
        return self._read("txn_archive")

    def history_files(self) -> DataFrame:
        return self._read("history_files")

    def batch_runs(self) -> DataFrame:
        return self._read("batch_runs")

    def settings(self) -> DataFrame:
        return self._read("indicator_settings")

    def events(self) -> DataFrame:
        return self._read("events")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
