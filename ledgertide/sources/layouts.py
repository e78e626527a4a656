"""Table storage layouts: schema, file format and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from ledgertide.functions.totals import indicator_schema
from ledgertide.settings import IndicatorSpec
from ledgertide.sources.folders import Location

# Multi-line and gzip files cannot be split across tasks, so cap their size.
_FILE_SIZE_OPTIONS = {"maxRecordsPerFile": "500000"}
# Preserve surrounding whitespace and embedded line breaks in values.
HEADERLESS_CSV = {
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_FILE_SIZE_OPTIONS,
}
CSV_WITH_HEADER = {**HEADERLESS_CSV, "header": "true"}
# Gzip is widely supported, and even its fastest level compresses this repetitive text well.
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """A table's DDL schema (including the partition column), file format, options and partitioning."""

    columns: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def with_columns(self, extra_columns: str) -> "Layout":
        return replace(self, columns=f"{self.columns}, {extra_columns}")

    def compressed(self) -> "Layout":
        """Return a copy that compresses new files. Readers support a mix of compressed and uncompressed files."""
        codec_options = (
            {"compression": "zstd"}
            if self.format == "parquet"
            else _FAST_GZIP | _FILE_SIZE_OPTIONS
        )
        return replace(self, options={**codec_options, **self.options})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of `df` by name to match the schema."""
        return df.to(self.schema)

    def empty(self, spark: SparkSession) -> DataFrame:
        # limit(0) lets Catalyst prune the DataFrame from plans instead of running Python tasks for it.
        return spark.createDataFrame([], self.schema).limit(0)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format(self.format).schema(self.columns).options(**self.options)
        )

    def write(self, df: DataFrame, folder: Location) -> None:
        """Write `df` to a new directory, with a `_SUCCESS` marker on completion."""
        self.conform(df).write.save(
            folder.uri, self.format, partitionBy=self.partition_by, **self.options
        )


TRANSACTION_COLUMNS = (
    "transaction_amount decimal(18,2), timestamp_str string, user_id bigint, transaction_id bigint, "
    "transaction_type string, dep_or_withdraw string, event_timestamp timestamp_ntz"
)
HISTORY_FIELDS_AS_TEXT = (
    "transaction_amount string, timestamp_str string, user_id string, transaction_id string, "
    "transaction_type string, dep_or_withdraw string, event_timestamp string"
)
VERSION_COLUMNS = (
    "user_id bigint, transaction_id bigint, transaction_amount decimal(18,2), "
    "transaction_type string, dep_or_withdraw string, event_timestamp timestamp_ntz"
)
POSITION_COLUMNS = "message_id bigint, topic_partition int, partition_offset bigint, arrival_time timestamp_ntz"
WINDOW_COLUMNS = "window_start timestamp_ntz, window_end timestamp_ntz"

MESSAGES = Layout(f"{POSITION_COLUMNS}, payload binary")
REJECTED_MESSAGES = MESSAGES.with_columns("reason string")

# Stores for the snapshot job (HISTORY) and the rolling job (ARCHIVE). In both, `dt` is the load date.
# HISTORY escapes quotes with a backslash, which is Spark's default; ARCHIVE doubles them.
HISTORY = Layout(
    f"{TRANSACTION_COLUMNS}, dt string",
    "csv",
    {**CSV_WITH_HEADER, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"},
    partition_by="dt",
)
ARCHIVE = Layout(
    "user_id bigint, transaction_amount float, dep_or_withdraw string, timestamp_str string, "
    "transaction_id bigint, transaction_type string, raw_json string, dt string",
    "csv",
    {**HEADERLESS_CSV, "escape": '"', "charToEscapeQuoteEscaping": '"'},
    partition_by="dt",
)
COLUMNAR_HISTORY = Layout(HISTORY.columns, partition_by="dt")
REJECTED_HISTORY = Layout(f"{HISTORY.columns}, reason string")
REJECTED_LINES = Layout(
    f"{HISTORY.columns}, file_path string, fields array<string>, reason string"
)
REJECTED_ARCHIVE = Layout("raw_json string, dt string, reason string")


def partition_value(folder: str) -> str | None:
    """Parse the partition value from a path ending in `column=value`."""
    value = unquote(folder.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value


def snapshot_layout(
    spec: IndicatorSpec, time_columns: str = WINDOW_COLUMNS, file_format: str = "csv"
) -> Layout:
    """Return the snapshot layout, partitioned by the date of `window_end`."""
    columns = f"user_id bigint, {time_columns}, {indicator_schema(spec.snapshot_names)}, dt string"
    return Layout(
        columns,
        file_format,
        {"header": "true"} if file_format == "csv" else {},
        partition_by="dt",
    )


def streamed_snapshot_layout(spec: IndicatorSpec) -> Layout:
    return snapshot_layout(
        spec, f"{WINDOW_COLUMNS}, processing_time timestamp_ntz"
    ).compressed()


def streamed_rolling_layout(spec: IndicatorSpec) -> Layout:
    """Return the headerless CSV layout for rolling indicators, with one row per message."""
    id_columns = (
        "message_id bigint, run_number int, user_id bigint, transaction_id bigint"
    )
    return Layout(
        f"{id_columns}, {WINDOW_COLUMNS}, {indicator_schema(spec.rolling_names)}", "csv"
    ).compressed()


def rolling_layout(spec: IndicatorSpec) -> Layout:
    """Return the layout for rolling indicators, with one row per transaction."""
    return Layout(
        f"user_id bigint, transaction_id bigint, {WINDOW_COLUMNS}, {indicator_schema(spec.rolling_names)}"
    )
