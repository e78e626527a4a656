"""CSV readers for the job-managed history store and for raw history files that may be malformed."""

import posixpath
import re
from collections.abc import Iterable, Iterator
from functools import cache
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.operators.skew import join_lookup
from ledgertide.session import default_settings, run_concurrently
from ledgertide.sources.append_table import AppendTable
from ledgertide.sources.folders import Location, materialize, percent_decode
from ledgertide.sources.layouts import HISTORY, HISTORY_FIELDS_AS_TEXT, Layout

WHOLE_FILE_BYTES = 1 << 20

# Marker files and incomplete copies have a path segment that starts with an underscore or a dot.
_HIDDEN_PATH_PATTERN = r"(\A|/)[_.]"
_TASKS_PER_CORE = 2
_NON_BLANK_PATTERN = r"[^\x00-\x20]"
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
# By default, Spark fetches block locations for each file and starts a task for every 32 files, however small.
_SMALL_FILE_SETTINGS = {
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.files.openCostInBytes": "64k",
}


def read_history_text(location: Location) -> DataFrame:
    """Read the history store with all fields as strings, for strict parsing by `records.parse_text_fields`."""
    layout = Layout(
        f"{HISTORY_FIELDS_AS_TEXT}, dt string",
        HISTORY.format,
        HISTORY.options,
        HISTORY.partition_by,
    )
    return AppendTable(location, layout).read()


def read_csv_files(folder: Location) -> DataFrame:
    """Read data rows from all plain CSV files under `folder` as strings, adding `dt` and the relative `file_path`.

    Fields are mapped by position. Each LF- or CRLF-delimited line is one record, so an unmatched quote cannot
    affect later lines and large files can be split across tasks. The first non-blank line is the header.
    Files up to `WHOLE_FILE_BYTES` are read whole, which avoids a shuffle to find their headers.
    """
    spark = folder.spark
    by_line = (F.col("_metadata.file_size") > WHOLE_FILE_BYTES) | F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_FILE_PATTERN)
    with default_settings(spark, _SMALL_FILE_SETTINGS):
        files_df = spark.read.load(folder.uri, "binaryFile", recursiveFileLookup=True)
        bundle_columns = _relative_path(folder).alias("file_path"), F.col(
            "content"
        ).cast("string").alias("file_text")
        bundle_df, by_line_count = run_concurrently(
            spark,
            lambda: materialize(files_df.where(~by_line).select(*bundle_columns)),
            files_df.where(by_line).count,
        )
    return (
        read_bundle(bundle_df).union(_read_by_line(folder, by_line))
        if by_line_count
        else read_bundle(bundle_df)
    )


def _read_by_line(folder: Location, file_filter: Column) -> DataFrame:
    """Like `read_csv_files`, but read the files matching `file_filter` line by line, so they can be any size."""
    text_df = folder.spark.read.text(
        folder.uri, lineSep="\n", recursiveFileLookup=True
    ).where(file_filter)
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    lines_df = materialize(
        text_df.select(
            "value",
            position,
            "_metadata.file_size",
            _relative_path(folder).alias("file_path"),
        )
    )

    # The reader strips the byte order mark and any trailing newline. Infer both from the file size.
    size_diff = F.max("file_size") - F.sum(F.octet_length("value") + 1)
    first_non_blank = F.min(
        F.when(F.col("value").rlike(_NON_BLANK_PATTERN), F.col("place"))
    )
    files_df = lines_df.groupBy("file_path").agg(
        F.when(size_diff.isin(2, 3), F.min("place"))
        .otherwise(first_non_blank)
        .alias("header"),
        F.when(size_diff.isin(-1, 2), F.max("place")).alias("unbroken"),
    )
    data_df = (
        join_lookup(lines_df, files_df, ["file_path"])
        .where("place > header")
        .where(F.col("value").rlike(_NON_BLANK_PATTERN))
    )
    line = F.when(F.col("place") == F.col("unbroken"), F.col("value")).otherwise(
        F.regexp_replace("value", r"\r\z", "")
    )
    return _parse_csv_lines(_filter_data_files(data_df), line)


def read_bundle(bundle_df: DataFrame) -> DataFrame:
    """Like `read_csv_files`, but read from a DataFrame with one (`file_path`, `file_text`) row per file."""
    non_blank_lines = F.filter(
        F.split("file_text", r"\r?\n"), lambda line: line.rlike(_NON_BLANK_PATTERN)
    )
    lines_df = _filter_data_files(bundle_df).select(
        "dt", "file_path", F.posexplode(non_blank_lines).alias("number", "line")
    )
    return _parse_csv_lines(lines_df.where("number > 0"), F.col("line"))


def unpack_bundle(bundle_df: DataFrame, folder: Location) -> None:
    """Write each `file_text` to its `file_path` under a new directory, using the executors.

    Special file system characters are percent-encoded, as are extensions that would make Spark
    skip or decompress a file. Paths cannot escape the target directory.
    """
    if folder.exists():
        raise FileExistsError(folder.uri)
    folder.make_folder()
    uri = quote(folder.uri, safe=":/@")

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        make_folder = cache(filesystem.create_dir)
        for batch in batches:
            for file in batch.to_pylist():
                escaped_path = re.sub(
                    r"(?<=[^/])\.(?!csv$)", "%2E", quote(file["file_path"], safe="/=")
                )
                path = posixpath.normpath(f"{root}/{escaped_path}")
                make_folder(posixpath.dirname(path))
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(file["file_text"].encode())
            yield batch.select(["file_path"])

    safe_df = bundle_df.where(~F.col("file_path").rlike(r"(\A|/)\.\.?(/|\z)"))
    repartitioned_df = safe_df.repartition(
        _TASKS_PER_CORE * folder.spark.sparkContext.defaultParallelism, "file_path"
    )
    repartitioned_df.mapInArrow(write_files, "file_path string").write.save(
        format="noop", mode="append"
    )


def _parse_csv_lines(lines_df: DataFrame, line: Column) -> DataFrame:
    return lines_df.select(
        F.inline(F.array(F.from_csv(line, HISTORY_FIELDS_AS_TEXT))), "dt", "file_path"
    )


def _filter_data_files(df: DataFrame) -> DataFrame:
    path = F.col("file_path")
    load_date = F.when(
        path.startswith("dt="), F.regexp_extract(path, r"\Adt=([^/]*)", 1)
    )
    return df.where(~path.rlike(_HIDDEN_PATH_PATTERN)).withColumn("dt", load_date)


def _relative_path(folder: Location) -> Column:
    depth = urlsplit(folder.uri).path.rstrip("/").count("/")
    escaped_path = F.regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    # Decode twice: once for the URI encoding and once for escapes in directory and file names.
    return percent_decode(percent_decode(escaped_path))
