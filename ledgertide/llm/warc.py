"""Read and write web pages as WARC files, with an index for random access to records.

An archive is a directory: `records/` holds the files, and the Parquet table `index/` holds the file,
offset, length, URL and digest of each record. Tasks access the directory through `pyarrow.fs`.
"""

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from ledgertide.llm.batches import split_batches
from ledgertide.llm.groups import (
    join_with_auto_broadcast,
    get_shuffle_partitions,
    with_group_aggregates,
)
from ledgertide.llm.tables import CheckpointStore
from ledgertide.llm.warc_records import decode_record, encode_record
from ledgertide.llm.words import text_or_empty
from ledgertide.operators.skew import join_lookup
from ledgertide.sources.folders import Location

_INDEX_SCHEMA = (
    "page_id bigint, url string, digest string, payload_bytes bigint, refers_to bigint, "
    "offset bigint, length bigint, file string"
)
_RECORD_SCHEMA = "page_id bigint, record_type string, refers_to bigint, payload binary"

# Reading through a gap up to this size is cheaper than issuing another request.
_MAX_GAP_BYTES = 64 << 10
_MAX_READ_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: Location,
    revisit_bytes: int = 1000,
    file_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record for each row of `pages` (page_id, url, html) into a new archive.

    The payload is the UTF-8 html, with null treated as empty. Identical payloads of at least `revisit_bytes`
    are deduplicated: the largest page_id is stored as a response, and the others as revisits of it. Pages
    with a null id are always responses, and duplicate rows each get a record. Other columns are ignored,
    and empty input produces an empty archive. Files roll over once they reach `file_bytes`.

    Only digests are shuffled as long as the revisits are small enough to broadcast. File names include a
    content hash and the index is committed last, so task retries are idempotent.
    """
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.sha1(payload).alias("digest"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        payload.alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with CheckpointStore(pages.sparkSession) as checkpoints:
        digests = checkpoints.store(
            records.select("page_id", "digest", "payload_bytes")
        )
        digests = (
            digests.where(F.col("payload_bytes") >= revisit_bytes)
            .select("page_id", "digest")
            .distinct()
        )
        grouped = with_group_aggregates(
            digests, ["digest"], "page_id", refers_to=F.max("page_id")
        )
        revisits = checkpoints.store(grouped.where("page_id <> refers_to"))
        joined = join_with_auto_broadcast(
            records, revisits, ["page_id", "digest"], "left"
        )
        write_fn = partial(
            _write_files, uri=(folder / "records").uri, date=date, file_bytes=file_bytes
        )
        joined.mapInArrow(write_fn, _INDEX_SCHEMA).write.parquet((folder / "index").uri)


def read_index(folder: Location) -> DataFrame:
    """Return one row per record: page_id, url, digest, payload_bytes, refers_to, offset, length and file."""
    return folder.spark.read.schema(_INDEX_SCHEMA).parquet((folder / "index").uri)


def read_warc(folder: Location, where: Column | str = "true") -> DataFrame:
    """Read the records whose index rows satisfy `where`: page_id, url, record_type, refers_to and payload.

    Revisits are resolved to the payload of their response. The url comes from the index, since the header
    stores it percent-encoded. The read fails if a record is corrupt or does not match its digest.
    """
    index = read_index(folder)
    selected = index.where(where)
    is_response = F.col("refers_to").isNull()
    responses, revisits = (
        _with_record(selected.where(type_filter), folder).select(
            "url", "digest", "payload_bytes", "record.*"
        )
        for type_filter in (is_response, ~is_response)
    )
    locations = index.where(is_response).groupBy(
        F.col("page_id").alias("refers_to"), "digest"
    )
    locations = locations.agg(
        F.min(F.struct("file", "offset", "length")).alias("place")
    )
    joined = join_lookup(
        revisits.drop("payload"), locations, ["refers_to", "digest"]
    ).select("*", "place.*")
    resolved = _with_record(joined.drop("place"), folder).withColumn(
        "payload", F.col("record.payload")
    )
    columns = ("page_id", "url", "record_type", "refers_to", "payload")
    return responses.select(*columns).union(resolved.select(*columns))


def coalesce_read_ranges(entries: list[dict]) -> Iterator[slice]:
    """Group index entries, sorted by file and offset, into slices that each need one bounded range read."""
    start = payload_bytes = 0
    for i, entry in enumerate(entries):
        previous = entries[i - 1]
        if i > start and (
            entry["file"] != previous["file"]
            or entry["offset"] - previous["offset"] - previous["length"]
            > _MAX_GAP_BYTES
            or max(entry["offset"] - entries[start]["offset"], payload_bytes)
            > _MAX_READ_BYTES
        ):
            yield slice(start, i)
            start, payload_bytes = i, 0
        payload_bytes += entry["payload_bytes"]
    if entries:
        yield slice(start, len(entries))


def _with_record(entries: DataFrame, folder: Location) -> DataFrame:
    """Add the `record` that each entry points to. Partitioning includes page_id to avoid skew on hot records."""
    record_schema = StructType.fromDDL(_RECORD_SCHEMA)
    partitioned = entries.repartitionByRange(
        get_shuffle_partitions(folder.spark), "file", "offset", "page_id"
    )
    read_fn = partial(
        _read_ranges,
        uri=(folder / "records").uri,
        record_type=to_arrow_type(record_schema),
    )
    schema = StructType([*entries.schema, StructField("record", record_schema)])
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_fn, schema
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], uri: str, record_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(uri)
    for batch in batches:
        entries = batch.select(
            ["file", "offset", "length", "payload_bytes", "digest"]
        ).to_pylist()
        for entry_range in coalesce_read_ranges(entries):
            first, last = entries[entry_range.start], entries[entry_range.stop - 1]
            with fs.open_input_file(f"{root}/{first['file']}") as file:
                data = memoryview(
                    file.read_at(
                        last["offset"] + last["length"] - first["offset"],
                        first["offset"],
                    )
                )
            records = [
                decode_record(
                    data[entry["offset"] - first["offset"] :][: entry["length"]],
                    entry["digest"],
                )
                for entry in entries[entry_range]
            ]
            yield batch[entry_range].append_column(
                "record", pa.array(records, record_type)
            )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(uri)
    remaining = split_batches(batches, min(file_bytes, _MAX_READ_BYTES))
    for first_batch in remaining:
        fs.create_dir(root)
        temp_path, content_hash, entries = f"{root}/.{uuid4().hex}", hashlib.sha1(), []
        with fs.open_output_stream(temp_path, compression=None) as file:
            for batch in chain([first_batch], remaining):
                members = [encode_record(page, date) for page in batch.to_pylist()]
                entries.append(
                    _build_index_entries(
                        batch,
                        file.tell(),
                        np.array([len(member) for member in members]),
                    )
                )
                data = b"".join(members)
                file.write(data)
                content_hash.update(data)
                if file.tell() >= file_bytes:
                    break
        name = f"part-{TaskContext.get().partitionId():05d}-{content_hash.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{root}/{name}")
        yield from (
            entry.append_column("file", pa.repeat(name, len(entry)))
            for entry in entries
        )


def _build_index_entries(
    pages: pa.RecordBatch, offset: int, lengths: np.ndarray
) -> pa.RecordBatch:
    """Build index rows for `pages`, copying the columns so that memory shared with the payloads can be freed."""
    entries = pages.select(
        ["page_id", "url", "digest", "payload_bytes", "refers_to"]
    ).take(np.arange(len(pages)))
    offsets = offset + np.cumsum(lengths) - lengths
    return entries.append_column("offset", pa.array(offsets)).append_column(
        "length", pa.array(lengths)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI, which is unescaped and may use s3a or s3n."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
