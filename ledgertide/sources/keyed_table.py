"""A table with one row per key, hash-partitioned so that batch cost scales with the affected buckets."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgertide.functions.search import SortedValues
from ledgertide.sources import versioned_table
from ledgertide.sources.folders import Location
from ledgertide.sources.layouts import Layout, partition_value
from ledgertide.sources.versioned_table import VersionedTable, table_metadata_file

BUCKET_BYTES_SETTING = "spark.ledgertide.bucketBytes"

# Each bucket is a range of hash values identified by its start, so this is also the maximum bucket count.
_HASH_SPACE_SIZE = 4096


class KeyedTable(VersionedTable):
    """A merge-on-read table: upserts append to buckets, and reads return the latest row for each key.

    Rows are bucketed by `bucket_by`, which defaults to the first key column, and lookups scan only the
    matching buckets. Each upsert also compacts a few of the most fragmented buckets and splits
    those that exceed `BUCKET_BYTES_SETTING`. There is no full-table compaction.
    """

    def __init__(
        self,
        location: Location,
        layout: Layout,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(
            location,
            replace(
                layout.with_columns("deleted boolean, bucket int"),
                partition_by="bucket",
            ),
        )
        self.keys = list(keys)
        self.bucket_by = list(bucket_by or keys[:1])
        self._description = {
            "layout": asdict(layout),
            "keys": self.keys,
            "bucket_by": self.bucket_by,
        }
        self._visible = layout

    def read(self, before: str | None = None) -> DataFrame:
        return self._current(self.commit(before).folders, lambda df: df)

    def look_up(
        self,
        keys_df: DataFrame,
        key_filter: Callable[[DataFrame], DataFrame],
        before: str | None = None,
    ) -> DataFrame:
        """Scan the buckets for `keys_df` and return the current rows that pass `key_filter`, which must filter by key."""
        folders = self.commit(before).folders
        if len(starts := _starts(folders)) > 1:
            matching_buckets = {
                row[0]
                for row in keys_df.select(self._bucket(starts)).distinct().collect()
            }
            folders = [
                folder
                for folder in folders
                if _bucket_start(folder) in matching_buckets
            ]
        return self._current(folders, key_filter)

    def load(self, df: DataFrame) -> None:
        """Load a new table with one row per key, splitting it into buckets now rather than on its first upsert."""
        self.upsert(df)
        if self._parts(folders := self.commit().folders) > 1:
            self._place(
                self._current(folders, lambda df: df).withColumn(
                    "deleted", F.lit(False)
                ),
                _starts(folders),
            )

    def upsert(
        self, df: DataFrame, token: str | None = None, retain: Column | None = None
    ) -> None:
        """Insert or update one row per key. A row whose optional `deleted` column is true deletes its key.

        Rows that do not satisfy `retain` are dropped when their bucket is compacted.
        """
        commit = self.commit()
        max_writes = versioned_table.MAX_WRITES
        last_write = max(commit.writes, default="")
        # A bucket needs compaction once every `max_writes` writes. Allow twice that rate to clear any backlog.
        limit = math.ceil(
            2
            * sum(folder.startswith(last_write) for folder in commit.folders)
            / max_writes
        )
        to_compact = [
            start
            for start, count in Counter(map(_bucket_start, commit.folders)).most_common(
                limit
            )
            if count >= max_writes
        ]
        changes_df = (
            df if "deleted" in df.columns else df.withColumn("deleted", F.lit(False))
        )
        self._write_buckets(
            self.layout.conform(changes_df.withColumn("bucket", F.lit(0))),
            to_compact,
            token,
            retain,
        )

    def _write_buckets(
        self,
        changes_df: DataFrame,
        to_compact: Sequence[int],
        token: str | None = None,
        retain: Column | None = None,
    ) -> None:
        if to_compact:
            should_compact = self._bucket(_starts(self.commit().folders)).isin(
                *to_compact
            )
            should_retain = (
                ~F.col("deleted") if retain is None else ~F.col("deleted") & retain
            )
            combined_df = self._scan(self._folders_of(to_compact)).unionByName(
                changes_df, allowMissingColumns=True
            )
            changes_df = self._newest(combined_df).where(
                should_retain | ~should_compact
            )
        self._place(changes_df, to_compact, token)

    def _place(
        self,
        changes_df: DataFrame,
        to_overwrite: Sequence[int],
        token: str | None = None,
    ) -> None:
        """Write `changes_df` by bucket. Buckets in `to_overwrite` are replaced, and split if they are oversized."""
        starts = _starts(self.commit().folders)
        ends = dict(zip(starts, [*starts[1:], _HASH_SPACE_SIZE], strict=True))
        for start in to_overwrite:
            width = math.ceil(
                (ends[start] - start) / self._parts(self._folders_of([start]))
            )
            starts += range(start + width, ends[start], width)
        bucketed_df = changes_df.withColumn("bucket", self._bucket(starts))
        self.replace_partitions(
            bucketed_df.hint("rebalance", "bucket") if len(starts) > 1 else bucketed_df,
            to_overwrite,
            token,
        )

    def _parts(self, folders: Sequence[str]) -> int:
        """Return the number of buckets needed for `folders`. New buckets start half full to leave room for growth."""
        max_bytes = int(
            self.location.spark.conf.get(BUCKET_BYTES_SETTING, str(8 << 20))
        )
        total_bytes = sum((self.location / folder).size() for folder in folders)
        return math.ceil(2 * total_bytes / max_bytes) if total_bytes > max_bytes else 1

    def _bucket(self, starts: Sequence[int]) -> Column:
        if len(starts) == 1:
            return F.lit(0)
        # An index lookup supports codegen, whereas a search would be interpreted for every row.
        bucket_by_hash = [
            str(start)
            for start, end in pairwise([*sorted(starts), _HASH_SPACE_SIZE])
            for _ in range(start, end)
        ]
        return SortedValues(bucket_by_hash, IntegerType()).at(
            F.pmod(F.xxhash64(*self.bucket_by), F.lit(_HASH_SPACE_SIZE)).cast("int")
        )

    def _current(
        self, folders: Sequence[str], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        df = key_filter(self._scan(folders))
        needs_dedup = len(set(map(_bucket_start, folders))) < len(folders)
        return self._visible.conform(
            (self._newest(df) if needs_dedup else df).where("NOT deleted")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest write. Rows not yet written take precedence."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc_nulls_first("write"))
        )
        return df.withColumn("age", row_number).where("age = 1")


def open_table(location: Location) -> VersionedTable:
    """Open an existing versioned or keyed table using the metadata stored at `location`."""
    metadata = table_metadata_file(location).read_json()
    layout = Layout(**metadata.pop("layout"))
    return (
        KeyedTable(location, layout, **metadata)
        if metadata
        else VersionedTable(location, layout)
    )


def _bucket_start(folder: str) -> int:
    return int(partition_value(folder))


def _starts(folders: Sequence[str]) -> list[int]:
    """Return the sorted bucket range starts. An empty bucket's range is merged into the preceding bucket."""
    return sorted({0, *map(_bucket_start, folders)})
