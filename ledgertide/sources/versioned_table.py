"""Mutable, versioned tables: each change is written to new files and then committed."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame

from ledgertide.functions.times import HOUR
from ledgertide.sources.commits import CommitLog, ObsoleteFolders
from ledgertide.sources.folders import Location, unique_name
from ledgertide.sources.layouts import Layout, partition_value

# Data appended by micro-batches is compacted once it accumulates this many writes.
MAX_WRITES = 16


@dataclass(frozen=True)
class Commit:
    """A table version: its data directories and custom metadata (`notes`), which carries over until replaced."""

    version: int = 0
    token: str | None = None
    folders: Sequence[str] = ()
    notes: dict = field(default_factory=dict)

    @property
    def writes(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders}


class VersionedTable:
    """A table whose active data directories are tracked by a commit log under `_commits`.

    Commits are atomic: readers see a complete version, and an interrupted write has no effect. Retrying
    the latest write with the same token is a no-op, which makes micro-batch replays idempotent.
    Only one writer at a time is supported. It deletes its own directories once they have
    been unreferenced for `retention`, and never deletes those from earlier runs.
    """

    def __init__(self, location: Location, layout: Layout, retention: timedelta = HOUR):
        self.location = location
        self.layout = layout
        self._description = {"layout": asdict(layout)}
        self._log = CommitLog(location / "_commits")
        self._latest = Commit()
        self._written: set[str] = set()
        self._leftovers = ObsoleteFolders(retention)

    def commit(self, before: str | None = None) -> Commit:
        """Return the latest commit, or the previous one if the latest was written with the token `before`."""
        if (latest_version := self._log.last_version()) != self._latest.version:
            self._latest = self._load(latest_version)
        if before is not None and before == self._latest.token:
            return self._load(self._latest.version - 1)
        return self._latest

    def exists(self) -> bool:
        return self.commit().version > 0

    def has(self, token: str | None) -> bool:
        return token is not None and self.commit().token == token

    def is_fragmented(self) -> bool:
        return len(self.commit().writes) >= MAX_WRITES

    def read(self, before: str | None = None) -> DataFrame:
        return self.layout.conform(self._scan(self.commit(before).folders))

    def read_partitions(self, partitions: Collection[object]) -> DataFrame:
        return self.layout.conform(self._scan(self._folders_of(partitions)))

    def append(
        self, df: DataFrame, token: str | None = None, notes: dict | None = None
    ) -> None:
        self._write(df, token, self.commit().folders, notes)

    def replace(
        self,
        df: DataFrame,
        token: str | None = None,
        notes: dict | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with `df`. `check` validates the written data and may raise to abort the commit."""
        self._write(df, token, kept=(), notes=notes, check=check)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[object],
        token: str | None = None,
        notes: dict | None = None,
    ) -> None:
        """Atomically clear `partitions` and append `df`. Existing files in other partitions are unchanged."""
        self._write(
            df,
            token,
            sorted(set(self.commit().folders) - set(self._folders_of(partitions))),
            notes,
        )

    def undo(self, token: str) -> None:
        """Roll back the latest commit if it was written with `token`."""
        if self.has(token):
            previous = self.commit(before=token)
            self._switch_to(previous.folders, None, previous.notes)

    def unused_folders(self) -> list[Location]:
        """Return directories not referenced by the last two versions, for the table owner to clean up."""
        latest = self.commit()
        referenced_writes = latest.writes | self._load(latest.version - 1).writes
        return [
            self.location / name
            for name in self.location.names()
            if name not in referenced_writes
        ]

    def _write(
        self,
        df: DataFrame,
        token: str | None,
        kept: Sequence[str],
        notes: dict | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        if self.has(token):
            return
        name = f"write={self.commit().version + 1:010d}-{unique_name()}"
        self.layout.write(df, self.location / name)
        new_folders = (
            [f"{name}/{part}" for part in (self.location / name).names()]
            if self.layout.partition_by
            else [name]
        )
        if check is not None:
            check(self.layout.conform(self._scan(new_folders)))
        self._written.add(name)
        self._switch_to([*kept, *new_folders], token, notes)

    def _switch_to(
        self, folders: Sequence[str], token: str | None, notes: dict | None
    ) -> None:
        """Commit the version after the last one seen. Fails if another writer has already committed it."""
        previous = self._latest
        if not previous.version and not table_metadata_file(self.location).exists():
            table_metadata_file(self.location).write_json(self._description)
        commit = Commit(
            previous.version + 1,
            token,
            folders,
            previous.notes if notes is None else notes,
        )
        self._log.add(commit.version, asdict(commit))
        self._latest = commit
        obsolete_writes = self._written - commit.writes - previous.writes
        self._written -= obsolete_writes
        self._leftovers.add(self.location / name for name in obsolete_writes)

    def _folders_of(self, partitions: Collection[object]) -> list[str]:
        target_values = {None if value is None else str(value) for value in partitions}
        return [
            folder
            for folder in self.commit().folders
            if partition_value(folder) in target_values
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        layout = self.layout.with_columns("write string")
        spark = self.location.spark
        if not folders:
            return layout.empty(spark)
        reader = layout.reader(spark).option("basePath", self.location.uri)
        return reader.load([f"{self.location}/{folder}" for folder in folders])

    def _load(self, version: int) -> Commit:
        return Commit(**self._log.read(version))


def table_metadata_file(location: Location) -> Location:
    return location / "_table.json"
