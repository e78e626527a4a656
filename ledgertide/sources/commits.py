"""A commit log that tracks a table's active directories, and cleanup of obsolete writes."""

from collections import deque
from collections.abc import Iterable
from datetime import datetime, timedelta

from ledgertide.functions.times import utc_now
from ledgertide.sources.folders import Location, remove_owned_path

# A replay needs the last two commits. The rest give readers time between listing a commit and opening it.
RETAINED_COMMITS = 8


class CommitLog:
    """A single-writer log of versioned JSON records. Each writer retains its first and last few consecutive commits."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._own: list[int] = []

    def last_version(self) -> int:
        """Return the latest version, or 0 if the log is empty.

        Writers never delete their first commit, so our last commit is the latest unless the next version exists.
        """
        if self._own and not self._file(self._own[-1] + 1).exists():
            return self._own[-1]
        return max(map(int, self._folder.names()), default=0)

    def read(self, version: int) -> dict:
        return self._file(version).read_json() if version > 0 else {}

    def add(self, version: int, record: dict) -> None:
        """Write a commit record. Raise `FileExistsError` if another writer has already committed `version`."""
        if self.last_version() >= version:
            raise FileExistsError(self._file(version).uri)
        self._file(version).write_json(record)
        self._own = [*self._own, version] if version - 1 in self._own else [version]
        if len(self._own) > RETAINED_COMMITS + 1:
            remove_owned_path(self._file(self._own.pop(1)))

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}"


class ObsoleteFolders:
    """A deletion queue for obsolete directories written by this run. Each is kept for `retention` for active readers."""

    def __init__(self, retention: timedelta):
        self._retention = retention
        self._waiting: deque[tuple[datetime, Location]] = deque()

    def add(self, folders: Iterable[Location]) -> None:
        self._waiting.extend((utc_now(), folder) for folder in folders)
        while self._waiting and self._waiting[0][0] + self._retention <= utc_now():
            remove_owned_path(self._waiting.popleft()[1])
