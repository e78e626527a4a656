"""Paths on any Spark-accessible file system, and scratch space in the shared checkpoint directory."""

import json
import tempfile
from copy import copy
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Location:
    """A file or directory accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(uri)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(path).toString()

    def __truediv__(self, name: str) -> "Location":
        return self._with_uri(f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return self._with_uri(self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding markers and temporary files, or `[]` if the directory is missing."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Location") -> None:
        """Rename within one file system. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def touch(self) -> None:
        self._fs.createNewFile(self._path)

    def read_json(self) -> dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: dict | list) -> None:
        """Atomically create a small JSON file."""
        temp_file = self.parent / f".{unique_name()}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    @property
    def _path(self):
        return self._new_path(self.uri)

    def _with_uri(self, uri: str) -> "Location":
        """Return a location on the same file system, reusing the handle to avoid another lookup."""
        location = copy(self)
        location.uri = uri
        return location


class Workspace:
    """A per-run directory inside the shared checkpoint directory.

    `workspace / name` is an output path that persists after the run. Paths from `temporary` hold
    intermediate data and are deleted when the `with` block exits.
    """

    def __init__(self, spark: SparkSession):
        self._root = (
            Location(spark, shared_folder(spark)) / f"ledgertide-{unique_name()}"
        )

    def __truediv__(self, name: str) -> Location:
        return self._root / name

    def temporary(self, name: str) -> Location:
        return self._root / f"temporary/{name}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        remove_owned_path(self._root / "temporary")


def percent_decode(path: Column) -> Column:
    """Decode one level of percent-encoding in a path."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def unique_name() -> str:
    return uuid4().hex[:16]


def remove_owned_path(location: Location) -> None:
    """Recursively delete a path. Use only for paths that this process created and named."""
    location._fs.delete(location._path, True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgertide-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
