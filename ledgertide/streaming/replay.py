"""Replays recorded topic messages through streaming jobs for backtesting and recovery testing."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgertide.functions.search import SortedValues
from ledgertide.functions.times import EPOCH, MICROSECOND, to_epoch
from ledgertide.sources.folders import Location
from ledgertide.sources.layouts import MESSAGES
from ledgertide.sources.topics import BATCH_MESSAGES, FolderTopic
from ledgertide.streaming.runtime import Batch, MicroBatchJob, StreamJob, Subscription

Job = TypeVar("Job", bound=StreamJob)

_MIN_FILE_ROWS = 5000
_INJECTED_FAILURE_MESSAGE = "stopped on purpose before the batch was committed"


class Replay:
    """Publishes recorded messages to a `FolderTopic` in consecutive arrival-time segments.

    Each segment is one batch, which preserves arrival order. `pauses` sets the segment boundaries. By default,
    the time range is split evenly into enough segments (at least two) to average at most `BATCH_MESSAGES` each.
    """

    def __init__(
        self,
        messages_df: DataFrame,
        location: Location,
        pauses: Sequence[datetime] | None = None,
    ):
        count, start, end = messages_df.selectExpr(
            "count(*)", "min(arrival_time)", "max(arrival_time)"
        ).first()
        if pauses is None:
            num_segments = max(2, count // BATCH_MESSAGES + 1)
            pauses = [
                start + (end - start) * i / num_segments if count else EPOCH
                for i in range(1, num_segments)
            ]
        self.topic = FolderTopic(location / "topic", batch_bytes=None)
        self._consumers = location / "consumers"
        self._drafts = self.topic.draft_folder()
        self._unpublished = list(range(len(pauses) + 1))

        boundaries = SortedValues(
            [str((pause - EPOCH) // MICROSECOND) for pause in pauses], LongType()
        )
        segment_index = boundaries.count_up_to(
            to_epoch(F.col("arrival_time"), MICROSECOND)
        )
        # Write enough files to parse each segment in parallel on all cores.
        num_files = (
            len(self._unpublished) * location.spark.sparkContext.defaultParallelism
        )
        writer = (
            MESSAGES.conform(messages_df)
            .withColumn("stretch", segment_index)
            .write.partitionBy("stretch")
        )
        writer = writer.options(**MESSAGES.compressed().options)
        writer.option(
            "maxRecordsPerFile", max(_MIN_FILE_ROWS, count // num_files + 1)
        ).parquet(self._drafts.uri)

    @property
    def has_more(self) -> bool:
        return bool(self._unpublished)

    def subscription(
        self, consumer: str = "main", from_newest: bool = False
    ) -> Subscription:
        return Subscription(
            self.topic, self._consumers / consumer, from_newest=from_newest
        )

    def advance(self) -> None:
        """Publish the next segment."""
        staged_segment = self._drafts / f"stretch={self._unpublished.pop(0)}"
        if staged_segment.exists():
            self.topic.add_segment(staged_segment)

    def through(
        self,
        job_factory: Callable[[Subscription], Job],
        callback: Callable[[Job], None] | None = None,
    ) -> Job:
        """For each remaining segment, publish it, run a new job until it catches up and pass the job to `callback`.

        Return the last job.
        """
        while True:
            self.advance()
            job = job_factory(self.subscription())
            job.run()
            if callback is not None:
                callback(job)
            if not self.has_more:
                return job


def crash_before_commit(job: MicroBatchJob) -> None:
    """Run `job` and inject a failure after its first batch is written but before the offsets are committed."""

    def inject_failure(_: Batch) -> None:
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    job.completed = inject_failure
    try:
        job.run()
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
