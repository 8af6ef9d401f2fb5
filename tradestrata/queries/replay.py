"""Replay an archived stream to a streaming job, one batch at a time."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradestrata.functions.times import BATCH_SECONDS, time_bucket_index
from tradestrata.sources.folders import Folder
from tradestrata.sources.messages import read_file_stream
from tradestrata.sources.scratch import new_scratch_path


class Replay:
    """Replay archived rows to `stream` in complete batches, ordered by ``arrival_time``.

    The archive is staged once in scratch space, partitioned by batch. Delivering a batch moves its
    partition directory into the stream's source directory.
    """

    def __init__(self, archive_df: DataFrame, batch_seconds: int = BATCH_SECONDS):
        spark = archive_df.sparkSession
        root = new_scratch_path(spark, "replay")
        self._batch_seconds = batch_seconds
        self._waiting = Folder(spark, f"{root}/waiting")
        self._inbox = Folder(spark, f"{root}/inbox")
        batched_df = archive_df.withColumn(
            "batch", time_bucket_index("arrival_time", batch_seconds)
        )
        batched_df.write.partitionBy("batch").parquet(self._waiting.path)
        self._inbox.create()
        partition_dirs = (
            name for name in self._waiting.names() if name.startswith("batch=")
        )
        self._pending = sorted(
            int(name.removeprefix("batch=")) for name in partition_dirs
        )
        self.folder = self._inbox.path
        self.stream = read_file_stream(spark, self.folder, archive_df.schema)

    def pending(self, until: datetime | None = None) -> list[datetime]:
        """Return the start times of pending batches, optionally only those ending by ``until``."""
        seconds = self._batch_seconds
        cutoff = until.timestamp() if until else math.inf
        starts = (batch_index * seconds for batch_index in self._pending)
        return [
            datetime.fromtimestamp(start, UTC)
            for start in starts
            if start + seconds <= cutoff
        ]

    def halfway(self) -> datetime | None:
        """Return the time by which half of the pending batches end, or None if there are none."""
        starts = self.pending()
        return starts[len(starts) // 2] if starts else None

    def deliver(self, until: datetime | None = None) -> None:
        """Deliver all pending batches at once, optionally only those ending by ``until``."""
        self._deliver_next(len(self.pending(until)))

    def deliver_one(self) -> None:
        """Deliver the next batch to the stream."""
        self._deliver_next(1)

    def play(self, query: StreamingQuery, until: datetime | None = None) -> None:
        """Deliver one batch per trigger to a running query, then stop the query."""
        try:
            query.processAllAvailable()
            for _ in self.pending(until):
                self.deliver_one()
                query.processAllAvailable()
        finally:
            query.stop()

    def _deliver_next(self, num_batches: int) -> None:
        """Deliver batches in one directory move so the stream cannot see them out of order."""
        batch_indices, self._pending = (
            self._pending[:num_batches],
            self._pending[num_batches:],
        )
        if batch_indices:
            dir_name = f"from-{batch_indices[0]}"
            staging_dir = Folder(
                self.stream.sparkSession, f"{self._waiting.path}/{dir_name}"
            )
            staging_dir.create()
            for batch_index in batch_indices:
                self._waiting.move(f"batch={batch_index}", staging_dir)
            self._waiting.move(dir_name, self._inbox)
