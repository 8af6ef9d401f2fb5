"""Micro-batch processing with effectively exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradestrata.functions.times import BATCH_SECONDS
from tradestrata.settings import Settings, setting
from tradestrata.sources.folders import Folder

EARLIEST, LATEST = "earliest", "latest"

_CONSUMER_ID_PREFIX = "consumer_"

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True, kw_only=True)
class Consumer(Settings):
    """Checkpoint and trigger settings for a streaming job."""

    checkpoint: str = setting("folder in which the job records its progress")
    interval: str = setting("time between two triggers", f"{BATCH_SECONDS} seconds")
    drain: bool = setting("process what the stream holds now, and then stop", False)
    start_at: str = setting(
        "where a job without progress starts; later starts resume",
        EARLIEST,
        (EARLIEST, LATEST),
    )

    def start(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call ``handler(batch_df, label)`` for each non-empty micro-batch; errors stop the query.

        After a crash, Spark replays the last micro-batch. Its label is stable across retries and
        unique across batches and checkpoints, so versioned tables skip the duplicate write.
        """
        consumer_id = self._identity(stream_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not batch_df.isEmpty():
                handler(batch_df, f"{consumer_id}_{batch_id}")

        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).foreachBatch(process_batch).start()

    def _identity(self, stream_df: DataFrame) -> str:
        """Get or create the checkpoint's consumer ID, applying ``start_at`` on first use."""
        folder = Folder(stream_df.sparkSession, self.checkpoint)
        for name in folder.names():
            if name.startswith(_CONSUMER_ID_PREFIX):
                return name.removeprefix(_CONSUMER_ID_PREFIX)
        # An existing commit means an earlier run skipped the backlog but crashed before saving its ID.
        if self.start_at == LATEST and not folder.holds("commits/0"):
            self._skip_backlog(stream_df)
        consumer_id = uuid4().hex
        folder.touch(f"{_CONSUMER_ID_PREFIX}{consumer_id}")
        return consumer_id

    def _skip_backlog(self, stream_df: DataFrame) -> None:
        """Advance the checkpoint to the source's latest offsets without reading any data."""
        writer = stream_df.writeStream.foreachBatch(lambda batch_df, batch_id: None)
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(
            availableNow=True
        )
        writer.start().awaitTermination()
