"""Deduplication of producer retries in the raw message stream.

``dropDuplicates`` would keep an arbitrary copy within a micro-batch rather than the earliest, and
would either retain state indefinitely or drop messages behind a watermark. Instead, a table stores
the digest of each emitted message, and a micro-batch reads the digests for its own arrival dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, length, sha2, struct, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from tradestrata.functions.times import utc_day
from tradestrata.operators.skew import broadcast_if_small
from tradestrata.schemas import MESSAGE_SCHEMA, TIMESTAMP, build_schema
from tradestrata.sources.scratch import checkpoint
from tradestrata.sources.versioned import COMPACTION_THRESHOLD, VersionedTable
from tradestrata.streaming.consumer import Consumer

_DIGEST_SCHEMA = build_schema(digest=BinaryType(), arrival_time=TIMESTAMP)


class MessageDeduplicator:
    """Keeps the earliest message for each partition key, payload and UTC arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        self.passed = VersionedTable(spark, f"{path}/passed", MESSAGE_SCHEMA)
        self.digests = VersionedTable(
            spark,
            f"{path}/digests",
            _DIGEST_SCHEMA,
            compact_after=COMPACTION_THRESHOLD,
            day_of="arrival_time",
        )

    def start(self, messages: DataFrame, consumer: Consumer) -> StreamingQuery:
        """Start a query that appends deduplicated messages to the `passed` table."""
        return consumer.start(messages, self._pass_on)

    def _pass_on(self, batch: DataFrame, batch_label: str) -> None:
        dedup_key = (
            utc_day("arrival_time"),
            length("partition_key"),
            "partition_key",
            "payload",
        )
        digest = unhex(sha2(concat_ws(" ", *dedup_key), 256)).alias("digest")
        message = struct("arrival_time", "sequence_number", "partition_key", "payload")
        earliest_messages = batch.groupBy(digest).agg(F.min(message).alias("first"))

        stored_digests = self.digests.read(self.digests.days_near(batch))
        duplicates = stored_digests.join(
            broadcast_if_small(batch.select(digest).distinct()), "digest", "left_semi"
        )
        new_messages = checkpoint(
            earliest_messages.join(duplicates, "digest", "left_anti").select(
                "digest", "first.*"
            )
        )
        # Write messages before digests, so a batch replayed after a crash is not dropped as a duplicate.
        self.passed.append(new_messages, batch_label)
        self.digests.append(new_messages, batch_label)
