"""Incremental sessionization of trades by trader, with no limit on late data.

Spark's ``session_window`` either drops late rows at a watermark or rewrites every session on every
trigger. Instead, the stored sessions serve as the state. They are split at midnight, so a
micro-batch reads only the affected days and each window partition holds one day of one trader.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tradestrata.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    add_seconds,
    second_of_day,
    time_bucket_index,
)
from tradestrata.functions.trades import all_not_null, is_purchase
from tradestrata.operators.batches import conform_feed
from tradestrata.operators.skew import broadcast_if_small
from tradestrata.schemas import LONG, STRING, TIMESTAMP, build_schema
from tradestrata.sources.keyed import KeyedTable
from tradestrata.sources.scratch import checkpoint
from tradestrata.streaming.consumer import Consumer

SESSION_SCHEMA = build_schema(
    person_name=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    deliveries=LONG,
    purchases=LONG,
)


class TraderSessionizer:
    """Groups each trader's trades into sessions; a gap longer than `gap_seconds` starts a new one."""

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = SECONDS_PER_MINUTE
    ):
        self.gap_seconds = gap_seconds
        key_cols = ["person_name", "session_start"]
        self.daily = KeyedTable(
            spark, path, SESSION_SCHEMA, key_cols, day_of="session_start"
        )

    def start(self, feed: DataFrame, consumer: Consumer) -> StreamingQuery:
        """Start a query that merges incoming trades into the stored sessions."""
        return consumer.start(
            conform_feed(feed).filter(all_not_null("person_name", "timestamp")),
            self._merge,
        )

    def read(self) -> DataFrame:
        """Return all sessions, merged across days; only the few near midnight are shuffled."""
        daily_sessions = self.daily.read()
        is_near_midnight = (second_of_day("session_start") < self.gap_seconds) | (
            second_of_day("session_end") >= SECONDS_PER_DAY - self.gap_seconds
        )
        boundary_sessions = daily_sessions.filter(is_near_midnight).withColumn(
            "is_new", lit(False)
        )
        merged = (
            self._joined_up(boundary_sessions, ["person_name"])
            .filter("NOT absorbed")
            .select(*SESSION_SCHEMA.names)
        )
        return daily_sessions.filter(~is_near_midnight).union(merged)

    def _merge(self, batch: DataFrame, batch_label: str) -> None:
        batch_sessions = checkpoint(self._fragments(batch))
        key_cols = ["person_name", "day"]
        day_filter = self.daily.days_near(batch_sessions)
        batch_keys = broadcast_if_small(batch_sessions.select(*key_cols))
        stored_rows = self.daily.read(
            lambda df: day_filter(df).join(batch_keys, key_cols, "left_semi"),
            with_hidden=True,
        )
        stored_sessions = stored_rows.withColumn("is_new", lit(False)).select(
            *batch_sessions.columns
        )
        merged = self._joined_up(stored_sessions.union(batch_sessions), key_cols)
        changes = merged.filter("changed AND NOT (absorbed AND is_new)")
        self.daily.upsert(changes, batch_label, remove_where=col("absorbed"))

    def _fragments(self, trades: DataFrame) -> DataFrame:
        """Pre-aggregate trades into partial sessions by trader, day and time bucket.

        Buckets are `gap_seconds` wide, so a trader's trades in one bucket always share a session.
        Each trader has at most one row per day and bucket, regardless of trade volume.
        """
        day = time_bucket_index("timestamp", SECONDS_PER_DAY)
        bucket = time_bucket_index("timestamp", self.gap_seconds)
        partial_sessions = trades.groupBy("person_name", day.alias("day"), bucket).agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            count("*").alias("deliveries"),
            count_if(is_purchase()).alias("purchases"),
        )
        return partial_sessions.select(
            *SESSION_SCHEMA.names, "day", lit(True).alias("is_new")
        )

    def _joined_up(self, partial_sessions: DataFrame, key_cols: list[str]) -> DataFrame:
        """Add session totals to each row and flag all but a session's first row as ``absorbed``."""
        ordered_window = Window.partitionBy(*key_cols).orderBy(
            "session_start", "is_new"
        )
        max_previous_end = F.max("session_end").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = col("session_start") <= add_seconds(
            max_previous_end, self.gap_seconds
        )
        session_window = Window.partitionBy(*key_cols, "session")
        aggregates = {
            "session_end": F.max("session_end").over(session_window),
            "deliveries": F.sum("deliveries").over(session_window),
            "purchases": F.sum("purchases").over(session_window),
            "changed": F.max("is_new").over(session_window),
        }
        return (
            partial_sessions.withColumn("absorbed", is_within_gap.eqNullSafe(True))
            .withColumn("session", count_if(~col("absorbed")).over(ordered_window))
            .withColumns(aggregates)
        )
