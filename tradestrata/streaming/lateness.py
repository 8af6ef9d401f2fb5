"""Split a stream by a lateness threshold without dropping late rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from tradestrata.functions.times import SECONDS_PER_MINUTE, add_seconds
from tradestrata.operators.batches import conform_feed, with_batch_start
from tradestrata.operators.skew import broadcast_if_small
from tradestrata.schemas import (
    DELIVERY_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    TRADE_SCHEMA,
    build_schema,
)
from tradestrata.session import run_concurrently
from tradestrata.sources.keyed import AggregateTable, build_sum_aggregates
from tradestrata.sources.versioned import VersionedTable
from tradestrata.streaming.consumer import Consumer

_LATENESS_STATUSES = ("timely", "late", "undated")
_LATENESS_LOG_SCHEMA = build_schema(
    batch_start=TIMESTAMP,
    cutoff=TIMESTAMP,
    **dict.fromkeys(_LATENESS_STATUSES, LONG),
    newest=TIMESTAMP,
)


class LateTradeRouter:
    """Routes on-time trades to one table, and late or undated trades to another.

    A batch's cutoff is the max event time of all earlier batches minus ``limit_seconds``. Unlike a
    watermark, it ignores trades whose event time is after their arrival time, so one skewed clock
    cannot make the rest of the stream late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limit_seconds: int = 10 * SECONDS_PER_MINUTE,
    ):
        self.limit_seconds = limit_seconds
        self.timely = VersionedTable(
            spark, f"{path}/timely", build_schema(DELIVERY_SCHEMA, TRADE_SCHEMA)
        )
        self.aside = VersionedTable(
            spark,
            f"{path}/aside",
            build_schema(DELIVERY_SCHEMA, TRADE_SCHEMA, verdict=STRING),
        )
        aggregates = {
            "cutoff": "max(cutoff)",
            "newest": "max(newest)",
            **build_sum_aggregates(*_LATENESS_STATUSES),
        }
        self._log = AggregateTable(
            spark, f"{path}/log", _LATENESS_LOG_SCHEMA, aggregates
        )

    def start(self, feed_df: DataFrame, consumer: Consumer) -> StreamingQuery:
        """Start routing a stream of trades by lateness."""
        return consumer.start(with_batch_start(conform_feed(feed_df)), self._split)

    def report(self) -> DataFrame:
        """Return each batch's cutoff and its counts of on-time, late and undated rows."""
        return self._log.read().drop("newest")

    def _split(self, batch_df: DataFrame, label: str) -> None:
        event_time = col("timestamp")
        max_event_time = F.max(
            when(event_time <= col("arrival_time"), event_time)
        ).alias("newest")
        cutoffs_df = self._cutoffs(batch_df.groupBy("batch_start").agg(max_event_time))
        status = when(event_time.isNull(), "undated").when(
            event_time < col("cutoff"), "late"
        )
        classified_df = batch_df.join(
            broadcast_if_small(cutoffs_df), "batch_start"
        ).withColumn("verdict", status.otherwise("timely"))
        counts_df = classified_df.groupBy("batch_start", "cutoff").agg(
            *(
                count_if(col("verdict") == name).alias(name)
                for name in _LATENESS_STATUSES
            ),
            max_event_time,
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self.timely.append(
                    classified_df.filter("verdict = 'timely'"), label
                ),
                lambda: self.aside.append(
                    classified_df.filter("verdict != 'timely'"), label
                ),
                lambda: self._log.append(counts_df, label),
            ],
        )

    def _cutoffs(self, incoming_df: DataFrame) -> DataFrame:
        """Compute cutoffs for incoming batches, collapsing older batches into one row for the window."""
        min_batch_start = incoming_df.agg(F.min("batch_start")).scalar()
        clamped_start = greatest("batch_start", add_seconds(min_batch_start, -1)).alias(
            "batch_start"
        )
        logged_df = self._log.read().select(clamped_start, "newest")
        batches_df = (
            logged_df.union(incoming_df)
            .groupBy("batch_start")
            .agg(F.max("newest").alias("newest"))
        )
        preceding_window = Window.orderBy(unix_seconds("batch_start")).rangeBetween(
            Window.unboundedPreceding, -1
        )
        cutoff = add_seconds(
            F.max("newest").over(preceding_window), -self.limit_seconds
        )
        return batches_df.select("batch_start", cutoff.alias("cutoff"))
