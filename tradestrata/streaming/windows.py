"""Streaming aggregates over time windows.

Each micro-batch appends its partial aggregates to the stored table. There is no streaming state or
watermark, so a trigger's cost depends only on its batch, and arbitrarily late rows are included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct, window
from pyspark.sql.streaming import StreamingQuery

from tradestrata.functions.times import (
    BATCH_SECONDS,
    SECONDS_PER_MINUTE,
    time_bucket_start,
)
from tradestrata.functions.trades import is_purchase, is_quote, is_sale
from tradestrata.operators.batches import conform_feed
from tradestrata.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tradestrata.sources.keyed import AggregateTable, build_sum_aggregates
from tradestrata.streaming.consumer import Consumer

MINUTE_BAR_SCHEMA = build_schema(
    symbol=STRING,
    minute_start=TIMESTAMP,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    deliveries=LONG,
)
ACTIVITY_SCHEMA = build_schema(
    window_start=TIMESTAMP, exchange=STRING, deliveries=LONG, sales=LONG, purchases=LONG
)

_EVENT_ORDER_SCHEMA = build_schema(timestamp=TIMESTAMP, sequence_number=LONG)


def get_minute_bar_table(spark: SparkSession, path: str) -> AggregateTable:
    """Return the table that `start_minute_bars` writes."""
    aggregates = {
        "open": "min_by(open, opened)",
        "high": "max(high)",
        "low": "min(low)",
        "close": "max_by(close, closed)",
        "deliveries": "sum(deliveries)",
        "opened": "min(opened)",
        "closed": "max(closed)",
    }
    ordering_schema = build_schema(
        opened=_EVENT_ORDER_SCHEMA, closed=_EVENT_ORDER_SCHEMA
    )
    return AggregateTable(
        spark, path, MINUTE_BAR_SCHEMA, aggregates, hidden_schema=ordering_schema
    )


def start_minute_bars(
    feed: DataFrame, bar_table: AggregateTable, consumer: Consumer
) -> StreamingQuery:
    """Start a query that maintains one OHLC bar per symbol and minute of trade time."""
    minute_start = time_bucket_start("timestamp", SECONDS_PER_MINUTE).alias(
        "minute_start"
    )
    event_order = struct(*_EVENT_ORDER_SCHEMA.names)

    def process_batch(quotes: DataFrame, batch_label: str) -> None:
        partial_aggregates = quotes.groupBy("symbol", minute_start).agg(
            min_by("price", event_order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", event_order).alias("close"),
            count("*").alias("deliveries"),
            F.min(event_order).alias("opened"),
            F.max(event_order).alias("closed"),
        )
        bar_table.append(partial_aggregates, batch_label)

    return consumer.start(conform_feed(feed).filter(is_quote()), process_batch)


def get_activity_table(spark: SparkSession, path: str) -> AggregateTable:
    """Return the table that `start_sliding_activity` writes."""
    return AggregateTable(
        spark,
        path,
        ACTIVITY_SCHEMA,
        build_sum_aggregates("deliveries", "sales", "purchases"),
    )


def start_sliding_activity(
    feed: DataFrame,
    activity_table: AggregateTable,
    consumer: Consumer,
    window_duration: str = "10 minutes",
    slide_duration: str = f"{BATCH_SECONDS} seconds",
) -> StreamingQuery:
    """Start a query that counts deliveries, sales and purchases per exchange and sliding arrival-time window."""

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        partial_aggregates = batch.groupBy(
            window("arrival_time", window_duration, slide_duration), "exchange"
        ).agg(
            count("*").alias("deliveries"),
            count_if(is_sale()).alias("sales"),
            count_if(is_purchase()).alias("purchases"),
        )
        activity_table.append(
            partial_aggregates.withColumn("window_start", col("window.start")),
            batch_label,
        )

    return consumer.start(
        feed.select("arrival_time", "exchange", "operation"), process_batch
    )
