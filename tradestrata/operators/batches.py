"""Batch assignment and per-batch deduplication of incoming trades.

A batch is an epoch-aligned window of arrival time. A job catching up on a backlog therefore sees
the same batches as one that ran continuously, and a window spanning two triggers is one batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tradestrata.functions.text import empty_to_null
from tradestrata.functions.times import BATCH_SECONDS, time_bucket_start
from tradestrata.operators.conform import conform_to_schema
from tradestrata.operators.upsert import latest_per_key
from tradestrata.schemas import DELIVERY_SCHEMA, TRADE_SCHEMA, build_schema

DEFAULT_DEDUP_ORDER = ("timestamp", "sequence_number")


def conform_feed(feed: DataFrame, schema: StructType = TRADE_SCHEMA) -> DataFrame:
    """Conform incoming rows to a table schema, keeping the broker metadata columns."""
    return conform_to_schema(feed, build_schema(DELIVERY_SCHEMA, schema))


def with_batch_start(feed: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add ``batch_start``, the start time of the batch in which each row arrived."""
    return feed.withColumn(
        "batch_start", time_bucket_start("arrival_time", batch_seconds)
    )


def deduplicate_per_batch(
    feed: DataFrame,
    key_col: str = "operation_id",
    batch_seconds: int = BATCH_SECONDS,
    schema: StructType = TRADE_SCHEMA,
    order_by: Sequence[str] = DEFAULT_DEDUP_ORDER,
) -> DataFrame:
    """Deduplicate to one row per key and batch, adding ``batch_start``.

    By default the latest trade timestamp is kept, with ties broken by highest sequence number.
    """
    trades = conform_feed(feed, schema).withColumn(
        "exchange", empty_to_null("exchange")
    )
    batched = with_batch_start(trades, batch_seconds).drop("arrival_time")
    return latest_per_key(batched, [key_col, "batch_start"], order_by)
