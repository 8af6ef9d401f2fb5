"""Streaming upsert into bronze with a log of per-batch row counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tradestrata.operators.batches import with_batch_start
from tradestrata.plans.bronze import BronzeTable
from tradestrata.schemas import LONG, TIMESTAMP, build_schema
from tradestrata.sources.keyed import AggregateTable, build_sum_aggregates
from tradestrata.streaming.consumer import Consumer

_COUNT_COLUMNS = ("rows_in", "rows_kept", "inserted", "updated")
BATCH_LOG_SCHEMA = build_schema(
    batch_start=TIMESTAMP, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)


def get_batch_log_table(spark: SparkSession, path: str) -> AggregateTable:
    """Return the log table, with one row per batch even if the batch spans several triggers."""
    return AggregateTable(
        spark, path, BATCH_LOG_SCHEMA, build_sum_aggregates(*_COUNT_COLUMNS)
    )


def compute_batch_log_deltas(feed_df: DataFrame, bronze: BronzeTable) -> DataFrame:
    """Compute batch log deltas for incoming rows that have not yet been upserted into bronze.

    A trade counts as an insert in its earliest batch. If an earlier batch arrives late, the insert
    is reassigned to it and the original insert is reclassified as an update.
    """
    batched_df = with_batch_start(feed_df, bronze.batch_seconds)
    incoming_df = batched_df.groupBy(bronze.primary_key, "batch_start").agg(
        count("*").alias("rows_in")
    )
    key_batches_df = (
        bronze.with_rivals(incoming_df)
        .groupBy("identity", "batch_start")
        .agg(
            F.sum("rows_in").alias("rows_in"),
            bool_or(~col("is_new")).alias("is_stored"),
        )
    )
    running_window = Window.partitionBy("identity").orderBy("batch_start")
    is_stored = col("is_stored")
    was_first = is_stored & (count_if(is_stored).over(running_window) == 1)
    is_first = count("*").over(running_window) == 1

    def sum_or_zero(name: str) -> Column:
        return zeroifnull(F.sum(name)).alias(name)

    return (
        key_batches_df.withColumn(
            "inserted", is_first.cast("long") - was_first.cast("long")
        )
        .groupBy("batch_start")
        .agg(
            sum_or_zero("rows_in"),
            count_if(~is_stored).alias("rows_kept"),
            sum_or_zero("inserted"),
        )
        .filter("rows_in > 0 OR inserted != 0")
        .withColumn("updated", col("rows_kept") - col("inserted"))
    )


def start_logged_upsert(
    feed_df: DataFrame,
    bronze: BronzeTable,
    log_table: AggregateTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Upsert a stream of trades into bronze and log one row per batch.

    The log is written first so that, after a crash between the two writes, the replayed batch's
    deltas are never computed against a bronze table that already contains it.
    """

    def log_and_upsert(batch_df: DataFrame, label: str) -> None:
        log_table.append(compute_batch_log_deltas(batch_df, bronze), label)
        bronze.apply(batch_df, label)

    return consumer.start(feed_df, log_and_upsert)
