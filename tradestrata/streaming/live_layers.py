"""Streaming updates to silver and gold, as an alternative to the periodic refresh."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from tradestrata.functions.trades import all_not_null, has_side, side_table_name
from tradestrata.plans.bronze import BronzeTable
from tradestrata.plans.gold import count_by_exchange
from tradestrata.plans.layers import SideTables
from tradestrata.schemas import (
    EXCHANGE_COUNT_SCHEMA,
    STRING,
    TRADE_SCHEMA,
    build_schema,
)
from tradestrata.sources.keyed import AggregateTable, build_sum_aggregates
from tradestrata.sources.scratch import checkpoint
from tradestrata.streaming.consumer import Consumer
from tradestrata.streaming.ingest import start_upsert

GOLD_COUNT_SCHEMA = build_schema(build_schema(gold_table=STRING), EXCHANGE_COUNT_SCHEMA)


def get_live_silver_tables(spark: SparkSession, path: str, **options) -> SideTables:
    """Return sales and purchases tables that support upserts and auto-compaction."""
    schema = build_schema(TRADE_SCHEMA, side=STRING)
    partition_key = ("side", "exchange")
    combined_table = BronzeTable(
        spark, path, schema=schema, partition_key=partition_key, **options
    )
    return SideTables(combined_table)


def start_silver_routing(
    feed_df: DataFrame, silver: SideTables, consumer: Consumer
) -> StreamingQuery:
    """Route each trade to its side's table, or remove it from both, in a single write per batch."""
    routed_df = feed_df.filter(all_not_null("operation_id")).withColumn(
        "side", side_table_name()
    )
    return start_upsert(routed_df, silver.table, consumer)


def get_gold_count_table(spark: SparkSession, path: str) -> AggregateTable:
    """Return the table of counts by side and exchange, stored as per-batch deltas."""
    aggregates = build_sum_aggregates("count_operations")
    return AggregateTable(
        spark, path, GOLD_COUNT_SCHEMA, aggregates, keep_where="count_operations != 0"
    )


def compute_gold_count_deltas(updates_df: DataFrame, bronze: BronzeTable) -> DataFrame:
    """Compute how the gold counts would change if ``updates_df`` were upserted into bronze."""
    grouped_versions = bronze.with_rivals(updates_df).groupBy(
        "identity",
        "is_new",
        struct("write_id", "batch_start").alias("version"),
        side_table_name().alias("gold_table"),
        "exchange",
    )

    def flag_top_version(rank: Column) -> Column:
        top_version = max_by("version", rank).over(Window.partitionBy("identity"))
        return top_version.eqNullSafe(col("version")).cast("long")

    delta = flag_top_version(col("rank")) - flag_top_version(
        when(~col("is_new"), col("rank"))
    )
    return (
        grouped_versions.agg(F.max("rank").alias("rank"), count("*").alias("copies"))
        .withColumn("change", delta * col("copies"))
        .groupBy("gold_table", "exchange")
        .agg(F.sum("change").alias("count_operations"))
        .filter(all_not_null("gold_table"))
    )


def start_gold_counts(
    feed_df: DataFrame, bronze: BronzeTable, gold: AggregateTable, consumer: Consumer
) -> StreamingQuery:
    """Upsert a stream into bronze and incrementally update the gold counts.

    Bronze is counted in full only when the gold table is new, so use a new gold table after
    modifying bronze outside this job. Gold is written first so that, after a crash, the replayed
    batch's deltas are never computed against a bronze table that already contains it.
    """
    routed_df = (
        bronze.read().filter(has_side()).withColumn("gold_table", side_table_name())
    )
    gold.overwrite(count_by_exchange(routed_df, "gold_table"), "opening_counts")

    def update_counts_and_upsert(batch_df: DataFrame, label: str) -> None:
        updates_df = checkpoint(bronze.kept_rows(batch_df))
        gold.append(compute_gold_count_deltas(updates_df, bronze), label)
        bronze.upsert(updates_df, label)

    return consumer.start(feed_df, update_counts_and_upsert)
