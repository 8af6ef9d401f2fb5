"""Individual pipeline steps, run in isolation for testing or benchmarking."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tradestrata import schemas
from tradestrata.analytics.messages import decode_inferred
from tradestrata.functions import prices, times
from tradestrata.operators import codec, conform, routing
from tradestrata.operators.batches import with_batch_start
from tradestrata.plans import dashboard, gold
from tradestrata.plans.layers import Lakehouse
from tradestrata.queries import drills
from tradestrata.queries.history import AS_OF_TIME, AS_OF_BATCH_FILTER
from tradestrata.queries.replay import Replay
from tradestrata.queries.shared_sql import (
    BRONZE_CTE,
    FEED_CTE,
    HAS_SIDE,
    SIDE_TABLE_EXPR,
    SILVER_CTE,
    STORED_TRADE_COLUMNS_SQL,
    TRADE_COLUMNS_SQL,
    decoded_cte,
    deduped_cte,
    upserted_cte,
    to_utc_sql,
    parse_timestamp_sql,
)
from tradestrata.queries.workspace import (
    bronze_trades,
    copy_bronze_table,
    create_scratch_lakehouse,
)
from tradestrata.sources import catalog, messages
from tradestrata.sources.datasets import load, load_silver
from tradestrata.sources.scratch import new_scratch_path
from tradestrata.sources.versioned import VersionedTable
from tradestrata.streaming.ingest import start_upsert

_STRING_PRICE_SCHEMA = schemas.build_schema(price=schemas.STRING)
_ALL_MESSAGES_SQL = f"SELECT * REPLACE ({to_utc_sql('arrival_time')} AS arrival_time) FROM trade_messages"

WIRE_TRADES_SQL = f"""
    SELECT operation_id, person_name, symbol,
           strftime({to_utc_sql("traded_at")}, '%Y-%m-%d %H:%M:%S') AS timestamp, exchange,
           'USD' AS currency,
           CASE WHEN isfinite(price) THEN round_even(price, 2) END AS price, operation
    FROM trade_outbox
"""


def format_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert outbox trades to the wire format."""
    return codec.format_trade(load(spark, data_dir, "trade_outbox"))


def json_encode_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each outbox trade as a JSON payload, keyed by its exchange."""
    return codec.json_encode_keyed(format_trade(spark, data_dir), "exchange")


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages with an inferred schema so that extra fields are included."""
    raw_df = load(spark, data_dir, "trade_messages").select(
        "sequence_number", "payload"
    )
    return decode_inferred(raw_df).drop("payload")


PARSED_TIMES_SQL = f"""
    SELECT sequence_number, timestamp AS sent, {parse_timestamp_sql("timestamp")} AS timestamp FROM trade_feed
"""


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each trade in the feed."""
    return load(spark, data_dir, "trade_feed").select(
        "sequence_number",
        col("timestamp").alias("sent"),
        times.parse_timestamp("timestamp").alias("timestamp"),
    )


CAST_PRICES_SQL = f"""
    WITH {decoded_cte()}
    SELECT sequence_number, price, (body ->> 'price') IS NOT NULL AND price IS NULL AS unreadable
    FROM decoded
"""


def cast_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each message's price to a number and flag non-null values that fail to parse."""
    decoded_df = codec.json_decode(
        load(spark, data_dir, "trade_messages"), _STRING_PRICE_SCHEMA
    )
    raw_price = col("price")
    price = prices.cast_price(raw_price)
    cast_failed = raw_price.isNotNull() & price.isNull()
    return decoded_df.select(
        "sequence_number", price.alias("price"), cast_failed.alias("unreadable")
    )


CONFORMED_OUTBOX_SQL = f"""
    SELECT * REPLACE (timestamp::TIMESTAMP AS timestamp) FROM ({WIRE_TRADES_SQL})
"""


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform outbox trades to the bronze schema."""
    return conform.conform_to_schema(
        format_trade(spark, data_dir), schemas.TRADE_SCHEMA
    )


ROUTED_TRADES_SQL = f"WITH {BRONZE_CTE} SELECT {SIDE_TABLE_EXPR} AS route, * FROM bronze WHERE {HAS_SIDE}"


def route_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bronze sale and purchase with its route, without writing any output."""
    routes = routing.route_by_value(
        bronze_trades(spark, data_dir), "operation", schemas.SIDES
    )
    return routing.union_with_label(routes, "route")


EXCHANGE_COUNTS_SQL = """
    SELECT nullif(exchange, '') AS exchange, count(*) AS count_operations
    FROM bronze_trades GROUP BY 1
"""


def count_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all bronze trades per exchange, regardless of operation."""
    return gold.count_by_exchange(bronze_trades(spark, data_dir))


ALL_TRADES_SQL = f"WITH {BRONZE_CTE} SELECT * FROM bronze"


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table by its catalog name."""
    lakehouse = create_scratch_lakehouse(spark, data_dir, "bronze")
    return catalog.read_catalog_table(spark, lakehouse.table_name("bronze"))


def _create_partitioned_table(spark: SparkSession) -> VersionedTable:
    lakehouse = Lakehouse.in_scratch(spark)
    return lakehouse.new_table(
        spark, "silver", "by_exchange", schemas.TRADE_SCHEMA, "exchange"
    )


PARTITIONED_TRADES_SQL = (
    f"WITH {BRONZE_CTE} SELECT {STORED_TRADE_COLUMNS_SQL} FROM bronze"
)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external table over existing trade files partitioned by exchange."""
    lakehouse = Lakehouse.in_scratch(spark)
    path = lakehouse.bronze.path
    name = lakehouse.table_name("bronze")
    bronze_trades(spark, data_dir).write.parquet(path, partitionBy="exchange")
    return (
        catalog.Table(spark, path, schemas.TRADE_SCHEMA, name, "exchange")
        .create_if_absent()
        .read()
    )


BOTH_SIDES_SQL = f"WITH {SILVER_CTE} SELECT {TRADE_COLUMNS_SQL} FROM silver"


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the silver sales and then the silver purchases to one partitioned table."""
    table = _create_partitioned_table(spark)
    for silver_df in load_silver(spark, data_dir).values():
        table.append(silver_df)
    return table.read()


ONLY_SALES_SQL = f"WITH {SILVER_CTE} SELECT {TRADE_COLUMNS_SQL} FROM silver WHERE silver_table = 'sales'"


def overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table of purchases with sales, dropping exchange partitions with no sales."""
    table = _create_partitioned_table(spark)
    silver = load_silver(spark, data_dir)
    table.append(silver["purchases"])
    table.overwrite(silver["sales"])
    return table.read()


SILVER_FRESHNESS_SQL = f"""
    WITH {BRONZE_CTE}, {SILVER_CTE}
    SELECT exchange, max(in_bronze) AS newest_in_bronze, max(in_silver) AS newest_in_silver FROM (
        SELECT nullif(exchange, '') AS exchange, timestamp AS in_bronze FROM bronze WHERE {HAS_SIDE}
        UNION ALL BY NAME SELECT exchange, timestamp AS in_silver FROM silver
    )
    GROUP BY exchange
"""


def layer_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL query for each exchange's latest trade timestamp in bronze and silver."""
    lakehouse = create_scratch_lakehouse(spark, data_dir, "bronze", "silver")
    return dashboard.layer_sql(spark, lakehouse, dashboard.FRESHNESS)


STREAMED_MESSAGES_SQL = _ALL_MESSAGES_SQL


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages from a folder and archive them with Spark's built-in file sink."""
    replay = Replay(load(spark, data_dir, "trade_messages"))
    replay.deliver()
    output_dir = new_scratch_path(spark, "archive")
    writer = messages.read_message_stream(spark, replay.folder).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(
        f"{output_dir}/rows", "parquet", checkpointLocation=f"{output_dir}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(f"{output_dir}/rows")


ROWS_PER_BATCH_SQL = (
    f"WITH {FEED_CTE} SELECT batch_start, count(*) AS rows_in FROM feed GROUP BY ALL"
)


def micro_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per micro-batch on a processing-time trigger, omitting empty batches."""
    schema = schemas.build_schema(batch_start=schemas.TIMESTAMP, rows_in=schemas.LONG)
    counts_table = VersionedTable(spark, new_scratch_path(spark, "batch-sizes"), schema)

    def write_counts(batch_df: DataFrame, label: str) -> None:
        counts_table.append(
            batch_df.groupBy("batch_start").agg(count("*").alias("rows_in")), label
        )

    replay = Replay(load(spark, data_dir, "trade_feed").select("arrival_time"))
    replay.play(
        drills.create_replay_consumer(spark).start(
            with_batch_start(replay.stream), write_counts
        )
    )
    return counts_table.read()


RESUMED_MESSAGES_SQL = _ALL_MESSAGES_SQL


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy messages to a table exactly once across two runs that share a checkpoint."""
    target_table = VersionedTable(
        spark, new_scratch_path(spark, "messages"), schemas.MESSAGE_SCHEMA
    )
    drills.run_backlog_with_restart(
        load(spark, data_dir, "trade_messages"),
        lambda stream, consumer: consumer.start(stream, target_table.append),
    )
    return target_table.read()


UPSERTED_FEED_SQL = f"""
    WITH {BRONZE_CTE}, {FEED_CTE}, {deduped_cte()}, {upserted_cte(onto_bronze=True)} SELECT * FROM upserted
"""


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire feed as a backlog, upserting it into bronze."""
    bronze = copy_bronze_table(spark, data_dir)
    replay = Replay(load(spark, data_dir, "trade_feed"))
    replay.deliver()
    consumer = drills.create_replay_consumer(spark, drain=True)
    start_upsert(replay.stream, bronze, consumer).awaitTermination()
    return bronze.read()


TRADES_AS_OF_SQL = f"""
    WITH {BRONZE_CTE}, {FEED_CTE}, {deduped_cte()}, {upserted_cte(onto_bronze=True, batches=AS_OF_BATCH_FILTER)}
    SELECT * FROM upserted
"""


def table_as_of(
    spark: SparkSession, data_dir: str, as_of_time: datetime = AS_OF_TIME
) -> DataFrame:
    """Upsert the feed into bronze and return the table snapshot at ``as_of_time``."""
    bronze = copy_bronze_table(spark, data_dir)
    return drills.upsert_each_batch(load(spark, data_dir, "trade_feed"), bronze).as_of(
        as_of_time
    )
