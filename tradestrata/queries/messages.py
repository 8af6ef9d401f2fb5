"""Message publishing, decoding, validation and metrics."""

from pyspark.sql import DataFrame, SparkSession

from tradestrata import schemas
from tradestrata.analytics import messages
from tradestrata.operators.codec import json_decode
from tradestrata.plans.layers import Lakehouse
from tradestrata.plans.publish import PublishSettings, run_publish
from tradestrata.plans.validation import run_validation
from tradestrata.queries.shared_sql import (
    FEED_CTE,
    HAS_SIDE,
    TRADE_COLUMNS_SQL,
    decoded_cte,
    window_start_sql,
)
from tradestrata.sources.datasets import load
from tradestrata.sources.scratch import new_scratch_path


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a message folder and return each message with its decoded fields."""
    output_dir = new_scratch_path(spark, "publish")
    settings = PublishSettings(
        target=f"{output_dir}/messages", rejects_path=f"{output_dir}/unkeyed"
    )
    run_publish(load(spark, data_dir, "trade_outbox"), settings)
    published_df = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(settings.target)
    wire_schema = schemas.build_schema(schemas.TRADE_SCHEMA, timestamp=schemas.STRING)
    return json_decode(
        published_df.select("partition_key", "payload"), wire_schema
    ).drop("malformed")


DECODED_MESSAGES_SQL = f"""
    WITH {decoded_cte()} SELECT sequence_number, body IS NULL AS malformed, {TRADE_COLUMNS_SQL} FROM decoded
"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into typed trade columns, flagging malformed payloads instead of failing."""
    trades_df = json_decode(load(spark, data_dir, "trade_messages"))
    return trades_df.select("sequence_number", "malformed", *schemas.TRADE_COLUMNS)


MESSAGE_VERDICTS_SQL = f"""
    WITH {decoded_cte()}
    SELECT sequence_number, reason IS NULL AS valid, reason FROM (
        SELECT sequence_number, CASE
            WHEN body IS NULL THEN 'malformed'
            WHEN json_type(body, 'operation_id') IS DISTINCT FROM 'VARCHAR' OR operation_id = ''
                THEN 'missing_id'
            WHEN timestamp IS NULL THEN 'bad_timestamp'
            WHEN price IS NULL THEN 'bad_price'
            WHEN ({HAS_SIDE}) IS NOT TRUE THEN 'unknown_operation'
        END AS reason
        FROM decoded
    )
"""


def validate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid trades, quarantine invalid messages and return per-message validation results."""
    return run_validation(
        load(spark, data_dir, "trade_messages"), Lakehouse.in_scratch(spark)
    )


MESSAGE_FIELDS_SQL = f"""
    WITH {decoded_cte()}, entries AS (
        SELECT entry.key AS field, CASE
            WHEN entry.type IN ('BIGINT', 'UBIGINT') AND try_cast(entry.value AS BIGINT) IS NOT NULL
                THEN 'long'
            WHEN entry.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
            WHEN entry.type = 'OBJECT' THEN 'struct'
            WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type <> 'NULL' THEN lower(entry.type)
        END AS kind
        FROM decoded, json_each(body) AS entry
    )
    SELECT field,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) AS messages, count(*) - count(kind) AS null_values,
           list_contains(string_split('{TRADE_COLUMNS_SQL}', ', '), field) AS in_table
    FROM entries GROUP BY field
"""


def infer_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and report whether each is in the bronze schema."""
    return messages.profile_fields(load(spark, data_dir, "trade_messages"))


AVERAGE_RECORD_SIZE_SQL = """
    SELECT count(*) AS messages, coalesce(sum(strlen(payload)), 0)::BIGINT AS total_bytes,
           avg(strlen(payload)) / 1024 AS average_kib
    FROM trade_messages
"""


def average_record_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average message payload size."""
    return messages.compute_average_record_size(load(spark, data_dir, "trade_messages"))


STREAM_CAPACITY_SQL = f"""
    SELECT partition_key, sum(n)::BIGINT AS messages, sum(bytes)::BIGINT AS total_bytes,
           max(largest) AS largest_bytes, max(n) AS peak_messages, max(bytes)::BIGINT AS peak_bytes,
           first(moment ORDER BY n DESC, moment) AS peak_second
    FROM (
        SELECT partition_key, {window_start_sql("arrival_time", 1)} AS moment, count(*) AS n,
               sum(strlen(payload)) AS bytes, max(strlen(payload)) AS largest
        FROM trade_messages GROUP BY ALL
    )
    GROUP BY partition_key
"""


def stream_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak throughput per partition key."""
    return messages.compute_stream_throughput(load(spark, data_dir, "trade_messages"))


ARRIVAL_LATENESS_SQL = f"""
    WITH {FEED_CTE}, lags AS (
        SELECT exchange, (floor(epoch(arrival_time)) - epoch(timestamp))::BIGINT AS late FROM feed
    )
    SELECT exchange, count(*) AS deliveries, count(*) - count(late) AS undated,
           count(*) FILTER (late < 0) AS early, count(*) FILTER (late > 86400) AS over_a_day,
           list(late ORDER BY late NULLS LAST)[(count(late) + 1) // 2] AS median_lag,
           list(late ORDER BY late NULLS LAST)[(99 * count(late) + 99) // 100] AS p99_lag,
           max(late) AS max_lag
    FROM lags GROUP BY exchange
"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag between event time and arrival time per exchange."""
    return messages.compute_arrival_lateness(load(spark, data_dir, "trade_feed"))
