"""Bronze ingestion queries: individual upsert steps and the end-to-end streaming job."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tradestrata.operators import upsert
from tradestrata.operators.batches import DEFAULT_DEDUP_ORDER, conform_feed
from tradestrata.operators.conform import conform_to_schema
from tradestrata.plans.bronze import EVENT_TIME
from tradestrata.plans.layers import Lakehouse
from tradestrata.queries import drills
from tradestrata.queries.replay import Replay
from tradestrata.queries.shared_sql import (
    BRONZE_CTE,
    FEED_CTE,
    STORED_TRADE_COLUMNS_SQL,
    TRADE_COLUMNS_SQL,
    decoded_cte,
    deduped_cte,
    upserted_cte,
)
from tradestrata.queries.workspace import (
    bronze_trades,
    copy_bronze_table,
    create_empty_bronze,
)
from tradestrata.schemas import BOOLEAN, STRING, build_schema
from tradestrata.sources.datasets import get_input_path, load
from tradestrata.sources.scratch import new_scratch_path
from tradestrata.sources.versioned import VersionedTable
from tradestrata.streaming.consumer import LATEST
from tradestrata.streaming.ingest import (
    KEYLESS_TRADE_SCHEMA,
    start_ingest,
    start_upsert,
)

# Default initial start time of the consumer in `bronze_ingest_from_tip`.
CONSUMER_START_TIME = datetime(2025, 12, 31, 13, 10, tzinfo=UTC)

# Columns added by `bronze_schema_evolution`, and the default time of the schema change.
NEW_COLUMNS = build_schema(channel=STRING, urgent=BOOLEAN)
SCHEMA_EVOLVED_AT = datetime(2025, 12, 31, 14, 15, tzinfo=UTC)

_LATEST_PER_KEY_CTE = f"""newest AS (
    SELECT sequence_number, {TRADE_COLUMNS_SQL} FROM feed QUALIFY row_number() OVER (
        PARTITION BY operation_id ORDER BY timestamp DESC NULLS LAST, sequence_number DESC
    ) = 1
)"""

CONFORMED_FEED_SQL = f"WITH {FEED_CTE} SELECT {TRADE_COLUMNS_SQL} FROM feed"


def conform_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the decoded feed to the bronze table's actual columns, column order and types."""
    target_schema = spark.read.parquet(get_input_path(data_dir, "bronze_trades")).schema
    return conform_to_schema(load(spark, data_dir, "trade_feed"), target_schema)


LATEST_PER_KEY_SQL = f"WITH {FEED_CTE}, {_LATEST_PER_KEY_CTE} SELECT * FROM newest"


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each ``operation_id`` across the whole feed."""
    trades = conform_feed(load(spark, data_dir, "trade_feed")).drop("arrival_time")
    return upsert.latest_per_key(trades, ["operation_id"], DEFAULT_DEDUP_ORDER)


MERGED_TRADES_SQL = f"""
    WITH {BRONZE_CTE}, {FEED_CTE}, {_LATEST_PER_KEY_CTE}
    SELECT {STORED_TRADE_COLUMNS_SQL}, 'kept' AS action FROM bronze ANTI JOIN newest USING (operation_id)
    UNION ALL SELECT {STORED_TRADE_COLUMNS_SQL}, 'updated' FROM newest SEMI JOIN bronze USING (operation_id)
    UNION ALL SELECT {STORED_TRADE_COLUMNS_SQL}, 'inserted' FROM newest ANTI JOIN bronze USING (operation_id)
"""


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into bronze trades as one batch; write the result partitioned by exchange."""
    source = latest_per_key(spark, data_dir)
    merged = upsert.merge_upsert(bronze_trades(spark, data_dir), source, "operation_id")
    return Lakehouse.in_scratch(spark).store(
        merged, "bronze", "merged", partition_key="exchange"
    )


INGESTED_MESSAGES_SQL = f"""
    WITH {decoded_cte()}, {deduped_cte("decoded", "body IS NOT NULL")}, {upserted_cte()} SELECT * FROM upserted
"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages, batch by batch, into an empty bronze table."""
    replay = Replay(load(spark, data_dir, "trade_messages"))
    settings = drills.build_replay_ingest_settings(replay, Lakehouse.in_scratch(spark))
    replay.play(start_ingest(spark, settings))
    return settings.open(spark).read()


BRONZE_AFTER_FEED_SQL = f"""
    WITH {BRONZE_CTE}, {FEED_CTE}, {deduped_cte()}, {upserted_cte(onto_bronze=True)} SELECT * FROM upserted
"""


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into existing trades with crash recovery, then restart with no new data."""
    bronze = copy_bronze_table(spark, data_dir)
    replay = Replay(load(spark, data_dir, "trade_feed"))
    consumer = drills.create_replay_consumer(spark)
    drills.upsert_with_crash_recovery(replay, bronze, consumer)
    replay.play(start_upsert(replay.stream, bronze, consumer))
    return bronze.read()


BRONZE_FROM_TIP_SQL = f"""
    WITH {FEED_CTE}, {deduped_cte(condition=f"arrival_time >= '{CONSUMER_START_TIME:%F %T}'")}, {upserted_cte()}
    SELECT * FROM upserted
"""


def bronze_ingest_from_tip(
    spark: SparkSession, data_dir: str, start_time: datetime = CONSUMER_START_TIME
) -> DataFrame:
    """Start a consumer past the backlog, stop it while more data arrives, then resume it."""
    bronze = create_empty_bronze(spark)
    replay = Replay(load(spark, data_dir, "trade_feed"))
    consumer = drills.create_replay_consumer(spark, start_at=LATEST)
    replay.deliver(until=start_time)
    replay.play(start_upsert(replay.stream, bronze, consumer), replay.halfway())
    replay.deliver_one()
    replay.play(start_upsert(replay.stream, bronze, consumer))
    return bronze.read()


BRONZE_BY_EVENT_TIME_SQL = f"""
    WITH {BRONZE_CTE}, {FEED_CTE}, {_LATEST_PER_KEY_CTE}, winners AS (
        SELECT * FROM newest WHERE operation_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM bronze WHERE bronze.operation_id = newest.operation_id
                AND bronze.timestamp > coalesce(newest.timestamp, '-infinity')
        )
    )
    SELECT {STORED_TRADE_COLUMNS_SQL} FROM winners
    UNION ALL SELECT {STORED_TRADE_COLUMNS_SQL} FROM bronze ANTI JOIN winners USING (operation_id)
"""


def stream_upsert_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the existing trades, keeping the latest version by event time."""
    bronze = copy_bronze_table(spark, data_dir, policy=EVENT_TIME)
    keyless_table = VersionedTable(
        spark, new_scratch_path(spark, "keyless"), KEYLESS_TRADE_SCHEMA
    )
    drills.run_batch_by_batch(
        load(spark, data_dir, "trade_feed"),
        lambda feed, consumer: start_upsert(feed, bronze, consumer, keyless_table),
    )
    return bronze.read()


EVOLVED_BRONZE_SQL = f"""
    WITH {BRONZE_CTE}, {decoded_cte()}, {deduped_cte("decoded", "body IS NOT NULL")}, later AS (
        SELECT sequence_number, body ->> 'channel' AS channel,
               CASE json_type(body, 'urgent') WHEN 'BOOLEAN' THEN (body ->> 'urgent') = 'true' END
                   AS urgent
        FROM decoded WHERE batch_start >= '{SCHEMA_EVOLVED_AT:%F %T}'
    )
    SELECT {TRADE_COLUMNS_SQL}, channel, urgent FROM kept LEFT JOIN later USING (sequence_number)
    QUALIFY operation_id IS NULL OR batch_start = max(batch_start) OVER (PARTITION BY operation_id)
    UNION ALL SELECT {STORED_TRADE_COLUMNS_SQL}, NULL, NULL FROM bronze ANTI JOIN kept USING (operation_id)
"""


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, evolved_at: datetime = SCHEMA_EVOLVED_AT
) -> DataFrame:
    """Stream the raw messages into the existing trades, adding two columns at ``evolved_at``."""
    lakehouse = Lakehouse.in_scratch(spark)
    bronze = lakehouse.bronze.open(spark)
    bronze.overwrite(bronze_trades(spark, data_dir))
    replay = Replay(load(spark, data_dir, "trade_messages"))
    schema_path = f"{lakehouse.root}/live/schema"
    settings = drills.build_replay_ingest_settings(
        replay, lakehouse, schema_path=schema_path
    )
    replay.play(start_ingest(spark, settings), until=evolved_at)
    bronze.add_columns(NEW_COLUMNS)
    replay.play(start_ingest(spark, settings))
    return bronze.read()
