"""Bronze history queries: time travel, version diffs, batch rollback and compaction."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tradestrata.analytics import audit
from tradestrata.operators.batches import deduplicate_per_batch
from tradestrata.plans.layers import Lakehouse
from tradestrata.queries.drills import create_replay_consumer, upsert_each_batch
from tradestrata.queries.replay import Replay
from tradestrata.queries.shared_sql import (
    BRONZE_CTE,
    FEED_CTE,
    TRADE_COLUMNS_SQL,
    deduped_cte,
    upserted_cte,
)
from tradestrata.queries.workspace import (
    bronze_trades,
    copy_bronze_table,
    create_empty_bronze,
)
from tradestrata.schemas import TRADE_COLUMNS
from tradestrata.sources.datasets import load
from tradestrata.streaming.ingest import start_upsert

# Defaults for the time travel timestamp and the start time of the batch to roll back.
AS_OF_TIME = datetime(2025, 12, 31, 13, 15, tzinfo=UTC)
BAD_BATCH_START = datetime(2025, 12, 31, 13, 11, 40, tzinfo=UTC)

AS_OF_BATCH_FILTER = f"batch_start + INTERVAL 100 SECONDS <= '{AS_OF_TIME:%F %T}'"
_DEDUPED_WITH_ID_CTE = deduped_cte(condition="operation_id IS NOT NULL")
_ID_BATCH_WINDOW = "batches AS (PARTITION BY operation_id ORDER BY batch_start)"
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM now.{name} THEN '{name}' END"
    for name in TRADE_COLUMNS[1:]
)

BRONZE_AS_OF_SQL = f"""
    WITH {FEED_CTE}, {deduped_cte()}, {upserted_cte(batches=AS_OF_BATCH_FILTER)} SELECT * FROM upserted
"""


def bronze_as_of(
    spark: SparkSession, data_dir: str, as_of_time: datetime = AS_OF_TIME
) -> DataFrame:
    """Upsert all feed batches, then read the table as of ``as_of_time``."""
    bronze = upsert_each_batch(
        load(spark, data_dir, "trade_feed"), create_empty_bronze(spark)
    )
    return bronze.as_of(as_of_time)


VERSION_DIFF_SQL = f"""
    WITH {FEED_CTE}, {_DEDUPED_WITH_ID_CTE}, {upserted_cte("was", batches=AS_OF_BATCH_FILTER)}, {upserted_cte("now")}
    SELECT now.operation_id, if(was.operation_id IS NULL, 'inserted', 'updated') AS change,
           if(change = 'updated', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
           was.price AS old_price, now.price AS new_price
    FROM now LEFT JOIN was ON now.operation_id = was.operation_id
    WHERE changed_columns IS DISTINCT FROM ''
"""


def bronze_version_diff(
    spark: SparkSession, data_dir: str, as_of_time: datetime = AS_OF_TIME
) -> DataFrame:
    """Return the trades inserted or updated in bronze since ``as_of_time``."""
    bronze = upsert_each_batch(
        load(spark, data_dir, "trade_feed"), create_empty_bronze(spark)
    )
    change_scope = bronze.changed_since(as_of_time)
    return audit.diff_snapshots(
        bronze.as_of(as_of_time, change_scope), bronze.read(change_scope)
    )


VERSION_HISTORY_SQL = f"""
    WITH {FEED_CTE}, {_DEDUPED_WITH_ID_CTE}, opening AS (
        SELECT *, batch_start + INTERVAL 100 SECONDS AS valid_from FROM kept
        WINDOW {_ID_BATCH_WINDOW}
        QUALIFY row({TRADE_COLUMNS_SQL}) IS DISTINCT FROM lag(row({TRADE_COLUMNS_SQL})) OVER batches
    )
    SELECT {TRADE_COLUMNS_SQL}, row_number() OVER batches AS version, valid_from,
           lead(valid_from) OVER batches AS valid_to
    FROM opening WINDOW {_ID_BATCH_WINDOW}
"""


def trade_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 audit table with every trade version and its validity period."""
    history = audit.build_version_history(
        deduplicate_per_batch(load(spark, data_dir, "trade_feed"))
    )
    return Lakehouse.in_scratch(spark).store(history, "silver", "trade_versions")


BRONZE_WITHOUT_BAD_BATCH_SQL = f"""
    WITH {BRONZE_CTE}, {FEED_CTE}, {deduped_cte(condition=f"batch_start <> '{BAD_BATCH_START:%F %T}'")},
         {upserted_cte(onto_bronze=True)}
    SELECT * FROM upserted
"""


def bronze_undo_batch(
    spark: SparkSession, data_dir: str, batch_start: datetime = BAD_BATCH_START
) -> DataFrame:
    """Upsert all feed batches into the existing trades, then roll back one batch."""
    bronze = upsert_each_batch(
        load(spark, data_dir, "trade_feed"), copy_bronze_table(spark, data_dir)
    )
    bronze.withdraw(batch_start)
    return bronze.read()


INGESTED_FEED_SQL = (
    f"WITH {FEED_CTE}, {deduped_cte()}, {upserted_cte()} SELECT * FROM upserted"
)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an empty table, compacting it halfway through and at the end."""
    bronze = create_empty_bronze(spark)
    replay = Replay(load(spark, data_dir, "trade_feed"))
    consumer = create_replay_consumer(spark)
    for until in (replay.halfway(), None):
        replay.play(start_upsert(replay.stream, bronze, consumer), until)
        bronze.compact()
    return bronze.read()


STALE_OVERWRITES_SQL = f"""
    WITH {BRONZE_CTE}, {FEED_CTE}, {_DEDUPED_WITH_ID_CTE}
    SELECT operation_id, batch_start, sequence_number,
           if(row_number() OVER batches = 1, at_first, lag(timestamp) OVER batches)
               AS stored_timestamp,
           timestamp AS incoming_timestamp
    FROM kept LEFT JOIN (
        SELECT operation_id, max(timestamp) AS at_first FROM bronze GROUP BY ALL
    ) USING (operation_id)
    WINDOW {_ID_BATCH_WINDOW}
    QUALIFY stored_timestamp > coalesce(timestamp, '-infinity')
"""


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the upserts in which a late-arriving, older version overwrote newer data."""
    deduped = deduplicate_per_batch(load(spark, data_dir, "trade_feed"))
    return audit.find_stale_overwrites(bronze_trades(spark, data_dir), deduped)


EXCHANGE_MOVES_SQL = f"""
    WITH {FEED_CTE}, {_DEDUPED_WITH_ID_CTE}
    SELECT from_exchange, to_exchange, count(*) AS moves, count(DISTINCT operation_id) AS trades
    FROM (
        SELECT operation_id, lag(exchange) OVER batches AS from_exchange, exchange AS to_exchange
        FROM kept WINDOW {_ID_BATCH_WINDOW}
        QUALIFY row_number() OVER batches > 1 AND from_exchange IS DISTINCT FROM to_exchange
    )
    GROUP BY ALL
"""


def exchange_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrections that moved a trade from one exchange partition to another."""
    return audit.count_exchange_changes(
        deduplicate_per_batch(load(spark, data_dir, "trade_feed"))
    )
