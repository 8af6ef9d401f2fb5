"""Streaming jobs other than ingestion, each run on the archived stream with one restart."""

from pyspark.sql import DataFrame, SparkSession

from tradestrata.queries.drills import run_batch_by_batch, run_backlog_with_restart
from tradestrata.queries.shared_sql import (
    BRONZE_CTE,
    FEED_CTE,
    HAS_SIDE,
    HAS_VALID_PRICE,
    SIDE_TABLE_EXPR,
    gold_counts_sql,
    deduped_cte,
    upserted_cte,
    to_utc_sql,
)
from tradestrata.queries.workspace import bronze_trades, copy_bronze_table
from tradestrata.sources.datasets import load
from tradestrata.sources.scratch import new_scratch_path
from tradestrata.sources.versioned import VersionedTable
from tradestrata.streaming import alerts, batch_log, live_layers, sessions, windows
from tradestrata.streaming.lateness import LateTradeRouter
from tradestrata.streaming.resends import MessageDeduplicator

BATCH_LOG_SQL = f"""
    WITH {FEED_CTE}, marked AS (
        SELECT *, operation_id IN (SELECT operation_id FROM bronze_trades)
            OR batch_start > min(batch_start) OVER (PARTITION BY operation_id) AS known
        FROM feed
    )
    SELECT batch_start, rows_in, rows_kept, rows_kept - updated AS inserted, updated FROM (
        SELECT batch_start, count(*) AS rows_in, count(DISTINCT [operation_id]) AS rows_kept,
               count(DISTINCT operation_id) FILTER (known) AS updated
        FROM marked GROUP BY batch_start
    )
"""


def micro_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into bronze and return the log of per-batch row counts."""
    bronze = copy_bronze_table(spark, data_dir)
    log_table = batch_log.get_batch_log_table(
        spark, new_scratch_path(spark, "batch-log")
    )
    run_batch_by_batch(
        load(spark, data_dir, "trade_feed"),
        lambda feed, consumer: batch_log.start_logged_upsert(
            feed, bronze, log_table, consumer
        ),
    )
    return log_table.read()


ROUTED_FEED_SQL = f"""
    WITH {FEED_CTE}, {deduped_cte(condition="operation_id IS NOT NULL")}, {upserted_cte()}
    SELECT {SIDE_TABLE_EXPR} AS silver_table, * FROM upserted WHERE {HAS_SIDE}
"""


def stream_silver_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update both silver tables directly from the feed."""
    silver = live_layers.get_live_silver_tables(
        spark, new_scratch_path(spark, "silver")
    )
    run_batch_by_batch(
        load(spark, data_dir, "trade_feed"),
        lambda feed, consumer: live_layers.start_silver_routing(feed, silver, consumer),
    )
    return silver.pooled("silver_table")


GOLD_AFTER_FEED_SQL = f"""
    WITH {BRONZE_CTE}, {FEED_CTE}, {deduped_cte()}, {upserted_cte(onto_bronze=True)} {gold_counts_sql("upserted")}
"""


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gold counts as the feed is upserted into bronze."""
    bronze = copy_bronze_table(spark, data_dir)
    gold = live_layers.get_gold_count_table(spark, new_scratch_path(spark, "gold"))
    run_batch_by_batch(
        load(spark, data_dir, "trade_feed"),
        lambda feed, consumer: live_layers.start_gold_counts(
            feed, bronze, gold, consumer
        ),
    )
    return gold.read()


DEDUPLICATED_MESSAGES_SQL = f"""
    SELECT * FROM (SELECT * REPLACE ({to_utc_sql("arrival_time")} AS arrival_time) FROM trade_messages)
    QUALIFY row_number() OVER (
        PARTITION BY partition_key, payload, arrival_time::DATE
        ORDER BY arrival_time, sequence_number
    ) = 1
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw messages resent by their producer."""
    deduplicator = MessageDeduplicator(spark, new_scratch_path(spark, "resends"))
    run_backlog_with_restart(
        load(spark, data_dir, "trade_messages"), deduplicator.start
    )
    return deduplicator.passed.read()


MINUTE_BARS_SQL = f"""
    WITH {FEED_CTE}
    SELECT symbol, date_trunc('minute', timestamp) AS minute_start,
           first(price ORDER BY timestamp, sequence_number) AS open,
           max(price) AS high, min(price) AS low,
           last(price ORDER BY timestamp, sequence_number) AS close, count(*) AS deliveries
    FROM feed WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND {HAS_VALID_PRICE} GROUP BY ALL
"""


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one-minute OHLC bars per symbol, updating them as late trades arrive."""
    bars_table = windows.get_minute_bar_table(
        spark, new_scratch_path(spark, "minute-bars")
    )
    run_batch_by_batch(
        load(spark, data_dir, "trade_feed"),
        lambda feed, consumer: windows.start_minute_bars(feed, bars_table, consumer),
    )
    return bars_table.read()


SLIDING_ACTIVITY_SQL = f"""
    WITH {FEED_CTE}
    SELECT batch_start - to_seconds(back) AS window_start, exchange, count(*) AS deliveries,
           count(*) FILTER (operation = 'sale') AS sales,
           count(*) FILTER (operation = 'purchase') AS purchases
    FROM (SELECT *, unnest(range(0, 600, 100)) AS back FROM feed) GROUP BY ALL
"""


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per exchange over a ten-minute window that slides every 100 seconds."""
    activity_table = windows.get_activity_table(
        spark, new_scratch_path(spark, "activity")
    )
    run_batch_by_batch(
        load(spark, data_dir, "trade_feed"),
        lambda feed, consumer: windows.start_sliding_activity(
            feed, activity_table, consumer
        ),
    )
    return activity_table.read()


TRADER_SESSIONS_SQL = f"""
    WITH {FEED_CTE}, marked AS (
        SELECT *, epoch(timestamp) - epoch(lag(timestamp) OVER in_order) > 60 AS after_pause
        FROM feed WHERE person_name IS NOT NULL AND timestamp IS NOT NULL
        WINDOW in_order AS (PARTITION BY person_name ORDER BY timestamp)
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER in_order AS pauses FROM marked
        WINDOW in_order AS (PARTITION BY person_name ORDER BY timestamp)
    )
    SELECT person_name, min(timestamp) AS session_start, max(timestamp) AS session_end,
           count(*) AS deliveries, count(*) FILTER (operation = 'purchase') AS purchases
    FROM numbered GROUP BY person_name, pauses
"""


def stream_trader_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed per trader, splitting sessions at inactivity gaps."""
    sessionizer = sessions.TraderSessionizer(spark, new_scratch_path(spark, "sessions"))
    run_backlog_with_restart(load(spark, data_dir, "trade_feed"), sessionizer.start)
    return sessionizer.read()


PRICE_ALERTS_SQL = """
    SELECT sequence_number, operation_id, symbol, price, (price - mean) / spread AS z_score
    FROM trade_feed JOIN (
        SELECT symbol, avg(price) AS mean, stddev_samp(price) AS spread FROM bronze_trades
        WHERE isfinite(price) GROUP BY symbol HAVING count(DISTINCT price) > 1
    ) USING (symbol)
    WHERE isfinite(price) AND abs(z_score) > 3
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming trades that are outliers relative to their symbol's price history."""
    history_df = bronze_trades(spark, data_dir)
    alerts_table = VersionedTable(
        spark, new_scratch_path(spark, "price-alerts"), alerts.PRICE_ALERT_SCHEMA
    )
    run_backlog_with_restart(
        load(spark, data_dir, "trade_feed"),
        lambda feed, consumer: alerts.start_price_alerts(
            feed, history_df, alerts_table, consumer
        ),
    )
    return alerts_table.read()


QUICK_REVERSALS_SQL = f"""
    WITH {FEED_CTE}
    SELECT sold.sequence_number, sold.operation_id, person_name, symbol,
           sold.timestamp AS sold_at, max(bought.timestamp) AS bought_at
    FROM feed AS sold JOIN feed AS bought USING (person_name, symbol)
    WHERE sold.operation = 'sale' AND bought.operation = 'purchase'
        AND sold.operation_id <> bought.operation_id
        AND epoch(sold.timestamp) - epoch(bought.timestamp) BETWEEN 0 AND 60
    GROUP BY ALL
"""


def stream_quick_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a trader sells a symbol within a minute of buying it."""
    detector = alerts.QuickReversalDetector(spark, new_scratch_path(spark, "reversals"))
    run_backlog_with_restart(load(spark, data_dir, "trade_feed"), detector.start)
    return detector.alerts.read()


LATE_ROWS_SQL = f"""
    WITH {FEED_CTE}, cutoffs AS (
        SELECT batch_start, (
            SELECT max(timestamp) - INTERVAL 10 MINUTES FROM feed
            WHERE feed.batch_start < batches.batch_start AND timestamp <= arrival_time
        ) AS cutoff
        FROM (SELECT DISTINCT batch_start FROM feed) AS batches
    )
    SELECT batch_start, cutoff, count(timestamp) - count(*) FILTER (timestamp < cutoff) AS timely,
           count(*) FILTER (timestamp < cutoff) AS late, count(*) - count(timestamp) AS undated
    FROM feed JOIN cutoffs USING (batch_start) GROUP BY batch_start, cutoff
"""


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late trades using a ten-minute watermark and return per-batch counts."""
    router = LateTradeRouter(spark, new_scratch_path(spark, "lateness"))
    run_batch_by_batch(load(spark, data_dir, "trade_feed"), router.start)
    return router.report()
