"""Entry point for starting a live job by name on a stream of raw messages."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradestrata.plans.layers import Lakehouse
from tradestrata.settings import setting
from tradestrata.sources.versioned import VersionedTable
from tradestrata.streaming import alerts, batch_log, live_layers, sessions, windows
from tradestrata.streaming.ingest import MessageConsumer, decode_trades
from tradestrata.streaming.lateness import LateTradeRouter
from tradestrata.streaming.resends import MessageDeduplicator

LIVE_JOBS = (
    "logged-upsert",
    "gold-counts",
    "silver-routing",
    "drop-resends",
    "minute-bars",
    "sliding-activity",
    "sessions",
    "price-alerts",
    "quick-reversals",
    "late-rows",
)


@dataclass(frozen=True, kw_only=True)
class LiveSettings(MessageConsumer, Lakehouse):
    """Settings for a live job, its source stream and its lakehouse."""

    job: str = setting(
        "the job; the first two also upsert into bronze", choices=LIVE_JOBS
    )

    @property
    def output_path(self) -> str:
        """The job's output folder."""
        return f"{self.root}/live/{self.job}"


def start_live_job(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Start a live job. Jobs that upsert into bronze replace ingest and must not run alongside it."""
    messages_df = settings.messages(spark)
    path = settings.output_path
    feed_df = decode_trades(messages_df)
    match settings.job:
        case "logged-upsert":
            bronze = settings.bronze.open(spark)
            log_table = batch_log.get_batch_log_table(spark, path)
            feed_df = decode_trades(messages_df, bronze.schema)
            return batch_log.start_logged_upsert(feed_df, bronze, log_table, settings)
        case "gold-counts":
            bronze = settings.bronze.open(spark)
            gold = live_layers.get_gold_count_table(spark, path)
            feed_df = decode_trades(messages_df, bronze.schema)
            return live_layers.start_gold_counts(feed_df, bronze, gold, settings)
        case "silver-routing":
            silver = live_layers.get_live_silver_tables(
                spark,
                path,
                compact_after=settings.compact_after,
                table_format=settings.table_format,
            )
            return live_layers.start_silver_routing(feed_df, silver, settings)
        case "drop-resends":
            return MessageDeduplicator(spark, path).start(messages_df, settings)
        case "minute-bars":
            return windows.start_minute_bars(
                feed_df, windows.get_minute_bar_table(spark, path), settings
            )
        case "sliding-activity":
            activity_table = windows.get_activity_table(spark, path)
            return windows.start_sliding_activity(feed_df, activity_table, settings)
        case "sessions":
            return sessions.TraderSessionizer(spark, path).start(feed_df, settings)
        case "price-alerts":
            history_df = settings.bronze.open(spark).read()
            alerts_table = VersionedTable(spark, path, alerts.PRICE_ALERT_SCHEMA)
            return alerts.start_price_alerts(
                feed_df, history_df, alerts_table, settings
            )
        case "quick-reversals":
            return alerts.QuickReversalDetector(spark, path).start(feed_df, settings)
        case "late-rows":
            return LateTradeRouter(spark, path).start(feed_df, settings)
    raise ValueError(f"Unknown live job {settings.job!r}")
