"""Streaming alerts for price outliers and quick reversals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_list,
    explode,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tradestrata.analytics.anomalies import Z_SCORE_THRESHOLD, find_z_score_outliers
from tradestrata.functions.times import (
    SECONDS_PER_MINUTE,
    add_seconds,
    time_bucket_index,
)
from tradestrata.functions.trades import all_not_null, has_side, is_purchase, is_sale
from tradestrata.operators.batches import conform_feed
from tradestrata.operators.skew import broadcast_if_small, join_lookup
from tradestrata.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tradestrata.sources.keyed import KeyedTable
from tradestrata.sources.scratch import checkpoint
from tradestrata.sources.versioned import COMPACTION_THRESHOLD, VersionedTable
from tradestrata.streaming.consumer import Consumer

PRICE_ALERT_SCHEMA = build_schema(
    sequence_number=LONG,
    operation_id=STRING,
    symbol=STRING,
    price=DOUBLE,
    z_score=DOUBLE,
)

_TRADE_DELIVERY_SCHEMA = build_schema(
    sequence_number=LONG, operation_id=STRING, person_name=STRING, symbol=STRING
)
_LEG_SCHEMA = build_schema(
    _TRADE_DELIVERY_SCHEMA, timestamp=TIMESTAMP, operation=STRING
)
REVERSAL_SCHEMA = build_schema(
    _TRADE_DELIVERY_SCHEMA, sold_at=TIMESTAMP, bought_at=TIMESTAMP
)

_BUCKET_KEYS = ["person_name", "symbol", "span"]


def start_price_alerts(
    feed_df: DataFrame,
    history_df: DataFrame,
    alerts_table: VersionedTable,
    consumer: Consumer,
    z_threshold: float = Z_SCORE_THRESHOLD,
) -> StreamingQuery:
    """Append an alert for each delivered trade whose price is a z-score outlier for its symbol.

    Baseline statistics are computed from ``history_df`` once, when the job starts.
    """
    return consumer.start(
        find_z_score_outliers(feed_df, history_df, z_threshold), alerts_table.append
    )


class QuickReversalDetector:
    """Detects sales that closely follow the same trader's purchase of the same symbol.

    Either leg may arrive first and be arbitrarily late, so all sales and purchases are stored by
    trade day. Each micro-batch reads the affected days once and re-evaluates only the affected
    (trader, symbol, time) buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, within_seconds: int = SECONDS_PER_MINUTE
    ):
        self.within_seconds = within_seconds
        self.legs = VersionedTable(
            spark,
            f"{path}/legs",
            _LEG_SCHEMA,
            compact_after=COMPACTION_THRESHOLD,
            day_of="timestamp",
        )
        # Sequence numbers are only unique within a broker shard, so a sale needs a composite key.
        key_columns = ["sequence_number", "operation_id"]
        self.alerts = KeyedTable(spark, f"{path}/alerts", REVERSAL_SCHEMA, key_columns)

    def start(self, feed_df: DataFrame, consumer: Consumer) -> StreamingQuery:
        """Start a query that updates `alerts` from a stream of trades."""
        is_valid = (
            all_not_null("operation_id", "person_name", "symbol", "timestamp")
            & has_side()
        )
        return consumer.start(
            conform_feed(feed_df).filter(is_valid).select(*_LEG_SCHEMA.names),
            self._update,
        )

    def _update(self, batch_df: DataFrame, label: str) -> None:
        self.legs.append(batch_df, label)
        affected_buckets_df = broadcast_if_small(
            self._in_slots(batch_df).select("slot_hash").distinct()
        )
        candidates_df = self.legs.read(
            self.legs.days_near(batch_df, 2 * self.within_seconds)
        )
        legs_df = checkpoint(
            self._in_slots(candidates_df).join(
                affected_buckets_df, "slot_hash", "left_semi"
            )
        )
        legs_df = join_lookup(
            legs_df, _find_two_sided_buckets(legs_df), ["slot_hash"], "left_semi"
        )
        sales_df = join_lookup(
            legs_df.filter(is_sale()), _collect_purchase_times(legs_df), _BUCKET_KEYS
        )
        reversals_df = sales_df.withColumns(
            {"sold_at": col("timestamp"), "bought_at": self._last_match()}
        )
        self.alerts.upsert(reversals_df.filter(all_not_null("bought_at")), label)

    def _in_slots(self, legs_df: DataFrame) -> DataFrame:
        """Assign each sale to its time bucket, and each purchase to its bucket and the next."""
        bucket = time_bucket_index("timestamp", self.within_seconds)
        buckets = explode(sequence(bucket, bucket + is_purchase().cast("long")))
        return legs_df.withColumn("span", buckets).withColumn(
            "slot_hash", xxhash64(*_BUCKET_KEYS)
        )

    def _last_match(self) -> Column:
        window_start = add_seconds("timestamp", -self.within_seconds)
        sale_id = col("operation_id")

        def matches_sale(purchase: Column) -> Column:
            is_other_trade = (purchase.least_id != sale_id) | (
                purchase.greatest_id != sale_id
            )
            return (
                purchase.timestamp.between(window_start, col("timestamp"))
                & is_other_trade
            )

        return array_max(F.filter("purchases", matches_sale).timestamp)


def _find_two_sided_buckets(legs_df: DataFrame) -> DataFrame:
    """Find the few buckets with both a sale and a purchase, grouping by bucket hash only."""
    has_both_sides = (bool_or(is_sale()) & bool_or(is_purchase())).alias("has_both")
    return (
        legs_df.groupBy("slot_hash")
        .agg(has_both_sides)
        .filter("has_both")
        .select("slot_hash")
    )


def _collect_purchase_times(legs_df: DataFrame) -> DataFrame:
    """Collect each bucket's purchases into one entry per second to bound comparisons per sale.

    The min and max IDs are enough to check whether a second contains an ID other than the sale's.
    """
    return (
        legs_df.filter(is_purchase())
        .groupBy(*_BUCKET_KEYS, "timestamp")
        .agg(
            F.min("operation_id").alias("least_id"),
            F.max("operation_id").alias("greatest_id"),
        )
        .groupBy(*_BUCKET_KEYS)
        .agg(
            collect_list(struct("timestamp", "least_id", "greatest_id")).alias(
                "purchases"
            )
        )
    )
