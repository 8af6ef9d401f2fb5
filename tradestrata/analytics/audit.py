"""Audit queries that track how trades change across batches.

``batch_records`` holds the row that each batch stored for each id, from `deduplicate_per_batch` or
a bronze table's `batch_history`. It has at most one row per id and batch, even after redelivery.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    concat_ws,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tradestrata.functions.times import BATCH_SECONDS, add_seconds
from tradestrata.functions.trades import all_not_null
from tradestrata.operators.key_filter import key_filter
from tradestrata.operators.skew import join_lookup
from tradestrata.schemas import LONG, SIDES, STRING, TRADE_COLUMNS, build_schema

# The totals that a reader observed in one layer at a point in time.
OBSERVATION_SCHEMA = build_schema(layer=STRING, **dict.fromkeys(SIDES, LONG))

_VALUE_COLUMNS = [name for name in TRADE_COLUMNS if name != "operation_id"]


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the trades inserted or updated between two snapshots, each with one row per id."""

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        values = struct(*_VALUE_COLUMNS).alias(name)
        return df.filter(all_not_null("operation_id")).select("operation_id", values)

    is_update = col("old").isNotNull()
    changed_columns = (
        when(~col("old")[c].eqNullSafe(col("new")[c]), c) for c in _VALUE_COLUMNS
    )
    return (
        pack_values(new, "new")
        .join(pack_values(old, "old"), "operation_id", "left")
        .filter(~col("new").eqNullSafe(col("old")))
        .select(
            "operation_id",
            when(is_update, "updated").otherwise("inserted").alias("change"),
            when(is_update, concat_ws(",", *changed_columns)).alias("changed_columns"),
            col("old.price").alias("old_price"),
            col("new.price").alias("new_price"),
        )
    )


def build_version_history(
    batch_records: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Build an SCD Type 2 history of trades, with version numbers and validity intervals."""
    values = struct(*_VALUE_COLUMNS)
    batch_end = add_seconds("batch_start", batch_seconds)
    return (
        batch_records.filter(all_not_null("operation_id"))
        .withColumn(
            "is_repeat", values.eqNullSafe(lag(values).over(_operation_batch_window()))
        )
        .filter("NOT is_repeat")
        .select(
            *TRADE_COLUMNS,
            row_number().over(_operation_batch_window()).cast("long").alias("version"),
            batch_end.alias("valid_from"),
            lead(batch_end).over(_operation_batch_window()).alias("valid_to"),
        )
    )


def find_stale_overwrites(existing: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Find upserts that replaced a timestamped row with one whose timestamp is older or null."""
    incoming = batch_records.filter(all_not_null("operation_id")).select(
        "operation_id", "batch_start", "sequence_number", "timestamp"
    )
    initial_timestamps = (
        join_lookup(
            existing, incoming.select("operation_id"), ["operation_id"], "left_semi"
        )
        .groupBy("operation_id")
        .agg(F.max("timestamp").alias("timestamp"))
    )
    timeline = incoming.unionByName(
        initial_timestamps, allowMissingColumns=True
    ).select(
        "operation_id",
        "batch_start",
        "sequence_number",
        lag("timestamp").over(_operation_batch_window()).alias("stored_timestamp"),
        col("timestamp").alias("incoming_timestamp"),
    )
    incoming_ts = col("incoming_timestamp")
    is_stale = incoming_ts.isNull() | (incoming_ts < col("stored_timestamp"))
    return timeline.filter(all_not_null("stored_timestamp") & is_stale)


def count_exchange_changes(batch_records: DataFrame) -> DataFrame:
    """Count the updates that changed a trade's exchange, including to or from null."""
    previous = lag(struct("exchange")).over(_operation_batch_window())
    return (
        batch_records.filter(all_not_null("operation_id"))
        .withColumn("previous", previous)
        .filter(col("previous") != struct("exchange"))
        .groupBy(
            col("previous.exchange").alias("from_exchange"),
            col("exchange").alias("to_exchange"),
        )
        .agg(count("*").alias("moves"), count_distinct("operation_id").alias("trades"))
    )


def _operation_batch_window() -> WindowSpec:
    return Window.partitionBy("operation_id").orderBy(asc_nulls_first("batch_start"))


def count_torn_reads(
    observations: DataFrame, existing: DataFrame, batch_records: DataFrame
) -> DataFrame:
    """Count the observations per layer whose totals do not match those at any batch boundary."""
    unmatched = observations.join(
        compute_totals_by_batch(existing, batch_records), list(SIDES), "left_anti"
    )
    return unmatched.groupBy("layer").agg(count("*").alias("torn_reads"))


def compute_totals_by_batch(existing: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Return a table's sale and purchase counts in its initial state and after each batch.

    A row is counted from its own batch until the next batch with the same id. Ids that are
    definitely not in both inputs are filtered out before the join.
    """
    candidates = key_filter(existing, batch_records, "operation_id")
    unmatched = key_filter(existing, batch_records, "operation_id", "ANTI")
    updates = key_filter(batch_records, candidates, "operation_id")
    first_batches = updates.groupBy("operation_id").agg(
        F.min("batch_start").alias("until")
    )
    batch_window = Window.partitionBy("operation_id").orderBy("batch_start")
    next_batch = when(
        all_not_null("operation_id"), lead("batch_start").over(batch_window)
    )
    validity_intervals = (
        join_lookup(candidates, first_batches, ["operation_id"], "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .unionByName(
            batch_records.withColumn("until", next_batch), allowMissingColumns=True
        )
    )
    exploded_bounds = posexplode(array("batch_start", "until")).alias("end", "at")
    endpoints = validity_intervals.select("operation", exploded_bounds)
    delta = when(col("end") == 0, 1).when(all_not_null("at"), -1)
    deltas = (
        endpoints.groupBy("at")
        .pivot("operation", list(SIDES.values()))
        .agg(F.sum(delta))
    )
    # The unpartitioned window holds only one row per batch.
    totals = (
        F.sum(operation).over(Window.orderBy("at")) for operation in SIDES.values()
    )
    baseline = existing.sparkSession.range(1).select(
        lit(None).cast("timestamp").alias("at")
    )
    deltas_with_baseline = deltas.unionByName(baseline, allowMissingColumns=True)
    return deltas_with_baseline.select(*map(zeroifnull, totals)).toDF(*SIDES)
