"""Periodic refresh of the silver and gold layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit

from tradestrata.operators.routing import union_with_label
from tradestrata.plans.bronze import BronzeUpdate
from tradestrata.plans.gold import run_gold
from tradestrata.plans.layers import Lakehouse, SideTables
from tradestrata.plans.silver import run_silver
from tradestrata.schemas import (
    EXCHANGE_COUNT_SCHEMA,
    SIDES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tradestrata.sources.versioned import VersionedTable

_GOLD_HISTORY_SCHEMA = build_schema(
    build_schema(refreshed_at=TIMESTAMP, operation=STRING), EXCHANGE_COUNT_SCHEMA
)


def run_refresh(
    spark: SparkSession,
    lakehouse: Lakehouse,
    append: bool = False,
    update: BronzeUpdate | None = None,
) -> SideTables:
    """Run the silver job and then the gold job; a silver failure leaves gold unchanged."""
    run_silver(spark, lakehouse.silver, append, update)
    return run_gold(spark, lakehouse.gold)


def record_refresh(
    lakehouse: Lakehouse, gold: SideTables, refreshed_at: datetime
) -> None:
    """Snapshot gold counts before the next refresh overwrites them; idempotent per timestamp."""
    counts = union_with_label(
        {SIDES[side]: df for side, df in gold.read().items()}, "operation"
    )
    snapshot = counts.withColumn("refreshed_at", lit(refreshed_at)).hint("rebalance")
    history = _get_history_table(counts.sparkSession, lakehouse)
    history.append(snapshot, f"at_{int(refreshed_at.timestamp())}")


def read_refresh_history(spark: SparkSession, lakehouse: Lakehouse) -> DataFrame:
    """Return the recorded gold counts, with the change since the prior refresh in ``appended``."""
    window = Window.partitionBy("operation", "exchange").orderBy("refreshed_at")
    count_delta = col("count_operations") - lag("count_operations", default=0).over(
        window
    )
    return (
        _get_history_table(spark, lakehouse).read().withColumn("appended", count_delta)
    )


def _get_history_table(spark: SparkSession, lakehouse: Lakehouse) -> VersionedTable:
    return VersionedTable(
        spark, f"{lakehouse.root}/gold/refresh_history", _GOLD_HISTORY_SCHEMA
    )
