"""Silver layer: split bronze trades into a sales table and a purchases table."""

from pyspark.sql import DataFrame, SparkSession

from tradestrata.functions.text import empty_to_null
from tradestrata.functions.trades import has_side, side_table_name
from tradestrata.operators.conform import conform_to_schema
from tradestrata.plans.bronze import BronzeUpdate
from tradestrata.plans.layers import LayerSettings, SideTables
from tradestrata.schemas import TRADE_SCHEMA
from tradestrata.sources.catalog import read_catalog_table


def conform_to_silver(trades: DataFrame) -> DataFrame:
    """Conform trades to the silver schema and convert empty exchanges to null."""
    return conform_to_schema(trades, TRADE_SCHEMA).withColumn(
        "exchange", empty_to_null("exchange")
    )


def with_side(trades: DataFrame) -> DataFrame:
    """Add ``side`` to sales and purchases, filtering out any other operation or spelling."""
    return (
        conform_to_silver(trades)
        .filter(has_side())
        .withColumn("side", side_table_name())
    )


def run_silver(
    spark: SparkSession,
    settings: LayerSettings,
    append: bool = False,
    update: BronzeUpdate | None = None,
) -> SideTables:
    """Write all bronze sales and purchases to the two silver tables in one atomic write.

    By default the tables are overwritten, so the job is idempotent. With ``append``, every run
    adds another copy of each trade it reads from bronze.

    Given a bronze ``update`` since the last run, write only that increment and preserve other rows.
    """
    trades, replace_scope = update or BronzeUpdate(
        read_catalog_table(spark, settings.input_name)
    )
    silver_trades = with_side(trades)
    silver = settings.open(spark, TRADE_SCHEMA)
    if append:
        silver.table.append(silver_trades)
    elif replace_scope:
        silver.table.replace(replace_scope, silver_trades)
    else:
        silver.table.overwrite(silver_trades)
    return silver
