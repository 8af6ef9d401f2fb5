"""Helpers for setting up scratch lakehouse layers from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tradestrata.operators.routing import union_with_label
from tradestrata.plans.bronze import BronzeTable
from tradestrata.plans.layers import Lakehouse, SideTables
from tradestrata.schemas import SIDES, TRADE_SCHEMA
from tradestrata.sources.catalog import Table
from tradestrata.sources.datasets import get_input_path, load, load_silver
from tradestrata.sources.scratch import new_scratch_path


def bronze_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze trades input table, the source for most reports."""
    return load(spark, data_dir, "bronze_trades")


def create_empty_bronze(spark: SparkSession, **options) -> BronzeTable:
    """Create an empty bronze table in scratch space."""
    return BronzeTable(spark, new_scratch_path(spark, "bronze"), **options)


def copy_bronze_table(spark: SparkSession, data_dir: str, **options) -> BronzeTable:
    """Copy the input trades into a new bronze table in scratch space."""
    bronze = create_empty_bronze(spark, **options)
    bronze.overwrite(bronze_trades(spark, data_dir))
    return bronze


def copy_silver_tables(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse
) -> SideTables:
    """Overwrite the lakehouse's silver tables with the silver input data."""
    silver = lakehouse.silver.open(spark, TRADE_SCHEMA)
    silver.table.overwrite(union_with_label(load_silver(spark, data_dir), "side"))
    return silver


def create_scratch_lakehouse(
    spark: SparkSession, data_dir: str, *layers: str
) -> Lakehouse:
    """Create a scratch lakehouse with the given layers as external tables over the input files."""
    lakehouse = Lakehouse.in_scratch(spark)
    silver_name = lakehouse.table_name("silver")
    tables_by_layer = {
        "bronze": {"bronze_trades": lakehouse.table_name("bronze")},
        "silver": {f"silver_{side}": silver_name.with_suffix(side) for side in SIDES},
    }
    for layer in layers:
        for source, name in tables_by_layer[layer].items():
            Table(
                spark, get_input_path(data_dir, source), TRADE_SCHEMA, name
            ).create_if_absent()
    return lakehouse
