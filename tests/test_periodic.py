"""Tests for the periodic jobs that run downstream of ingestion."""

import pytest

from tests.builders import delivery, create_feed_df, create_df, make_trade
from tests.comparison import assert_rows_equal
from tradestrata.plans.layers import Lakehouse
from tradestrata.plans.silver import run_silver
from tradestrata.schemas import TRADE_SCHEMA

TRIGGER_INTERVAL = "100 milliseconds"


@pytest.mark.parametrize("primary_key", ["operation_id", "symbol"])
def test_silver_drops_removed_trades_not_referenced_by_any_batch(spark, primary_key):
    lakehouse = Lakehouse.in_scratch(spark, primary_key=primary_key)
    bronze = lakehouse.bronze.open(spark)
    bronze.overwrite(create_df(spark, [make_trade("gone")]))
    run_silver(spark, lakehouse.silver)
    synced_version = bronze.version()
    if primary_key == "operation_id":
        bronze.delete(create_df(spark, [make_trade("gone")]).select("operation_id"))
    bronze.apply(create_feed_df(spark, delivery("new")))
    update = bronze.update_between(synced_version, bronze.version())
    silver = run_silver(spark, lakehouse.silver, update=update)
    assert_rows_equal(silver.table.read().select("operation_id"), [("new",)])
