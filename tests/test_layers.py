"""Tests for the silver and gold jobs, table repair, and SQL over the lakehouse layers."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import BASE_TIME, timestamp_at, create_df, make_trade
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tradestrata import schemas
from tradestrata.operators.routing import union_with_label
from tradestrata.plans.refresh import run_refresh
from tradestrata.plans.silver import run_silver, with_side
from tradestrata.plans.silver_repair import (
    diff_with_bronze,
    repair_duplicates,
    sync_with_bronze,
)
from tradestrata.queries.workspace import bronze_trades, copy_silver_tables
from tradestrata.sources.versioned import VersionedTable
from tradestrata.streaming.delivery import DeliverySettings, run_delivery


def populate_bronze(spark, lakehouse, *trades):
    lakehouse.bronze.open(spark).overwrite(create_df(spark, trades))


def read_gold(spark, lakehouse):
    return union_with_label(
        lakehouse.gold.open(spark, schemas.EXCHANGE_COUNT_SCHEMA).read(), "side"
    )


def fail_on_purchases(monkeypatch):
    """Patch trade table writes to fail during Spark execution on any purchase row."""
    original_save = VersionedTable._save

    def save_or_fail(table, df, write):
        if "side" in df.columns and "symbol" in df.columns:
            error_expr = when(
                col("side") == "purchases", raise_error(lit("no space left"))
            )
            df = df.withColumn("symbol", error_expr.otherwise(col("symbol")))
        original_save(table, df, write)

    monkeypatch.setattr(VersionedTable, "_save", save_or_fail)


def test_settings_are_trimmed_and_validated(lakehouse):
    assert replace(lakehouse.silver, table=" trades\n").table == "trades"
    with pytest.raises(ValueError, match="blank"):
        replace(lakehouse.silver, path="  ")
    with pytest.raises(ValueError, match="one of"):
        replace(lakehouse, policy="newest")


def test_refresh_is_idempotent_unless_appending(spark, lakehouse):
    populate_bronze(
        spark,
        lakehouse,
        make_trade(),
        make_trade(operation="purchase"),
        make_trade(operation="SALE"),
    )
    for append, count in [(False, 1), (False, 1), (True, 2)]:
        run_refresh(spark, lakehouse, append)
        expected = [("sales", "EAST", count), ("purchases", "EAST", count)]
        assert_rows_equal(read_gold(spark, lakehouse), expected)
    assert all(
        "/exchange=EAST/" in file for file in read_gold(spark, lakehouse).inputFiles()
    )


def test_repair_duplicates_is_idempotent(spark, lakehouse, awkward_dir):
    silver = copy_silver_tables(spark, awkward_dir, lakehouse)
    deduplicated_rows = collect_sorted_rows(repair_duplicates(silver).drop("copies"))
    assert_rows_equal(union_with_label(silver.read(), "side"), deduplicated_rows)
    assert_rows_equal(
        repair_duplicates(silver), [(*row, 1) for row in deduplicated_rows]
    )


def test_silver_matches_bronze_after_sync(spark, lakehouse, awkward_dir, any_limits):
    silver = copy_silver_tables(spark, awkward_dir, lakehouse)
    bronze_df = bronze_trades(spark, awkward_dir).filter(
        "exchange IN ('EAST', 'N/2', '007')"
    )
    sync_with_bronze(bronze_df, silver)
    assert_rows_equal(silver.table.read(), collect_sorted_rows(with_side(bronze_df)))
    assert diff_with_bronze(bronze_df, silver).isEmpty()


def test_sync_rewrites_files_only_when_deleting_rows(spark, lakehouse):
    populate_bronze(spark, lakehouse, *[make_trade()] * 3)
    silver = run_silver(spark, lakehouse.silver)
    original_files = set(silver.table.read().inputFiles())
    for n_copies, keeps_files in [(3, True), (2, False)]:
        bronze_rows = [make_trade("new", exchange="WEST"), *[make_trade()] * n_copies]
        sync_with_bronze(create_df(spark, bronze_rows), silver)
        assert_rows_equal(silver.read()["sales"], [row.values() for row in bronze_rows])
        assert (original_files <= set(silver.table.read().inputFiles())) == keeps_files


def test_failed_repair_or_sync_preserves_existing_rows(spark, lakehouse, monkeypatch):
    existing_rows = [make_trade(), make_trade(), make_trade("p", operation="purchase")]
    populate_bronze(spark, lakehouse, *existing_rows)
    silver = run_silver(spark, lakehouse.silver)
    fail_on_purchases(monkeypatch)
    with pytest.raises(PySparkException, match="no space"):
        repair_duplicates(silver)
    with pytest.raises(PySparkException, match="no space"):
        sync_with_bronze(create_df(spark, existing_rows[1:]), silver)
    assert_rows_equal(
        silver.table.read().drop("side"), [row.values() for row in existing_rows]
    )


def test_delivery_supports_custom_connector_and_file_format(spark, lakehouse, tmp_path):
    source_columns = {
        "sequence_number": "0",
        "arrival_time": "timestamp_seconds(0)",
        "payload": "value",
    }
    settings = DeliverySettings(
        **vars(replace(lakehouse, table_format="orc")),
        target=str(tmp_path / "lines"),
        rejects_path=str(tmp_path / "unkeyed"),
        target_format="text",
        target_columns={"value": "payload"},
        source_columns=source_columns
        | {"partition_key": "get_json_object(value, '$.exchange')"},
    )
    pending_trades = [
        make_trade(),
        make_trade(),
        make_trade("odd", operation="cancel"),
        make_trade("lost", exchange=""),
    ]
    outbox_df = create_df(
        spark,
        [row | {"traded_at": BASE_TIME} for row in pending_trades],
        schemas.OUTBOX_SCHEMA,
    )
    expected_counts = [("EAST", 3, 3, 2, 1, 0, 1, 1), (None, 1, 0, 0, 0, 0, 0, 0)]
    assert_rows_equal(run_delivery(outbox_df, settings), expected_counts)
    silver_df = settings.silver.open(spark, schemas.TRADE_SCHEMA).table.read()
    for layer_df in (
        settings.bronze.open(spark).read(),
        silver_df,
        read_gold(spark, settings),
    ):
        assert {file.rpartition(".")[2] for file in layer_df.inputFiles()} == {"orc"}
