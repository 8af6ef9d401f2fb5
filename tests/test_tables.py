"""Tests for plain, versioned, keyed and bronze tables."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, xxhash64

from tests.awkward_tables import EXCHANGES
from tests.builders import (
    timestamp_at,
    delivery,
    create_feed_df,
    create_df,
    read_table,
    make_trade,
    create_df_from_tuples,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tradestrata import schemas
from tradestrata.plans.bronze import ARRIVAL, EVENT_TIME, BronzeTable, load_json_lines
from tradestrata.sources.catalog import Table, read_catalog_table
from tradestrata.sources.keyed import KeyedTable
from tradestrata.sources.versioned import VersionedTable


def read_prices(table):
    return table.read().select("operation_id", "price")


def with_injected_failure(df):
    return df.repartition(2).withColumn("symbol", raise_error("symbol").cast("string"))


@pytest.fixture
def bronze(spark, tmp_path):
    return BronzeTable(spark, str(tmp_path / "bronze"))


@pytest.mark.parametrize("kind", [Table, VersionedTable])
def test_catalog_tables_handle_special_partition_values(spark, lakehouse, kind):
    def create_table(name):
        path = f"{lakehouse.root}/shared"
        full_name = lakehouse.table_name("silver", name)
        return kind(
            spark, path, schemas.TRADE_SCHEMA, full_name, "exchange"
        ).create_if_absent()

    exchanges = [
        *EXCHANGES,
        " ",
        "EAST ",
        "Zo\u00eb",
        "Zoe\u0308",
        "a=b,[c]*:\\+",
        "..",
        "\n",
    ]
    create_table("first").append(
        create_df(spark, [make_trade(exchange=name) for name in exchanges])
    )
    for name in ("first", "in_a_new_catalog"):
        table = create_table(name)
        stored_df = read_catalog_table(spark, table.name).select("exchange")
        assert_rows_equal(stored_df, [(name or None,) for name in exchanges])
    assert stored_df.filter("exchange IS NULL").count() == 2


def test_overwrite_drops_stale_partitions_only_on_success(spark, lakehouse):
    table = lakehouse.new_table(spark, "gold", "t", schemas.TRADE_SCHEMA, "exchange")
    table.append(create_df(spark, [make_trade()]))
    with pytest.raises(PySparkException):
        table.overwrite(with_injected_failure(create_df(spark, [make_trade("b")])))
    assert_rows_equal(read_catalog_table(spark, table.name), [make_trade().values()])

    table.overwrite(create_df(spark, [make_trade(exchange="NEW")]))
    assert_rows_equal(table.read(), [make_trade(exchange="NEW").values()])
    table.overwrite(create_df(spark, []))
    assert read_catalog_table(spark, table.name).isEmpty()


def test_overwrite_replaces_all_partitions_despite_dynamic_mode(
    spark, lakehouse, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = lakehouse.new_table(spark, "gold", "t", schemas.TRADE_SCHEMA, "exchange")
    for exchange in ("OLD", "NEW"):
        table.overwrite(create_df(spark, [make_trade(exchange=exchange)]))
    assert_rows_equal(table.read().select("exchange"), [("NEW",)])


def test_writes_are_atomic_and_idempotent_per_label(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), schemas.TRADE_SCHEMA)
    table.append(create_df(spark, [make_trade("a")]), "first")
    with pytest.raises(PySparkException):
        table.overwrite(
            with_injected_failure(create_df(spark, [make_trade("b")])), "second"
        )
    assert_rows_equal(read_prices(table), [("a", 10.0)])
    for label in ("first", "second", "second"):
        table.append(create_df(spark, [make_trade("c")]), label)
    assert_rows_equal(read_prices(table), [("a", 10.0), ("c", 10.0)])


def test_self_overwrite_preserves_reader_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), schemas.TRADE_SCHEMA)
    table.overwrite(create_df(spark, [make_trade("a")]), "old")
    snapshot_df = read_prices(table)
    table.overwrite(table.read().withColumn("price", col("price") * 2))
    assert_rows_equal(snapshot_df, [("a", 10.0)])
    assert_rows_equal(read_prices(table), [("a", 20.0)])
    assert [folder.rpartition("-")[2] for folder in table.superseded_folders()] == [
        "old"
    ]


def test_composite_key_upsert_is_null_safe_and_supports_deletes(spark, tmp_path):
    def make_df(*rows):
        return create_df_from_tuples(spark, rows, "a string, b string, n long")

    table = KeyedTable(
        spark, str(tmp_path), make_df().schema, ["a", "b"], compact_after=2
    )
    table.upsert(make_df(("x", None, 1), (None, None, 1), ("x", "y", 1)))
    table.upsert(make_df(("x", None, 2)))
    assert not table.version().changes
    table.upsert(make_df((None, None, 3), ("x", "y", 0)), remove_where=col("n") == 0)
    assert_rows_equal(table.read(), [("x", None, 2), (None, None, 3)])


@pytest.mark.parametrize("one_write", [True, False])
def test_upsert_keeps_latest_event_from_latest_batch_per_key(spark, bronze, one_write):
    bronze.overwrite(
        create_df(
            spark,
            [make_trade("twice"), make_trade("twice"), make_trade(None, price=0.0)],
        )
    )
    first_batch = [
        delivery("newest", traded=9, price=1.0),
        delivery("newest", traded=1, price=2.0),
        delivery("newest", timestamp="junk", price=3.0),
        delivery("tie", price=4.0),
        delivery("tie", price=5.0),
        delivery("late", traded=9, price=6.0),
        delivery(None, price=7.0),
        delivery(None, price=8.0),
    ]
    second_batch = [
        delivery("late", batch=1, traded=1, price=9.0, exchange="WEST"),
        delivery("twice", batch=1, price=None),
        delivery(None, batch=1, price=8.0),
    ]
    for rows in (
        [first_batch + second_batch] if one_write else [first_batch, second_batch]
    ):
        bronze.apply(create_feed_df(spark, *rows))
    expected_keyed = [("newest", 1.0), ("tie", 5.0), ("late", 9.0), ("twice", None)]
    assert_rows_equal(
        read_prices(bronze), [*expected_keyed, (None, 0.0), (None, 8.0), (None, 8.0)]
    )


def test_event_time_policy_applies_across_compaction(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path), policy=EVENT_TIME)
    initial_trades = [
        make_trade("stays", timestamp=timestamp_at(5)),
        make_trade("stays", timestamp=None),
        make_trade("equal"),
    ]
    bronze.overwrite(create_df(spark, initial_trades))
    sent_first = delivery("tie", batch=1, price=1.0)
    sent_last = delivery("tie", price=2.0)
    bronze.apply(
        create_feed_df(
            spark, delivery("stays", price=3.0), delivery("equal", price=4.0), sent_last
        )
    )
    bronze.compact()
    bronze.apply(
        create_feed_df(
            spark, sent_first, delivery("equal", batch=1, timestamp=None, price=5.0)
        )
    )
    assert_rows_equal(
        read_prices(bronze),
        [("stays", 10.0), ("stays", 10.0), ("equal", 4.0), ("tie", 2.0)],
    )


def test_reopening_table_with_different_policy_raises(spark, bronze):
    bronze.create_if_absent()
    with pytest.raises(ValueError, match="arrival"):
        BronzeTable(spark, bronze.path, policy=EVENT_TIME).create_if_absent()


def test_compaction_reduces_input_files_and_preserves_history(spark, bronze):
    for batch in range(3):
        bronze.apply(
            create_feed_df(
                spark, delivery("a", batch, price=float(batch)), delivery(None, batch)
            )
        )
    rows_before = collect_sorted_rows(bronze.read())
    bronze.compact()
    assert_rows_equal(bronze.read(), rows_before)
    [compacted_file] = bronze.read().inputFiles()
    assert "-fold-" in compacted_file and "/exchange=EAST/" in compacted_file
    assert_rows_equal(
        bronze.as_of(timestamp_at(199)).select("operation_id", "price"),
        [("a", 0.0), (None, 10.0)],
    )
    assert bronze.as_of(timestamp_at(200)).count() == 3
    assert bronze.as_of(timestamp_at(99)).isEmpty()


def test_failed_compaction_leaves_table_readable(spark, bronze, monkeypatch):
    bronze.apply(create_feed_df(spark, delivery("a")))
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            "tradestrata.sources.versioned.in_even_files",
            lambda df, _: with_injected_failure(df),
        )
        bronze.compact()
    assert_rows_equal(read_prices(bronze), [("a", 10.0)])
    bronze.compact()
    assert_rows_equal(read_prices(bronze), [("a", 10.0)])


def test_compaction_preserves_concurrent_upsert(spark, bronze, monkeypatch):
    def inject_concurrent_upsert(df, _):
        BronzeTable(spark, bronze.path).apply(
            create_feed_df(spark, delivery("a", batch=1, price=2.0))
        )
        return df

    bronze.apply(create_feed_df(spark, delivery("a"), delivery("b")))
    monkeypatch.setattr(
        "tradestrata.sources.versioned.in_even_files", inject_concurrent_upsert
    )
    bronze.compact()
    assert_rows_equal(read_prices(bronze), [("a", 2.0), ("b", 10.0)])


def test_batch_rollbacks_are_cumulative_and_idempotent(spark, bronze):
    bronze.overwrite(create_df(spark, [make_trade("old"), make_trade("old")]))
    bad_batch = [
        delivery(operation_id, price=0.0)
        for operation_id in ("old", "new", "rewritten", None)
    ]
    bronze.apply(
        create_feed_df(
            spark, *bad_batch, delivery("rewritten", 1, price=1.0), delivery("last", 2)
        )
    )
    bronze.compact()
    bronze.withdraw(timestamp_at(0))
    version_after_rollback = bronze.version()
    bronze.withdraw(timestamp_at(0))
    assert bronze.version() == version_after_rollback
    bronze.withdraw(timestamp_at(200))
    assert_rows_equal(
        read_prices(bronze), [("old", 10.0), ("old", 10.0), ("rewritten", 1.0)]
    )
    [first_compaction] = bronze.superseded_folders()
    assert "-fold-" in first_compaction and "without" not in first_compaction
    with pytest.raises(ValueError, match="No batch"):
        bronze.withdraw(timestamp_at(50))


def test_file_load_quarantines_malformed_lines(spark, bronze, tmp_path):
    # Synthetic records; the second is deliberately truncated.
    lines = [
        '{"operation_id": "a", "price": 2}',
        '{"oper',
        '{"operation_id": "a", "price": 10}',
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "one.json").write_text("\n".join(lines))
    bronze.overwrite(create_df(spark, [make_trade("a"), make_trade("b")]))
    load_json_lines(bronze, str(tmp_path / "landing"), str(tmp_path / "aside"))
    assert_rows_equal(read_prices(bronze), [("a", 2.0), ("b", 10.0)])
    [(file, line)] = collect_sorted_rows(spark.read.parquet(str(tmp_path / "aside")))
    assert (Path(file).name, line) == ("one.json", lines[1])


def test_each_file_load_creates_separate_batch(spark, bronze, tmp_path):
    def write_and_load(dir_name, *lines):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "lines.json").write_text("\n".join(lines))
        return load_json_lines(
            bronze, str(tmp_path / dir_name), str(tmp_path / "aside")
        )

    write_and_load(
        "first",
        '{"operation_id": "a", "price": 1, "timestamp": "2025-01-02 00:00:00"}',
        "{}",
    )
    second_batch_start = write_and_load(
        "second", '{"operation_id": "a", "price": 2}', "{}"
    )
    assert_rows_equal(read_prices(bronze), [("a", 2.0), (None, None), (None, None)])
    bronze.withdraw(second_batch_start)
    assert_rows_equal(read_prices(bronze), [("a", 1.0), (None, None)])


@pytest.mark.parametrize("policy", [ARRIVAL, EVENT_TIME])
def test_out_of_order_chunked_load_matches_single_load(
    spark, tmp_path, awkward_dir, any_limits, policy
):
    feed_rows = read_table(awkward_dir, "trade_feed")
    single_load_table, chunked_table = (
        BronzeTable(spark, str(tmp_path / name), policy=policy) for name in "ab"
    )
    single_load_table.apply(create_feed_df(spark, *feed_rows))
    Random(9).shuffle(feed_rows)
    for index, chunk in enumerate(
        [feed_rows[:200], feed_rows[200:400], feed_rows[400:]]
    ):
        chunked_table.apply(create_feed_df(spark, *chunk))
        if index == 0:
            chunked_table.compact()
    assert_rows_equal(
        chunked_table.read(), collect_sorted_rows(single_load_table.read())
    )


def test_table_auto_compacts_when_changes_are_large_relative_to_snapshot(
    spark, tmp_path, monkeypatch
):
    def make_df(row_count):
        return spark.range(row_count, numPartitions=1).withColumn(
            "noise", xxhash64("id")
        )

    monkeypatch.setattr("tradestrata.sources.versioned._FEW_WRITES", 2)
    table = KeyedTable(spark, str(tmp_path), make_df(1).schema, ["id"])
    table.overwrite(make_df(20_000))
    for row_count, expected_change_count in [(1, 1), (1, 2), (10_000, 0)]:
        table.upsert(make_df(row_count))
        assert len(table.version().changes) == expected_change_count


def test_time_travel_reads_from_latest_preceding_compaction(spark, bronze):
    for batch in range(4):
        update = delivery("a", batch, price=float(batch))
        insert = delivery(str(batch), batch)
        bronze.apply(create_feed_df(spark, update, insert))
        if batch % 2:
            bronze.compact()
    as_of_df = bronze.as_of(timestamp_at(300))
    assert_rows_equal(as_of_df.filter("operation_id = 'a'").select("price"), [(2.0,)])
    scanned_writes = {
        tuple(file.split("write_id=")[1].split("-")[0:3:2])
        for file in as_of_df.inputFiles()
    }
    assert scanned_writes == {
        ("000000002", "fold"),
        ("000000003", "change"),
        ("000000004", "change"),
    }

    bronze.withdraw(timestamp_at(100))
    assert_rows_equal(
        bronze.as_of(timestamp_at(200)).select("operation_id", "price"),
        [("a", 0.0), ("0", 10.0)],
    )


def test_added_columns_persist_after_reopening_and_compaction(spark, lakehouse):
    bronze = lakehouse.bronze.open(spark)
    channel_schema = schemas.build_schema(channel=schemas.STRING)
    bronze.apply(create_feed_df(spark, delivery("before", channel="web")))
    for _ in range(2):
        lakehouse.bronze.open(spark).add_columns(channel_schema)
    with pytest.raises(ValueError, match="taken"):
        bronze.add_columns(schemas.build_schema(Channel=schemas.LONG))
    bronze.apply(
        create_feed_df(spark, delivery("after", channel="app", note="no column"))
    )
    bronze.compact()
    stored_df = read_catalog_table(spark, bronze.name)
    assert stored_df.columns == [*schemas.TRADE_COLUMNS, "channel"]
    assert_rows_equal(
        stored_df.select("operation_id", "channel"),
        [("before", None), ("after", "app")],
    )
