"""Tests that queries with batch-dependent results write each batch separately."""

from collections import Counter
from datetime import timedelta

from tests.builders import delivery, make_message, write_input_tables
from tests.comparison import assert_rows_equal
from tradestrata.queries import ingest
from tradestrata.sources.versioned import CHANGE, FOLD


def write_batches(data_dir, n_batches):
    arrival_times = [
        ingest.SCHEMA_EVOLVED_AT + timedelta(seconds=100 * (batch - 2))
        for batch in range(n_batches)
    ]
    messages = [
        make_message(
            {"operation_id": f"t{batch}", "urgent": True}, arrival_time=arrival_time
        )
        for batch, arrival_time in enumerate(arrival_times)
    ]
    deliveries = [delivery(arrival_time=arrival_time) for arrival_time in arrival_times]
    write_input_tables(data_dir, trade_feed=deliveries, trade_messages=messages)


def count_table_writes(spark, query, data_dir, scratch_dir):
    """Run a query in an isolated scratch directory and count writes by table and write type."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(scratch_dir))
    query(session, data_dir)
    write_dirs = [marker.parent for marker in scratch_dir.rglob("write_id=*/_SUCCESS")]
    return Counter(
        (write_dir.parent, write_dir.name.split("-")[2]) for write_dir in write_dirs
    )


def test_ingest_writes_each_batch_and_auto_compacts(spark, tmp_path):
    write_batches(str(tmp_path), 30)
    write_counts = count_table_writes(
        spark, ingest.bronze_ingest, str(tmp_path), tmp_path / "scratch"
    )
    assert {kind: count for (_, kind), count in write_counts.items()} == {
        CHANGE: 30,
        FOLD: 1,
    }


def test_new_columns_are_populated_only_after_schema_evolution(spark, tmp_path):
    write_batches(str(tmp_path), 3)
    evolved_df = ingest.bronze_schema_evolution(spark, str(tmp_path))
    expected = [("t0", None), ("t1", None), ("t2", True)]
    assert_rows_equal(evolved_df.select("operation_id", "urgent"), expected)
