"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.builders import delivery, create_feed_df, create_df, make_trade
from tests.comparison import get_physical_plan
from tradestrata.operators.codec import json_decode
from tradestrata.operators.skew import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    broadcast_if_small,
    build_hot_key_predicate,
    join_lookup,
)
from tradestrata.operators.upsert import merge_upsert
from tradestrata.plans.bronze import ARRIVAL, EVENT_TIME, BronzeTable
from tradestrata.plans.silver import with_side
from tradestrata.queries import activity, ingest, prices
from tradestrata.queries.workspace import bronze_trades
from tradestrata.sources.catalog import read_catalog_table
from tradestrata.sources.datasets import load
from tradestrata.sources.scratch import ensure_scratch_root, stage

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_BYTES: 0}

# Lower the AQE skew join thresholds so that small test datasets trigger the optimization.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def count_shuffled_rows(sc, job_group):
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_silver_split_pushes_down_filter_without_shuffle(spark, awkward_dir):
    plan = get_physical_plan(with_side(bronze_trades(spark, awkward_dir)))
    assert "In(operation, [purchase,sale])" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (prices.symbol_risk, "symbol:string,timestamp:timestamp,price:double"),
        (activity.volume_spikes, "timestamp:timestamp,exchange:string"),
    ],
)
def test_reports_prune_unused_columns(spark, awkward_dir, query, columns):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(query(spark, awkward_dir))
    ) == [columns]


def test_latest_per_key_drops_superseded_versions_before_shuffle(spark, awkward_dir):
    assert "row_number(), 1, Partial" in get_physical_plan(
        ingest.latest_per_key(spark, awkward_dir)
    )


def test_payload_is_parsed_once_without_python_udf(spark, awkward_dir):
    trades_df = json_decode(load(spark, awkward_dir, "trade_messages"))
    plan = get_physical_plan(
        trades_df.filter("NOT malformed AND price > 0 AND symbol != exchange")
    )
    assert plan.count("from_json(") == 1 and "Python" not in plan


def test_bronze_view_prunes_snapshot_partitions(spark, lakehouse):
    bronze = lakehouse.bronze.open(spark)
    bronze.overwrite(
        create_df(
            spark, [make_trade("a"), make_trade("b"), make_trade("c", exchange="WEST")]
        )
    )
    bronze.apply(create_feed_df(spark, delivery("a", exchange="WEST")))
    east_df = read_catalog_table(spark, bronze.name).filter("exchange = 'EAST'")
    assert re.search(
        r"PartitionFilters: .*-load-.*exchange#\d+ = EAST", get_physical_plan(east_df)
    )
    assert [row.operation_id for row in east_df.collect()] == ["b"]


@pytest.fixture
def facts(spark):
    return spark.range(0, 90_000, 1, 8).withColumn(
        "k", expr("if(id % 3 = 0, 0, id % 500)")
    )


def test_lookup_is_broadcast_only_within_size_threshold(facts, configure):
    counts_df = facts.groupBy("k").count()
    assert "BroadcastHashJoin" in get_physical_plan(
        facts.join(broadcast_if_small(counts_df), "k")
    )

    configure({BROADCAST_BYTES: 1_000, **AGGRESSIVE_SKEW_JOIN_CONF})
    joined_df = facts.join(broadcast_if_small(counts_df), "k")
    assert len(joined_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("how", "count"), [("left", 90_000), ("left_anti", 30_000)])
def test_hot_key_spans_partitions_when_lookup_is_too_large_to_broadcast(
    facts, configure, how, count
):
    configure({BROADCAST_BYTES: 1_000, ROWS_PER_TASK: 1_000})
    even_keys_df = facts.filter("k % 2 = 0").select("k").distinct()
    joined_df = join_lookup(facts, even_keys_df, ["k"], how).withColumn(
        "task", spark_partition_id()
    )
    rows = joined_df.collect()
    assert len(rows) == count
    assert (
        max(Counter(row.task for row in rows if row.k == 0).values(), default=0) < 4_000
    )


@pytest.mark.parametrize(("policy", "joins"), [(ARRIVAL, 1), (EVENT_TIME, 2)])
def test_bronze_read_uses_skew_join_for_hot_key(
    spark, facts, configure, tmp_path, policy, joins
):
    configure({**NO_BROADCAST_CONF, **AGGRESSIVE_SKEW_JOIN_CONF})
    default_columns = {name: lit(value) for name, value in make_trade().items()}
    bronze = BronzeTable(spark, str(tmp_path), policy=policy)
    bronze.overwrite(
        facts.withColumns(
            default_columns | {"operation_id": col("k"), "price": col("id")}
        )
    )
    bronze.apply(create_feed_df(spark, delivery("0"), delivery("1", traded=-1)))
    bronze_df = bronze.read()
    assert Counter(row.operation_id for row in bronze_df.collect())["0"] == 1
    assert (
        len(set(re.findall(r"\(skew=true\) (Left\w+)", get_physical_plan(bronze_df))))
        == joins
    )


def test_unchanged_bronze_rows_bypass_shuffle(spark, facts, configure, tmp_path):
    configure(NO_BROADCAST_CONF)
    default_columns = {name: lit(value) for name, value in make_trade().items()}
    bronze = BronzeTable(spark, str(tmp_path))
    bronze.overwrite(facts.withColumns(default_columns | {"operation_id": col("id")}))
    bronze.apply(
        create_feed_df(spark, *(delivery(str(i), price=1.0) for i in range(100)))
    )

    sc = spark.sparkContext
    sc.setJobGroup(tmp_path.name, "reading bronze")
    assert Counter(bronze.read().toArrow()["price"].to_pylist()) == {
        10.0: 89_900,
        1.0: 100,
    }
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 100 <= count_shuffled_rows(sc, tmp_path.name) < 2_000


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST_CONF])
def test_bronze_read_shuffles_new_trades_once(spark, configure, tmp_path, limits):
    configure(limits)
    bronze = BronzeTable(spark, str(tmp_path))
    bronze.apply(create_feed_df(spark, delivery("0", price=1.0)))
    bronze.compact()
    bronze.apply(create_feed_df(spark, *(delivery(str(i), 1) for i in range(1_000))))

    sc = spark.sparkContext
    sc.setJobGroup(tmp_path.name, "reading bronze")
    assert bronze.read().toArrow()["price"].to_pylist() == [10.0] * 1_000
    sc.setLocalProperty("spark.jobGroup.id", None)
    filter_overhead_rows = 1_000 if limits else 0
    assert count_shuffled_rows(sc, tmp_path.name) < 1_100 + filter_overhead_rows


def test_merge_upsert_evaluates_target_once(spark, any_limits):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    target_df = create_df(
        spark, [make_trade("a"), make_trade("a"), make_trade("b"), make_trade(None)]
    )
    source_df = create_df(spark, [make_trade("a"), make_trade(None)])
    merged_df = merge_upsert(
        target_df.mapInArrow(count_rows, target_df.schema), source_df, "operation_id"
    )
    assert merged_df.count() == 4
    assert rows_read.value == 4


def test_hot_key_threshold_does_not_grow_with_table_size(spark, configure):
    configure({ROWS_PER_TASK: 60})
    df = spark.range(3_000_000).select(expr("if(id < 70, 0, id) AS k"))
    matched_key_counts = Counter(
        row.k for row in df.filter(build_hot_key_predicate(df, ["k"])).collect()
    )
    assert matched_key_counts[0] == 70 and len(matched_key_counts) < 60


def test_only_keys_above_row_threshold_are_hot(spark, configure):
    df = spark.range(3_000).select(expr("if(id % 3 = 0, 0, id) AS k"))
    assert build_hot_key_predicate(df, ["k"]) is None
    configure({ROWS_PER_TASK: 999})
    assert df.filter(build_hot_key_predicate(df, ["k"])).distinct().collect() == [(0,)]


def test_cluster_scratch_root_requires_configured_checkpoint_dir():
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match="all executors share"):
        ensure_scratch_root(SimpleNamespace(sparkContext=sc, conf={}))
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        ensure_scratch_root(SimpleNamespace(sparkContext=sc, conf=conf))
        == "hdfs:///shared"
    )


def test_local_scratch_root_defaults_to_a_single_temp_dir():
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=sc, conf={})
    assert Path(ensure_scratch_root(session)).is_dir()
    assert checkpoint_dirs == [None, ensure_scratch_root(session)]


def test_staged_files_are_written_under_scratch_root(spark):
    files = stage(spark.range(3)).inputFiles()
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    root = urlparse(checkpoint_dir).path
    assert files and all(urlparse(file).path.startswith(root) for file in files)
