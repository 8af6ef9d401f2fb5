"""Batch jobs triggered by committed ingest batches, running in the same Spark application.

The ingest job writes a marker file for each committed batch, and each job is a file stream on the
marker folder. Bronze's own markers cannot be used because Spark ignores ``_SUCCESS`` files.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradestrata.functions.times import REFRESH_SECONDS
from tradestrata.plans.dashboard import layer_sql
from tradestrata.plans.layers import Lakehouse
from tradestrata.plans.refresh import run_refresh
from tradestrata.schemas import TRADE_SCHEMA
from tradestrata.sources.folders import Folder
from tradestrata.sources.scratch import new_scratch_path
from tradestrata.sources.versioned import VersionedTable


def start_refresh(
    spark: SparkSession,
    lakehouse: Lakehouse,
    marker_folder: Folder,
    interval: str = f"{REFRESH_SECONDS} seconds",
) -> StreamingQuery:
    """Rebuild silver and gold now, then update them after new batches, at most once per interval.

    Updates are incremental: only trades from new batches are written to silver. Silver is fully
    rebuilt when another job has written to it or bronze has a new snapshot, so bronze compaction
    also limits how many incremental updates accumulate.
    """
    bronze, silver = (
        lakehouse.bronze.open(spark),
        lakehouse.silver.open(spark, TRADE_SCHEMA).table,
    )
    last_bronze_version = last_silver_version = None

    def refresh() -> None:
        nonlocal last_bronze_version, last_silver_version
        bronze_version = bronze.version()
        if bronze_version != last_bronze_version:
            base_version = (
                last_bronze_version if silver.version() == last_silver_version else None
            )
            run_refresh(
                spark,
                lakehouse,
                update=bronze.update_between(base_version, bronze_version),
            )
            last_bronze_version, last_silver_version = bronze_version, silver.version()

    refresh()
    return _start_periodic_job(spark, marker_folder, refresh, interval)


def start_dashboard_query(
    lakehouse: Lakehouse,
    query: str,
    results_table: VersionedTable,
    marker_folder: Folder,
    interval: str,
) -> StreamingQuery:
    """Append a dashboard query's results to a table after new batches, at most once per interval."""

    def append_results() -> None:
        results_table.append(
            layer_sql(results_table.spark, lakehouse, query).hint("rebalance")
        )

    return _start_periodic_job(
        results_table.spark, marker_folder, append_results, interval
    )


def _start_periodic_job(
    spark: SparkSession, marker_folder: Folder, job: Callable[[], None], interval: str
) -> StreamingQuery:
    marker_folder.create()
    markers_df = spark.readStream.text(marker_folder.path)
    writer = markers_df.writeStream.option(
        "checkpointLocation", new_scratch_path(spark, "follower")
    )
    return (
        writer.trigger(processingTime=interval).foreachBatch(lambda *_: job()).start()
    )
