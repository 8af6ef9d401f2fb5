"""End-to-end pipeline run from pending trades to gold, with row count reconciliation."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradestrata.operators.routing import union_with_label
from tradestrata.plans.gold import count_by_exchange
from tradestrata.plans.layers import Lakehouse
from tradestrata.plans.publish import PublishSettings, run_publish
from tradestrata.plans.refresh import run_refresh
from tradestrata.schemas import EXCHANGE_COUNT_SCHEMA
from tradestrata.settings import setting
from tradestrata.sources.keyed import AggregateTable, build_sum_aggregates
from tradestrata.streaming.ingest import IngestSettings, start_ingest


@dataclass(frozen=True, kw_only=True)
class DeliverySettings(PublishSettings, Lakehouse):
    """Settings for the trade stream and the destination lakehouse."""

    source_options: Mapping[str, str] | None = setting(
        "options to read the target with", None
    )
    source_columns: Mapping[str, str] | None = setting(
        "SQL for each column of a message", None
    )

    @property
    def ingest(self) -> IngestSettings:
        """Settings for an ingest job that drains the published messages."""
        return IngestSettings(
            **vars(self.bronze),
            source=self.target,
            source_format=self.target_format,
            source_options=self.source_options or self.target_options,
            source_columns=self.source_columns,
            checkpoint=f"{self.root}/checkpoints/ingest",
            drain=True,
        )


def run_delivery(outbox_df: DataFrame, settings: DeliverySettings) -> DataFrame:
    """Publish and ingest an outbox, refresh the layers, and return each step's counts by exchange.

    ``superseded`` counts messages replaced by another version of the same trade, and ``unrouted``
    counts bronze rows that are neither sales nor purchases. All counts except ``pending`` are
    cumulative across runs.
    """
    spark = outbox_df.sparkSession
    run_publish(outbox_df, settings)
    start_ingest(spark, settings.ingest).awaitTermination()
    step_counts = {
        "pending": count_by_exchange(outbox_df),
        "published": _count_messages_per_key(spark, settings),
        "bronze_rows": count_by_exchange(settings.bronze.open(spark).read()),
        **run_refresh(spark, settings).read(),
    }
    pivoted = (
        union_with_label(step_counts, "step")
        .groupBy("exchange")
        .pivot("step", list(step_counts))
    )
    dropped_counts = {
        "superseded": col("published") - col("bronze_rows"),
        "unrouted": col("bronze_rows") - col("sales") - col("purchases"),
    }
    return pivoted.sum("count_operations").fillna(0).withColumns(dropped_counts)


def _count_messages_per_key(
    spark: SparkSession, settings: DeliverySettings
) -> DataFrame:
    """Count messages per partition key using a dedicated consumer, which works with any connector."""
    path = f"{settings.root}/live/published"
    counts_table = AggregateTable(
        spark, path, EXCHANGE_COUNT_SCHEMA, build_sum_aggregates("count_operations")
    )
    consumer = replace(
        settings.ingest, checkpoint=f"{settings.root}/checkpoints/published"
    )

    def append_counts(batch_df: DataFrame, label: str) -> None:
        counts_table.append(count_by_exchange(batch_df), label)

    keys_df = consumer.messages(spark).select(col("partition_key").alias("exchange"))
    consumer.start(keys_df, append_counts).awaitTermination()
    return counts_table.read()
