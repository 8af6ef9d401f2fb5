"""Streaming ingestion into the bronze table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradestrata.analytics.messages import (
    FIELD_TYPE_SCHEMA,
    count_field_types,
    summarize_field_types,
)
from tradestrata.operators.codec import json_decode
from tradestrata.plans.bronze import BronzeSettings, BronzeTable
from tradestrata.schemas import DELIVERY_SCHEMA, TRADE_SCHEMA, build_schema
from tradestrata.settings import setting
from tradestrata.sources.folders import Folder
from tradestrata.sources.keyed import AggregateTable, build_sum_aggregates
from tradestrata.sources.messages import read_message_stream
from tradestrata.sources.scratch import cached
from tradestrata.sources.versioned import VersionedTable
from tradestrata.streaming.consumer import Consumer

KEYLESS_TRADE_SCHEMA = build_schema(DELIVERY_SCHEMA, TRADE_SCHEMA)


@dataclass(frozen=True, kw_only=True)
class MessageConsumer(Consumer):
    """A consumer with settings for its raw message source."""

    source: str = setting("message folder or Kafka topic")
    source_format: str = setting(
        "parquet, orc, json, kafka or another Spark source", "parquet"
    )
    source_options: Mapping[str, str] | None = setting(
        "options of the Spark reader", None
    )
    source_columns: Mapping[str, str] | None = setting(
        "SQL for each column of a message", None
    )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Return the raw messages as a streaming DataFrame."""
        return read_message_stream(
            spark,
            self.source,
            self.source_format,
            self.source_options,
            self.source_columns,
        )


@dataclass(frozen=True, kw_only=True)
class IngestSettings(MessageConsumer, BronzeSettings):
    """Settings for the source stream and the target bronze table."""

    keyless_path: str | None = setting(
        "keep trades without a key here instead of in bronze", None
    )
    schema_path: str | None = setting(
        "infer the stream's schema, and keep it here", None
    )


class StreamSchema:
    """A stream's schema, inferred from all messages seen so far."""

    def __init__(self, spark: SparkSession, path: str):
        self._kinds = AggregateTable(
            spark, path, FIELD_TYPE_SCHEMA, build_sum_aggregates("count")
        )

    def read(self, table_schema: StructType = TRADE_SCHEMA) -> DataFrame:
        """Return each inferred field, its type, and whether it exists in ``table_schema``."""
        return summarize_field_types(self._kinds.read(), table_schema)

    def learn(
        self, messages_df: DataFrame, label: str, table_schema: StructType
    ) -> StructType:
        """Record a batch's field types and return the subset of ``table_schema`` present in it."""
        with cached(count_field_types(messages_df)) as types_df:
            present_fields = {
                row.field
                for row in types_df.filter(
                    types_df.field.isin(table_schema.names)
                ).collect()
            }
            self._kinds.append(types_df.hint("rebalance"), label)
        return StructType(
            [field for field in table_schema if field.name in present_fields]
        )


def decode_trades(
    messages_df: DataFrame, schema: StructType = TRADE_SCHEMA
) -> DataFrame:
    """Decode messages, dropping payloads that are not a single JSON object.

    Messages are keyed by exchange, so one shard holds a third of them. Decoding costs far more
    than a shuffle, so they are repartitioned first to remove the skew.
    """
    decoded_df = json_decode(messages_df.repartition("sequence_number"), schema)
    return decoded_df.filter("NOT malformed").drop("payload")


def start_ingest(
    spark: SparkSession, settings: IngestSettings, marker_folder: Folder | None = None
) -> StreamingQuery:
    """Upsert a stream of JSON messages into bronze, creating the table if needed.

    Each batch uses the table's current schema, so a column added while the job is running is
    populated from the next batch onward. Unknown fields are never added to the table.

    If ``marker_folder`` is given, an empty marker file is written there after each batch commits.
    """
    bronze = settings.open(spark)
    keyless_table = settings.keyless_path and VersionedTable(
        spark, settings.keyless_path, KEYLESS_TRADE_SCHEMA
    )
    schema_tracker = settings.schema_path and StreamSchema(spark, settings.schema_path)

    def ingest_batch(messages_df: DataFrame, label: str) -> None:
        table_schema = bronze.current_schema()
        batch_schema = (
            schema_tracker.learn(messages_df, label, table_schema)
            if schema_tracker
            else table_schema
        )
        missing_columns = {
            name: lit(None)
            for name in table_schema.names
            if name not in batch_schema.names
        }
        _upsert(
            decode_trades(messages_df, batch_schema).withColumns(missing_columns),
            label,
            bronze,
            keyless_table,
        )
        if marker_folder:
            marker_folder.touch(label)

    return settings.start(settings.messages(spark), ingest_batch)


def start_upsert(
    feed_df: DataFrame,
    bronze: BronzeTable,
    consumer: Consumer,
    keyless_table: VersionedTable | None = None,
) -> StreamingQuery:
    """Upsert a stream of decoded trades into bronze. With no watermark, late trades are never dropped.

    If ``keyless_table`` is given, trades with a null primary key are routed there instead.
    """
    return consumer.start(
        feed_df, lambda batch_df, label: _upsert(batch_df, label, bronze, keyless_table)
    )


def _upsert(
    batch_df: DataFrame,
    label: str,
    bronze: BronzeTable,
    keyless_table: VersionedTable | None,
) -> None:
    if keyless_table:
        has_key = col(bronze.primary_key).isNotNull()
        keyless_table.append(batch_df.filter(~has_key), label)
        batch_df = batch_df.filter(has_key)
    bronze.apply(batch_df, label)
