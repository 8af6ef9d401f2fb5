"""Readers and writers for keyed message streams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tradestrata.schemas import MESSAGE_SCHEMA
from tradestrata.sources.folders import Folder

FILE_FORMATS = ("parquet", "orc", "json")

KAFKA_COLUMNS = {
    "sequence_number": "offset",
    "arrival_time": "timestamp",
    "partition_key": "key",
    "payload": "value",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = MESSAGE_SCHEMA,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream files from a directory and its subdirectories."""
    reader = spark.readStream.format(file_format).schema(schema)
    return (
        reader.option("recursiveFileLookup", "true")
        .options(**(options or {}))
        .load(path)
    )


def read_message_stream(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a message stream from a directory, a Kafka topic or any other Spark source.

    A broker needs its connector on the classpath and its address in ``options``. If the source uses
    different column names, ``column_map`` maps each message column to a SQL expression.
    """
    if source_format in FILE_FORMATS:
        source_df = read_file_stream(
            spark, source, MESSAGE_SCHEMA, source_format, options
        )
    elif source_format == "kafka":
        kafka_options = {
            "subscribe": source,
            "startingOffsets": "earliest",
            **(options or {}),
        }
        source_df = spark.readStream.format("kafka").options(**kafka_options).load()
        column_map = {**KAFKA_COLUMNS, **(column_map or {})}
    else:
        source_df = (
            spark.readStream.format(source_format)
            .options(**(options or {}))
            .load(source)
        )
    return to_messages(source_df, column_map or {})


def to_messages(source_df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Map and cast source columns to the message schema."""
    return source_df.select(
        *(
            expr(column_map.get(f.name, f.name)).cast(f.dataType).alias(f.name)
            for f in MESSAGE_SCHEMA
        )
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Map messages to the ``key`` and ``value`` columns expected by the Kafka sink."""
    return messages_df.select(
        col("partition_key").alias("key"), col("payload").alias("value")
    )


def send_messages(
    messages_df: DataFrame,
    target: str,
    target_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    column_map: Mapping[str, str] | None = None,
) -> None:
    """Append ``partition_key`` and ``payload`` pairs to a directory, Kafka topic or any Spark sink.

    If the sink expects other columns, ``column_map`` maps each to a SQL expression. File sinks have
    no broker to add delivery metadata, so all messages in a call get the current timestamp and
    sequence numbers above the existing maximum. File sinks do not support concurrent writers.
    """
    if target_format in FILE_FORMATS:
        start_sequence = _get_next_sequence_number(
            messages_df.sparkSession, target, target_format
        )
        messages_df = messages_df.select(
            (monotonically_increasing_id() + start_sequence).alias("sequence_number"),
            current_timestamp().alias("arrival_time"),
            "partition_key",
            "payload",
        )
    if column_map:
        messages_df = messages_df.select(
            *(expr(sql).alias(name) for name, sql in column_map.items())
        )
    elif target_format == "kafka":
        messages_df = to_kafka_records(messages_df)
    write_options = {
        "topic" if target_format == "kafka" else "path": target,
        **(options or {}),
    }
    messages_df.write.format(target_format).mode("append").options(
        **write_options
    ).save()


def _get_next_sequence_number(spark: SparkSession, path: str, file_format: str) -> int:
    if not Folder(spark, path).names():
        return 0
    existing_df = spark.read.load(
        path, file_format, MESSAGE_SCHEMA, recursiveFileLookup=True
    )
    return existing_df.agg(zeroifnull(F.max("sequence_number") + 1)).first()[0]
