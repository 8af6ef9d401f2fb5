"""Stream message profiling: payload sizes, throughput, arrival lag and schema inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    avg,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    min_by,
    octet_length,
    regexp_replace,
    struct,
    substr,
    to_json,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType, StructType

from tradestrata.functions.quoting import literal
from tradestrata.functions.times import (
    SECONDS_PER_DAY,
    parse_timestamp,
    time_bucket_start,
)
from tradestrata.operators.codec import json_decode, with_json_object
from tradestrata.operators.quantiles import (
    percentile_position,
    order_statistics,
    value_counts,
)
from tradestrata.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TRADE_SCHEMA,
    build_schema,
)

# Captures a JSON string after its opening quote, through its closing quote or the end of input.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"

# Counts per field and JSON value type; ``kind`` is null for JSON nulls.
FIELD_TYPE_SCHEMA = build_schema(field=STRING, kind=STRING, count=LONG)

# Maximum number of fields that get their own column when decoding with an inferred schema.
MAX_COLUMNS = 1_000


def compute_average_record_size(messages: DataFrame) -> DataFrame:
    """Return the message count, total payload size in UTF-8 bytes and mean size in KiB."""
    size = octet_length("payload")
    return messages.agg(
        count("*").alias("messages"),
        zeroifnull(F.sum(size)).alias("total_bytes"),
        (avg(size) / 1024).alias("average_kib"),
    )


def compute_stream_throughput(messages: DataFrame) -> DataFrame:
    """Return total volume and peak per-second throughput per partition key, for shard sizing."""
    size = octet_length("payload")
    per_second = messages.groupBy(
        "partition_key", time_bucket_start("arrival_time", 1).alias("second")
    ).agg(
        count("*").alias("messages"),
        F.sum(size).alias("bytes"),
        F.max(size).alias("largest"),
    )
    return per_second.groupBy("partition_key").agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("total_bytes"),
        F.max("largest").cast("long").alias("largest_bytes"),
        F.max("messages").alias("peak_messages"),
        F.max("bytes").alias("peak_bytes"),
        min_by("second", struct(-col("messages"), "second")).alias("peak_second"),
    )


def compute_arrival_lateness(feed: DataFrame) -> DataFrame:
    """Compute exact statistics per exchange on the lag from trade time to arrival, in seconds."""
    lag_seconds = unix_seconds("arrival_time") - unix_seconds(
        parse_timestamp("timestamp")
    )
    lag_counts = value_counts(feed, ["exchange"], lag_seconds)
    lag = col("value")
    totals = lag_counts.groupBy("exchange").agg(
        F.sum("count").alias("deliveries"),
        _count_where(lag.isNull()).alias("undated"),
        _count_where(lag < 0).alias("early"),
        _count_where(lag > SECONDS_PER_DAY).alias("over_a_day"),
    )
    positions = {
        "median_lag": percentile_position(50),
        "p99_lag": percentile_position(99),
        "max_lag": percentile_position(100),
    }
    percentiles = order_statistics(
        lag_counts, ["exchange"], positions
    ).withColumnRenamed("exchange", "of")
    return totals.join(percentiles, col("exchange").eqNullSafe(col("of")), "left").drop(
        "of"
    )


def profile_fields(
    messages: DataFrame, table_schema: StructType = TRADE_SCHEMA
) -> DataFrame:
    """List the top-level fields of all well-formed payloads, with their type and frequency."""
    return summarize_field_types(count_field_types(messages), table_schema)


def count_field_types(messages: DataFrame) -> DataFrame:
    """Count the JSON value types of each top-level field, returning `FIELD_TYPE_SCHEMA` rows."""
    # Parsing as strings makes 1 and "1" identical, so prefix every JSON string with a marker first.
    marked = regexp_replace(
        "payload", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'
    ).alias("payload")
    parsed = with_json_object(messages.select(marked), MapType(STRING, STRING))
    entries = parsed.select(inline(_deduplicate_fields(col("fields"))))
    return entries.groupBy(
        substr("key", lit(2)).alias("field"),
        _infer_json_type(col("value")).alias("kind"),
    ).count()


def summarize_field_types(
    type_counts: DataFrame, table_schema: StructType = TRADE_SCHEMA
) -> DataFrame:
    """Aggregate the output of `count_field_types` to one row per field."""
    min_type, max_type = F.min("kind"), F.max("kind")
    inferred_type = (
        when(min_type == max_type, min_type)
        .when((min_type == "double") & (max_type == "long"), "double")
        .otherwise("string")
    )
    return type_counts.groupBy("field").agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("messages"),
        _count_where(col("kind").isNull()).alias("null_values"),
        col("field").isin(table_schema.names).alias("in_table"),
    )


def infer_schema(messages: DataFrame, max_columns: int = MAX_COLUMNS) -> StructType:
    """Infer a schema of the most frequent fields in all messages; nested values stay JSON strings.

    Fields are sorted by name. Among names that differ only in case, the most frequent comes first.
    """
    top_fields = (
        profile_fields(messages).orderBy(desc("messages"), "field").take(max_columns)
    )
    types = {"long": LONG, "double": DOUBLE, "boolean": BOOLEAN}
    fields = sorted(top_fields, key=lambda row: row.field.lower())
    return build_schema(
        **{row.field: types.get(row.inferred_type, STRING) for row in fields}
    )


def decode_inferred(messages: DataFrame, max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Decode messages using their inferred schema, preserving all fields.

    If the schema reaches ``max_columns``, remaining fields go in the JSON object ``other_fields``.
    """
    schema = infer_schema(messages, max_columns)
    if len(schema) == max_columns:
        field_names = expr(f"array({', '.join(map(literal, schema.names))})")
        entries = _deduplicate_fields(col("fields"))
        extra_entries = F.filter(
            entries, lambda entry: ~array_contains(field_names, entry.key)
        )
        messages = with_json_object(messages, MapType(STRING, STRING)).select(
            *messages.columns,
            to_json(map_from_entries(extra_entries)).alias("other_fields"),
        )
    return json_decode(messages, schema)


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _deduplicate_fields(fields: Column) -> Column:
    """Return the last entry for each key of a parsed JSON object, as parsing retains duplicates."""
    keys = map_keys(fields)
    entries = map_entries(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, F.size(keys)), entry.key)

    has_duplicates = F.size(array_distinct(keys)) < F.size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _infer_json_type(text: Column) -> Column:
    return (
        when(text.startswith(_STRING_MARKER), "string")
        .when(text.startswith("{"), "struct")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(text.contains("."), "double")
        .when(text.try_cast("long").isNotNull(), "long")
        .when(text.isNotNull(), "double")
    )
