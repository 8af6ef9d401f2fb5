"""Data quality checks and cleansing for stored trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    struct,
    trim,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from tradestrata.functions.text import (
    ascii_lower,
    ascii_upper,
    empty_to_null,
    normalize_spaces,
)
from tradestrata.functions.trades import all_not_null, has_side
from tradestrata.operators.skew import broadcast_if_small, join_lookup
from tradestrata.schemas import DOUBLE, SIDES, STRING, TIMESTAMP, TRADE_COLUMNS


def unrouted_operations(trades: DataFrame) -> DataFrame:
    """Count rows routed to neither silver table, suggesting a side for case or spacing errors."""
    normalized = ascii_lower(trim("operation"))
    return (
        trades.filter(col("operation").isNull() | ~has_side())
        .groupBy("exchange", "operation")
        .agg(count("*").alias("trades"))
        .withColumn(
            "likely_operation", when(normalized.isin(*SIDES.values()), normalized)
        )
    )


def cleanse(trades: DataFrame, exchange_info: DataFrame) -> DataFrame:
    """Normalize spacing and case in the string columns, and flag modified rows as ``changed``.

    An exchange that matches ``exchange_info`` case-insensitively takes its canonical spelling.
    """
    string_columns = ("person_name", "symbol", "exchange", "currency", "operation")
    exchange_lookup = exchange_info.groupBy(
        ascii_lower("exchange").alias("folded")
    ).agg(F.min("exchange").alias("listed"))
    case_normalized = {
        "symbol": ascii_upper("symbol"),
        "exchange": coalesce("listed", "exchange"),
        "currency": ascii_upper("currency"),
        "operation": ascii_lower("operation"),
    }
    return (
        trades.withColumn("raw", struct(*string_columns))
        .withColumns(
            {name: empty_to_null(normalize_spaces(name)) for name in string_columns}
        )
        .join(
            broadcast_if_small(exchange_lookup),
            ascii_lower("exchange") == col("folded"),
            "left",
        )
        .withColumns(case_normalized)
        .select(
            *TRADE_COLUMNS, (struct(*string_columns) != col("raw")).alias("changed")
        )
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's null count, exact cardinality, mode frequency and max string length."""
    as_strings = rows.select(
        *(_to_canonical_string(field).alias(field.name) for field in rows.schema)
    )
    values = as_strings.unpivot([], rows.columns, "column_name", "value")
    counts = values.groupBy("column_name", "value").count()
    default_counts = rows.sparkSession.range(1).select(
        explode(lit(rows.columns)), lit(None).cast(STRING), lit(0)
    )
    is_string = col("column_name").isin(
        [f.name for f in rows.schema if f.dataType == STRING]
    )
    is_null = col("value").isNull()
    return (
        counts.union(default_counts)
        .groupBy("column_name")
        .agg(
            F.sum(when(is_null, col("count"))).alias("null_rows"),
            count("value").alias("distinct_values"),
            F.max(when(is_null, 0).otherwise(col("count"))).alias("top_value_rows"),
            F.max(when(is_string, length("value"))).cast("long").alias("max_length"),
        )
    )


def double_bookings(trades: DataFrame) -> DataFrame:
    """Find duplicate trades stored under different ids, which an upsert by id cannot deduplicate.

    Nearly all trades are unique. A hash-only first pass filters those out before the two wide
    shuffles needed to count distinct ids.
    """
    business_key = (
        "person_name",
        "symbol",
        "timestamp",
        "exchange",
        "price",
        "operation",
    )
    valid_trades = trades.filter(
        all_not_null("operation_id", "person_name", "symbol", "timestamp")
    )
    hashed = valid_trades.withColumn("hash", xxhash64(*business_key))
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    return (
        join_lookup(hashed, duplicate_hashes, ["hash"], "left_semi")
        .groupBy(*business_key)
        .agg(
            count_distinct("operation_id").alias("bookings"),
            F.min("operation_id").alias("first_id"),
        )
        .filter("bookings > 1")
    )


def _to_canonical_string(field: StructField) -> Column:
    """Convert a column to strings that are equal if and only if the original values are equal."""
    if field.dataType == TIMESTAMP:
        return unix_micros(field.name).cast(STRING)
    if field.dataType == DOUBLE:
        # Adding zero turns -0.0 into 0.0.
        return (col(field.name) + 0.0).cast(STRING)
    return col(field.name).cast(STRING)
