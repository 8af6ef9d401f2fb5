"""Validate raw messages against the trade schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, schema_of_variant, when

from tradestrata.functions.text import empty_to_null
from tradestrata.functions.trades import has_side
from tradestrata.operators.codec import json_decode
from tradestrata.plans.layers import Lakehouse
from tradestrata.schemas import MESSAGE_SCHEMA, STRING, TRADE_SCHEMA, build_schema
from tradestrata.session import run_concurrently
from tradestrata.sources.scratch import stage
from tradestrata.sources.versioned import VersionedTable

# Matches decoded text that may have been a JSON number, boolean, array or object.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:true|false|[-+.\deE]+)\z)'


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded trade columns, a ``valid`` flag and a ``reason`` for invalid messages."""
    reason = (
        when(col("malformed"), "malformed")
        .when(empty_to_null("operation_id").isNull() | ~_id_is_string(), "missing_id")
        .when(col("timestamp").isNull(), "bad_timestamp")
        .when(col("price").isNull(), "bad_price")
        .when(~has_side().eqNullSafe(True), "unknown_operation")
    )
    validated = json_decode(messages).withColumn("reason", reason).drop("malformed")
    return validated.withColumn("valid", col("reason").isNull())


def get_or_create_validation_tables(
    spark: SparkSession, lakehouse: Lakehouse
) -> tuple[VersionedTable, ...]:
    """Return the valid trades and quarantine tables, creating them if they do not exist."""
    return (
        lakehouse.new_table(spark, "bronze", "valid_trades", TRADE_SCHEMA),
        lakehouse.new_table(
            spark, "bronze", "quarantine", build_schema(MESSAGE_SCHEMA, reason=STRING)
        ),
    )


def run_validation(messages: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Append each message to either the valid trades or quarantine table; return the results."""
    valid_trades, quarantine = get_or_create_validation_tables(
        messages.sparkSession, lakehouse
    )
    reject_payload = when(~col("valid"), col("payload"))
    validated = stage(validate_messages(messages).withColumn("payload", reject_payload))
    run_concurrently(
        messages.sparkSession,
        [
            lambda: valid_trades.append(validated.filter("valid")),
            lambda: quarantine.append(validated.filter("NOT valid")),
        ],
    )
    return validated.select("sequence_number", "valid", "reason")


def _id_is_string() -> Column:
    """Check that the ID was a JSON string ("7", not 7); only ambiguous IDs are parsed again."""
    id_variant = from_json("payload", "operation_id variant")["operation_id"]
    is_ambiguous = col("operation_id").rlike(_MAYBE_NON_STRING_PATTERN)
    return ~is_ambiguous | schema_of_variant(id_variant).eqNullSafe("STRING")
