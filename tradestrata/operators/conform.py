"""Conform DataFrames to the schema of their target table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType

from tradestrata.functions.prices import cast_price
from tradestrata.functions.quoting import quote
from tradestrata.functions.times import parse_timestamp
from tradestrata.schemas import DOUBLE, STRING, TIMESTAMP


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the target schema, dropping any others.

    Strings are cast to timestamps or prices only if they match the wire format, and become null
    otherwise. A missing column is an error, as null-filling it would overwrite data in an upsert.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in target_schema.names if name not in source_types]
    if missing:
        raise ValueError(f"The input lacks the target's columns {', '.join(missing)}")
    return df.select(
        *(_cast_column(source_types[field.name], field) for field in target_schema)
    )


def _cast_column(source_type: DataType, target_field: StructField) -> Column | str:
    if source_type == target_field.dataType:
        return quote(target_field.name)
    column = col(quote(target_field.name))
    if (source_type, target_field.dataType) == (STRING, TIMESTAMP):
        return parse_timestamp(column).alias(target_field.name)
    if (source_type, target_field.dataType) == (STRING, DOUBLE):
        return cast_price(column).alias(target_field.name)
    return column.try_cast(target_field.dataType).alias(target_field.name)
