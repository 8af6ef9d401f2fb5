"""Test data builders. All trades, names and messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradestrata import schemas
from tradestrata.sources.datasets import INPUT_SCHEMAS, get_input_path

# Falls on a Monday and aligns with a batch boundary.
BASE_TIME = datetime(2025, 3, 3, 12, tzinfo=UTC)

_sequence_numbers = count(1)


def timestamp_at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from `BASE_TIME`."""
    return BASE_TIME + timedelta(days, seconds)


def format_wire_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in the producers' wire format."""
    return f"{timestamp:%Y-%m-%d %H:%M:%S}"


def make_trade(operation_id: str | None = "t", **values) -> dict:
    """Build a stored trade record, overriding the defaults with ``values``."""
    defaults = {
        "operation_id": operation_id,
        "person_name": "Ada Example",
        "symbol": "ABC",
        "timestamp": BASE_TIME,
        "exchange": "EAST",
        "currency": "USD",
        "price": 10.0,
        "operation": "sale",
    }
    return defaults | values


def delivery(
    operation_id: str | None = "t", batch: int = 0, traded: int = 0, **values
) -> dict:
    """Build a feed record in ``batch`` with an event time ``traded`` seconds after `BASE_TIME`."""
    metadata = {
        "sequence_number": next(_sequence_numbers),
        "arrival_time": timestamp_at(100 * batch + 50),
    }
    return (
        make_trade(operation_id, timestamp=format_wire_timestamp(timestamp_at(traded)))
        | metadata
        | values
    )


def make_message(payload: str | dict, batch: int = 0, **values) -> dict:
    """Build a raw message from a payload string or a dict of overrides for the default trade."""
    if isinstance(payload, dict):
        payload = json.dumps(
            make_trade(timestamp=format_wire_timestamp(BASE_TIME)) | payload
        )
    metadata = {
        "sequence_number": next(_sequence_numbers),
        "arrival_time": timestamp_at(100 * batch + 50),
    }
    return metadata | {"partition_key": "EAST", "payload": payload} | values


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.TRADE_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dictionaries."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def create_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return create_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def create_feed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame from feed records."""
    return create_df(spark, rows, schemas.FEED_SCHEMA)


def write_stream_file(
    source_dir: Path, rows: Iterable[dict], schema: StructType
) -> None:
    """Write a new Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), source_dir / f"{uuid4().hex}.parquet")


def write_input_tables(data_dir: str, **tables: list[dict]) -> None:
    """Write all input tables, leaving unspecified ones empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), get_input_path(data_dir, name)
        )


def read_table(data_dir: str, name: str = "bronze_trades") -> list[dict]:
    """Read an input table without Spark."""
    return pq.read_table(get_input_path(data_dir, name)).to_pylist()
