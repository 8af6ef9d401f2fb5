"""Schemas for trades, messages and lookup tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Merge base schemas; keyword arguments add columns or override existing column types."""
    columns = {
        field.name: field.dataType for base in base_schemas for field in base
    } | column_types
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRADE_SCHEMA = build_schema(
    operation_id=STRING,
    person_name=STRING,
    symbol=STRING,
    timestamp=TIMESTAMP,
    exchange=STRING,
    currency=STRING,
    price=DOUBLE,
    operation=STRING,
)
TRADE_COLUMNS = tuple(TRADE_SCHEMA.names)

# Delivery metadata that the broker adds to every message.
DELIVERY_SCHEMA = build_schema(sequence_number=LONG, arrival_time=TIMESTAMP)

# A serialized trade message, and its decoded form with the timestamp still a string.
MESSAGE_SCHEMA = build_schema(DELIVERY_SCHEMA, partition_key=STRING, payload=STRING)
FEED_SCHEMA = build_schema(
    DELIVERY_SCHEMA, TRADE_SCHEMA, timestamp=STRING, channel=STRING, note=STRING
)

OUTBOX_SCHEMA = build_schema(
    operation_id=STRING,
    person_name=STRING,
    symbol=STRING,
    traded_at=TIMESTAMP,
    exchange=STRING,
    price=DOUBLE,
    operation=STRING,
)
EXCHANGE_COUNT_SCHEMA = build_schema(exchange=STRING, count_operations=LONG)
EXCHANGE_INFO_SCHEMA = build_schema(
    exchange=STRING,
    area=STRING,
    utc_offset_minutes=INT,
    opens_minute=INT,
    closes_minute=INT,
)
LISTING_SCHEMA = build_schema(
    listing_id=LONG, symbol=STRING, valid_from=DATE, company_name=STRING, sector=STRING
)
REVIEW_SCHEMA = build_schema(
    review_id=LONG, operation_id=STRING, opened_at=TIMESTAMP, is_error=BOOLEAN
)

# Trade operations. SIDES maps each silver and gold table suffix to its operation.
SALE = "sale"
PURCHASE = "purchase"
SIDES = {"sales": SALE, "purchases": PURCHASE}
