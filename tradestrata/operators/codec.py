"""JSON serialisation and deserialisation of trades, running entirely in the JVM."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tradestrata.functions.prices import round_to_cents
from tradestrata.functions.quoting import quote, deduplicate_column_names
from tradestrata.functions.times import format_timestamp
from tradestrata.operators.conform import conform_to_schema
from tradestrata.schemas import BOOLEAN, STRING, TRADE_SCHEMA, build_schema

CURRENCY = "USD"

# Sentinel field name and value marker, randomised so that they cannot collide with payload content.
_SEAL, _MARK = f"seal_{uuid4().hex[:16]}", f"#{uuid4().hex[:16]}#"

# Captures the JSON text up to the next number or boolean outside a string, then that value.
_UNQUOTED_VALUE_PATTERN = (
    r'(?s)\G((?:[^"\dtf-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false)(?=\s*+[,}\]])"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def format_trade(outbox: DataFrame) -> DataFrame:
    """Convert pending trades to wire format: string timestamp, price rounded to cents, currency."""
    wire_values = {
        "timestamp": format_timestamp("traded_at"),
        "currency": lit(CURRENCY),
        "price": round_to_cents(col("price")),
    }
    return outbox.withColumns(wire_values).select(*TRADE_SCHEMA.names)


def json_encode_keyed(df: DataFrame, key_col: str) -> DataFrame:
    """Serialise each row to a ``partition_key`` and a JSON ``payload`` with explicit nulls."""
    payload = to_json(struct("*"), {"ignoreNullFields": "false"})
    return df.select(col(key_col).alias("partition_key"), payload.alias("payload"))


def with_json_object(
    df: DataFrame, schema: StructType | MapType, payload: Column | str = "payload"
) -> DataFrame:
    """Parse ``payload`` into ``fields``, which is null unless it is exactly one JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the
    payload is parsed as the middle element of a three-element array. The outer two are sentinels
    that must contain the payload's hash, which the payload itself cannot forge.

    ``explode_outer`` blocks predicate pushdown below the parse, which would otherwise re-parse each
    payload for every field that a filter references.
    """
    payload_hash = xxhash64("payload").cast("string")
    sentinel = (lit(f'{{"{_SEAL}":"'), payload_hash, lit('"}'))
    wrapped = concat(
        lit('{"items":['), *sentinel, lit(","), payload, lit(","), *sentinel, lit("]}")
    )
    item_type = (
        schema
        if isinstance(schema, MapType)
        else build_schema(schema, **{_SEAL: STRING})
    )
    parsed = from_json(
        wrapped,
        build_schema(items=ArrayType(item_type), damage=STRING),
        _STRICT_JSON_OPTIONS,
    )
    items = col("_parsed.items")
    has_start_sentinel, has_end_sentinel = (
        get(items, index)[_SEAL] == payload_hash for index in (0, 2)
    )
    is_valid = col("_parsed.damage").isNull() & has_start_sentinel & has_end_sentinel
    fields = explode_outer(when(is_valid, F.slice(items, 2, 1)))
    return df.withColumn("_parsed", parsed).select(*df.columns, fields.alias("fields"))


def json_decode(messages: DataFrame, schema: StructType = TRADE_SCHEMA) -> DataFrame:
    """Parse each ``payload``, adding a ``malformed`` flag and the schema's columns.

    Fields match by exact name, and duplicate keys resolve to the last value. Missing fields, values
    that cannot be cast and all fields of a malformed payload are null. String columns receive
    non-string values as JSON text, preserving the original number formatting. Boolean columns
    accept only unquoted booleans. A field whose name collides with another column, ignoring case,
    gets its own numbered column.
    """
    # Wrap numbers in marked strings, since the parser would otherwise convert them to doubles.
    marked_payload = regexp_replace(
        "payload", _UNQUOTED_VALUE_PATTERN, f'$1"{_MARK}$2{_MARK}"'
    )
    parsed = with_json_object(
        messages, build_schema(**dict.fromkeys(schema.names, STRING)), marked_payload
    )
    positional_schema = build_schema(
        **{f"at_{index}": STRING for index in range(len(schema) + 1)}
    )
    positional_df = parsed.withColumn("fields", col("fields").cast(positional_schema))

    envelope = build_schema(messages.schema, malformed=BOOLEAN)
    names = deduplicate_column_names([*envelope.names, *schema.names])[len(envelope) :]
    types = {name: field.dataType for name, field in zip(names, schema, strict=True)}
    field_exprs = (
        f"{_strip_markers_sql(f'fields.at_{index}', data_type)} AS {quote(name)}"
        for index, (name, data_type) in enumerate(types.items())
    )
    passthrough_cols = map(quote, messages.columns)
    flattened = positional_df.selectExpr(
        *passthrough_cols, "fields IS NULL AS malformed", *field_exprs
    )
    return conform_to_schema(flattened, build_schema(envelope, **types))


def _strip_markers_sql(expr: str, data_type: DataType) -> str:
    if data_type == BOOLEAN:
        cases = (
            f"WHEN '{_MARK}{value}{_MARK}' THEN {value}" for value in ("true", "false")
        )
        return f"CASE {expr} {' '.join(cases)} END"
    # Markers inside nested values are still quoted, so strip their quotes too.
    return f"""replace(replace(replace({expr}, '"{_MARK}'), '{_MARK}"'), '{_MARK}')"""
