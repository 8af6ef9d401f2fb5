"""Tests for message encoding, decoding and validation. Malformed payloads are synthetic."""

import json
import math
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    BASE_TIME,
    timestamp_at,
    create_df,
    make_message,
    read_table,
    make_trade,
    create_df_from_tuples,
    format_wire_timestamp,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tradestrata import schemas
from tradestrata.analytics.messages import (
    compute_average_record_size,
    decode_inferred,
    profile_fields,
)
from tradestrata.functions.prices import cast_price
from tradestrata.functions.times import format_timestamp, parse_timestamp
from tradestrata.operators.codec import json_decode
from tradestrata.operators.conform import conform_to_schema
from tradestrata.plans.publish import PublishSettings, run_publish
from tradestrata.plans.validation import run_validation, get_or_create_validation_tables
from tradestrata.queries import steps
from tradestrata.queries.messages import publish_trades
from tradestrata.sources.messages import KAFKA_COLUMNS, to_messages, to_kafka_records


def create_payloads_df(spark, *payloads):
    return create_df_from_tuples(
        spark, [(payload,) for payload in payloads], "payload string"
    )


def get_wire_fields(outbox_row: dict) -> dict:
    price = outbox_row["price"]
    fields = outbox_row | {
        "timestamp": outbox_row["traded_at"]
        and format_wire_timestamp(outbox_row["traded_at"]),
        "currency": "USD",
        "price": (
            round(price, 2) if price is not None and math.isfinite(price) else None
        ),
    }
    return {name: fields[name] for name in schemas.TRADE_COLUMNS}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamps_and_prices_are_parsed_strictly(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = [
        ("2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC), None),
        ("2025-03-09 02:30:00", datetime(2025, 3, 9, 2, 30, tzinfo=UTC), None),
        ("2025-02-29 00:00:00", None, None),
        ("2025-01-01 00:00:60", None, None),
        ("2016-12-31 23:59:60", None, None),
        ("2025-01-01 24:00:00", None, None),
        ("2025-00-01 00:00:00", None, None),
        ("2025-04-31 00:00:00", None, None),
        ("2025-01-01 00:00:00Z", None, None),
        ("２０２５-01-01 00:00:00", None, None),
        ("-12.5e1", None, -125.0),
        ("0", None, 0.0),
        *(
            (text, None, None)
            for text in ("1d", "1.", ".5", "0x10", "1\n", "Infinity", "", None)
        ),
    ]
    raw_df = create_payloads_df(spark, *(case[0] for case in cases))
    assert_rows_equal(
        raw_df.select("*", parse_timestamp("payload"), cast_price(col("payload"))),
        cases,
    )


def test_format_timestamp_floors_fractional_seconds(spark):
    timestamps = [
        (timestamp_at(0.999),),
        (datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC),),
    ]
    formatted_df = create_df_from_tuples(spark, timestamps, "t timestamp").select(
        format_timestamp("t")
    )
    assert_rows_equal(
        formatted_df, [("2025-03-03 12:00:00",), ("1969-12-31 23:59:59",)]
    )


def test_conform_to_schema_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="currency"):
        conform_to_schema(
            create_df(spark, [make_trade()]).drop("currency"), schemas.TRADE_SCHEMA
        )


def test_json_decode_accepts_only_a_single_json_object(spark):
    malformed = [
        '{"symbol": "A"} trailing',
        '{"symbol": "A"}{"symbol": "B"}',
        '{"symbol": "A"}, {"_seal": "0"}]}',
        '{"symbol": "A"}], "items": [{"symbol": "B"}',
        '{"symbol": "A",}',
        "{'symbol': 'A'}",
        '{"price": NaN}',
        '{"price": 01}',
        '{"symbol": "\\q, "price": 1}',
        '{"note": "raw\ttab"}',
        '[{"symbol": "A"}]',
    ]
    valid = [
        "{}",
        ' {"note": {"a": 1, "a": 2}}\n',
        '{"_seal": 1, "items": [], "damage": "x"}',
    ]
    decoded_df = json_decode(create_payloads_df(spark, *malformed, *valid)).select(
        "payload", "malformed", "symbol"
    )
    assert_rows_equal(
        decoded_df,
        [(payload, payload in malformed, None) for payload in malformed + valid],
    )


def test_string_fields_take_last_value_of_any_json_type(spark):
    cases = {
        '{"symbol": "A", "symbol": "B"}': "B",
        '{"symbol": "A", "symbol": null}': None,
        '{"\\u0073ymbol": "\\u00e9\\n\\ud83d\\ude00"}': "é\n\U0001f600",
        '{"Symbol": "A", "route": {"symbol": "B"}}': None,
        '{"symbol": [1, {"a": true}]}': '[1,{"a":true}]',
        '{"symbol": 123456789012345678901234}': "123456789012345678901234",
        '{"symbol": 1.50}': "1.50",
        '{"symbol": 9000000000.0}': "9000000000.0",
        '{"note": "\\" 1, ", "symbol": 12345678.5 }': "12345678.5",
        '{"symbol": 1e400}': "1e400",
        '{"symbol": -0}': "-0",
        '{"symbol": false}': "false",
        '{"symbol": {"a": [0.10, "0.10"]}}': '{"a":[0.10,"0.10"]}',
        '{"symbol": "1.50, true}"}': "1.50, true}",
    }
    assert_rows_equal(
        json_decode(create_payloads_df(spark, *cases)).select("payload", "symbol"),
        cases.items(),
    )


def test_profile_fields_infers_json_types(spark):
    raw_df = create_payloads_df(
        spark,
        '{"whole": 1, "mixed": 1, "quoted": "1", "huge": 9223372036854775808, "last": "x"}',
        '{"whole": -9223372036854775808, "mixed": 1e2, "none": null, "": "{\\"a\\\\"}',
        '{"price": 1, "price": true, "nested": {"a": 1, "a": 2}, "list": ["]"], "last": 1}',
        '{"cut": "off',
    )
    assert_rows_equal(
        profile_fields(raw_df),
        [
            ("whole", "long", 2, 0, False),
            ("mixed", "double", 2, 0, False),
            ("quoted", "string", 1, 0, False),
            ("huge", "double", 1, 0, False),
            ("last", "string", 2, 0, False),
            ("none", "string", 1, 1, False),
            ("", "string", 1, 0, False),
            ("price", "boolean", 1, 0, True),
            ("nested", "struct", 1, 0, False),
            ("list", "array", 1, 0, False),
        ],
    )


def test_decodes_with_inferred_schema(spark):
    raw_df = create_payloads_df(
        spark, '{"n": 1, "a.b": 2.5}', '{"n": 2, "ok": true, "t": [1]}', '{"N": 3}', "x"
    )
    decoded_df = decode_inferred(raw_df).drop("payload")
    assert decoded_df.columns == ["malformed", "a.b", "n", "N_2", "ok", "t"]
    assert_rows_equal(
        decoded_df,
        [
            (False, 2.5, 1, None, None, None),
            (False, None, 2, None, True, "[1]"),
            (False, None, None, 3, None, None),
            (True, None, None, None, None, None),
        ],
    )


def test_payload_fields_do_not_overwrite_envelope_columns(spark):
    payload = '{"sequence_number": 99, "payload": "p", "malformed": true, "fields": 1}'
    raw_df = create_df_from_tuples(
        spark, [(1, payload)], "sequence_number long, payload string"
    )
    assert decode_inferred(raw_df).first().asDict() == {
        "sequence_number": 1,
        "payload": payload,
        "malformed": False,
        "fields": 1,
        "malformed_2": True,
        "payload_2": "p",
        "sequence_number_2": 99,
    }


def test_fields_beyond_column_limit_are_kept_in_other_fields(spark):
    fields = {f"f{i:04d}": i for i in range(1_001)}
    raw_df = create_payloads_df(spark, json.dumps(fields), *['{"usual": "x"}'] * 2)
    wide_row, *narrow_rows = (
        decode_inferred(raw_df).toArrow().sort_by("payload").to_pylist()
    )
    assert [row["usual"] for row in narrow_rows] == ["x", "x"]
    assert all(wide_row[name] == fields[name] for name in list(fields)[:999])
    assert json.loads(wide_row["other_fields"]) == {"f0999": "999", "f1000": "1000"}


def test_boolean_column_accepts_only_json_booleans(spark):
    cases = {"true": True, "false": False, '"true"': None, "1": None, "[true]": None}
    raw_df = create_payloads_df(
        spark, *(f'{{"urgent": {literal}}}' for literal in cases)
    )
    decoded_df = json_decode(raw_df, schemas.build_schema(urgent=schemas.BOOLEAN))
    assert [row.urgent for row in decoded_df.collect()] == list(cases.values())


def test_inferred_decoding_includes_extra_fields(spark, awkward_dir):
    def extract_attempt(payload):
        try:
            return json.loads(payload)["attempt"]
        except (ValueError, TypeError, KeyError):
            return None

    messages = read_table(awkward_dir, "trade_messages")
    decoded_df = steps.json_decode(spark, awkward_dir).select(
        "sequence_number", "attempt"
    )
    assert_rows_equal(
        decoded_df,
        [(row["sequence_number"], extract_attempt(row["payload"])) for row in messages],
    )


def test_average_record_size_handles_empty_input(spark):
    assert_rows_equal(
        compute_average_record_size(create_payloads_df(spark)), [(0, 0, None)]
    )


def test_published_payloads_round_trip_through_python_json(spark, awkward_dir):
    published_df = publish_trades(spark, awkward_dir)
    keyed_trades = [
        get_wire_fields(row)
        for row in read_table(awkward_dir, "trade_outbox")
        if row["exchange"]
    ]
    assert_rows_equal(
        published_df.drop("payload"),
        [(row["exchange"], *row.values()) for row in keyed_trades],
    )
    for _, payload, *values in collect_sorted_rows(published_df):
        fields = json.loads(payload)
        assert (tuple(fields), list(fields.values())) == (schemas.TRADE_COLUMNS, values)


def test_encoding_keeps_every_row(spark, awkward_dir):
    encoded_rows = collect_sorted_rows(steps.json_encode_keyed(spark, awkward_dir))
    unmatched_trades = [
        get_wire_fields(row) for row in read_table(awkward_dir, "trade_outbox")
    ]
    for key, payload in encoded_rows:
        assert json.loads(payload)["exchange"] == key
        unmatched_trades.remove(json.loads(payload))
    assert not unmatched_trades


def test_publish_rejects_trades_without_exchange(spark, tmp_path):
    outbox = [
        make_trade(str(e), exchange=e, traded_at=BASE_TIME)
        for e in (None, "", " ", "EAST")
    ]
    settings = PublishSettings(
        target=f" {tmp_path}/out ", rejects_path=f"{tmp_path}/aside"
    )
    run_publish(create_df(spark, outbox, schemas.OUTBOX_SCHEMA), settings)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("partition_key"),
        [(" ",), ("EAST",)],
    )
    assert_rows_equal(
        spark.read.parquet(settings.rejects_path).select("exchange"), [(None,), ("",)]
    )


def test_kafka_records_round_trip(spark):
    ddl = "key binary, value binary, topic string, offset long, timestamp timestamp"
    records_df = create_df_from_tuples(
        spark, [(b"EAST", "é".encode(), "t", 7, BASE_TIME)], ddl
    )
    messages_df = to_messages(records_df, KAFKA_COLUMNS)
    assert messages_df.schema == schemas.MESSAGE_SCHEMA
    assert_rows_equal(to_kafka_records(messages_df), [("EAST", "é")])


def test_every_message_is_stored_or_quarantined(spark, lakehouse):
    cases = [
        (make_message({"operation_id": "7", "price": "-1.5", "symbol": 7}), None),
        (make_message("{"), "malformed"),
        (make_message({"operation_id": 7, "price": None}), "missing_id"),
        (make_message({"operation_id": {"a": 1}}), "missing_id"),
        (make_message('{"operation_id": {"a": 1, "a": 2}}'), "missing_id"),
        (make_message({"timestamp": 1, "price": None}), "bad_timestamp"),
        (make_message({"price": True, "operation": None}), "bad_price"),
        (make_message({"operation": "Sale"}), "unknown_operation"),
    ]
    run_validation(
        create_df(spark, [row for row, _ in cases], schemas.MESSAGE_SCHEMA), lakehouse
    )
    valid_table, quarantine_table = get_or_create_validation_tables(spark, lakehouse)
    assert_rows_equal(
        valid_table.read(), [make_trade("7", price=-1.5, symbol="7").values()]
    )
    expected_rejects = [(row["payload"], reason) for row, reason in cases if reason]
    assert_rows_equal(
        quarantine_table.read().select("payload", "reason"), expected_rejects
    )


def test_json_decode_matches_python_json_on_fuzzed_payloads(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def reference_decode(payload):
        try:
            fields = json.loads(payload, parse_constant=reject_constant)
        except ValueError:
            return True, None
        return (
            (False, fields.get("symbol")) if isinstance(fields, dict) else (True, None)
        )

    rng, payloads = Random(8), set()
    valid_payload = '{"symbol": "A\\u00e9\\"B", "price": -1.5e2, "route": {"tags": [true, null, "x"]}}'
    while len(payloads) < 20_000:
        chars = list(valid_payload)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(chars) + 1)
            replacement = rng.choices('{}[]",:\\ \n\t0-.e/é', k=rng.randrange(2))
            chars[position : position + rng.randrange(3)] = replacement
        payloads.add("".join(chars))
    decoded_df = json_decode(create_payloads_df(spark, *payloads)).select(
        "payload", "malformed", "symbol"
    )
    assert_rows_equal(
        decoded_df, [(payload, *reference_decode(payload)) for payload in payloads]
    )
