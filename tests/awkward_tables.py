"""Input tables sampled from small pools of edge-case values to mix ties, duplicates and nulls.

All data, including the malformed payloads, is synthetic.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.builders import make_trade, format_wire_timestamp, write_input_tables

PERSON_NAMES = [
    None,
    "",
    "Ada",
    "ada",
    " Ada  B ",
    "Zoë",
    "Zoë",
    'O"Hara',
    "Ａ",
    "\U0001f600",
]
SYMBOLS = [None, "", "AAA", "AAA", "AAA", "aaa", " B.C ", "D^E", "straße"]
EXCHANGES = [
    None,
    "",
    "EAST",
    "EAST",
    "east",
    " EAST",
    "Far West",
    "N/2",
    "007",
    "it's ${x}%41",
]
OPERATIONS = [
    *["sale", "purchase"] * 6,
    None,
    "",
    "SALE",
    " purchase ",
    "\tsale",
    "cancel",
]
PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -5.0,
    49.99,
    50.0,
    1999.99,
    2000.0,
    9e9,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-12-31T13:00:00",
    "2025-12-31 24:00:00",
    "2025-12-31 13:00:00\n",
    " 2025-12-31 13:00:00",
    "2025-1-1 1:00:00",
    "0000-01-01 00:00:00",
]
INVALID_PAYLOADS = [
    "",
    " ",
    "ping",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"operation_id": "id-1"}]',
    "{} {}",
    "{}",
]

YEAR_START = datetime(2025, 1, 1, tzinfo=UTC)
STREAM_START = datetime(2025, 12, 31, 13, 8, 20, tzinfo=UTC)


def write_edge_case_tables(data_dir: str, seed: int = 0) -> None:
    """Generate all input tables and write them to ``data_dir``."""
    rng = Random(seed)
    bronze = _generate_stored_trades(rng, 1_500) + _build_scenario_trades()
    write_input_tables(
        data_dir,
        bronze_trades=bronze,
        silver_sales=_sample_silver_trades(rng, bronze, "sale"),
        silver_purchases=_sample_silver_trades(rng, bronze, "purchase"),
        trade_feed=[
            _random_delivery(rng, seq_num) for seq_num in rng.sample(range(9_999), 600)
        ],
        trade_messages=_generate_messages(rng, 500),
        trade_outbox=[_pending(rng, row) for row in bronze[:200]],
        exchange_info=_build_exchange_info(),
        listings=_generate_listings(rng),
        trade_reviews=_generate_reviews(rng),
    )


def _random_trade(rng: Random, timestamp: datetime | str | None) -> dict:
    return {
        "operation_id": rng.choice([None, "", *[f"id-{rng.randrange(400)}"] * 12]),
        "person_name": rng.choice(PERSON_NAMES),
        "symbol": rng.choice(SYMBOLS),
        "timestamp": timestamp,
        "exchange": rng.choice(EXCHANGES),
        "currency": rng.choice(["USD", "USD", "usd", None]),
        "price": (
            rng.choice(PRICES) if rng.random() < 0.2 else rng.randrange(380, 420) / 4
        ),
        "operation": rng.choice(OPERATIONS),
    }


def _generate_stored_trades(rng: Random, count: int) -> list[dict]:
    def random_timestamp() -> datetime | None:
        day = rng.randrange(70)
        second = rng.choice([0, 1, 30_600, 57_600, 86_399])
        return rng.choice(
            [None, STREAM_START, *[YEAR_START + timedelta(day, second)] * 20]
        )

    rows = [_random_trade(rng, random_timestamp()) for _ in range(count)]
    rows = [
        row | {"operation_id": f"old-{n}"} if n % 4 else row
        for n, row in enumerate(rows)
    ]
    return rows + rng.choices(rows, k=count // 10)


def _build_scenario_trades() -> list[dict]:
    """Build a volume spike, a constant-price symbol and a chain of matched trades."""
    spike = [
        make_trade(f"rush-{n}", timestamp=YEAR_START + timedelta(60)) for n in range(40)
    ]
    constant_price = [
        make_trade(symbol="FLAT", price=0.1, timestamp=YEAR_START + timedelta(n))
        for n in range(30)
    ]
    matched_chain = [
        make_trade(
            person_name=f"link {(n + side) * 7 % 20}",
            price=float(price),
            symbol=f"S{n}",
        )
        | {"operation": ("sale", "purchase")[side]}
        for n in range(12)
        for price in (1, 2)
        for side in (0, 1)
    ]
    pre_epoch = make_trade(
        timestamp=datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    )
    return [*spike, *constant_price, *matched_chain, pre_epoch]


def _sample_silver_trades(
    rng: Random, bronze: list[dict], operation: str
) -> list[dict]:
    return [row | {"operation": operation} for row in rng.choices(bronze[:300], k=400)]


def _random_delivery(rng: Random, seq_num: int) -> dict:
    traded_at = STREAM_START + timedelta(
        seconds=rng.randrange(-30, 20) * 30 + rng.randrange(2)
    )
    timestamp = (
        rng.choice(INVALID_TIMESTAMPS)
        if rng.random() < 0.15
        else format_wire_timestamp(traded_at)
    )
    arrival_offset = 100 * rng.choice([0, 1, 2, 3, 4, 7]) + rng.choice(
        [0, 0.001, 50, 99.999]
    )
    metadata = {
        "sequence_number": seq_num,
        "arrival_time": STREAM_START + timedelta(seconds=arrival_offset),
    }
    return _random_trade(rng, timestamp) | metadata


def _random_payload(rng: Random, row: dict) -> str:
    fields = {
        name: row[name]
        for name in rng.sample(sorted(make_trade()), rng.choice([7, 8, 8]))
    }
    if not math.isfinite(fields.get("price") or 0):
        fields["price"] = rng.choice(
            ["12.5", "1e2", " 3", "+4", "NaN", "1,5", "07", True, 8]
        )
    overrides = [
        {"Price": 1},
        {"symbol": 42},
        {"operation_id": 7},
        {"route": {"price": 2}},
    ]
    overrides += [{"tags": [1]}, {"urgent": True}, {"attempt": 2}, {"nothing": None}]
    overrides += [
        {"urgent": "true"},
        {"urgent": False},
        {"channel": "web"},
        {"channel": 4},
    ]
    overrides += [{}] * 8
    payload = json.dumps(
        fields | rng.choice(overrides),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, None, 1]),
    )
    return rng.choice(
        [payload[:-9], payload + "x", rng.choice(INVALID_PAYLOADS), *[payload] * 17]
    )


def _generate_messages(rng: Random, count: int) -> list[dict]:
    rows = [
        _random_delivery(rng, seq_num) for seq_num in rng.sample(range(9_999), count)
    ]
    payloads = [_random_payload(rng, row) for row in rows]
    return [
        row
        | {
            "partition_key": rng.choice(["EAST", "east"]),
            "payload": rng.choice(payloads),
        }
        for row in rows
    ]


def _pending(rng: Random, row: dict) -> dict:
    traded_at = row["timestamp"] and row["timestamp"] + timedelta(microseconds=999_999)
    price = rng.choice([row["price"], 1.125, 1.375, 2 / 3])
    return row | {"traded_at": traded_at, "price": price}


def _build_exchange_info() -> list[dict]:
    columns = (
        "exchange",
        "area",
        "utc_offset_minutes",
        "opens_minute",
        "closes_minute",
    )
    rows = [
        ("EAST", "Dawn", 330, 840, 1290),
        ("East", None, None, 0, 1),
        ("Far West", "Dusk", -480, 30, 480),
        ("N/2", "Pole", 60, None, None),
    ]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _generate_listings(rng: Random) -> list[dict]:
    return [
        {
            "listing_id": listing_id,
            "symbol": rng.choice(["AAA", "aaa", "D^E", ""]),
            "valid_from": date(2025, 1, 1) + timedelta(rng.choice([5, 6, 31, 50])),
            "company_name": f"Company {listing_id}",
            "sector": rng.choice([None, "Mining", "Retail"]),
        }
        for listing_id in rng.sample(range(99), 24)
    ]


def _generate_reviews(rng: Random) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "operation_id": rng.choice([None, "", *[f"id-{rng.randrange(400)}"] * 8]),
            "opened_at": YEAR_START + timedelta(rng.randrange(365)),
            "is_error": rng.choice([None, True, False, False]),
        }
        for review_id in range(200)
    ]
