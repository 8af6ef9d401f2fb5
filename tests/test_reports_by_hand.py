"""Compare reports on small synthetic datasets with hand-calculated results."""

import math
from datetime import date

import pytest

from tests.builders import timestamp_at, delivery, make_trade, write_input_tables
from tests.comparison import assert_rows_equal
from tradestrata.queries import activity, ingest, prices, quality

MONDAY = date(2025, 3, 3)
THURSDAY = date(2025, 3, 6)
MARCH = date(2025, 3, 1)
SECONDS_TO_MIDNIGHT = 12 * 3600


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *trades, **tables):
        write_input_tables(str(tmp_path), bronze_trades=list(trades), **tables)
        return query(spark, str(tmp_path))

    return run_query


def test_merge_upsert_updates_inserts_and_keeps_rows(run):
    target_rows = [
        make_trade("twice"),
        make_trade("twice"),
        make_trade("alone"),
        make_trade("alone"),
        make_trade(None),
    ]
    source_rows = [
        delivery("twice", traded=-5, price=1.0, exchange="WEST"),
        delivery("twice", traded=-9, price=2.0),
        delivery("new", exchange=""),
        delivery(None, price=3.0),
        delivery(None, price=4.0),
    ]
    merged_df = run(ingest.merge_upsert, *target_rows, trade_feed=source_rows)
    assert_rows_equal(
        merged_df.select("operation_id", "exchange", "price", "action"),
        [
            ("twice", "WEST", 1.0, "updated"),
            ("new", None, 10.0, "inserted"),
            (None, "EAST", 4.0, "inserted"),
            (None, "EAST", 10.0, "kept"),
            *[("alone", "EAST", 10.0, "kept")] * 2,
        ],
    )


def test_trends_compare_with_previous_trading_day(run):
    monday_trades = [make_trade(price=price) for price in (10.0, -2.0, math.nan)]
    other_trades = [
        make_trade(timestamp=timestamp_at(days=3), price=6.0),
        make_trade(timestamp=None),
        make_trade(exchange=None),
    ]
    assert_rows_equal(
        run(activity.trade_trends, *monday_trades, *other_trades),
        [
            ("EAST", MONDAY, 3, 4.0, None, None, None),
            ("EAST", THURSDAY, 1, 6.0, MONDAY, -2, 1.5),
            (None, MONDAY, 1, 10.0, None, None, None),
        ],
    )


def test_patterns_aggregate_by_hour_of_day(run):
    noon_trades = [
        make_trade(),
        make_trade(),
        make_trade(timestamp=timestamp_at(3599, days=9)),
        make_trade(operation="purchase"),
    ]
    other_trades = [
        make_trade(timestamp=timestamp_at(SECONDS_TO_MIDNIGHT), operation="purchase"),
        make_trade(operation="Sale"),
    ]
    expected = [("EAST", 12, 3, 1, 0.25), ("EAST", 0, 0, 1, 1.0)]
    assert_rows_equal(
        run(activity.trade_patterns, *noon_trades, *other_trades), expected
    )


def test_price_anomalies_include_outlier_in_mean(run):
    # Fifteen prices of 10 and one of 26 have a mean of 11 and a sample standard deviation of 4.
    rows = [
        *[make_trade()] * 15,
        make_trade("far", price=26.0),
        make_trade(price=math.inf),
        make_trade(symbol="ONCE"),
    ]
    assert_rows_equal(
        run(prices.price_anomalies, *rows),
        [(*make_trade("far", price=26.0).values(), 3.75)],
    )


def test_price_bars_break_timestamp_ties_by_price(run):
    ticks = [(0, 5.0), (0, 4.0), (1, 9.0), (2, 3.0), (2, 6.0), (3, 0.0), (4, None)]
    rows = (
        make_trade(timestamp=timestamp_at(second), price=price)
        for second, price in ticks
    )
    assert_rows_equal(
        run(prices.daily_price_bars, *rows),
        [("ABC", MONDAY, 4.0, 9.0, 3.0, 6.0, 5, 27.0)],
    )


def test_turnover_cube_distinguishes_totals_from_null_groups(run):
    rows = [
        make_trade(),
        make_trade(exchange=None, price=-1.0),
        make_trade(operation="cancel"),
    ]
    by_exchange = [(0, "EAST", 1, 10.0), (0, None, 1, 0.0), (2, None, 2, 10.0)]
    expected = [
        (
            month_level + exchange_level + side_level,
            month,
            exchange,
            side,
            trade_count,
            1,
            turnover,
        )
        for month_level, month in [(0, MARCH), (4, None)]
        for exchange_level, exchange, trade_count, turnover in by_exchange
        for side_level, side in [(0, "sale"), (1, None)]
    ]
    assert_rows_equal(run(activity.turnover_cube, *rows), expected)


def test_cleansing_normalizes_only_spaces_and_ascii_case(run):
    dirty_trade = make_trade(
        " id ",
        person_name=" A  b\t",
        symbol="aé",
        exchange="east ",
        currency=" ",
        operation="SALE",
    )
    cleansed_df = run(
        quality.cleanse_trades,
        dirty_trade,
        make_trade(),
        exchange_info=[{"exchange": "EAST"}],
    )
    expected_row = (
        " id ",
        "A b\t",
        "Aé",
        timestamp_at(),
        "EAST",
        None,
        10.0,
        "sale",
        True,
    )
    assert_rows_equal(cleansed_df, [expected_row, (*make_trade().values(), False)])


def test_enrichment_uses_listing_valid_on_utc_trade_date(run):
    listings = [
        {
            "listing_id": listing_id,
            "symbol": "ABC",
            "valid_from": day,
            "company_name": name,
        }
        for listing_id, day, name in [
            (2, MONDAY, "second"),
            (1, MONDAY, "old"),
            (3, THURSDAY, "new"),
        ]
    ]
    sunday_trade = make_trade(
        "sunday", timestamp=timestamp_at(-SECONDS_TO_MIDNIGHT - 1)
    )
    rows = [make_trade("monday"), sunday_trade, make_trade("x", exchange="east")]
    exchange_info = [{"exchange": "EAST", "area": "Dawn", "utc_offset_minutes": 720}]
    enriched_df = run(
        quality.enrich_trades, *rows, listings=listings, exchange_info=exchange_info
    )
    assert_rows_equal(
        enriched_df.select("operation_id", "company_name", "area", "local_date"),
        [
            ("monday", "second", "Dawn", date(2025, 3, 4)),
            ("sunday", None, "Dawn", MONDAY),
            ("x", "second", None, None),
        ],
    )
