"""Query tests on small synthetic datasets with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from tests.awkward_tables import SCHEMAS
from tests.builders import (
    START,
    utc_datetime,
    make_bar,
    make_check,
    make_message,
    to_millis,
    at_minute,
    make_payload,
    make_request,
    make_trade,
    write_parquet_file,
)
from tests.comparing import assert_same_rows, rows
from tickerflow.plans import discover_queries
from tickerflow.schemas import CHECK_TOPIC


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on the given tables; omitted tables are empty."""

    def run_query(name, **tables):
        for table, schema in SCHEMAS.items():
            write_parquet_file(
                tmp_path / name / f"{table}.parquet", schema, tables.get(table, [])
            )
        return discover_queries()[name](spark, str(tmp_path / name))

    return run_query


def may_date(day):
    return date(2024, 5, day)


def noon_millis(day):
    return to_millis(f"{may_date(day)} 12:00")


def make_bars_from_closes(stock, prices, start_day=1):
    return [
        make_bar(stock, may_date(day), float(price))
        for day, price in enumerate(prices, start_day)
        if price
    ]


def test_trade_trends(query):
    trades = [
        make_trade("buy", "A", 5, 2.0, noon_millis(1)),
        make_trade("sell", "A", 2, 3.0, noon_millis(7)),
        make_trade("buy", "A", time=noon_millis(8)),
    ]
    expected = [
        ("A", may_date(1), 1, 0, 5, 0, 10.0, 0.0, 5, 5),
        ("A", may_date(7), 0, 1, 0, 2, 0.0, 6.0, -2, 3),
        ("A", may_date(8), 1, 0, 1, 0, 10.0, 0.0, 1, -1),
    ]
    assert_same_rows(query("trade_trends", stock_operations=trades), expected)


def test_call_frequency(query):
    result = query(
        "call_frequency", stock_calls=[make_check(stock) for stock in [*"AABBC", None]]
    )
    assert_same_rows(
        result,
        [("A", 2, 0.4, 1), ("B", 2, 0.4, 1), ("C", 1, 0.2, 3), (None, 0, 0.0, 4)],
    )


def test_quoted_price_extremes(query):
    trades = [
        make_trade("buy", stock, price=float(price))
        for stock, price in zip("AAABCDEF", [9, 8, 1, 7, 6, 5, 5, 2])
    ]
    result = query("quoted_price_extremes", stock_operations=trades).orderBy(
        "extreme", "place"
    )
    expected = [*zip("AABCD", [9, 8, 7, 6, 5]), *zip("AFDEC", [1, 2, 5, 5, 6])]
    assert rows(result, "stock_name", "price") == expected


def test_watchlist_scorecard(query):
    result = query(
        "watchlist_scorecard",
        watchlist=[
            {"stock_name": "A", "company_name": "Alpha"},
            {"stock_name": "IDLE", "company_name": "Idle"},
        ],
        stock_calls=[make_check("A"), make_check("A"), make_check("B")],
        stock_operations=[make_trade("buy", "A", 7), make_trade("sell", "A", 3)],
        price_payloads=[make_payload("A", [{"adjclose": 12}, {"adjclose": 8}])],
    )
    assert_same_rows(
        result,
        [("A", "Alpha", 2, 7, 3, 0.5, 2.0), ("IDLE", "Idle", 0, 0, 0, None, None)],
    )


def test_trailing_year_summary(query):
    bars = [
        make_bar("A", date(2023, 6, 1), 99.0),
        make_bar("A", date(2023, 6, 2), 10.0),
        make_bar("A", may_date(31), 30.0),
    ]
    expected = [("A", date(2023, 6, 2), may_date(31), 2, 2.0, 20.0, 10.0, 30.0, 10.0)]
    assert_same_rows(query("trailing_year_summary", daily_bars=bars), expected)


def test_smoothed_price_trend(query):
    result = query(
        "smoothed_price_trend", daily_bars=make_bars_from_closes("A", [100, 451])
    )
    assert_same_rows(
        result,
        [
            ("A", may_date(1), 100.0, 100.0, "flat"),
            ("A", may_date(2), 154.0, 126.0, "up"),
        ],
    )


def test_daily_holdings_value(query):
    trades = [
        make_trade("buy", "A", 4, time=noon_millis(29)),
        make_trade("sell", "A", 1, time=noon_millis(31)),
    ]
    result = query(
        "daily_holdings_value",
        stock_operations=trades,
        daily_bars=make_bars_from_closes("A", [5], 30),
    )
    expected = [
        ("A", may_date(29), 4, None, None),
        ("A", may_date(30), 4, 5.0, 20.0),
        ("A", may_date(31), 3, 5.0, 15.0),
    ]
    assert_same_rows(result, expected)


def test_flow_vs_return(query):
    trades = [
        make_trade(side, "A", time=noon_millis(day))
        for day, side in enumerate(["buy", "sell", "buy", "sell"], 2)
    ]
    result = query(
        "flow_vs_return",
        stock_operations=trades,
        daily_bars=make_bars_from_closes("A", [10, 20, 10, 20]),
    )
    assert_same_rows(result, [("A", 3, -1.0)])


def test_trade_timing(query):
    trades = [
        make_trade("buy", "A", time=noon_millis(1)),
        make_trade("sell", "A", time=noon_millis(2)),
        make_trade("sell", "A", time=noon_millis(3)),
    ]
    result = query(
        "trade_timing",
        stock_operations=trades,
        daily_bars=make_bars_from_closes("A", [10, 20, 1, 1, 1, 15, 15]),
    )
    assert_same_rows(result, [("A", 1, 1, 0.5, -0.25, 0.75)])


def test_activity_profile(query):
    sale = make_trade("sell", "A", time=noon_millis(2))
    result = query(
        "activity_profile",
        stock_calls=[make_check("A", noon_millis(1))],
        stock_operations=[sale],
    )
    weekday_counts = [(3, 1, 0, 0, 0), (4, 0, 1, 0, 1), (None, 1, 1, 0, 1)]
    expected = [
        (
            4 * (host is None) + 2 * (weekday is None) + (hour is None),
            host,
            weekday,
            hour,
            *counts,
        )
        for host in ("h", None)
        for weekday, *counts in weekday_counts
        for hour in (12, None)
    ]
    assert_same_rows(result, expected)


def test_activity_spikes(query):
    counts = {("A", 1): 28, ("A", 15): 7, ("B", 1): 28, ("B", 15): 6, ("C", 14): 9}
    calls = [
        make_check(stock, noon_millis(day))
        for (stock, day), count in counts.items()
        for _ in range(count)
    ]
    assert rows(query("activity_spikes", stock_calls=calls)) == [
        ("A", may_date(15), 7, 2.0)
    ]


def test_agent_breakdown(query):
    calls = [
        make_check("A", user_agent="Tool/1"),
        make_check("B", user_agent=" TOOL /2"),
        make_check("A", user_agent=None),
    ]
    result = query(
        "agent_breakdown",
        stock_calls=calls,
        stock_operations=[make_trade("buy", "A", user_agent="Tool/1")],
    )
    assert_same_rows(result, [("tool", 2, 1, 2, 2, 0.75), ("(none)", 1, 0, 0, 1, 0.25)])


def test_ingest_lag(query):
    messages = [
        make_message(CHECK_TOPIC, make_check("A", START.timestamp() * 1000 - lag_ms))
        for lag_ms in (-5, 10, 20_000, 20_001)
    ]
    expected = [(CHECK_TOPIC, START.date(), 4, 1, 1, 10, 20_001, 20_001)]
    assert rows(query("ingest_lag", topic_messages=messages)) == expected


def test_stored_trade_quality(query):
    trades = [make_trade("buy", "A")] * 3 + [
        make_trade("sell", "zbuy", 0),
        make_trade("gift", None, price=-1.0, time=0.0),
    ]
    result = query(
        "stored_trade_quality",
        stock_operations=[*trades, make_trade("buy", "A", transaction_amount=11.0)],
    )
    single_occurrence_defects = "no_ticker odd_ticker no_side both_sides bad_quantity bad_price amount_mismatch bad_time".split()
    assert_same_rows(
        result,
        [("repeat", 2, 6), *((defect, 1, 6) for defect in single_occurrence_defects)],
    )


def test_trade_price_audit(query):
    trades = [
        make_trade("buy", "A", 1, price, noon_millis(day))
        for day, price in ((1, 10.0), (3, 20.0), (3, 20.5), (3, 5.0))
    ]
    result = query(
        "trade_price_audit",
        stock_operations=trades,
        daily_bars=make_bars_from_closes("A", [10], 2),
    )
    expected = [
        (10.0, None, None, "no_reference"),
        (20.5, may_date(2), 10.0, "off_market"),
    ]
    assert_same_rows(
        rows(result, "price", "bar_date", "reference_price", "finding"), expected
    )


def test_quote_staleness(query):
    orders = [
        make_request("POST", "/A/buy/1", time=at_minute(n)) for n in (-1, 60, 90, 103)
    ]
    payloads = [make_payload("A", None, at_minute(n)) for n in (0, 100)]
    assert rows(
        query("quote_staleness", http_requests=orders, price_payloads=payloads)
    ) == [("A", 4, 1, 1, 51.0, 90.0)]


@pytest.mark.parametrize("stray_price", [None, 1.0])
def test_archive_gaps_ignore_isolated_saturday_bar(query, stray_price):
    # Bars span Thursday to Tuesday; ticker A is missing Monday.
    bars = (
        make_bars_from_closes("A", [1, 1, 0, 0, 0, 1], 2)
        + make_bars_from_closes("B", [1, 1, 0, 0, 1, 1], 2)
        + make_bars_from_closes("C", [1, 1, 0, 0, 1, 1], 2)
    )
    assert rows(
        query(
            "archive_gaps", daily_bars=[*bars, make_bar("D", may_date(4), stray_price)]
        )
    ) == [("A", may_date(3), may_date(7), 1)]


def test_client_gains(query):
    buys = [
        make_trade("buy", "A", 3, 10.0, noon_millis(2)),
        make_trade("buy", "A", 4, 20.0, noon_millis(4)),
        make_trade("buy", "B", 2, 7.0),
    ]
    sales = [
        make_trade("sell", "A", 1, 30.0, noon_millis(1)),
        make_trade("sell", "A", 4, 45.0, noon_millis(7)),
    ]
    expected = [
        ("h", "u", "A", 5, 70.0, 210.0, 3.0, 3.4, 2, 20.0),
        ("h", "u", "B", 0, 0.0, 0.0, None, None, 2, 7.0),
    ]
    assert_same_rows(
        query("client_gains", stock_operations=buys, operation_history=sales), expected
    )


def test_yearly_return_backtest(query):
    prices = {"A": [10, 20, 10], "B": [10, 5, 15], "C": [10, 10]}
    bars = [
        make_bar(stock, date(2024, 3 + n, 9), float(closes[n]))
        for stock, closes in prices.items()
        for n in range(len(closes))
    ]
    april_rows = [
        (date(2024, 4, 1), band, 1, growth, growth)
        for band, growth in enumerate([2.0, 0.5, 1.0], 1)
    ]
    expected = [
        *april_rows,
        (may_date(1), 1, 1, 3.0, 6.0),
        (may_date(1), 2, 1, 1.0, 0.5),
        (may_date(1), 3, 1, 0.5, 0.5),
    ]
    assert_same_rows(query("yearly_return_backtest", daily_bars=bars), expected)


def test_parses_payload_with_duplicate_keys_and_non_numeric_price(query):
    payload_json = '{"prices": [{"volume": 1, "volume": 2, "adjclose": 9, "adjclose": 4}, {"open": "n/a", "adjclose": 2}]}'
    result = query("summary_history", price_payloads=[make_payload("A", payload_json)])
    assert rows(result, "status", "bar_count", "yearly_return") == [("ok", 2, 1.0)]


def test_fractional_timestamp_is_floored_but_not_archived(query):
    payloads = [
        make_payload(
            "A", [{"date": 86_400.75, "adjclose": 1}, {"date": -0.5, "adjclose": 1}]
        )
    ]
    bars_df = query("price_bars", price_payloads=payloads).orderBy("pos")
    assert rows(bars_df, "bar_ts") == [
        (utc_datetime("1970-01-02"),),
        (utc_datetime("1970-01-01") - timedelta(seconds=1),),
    ]
    assert rows(query("bar_archive_upsert", price_payloads=payloads)) == []
