"""Tests for price summaries, quotes and daily bars against hand-calculated values."""

import math
from datetime import date

import pytest

from tests.builders import (
    utc_datetime,
    make_bar,
    make_df,
    make_price_history,
    at_minute,
    make_payload,
    make_quote,
)
from tests.comparing import assert_same_rows, rows
from tickerflow.operators import archive, prices
from tickerflow.schemas import DAILY_BARS, PAYLOADS


def make_daily_price(open_price, close, adjclose):
    return {
        "date": 1704412800,
        "open": open_price,
        "close": close,
        "adjclose": adjclose,
    }


@pytest.fixture(scope="module")
def figures(spark):
    dividend = {"date": 1704326400, "type": "DIVIDEND"}
    fetches = [
        make_payload(
            "AAA",
            [
                make_daily_price(118, 121, 120),
                dividend,
                make_daily_price(128, 131, 130),
                make_daily_price(68, 71, 70),
                make_daily_price(78, 81, 80),
            ],
        ),
        make_payload("ONE", [make_daily_price(50, 52, 51)]),
        make_payload(
            "ZERO", [dividend, make_daily_price(9, 11, 10), make_daily_price(1, 1, 0)]
        ),
        make_payload("NONE", []),
    ]
    return prices.compute_latest_fetch_stats(make_df(spark, PAYLOADS, fetches))


def test_summary_skips_dividends_and_uses_population_stddev(figures):
    query_time = "05/01/2024 23:59:59"
    assert_same_rows(
        prices.build_stock_summaries(figures, utc_datetime("2024-01-05 23:59:59.9")),
        [
            ("AAA", query_time, 120.0, 80.0, 0.5, 100.0, 70.0, 130.0, math.sqrt(650)),
            ("ONE", query_time, 51.0, 51.0, 0.0, 51.0, 51.0, 51.0, 0.0),
            ("ZERO", query_time, 10.0, 0.0, None, 5.0, 0.0, 10.0, 5.0),
        ],
    )


def test_quote_uses_first_element_even_without_prices(figures):
    assert_same_rows(
        figures.select("stock_name", *prices.QUOTE_COLUMNS),
        [
            ("AAA", 118.0, 121.0),
            ("ONE", 50.0, 52.0),
            ("ZERO", None, None),
            ("NONE", None, None),
        ],
    )


def test_unpivot_preserves_null_metrics(figures):
    assert ("ZERO", "yearly_return", None) in rows(
        prices.unpivot_stock_metrics(figures)
    )


def test_selects_latest_payload_by_timestamp_then_id_even_if_malformed(spark):
    fetches = [
        make_payload("A", make_quote(1, 1), at_minute(5), fetch_id=1),
        make_payload("A", make_quote(2, 2), at_minute(5), fetch_id=2),
        make_payload("A", make_quote(3, 3), at_minute(0), fetch_id=3),
        make_payload("B", make_quote(4, 4), at_minute(0), fetch_id=4),
        make_payload("B", "<html>", at_minute(5), fetch_id=5),
    ]
    latest_stats = prices.compute_latest_fetch_stats(make_df(spark, PAYLOADS, fetches))
    assert_same_rows(
        latest_stats.select("fetch_id", "status", "buy_price"),
        [(2, "ok", 2.0), (5, "malformed", None)],
    )


def test_constant_prices_have_exactly_zero_stddev(spark):
    fetch_stats = prices.compute_fetch_stats(
        make_df(spark, PAYLOADS, [make_payload("A", [make_daily_price(1, 1, 0.1)] * 7)])
    )
    bars = make_df(
        spark, DAILY_BARS, [make_bar("A", date(2024, 1, n), 0.1) for n in range(1, 20)]
    )
    assert rows(fetch_stats, "stddev_price") == [(0.0,)]
    assert set(rows(archive.summarise_rolling_year(bars, days=7), "stddev_price")) == {
        (0.0,)
    }


def test_rolling_window_excludes_bar_exactly_one_year_old(spark):
    days = [date(2023, 1, 1), date(2023, 12, 31), date(2024, 1, 1)]
    bars = make_df(
        spark,
        DAILY_BARS,
        [
            make_bar("A", bar_date, price)
            for bar_date, price in zip(days, (1e9, 2.0, 4.0))
        ],
    )
    summary = archive.summarise_rolling_year(bars).orderBy("bar_date")
    assert rows(summary, "bar_count", "max_price") == [(1, 1e9), (2, 1e9), (2, 4.0)]
    assert rows(summary, "yearly_return", "mean_price", "stddev_price")[-1] == (
        1.0,
        3.0,
        1.0,
    )


def test_max_drawdown_and_longest_underwater_period(spark):
    bars = make_df(
        spark,
        DAILY_BARS,
        make_price_history("A", [1, -0.5, -0.5, 3, -0.25])
        + make_price_history("B", []),
    )
    risk = archive.compute_price_risk(bars).select(
        "stock_name", "bar_count", "max_drawdown", "longest_underwater"
    )
    assert_same_rows(risk, [("A", 6, 0.75, 2), ("B", 1, 0.0, 0)])
