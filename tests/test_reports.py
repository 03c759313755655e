"""Tests for the standard reports and activity metrics against hand-calculated values."""

from datetime import date

import pytest

from tests.builders import NAN, make_check, make_df, to_millis, make_trade
from tests.comparing import assert_same_rows, rows
from tickerflow.operators import activity, clients, reports
from tickerflow.schemas import CALLS, OPERATIONS

NOON = to_millis("2024-05-01 12:00")


@pytest.fixture(scope="module")
def operations(spark):
    trades = [
        make_trade("buy", "AAA", 10, 118.0),
        make_trade("buy", "AAA", 2, 118.0),
        make_trade("buy", "BBB", 5, 50.0),
    ]
    trades += [
        make_trade("sell", "AAA", 4, 121.0),
        make_trade("sell", "BBB", 8, 52.0),
        make_trade("sell", "BBB", 8, 52.0),
    ]
    return make_df(spark, OPERATIONS, trades)


def test_standard_reports_match_expected_rows(spark, operations):
    rankings = {
        ("most_purchased", "least_purchased"): [("AAA", 12, 35.4), ("BBB", 5, 10.0)],
        ("most_sold", "least_sold"): [("BBB", 16, 6.5), ("AAA", 4, 30.25)],
        ("highest_sale_price", "lowest_sale_price"): [("AAA", None, 30.25)]
        + [("BBB", None, 6.5)] * 2,
        ("highest_purchase_price", "lowest_purchase_price"): [
            ("AAA", None, 59.0),
            ("AAA", None, 11.8),
            ("BBB", None, 10.0),
        ],
    }
    expected = [("most_checked", 1, "AAA", 2, None)]
    for report_names, descending_rows in rankings.items():
        for name, ranked_rows in zip(
            report_names, (descending_rows, descending_rows[::-1])
        ):
            expected += [
                (name, rank, *row) for rank, row in enumerate(ranked_rows, start=1)
            ]
    calls = make_df(
        spark,
        CALLS,
        [make_check(stock) for stock in ("AAA", "AAA", "BBB", "BBB", None, None, None)],
    )
    assert_same_rows(reports.build_standard_reports(calls, operations), expected)


def test_reports_support_quoted_unit_price(operations):
    report_df = reports.build_volume_report(
        operations, "buy", greatest=True, unit_price="quoted"
    )
    assert rows(report_df) == [("AAA", 12, 118.0), ("BBB", 5, 50.0)]
    with pytest.raises(ValueError, match="unit_price"):
        reports.build_price_report(operations, "buy", greatest=True, unit_price="mean")


def test_nan_sorts_highest_and_nulls_sort_last_in_both_directions(spark):
    trades = [
        make_trade("buy", "Z", 0),
        make_trade("buy", None),
        make_trade("buy", "b"),
        make_trade("buy", "B"),
        make_trade("buy", "N", 1, NAN),
    ]
    trades_df = make_df(spark, OPERATIONS, trades)
    assert rows(reports.build_price_report(trades_df, "buy", True), "stock_name") == [
        ("N",),
        ("B",),
        ("b",),
        (None,),
        ("Z",),
    ]
    assert rows(reports.build_price_report(trades_df, "buy", False), "stock_name") == [
        ("B",),
        ("b",),
        (None,),
        ("N",),
        ("Z",),
    ]


def test_event_type_can_match_both_buy_and_sell(spark):
    totals = reports.aggregate_trade_totals(
        make_df(spark, OPERATIONS, [make_trade("sell", "zbuy"), make_trade("BUY", "A")])
    )
    assert sorted(rows(totals, "stock_name", "side")) == [
        ("zbuy", "buy"),
        ("zbuy", "sell"),
    ]


def test_weekly_ranking_includes_previous_rank_outside_top_n(spark):
    first_week = [
        make_trade("buy", stock, 5, time=to_millis("2024-04-28 23:59"))
        for stock in "ABC"
    ]
    later_weeks = [
        make_trade("buy", "C", 9, time=to_millis("2024-04-29")),
        make_trade("buy", "C", 9, time=to_millis("2024-05-13")),
    ]
    top_tickers = activity.weekly_leaders(
        make_df(spark, OPERATIONS, first_week + later_weeks), size=1
    )
    assert sorted(rows(top_tickers, "week_start", "stock_name", "previous_place")) == [
        (date(2024, 4, 22), "A", None),
        (date(2024, 4, 29), "C", 3),
        (date(2024, 5, 13), "C", None),
    ]


def test_one_hour_lookback_includes_start_and_excludes_end(spark):
    calls = make_df(
        spark,
        CALLS,
        [
            make_check("A", NOON - offset_ms)
            for offset_ms in (3_600_000.25, 3_600_000, 0.25, 0.25, 0)
        ],
    )
    trades = make_df(
        spark,
        OPERATIONS,
        [make_trade("buy", "A", time=NOON)] * 2 + [make_trade("buy", "B", time=NOON)],
    )
    assert_same_rows(
        activity.checks_before_trades(calls, trades).select(
            "checks_last_hour", "last_check_timestamp"
        ),
        [(3, NOON - 0.25), (3, NOON - 0.25), (0, None)],
    )


def test_conversion_window_includes_ten_minute_boundary(spark):
    calls = make_df(
        spark,
        CALLS,
        [
            make_check("A", NOON - offset_ms)
            for offset_ms in (600_000.25, 600_000, 1, 0)
        ],
    )
    trades = make_df(
        spark,
        OPERATIONS,
        [
            make_trade("buy", "A", time=NOON),
            make_trade("sell", "A", time=NOON, host="other"),
        ],
    )
    assert rows(clients.check_conversion(calls, trades)) == [
        ("A", date(2024, 5, 1), 4, 2, 0, 2, 0.5)
    ]


def test_session_splits_only_when_inactivity_exceeds_gap(spark):
    checks = [make_check("AB"[n % 2], NOON + 1_800_000 * n) for n in range(100)]
    after_gap_ms = checks[-1]["query_timestamp"] + 1_800_000.25
    trades = make_df(spark, OPERATIONS, [make_trade("buy", None, time=after_gap_ms)])
    sessions = clients.sessionise(make_df(spark, CALLS, checks), trades).orderBy(
        "start_ms"
    )
    assert rows(sessions, "start_ms", "checks", "buys", "ticker_count") == [
        (NOON, 100, 0, 2),
        (after_gap_ms, 0, 1, 0),
    ]
