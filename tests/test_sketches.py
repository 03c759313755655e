"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.builders import to_millis
from tests.comparing import rows, fetch_sql_rows
from tickerflow.operators import sketches
from tickerflow.plans import activity
from tickerflow.plans.statements import load_exact_statement
from tickerflow.session import scoped_settings

LARGE_ROW_COUNT = 300_000


def test_approx_quantiles_are_input_values_within_rank_error(spark, any_dir):
    groups = fetch_sql_rows(any_dir, load_exact_statement("sorted_trade_amounts"))
    exact = {(stock, side): amounts for stock, side, amounts in groups}
    estimated = rows(activity.approx_amount_quantiles(spark, any_dir))
    assert sorted(row[:2] for row in estimated) == sorted(exact)
    for stock, side, count, *estimates in estimated:
        amounts = exact[stock, side]
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_approx_quantiles_are_accurate_across_partitions(spark):
    amount = (F.col("id") * 7919 % LARGE_ROW_COUNT).cast("double")
    trades = spark.range(LARGE_ROW_COUNT, numPartitions=32).withColumns(
        {
            "stock_name": F.lit("A"),
            "event_type": F.lit("buy_A"),
            "transaction_amount": amount,
        }
    )
    [estimates] = rows(sketches.estimate_amount_quantiles(trades), "p50", "p90", "p99")
    assert estimates == pytest.approx(
        (0.5 * LARGE_ROW_COUNT, 0.9 * LARGE_ROW_COUNT, 0.99 * LARGE_ROW_COUNT),
        abs=0.001 * LARGE_ROW_COUNT,
    )


def test_daily_reach_is_within_tolerance_of_exact_count(spark, any_dir):
    estimated = sorted(rows(activity.approx_daily_reach(spark, any_dir)))
    exact = sorted(fetch_sql_rows(any_dir, load_exact_statement("daily_reach")))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=1)
        for actual, expected in zip(estimated, exact)
    )


def test_weekly_reach_deduplicates_clients_at_high_cardinality(spark):
    calls = spark.range(LARGE_ROW_COUNT).withColumns(
        {
            "stock_name": F.lit("A"),
            "host": F.lit("h"),
            "user_agent": (F.col("id") % (LARGE_ROW_COUNT * 2 // 3)).cast("string"),
            "query_timestamp": F.when(
                F.col("id") < LARGE_ROW_COUNT / 2, to_millis("2024-05-01")
            ).otherwise(to_millis("2024-05-07")),
        }
    )
    reach = rows(
        sketches.daily_reach(calls).orderBy("check_day"), "clients_day", "clients_week"
    )
    assert reach[1] == pytest.approx(
        (LARGE_ROW_COUNT / 2, LARGE_ROW_COUNT * 2 / 3), rel=0.05
    )


def assert_frequent_paths(estimates, exact_counts):
    total = sum(exact_counts.values())
    reported_paths = {path for path, _, _ in estimates}
    assert (
        reported_paths
        >= {path for path, count in exact_counts.items() if count >= 0.005 * total}
        != set()
    )
    for path, estimate, total_requests in estimates:
        assert (
            exact_counts[path] >= 0.004 * total
            and abs(estimate - exact_counts[path]) <= 0.001 * total
            and total_requests == total
        )


def test_frequent_paths_in_request_log_are_within_error_bounds(spark, any_dir):
    exact_counts = fetch_sql_rows(any_dir, load_exact_statement("path_counts"))
    assert_frequent_paths(
        rows(activity.approx_frequent_paths(spark, any_dir)), dict(exact_counts)
    )


def test_frequent_paths_are_detected_in_long_tail_distribution(spark):
    bucket = F.col("id") % 10_000
    path = (
        F.when(bucket < 50, "/just-enough")
        .when(bucket < 89, "/too-rare")
        .when(bucket < 3000, "/busy")
    )
    requests_df = spark.range(LARGE_ROW_COUNT, numPartitions=12).select(
        path.otherwise(F.col("id").cast("string")).alias("url_path")
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_frequent_paths(
            rows(sketches.find_frequent_paths(requests_df)),
            dict(rows(requests_df.groupBy("url_path").count())),
        )
