"""Tests for the ML models, using reference calculations, synthetic patterns and holdout data."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import (
    make_check,
    make_df,
    make_price_history,
    to_millis,
    make_trade,
)
from tests.comparing import assert_same_rows, rows, fetch_sql_rows
from tickerflow.functions.times import DAY_MS, HOUR_MS
from tickerflow.models import advice, forecast, segments, unusual_clients
from tickerflow.models.logistic import fit_logistic
from tickerflow.operators.reports import build_standard_reports
from tickerflow.plans import learning
from tickerflow.plans.statements import load_exact_statement
from tickerflow.schemas import (
    CALLS,
    DAILY_BARS,
    DOUBLE,
    LONG,
    OPERATIONS,
    WATCHLIST,
    build_struct,
)
from tickerflow.sources.tables import Tables


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_clustering_converges_and_is_no_worse_than_volatility_quartiles(spark, any_dir):
    actual = sorted(
        rows(learning.stock_segments(spark, any_dir)), key=lambda row: (row[2], row[0])
    )
    assert_same_rows(
        [row[:3] for row in actual],
        fetch_sql_rows(any_dir, load_exact_statement("return_and_risk")),
    )

    features = np.array([row[1:3] for row in actual])
    labels = np.array([row[3] for row in actual])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    quartiles = np.repeat(
        range(4), [len(quartile) for quartile in np.array_split(points, 4)]
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= within_cluster_sum_of_squares(points, quartiles)


def test_clustering_is_independent_of_partitioning(spark, data_dir):
    bars = Tables(spark, data_dir).bars()
    assert_same_rows(
        segments.cluster_stocks(bars), segments.cluster_stocks(bars.repartition(5))
    )


@pytest.mark.parametrize(
    ("swings", "sizes"),
    [([0] * 9 + [1, 2, 3], [9, 1, 1, 1]), ([0, 0, 0, 1, 1], [3, 2]), ([1], [1])],
)
def test_clustering_fills_as_many_clusters_as_distinct_points_allow(
    spark, swings, sizes
):
    bars = [
        row
        for n, swing in enumerate(swings)
        for row in make_price_history(f"T{n}", [swing / 100, -swing / 100] * 10)
    ]
    cluster_sizes = Counter(
        rows(segments.cluster_stocks(make_df(spark, DAILY_BARS, bars)), "segment")
    )
    assert cluster_sizes == {(segment,): size for segment, size in enumerate(sizes)}


def test_trade_side_model_maximises_likelihood(spark, any_dir):
    examples = np.array(fetch_sql_rows(any_dir, load_exact_statement("side_examples")))
    labels, features = examples[:, 0], examples[:, 1:]
    names, coefficients, sample_counts = zip(
        *rows(learning.trade_side_model(spark, any_dir))
    )
    assert names == ("intercept", "prior_return", "log_quantity") and set(
        sample_counts
    ) == {len(examples)}
    gradient = features.T @ (labels - 1 / (1 + np.exp(-features @ coefficients)))
    assert np.abs(gradient).max() < 1e-8


def fit_examples(spark, examples):
    schema = build_struct(x=DOUBLE, y=DOUBLE, yes=LONG, no=LONG)
    return fit_logistic(
        make_df(spark, schema, [dict(zip(schema.names, row)) for row in examples]),
        "xy",
        "yes",
        "no",
    )


def test_logistic_regression_recovers_known_odds(spark):
    coefficients = fit_examples(spark, [(0, 0, 2, 1), (1, 0, 20_000, 1), (0, 1, 1, 2)])
    assert coefficients == pytest.approx(
        [math.log(2), math.log(10_000), math.log(1 / 4)]
    )


@pytest.mark.parametrize(
    "examples",
    [
        pytest.param([], id="empty"),
        pytest.param([(0, 0, 1, 0), (1, 0, 2, 0), (0, 1, 3, 0)], id="one class"),
        pytest.param([(0, 5, 1, 2), (1, 5, 2, 1), (2, 5, 1, 1)], id="constant feature"),
        pytest.param([(0, 0, 1, 2), (1, 2, 2, 1), (2, 4, 1, 1)], id="collinear"),
        pytest.param(
            [(0, 0, 0, 3), (0, 1, 0, 3), (1, 0, 3, 0), (1, 1, 3, 0)], id="separable"
        ),
        pytest.param(
            [(0, 0, 5, 3), (0, 1, 2, 3), (1, 0, 3, 0), (2, 1, 3, 0)],
            id="separable but for a line",
        ),
    ],
)
def test_logistic_regression_returns_none_without_unique_optimum(spark, examples):
    assert fit_examples(spark, examples) is None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_naive_baseline(spark, data_root, scale):
    dataset_dir = str(data_root / scale)
    counts = Counter(fetch_sql_rows(dataset_dir, load_exact_statement("trade_days")))
    days = [date(2024, 5, 18) + timedelta(days=n) for n in range(14)]
    training_stocks = {stock for stock, day in counts if day < days[0]}
    forecasts = rows(learning.demand_forecast(spark, dataset_dir))
    assert_same_rows(
        [row[:3] for row in forecasts],
        [(stock, day, counts[stock, day]) for stock in training_stocks for day in days],
    )
    assert all(0 <= row[3] < math.inf for row in forecasts)
    naive_error = sum(
        (actual - counts[stock, day - timedelta(days=1)]) ** 2
        for stock, day, actual, _ in forecasts
    )
    assert (
        sum((actual - predicted) ** 2 for _, _, actual, predicted in forecasts)
        <= naive_error
    )


def test_forecast_has_no_lookahead_bias(spark):
    def compute_forecasts(trades):
        result = forecast.demand_forecast(
            make_df(spark, OPERATIONS, trades), date(2024, 5, 1), date(2024, 5, 6)
        )
        return [
            value
            for (value,) in rows(result.orderBy("trade_day", "stock_name"), "forecast")
        ]

    rng = random.Random(0)
    start = to_millis("2024-03-01")
    baseline_trades = [
        make_trade("buy", rng.choice("AB"), time=start + rng.uniform(0, 70 * DAY_MS))
        for _ in range(900)
    ]
    baseline = compute_forecasts(baseline_trades)
    with_spike = compute_forecasts(
        baseline_trades + [make_trade("buy", "A", time=to_millis("2024-05-04"))] * 500
    )
    assert with_spike[:8] == pytest.approx(baseline[:8], rel=1e-12) and with_spike[
        8
    ] != pytest.approx(baseline[8])


def test_synthetic_robots_are_flagged_with_expected_reason(spark):
    rng = random.Random(0)
    start = to_millis("2024-05-01")
    human_checks = [
        make_check(
            rng.choice("ABC"),
            start + rng.uniform(0, 30 * DAY_MS),
            user_agent=f"person/{n}",
        )
        for n in range(200)
        for _ in range(rng.randint(5, 25))
    ]
    robot_checks = [make_check("A", start + n, user_agent="flood") for n in range(30)]
    robot_checks += [
        make_check("A", start + n * HOUR_MS, user_agent="poller") for n in range(24)
    ]
    robot_checks += [
        make_check(f"T{n}", start + n * DAY_MS, user_agent="crawler") for n in range(30)
    ]
    calls = make_df(
        spark,
        CALLS,
        [
            *human_checks,
            *robot_checks,
            make_check("A", user_agent=None),
            make_check(None, None),
        ],
    )
    scores = unusual_clients.score_clients(calls, make_df(spark, OPERATIONS, []))
    flagged = dict(rows(scores.filter("is_unusual"), "user_agent", "reason"))
    assert flagged == {
        "flood": "bursts",
        "poller": "never_rests",
        "crawler": "sweeps_tickers",
    }
    assert (
        unusual_clients.exclude_unusual_clients(calls, scores).count()
        == len(human_checks) + 2
    )


def test_flag_rate_is_low_and_most_active_client_is_flagged(spark, data_dir):
    scored = sorted(
        rows(learning.unusual_clients(spark, data_dir), "requests", "is_unusual")
    )
    assert scored[-1][1] and sum(flag for _, flag in scored) < 0.05 * len(scored)


def test_robot_detection_accuracy_and_precision_on_holdout(spark, data_root):
    # The labels are noisy, so only the largest dataset has enough holdout robots for reliable metrics.
    holdout_df = learning.robot_clients(spark, str(data_root / "sf0.1")).filter(
        "held_out AND verdict IS NOT NULL"
    )
    confusion_matrix = Counter(rows(holdout_df, "verdict", "is_robot"))
    assert (
        confusion_matrix["human", False] + confusion_matrix["automated", True]
        >= 0.95 * confusion_matrix.total()
    )
    assert (
        confusion_matrix["automated", True] > 9 * confusion_matrix["automated", False]
    )


def test_robot_detection_handles_conflicting_labels(spark, awkward_dir):
    predictions = rows(
        learning.robot_clients(spark, awkward_dir),
        "host",
        "user_agent",
        "robot_probability",
    )
    assert len({row[:2] for row in predictions}) == len(predictions) and all(
        0 <= row[2] <= 1 for row in predictions
    )


def test_reports_can_exclude_flagged_clients(spark, data_dir):
    flagged = set(
        rows(
            learning.unusual_clients(spark, data_dir).filter("is_unusual"),
            "host",
            "user_agent",
        )
    )

    def exclude_flagged(events):
        unflagged_rows = [
            row
            for row in events.toArrow().to_pylist()
            if (row["host"], row["user_agent"]) not in flagged
        ]
        return make_df(spark, events.schema, unflagged_rows)

    tables = Tables(spark, data_dir)
    expected = build_standard_reports(
        exclude_flagged(tables.calls()), exclude_flagged(tables.operations())
    )
    assert_same_rows(
        learning.reports_without_unusual_clients(spark, data_dir), expected
    )


def test_advice_features_use_only_previous_30_days(spark):
    bars = make_df(spark, DAILY_BARS, make_price_history("A", [0.01] * 40))
    calls = make_df(
        spark,
        CALLS,
        [
            make_check("A", to_millis("2024-01-03 12:00")),
            make_check("B", to_millis("2024-03-01")),
        ],
    )
    examples = advice.build_advice_examples(
        bars, calls, make_df(spark, OPERATIONS, []), horizon_bars=2
    ).orderBy("bar_date")
    assert [attention > 0 for (attention,) in rows(examples, "attention")] == [
        False
    ] * 3 + [True] * 30 + [False] * 8
    outcomes = rows(examples, "bar_date", "outcome_date", "rose")
    assert all(
        (outcome_date - bar_date, label) == (timedelta(days=2), True)
        for bar_date, outcome_date, label in outcomes[:-2]
    )
    assert [row[1:] for row in outcomes[-2:]] == [(None, None)] * 2


def test_days_after_activity_data_ends_are_not_treated_as_inactive(spark):
    bars = make_df(spark, DAILY_BARS, make_price_history("A", [0.01] * 60))
    calls = make_df(
        spark,
        CALLS,
        [make_check("A", to_millis("2024-01-03 12:00"))] * 500
        + [make_check("B", to_millis("2031-01-01"))],
    )
    examples = advice.build_advice_examples(
        bars, calls, make_df(spark, OPERATIONS, []), horizon_bars=2
    ).orderBy("bar_date")
    assert rows(examples, "attention")[-1] == pytest.approx((math.log(501),))


def test_advice_is_no_signal_when_model_underperforms_baseline(spark):
    # Both trends reverse just before the holdout period.
    bars = make_price_history("UP", [0.01] * 110 + [-0.001] * 40) + make_price_history(
        "DOWN", [-0.01] * 110 + [0.001] * 40
    )
    watchlist = make_df(spark, WATCHLIST, [{"stock_name": "UP"}])
    tables = (
        make_df(spark, DAILY_BARS, bars),
        make_df(spark, CALLS, []),
        make_df(spark, OPERATIONS, []),
    )
    [(recommendation, probability)] = rows(
        advice.generate_investment_advice(watchlist, *tables),
        "advice",
        "rise_probability",
    )
    assert recommendation == "no_signal" and probability > 0.55


def test_logistic_regression_raises_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr("tickerflow.models.logistic._MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="neither converged nor diverged"):
        fit_examples(spark, [(0, 0, 2, 1), (1, 0, 20, 1), (0, 1, 1, 2)])


def test_advice_model_learns_synthetic_trend(spark):
    rng = np.random.default_rng(0)
    drifts = {
        f"{name}{n}": drift
        for name, drift in (("UP", 0.01), ("DOWN", -0.01))
        for n in range(5)
    }
    bars = [
        row
        for stock, drift in drifts.items()
        for row in make_price_history(stock, rng.normal(drift, 0.01, 150))
    ]
    advice_df = advice.generate_investment_advice(
        make_df(
            spark,
            WATCHLIST,
            [{"stock_name": stock} for stock in ("UP0", "DOWN0", "IDLE")],
        ),
        make_df(spark, DAILY_BARS, bars),
        make_df(spark, CALLS, [make_check("UP0"), make_check(None, None)]),
        make_df(spark, OPERATIONS, [make_trade("sell", "DOWN0"), {}]),
    )
    assert dict(rows(advice_df, "stock_name", "advice")) == {
        "UP0": "invest",
        "DOWN0": "wait",
        "IDLE": "no_data",
    }
    [(accuracy, baseline)] = set(rows(advice_df, "test_accuracy", "baseline_accuracy"))
    assert accuracy > 0.95 and baseline < 0.6


def test_advice_covers_every_watchlist_stock(spark, any_dir):
    advice_rows = rows(
        learning.invest_advice(spark, any_dir),
        "stock_name",
        "advice",
        "rise_probability",
    )
    assert sorted(row[:1] for row in advice_rows) == sorted(
        rows(Tables(spark, any_dir).watchlist(), "stock_name")
    )
    assert [
        recommendation
        for _, recommendation, probability in advice_rows
        if probability is None or not 0 <= probability <= 1
    ] == ["no_data"]


def test_advice_model_outperforms_baseline_on_holdout(spark, data_dir):
    [(accuracy, baseline)] = set(
        rows(
            learning.invest_advice(spark, data_dir),
            "test_accuracy",
            "baseline_accuracy",
        )
    )
    assert accuracy > baseline
