"""One-day-ahead forecasts of each stock's trade count.

Trading has weekly seasonality, so a forecast is a weekday factor times the ticker's recent level. The level is
estimated over several lookback horizons, and a single regression across all tickers learns their weights.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.numbers import sum_or_zero
from tickerflow.operators.activity import get_dated_trades
from tickerflow.sources.workspace import checkpointed

# Feature name -> lookback, in days, used to estimate the level.
HORIZONS = {"last_day": 1, "last_week": 7, "last_four_weeks": 28, "last_quarter": 91}

# The prior puts all weight on the longest horizon, with a standard deviation of about 0.1 per weight.
_PRIOR_WEIGHTS = (0.0, 0.0, 0.0, 1.0)
_PRIOR_PRECISION = 100.0


def demand_forecast(
    operations: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Fit on the days before ``first_day`` and return ``actual`` and ``forecast`` from then through ``last_day``.

    Only tickers traded before ``first_day`` are included. Each forecast uses only counts from earlier days.
    """
    day = F.col("trade_day")
    counts = checkpointed(
        get_dated_trades(operations)
        .filter(day <= last_day)
        .groupBy("stock_name", day)
        .agg(F.count("*").alias("actual"))
    )
    factors = _compute_weekday_factors(counts.filter(day < first_day), first_day)
    features = checkpointed(
        _with_horizon_forecasts(
            _fill_missing_days(counts, first_day, last_day), factors
        )
    )
    weights = _fit_horizon_weights(features.filter(day < first_day))
    weighted_forecast = sum(
        F.col(name) * weight for name, weight in zip(HORIZONS, weights)
    )
    return features.filter(day >= first_day).select(
        "stock_name",
        day,
        "actual",
        F.greatest(weighted_forecast, F.lit(0.0)).alias("forecast"),
    )


def _compute_weekday_factors(counts: DataFrame, end: date) -> list[float]:
    """Return each weekday's mean trades relative to the daily mean in the quarter before ``end``, Monday first."""
    recent = counts.filter(
        F.datediff(F.lit(end), "trade_day") <= max(HORIZONS.values())
    )
    totals = dict(recent.groupBy("trade_day").agg(F.sum("actual")).collect())
    if not totals:
        return [1.0] * 7
    calendar = [
        date.fromordinal(ordinal)
        for ordinal in range(min(totals).toordinal(), end.toordinal())
    ]
    daily_mean = sum(totals.values()) / len(calendar)
    by_weekday = (
        [totals.get(day, 0) for day in calendar if day.weekday() == weekday]
        for weekday in range(7)
    )
    # Add-one smoothing of observed and expected counts keeps the factor positive for a weekday with no trades or data.
    return [
        (sum(observed) + 1) / (len(observed) * daily_mean + 1)
        for observed in by_weekday
    ]


def _fill_missing_days(
    counts: DataFrame, started_before: date, last_day: date
) -> DataFrame:
    """Return one row per calendar day from each ticker's first trade onwards, filling missing counts with 0."""
    ticker_window = Window.partitionBy("stock_name").orderBy("trade_day")
    fill_until = F.coalesce(
        F.date_sub(F.lead("trade_day").over(ticker_window), 1), F.lit(last_day)
    )
    return (
        counts.withColumns(
            {"until": fill_until, "started": F.min("trade_day").over(ticker_window)}
        )
        .filter(F.col("started") < started_before)
        .withColumn("day", F.explode(F.sequence("trade_day", "until")))
        .select(
            "stock_name",
            F.when(F.col("day") == F.col("trade_day"), F.col("actual"))
            .otherwise(0)
            .alias("actual"),
            F.col("day").alias("trade_day"),
        )
    )


def _with_horizon_forecasts(daily: DataFrame, factors: list[float]) -> DataFrame:
    """Add one forecast column per horizon, assuming that horizon's level continues; null on a ticker's first day."""
    ticker_window = Window.partitionBy("stock_name").orderBy("trade_day")
    preceding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.withColumn(
        "factor", F.lit(factors)[F.weekday("trade_day")]
    ).withColumns(
        {
            "trades_before": F.sum("actual").over(preceding_window),
            "factors_before": F.sum("factor").over(preceding_window),
        }
    )

    def rolling_sum(cumulative_column: str, horizon: int) -> Column:
        return F.col(cumulative_column) - F.coalesce(
            F.lag(cumulative_column, horizon).over(ticker_window), F.lit(0)
        )

    forecasts = {
        name: F.col("factor")
        * rolling_sum("trades_before", horizon)
        / rolling_sum("factors_before", horizon)
        for name, horizon in HORIZONS.items()
    }
    return daily.select(
        "stock_name",
        "trade_day",
        "actual",
        *(expr.alias(name) for name, expr in forecasts.items())
    )


def _fit_horizon_weights(training: DataFrame) -> list[float]:
    """Fit the horizon weights by ridge regression towards the prior, whose influence shrinks with more data.

    The variance of a count is roughly its mean, so rows are weighted by the inverse of the mean.
    """
    weight = 1 / (1 + F.col("last_quarter"))
    products = [
        sum_or_zero(weight * F.col(left) * F.col(right))
        for left in HORIZONS
        for right in (*HORIZONS, "actual")
    ]
    sums = np.reshape(training.agg(*products).first(), (len(HORIZONS), -1))
    penalty = _PRIOR_PRECISION * np.eye(len(HORIZONS))
    return np.linalg.solve(
        sums[:, :-1] + penalty, sums[:, -1] + penalty @ _PRIOR_WEIGHTS
    ).tolist()
