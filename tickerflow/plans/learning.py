"""Queries that fit machine learning models to the input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickerflow.models import advice, forecast, robots, segments, trade_side
from tickerflow.models.unusual_clients import score_clients, exclude_unusual_clients
from tickerflow.operators.bar_versions import merge_fetched_bars
from tickerflow.operators.prices import get_latest_payloads
from tickerflow.operators.reports import build_standard_reports
from tickerflow.plans.prices import CLOSING_DAY
from tickerflow.sources.tables import Tables


def stock_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into four segments by return and risk."""
    return segments.cluster_stocks(Tables(spark, data_dir).bars())


def demand_forecast(
    spark: SparkSession, data_dir: str, last_day: date = CLOSING_DAY, days: int = 14
) -> DataFrame:
    """Return next-day trade count forecasts and actuals per stock for a holdout period (two weeks by default)."""
    first_day = last_day - timedelta(days=days - 1)
    return forecast.demand_forecast(
        Tables(spark, data_dir).operations(), first_day, last_day
    )


def trade_side_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of the prior return and order size on the odds of a buy versus a sell."""
    tables = Tables(spark, data_dir)
    return trade_side.fit_trade_side_model(tables.operations(), tables.bars())


def unusual_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each client's behaviour and flag likely automated or abusive clients with a reason."""
    tables = Tables(spark, data_dir)
    return score_clients(tables.calls(), tables.operations())


def robot_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's bot probability across both channels, using analyst reviews as training labels."""
    tables = Tables(spark, data_dir)
    return robots.detect_robot_clients(
        tables.all_calls(), tables.all_operations(), tables.reviews()
    )


def reports_without_unusual_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine standard reports, excluding traffic from flagged clients."""
    tables = Tables(spark, data_dir)
    scores = score_clients(tables.calls(), tables.operations())
    return build_standard_reports(
        *(
            exclude_unusual_clients(df, scores)
            for df in (tables.calls(), tables.operations())
        )
    )


def invest_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate investment advice for each watchlist stock, with the model's holdout performance."""
    tables = Tables(spark, data_dir)
    bars = merge_fetched_bars(tables.bars(), get_latest_payloads(tables.payloads()))
    return advice.generate_investment_advice(
        tables.watchlist(),
        bars,
        tables.calls(),
        tables.operations(),
        tables.older_operations(),
    )
