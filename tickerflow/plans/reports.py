"""Report queries over the stored stock checks and trades."""

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import reports
from tickerflow.sources.tables import Tables


def most_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently checked stock."""
    return reports.most_checked(Tables(spark, data_dir).calls())


def most_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stocks with the most shares bought."""
    return reports.build_volume_report(
        Tables(spark, data_dir).operations(), "buy", greatest=True
    )


def least_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stocks with the fewest shares bought, excluding stocks with no purchases."""
    return reports.build_volume_report(
        Tables(spark, data_dir).operations(), "buy", greatest=False
    )


def most_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stocks with the most shares sold."""
    return reports.build_volume_report(
        Tables(spark, data_dir).operations(), "sell", greatest=True
    )


def least_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stocks with the fewest shares sold, excluding stocks with no sales."""
    return reports.build_volume_report(
        Tables(spark, data_dir).operations(), "sell", greatest=False
    )


def highest_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales with the highest price per share."""
    return reports.build_price_report(
        Tables(spark, data_dir).operations(), "sell", greatest=True
    )


def lowest_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales with the lowest price per share."""
    return reports.build_price_report(
        Tables(spark, data_dir).operations(), "sell", greatest=False
    )


def highest_purchase_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five purchases with the highest price per share."""
    return reports.build_price_report(
        Tables(spark, data_dir).operations(), "buy", greatest=True
    )


def lowest_purchase_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five purchases with the lowest price per share."""
    return reports.build_price_report(
        Tables(spark, data_dir).operations(), "buy", greatest=False
    )


def quoted_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases and sales with the highest and lowest quoted prices."""
    return reports.quoted_price_extremes(Tables(spark, data_dir).operations())


def call_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stocks by check count, with each stock's share of the total."""
    return reports.rank_tickers_by_calls(Tables(spark, data_dir).calls())


def trade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade counts, share volumes, amounts and three average prices by stock and side."""
    return reports.aggregate_trade_totals(Tables(spark, data_dir).operations())


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trades included in the purchase reports, with their price per share."""
    return reports.filter_trades_by_side(Tables(spark, data_dir).operations(), "buy")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trades included in the sale reports, with their price per share."""
    return reports.filter_trades_by_side(Tables(spark, data_dir).operations(), "sell")


def watchlist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the check count, share volume, return and price spread of each watchlist stock."""
    tables = Tables(spark, data_dir)
    return reports.watchlist_scorecard(
        tables.watchlist(), tables.calls(), tables.operations(), tables.payloads()
    )
