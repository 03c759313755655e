"""Price queries over raw quote service payloads and the daily bar archive."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerflow.jobs.bar_archive import BarArchive
from tickerflow.operators import archive, backtest, prices, similarity
from tickerflow.sources.tables import Tables
from tickerflow.sources.workspace import new_scratch_path

QUERY_TIME = datetime(2024, 6, 29, tzinfo=UTC)
CLOSING_DAY = date(2024, 5, 31)


def stock_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = QUERY_TIME
) -> DataFrame:
    """Compute the return, mean, range and standard deviation of each ticker's latest price history."""
    return prices.build_stock_summaries(
        prices.compute_latest_fetch_stats(Tables(spark, data_dir).payloads()), as_of
    )


def stock_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stock summary to one row per ticker and metric."""
    return prices.unpivot_stock_metrics(
        prices.compute_latest_fetch_stats(Tables(spark, data_dir).payloads())
    )


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest buy and sell prices for each ticker."""
    fetch_stats = prices.compute_latest_fetch_stats(Tables(spark, data_dir).payloads())
    return fetch_stats.select(
        "stock_name", "fetch_id", "fetched_at", *prices.QUOTE_COLUMNS
    )


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and summary metrics of every fetch, to track failures and changes over time."""
    fetch_stats = prices.compute_fetch_stats(Tables(spark, data_dir).payloads())
    return fetch_stats.select(
        *prices.FETCH_COLUMNS, "status", "bar_count", "dropped_count", *prices.METRICS
    )


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all fetched price histories into one row per bar."""
    return prices.price_bars(Tables(spark, data_dir).payloads())


def price_bars_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with an adjusted close from each ticker's latest history, as used by the current summaries."""
    return prices.get_priced_bars(
        prices.get_latest_payloads(Tables(spark, data_dir).payloads())
    )


def bar_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched price histories into a copy of the bar archive and return the result."""
    tables = Tables(spark, data_dir)
    bar_archive = BarArchive(spark, new_scratch_path(spark, "bar_archive"))
    bar_archive.load(tables.bars())
    bar_archive.merge_payloads(tables.payloads())
    return bar_archive.read()


def trailing_year_summary(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Summarise each ticker's archived prices over the year ending on the as-of date."""
    return archive.trailing_year_summary(Tables(spark, data_dir).bars(), as_of)


def rolling_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling one-year price summary for every trading day in the archive."""
    return archive.summarise_rolling_year(Tables(spark, data_dir).bars())


def yearly_return_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly return as a signal by tracking the value of quintile portfolios rebalanced monthly."""
    return backtest.yearly_return_backtest(Tables(spark, data_dir).bars())


def price_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's volatility, maximum drawdown and longest drawdown duration."""
    return archive.compute_price_risk(Tables(spark, data_dir).bars())


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each stock's price, and the resulting trend."""
    return archive.compute_ema_trend(Tables(spark, data_dir).bars())


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and beta of every stock against each watchlist stock."""
    tables = Tables(spark, data_dir)
    return similarity.compute_watchlist_correlations(tables.watchlist(), tables.bars())


def approx_similar_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five approximate nearest neighbours by daily returns, as possible substitutes."""
    return similarity.similar_stocks(Tables(spark, data_dir).bars())


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated stocks so that investment advice can be diversified across groups."""
    return similarity.comoving_groups(Tables(spark, data_dir).bars())
