"""Client activity queries: timing, frequency, event sequences and resulting positions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import activity, clients, gains, positions, sketches
from tickerflow.plans.prices import CLOSING_DAY
from tickerflow.sources.tables import Tables


def trade_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily buy and sell totals per stock, with rolling seven-day net shares."""
    return activity.trade_trends(Tables(spark, data_dir).operations())


def weekly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most bought and most sold stocks per week, with their previous week's rank."""
    return activity.weekly_leaders(Tables(spark, data_dir).operations())


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate checks and trades by host, weekday and hour, including all subtotals."""
    return activity.activity_profile(*_read_calls_and_operations(spark, data_dir))


def activity_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 14,
    min_checks: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Detect days on which a stock's check count far exceeds its trailing baseline."""
    return activity.activity_spikes(
        Tables(spark, data_dir).calls(), baseline_days, min_checks, factor
    )


def checks_before_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with its stock's check activity in the preceding hour."""
    return activity.checks_before_trades(*_read_calls_and_operations(spark, data_dir))


def check_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which clients trade a stock within ten minutes of checking it."""
    return clients.check_conversion(*_read_calls_and_operations(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each client's requests using a 30-minute inactivity timeout."""
    return clients.sessionise(*_read_calls_and_operations(spark, data_dir))


def agent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by user agent category, such as load testers."""
    return clients.agent_breakdown(*_read_calls_and_operations(spark, data_dir))


def running_net_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's running net position across all clients after every trade."""
    return positions.compute_running_net_shares(Tables(spark, data_dir).operations())


def client_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute FIFO gains, holding periods and open positions per client and stock across both channels."""
    return gains.client_gains(Tables(spark, data_dir).all_operations())


def daily_holdings_value(
    spark: SparkSession, data_dir: str, through: date = CLOSING_DAY
) -> DataFrame:
    """Compute the end-of-day value of each stock's net position across all clients."""
    tables = Tables(spark, data_dir)
    return positions.daily_holdings_value(tables.operations(), tables.bars(), through)


def flow_vs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each stock's trade flow with its prior return to show whether clients trade with or against it."""
    tables = Tables(spark, data_dir)
    return positions.flow_vs_return(tables.operations(), tables.bars())


def trade_timing(
    spark: SparkSession, data_dir: str, horizon_bars: int = 5
) -> DataFrame:
    """Compare each stock's forward returns after buys and after sells."""
    tables = Tables(spark, data_dir)
    return positions.trade_timing(tables.operations(), tables.bars(), horizon_bars)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of trade amounts per stock and side."""
    return sketches.estimate_amount_quantiles(Tables(spark, data_dir).operations())


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct clients checking each stock per day and trailing week."""
    return sketches.daily_reach(Tables(spark, data_dir).calls())


def approx_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URL paths that each account for at least 0.5% of all requests, with estimated counts."""
    return sketches.find_frequent_paths(Tables(spark, data_dir).requests())


def _read_calls_and_operations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.calls(), tables.operations()
