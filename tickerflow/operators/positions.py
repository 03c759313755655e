"""Aggregate positions across all clients, and analytics relating their trades to archived prices."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.numbers import correlation, relative_change
from tickerflow.functions.trades import has_side, net_shares
from tickerflow.operators.activity import aggregate_daily_trades, get_dated_trades
from tickerflow.operators.archive import (
    get_adjusted_closes,
    compute_daily_returns,
    get_latest_bars,
)
from tickerflow.operators.joins import asof_join_daily
from tickerflow.operators.running import compute_running_aggregates


def compute_running_net_shares(operations: DataFrame) -> DataFrame:
    """Compute the net change and resulting position for each ticker and timestamp with a buy or sell."""
    time_col = "transaction_timestamp"
    net_sum = F.sum("net_shares")
    trades = (
        get_dated_trades(operations)
        .filter(has_side())
        .withColumn("net_shares", net_shares())
    )
    changes = trades.groupBy("stock_name", time_col).agg(
        net_sum.alias("net_change"), net_sum.alias("net_shares")
    )
    return compute_running_aggregates(
        changes,
        ["stock_name"],
        [time_col],
        F.col(time_col),
        {"net_shares": net_sum},
        ungrouped=trades,
    )


def daily_holdings_value(
    operations: DataFrame, bars: DataFrame, end_date: date
) -> DataFrame:
    """Value each position at the last known close for every calendar day from its first trade through ``end_date``.

    Shares and price are computed only on days when either changes, then forward-filled until the next change.
    """
    day = F.col("day")
    close = F.col("close_price")
    shares_held = F.col("net_shares")
    daily_changes = aggregate_daily_trades(operations).select(
        "stock_name",
        F.col("trade_day").alias("day"),
        (F.col("shares_bought") - F.col("shares_sold")).alias("net_shares"),
    )
    closes = (
        get_latest_bars(bars)
        .filter(close.isNotNull())
        .select("stock_name", F.col("bar_date").alias("day"), close)
    )
    ticker_window = Window.partitionBy("stock_name").orderBy(day)
    return (
        daily_changes.unionByName(closes, allowMissingColumns=True)
        .filter(day <= end_date)
        .withColumns(
            {
                "net_shares": F.sum(shares_held).over(ticker_window),
                "close_price": F.last(close, ignorenulls=True).over(ticker_window),
                "last_day": F.coalesce(
                    F.date_sub(F.lead(day).over(ticker_window), 1), F.lit(end_date)
                ),
            }
        )
        .filter(shares_held.isNotNull() & (day <= F.col("last_day")))
        .select(
            "stock_name",
            F.explode(F.sequence(day, "last_day")).alias("value_day"),
            shares_held,
            close,
            (shares_held * close).alias("holdings_value"),
        )
    )


def flow_vs_return(
    operations: DataFrame, bars: DataFrame, min_days: int = 3
) -> DataFrame:
    """Correlate, per ticker, each day's proportion of buys with the latest daily return before that day.

    A positive value means that clients buy after a price rise and sell after a fall.
    """
    buy_share = F.col("buys") / (F.col("buys") + F.col("sells"))
    order_flow = aggregate_daily_trades(operations).select(
        "stock_name", "trade_day", buy_share.alias("buy_share")
    )
    joined = asof_join_daily(
        order_flow,
        compute_daily_returns(bars),
        "stock_name",
        "trade_day",
        "bar_date",
        same_day=False,
    )
    corr_expr = correlation(F.col("buy_share"), F.col("daily_return"))
    return (
        joined.filter(F.col("daily_return").isNotNull())
        .groupBy("stock_name")
        .agg(
            F.count("*").alias("day_count"),
            F.when(F.count("*") >= min_days, corr_expr).alias("correlation"),
        )
    )


def trade_timing(
    operations: DataFrame, bars: DataFrame, horizon_bars: int = 5
) -> DataFrame:
    """Compute each ticker's mean forward return over ``horizon_bars``, separately for buys and sells.

    Returns start at the last adjusted close on or before the trade date; trades too recent for a full horizon are
    excluded. A positive ``timing_edge`` means that the price performed better after buys than after sells.
    """
    forward_return = F.col("later_return")
    horizon_price = F.lead("adjclose", horizon_bars).over(
        Window.partitionBy("stock_name").orderBy("bar_date")
    )
    bar_returns = get_adjusted_closes(bars).select(
        "stock_name",
        "bar_date",
        relative_change(horizon_price, F.col("adjclose")).alias("later_return"),
    )
    return (
        asof_join_daily(
            aggregate_daily_trades(operations),
            bar_returns,
            "stock_name",
            "trade_day",
            "bar_date",
        )
        .filter(forward_return.isNotNull())
        .groupBy("stock_name")
        .agg(
            F.sum("buys").alias("buys"),
            F.sum("sells").alias("sells"),
            F.try_divide(F.sum(forward_return * F.col("buys")), F.sum("buys")).alias(
                "return_after_buys"
            ),
            F.try_divide(F.sum(forward_return * F.col("sells")), F.sum("sells")).alias(
                "return_after_sells"
            ),
        )
        .withColumn(
            "timing_edge", F.col("return_after_buys") - F.col("return_after_sells")
        )
    )
