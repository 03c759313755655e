"""Backtest of yearly return as a signal, using quantile portfolios (bands) that are rebalanced monthly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.archive import DAYS_PER_YEAR, get_adjusted_closes
from tickerflow.operators.running import compute_running_aggregates
from tickerflow.sources.workspace import checkpointed


def yearly_return_backtest(bars: DataFrame, num_bands: int = 5) -> DataFrame:
    """Compute the ticker count, mean ``growth`` and cumulative ``wealth`` per ``hold_month`` and ``band``.

    Tickers with a price in the previous month are split into bands of nearly equal size by ascending yearly return.
    A ticker without a price in the holding month keeps its value. No row depends on later months (no look-ahead).
    """
    month_ends = checkpointed(_get_month_end_prices(get_adjusted_closes(bars)))
    holdings = month_ends.withColumn("hold_month", F.add_months("month", 1))
    next_row = F.lead(F.struct("month", "price")).over(
        Window.partitionBy("stock_name").orderBy("month")
    )
    growth = F.when(
        next_row["month"] == F.col("hold_month"), next_row["price"] / F.col("price")
    ).otherwise(1.0)
    holdings = holdings.select(
        "hold_month",
        "stock_name",
        "yearly_ratio",
        growth.alias("growth"),
        F.lit(1).alias("rank"),
    )
    order_by = ["yearly_ratio", "stock_name"]
    ranked = compute_running_aggregates(
        holdings,
        ["hold_month"],
        order_by,
        F.col("yearly_ratio"),
        {"rank": F.sum("rank")},
    )

    ticker_counts = holdings.groupBy("hold_month").agg(F.count("*").alias("tickers"))
    ticker_counts = ticker_counts.join(
        month_ends.select(F.col("month").alias("hold_month")).distinct(), "hold_month"
    )
    band_size = F.floor(F.col("tickers") / num_bands)
    remainder = F.col("tickers") % num_bands
    exceeds_cutoffs = (
        F.col("rank") > band * band_size + F.least(F.lit(band), remainder)
        for band in range(1, num_bands)
    )
    # ``ticker_counts`` has one row per calendar month, so it is safe to broadcast.
    return (
        ranked.join(F.broadcast(ticker_counts), "hold_month")
        .groupBy(
            "hold_month",
            sum((flag.cast("int") for flag in exceeds_cutoffs), F.lit(1)).alias("band"),
        )
        .agg(F.count("*").alias("ticker_count"), F.avg("growth").alias("growth"))
        .withColumn(
            "wealth",
            F.product("growth").over(Window.partitionBy("band").orderBy("hold_month")),
        )
    )


def _get_month_end_prices(closes: DataFrame) -> DataFrame:
    """Return each ticker's last ``price`` per ``month`` and its ratio to the first price of the trailing year.

    This is a forward as-of lookup: each month-end row is backdated to the start of its trailing year and matched
    to the first price on or after that date.
    """
    month_ends = closes.groupBy(
        "stock_name", F.trunc("bar_date", "month").alias("month")
    ).agg(
        F.max_by("adjclose", "bar_date").alias("price"),
        F.date_sub(F.max("bar_date"), DAYS_PER_YEAR - 1).alias("bar_date"),
    )
    backfill_window = Window.partitionBy("stock_name").orderBy(
        F.desc("bar_date"), F.asc_nulls_first("month")
    )
    return (
        closes.unionByName(month_ends, allowMissingColumns=True)
        .withColumn(
            "yearly_ratio",
            F.col("price") / F.last("adjclose", ignorenulls=True).over(backfill_window),
        )
        .filter(F.col("month").isNotNull())
        .select("stock_name", "month", "price", "yearly_ratio")
    )
