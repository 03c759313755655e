"""Price analytics over the archive of daily bars.

The archive stores every fetched version of a bar. After deduplication, a ticker has one row per
trading day, so the size of a per-ticker window partition is bounded by the number of trading days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerflow.functions.kernels import exponential_smoothing
from tickerflow.functions.numbers import is_finite, is_positive_finite, relative_change

PRICE_COLUMNS = ("open_price", "close_price", "adjclose")
DAYS_PER_YEAR = 365
TRADING_DAYS_PER_YEAR = 252


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each ticker and day, even if its prices are null."""
    return bars.groupBy("stock_name", "bar_date").agg(
        *(F.max_by(price, "fetched_at").alias(price) for price in PRICE_COLUMNS),
        F.max("fetched_at").alias("fetched_at")
    )


def get_adjusted_closes(bars: DataFrame) -> DataFrame:
    """Return the latest bars with a positive, finite ``adjclose``, plus ``daily_return`` since the previous valid bar."""
    adjclose = F.col("adjclose")
    return (
        get_latest_bars(bars)
        .where(is_positive_finite(adjclose))
        .select("stock_name", "bar_date", adjclose)
        .withColumn(
            "daily_return",
            adjclose / F.lag(adjclose).over(_ticker_history_window()) - 1,
        )
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Return ``stock_name``, ``bar_date`` and ``daily_return`` for every day with a non-null return."""
    return (
        get_adjusted_closes(bars)
        .where(F.col("daily_return").isNotNull())
        .drop("adjclose")
    )


def trailing_year_summary(bars: DataFrame, as_of: date) -> DataFrame:
    """Compute per-ticker price statistics over ``as_of`` and the preceding 364 days."""
    adjclose = F.col("adjclose")
    in_year = F.col("bar_date").between(
        as_of - timedelta(days=DAYS_PER_YEAR - 1), as_of
    )
    return (
        get_latest_bars(bars.where(in_year))
        .where(is_finite(adjclose))
        .groupBy("stock_name")
        .agg(
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
            F.count("*").alias("bar_count"),
            relative_change(
                F.max_by(adjclose, "bar_date"), F.min_by(adjclose, "bar_date")
            ).alias("yearly_return"),
            F.avg(adjclose).alias("mean_price"),
            F.min(adjclose).alias("min_price"),
            F.max(adjclose).alias("max_price"),
            F.stddev_pop(adjclose).alias("stddev_price"),
        )
    )


def summarise_rolling_year(bars: DataFrame, days: int = DAYS_PER_YEAR) -> DataFrame:
    """Compute trailing-year price statistics as of every bar with a finite ``adjclose``."""
    return summarise_rolling_window(
        get_latest_bars(bars).where(is_finite(F.col("adjclose"))), days
    ).drop("adjclose")


def summarise_rolling_window(closes: DataFrame, days: int = DAYS_PER_YEAR) -> DataFrame:
    """Compute price statistics over the trailing ``days``, given one ``adjclose`` per ticker and ``bar_date``.

    Spark recomputes a sliding frame for each row, which would scan a year of data per bar. Instead,
    dates are bucketed into blocks of ``days``. A bar's window is then the head of its own block plus the
    tail of the previous block. Both are expanding frames, which cost O(1) per row.
    """
    epoch_day = F.unix_date("bar_date")
    adjclose = F.col("adjclose")
    is_current_block = F.col("blocks_back") == 0
    block_window = Window.partitionBy("block", "stock_name")
    head_window = block_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, 0
    )
    tail_window = block_window.orderBy(F.desc("offset"), "blocks_back").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def compute_window_stats(price: Column, window: WindowSpec) -> Column:
        return F.struct(
            F.count(price).over(window).alias("n"),
            F.coalesce(F.avg(price).over(window), F.lit(0.0)).alias("mean"),
            F.coalesce(F.var_pop(price).over(window), F.lit(0.0)).alias("variance"),
            F.min(price).over(window).alias("low"),
            F.max(price).over(window).alias("high"),
            F.min_by(price, F.when(price.isNotNull(), F.col("offset")))
            .over(window)
            .alias("oldest"),
        )

    head, tail = F.col("head"), F.col("tail")
    count = head["n"] + tail["n"]
    head_weight = head["n"] / count
    tail_weight = tail["n"] / count
    mean_delta = head["mean"] - tail["mean"]
    variance = head_weight * head["variance"] + tail_weight * (
        tail["variance"] + head_weight * mean_delta * mean_delta
    )
    low = F.least(head["low"], tail["low"])
    high = F.greatest(head["high"], tail["high"])
    return (
        closes.withColumn("blocks_back", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "block": F.floor(epoch_day / days) + F.col("blocks_back"),
                "offset": F.pmod(epoch_day, days),
            }
        )
        .withColumn(
            "head",
            compute_window_stats(F.when(is_current_block, adjclose), head_window),
        )
        .withColumn(
            "tail",
            compute_window_stats(F.when(~is_current_block, adjclose), tail_window),
        )
        .where(is_current_block)
        .select(
            "stock_name",
            "bar_date",
            adjclose,
            count.alias("bar_count"),
            relative_change(adjclose, F.coalesce(tail["oldest"], head["oldest"])).alias(
                "yearly_return"
            ),
            (head["mean"] - tail_weight * mean_delta).alias("mean_price"),
            low.alias("min_price"),
            high.alias("max_price"),
            F.when(low == high, 0.0).otherwise(F.sqrt(variance)).alias("stddev_price"),
        )
    )


def compute_price_risk(bars: DataFrame) -> DataFrame:
    """Compute each ticker's annualised volatility, maximum drawdown and longest drawdown duration in bars."""
    adjclose = F.col("adjclose")
    peak = F.col("peak")
    position = F.col("position")
    running_window = _ticker_history_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        get_adjusted_closes(bars)
        .withColumns(
            {
                "peak": F.max(adjclose).over(running_window),
                "position": F.count("*").over(running_window),
            }
        )
        .withColumn(
            "bars_below_peak",
            position - F.max(F.when(adjclose == peak, position)).over(running_window),
        )
        .groupBy("stock_name")
        .agg(
            F.count("*").alias("bar_count"),
            (F.stddev_pop("daily_return") * TRADING_DAYS_PER_YEAR**0.5).alias(
                "volatility"
            ),
            F.max((peak - adjclose) / peak).alias("max_drawdown"),
            F.max("bars_below_peak").alias("longest_underwater"),
        )
    )


def compute_ema_trend(
    bars: DataFrame, fast_span: int = 12, slow_span: int = 26, band: float = 0.001
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) and the resulting trend for each bar.

    A span of n gives a smoothing factor of 2 / (n + 1). The trend is ``flat`` while the fast EMA is
    within ``band`` of the slow EMA. No built-in window function is recursive, so the EMAs are computed
    in pandas, on an array of one price per trading day.
    """
    prices = F.col("history.adjclose")
    fast = F.col("ema_fast")
    slow = F.col("ema_slow")
    trend = (
        F.when(fast > slow * (1 + band), "up")
        .when(fast < slow * (1 - band), "down")
        .otherwise("flat")
    )
    return (
        get_adjusted_closes(bars)
        .repartition("stock_name")
        .groupBy("stock_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("bar_date", "adjclose"))).alias(
                "history"
            )
        )
        .select(
            "stock_name",
            F.col("history.bar_date").alias("bar_date"),
            exponential_smoothing(prices, fast_span).alias("ema_fast"),
            exponential_smoothing(prices, slow_span).alias("ema_slow"),
        )
        .select(
            "stock_name", F.inline(F.arrays_zip("bar_date", "ema_fast", "ema_slow"))
        )
        .withColumn("trend", trend)
    )


def _ticker_history_window() -> WindowSpec:
    return Window.partitionBy("stock_name").orderBy("bar_date")
