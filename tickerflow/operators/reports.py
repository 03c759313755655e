"""Rankings and totals over the stored checks and trades, among them the nine standard reports.

Everywhere, nulls rank last and ties go to the smaller ticker. Each top-k is a per-task heap followed by a
merge of k rows per task, and a busy ticker is summed within each task before any shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.numbers import is_finite, sum_or_zero
from tickerflow.functions.trades import (
    Side,
    UnitPrice,
    explode_sides,
    is_side,
    price_per_stock,
    shares,
)
from tickerflow.operators.joins import broadcast_if_small
from tickerflow.operators.prices import compute_latest_fetch_stats
from tickerflow.sources.workspace import checkpointed

REPORT_SIZE = 5
TOTAL_COLUMNS = {"buy": "total_quantity_purchased", "sell": "total_quantity_sold"}

# Report name -> its side, and whether the greatest value comes first.
VOLUME_REPORTS: dict[str, tuple[Side, bool]] = {
    "most_purchased": ("buy", True),
    "least_purchased": ("buy", False),
    "most_sold": ("sell", True),
    "least_sold": ("sell", False),
}
PRICE_REPORTS: dict[str, tuple[Side, bool]] = {
    "highest_sale_price": ("sell", True),
    "lowest_sale_price": ("sell", False),
    "highest_purchase_price": ("buy", True),
    "lowest_purchase_price": ("buy", False),
}


def get_top_n(
    rows: DataFrame, by: str, greatest: bool = True, size: int = REPORT_SIZE
) -> DataFrame:
    """The first ``size`` rows in report order."""
    return rows.orderBy(*_report_order(by, greatest)).limit(size)


def with_rank(report: DataFrame, by: str, greatest: bool = True) -> DataFrame:
    """Number the few rows that ``top`` gave from 1, as a first column ``place``."""
    return report.select(
        F.row_number()
        .over(Window.orderBy(*_report_order(by, greatest)))
        .alias("place"),
        "*",
    )


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    """Several reports as one table; a column that one of them lacks is null in its rows."""
    return reduce(
        lambda above, below: above.unionByName(below, allowMissingColumns=True), reports
    )


def count_calls(calls: DataFrame) -> DataFrame:
    """Checks per ticker. The checks without a ticker form a group that counts 0."""
    return calls.groupBy("stock_name").agg(
        F.count("stock_name").alias("call_frequency")
    )


def most_checked(calls: DataFrame, size: int = 1) -> DataFrame:
    """The tickers that are checked most often."""
    return get_top_n(count_calls(calls), "call_frequency", size=size)


def rank_tickers_by_calls(calls: DataFrame) -> DataFrame:
    """Every ticker's checks, share of all checks and place; equal counts share a place.

    Places are worked out on the distinct counts, of which n checks can give at most about sqrt(2n), so
    the tickers themselves are never sorted in one task.
    """
    counts = count_calls(calls)
    frequency = F.col("call_frequency")
    tickers = F.col("tickers")
    descending = Window.orderBy(frequency.desc())
    greater = descending.rowsBetween(Window.unboundedPreceding, -1)
    everything = descending.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    places = (
        counts.groupBy(frequency)
        .agg(F.count("*").alias("tickers"))
        .select(
            frequency,
            F.try_divide(frequency, F.sum(frequency * tickers).over(everything)).alias(
                "call_share"
            ),
            (F.coalesce(F.sum(tickers).over(greater), F.lit(0)) + 1).alias("place"),
        )
    )
    return counts.join(places, "call_frequency").select(
        "stock_name", frequency, "call_share", "place"
    )


def filter_trades_by_side(
    operations: DataFrame, side: Side, unit_price: UnitPrice = "ratio"
) -> DataFrame:
    """The purchases or the sales, each with its ``price_per_stock``."""
    return operations.filter(is_side(side)).withColumn(
        "price_per_stock", price_per_stock(unit_price)
    )


def aggregate_side_volumes(
    operations: DataFrame, side: Side, unit_price: UnitPrice = "ratio"
) -> DataFrame:
    """Per ticker, the shares bought or sold and the unweighted mean price per stock."""
    return (
        filter_trades_by_side(operations, side, unit_price)
        .groupBy("stock_name")
        .agg(
            F.sum("quantity").alias(TOTAL_COLUMNS[side]),
            F.avg("price_per_stock").alias("avg_price_per_stock"),
        )
    )


def build_volume_report(
    operations: DataFrame,
    side: Side,
    greatest: bool,
    size: int = REPORT_SIZE,
    unit_price: UnitPrice = "ratio",
) -> DataFrame:
    """The most or least traded tickers of one side. A ticker without such a trade does not appear."""
    return get_top_n(
        aggregate_side_volumes(operations, side, unit_price),
        TOTAL_COLUMNS[side],
        greatest,
        size,
    )


def build_price_report(
    operations: DataFrame,
    side: Side,
    greatest: bool,
    size: int = REPORT_SIZE,
    unit_price: UnitPrice = "ratio",
) -> DataFrame:
    """The single trades of one side with the highest or lowest price per stock; a ticker can repeat."""
    trades = filter_trades_by_side(operations, side, unit_price).select(
        "stock_name", "price_per_stock"
    )
    return get_top_n(trades, "price_per_stock", greatest, size)


def build_standard_reports(
    calls: DataFrame, operations: DataFrame, unit_price: UnitPrice = "ratio"
) -> DataFrame:
    """All nine reports from two scans of the trades: report_name, place, stock_name, total and price_per_stock."""
    checked = with_rank(most_checked(calls).toDF("stock_name", "total"), "total")
    trades = _explode_sides(operations, unit_price)
    tickers = _aggregate_ticker_stats(trades)

    def named(rows: DataFrame, reports: dict[str, tuple[Side, bool]]) -> DataFrame:
        is_in = {
            name: (F.col("side") == side) & (F.col("greatest") == end)
            for name, (side, end) in reports.items()
        }
        return rows.withColumn(
            "report_name", F.coalesce(*(F.when(is_in[name], name) for name in reports))
        )

    volumes = named(
        _get_top_n_per_group(_explode_sort_directions(tickers), "total", REPORT_SIZE),
        VOLUME_REPORTS,
    )
    prices = named(_find_extreme_trades(trades, tickers, REPORT_SIZE), PRICE_REPORTS)
    reports = union_reports(
        [checked.withColumn("report_name", F.lit("most_checked")), volumes, prices]
    )
    return reports.select(
        "report_name", "place", "stock_name", "total", "price_per_stock"
    )


def quoted_price_extremes(operations: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """For each side, the single trades with the highest and the lowest finite quoted price."""
    trades = _explode_sides(operations.filter(is_finite(F.col("price"))), "quoted")
    extreme = F.when(F.col("greatest"), "highest").otherwise("lowest").alias("extreme")
    ranked = _find_extreme_trades(trades, _aggregate_ticker_stats(trades), size)
    return ranked.select(
        "side", extreme, "place", "stock_name", F.col("price_per_stock").alias("price")
    )


def aggregate_trade_totals(operations: DataFrame) -> DataFrame:
    """Totals per ticker and side, with the reports' average price beside two more telling ones."""
    price = F.col("price")
    quantity = F.col("quantity")
    weight = F.when(price.isNotNull() & (quantity > 0), quantity)
    return (
        operations.withColumn("side", explode_sides())
        .groupBy("stock_name", "side")
        .agg(
            F.count("*").alias("trade_count"),
            F.sum(quantity).alias("total_quantity"),
            F.sum("transaction_amount").alias("total_amount"),
            F.avg(price_per_stock()).alias("avg_price_per_stock"),
            F.avg(price).alias("avg_quoted_price"),
            F.try_divide(F.sum(price * weight), F.sum(weight)).alias("weighted_price"),
        )
    )


def watchlist_scorecard(
    watchlist: DataFrame, calls: DataFrame, operations: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Interest, trading and price performance of every followed stock, idle ones included."""
    followed = broadcast_if_small(watchlist.select("stock_name"))

    def of_followed(rows: DataFrame) -> DataFrame:
        return rows.join(followed, "stock_name", "left_semi")

    checks = count_calls(of_followed(calls)).toDF("stock_name", "checks")
    trading = (
        of_followed(operations)
        .groupBy("stock_name")
        .agg(
            sum_or_zero(shares("buy")).alias("shares_bought"),
            sum_or_zero(shares("sell")).alias("shares_sold"),
        )
    )
    performance = compute_latest_fetch_stats(of_followed(payloads)).select(
        "stock_name", "yearly_return", "stddev_price"
    )
    return (
        watchlist.join(checks, "stock_name", "left")
        .join(trading, "stock_name", "left")
        .join(performance, "stock_name", "left")
        .fillna(0, ["checks", "shares_bought", "shares_sold"])
    )


def _report_order(by: str, greatest: bool) -> list[Column]:
    return [
        F.desc_nulls_last(by) if greatest else F.asc_nulls_last(by),
        F.asc_nulls_last("stock_name"),
    ]


def _explode_sides(operations: DataFrame, unit_price: UnitPrice) -> DataFrame:
    price = price_per_stock(unit_price).alias("price_per_stock")
    return operations.select(
        "stock_name", "quantity", price, explode_sides().alias("side")
    )


def _aggregate_ticker_stats(trades: DataFrame) -> DataFrame:
    price = F.col("price_per_stock")
    figures = trades.groupBy("stock_name", "side").agg(
        F.sum("quantity").alias("total"),
        F.avg(price).alias("price_per_stock"),
        F.max(price).alias("highest"),
        F.min(price).alias("lowest"),
    )
    return checkpointed(figures)


def _find_extreme_trades(trades: DataFrame, tickers: DataFrame, size: int) -> DataFrame:
    """The first trades of each side by price, from both ends.

    Each of the first ``size`` tickers by their own extreme has a trade at that price, so only the few trades that
    reach the last of those prices need ranking.
    """
    price = F.col("price_per_stock")
    bound = F.col("bound")
    greatest = F.col("greatest")
    extremes = _explode_sort_directions(tickers).withColumn(
        "bound", F.expr("if(greatest, highest, lowest)")
    )
    bounds = (
        _get_top_n_per_group(extremes, "bound", size)
        .filter(F.col("place") == size)
        .select("side", "greatest", "bound")
    )
    # There is at most one bound for each side and end.
    bounded = _explode_sort_directions(trades).join(
        F.broadcast(bounds), ["side", "greatest"], "left"
    )
    reaches = bound.isNull() | F.when(greatest, price >= bound).otherwise(
        price <= bound
    )
    return _get_top_n_per_group(bounded.filter(reaches), "price_per_stock", size)


def _explode_sort_directions(rows: DataFrame) -> DataFrame:
    return rows.withColumn("greatest", F.explode(F.lit([True, False])))


def _get_top_n_per_group(rows: DataFrame, by: str, size: int) -> DataFrame:
    """The first rows of each side and end with their ``place``. Each task passes on only its own first rows."""
    from_the_top = F.when(F.col("greatest"), F.col(by)).desc_nulls_last()
    ranking = Window.partitionBy("side", "greatest").orderBy(
        from_the_top, *_report_order(by, greatest=False)
    )
    return rows.withColumn("place", F.row_number().over(ranking)).filter(
        F.col("place") <= size
    )
