"""Extract price bars, quotes and summaries from raw quote service responses.

A payload holds about a year of daily bars for one ticker, newest first. Its statistics are computed per
row with array functions, so summarising never shuffles bars. "Recent" and "oldest" refer to array position.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.binding import pushdown_barrier
from tickerflow.functions.json_objects import parse_object
from tickerflow.functions.numbers import relative_change
from tickerflow.functions.times import format_day_first
from tickerflow.operators.joins import lookup_join
from tickerflow.schemas import PRICE_HISTORY

FETCH_COLUMNS = ("fetch_id", "stock_name", "fetched_at")
QUOTE_COLUMNS = ("buy_price", "sell_price")
METRICS = ("yearly_return", "mean_price", "min_price", "max_price", "stddev_price")

_YEAR_1900_SECONDS = -2_208_988_800
_YEAR_2100_SECONDS = 4_102_444_800


def fetch_sort_key() -> Column:
    """Return the sort key that orders a ticker's fetches by time, then by id."""
    return F.struct("fetched_at", "fetch_id")


def get_latest_payloads(payloads: DataFrame) -> DataFrame:
    """Return each ticker's latest payload, valid or not. Selecting by id avoids shuffling the payload text."""
    latest = payloads.groupBy("stock_name").agg(
        F.max(fetch_sort_key())["fetch_id"].alias("fetch_id")
    )
    return lookup_join(payloads, latest.select("fetch_id"), "fetch_id", "left_semi")


def parse_histories(payloads: DataFrame) -> DataFrame:
    """Parse each payload into a ``history`` column, which is null unless the payload is a JSON object."""
    parsed = payloads.select(
        *FETCH_COLUMNS, pushdown_barrier(_parsed_payload()).alias("parsed")
    )
    return parsed.select(*FETCH_COLUMNS, F.col("parsed.body").alias("history"))


def price_bars(payloads: DataFrame, whole_dates_only: bool = False) -> DataFrame:
    """Explode payloads into one row per array element; entries without prices keep their row and position.

    A date with fractional seconds is rounded down, or set to null if ``whole_dates_only`` is true.
    """
    seconds = F.col("bar.date")
    is_valid_date = (seconds >= _YEAR_1900_SECONDS) & (seconds < _YEAR_2100_SECONDS)
    if whole_dates_only:
        is_valid_date &= seconds == F.rint(seconds)
    exploded = parse_histories(payloads).select(
        *FETCH_COLUMNS, F.posexplode("history.prices").alias("pos", "bar")
    )
    return exploded.select(
        "fetch_id",
        "pos",
        "stock_name",
        "fetched_at",
        F.when(is_valid_date, F.timestamp_seconds(F.floor(seconds))).alias("bar_ts"),
        F.col("bar.open").alias("open_price"),
        F.col("bar.close").alias("close_price"),
        F.col("bar.adjclose").alias("adjclose"),
    )


def get_priced_bars(payloads: DataFrame) -> DataFrame:
    """Return the bars used in summaries: those with an adjusted close, with or without a date."""
    return price_bars(payloads).filter(F.col("adjclose").isNotNull())


def compute_fetch_stats(payloads: DataFrame) -> DataFrame:
    """Compute the status, quote and price metrics of each fetch; Catalyst prunes unused columns.

    The quote is the first element's open (buy price) and close (sell price), even if they are null. The
    metrics cover all adjusted closes in the array and are null unless ``status`` is ``ok``.
    """
    bars = F.col("history.prices")
    closes = F.col("closes")
    bar_count = F.col("bar_count")
    element_count = F.coalesce(F.array_size(bars), F.lit(0))
    status = (
        F.when(F.col("history").isNull(), "malformed")
        .when(element_count == 0, "no_history")
        .when(bar_count == 0, "no_prices")
        .otherwise("ok")
    )
    mean = F.col("mean_price")
    squared_error = F.aggregate(
        closes, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    is_constant = F.col("max_price") - F.col("min_price") == 0
    return (
        parse_histories(payloads)
        .withColumn("closes", F.array_compact(bars["adjclose"]))
        .withColumn("bar_count", F.coalesce(F.array_size(closes), F.lit(0)))
        .withColumns(
            {
                "status": status,
                "dropped_count": element_count - bar_count,
                "buy_price": F.get(bars, 0)["open"],
                "sell_price": F.get(bars, 0)["close"],
                "recent_price": F.get(closes, 0),
                "oldest_price": F.get(closes, bar_count - 1),
                "mean_price": F.try_divide(
                    F.aggregate(closes, F.lit(0.0), lambda acc, x: acc + x), bar_count
                ),
                "min_price": F.array_min(closes),
                "max_price": F.array_max(closes),
            }
        )
        .withColumns(
            {
                "yearly_return": relative_change(
                    F.col("recent_price"), F.col("oldest_price")
                ),
                "stddev_price": F.when(is_constant, 0.0).otherwise(
                    F.sqrt(F.try_divide(squared_error, bar_count))
                ),
            }
        )
        .drop("history", "closes")
    )


def compute_latest_fetch_stats(payloads: DataFrame) -> DataFrame:
    """Run ``compute_fetch_stats`` on each ticker's latest payload, with no fallback to an older one if invalid."""
    return compute_fetch_stats(get_latest_payloads(payloads))


def has_summary() -> Column:
    """Check whether a row from ``compute_fetch_stats`` has any prices to summarise."""
    return F.col("bar_count") > 0


def build_stock_summaries(fetch_stats: DataFrame, as_of: datetime) -> DataFrame:
    """Build each ticker's response to a check request made at ``as_of``."""
    return fetch_stats.filter(has_summary()).select(
        "stock_name",
        format_day_first(F.lit(as_of)).alias("date_of_query"),
        "recent_price",
        "oldest_price",
        *METRICS,
    )


def unpivot_stock_metrics(fetch_stats: DataFrame) -> DataFrame:
    """Unpivot summaries to one row per ticker and metric, so that a filter can look up a single value."""
    return fetch_stats.filter(has_summary()).unpivot(
        "stock_name", list(METRICS), "metric", "metric_value"
    )


@cache
def _parsed_payload() -> Column:
    """Return the payload parsing expression, cached because it is large and used in every micro-batch."""
    return parse_object(F.col("payload"), PRICE_HISTORY)
