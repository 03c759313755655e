"""Client behaviour analytics. Events have no user id, so a client is identified by host and user agent."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.numbers import sum_or_zero
from tickerflow.functions.times import MINUTE_MS, is_plausible, period_index, utc_day
from tickerflow.functions.trades import SIDES, is_side
from tickerflow.operators.activity import activity_aggregates, union_activity
from tickerflow.operators.running import compute_running_aggregates

CLIENT_KEY = ("host", "user_agent")
SESSION_GAP_MS = 30 * MINUTE_MS
CONVERSION_WINDOW_MS = 10 * MINUTE_MS


def get_client_activity(calls: DataFrame, operations: DataFrame) -> DataFrame:
    """Return the ``union_activity`` rows with a non-null client key and a plausible timestamp."""
    has_client = F.col("host").isNotNull() & F.col("user_agent").isNotNull()
    return union_activity(calls, operations).filter(
        has_client & is_plausible(F.col("millis"))
    )


def sessionise(
    calls: DataFrame, operations: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Group each client's checks and trades into sessions, split by inactivity longer than ``gap_ms``.

    Events are bucketed into periods of ``gap_ms``, so rows in one period always share a session. Sessions
    are then built from one summary row per period, which keeps the window small even for always-active clients.
    """
    count_aggs = activity_aggregates()
    events = get_client_activity(calls, operations).withColumn(
        "period", period_index(F.col("millis"), gap_ms)
    )
    time_bounds = (F.min("millis").alias("start_ms"), F.max("millis").alias("end_ms"))
    client_window = Window.partitionBy(*reversed(CLIENT_KEY)).orderBy("period")
    period_sessions = (
        events.groupBy(*CLIENT_KEY, "period")
        .agg(*time_bounds)
        .withColumn(
            "follows_pause",
            F.col("start_ms") - F.lag("end_ms").over(client_window) > gap_ms,
        )
        .select(
            *CLIENT_KEY,
            "period",
            F.count_if("follows_pause").over(client_window).alias("session"),
        )
    )
    return (
        events.groupBy(*CLIENT_KEY, "period", "stock_name")
        .agg(*time_bounds, *count_aggs.values())
        .join(period_sessions.hint("merge"), ["period", *CLIENT_KEY])
        .groupBy(*CLIENT_KEY, "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *(F.sum(name).alias(name) for name in count_aggs),
            F.count_distinct("stock_name").alias("ticker_count"),
        )
        .drop("session")
    )


def check_conversion(
    calls: DataFrame, operations: DataFrame, window_ms: int = CONVERSION_WINDOW_MS
) -> DataFrame:
    """Count, per ticker and day, the checks that the same client followed with a trade within ``window_ms``.

    A check only needs the next buy and the next sell, so a running aggregate in reverse time order avoids
    joining checks to trades.
    """
    millis = F.col("millis")
    checks = F.col("checks")
    is_trade = F.col("is_trade")
    key_cols = ["stock_name", *CLIENT_KEY]
    next_trade_aggs = {f"next_{side}": F.min(f"next_{side}") for side in SIDES}
    events = (
        get_client_activity(calls, operations)
        .filter(F.col("stock_name").isNotNull())
        .withColumns(
            {f"next_{side}": F.when(is_trade & is_side(side), millis) for side in SIDES}
        )
    )
    grouped = events.groupBy(*key_cols, "millis").agg(
        activity_aggregates()["checks"],
        (-millis).alias("age"),
        *(agg.alias(name) for name, agg in next_trade_aggs.items()),
    )
    led_to_buy, led_to_sell = (
        F.col(name) - millis <= window_ms for name in next_trade_aggs
    )
    return (
        compute_running_aggregates(
            grouped,
            key_cols,
            ["age"],
            -millis,
            next_trade_aggs,
            include_current=False,
            ungrouped=events,
        )
        .filter(checks > 0)
        .groupBy("stock_name", utc_day(millis).alias("check_day"))
        .agg(
            F.sum(checks).alias("checks"),
            sum_or_zero(F.when(led_to_buy, checks)).alias("led_to_buy"),
            sum_or_zero(F.when(led_to_sell, checks)).alias("led_to_sell"),
            sum_or_zero(F.when(led_to_buy | led_to_sell, checks)).alias("led_to_trade"),
        )
        .withColumn("conversion", F.col("led_to_trade") / checks)
    )


def agent_breakdown(calls: DataFrame, operations: DataFrame) -> DataFrame:
    """Aggregate traffic by product: the user agent up to its first slash, ignoring ASCII case."""
    product = F.trim(F.substring_index("user_agent", "/", 1))
    lowercase_product = F.translate(
        product, string.ascii_uppercase, string.ascii_lowercase
    )
    activity = union_activity(calls, operations)
    count_aggs = activity_aggregates()
    total_count = activity.agg(F.count("*")).scalar()
    return (
        activity.withColumn(
            "product", F.when(product != "", lowercase_product).otherwise("(none)")
        )
        .groupBy("product")
        .agg(
            count_aggs["checks"],
            count_aggs["trades"],
            F.count_distinct("user_agent").alias("agent_count"),
            F.count_distinct("stock_name").alias("ticker_count"),
        )
        .withColumn("traffic_share", (F.col("checks") + F.col("trades")) / total_count)
    )
