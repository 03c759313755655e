"""Time-series analysis of checks and trades: trends, top tickers, spikes and checks preceding trades.

Time-based analyses use UTC and only rows with a ticker and a plausible timestamp. Rows are aggregated per day
before any window function is applied, so a ticker's partition has at most one row per day regardless of volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerflow.functions.numbers import is_finite, sum_or_zero
from tickerflow.functions.times import (
    HOUR_MS,
    is_plausible,
    period_index,
    utc_day,
    week_start,
)
from tickerflow.functions.trades import Side, explode_sides, has_side, is_side, shares
from tickerflow.operators.reports import REPORT_SIZE
from tickerflow.operators.running import compute_running_aggregates
from tickerflow.sources.workspace import checkpointed


def get_dated_checks(calls: DataFrame) -> DataFrame:
    """Return the checks that have a ticker and a plausible timestamp, adding ``check_day``."""
    return _get_dated_events(calls, F.col("query_timestamp"), "check_day")


def get_dated_trades(operations: DataFrame) -> DataFrame:
    """Return the trades that have a ticker and a plausible timestamp, adding ``trade_day``."""
    return _get_dated_events(operations, F.col("transaction_timestamp"), "trade_day")


def union_activity(calls: DataFrame, operations: DataFrame) -> DataFrame:
    """Union checks and trades into one event table, timestamped by ``millis``, for ``activity_aggregates``."""
    common_columns = ("host", "user_agent", "stock_name", "event_type")
    checks = calls.select(
        *common_columns,
        F.col("query_timestamp").alias("millis"),
        F.lit(False).alias("is_trade")
    )
    return checks.union(
        operations.select(*common_columns, "transaction_timestamp", F.lit(True))
    )


def activity_aggregates() -> dict[str, Column]:
    """Return count aggregates over the output of ``union_activity``, keyed by output column name."""
    is_trade = F.col("is_trade")
    conditions = {
        "checks": ~is_trade,
        "trades": is_trade,
        "buys": is_trade & is_side("buy"),
        "sells": is_trade & is_side("sell"),
    }
    return {
        name: F.count_if(condition).alias(name)
        for name, condition in conditions.items()
    }


def calendar_day_window(
    date_column: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a per-ticker range window, with both offsets in calendar days from the current row's ``date_column``."""
    return (
        Window.partitionBy("stock_name")
        .orderBy(F.unix_date(date_column))
        .rangeBetween(start_offset, end_offset)
    )


def aggregate_daily_trades(operations: DataFrame) -> DataFrame:
    """Aggregate trade counts, shares and finite amounts by side, for each ticker and day with a buy or sell."""
    amount = F.col("transaction_amount")

    def total_amount(side: Side) -> Column:
        return sum_or_zero(F.when(is_side(side) & is_finite(amount), amount))

    return (
        get_dated_trades(operations)
        .filter(has_side())
        .groupBy("stock_name", "trade_day")
        .agg(
            F.count_if(is_side("buy")).alias("buys"),
            F.count_if(is_side("sell")).alias("sells"),
            F.sum(shares("buy")).alias("shares_bought"),
            F.sum(shares("sell")).alias("shares_sold"),
            total_amount("buy").alias("amount_bought"),
            total_amount("sell").alias("amount_sold"),
        )
    )


def trade_trends(operations: DataFrame) -> DataFrame:
    """Return ``aggregate_daily_trades`` with daily net shares and their rolling sum over seven calendar days."""
    return (
        aggregate_daily_trades(operations)
        .withColumn("net_shares", F.col("shares_bought") - F.col("shares_sold"))
        .withColumn(
            "net_shares_7d",
            F.sum("net_shares").over(calendar_day_window("trade_day", -6, 0)),
        )
    )


def weekly_leaders(operations: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return each week's most bought and most sold tickers, with their rank in the previous week.

    This avoids ranking any week in full. Spark keeps only the top ``size`` rows within each task, and a top
    ticker's previous rank is computed as one plus the number of tickers that were ahead of it.
    """
    weekly = checkpointed(
        get_dated_trades(operations)
        .filter(F.col("quantity").isNotNull())
        .withColumn("side", explode_sides())
        .groupBy(
            week_start(F.col("trade_day")).alias("week_start"), "side", "stock_name"
        )
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    sort_key = F.struct((-F.col("total_quantity")).alias("shortfall"), "stock_name")
    rank_window = Window.partitionBy("week_start", "side").orderBy(
        F.desc("total_quantity"), "stock_name"
    )
    # Safe to broadcast: at most ``size`` rows per side and week, over at most one century.
    top_tickers = weekly.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= size
    )

    partition_keys = ["week_start", "side"]
    row_keys = ["week_start", "side", "stock_name"]
    previous_week = weekly.select(
        F.date_add("week_start", 7).alias("week_start"),
        "side",
        "stock_name",
        sort_key.alias("standing"),
    )
    top_tickers_previous_week = previous_week.join(
        F.broadcast(top_tickers), row_keys, "left_semi"
    )
    previous_ranks = (
        previous_week.select(*partition_keys, F.col("standing").alias("rival"))
        .join(F.broadcast(top_tickers_previous_week), partition_keys)
        .groupBy(*row_keys)
        .agg(
            F.count_if(F.col("rival") <= F.col("standing"))
            .cast("int")
            .alias("previous_place")
        )
    )
    return top_tickers.join(F.broadcast(previous_ranks), row_keys, "left").select(
        *partition_keys, "place", "stock_name", "total_quantity", "previous_place"
    )


def activity_profile(calls: DataFrame, operations: DataFrame) -> DataFrame:
    """Aggregate activity by host, ISO weekday and hour, with all subtotals.

    ``totalled`` is the grouping ID (host = 4, weekday = 2, hour = 1), which distinguishes a subtotal from a null host.
    The cube expands its input eightfold, so rows are pre-aggregated to the finest grain first.
    """
    millis = F.col("millis")
    counts = activity_aggregates()
    return (
        union_activity(calls, operations)
        .filter(is_plausible(millis))
        .groupBy(
            "host",
            (F.weekday(utc_day(millis)) + 1).alias("iso_weekday"),
            (period_index(millis, HOUR_MS) % 24).cast("int").alias("hour_of_day"),
        )
        .agg(*counts.values())
        .cube("host", "iso_weekday", "hour_of_day")
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            *(F.sum(name).alias(name) for name in counts)
        )
        .select("totalled", "host", "iso_weekday", "hour_of_day", *counts)
    )


def activity_spikes(
    calls: DataFrame, baseline_days: int = 14, min_checks: int = 5, factor: float = 3
) -> DataFrame:
    """Return the days on which a ticker's checks exceed ``factor`` times its trailing ``baseline_days`` mean.

    Days without checks count as 0. Days too close to the start of the data to have a full baseline are excluded.
    """
    checks = F.col("checks")
    baseline_total = F.col("earlier_checks")
    daily = (
        get_dated_checks(calls)
        .groupBy("stock_name", "check_day")
        .agg(F.count("*").alias("checks"))
    )
    # Referencing the count keeps this aggregate identical to the one above, so Spark reuses the scan and shuffle.
    first_day = daily.filter(checks > 0).agg(F.min("check_day")).scalar()
    baseline_window = calendar_day_window("check_day", -baseline_days, -1)
    return (
        daily.withColumn(
            "earlier_checks", F.coalesce(F.sum(checks).over(baseline_window), F.lit(0))
        )
        .filter(
            (checks >= min_checks) & (checks * baseline_days > baseline_total * factor)
        )
        .filter(F.datediff("check_day", first_day) >= baseline_days)
        .select(
            "stock_name",
            "check_day",
            checks,
            (baseline_total / baseline_days).alias("baseline"),
        )
    )


def checks_before_trades(calls: DataFrame, operations: DataFrame) -> DataFrame:
    """Enrich each trade with its ticker's check count in the preceding hour and the time of the latest prior check.

    A running sum per ticker avoids a range join between trades and checks. Each check adds 1 at its timestamp and
    subtracts 1 an hour later, and each trade takes the sum just before its own timestamp.
    """
    checked_at = F.col("query_timestamp")
    time_column = "transaction_timestamp"
    trades = get_dated_trades(operations).select(
        "stock_name", "event_type", "quantity", time_column
    )
    check_deltas = F.stack(
        F.lit(2), checked_at, F.lit(1), checked_at, checked_at + HOUR_MS, F.lit(-1)
    )
    aggregates = {
        "checks_last_hour": F.sum("checks_last_hour"),
        "last_check_timestamp": F.max("last_check_timestamp"),
    }
    events = (
        get_dated_checks(calls)
        .select("stock_name", check_deltas.alias(time_column, *aggregates))
        .unionByName(
            trades.withColumn("has_trade", F.lit(True)), allowMissingColumns=True
        )
    )
    by_timestamp = events.groupBy("stock_name", time_column).agg(
        *(expr.alias(name) for name, expr in aggregates.items()),
        F.bool_or("has_trade").alias("has_trade")
    )
    window_args = ["stock_name"], [time_column], F.col(time_column)
    prior_checks = compute_running_aggregates(
        by_timestamp, *window_args, aggregates, include_current=False, ungrouped=events
    )
    return (
        trades.join(
            prior_checks.filter("has_trade").hint("merge"), [time_column, "stock_name"]
        )
        .select(*trades.columns, *aggregates)
        .fillna(0, ["checks_last_hour"])
    )


def _get_dated_events(events: DataFrame, millis: Column, date_column: str) -> DataFrame:
    return events.filter(
        F.col("stock_name").isNotNull() & is_plausible(millis)
    ).withColumn(date_column, utc_day(millis))
