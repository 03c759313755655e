"""Data quality checks: topic profiling, ingestion reconciliation, and trade and price validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.binding import pushdown_barrier
from tickerflow.functions.json_objects import (
    marked_members,
    member_name,
    member_type,
    parse_object,
    decode_utf8,
)
from tickerflow.functions.numbers import is_finite, is_positive_finite, sum_or_zero
from tickerflow.functions.times import MINUTE_MS, is_plausible, utc_day_of_timestamp
from tickerflow.functions.trades import has_side, is_side
from tickerflow.operators.activity import get_dated_trades
from tickerflow.operators.archive import get_adjusted_closes, get_latest_bars
from tickerflow.operators.joins import asof_join, asof_join_facts
from tickerflow.operators.messages import (
    REJECT_REASONS,
    Feed,
    feed_case_expr,
    filter_feed_topics,
    with_outcome,
)
from tickerflow.operators.requests import filter_trade_requests
from tickerflow.operators.running import compute_running_aggregates
from tickerflow.schemas import DOUBLE, build_struct
from tickerflow.sources.workspace import checkpointed

LATE_AFTER_MS = 20_000
AMOUNT_TOLERANCE = 0.005


def reconcile_ingestion(messages: DataFrame) -> DataFrame:
    """Count kept, filtered and rejected messages, and missing offsets, per topic and partition."""
    outcome = F.col("outcome")
    return (
        with_outcome(messages)
        .groupBy("topic", "partition_id")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(outcome == "kept").alias("kept"),
            F.count_if(outcome == "filtered").alias("filtered"),
            F.count_if(outcome.isin(*REJECT_REASONS)).alias("rejected"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .withColumn(
            "missing_offsets",
            F.col("last_offset") - F.col("first_offset") - F.col("message_count") + 1,
        )
    )


def ingest_lag(messages: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Summarise the lag from event time to broker time, in whole milliseconds, per topic and day.

    The quantiles are exact. They come from a cumulative count over the distinct lags, which avoids
    collecting a day's messages in a single task as ``percentile`` would.
    """

    def parse_event_time(feed: Feed) -> Column:
        parsed = parse_object(
            decode_utf8(F.col("msg_value")), build_struct(**{feed.time_column: DOUBLE})
        )
        return parsed["body"][feed.time_column]

    group_keys = ["topic", "broker_day"]
    lag = F.col("lag")
    count = F.col("messages")
    lag_counts = checkpointed(
        filter_feed_topics(messages)
        .withColumn("event_ms", pushdown_barrier(feed_case_expr(parse_event_time)))
        .filter(is_plausible(F.col("event_ms")))
        .groupBy(
            "topic",
            utc_day_of_timestamp(F.col("broker_ts")).alias("broker_day"),
            (F.unix_millis("broker_ts") - F.floor("event_ms")).alias("lag"),
        )
        .agg(F.count("*").alias("messages"))
    )
    totals = lag_counts.groupBy(*group_keys).agg(F.sum(count).alias("message_count"))
    cumulative = compute_running_aggregates(
        lag_counts.withColumn("so_far", count),
        group_keys,
        ["lag"],
        lag,
        {"so_far": F.sum("so_far")},
    )

    def quantile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("message_count") * percent, lag)
        )

    # ``totals`` has one row per topic and calendar day, so it is safe to broadcast.
    return (
        cumulative.join(F.broadcast(totals), group_keys)
        .groupBy(*group_keys, "message_count")
        .agg(
            sum_or_zero(F.when(lag > late_after_ms, count)).alias("late_count"),
            sum_or_zero(F.when(lag < 0, count)).alias("early_count"),
            quantile(50).alias("median_lag_ms"),
            quantile(99).alias("p99_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types of ingested topics, flagging fields declared in the schema."""
    members, keys = F.col("members"), F.col("keys")
    later_keys = F.slice(keys, F.col("pos") + 2, F.size(keys))
    is_declared = feed_case_expr(
        lambda feed: F.col("field_name").isin(feed.message_schema.names)
    )
    return (
        filter_feed_topics(messages)
        .select(
            "topic",
            "broker_ts",
            pushdown_barrier(marked_members(decode_utf8(F.col("msg_value")))).alias(
                "members"
            ),
        )
        .withColumn("keys", F.map_keys(members))
        .withColumn("repeats_keys", F.size(F.array_distinct(keys)) < F.size(keys))
        .select("*", F.posexplode(members).alias("pos", "key", "value"))
        .filter(~F.col("repeats_keys") | ~F.array_contains(later_keys, F.col("key")))
        .groupBy("topic", "key", member_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn("field_name", member_name(F.col("key")))
        .withColumn("declared", is_declared)
        .select(
            "topic",
            "field_name",
            "json_type",
            "declared",
            "message_count",
            "first_seen",
            "last_seen",
        )
    )


def count_trade_defects(operations: DataFrame) -> DataFrame:
    """Count stored trades by defect type in a single pass. A trade can have several defects."""
    ticker = F.col("stock_name")
    row_count = F.col("copies")
    price = F.col("price")
    quantity = F.col("quantity")
    amount = F.col("transaction_amount")
    has_amount_mismatch = F.abs(amount - price * quantity) > AMOUNT_TOLERANCE
    defects = {
        "no_ticker": ticker.isNull(),
        "odd_ticker": ~ticker.rlike(r"\A[A-Z0-9._-]++\z"),
        "no_side": _violates(has_side()),
        "both_sides": is_side("buy") & is_side("sell"),
        "bad_quantity": _violates(quantity > 0),
        "bad_price": _violates(is_positive_finite(price)),
        "amount_mismatch": is_finite(price) & is_finite(amount) & has_amount_mismatch,
        "bad_time": _violates(is_plausible(F.col("transaction_timestamp"))),
    }
    defect_counts = {
        name: F.when(cond, row_count) for name, cond in defects.items()
    } | {"repeat": row_count - 1}
    return (
        operations.groupBy(*operations.columns)
        .agg(F.count("*").alias("copies"))
        .agg(
            *(
                sum_or_zero(count).alias(name)
                for name, count in {"total_rows": row_count, **defect_counts}.items()
            )
        )
        .unpivot("total_rows", list(defect_counts), "defect", "failing_rows")
        .select("defect", "failing_rows", "total_rows")
    )


def trade_price_audit(
    operations: DataFrame, bars: DataFrame, tolerance: float = 2.0
) -> DataFrame:
    """Find trades that lack an archived reference price or deviate from it by more than a factor of ``tolerance``.

    The reference comes from the latest bar on or before the trade day: its open for buys, otherwise its close.
    """
    price = F.col("price")
    expected = F.col("reference_price")
    daily_prices = get_latest_bars(bars).select(
        "stock_name", "bar_date", "open_price", "close_price"
    )
    side_price = F.when(
        F.col("event_type").startswith("buy_"), F.col("open_price")
    ).otherwise(F.col("close_price"))
    finding = F.when(_violates(is_positive_finite(expected)), "no_reference").when(
        _violates(price.between(expected / tolerance, expected * tolerance)),
        "off_market",
    )
    return (
        asof_join_facts(
            get_dated_trades(operations),
            daily_prices,
            "stock_name",
            "trade_day",
            "bar_date",
        )
        .withColumn("reference_price", side_price)
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .select(
            "stock_name",
            "event_type",
            "transaction_timestamp",
            price,
            "bar_date",
            expected,
            "finding",
        )
    )


def quote_staleness(
    requests: DataFrame, payloads: DataFrame, stale_after_minutes: float = 60
) -> DataFrame:
    """Summarise the age of each ticker's latest fetch at trade request time, to show which to fetch more often."""
    fetches = payloads.select("stock_name", "fetched_at").distinct()
    age_minutes = (F.unix_micros("request_ts") - F.unix_micros("fetched_at")) / (
        MINUTE_MS * 1000
    )
    return (
        asof_join(
            filter_trade_requests(requests),
            fetches,
            "stock_name",
            "request_ts",
            "fetched_at",
        )
        .groupBy("stock_name")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(age_minutes.isNull()).alias("unfetched_trades"),
            F.count_if(age_minutes > stale_after_minutes).alias("stale_trades"),
            F.avg(age_minutes).alias("mean_age_minutes"),
            F.max(age_minutes).alias("max_age_minutes"),
        )
    )


def archive_gaps(bars: DataFrame, min_coverage: float = 0.5) -> DataFrame:
    """Find ranges of trading days within each ticker's history that have no valid adjusted close.

    A date is a trading day if at least ``min_coverage`` of the tickers whose history spans it have a valid bar, so an
    isolated bar does not create one. Returns are computed across these gaps, so they are worth backfilling.
    """
    closes = checkpointed(get_adjusted_closes(bars).select("stock_name", "bar_date"))
    date_ranges = closes.groupBy("stock_name").agg(
        F.min("bar_date").alias("first"), F.max("bar_date").alias("last")
    )
    listing_deltas = date_ranges.selectExpr(
        "stack(2, first, 1, date_add(last, 1), -1) AS (bar_date, listed)"
    )
    date_window = Window.orderBy("bar_date")
    # One row per calendar date, so safe to sort in one task and to broadcast.
    calendar = (
        closes.unionByName(listing_deltas, allowMissingColumns=True)
        .groupBy("bar_date")
        .agg(F.count("stock_name").alias("priced"), F.sum("listed").alias("listed"))
        .withColumn("listed", F.sum("listed").over(date_window))
        .filter(
            (F.col("priced") > 0) & (F.col("priced") >= min_coverage * F.col("listed"))
        )
        .select("bar_date", F.row_number().over(date_window).alias("day_number"))
    )
    ticker_window = date_window.partitionBy("stock_name")
    return (
        closes.join(F.broadcast(calendar), "bar_date")
        .select(
            "stock_name",
            F.lag("bar_date").over(ticker_window).alias("last_bar_before"),
            F.col("bar_date").alias("first_bar_after"),
            (F.col("day_number") - F.lag("day_number").over(ticker_window) - 1).alias(
                "missing_days"
            ),
        )
        .filter(F.col("missing_days") > 0)
    )


def _violates(constraint: Column) -> Column:
    """Return true where the constraint evaluates to false or null."""
    return ~constraint.eqNullSafe(True)
