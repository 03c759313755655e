"""Route the web service's logged requests and build their responses from the price data.

The service has three routes: ``GET /`` (help), ``GET /<ticker>`` (check) and
``POST /<ticker>/<action>/<quantity>`` (trade). Methods and paths must match exactly. Unless noted otherwise,
``requests`` may be batch or streaming and ``latest_stats`` is the output of ``prices.compute_latest_fetch_stats``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.times import format_day_first
from tickerflow.functions.trades import SIDES
from tickerflow.operators.joins import asof_join, lookup_join
from tickerflow.operators.prices import METRICS, QUOTE_COLUMNS, has_summary
from tickerflow.sources.workspace import checkpointed

_READ_METHODS = ("GET", "HEAD")
_ROUTING_FAILURES = ("no_route", "bad_action", "bad_quantity")
_TICKER, _ACTION, _QUANTITY = 1, 2, 3


def classify(requests: DataFrame) -> DataFrame:
    """Classify requests by route, adding ``kind``, ``stock_name`` and ``quantity``.

    ``kind`` is ``default``, ``check``, ``buy`` or ``sell``, or the reason the request cannot be served:
    ``no_route``, ``bad_action`` or ``bad_quantity``.
    """
    action = _path_segment(_ACTION)
    kind = (
        F.when(_is_check(), "check")
        .when(_is_help(), "default")
        .when(
            _is_order(),
            F.when(~action.isin(*SIDES), "bad_action")
            .when(_parse_quantity().isNull(), "bad_quantity")
            .otherwise(action),
        )
        .otherwise("no_route")
    )
    return requests.withColumn("kind", kind).withColumns(
        {
            "stock_name": F.when(
                ~F.col("kind").isin("default", "no_route"), _path_segment(_TICKER)
            ),
            "quantity": F.when(F.col("kind").isin(*SIDES), _parse_quantity()),
        }
    )


def filter_help_requests(requests: DataFrame) -> DataFrame:
    """Return requests to the help route."""
    return requests.filter(_is_help()).withColumn("kind", F.lit("default"))


def filter_check_requests(requests: DataFrame) -> DataFrame:
    """Return check requests with their ``stock_name``."""
    return requests.filter(_is_check()).withColumns(
        {"kind": F.lit("check"), "stock_name": _path_segment(_TICKER)}
    )


def filter_trade_requests(requests: DataFrame) -> DataFrame:
    """Return well-formed buy and sell requests with their ``kind``, ``stock_name`` and ``quantity``."""
    return requests.filter(
        _is_order()
        & _path_segment(_ACTION).isin(*SIDES)
        & _parse_quantity().isNotNull()
    ).withColumns(
        {
            "kind": _path_segment(_ACTION),
            "stock_name": _path_segment(_TICKER),
            "quantity": _parse_quantity(),
        }
    )


def serve(requests: DataFrame, latest_stats: DataFrame) -> DataFrame:
    """Classify and price all requests. ``reason`` holds the rejection reason, or null for a served request."""
    quotes = latest_stats.select("stock_name", "bar_count", *QUOTE_COLUMNS)
    return _with_reject_reason(
        _with_price(lookup_join(classify(requests), quotes, "stock_name", "left"))
    )


def serve_asof(requests: DataFrame, fetch_stats: DataFrame) -> DataFrame:
    """Like ``serve``, but use the latest fetch (``fetch_id``) as of each request's arrival. Batch only."""
    return _with_reject_reason(
        _with_price(
            _with_fetch_at_arrival(
                classify(requests), fetch_stats, "bar_count", *QUOTE_COLUMNS
            )
        )
    )


def refusals(responses: DataFrame) -> DataFrame:
    """Return the requests that ``serve`` rejected."""
    return responses.filter(F.col("reason").isNotNull()).select(
        "request_id", "http_method", "url_path", "reason"
    )


def answer_checks(requests: DataFrame, latest_stats: DataFrame) -> DataFrame:
    """Join check requests to their ticker's summary and add ``date_of_query``, dropping those without a summary."""
    summaries = latest_stats.filter(has_summary()).select("stock_name", *METRICS)
    responses = lookup_join(filter_check_requests(requests), summaries, "stock_name")
    return responses.withColumn("date_of_query", format_day_first(F.col("request_ts")))


def price_trades(requests: DataFrame, latest_stats: DataFrame) -> DataFrame:
    """Return all trade requests with ``price`` and ``transaction_amount``, which are null without a quote."""
    quotes = latest_stats.select("stock_name", *QUOTE_COLUMNS)
    return _with_price(
        lookup_join(filter_trade_requests(requests), quotes, "stock_name", "left")
    )


def get_executed_trades(requests: DataFrame, latest_stats: DataFrame) -> DataFrame:
    """Return trade requests with a non-null price, including zero."""
    return price_trades(requests, latest_stats).filter(F.col("price").isNotNull())


def build_receipts(executed: DataFrame) -> DataFrame:
    """Build the receipt for each executed trade, echoing the quantity exactly as written in the request."""
    verb = F.when(F.col("kind") == "buy", "bought").otherwise("sold")
    return executed.select(
        "request_id",
        F.concat_ws("_", verb, _path_segment(_QUANTITY), "stock_name").alias("receipt"),
    )


def price_trades_at_arrival(requests: DataFrame, fetch_stats: DataFrame) -> DataFrame:
    """Price trade requests from the latest fetch (``fetch_id``) as of their arrival. Batch only."""
    return _with_price(
        _with_fetch_at_arrival(
            filter_trade_requests(requests), fetch_stats, *QUOTE_COLUMNS
        )
    )


def answer_checks_at_arrival(requests: DataFrame, fetch_stats: DataFrame) -> DataFrame:
    """Return check requests that had a summary on arrival, with that fetch's id and metrics. Batch only."""
    checks = _with_fetch_at_arrival(
        filter_check_requests(requests), fetch_stats, "bar_count", *METRICS
    )
    return checks.filter(has_summary()).select(
        "request_id", "request_ts", "stock_name", "fetch_id", *METRICS
    )


def _with_fetch_at_arrival(
    requests: DataFrame, fetch_stats: DataFrame, *columns: str
) -> DataFrame:
    # The as-of join reads its right side several times, so checkpoint it to parse payloads only once.
    fetches = checkpointed(
        fetch_stats.groupBy("stock_name", "fetched_at").agg(
            F.max("fetch_id").alias("fetch_id"),
            *(F.max_by(name, "fetch_id").alias(name) for name in columns)
        )
    )
    return asof_join(requests, fetches, "stock_name", "request_ts", "fetched_at")


def _with_price(quoted: DataFrame) -> DataFrame:
    kind = F.col("kind")
    price = F.when(kind == "buy", F.col("buy_price")).when(
        kind == "sell", F.col("sell_price")
    )
    return quoted.withColumns(
        {"price": price, "transaction_amount": price * F.col("quantity")}
    ).drop(*QUOTE_COLUMNS)


def _with_reject_reason(priced: DataFrame) -> DataFrame:
    kind = F.col("kind")
    is_served = (
        (kind == "default")
        | ((kind == "check") & has_summary())
        | F.col("price").isNotNull()
    )
    reason = (
        F.when(is_served, None)
        .when(kind.isin(*_ROUTING_FAILURES), kind)
        .otherwise("no_quote")
    )
    return priced.withColumn("reason", reason).drop("bar_count")


def _is_help() -> Column:
    return F.col("http_method").isin(*_READ_METHODS) & (F.col("url_path") == "/")


def _is_check() -> Column:
    return F.col("http_method").isin(*_READ_METHODS) & F.col("url_path").rlike(
        r"\A/[^/]++\z"
    )


def _is_order() -> Column:
    return (F.col("http_method") == "POST") & F.col("url_path").rlike(
        r"\A/[^/]++/[^/]++/[^/]++\z"
    )


def _path_segment(position: int) -> Column:
    return F.substring_index(F.substring_index("url_path", "/", position + 1), "/", -1)


def _parse_quantity() -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign and surrounding spaces; otherwise return null."""
    text = _path_segment(_QUANTITY)
    return F.when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast("int"))
