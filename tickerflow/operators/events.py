"""Build events from served requests, as typed rows or as the JSON messages published to the topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.times import epoch_millis
from tickerflow.functions.trades import SIDES
from tickerflow.operators.requests import (
    answer_checks,
    get_executed_trades,
    filter_help_requests,
)
from tickerflow.schemas import (
    CALLS,
    CHECK_TOPIC,
    HEADER_COLUMNS,
    HELP_TOPIC,
    OPERATIONS,
    TRADE_TOPIC,
)

# The event type for help requests, and the event type prefix for checks.
HELP_EVENT_TYPE = "default instructions"
CHECK_PREFIX = "check_stock"

_NUMERIC_TRADE_FIELDS = (
    "price",
    "quantity",
    "transaction_amount",
    "transaction_timestamp",
)


def build_default_events(requests: DataFrame) -> DataFrame:
    """Build one event with a constant event type per request to the help route."""
    events = _with_event_columns(
        filter_help_requests(requests).withColumn(
            "stock_name", F.lit(None).cast("string")
        )
    )
    return events.select("request_id", "topic", "event_type", *HEADER_COLUMNS)


def check_events(requests: DataFrame, figures: DataFrame) -> DataFrame:
    """Build one event with the ``CALLS`` columns per check whose price lookup succeeds."""
    return _with_event_columns(answer_checks(requests, figures)).select(
        "request_id", *CALLS.names
    )


def trade_events(requests: DataFrame, figures: DataFrame) -> DataFrame:
    """Build one event with the ``OPERATIONS`` columns per executed buy or sell."""
    return _with_event_columns(get_executed_trades(requests, figures)).select(
        "request_id", *OPERATIONS.names
    )


def build_event_messages(served_requests: DataFrame) -> DataFrame:
    """Build a message for each request that ``requests.serve`` did not reject.

    ``msg_value`` is a JSON object of the event's fields and all request headers. A header overrides a field
    with exactly the same name, so ``event_type`` and ``field_count`` describe the merged object.
    """
    kind, headers = F.col("kind"), F.col("headers")
    is_check = kind == "check"
    is_trade = kind.isin(*SIDES)
    string_fields = {"event_type": F.lit(True), "stock_name": is_check | is_trade}
    numeric_fields = {"query_timestamp": is_check} | dict.fromkeys(
        _NUMERIC_TRADE_FIELDS, is_trade
    )
    event_fields = {
        name: F.when(
            condition & (headers.isNull() | ~F.map_contains_key(headers, name)),
            F.col(name),
        )
        for name, condition in (string_fields | numeric_fields).items()
    }
    json_members = F.concat_ws(
        ",",
        F.nullif("own_texts", F.lit("")),
        # Serialise numbers manually because ``to_json`` would quote NaN, turning it into a string.
        *(
            F.concat(F.lit(f'"{name}":'), F.col(name).cast("string"))
            for name in numeric_fields
        ),
        F.nullif("header_texts", F.lit("")),
    )
    event_field_count = sum(
        F.col(name).isNotNull().cast("int") for name in event_fields
    )
    return (
        _with_event_columns(served_requests.filter(F.col("reason").isNull()))
        .withColumns(event_fields)
        .withColumns(
            {
                "own_texts": _json_members(F.struct(*string_fields)),
                "header_texts": _json_members(headers),
            }
        )
        .select(
            "request_id",
            "topic",
            F.coalesce("event_type", headers["event_type"]).alias("event_type"),
            (event_field_count + F.size(F.coalesce(headers, F.create_map()))).alias(
                "field_count"
            ),
            F.concat(F.lit("{"), json_members, F.lit("}")).alias("msg_value"),
        )
    )


def _json_members(string_fields: Column) -> Column:
    """Serialise a map, or a struct's non-null fields, as a JSON object of strings without the enclosing braces."""
    return F.btrim(F.to_json(string_fields, {"ignoreNullFields": "true"}), F.lit("{}"))


def _with_event_columns(routed_requests: DataFrame) -> DataFrame:
    kind = F.col("kind")
    millis = epoch_millis(F.col("request_ts"))
    stock_event_type = F.concat(
        F.when(kind == "check", CHECK_PREFIX).otherwise(kind), F.lit("_"), "stock_name"
    )
    return routed_requests.withColumns(
        {
            "topic": F.when(kind == "default", HELP_TOPIC)
            .when(kind == "check", CHECK_TOPIC)
            .otherwise(TRADE_TOPIC),
            "event_type": F.when(kind == "default", HELP_EVENT_TYPE).otherwise(
                stock_event_type
            ),
            "query_timestamp": millis,
            "transaction_timestamp": millis,
            **{
                column: F.col("headers")[header]
                for column, header in HEADER_COLUMNS.items()
            },
        }
    )
