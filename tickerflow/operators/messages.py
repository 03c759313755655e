"""Parse topic messages and classify them as accepted, filtered out or rejected.

Every message has exactly one ``outcome``: ``kept``, ``filtered``, or one of ``REJECT_REASONS``. The
functions support both batch and streaming DataFrames, and parse each message once.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow import schemas
from tickerflow.functions.binding import bind, pushdown_barrier
from tickerflow.functions.json_objects import parse_object, decode_utf8
from tickerflow.functions.times import format_utc
from tickerflow.operators.events import CHECK_PREFIX

POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
REJECT_REASONS = ("malformed", "missing_event_type")


@dataclass(frozen=True)
class Feed:
    """Ingestion config for a topic: its target table, schema and event filter.

    ``keeps`` is a predicate on the parsed event, a struct that uses the message's JSON field names.
    """

    topic: str
    table_name: str
    schema: StructType
    time_column: str
    keeps: Callable[[Column], Column]
    needs_event_type: bool

    @property
    def message_schema(self) -> StructType:
        """The table schema with column names mapped to their JSON field names."""
        return schemas.build_struct(
            **{_json_field_name(field.name): field.dataType for field in self.schema}
        )

    @cached_property
    def parsed(self) -> Column:
        """``msg_value`` parsed against ``message_schema`` by ``json_objects.parse_object``."""
        return parse_object(decode_utf8(F.col("msg_value")), self.message_schema)

    def outcome(self, parsed: Column) -> Column:
        """Return the ingestion outcome for a parsed message."""
        return (
            F.when(~parsed["well_typed"], "malformed")
            .when(
                F.lit(self.needs_event_type) & parsed["body"]["event_type"].isNull(),
                "missing_event_type",
            )
            .when(self.keeps(parsed["body"]), "kept")
            .otherwise("filtered")
        )


CHECKS = Feed(
    topic=schemas.CHECK_TOPIC,
    table_name="stock_call_hive",
    schema=schemas.CALLS,
    time_column="query_timestamp",
    keeps=lambda event: event["event_type"].startswith(CHECK_PREFIX),
    needs_event_type=True,
)

TRADES = Feed(
    topic=schemas.TRADE_TOPIC,
    table_name="stock_operation_hive",
    schema=schemas.OPERATIONS,
    time_column="transaction_timestamp",
    keeps=lambda event: event["price"] != 0,
    needs_event_type=False,
)

FEEDS = (CHECKS, TRADES)


def parse_accepted_events(
    messages: DataFrame, feed: Feed, *envelope_cols: str
) -> DataFrame:
    """Return the feed's accepted events as table rows, preceded by the message columns in ``envelope_cols``.

    Late and duplicate events are retained: events have no id, and identical requests are still separate requests.
    """
    return (
        _read(messages, feed)
        .filter(F.col("outcome") == "kept")
        .select(*envelope_cols, *feed.schema.names)
    )


def parse_events_and_rejects(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return accepted events and rejected messages in one DataFrame, parsing each message once.

    ``reason`` and ``msg_value`` are only populated for rejected messages.
    """
    is_rejected = F.col("outcome").isin(*REJECT_REASONS)
    return (
        _read(messages, feed)
        .filter(F.col("outcome") != "filtered")
        .withColumn("msg_value", F.when(is_rejected, F.col("msg_value")))
        .withColumn("reason", F.when(is_rejected, F.col("outcome")))
        .drop("outcome")
    )


def filter_feed_topics(messages: DataFrame) -> DataFrame:
    """Filter messages to the ingested topics."""
    return messages.filter(F.col("topic").isin(*(feed.topic for feed in FEEDS)))


def feed_case_expr(build_expr: Callable[[Feed], Column]) -> Column:
    """Return an expression that evaluates ``build_expr(feed)`` for the feed matching each row's topic."""
    return F.coalesce(
        *(F.when(F.col("topic") == feed.topic, build_expr(feed)) for feed in FEEDS)
    )


def with_outcome(messages: DataFrame) -> DataFrame:
    """Add ``outcome`` to the messages of both feeds in a single scan."""
    return filter_feed_topics(messages).withColumn(
        "outcome",
        pushdown_barrier(feed_case_expr(lambda feed: bind(feed.parsed, feed.outcome))),
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return rejected messages with their topic, partition, offset, raw bytes and ``reason``."""
    rejected = with_outcome(messages).filter(F.col("outcome").isin(*REJECT_REASONS))
    return rejected.select(
        *POSITION_COLUMNS, "broker_ts", "msg_value", F.col("outcome").alias("reason")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages for display without parsing them; ``value_text`` is null unless the value is valid UTF-8."""
    return messages.select(
        *POSITION_COLUMNS,
        decode_utf8(F.col("msg_value")).alias("value_text"),
        F.octet_length("msg_value").alias("value_bytes"),
        format_utc(F.col("broker_ts")).alias("broker_time"),
    )


def _read(messages: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's messages, adding ``outcome`` and the event columns."""
    parsed = F.col("parsed")
    event_cols = (
        parsed["body"][_json_field_name(name)].alias(name) for name in feed.schema.names
    )
    return (
        messages.filter(F.col("topic") == feed.topic)
        .withColumn("parsed", pushdown_barrier(feed.parsed))
        .select(
            *schemas.MESSAGES.names, feed.outcome(parsed).alias("outcome"), *event_cols
        )
    )


def _json_field_name(column: str) -> str:
    return schemas.HEADER_COLUMNS.get(column, column)
