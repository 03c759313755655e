"""Schemas for all tables and messages.

Parsers, writers and table definitions all derive from these, which prevents schema drift between them.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
BOOLEAN = BooleanType()

# The topics that help calls, stock checks and trades are published to.
HELP_TOPIC = "default_call"
CHECK_TOPIC = "stock_call"
TRADE_TOPIC = "stock_operation"
TOPICS = (HELP_TOPIC, CHECK_TOPIC, TRADE_TOPIC)

# Request headers retained in the stored tables: column name -> header name in requests and messages.
HEADER_COLUMNS = {
    "accept": "Accept",
    "content_length": "Content-Length",
    "content_type": "Content-Type",
    "host": "Host",
    "user_agent": "User-Agent",
}


def build_struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_HEADER_FIELDS = dict.fromkeys(HEADER_COLUMNS, TEXT)

CALLS = build_struct(
    **_HEADER_FIELDS, stock_name=TEXT, event_type=TEXT, query_timestamp=DOUBLE
)

OPERATIONS = build_struct(
    **_HEADER_FIELDS,
    stock_name=TEXT,
    quantity=INT,
    price=DOUBLE,
    event_type=TEXT,
    transaction_amount=DOUBLE,
    transaction_timestamp=DOUBLE,
)

# ``topic`` comes last because a log may be partitioned by topic.
MESSAGES = build_struct(
    partition_id=LONG,
    msg_offset=LONG,
    broker_ts=TIMESTAMP,
    msg_value=BINARY,
    topic=TEXT,
)

REJECTED_MESSAGES = build_struct(
    topic=TEXT,
    partition_id=LONG,
    msg_offset=LONG,
    broker_ts=TIMESTAMP,
    msg_value=BINARY,
    reason=TEXT,
)

REQUESTS = build_struct(
    request_id=LONG,
    request_ts=TIMESTAMP,
    http_method=TEXT,
    url_path=TEXT,
    headers=MapType(TEXT, TEXT),
)

REFUSED_REQUESTS = build_struct(
    request_id=LONG, http_method=TEXT, url_path=TEXT, reason=TEXT
)

PAYLOADS = build_struct(
    fetch_id=LONG, stock_name=TEXT, fetched_at=TIMESTAMP, payload=TEXT
)

# The subset of fields parsed from the quote service's JSON response; ``date`` is in epoch seconds.
PRICE_HISTORY = build_struct(
    prices=ArrayType(
        build_struct(date=DOUBLE, open=DOUBLE, close=DOUBLE, adjclose=DOUBLE)
    )
)

DAILY_BARS = build_struct(
    stock_name=TEXT,
    bar_date=DATE,
    open_price=DOUBLE,
    close_price=DOUBLE,
    adjclose=DOUBLE,
    fetched_at=TIMESTAMP,
)

WATCHLIST = build_struct(stock_name=TEXT, company_name=TEXT)

CLIENT_REVIEWS = build_struct(
    review_id=LONG, host=TEXT, user_agent=TEXT, verdict=TEXT, reviewed_on=DATE
)
