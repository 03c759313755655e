"""Builders for small test rows and tables. All values are synthetic."""

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerflow.schemas import CHECK_TOPIC, TRADE_TOPIC

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 6, 1, tzinfo=UTC)

_ids = itertools.count(1)


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def to_millis(text: str) -> float:
    return utc_datetime(text).timestamp() * 1000


def make_check(
    stock: str | None, time: float | None = to_millis("2024-05-01"), **overrides
) -> dict:
    event = {
        "stock_name": stock,
        "event_type": f"check_stock_{stock}",
        "query_timestamp": time,
    }
    return {"host": "h", "user_agent": "u"} | event | overrides


def make_trade(
    side: str,
    stock: str | None,
    quantity=1,
    price=10.0,
    time=to_millis("2024-05-01"),
    **overrides,
) -> dict:
    event = {
        "stock_name": stock,
        "event_type": f"{side}_{stock}",
        "quantity": quantity,
        "price": price,
        "transaction_amount": None if None in (price, quantity) else price * quantity,
        "transaction_timestamp": time,
    }
    return {"host": "h", "user_agent": "u"} | event | overrides


def make_message(
    topic: str, value: bytes | str | dict | None, time: datetime = START, **overrides
) -> dict:
    """Build a message with a unique offset. A dict is serialized as JSON, with client fields keyed by header name."""
    if isinstance(value, dict):
        header_names = {"host": "Host", "user_agent": "User-Agent"}
        value = json.dumps(
            {header_names.get(key, key): item for key, item in value.items()}
        )
    encoded = value.encode() if isinstance(value, str) else value
    metadata = {"topic": topic, "partition_id": 0, "msg_offset": next(_ids)}
    return metadata | {"broker_ts": time, "msg_value": encoded} | overrides


def make_check_message(stock: str, time: datetime = START, **overrides) -> dict:
    return make_message(CHECK_TOPIC, make_check(stock), time, **overrides)


def make_trade_message(
    side: str, stock: str, quantity: int = 1, time: datetime = START, **overrides
) -> dict:
    return make_message(
        TRADE_TOPIC, make_trade(side, stock, quantity), time, **overrides
    )


def make_request(
    method: str | None,
    path: str | None,
    headers: dict | None = None,
    time=START,
    **overrides,
) -> dict:
    metadata = {"request_id": next(_ids), "request_ts": time}
    return (
        metadata
        | {"http_method": method, "url_path": path, "headers": headers}
        | overrides
    )


def make_payload(
    stock: str, body: list | str | None, time: datetime = START, **overrides
) -> dict:
    """Build a payload row with a unique fetch id. A list becomes the ``prices`` field of a well-formed response."""
    text = json.dumps({"prices": body}) if isinstance(body, list) else body
    return {
        "fetch_id": next(_ids),
        "stock_name": stock,
        "fetched_at": time,
        "payload": text,
    } | overrides


def make_quote(buy_price: float, sell_price: float) -> list[dict]:
    return [
        {
            "date": 1717200000,
            "open": buy_price,
            "close": sell_price,
            "adjclose": sell_price,
        }
    ]


def make_bar(
    stock: str,
    day: date,
    price: float | None,
    fetch_time: datetime = START,
    **overrides,
) -> dict:
    prices = dict.fromkeys(("open_price", "close_price", "adjclose"), price)
    return (
        {"stock_name": stock, "bar_date": day, "fetched_at": fetch_time}
        | prices
        | overrides
    )


def make_price_history(
    stock: str, returns, start_date: date = date(2024, 1, 1)
) -> list[dict]:
    """Build daily bars by compounding the given returns from an initial price of 100."""
    prices = itertools.accumulate(
        returns, lambda price, daily_return: price * (1 + daily_return), initial=100.0
    )
    return [
        make_bar(stock, start_date + timedelta(days=n), float(price))
        for n, price in enumerate(prices)
    ]


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet_file(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def append_parquet_file(directory: Path, schema: StructType, rows: list[dict]) -> str:
    """Atomically add the rows to a directory as a new Parquet file and return the directory path."""
    name = f"landed-{next(_ids)}.parquet"
    write_parquet_file(directory / f".{name}", schema, rows)
    (directory / f".{name}").rename(directory / name)
    return str(directory)
