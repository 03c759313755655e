"""Queries that replay the web service's full request log: routing, responses, pricing and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.jobs.quarantine import quarantine_requests
from tickerflow.jobs.results_log import TABLE_NAME, log_check_results
from tickerflow.jobs.warehouse import Warehouse
from tickerflow.operators import events, prices, requests
from tickerflow.schemas import BINARY, INT, LONG, TEXT, build_struct
from tickerflow.sources.catalog import Catalog
from tickerflow.sources.folders import read_parquet
from tickerflow.sources.tables import Tables
from tickerflow.sources.topics import FileTopics
from tickerflow.sources.workspace import new_scratch_path

_PUBLISHED_SCHEMA = build_struct(
    request_id=LONG, topic=TEXT, event_type=TEXT, field_count=INT, msg_value=BINARY
)


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's kind, ticker and quantity, or the reason it is invalid."""
    classified_df = requests.classify(Tables(spark, data_dir).requests())
    return classified_df.select("request_id", "kind", "stock_name", "quantity")


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the requests that produce no event and return them with their rejection reason."""
    served_df = requests.serve(*_read_requests_and_stats(spark, data_dir))
    return quarantine_requests(served_df, new_scratch_path(spark, "refused_requests"))


def check_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price summary response for each stock check."""
    responses_df = requests.answer_checks(*_read_requests_and_stats(spark, data_dir))
    return responses_df.select(
        "request_id", "stock_name", "date_of_query", *prices.METRICS
    )


def trade_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a receipt for each executed trade."""
    return requests.build_receipts(
        requests.get_executed_trades(*_read_requests_and_stats(spark, data_dir))
    )


def default_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event for each request to the help route."""
    return events.build_default_events(Tables(spark, data_dir).requests())


def check_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event for each stock check that can be served."""
    return events.check_events(*_read_requests_and_stats(spark, data_dir))


def trade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event for each executed trade, pricing buys at the latest open and sells at the latest close."""
    return events.trade_events(*_read_requests_and_stats(spark, data_dir))


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each served request to its topic as JSON and return the published messages."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "published")
    topics = FileTopics(spark, f"{scratch_dir}/topics")
    Warehouse(spark, scratch_dir).publish(
        tables.request_stream(), tables.payloads(), topics
    )
    return read_parquet(spark, _PUBLISHED_SCHEMA, topics.path).withColumn(
        "msg_value", F.col("msg_value").cast("string")
    )


def price_trades_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each trade request at the latest quote, keeping requests that have no quote."""
    priced_df = requests.price_trades(
        *_read_requests_and_stats(spark, data_dir)
    ).withColumnRenamed("kind", "side")
    return priced_df.select(
        "request_id", "stock_name", "side", "quantity", "price", "transaction_amount"
    )


def price_trades_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each trade request using the quote as of its arrival time."""
    tables = Tables(spark, data_dir)
    priced_df = requests.price_trades_at_arrival(
        tables.requests(), prices.compute_fetch_stats(tables.payloads())
    )
    return priced_df.withColumnRenamed("kind", "side").select(
        "request_id",
        "stock_name",
        "side",
        "quantity",
        "fetch_id",
        "price",
        "transaction_amount",
    )


def stock_results_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of the point-in-time price summary served for each stock check."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "results_log")
    return log_check_results(
        tables.requests(),
        tables.payloads(),
        f"{scratch_dir}/{TABLE_NAME}",
        Catalog.scratch(spark, scratch_dir),
    )


def _read_requests_and_stats(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.requests(), prices.compute_latest_fetch_stats(tables.payloads())
