"""Serve requests from the request log and publish the resulting events to the topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickerflow.functions.trades import SIDES
from tickerflow.operators.events import build_event_messages
from tickerflow.operators.prices import compute_fetch_stats
from tickerflow.operators.reports import union_reports
from tickerflow.operators.requests import refusals, serve, serve_asof
from tickerflow.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    REFUSED_REQUESTS,
    REQUESTS,
    TEXT,
    TIMESTAMP,
    TOPICS,
    build_struct,
)
from tickerflow.sources.stored import AppendTable, Batch
from tickerflow.sources.topics import Topics
from tickerflow.sources.workspace import cached
from tickerflow.streaming.base import StreamJob, build_batch_sink
from tickerflow.streaming.quotes import QuoteLoader, BatchQuoteSnapshots


class EventPublisher(StreamJob):
    """Publishes each served request to the topic for its kind, using the batch's quote snapshot.

    Identical requests are not deduplicated, but the checkpoint prevents a log record from being published twice. The
    job's output table is its ``quarantine`` of refused requests; published messages are read from the topics.
    """

    def __init__(
        self,
        spark: SparkSession,
        quotes: QuoteLoader,
        topics: Topics,
        quarantine: str,
        checkpoint: str,
    ):
        super().__init__(spark, quarantine, checkpoint)
        self.quotes = BatchQuoteSnapshots(spark, quotes, checkpoint)
        self.topics = topics
        self.table = AppendTable(spark, quarantine, REFUSED_REQUESTS, shared=True)

    def _sink(self, source: DataFrame) -> DataStreamWriter:
        return build_batch_sink(source, self._store, self.table)

    def _store(self, requests: DataFrame, batch: Batch) -> None:
        with cached(serve(requests, self.quotes.of(batch))) as served_requests:
            _publish(served_requests, self.topics, self.table, batch)


class Serving(StreamJob):
    """Publishes like ``EventPublisher``, but serves each request from the latest fetch as of the request time.

    The source comes from ``arrivals``, so a payload that arrives while the job runs applies to later requests. Payloads
    may be arbitrarily far ahead of requests. The output lists every check and trade with its matching fetch.
    """

    SCHEMA = build_struct(
        request_id=LONG,
        stock_name=TEXT,
        kind=TEXT,
        fetch_id=LONG,
        price=DOUBLE,
        transaction_amount=DOUBLE,
        published=BOOLEAN,
    )
    _FETCHES = build_struct(
        fetch_id=LONG,
        stock_name=TEXT,
        fetched_at=TIMESTAMP,
        bar_count=INT,
        buy_price=DOUBLE,
        sell_price=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        topics: Topics,
        quarantine: str,
    ):
        super().__init__(spark, output, checkpoint)
        self.topics = topics
        self.table = AppendTable(spark, output, self.SCHEMA)
        self.quarantine = AppendTable(spark, quarantine, REFUSED_REQUESTS, shared=True)
        self.fetches = AppendTable(spark, f"{checkpoint}/fetches", self._FETCHES)

    @staticmethod
    def arrivals(requests: DataFrame, payloads: DataFrame) -> DataFrame:
        """Union both streams so that a single checkpoint determines which payloads each batch of requests sees."""
        return requests.unionByName(payloads, allowMissingColumns=True)

    def _sink(self, source: DataFrame) -> DataStreamWriter:
        return build_batch_sink(source, self._store, self.table)

    def _store(self, batch_df: DataFrame, batch: Batch) -> None:
        is_request = F.col("request_id").isNotNull()
        with cached(
            compute_fetch_stats(batch_df.filter(~is_request)).to(self._FETCHES)
        ) as fetch_stats:
            self.fetches.append_if_any(fetch_stats, batch)
        with cached(
            serve_asof(
                batch_df.filter(is_request).select(*REQUESTS.names), self.fetches.read()
            )
        ) as served_requests:
            _publish(served_requests, self.topics, self.quarantine, batch)
            checks_and_trades = served_requests.filter(
                F.col("kind").isin("check", *SIDES)
            )
            self.table.append(
                checks_and_trades.withColumn("published", F.col("reason").isNull()),
                batch,
            )


def _publish(
    served_requests: DataFrame, topics: Topics, quarantine: AppendTable, batch: Batch
) -> None:
    """Publish the event messages and quarantine refused requests.

    Filtering the cached requests once per topic gives each topic its own tasks without a sort.
    """
    messages = build_event_messages(served_requests)
    topics.publish(
        union_reports([messages.filter(F.col("topic") == topic) for topic in TOPICS]),
        batch,
    )
    quarantine.append_if_any(refusals(served_requests), batch)
