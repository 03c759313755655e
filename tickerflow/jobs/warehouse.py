"""End-to-end pipelines from topics or requests to tables and reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerflow.functions.trades import UnitPrice
from tickerflow.operators.messages import CHECKS, FEEDS, TRADES, Feed
from tickerflow.operators.prices import compute_latest_fetch_stats
from tickerflow.operators.reports import build_standard_reports, build_volume_report
from tickerflow.sources.catalog import Catalog
from tickerflow.sources.topics import Topics
from tickerflow.streaming.base import await_queries
from tickerflow.streaming.ingestion import Ingestion
from tickerflow.streaming.publishing import EventPublisher


@dataclass(frozen=True)
class Warehouse:
    """A root folder containing the event tables and each stream's checkpoint and quarantine data."""

    spark: SparkSession
    root: str

    def table_folder(self, feed: Feed) -> str:
        """Return the storage path of the feed's table."""
        return f"{self.root}/tables/{feed.topic}"

    def ingestion(self, feed: Feed) -> Ingestion:
        """Build the ingestion stream for a feed."""
        checkpoint_path = f"{self.root}/checkpoints/{feed.topic}"
        quarantine_path = f"{self.root}/quarantine/{feed.topic}"
        return Ingestion(
            self.spark, feed, self.table_folder(feed), checkpoint_path, quarantine_path
        )

    def publish(
        self, request_stream: DataFrame, payloads: DataFrame, topics: Topics
    ) -> None:
        """Publish the requests logged since the last run, using the latest quotes."""
        quarantine_path = f"{self.root}/quarantine/requests"
        checkpoint_path = f"{self.root}/checkpoints/requests"
        EventPublisher(
            self.spark,
            lambda: compute_latest_fetch_stats(payloads),
            topics,
            quarantine_path,
            checkpoint_path,
        ).drain(request_stream)

    def ingest(self, topics: Topics, feeds: tuple[Feed, ...] = FEEDS) -> None:
        """Run the feeds' ingestion streams concurrently until they have consumed all new messages."""
        await_queries(
            self.ingestion(feed).start(topics.stream(feed.topic), interval=None)
            for feed in feeds
        )

    def register(self, catalog: Catalog, feeds: tuple[Feed, ...] = FEEDS) -> None:
        """Register each feed's folder as a catalog table, including all of its current files."""
        for feed in feeds:
            catalog.register(feed.table_name, self.table_folder(feed), feed.schema)


def report_from_catalog(catalog: Catalog, unit_price: UnitPrice = "ratio") -> DataFrame:
    """Refresh the registered check and trade tables and run the nine standard reports on them."""
    catalog.refresh(CHECKS.table_name, TRADES.table_name)
    return build_standard_reports(
        catalog.table(CHECKS.table_name), catalog.table(TRADES.table_name), unit_price
    )


def report_from_topics(
    topics: Topics, warehouse: Warehouse, catalog: Catalog
) -> DataFrame:
    """Ingest both topics, register their tables, and run the nine standard reports."""
    warehouse.ingest(topics)
    warehouse.register(catalog)
    return report_from_catalog(catalog)


def report_from_requests(
    request_stream: DataFrame,
    payloads: DataFrame,
    topics: Topics,
    warehouse: Warehouse,
    catalog: Catalog,
) -> DataFrame:
    """Publish new requests, ingest the trade topic, register its table, and report the top purchases."""
    warehouse.publish(request_stream, payloads, topics)
    warehouse.ingest(topics, (TRADES,))
    warehouse.register(catalog, (TRADES,))
    return build_volume_report(catalog.table(TRADES.table_name), "buy", greatest=True)
