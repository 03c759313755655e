"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet`` in one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerflow import schemas
from tickerflow.sources.folders import Folder, read_parquet, stream_parquet
from tickerflow.sources.topics import FileTopics


@dataclass(frozen=True)
class Tables:
    """Reads each table with an explicit schema, which avoids a Spark job for schema inference."""

    spark: SparkSession
    data_dir: str

    def calls(self) -> DataFrame:
        """Read the stored stock checks."""
        return self._read("stock_calls", schemas.CALLS)

    def operations(self) -> DataFrame:
        """Read the stored trades."""
        return self._read("stock_operations", schemas.OPERATIONS)

    def all_calls(self) -> DataFrame:
        """Union the stored checks with the legacy channel's checks, if present."""
        return self.calls().union(self._read_if_there("call_history", schemas.CALLS))

    def all_operations(self) -> DataFrame:
        """Union the stored trades with the legacy channel's trades, if present."""
        return self.operations().union(self.older_operations())

    def older_operations(self) -> DataFrame:
        """Read the legacy channel's trades, or return an empty DataFrame if the table is missing."""
        return self._read_if_there("operation_history", schemas.OPERATIONS)

    def topics(self) -> FileTopics:
        """Return the broker's message log for all topics."""
        return FileTopics(self.spark, self._path("topic_messages"))

    def requests(self) -> DataFrame:
        """Read the web service's request log."""
        return self._read("http_requests", schemas.REQUESTS)

    def request_stream(self) -> DataFrame:
        """Read the request log as a stream."""
        return stream_parquet(self.spark, schemas.REQUESTS, self._path("http_requests"))

    def payloads(self) -> DataFrame:
        """Read the raw quote service responses."""
        return self._read("price_payloads", schemas.PAYLOADS)

    def payload_stream(self) -> DataFrame:
        """Read the raw quote service responses as a stream."""
        return stream_parquet(
            self.spark, schemas.PAYLOADS, self._path("price_payloads")
        )

    def bars(self) -> DataFrame:
        """Read the daily bar archive, including every version of each bar."""
        return self._read("daily_bars", schemas.DAILY_BARS)

    def watchlist(self) -> DataFrame:
        """Read the firm's stock watchlist."""
        return self._read("watchlist", schemas.WATCHLIST)

    def reviews(self) -> DataFrame:
        """Read the analyst reviews that label clients as human or automated."""
        return self._read("client_reviews", schemas.CLIENT_REVIEWS)

    def _path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def _read_if_there(self, table_name: str, schema: StructType) -> DataFrame:
        table_exists = Folder(self.spark, self._path(table_name)).exists()
        return (
            self._read(table_name, schema)
            if table_exists
            else read_parquet(self.spark, schema)
        )

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, schema, self._path(table_name))
