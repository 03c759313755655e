"""Streaming jobs that upsert the latest quotes and price incoming trade requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickerflow.operators.prices import (
    QUOTE_COLUMNS,
    compute_latest_fetch_stats,
    fetch_sort_key,
)
from tickerflow.operators.requests import price_trades
from tickerflow.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, build_struct
from tickerflow.sources.stored import AppendTable, Batch, MergeTable, SnapshotTable
from tickerflow.streaming.base import StreamJob, build_batch_sink

# Returns each ticker's current quote and ``bar_count``, like ``QuoteUpsert.quotes`` or ``compute_latest_fetch_stats``.
QuoteLoader = Callable[[], DataFrame]


class QuoteUpsert(StreamJob):
    """Upserts each ticker's fetch count, latest quote and yearly return from payloads arriving in any order.

    The output table is the only state. Each batch parses one payload per ticker and rewrites only the table
    partitions that contain its tickers.
    """

    SCHEMA = build_struct(
        stock_name=TEXT,
        fetch_count=LONG,
        fetch_id=LONG,
        fetched_at=TIMESTAMP,
        buy_price=DOUBLE,
        sell_price=DOUBLE,
        yearly_return=DOUBLE,
        bar_count=INT,
    )
    _PARTS = 8

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        partition_expr = F.pmod(F.xxhash64("stock_name"), self._PARTS)
        self.table = MergeTable(
            spark, output, self.SCHEMA, partition_expr, self._newest
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("bar_count")

    def definition(self) -> str:
        return f"SELECT * EXCEPT (bar_count) FROM ({self.table.definition()})"

    def quotes(self) -> DataFrame:
        """Return the current quotes with all columns needed to serve a request."""
        return self.table.read()

    def _sink(self, source: DataFrame) -> DataStreamWriter:
        return build_batch_sink(source, self._store, self.table)

    def _store(self, payloads: DataFrame, batch: Batch) -> None:
        fetch_counts = payloads.groupBy("stock_name").agg(
            F.count("*").alias("fetch_count")
        )
        self.table.merge(
            compute_latest_fetch_stats(payloads).join(fetch_counts, "stock_name"), batch
        )

    @staticmethod
    def _newest(quotes: DataFrame) -> DataFrame:
        latest_quote = F.max_by(
            F.struct(
                "fetch_id", "fetched_at", *QUOTE_COLUMNS, "yearly_return", "bar_count"
            ),
            fetch_sort_key(),
        )
        merged = quotes.groupBy("stock_name").agg(
            F.sum("fetch_count").alias("fetch_count"), latest_quote.alias("latest")
        )
        return merged.select("stock_name", "fetch_count", "latest.*")


class BatchQuoteSnapshots:
    """Reloads and snapshots the quotes for each micro-batch, so that a replayed batch sees the same quotes."""

    def __init__(self, spark: SparkSession, quotes: QuoteLoader, checkpoint: str):
        schema = build_struct(
            stock_name=TEXT, bar_count=INT, buy_price=DOUBLE, sell_price=DOUBLE
        )
        self._quotes = quotes
        self._used = SnapshotTable(spark, f"{checkpoint}/quotes", schema)

    def of(self, batch: Batch) -> DataFrame:
        """Return the quote snapshot taken on the batch's first attempt."""
        if not self._used.is_committed(batch):
            self._used.replace(self._quotes(), batch)
        return self._used.read()


class TradePricing(StreamJob):
    """Prices each trade request using its batch's quote snapshot. Trades without a quote get a null price."""

    SCHEMA = build_struct(
        request_id=LONG,
        request_ts=TIMESTAMP,
        stock_name=TEXT,
        side=TEXT,
        quantity=INT,
        price=DOUBLE,
        transaction_amount=DOUBLE,
    )

    def __init__(
        self, spark: SparkSession, output: str, checkpoint: str, quotes: QuoteLoader
    ):
        super().__init__(spark, output, checkpoint)
        self.quotes = BatchQuoteSnapshots(spark, quotes, checkpoint)
        self.table = AppendTable(spark, output, self.SCHEMA)

    def _sink(self, source: DataFrame) -> DataStreamWriter:
        return build_batch_sink(source.drop("headers"), self._store, self.table)

    def _store(self, requests: DataFrame, batch: Batch) -> None:
        self.table.append(
            price_trades(requests, self.quotes.of(batch)).withColumnRenamed(
                "kind", "side"
            ),
            batch,
        )
