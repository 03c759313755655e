"""Incremental aggregations over the topics. Hot tickers are partially aggregated in each task before the shuffle."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickerflow.functions.times import utc_day_of_timestamp
from tickerflow.operators.activity import aggregate_daily_trades
from tickerflow.operators.messages import CHECKS, TRADES, parse_accepted_events
from tickerflow.operators.reports import (
    REPORT_SIZE,
    TOTAL_COLUMNS,
    build_volume_report,
    with_rank,
)
from tickerflow.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP, build_struct
from tickerflow.sources.stored import Batch, MergeTable, SnapshotTable
from tickerflow.streaming.base import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    build_batch_sink,
)


class TradeTrends(StreamJob):
    """Aggregates buy and sell counts and share volumes per ticker and event day.

    An event counts toward its event day however late it arrives, so no watermark could ever evict Spark's state.
    Each batch's totals are merged into the stored daily totals instead.
    """

    TOPICS = (TRADES.topic,)
    SCHEMA = build_struct(
        stock_name=TEXT,
        trade_day=DATE,
        buys=LONG,
        sells=LONG,
        shares_bought=LONG,
        shares_sold=LONG,
    )

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        merge_totals = partial(_sum_by_key, ("stock_name", "trade_day"))
        self.table = MergeTable(
            spark, output, self.SCHEMA, F.col("trade_day"), merge_totals
        )

    def _sink(self, source: DataFrame) -> DataStreamWriter:
        return build_batch_sink(
            parse_accepted_events(source, TRADES), self._store, self.table
        )

    def _store(self, trades: DataFrame, batch: Batch) -> None:
        self.table.merge(aggregate_daily_trades(trades), batch)


class TopPurchases(StreamJob):
    """Ranks the most purchased stocks, overwriting the report after every batch. State is one row per ticker."""

    TOPICS = (TRADES.topic,)
    SCHEMA = build_struct(
        place=INT,
        stock_name=TEXT,
        total_quantity_purchased=LONG,
        avg_price_per_stock=DOUBLE,
    )
    SETTINGS = ROCKSDB_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, output: str, checkpoint: str, size: int = REPORT_SIZE
    ):
        super().__init__(spark, output, checkpoint)
        self.size = size
        self.table = SnapshotTable(spark, output, self.SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read().orderBy("place")

    def _sink(self, source: DataFrame) -> DataStreamWriter:
        top_stocks = build_volume_report(
            parse_accepted_events(source, TRADES), "buy", greatest=True, size=self.size
        )
        return build_batch_sink(top_stocks, self._store, self.table, "complete")

    def _store(self, top_stocks: DataFrame, batch: Batch) -> None:
        self.table.replace(with_rank(top_stocks, TOTAL_COLUMNS["buy"]), batch)


class CheckWindows(StreamJob):
    """Counts checks per ticker in one-hour windows of broker time that slide every 15 minutes.

    Each batch's counts are merged into the stored windows, so messages may arrive in any order.
    """

    TOPICS = (CHECKS.topic,)
    SCHEMA = build_struct(
        stock_name=TEXT, window_start=TIMESTAMP, window_end=TIMESTAMP, checks=LONG
    )

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        merge_totals = partial(
            _sum_by_key, ("stock_name", "window_start", "window_end")
        )
        self.table = MergeTable(
            spark,
            output,
            self.SCHEMA,
            utc_day_of_timestamp(F.col("window_start")),
            merge_totals,
        )

    def _sink(self, source: DataFrame) -> DataStreamWriter:
        checks = parse_accepted_events(source, CHECKS, "broker_ts").filter(
            F.col("stock_name").isNotNull()
        )
        return build_batch_sink(
            checks.select("stock_name", "broker_ts"), self._store, self.table
        )

    def _store(self, checks: DataFrame, batch: Batch) -> None:
        counts = checks.groupBy(
            "stock_name", F.window("broker_ts", "1 hour", "15 minutes")
        ).count()
        self.table.merge(
            counts.select("stock_name", "window.*", "count").toDF(*self.SCHEMA.names),
            batch,
        )


def _sum_by_key(key: tuple[str, ...], totals: DataFrame) -> DataFrame:
    return totals.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in totals.columns if name not in key)
    )
