"""Detect bursts of trading by sessionizing each ticker's trades."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.operators.messages import TRADES, parse_accepted_events
from tickerflow.schemas import LONG, TEXT, TIMESTAMP, build_struct
from tickerflow.streaming.ordered import MAX_OUT_OF_ORDER_DELAY, OrderedMonitor


class TradeBursts(OrderedMonitor):
    """Detects per-ticker sessions of at least ``min_trades`` trades, with consecutive trades at most ``gap`` apart.

    Each entry is a partial session from ``first_ts`` to ``broker_ts``. It is finalized once no message can extend it.
    """

    TOPICS = (TRADES.topic,)
    SCHEMA = build_struct(
        stock_name=TEXT,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
        trade_count=LONG,
        total_quantity=LONG,
    )
    KEY = ("stock_name", "first_ts")
    ENTRY_SCHEMA = build_struct(
        stock_name=TEXT,
        first_ts=TIMESTAMP,
        broker_ts=TIMESTAMP,
        trade_count=LONG,
        total_quantity=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        gap: timedelta = timedelta(minutes=5),
        min_trades: int = 3,
        max_disorder: timedelta = MAX_OUT_OF_ORDER_DELAY,
    ):
        super().__init__(spark, output, checkpoint, max_disorder)
        self.gap, self.min_trades = gap, min_trades

    def _entries(self, messages: DataFrame) -> DataFrame:
        trades = parse_accepted_events(messages, TRADES, "broker_ts").filter(
            F.col("stock_name").isNotNull()
        )
        session_columns = {
            "first_ts": F.col("broker_ts"),
            "trade_count": F.lit(1),
            "total_quantity": F.nvl("quantity", F.lit(0)),
        }
        return trades.withColumns(session_columns).to(self.ENTRY_SCHEMA)

    def _trace(self, entries: DataFrame) -> DataFrame:
        """Sessionize entries. Pre-aggregating by ``gap``-sized time bucket keeps the window small for hot tickers."""
        session_aggs = (
            F.min("first_ts").alias("first_ts"),
            F.max("broker_ts").alias("broker_ts"),
            *(F.sum(name).alias(name) for name in ("trade_count", "total_quantity")),
        )
        time_bucket = F.floor(
            F.unix_micros("first_ts") / (self.gap // timedelta(microseconds=1))
        )
        ticker_window = Window.partitionBy("stock_name").orderBy("first_ts")
        session_expiry = F.max("broker_ts").over(
            ticker_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + F.lit(self.gap)
        return (
            entries.groupBy("stock_name", time_bucket)
            .agg(*session_aggs)
            .withColumn("follows_pause", F.col("first_ts") > session_expiry)
            .withColumn("run", F.count_if("follows_pause").over(ticker_window))
            .groupBy("stock_name", "run")
            .agg(*session_aggs)
        )

    def _is_settled(self, watermark: Column) -> Column:
        return F.col("broker_ts") + F.lit(self.gap) < watermark

    def _results(self, sessions: DataFrame) -> DataFrame:
        return sessions.filter(F.col("trade_count") >= self.min_trades).withColumn(
            "last_ts", F.col("broker_ts")
        )

    def _memory(self, finalized: DataFrame, watermark: Column) -> DataFrame:
        return finalized.limit(0)
