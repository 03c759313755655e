"""Join each trade to the checks that preceded it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.times import period_index
from tickerflow.operators.clients import CLIENT_KEY
from tickerflow.operators.joins import broadcast_if_small
from tickerflow.operators.messages import (
    CHECKS,
    FEEDS,
    POSITION_COLUMNS,
    TRADES,
    parse_accepted_events,
)
from tickerflow.schemas import LONG, TEXT, TIMESTAMP, build_struct
from tickerflow.streaming.ordered import MAX_OUT_OF_ORDER_DELAY, OrderedMonitor

_JOIN_KEYS = ("stock_name", *CLIENT_KEY)
_TRADES_PER_TASK = 1000


def join_trades_to_checks(
    checks: DataFrame, trades: DataFrame, lookback: timedelta
) -> DataFrame:
    """Left join each trade to the checks with the same client and ticker up to ``lookback`` before it.

    The range join is bucketed by time, so a trade is only compared with checks in its own and the previous bucket.
    Skewed keys are salted: their trades are spread across tasks, and their checks are replicated for each salt.
    """
    join_keys = [*_JOIN_KEYS, "period"]
    time_bucket = period_index(
        F.unix_millis("broker_ts"), lookback // timedelta(milliseconds=1)
    )
    trades = trades.withColumn("period", time_bucket)
    salt_counts = (
        trades.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / _TRADES_PER_TASK).alias("tasks"))
    )
    skewed_keys = broadcast_if_small(salt_counts.filter(F.col("tasks") > 1))
    num_salts = F.coalesce("tasks", F.lit(1))

    # A trade with a null join key never matches, so it can go to any partition.
    row_hash = F.xxhash64("partition_id", "msg_offset")
    has_join_keys = F.concat(*_JOIN_KEYS).isNotNull()
    trades = trades.join(skewed_keys, join_keys, "left").select(
        *join_keys,
        F.when(has_join_keys, F.pmod(row_hash, num_salts))
        .otherwise(row_hash)
        .alias("task"),
        *_prefix_columns("trade"),
    )
    checks = checks.withColumn(
        "period", F.explode(F.array(time_bucket, time_bucket + 1))
    ).join(skewed_keys, join_keys, "left")
    checks = checks.select(
        *(F.col(name).alias(f"check_{name}") for name in join_keys),
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("check_task"),
        *_prefix_columns("check"),
    )
    within_lookback = F.col("check_ts").between(
        F.col("trade_ts") - F.lit(lookback), F.col("trade_ts")
    )
    return trades.join(
        checks,
        [
            within_lookback,
            *(F.col(name) == F.col(f"check_{name}") for name in (*join_keys, "task")),
        ],
        "left",
    )


class CheckToTrade(OrderedMonitor):
    """Joins each trade to the same client's checks of that ticker up to ``lookback`` earlier, by broker time.

    An unmatched trade produces one row with null check columns. All rows for a trade are finalized together.
    """

    TOPICS = (CHECKS.topic, TRADES.topic)
    SCHEMA = build_struct(
        trade_partition=LONG,
        trade_offset=LONG,
        check_partition=LONG,
        check_offset=LONG,
        stock_name=TEXT,
        trade_ts=TIMESTAMP,
        check_ts=TIMESTAMP,
    )
    KEY = ("trade_partition", "trade_offset", "trade_ts")
    ENTRY_SCHEMA = build_struct(
        topic=TEXT,
        partition_id=LONG,
        msg_offset=LONG,
        broker_ts=TIMESTAMP,
        **dict.fromkeys(_JOIN_KEYS, TEXT),
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        lookback: timedelta = timedelta(minutes=10),
        max_disorder: timedelta = MAX_OUT_OF_ORDER_DELAY,
    ):
        super().__init__(spark, output, checkpoint, max_disorder)
        self.lookback = lookback

    def _entries(self, messages: DataFrame) -> DataFrame:
        checks, trades = (
            parse_accepted_events(messages, feed, *POSITION_COLUMNS, "broker_ts").to(
                self.ENTRY_SCHEMA
            )
            for feed in FEEDS
        )
        return checks.union(trades)

    def _results(self, enriched: DataFrame) -> DataFrame:
        checks, trades = (
            enriched.filter(F.col("topic") == feed.topic) for feed in FEEDS
        )
        return join_trades_to_checks(checks, trades, self.lookback).selectExpr(
            *self.SCHEMA.names, "trade_ts AS broker_ts"
        )

    def _memory(self, finalized: DataFrame, watermark: Column) -> DataFrame:
        return finalized.filter(
            (F.col("topic") == CHECKS.topic)
            & (F.col("broker_ts") >= watermark - F.lit(self.lookback))
        )


def _prefix_columns(prefix: str) -> list[Column]:
    suffixes = {"partition_id": "partition", "msg_offset": "offset", "broker_ts": "ts"}
    return [
        F.col(name).alias(f"{prefix}_{suffix}") for name, suffix in suffixes.items()
    ]
