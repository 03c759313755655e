"""Batch backfill of an event table from its topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.operators.messages import (
    POSITION_COLUMNS,
    TRADES,
    Feed,
    parse_events_and_rejects,
)
from tickerflow.schemas import MESSAGES, REJECTED_MESSAGES
from tickerflow.sources.stored import AppendTable
from tickerflow.sources.workspace import cached

_SOURCE_OFFSET_COLUMNS = ("partition_id", "msg_offset")


class Backfill:
    """An event table in which each row records the partition and offset of its source message.

    Data and load progress are therefore committed in one atomic write. Loads may overlap, run in any order and be
    retried after a failure, while identical events at different offsets are all retained. Tables written by a stream
    have no source offsets and are rejected; likewise, the stream rejects backfilled tables.
    """

    def __init__(
        self, spark: SparkSession, path: str, quarantine: str, feed: Feed = TRADES
    ):
        self.feed = feed
        self.quarantine = AppendTable(spark, quarantine, REJECTED_MESSAGES)
        self.table = AppendTable(
            spark,
            path,
            StructType(
                [*feed.schema, *(MESSAGES[name] for name in _SOURCE_OFFSET_COLUMNS)]
            ),
        )

    def start_with(self, initial_events: DataFrame) -> None:
        """Seed the table with rows that have no source offsets, unless it is already initialized."""
        if not self.table.versions():
            self.table.append(initial_events)

    def load(self, messages: DataFrame) -> None:
        """Append events from messages that have not been loaded yet, and quarantine unparseable messages."""
        is_valid = F.col("reason").isNull()
        with cached(
            parse_events_and_rejects(
                self.table.unseen(messages, _SOURCE_OFFSET_COLUMNS), self.feed
            )
        ) as parsed:
            self.quarantine.append_unseen(parsed.filter(~is_valid), POSITION_COLUMNS)
            self.table.append(parsed.filter(is_valid))


def backfill_summary(trades: DataFrame) -> DataFrame:
    """Return the initial, added and final row counts and total quantity per ticker of a backfilled trade table."""
    return trades.groupBy("stock_name").agg(
        F.count_if(F.col("msg_offset").isNull()).alias("rows_before"),
        F.count("msg_offset").alias("rows_added"),
        F.count("*").alias("rows_after"),
        F.sum("quantity").alias("total_quantity"),
    )
