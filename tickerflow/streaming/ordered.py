"""Stateful monitors whose result for a message depends on earlier messages in broker time order.

Spark's stateful operators send all rows for a key to one task, and their watermark follows the latest message, so it
drops messages delayed by a batch size limit. These monitors instead run a batch query on each micro-batch and keep
their state in a small table in the checkpoint directory.

Each monitor tracks its own watermark (``horizon``), which trails both the latest message and the oldest unread one by
at least ``max_disorder``. Results behind it are *finalized* (``_is_settled``) and appended to the output; ``read`` also
includes pending results. A late message is still processed but cannot change finalized results, so it is also
written to a quarantine table.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickerflow.functions.trades import net_shares
from tickerflow.operators.messages import (
    CHECKS,
    POSITION_COLUMNS,
    TRADES,
    parse_accepted_events,
)
from tickerflow.operators.running import compute_running_aggregates
from tickerflow.schemas import (
    BINARY,
    BOOLEAN,
    LONG,
    REJECTED_MESSAGES,
    TEXT,
    TIMESTAMP,
    build_struct,
)
from tickerflow.sources.stored import AppendTable, Batch, SnapshotTable
from tickerflow.sources.topics import get_backlog_start_micros
from tickerflow.sources.workspace import cached
from tickerflow.streaming.base import StreamJob, build_batch_sink

# Allowed lateness: how far a message may lag the latest broker time when it reaches the topic.
MAX_OUT_OF_ORDER_DELAY = timedelta(minutes=10)

# 1 January 1901 in epoch seconds, which is before any broker time.
_INITIAL_EPOCH_SECOND = -2_177_452_800


class OrderedMonitor(StreamJob):
    """Manages state and the watermark. An *entry* is the state kept for a message; it has a ``broker_ts``."""

    SCHEMA: StructType
    ENTRY_SCHEMA: StructType

    # Key columns for rows that are finalized together. The last one must be a broker timestamp.
    KEY: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        max_disorder: timedelta = MAX_OUT_OF_ORDER_DELAY,
    ):
        super().__init__(spark, output, checkpoint)
        self.max_disorder = max_disorder
        self.table = AppendTable(spark, output, self.SCHEMA)
        self.quarantine = AppendTable(
            spark, f"{output.rstrip('/')}_quarantine", REJECTED_MESSAGES
        )
        self.carried = SnapshotTable(spark, f"{checkpoint}/carried", self.ENTRY_SCHEMA)
        self.horizon = SnapshotTable(
            spark, f"{checkpoint}/horizon", build_struct(micros=LONG)
        )
        self.pending = SnapshotTable(spark, f"{output}/_pending/results", self.SCHEMA)

    def read(self) -> DataFrame:
        """Return the finalized results together with the current pending results."""
        return self.spark.sql(
            self._combined(), pending=self.pending.read(), settled=self.table.read()
        )

    def definition(self) -> str:
        return self._combined().format(
            pending=f"({self.pending.definition()})",
            settled=f"({self.table.definition()})",
        )

    def _combined(self) -> str:
        """Build SQL that unions finalized and pending results, deduplicating those that are in both mid-batch."""
        columns = ", ".join(self.SCHEMA.names)
        time_column = self.KEY[-1]
        return f"""
            WITH pending AS (SELECT {columns} FROM {{pending}} WHERE {time_column} IS NOT NULL),
                settled AS (SELECT {columns} FROM {{settled}}),
                recent AS (SELECT * FROM settled WHERE {time_column} >= (SELECT min({time_column}) FROM pending))
            SELECT {columns} FROM settled
            UNION ALL SELECT {columns} FROM pending LEFT ANTI JOIN recent USING ({", ".join(self.KEY)})"""

    def _sink(self, source: DataFrame) -> DataStreamWriter:
        return build_batch_sink(
            source.filter(F.col("topic").isin(*self.TOPICS)), self._store, self.carried
        )

    @abstractmethod
    def _entries(self, messages: DataFrame) -> DataFrame:
        """Convert a batch of messages to state entries."""

    def _trace(self, entries: DataFrame) -> DataFrame:
        """Enrich each entry with values derived from earlier entries."""
        return entries

    def _is_settled(self, watermark: Column) -> Column:
        """Return a predicate for enriched entries that no message at or after ``watermark`` can change."""
        return F.col("broker_ts") < watermark

    @abstractmethod
    def _results(self, enriched: DataFrame) -> DataFrame:
        """Return the output rows, each with its entry's ``broker_ts``, excluding any finalized by an earlier batch."""

    @abstractmethod
    def _memory(self, finalized: DataFrame, watermark: Column) -> DataFrame:
        """Compact the enriched, finalized entries into the state needed from ``watermark`` onward."""

    def _store(self, messages: DataFrame, batch: Batch) -> None:
        watermark = self._advance(messages, batch)
        is_finalized = self._is_settled(watermark)
        with (
            cached(self._entries(messages).unionByName(self.carried.read())) as entries,
            cached(self._trace(entries)) as enriched,
            cached(self._results(enriched)) as results,
        ):
            self.table.append_if_any(results.filter(is_finalized), batch)
            # An all-null sentinel row keeps a version with no pending results visible to the ``definition`` SQL.
            pending = results.filter(~is_finalized).unionByName(
                self.spark.range(1), allowMissingColumns=True
            )
            self.pending.replace(pending.hint("rebalance"), batch)
            compacted_state = self._memory(enriched.filter(is_finalized), watermark).to(
                self.ENTRY_SCHEMA
            )
            self.carried.replace(
                compacted_state.union(
                    enriched.filter(~is_finalized).to(self.ENTRY_SCHEMA)
                ).hint("rebalance"),
                batch,
            )

    def _advance(self, messages: DataFrame, batch: Batch) -> Column:
        """Quarantine late messages, then advance and return the watermark. A replayed batch gets the same value."""
        watermark_micros = (
            self.horizon.read().first().micros
            if self.horizon.versions()
            else _INITIAL_EPOCH_SECOND * 1_000_000
        )
        broker_micros = F.unix_micros("broker_ts")
        min_micros, max_micros = messages.agg(
            F.min(broker_micros), F.max(broker_micros)
        ).first()
        if max_micros is not None and not self.horizon.is_committed(batch):
            if min_micros < watermark_micros:
                self.quarantine.append(
                    messages.filter(broker_micros < watermark_micros).withColumn(
                        "reason", F.lit("too_late")
                    ),
                    batch,
                )
            backlog_start_micros = get_backlog_start_micros(messages, *self.TOPICS)
            progress_micros = (
                max_micros
                if backlog_start_micros is None
                else min(max_micros, backlog_start_micros)
            )
            watermark_micros = max(
                watermark_micros,
                progress_micros - self.max_disorder // timedelta(microseconds=1),
            )
            self.horizon.replace(
                self.spark.range(
                    watermark_micros, watermark_micros + 1, numPartitions=1
                ).toDF("micros"),
                batch,
            )
        return F.timestamp_micros(F.lit(watermark_micros))


class PositionFlips(OrderedMonitor):
    """Emits an alert when the net position in a stock across all clients flips from long to short, or back.

    A zero position is neither long nor short, so the comparison is with the last nonzero position.
    """

    TOPICS = (TRADES.topic,)
    SCHEMA = build_struct(
        stock_name=TEXT, broker_ts=TIMESTAMP, previous_net_shares=LONG, net_shares=LONG
    )
    KEY = ("stock_name", "broker_ts")
    ENTRY_SCHEMA = build_struct(stock_name=TEXT, broker_ts=TIMESTAMP, change=LONG)

    def _entries(self, messages: DataFrame) -> DataFrame:
        trades = parse_accepted_events(messages, TRADES, "broker_ts").filter(
            F.col("stock_name").isNotNull()
        )
        return trades.select("stock_name", "broker_ts", net_shares().alias("change"))

    def _trace(self, entries: DataFrame) -> DataFrame:
        net_shares_sum = F.sum("net_shares")
        changes = entries.withColumnRenamed("change", "net_shares")
        changes_by_ts = changes.groupBy("stock_name", "broker_ts").agg(
            net_shares_sum.alias("change"), net_shares_sum.alias("net_shares")
        )
        return compute_running_aggregates(
            changes_by_ts,
            *self._timeline(),
            {"net_shares": net_shares_sum},
            ungrouped=changes,
        )

    def _results(self, enriched: DataFrame) -> DataFrame:
        """Detect flips. Only the few rows where the sign changes, including to or from zero, need a second pass."""
        position = F.col("net_shares")
        previous_position = F.col("previous_net_shares")
        sign_changes = (
            enriched.withColumn("previous_net_shares", position - F.col("change"))
            .filter(F.signum(position) != F.signum(previous_position))
            .withColumn(
                "left_side_at", F.when(previous_position != 0, F.col("broker_ts"))
            )
        )
        last_nonzero_aggs = {
            "previous_net_shares": F.max_by(previous_position, "left_side_at"),
            "left_side_at": F.max("left_side_at"),
        }
        return compute_running_aggregates(
            sign_changes, *self._timeline(), last_nonzero_aggs
        ).filter(F.signum(position) * F.signum(previous_position) < 0)

    def _memory(self, finalized: DataFrame, watermark: Column) -> DataFrame:
        """Compact each ticker into two opening entries dated before any broker time.

        The first restores the last nonzero position, and the second moves it to the current position.
        """
        position = F.col("net_shares")
        last_nonzero_position = F.coalesce("sided", F.lit(0))
        closing_positions = finalized.groupBy("stock_name").agg(
            F.sum("change").alias("net_shares"),
            F.max_by(position, F.when(position != 0, F.col("broker_ts"))).alias(
                "sided"
            ),
        )
        first_ts, second_ts = (
            F.timestamp_seconds(F.lit(_INITIAL_EPOCH_SECOND + offset))
            for offset in range(2)
        )
        opening_entries = F.stack(
            F.lit(2),
            first_ts,
            last_nonzero_position,
            second_ts,
            position - last_nonzero_position,
        )
        return closing_positions.select(
            "stock_name", opening_entries.alias("broker_ts", "change")
        )

    @staticmethod
    def _timeline() -> tuple[list[str], list[str], Column]:
        return ["stock_name"], ["broker_ts"], F.unix_micros("broker_ts")


class ResentMessages(OrderedMonitor):
    """Flags a message, parseable or not, whose value appeared on the same topic at most ``within`` earlier.

    Messages are compared by their SHA-256 digest. Duplicates are not removed from the topics or tables.
    """

    TOPICS = (CHECKS.topic, TRADES.topic)
    SCHEMA = build_struct(
        topic=TEXT,
        partition_id=LONG,
        msg_offset=LONG,
        broker_ts=TIMESTAMP,
        previous_ts=TIMESTAMP,
    )
    KEY = (*POSITION_COLUMNS, "broker_ts")
    ENTRY_SCHEMA = build_struct(
        topic=TEXT,
        partition_id=LONG,
        msg_offset=LONG,
        broker_ts=TIMESTAMP,
        digest=BINARY,
        was_settled=BOOLEAN,
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        within: timedelta = timedelta(hours=1),
        max_disorder: timedelta = MAX_OUT_OF_ORDER_DELAY,
    ):
        super().__init__(spark, output, checkpoint, max_disorder)
        self.within = within

    def _entries(self, messages: DataFrame) -> DataFrame:
        is_monitored = (
            F.col("topic").isin(*self.TOPICS) & F.col("msg_value").isNotNull()
        )
        digest = F.unhex(F.sha2("msg_value", 256))
        return messages.filter(is_monitored).select(
            *POSITION_COLUMNS,
            "broker_ts",
            digest.alias("digest"),
            F.lit(False).alias("was_settled"),
        )

    def _trace(self, entries: DataFrame) -> DataFrame:
        return compute_running_aggregates(
            entries.withColumn("previous_ts", F.col("broker_ts")),
            keys=["digest", "topic"],
            order=["broker_ts", "partition_id", "msg_offset"],
            position=F.unix_micros("broker_ts"),
            totals={"previous_ts": F.max("previous_ts")},
            include_current=False,
        )

    def _results(self, enriched: DataFrame) -> DataFrame:
        return enriched.filter(
            ~F.col("was_settled")
            & (F.col("previous_ts") >= F.col("broker_ts") - F.lit(self.within))
        )

    def _memory(self, finalized: DataFrame, watermark: Column) -> DataFrame:
        """Keep the latest occurrence of each value that is still inside the duplicate detection window."""
        return (
            finalized.filter(F.col("broker_ts") >= watermark - F.lit(self.within))
            .groupBy("topic", "digest")
            .agg(
                F.max("broker_ts").alias("broker_ts"), F.lit(True).alias("was_settled")
            )
        )
