"""Base class and helpers for starting, draining and awaiting streaming queries."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickerflow.session import (
    get_local_settings,
    scoped_settings,
    filter_unset_settings,
)
from tickerflow.sources.stored import (
    AppendTable,
    Batch,
    MergeTable,
    SnapshotTable,
    VersionedTable,
)

BATCH_INTERVAL = "20 seconds"

# For jobs that use Spark's state store: state may not fit on the heap while processing a backlog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1


class StreamJob(ABC):
    """A checkpointed streaming job that maintains an output table. A new instance with the same paths resumes it."""

    # Topics the source must include, for jobs that monitor a fixed set of topics.
    TOPICS: tuple[str, ...] = ()

    # Spark settings for this query only. Values already set on the session take precedence.
    SETTINGS: Mapping[str, str] = {}

    # The output table.
    table: AppendTable | MergeTable | SnapshotTable

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        self.spark = spark
        self.output = output
        self.checkpoint = checkpoint

    def start(
        self, source: DataFrame, interval: str | None = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Start the query with a micro-batch every ``interval``; if None, process the available data and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self._sink(source)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with scoped_settings(
            self.spark,
            filter_unset_settings(
                self.spark, {**get_local_settings(self.spark), **self.SETTINGS}
            ),
        ):
            return writer.start()

    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""
        return self.table.read()

    def definition(self) -> str:
        """Return SQL for ``Catalog.register_view`` that is equivalent to calling ``read`` at query time."""
        return self.table.definition()

    def drain(self, source: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        await_queries([self.start(source, interval=None)])
        return self.read()

    @abstractmethod
    def _sink(self, source: DataFrame) -> DataStreamWriter:
        """Build the job's query on ``source`` and return its stream writer."""


def build_batch_sink(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    table: VersionedTable,
    mode: str = "append",
) -> DataStreamWriter:
    """Build an idempotent ``foreachBatch`` sink. ``write_batch`` must end by committing the batch to ``table``."""

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch = Batch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        if table.is_committed(batch):
            # A committed batch replayed after a crash must still be evaluated so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
            table.finish()
            return
        # Spark disables AQE for stateful streams, but the micro-batch is a static DataFrame and can use it.
        with scoped_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
            write_batch(batch_df, batch)

    return stream_df.writeStream.outputMode(mode).foreachBatch(write_if_uncommitted)


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the rest."""
    started = []
    try:
        started.extend(queries)
        running = started
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in started:
            if query.isActive:
                query.stop()
