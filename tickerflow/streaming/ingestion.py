"""Ingest a topic into an append-only Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickerflow.operators.messages import Feed, parse_events_and_rejects
from tickerflow.schemas import REJECTED_MESSAGES
from tickerflow.sources.stored import AppendTable, Batch
from tickerflow.sources.workspace import cached
from tickerflow.streaming.base import StreamJob, build_batch_sink


class Ingestion(StreamJob):
    """Appends a feed's events to ``output`` and its unparseable messages to ``quarantine``.

    Each message is read and parsed once for both tables. The job is stateless, so late and duplicate
    events are all kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        output: str,
        checkpoint: str,
        quarantine: str,
    ):
        super().__init__(spark, output, checkpoint)
        self.feed = feed
        self.table = AppendTable(spark, output, feed.schema)
        self.quarantine = AppendTable(spark, quarantine, REJECTED_MESSAGES, shared=True)

    def _sink(self, source: DataFrame) -> DataStreamWriter:
        return build_batch_sink(
            parse_events_and_rejects(source, self.feed), self._store, self.table
        )

    def _store(self, parsed: DataFrame, batch: Batch) -> None:
        is_valid = F.col("reason").isNull()
        with cached(parsed):
            self.quarantine.append_if_any(parsed.filter(~is_valid), batch)
            self.table.append(parsed.filter(is_valid), batch)
