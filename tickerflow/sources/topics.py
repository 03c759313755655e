"""Topics backed by Kafka or a Parquet log. Both backends expose the columns of ``schemas.MESSAGES``."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.schemas import MESSAGES
from tickerflow.sources.folders import read_parquet, stream_parquet
from tickerflow.sources.stored import AppendTable, Batch

_KAFKA_SCHEME = "kafka://"

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33
_PARTITIONS_PER_BATCH = 1 << 31

# Rate-limited streams carry one of these marker columns, which ``get_backlog_start_micros`` uses to find the backlog.
_CUT_BY_FILE = "cut_by_file"
_CUT_BY_OFFSET = "cut_by_offset"


class Topics(Protocol):
    """Interface for publishing and consuming topic messages."""

    def read(self, *topics: str) -> DataFrame:
        """Read all retained messages from the topics as a batch DataFrame."""

    def stream(self, *topics: str) -> DataFrame:
        """Stream messages from the topics, starting with the earliest."""

    def publish(self, messages_df: DataFrame, batch: Batch) -> None:
        """Publish each row's ``msg_value`` to its ``topic``, without a message key."""


@dataclass(frozen=True)
class FileTopics:
    """A broker message log stored as Parquet files.

    Without ``files_per_batch``, a stream reads all pending files in one micro-batch, so their order does not matter.
    With it, a large backlog is split across micro-batches in order of file modification time.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self, *topics: str) -> DataFrame:
        return read_parquet(self.spark, MESSAGES, self.path).filter(
            F.col("topic").isin(*topics)
        )

    def stream(self, *topics: str) -> DataFrame:
        messages_df = stream_parquet(
            self.spark, MESSAGES, self.path, self.files_per_batch
        )
        if self.files_per_batch is not None:
            mtime = F.unix_micros("_metadata.file_modification_time").alias("landed")
            file_metadata = F.struct(
                F.lit(self.path).alias("log"),
                F.col("_metadata.file_path").alias("path"),
                mtime,
            )
            messages_df = messages_df.withColumn(_CUT_BY_FILE, file_metadata)
        return messages_df.filter(F.col("topic").isin(*topics))

    def publish(self, messages_df: DataFrame, batch: Batch) -> None:
        """Append messages to the log, keeping any extra columns and skipping replayed batches.

        Multiple streams may publish, but not concurrently. Each task writes a new partition and a new file. Use
        separate tasks per topic, so that its offsets are consecutive and its readers can skip other topics' files.
        """
        version = AppendTable(self.spark, self.path, MESSAGES).next_version()
        log_columns = {
            "partition_id": F.spark_partition_id().cast("long")
            + (version + 1) * _PARTITIONS_PER_BATCH,
            "msg_offset": F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
            "broker_ts": F.date_trunc("millisecond", F.current_timestamp()),
            "msg_value": F.col("msg_value").cast("binary"),
        }
        log_df = messages_df.withColumns(log_columns)
        AppendTable(self.spark, self.path, log_df.schema, shared=True).append(
            log_df, batch
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package in the session."""

    spark: SparkSession
    servers: str
    messages_per_batch: int | None = None

    def read(self, *topics: str) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.source_options(*topics))
            .load()
        )

    def stream(self, *topics: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(*topics)
        )
        if self.messages_per_batch is None:
            return from_kafka(reader.load())
        rate_limited_df = from_kafka(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load()
        )
        return rate_limited_df.withColumn(_CUT_BY_OFFSET, F.lit(True))

    def publish(self, messages_df: DataFrame, batch: Batch) -> None:
        """Publish messages to Kafka with at-least-once delivery: a retried task or batch resends its messages."""
        to_kafka(messages_df).write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()

    def source_options(self, *topics: str) -> dict[str, str]:
        """Return the Kafka source options for reading the topics from the earliest offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            # Allow a hot Kafka partition to be split across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }


def get_backlog_start_micros(batch_df: DataFrame, *topics: str) -> int | None:
    """Return the earliest broker timestamp, in epoch microseconds, that a micro-batch's rate limit may have deferred.

    Every Kafka partition with a backlog gets a share of each batch, so the one furthest behind sets the bound. Files
    are read oldest first but may contain any timestamps, so the unprocessed files are scanned for their minimum.
    """
    if _CUT_BY_OFFSET in batch_df.columns:
        backlog_df = batch_df.groupBy("topic", "partition_id").agg(
            F.max("broker_ts").alias("broker_ts")
        )
    elif _CUT_BY_FILE in batch_df.columns and (
        batch_files := batch_df.select(f"{_CUT_BY_FILE}.*").distinct().collect()
    ):
        log_df = (
            batch_df.sparkSession.read.schema(MESSAGES)
            .parquet(batch_files[0].log)
            .filter(F.col("topic").isin(*topics))
        )
        is_newer = F.unix_micros("_metadata.file_modification_time") >= max(
            file.landed for file in batch_files
        )
        backlog_df = log_df.filter(
            is_newer
            & ~F.col("_metadata.file_path").isin([file.path for file in batch_files])
        )
    else:
        return None
    return backlog_df.agg(F.min(F.unix_micros("broker_ts"))).first()[0]


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``MESSAGES`` schema."""
    return records_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").alias("msg_value"),
        "topic",
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to keyless records for the Kafka sink."""
    return messages_df.select("topic", F.col("msg_value").cast("binary").alias("value"))


def open_topics(
    spark: SparkSession, location: str, batch_limit: int | None = None
) -> Topics:
    """Return the Kafka backend for ``kafka://host:port[,host:port]``, or the Parquet backend for any other location.

    ``batch_limit`` caps the micro-batch size, in messages for Kafka and in files for a Parquet log.
    """
    if location.startswith(_KAFKA_SCHEME):
        return KafkaTopics(spark, location.removeprefix(_KAFKA_SCHEME), batch_limit)
    return FileTopics(spark, location, batch_limit)
