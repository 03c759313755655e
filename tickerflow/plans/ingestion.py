"""Queries for topic ingestion, catalog registration, table maintenance and end-to-end pipelines.

Each query writes to a new directory and, if it registers tables, to its own new database.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.jobs.backfill import Backfill, backfill_summary
from tickerflow.jobs.compaction import compact_by_day, compaction_summary
from tickerflow.jobs.quarantine import quarantine_messages
from tickerflow.jobs.warehouse import (
    Warehouse,
    report_from_requests,
    report_from_topics,
)
from tickerflow.operators import messages
from tickerflow.operators.messages import CHECKS, FEEDS, TRADES, Feed
from tickerflow.operators.reports import union_reports
from tickerflow.schemas import CHECK_TOPIC, TRADE_TOPIC
from tickerflow.sources.catalog import Catalog
from tickerflow.sources.folders import write_parquet
from tickerflow.sources.tables import Tables
from tickerflow.sources.topics import FileTopics
from tickerflow.sources.workspace import checkpointed, new_scratch_path

FIRST_LOAD_END = datetime(2024, 6, 8, tzinfo=UTC)
MONTH_ENDS = (datetime(2024, 4, 1, tzinfo=UTC), datetime(2024, 5, 1, tzinfo=UTC))


def stream_ingest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion on the check topic and return the resulting table."""
    return _ingest_feed(spark, data_dir, CHECKS)


def stream_ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion on the trade topic and return the resulting table."""
    return _ingest_feed(spark, data_dir, TRADES)


def stream_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Count the rows each stream ingests before a stop, after a restart, and on a rerun with no new data."""
    messages_df = Tables(spark, data_dir).topics().read(CHECK_TOPIC, TRADE_TOPIC)
    warehouse = Warehouse(spark, new_scratch_path(spark, "restart_drill"))
    topics = FileTopics(spark, f"{warehouse.root}/topics")
    is_before_stop = F.col("broker_ts") < stop_at
    snapshots = []
    for run_number, load_filter in enumerate(
        (is_before_stop, ~is_before_stop, None), start=1
    ):
        if load_filter is not None:
            write_parquet(messages_df.filter(load_filter), topics.path)
        warehouse.ingest(topics)
        counts_df = union_reports(
            [_count_ingested_rows(warehouse, feed) for feed in FEEDS]
        )
        snapshots.append(
            checkpointed(counts_df.select(F.lit(run_number).alias("run_number"), "*"))
        )
    previous_total = F.lag("rows_total", default=0).over(
        Window.partitionBy("topic").orderBy("run_number")
    )
    return union_reports(snapshots).withColumn(
        "rows_added", F.col("rows_total") - previous_total
    )


def parse_call_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse check messages into table rows, keeping the partition, offset and broker timestamp."""
    return _parse_feed(spark, data_dir, CHECKS)


def parse_trade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trade messages into table rows, keeping the partition, offset and broker timestamp."""
    return _parse_feed(spark, data_dir, TRADES)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable messages and return them with their rejection reason."""
    messages_df = Tables(spark, data_dir).topics().read(CHECK_TOPIC, TRADE_TOPIC)
    return quarantine_messages(
        messages_df, new_scratch_path(spark, "rejected_messages")
    )


def topic_replay(
    spark: SparkSession, data_dir: str, topic: str = TRADE_TOPIC
) -> DataFrame:
    """Decode every message in a topic as text."""
    return messages.decode_messages(Tables(spark, data_dir).topics().read(topic)).drop(
        "topic"
    )


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register, drop and re-register both event tables, then return their columns and counts."""
    warehouse, catalog = _create_warehouse(spark, "registered")
    for feed, df in _read_stored_events(spark, data_dir).items():
        write_parquet(df, warehouse.table_folder(feed))
    warehouse.register(catalog)
    for feed in FEEDS:
        catalog.drop(feed.table_name)
    warehouse.register(catalog)
    return union_reports([catalog.column_counts(table) for table in catalog.tables()])


def catalog_refresh(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = MONTH_ENDS
) -> DataFrame:
    """Refresh and count both registered tables after each incremental load that bypasses the catalog.

    Each load appends events before the next of the ascending ``cutoffs``; a final load appends the remainder.
    """
    warehouse, catalog = _create_warehouse(spark, "refreshed")
    warehouse.register(catalog)
    events_by_feed = _read_stored_events(spark, data_dir)
    snapshots = []
    for load_round, (start, end) in enumerate(
        pairwise([None, *cutoffs, None]), start=1
    ):
        for feed, df in events_by_feed.items():
            write_parquet(
                df.filter(_is_in_load_window(F.col(feed.time_column), start, end)),
                warehouse.table_folder(feed),
            )
        catalog.refresh(*(feed.table_name for feed in FEEDS))
        counts_df = union_reports(
            [_get_table_counts(catalog, feed.table_name) for feed in FEEDS]
        )
        snapshots.append(
            checkpointed(counts_df.select(F.lit(load_round).alias("load_round"), "*"))
        )
    return union_reports(snapshots)


def topic_backfill(
    spark: SparkSession, data_dir: str, first_load_end: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Backfill stored trades from a partial and then a full topic replay, and summarise the additions per ticker."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "backfill")
    messages_df = tables.topics().read(TRADE_TOPIC)
    backfill = Backfill(spark, f"{scratch_dir}/table", f"{scratch_dir}/quarantine")
    backfill.start_with(tables.operations())
    backfill.load(messages_df.filter(F.col("broker_ts") < first_load_end))
    backfill.load(messages_df)
    return backfill_summary(backfill.table.read())


def compact_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the trade table and summarise its contents per day."""
    warehouse, catalog = _create_warehouse(spark, "compacted")
    table = "stock_operation_by_day"
    compact_by_day(
        Tables(spark, data_dir).operations(),
        f"{warehouse.root}/{table}",
        catalog,
        table,
    )
    return compaction_summary(catalog.table(table))


def topics_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into registered tables and build all nine standard reports from them."""
    return report_from_topics(
        Tables(spark, data_dir).topics(), *_create_warehouse(spark, "reported_topics")
    )


def requests_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request log through publishing and streaming ingestion, then report the most purchased stocks."""
    tables = Tables(spark, data_dir)
    warehouse, catalog = _create_warehouse(spark, "reported_requests")
    topics = FileTopics(spark, f"{warehouse.root}/topics")
    return report_from_requests(
        tables.request_stream(), tables.payloads(), topics, warehouse, catalog
    )


def _create_warehouse(spark: SparkSession, label: str) -> tuple[Warehouse, Catalog]:
    scratch_dir = new_scratch_path(spark, label)
    return Warehouse(spark, scratch_dir), Catalog.scratch(spark, scratch_dir)


def _ingest_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    ingestion = Warehouse(spark, new_scratch_path(spark, "ingested")).ingestion(feed)
    return ingestion.drain(Tables(spark, data_dir).topics().stream(feed.topic))


def _parse_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    messages_df = Tables(spark, data_dir).topics().read(feed.topic)
    return messages.parse_accepted_events(
        messages_df, feed, "partition_id", "msg_offset", "broker_ts"
    )


def _read_stored_events(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    tables = Tables(spark, data_dir)
    return {CHECKS: tables.calls(), TRADES: tables.operations()}


def _is_in_load_window(
    epoch_ms: Column, start: datetime | None, end: datetime | None
) -> Column:
    """Match event times in ``[start, end)``. The open-ended load also gets nulls and NaN, which sorts highest."""
    has_started = F.lit(True) if start is None else epoch_ms >= start.timestamp() * 1000
    return (
        has_started | epoch_ms.isNull()
        if end is None
        else has_started & (epoch_ms < end.timestamp() * 1000)
    )


def _count_ingested_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return (
        warehouse.ingestion(feed)
        .read()
        .agg(F.lit(feed.topic).alias("topic"), F.count("*").alias("rows_total"))
    )


def _get_table_counts(catalog: Catalog, table: str) -> DataFrame:
    return catalog.table(table).agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("stock_name").alias("ticker_count"),
    )
