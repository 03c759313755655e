"""Queries that run streaming jobs, each in a new directory, until all available input is processed."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.numbers import sum_or_zero
from tickerflow.jobs.bar_archive import BarArchive
from tickerflow.operators.prices import compute_latest_fetch_stats
from tickerflow.operators.reports import union_reports
from tickerflow.plans.ingestion import FIRST_LOAD_END
from tickerflow.schemas import CHECK_TOPIC, PAYLOADS, TRADE_TOPIC
from tickerflow.sources.catalog import Catalog
from tickerflow.sources.folders import stream_parquet, write_parquet
from tickerflow.sources.tables import Tables
from tickerflow.sources.topics import FileTopics
from tickerflow.sources.workspace import checkpointed, new_scratch_path
from tickerflow.streaming.base import StreamJob, await_queries
from tickerflow.streaming.bursts import TradeBursts
from tickerflow.streaming.links import CheckToTrade
from tickerflow.streaming.ordered import PositionFlips, ResentMessages
from tickerflow.streaming.publishing import Serving
from tickerflow.streaming.quotes import QuoteUpsert, TradePricing
from tickerflow.streaming.totals import CheckWindows, TopPurchases, TradeTrends

FIRST_FETCHES_END = datetime(2024, 6, 22, tzinfo=UTC)


def stream_trade_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily buy and sell totals per stock from the trade topic, assigning late events to their event date."""
    return _drain_monitor(
        TradeTrends(spark, *_new_stream_paths(spark, "trade_trends")), data_dir
    )


def stream_top_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five most purchased stocks directly from the trade topic."""
    return _drain_monitor(
        TopPurchases(spark, *_new_stream_paths(spark, "top_purchases")), data_dir
    )


def stream_check_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checks per stock in one-hour windows that slide every 15 minutes."""
    return _drain_monitor(
        CheckWindows(spark, *_new_stream_paths(spark, "check_windows")), data_dir
    )


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more trades in a stock with gaps of at most five minutes."""
    return _drain_monitor(
        TradeBursts(spark, *_new_stream_paths(spark, "trade_bursts")), data_dir
    )


def stream_position_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sign changes in each stock's net position across all clients."""
    return _drain_monitor(
        PositionFlips(spark, *_new_stream_paths(spark, "position_flips")), data_dir
    )


def stream_check_to_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to the same client's checks of that stock in the preceding ten minutes."""
    return _drain_monitor(
        CheckToTrade(spark, *_new_stream_paths(spark, "check_to_trade")), data_dir
    )


def stream_resent_messages(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Detect byte-identical duplicates of recent messages, which the reports are likely to double-count."""
    return _drain_monitor(
        ResentMessages(spark, *_new_stream_paths(spark, "resent_messages"), within),
        data_dir,
    )


def stream_price_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price streaming trade requests using the latest quotes."""
    tables = Tables(spark, data_dir)
    job = TradePricing(
        spark,
        *_new_stream_paths(spark, "priced_trades"),
        lambda: compute_latest_fetch_stats(tables.payloads()),
    )
    return job.drain(tables.request_stream())


def stream_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest quotes from streamed price histories and return the resulting table."""
    return QuoteUpsert(spark, *_new_stream_paths(spark, "quotes")).drain(
        Tables(spark, data_dir).payload_stream()
    )


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve and publish streamed checks and trades using the quote as of each request's arrival."""
    tables, (output, checkpoint) = Tables(spark, data_dir), _new_stream_paths(
        spark, "served"
    )
    job = Serving(
        spark,
        output,
        checkpoint,
        FileTopics(spark, f"{output}_topics"),
        f"{output}_refused",
    )
    return job.drain(Serving.arrivals(tables.request_stream(), tables.payload_stream()))


def catalog_stored_results(
    spark: SparkSession,
    data_dir: str,
    first_messages_end: datetime = FIRST_LOAD_END,
    first_fetches_end: datetime = FIRST_FETCHES_END,
) -> DataFrame:
    """Summarise the catalog views of four job outputs after an initial, an incremental and an empty load."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stored_results")
    topics = FileTopics(spark, f"{scratch_dir}/topics")
    landing_dir = f"{scratch_dir}/fetches"
    catalog = Catalog.scratch(spark, scratch_dir)
    archive = BarArchive(spark, f"{scratch_dir}/bars")
    archive.load(tables.bars())
    quote_job = QuoteUpsert(spark, *_new_stream_paths(spark, "quotes"))
    monitors = {
        "stream_trade_trends": TradeTrends(
            spark, *_new_stream_paths(spark, "trade_trends")
        ),
        "stream_check_windows": CheckWindows(
            spark, *_new_stream_paths(spark, "check_windows")
        ),
    }
    for name, job in (
        monitors | {"stream_quote_upsert": quote_job, "bar_archive_upsert": archive}
    ).items():
        catalog.register_view(name, job.definition())

    is_initial_message = F.col("broker_ts") < first_messages_end
    is_initial_fetch = F.col("fetched_at") < first_fetches_end
    load_filters = [
        (is_initial_message, is_initial_fetch),
        (~is_initial_message, ~is_initial_fetch),
        (F.lit(False),) * 2,
    ]
    snapshots = []
    for load_round, (message_filter, payload_filter) in enumerate(
        load_filters, start=1
    ):
        payloads = tables.payloads().filter(payload_filter)
        write_parquet(
            tables.topics().read(CHECK_TOPIC, TRADE_TOPIC).filter(message_filter),
            topics.path,
        )
        write_parquet(payloads, landing_dir)
        sources = {job: topics.stream(*job.TOPICS) for job in monitors.values()}
        sources[quote_job] = stream_parquet(spark, PAYLOADS, landing_dir)
        await_queries(
            job.start(source, interval=None) for job, source in sources.items()
        )
        archive.merge_payloads(payloads)
        snapshots.append(
            checkpointed(
                _summarise_catalog_tables(catalog).select(
                    F.lit(load_round).alias("load_round"), "*"
                )
            )
        )
    return union_reports(snapshots)


def _summarise_catalog_tables(catalog: Catalog) -> DataFrame:
    total_exprs = {
        "stream_trade_trends": sum_or_zero(F.col("buys") + F.col("sells")),
        "stream_check_windows": sum_or_zero(F.col("checks")),
        "stream_quote_upsert": sum_or_zero(F.col("fetch_count")),
        "bar_archive_upsert": F.count("adjclose"),
    }
    count_exprs = F.count("*").alias("row_count"), F.count_distinct("stock_name").alias(
        "ticker_count"
    )

    def summarise_table(name: str) -> DataFrame:
        return catalog.table(name).agg(
            F.lit(name).alias("job_name"),
            *count_exprs,
            total_exprs[name].alias("total"),
        )

    return union_reports([summarise_table(name) for name in total_exprs])


def _new_stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    scratch_dir = new_scratch_path(spark, label)
    return f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"


def _drain_monitor(monitor: StreamJob, data_dir: str) -> DataFrame:
    return monitor.drain(
        Tables(monitor.spark, data_dir).topics().stream(*monitor.TOPICS)
    )
