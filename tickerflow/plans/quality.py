"""Data quality checks for topics, stored trades and price data."""

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import quality
from tickerflow.schemas import CHECK_TOPIC, TRADE_TOPIC
from tickerflow.sources.tables import Tables


def ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message ingestion outcomes and count missing offsets per topic partition."""
    return quality.reconcile_ingestion(_read_ingested_topics(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between event time and broker time per topic and day."""
    return quality.ingest_lag(_read_ingested_topics(spark, data_dir))


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the producer's JSON fields and types, and report whether the table schemas declare them."""
    return quality.profile_json_fields(_read_ingested_topics(spark, data_dir))


def stored_trade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored trades with each of nine data quality defects that distort the reports."""
    return quality.count_trade_defects(Tables(spark, data_dir).operations())


def trade_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored trades whose price fails validation against the bar archive."""
    tables = Tables(spark, data_dir)
    return quality.trade_price_audit(tables.operations(), tables.bars())


def quote_staleness(
    spark: SparkSession, data_dir: str, stale_after_minutes: float = 60
) -> DataFrame:
    """Compute the age of each stock's quote at trade time."""
    tables = Tables(spark, data_dir)
    return quality.quote_staleness(
        tables.requests(), tables.payloads(), stale_after_minutes
    )


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading days missing from each stock's archived history."""
    return quality.archive_gaps(Tables(spark, data_dir).bars())


def _read_ingested_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).topics().read(CHECK_TOPIC, TRADE_TOPIC)
