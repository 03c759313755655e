"""Small-file compaction for event tables written by streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickerflow.functions.times import utc_day
from tickerflow.operators.messages import TRADES, Feed
from tickerflow.schemas import TEXT
from tickerflow.sources.catalog import Catalog
from tickerflow.sources.folders import Folder, read_parquet, write_parquet

DAY_COLUMN = "event_day"
UNKNOWN_DAY = "unknown"


def compact_by_day(
    events: DataFrame,
    target_path: str,
    catalog: Catalog,
    table_name: str,
    feed: Feed = TRADES,
) -> None:
    """Copy ``events`` to a new folder partitioned by UTC day, validate the copy, and register it as ``table_name``.

    The source is not modified, because readers of a streaming file sink see only the files in its metadata log.
    The target becomes visible only after its row counts are validated. If it already exists, it is validated
    and registered but not rewritten.
    """
    event_day = F.coalesce(
        utc_day(F.col(feed.time_column)).cast("string"), F.lit(UNKNOWN_DAY)
    )
    source_rows = events.select(*feed.schema.names, event_day.alias(DAY_COLUMN))
    schema = StructType([*feed.schema, StructField(DAY_COLUMN, TEXT)])

    def validate_row_counts(path: str) -> None:
        target_rows = read_parquet(events.sparkSession, schema, path)
        count_deltas = source_rows.select(DAY_COLUMN, F.lit(1).alias("missing")).union(
            target_rows.select(DAY_COLUMN, F.lit(-1))
        )
        mismatch = (
            count_deltas.groupBy(DAY_COLUMN)
            .agg(F.sum("missing").alias("missing"))
            .filter(F.col("missing") != 0)
            .first()
        )
        if mismatch is not None:
            raise ValueError(
                f"{target_path} does not match its source: {mismatch.missing} rows missing on day {mismatch[DAY_COLUMN]}"
            )

    def write_and_validate(path: str) -> None:
        # Rebalance so that small partitions get one file and skewed partitions are split across tasks.
        write_parquet(
            source_rows.hint("rebalance", DAY_COLUMN), path, partition_by=[DAY_COLUMN]
        )
        validate_row_counts(path)

    target_folder = Folder(events.sparkSession, target_path)
    if target_folder.exists():
        validate_row_counts(target_path)
    else:
        target_folder.fill(write_and_validate)
    catalog.register(table_name, target_path, schema, partition_by=[DAY_COLUMN])


def compaction_summary(compacted_trades: DataFrame) -> DataFrame:
    """Return the row, ticker and data file counts and total quantity per day of a compacted trade table."""
    return (
        compacted_trades.select("*", "_metadata.file_name")
        .groupBy(DAY_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("stock_name").alias("ticker_count"),
            F.sum("quantity").alias("total_quantity"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )
