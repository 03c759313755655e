"""Deduplication of daily bar versions across the archive and landed payloads."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.functions.times import utc_day_of_timestamp
from tickerflow.operators.archive import PRICE_COLUMNS
from tickerflow.operators.prices import price_bars
from tickerflow.schemas import BOOLEAN, DAILY_BARS, INT, LONG, build_struct

# A bar with lineage columns: ``fetch_id`` and ``pos`` are null for archived bars, and ``was_archived``
# indicates whether the archive has any version for that ticker and day.
BAR_VERSIONS = StructType(
    [*DAILY_BARS, *build_struct(fetch_id=LONG, pos=INT, was_archived=BOOLEAN)]
)

# Written as SQL expressions so that the catalog view over the stored archive can reuse them.
MERGE_OUTCOME_EXPRS = (
    *DAILY_BARS.names,
    "CASE WHEN fetch_id IS NULL THEN 'kept' WHEN was_archived THEN 'updated' ELSE 'inserted' END AS outcome",
)

_VERSIONS_PER_TASK = 1_000_000
_JSON_BYTES_PER_BAR = 100


def get_archived_versions(bars: DataFrame) -> DataFrame:
    """Convert archived bars to the ``BAR_VERSIONS`` schema."""
    return bars.withColumn("was_archived", F.lit(True)).to(BAR_VERSIONS)


def parse_fetched_versions(payloads: DataFrame) -> DataFrame:
    """Parse payloads into ``BAR_VERSIONS`` rows, keeping bars with a whole-second date and an adjusted close."""
    valid_bars = price_bars(payloads, whole_dates_only=True).filter(
        "bar_ts IS NOT NULL AND adjclose IS NOT NULL"
    )
    bar_date = utc_day_of_timestamp(F.col("bar_ts"))
    return valid_bars.withColumns(
        {"bar_date": bar_date, "was_archived": F.lit(False)}
    ).to(BAR_VERSIONS)


def estimate_bar_count(payloads: DataFrame) -> int:
    """Estimate the number of bars in the payloads from their size in bytes, without parsing them."""
    return (
        payloads.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    ) // _JSON_BYTES_PER_BAR


def repartition_by_ticker_and_day(
    versions: DataFrame, count: int | None = None
) -> DataFrame:
    """Repartition ``versions`` by ticker and day, scaling the number of partitions with the row count.

    Bars compress so well that one file split can hold tens of millions, too many to sort in the task that reads
    them. Pass an approximate row ``count`` if ``versions`` is expensive to compute; it only affects partitioning.
    """
    num_partitions = math.ceil(
        (versions.count() if count is None else count) / _VERSIONS_PER_TASK
    )
    parallelism = versions.sparkSession.sparkContext.defaultParallelism
    return versions.repartition(
        max(num_partitions, parallelism), "stock_name", "bar_date"
    )


def newest_versions(versions: DataFrame, count: int | None = None) -> DataFrame:
    """Deduplicate by ticker and day, keeping the most recently fetched version in full.

    Ties prefer a payload over the archive, then the highest ``fetch_id``, then the lowest ``pos``.
    Merging is idempotent and order-independent. See ``repartition_by_ticker_and_day`` for ``count``.
    """
    sort_key = F.struct(
        "fetched_at", "fetch_id", (-F.col("pos")).alias("earliness"), *PRICE_COLUMNS
    )
    return (
        repartition_by_ticker_and_day(versions, count)
        .groupBy("stock_name", "bar_date")
        .agg(
            F.max(sort_key).alias("winner"),
            F.bool_or("was_archived").alias("was_archived"),
        )
        .select(
            "stock_name",
            "bar_date",
            "winner.*",
            (-F.col("winner.earliness")).alias("pos"),
            "was_archived",
        )
        .to(BAR_VERSIONS)
    )


def with_merge_outcome(latest_versions: DataFrame) -> DataFrame:
    """Select the daily bar columns and add the merge ``outcome``: ``kept``, ``updated`` or ``inserted``."""
    return latest_versions.selectExpr(*MERGE_OUTCOME_EXPRS)


def merge_fetched_bars(bars: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the result of upserting the fetched bars into the archive, without writing it."""
    versions = get_archived_versions(bars).union(parse_fetched_versions(payloads))
    return newest_versions(
        versions, bars.count() + estimate_bar_count(payloads)
    ).select(*DAILY_BARS.names)
