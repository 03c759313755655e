"""Daily bar archive, incrementally updated from landed price histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import bar_versions
from tickerflow.operators.archive import get_latest_bars
from tickerflow.sources.stored import MergeTable


class BarArchive:
    """A table with one bar per ticker and day, partitioned by calendar quarter.

    A merge rewrites only the partitions that have incoming bars. Merges are atomic, and
    repeating one leaves the bars unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        quarter = F.year("bar_date") * 10 + F.quarter("bar_date")
        self.table = MergeTable(
            spark,
            path,
            bar_versions.BAR_VERSIONS,
            quarter,
            bar_versions.newest_versions,
        )

    def load(self, bars: DataFrame) -> None:
        """Upsert daily bars. The input may contain multiple versions per ticker and day."""
        self.table.merge(
            bar_versions.get_archived_versions(
                get_latest_bars(bar_versions.repartition_by_ticker_and_day(bars))
            )
        )

    def merge_payloads(self, payloads: DataFrame) -> None:
        """Upsert bars from the overlapping price histories returned by the quote service."""
        fetched_versions = bar_versions.parse_fetched_versions(payloads)
        self.table.merge(
            bar_versions.newest_versions(
                fetched_versions, bar_versions.estimate_bar_count(payloads)
            )
        )

    def read(self) -> DataFrame:
        """Return the current bars with their merge ``outcome``: ``kept``, ``updated`` or ``inserted``."""
        return bar_versions.with_merge_outcome(self.table.read())

    def definition(self) -> str:
        """Return SQL equivalent to calling ``read`` at query time, for ``Catalog.register_view``."""
        return f"SELECT {', '.join(bar_versions.MERGE_OUTCOME_EXPRS)} FROM ({self.table.definition()})"
