"""External tables over Parquet directories, so that reports and other engines can query them by name."""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.sources.folders import COMPRESSION, Folder
from tickerflow.sources.workspace import make_unique_name

REFRESH_SECONDS = 30


@dataclass(frozen=True)
class Catalog:
    """Manages the external tables of one database without modifying their data files."""

    spark: SparkSession
    database: str = "default"

    @classmethod
    def scratch(cls, spark: SparkSession, base_dir: str) -> "Catalog":
        """Create a uniquely named database under ``base_dir``, for runs that must not replace existing tables."""
        catalog = cls(spark, make_unique_name("tickerflow"))
        location = Folder(spark, f"{base_dir}/database")
        spark.sql(
            f"CREATE DATABASE {quoted(catalog.database)} LOCATION {_quote_sql_string(location.uri)}"
        )
        return catalog

    def register(
        self,
        table_name: str,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register an external table over the directory at ``path``, which may be empty.

        A matching definition is only refreshed, so the table stays available to concurrent readers. A definition
        with a different schema or location is replaced.
        """
        folder = Folder(self.spark, path)
        if self._is_defined_as(table_name, folder, schema):
            self.refresh(table_name)
            return
        self.drop(table_name)
        folder.create()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {self._name(table_name)} ({schema.toDDL()}) USING parquet "
            f"OPTIONS (compression '{COMPRESSION}') {partition_clause} LOCATION {_quote_sql_string(folder.uri)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(self._name(table_name))

    def register_view(self, view_name: str, view_sql: str) -> None:
        """Create or replace a view over a job's output. The view resolves the current version on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(view_name)} AS {view_sql}")

    def drop(self, table_name: str) -> None:
        """Drop an external table if it exists. Raise for a managed table, as dropping it would delete its data."""
        details = self._details(table_name)
        if not details:
            return
        if details["Type"] != "EXTERNAL":
            raise ValueError(f"{self._name(table_name)} is not an external table")
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table_name)}")

    def refresh(self, *table_names: str) -> None:
        """Refresh table metadata to pick up files and partitions added since the last read."""
        for table_name in table_names:
            if "Partition Provider" in self._details(table_name):
                self.spark.catalog.recoverPartitions(self._name(table_name))
            self.spark.catalog.refreshTable(self._name(table_name))

    def keep_current(
        self, *table_names: str, seconds: float = REFRESH_SECONDS
    ) -> Iterator[None]:
        """Refresh the tables immediately, then at intervals of ``seconds``, yielding each time. No rows are read."""
        while True:
            self.refresh(*table_names)
            yield
            time.sleep(seconds)

    def tables(self) -> list[str]:
        """Return the sorted, unqualified names of the database's tables."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def table(self, table_name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self._name(table_name))

    def column_counts(self, table_name: str) -> DataFrame:
        """Return one row per catalog column, with the table's row count and the column's non-null count.

        Parquet columns are resolved by name, so a misnamed column has a non-null count of zero.
        """
        df = self.table(table_name)
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column_name).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count(quoted(column_name)).alias("non_null_count"),
            )
            for ordinal, (column_name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    def _name(self, table_name: str) -> str:
        return f"{quoted(self.database)}.{quoted(table_name)}"

    def _details(self, table_name: str) -> dict[str, str]:
        """Return a table's catalog metadata, or an empty dict if the table does not exist."""
        if not self.spark.catalog.tableExists(self._name(table_name)):
            return {}
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._name(table_name)}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def _is_defined_as(
        self, table_name: str, folder: Folder, schema: StructType
    ) -> bool:
        location = self._details(table_name).get("Location")
        return (
            location is not None
            and Folder(self.spark, location).uri == folder.uri
            and self.table(table_name).schema == schema
        )


def quoted(identifier: str) -> str:
    """Backtick-quote a name or path for use as a SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
