"""Parquet I/O and atomic directory writes on any Hadoop file system."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerflow.sources.workspace import make_unique_name

COMPRESSION = "snappy"


class Folder:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._was_filled_here = False
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the paths under the directory that match a glob pattern."""
        statuses = self._files.globStatus(self._new_path(self._path, pattern))
        return [status.getPath().toString() for status in statuses or []]

    def mark(self, marker_name: str) -> None:
        """Create an empty marker file in the directory."""
        self._files.createNewFile(self._new_path(self._path, marker_name))

    def take(self, file_path: str) -> None:
        """Move a file into the directory."""
        source_path = self._new_path(file_path)
        if not self._files.rename(
            source_path, self._new_path(self._path, source_path.getName())
        ):
            raise OSError(f"could not move {file_path} to {self.uri}")

    def fill(self, write_fn: Callable[[str], None]) -> None:
        """Atomically create and populate the directory, which must not already exist.

        ``write_fn`` writes to a hidden staging directory next to the target, and its output is then renamed
        into place. A killed attempt leaves only the staging directory, which readers ignore. Like Spark's
        streaming checkpoints, this requires a file system with atomic rename.
        """
        staging_dir = self._new_path(
            self._path.getParent(), make_unique_name("_staging")
        )
        staged_data_dir = self._new_path(staging_dir, "rows")
        try:
            write_fn(staged_data_dir.toString())
            if self.exists() or not self._files.rename(staged_data_dir, self._path):
                raise OSError(
                    f"could not publish {self.uri}; is another job writing to it?"
                )
            self._was_filled_here = True
        finally:
            self._files.delete(staging_dir, True)

    def discard(self) -> None:
        """Delete the directory. Raise ``PermissionError`` unless this instance created it with ``fill``."""
        if not self._was_filled_here:
            raise PermissionError(f"{self.uri} was not made by this run")
        self._files.delete(self._path, True)


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append ``frame`` to ``path`` as Snappy-compressed Parquet, leaving existing files untouched."""
    frame.write.parquet(
        path,
        mode="append",
        partitionBy=list(partition_by) or None,
        compression=COMPRESSION,
    )


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet files and directories with ``schema``, or return an empty DataFrame if no paths are given."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def stream_parquet(
    spark: SparkSession,
    schema: StructType,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files under ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not Folder(spark, path).is_file():
        return reader.parquet(path)
    # The file source requires a directory or a glob, so use a glob that matches only this file.
    parent_dir, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
