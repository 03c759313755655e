"""Versioned Parquet tables with atomic commits.

Each commit atomically creates one ``version=<n>`` directory, so an interrupted write leaves the table unchanged.
Streaming commits also record their stream ID and batch ID, which makes replays idempotent and distinguishes them
from other writers' commits. A table supports one writer at a time.
"""

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerflow.sources.catalog import quoted
from tickerflow.sources.folders import Folder, read_parquet, write_parquet
from tickerflow.sources.workspace import cached, checkpointed

# Number of commits to retain superseded data for, since readers may still be using it.
_KEPT_STEPS = 10

_MAX_CONCURRENT_MOVES = 16


class Batch(NamedTuple):
    """Identifies a micro-batch by the stream ID and batch ID in its stream's checkpoint."""

    stream: str
    number: int


class WriterConflictError(ValueError):
    """The table is owned by another stream or job, and only that writer knows which input is already committed."""


class VersionedTable:
    """Base class for append, snapshot and merge tables. A write without a ``batch`` is treated as a batch job's.

    Unless the table is ``shared``, writes are restricted to the stream that created it, or to batch jobs if one did.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, shared: bool = False
    ):
        self.spark = spark
        self.schema = schema
        self.shared = shared
        self._versions = Folder(spark, path)
        self._written: dict[int, Folder] = {}
        self._recently_used: deque[set[int]] = deque(maxlen=_KEPT_STEPS)

    def versions(self) -> list[int]:
        """Return the committed versions on disk, oldest first."""
        return sorted(
            int(_parse_partition_value(path))
            for path in self._versions.find("version=[0-9]*")
        )

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self.versions(), default=-1) + 1

    def is_committed(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` is its stream's latest commit. Raise on a stale batch or a writer conflict."""
        for last_batch in map(self._stored_batch, reversed(self.versions())):
            if (last_batch and last_batch.stream) == (batch and batch.stream):
                if batch and batch.number < last_batch.number:
                    raise WriterConflictError(
                        f"{self._versions.uri} is past batch {batch.number} of this checkpoint"
                    )
                return batch is not None and batch == last_batch
            if not self.shared:
                owner = (
                    "a stream with another checkpoint" if last_batch else "a batch job"
                )
                raise WriterConflictError(
                    f"{self._versions.uri} is kept by {owner}; write to a folder of its own"
                )
        return False

    def unused_folders(self) -> list[str]:
        """Return obsolete version directories. A run deletes only its own; the table owner must clean up the rest."""
        older_versions = self.versions()[:-1]
        active_versions = set(self._older_versions_in_use())
        return [
            self._folder(version)
            for version in older_versions
            if version not in active_versions
        ]

    def finish(self) -> None:
        """Complete any pending post-commit work, including work left by an interrupted writer."""

    def _folder(self, version: int) -> str:
        return f"{self._versions.uri}/version={version}"

    def _stored_batch(self, version: int) -> Batch | None:
        for marker_path in self._versions.find(f"version={version}/_batch.*"):
            _, stream_id, batch_id = marker_path.rsplit(".", 2)
            return Batch(stream_id, int(batch_id))
        return None

    def _read(self, paths: Iterable[str]) -> DataFrame:
        return read_parquet(self.spark, self.schema, *paths)

    def _files_in_sql(self, folder: Folder, placeholder_dir: str) -> str:
        """Return a SQL reference to ``folder``. If it has no data files, write an empty one to ``placeholder_dir``."""
        if not folder.find("*/" * placeholder_dir.count("=") + "*.parquet"):
            write_parquet(self._read([]), f"{folder.uri}/{placeholder_dir}")
        return f"parquet.{quoted(folder.uri)}"

    def _columns_in_sql(self) -> str:
        return ", ".join(map(quoted, self.schema.names))

    def _older_versions_in_use(self) -> Iterable[int]:
        return ()

    def _commit(
        self, rows: DataFrame, batch: Batch | None, partition_by: Sequence[str] = ()
    ) -> None:
        """Commit a new version, then delete versions written by this instance that are past the retention window."""

        def write_version(path: str) -> None:
            write_parquet(rows, path, partition_by)
            if batch:
                Folder(self.spark, path).mark(f"_batch.{batch.stream}.{batch.number}")

        self.finish()
        if self.is_committed(batch):
            return
        version = self.next_version()
        folder = Folder(self.spark, self._folder(version))
        folder.fill(write_version)
        self._written[version] = folder
        self.finish()
        self._recently_used.append({version, *self._older_versions_in_use()})
        for expired_version in set(self._written).difference(*self._recently_used):
            self._written.pop(expired_version).discard()


class AppendTable(VersionedTable):
    """An append-only table, stored as a plain Parquet directory that any engine can read.

    Each version is committed to a hidden directory, and its files are then moved to the table root. Readers may
    briefly see a partial version, but never rows from a failed write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, shared: bool = False
    ):
        super().__init__(spark, f"{path}/_versions", schema, shared)
        self._visible = Folder(spark, path)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read([self._visible.uri] if self._visible.exists() else [])

    def definition(self) -> str:
        """Return view SQL that selects all rows present at query time."""
        return f"SELECT {self._columns_in_sql()} FROM {self._files_in_sql(self._visible, '')}"

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows`` as a new version."""
        self._commit(rows.to(self.schema), batch)

    def append_if_any(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows`` if non-empty, avoiding small files. The input is evaluated twice, so it should be cheap."""
        if rows.count():
            self.append(rows.to(self.schema).hint("rebalance"), batch)

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not yet in the table. Intended for the batch job that writes the table.

        The anti join shuffles only the key columns. The last key should be numeric and roughly increasing: its
        lower bound is pushed down to each scan so that old files are skipped.
        """
        self.is_committed(None)
        self.finish()
        if not self._visible.exists():
            return rows

        def build_min_key_filter(keys_df: DataFrame) -> Column:
            return F.col(keys[-1]) >= F.lit(keys_df.agg(F.min(keys[-1])).first()[0])

        source_keys = rows.select(*keys)
        new_keys = checkpointed(
            source_keys.join(
                self.read().filter(build_min_key_filter(source_keys)),
                list(keys),
                "left_anti",
            )
        )
        return (
            rows.filter(build_min_key_filter(new_keys))
            .join(new_keys, list(keys), "left_semi")
            .select(*rows.columns)
        )

    def append_unseen(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows with new keys, making repeated loads idempotent."""
        self.append(self.unseen(rows, keys))

    def finish(self) -> None:
        pending_files = self._versions.find(
            f"version={self.next_version() - 1}/*.parquet"
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self._visible.take, pending_files))


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot that replaces the previous one."""

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._read(map(self._folder, self.versions()[-1:]))

    def definition(self) -> str:
        """Return view SQL that selects the latest non-empty version at query time."""
        return (
            f"WITH files AS (SELECT * FROM {self._files_in_sql(self._versions, 'version=-1')}) "
            f"SELECT {self._columns_in_sql()} FROM files WHERE version = (SELECT max(version) FROM files)"
        )

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(rows.to(self.schema), batch)


class MergeTable(VersionedTable):
    """An upsert table with one row per key, in which each version rewrites only the affected partitions.

    ``part`` maps each key to a date or numeric partition value; there should be at most thousands of partitions.
    ``combine`` reduces its input to one row per key, which determines how a change is merged into the existing row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: Column,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._part = part.cast("string")
        self._combine = combine

    def read(self) -> DataFrame:
        """Read the latest version of each partition."""
        return self._read_parts(self._newest_versions())

    def definition(self) -> str:
        """Return view SQL that selects the latest version of each partition at query time."""
        return (
            f"WITH files AS (SELECT * FROM {self._files_in_sql(self._versions, 'version=-1/part=none')}) "
            f"SELECT {self._columns_in_sql()} FROM files "
            "JOIN (SELECT part, max(version) AS version FROM files GROUP BY part) USING (part, version)"
        )

    def merge(self, changes_df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert ``changes_df``, which must have at most one row per key."""
        changes_df, latest_versions = (
            changes_df.to(self.schema),
            self._newest_versions(),
        )
        if not latest_versions:
            self._commit_parts(changes_df, batch)
            return
        with cached(changes_df):
            affected_partitions = [
                part for (part,) in changes_df.select(self._part).distinct().collect()
            ]
            existing_df = self._read_parts(
                {
                    part: latest_versions[part]
                    for part in affected_partitions
                    if part in latest_versions
                }
            )
            self._commit_parts(
                self._combine(changes_df.union(existing_df)).to(self.schema), batch
            )

    def _newest_versions(self) -> dict[str, int]:
        """Map each partition value to the latest version that wrote it."""
        split_paths = (
            path.rpartition("/")
            for path in self._versions.find("version=[0-9]*/part=*")
        )
        return dict(
            sorted(
                (_parse_partition_value(part), int(_parse_partition_value(version)))
                for version, _, part in split_paths
            )
        )

    def _older_versions_in_use(self) -> Iterable[int]:
        return self._newest_versions().values()

    def _read_parts(self, partition_versions: dict[str, int]) -> DataFrame:
        return self._read(
            f"{self._folder(version)}/part={part}"
            for part, version in partition_versions.items()
        )

    def _commit_parts(self, rows: DataFrame, batch: Batch | None) -> None:
        # Rebalance so that small partitions are written as one file and large ones are split across tasks.
        self._commit(
            rows.withColumn("part", self._part).hint("rebalance", "part"),
            batch,
            ["part"],
        )


def _parse_partition_value(path: str) -> str:
    """Extract the value from a partition path of the form ``.../<column>=<value>``."""
    return path.rpartition("=")[2]
