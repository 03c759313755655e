"""Fault-tolerant scratch storage shared by all executors, with checkpoint and cache helpers."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickerflow.session import is_local, scoped_settings

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Skip compression for a cache that is only read twice, and let AQE coalesce its near-empty partitions.
_TEMP_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerflow-"))
    return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Return a unique directory or database name that starts with ``prefix``."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/tickerflow/{make_unique_name(prefix)}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    spark = frame.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block; lost partitions are recomputed from its lineage."""
    with scoped_settings(frame.sparkSession, _TEMP_CACHE_SETTINGS):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
