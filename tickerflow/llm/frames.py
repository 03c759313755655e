"""DataFrame utilities shared by several operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickerflow.llm.text import null_to_empty
from tickerflow.session import scoped_settings, filter_unset_settings
from tickerflow.sources.folders import read_parquet, write_parquet
from tickerflow.sources.workspace import new_scratch_path

# Approximate amount of text processed at once in Python, regardless of Spark's batch size.
TEXT_BATCH_BYTES = 2 * 1024 * 1024

# Without this setting, Spark keeps a finished query's shuffle files until its plan is garbage collected.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maximum number of 64-bit words in the ``split_by_id_bitmap`` bitmap, regardless of the number of ids.
_BITMAP_WORDS = 1 << 20

TextKernel = Callable[[pa.Array], Iterable]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so the result survives executor loss.

    Unlike a checkpoint, the output is compressed and supports column pruning in later steps.
    """
    path = new_scratch_path(df.sparkSession, label)
    with scoped_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        write_parquet(df, path)
    return read_parquet(df.sparkSession, df.schema, path)


def split_by_id_bitmap(
    documents_df: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``ids_df`` and those whose id is definitely not.

    Broadcasts a bitmap of id hashes to avoid shuffling the documents. Only the first result, which may contain
    false positives, needs an exact join.
    """

    def word_index(df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(df["doc_id"]), F.lit(_BITMAP_WORDS))

    def bit_mask(df: DataFrame) -> Column:
        bit_index = F.shiftrightunsigned(F.xxhash64(df["doc_id"]), 58).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    bitmap_df = F.broadcast(
        ids_df.groupBy(word_index(ids_df).alias("word")).agg(
            F.bit_or(bit_mask(ids_df)).alias("bits")
        )
    )
    is_set = (word_index(documents_df) == bitmap_df["word"]) & (
        bit_mask(documents_df).bitwiseAND(bitmap_df["bits"]) != 0
    )
    return documents_df.join(bitmap_df, is_set, "left_semi"), documents_df.join(
        bitmap_df, is_set, "left_anti"
    )


def group_key(*columns: Column | str) -> Column:
    """Build a null-safe join key by serialising the column values as a JSON array."""
    parts = (F.col(column) if isinstance(column, str) else column for column in columns)
    return F.to_json(
        F.array(*(part.cast("string") for part in parts)).cast("array<string>")
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return F.make_valid_utf8(null_to_empty(text))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit JVM and Python memory use, unless the session already sets it."""
    for key, value in filter_unset_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8MB"}
    ).items():
        spark.conf.set(key, value)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries so each has about ``size`` bytes in its last column. Texts are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch.columns[-1]).to_numpy()
        starts = np.flatnonzero(
            np.diff((lengths.cumsum() - lengths) // size, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    text_col: Column | str,
    fields_ddl: str,
    kernel_factory: Callable[[], TextKernel],
) -> DataFrame:
    """Apply a Python kernel to each row's full text, returning ``keep_cols`` plus the fields in ``fields_ddl``.

    Each task calls ``kernel_factory`` once. The kernel maps an array of texts to one sequence per output field.
    """
    limit_arrow_batches(df.sparkSession)
    kernel_schema = StructType.fromDDL(fields_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in kernel_schema]
    output_schema = StructType([*df.select(*keep_cols).schema, *kernel_schema])
    column_names = output_schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for batch in slice_text_batches(batches):
            *passthrough, texts = batch.columns
            computed = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(kernel(texts), arrow_types)
            ]
            yield pa.RecordBatch.from_arrays(passthrough + computed, column_names)

    return df.select(*keep_cols, sanitize_text(text_col)).mapInArrow(
        apply_kernel, output_schema
    )


def make_text_kernel(func: Callable[[str], tuple]) -> Callable[[], TextKernel]:
    """Build a ``map_texts`` kernel factory from a function that returns the output fields for a single text."""
    return lambda: lambda texts: zip(*map(func, texts.to_pylist()))
