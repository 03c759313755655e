"""Aggregate n-gram counts through a Spark shuffle.

A corpus has about as many distinct trigrams as words, so shuffling one row per trigram would move several times the
size of the text. Instead, each task pre-aggregates its input and sends one compressed columnar block to each shard.
Shards are range-partitioned on the hash of the full n-gram, so frequent words or contexts do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickerflow.llm.hash_arrays import HashArrays
from tickerflow.llm.hashing import hash_sequences, run_starts

BLOCKS_SCHEMA = "shard int, size int, planes array<array<binary>>"


class Counts(NamedTuple):
    """Columnar n-gram counts: ``words`` has one row per n-gram position, and ``values`` has one per count field."""

    words: np.ndarray
    values: np.ndarray

    def summed(self) -> tuple[np.ndarray, "Counts"]:
        """Sum the values by n-gram, and return the sorted hash keys with the corresponding aggregated counts."""
        keys = hash_sequences(self.words)
        order = keys.argsort()
        group_starts = run_starts(keys[order])
        first_indices = order[group_starts]
        values = np.add.reduceat(self.values.take(order, axis=1), group_starts, axis=1)
        return keys[first_indices], Counts(
            self.words.take(first_indices, axis=1), values
        )

    def blocks(self, table: HashArrays) -> pa.RecordBatch:
        """Serialize the aggregated counts as one ``BLOCKS_SCHEMA`` row per shard of ``table`` that receives data."""
        keys, counts = self.summed()
        shards = table.shard_of(keys)
        starts = run_starts(shards)
        chunks = np.split(np.concatenate(counts), starts, axis=1)[1:]
        rows = [
            {"shard": shard, **_pack_columns(chunk)}
            for shard, chunk in zip(shards[starts].tolist(), chunks)
        ]
        schema = pa.schema(
            {
                "shard": pa.int32(),
                "size": pa.int32(),
                "planes": pa.list_(pa.list_(pa.binary())),
            }
        )
        return pa.RecordBatch.from_pylist(rows, schema)


def sum_shards(
    blocks_df: DataFrame,
    num_shards: int,
    ngram_size: int,
    num_fields: int,
    sink: Callable[[int, np.ndarray, Counts], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Aggregate blocks of same-size n-grams by shard, and return the output of ``sink(shard_id, keys, counts)``."""

    def sum_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            _unpack_columns(row["size"], row["planes"])
            for batch in batches
            for row in batch.to_pylist()
        ]
        columns = np.concatenate(
            [np.zeros((ngram_size + num_fields, 0), np.uint64), *chunks], axis=1
        )
        chunks.clear()
        return iter(
            sink(
                TaskContext.get().partitionId(),
                *Counts(columns[:ngram_size], columns[ngram_size:]).summed()
            )
        )

    return blocks_df.repartitionById(num_shards, "shard").mapInArrow(sum_shard, schema)


def _pack_columns(columns: np.ndarray) -> dict:
    """Sort by the first column and delta-encode it, then compress each byte plane of each column separately."""
    columns = columns.take(columns[0].argsort(), axis=1)
    columns[0, 1:] = np.diff(columns[0])
    byte_widths = (
        (max_value.bit_length() + 7) // 8 for max_value in columns.max(axis=1).tolist()
    )
    codec = pa.Codec("zstd")
    planes = [
        [
            codec.compress(column_bytes[:, byte_index].tobytes(), asbytes=True)
            for byte_index in range(width)
        ]
        for column_bytes, width in zip(
            columns.view(np.uint8).reshape(len(columns), -1, 8), byte_widths
        )
    ]
    return {"size": columns.shape[1], "planes": planes}


def _unpack_columns(size: int, planes: list[list[bytes]]) -> np.ndarray:
    column_bytes = np.zeros((len(planes), size, 8), np.uint8)
    codec = pa.Codec("zstd")
    for column_index, column_planes in enumerate(planes):
        for byte_index, plane in enumerate(column_planes):
            column_bytes[column_index, :, byte_index] = np.frombuffer(
                codec.decompress(plane, size), np.uint8
            )
    columns = column_bytes.view(np.uint64)[:, :, 0]
    columns[0] = columns[0].cumsum()
    return columns
