"""Count tables stored as sorted hash arrays: one file per shard, written by a task and memory-mapped by readers.

A key's upper 32 bits select its shard and a small bucket within it, so only the lower 32 bits are stored, as a
fingerprint. Lookups of missing keys have a false positive rate of about 1 in 500 million. Most entries share a few
values, so values are dictionary-encoded per shard.
"""

import os
import uuid
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tickerflow.llm.hashing import hash_sequences

_HALF_BITS = np.uint64(32)
_LOWER_HALF_MASK = np.uint64(2**32 - 1)
_ENTRIES_PER_BUCKET = 8


@dataclass(frozen=True)
class HashArrays:
    """A hash table stored in ``folder`` as ``shards`` files, with ``fields`` values per key."""

    folder: str
    shards: int
    fields: int

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard of each key. Keys are range-partitioned across shards."""
        return (((keys >> _HALF_BITS) * np.uint64(self.shards)) >> _HALF_BITS).astype(
            np.int64
        )

    def bucket_of(self, keys: np.ndarray, bucket_count: int) -> np.ndarray:
        """Return the bucket of each key within its shard."""
        within_shard = (
            (keys >> _HALF_BITS) * np.uint64(self.shards)
        ) & _LOWER_HALF_MASK
        return ((within_shard * np.uint64(bucket_count)) >> _HALF_BITS).astype(np.int64)

    def write(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard's distinct keys and their ``values`` (one row per field). The write is idempotent."""
        bucket_count = len(keys) // _ENTRIES_PER_BUCKET + 1
        buckets = self.bucket_of(keys, bucket_count)
        order = np.argsort(
            buckets.astype(np.uint64) << _HALF_BITS | keys & _LOWER_HALF_MASK
        )
        encoded = pa.array(hash_sequences(values)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_indices = np.zeros(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        arrays = {
            "starts": np.append(
                0, np.bincount(buckets, minlength=bucket_count).cumsum()
            ).astype(np.uint32),
            "tails": keys[order].astype(np.uint32),
            "codes": codes[order].astype(np.min_scalar_type(len(unique_indices))),
            "values": values[:, unique_indices].ravel().astype(np.float64),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in arrays.items()
            }
        )
        filesystem, folder = (
            (fs.LocalFileSystem(), self._mounted)
            if self._mounted
            else fs.FileSystem.from_uri(self.folder)
        )
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, f"{folder}/{shard}.arrow")

    def distribute(self, spark: SparkSession) -> None:
        """Copy the completed table to each executor for memory mapping, unless its folder is locally mounted."""
        if not self._mounted:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def mapped(self, shard: int) -> dict[str, np.ndarray]:
        """Memory-map a shard's arrays, so all workers on a machine share the same pages."""
        folder = self._mounted or SparkFiles.get(os.path.basename(self.folder))
        with pa.memory_map(f"{folder}/{shard}.arrow") as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
        return arrays | {"values": arrays["values"].reshape(self.fields, -1)}

    @property
    def _mounted(self) -> str | None:
        uri = urlparse(self.folder)
        return uri.path if uri.scheme in ("", "file") else None


class ShardedLookup:
    """Per-task table reader that memory-maps shards lazily."""

    def __init__(self, table: HashArrays):
        self.table = table
        self._shards: dict[int, dict[str, np.ndarray]] = {}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's compact unique id and its values (one row per field). Missing keys get -1 and zeros."""
        table = self.table
        entry_ids = np.full(len(keys), -1)
        values = np.zeros((table.fields, len(keys)))
        shards = table.shard_of(keys)
        order = shards.astype(np.min_scalar_type(table.shards)).argsort(kind="stable")
        counts = np.bincount(shards)
        for shard, end in zip(
            np.flatnonzero(counts).tolist(), counts[counts > 0].cumsum().tolist()
        ):
            if shard not in self._shards:
                self._shards[shard] = table.mapped(shard)
            arrays = self._shards[shard]
            key_indices = order[end - counts[shard] : end]
            matches, positions = self._search(arrays, keys[key_indices])
            entry_ids[key_indices[matches]] = positions * table.shards + shard
            values[:, key_indices[matches]] = arrays["values"][
                :, arrays["codes"][positions]
            ]
        return entry_ids, values

    def _search(
        self, arrays: dict[str, np.ndarray], keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search all buckets at once, returning the matched keys' indices and their positions in the shard."""
        starts = arrays["starts"]
        fingerprints = arrays["tails"]
        targets = keys.astype(np.uint32)
        if not len(fingerprints):
            return np.zeros((2, 0), np.int64)
        buckets = self.table.bucket_of(keys, len(starts) - 1)
        positions = starts[buckets].astype(np.int64)
        ends = starts[buckets + 1]
        sizes = ends - positions
        for _ in range(max(int(sizes.max()) - 1, 0).bit_length()):
            steps = sizes >> 1
            sizes -= steps
            steps *= fingerprints.take(positions + steps, mode="clip") <= targets
            positions += steps
        matches = np.flatnonzero(
            (positions < ends) & (fingerprints.take(positions, mode="clip") == targets)
        )
        return matches, positions[matches]
