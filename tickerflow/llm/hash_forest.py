"""Approximate nearest neighbours with a hash-prefix forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree hashes every vector to a 64-bit signature, one bit per random hyperplane. A tree is stored as a sorted array
of signatures, so vectors that share a prefix form a contiguous range. A query descends to its longest matching prefix,
then ascends all trees in lockstep, one bit at a time, until it has collected enough candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.frames import materialize
from tickerflow.llm.hashing import expand_ranges

_BITS = 64
_VECTOR_BATCH_SIZE = 256
_QUERIES_PER_BLOCK = 2048
_SHARD_SCHEMA = "shard long, ids binary, vectors binary, strings binary, rows binary"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, agreement double"


@dataclass(frozen=True)
class RandomHyperplanes:
    """Random hyperplanes for all trees, passing through ``centre`` and generated deterministically from ``seed``."""

    centre: tuple[float, ...]
    trees: int
    seed: int

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's signature in every tree, with one row per tree."""
        normals = np.random.default_rng(self.seed).standard_normal(
            (len(self.centre), self.trees * _BITS)
        )
        batches = (
            vectors[start : start + _VECTOR_BATCH_SIZE]
            for start in range(0, len(vectors), _VECTOR_BATCH_SIZE)
        )
        bits = np.concatenate(
            [
                np.packbits((batch - self.centre) @ normals > 0, axis=1)
                for batch in batches
            ]
        )
        return np.ascontiguousarray(bits.view(">u8").T, np.uint64)

    def agreement(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the probability that each vector is on the same side of a random hyperplane as the query."""
        query = query - self.centre
        vectors = vectors - self.centre
        with np.errstate(all="ignore"):
            cosines = np.nan_to_num(
                vectors
                @ query
                / np.linalg.norm(vectors, axis=1)
                / np.linalg.norm(query)
            )
        return 1 - np.arccos(cosines.clip(-1, 1)) / np.pi


@dataclass(frozen=True)
class HashForest:
    """An LSH index of all valid vectors. ``shards`` is a materialized table; each row holds all trees for one shard.

    Vectors are hash-partitioned by id, so duplicate vectors do not cause skew. A vector is excluded, as both candidate
    and query, if it or its id is null, it is empty or all zeros, it has a null or non-finite component, or it does not
    have the most common dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector. An empty
    table yields no neighbours.
    """

    planes: RandomHyperplanes
    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        tree_count: int = 96,
        shard_rows: int = 8192,
        seed: int = 0,
    ) -> "HashForest":
        """Index the ``embedding`` of each ``vec_id``."""
        valid_df = materialize(_get_valid_embeddings(embeddings_df), "vectors")
        dimensions_df = valid_df.groupBy(F.size("vector").alias("length")).count()
        dimension, vector_count = dimensions_df.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_df = valid_df.filter(F.size("vector") == dimension)
        means = (
            valid_df.select(F.posexplode("vector"))
            .groupBy("pos")
            .agg(F.avg("col").cast("float"))
            .collect()
        )
        planes = RandomHyperplanes(
            tuple(mean for _, mean in sorted(means)), tree_count, seed
        )

        def build_shard(group: pa.Table) -> pa.Table:
            vectors = _to_matrix(group["vector"])
            signatures = planes.strings(vectors)
            sort_indices = signatures.argsort(axis=1).astype(np.int32)
            arrays = {
                "ids": group["vec_id"].to_numpy(),
                "vectors": vectors,
                "strings": np.take_along_axis(signatures, sort_indices, axis=1),
                "rows": sort_indices,
            }
            return pa.table(
                {"shard": group["shard"][:1]}
                | {name: [arr.tobytes()] for name, arr in arrays.items()}
            )

        shard_count = max(math.ceil(vector_count / shard_rows), 1)
        assigned_df = valid_df.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(shard_count))
        )
        shards_df = (
            assigned_df.repartition(shard_count, "shard")
            .groupBy("shard")
            .applyInArrow(build_shard, _SHARD_SCHEMA)
        )
        return cls(planes, materialize(shards_df, "hash_forest"), shard_count)

    def nearest(
        self, queries_df: DataFrame, neighbours: int = 10, recall: float = 0.95
    ) -> DataFrame:
        """Return approximate Euclidean nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Self-matches by id are excluded and ties go to the smaller id. If there are too few vectors, all are returned.
        A cheap first pass finds initial neighbours. Their angles determine the prefix depth that all shards must search
        to find the true neighbours with probability ``recall``, so the cost adapts to the data. A ``recall`` of 1 runs
        an exhaustive search.
        """
        valid_df = _get_valid_embeddings(queries_df).filter(
            F.size("vector") == len(self.planes.centre)
        )
        valid_df = materialize(
            valid_df.withColumnRenamed("vec_id", "query_id"), "queries"
        )
        block_count = max(math.ceil(valid_df.count() / _QUERIES_PER_BLOCK), 1)
        first_pass_df = self._search(
            valid_df.withColumn("depth", F.lit(_BITS)), block_count, neighbours
        )
        # In each tree, a vector shares the query's prefix of a given depth with probability agreement ** depth.
        recall_per_tree = 1 - (1 - recall) ** (1 / self.planes.trees)
        agreement = F.least(
            F.greatest(F.min("agreement"), F.lit(1e-9)), F.lit(1 - 1e-9)
        )
        depth = F.least(
            F.floor(math.log(recall_per_tree) / F.log(agreement)), F.lit(_BITS)
        )
        depths_df = materialize(
            first_pass_df.groupBy("query_id").agg(depth.alias("depth")), "depths"
        )
        neighbours_df = self._search(
            valid_df.join(depths_df, "query_id"), block_count, neighbours
        )
        return neighbours_df.select("query_id", "rank", "vec_id", "score")

    def measured_recall(
        self, queries_df: DataFrame, neighbours: int = 10, recall: float = 0.95
    ) -> float | None:
        """Measure the recall of ``nearest`` on ``queries_df`` against an exhaustive search."""
        approx_df = self.nearest(queries_df, neighbours, recall).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        exact_df = self.nearest(queries_df, neighbours, recall=1).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        return exact_df.agg(F.avg(F.coalesce("found", F.lit(0)))).first()[0]

    def _search(
        self, queries_df: DataFrame, block_count: int, neighbours: int
    ) -> DataFrame:
        """Search every shard with every query block and merge the per-shard top-k results for each query."""
        planes = self.planes

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            schema = pa.schema(
                {
                    "query_id": "int64",
                    "vec_id": "int64",
                    "score": "double",
                    "agreement": "double",
                }
            )
            results = (
                _Shard(shard, planes).search(block, neighbours)
                if len(block) and len(shard)
                else ()
            )
            return pa.Table.from_batches(
                (pa.record_batch(cols, schema) for cols in results), schema
            ).combine_chunks()

        probes_df = queries_df.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(block_count))
        )
        probes_df = probes_df.withColumn(
            "shard",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(self.shard_count - 1))),
        )
        shards_df = self.shards.withColumn(
            "block",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(block_count - 1))),
        )
        partition_count = self.shard_count * block_count
        group_cols = ("shard", "block")
        probes_df, shards_df = (
            df.repartition(partition_count, *group_cols).groupBy(*group_cols)
            for df in (probes_df, shards_df)
        )
        candidates_df = probes_df.cogroup(shards_df).applyInArrow(
            search_shard, _CANDIDATE_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates_df.withColumn("rank", rank).filter(
            F.col("rank") <= neighbours
        )


class _Shard:
    """One index shard, deserialised from its row within a task."""

    # Minimum average number of entries to collect per tree before the ascent stops.
    _ENTRIES_PER_TREE = 8

    def __init__(self, row: pa.Table, planes: RandomHyperplanes):
        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(row[name][0].as_buffer(), dtype)

        self._planes = planes
        self._ids = read_array("ids", np.int64)
        self._vectors = read_array("vectors", np.float64).reshape(len(self._ids), -1)
        self._strings = read_array("strings", np.uint64).reshape(planes.trees, -1)
        self._rows = read_array("rows", np.int32)

    def search(self, queries: pa.Table, neighbours: int) -> Iterator[list[np.ndarray]]:
        """Yield each query's nearest candidates in this shard as a list of column arrays."""
        for offset in range(0, len(queries), _VECTOR_BATCH_SIZE):
            batch = queries.slice(offset, _VECTOR_BATCH_SIZE)
            vectors = _to_matrix(batch["vector"])
            min_entries = self._planes.trees * max(
                self._ENTRIES_PER_TREE, neighbours + 1
            )
            starts, counts = self._ascend(
                self._planes.strings(vectors), batch["depth"].to_numpy(), min_entries
            )
            for query_id, query, start, count in zip(
                batch["query_id"].to_numpy(), vectors, starts.T, counts.T
            ):
                is_candidate = np.zeros(len(self._ids), bool)
                is_candidate[
                    self._rows[
                        expand_ranges(
                            start + np.arange(len(start)) * len(self._ids), count
                        )
                    ]
                ] = True
                candidates = np.flatnonzero(is_candidate & (self._ids != query_id))
                distances = np.sqrt(
                    np.square(self._vectors[candidates] - query).sum(axis=1)
                )
                top_k = np.lexsort((self._ids[candidates], distances))[:neighbours]
                agreement = self._planes.agreement(
                    query, self._vectors[candidates[top_k]]
                )
                yield [
                    np.full(len(top_k), query_id),
                    self._ids[candidates[top_k]],
                    distances[top_k],
                    agreement,
                ]

    def _descend(self, signatures: np.ndarray) -> np.ndarray:
        """Return the length of each query's longest matching prefix across all trees.

        The longest match is always with an adjacent signature in sort order.
        """
        positions = np.array(
            [
                tree.searchsorted(targets)
                for tree, targets in zip(self._strings, signatures)
            ]
        )
        adjacent = (
            np.take_along_axis(
                self._strings, (positions - n).clip(0, len(self._ids) - 1), axis=1
            )
            for n in (0, 1)
        )
        differences = np.minimum(*(signatures ^ other for other in adjacent)).min(
            axis=0
        )
        return np.array(
            [_BITS - difference.bit_length() for difference in differences.tolist()]
        )

    def _ascend(
        self, signatures: np.ndarray, max_depths: np.ndarray, min_entries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the candidate range for each tree and query.

        Each prefix is capped at ``max_depths`` bits and shortened until it matches ``min_entries`` entries or is empty.
        """
        depths = np.minimum(self._descend(signatures), max_depths)
        suffix_masks = np.array(
            [(1 << (_BITS - depth)) - 1 for depth in range(_BITS + 1)], np.uint64
        )
        starts, counts = np.zeros((2, *signatures.shape), np.int64)
        pending = np.arange(len(depths))
        while len(pending):
            masks = suffix_masks[depths[pending]]
            for tree_index, (tree, targets) in enumerate(
                zip(self._strings, signatures[:, pending])
            ):
                starts[tree_index, pending] = start = tree.searchsorted(
                    targets & ~masks
                )
                counts[tree_index, pending] = (
                    tree.searchsorted(targets | masks, "right") - start
                )
            pending = pending[
                (counts[:, pending].sum(axis=0) < min_entries) & (depths[pending] > 0)
            ]
            depths[pending] -= 1
        return starts, counts


def _get_valid_embeddings(embeddings_df: DataFrame) -> DataFrame:
    df = embeddings_df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
