import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.samples import EMBEDDINGS_SCHEMA, make_df, read_table_rows
from tickerflow.llm import queries
from tickerflow.llm.hash_forest import HashForest


def validate_and_compute_recall(result_df, rows):
    """Validate the result's scores and ranking, and return recall@10 against an exact search."""
    vectors = np.array([row["embedding"] for row in rows], np.float32).astype(float)
    neighbours_by_query = defaultdict(list)
    for row in result_df.orderBy("rank").collect():
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == list(range(0, len(rows), 100))
    hits = 0
    for query_id, top_k in neighbours_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        assert [row.rank for row in top_k] == list(range(1, 11))
        assert [row.score for row in top_k] == pytest.approx(
            [distances[row.vec_id] for row in top_k], rel=1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in top_k} & set(distances.argsort(kind="stable")[:10])
        )
    return hits / 10 / len(neighbours_by_query)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_shared_embeddings(spark, data_root, scale):
    sf_dir = str(data_root / scale)
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbours(spark, sf_dir),
            read_table_rows(sf_dir, "embeddings"),
        )
        >= 0.9
    )


def test_recall_across_shards_with_clusters_far_from_origin(spark):
    rng = np.random.default_rng(0)
    vectors = (
        50
        + rng.normal(0, 3, (30, 16))[rng.integers(30, size=3000)]
        + rng.normal(size=(3000, 16))
    )
    vectors[::3] = vectors[0]
    rows = [
        {"vec_id": n, "embedding": vector.tolist()} for n, vector in enumerate(vectors)
    ]
    embeddings_df = make_df(spark, rows, EMBEDDINGS_SCHEMA)
    forest = HashForest.build(embeddings_df, shard_rows=700)
    query_df = embeddings_df.filter("vec_id % 100 = 0")
    recall = validate_and_compute_recall(forest.nearest(query_df), rows)
    assert recall >= 0.9 and forest.measured_recall(query_df) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    vectors = [
        [1, 0],
        [0, 1],
        [0, -1],
        [-3, 0],
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 0, 0],
    ]
    rows = [{"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors)]
    embeddings_df = make_df(
        spark, [*rows, rows[1], {"embedding": [1, 0]}], EMBEDDINGS_SCHEMA
    )
    neighbours = (
        HashForest.build(embeddings_df)
        .nearest(embeddings_df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.query_id for row in neighbours] == sorted([0, 1, 2, 3] * 3)
    assert neighbours[:3] == [
        (0, 1, 1, math.sqrt(2)),
        (0, 2, 2, math.sqrt(2)),
        (0, 3, 3, 4.0),
    ]


@pytest.mark.parametrize("rows", [[], [{"vec_id": 0, "embedding": [1, 2]}]])
def test_no_candidates_returns_empty_result(spark, rows):
    embeddings_df = make_df(spark, rows, EMBEDDINGS_SCHEMA)
    assert HashForest.build(embeddings_df).nearest(embeddings_df).isEmpty()
