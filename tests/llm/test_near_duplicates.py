import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.samples import (
    make_edge_case_documents,
    collect_by_id,
    make_document_rows,
    make_df,
    lower,
    prose,
    split_text,
)
from tickerflow.llm import near_duplicates, queries
from tickerflow.llm.bottom_k import Similarity
from tickerflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force_groups(rows, shingle_size):
    """Map each id to (shingle count, smallest id in its component, kept) using exact pairwise Jaccard similarity."""
    inverted_index = defaultdict(list)
    sizes = {}
    components = {}
    for row in rows:
        words, doc_id = split_text(lower(row["text"])), row["doc_id"]
        shingles = {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}
        sizes[doc_id], components[doc_id] = len(shingles), {doc_id}
        for other, overlap in Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        ).items():
            if (
                100 * overlap >= 80 * (sizes[doc_id] + sizes[other] - overlap)
                and other not in components[doc_id]
            ):
                merged = components[doc_id] | components[other]
                components.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (
            sizes[doc_id],
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in sizes
    }


def collect_groups(df):
    return {
        doc_id: (row["n_shingles"], row["component_id"], row["kept"])
        for doc_id, row in collect_by_id(df).items()
    }


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["the", "of", f"new{rng.random()}"])
    return " ".join(words)


def test_groups_match_brute_force(spark, corpus):
    text = "a b c d e f g h"
    rows, corpus_dir = corpus(
        "two words", "TWO\twords", "é", "É", text, text[:-2], text[:-4], " "
    )
    assert collect_groups(
        queries.near_duplicates(spark, corpus_dir)
    ) == brute_force_groups(rows, 4)


def test_groups_match_brute_force_with_long_posting_lists_and_transitive_chains(spark):
    base = prose(1, 200)
    passage = prose(2, 100)
    chain = [prose(3, 300)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 5, step))
    texts = [apply_random_edits(base, n % 10, n) for n in range(150)]
    texts += [apply_random_edits(text, 1, n) for n, text in enumerate(texts[::3])]
    texts += [f"{passage} {prose(1000 + n, 8 + n % 40)}" for n in range(120)] + chain
    random.Random(0).shuffle(texts)
    rows = make_document_rows(texts, -50)
    assert collect_groups(
        near_duplicate_groups(make_df(spark, rows), block_sets=16)
    ) == brute_force_groups(rows, 5)


def test_templated_documents_avoid_all_pairs_comparison(spark):
    texts = [f"{prose(4, 200)} {prose(2000 + n, 30 + n % 50)}" for n in range(640)]
    rows = make_document_rows(texts + [f"{text} again" for text in texts[40:43]])
    with patch.object(
        near_duplicates, "_links_in_tiles", wraps=near_duplicates._links_in_tiles
    ) as tiles_spy:
        actual = collect_groups(
            near_duplicate_groups(make_df(spark, rows), block_sets=16)
        )
    assert actual == brute_force_groups(rows, 5)
    assert [
        doc_id for doc_id, (_, _, is_kept) in sorted(actual.items()) if not is_kept
    ] == [640, 641, 642]
    # An all-pairs comparison would need 80 tile assignments per document.
    assert tiles_spy.call_args.args[0].count() < len(rows)


def test_keeps_edge_case_rows_and_one_row_per_group(spark):
    rows = make_edge_case_documents()
    duplicates = make_document_rows(
        [prose(101), prose(200).upper(), prose(100), None], 500
    )
    docs_df = make_df(spark, rows + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = Counter({row["doc_id"] for row in rows} | {502, 503}) + Counter([None])
    assert (
        Counter(row.doc_id for row in deduplicated_df.select("doc_id").collect())
        == expected
    )


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(make_df(spark, [])).isEmpty()


def test_similarity_estimate_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    rng = np.random.default_rng(0)
    similarity = Similarity()
    for _ in range(300):
        hashes = rng.integers(-(2**63), 2**63 - 1, 1000)
        base = np.sort(hashes[:900])
        similar = np.sort(hashes[100:])
        dissimilar = np.sort(hashes[750:])
        assert similarity.plausible([base], [similar, dissimilar]).tolist() == [
            [True, False]
        ]
        assert similarity.is_linked(base, similar) and not similarity.is_linked(
            base, np.sort(hashes[101:])
        )


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError):
        Similarity(percent=10, sketch_size=16)
