import math
import zlib
from collections import Counter, defaultdict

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
from tickerflow.llm import queries
from tickerflow.llm.hash_arrays import HashArrays, ShardedLookup
from tickerflow.llm.language_model import estimate_discounts, train_language_model

START, END = 0, 1


def tokenize(text):
    return [*split_text(lower(text)), END]


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.levels = order, []
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for _ in range(order):
            count_of_counts = Counter(counts.values())
            discounts = 0, *estimate_discounts(
                [count_of_counts[n] for n in (1, 2, 3, 4)]
            )
            totals = defaultdict(int)
            backoff_mass = defaultdict(float)
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[n:] for n in range(self.order)))

    def probability(self, ngram):
        probability = 1 / (len(self.levels[0][0]) + 1)
        for length, (counts, discounts, totals, backoff_mass) in enumerate(
            self.levels, 1
        ):
            count = counts[ngram[-length:]]
            context = ngram[-length:-1]
            if context in totals:
                probability = (
                    count
                    - discounts[min(count, 3)]
                    + backoff_mass[context] * probability
                ) / totals[context]
        return probability

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def test_scores_match_reference_model(spark, corpus):
    rows, corpus_dir = corpus()
    is_held_out = {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1 for row in rows
    }
    training = [row["text"] for row in rows if not is_held_out[row["doc_id"]]]
    reference = ReferenceModel(training, 3)
    counts = Counter(token for text in training for token in tokenize(text))
    total = counts.total()
    scores = collect_by_id(queries.language_model_scores(spark, corpus_dir))
    for row in rows:
        actual, tokens = scores[row["doc_id"]], tokenize(row["text"])
        expected = (
            is_held_out[row["doc_id"]],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        assert (
            actual["held_out"],
            actual["n_tokens"],
            actual["n_known"],
            actual["train_tokens"],
        ) == expected
        base = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        assert (actual["base_score"], actual["score"]) == pytest.approx(
            (base, reference.score(row["text"])), rel=1e-9
        )
    held_out = [doc for doc in scores.values() if doc["held_out"]]
    assert sum(doc["score"] for doc in held_out) > sum(
        doc["base_score"] for doc in held_out
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_model_matches_reference_on_edge_cases_for_other_orders(spark, order):
    rows = make_edge_case_documents()
    model = train_language_model(make_df(spark, rows), order, shard_bytes=20_000)
    reference = ReferenceModel([row["text"] for row in rows], order)
    eval_rows = rows + make_document_rows([prose(7), "unseen words"])
    scores = [row.score for row in model.score(make_df(spark, eval_rows)).collect()]
    assert scores == pytest.approx(
        [reference.score(row["text"]) for row in eval_rows], rel=1e-9
    )


def test_reference_model_probabilities_sum_to_one():
    texts = [prose(seed) for seed in range(20)]
    reference = ReferenceModel(texts, 3)
    vocab = {token for text in texts for token in tokenize(text)} | {"unseen"}
    for context in [(START, START), tuple(tokenize(texts[0])[:2]), ("unseen", "ba")]:
        assert sum(
            reference.probability((*context, token)) for token in vocab
        ) == pytest.approx(1)


def test_estimate_discounts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([5, 0, 0, 0])
        == estimate_discounts([10, 1, 90, 1])
        == (0.5, 1.0, 1.5)
    )


def test_handles_empty_input(spark):
    model = train_language_model(make_df(spark, []))
    assert model.score(make_df(spark, [])).isEmpty()
    assert tuple(model.score(make_df(spark, make_document_rows(["a b"]))).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_sharded_lookup_finds_only_stored_keys(tmp_path):
    rng = np.random.default_rng(0)
    table = HashArrays(str(tmp_path), shards=7, fields=2)
    keys, missing_keys = rng.integers(2**64, size=(2, 20_000), dtype=np.uint64)
    keys = keys[table.shard_of(keys) != 3]
    values = rng.integers(40, size=(2, len(keys)), dtype=np.uint64)
    for shard in range(table.shards):
        table.write(
            shard,
            keys[table.shard_of(keys) == shard],
            values[:, table.shard_of(keys) == shard],
        )
    indices, actual_values = ShardedLookup(table).find(keys)
    assert (actual_values == values).all() and len(set(indices)) == len(keys)
    assert (ShardedLookup(table).find(missing_keys)[0] == -1).all()
    assert not table.mapped(0)["tails"].flags.owndata
