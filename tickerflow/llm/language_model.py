"""Text scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts without pruning. Each order is stored as sorted hash arrays that the
scoring tasks memory-map, so scoring needs no shuffle. A text is tokenised into its words, with A-Z lowercased, followed
by one end token. Start tokens pad the context of the first words and are never predicted.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    map_texts,
    slice_text_batches,
    sanitize_text,
)
from tickerflow.llm.hash_arrays import HashArrays, ShardedLookup
from tickerflow.llm.hashing import HashedWords, hash_sequences, hash_words
from tickerflow.llm.ngram_counts import BLOCKS_SCHEMA, Counts, sum_shards
from tickerflow.session import scoped_settings
from tickerflow.sources.folders import Folder
from tickerflow.sources.workspace import new_scratch_path

# Special token ids. Word ids start at _FIRST_WORD.
_START, _END, _UNKNOWN, _FIRST_WORD = range(4)

# Number of most frequent words per vocabulary shard that get the smallest ids, so that n-grams compress well.
_COMMON_WORDS = 2048

# Each n-gram stores a count; below the highest order, this is the continuation count (distinct preceding tokens).
# Its context fields hold the total count of the n-grams that extend it, and how many have counts 1, 2, and 3 or more.
_CONTEXT_FIELDS = 4

# Discounts for counts 1, 2, and 3 or more, used when they cannot be estimated from the counts of counts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Additive smoothing pseudocount for the unigram baseline.
_BASELINE_PRIOR = 0.5

_TEXT_BATCH_BYTES = 4 * 1024 * 1024
_STATS_SCHEMA = "place long, value long"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: stored word counts, n-gram tables from unigrams up, and summary statistics."""

    vocabulary: HashArrays
    tables: tuple[HashArrays, ...]
    discounts: tuple[tuple[float, float, float], ...]
    empty_context: tuple[int, int, int, int]
    texts: int
    tokens: int
    distinct_tokens: int

    def score(
        self, documents_df: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``keep`` plus ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the whole text under this model, and ``base_score`` is the same under a
        unigram model with additive smoothing. Null or empty text is scored as just the end token, and all unknown words
        map to one token. Null and duplicate ids pass through, and empty input gives an empty result.
        """
        fields_ddl = "n_tokens long, n_known long, base_score double, score double, perplexity double"
        return map_texts(
            documents_df, keep, "text", fields_ddl, lambda: _Scorer(self).score
        )


def train_language_model(
    documents_df: DataFrame, order: int = 3, shard_bytes: int = 5_000_000
) -> LanguageModel:
    """Train a model, writing its n-gram counts to shared storage with about one shard per ``shard_bytes`` of text.

    Null and empty texts count as an end token, and rows are not deduplicated. Empty input gives a model whose
    vocabulary contains only the unknown token.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents_df.sparkSession
    text_count, total_bytes = documents_df.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    shard_count = max(math.ceil((text_count + (total_bytes or 0)) / shard_bytes), 1)
    texts_df = documents_df.select(sanitize_text("text"))

    def create_table(label: str, shard_count: int, field_count: int) -> HashArrays:
        return HashArrays(
            Folder(spark, new_scratch_path(spark, label)).uri, shard_count, field_count
        )

    # The vocabulary needs fewer shards: a batch of text has several times fewer distinct words than tokens.
    vocabulary = create_table("words", math.ceil(shard_count / 4), 2)
    tables = [
        create_table(f"{n}-grams", shard_count, 1 + _CONTEXT_FIELDS * (n < order))
        for n in range(1, order + 1)
    ]
    with scoped_settings(spark, SHUFFLE_CLEANUP_CONF):
        total_words, distinct_words = _count_words(texts_df, vocabulary)
        vocabulary.distribute(spark)
        empty_context = _count_ngrams(texts_df, vocabulary, tables)
    for table in tables:
        table.distribute(spark)
    discounts = tuple(
        estimate_discounts(_counts_of_counts(spark, table)) for table in tables
    )
    total_tokens = total_words + text_count
    distinct_tokens = distinct_words + (text_count > 0)
    return LanguageModel(
        vocabulary,
        tuple(tables),
        discounts,
        empty_context,
        text_count,
        total_tokens,
        distinct_tokens,
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, float, float]:
    """Estimate the discounts for counts 1, 2, and 3 or more from the numbers of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _count_words(texts_df: DataFrame, vocabulary: HashArrays) -> tuple[int, ...]:
    """Write all word counts and the ids of common words, and return the total and distinct word counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _TEXT_BATCH_BYTES):
            words = hash_words(batch.columns[0])
            yield Counts(
                words.hashes[None], np.bincount(words.positions).astype(np.uint64)[None]
            ).blocks(vocabulary)

    def write_shard(
        shard: int, keys: np.ndarray, counts: Counts
    ) -> Iterator[pa.RecordBatch]:
        word_counts = counts.values[0]
        ids = np.zeros(len(keys), np.uint64)
        most_common = word_counts.argsort(kind="stable")[::-1][:_COMMON_WORDS]
        ids[most_common] = (
            _FIRST_WORD + np.arange(len(most_common)) * vocabulary.shards + shard
        )
        vocabulary.write(shard, keys, np.stack([word_counts, ids]))
        yield _make_stats_batch([word_counts.sum(), len(word_counts)])

    return _sum_stats(
        sum_shards(
            texts_df.mapInArrow(count_partition, BLOCKS_SCHEMA),
            vocabulary.shards,
            1,
            1,
            write_shard,
            _STATS_SCHEMA,
        )
    )


def _count_ngrams(
    texts_df: DataFrame, vocabulary: HashArrays, tables: Sequence[HashArrays]
) -> tuple[int, ...]:
    """Write the n-gram tables, deriving each lower order from the one above, and return the empty context's counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_lookup = ShardedLookup(vocabulary)
        for batch in slice_text_batches(batches, _TEXT_BATCH_BYTES):
            words = hash_words(batch.columns[0])
            ids, target_positions = _token_ids(
                words, _lookup_words(words, vocabulary_lookup)[0], len(tables)
            )
            ngrams = np.stack(
                [ids[target_positions - lag] for lag in reversed(range(len(tables)))]
            )
            yield Counts(ngrams, np.ones((1, len(target_positions)), np.uint64)).blocks(
                tables[-1]
            )

    def write_shard(
        shard: int, keys: np.ndarray, counts: Counts
    ) -> Iterable[pa.RecordBatch]:
        *lower_tables, current_table = tables[: len(counts.words)]
        current_table.write(shard, keys, counts.values)
        return (
            _derive_lower_order_counts(lower_tables[-1], counts)
            if lower_tables
            else [_make_stats_batch(_to_context_counts(counts.values[0]).sum(axis=1))]
        )

    counts_df = texts_df.mapInArrow(count_partition, BLOCKS_SCHEMA)
    for order, table in reversed(list(enumerate(tables, 1))):
        counts_df = sum_shards(
            counts_df,
            table.shards,
            order,
            table.fields,
            write_shard,
            BLOCKS_SCHEMA if order > 1 else _STATS_SCHEMA,
        )
    return _sum_stats(counts_df)


def _derive_lower_order_counts(
    lower_table: HashArrays, counts: Counts
) -> Iterator[pa.RecordBatch]:
    """For each distinct n-gram, emit a continuation count of one for its suffix and context counts for its prefix."""
    # N-grams made up of start tokens are only contexts and have no count.
    has_count = counts.values[0] > 0
    ngrams = counts.words.compress(has_count, axis=1)
    ngram_counts = counts.values[0, has_count]
    values = np.zeros((1 + _CONTEXT_FIELDS, len(ngram_counts)), np.uint64)
    values[0] = 1
    yield Counts(ngrams[1:], values).blocks(lower_table)
    values[0], values[1:] = 0, _to_context_counts(ngram_counts)
    yield Counts(ngrams[:-1], values).blocks(lower_table)


def _to_context_counts(counts: np.ndarray) -> np.ndarray:
    return np.stack([counts, counts == 1, counts == 2, counts >= 3])


def _counts_of_counts(spark: SparkSession, table: HashArrays) -> tuple[int, ...]:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            arrays = table.mapped(shard)
            entries_per_code = np.bincount(arrays["codes"])
            yield _make_stats_batch(
                [
                    entries_per_code[arrays["values"][0] == count].sum()
                    for count in (1, 2, 3, 4)
                ]
            )

    return _sum_stats(
        spark.range(table.shards).mapInArrow(count_partition, _STATS_SCHEMA)
    )


def _make_stats_batch(values: Sequence[int]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "place": np.arange(len(values)),
            "value": np.array([int(value) for value in values]),
        }
    )


def _sum_stats(stats_df: DataFrame) -> tuple[int, ...]:
    return tuple(
        total for _, total in sorted(stats_df.groupBy("place").sum("value").collect())
    )


def _lookup_words(
    words: HashedWords, vocabulary: ShardedLookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token id and training count of each distinct word."""
    entry_ids, (counts, common_ids) = vocabulary.find(hash_sequences([words.hashes]))
    rare_ids = np.where(
        entry_ids < 0,
        _UNKNOWN,
        _FIRST_WORD + _COMMON_WORDS * vocabulary.table.shards + entry_ids,
    )
    return np.where(common_ids > 0, common_ids.astype(np.int64), rare_ids), counts


def _token_ids(
    words: HashedWords, word_ids: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with start and end tokens around each text, and the positions to predict."""
    token_counts = words.per_text + 1
    target_positions = np.arange(token_counts.sum()) + np.repeat(
        np.arange(1, len(token_counts) + 1) * (order - 1), token_counts
    )
    ids = np.full(target_positions[-1] + 1, _START, np.uint64)
    ids[target_positions] = np.insert(
        word_ids[words.positions], words.per_text.cumsum(), _END
    )
    return ids, target_positions


class _Scorer:
    """Per-task scorer backed by the model's memory-mapped tables."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._vocabulary = ShardedLookup(model.vocabulary)
        self._tables = [ShardedLookup(table) for table in model.tables]

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Compute the columns that ``LanguageModel.score`` adds."""
        model, words = self._model, hash_words(texts)
        word_ids, word_counts = _lookup_words(words, self._vocabulary)
        counts = np.insert(
            word_counts[words.positions], words.per_text.cumsum(), model.texts
        )
        baseline = (counts + _BASELINE_PRIOR) / (
            model.tokens + _BASELINE_PRIOR * (model.distinct_tokens + 1)
        )
        probabilities = self._probabilities(
            *_token_ids(words, word_ids, len(self._tables))
        )
        n_tokens = words.per_text + 1
        per_token = (
            (counts > 0).astype(np.int64),
            np.log10(baseline),
            np.log10(probabilities),
        )
        n_known, base_score, score = (
            np.add.reduceat(values, n_tokens.cumsum() - n_tokens)
            for values in per_token
        )
        return [n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens)]

    def _probabilities(
        self, ids: np.ndarray, target_positions: np.ndarray
    ) -> np.ndarray:
        """Compute token probabilities by interpolating from the uniform distribution up to the highest order.

        An n-gram's context is the (n-1)-gram that ends at the previous token.
        """
        model = self._model
        probabilities = np.full(len(target_positions), 1 / (model.distinct_tokens + 1))
        contexts = np.array(model.empty_context, float)[:, None]
        context_indices = np.zeros(len(target_positions), np.int64)
        for order, (table, discounts) in enumerate(
            zip(self._tables, model.discounts), 1
        ):
            keys = hash_sequences(
                ids[n : len(ids) - order + 1 + n] for n in range(order)
            )
            keys = pa.array(keys).dictionary_encode()
            entries = table.find(keys.dictionary.to_numpy())[1]
            entry_indices = keys.indices.to_numpy()
            discounted = (
                entries[0]
                - np.array([0, *discounts])[np.minimum(entries[0], 3).astype(np.int64)]
            )
            total = contexts[0][context_indices]
            backoff_mass = (np.array(discounts) @ contexts[1:])[context_indices]
            mass = (
                discounted[entry_indices[target_positions - order + 1]]
                + backoff_mass * probabilities
            )
            np.divide(mass, total, out=probabilities, where=total > 0)
            contexts = entries[1:]
            context_indices = entry_indices[target_positions - order]
        return probabilities
