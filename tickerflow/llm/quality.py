"""Quality filtering: reject documents whose text statistics are outliers within their language and source cohort."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.binding import bind, pushdown_barrier
from tickerflow.llm.covariance import RobustCovariance, chi_square_quantile
from tickerflow.llm.frames import group_key, split_by_id_bitmap, materialize
from tickerflow.llm.text import WORD, null_to_empty, split_words
from tickerflow.operators.joins import lookup_join

SYMBOL = r"[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3

# Feature name -> smallest difference in the transformed value that is meaningful for quality.
RESOLUTIONS = {
    "word_length": 0.07,
    "symbol_rate": 0.06,
    "duplicate_line_share": 0.2,
    "repeated_word_share": 0.2,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules, and the outlier rule's false positive rate on normally distributed data."""

    min_words: int = 50
    max_repeated_percent: int = 50
    false_alarm_rate: float = 1e-6
    cohort_columns: Sequence[str] = ("lang", "source")


def assess_quality(df: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` for each document.

    A document fails the base rules if it is too short or too repetitive. A minimum covariance determinant estimator
    is fitted per cohort on the rest, which are kept unless their Mahalanobis ``distance`` exceeds the threshold.

    Null or empty text has no words, fails the base rules and has a null distance. A null language or source is a
    regular cohort value. Each row is evaluated on its own full text, even if its id is null or duplicated, and
    duplicate rows all contribute to the fit. Empty input produces empty output.
    """
    return _compute_verdicts(df, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def filter_by_quality(df: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, with all input columns."""
    rejected_df = materialize(
        _compute_verdicts(df, rules)
        .filter("NOT kept")
        .select("doc_id", "content")
        .distinct(),
        "rejected",
    )
    candidates_df, accepted_df = split_by_id_bitmap(df, rejected_df)
    rejected_keys_df = rejected_df.toDF("id", "content").hint("merge")
    join_condition = df["doc_id"].eqNullSafe(rejected_keys_df["id"]) & (
        _content_key(df, rules) == rejected_keys_df["content"]
    )
    return accepted_df.union(
        candidates_df.join(rejected_keys_df, join_condition, "left_anti")
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` for a text, plus ``n_lines``, the number of non-blank lines."""
    text = null_to_empty(text)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return bind(
        split_words(text),
        lambda words: bind(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting by hash makes duplicates adjacent."""
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(*(words[start + n] for n in range(_WINDOW_WORDS))),
    )

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                F.get(ngrams, index - 1)["hash"], F.get(ngrams, index + 1)["hash"]
            )

        duplicate_starts = F.filter(ngrams, is_duplicate)["start"]
        positions = F.transform(
            duplicate_starts,
            lambda start: F.array(*(start + n for n in range(_WINDOW_WORDS))),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates, bind(F.sort_array(ngrams), count_covered_words)
        ).otherwise(0)

    return bind(hashes, count_from_hashes)


def _features() -> dict[str, Column]:
    """Build feature columns using the standard variance-stabilizing transforms for sizes, rates and proportions."""
    return {
        "word_length": F.log(F.try_divide("word_chars", "n_words")),
        "symbol_rate": F.sqrt(F.try_divide("n_symbols", "n_words")),
        "duplicate_line_share": F.asin(F.sqrt(F.try_divide("n_dup_lines", "n_lines"))),
        "repeated_word_share": F.asin(
            F.sqrt(F.try_divide("n_repeat_words", "n_words"))
        ),
    }


def _content_key(df: DataFrame, rules: QualityRules) -> Column:
    """Hash the text and cohort columns to distinguish rows with duplicate or null ids."""
    return F.xxhash64(
        df["text"], group_key(*(df[name] for name in rules.cohort_columns))
    )


def _compute_verdicts(df: DataFrame, rules: QualityRules) -> DataFrame:
    counts_df = df.select(
        "doc_id",
        _content_key(df, rules).alias("content"),
        group_key(*rules.cohort_columns).alias("cohort"),
        pushdown_barrier(text_statistics(F.col("text"))).alias("counts"),
    )
    stats_df = materialize(
        counts_df.select("doc_id", "content", "cohort", "counts.*"), "text_statistics"
    )
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    features_df = stats_df.withColumns(
        {"base_failed": too_short | too_repetitive, **_features()}
    )

    estimator = RobustCovariance(RESOLUTIONS)
    fitted_df = lookup_join(
        features_df,
        estimator.fit(features_df.filter("NOT base_failed")),
        "cohort",
        "left",
    )
    max_distance = (
        chi_square_quantile(1 - rules.false_alarm_rate, len(RESOLUTIONS)) ** 0.5
    )
    scored_df = fitted_df.withColumn(
        "distance", F.when(~F.col("base_failed"), F.sqrt(estimator.squared_distance()))
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= max_distance)
    )
