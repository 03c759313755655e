"""License detection with a positional inverted index of rare words, using only DataFrame operations.

Each template is indexed by its words with the highest inverse document frequency (IDF), along with their positions.
When a text contains an indexed word, its postings give candidate templates and start offsets. The template's other
words are matched against the text at the same relative positions, and its required phrases are then verified.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.binding import bind, pushdown_barrier
from tickerflow.llm.license_templates import NAMING_PHRASES, NOTICES, Template
from tickerflow.llm.text import ascii_lower, split_words

# Word delimiter for lowercased text: any run of non-alphanumeric ASCII characters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# How many of a notice's rarest words are indexed, and how far a word may be from its expected position.
_NUM_ANCHORS = 4
_MAX_DRIFT = 2

# Score for a text that mentions a license by name but contains none of its notices.
_NAMING_SCORE = 0.5

_TEMPLATES_SCHEMA = "array<struct<label: string, is_name: boolean, words: array<string>, weights: array<double>, keys: array<string>>>"
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, position: int>>>"


def scan_licenses(
    documents: DataFrame,
    names: Mapping[str, str] = NAMING_PHRASES,
    notices: Sequence[Template] = NOTICES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Scan each row's full text and return ``doc_id``, ``n_words`` and license ``matches`` sorted by start offset.

    Each match has a ``start`` (zero-based word offset), ``label``, ``is_name`` and ``score``. A license name matches
    wherever its words appear consecutively. A notice must contain all its required phrases and reach a weighted word
    coverage of ``min_coverage``; that coverage is its score. Weights come from document frequencies over the whole
    table, which are collected for template words only. The texts are never shuffled.

    Null or empty texts have no words and no matches. Null and duplicate ids pass through, duplicate rows all count
    toward the frequencies, and empty input returns an empty result.
    """
    templates = [
        _parse_template(label, "{{" + phrase + "}}", True)
        for phrase, label in names.items()
    ]
    templates += [_parse_template(*notice, False) for notice in notices]
    words = split_words(ascii_lower(F.col("text")), SEPARATOR)
    idf = _compute_idf(documents.select(words.alias("words")), templates)
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        idfs = [idf[word] for word in template["words"]]
        template["weights"] = [weight / sum(idfs) for weight in idfs]
        for position in sorted(range(len(idfs)), key=idfs.__getitem__)[
            -1 if template["is_name"] else -_NUM_ANCHORS :
        ]:
            postings[template["words"][position]].append(
                {"template": template_id, "position": position}
            )

    def scan(words: Column) -> Column:
        template_array = _nested_literal(templates, _TEMPLATES_SCHEMA)
        scored = F.transform(
            _find_candidates(words, postings),
            lambda c: _match_template(words, template_array[c["template"]], c["start"]),
        )
        matches = F.filter(
            scored, lambda match: match["is_name"] | (match["score"] >= min_coverage)
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.sort_array(matches).alias("matches"),
        )

    return documents.select(
        "doc_id", pushdown_barrier(bind(words, scan)).alias("scan")
    ).select("doc_id", "scan.*")


def _parse_template(label: str, text: str, is_name: bool) -> dict:
    def tokenize(phrase: str) -> list[str]:
        return [
            word
            for word in re.split(SEPARATOR, phrase.encode().lower().decode())
            if word
        ]

    if not tokenize(text):
        raise ValueError(f"a template of {label} has no words")
    required_phrases = [
        f" {' '.join(tokenize(phrase))} "
        for phrase in re.findall(r"\{\{(.*?)\}\}", text)
    ]
    return {
        "label": label,
        "is_name": is_name,
        "words": tokenize(text),
        "keys": required_phrases,
    }


def _compute_idf(tokenized: DataFrame, templates: list[dict]) -> dict[str, float]:
    """Compute the smoothed IDF of each template word. Templates also count as documents."""
    doc_freqs = Counter(
        word for template in templates for word in {"", *template["words"]}
    )
    vocabulary = _nested_literal(sorted(doc_freqs), "array<string>")
    # Append an empty-string sentinel to every text, so its count is the total number of documents.
    doc_words = tokenized.select(
        F.explode(F.array_append(F.array_intersect("words", vocabulary), "")).alias(
            "word"
        )
    )
    doc_freqs.update(dict(doc_words.groupBy("word").count().collect()))
    return {
        word: math.log(1 + doc_freqs[""] / count) for word, count in doc_freqs.items()
    }


def _find_candidates(words: Column, postings: Mapping[str, list[dict]]) -> Column:
    """Look up a text's words in the index and return the distinct (template, start) candidates."""
    index = _nested_literal(postings, _POSTINGS_SCHEMA)
    anchor_offsets = F.array_compact(
        F.transform(words, lambda word, offset: F.when(word.isin(*postings), offset))
    )

    def get_candidates_at(offset: Column) -> Column:
        def to_candidate(posting: Column) -> Column:
            return F.struct(
                posting["template"].alias("template"),
                (offset - posting["position"]).alias("start"),
            )

        return F.transform(index[words[offset]], to_candidate)

    def deduplicate_sorted(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda candidate, i: ~candidate.eqNullSafe(F.get(candidates, i - 1)),
        )

    return bind(
        F.sort_array(F.flatten(F.transform(anchor_offsets, get_candidates_at))),
        deduplicate_sorted,
    )


def _match_template(words: Column, template: Column, start: Column) -> Column:
    """Score a template at offset ``start`` and return the match, or null if a required phrase is missing."""
    drift = F.when(template["is_name"], 0).otherwise(_MAX_DRIFT)

    def slice_with_drift(offset: Column, length: Column) -> Column:
        begin = F.greatest(offset - drift, F.lit(0))
        return F.slice(
            words, begin + 1, F.greatest(offset + length + drift - begin, F.lit(0))
        )

    def score_word(word: Column, pos: Column) -> Column:
        return (
            F.array_contains(slice_with_drift(start + pos, F.lit(1)), word).cast("int")
            * template["weights"][pos]
        )

    weights = F.transform(template["words"], score_word)
    coverage = F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)
    passage = F.concat_ws(
        " ", F.lit(""), slice_with_drift(start, F.size(template["words"])), F.lit("")
    )
    match = F.struct(
        F.greatest(start, F.lit(0)).cast("long").alias("start"),
        template["label"].alias("label"),
        template["is_name"].alias("is_name"),
        F.when(template["is_name"], _NAMING_SCORE)
        .otherwise(F.round(coverage, 6))
        .alias("score"),
    )
    return F.when(
        F.forall(template["keys"], lambda phrase: passage.contains(phrase)), match
    )


def _nested_literal(value, schema: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)
