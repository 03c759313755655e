import re

from tests.llm.samples import (
    make_edge_case_documents,
    collect_by_id,
    make_document_rows,
    make_df,
    lower,
    prose,
)
from tickerflow.llm import queries
from tickerflow.llm.license_templates import NAMING_PHRASES, NOTICES
from tickerflow.llm.licenses import scan_licenses


def test_license_names_match_brute_force_search(spark, corpus):
    near_misses = "license mit", "by cc", "mit licenseé"
    rows, corpus_dir = corpus(
        "CC-BY cc cc by; MIT_License",
        "é mit license",
        "apache\nLICENSE " * 3000,
        *near_misses,
    )
    results = collect_by_id(queries.license_labels(spark, corpus_dir))
    for row in rows:
        words, actual = (
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(row["text"])),
            results[row["doc_id"]],
        )
        matches = [
            (start, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in NAMING_PHRASES.items()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        assert (actual["n_words"], actual["n_base"]) == (len(words), len(matches))
        assert actual["base_labels"] == ",".join(sorted(labels)) and labels <= set(
            actual["labels"].split(",")
        )
        assert (actual["first_word"], actual["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert bool(labels) == bool(actual["labels"]) == (0 < actual["score"] <= 1)


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    texts = [
        f"{prose(n)}\n{notice.text}\n{prose(-n)}" for n, notice in enumerate(NOTICES)
    ]
    prefix = "Redistribution and use in source and in binary forms, with or without changes, are {}permitted "
    suffix = "provided that the following conditions are met"
    texts += [
        prefix.format("") + suffix,
        prefix.format("never ") + suffix,
        "the Mozilla Public License",
    ]
    matches_per_doc = [
        row.matches
        for row in scan_licenses(make_df(spark, make_document_rows(texts))).collect()
    ]
    for notice, matches in zip(NOTICES, matches_per_doc):
        assert (120, notice.label, False, 1.0) in matches
    (fuzzy_match,), negated_matches, mention_matches = matches_per_doc[-3:]
    assert fuzzy_match.label == "bsd" and 0.8 < fuzzy_match.score < 1
    assert negated_matches == mention_matches == []


def test_edge_case_rows_pass_through(spark):
    rows = make_edge_case_documents()
    scanned = scan_licenses(make_df(spark, rows)).collect()
    assert [(row.doc_id, row.matches) for row in scanned] == [
        (row["doc_id"], []) for row in rows
    ]
    assert scan_licenses(make_df(spark, [])).isEmpty()
