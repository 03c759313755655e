from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    make_edge_case_documents,
    make_document_rows,
    make_df,
    prose,
    read_table_rows,
    split_text,
)
from tickerflow.llm import queries
from tickerflow.llm.mixing import MixtureConfig, compute_leaf_quotas, mix_documents


def make_leaf_documents(**tokens_by_leaf):
    """Build ten-word documents totalling the given token count for each ``<lang>_<source>`` leaf."""
    rows = []
    for leaf, n_tokens in tokens_by_leaf.items():
        lang, source = leaf.split("_")
        rows += make_document_rows(
            [prose(n, 10) for n in range(n_tokens // 10)],
            len(rows),
            lang=lang,
            source=source,
        )
    return rows


@pytest.mark.parametrize(
    "second_source, quotas",
    [
        (1000, {"a": 50, "b": 150, "c": 200, "d": 400}),
        (50, {"a": 50, "b": 50, "c": 250, "d": 450}),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_parent_level(
    spark, second_source, quotas
):
    config = MixtureConfig(
        domains={"d": "books"}, weights={"source": {"e": 0}}, tokens=800
    )
    docs_df = make_df(
        spark,
        make_leaf_documents(
            en_a=50, en_b=second_source, de_c=250, en_d=1000, en_e=1000
        ),
    )
    assert (
        dict(compute_leaf_quotas(docs_df, config).select("source", "quota").collect())
        == quotas
    )


def test_each_leaf_samples_epochs_in_seeded_order_until_quota_is_met(spark):
    rows = make_document_rows(
        [prose(n, 5 + n % 40) for n in range(900)], source="large"
    )
    rows += make_document_rows(
        [prose(n, 5 + n % 40) for n in range(100)], 900, source="small"
    )
    docs_df = make_df(spark, rows)
    config = MixtureConfig(tokens=11_000, max_epochs=3, seed=5)
    expected = set()
    for source in ("large", "small"):
        source_df = docs_df.filter(F.col("source") == source)
        remaining_tokens = 5500
        for epoch in range(3):
            for row in source_df.orderBy(
                F.xxhash64(F.lit(5), F.lit(epoch), F.xxhash64("doc_id", "text"))
            ).collect():
                if remaining_tokens > 0:
                    expected.add((row.doc_id, epoch))
                    remaining_tokens -= len(split_text(row.text))
    assert sorted(
        mix_documents(docs_df.repartition(5), config)
        .select("doc_id", "epoch")
        .collect()
    ) == sorted(expected)
    assert (
        set(
            mix_documents(docs_df, replace(config, seed=6))
            .select("doc_id", "epoch")
            .collect()
        )
        != expected
    )


def test_oversized_budget_samples_all_rows_with_words_in_every_epoch(spark):
    rows = make_edge_case_documents()
    docs_df = make_df(spark, rows)
    sampled_df = mix_documents(
        docs_df, MixtureConfig(corpus_share=5, max_epochs=2), epoch_column=None
    )
    assert sampled_df.columns == docs_df.columns
    expected = [
        (row["doc_id"], row["text"], "extra") for row in rows if split_text(row["text"])
    ]
    assert Counter(
        map(tuple, sampled_df.select("doc_id", "text", "epoch").collect())
    ) == Counter(expected * 2)


def test_empty_input_returns_empty_result(spark):
    assert mix_documents(make_df(spark, []), MixtureConfig()).isEmpty()


@pytest.mark.parametrize(
    "options",
    [{"max_epochs": 0}, {"weights": {"lang": {"en": -1}}}, {"weights": {"host": {}}}],
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        MixtureConfig(**options)


def test_training_mixture_meets_token_budget(spark, data_dir):
    available = defaultdict(int)
    sampled = defaultdict(int)
    for row in read_table_rows(data_dir, "documents"):
        available[queries.TRAINING_RECIPE.domains.get(row["source"], "web")] += len(
            split_text(row["text"])
        )
    for row in queries.training_mixture(spark, data_dir).collect():
        sampled[row.domain] += row.n_tokens
    assert 0.8 <= sum(sampled.values()) / sum(available.values()) < 0.92
    assert all(sampled[domain] <= 2 * available[domain] for domain in available)
    assert (
        sampled["books"] > 1.4 * available["books"]
        and sampled["web"] < 0.8 * available["web"]
    )
