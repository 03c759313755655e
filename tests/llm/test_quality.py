from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    make_edge_case_documents,
    collect_by_id,
    make_document_rows,
    make_df,
    prose,
    read_table_rows,
    split_text,
)
from tickerflow.llm import queries
from tickerflow.llm.covariance import RobustCovariance, chi_square_quantile
from tickerflow.llm.quality import COUNT_COLUMNS, assess_quality, filter_by_quality


def reference_counts(text):
    words = split_text(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_text(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_and_verdicts_match_labels(spark, corpus, data_dir):
    rows, input_dir = corpus("a a a a", "a b c a b c d", "x\n \nx\n \nx\r\n", "a b c")
    verdicts = collect_by_id(queries.quality_verdicts(spark, input_dir))
    assert len(verdicts) == len(rows)
    for row in rows:
        verdict, counts = verdicts[row["doc_id"]], reference_counts(row["text"])
        assert tuple(verdict[name] for name in COUNT_COLUMNS) == counts
        assert verdict["base_failed"] == (
            counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        )
        assert verdict["kept"] is not None and not (
            verdict["base_failed"] and verdict["kept"]
        )
    eligible_labels = [
        label
        for label in read_table_rows(data_dir, "labels")
        if not verdicts[label["doc_id"]]["base_failed"]
    ]
    assert {label["quality"] for label in eligible_labels} == {0, 1}
    assert all(
        verdicts[label["doc_id"]]["kept"] == label["quality"]
        for label in eligible_labels
    )


def test_covariance_fit_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(1)
    true_covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, -3], true_covariance, 3000),
            rng.normal([8, -6], 0.3, (1000, 2)),
        ]
    )
    points_df = spark.createDataFrame(
        [("only", *point) for point in points.tolist()],
        "cohort string, x double, y double",
    )
    estimator = RobustCovariance({"x": 0.01, "y": 0.01})
    fits_df = estimator.fit(points_df)
    fit = fits_df.first()
    centre = np.array([fit.centre_0, fit.centre_1])
    scatter = np.array(
        [[fit.scatter_0_0, fit.scatter_1_0], [fit.scatter_1_0, fit.scatter_1_1]]
    )
    assert centre == pytest.approx([5, -3], abs=0.1)
    assert scatter[0, 1] / np.sqrt(scatter[0, 0] * scatter[1, 1]) == pytest.approx(
        0.9, abs=0.03
    )
    scored_points = np.array(
        points_df.join(fits_df, "cohort")
        .select("x", "y", estimator.squared_distance())
        .collect()
    )
    offsets = scored_points[:, :2] - centre
    assert scored_points[:, 2] == pytest.approx(
        (offsets @ np.linalg.inv(scatter) * offsets).sum(axis=1)
    )
    assert (scored_points[:, 2] > chi_square_quantile(1 - 1e-6, 2)).sum() == 1000


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 4) == pytest.approx(11.1433, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-3)


def test_outliers_are_filtered_per_cohort(spark):
    def make_tabular_text(seed):
        return prose(seed).replace(" ", "| ")

    rows = make_edge_case_documents() + make_document_rows(
        map(prose, range(300, 600)), 300
    )
    rows += make_document_rows(
        map(make_tabular_text, range(600, 700)), 600, source="tables"
    )
    outliers = make_document_rows([make_tabular_text(700)], 700) + [
        row | {"text": make_tabular_text(701)} for row in (rows[7], rows[20])
    ]
    documents_df = make_df(spark, rows + outliers)
    filtered_df = filter_by_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    expected = [
        (row["doc_id"], row["text"])
        for row in rows
        if len(split_text(row["text"])) >= 50
    ]
    assert Counter(
        map(tuple, filtered_df.select("doc_id", "text").collect())
    ) == Counter(expected)


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_assess_quality_handles_no_eligible_documents(spark, texts):
    verdicts = assess_quality(make_df(spark, make_document_rows(texts))).collect()
    assert [(row.base_failed, row.kept, row.distance) for row in verdicts] == [
        (True, False, None)
    ] * len(texts)
