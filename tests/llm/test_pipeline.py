from collections import Counter

import corpus_pipeline
from tests.llm.samples import (
    make_edge_case_documents,
    make_document_rows,
    write_input_table,
    make_df,
    prose,
)
from tickerflow.llm.frames import materialize


def test_each_stage_transforms_previous_stage_output(spark):
    # The credential is fake test data.
    injected_texts = [
        prose(300).replace(" ", " | "),
        prose(301) + " more",
        prose(302) + " api_key = madeUp123456",
    ]
    rows = (
        make_edge_case_documents()
        + make_document_rows(map(prose, [301, *range(303, 340)]), 303)
        + make_document_rows(injected_texts, 900)
    )
    documents_df = current_df = make_df(spark, rows)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == documents_df.dtypes
        current_df = materialize(stage(spark, current_df, ""), name)
        stage_outputs.append(current_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row.doc_id for row in output) for output in stage_outputs
    )

    assert set(filtered) == {row["doc_id"] for row in rows} - {0, 1, 2, 3, 4, 5, 900}
    assert deduplicated == redacted == Counter(set(filtered) - {901})
    assert [row.text for row in stage_outputs[2] if row.doc_id == 902] == [
        prose(302) + " api_key = [REDACTED]"
    ]
    assert (
        set(mixed) <= set(redacted) and mixed != redacted and max(mixed.values()) == 2
    )
    assert encoded == mixed and all(
        row.n_tokens == len(row.ids) > 0 for row in stage_outputs[4]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_input_table(tmp_path, "documents", []))
    assert result_df.columns == ["doc_id", "ids", "n_tokens"] and result_df.isEmpty()
