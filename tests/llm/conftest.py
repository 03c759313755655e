"""Corpus fixture that combines the shared documents with edge cases."""

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    write_input_table,
    read_table_rows,
)


@pytest.fixture
def corpus(data_dir, tmp_path):
    """Provide a factory that writes shared, edge-case and extra documents and returns the rows and directory."""

    def make_corpus(*extra_texts):
        rows = read_table_rows(data_dir, "documents") + make_document_rows(
            [*EDGE_CASE_TEXTS, *extra_texts], 10_000
        )
        return rows, write_input_table(tmp_path, "documents", rows)

    return make_corpus
