"""Tests for secret detection and redaction. All credentials in this file are fake."""

import re
from hashlib import sha256

import pytest

from tests.llm.samples import (
    make_edge_case_documents,
    collect_by_id,
    make_document_rows,
    make_df,
)
from tickerflow.llm import queries
from tickerflow.llm.secret_scan import find_secrets, redact_secrets, scan_secrets

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def test_pattern_spans_match_reference(spark, corpus):
    rows, input_dir = corpus(
        f"\U0001f600 TOKEN = '{'0a' * 12}' {ACCESS_KEY} {ACCESS_KEY[:-1]} {'f' * 23}",
        "token=short secret:token=abcdef ſecret=abcdefg toKen=abcdefg",
    )
    results_by_id = collect_by_id(queries.secret_spans(spark, input_dir))
    for row in rows:
        spans, actual = (
            find_pattern_spans(row["text"] or ""),
            results_by_id[row["doc_id"]],
        )
        assert actual["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert actual["spans"] == ",".join(spans)
        assert all(
            actual[f"n_{kind}"] == sum(kind in span for span in spans)
            for kind in ("assign", "access", "hex")
        )


@pytest.mark.parametrize(
    "text, literals",
    [
        ('db_pwd = "c0rrect h0rse!"', [("literal", "c0rrect h0rse!")]),
        ('{"privateKey": "Zq8#k2!mPw"}', [("literal", "Zq8#k2!mPw")]),
        ("config['passphrase'] = 'Zq8#k2'", [("literal", "Zq8#k2")]),
        ("signing_key: str = 'Zq8#k2!m'", [("literal", "Zq8#k2!m")]),
        ("credentials:\n  access-key: Zq8k2mPw7\n", [("literal", "Zq8k2mPw7")]),
        ("<password>Zq8#k2!m</password>", [("literal", "Zq8#k2!m")]),
        ('#define WIFI_PWD "Zq8#k2!m"', [("literal", "Zq8#k2!m")]),
        ('pwd = """Zq8#\nk2!m"""', [("literal", "Zq8#\nk2!m")]),
        ('a = "Zq8#k2!m"\nb = a\nlogin(pwd=b)', [("propagated", "Zq8#k2!m")]),
        (
            'head := "Zq8#"\npwd := head + "k2!m"',
            [("propagated", "Zq8#"), ("literal", "k2!m")],
        ),
        ("SEED=Zq8k2mPw7\nexport DB_PWD=${SEED}", [("propagated", "Zq8k2mPw7")]),
        ('a = "Zq8#k2!m"\na = read()\npwd = a', []),
        ('pwd = os.getenv("DB_PWD_1")', []),
        ('pwd = "${FROM_VAULT_1}"', []),
        ('pwd = "changeme"', []),
        ('pwd_file = "/run/Db_1.txt"', []),
        ('public_key = "Zq8#k2!mPw7Lr4$tYx"', []),
        ('title = "Zq8#k2!m"; if pwd == "Zq8#k2!m"', []),
        ("The key: patience. Credentials: please bring them along.", []),
    ],
)
def test_literals_are_scored_by_assignment_target_names(text, literals):
    assert [
        (finding.kind, text[finding.start : finding.end])
        for finding in find_secrets(text)
    ] == literals


@pytest.mark.parametrize("line", ["a=", 'a = a + a + "x"\n', 'pwd="', "k: `", "x=( "])
def test_scan_terminates_on_adversarial_input(line):
    assert isinstance(find_secrets(line * 20_000), list)


def test_redaction_changes_only_secrets(spark):
    clean_rows = make_edge_case_documents()
    secret_rows = make_document_rows(
        [f'a = "Zq8#k2!m"\npwd = a\ntoken: {"0a" * 12} and {ACCESS_KEY}.'], 900
    )
    documents_df = make_df(spark, clean_rows + secret_rows)
    redacted_df = redact_secrets(documents_df)
    assert redacted_df.columns == documents_df.columns
    expected = 'a = "[REDACTED]"\npwd = a\ntoken: [REDACTED] and [REDACTED].'
    assert redacted_df.select(
        *clean_rows[0]
    ).toArrow().to_pylist() == clean_rows + make_document_rows([expected], 900)
    assert [row.findings for row in scan_secrets(redacted_df).collect()] == [[]] * (
        len(clean_rows) + 1
    )
    assert (
        redact_secrets(make_df(spark, [])).isEmpty()
        and scan_secrets(make_df(spark, [])).isEmpty()
    )
