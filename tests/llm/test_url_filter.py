import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    PAGES_SCHEMA,
    collect_by_id,
    write_input_table,
    make_df,
    lower,
    read_table_rows,
)
from tickerflow.llm import queries
from tickerflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobRule,
    SiteRule,
    canonical_url,
    filter_urls,
    split_url,
)
from tickerflow.llm.wildcards import GlobAutomaton

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**/": ".*/",
    "[a-b]": "[ab]",
    "[!a]": "[^a/]",
}
GLOB_TO_REGEX |= {"{ab,}": "(?:ab|)", r"\*": r"\*", "a" * 70: "a{70}"}

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://example.net",
    "http://net/",
    "HTTP://WWW.Example.NET/en/x?y",
    "http://badexample.net/en/",
    "http://example.net/EN/",
    "http://example.com/a.net/",
    "http://example.com?next=http://a.net/",
    "http://example.net:80/de/",
    "http://É.org/fr/#x",
    "http://a.planet/\n",
    "://example.com/de/" + "x" * 20_000,
]


def test_site_rules_match_brute_force_search(spark, data_dir, tmp_path):
    pages = read_table_rows(data_dir, "pages") + [
        {"page_id": -n, "url": url} for n, url in enumerate(EDGE_CASE_URLS, 1)
    ]
    results_by_id = collect_by_id(
        queries.url_verdicts(
            spark, write_input_table(tmp_path, "pages", pages, PAGES_SCHEMA)
        ),
        "page_id",
    )
    for page in pages:
        host, slash, rest = re.split("[?#]", (page["url"] or "").partition("://")[2])[
            0
        ].partition("/")
        host, path, actual = lower(host), slash + rest, results_by_id[page["page_id"]]
        matching_rules = [
            r
            for r in queries.SITE_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        assert (actual["host"], actual["path"], actual["rule"]) == (
            host,
            path,
            rule and rule.name,
        )
        assert actual["verdict"] == (
            rule.verdict if rule else BLOCK if actual["glob"] else ALLOW
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=4), max_size=30),
    st.lists(
        st.lists(st.sampled_from(["a", "b", "/", "*", "a" * 70]), max_size=5).map(
            "".join
        ),
        max_size=20,
    ),
)
def test_glob_automaton_matches_regex_reference(globs, texts):
    patterns = ["".join(GLOB_TO_REGEX[token] for token in glob) for glob in globs]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if re.fullmatch(pattern, text)), -1
        )
        for text in texts
    ]
    automaton = GlobAutomaton(["".join(glob) for glob in globs])
    assert (
        automaton.first_matches([text.encode() for text in texts]).tolist() == expected
    )


def test_url_canonicalization():
    assert (
        canonical_url(*split_url(b"http://me@A.test.:80//x/../%4Cogin/./?a"))
        == b"a.test/login/"
    )
    assert canonical_url(*split_url(b"http://a.test")) == b"a.test/"


def test_glob_rules_apply_when_no_site_rule_matches(spark):
    expected_verdicts = {
        "http://big-casino.test/": BLOCK,
        "http://big-casino.test/history/rome": ALLOW,
        "http://roads.test/casino-night": ALLOW,
        "http://a.test:8080/x/../%6Cogin": BLOCK,
        None: ALLOW,
    }
    pages_df = make_df(
        spark, [{"url": url} for url in expected_verdicts] * 2, PAGES_SCHEMA
    )
    verdicts_df = filter_urls(
        pages_df, [SiteRule(ALLOW, "big-casino.test", "/history/")]
    )
    assert [row.verdict for row in verdicts_df.collect()] == list(
        expected_verdicts.values()
    ) * 2
    assert filter_urls(make_df(spark, [], PAGES_SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        filter_urls(pages_df, globs=[GlobRule("maybe", "**")])
