import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    PAGES_SCHEMA,
    collect_by_id,
    make_df,
    prose,
    read_table_rows,
)
from tickerflow.llm import queries
from tickerflow.llm.main_text import select_dense_lines, extract_main_text, main_text

FIRST, SECOND, REMARK = (" ".join(prose(seed, 60).split()) for seed in (1, 2, 3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd."
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
UNMARKED_COMMENT_HTML = (
    f'<div><div><a href="/me">Reader</a> wrote</div><p>{REMARK * 3}</p></div>'
)


def test_extracts_exact_article_text_from_shared_pages(spark, data_dir):
    results = collect_by_id(queries.page_texts(spark, data_dir), "page_id")
    for page in read_table_rows(data_dir, "pages"):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(results[page["page_id"]].values()) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


@pytest.mark.parametrize(
    "page",
    [
        f"<body><div>{MENU_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<div>All rights</div></div></body>",
        f"<body>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<div>All rights reserved</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>{MENU_HTML}<td>Imprint</table>",
        f'<div class="has-sidebar"><div>{ARTICLE_HTML}</div><div id="comments"><p>{REMARK * 9}</p></div></div>',
        f"<article>{ARTICLE_HTML}<form>{REMARK}</form><aside>{REMARK}</aside>{MENU_HTML}<p hidden>{REMARK}</article>",
        f"<div><div>{ARTICLE_HTML}</div><div>{UNMARKED_COMMENT_HTML * 6}</div></div><div>{REMARK}</div>",
        f"<div><p>We use biscuits.</p></div><main>{ARTICLE_HTML}<div>{UNMARKED_COMMENT_HTML * 3}</div></main>",
        f'<form><div class="sidebar-left">{MENU_HTML}<main>{ARTICLE_HTML}</main></div></form>',
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Imprint</div>",
        f'<h1>Title</h1><div class="x"><p>{FIRST}<p>Yes.</div><div class="x"><p>{SECOND}<p>End.</div><div>Imprint',
        f"<header>Site</header><article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}</article>",
        f'<title>Tab</title><script>a = "<p>{REMARK}</p>"</script><style>p {{}}</style><!-- note -->{ARTICLE_HTML}',
    ],
)
def test_removes_boilerplate_across_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<article><p> a&amp;b\n\t&#x41;<b>bold</b> <a href="/">link</a><br>on &lt;p&gt;<p><i>open<ul><li>x<li>y</ul>'
    assert main_text(page) == "a&b Abold link on <p>\nopen\nx\ny"


def test_smoothing_keeps_short_line_between_dense_lines():
    ratios = np.array([1, 2, 1, 1, 1, 1, 200, 3, 180, 1, 1, 1, 2, 1, 1], float)
    assert (
        select_dense_lines(ratios)[[0, 1, 2, 6, 7, 8, 12, 13, 14]].tolist()
        == [False] * 3 + [True] * 3 + [False] * 3
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> </div> <div> <b> <![x]> <! < & x <nav> <br/> <p/>".split()
        )
    )
)
def test_returns_string_for_arbitrary_markup(parts):
    assert isinstance(main_text("".join(parts)), str)


def test_handles_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{FIRST}</nav>": "",
        "plain": "plain",
        "<div>" * 20_000 + FIRST: FIRST,
    }
    expected_by_html[f"<p>{FIRST}" * 5000] = "\n".join([FIRST] * 5000)
    pages_df = make_df(
        spark, [{"html": page} for page in expected_by_html] * 2, PAGES_SCHEMA
    )
    assert [row.text for row in extract_main_text(pages_df).collect()] == list(
        expected_by_html.values()
    ) * 2
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).isEmpty()
