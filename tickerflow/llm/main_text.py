"""Main text extraction from web pages using the text-to-tag ratio, based on Weninger, Hsu and Han (2010).

The standard library's streaming parser splits a page into lines, one per text block. Each line's text-to-tag ratio
is smoothed with a Gaussian kernel, and a threshold classifies the lines as dense or sparse. The content region is
the element that contains the dense lines, so headings and short paragraphs between them are preserved.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from tickerflow.llm.frames import make_text_kernel, map_texts

# HTML tags grouped by their role in a page.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | frozenset("p pre".split())
_TEXT_BLOCKS = _PARAGRAPHS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol ul".split()
)
_CONTAINERS = frozenset(
    "article body center details div html main section summary table tbody td th thead tr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BLOCKS = _TEXT_BLOCKS | _CONTAINERS | _BOILERPLATE_TAGS | {"hr"}
_NON_RENDERED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SUBDIVISIONS = frozenset("section table tbody thead tr".split())
_ROOT_TAGS = ("", "html", "body")

# Start tag -> the open elements it implicitly closes when one of them is the innermost block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"\b(?:has|with|no)[-_]\S*")

_SMOOTHING_RADIUS = 3
_SMOOTHING_KERNEL = np.exp(
    -0.5 * np.arange(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS + 1) ** 2
)

# Score multiplier for the container of the first dense text after the title, so long comments do not outweigh it.
_AFTER_TITLE_WEIGHT = 8
_MAX_LINES_AFTER_TITLE = 4


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its line range, nearest block tag (its own or an ancestor's) and enclosing container."""

    tag: str
    first_line: int
    end_line: int = 0
    block: str = ""
    container: "Element | None" = field(default=None, repr=False)
    classes: str | None = None
    is_furniture: bool = False
    is_unshown: bool = False
    in_link: bool = False

    @property
    def box(self) -> "Element":
        """The nearest container: this element or an ancestor."""
        return self if self.tag in _CONTAINERS or not self.container else self.container


@dataclass(slots=True)
class Line:
    """A block's text, its length excluding links and boilerplate, and the tag count since the previous line."""

    text: str
    own_chars: int
    tags: int
    element: Element


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. Null, empty or boilerplate-only pages yield an empty string. Rows are processed independently, without a
    shuffle, so null and duplicate ids pass through and empty input returns an empty result.
    """
    return map_texts(
        pages,
        ["page_id", "url"],
        "html",
        "text string",
        make_text_kernel(lambda html: (main_text(html),)),
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    char_counts = np.array([line.own_chars for line in parser.lines], float)
    if not char_counts.any():
        return ""
    is_dense = select_dense_lines(
        char_counts / [max(line.tags, 1) for line in parser.lines]
    )
    start, end = _find_content_region(parser.lines, char_counts * is_dense)
    return "\n".join(line.text for line in parser.lines[start:end] if _is_content(line))


def select_dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Smooth the ratios and return a mask of dense lines, using the threshold that minimizes within-cluster variance.

    The sparse cluster's centroid is fixed at zero, so a page that is all content is not split.
    """
    unpadded = slice(_SMOOTHING_RADIUS, _SMOOTHING_RADIUS + len(ratios))
    # Take the square root so that one very long paragraph does not make all the others look sparse.
    smoothed = np.sqrt(
        np.convolve(ratios, _SMOOTHING_KERNEL / _SMOOTHING_KERNEL.sum())[unpadded]
    )
    descending = np.sort(smoothed)[::-1]
    explained_sum_squares = descending.cumsum() ** 2 / np.arange(1, len(descending) + 1)
    return smoothed >= min(
        descending[explained_sum_squares.argmax()], smoothed[ratios > 0].max()
    )


def _find_content_region(lines: list[Line], dense_chars: np.ndarray) -> tuple[int, int]:
    """Return the line range of the container with the most dense text, or of its enclosing article if it has one."""
    owners = [_owner(line.element.box) for line in lines]
    scores = Counter()
    for owner, char_count in zip(owners, dense_chars):
        scores[owner] += char_count
    titles = [
        i
        for i, line in enumerate(lines)
        if line.element.block == "h1" and not line.element.is_furniture
    ]
    if titles and dense_chars[titles[0] + 1 :].any():
        scores[
            owners[titles[0] + 1 + np.flatnonzero(dense_chars[titles[0] + 1 :])[0]]
        ] *= _AFTER_TITLE_WEIGHT
    best = ancestor = max(scores, key=scores.get)
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.container
    if ancestor:
        return ancestor.first_line, ancestor.end_line

    indices = np.flatnonzero(
        [
            line.own_chars and _is_same_or_sibling(owner, best)
            for line, owner in zip(lines, owners)
        ]
    )
    start, end = indices[0], indices[-1] + 1
    if best.tag in _ROOT_TAGS:
        start, end = _expand_around_long_lines(
            lines, indices[dense_chars[indices] >= dense_chars[indices].mean() / 2]
        )
    return (
        min(
            [
                start,
                *(title for title in titles if start - title <= _MAX_LINES_AFTER_TITLE),
            ]
        ),
        end,
    )


def _owner(element: Element) -> Element:
    """Find the owning container, skipping single-line containers, sections and tables as parts of their parent."""
    while (
        element.container
        and element.tag != "article"
        and (element.tag in _SUBDIVISIONS or element.end_line - element.first_line == 1)
    ):
        element = element.container
    return element


def _is_same_or_sibling(left: Element, right: Element) -> bool:
    """Check whether two containers are identical, or are same-class siblings and so parts of the same text."""
    return left is right or (
        bool(left.classes)
        and left.classes == right.classes
        and left.container is right.container
    )


def _expand_around_long_lines(
    lines: list[Line], long_lines: np.ndarray
) -> tuple[int, int]:
    """Extend the range of long lines to adjacent paragraphs and headings, for pages with no content container."""

    def is_text_block(index: int) -> bool:
        return (
            0 <= index < len(lines)
            and lines[index].own_chars > 0
            and lines[index].element.block in _TEXT_BLOCKS
        )

    start, end = long_lines[0], long_lines[-1] + 1
    while is_text_block(start - 1) and lines[start].element.block != "h1":
        start -= 1
    while is_text_block(end):
        end += 1
    return start, end


def _is_content(line: Line) -> bool:
    """Check whether to keep a line of the content region. Only boilerplate and link lists are dropped."""
    return not line.element.is_furniture and (
        line.element.block in _PARAGRAPHS or 4 * line.own_chars >= len(line.text)
    )


class LineParser(HTMLParser):
    """Streaming HTML parser that collects a page's ``lines``, keeping only a stack of the open elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [Element("", 0)]
        self._open_tags = Counter()
        self._chunks: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_line()
            while self._open[-1].block == "p" or self._open[
                -1
            ].block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].block)
        self._tags += 1
        if tag == "br":
            self._chunks.append(" ")
        if tag in _VOID_TAGS:
            return
        parent, is_block = self._open[-1], tag in _BLOCKS
        is_boilerplate = self._is_furniture(tag, attrs)
        element = Element(
            tag,
            len(self.lines),
            block=tag if is_block else parent.block,
            container=parent.box,
            classes=dict(attrs).get("class"),
            is_furniture=(parent.is_furniture and tag != "main")
            or (is_boilerplate and is_block),
            is_unshown=parent.is_unshown
            or tag in _NON_RENDERED_TAGS
            or _is_hidden(attrs)
            or (is_boilerplate and not is_block),
            in_link=parent.in_link or (tag == "a" and "href" in dict(attrs)),
        )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unshown:
            self._chunks.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base implementation fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        while True:
            if self._open[-1].tag in _BLOCKS:
                self._end_line()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.end_line = len(self.lines)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if not self._chunks:
            return
        if text := " ".join("".join(self._chunks).split()):
            element = self._open[-1]
            content_chars = (
                0 if element.is_furniture else max(len(text) - self._link_chars, 0)
            )
            self.lines.append(Line(text, content_chars, self._tags, element))
            self._tags = 0
        self._chunks, self._link_chars = [], 0

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Check whether an element's tag, class, id or role marks it as boilerplate.

        A header inside an article is exempt because it holds the title. Attributes of ``html``, ``body`` and
        ``main`` are ignored because they describe the overall layout.
        """
        markers = {tag} & _BOILERPLATE_TAGS
        if attrs and tag not in ("html", "body", "main"):
            labels = " ".join(
                value or "" for name, value in attrs if name in ("class", "id", "role")
            ).lower()
            markers |= _BOILERPLATE_WORDS.intersection(
                re.findall("[a-z]+", _LAYOUT_CLASS.sub("", labels))
            )
        return bool(markers - {"header"} if self._open_tags["article"] else markers)


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or (name == "style" and "display:none" in (value or "").replace(" ", ""))
        for name, value in attrs
    )
