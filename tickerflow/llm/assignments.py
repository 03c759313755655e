"""A lexer for assignments in source code and configuration, with constant propagation.

It supports syntax shared by popular languages: ``name = value``, ``name: value``, ``name := value`` and
``name => value`` with plain, dotted, quoted, indexed or type-annotated names, ``#define name value`` and
``<name>value</name>``. Documents mix prose and code, so it skips unrecognized input and resumes at the next assignment.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_OPERATOR = re.compile(
    r":=|=>|=(?<![=!<>]=)(?!=)|:(?<!::)(?![:/])|>(?=[^<>\s]++</)|\#define[ \t]+(?P<macro>\w+)"
)

# Assignment targets are scanned backwards from the operator, so these patterns match reversed text.
_REVERSED_NAME = re.compile(r"[ \t]*+\]?[\"']?(?P<name>[\w.-]++)(?P<tag><)?")
_REVERSED_ANNOTATED_NAME = re.compile(
    r"[ \t]*+(?:rts&?|gnirt[sS]|setyb|laniF)[ \t]*+:[ \t]*+(?P<name>\w++)"
)

_TERM = re.compile(
    r"""[ \t]*+(?:\(\s*+)?(?:
        [rbfuRBFU@]{0,2}(?:
            (?P<fence>\"\"\"|'''|`)(?P<block>(?:(?!(?P=fence))[\s\S])*+)(?P=fence)
            | "(?P<double>(?:[^"\\\n]|\\.)*+)"
            | '(?P<single>(?:[^'\\\n]|\\.)*+)')
        | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;:&<>()\[\]{}+]|\+(?![ \t]*["']))++)(?P<call>[(\[])?)""",
    re.VERBOSE,
)
_CONCATENATION = re.compile(r"[ \t]*+(?:(?:\+|\.\.?|\\\n)\s*+|(?=[\"']))")
_INTERPOLATION = re.compile(r"\$?\{(\w+)\}|\$(\w+)")

# Constants above these limits are not propagated, because one that doubles on every line would exhaust memory.
_MAX_CONSTANT_LENGTH = 8192
_MAX_LITERALS = 64


class Constant(NamedTuple):
    """A statically known value and the source spans of the literals it is built from."""

    value: str
    literals: tuple[tuple[int, int], ...]


class Assignment(NamedTuple):
    """A target name, its constant value, the expression's start offset, and whether it is one unquoted token."""

    name: str
    constant: Constant
    start: int
    is_bare: bool


def find_assignments(text: str) -> Iterator[Assignment]:
    """Yield constant assignments in source order, resolving each name to its most recently assigned constant."""
    symbols: dict[str, Constant] = {}
    reversed_text, bare_token_end = text[::-1], 0
    for operator in _OPERATOR.finditer(text):
        name = operator.start() >= bare_token_end and (
            operator["macro"] or _parse_target_name(reversed_text, operator)
        )
        if not name:
            continue
        terms = list(_iter_terms(text, operator.end()))
        if terms and terms[0]["bare"]:
            bare_token_end = terms[0].end()
        if not terms or any(term["call"] for term in terms):
            symbols.pop(name, None)
            continue
        parts = [
            part
            for term in terms
            for part in _resolve_term(term, symbols, stands_alone=len(terms) == 1)
        ]
        literal_spans = tuple(
            dict.fromkeys(span for part in parts for span in part.literals)
        )
        constant = Constant("".join(part.value for part in parts), literal_spans)
        within_limits = (
            len(constant.value) <= _MAX_CONSTANT_LENGTH
            and len(literal_spans) <= _MAX_LITERALS
        )
        symbols[name] = constant if within_limits else Constant("", ())
        yield Assignment(
            name, constant, operator.end(), literal_spans == (terms[0].span("bare"),)
        )


def _parse_target_name(reversed_text: str, operator: re.Match) -> str | None:
    offset = len(reversed_text) - operator.start()
    if operator[0] == "=" and (
        annotated_match := _REVERSED_ANNOTATED_NAME.match(reversed_text, offset)
    ):
        return annotated_match["name"][::-1]
    name_match = _REVERSED_NAME.match(reversed_text, offset)
    return (
        name_match["name"][::-1]
        if name_match and (operator[0] != ">" or name_match["tag"])
        else None
    )


def _iter_terms(text: str, offset: int) -> Iterator[re.Match]:
    """Yield the concatenated literals and names of the expression starting at ``offset``."""
    while term := _TERM.match(text, offset):
        yield term
        concat_match = _CONCATENATION.match(text, term.end())
        if not concat_match or (term["bare"] and not concat_match[0].strip()):
            return
        offset = concat_match.end()


def _resolve_term(
    term: re.Match, symbols: dict[str, Constant], stands_alone: bool
) -> Iterator[Constant]:
    """Resolve a term into literal segments and known constants. Unknown names in a concatenation resolve to empty."""
    if term["bare"] and (term["bare"].lstrip("$") in symbols or not stands_alone):
        yield symbols.get(term["bare"].lstrip("$"), Constant("", ()))
        return
    start, end = max(
        term.span(group) for group in ("block", "double", "single", "bare")
    )
    for reference in _INTERPOLATION.finditer(term.string, start, end):
        name = reference[1] or reference[2]
        if name in symbols or reference[1] or reference.span() == (start, end):
            yield _make_literal(term.string, start, reference.start())
            yield symbols.get(name, Constant("", ()))
            start = reference.end()
    yield _make_literal(term.string, start, end)


def _make_literal(text: str, start: int, end: int) -> Constant:
    return Constant(text[start:end], ((start, end),) if start < end else ())
