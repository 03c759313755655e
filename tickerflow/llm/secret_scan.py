"""Secret detection using three regexes, plus literals assigned to sensitive names directly or through constants."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.assignments import Assignment, find_assignments
from tickerflow.llm.frames import (
    make_text_kernel,
    limit_arrow_batches,
    map_texts,
    sanitize_text,
)

# Finding kind -> (pattern, minimum length of its ``value`` group). Matches with shorter values are dropped.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    # The first digit is matched separately so the regex engine can skip ahead to candidate positions.
    "hex": (re.compile(r"(?P<value>[0-9a-f][0-9a-f]{23,})"), 24),
}
KINDS = (*PATTERNS, "literal", "propagated")

# Confidence that an identifier with one of these suffixes holds a secret.
SENSITIVE_SUFFIXES = {
    1.0: (
        "password",
        "passwd",
        "passphrase",
        "secret",
        "apikey",
        "accesskey",
        "privatekey",
        "secretkey",
    ),
    0.9: (
        "token",
        "pwd",
        "credential",
        "credentials",
        "signingkey",
        "encryptionkey",
        "authorization",
    ),
    0.6: ("key", "pass", "auth", "salt", "dsn", "connectionstring"),
}

# Words ignored when scoring an identifier, and words that mark it as non-sensitive.
_NEUTRAL_WORDS = frozenset(
    "value val str string text hex prod production dev staging old new".split()
)
_NON_SENSITIVE_WORDS = frozenset(
    "public primary foreign sort partition cache page eos bos pad".split()
)

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?is)\[redacted\]|<.*>|\{\{.*\}\}|(.)\1*|change_?me|example|placeholder|undefined|your[-_ ].*"
)
_CHARACTER_CLASSES = tuple(
    map(re.compile, (r"[a-z]", r"(?s).[A-Z]", r"\d", r"[^\w\s.,]"))
)
_MIN_SECRET_LENGTH = 6
_HIGH_ENTROPY_BITS = 64


class Finding(NamedTuple):
    """A detected span in code points, with an exclusive end. The secret value is ``text[value_start:end]``."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float


def scan_secrets(df: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan each document's full text, returning ``doc_id`` and ``findings`` sorted by start, then ``KINDS`` order.

    Null or empty text has no findings. Rows are scanned independently, without a shuffle, so null and duplicate ids
    pass through and empty input produces empty output.
    """
    output_schema = "findings array<struct<kind: string, start: long, end: long, value_start: long, score: double>>"
    return map_texts(
        df,
        ["doc_id"],
        "text",
        output_schema,
        make_text_kernel(lambda text: (find_secrets(text, min_score),)),
    )


def redact_secrets(
    df: DataFrame, replacement: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Replace each secret value in ``text`` with ``replacement``, preserving all rows and columns.

    Identifiers, null texts and texts without secrets are unchanged. ``n_chars``, if present, is updated on redaction.
    """

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_redact_text(text.as_py(), replacement, min_score) for text in texts),
            pa.string(),
        )

    limit_arrow_batches(df.sparkSession)
    redacted_text = redact_batch(sanitize_text("text"))
    updates = {"text": F.coalesce(redacted_text, "text")}
    if "n_chars" in df.columns:
        updates["n_chars"] = F.coalesce(
            F.length(redacted_text).cast(df.schema["n_chars"].dataType), "n_chars"
        )
    return df.withColumns(updates)


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the ``PATTERNS`` matches, plus any sensitive literals that are not already fully covered."""
    findings = [
        Finding(kind, *match.span(), match.start("value"), 1.0)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    covered = bytearray(len(text))
    for finding in findings:
        covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
    for finding in _find_sensitive_literals(text, min_score):
        if covered.find(0, finding.start, finding.end) >= 0:
            covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
            findings.append(finding)
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    for assignment in find_assignments(text):
        sensitivity = _score_name_sensitivity(assignment.name)
        if (
            sensitivity
            and (score := sensitivity * _score_value_plausibility(assignment))
            >= min_score
        ):
            for start, end in assignment.constant.literals:
                yield Finding(
                    "literal" if start >= assignment.start else "propagated",
                    start,
                    end,
                    start,
                    score,
                )


def _score_name_sensitivity(name: str) -> float:
    """Score an identifier by its suffix: ``db_password`` is sensitive, but ``password_file`` is not."""
    words = [
        word
        for word in map(str.lower, _NAME_WORD.findall(name))
        if word not in _NEUTRAL_WORDS
    ]
    if _NON_SENSITIVE_WORDS.intersection(words[-2:]):
        return 0.0
    suffixes = {"".join(words[-1:]), "".join(words[-2:])}
    return max(
        (
            weight
            for weight, terms in SENSITIVE_SUFFIXES.items()
            if suffixes.intersection(terms)
        ),
        default=0.0,
    )


def _score_value_plausibility(assignment: Assignment) -> float:
    """Score how likely a value is to be a secret. Placeholders, sentences and unquoted plain words score zero."""
    value = assignment.constant.value
    if len(value) < _MIN_SECRET_LENGTH or _PLACEHOLDER.fullmatch(value):
        return 0.0
    num_char_classes = sum(
        bool(pattern.search(value)) for pattern in _CHARACTER_CLASSES
    )
    if num_char_classes < 2 and (assignment.is_bare or " " in value):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return (
        0.45
        + 0.25 * min(entropy_bits / _HIGH_ENTROPY_BITS, 1)
        + 0.1 * min(num_char_classes, 3)
    )


def _redact_text(text: str, replacement: str, min_score: float) -> str | None:
    """Return the redacted text, or None if it contains no secrets. Overlapping secrets share one replacement."""
    parts, offset = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in find_secrets(text, min_score)
    ):
        if start >= offset:
            parts += [text[offset:start], replacement]
        offset = max(offset, end)
    return "".join(parts) + text[offset:] if parts else None
