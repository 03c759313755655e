"""URL filtering with site rules and glob rules, each set matched in a single pass by a bit-parallel automaton."""

import posixpath
import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame

from tickerflow.llm.frames import TextKernel, map_texts
from tickerflow.llm.wildcards import GlobAutomaton, escape

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = re.compile(rb"://([^/?#]*)([^?#]*)")


class SiteRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains under the ``path`` prefix, which must start with a slash."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule name shown in the output, such as ``example.org/docs/``."""
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The equivalent glob pattern over host and path."""
        return "{,*.}" + escape(self.name) + "**"


class GlobRule(NamedTuple):
    """Matches a glob pattern against the canonical form of a URL."""

    verdict: str
    glob: str


# Block hostnames with gambling, adult, pharmacy spam or advertising keywords, then non-content pages and file types.
DEFAULT_GLOBS = (
    GlobRule(BLOCK, "{,*[.-]}{casino,poker,bets,betting}[.-]*/**"),
    GlobRule(BLOCK, "{,*[.-]}{adult,porn,xxx}[.-]*/**"),
    GlobRule(BLOCK, "{,*[.-]}{pills,viagra,spam}[.-]*/**"),
    GlobRule(BLOCK, "{,*[.-]}{ads,adserver}[.-]*/**"),
    GlobRule(BLOCK, "**/{login,logout,cart,checkout,wp-admin}{,/**}"),
    GlobRule(BLOCK, "*/**.{exe,apk,zip,jpg,png,gif,css}"),
)


def filter_urls(
    df: DataFrame,
    sites: Sequence[SiteRule] = (),
    globs: Sequence[GlobRule] = DEFAULT_GLOBS,
    default: str = ALLOW,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching site ``rule`` and ``glob``, and ``verdict``.

    The longest site rule matching the uncanonicalized host and path takes precedence, and block rules win ties.
    Otherwise the first glob matching the canonical URL applies, falling back to ``default``. A URL that is null or
    lacks ``://`` has an empty host and path. URLs are processed independently, without truncation or a shuffle, so
    null and duplicate ids pass through and empty input produces empty output.
    """
    if not {default, *(rule.verdict for rule in (*sites, *globs))} <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")
    if not all(rule.path.startswith("/") for rule in sites):
        raise ValueError("the path of a site rule starts with a slash")
    sites = sorted(sites, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK))

    def make_kernel() -> TextKernel:
        site_automaton, glob_automaton = (
            GlobAutomaton([rule.glob for rule in rules]) for rules in (sites, globs)
        )

        def classify_urls(urls: pa.Array) -> list:
            url_parts = [split_url(url.encode()) for url in urls.to_pylist()]
            site_indices = site_automaton.first_matches(
                [host + path for host, path in url_parts]
            )
            glob_indices = glob_automaton.first_matches(
                [canonical_url(host, path) for host, path in url_parts]
            )
            matched_sites = [
                sites[index] if index >= 0 else None for index in site_indices
            ]
            matched_globs = [
                globs[index] if index >= 0 else None for index in glob_indices
            ]
            effective_rules = (
                site or glob for site, glob in zip(matched_sites, matched_globs)
            )
            return [
                *zip(*url_parts),
                [rule and rule.name for rule in matched_sites],
                [rule.verdict if rule else default for rule in effective_rules],
                [rule and rule.glob for rule in matched_globs],
            ]

        return classify_urls

    output_schema = "host string, path string, rule string, verdict string, glob string"
    return map_texts(df, ["page_id"], "url", output_schema, make_kernel)


def split_url(url: bytes) -> tuple[bytes, bytes]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, dropping the query and fragment."""
    match = _HOST_AND_PATH.search(url)
    return (match[1].lower(), match[2]) if match else (b"", b"")


def canonical_url(host: bytes, path: bytes) -> bytes:
    """Percent-decode and lowercase host and path; remove userinfo, port, trailing dot, dot segments, extra slashes."""
    hostname = re.sub(rb":\d*\Z", b"", host.rpartition(b"@")[2])
    path = unquote_to_bytes(path)
    normalized_path = posixpath.normpath(b"/" + path.lstrip(b"/"))
    if path.endswith(b"/"):
        normalized_path = normalized_path.rstrip(b"/") + b"/"
    return (unquote_to_bytes(hostname).rstrip(b".") + normalized_path).lower()
