"""Multi-pattern glob matching with a bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Globs match the entire input, byte by byte. ``*`` matches any sequence of non-slash bytes, ``**`` any sequence, ``?``
one non-slash byte, ``[a-z]`` and ``[!a-z]`` one byte of a character class, and ``{one,other}`` any listed alternative.
A backslash escapes the next character.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np

_WORD_BITS = 64
_STATE_WORDS_PER_BATCH = 1 << 18
_TOKEN = re.compile(rb"\\.|\*+|\[!?[^\]]+\]|.", re.DOTALL)
_ALTERNATIVES = re.compile(r"((?:\\.|[^\\])*?)\{([^{}]*)\}(.*)", re.DOTALL)
_ALL_BYTES = frozenset(range(256))
_NON_SLASH_BYTES = _ALL_BYTES - {ord("/")}


def escape(text: str) -> str:
    """Escape glob metacharacters so that the text matches literally."""
    return re.sub(r"[\\*?\[{]", r"\\\g<0>", text)


class GlobAutomaton:
    """Shift-And automaton that packs the states of all globs into one bit vector, split into machine words.

    Each glob has a start bit plus one bit per byte it must consume. A bit is set while the input so far matches the
    glob up to that position. Each input byte shifts the bits that can advance and retains those with a star self-loop.
    """

    def __init__(self, globs: Sequence[str]):
        transitions = []
        self_loops = []
        start_bits = []
        accept_bits = []
        glob_indices = []
        for glob_index, glob in enumerate(globs):
            for alternative in _expand_braces(glob):
                start_bits.append(len(transitions))
                transitions.append(frozenset())
                self_loops.append(frozenset())
                for token in _TOKEN.findall(alternative.encode()):
                    if token.startswith(b"*"):
                        self_loops[-1] = (
                            _NON_SLASH_BYTES if token == b"*" else _ALL_BYTES
                        )
                    else:
                        transitions.append(_parse_byte_set(token))
                        self_loops.append(frozenset())
                accept_bits.append(len(transitions) - 1)
                glob_indices.append(glob_index)
        self._bits = (len(transitions) // _WORD_BITS + 1) * _WORD_BITS
        self._advance, self._stay = self._byte_masks(transitions), self._byte_masks(
            self_loops
        )
        self._start, self._end = (
            _pack_bits(np.isin(np.arange(self._bits), bits))
            for bits in (start_bits, accept_bits)
        )
        self._owner = np.full(self._bits, -1)
        self._owner[accept_bits] = glob_indices

    def first_matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        batch_size = max(_STATE_WORDS_PER_BATCH // len(self._start), 1)
        matches = np.empty(len(texts), np.int64)
        for start in range(0, len(texts), batch_size):
            accepted = self._final_states(texts[start : start + batch_size]) & self._end
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            matches[start : start + batch_size] = np.where(
                accepted.any(axis=1), self._owner[bits.argmax(axis=1)], -1
            )
        return matches

    def _final_states(self, texts: Sequence[bytes]) -> np.ndarray:
        """Run the automaton on all texts in lockstep. Sorting longest first keeps active texts in the leading rows."""
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths)
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = (np.cumsum(lengths) - lengths)[order]
        states = np.tile(self._start, (len(texts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            active_states = states[:num_active]
            input_bytes = data[offsets[:num_active] + position]
            shifted = active_states << np.uint64(1)
            shifted[:, 1:] |= active_states[:, :-1] >> np.uint64(_WORD_BITS - 1)
            shifted &= self._advance[input_bytes]
            active_states &= self._stay[input_bytes]
            active_states |= shifted
        return states[order.argsort()]

    def _byte_masks(self, byte_sets: list[frozenset[int]]) -> np.ndarray:
        table = np.zeros((256, self._bits), bool)
        for bit, byte_set in enumerate(byte_sets):
            table[list(byte_set), bit] = True
        return _pack_bits(table)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")


def _expand_braces(glob: str) -> Iterator[str]:
    if match := _ALTERNATIVES.fullmatch(glob):
        for alternative in match[2].split(","):
            yield from _expand_braces(match[1] + alternative + match[3])
    else:
        yield glob


def _parse_byte_set(token: bytes) -> frozenset[int]:
    if token == b"?":
        return _NON_SLASH_BYTES
    if len(token) <= 2:
        return frozenset(token[-1:])
    ranges = re.findall(rb"(.)(?:-(.))?", token[1:-1].removeprefix(b"!"), re.DOTALL)
    byte_set = frozenset(
        value for low, high in ranges for value in range(ord(low), ord(high or low) + 1)
    )
    return _NON_SLASH_BYTES - byte_set if token.startswith(b"[!") else byte_set
