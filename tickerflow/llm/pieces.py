"""SentencePiece encoding and decoding for BPE models, without applying merges to the input text.

A piece sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own text. Each
prefix therefore has exactly one possible last piece: the one that ends there and is compatible with the last piece of
the preceding prefix. An Aho-Corasick automaton finds the pieces ending at each position; backtracking recovers the ids.
"""

import functools
import math
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.frames import TextKernel, map_texts
from tickerflow.llm.hashing import distinct_segments

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and the decoded text of the unknown piece.
_SPACE_MARK = "\u2581"
_UNKNOWN_TEXT = " \u2047 "

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_SEGMENT_CACHE_SIZE = 170_000
_PAIR_CACHE_SIZE = 100_000
_MAX_CACHED_SEGMENT_LENGTH = 64

# Detects unsupported models: one that normalizes text, drops spaces or is not BPE disagrees with Encoder on this text.
_PROBE_TEXT = "  Unbelievable \ufb01\uff21\u00a0 2024\tresults,\n\U0001f9ff  "


@dataclass(frozen=True)
class Vocabulary:
    """A model's regular pieces as text -> (id, score), its 256 byte fallback ids, and the decoded bytes of each id."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``$TOKENIZER_DIR`` directory.

        The model must use BPE with byte fallback and a dummy prefix, and must not normalize its input.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        pieces, surfaces = {}, []
        for piece_id in range(model.get_piece_size()):
            text = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes([byte_ids.index(piece_id)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(
                    _UNKNOWN_TEXT.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                pieces[text] = piece_id, model.get_score(piece_id)
                surfaces.append(text.encode())
        vocabulary = cls(pieces, byte_ids, surfaces)
        if Encoder(vocabulary).encode([_PROBE_TEXT]).to_pylist() != [
            model.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                f"{path} is not a merge-type model with byte fallback that leaves its input unchanged"
            )
        return vocabulary


def encode_documents(
    df: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document's full text, returning ``doc_id``, ``ids`` and optionally the ``decoded`` text.

    No BOS or EOS ids are added. Null or empty text yields an empty array. Rows are encoded independently, without a
    shuffle, so null and duplicate document ids pass through and empty input produces empty output.
    """

    def make_kernel() -> TextKernel:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def encode_batch(texts: pa.Array) -> list:
            ids = encoder.encode(texts.to_pylist())
            return [ids, decoder.decode(ids)] if with_decoded else [ids]

        return encode_batch

    output_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    return map_texts(df, ["doc_id"], "text", output_schema, make_kernel)


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to text. Return null if the array is null or contains a null or out-of-range id."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            yield pa.array(decoder.decode(batch), pa.string())

    is_valid = F.forall(
        ids, lambda piece_id: piece_id.between(0, len(vocabulary.surfaces) - 1)
    )
    return decode(F.when(is_valid, ids))


class Encoder:
    """Per-task BPE encoder backed by an Aho-Corasick automaton, with bounded caches for segments and piece pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = vocabulary.pieces
        self._byte_ids = vocabulary.byte_ids
        self._automaton = ahocorasick.Automaton()
        for piece in self._pieces:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        # Byte pairs that can be adjacent within a piece or character. 0xFF is a safe separator: UTF-8 never uses it.
        self._may_join = np.zeros((256, 256), bool)
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._pieces), np.uint8
        )
        self._may_join[piece_bytes[:-1], piece_bytes[1:]] = self._may_join[
            :, 0x80:0xC0
        ] = True
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(
            MergeRules(self._pieces).compatible
        )
        self._remembered: dict[bytes, tuple[int, ...]] = {}

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode texts to ids, splitting at boundaries no piece can span and encoding each distinct segment once."""
        utf8_texts = [
            f" {text}".replace(_SPACE_MARK, " ").encode() if text else b""
            for text in texts
        ]
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments, segment_indices = distinct_segments(data, boundaries)
        encoded_segments = [
            self._remembered.get(segment) or self._segment_ids(segment)
            for segment in segments
        ]
        ids = pa.array(encoded_segments, pa.list_(pa.int32())).take(segment_indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(text_offsets)), ids.values
        )

    def _segment_ids(self, segment: bytes) -> tuple[int, ...]:
        """Encode a segment by finding each prefix's last piece and backtracking. Unknown characters become byte ids."""
        text = segment.decode()
        is_compatible = self._compatible
        last_pieces = [None] * (len(text) + 1)
        for end, piece in self._automaton.iter(text):
            end += 1
            if last_pieces[end] is None and is_compatible(
                last_pieces[end - len(piece)], piece
            ):
                last_pieces[end] = piece
        reversed_ids, end = [], len(text)
        while end:
            if piece := last_pieces[end]:
                reversed_ids.append(self._pieces[piece][0])
                end -= len(piece)
            else:
                end -= 1
                reversed_ids += [
                    self._byte_ids[value] for value in reversed(text[end].encode())
                ]
        ids = tuple(reversed(reversed_ids))
        if (
            len(segment) <= _MAX_CACHED_SEGMENT_LENGTH
            and len(self._remembered) < _SEGMENT_CACHE_SIZE
        ):
            self._remembered[segment] = ids
        return ids


class MergeRules:
    """Determines which pieces can be adjacent in a valid BPE encoding."""

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        self._pieces = pieces
        self._stages: dict[str, list[tuple[float, str, str]]] = {}

    def compatible(self, left: str | None, right: str) -> bool:
        """Check that ``left + right`` encodes to these two pieces: no replayed merge may cross their boundary."""
        right_steps = self._merges(right)
        if left is None or not right_steps:
            return bool(right_steps)
        left_steps = self._merges(left)
        left_index = 0
        right_index = 0
        while True:
            left_score, _, left_symbol = left_steps[left_index]
            right_score, right_symbol, _ = right_steps[right_index]
            boundary_score = self._score(left_symbol + right_symbol)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the steps that build a piece from its characters, as (next merge score, first symbol, last symbol).

        The highest-scoring pair merges first, leftmost on ties. Return no steps if merging cannot produce the piece.
        """
        symbols, steps = list(piece), []
        while piece not in self._stages:
            scores = [
                self._score(left + right) for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                self._stages[piece] = steps if len(symbols) == 1 else []
            else:
                index = scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return self._stages[piece]

    def _score(self, text: str) -> float:
        return self._pieces[text][1] if text in self._pieces else -math.inf


class Decoder:
    """Decodes piece ids to text."""

    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = np.array(vocabulary.surfaces, object)
        self._is_control = np.array([not surface for surface in vocabulary.surfaces])
        self._word_starts = {
            piece_id
            for piece, (piece_id, _) in vocabulary.pieces.items()
            if piece[0] == " "
        }

    def decode(self, rows: pa.ListArray) -> list[str | None]:
        """Decode each row and strip the dummy prefix. Each invalid UTF-8 byte is replaced with U+FFFD."""
        return [
            self._text(row.values.to_numpy()) if row.is_valid else None for row in rows
        ]

    def _text(self, ids: np.ndarray) -> str:
        is_control = self._is_control[ids]
        text = "".join(map(self._run_text, np.split(ids, np.flatnonzero(is_control))))
        return (
            text[1:] if text and ids[is_control.argmin()] in self._word_starts else text
        )

    def _run_text(self, ids: np.ndarray) -> str:
        text_bytes = b"".join(self._surfaces[ids].tolist())
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE.sub(
                "\ufffd", text_bytes.decode(errors="surrogateescape")
            )
