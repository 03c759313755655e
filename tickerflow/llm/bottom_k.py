"""Shingle sets and bottom-k sketches used by the ``near_duplicates`` tasks.

A set is a sorted array of shingle hashes from a single hash function. Its sketch is the first k values of that array.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tickerflow.llm.hashing import expand_ranges, hash_sequences, hash_words, run_starts

Sets = Sequence[np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Links two texts if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``.

    Sketches are only used to select candidate pairs for verification. ``miss_rate`` bounds the false negative
    probability for a pair exactly at the threshold; it is lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.least_shared < 1
        ):
            raise ValueError(
                "shingles need a word, and the sketch must be large enough for the percent and miss rate"
            )

    @cached_property
    def least_shared(self) -> int:
        """Minimum overlap required among the smallest ``sketch_size`` hashes of two sets' union.

        A pair that meets the similarity threshold falls below this with probability at most ``miss_rate``.
        """
        size = self.sketch_size
        threshold = self.percent / 100
        binomial_pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size + 1)
        )
        return sum(
            cumulative_prob <= self.miss_rate
            for cumulative_prob in accumulate(binomial_pmf)
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set. Texts with too few words get one shingle, and texts with no words get none."""
        words = hash_words(texts)
        word_hashes = words.hashes[words.positions]
        shingle_size = self.shingle_words
        shingles = hash_sequences(
            word_hashes[i : i + max(len(word_hashes) - shingle_size + 1, 0)]
            for i in range(shingle_size)
        )
        for end, word_count in zip(
            np.cumsum(words.per_text).tolist(), words.per_text.tolist()
        ):
            text_hashes = word_hashes[end - word_count : end]
            if word_count >= shingle_size:
                text_hashes = shingles[end - word_count : end - shingle_size + 1]
            elif word_count:
                text_hashes = hash_sequences(text_hashes[:, None])
            text_hashes = np.sort(text_hashes.view(np.int64))
            yield text_hashes[run_starts(text_hashes)]

    def plausible(self, left: Sets, right: Sets) -> np.ndarray:
        """Return a mask of candidate pairs whose sketches overlap and whose estimated similarity is high enough.

        Two sketches together contain every hash in the union up to the smaller of their maximum values. This is a
        random sample of the union, and the fraction present in both sketches estimates the Jaccard similarity.
        """
        sketches = [
            [hashes[: self.sketch_size] for hashes in side] for side in (left, right)
        ]
        cutoffs = [
            np.array([self._sampled_up_to(hashes) for hashes in side])
            for side in (left, right)
        ]
        left_counts = np.array(
            [sketch.searchsorted(cutoffs[1], "right") for sketch in sketches[0]]
        )
        right_counts = np.array(
            [sketch.searchsorted(cutoffs[0], "right") for sketch in sketches[1]]
        ).T
        overlaps = _count_overlaps(*sketches)
        return overlaps * self.sketch_size >= self.least_shared * (
            left_counts + right_counts - overlaps
        )

    def is_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two sets pass both the sketch filter and the exact Jaccard test."""
        if not self.plausible([left], [right]).item():
            return False
        return self._reaches(
            len(np.intersect1d(left, right, assume_unique=True)), len(left) + len(right)
        )

    def spanning_links(
        self, sets: Sets, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the verified links between the ``left`` and ``right`` indices into ``sets``."""
        candidate_mask = self.plausible(
            [sets[i] for i in left], [sets[i] for i in right]
        )
        if not candidate_mask.any():
            return
        sizes = np.array([len(hashes) for hashes in sets])
        offsets = np.cumsum(sizes) - sizes
        shingle_ids = (
            pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
        )
        last_seen_in = np.full(len(shingle_ids), -1, np.int32)
        component_ids = np.arange(len(sets))
        for node, is_candidate in zip(left, candidate_mask):
            candidates = right[
                is_candidate & (component_ids[right] != component_ids[node])
            ]
            if not len(candidates):
                continue
            last_seen_in[shingle_ids[offsets[node] : offsets[node] + sizes[node]]] = (
                node
            )
            is_shared = (
                last_seen_in[
                    shingle_ids[expand_ranges(offsets[candidates], sizes[candidates])]
                ]
                == node
            )
            overlaps = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            for neighbour in candidates[
                self._reaches(overlaps, sizes[node] + sizes[candidates])
            ]:
                if component_ids[neighbour] != component_ids[node]:
                    component_ids[component_ids == component_ids[neighbour]] = (
                        component_ids[node]
                    )
                    yield node, neighbour

    def _reaches(self, intersection_size, total_size):
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def _sampled_up_to(self, hashes: np.ndarray) -> int:
        return (
            hashes[self.sketch_size - 1]
            if len(hashes) > self.sketch_size
            else np.iinfo(np.int64).max
        )


def _count_overlaps(left: Sets, right: Sets) -> np.ndarray:
    """Count the hashes shared by each pair of left and right sketches, using an inverted index of the right side."""
    hashes = np.concatenate(right)
    order = hashes.argsort()
    hashes = hashes[order]
    sketch_ids = np.repeat(np.arange(len(right)), [len(sketch) for sketch in right])[
        order
    ]
    overlaps = np.empty((len(left), len(right)), np.int64)
    for row, sketch in enumerate(left):
        starts = hashes.searchsorted(sketch)
        ends = hashes.searchsorted(sketch, "right")
        overlaps[row] = np.bincount(
            sketch_ids[expand_ranges(starts, ends - starts)], minlength=len(right)
        )
    return overlaps
