"""Bottom-k sketches of shingle sets (Broder, 1997) and near-duplicate search within a bounded block of texts."""

import math
from collections import defaultdict
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitpulse.llm.hashing import (
    split_by_text,
    distinct,
    rolling_hashes,
    split_words,
    word_hashes,
)

_PADDING_HASH = np.iinfo(np.int64).max


class SimilarityConfig:
    """Jaccard similarity threshold and sketch parameters for near-duplicate detection.

    A text's shingles are its distinct n-grams of `shingle_words` words, with A-Z lowercased; a shorter text is one
    shingle. Its sketch is the `sketch_size` smallest shingle hashes. The false negative probability for a pair
    exactly at `threshold` is below `false_negative_rate`, and far lower for more similar pairs.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        sketch_size: int = 64,
        false_negative_rate: float = 1e-9,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.shingle_words = shingle_words
        self.sketch_size = sketch_size
        self.least_shared = _min_sketch_overlap(
            sketch_size, threshold, false_negative_rate
        )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = split_words(pc.ascii_lower(texts))
        hashes = word_hashes(words.values)
        shingles = split_by_text(
            rolling_hashes(hashes, self.shingle_words), words, self.shingle_words
        )
        return [
            (
                distinct(shingle_hashes)
                if len(shingle_hashes)
                else rolling_hashes(token_hashes, max(1, len(token_hashes)))
            )
            for shingle_hashes, token_hashes in zip(
                shingles, split_by_text(hashes, words, 1)
            )
        ]

    def plausible(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Return a mask of `other_sketches` that are candidate matches, based on the union sketch's Jaccard estimate."""
        merged = np.sort(
            np.hstack(
                [
                    other_sketches,
                    np.broadcast_to(sketch, (len(other_sketches), len(sketch))),
                ]
            ),
            axis=1,
        )
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_union_sketch = (
            np.cumsum(~is_duplicate, axis=1, dtype=np.int32) <= self.sketch_size
        ) & (merged != _PADDING_HASH)
        overlaps = np.count_nonzero(in_union_sketch & is_duplicate, axis=1)
        sample_sizes = np.count_nonzero(in_union_sketch, axis=1) - overlaps
        return overlaps * self.sketch_size >= self.least_shared * sample_sizes

    def reached(self, intersection_size, union_size):
        """Return whether `intersection_size / union_size` meets the threshold, using exact arithmetic."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


class ComponentMember:
    """A distinct text and the connected component it has been assigned to so far."""

    def __init__(
        self,
        component: int,
        size: int,
        sketch: list[int],
        text: str,
        shingle_words: int,
    ):
        self.component = component
        self.size = size
        self.sketch = sketch
        self._text = text
        self._shingle_words = shingle_words

    @cached_property
    def shingles(self) -> set[bytes]:
        """The full shingle set, as unhashed word n-grams."""
        words = self._text.encode().lower().split()
        length = min(self._shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(length)))))


class BlockIndex:
    """An inverted index over one block's sketches that tracks connected components of near duplicates."""

    def __init__(self, members: list[ComponentMember], config: SimilarityConfig):
        self._residents, self._likeness = members, config
        self._sizes = np.array([member.size for member in members])
        self._sketches = np.full((len(members), config.sketch_size), _PADDING_HASH)
        postings = defaultdict(list)
        for index, member in enumerate(members):
            self._sketches[index, : len(member.sketch)] = member.sketch
            for hash_value in member.sketch:
                postings[hash_value].append(index)
        self._lists = {
            hash_value: np.array(indices) for hash_value, indices in postings.items()
        }
        self._merged_into: dict[int, int] = {}
        self.components = np.array([member.component for member in members])

    def link(
        self, member: ComponentMember, among: int | None = None
    ) -> list[tuple[int, int]]:
        """Merge `member`'s component with those of its near duplicates in the first `among` indexed members.

        Return the pairs of merged components. Texts already in the same component are not compared.
        """
        component = self._current(member.component)
        merged_pairs = []
        for index in self._candidates(member, component, among).tolist():
            other = self._residents[index]
            other_component = int(self.components[index])
            if other_component != component:
                overlap = len(member.shingles & other.shingles)
                if self._likeness.reached(
                    overlap, len(member.shingles) + len(other.shingles) - overlap
                ):
                    merged_pairs.append((component, other_component))
                    self.components[self.components == component] = other_component
                    self._merged_into[component] = other_component
                    component = other_component
        return merged_pairs

    def _candidates(
        self, member: ComponentMember, component: int, among: int | None
    ) -> np.ndarray:
        config = self._likeness
        postings = [
            self._lists[hash_value]
            for hash_value in member.sketch
            if hash_value in self._lists
        ]
        overlaps = np.bincount(
            np.concatenate([np.empty(0, int), *postings]),
            minlength=len(self._residents),
        )
        is_candidate = (
            (self.components != component)
            & (
                overlaps * config.sketch_size
                >= config.least_shared * len(member.sketch)
            )
            & config.reached(
                np.minimum(self._sizes, member.size),
                np.maximum(self._sizes, member.size),
            )
        )
        indices = np.flatnonzero(is_candidate[:among])
        indices = indices[
            config.plausible(np.array(member.sketch), self._sketches[indices])
        ]
        return indices[np.argsort(-overlaps[indices], kind="stable")]

    def _current(self, component: int) -> int:
        while component in self._merged_into:
            component = self._merged_into[component]
        return component


def _min_sketch_overlap(
    sketch_size: int, threshold: float, false_negative_rate: float
) -> int:
    """Return the minimum overlap to require in a full union sketch, keeping misses below `false_negative_rate`.

    Uses the Chernoff bound, which also holds for sampling without replacement (Hoeffding, 1963).
    """

    def lower_tail_bound(overlap: int) -> float:
        ratio = overlap / sketch_size
        complement_term = ((1 - threshold) / (1 - ratio)) ** (sketch_size - overlap)
        return (
            (threshold / ratio) ** overlap * complement_term
            if overlap
            else complement_term
        )

    min_overlap = sum(
        lower_tail_bound(overlap) < false_negative_rate
        for overlap in range(math.ceil(threshold * sketch_size))
    )
    if not min_overlap:
        raise ValueError(
            f"sketches of {sketch_size} values are too small for a threshold of {threshold}"
        )
    return min_overlap
