"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat, 1990).

An n-gram is a byte plus the `order` bytes before it, packed into one integer with the last byte least significant.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitpulse.llm.blocks import BLOCK_BYTES, lengths_to_offsets, utf8_bytes

MAX_ORDER = 6

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_PAD_BYTE = 0xFF
# Code lengths are summed as fixed-point integers so a text's total does not depend on the other texts in the batch.
_UNITS_PER_BIT = 1 << 28


class _TreeLevel(NamedTuple):
    """The nodes at one depth of a context tree, with their next-byte counts."""

    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # Total count of each node's symbols in its parent context, excluded there after an escape from the node.
    ruled_out: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class ContextTree:
    """A static PPM model of one language, covering contexts of every length up to `order`."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            suffixes, suffix_idx = np.unique(
                _suffix(ngrams, depth), return_inverse=True
            )
            suffix_counts = np.bincount(suffix_idx, counts)
            contexts, node_idx = np.unique(suffixes >> 8, return_inverse=True)
            parent_counts = np.zeros(len(suffixes))
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _suffix(suffixes, depth - 1))
                ]
            sums = (
                np.bincount(node_idx, weights)
                for weights in (suffix_counts, None, parent_counts)
            )
            self._levels.append(_TreeLevel(contexts, *sums, suffixes, suffix_counts))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte.

        Starts at the longest known context and escapes to shorter ones until the byte is found.
        """
        probs = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = np.zeros(len(ngrams))
        excluded_distinct = np.zeros(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = _suffix(ngrams[pending], depth)
            node_idx, has_context = _search_sorted_keys(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = _search_sorted_keys(level.grams, suffixes)
            num_distinct = level.kinds[node_idx] * has_context - excluded_distinct
            mass = level.totals[node_idx] * has_context - excluded_total + num_distinct
            # Escaping costs zero bits when a context has no symbols left after exclusion.
            probs[pending] *= np.where(
                has_ngram, level.counts[ngram_idx], np.maximum(num_distinct, 1)
            ) / np.maximum(mass, 1)
            pending = pending[~has_ngram]
            node_idx = node_idx[~has_ngram]
            has_context = has_context[~has_ngram]
            excluded_total = level.ruled_out[node_idx] * has_context
            excluded_distinct = level.kinds[node_idx] * has_context
        probs[pending] /= 256 - excluded_distinct
        return -np.log2(probs)


def count_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (n-grams, counts) for the lowercased texts. An n-gram may appear in more than one batch."""
    for _, ngrams in _iter_ngram_batches(_pad_texts(texts, order)[0], order):
        yield np.unique(ngrams[ngrams & 0xFF != _PAD_BYTE], return_counts=True)


def compute_code_lengths(
    texts: pa.Array, trees: Sequence[ContextTree], order: int
) -> np.ndarray:
    """Return the total code length in bits of each lowercased text (row) under each context tree (column)."""
    data, offsets = _pad_texts(texts, order)
    scaled_bits = np.zeros((len(texts), len(trees)), np.int64)
    for start, ngrams in _iter_ngram_batches(data, order):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        batch_offsets = np.clip(offsets - start, 0, len(ngrams))
        for column, tree in enumerate(trees):
            costs = np.rint(tree.bits(unique_ngrams) * _UNITS_PER_BIT).astype(
                np.int64
            ) * (unique_ngrams & 0xFF != _PAD_BYTE)
            scaled_bits[:, column] += np.diff(
                lengths_to_offsets(costs.take(indices))[batch_offsets]
            )
    return scaled_bits / _UNITS_PER_BIT


def _pad_texts(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    return np.insert(
        data, np.repeat(offsets[:-1], order), _PAD_BYTE
    ), offsets + order * np.arange(len(offsets))


def _iter_ngram_batches(
    data: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, n-grams) in batches of bounded size, with one n-gram ending at each byte."""
    for start in range(order, len(data), BLOCK_BYTES):
        end = min(start + BLOCK_BYTES, len(data))
        ngrams = np.zeros(end - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : end - lag]
        yield start, ngrams


def _suffix(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & ((1 << 8 * (depth + 1)) - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
