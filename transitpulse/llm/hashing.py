"""Words, rolling hashes and sliding minima, computed on whole arrays inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from transitpulse.llm.blocks import lengths_to_offsets

# Odd 64-bit multipliers: the golden ratio, and one from the finalizer of SplitMix64.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def split_words(texts: pa.Array) -> pa.ListArray:
    """The runs of characters between ASCII white space. A null text has none."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    filled = pc.binary_length(pieces.values).to_numpy() > 0
    return pa.ListArray.from_arrays(
        lengths_to_offsets(filled)[pieces.offsets.to_numpy()],
        pieces.values.filter(filled),
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash per word, the same in every process."""
    coded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[coded.indices.to_numpy()]


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A signed 64-bit Karp-Rabin hash of every `length` consecutive unsigned symbols.

    Instead of rolling one position at a time, the polynomials of all positions double in length together.
    """
    if len(symbols) < length:
        return np.empty(0, np.int64)
    hashes, covered = symbols, 1
    for bit in bin(length)[3:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(_BASE, covered, 1 << 64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_BASE) + symbols[covered:]
            covered += 1
    # The last symbol moves only the low bits of the polynomial, but the high bits decide which hash is least.
    return ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(_MIX_MULTIPLIER)).view(
        np.int64
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def split_by_text(
    values: np.ndarray, words: pa.ListArray, length: int
) -> list[np.ndarray]:
    """Deal one value per `length` consecutive words out to the texts, leaving out those that span two texts."""
    offsets = words.offsets.to_pylist()
    return [
        values[start : max(start, end - length + 1)]
        for start, end in zip(offsets, offsets[1:])
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending. On short arrays this is several times as fast as `np.unique`."""
    ordered = np.sort(values)
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return ordered[first]
