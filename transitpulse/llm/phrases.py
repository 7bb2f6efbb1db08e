"""Executor-side steps of repeated-passage removal: anchor hashing, fragment extraction, verification and matching."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitpulse.llm.blocks import lengths_to_offsets, run_boundaries
from transitpulse.llm.hashing import (
    split_by_text,
    rolling_hashes,
    sliding_minimum,
    split_words,
    word_hashes,
)

AUTOMATON_CHARS = 400_000

_ANCHOR_WORDS = 5


def window_anchors(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's anchor (minimizer): the smallest hash among its short n-grams.

    Identical windows have the same anchor, as do most adjacent windows.
    """
    ngram_size = min(_ANCHOR_WORDS, window_size)
    return sliding_minimum(
        rolling_hashes(hashes, ngram_size), window_size - ngram_size + 1
    )


def extract_fragments(batch: pa.RecordBatch, window_size: int) -> dict:
    """Extract each text's runs of windows whose anchor is in `shared`, using the anchor as the shuffle key (`route`).

    Anchors in `crowded` are hot keys, so their windows are keyed by the full window hash instead to avoid skew.
    """
    words = split_words(batch["text"])
    hashes = word_hashes(words.values)
    offsets = words.offsets.to_numpy()
    anchors = split_by_text(window_anchors(hashes, window_size), words, window_size)
    window_hashes = split_by_text(
        rolling_hashes(hashes, window_size), words, window_size
    )
    parts = []
    for row, (shared_anchors, hot_anchors) in enumerate(
        zip(batch["shared"], batch["crowded"])
    ):
        shuffle_keys = np.where(
            _isin_sorted(anchors[row], hot_anchors), window_hashes[row], anchors[row]
        )
        boundaries = run_boundaries(shuffle_keys)
        runs = np.flatnonzero(
            _isin_sorted(anchors[row][boundaries[:-1]], shared_anchors)
        )
        starts = boundaries[runs]
        ends = boundaries[runs + 1] + window_size - 1
        parts.append(
            (
                np.full(len(runs), row),
                shuffle_keys[starts],
                offsets[row] + starts,
                offsets[row] + ends,
            )
        )
    rows, shuffle_keys, starts, ends = map(np.concatenate, zip(*parts))
    id_columns = {name: batch[name].take(rows) for name in ("node", "doc_id")}
    return {
        **id_columns,
        "route": shuffle_keys,
        "fragment": _join_word_ranges(words.values, starts, ends),
    }


def confirm_passages(fragments: pa.Table, window_size: int) -> pa.Table:
    """Return the runs of windows in each distinct fragment that first occur in a document before its `last_id`.

    The table must contain every fragment for the `route` keys it covers. Windows are compared word by word, not by hash.
    """
    words = split_words(fragments["fragment"].combine_chunks())
    window_counts = np.diff(words.offsets.to_numpy()) - window_size + 1
    row_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = np.arange(len(row_idx)) + row_idx * (window_size - 1)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    buffer = pa.py_buffer(
        np.lib.stride_tricks.sliding_window_view(word_ids, window_size)[starts].ravel()
    )
    windows = pa.Array.from_buffers(
        pa.binary(word_ids.itemsize * window_size), len(row_idx), [None, buffer]
    ).dictionary_encode()
    window_ids = windows.indices.to_numpy()
    min_doc_ids = np.full(len(windows.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, window_ids, fragments["first_id"].to_numpy()[row_idx])
    first_id = min_doc_ids[window_ids]
    boundaries = run_boundaries(row_idx, first_id)
    runs = np.flatnonzero(
        (first_id < fragments["last_id"].to_numpy()[row_idx])[boundaries[:-1]]
    )
    first_window = boundaries[runs]
    last_window = boundaries[runs + 1] - 1
    return pa.table(
        {
            "fragment_key": fragments["fragment_key"].take(row_idx[first_window]),
            "passage": _join_word_ranges(
                words.values, starts[first_window], starts[last_window] + window_size
            ),
            "first_id": first_id[first_window],
        }
    )


def compile_automata(
    passages: Iterable[tuple[str, int]], shard_chars: int
) -> Iterator[ahocorasick.Automaton]:
    """Lazily build Aho-Corasick automata of about `shard_chars` states each, matching whole space-delimited words."""
    automaton, size = ahocorasick.Automaton(), 0
    for passage, first_id in passages:
        automaton.add_word(f" {passage} ", (len(passage) + 1, first_id))
        size += len(passage)
        if size >= shard_chars:
            automaton.make_automaton()
            yield automaton
            automaton, size = ahocorasick.Automaton(), 0
    if size:
        automaton.make_automaton()
        yield automaton


def remove_spans(
    padded_text: str, char_spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove character spans that each start and end at a space.

    Returns the remaining text and the merged spans as word offsets.
    """
    boundaries = [0]
    for start, end in sorted(char_spans):
        if len(boundaries) > 1 and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], end)
        else:
            boundaries += [start, end]
    word_offsets = np.cumsum(
        [padded_text.count(" ", start, end) for start, end in pairwise(boundaries)]
    ).tolist()
    remaining = "".join(
        padded_text[start:end]
        for start, end in zip(boundaries[::2], [*boundaries[1::2], len(padded_text)])
    )
    return remaining[1:-1], list(zip(word_offsets[::2], word_offsets[1::2]))


def _isin_sorted(values: np.ndarray, sorted_keys: pa.ListScalar) -> np.ndarray:
    keys = sorted_keys.values.to_numpy()
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys.take(np.searchsorted(keys, values), mode="clip") == values


def _join_word_ranges(
    words: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    offsets = lengths_to_offsets(ends - starts)
    indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.take(indices)),
        pa.scalar(" ", words.type),
    )
