"""Tokenize texts with a `tokenizers` file, caching token ids to avoid re-encoding repeated words.

BPE tokenizers pre-tokenize text into words and never merge across them. Texts can therefore be split at word
boundaries, encoding only the chunks missing from the worker's cache and concatenating the ids. If this changes the
ids of a probe text, the encoder falls back to tokenizing whole texts.
"""

import os
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from transitpulse.llm.blocks import lengths_to_offsets, utf8_bytes

ENCODING_BLOCK_BYTES = 4 << 20

_REMEMBERED_BYTES = 4 << 20
_CHUNKS_PER_CALL = 256
_PROBE_TEXT = "It's a  test, isn't it?! Été, déjà.\n\nNew line \n 12.5 units; x:y ΟΔΟΣ. 日本 語 end. "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under TOKENIZER_DIR."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


class BroadcastTokenizer:
    """A tokenizer whose definition is read on the driver and broadcast once."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_id` after each text, and per-text offsets. Call within a task."""
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its chunk cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = ChunkEncoder(worker_state["definition"])
        ids, offsets = worker_state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class ChunkEncoder:
    """A caching encoder that matches `Tokenizer.encode(text, add_special_tokens=False)` and never truncates or pads."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Non-ASCII whitespace starts with one of these four bytes, and an added token terminates the preceding text.
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [0xC2, 0xE1, 0xE2, 0xE3, *(token.encode()[0] for token in added_tokens)]
        ] = False
        self.cuts_words = True
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self.cuts_words = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Null text is treated as empty."""
        data, text_offsets = utf8_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets, self._starts_word)
            if self.cuts_words
            else np.unique(text_offsets)
        )
        chunks = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(data),
        )
        dict_encoded = chunks.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, chunks: pa.StringArray) -> pa.ListArray:
        """Look up distinct chunks in the cache and encode the misses. Least recently used entries are evicted first."""
        positions = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        unused = np.flatnonzero(positions < 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_word = (
            pc.utf8_is_alpha(pc.ascii_ltrim(chunks.take(misses), " ")).to_numpy(False)
            & self.cuts_words
        )
        word_misses = misses[is_word]
        other_misses = misses[~is_word]
        cache_indices[np.concatenate([word_misses, other_misses])] = len(
            self._ids
        ) + np.arange(len(misses))
        encoded_words = map(
            self._encode_together, _batch_chunks(chunks.take(word_misses))
        )
        all_ids = pa.concat_arrays(
            [
                self._ids,
                *encoded_words,
                *map(self._encode_apart, _batch_chunks(chunks.take(other_misses))),
            ]
        )
        unused = unused[
            np.cumsum(pc.binary_length(self._chunks).to_numpy()[unused])
            <= _REMEMBERED_BYTES
        ]
        self._chunks = pa.concat_arrays([chunks, self._chunks.take(unused)])
        self._ids = all_ids.take(np.concatenate([cache_indices, unused]))
        return self._ids[: len(chunks)]

    def _encode_apart(self, chunks: Sequence[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoding.ids, np.int32)
        )

    def _encode_together(self, words: Sequence[str]) -> pa.ListArray:
        """Encode alphabetic words as one string (a third faster), delimited by a digit that forms its own token."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["0".join([*words, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        ends = np.flatnonzero(ids == ids[-1:])
        if len(ends) != len(words):
            return self._encode_apart(words)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.diff(ends, prepend=-1) - 1), np.delete(ids, ends)
        )


def _batch_chunks(chunks: pa.StringArray) -> Iterator[tuple[str, ...]]:
    return batched(chunks.to_numpy(zero_copy_only=False).tolist(), _CHUNKS_PER_CALL)


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Return byte offsets that no token crosses, including the boundaries between texts."""
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[text_offsets] = True
    is_boundary = starts_text.copy()

    # The last whitespace before a word starts a token: a space prefixes the word, while a newline is its own token.
    whitespace_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    whitespace_offsets = whitespace_offsets[~starts_text[whitespace_offsets + 1]]
    whitespace_offsets = whitespace_offsets[starts_word[data[whitespace_offsets + 1]]]
    is_boundary[whitespace_offsets] = True
    is_boundary[whitespace_offsets[data[whitespace_offsets] == ord("\n")] + 1] = True

    # A period or comma after a lowercase letter also starts a token.
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    ] = True
    return np.flatnonzero(is_boundary)
