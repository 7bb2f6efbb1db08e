"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from transitpulse.llm.blocks import run_boundaries
from transitpulse.llm.hashing import rolling_hashes, sliding_minimum

_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A run of tokens common to the item and the text. Positions are zero-based token offsets."""

    item_start: int
    text_start: int
    length: int


def find_greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until none has at least `min_match` tokens.

    Tiles never overlap and may occur in any order. Ties are broken by the earliest start in the item, then the text.
    """
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = max(min_match, _INITIAL_SEARCH_LENGTH)
    while True:
        heap = sorted(
            _find_maximal_matches(
                item, text, item_unmarked, text_unmarked, search_length
            )
        )
        while heap:
            neg_length, item_pos, text_pos = heapq.heappop(heap)
            item_mask = item_unmarked[item_pos : item_pos - neg_length]
            text_mask = text_unmarked[text_pos : text_pos - neg_length]
            unmarked = item_mask & text_mask
            if unmarked.all():
                item_mask[:] = text_mask[:] = False
                tiles.append(Tile(item_pos, text_pos, -neg_length))
                continue
            for start, end in pairwise(run_boundaries(unmarked).tolist()):
                if unmarked[start] and end - start >= search_length:
                    heapq.heappush(
                        heap, (start - end, item_pos + start, text_pos + start)
                    )
        if search_length == min_match:
            return tiles
        search_length = max(min_match, search_length // 2)


def _find_maximal_matches(
    item: np.ndarray,
    text: np.ndarray,
    item_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, item start, text start) for each maximal match of at least `search_length` unmarked tokens."""
    starts_by_hash = defaultdict(list)
    item_hashes = rolling_hashes(item, search_length)
    text_hashes = rolling_hashes(text, search_length)
    for item_pos in np.flatnonzero(
        sliding_minimum(item_unmarked, search_length)
    ).tolist():
        starts_by_hash[item_hashes[item_pos]].append(item_pos)
    for text_pos in np.flatnonzero(
        sliding_minimum(text_unmarked, search_length)
        & np.isin(text_hashes, list(starts_by_hash))
    ).tolist():
        for item_pos in starts_by_hash[text_hashes[text_pos]]:
            previous_unmarked = (
                item_pos
                and text_pos
                and item_unmarked[item_pos - 1]
                and text_unmarked[text_pos - 1]
            )
            if previous_unmarked and item[item_pos - 1] == text[text_pos - 1]:
                continue
            max_length = min(len(item) - item_pos, len(text) - text_pos)
            item_slice = slice(item_pos, item_pos + max_length)
            text_slice = slice(text_pos, text_pos + max_length)
            is_match = (
                (item[item_slice] == text[text_slice])
                & item_unmarked[item_slice]
                & text_unmarked[text_slice]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= search_length:
                yield -length, item_pos, text_pos
