"""Apply BPE merges to words.

Each short word is a row in two contiguous arrays: its token ids and the merge ranks of its adjacent
pairs. Each step merges the lowest-ranked pair and updates the two neighbouring ranks, until no
merges remain. The step is vectorized with NumPy across all words with the same number of tokens.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

# Sentinel for positions left empty by a merge.
REMOVED_TOKEN = -1

_NO_MERGE = np.iinfo(np.uint32).max
# Scanning is quadratic in word length, so longer words use a heap-based merge that gives the same result.
_SHORT_WORD_THRESHOLD = 128


class MergeTable:
    """BPE merge rules that map each pair of token ids to a merged id, in rank order."""

    def __init__(self, merges: Mapping[tuple[int, int], int]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._merged = np.array(list(merges.values()), np.int32)

    def apply(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        max_scan_len: int = _SHORT_WORD_THRESHOLD,
    ) -> np.ndarray:
        """Apply the merges to the words concatenated in ``symbols``, whose sizes are given by ``lengths``.

        Rank ties go to the leftmost pair. Each word's tokens are returned in order within its
        original span, and unused positions are set to ``REMOVED_TOKEN``.
        """
        starts = np.cumsum(lengths) - lengths
        is_short = lengths <= max_scan_len
        tokens = self._scan(symbols, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            tokens[start : start + length] = self._heap(
                array("i", symbols[start : start + length].tolist())
            )
        return tokens

    def _scan(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        tokens = np.full(len(symbols), REMOVED_TOKEN, np.int32)
        max_len = lengths.max(initial=1)
        offsets = starts[:0]
        subwords = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.uint32)
        for width in range(max_len, 0, -1):
            new_offsets = starts[lengths == width]
            unmerged = symbols[new_offsets[:, None] + np.arange(width)]
            offsets = np.concatenate([offsets, new_offsets])
            subwords = np.concatenate([subwords, unmerged])
            if width == 1:
                break
            ranks = np.concatenate(
                [ranks, self._rank(unmerged[:, :-1], unmerged[:, 1:])]
            )
            rows = np.arange(len(offsets))
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[rows, merge_pos]
            has_merge = min_ranks != _NO_MERGE
            tokens[offsets[~has_merge, None] + np.arange(width)] = subwords[~has_merge]

            keep_mask = np.repeat(has_merge[:, None], width, axis=1)
            keep_mask[rows, merge_pos] = False
            offsets = offsets[has_merge]
            merge_pos = merge_pos[has_merge]
            subwords = subwords[keep_mask].reshape(len(offsets), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(offsets), width - 2)
            subwords[np.arange(len(offsets)), merge_pos] = self._merged[
                min_ranks[has_merge]
            ]
            for boundary in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
                boundary = boundary[rows]
                ranks[rows, boundary] = self._rank(
                    subwords[rows, boundary], subwords[rows, boundary + 1]
                )
        tokens[offsets] = subwords[:, 0]
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Missing pairs get -1, which wraps to ``_NO_MERGE`` as uint32."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._index.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index([left << 32 | right for left, right in self._ranks], np.int64)

    def _heap(self, tokens: array) -> array:
        """Merge one word in O(n log n) using a linked list and a heap of (rank, position) pairs packed as integers."""
        size = len(tokens)
        prev_pos = array("q", range(-1, size))
        next_pos = array("q", range(1, size + 1))

        def get_heap_key(pos: int) -> int | None:
            rank = (
                self._ranks.get((tokens[pos], tokens[next_pos[pos]]))
                if pos >= 0 and next_pos[pos] < size
                else None
            )
            return None if rank is None else rank * size + pos

        heap = sorted(key for key in map(get_heap_key, range(size)) if key is not None)
        while heap:
            min_key = heapq.heappop(heap)
            rank, pos = divmod(min_key, size)
            if get_heap_key(pos) != min_key:
                continue
            tokens[pos], tokens[next_pos[pos]] = self._merged[rank], REMOVED_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for key in (get_heap_key(prev_pos[pos]), get_heap_key(pos)):
                if key is not None:
                    heapq.heappush(heap, key)
        return tokens
