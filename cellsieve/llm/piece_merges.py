"""The merge algorithm for SentencePiece BPE vocabularies (Kudo and Richardson, 2018).

A word starts as one symbol per character. Its merge candidates are the adjacent pairs that
concatenate to a vocabulary piece. The highest-scoring pair (leftmost on ties) is merged repeatedly
until no candidates remain.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

NO_SYMBOL = -1
# Merging is vectorized for words of up to this many symbols. Longer words each use a heap.
SHORT_WORD = 40


class MergeRule:
    """BPE merge table, built from the ids of a vocabulary's normal pieces and every id's score."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._pairs = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: merged_id
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._index = pd.Index(list(self._pairs), dtype=np.int64)
        self._merged = np.array([*self._pairs.values(), NO_SYMBOL])
        self._scores = np.append(scores, -np.inf).astype(np.float32)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges within each word. Positions freed by merging are set to ``NO_SYMBOL``."""
        result = self._merge_short(symbols, offsets[:-1], np.diff(offsets))
        for i in np.flatnonzero(np.diff(offsets) > SHORT_WORD):
            span = slice(offsets[i], offsets[i + 1])
            result[span] = self._merge_long(symbols[span].tolist())
        return result

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Merge short words in batches of equal length, longest first.

        Each step applies a word's best merge, which shortens it and moves it to the next batch.
        """
        result = np.full(len(symbols), NO_SYMBOL)
        offsets = np.empty((0, 1), int)
        rows = np.empty((0, SHORT_WORD), int)
        for width in range(SHORT_WORD, 0, -1):
            positions = np.arange(width)
            new_offsets = starts[sizes == width, None]
            offsets = np.vstack([offsets, new_offsets])
            rows = np.vstack([rows, symbols[new_offsets + positions]])
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            candidates = self._merged[self._index.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            done = (candidates == NO_SYMBOL).all(axis=1)
            result[offsets[done] + positions] = rows[done]
            if width > 1:
                offsets = offsets[~done]
                rows = rows[~done]
                candidates = candidates[~done]
                best_pos = self._scores[candidates].argmax(axis=1, keepdims=True)
                rows = np.where(positions[:-1] < best_pos, rows[:, :-1], rows[:, 1:])
                np.put_along_axis(
                    rows, best_pos, np.take_along_axis(candidates, best_pos, 1), 1
                )
        return result

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word in O(n log n) time using a heap, skipping stale entries."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def lookup_merge(left: int) -> int | None:
            if left < 0 or next_pos[left] == end:
                return None
            return self._pairs.get(symbols[left] << 32 | symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if (piece := lookup_merge(left)) is not None:
                heapq.heappush(heap, (-self._scores.item(piece), left, piece))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if lookup_merge(left) == piece:
                right = next_pos[left]
                symbols[left], symbols[right] = piece, NO_SYMBOL
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols
