"""Byte-pair encoding (BPE): merge characters into vocabulary pieces in score order.

A fragment's merge queue holds every pair of adjacent symbols that forms a piece. The highest-scoring pair is merged
first (the leftmost on a tie) and any resulting pairs are enqueued, until the queue is empty.

Word-length fragments are processed together with vectorised array operations. Each iteration scans the whole
fragment, so long fragments use a heap instead. Both paths produce the same merges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from joblens.llm.batches import find_run_starts

_NONE = -1
_LONGEST_IN_STEP = 48


class MergeQueue:
    """Applies BPE merges. A symbol is a piece id, or ``first_character`` plus an out-of-vocabulary code point."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self.first_character = len(scores)
        self._ids = ids
        self._costs = {piece: -scores[piece_id] for piece, piece_id in ids.items()}
        self._ranks = np.unique(
            np.append(np.negative(scores), np.inf), return_inverse=True
        )[1]
        characters = [piece for piece in ids if len(piece) == 1]
        self._of_character = np.arange(0x110000, dtype=np.int32) + self.first_character
        self._of_character[list(map(ord, characters))] = [
            ids[piece] for piece in characters
        ]
        merges = [
            (self._symbol(piece[:split]) << 32 | self._symbol(piece[split:]), piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if (split == 1 or piece[:split] in ids)
            and (split == len(piece) - 1 or piece[split:] in ids)
        ]
        self._pairs, self._pieces = np.array(
            [*sorted(merges), (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()

    def merge(self, text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``text`` into fragments of the given ``lengths``; return the merged symbols and fragment offsets."""
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        is_long = lengths > _LONGEST_IN_STEP
        result = np.full(len(text), _NONE)
        for start, stop in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            symbols = list(
                map(self._symbol, merge_symbols(text[start:stop], self._costs))
            )
            result[start : start + len(symbols)] = symbols

        positions = np.flatnonzero(np.repeat(~is_long, lengths))
        fragment_ids = np.repeat(np.arange(len(lengths)), lengths)[positions]
        symbols = self._of_character[to_code_points(text)[positions]].astype(np.int64)
        # For each symbol, the id of the piece it would form with the next symbol, or _NONE.
        candidates = self._joined(symbols, fragment_ids, np.arange(len(symbols)))
        while len(symbols):
            starts = find_run_starts(fragment_ids)
            best_indices = (
                np.minimum.reduceat(
                    self._ranks[candidates] << 32 | np.arange(len(candidates)), starts
                )
                & 0xFFFFFFFF
            )
            can_merge = candidates[best_indices] != _NONE
            is_active = np.repeat(can_merge, np.diff(starts, append=len(candidates)))
            best_indices = best_indices[can_merge]
            result[positions[~is_active]] = symbols[~is_active]
            symbols[best_indices], is_active[best_indices + 1] = (
                candidates[best_indices],
                False,
            )
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            fragment_ids = fragment_ids[active]
            positions = positions[active]
            candidates = candidates[active]
            merged_indices = np.searchsorted(active, best_indices)
            stale_indices = np.concatenate(
                [np.maximum(merged_indices - 1, 0), merged_indices]
            )
            candidates[stale_indices] = self._joined(
                symbols, fragment_ids, stale_indices
            )
        output_positions = np.flatnonzero(result != _NONE)
        return result[output_positions], np.searchsorted(output_positions, offsets)

    def _symbol(self, text: str) -> int:
        return (
            self._ids[text] if text in self._ids else self.first_character + ord(text)
        )

    def _joined(
        self, symbols: np.ndarray, fragment_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(symbols) - 1)
        pairs = symbols[left] << 32 | symbols[right]
        indices = np.searchsorted(self._pairs, pairs)
        is_piece = (
            (self._pairs[indices] == pairs)
            & (left < right)
            & (fragment_ids[left] == fragment_ids[right])
        )
        return np.where(is_piece, self._pieces[indices], _NONE)


def merge_symbols(text: str, costs: Mapping[str, float]) -> list[str]:
    """Merge the characters of ``text``, lowest cost first, until no adjacent pair forms a piece in ``costs``.

    Each symbol is stored at the index of its first character. A heap entry is stale if either of its symbols has
    since been part of another merge, in which case the pair no longer ends where the entry's piece does.
    """
    symbols, length = list(text), len(text)
    heap = [
        (costs[piece], i, piece)
        for i in range(length - 1)
        if (piece := text[i : i + 2]) in costs
    ]
    heapify(heap)
    while heap:
        _, start, piece = heappop(heap)
        middle = start + len(symbols[start])
        end = start + len(piece)
        if not start < middle < end or middle + len(symbols[middle]) != end:
            continue
        symbols[start], symbols[middle] = piece, ""
        if end < length and (candidate := piece + symbols[end]) in costs:
            heappush(heap, (costs[candidate], start, candidate))
        if start:
            start -= 1
            while not symbols[start]:
                start -= 1
            if (candidate := symbols[start] + piece) in costs:
                heappush(heap, (costs[candidate], start, candidate))
    return list(filter(None, symbols))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
