"""Nearest neighbour search within tiles of short sets, in time linear in the number of sets.

Among the sets containing a given subset of a query set, the smallest are the most similar to it, unless another also
shares a larger subset. Sets are therefore grouped by increasingly large subsets, and each query scans only the first
few candidates in each of its groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Each extra item doubles the number of subsets, so longer sets are cheaper to compare pairwise.
MAX_SHORT_SET_SIZE = 10

_ENTRIES_PER_BATCH = 50_000
_CANDIDATES_PER_BATCH = 500_000

# Parallel arrays of query row indices, candidate row indices and similarities.
_Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


class _Sets(NamedTuple):
    """Column arrays for a batch of tiles. Owners are numbered from 0; ``shared`` counts the items in the tile's key."""

    owner: np.ndarray
    size: np.ndarray
    wanted: np.ndarray
    shared: np.ndarray
    asks: np.ndarray
    offers: np.ndarray


def find_neighbours_by_subsets(
    tiles: pa.RecordBatch, threshold: float, k: int
) -> pa.RecordBatch:
    """Find the nearest neighbours of each query set in ``tiles``.

    Each tile must be complete and sorted by id. ``items`` holds only the items after the key.
    """
    owner_codes = np.unique(tiles["owner"].to_numpy(), return_inverse=True)[1]
    sets = _Sets(
        owner_codes,
        *(tiles[name].to_numpy(zero_copy_only=False) for name in _Sets._fields[1:]),
    )
    candidate_batches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    pending_count = 0
    for group_ids, rows, depth in _group_by_subset(tiles, sets, threshold):
        for batch in _scan_group_candidates(sets, group_ids, rows, depth, threshold, k):
            candidate_batches.append(batch)
            pending_count += len(batch[0])
            if pending_count > _CANDIDATES_PER_BATCH:
                candidate_batches = [_select_top_candidates(sets, candidate_batches, k)]
                pending_count = 0
    rows, neighbour_rows, similarity = _select_top_candidates(
        sets, candidate_batches, k
    )
    query_columns = {name: tiles[name].take(rows) for name in ("id", "wanted")}
    neighbour_columns = {
        f"other_{name}": tiles[name].take(neighbour_rows) for name in ("id", "owner")
    }
    return pa.record_batch(
        {**query_columns, **neighbour_columns, "similarity": similarity}
    )


def _group_by_subset(
    tiles: pa.RecordBatch, sets: _Sets, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield ``(group_ids, rows, depth)`` for rows grouped by shared subset, smallest sets first within each group.

    ``depth`` is the number of items that each group shares beyond the key.
    """
    offsets = tiles["items"].offsets.to_numpy()
    offsets = offsets - offsets[0]
    vocabulary, item_codes = np.unique(
        tiles["items"].flatten().to_numpy(), return_inverse=True
    )
    min_extra_overlap = np.ceil(sets.size * threshold - 1e-9).astype(int) - sets.shared

    def expand_subsets(
        subset_keys: np.ndarray, rows: np.ndarray, positions: np.ndarray, depth: int
    ) -> Iterator:
        order = np.argsort(subset_keys, kind="stable")
        subset_keys = subset_keys[order]
        rows = rows[order]
        positions = positions[order]
        is_first = np.r_[True, subset_keys[1:] != subset_keys[:-1]]
        group_ids, owners = np.cumsum(is_first) - 1, sets.owner[rows]
        required_masks = (
            owners != owners[is_first][group_ids],
            sets.asks[rows],
            sets.offers[rows],
        )
        can_match = np.all(
            [np.bincount(group_ids, mask) > 0 for mask in required_masks], axis=0
        )[group_ids]
        group_ids, rows, positions = (
            group_ids[can_match],
            rows[can_match],
            positions[can_match],
        )
        child_counts = np.maximum(
            offsets[rows + 1]
            - positions
            - np.maximum(min_extra_overlap[rows] - depth - 1, 0),
            0,
        )
        for start, end in pairwise(
            [
                *np.unique(np.searchsorted(group_ids, group_ids[::_ENTRIES_PER_BATCH])),
                len(group_ids),
            ]
        ):
            yield group_ids[start:end], rows[start:end], depth
            parents = np.repeat(np.arange(start, end), child_counts[start:end])
            if len(parents):
                item_positions = positions[parents] + _cumcount(parents)
                yield from expand_subsets(
                    group_ids[parents] * len(vocabulary) + item_codes[item_positions],
                    rows[parents],
                    item_positions + 1,
                    depth + 1,
                )

    rows_by_size = np.argsort(sets.size, kind="stable")
    return expand_subsets(
        tiles["tile"].to_numpy()[rows_by_size], rows_by_size, offsets[rows_by_size], 0
    )


def _scan_group_candidates(
    sets: _Sets,
    group_ids: np.ndarray,
    rows: np.ndarray,
    depth: int,
    threshold: float,
    k: int,
) -> Iterator[_Candidates]:
    """Scan each group's candidates in size order, vectorized across all queries.

    A query stops once it has enough matches or the candidates are too large to reach ``threshold``.
    """
    candidates = np.flatnonzero(sets.offers[rows])
    candidates = candidates[
        _cumcount(
            group_ids[candidates] * len(sets.owner) + sets.owner[rows[candidates]]
        )
        < k
    ]
    cursors, ends = (
        np.searchsorted(group_ids[candidates], group_ids, side)
        for side in ("left", "right")
    )
    queries = np.flatnonzero(sets.asks[rows])
    remaining = sets.wanted[rows]
    while len(
        queries := queries[
            (cursors[queries] < ends[queries]) & (remaining[queries] > 0)
        ]
    ):
        query_rows = rows[queries]
        candidate_rows = rows[candidates[cursors[queries]]]
        overlap = sets.shared[query_rows] + depth
        similarity = overlap / (
            sets.size[query_rows] + sets.size[candidate_rows] - overlap
        )
        is_match = (similarity >= threshold) & (
            sets.owner[query_rows] != sets.owner[candidate_rows]
        )
        yield query_rows[is_match], candidate_rows[is_match], similarity[is_match]
        remaining[queries[is_match]] -= 1
        cursors[queries] += 1
        queries = queries[similarity >= threshold]


def _select_top_candidates(
    sets: _Sets, candidate_batches: list[_Candidates], k: int
) -> _Candidates:
    """Deduplicate candidates and keep each query's top ``wanted``, at most ``k`` per owner. Ties go to the lower id."""
    query_rows, candidate_rows, similarity = map(
        np.concatenate, zip(*candidate_batches)
    )
    selected = np.lexsort((candidate_rows, -similarity, query_rows))
    for group_key, limit in ((candidate_rows, 1), (sets.owner[candidate_rows], k)):
        selected = selected[
            _cumcount(query_rows[selected] * len(sets.owner) + group_key[selected])
            < limit
        ]
    selected = selected[
        _cumcount(query_rows[selected]) < sets.wanted[query_rows[selected]]
    ]
    return query_rows[selected], candidate_rows[selected], similarity[selected]


def _cumcount(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    counts = np.empty_like(order)
    counts[order] = np.arange(len(order)) - np.searchsorted(
        sorted_values, sorted_values
    )
    return counts
