"""Vectorized compressed bitmaps over a segment of documents.

Term frequencies are stored as a bit-sliced index (O'Neil and Quass, "Improved Query Performance with Variant
Indexes", 1997). Each term has one bitmap per *bit plane*: plane k marks the documents in which the term's frequency
has bit k set. Only the nonzero words of each bitmap are stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from joblens.llm.batches import from_raw_bytes, to_raw_bytes, find_run_starts

# Each word covers 16 documents. Its 16-bit address is the bit plane followed by the word's index in the segment.
_WORD_SHIFT, _PLANE_SHIFT, _TERM_SHIFT = 4, 11, 16
_ADDRESS_MASK = (1 << _TERM_SHIFT) - 1
_PLACE_MASK = (1 << _PLANE_SHIFT) - 1
_SLOT_BITS = _PLANE_SHIFT + _WORD_SHIFT
_ENTRY_DTYPE = np.dtype([("address", "<u2"), ("word", "<u2")])

SEGMENT_SLOTS = 1 << _SLOT_BITS


@dataclass(frozen=True)
class Bitmaps:
    """Sparse term bitmaps. ``keys`` is sorted ascending and packs the term and address of each entry in ``words``."""

    keys: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, slots: np.ndarray) -> Bitmaps:
        """Build bitmaps from each occurrence's term id (below 2^47) and document slot within the segment."""
        postings, counts = np.unique(terms << _SLOT_BITS | slots, return_counts=True)
        slots = postings & SEGMENT_SLOTS - 1
        keys = postings >> _SLOT_BITS << _TERM_SHIFT | slots >> _WORD_SHIFT
        bits = (1 << slots % (1 << _WORD_SHIFT)).astype(np.uint16)
        planes = [
            np.flatnonzero(counts >> plane & 1)
            for plane in range(int(counts.max(initial=1)).bit_length())
        ]
        return cls.merged(
            [
                cls(keys[idx] | plane << _PLANE_SHIFT, bits[idx])
                for plane, idx in enumerate(planes)
            ]
        )

    @classmethod
    def merged(cls, parts: Sequence[Bitmaps]) -> Bitmaps:
        """Merge bitmaps by taking the bitwise OR of words with the same key."""
        keys = np.concatenate([part.keys for part in parts])
        words = np.concatenate([part.words for part in parts])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = find_run_starts(keys)
        return cls(keys[starts], np.bitwise_or.reduceat(words[order], starts))

    @classmethod
    def from_binary(cls, serialized: pa.Array) -> Bitmaps:
        """Deserialize the output of `to_binary`, using row indices as term ids."""
        data, offsets = to_raw_bytes(serialized.cast(pa.binary()))
        entries = data.view(_ENTRY_DTYPE)
        rows = np.repeat(
            np.arange(len(serialized)), np.diff(offsets) // _ENTRY_DTYPE.itemsize
        )
        return cls(rows << _TERM_SHIFT | entries["address"], entries["word"].copy())

    def to_binary(self) -> pa.Array:
        """Serialize all bit planes into one binary value per term, in `terms` order."""
        entries = np.empty(len(self.keys), _ENTRY_DTYPE)
        entries["address"], entries["word"] = self.keys & _ADDRESS_MASK, self.words
        return from_raw_bytes(
            entries.view(np.uint8),
            np.append(self._starts(), len(entries)) * _ENTRY_DTYPE.itemsize,
        )

    def terms(self) -> np.ndarray:
        return self.keys[self._starts()] >> _TERM_SHIFT

    def occurrences(self) -> np.ndarray:
        """Return the total frequency of each of the `terms`: the sum of each plane k's popcount times 2^k."""
        return np.add.reduceat(
            np.bitwise_count(self.words) << self._planes(), self._starts()
        )

    def documents(self) -> np.ndarray:
        """Return the document frequency of each of the `terms`: the popcount of the OR of its planes."""
        single_plane = Bitmaps(self.keys & ~(_ADDRESS_MASK ^ _PLACE_MASK), self.words)
        return Bitmaps.merged([single_plane]).occurrences()

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term, slot and weight of each set bit. Weights sum to the term frequency per (term, slot)."""
        set_bits = np.flatnonzero(
            np.unpackbits(
                self.words.astype("<u2").view(np.uint8), bitorder="little"
            ).view(bool)
        )
        word_idx = set_bits >> _WORD_SHIFT
        bit_idx = set_bits % (1 << _WORD_SHIFT)
        keys = self.keys[word_idx]
        return (
            keys >> _TERM_SHIFT,
            (keys & _PLACE_MASK) << _WORD_SHIFT | bit_idx,
            (1 << self._planes())[word_idx],
        )

    def _planes(self) -> np.ndarray:
        return (self.keys & _ADDRESS_MASK) >> _PLANE_SHIFT

    def _starts(self) -> np.ndarray:
        return find_run_starts(self.keys >> _TERM_SHIFT)
