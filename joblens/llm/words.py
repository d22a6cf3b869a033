"""Dictionary-encode texts as arrays of word ids, so sliding windows (n-grams) reduce to array arithmetic."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from joblens.llm.batches import as_bytes, byte_lengths

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio, the standard multiplier for hash mixing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. ``ids`` index into ``vocabulary``; ``counts`` holds words per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> Words:
        """Build from one list of strings per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        non_empty = (byte_lengths(encoded.dictionary) > 0)[ids]
        text_indices = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
        return cls(
            encoded.dictionary,
            ids[non_empty].astype(np.int64),
            np.bincount(text_indices, minlength=len(word_lists)),
        )

    def owners(self, width: int = 1) -> np.ndarray:
        """Return the index of the text that contains each window of ``width`` words."""
        return np.repeat(np.arange(len(self.counts)), self.window_counts(width))

    def window_counts(self, width: int) -> np.ndarray:
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the offset in ``ids`` of each window of ``width`` words that lies within a single text."""
        text_indices = self.owners()
        return np.flatnonzero(
            text_indices[width - 1 :]
            == text_indices[: max(len(text_indices) - width + 1, 0)]
        )

    def sum_per_text(self, values: np.ndarray, width: int = 1) -> np.ndarray:
        """Sum ``values``, which has one entry per window, for each text."""
        counts = self.window_counts(width)
        totals = np.zeros(len(counts), np.result_type(values, np.int64))
        totals[counts > 0] = np.add.reduceat(
            values, (np.cumsum(counts) - counts)[counts > 0], dtype=totals.dtype
        )
        return totals

    def padded(self, width: int) -> Words:
        """Pad each text shorter than ``width`` with empty words to fill one window. Texts with no words stay empty."""
        pad_counts = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        ids = np.insert(
            self.ids,
            np.repeat(np.cumsum(self.counts), pad_counts),
            len(self.vocabulary),
        )
        return Words(
            pa.concat_arrays([self.vocabulary, pa.array([""])]),
            ids,
            self.counts + pad_counts,
        )

    def window_codes(self, width: int, per_text: bool = False) -> np.ndarray:
        """Encode each window as an integer. Two codes are equal if and only if their word sequences are.

        With ``per_text``, codes are scoped to each text, and all codes of a text are less than those of the next.
        """
        starts = self.window_starts(width)
        radix = len(self.vocabulary)
        codes, upper_bound = (
            (self.owners(width), len(self.counts))
            if per_text
            else (np.zeros_like(starts), 1)
        )
        for offset in range(width):
            if upper_bound * radix >= 1 << 63:
                codes, upper_bound = factorize(codes), len(codes)
            codes = codes * radix + self.ids[starts + offset]
            upper_bound = upper_bound * radix
        return codes

    def word_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64
        )[self.ids]

    def window_hashes(self, width: int, word_hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each window. Unlike window codes, hashes are stable across tasks."""
        starts = self.window_starts(width)
        hashes = np.full(len(starts), width, np.uint64)
        for offset in range(width):
            hashes = (hashes ^ word_hashes[starts + offset]) * _GOLDEN_RATIO_64
            hashes ^= hashes >> np.uint64(32)
        return hashes


def factorize(codes: np.ndarray) -> np.ndarray:
    """Map distinct codes to consecutive integers from 0, in order of first appearance."""
    return pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
