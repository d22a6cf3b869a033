"""MinHash signatures of word shingles, and the two tests that a candidate pair must pass.

The first is a sequential Bayesian test (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", 2012). The second checks the exact Jaccard similarity of the full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, array_distinct, lit, substring, xxhash64

from joblens.llm.batches import (
    from_raw_bytes,
    to_list_array,
    map_text_batches,
    to_raw_bytes,
    find_run_starts,
    to_struct_array,
)
from joblens.llm.words import Words, factorize

# Signatures store one byte per minimum hash, so two different minima collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration and signature computation.

    Texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``. A shingle
    is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text forms a single shingle,
    and a text without words has none. For a pair exactly at the threshold, ``miss_probability`` bounds both the
    probability that it shares no band and the probability that the Bayesian test prunes it. Wider bands produce
    fewer false-positive candidates, but more bands are needed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_width: int = 6
    batch_width: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the miss probability in (0, 1)"
            )
        if min(self.shingle_words, self.band_width, self.batch_width) < 1:
            raise ValueError("Shingles, bands and batches must be at least 1 wide")

    @property
    def match_rate(self) -> float:
        """Probability that two signatures match at a given position when the similarity equals the threshold."""
        return self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.match_rate**self.band_width
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def batches(self) -> int:
        return math.ceil(self.bands * self.band_width / self.batch_width)

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles`` (exact distinct count) and ``signature`` (empty without shingles)."""
        return map_text_batches(
            text, "n_shingles long, signature binary", lambda: self.sketch_texts
        )

    def buckets(self, signature: Column | str) -> Column:
        """Return an array of the signature's LSH bucket ids, one per band."""
        band_starts = range(1, self.bands * self.band_width + 1, self.band_width)
        return array(
            *[
                xxhash64(lit(pos), substring(signature, pos, self.band_width))
                for pos in band_starts
            ]
        )

    def shingle_hashes(self, text: Column | str) -> Column:
        """Return an array with a 64-bit hash of each distinct shingle."""

        def hash_texts(texts: pa.Array) -> pa.Array:
            words = self.words(texts)
            width = self.shingle_words
            hashes = words.window_hashes(width, words.word_hashes()).view(np.int64)
            return to_list_array(pa.array(hashes), words.window_counts(width))

        return array_distinct(map_text_batches(text, "array<long>", lambda: hash_texts))

    def words(self, texts: pa.Array) -> Words:
        return Words.of(pc.ascii_lower(texts)).padded(self.shingle_words)

    def sketch_texts(self, texts: pa.Array) -> pa.Array:
        words = self.words(texts)
        width = self.shingle_words
        counts = words.window_counts(width)
        starts = (np.cumsum(counts) - counts)[counts > 0]
        # Multiplying by an odd number permutes the odd 32-bit integers.
        hashes = (
            words.window_hashes(width, words.word_hashes()) >> np.uint64(32)
        ).astype(np.uint32) | 1
        multipliers = (
            np.random.RandomState(self.seed).randint(
                0, 1 << 32, self.batches * self.batch_width, np.uint32
            )
            | 1
        )
        min_hashes = np.empty((len(multipliers), len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for multiplier, min_hash_row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=min_hash_row
            )
        signatures = ((min_hashes.T * multipliers) >> 24).astype(np.uint8).tobytes()
        distinct_idx = find_run_starts(
            np.sort(words.window_codes(width, per_text=True))
        )
        return to_struct_array(
            n_shingles=np.bincount(
                words.owners(width)[distinct_idx], minlength=len(texts)
            ),
            signature=from_raw_bytes(
                signatures,
                np.concatenate([[0], np.cumsum(counts > 0)]) * len(multipliers),
            ),
        )

    def least_matches(self) -> list[int]:
        """Return the minimum number of matching positions a pair needs after each batch to remain a candidate.

        With a uniform prior, m matches in n positions give the match rate a Beta(m + 1, n - m + 1) posterior. Its
        mass above a rate r equals the probability of at most m successes in n + 1 trials at rate r. Pruning when
        this mass is below e * (1 - r) drops a true match with probability at most e. The miss probability is split
        evenly across the batches.
        """
        rate, min_matches = self.match_rate, []
        prune_threshold = self.miss_probability * (1 - rate) / self.batches
        binomial_pmf = np.array([1 - rate, rate])
        for _ in range(self.batches):
            for _ in range(self.batch_width):
                binomial_pmf = np.convolve(binomial_pmf, [1 - rate, rate])
            min_matches.append(
                int(np.searchsorted(np.cumsum(binomial_pmf), prune_threshold))
            )
        return min_matches


class BayesianTest:
    """Prune pairs of ``rows`` that are unlikely to be near duplicates, based on their ``signature``."""

    def __init__(self, method: MinHash, rows: pa.Table):
        signature_bytes, _ = to_raw_bytes(
            rows["signature"].combine_chunks().cast(pa.binary())
        )
        self._batches = np.ascontiguousarray(
            signature_bytes.reshape(-1, method.batches, method.batch_width).swapaxes(
                0, 1
            )
        )
        self._least_matches = method.least_matches()

    def __call__(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        match_counts = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(self._batches, self._least_matches):
            match_counts += (batch[left] == batch[right]).sum(axis=1)
            is_candidate = match_counts >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            match_counts = match_counts[is_candidate]
            if not len(left):
                break
        return left, right


class ExactTest:
    """Keep pairs of ``rows`` that pass the Bayesian test and whose ``text`` meets the exact Jaccard threshold.

    Shingles are compared by their words rather than their hashes, and the threshold check uses integer arithmetic.
    A pair is skipped if an upper bound on its overlap cannot meet the threshold. The bound counts the shingles each
    side shares with any other row in ``rows`` and takes the smaller count.
    """

    def __init__(self, method: MinHash, rows: pa.Table):
        self._survivors = BayesianTest(method, rows)
        self._threshold = Fraction(method.threshold).limit_denominator(10**6)
        words = method.words(
            rows["text"].combine_chunks().fill_null("").cast(pa.string())
        )
        shingle_ids = factorize(words.window_codes(method.shingle_words))
        ends = np.cumsum(words.window_counts(method.shingle_words))
        self._sets = [
            np.unique(row_shingles) for row_shingles in np.split(shingle_ids, ends[:-1])
        ]
        self._sizes = np.array([len(shingle_set) for shingle_set in self._sets])
        is_shared = np.bincount(np.concatenate(self._sets)) > 1
        self._shareable = np.array(
            [np.count_nonzero(is_shared[shingle_set]) for shingle_set in self._sets]
        )
        self._in_left = np.zeros(len(shingle_ids), bool)

    def __call__(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = self._suffices(
            np.minimum(self._shareable[left], self._shareable[right]), left, right
        )
        left, right = self._survivors(left[is_candidate], right[is_candidate])
        is_similar = self._suffices(self._count_shared(left, right), left, right)
        return left[is_similar], right[is_similar]

    def _count_shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.zeros(len(left), np.int64)
        for start, stop in pairwise([*find_run_starts(left), len(left)]):
            self._in_left[self._sets[left[start]]] = True
            overlap[start:stop] = [
                np.count_nonzero(self._in_left[self._sets[row]])
                for row in right[start:stop]
            ]
            self._in_left[self._sets[left[start]]] = False
        return overlap

    def _suffices(
        self, overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        union_size = self._sizes[left] + self._sizes[right] - overlap
        return (overlap > 0) & (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
