"""Match many glob patterns at once with the bit-parallel Shift-And algorithm.

Each pattern occupies a range of bits in a shared state vector: a start bit, then one bit per character to match.
Each input character shifts the vector by one and applies that character's mask, which advances all patterns
together. A ``*`` needs no bit of its own; it is a self-loop on the preceding bit. The vector spans as many 64-bit
words as the patterns need, and the shift carries across words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

_WORD_BITS = 64
_WORDS_PER_BATCH = 1 << 16
_MIN_VECTORIZED_TEXTS = 4
_TOKEN_PATTERN = re.compile(
    r"\\(?P<escaped>.)|\[(?P<negated>!?)(?P<members>[^\]]+)\]|(?P<plain>.)", re.DOTALL
)


class WildcardAutomaton:
    """Matches whole texts against glob patterns with ``*``, ``?``, ``[a-z]``, ``[!a-z]`` and backslash escapes."""

    def __init__(self, patterns: Sequence[str]):
        start_bits = []
        loop_bits = []
        final_bits = []
        transitions = {}
        bit = -1
        for pattern in patterns:
            start_bits.append(bit := bit + 1)
            for token in _TOKEN_PATTERN.finditer(pattern):
                if token["plain"] == "*":
                    loop_bits.append(bit)
                else:
                    transitions[bit := bit + 1] = _parse_character_ranges(token)
            final_bits.append(bit)

        self._words = max(bit, 0) // _WORD_BITS + 1
        self._start, self._loop, self._final = (
            self._mask(start_bits),
            self._mask(loop_bits),
            self._mask(final_bits),
        )
        self._final_bits = np.array(final_bits, np.int64)
        # Code points between two adjacent range bounds form an equivalence class and share a mask.
        bounds = {
            bound
            for _, ranges in transitions.values()
            for low, high in ranges
            for bound in (low, high + 1)
        }
        self._edges = np.array(sorted({0, *bounds}))
        self._expecting = np.zeros((len(self._edges), self._words), np.uint64)
        for bit_index, (negated, ranges) in transitions.items():
            in_range = np.zeros(len(self._edges), bool)
            for low, high in ranges:
                in_range |= (low <= self._edges) & (self._edges <= high)
            self._expecting[in_range != negated, bit_index // _WORD_BITS] |= np.uint64(
                1 << bit_index % _WORD_BITS
            )

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or the pattern count if none matches."""
        lengths = np.array([len(text) for text in texts], np.int64)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        classes = np.searchsorted(self._edges, code_points, side="right") - 1
        starts = np.cumsum(lengths) - lengths
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(_WORDS_PER_BATCH // self._words, 1)
        for rows in (
            longest_first[offset : offset + batch_size]
            for offset in range(0, len(texts), batch_size)
        ):
            matches[rows] = self._lowest_pattern(
                self._run(classes, starts[rows], lengths[rows]) & self._final
            )
        return matches

    def _run(
        self, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's final state. Texts must be sorted longest first, so the active ones form a prefix."""
        states = np.tile(self._start, (len(starts), 1))
        batched_steps = lengths[_MIN_VECTORIZED_TEXTS:].max(initial=0)
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(batched_steps)).tolist()
        ):
            state = states[:num_active]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> _WORD_BITS - 1
            shifted &= self._expecting[classes[starts[:num_active] + position]]
            state &= self._loop
            state |= shifted
        for row in np.flatnonzero(lengths > batched_steps):
            states[row] = self._run_alone(
                states[row],
                classes[starts[row] + batched_steps : starts[row] + lengths[row]],
            )
        return states

    def _run_alone(self, state_words: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Process one text with its state in a Python integer, for when too few remain to amortize NumPy overhead."""
        masks = (state_words, self._loop, *self._expecting)
        state, loop_mask, *class_masks = (
            int.from_bytes(mask.astype("<u8").tobytes(), "little") for mask in masks
        )
        for character_class in classes.tolist():
            state = state << 1 & class_masks[character_class] | state & loop_mask
        return np.frombuffer(state.to_bytes(state_words.nbytes, "little"), "<u8")

    def _lowest_pattern(self, accepted: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(
            accepted.astype("<u8").view(np.uint8), axis=1, bitorder="little"
        )
        pattern_indices = np.searchsorted(self._final_bits, bits.argmax(axis=1))
        return np.where(accepted.any(axis=1), pattern_indices, len(self._final_bits))

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        return np.packbits(
            np.isin(np.arange(self._words * _WORD_BITS), bits), bitorder="little"
        ).view("<u8")


def _parse_character_ranges(token: re.Match) -> tuple[bool, list[tuple[int, int]]]:
    """Parse a glob token into a negation flag and a list of inclusive code point ranges."""
    if token["plain"] == "?":
        return True, []
    if token["members"]:
        ranges = re.findall(r"(.)(?:-(.))?", token["members"], re.DOTALL)
        return bool(token["negated"]), [
            (ord(low), ord(high or low)) for low, high in ranges
        ]
    code_point = ord(token["plain"] or token["escaped"])
    return False, [(code_point, code_point)]
