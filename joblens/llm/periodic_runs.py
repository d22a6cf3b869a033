"""Detect and collapse periodic runs: spans of text in which a word sequence repeats consecutively.

A *run* is a maximal span whose words repeat at some smallest distance, its period. Under one of the two lexicographic
orders, a rotation of its period is the longest Lyndon word at its position (Bannai et al., "The 'Runs' Theorem",
2017). Each position therefore has only two candidates, regardless of period length. A suffix tree of the text extends
each candidate forwards in constant time. A suffix tree of the reversed text then extends backwards the candidates
that can still reach the minimum length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, get, size, when

from joblens.functions.evaluation import let_bind
from joblens.llm.batches import to_list_array, map_text_batches, to_struct_array
from joblens.llm.suffix_trees import END, RangeMinimumTable, SuffixTrees
from joblens.llm.tables import with_fields
from joblens.llm.words import Words

_RUN_SCHEMA = "struct<start:long,length:long,period:long>"
# Small enough for a chunk's suffix trees to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class RunDetector:
    """Detects runs that span at least ``least_words`` words and at least ``least_repeats`` periods.

    Words are split on ASCII whitespace and compared exactly.
    """

    least_words: int = 6
    least_repeats: float = 4

    def __post_init__(self) -> None:
        if self.least_repeats < 2:
            raise ValueError("A run is at least twice as long as its period")

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct column describing the runs in each text.

        - ``n_words``: the word count.
        - ``runs``: ``(start, length, period)`` of each run, measured in words with a zero-based start and sorted by
          start and then period. Runs may overlap and nest.
        - ``collapsed``: the words joined by single spaces, excluding those in any run after its first period.

        A null or blank text has no words or runs and collapses to an empty string. Texts are never truncated, so a
        task needs about 700 bytes per word of its longest text.
        """
        return map_text_batches(
            text,
            f"n_words long, runs array<{_RUN_SCHEMA}>, collapsed string",
            lambda: self._scan,
            _CHUNK_BYTES,
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the fields of `assess` to every row, including duplicates, replacing columns with the same names.

        Only ``text`` is read, so nulls in other columns have no effect. Empty input returns no rows.
        """
        return with_fields(documents, self.assess())

    def collapse(self, documents: DataFrame) -> DataFrame:
        """Collapse ``text`` in rows that contain a run. Other texts keep their whitespace, and nulls stay null."""
        collapsed = let_bind(
            self.assess(),
            lambda result: when(size(result["runs"]) > 0, result["collapsed"]),
        )
        return documents.withColumn("text", coalesce(collapsed, "text"))

    def _scan(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        text_ends = np.cumsum(words.counts)
        text_idx, start, length, period = self._runs(
            np.insert(words.ids + END + 1, text_ends, END)
        )
        runs = to_struct_array(start=start, length=length, period=period)

        offset = (text_ends - words.counts)[text_idx] + start
        num_bins = len(words.ids) + 1
        deltas = np.bincount(offset + period, minlength=num_bins) - np.bincount(
            offset + length, minlength=num_bins
        )
        keep_mask = np.cumsum(deltas[:-1]) == 0
        return to_struct_array(
            n_words=words.counts,
            runs=to_list_array(runs, np.bincount(text_idx, minlength=len(texts))),
            collapsed=pc.binary_join(
                to_list_array(
                    words.vocabulary.take(words.ids[keep_mask]),
                    words.sum_per_text(keep_mask),
                ),
                " ",
            ),
        )

    def _runs(self, symbols: np.ndarray) -> np.ndarray:
        """Return the sorted runs as an array with four rows: text index, start, length and period."""
        ends = np.flatnonzero(symbols == END)
        sizes = np.diff(ends, prepend=-1)
        trees = SuffixTrees(symbols)

        # The longest Lyndon word at a position ends where the next smaller suffix starts.
        left = np.tile(np.arange(len(symbols)), 2)
        right = np.concatenate(
            [
                RangeMinimumTable(sign * trees.order, int(sizes.max())).next_lesser()
                for sign in (1, -1)
            ]
        )
        within_text = right < np.tile(np.repeat(ends, sizes), 2)
        left, right = left[within_text], right[within_text]

        forward_len = trees.common_extension(left, right)
        del trees
        period = right - left
        min_length = np.maximum(self.least_words, self.least_repeats * period)
        # Every repeat of the Lyndon root finds the same run. Keep the first, which extends back less than one period.
        is_viable = forward_len + 2 * period - 1 >= min_length
        left, period, forward_len, min_length = (
            array[is_viable] for array in (left, period, forward_len, min_length)
        )

        text_idx = np.searchsorted(ends, left)
        backward_len = _extend_backwards(symbols, sizes, text_idx, left, left + period)
        length = backward_len + period + forward_len
        start = left - backward_len - (ends + 1 - sizes)[text_idx]
        runs = np.stack([text_idx, start, length, period])[
            :, (backward_len < period) & (length >= min_length)
        ]
        text_idx, start, _, period = runs
        return runs[:, np.lexsort([period, start, text_idx])]


def _extend_backwards(
    symbols: np.ndarray,
    sizes: np.ndarray,
    text_idx: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the common suffix length before each pair of positions. Builds suffix trees only for queried texts."""
    if not len(text_idx):
        return np.zeros_like(left)
    is_queried = np.bincount(text_idx, minlength=len(sizes)) > 0
    reversed_symbols = np.roll(symbols[np.repeat(is_queried, sizes)][::-1], -1)
    reverse_offset = (
        len(reversed_symbols) - 1 + np.cumsum(sizes * ~is_queried)[text_idx]
    )
    return SuffixTrees(reversed_symbols).common_extension(
        reverse_offset - left, reverse_offset - right
    )


def get_most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the run with the highest exact length-to-period ratio, or null if there is none. Ties go to the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)
