"""Rule-based quality filtering using text statistics and a likelihood ratio against trusted text.

Word unigrams and bigrams are hashed into buckets, and the trusted and raw corpora are each modelled as a multinomial
over the buckets (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A
document's log-likelihood ratio per n-gram is near zero if it resembles trusted text, and negative if it consists
of n-grams found only in the raw corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from joblens.llm.batches import chunks, map_text_batches, to_raw_bytes, to_struct_array
from joblens.llm.sampling import sample_ids
from joblens.llm.tables import with_fields
from joblens.llm.words import Words, factorize

SYMBOLS = b"#*$%&|<>"

_NGRAM_WIDTHS = (1, 2)
_REPEAT_WIDTH = 3
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


@dataclass(frozen=True, eq=False)
class QualityRules:
    """Fitted quality rules. ``log_ratios`` holds log(trusted probability / raw probability) for each bucket."""

    log_ratios: np.ndarray
    least_log_ratio: float = -0.12
    least_words: int = 50
    most_repeated_percent: int = 50

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of statistics and filter results for the full, untruncated text.

        - ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and of code points in them.
        - ``n_symbols``: number of characters that are in `SYMBOLS`.
        - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
        - ``base_failed``: whether the text has too few words or too many repeated words.
        - ``log_ratio``: mean log-likelihood ratio of the text's n-grams, or 0 if it has none.
        - ``kept``: whether the base rules passed and the ratio is at least ``least_log_ratio``.

        A null text is treated as empty and fails. Identical texts always get identical results.
        """
        return map_text_batches(text, _RESULT_SCHEMA, lambda: self._judge)

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the fields of `assess` to every row, including duplicates, replacing columns of the same name.

        Only ``text`` is read, so nulls in other columns have no effect. Empty input produces empty output.
        """
        return with_fields(documents, self.assess())

    def keep_passing(self, documents: DataFrame) -> DataFrame:
        """Return the rows that pass all rules, unchanged."""
        return documents.filter(self.assess()["kept"])

    def _judge(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        repeat_counts = _count_repeated_words(words)
        failed = (words.counts < self.least_words) | (
            100 * repeat_counts > self.most_repeated_percent * words.counts
        )
        buckets_by_width = _hash_ngrams(words, len(self.log_ratios))
        total = sum(
            words.sum_per_text(self.log_ratios[bucket_ids], width)
            for width, bucket_ids in buckets_by_width.items()
        )
        log_ratio = total / np.maximum(
            sum(map(words.window_counts, buckets_by_width)), 1
        )
        return to_struct_array(
            n_words=words.counts,
            word_chars=words.sum_per_text(
                pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
            ),
            n_symbols=_symbols(texts),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=repeat_counts,
            base_failed=failed,
            kept=~failed & (log_ratio >= self.least_log_ratio),
            log_ratio=log_ratio,
        )


def fit_quality_rules(
    raw: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 1 << 18,
    prior_count: float = 30.0,
    **thresholds: float,
) -> QualityRules:
    """Fit log ratios from the n-gram counts of ``text`` in both tables. ``thresholds`` are passed to `QualityRules`.

    Each bucket's trusted count is divided by its expected count under the raw distribution, after adding
    ``prior_count`` to both. This smoothing makes sparse buckets neutral. If either corpus is empty, all are neutral.
    """
    raw_counts = count_ngrams(raw, num_buckets)
    trusted_counts = count_ngrams(trusted, num_buckets)
    if not raw_counts.any():
        return QualityRules(np.zeros(num_buckets), **thresholds)
    raw_probs = raw_counts / raw_counts.sum()
    ratios = (trusted_counts + prior_count) / (
        raw_probs * trusted_counts.sum() + prior_count
    )
    return QualityRules(np.log(ratios / (ratios @ raw_probs)), **thresholds)


def sample_trusted_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int = 250_000
) -> DataFrame:
    """Sample the full texts of up to ``max_rows`` documents that have quality 1 in ``labels (doc_id, quality)``."""
    good_labels = labels.filter(col("quality") == 1).select(
        "doc_id", lit(True).alias("label")
    )
    # With a single label there are at most ``max_rows`` ids. Broadcast them to avoid shuffling every text.
    sampled_ids = broadcast(sample_ids(good_labels, max_rows).select("doc_id"))
    return documents.select("doc_id", "text").join(sampled_ids, "doc_id", "left_semi")


def count_ngrams(documents: DataFrame, num_buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for texts in chunks(batch["text"]):
                bucket_ids = np.concatenate(
                    list(_hash_ngrams(Words.of(texts), num_buckets).values())
                )
                counts += np.bincount(bucket_ids, minlength=num_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = documents.select(col("text").cast("string")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), num_buckets
    )


def _hash_ngrams(words: Words, num_buckets: int) -> dict[int, np.ndarray]:
    hashes = words.word_hashes()
    return {
        width: (words.window_hashes(width, hashes) % np.uint64(num_buckets)).astype(
            np.int64
        )
        for width in _NGRAM_WIDTHS
    }


def _symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = to_raw_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    is_duplicate = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.ids
    ]
    is_duplicate[
        np.unique(lines.window_codes(1, per_text=True), return_index=True)[1]
    ] = False
    return lines.sum_per_text(is_duplicate)


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_ids = factorize(words.window_codes(_REPEAT_WIDTH, per_text=True))
    starts = words.window_starts(_REPEAT_WIDTH)[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(_REPEAT_WIDTH):
        is_repeated[starts + offset] = True
    return words.sum_per_text(is_repeated)
