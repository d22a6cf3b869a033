"""Compression-based language identification.

Each language's most frequent words form a raw-content zstandard dictionary. A text is assigned the language whose
dictionary compresses it best. Low-margin predictions are rescored on the text's distinct words against each small
shard of the dictionaries, so that neither repetition nor a single chance match can dominate. If the margin is still
too low, the text is assumed to be too short, multilingual or in an unknown language, and is rejected.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8

from joblens import scratch
from joblens.llm.batches import (
    Kernel,
    as_bytes,
    chunks,
    map_text_batches,
    to_struct_array,
    translate,
)
from joblens.llm.compression import Compressors, split_into_windows
from joblens.llm.sampling import sample_texts
from joblens.llm.tables import with_fields

UNDETERMINED = "und"

_DEFAULT_MIN_MARGIN = 0.2
_PART_BYTES = 1 << 13
_WINDOW_BYTES = 512
# Cap the word length so that text in scripts without spaces is counted in bounded pieces.
_WORD_PATTERN = re.compile(rb"[^ ]{1,48}")
# With the fast strategy, a positive target length disables literal compression, so only matches save space.
_ZSTD_PARAMS = {"strategy": zstandard.STRATEGY_FAST, "min_match": 5, "target_length": 1}
_BLANK_ASCII_NON_LETTERS = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    dictionaries: Mapping[str, bytes]
    least_margin: float = 0.02

    def assess(self, text: Column | str = "text") -> Column:
        """Predict the language of the untruncated text as a struct of ``lang_pred``, ``score`` and ``rejected``.

        The score is the margin: the best language's relative reduction in compressed size over the second best, or 1
        if there is only one language. Texts scoring below ``least_margin`` are rejected but keep their ``lang_pred``.
        Ties go to the language name that sorts first. Null texts and texts without letters are labelled ``und`` with
        score 0 and rejected, as are all texts if the model has no languages.
        """
        valid_text = make_valid_utf8(text)
        return map_text_batches(
            valid_text, "lang_pred string, score double, rejected boolean", self._kernel
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the `assess` fields as columns, replacing any with the same names. Keeps all rows, including duplicates.

        Only ``text`` is read, so nulls in other columns have no effect. Empty input produces empty output.
        """
        return with_fields(documents, self.assess())

    def keep_identified(self, documents: DataFrame) -> DataFrame:
        """Filter out rejected rows, leaving the rest unchanged."""
        return documents.filter(~self.assess()["rejected"])

    def _kernel(self) -> Kernel:
        languages = sorted(self.dictionaries)
        labels = pa.array([*languages, UNDETERMINED])
        dictionaries = [self.dictionaries[language] for language in languages]
        full_compressors = _compressors(dictionaries)
        shard_compressors = [
            _compressors(shard) for shard in _split_dictionaries(dictionaries)
        ]

        def predict_batch(texts: pa.Array) -> pa.Array:
            is_scorable = _has_letter(texts) & bool(languages)
            normalized = _normalize_texts(texts)
            best_lang, margin = _select_best_language(
                full_compressors.sizes(normalized)
            )
            ambiguous = np.flatnonzero(is_scorable & (margin < _DEFAULT_MIN_MARGIN))
            deduped = [
                _join_with_padding(dict.fromkeys(normalized[i].split()))
                for i in ambiguous
            ]
            best_lang[ambiguous], margin[ambiguous] = _select_best_language(
                sum(shard.sizes(deduped) for shard in shard_compressors)
            )
            return to_struct_array(
                lang_pred=labels.take(np.where(is_scorable, best_lang, len(languages))),
                score=np.where(is_scorable, margin, 0),
                rejected=~is_scorable | (margin < self.least_margin),
            )

        return predict_batch


def fit_language_identifier(
    documents: DataFrame,
    rows_per_language: int = 1024,
    dictionary_bytes: int = 1 << 17,
    min_margin: float = 0.02,
    most_bytes: int = 128 << 20,
) -> LanguageIdentifier:
    """Fit a language identifier on ``documents (doc_id, text, lang)``.

    Words are counted over the full text of up to ``rows_per_language`` documents per language. Rows with a null in
    any of the three columns and texts without letters are ignored. All dictionaries are sent to every task, so this
    raises `ValueError` if their total size exceeds ``most_bytes``. The default fits 1,024 full-size dictionaries.
    """

    def fit_group(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        text_chunks = (chunk for batch in batches for chunk in chunks(batch["text"]))
        normalized = (
            text
            for chunk in text_chunks
            for text in _normalize_texts(chunk.filter(_has_letter(chunk)))
        )
        yield pa.record_batch(
            {
                "label": [key[0].as_py()],
                "content": [_build_dictionary(normalized, dictionary_bytes)],
            }
        )

    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    examples = sample_texts(documents, labels, rows_per_language)
    dictionaries = (
        examples.groupBy("label")
        .applyInArrow(fit_group, "label string, content binary")
        .filter(length("content") > 0)
    )
    dictionaries, metrics = scratch.stage_with_metrics(
        dictionaries, bytes=coalesce(F.sum(length("content")), lit(0))
    )
    if metrics["bytes"] > most_bytes:
        raise ValueError(
            f"The dictionaries take {metrics['bytes']} bytes, but only {most_bytes} may go to each task"
        )
    return LanguageIdentifier(
        {language: bytes(content) for language, content in dictionaries.collect()},
        min_margin,
    )


def _build_dictionary(texts: Iterable[bytes], max_bytes: int) -> bytes:
    """Fill a dictionary with the top words by document frequency, distributed round-robin across its shards.

    Frequent words are replicated to as many shards as would contain them in natural text, so that each shard is
    representative of the language.
    """
    doc_freq, term_freq = Counter(), Counter()
    for text in texts:
        words = _WORD_PATTERN.findall(text)
        doc_freq.update(set(words))
        term_freq.update(words)
    num_shards = -(-max_bytes // _PART_BYTES)
    total_bytes = sum(count * (len(word) + 1) for word, count in doc_freq.items())
    ranked = sorted(
        doc_freq,
        key=lambda word: (-doc_freq[word], -term_freq[word], zlib.crc32(word), word),
    )
    selected, free_bytes = [], max_bytes - 1
    for word in ranked:
        copies = min(
            math.ceil(doc_freq[word] * min(max_bytes / total_bytes, 1)),
            num_shards,
            free_bytes // (len(word) + 1),
        )
        selected += [word] * copies
        free_bytes -= copies * (len(word) + 1)
    return (
        _join_with_padding(
            word for i in range(num_shards) for word in selected[i::num_shards]
        )
        if selected
        else b""
    )


def _compressors(dictionaries: Sequence[bytes]) -> Compressors:
    return Compressors(
        dictionaries, zstandard.DICT_TYPE_RAWCONTENT, _WINDOW_BYTES, **_ZSTD_PARAMS
    )


def _split_dictionaries(dictionaries: Sequence[bytes]) -> list[list[bytes]]:
    """Split dictionaries into contiguous shards, indexed by (shard, language). Shorter ones cycle their shards."""
    sharded = [split_into_windows(content, _PART_BYTES) for content in dictionaries]
    return [
        [shards[i % len(shards)] for shards in sharded]
        for i in range(max(map(len, sharded), default=1))
    ]


def _select_best_language(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's best language index and margin. Padding with two infinite sizes guarantees a second best."""
    sizes = np.pad(sizes, ((0, 0), (0, 2)), constant_values=np.inf)
    best, second_best = np.sort(sizes, axis=1)[:, :2].T
    return sizes.argmin(axis=1), 1 - np.divide(
        best, second_best, out=np.ones(len(sizes)), where=np.isfinite(best)
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize to lowercase, single-spaced words, as layout, digits and punctuation carry little language signal."""
    letters = translate(pc.utf8_lower(texts), _BLANK_ASCII_NON_LETTERS)
    return [_join_with_padding(text.split()) for text in as_bytes(letters)]


def _join_with_padding(words: Iterable[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
