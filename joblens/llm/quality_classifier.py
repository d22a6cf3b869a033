"""Compression-based text quality classification.

One zstandard dictionary is trained on good text and one on bad. A text resembles the class whose dictionary
compresses it better, so the difference in compressed size per byte of text is used as a quality feature.
Logistic regression converts it to a probability. Highly repetitive text compresses to almost nothing with either
dictionary, which hides the difference, so the better compression ratio is used as a second feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, explode, lit

from joblens import scratch
from joblens.llm.batches import Kernel, as_bytes, map_text_batches, to_struct_array
from joblens.llm.compression import Compressors, split_into_windows
from joblens.llm.sampling import sample_texts
from joblens.llm.tables import with_fields

BAD, GOOD = 0, 1

_WINDOW_BYTES = 1024
_ZSTD_PARAMS = {"strategy": zstandard.STRATEGY_DFAST, "min_match": 5}
_CALIBRATION_FOLDS = _NO_FOLD = 4
_L2_PENALTY = 0.1
# Added to every length, because a few bytes saved on a very short text are weak evidence.
_SMOOTHING_BYTES = 200
# Prior on the regression weights: saving 10% of a text's bytes is strong evidence.
_PRIOR_WEIGHTS = np.array([0.0, 50.0, 0.0])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. ``dictionaries`` is (bad, good); ``weights`` holds the intercept and two coefficients."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, float, float]
    threshold: float = 0.3

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score`` (probability of good quality) and ``predicted`` (1 if score >= threshold).

        Texts are not truncated. A null or empty text scores 0, and identical texts get identical scores.
        """
        return map_text_batches(text, "score double, predicted int", self._kernel)

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the fields of `assess` to every row, including duplicates, replacing columns of the same name.

        Only ``text`` is read, so nulls in other columns have no effect. Empty input produces empty output.
        """
        return with_fields(documents, self.assess())

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Return the rows predicted to be good, unchanged."""
        return documents.filter(self.assess()["predicted"] == GOOD)

    def _kernel(self) -> Kernel:
        compressors = _compressors(self.dictionaries)

        def score_batch(texts: pa.Array) -> pa.Array:
            contents = as_bytes(texts)
            scores = _sigmoid(
                _compute_compression_features(compressors, contents) @ self.weights
            ) * [bool(text) for text in contents]
            return to_struct_array(
                score=scores, predicted=(scores >= self.threshold).astype(np.int32)
            )

        return score_batch


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2000,
    dictionary_bytes: int = 1 << 14,
    threshold: float = 0.3,
) -> QualityClassifier:
    """Fit a classifier on ``documents (doc_id, text)`` and ``labels (doc_id, quality)``, where 1 is good and 0 is bad.

    Training uses the full texts of up to ``rows_per_class`` labelled documents per class, with classes reweighted to
    their proportions among all labelled documents. The texts stay on the executors. Null labels, other label values
    and labels without a matching document are ignored. If either class has no examples, every text scores 0.5.
    """
    labelled = labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    labelled = labelled.join(documents.select("doc_id"), "doc_id", "left_semi")
    labelled, metrics = scratch.stage_with_metrics(labelled, good_share=avg("label"))
    examples = sample_texts(documents, labelled, rows_per_class).withColumn(
        "fold", col("place") % _CALIBRATION_FOLDS
    )
    dictionaries = _train_fold_dictionaries(examples, dictionary_bytes)
    if not all(dictionaries[_NO_FOLD]):
        return QualityClassifier((b"", b""), (0.0, 0.0, 0.0), threshold)

    features, is_good = _compute_out_of_fold_features(examples, dictionaries)
    good_share = metrics["good_share"]
    sample_weights = np.where(
        is_good, good_share / is_good.mean(), (1 - good_share) / (1 - is_good.mean())
    )
    return QualityClassifier(
        dictionaries[_NO_FOLD],
        _fit_logistic_regression(features, is_good, sample_weights),
        threshold,
    )


def _train_fold_dictionaries(
    examples: DataFrame, dictionary_bytes: int
) -> list[tuple[bytes, bytes]]:
    """Train a dictionary pair for each held-out fold, in parallel. The `_NO_FOLD` pair uses all examples."""

    def train_group(table: pa.Table) -> pa.Table:
        content = _train_dictionary(
            table.sort_by("place")["text"].cast(pa.large_binary()).to_pylist(),
            dictionary_bytes,
        )
        return (
            table.select(["left_out", "label"])
            .slice(0, 1)
            .append_column("content", pa.array([content]))
        )

    folds = list(range(_NO_FOLD + 1))
    training_sets = examples.withColumn("left_out", explode(lit(folds))).filter(
        "left_out != fold"
    )
    groups = training_sets.repartition(4 * len(folds), "left_out", "label").groupBy(
        "left_out", "label"
    )
    rows = groups.applyInArrow(
        train_group, "left_out int, label int, content binary"
    ).collect()
    dictionaries = {
        (held_out_fold, label): bytes(content) for held_out_fold, label, content in rows
    }
    return [
        (dictionaries.get((fold, BAD), b""), dictionaries.get((fold, GOOD), b""))
        for fold in folds
    ]


def _train_dictionary(texts: Sequence[bytes], dictionary_bytes: int) -> bytes:
    samples = [
        window
        for text in texts
        for window in split_into_windows(_deduplicate_bigrams(text), _WINDOW_BYTES)
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=6, level=3, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw-content dictionary.
        return b"\n".join(dict.fromkeys(samples))


def _deduplicate_bigrams(text: bytes) -> bytes:
    """Remove repeated word bigrams so that a single repetitive text cannot dominate a dictionary."""
    return b" ".join(
        word for _, word in dict.fromkeys(pairwise([b"", *text.split(b" ")]))
    )


def _compressors(dictionaries: Sequence[bytes]) -> Compressors:
    return Compressors(
        dictionaries, zstandard.DICT_TYPE_AUTO, _WINDOW_BYTES, **_ZSTD_PARAMS
    )


def _compute_compression_features(
    compressors: Compressors, texts: Sequence[bytes]
) -> np.ndarray:
    """Return a row per text: bias term, per-byte savings of the good dictionary over the bad, and the better ratio."""
    sizes = compressors.sizes(texts)
    lengths = np.array([max(len(text), 1) for text in texts])
    savings = (sizes[:, BAD] - sizes[:, GOOD]) / (lengths + _SMOOTHING_BYTES)
    return np.column_stack([np.ones(len(texts)), savings, sizes.min(axis=1) / lengths])


def _compute_out_of_fold_features(
    examples: DataFrame, dictionaries: Sequence[Sequence[bytes]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's features and label, using the dictionaries trained without its fold."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = list(map(_compressors, dictionaries))
        for batch in batches:
            for fold in batch["fold"].unique().to_pylist():
                fold_rows = batch.filter(batch["fold"].to_numpy() == fold)
                features = _compute_compression_features(
                    compressors[fold], fold_rows["text"].cast(pa.binary()).to_pylist()
                )
                yield fold_rows.select(["label", "place"]).append_column(
                    "evidence", pa.array(features.tolist())
                )

    rows = sorted(
        examples.mapInArrow(
            extract_features, "label int, place int, evidence array<double>"
        ).collect()
    )
    return np.array([row["evidence"] for row in rows]), np.array(
        [row["label"] == GOOD for row in rows]
    )


def _fit_logistic_regression(
    features: np.ndarray, is_good: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a weighted logistic regression by Newton's method, with weak L2 regularisation towards the prior weights."""
    ridge = np.diag(_L2_PENALTY * features.var(axis=0) + 1e-6)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        delta = weights - _PRIOR_WEIGHTS
        return (
            sample_weights @ np.logaddexp(0, np.where(is_good, -logits, logits))
            + delta @ ridge @ delta / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (scores - is_good)) + ridge @ (
            weights - _PRIOR_WEIGHTS
        )
        step = np.linalg.solve(
            (features.T * (sample_weights * scores * (1 - scores))) @ features + ridge,
            gradient,
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-10:
            return tuple(weights.tolist())
        weights -= step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
