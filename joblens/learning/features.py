"""Encode string arrays as sparse feature vectors."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, unwrap_udt

_DIMENSIONS_PER_VALUE = 8


def with_hashed_features(
    df: DataFrame, input_col: str, vocab_size: int, max_dimensions: int
) -> DataFrame:
    """Add a binary ``features`` vector by hashing each value in the ``input_col`` array.

    The hash space is much larger than the vocabulary to keep collisions rare. ``max_dimensions`` caps the size of
    the models sent to tasks. Once the cap is reached, collisions increase but no values are dropped.
    """
    num_features = min(
        1 << (vocab_size * _DIMENSIONS_PER_VALUE | 1023).bit_length(), max_dimensions
    )
    return HashingTF(
        inputCol=input_col, outputCol="features", numFeatures=num_features, binary=True
    ).transform(df)


def with_compact_hashed_features(
    df: DataFrame,
    input_col: str,
    vocab_df: DataFrame,
    vocab_size: int,
    max_dimensions: int,
) -> DataFrame:
    """Apply `with_hashed_features`, keeping only the dimensions used by values in the single-column ``vocab_df``.

    A linear model trained on those values is equivalent, but has at most one coefficient per value.
    """
    if not vocab_size:
        return with_hashed_features(df, input_col, vocab_size, max_dimensions)

    def with_hash_indices(input_df: DataFrame) -> DataFrame:
        active_indices = unwrap_udt("features")["indices"].cast("array<string>")
        encoded_df = with_hashed_features(
            input_df, input_col, vocab_size, max_dimensions
        )
        return encoded_df.withColumn("_dimensions", active_indices).drop("features")

    vectorizer_model = CountVectorizer(
        inputCol="_dimensions", outputCol="features", vocabSize=vocab_size
    ).fit(with_hash_indices(vocab_df.select(array(*vocab_df.columns).alias(input_col))))
    # Clear the per-dimension column metadata, which would otherwise be included in every downstream plan and task.
    return (
        vectorizer_model.transform(with_hash_indices(df))
        .drop("_dimensions")
        .withMetadata("features", {})
    )
