"""Bounded, reproducible samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from joblens import scratch
from joblens.operators.ranking import top_per_group
from joblens.operators.salting import join_salted, salt_mask


@scratch.tidy
def sample_ids(labelled: DataFrame, rows_per_class: int, seed: int = 0) -> DataFrame:
    """Sample up to ``rows_per_class`` distinct ``(doc_id, label)`` rows per label, taking the smallest hashes.

    Hashes are first counted by bit length, so only about twice that many rows of a class reach a single task.
    Rows containing a null are dropped. The result is materialised, so it is broadcast only if it is small.
    """
    valid_rows = labelled.select("doc_id", "label").dropna().distinct()
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1)
    valid_rows = scratch.stage(valid_rows).withColumn(
        "bits", length(F.bin(sample_hash))
    )
    counts = valid_rows.groupBy("label", "bits").agg(
        count("*").alias("count"), salt_mask("doc_id")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("label").orderBy("bits")
    ) - col("count")
    required_buckets = counts.withColumn("before", preceding_count).filter(
        col("before") < rows_per_class
    )
    candidates = join_salted(
        valid_rows,
        required_buckets.select("label", "bits", "lanes"),
        ["label", "bits"],
        "doc_id",
    )
    return top_per_group(
        candidates, ["label"], [sample_hash, "doc_id"], rows_per_class
    ).select("doc_id", "label")


def sample_texts(
    documents: DataFrame, labelled: DataFrame, rows_per_class: int, seed: int = 0
) -> DataFrame:
    """Return ``(label, place, text)`` for the distinct full texts of `sample_ids`, in seeded random order per label."""
    texts = documents.select("doc_id", col("text").cast("string")).filter(
        col("text") != ""
    )
    sampled = texts.join(sample_ids(labelled, rows_per_class, seed), "doc_id")
    distinct_texts = sampled.select(
        "label", make_valid_utf8("text").alias("text")
    ).distinct()
    return scratch.stage(
        top_per_group(
            distinct_texts,
            ["label"],
            [xxhash64(lit(seed), "text"), "text"],
            rows_per_class,
        )
    )
