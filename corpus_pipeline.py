"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output and processes every text in full. All stages except the last return
unmodified ``documents`` rows, preserving extra columns regardless of their names. Empty input produces empty output,
and both filters treat duplicate rows consistently.
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from joblens import cli, scratch
from joblens.llm import tables
from joblens.llm.jobs import plan_default_mixture
from joblens.llm.language import fit_language_identifier
from joblens.llm.near_duplicates import drop_near_duplicates
from joblens.llm.packing import pack_pieces
from joblens.llm.quality_classifier import fit_quality_classifier
from joblens.llm.session import in_small_batches
from joblens.llm.tokens import tokenize_pieces

log = logging.getLogger("joblens.llm.pipeline")


@in_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labels in ``docs`` and drop texts it cannot confidently identify.

    Null texts, empty texts and texts without letters are dropped. Rows with a null or incorrect ``lang`` are still
    classified by their text. If no row has a language label, log a warning and keep all texts containing a letter.
    """
    identifier = fit_language_identifier(docs)
    if identifier.dictionaries:
        return identifier.keep_identified(docs)
    log.warning(
        "No document names its language, so only texts without a letter are dropped"
    )
    return docs.filter(col("text").rlike(r"\p{L}"))


@in_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and the ``labels`` table, and drop texts that score below 0.3.

    Null and empty texts are always dropped. If either class has no labelled examples, all other texts are kept.
    """
    return fit_quality_classifier(docs, tables.read(spark, sf_dir, "labels")).keep_good(
        docs
    )


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the lowest id in each group.

    Identical rows are kept once. Texts without words and rows without an id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, preserving its id, to approximate the target source weights.

    A null source is treated as a separate source, and a null text has a word count of zero.
    """
    return plan_default_mixture(docs).rows()


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into one row per chunk with token ids, sequence and offset.

    A null text produces only the end token.
    """
    return pack_pieces(tokenize_pieces(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared directory."""

    @scratch.tidy
    def apply_stages(docs: DataFrame) -> DataFrame:
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return apply_stages(tables.read(spark, sf_dir, "documents"))


if __name__ == "__main__":
    sys.exit(cli.main(["packed_corpus", *sys.argv[1:]], jobs={"packed_corpus": run}))
