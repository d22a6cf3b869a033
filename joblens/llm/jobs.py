"""Jobs that run each operator with production settings on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    expr,
    format_string,
    sha2,
    size,
    transform,
    when,
)

from joblens.llm import tables
from joblens.llm.alignment import TokenizerPair
from joblens.llm.chat import format_conversations, format_in_chunks, text_messages
from joblens.llm.language import fit_language_identifier
from joblens.llm.licenses import MENTION, get_distinct_labels, scan_licenses
from joblens.llm.minhash import MinHash
from joblens.llm.mixing import Mixture, assign_cyclic_weights, plan_mixture
from joblens.llm.near_duplicates import find_near_duplicates
from joblens.llm.neighbours import build_index
from joblens.llm.packing import pack_pieces
from joblens.llm.pair_index import COUNT_COLUMNS, build_pair_index
from joblens.llm.periodic_runs import RunDetector, get_most_repeated_run
from joblens.llm.quality_classifier import fit_quality_classifier
from joblens.llm.quality_rules import fit_quality_rules, sample_trusted_texts
from joblens.llm.sentence_pieces import PieceTokenizer
from joblens.llm.session import in_small_batches
from joblens.llm.tokens import tokenize_pieces
from joblens.llm.url_filter import ALLOW, BLOCK, UrlFilter, UrlRule

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
SITE_RULES = (
    UrlRule(ALLOW, "org", "/", as_written=True),
    UrlRule(BLOCK, "example.org", "/es/", as_written=True),
    UrlRule(BLOCK, "example.org", "/en/1", as_written=True),
    UrlRule(ALLOW, "com", "/fr/", as_written=True),
    UrlRule(BLOCK, "com", "/de/", as_written=True),
)


@in_small_batches
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One fifth are ``held_out`` from training for evaluation."""
    documents = tables.read(spark, data_dir, "documents")
    held_out = tables.assign_fold("doc_id", 5) == 0
    classifier = fit_quality_classifier(
        documents, tables.read(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.transform(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


@in_small_batches
def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, using an 80% word bigram similarity threshold."""
    return find_near_duplicates(
        tables.read(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


@in_small_batches
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality from its text statistics and similarity to documents labelled good."""
    documents = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    rules = fit_quality_rules(
        documents,
        sample_trusted_texts(documents, tables.read(spark, data_dir, "labels")),
    )
    return rules.transform(documents).drop("text")


@in_small_batches
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are ``held_out`` from training for evaluation."""
    documents = tables.read(spark, data_dir, "documents")
    held_out = tables.assign_fold("doc_id", 3) == 1
    predictions = fit_language_identifier(documents.filter(~held_out)).transform(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mixture from `plan_default_mixture`."""
    return plan_default_mixture(tables.read(spark, data_dir, "documents")).report()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = tables.read(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter(col("vec_id") % 100 == 0))


@in_small_batches
def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report the position of each piece."""
    return packing_manifest(tables.read(spark, data_dir, "documents"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss spans."""
    return format_conversations(
        text_messages(tables.read(spark, data_dir, "conversations"))
    )


def formatted_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation in 256-turn chunks so that long conversations are distributed across tasks."""
    return format_in_chunks(
        text_messages(tables.read(spark, data_dir, "conversations"))
    )


@in_small_batches
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `SITE_RULES`, falling back to the built-in blocklist patterns."""
    return (
        UrlFilter(SITE_RULES)
        .transform(tables.read(spark, data_dir, "pages").select("page_id", "url"))
        .drop("url")
    )


@in_small_batches
def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's licenses. The ``base`` columns cover plain mentions of the four most common ones."""
    scanned = scan_licenses(
        tables.read(spark, data_dir, "documents").select("doc_id", "text")
    )
    mentions = F.filter("matches", lambda match: match["kind"] == MENTION)
    return scanned.select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        array_join(get_distinct_labels(mentions), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


@in_small_batches
def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score the aligned token pairs by corpus frequency."""
    digest = (
        when(col("groups") == "", "")
        .otherwise(sha2("groups", 256))
        .alias("groups_sha256")
    )
    index = build_pair_index(
        tables.read(spark, data_dir, "documents"),
        TokenizerPair.load(),
        [*COUNT_COLUMNS, digest],
    )
    return index.scored_documents().select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


@in_small_batches
def token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlapping token pairs from two tokenizers and flag the best match for each token of the first."""
    return build_pair_index(
        tables.read(spark, data_dir, "documents"), TokenizerPair.load()
    ).pairs


@in_small_batches
def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the SentencePiece model and return digests of the ids and decoded text."""
    tokenized = PieceTokenizer.load().transform(
        tables.read(spark, data_dir, "documents").select("doc_id", "text")
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return tokenized.select("doc_id", "n_tokens", *digests, "verified")


@in_small_batches
def document_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's periodic runs, where a word sequence occurs at least four times in a row."""
    return loop_report(tables.read(spark, data_dir, "documents"))


def loop_report(documents: DataFrame) -> DataFrame:
    """Report each document's run count and most repeated run, with digests of all runs and the collapsed text."""
    detected = (
        RunDetector()
        .transform(documents.select("doc_id", "text"))
        .withColumn("strongest", get_most_repeated_run())
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return detected.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def plan_default_mixture(documents: DataFrame) -> Mixture:
    """Plan a mixture with the corpus's word count, weighted by `SOURCE_WEIGHT_CYCLE`, up to three epochs per source."""
    return plan_mixture(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE)
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a CRC32 checksum."""
    return pack_pieces(
        tokenize_pieces(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


_JOBS = (
    quality_scores,
    duplicate_components,
    quality_verdicts,
    document_languages,
    source_mix,
    nearest_embeddings,
    packed_documents,
    formatted_conversations,
    formatted_chunks,
    url_verdicts,
    license_findings,
    token_alignments,
    token_pairs,
    piece_round_trips,
    document_loops,
)
JOBS = {job.__name__: job for job in _JOBS}
