"""Near-duplicate detection with MinHash.

1. Compute a signature for each text and collapse exact duplicates to one representative.
2. Treat representatives that share an LSH bucket as candidates. Compare their signatures batch by batch, pruning a
   pair as soon as its posterior similarity is too low. The remaining pairs form *candidate clusters*.
3. Join texts only to members of candidate clusters, once per document rather than once per pair, and verify the
   remaining pairs on their full shingle sets. The verified edges form the connected components.

Each step outputs about one row per document and band. See `joblens.llm.linking` for skewed buckets, and
`joblens.llm.rare_shingles` for large groups of texts that share only boilerplate.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    octet_length,
    sha2,
    to_json,
    unhex,
    when,
    xxhash64,
)

from joblens import scratch
from joblens.llm.linking import find_spanning_edges
from joblens.llm.minhash import BayesianTest, ExactTest, MinHash
from joblens.llm.rare_shingles import split_by_rare_shingles
from joblens.llm.tables import row_as_struct, with_fields
from joblens.operators.components import connected_components
from joblens.operators.salting import join_salted, salt_mask

_BLOCK_TEXT_BYTES = 4 << 20
_MIN_BLOCK_SIZE = 16


@scratch.tidy
def find_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash(), block_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents (doc_id, text)``.

    Each connected component is identified by its smallest document id, and that document is kept. A task compares
    about ``block_size`` documents of a group at a time, or fewer if they are long; this setting does not affect the
    result. Other columns are ignored, and empty input gives empty output.

    Texts are not truncated. Rows with a null, empty or blank text never match and are kept. The same applies to
    rows with a null id, whose component is null. Rows with a duplicate id are each reported, but are treated as one
    document that matches whenever any of its texts does.
    """
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    sketches = with_fields(texts, method.sketch("text"))
    sketches = sketches.withColumns(
        {"digest": unhex(sha2("text", 256)), "bytes": octet_length("text")}
    )
    sketches = scratch.stage(sketches.drop("text"))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = scratch.stage(
        valid_sketches.groupBy("digest", "signature", "bytes").agg(
            F.min("doc_id").alias("node"), salt_mask("doc_id")
        )
    )

    candidates = _find_colliding_buckets(representatives, method).withColumn(
        "block_size", lit(block_size)
    )
    candidate_clusters = connected_components(
        find_spanning_edges(candidates, ["signature"], partial(BayesianTest, method))
    )
    candidate_texts = _with_texts(
        candidate_clusters, representatives, texts, block_size
    )
    split_fn = partial(split_by_rare_shingles, method=method)
    components = connected_components(
        find_spanning_edges(
            candidate_texts, ["signature", "text"], partial(ExactTest, method), split_fn
        )
    )

    component_ids = components.groupBy("component").agg(
        F.min("node").alias("least"), salt_mask("node")
    )
    component_lookup = representatives.select("digest", "node", "lanes").join(
        join_salted(components, component_ids, "component", "node"), "node", "left"
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("least", "node", "doc_id"))
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    labeled = join_salted(sketches, component_lookup, "digest", "doc_id", "left")
    return labeled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns.

    The remaining rows are deduplicated only if they are identical in every column.
    """
    duplicate_ids = (
        find_near_duplicates(documents, method).filter(~col("kept")).select("doc_id")
    )
    row_hash = md5(to_json(col("row").withField("text", xxhash64("row.text"))))
    rows = documents.select(col("doc_id").cast("long"), row_as_struct(documents))
    with_id = rows.filter(isnotnull("doc_id")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    with_id = with_id.withColumn("content", row_hash).dropDuplicates(
        ["doc_id", "content"]
    )
    without_id = (
        rows.filter(isnull("doc_id"))
        .withColumn("content", row_hash)
        .dropDuplicates(["content"])
    )
    return with_id.union(without_id).select("row.*")


def _find_colliding_buckets(representatives: DataFrame, method: MinHash) -> DataFrame:
    """Return the members of all LSH buckets that contain more than one document, with their signatures."""
    bucket_entries = representatives.select(
        "node", explode(method.buckets("signature")).alias("group")
    )
    colliding_buckets = (
        bucket_entries.groupBy("group")
        .agg(count("*").alias("size"), salt_mask("node"))
        .filter("size > 1")
    )
    # Spark's size estimate ignores the rows added by exploding bands, so hint a sort-merge join to avoid a broadcast.
    members = join_salted(
        bucket_entries.hint("merge"), colliding_buckets, "group", "node"
    )
    return members.join(representatives.select("node", "signature"), "node")


def _with_texts(
    candidate_clusters: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    block_size: int,
) -> DataFrame:
    """Return the members of all candidate clusters, with their signatures and texts."""
    members = candidate_clusters.withColumnRenamed("component", "group").join(
        representatives.drop("digest", "lanes"), "node"
    )
    cluster_stats = members.groupBy("group").agg(
        count("*").alias("size"),
        _texts_per_block(block_size).alias("block_size"),
        salt_mask("node"),
    )
    return join_salted(members, cluster_stats, "group", "node").join(
        texts.withColumnRenamed("doc_id", "node"), "node"
    )


def _texts_per_block(block_size: int) -> Column:
    block_capacity = floor(_BLOCK_TEXT_BYTES / avg("bytes"))
    return least(greatest(block_capacity, lit(_MIN_BLOCK_SIZE)), lit(block_size))
