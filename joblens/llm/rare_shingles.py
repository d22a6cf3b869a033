"""Prefix filtering: split groups of similar texts by their rarest shingles without separating near duplicates.

Pages generated from one template share most of their shingles, so signatures cannot distinguish them from near
duplicates. Instead, each text's shingles are sorted by ascending frequency within the group. Near duplicates differ in
few shingles, so their first shared shingle falls in a prefix of the larger text and an even shorter prefix of the
smaller (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Template shingles sort last,
so they create no edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, row_number, xxhash64

from joblens import scratch
from joblens.llm.minhash import MinHash
from joblens.operators.components import connected_components
from joblens.operators.salting import join_salted, salt_mask


@scratch.tidy
def split_by_rare_shingles(members: DataFrame, method: MinHash) -> DataFrame:
    """Split ``members (group, node, text)`` into finer ``(node, group)`` rows, dropping nodes with no possible match."""
    shingle = explode(method.shingle_hashes("text")).alias("hash")
    shingles = members.select(
        "group", "node", xxhash64("node", "text").alias("member"), shingle
    )
    shingles = scratch.stage(
        shingles.select("node", "member", xxhash64("group", "hash").alias("shingle"))
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), salt_mask("node")
    )

    frequency_window = Window.partitionBy("member").orderBy("holders", "shingle")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_fraction = 1 - (row_number().over(frequency_window) - 1) / count(
        "*"
    ).over(full_window)

    def is_in_prefix(min_remaining_fraction: float) -> Column:
        return col("share_left") >= min_remaining_fraction - 1e-9

    ranked = join_salted(shingles, shingle_counts, "shingle", "node").withColumn(
        "share_left", remaining_fraction
    )
    prefix_shingles = scratch.stage(
        ranked.filter(is_in_prefix(method.threshold) & (col("holders") > 1))
    )
    in_short_prefix = bool_or(
        is_in_prefix(2 * method.threshold / (1 + method.threshold))
    ).alias("very_early")
    hubs = (
        prefix_shingles.groupBy("shingle")
        .agg(F.min("node").alias("hub"), in_short_prefix, salt_mask("node"))
        .filter("very_early")
    )
    edges = (
        join_salted(prefix_shingles, hubs, "shingle", "node")
        .select("node", "hub")
        .toDF("a", "b")
    )
    return connected_components(edges).withColumnRenamed("component", "group")
