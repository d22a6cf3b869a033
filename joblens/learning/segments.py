"""Market segmentation by clustering on skills alone, independent of the manually defined specialties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    explode,
    size,
    sort_array,
    struct,
)

from joblens import scratch
from joblens.learning.k_means import fit_predict_clusters
from joblens.operators.ranking import top_per_group
from joblens.plans.archive import read_postings
from joblens.plans.skill_network import skill_sets
from joblens.sources.tables import write_table


def with_segment(
    postings: DataFrame, num_segments: int = 20, **options: float
) -> DataFrame:
    """Add ``segment`` using spherical k-means on ``skill_set``. ``options`` are passed to `fit_predict_clusters`."""
    return postings.withColumn(
        "segment", fit_predict_clusters(postings, "skill_set", num_segments, **options)
    )


def describe_segments(segmented: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each segment's posting count and most frequent skills."""
    skill_counts = (
        segmented.select("segment", explode("skill_set").alias("skill"))
        .groupBy("segment", "skill")
        .count()
    )
    top_skills = (
        top_per_group(skill_counts, ["segment"], [desc("count"), "skill"], top_n)
        .groupBy("segment")
        .agg(
            sort_array(collect_list(struct("place", "skill")))["skill"].alias(
                "leading_skills"
            )
        )
    )
    return (
        segmented.groupBy("segment")
        .agg(count("*").alias("postings"))
        .join(top_skills, "segment")
    )


def segment_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each posting with skills to one of 20 segments and write a summary to the ``segments`` table."""
    postings = scratch.stage(skill_sets(read_postings(spark, data_dir), "posting_id"))
    segmented = scratch.checkpoint(with_segment(postings))
    write_table(describe_segments(segmented), out_dir, "segments")
    return segmented.select(
        "posting_id", size("skill_set").alias("skill_count"), "segment"
    )
