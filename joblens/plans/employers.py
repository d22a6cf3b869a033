"""Employer-level analysis that accounts for company name variants across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    struct,
)

from joblens import scratch
from joblens.functions.evaluation import evaluate_once
from joblens.functions.text import normalize_text
from joblens.operators.ordered import slice_evenly, with_previous
from joblens.operators.quantiles import group_quantiles
from joblens.operators.ranking import weighted_mode
from joblens.operators.salting import join_salted, salt_mask
from joblens.plans.archive import read_translated_postings, read_postings, with_employer


def company_name_variants(postings: DataFrame) -> DataFrame:
    """Return one row per company name, with its employer's spelling count and most frequent spelling."""
    companies = with_employer(
        postings.groupBy("company").agg(count("*").alias("postings"))
    )
    spelling_stats = companies.groupBy("employer").agg(
        count("*").alias("spellings"),
        weighted_mode("company", "postings").alias("main_spelling"),
        salt_mask("company"),
    )
    variants = join_salted(companies, spelling_stats, "employer", "company")
    return variants.select(
        "company", "employer", "postings", "spellings", "main_spelling"
    )


def employer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map company names that differ in case, quotes or legal form to a single employer."""
    return company_name_variants(read_postings(spark, data_dir))


def build_employer_profiles(postings: DataFrame) -> DataFrame:
    """Return one row per employer. All metrics use partial aggregation to avoid skew from large agencies."""
    projected = postings.select(
        "company", "url", "loc_en", "specialty", "salary_mid", "collected_at"
    )
    employer_postings, metrics = scratch.checkpoint_with_metrics(
        with_employer(projected).drop("company"), rows=count("*")
    )
    distinct_counts = employer_postings.groupBy("employer").agg(
        count_distinct("url").alias("vacancies"),
        count_distinct("loc_en").alias("locations"),
    )
    activity = (
        employer_postings.groupBy("employer", "specialty")
        .agg(
            count("*").alias("n"),
            F.min("collected_at").alias("first"),
            F.max("collected_at").alias("last"),
        )
        .groupBy("employer")
        .agg(
            weighted_mode("specialty", "n").alias("top_specialty"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
    return (
        group_quantiles(
            employer_postings, ["employer"], "salary_mid", median_salary=0.5
        )
        .join(distinct_counts, "employer")
        .join(activity, "employer")
        .select(
            "employer",
            col("n").alias("postings"),
            (col("n") / metrics["rows"]).alias("market_share"),
            "vacancies",
            "locations",
            "top_specialty",
            "median_salary",
            "first_seen",
            "last_seen",
        )
    )


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's hiring volume, locations, top specialty and median salary."""
    return build_employer_profiles(read_translated_postings(spark, data_dir))


def find_reposts(postings: DataFrame) -> DataFrame:
    """Return one row per employer and title posted under multiple URLs, with a summary of salary changes."""
    job_keys = ["employer", "title_key"]
    order_cols = ["collected_at", "posting_id"]
    dated = postings.dropna(subset=["url", "collected_at"]).select(
        "company", "title", "url", "salary_mid", *order_cols
    )
    keyed = (
        with_employer(dated)
        .withColumn("title_key", evaluate_once(normalize_text("title")))
        .drop("company", "title")
    )
    jobs = scratch.checkpoint(keyed.filter(col("title_key") != ""))
    return (
        with_previous(
            slice_evenly(jobs, job_keys, order_cols),
            job_keys,
            order_cols,
            ["salary_mid"],
        )
        .groupBy(*job_keys)
        .agg(
            count_distinct("url").alias("urls"),
            count("*").alias("postings"),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
            min_by("salary_mid", struct(*order_cols)).alias("first_salary"),
            max_by("salary_mid", struct(*order_cols)).alias("last_salary"),
            count_if(col("salary_mid") > col("previous.salary_mid")).alias("raises"),
        )
        .filter(col("urls") > 1)
    )


def reposted_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that an employer reposted under new URLs and report whether the salary increased."""
    return find_reposts(read_postings(spark, data_dir))
