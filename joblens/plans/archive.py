"""Posting archive readers shared by all reports, and archive compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit
from pyspark.sql.types import StructType

from joblens.functions.evaluation import evaluate_once
from joblens.functions.names import employer
from joblens.functions.numbers import finite_or_null
from joblens.functions.salary import midpoint
from joblens.functions.text import clean_location, fill_unknown
from joblens.operators.dedup import keep_last
from joblens.operators.lookup import lookup_join
from joblens.operators.reshape import conform_to_schema
from joblens.schemas import TABLES
from joblens.sources.csv_files import csv_path, scan_csv
from joblens.sources.publishing import current_paths
from joblens.sources.tables import read_location_names, table_path, write_table
from joblens.starter_lookups import with_english_location

ARCHIVE = "posting_archive"


def repair_postings(postings: DataFrame) -> DataFrame:
    """Clean the specialty and location columns and drop postings without a salary.

    A missing midpoint is derived from the salary bounds, never from the text. Missing columns default to null,
    except ``skills``, which defaults to an empty string.
    """
    if "skills" not in postings.columns:
        postings = postings.withColumn("skills", lit(""))
    bounds_midpoint = midpoint(
        finite_or_null(col("salary_min")), finite_or_null(col("salary_max"))
    )
    cleaned_columns = {
        "salary_mid": coalesce(finite_or_null(col("salary_mid")), bounds_midpoint),
        "specialty": fill_unknown("specialty", "nan"),
        "location": clean_location("location"),
    }
    return (
        conform_to_schema(postings, TABLES[ARCHIVE])
        .withColumns(cleaned_columns)
        .filter(isnotnull("salary_mid"))
    )


def translate_locations(
    postings: DataFrame, location_names: DataFrame | None
) -> DataFrame:
    """Add ``loc_en``: the English name of the location, or the original value if the lookup has no match.

    Without a lookup table, the built-in names and rules apply.
    """
    if location_names is None:
        return with_english_location(postings)
    id_columns = [name for name in ("posting_id", "url") if name in postings.columns]
    joined = lookup_join(
        postings, location_names, "location", id_columns or postings.columns, "left"
    )
    return joined.withColumn("loc_en", coalesce("loc_en", "location"))


def with_employer(postings: DataFrame) -> DataFrame:
    """Derive ``employer`` from ``company`` and drop postings where it is null."""
    return postings.withColumn("employer", evaluate_once(employer("company"))).filter(
        isnotnull("employer")
    )


def read_stored_postings(
    spark: SparkSession, data_dir: str, table: str = ARCHIVE
) -> DataFrame:
    """Read a postings table from Parquet, falling back to CSV.

    Parquet files may have different schemas, so they are read with the declared columns. ``skills`` is omitted only
    if no file has it. Schema merging inspects every file, so it is used only if the first file lacks that column.
    """
    if paths := current_paths(spark, table_path(data_dir, table)):
        file_schema = spark.read.parquet(*paths).schema
        if "skills" not in file_schema.names:
            file_schema = spark.read.parquet(*paths, mergeSchema=True).schema
        read_schema = StructType(
            [
                file_schema[f.name] if f.name in file_schema.names else f
                for f in TABLES[ARCHIVE]
            ]
        )
        postings = spark.read.schema(read_schema).parquet(*paths)
        return postings if "skills" in file_schema.names else postings.drop("skills")
    if paths := current_paths(spark, csv_path(data_dir, table)):
        return scan_csv(spark, paths)
    raise FileNotFoundError(
        f"Table {table} is missing from {data_dir}; run the merge first"
    )


def read_postings(
    spark: SparkSession, data_dir: str, table: str = ARCHIVE
) -> DataFrame:
    return repair_postings(read_stored_postings(spark, data_dir, table))


def read_translated_postings(
    spark: SparkSession, data_dir: str, table: str = ARCHIVE
) -> DataFrame:
    return translate_locations(
        read_postings(spark, data_dir, table), read_location_names(spark, data_dir)
    )


def load_postings(
    spark: SparkSession, data_dir: str, table: str = ARCHIVE
) -> DataFrame:
    """Load cleaned postings for reporting, with locations translated to English."""
    return read_translated_postings(spark, data_dir, table).select(
        "posting_id",
        "source",
        "title",
        "company",
        "location",
        "loc_en",
        "specialty",
        "salary_mid",
        "salary_text",
        "skills",
        "published_at",
        "url",
        "collected_at",
    )


def get_latest_postings(postings: DataFrame) -> DataFrame:
    """Deduplicate by URL, then by title and company, keeping the latest posting. ``copies`` counts rows per URL."""
    order_by = ["collected_at", "posting_id"]
    latest_per_url = keep_last(
        postings.filter(isnotnull("url")), ["url"], order_by, copies=count("*")
    )
    return keep_last(latest_per_url, ["title", "company"], order_by)


def compact_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate postings across merge runs and write them to ``current_postings``."""
    postings = read_postings(spark, data_dir).select(
        "posting_id",
        "url",
        "source",
        "title",
        "company",
        "specialty",
        "salary_mid",
        "collected_at",
    )
    return write_table(get_latest_postings(postings), out_dir, "current_postings")
