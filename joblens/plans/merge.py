"""Merge listings from all sources into a single postings table.

Step order affects the result. The outlier cutoff is computed on valid, classified listings, including
duplicates. Deduplication runs last so that an invalid earlier record never displaces a valid later one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    isnull,
    lag,
    lit,
    regexp_extract,
    sequence,
    struct,
    substring_index,
    when,
)

from joblens import scratch
from joblens.operators.dedup import keep_first
from joblens.operators.keywords import OTHER, KeywordRules
from joblens.operators.quantiles import group_quantiles, quantile
from joblens.operators.ranking import top_overall
from joblens.operators.reshape import constant_rows, explode_variants, union_all
from joblens.operators.salting import join_salted, salt_mask
from joblens.plans import listings as steps
from joblens.plans.ingest import read_source_files
from joblens.schemas import POSTING_COLUMNS, SOURCES
from joblens.sources import csv_lines, csv_text
from joblens.sources.csv_files import scan_source_files, write_csv
from joblens.sources.skipped import report_skipped
from joblens.sources.tables import read_rules, write_table

log = logging.getLogger(__name__)

OUTLIER_QUANTILE = 0.995
STAGES = (
    "url",
    "title",
    "salary",
    "specialty",
    "outlier",
    "midpoint",
    "url_duplicate",
    "title_company_duplicate",
)
ALL_SOURCES = "all"
_INPUT_STAGE = "read"
_DEDUP_COLUMNS = ("position", "url", "title", "company")


class Merge:
    """Outlier removal and deduplication for the result of `eligible_listings`.

    The cutoff is computed eagerly on construction. All later steps are lazy.
    """

    def __init__(self, eligible: DataFrame, outlier_quantile: float = OUTLIER_QUANTILE):
        self.eligible = eligible
        self.cutoff = quantile(eligible, "salary_mid", outlier_quantile)

    def outliers(self) -> DataFrame:
        return self.eligible.filter(_is_outlier(self.cutoff))

    def plausible(self) -> DataFrame:
        """Return eligible listings with outliers removed, before deduplication."""
        return self.eligible.filter(~_is_outlier(self.cutoff))

    def postings(self, columns: Iterable[str] = POSTING_COLUMNS) -> DataFrame:
        return deduplicate_listings(self.plausible(), columns)


def eligible_listings(listings: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return valid listings with a specialty and a salary estimate, logging row counts for each filter.

    The result is materialized because computing the cutoff takes a full pass before any outlier can be dropped.
    """
    is_valid = col("verdict") == steps.OK
    is_classified = col("specialty") != OTHER
    pass_conditions = {
        "input": lit(True),
        "url and title": col("verdict").isin(steps.OK, steps.NO_SALARY),
        "salary": is_valid,
        "specialty": is_valid & is_classified,
        "midpoint": steps.is_eligible(),
    }
    counts = Observation()
    assessed = steps.assess(listings, rules).observe(
        counts,
        *[
            count_if(condition).alias(name)
            for name, condition in pass_conditions.items()
        ],
    )
    eligible = scratch.stage(
        assessed.filter(steps.is_eligible()).drop("verdict", "basis", "published_text")
    )
    for (_, rows_in), (name, rows_out) in pairwise(counts.get.items()):
        log.info("Filter on %s: %d rows in, %d out", name, rows_in, rows_out)
    return eligible


def deduplicate_listings(listings: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Deduplicate by URL, then by title and company. Only ``columns`` and the keys are shuffled."""
    required_cols = dict.fromkeys([*columns, *_DEDUP_COLUMNS])
    return deduplicate_by_title_company(
        deduplicate_by_url(listings.select(*required_cols))
    ).select(*columns)


def deduplicate_by_url(listings: DataFrame, **aggregations: Column) -> DataFrame:
    return keep_first(listings, ["url"], ["position"], **aggregations)


def deduplicate_by_title_company(
    listings: DataFrame, **aggregations: Column
) -> DataFrame:
    return keep_first(listings, ["title", "company"], ["position"], **aggregations)


def _is_outlier(cutoff: float | None) -> Column:
    return (
        lit(False)
        if cutoff is None
        else coalesce(col("salary_mid") > cutoff, lit(False))
    )


def _write_and_log(
    merge: Merge, write_fn: Callable[[DataFrame], DataFrame], *extra_cols: str
) -> DataFrame:
    """Write the postings with ``write_fn`` and log the row counts observed before and after deduplication."""
    input_metrics = Observation()
    output_metrics = Observation()
    row_count = count("*").alias("rows")
    postings = deduplicate_listings(
        merge.plausible().observe(input_metrics, row_count),
        [*POSTING_COLUMNS, *extra_cols],
    )
    written = write_fn(postings.observe(output_metrics, row_count))
    log.info("Pay above %s counts as an outlier", merge.cutoff)
    # Spark short-circuits a plan that turns out to be empty, which discards the upstream observation.
    rows_out = output_metrics.get["rows"]
    log.info(
        "Filter on duplicates: %d rows in, %d out",
        input_metrics.get["rows"] if rows_out else 0,
        rows_out,
    )
    return written


def publish_postings(merge: Merge, out_dir: str | None) -> DataFrame:
    """Overwrite the ``postings`` table. An empty result leaves the existing table in place."""
    return _write_and_log(
        merge, lambda df: write_table(df, out_dir, "postings", keep_old_if_empty=True)
    )


def merge_stored_sources(spark: SparkSession, data_dir: str) -> Merge:
    return Merge(
        eligible_listings(
            steps.read_listings(spark, data_dir), read_rules(spark, data_dir)
        )
    )


def build_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge valid, classified listings from the source tables into ``postings``, removing outliers and duplicates."""
    return publish_postings(merge_stored_sources(spark, data_dir), out_dir)


def merge_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Merge the scrapers' CSV texts in ``source_files`` and write the postings to ``postings.csv``."""
    merge = _merge_records(
        read_source_files(spark, data_dir, out_dir), read_rules(spark, data_dir)
    )
    return _write_and_log(
        merge, lambda df: write_csv(df, out_dir, "postings", byte_order_mark)
    )


def merge_csv_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Merge the scrapers' CSV files on disk into ``postings.csv`` for spreadsheets, and account for every file.

    The files are ``SOURCE/*.csv`` and ``SOURCE_listings.csv`` in ``csv_dir``, by default the data folder. They
    count in the order of the numbers that name them, other names first. A damaged file is skipped whole. The
    account, which is returned and written as ``merged_files``, tells what each file contributed.
    """
    files, lines = scan_source_files(spark, csv_dir or data_dir)
    records = csv_lines.split_records(lines)
    file_statuses = scratch.stage(csv_lines.validate_files(records))
    parsed = _with_file_id(csv_lines.parse_records(records, file_statuses))
    merge = _merge_records(
        scratch.stage(parsed), read_rules(spark, data_dir), order_in_file="place"
    )
    postings = _write_and_log(merge, scratch.stage, "position")
    write_csv(postings.drop("position"), out_dir, "postings", byte_order_mark=True)

    report = write_table(
        _build_file_report(
            _with_file_id(files), _with_file_id(file_statuses), postings
        ),
        out_dir,
        "merged_files",
    )
    skipped = report.filter(col("status") != _INPUT_STAGE).select(
        "source", "file_name", col("status").alias("problem")
    )
    report_skipped(skipped, out_dir, "skipped_files", warn_about_each=True)
    return report.drop("file_name")


def _with_file_id(df: DataFrame) -> DataFrame:
    with_file_name = df.withColumn("file_name", substring_index("path", "/", -1)).drop(
        "path"
    )
    file_number = regexp_extract("file_name", r"\A(-?[0-9]+)\.csv\z", 1).try_cast(
        "bigint"
    )
    return with_file_name.withColumn(
        "file_id", struct(file_number.alias("number"), "file_name")
    )


def _merge_records(
    records: DataFrame, rules: KeywordRules, order_in_file: str = "record_no"
) -> Merge:
    listings = union_all(
        steps.conform_source(
            records.filter(col("source") == source), source, ["file_id", order_in_file]
        )
        for source in SOURCES
    )
    return Merge(eligible_listings(listings, rules))


def _build_file_report(
    files: DataFrame, file_statuses: DataFrame, postings: DataFrame
) -> DataFrame:
    join_keys = ["source", "file_id"]
    status = coalesce("problem", lit(_INPUT_STAGE)).alias("status")
    file_statuses = file_statuses.select(
        *join_keys, status, when(isnull("problem"), col("records")).alias("records")
    )
    posting_stats = postings.groupBy(
        "source", col("position.file_id").alias("file_id")
    ).agg(count("*").alias("postings"), F.sum("salary_mid").alias("salary_sum"))
    defaults = {
        "status": csv_text.EMPTY,
        "records": 0,
        "postings": 0,
        "salary_sum": 0.0,
    }
    report = (
        files.join(file_statuses, join_keys, "left")
        .join(posting_stats, join_keys, "left")
        .fillna(defaults)
    )
    return report.select(
        col("file_id.number").alias("file_id"), "source", *defaults, "file_name"
    )


def best_paid_specialties(
    spark: SparkSession, data_dir: str, top: int = 12
) -> DataFrame:
    """Rank specialties by median salary, computed directly from the source tables."""
    postings = merge_stored_sources(spark, data_dir).postings(
        ["specialty", "salary_mid"]
    )
    medians = group_quantiles(postings, ["specialty"], "salary_mid", median_salary=0.5)
    ranked = top_overall(medians, [desc("median_salary"), "specialty"], top)
    return ranked.select(
        "specialty", "place", col("n").alias("postings"), "median_salary"
    )


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that the merge drops as high salary outliers, along with the cutoff."""
    merge = merge_stored_sources(spark, data_dir)
    cutoff = lit(merge.cutoff).cast("double").alias("cutoff")
    return merge.outliers().select(
        "source", "row_id", "specialty", "salary_mid", cutoff
    )


def trace_duplicates(plausible: DataFrame) -> DataFrame:
    """Return one row per dropped duplicate, with the pass that dropped it and the listing ultimately retained."""
    listings = plausible.select("source", "row_id", *_DEDUP_COLUMNS)
    url_deduped = scratch.stage(
        deduplicate_by_url(listings, lanes=salt_mask("position"))
    )
    retained_cols = {
        f"kept_{name}": col(name) for name in ("source", "row_id", "url", "position")
    }
    retained = deduplicate_by_title_company(
        url_deduped.drop("lanes"), lanes=salt_mask("url")
    ).withColumns(retained_cols)
    lineage = join_salted(
        url_deduped,
        retained.select("title", "company", "lanes", *retained_cols),
        ["title", "company"],
        "url",
    )
    url_lookup = lineage.select(
        "url", "lanes", col("position").alias("first_position"), *retained_cols
    )
    reason = when(col("position") == col("first_position"), "title_company").otherwise(
        "url"
    )
    return (
        join_salted(listings, url_lookup, "url", "position")
        .filter(col("position") != col("kept_position"))
        .select(
            "source",
            "row_id",
            "url",
            reason.alias("reason"),
            "kept_source",
            "kept_row_id",
            "kept_url",
        )
    )


def duplicate_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each duplicate listing was dropped and which posting was retained instead."""
    return trace_duplicates(merge_stored_sources(spark, data_dir).plausible())


def _explode_passed_stages(assessed: DataFrame) -> DataFrame:
    """Return one ``(source, stage_no)`` row for each stage a listing passes. Stage 0 is the input."""
    is_outlier = _is_outlier(
        quantile(assessed.filter(steps.is_eligible()), "salary_mid", OUTLIER_QUANTILE)
    )
    fail_conditions = {
        "url": col("verdict") == steps.BAD_URL,
        "title": col("verdict") == steps.SHORT_TITLE,
        "salary": col("verdict") == steps.NO_SALARY,
        "specialty": col("specialty") == OTHER,
        "outlier": is_outlier,
        "midpoint": isnull("salary_mid"),
    }
    stages_passed = coalesce(
        *[
            when(fail_conditions[stage], STAGES.index(stage))
            for stage in fail_conditions
        ],
        lit(len(fail_conditions)),
    )
    url_deduped = deduplicate_by_url(
        assessed.filter(stages_passed == len(fail_conditions)).select(
            "source", *_DEDUP_COLUMNS
        )
    )
    return union_all(
        [
            assessed.select(
                "source", explode(sequence(lit(0), stages_passed)).alias("stage_no")
            ),
            url_deduped.select(
                "source", lit(len(fail_conditions) + 1).alias("stage_no")
            ),
            deduplicate_by_title_company(url_deduped).select(
                "source", lit(len(fail_conditions) + 2).alias("stage_no")
            ),
        ]
    )


def count_stages(listings: DataFrame, rules: KeywordRules) -> DataFrame:
    """Count rows before and after each stage in `STAGES`, per source and in total."""
    assessed = steps.assess(listings, rules).select(
        "source", *_DEDUP_COLUMNS, "verdict", "specialty", "salary_mid"
    )
    stage_rows = _explode_passed_stages(scratch.stage(assessed)).withColumn(
        "weight", lit(1)
    )
    # Zero-weight rows ensure every source and stage appears in the output without affecting the counts.
    grid = constant_rows(
        listings.sparkSession, *[{"source": source, "weight": 0} for source in SOURCES]
    )
    grid = grid.withColumn("stage_no", explode(sequence(lit(0), lit(len(STAGES)))))
    stage_counts = (
        union_all([stage_rows, grid])
        .select(
            "stage_no",
            "weight",
            explode_variants({"source": col("source")}, {"source": ALL_SOURCES}),
        )
        .groupBy("source", "stage_no")
        .agg(F.sum("weight").alias("rows_out"))
    )
    rows_in = lag("rows_out").over(Window.partitionBy("source").orderBy("stage_no"))
    stage = get(lit(list(STAGES)), col("stage_no") - 1)
    funnel = stage_counts.select(
        "source", "stage_no", stage.alias("stage"), rows_in.alias("rows_in"), "rows_out"
    )
    return funnel.filter(col("stage_no") > 0)


def merge_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input and output rows for each merge filter, per source and in total."""
    return count_stages(
        steps.read_listings(spark, data_dir), read_rules(spark, data_dir)
    )
