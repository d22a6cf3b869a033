"""Crawl health and board vacancy lifecycle metrics, computed from the raw responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    min_by,
    posexplode_outer,
    sequence,
    try_divide,
    when,
    year,
)

from joblens import scratch
from joblens.functions.dates import to_utc_date
from joblens.functions.links import build_vacancy_link
from joblens.functions.text import PLACEHOLDERS, nullify_placeholders
from joblens.operators.ordered import SLICE, with_running_total
from joblens.operators.reshape import explode_variants, union_all
from joblens.sources import list_pages
from joblens.sources.board import (
    PROBLEMS,
    SELECTORS,
    detail_outcomes,
    extract_sightings,
    stored_vacancies,
)
from joblens.sources.skipped import report_skipped
from joblens.sources.tables import (
    read_rules,
    read_table,
    read_table_or_empty,
    write_table,
)


def _read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_sightings(read_table(spark, data_dir, "payloads"))


def extract_posting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the vacancy ids from each board list page, with their position on the page."""
    return _read_sightings(spark, data_dir).distinct()


def find_new_vacancies(sightings: DataFrame, board: DataFrame) -> DataFrame:
    """Return vacancies seen on list pages but missing from the board table, with their first page and page count."""
    vacancies = sightings.groupBy("vacancy_id").agg(
        F.min("payload_id").alias("first_payload_id"),
        count_distinct("payload_id").alias("pages"),
    )
    new_vacancies = vacancies.join(
        stored_vacancies(board).select("vacancy_id").distinct(),
        "vacancy_id",
        "left_anti",
    )
    return new_vacancies.select(build_vacancy_link("vacancy_id").alias("link"), "*")


def new_board_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail page fetch queue: vacancies that appear on list pages but are not yet stored."""
    board = read_table_or_empty(spark, data_dir, "board_listings")
    return find_new_vacancies(_read_sightings(spark, data_dir), board)


def response_counts(payloads: DataFrame) -> DataFrame:
    """Count distinct responses by outcome for each source and crawl batch. Response bodies are never shuffled."""
    body_length = coalesce(length("body"), lit(0)).alias("chars")
    responses = payloads.groupBy(
        "source", "batch_id", "payload_id", "status", "fetched_at", body_length
    ).count()
    is_success = col("status").eqNullSafe(200)
    return responses.groupBy("source", "batch_id").agg(
        count("*").alias("responses"),
        F.sum(col("count") - 1).alias("repeats"),
        count_if(~is_success).alias("failed"),
        count_if(is_success & (col("chars") == 0)).alias("empty_bodies"),
        (count_if(is_success & (col("chars") > 0)) / count("*")).alias("usable_share"),
        F.sum("chars").alias("body_chars"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of failed, empty and duplicate responses for each source and crawl batch."""
    return response_counts(read_table(spark, data_dir, "payloads"))


def extraction_counts(payloads: DataFrame) -> DataFrame:
    """Count distinct pages by parse outcome and compute field fill rates, per list source and crawl batch."""
    has_salary = (greatest("salary_min", "salary_max") > 0) | col("salary").rlike(
        "[0-9]"
    )
    has_field = {
        name: isnotnull(nullify_placeholders(name, *PLACEHOLDERS))
        for name in ("link", "title", "company")
    }
    has_field["pay"] = has_salary

    valid_payloads = payloads.filter((col("status") == 200) & (col("body") != ""))
    pages = list_pages.parse_pages(valid_payloads, list(list_pages.READERS))
    page_columns = ["source", "batch_id", "payload_id", "problem"]
    listings = pages.select(
        *page_columns,
        posexplode_outer(array_compact("listings")).alias("index", "listing"),
    )
    flags = (
        listings.select("*", "listing.*")
        .withColumns(has_field)
        .select(*page_columns, "index", *has_field)
    )
    return (
        flags.distinct()
        .groupBy("source", "batch_id")
        .agg(
            count_if(coalesce("index", lit(0)) == 0).alias("pages"),
            count("problem").alias("unreadable_pages"),
            count_if(isnull("problem") & isnull("index")).alias(
                "pages_without_listings"
            ),
            count("index").alias("listings"),
            *[
                try_divide(count_if(name), count("index")).alias(f"{name}_share")
                for name in has_field
            ],
        )
    )


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extraction metrics per source and crawl batch, to identify when a site's markup changed."""
    list_payloads = read_table(spark, data_dir, "payloads").filter(
        col("source").isin(*list_pages.READERS)
    )
    return extraction_counts(list_payloads)


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Count detail pages by outcome, and fallbacks and missing values by field, for each crawl batch."""
    return outcomes.groupBy("batch_id").agg(
        count("*").alias("pages"),
        *[count_if(col("problem") == problem).alias(problem) for problem in PROBLEMS],
        count_if(isnull("problem")).alias("listings"),
        *[
            count_if(array_contains(array_column, field)).alias(
                f"{field}_{array_column}"
            )
            for array_column in ("fallbacks", "missing")
            for field in SELECTORS
            if (field, array_column) != ("title", "missing")
        ],
    )


def detail_page_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the outcomes of all board detail pages and the primary selector failures, per crawl batch.

    Rising fallback counts signal a change in the site's markup before any field is lost. Pages that produced no
    listing are written to ``board_skipped`` with the reason, so that bot checks and failed fetches can be retried.
    """
    outcomes = detail_outcomes(
        read_table(spark, data_dir, "payloads"), read_rules(spark, data_dir)
    )
    outcomes = scratch.stage(outcomes.distinct())
    skipped = outcomes.filter(isnotnull("problem")).select(
        "payload_id", "problem", "url"
    )
    report_skipped(skipped, out_dir, "board_skipped")
    return write_table(outcome_counts(outcomes), out_dir, "detail_page_health")


def search_term_stats(sightings: DataFrame) -> DataFrame:
    """Count the vacancies that each search term found in total, found first and found exclusively."""
    term_vacancies = scratch.checkpoint(
        sightings.filter(isnotnull("search_term"))
        .distinct()
        .groupBy("search_term", "vacancy_id")
        .agg(
            count("*").alias("sightings"),
            count_if(col("id_no") == 1).alias("pages_led"),
            F.min("payload_id").alias("first_payload_id"),
        )
    )
    term_totals = term_vacancies.groupBy("search_term").agg(
        F.sum("pages_led").alias("pages"),
        F.sum("sightings").alias("sightings"),
        count("*").alias("vacancies"),
    )
    attribution = (
        term_vacancies.groupBy("vacancy_id")
        .agg(
            min_by("search_term", "first_payload_id").alias("search_term"),
            count("*").alias("terms"),
        )
        .groupBy("search_term")
        .agg(
            count("*").alias("found_first"),
            count_if(col("terms") == 1).alias("found_only"),
        )
    )
    return term_totals.join(attribution, "search_term", "left").fillna(
        0, ["found_first", "found_only"]
    )


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which search terms find vacancies that no other term finds, so that redundant terms can be removed."""
    return search_term_stats(_read_sightings(spark, data_dir))


def sessionize_sightings(sightings: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionize each vacancy's sightings by UTC day, starting a new spell after a gap of over ``max_gap_days``.

    Sightings are deduplicated by day first, so even a vacancy on every page has one row per day in its window.
    """
    days = (
        sightings.select("vacancy_id", to_utc_date("fetched_at").alias("day"))
        .filter(isnotnull("day"))
        .distinct()
    )
    window = Window.partitionBy("vacancy_id").orderBy("day")
    is_same_spell = datediff("day", lag("day").over(window)) <= max_gap_days
    return (
        days.withColumn("starts", when(is_same_spell, 0).otherwise(1))
        .withColumn("spell_no", F.sum("starts").over(window).cast("int"))
        .groupBy("vacancy_id", "spell_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            (datediff(F.max("day"), F.min("day")) + 1).alias("days_listed"),
            count("*").cast("int").alias("days_seen"),
        )
    )


def vacancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each board vacancy stays listed, and when it is relisted after a gap."""
    return sessionize_sightings(_read_sightings(spark, data_dir))


def daily_vacancy_counts(spells: DataFrame) -> DataFrame:
    """Count the spells opened, closed and active on each calendar day, using a running sum to avoid a range join."""
    events = explode_variants(
        {"day": col("first_day"), "opened": 1, "closed": 0},
        {"day": col("last_day"), "opened": 0, "closed": 1},
    )
    sums = [F.sum(name).alias(name) for name in ("opened", "closed")]
    event_counts = scratch.checkpoint(spells.select(events).groupBy("day").agg(*sums))
    date_spine = event_counts.agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    ).select(
        explode("days").alias("day"), lit(0).alias("opened"), lit(0).alias("closed")
    )
    daily_counts = union_all([event_counts, date_spine]).groupBy("day").agg(*sums)
    sliced = daily_counts.withColumns(
        {SLICE: year("day"), "change": col("opened") - col("closed")}
    )
    open_count = col("running_total") + col("closed")
    return with_running_total(sliced, [], ["day"], "change").select(
        "day", "opened", "closed", open_count.alias("open_vacancies")
    )


def daily_open_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily number of open board vacancies, with openings and closings."""
    return daily_vacancy_counts(vacancy_spells(spark, data_dir))
