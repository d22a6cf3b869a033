"""Row-level merge steps: schema alignment, validation, salary estimation and specialty classification.

None of these steps requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
)

from joblens import starter_lookups
from joblens.functions import salary
from joblens.functions.dates import written_day
from joblens.functions.evaluation import evaluate_once
from joblens.functions.links import is_valid_url, repair_url
from joblens.functions.skills import combine_skills
from joblens.functions.text import (
    NOT_SPECIFIED,
    clean_location,
    normalize_text,
    match_text,
    null_to_empty,
    fill_unknown,
    strip,
)
from joblens.operators.keywords import OTHER, KeywordRules
from joblens.operators.reshape import union_all
from joblens.schemas import ARRIVAL_COLUMNS, LISTING_COLUMNS, SOURCES
from joblens.sources.tables import read_rules, read_sources

OK = "ok"
BAD_URL = "bad_url"
SHORT_TITLE = "short_title"
NO_SALARY = "no_salary"
MIN_TITLE_LENGTH = 5
ROUBLES_PER_UNIT = {"RUB": 1.0, "USD": 90.0, "EUR": 100.0, "KZT": 0.2}
HOURS_PER_MONTH = 170.0

COMMON_COLUMNS = {
    "title": "string",
    "company": "string",
    "location": "string",
    "salary_min": "double",
    "salary_max": "double",
    "salary_text": "string",
    "skills": "string",
    "requirements_text": "string",
    "published_text": "string",
    "url": "string",
}
# Maps source column names to their names in the common schema.
_COLUMN_RENAMES = {
    "region": "location",
    "salary": "salary_text",
    "skills_req": "requirements_text",
    "pub_date": "published_text",
    "link": "url",
}
_ITEM_BITS = 20


def conform_source(
    df: DataFrame, source: str, order_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Conform a source table to the common schema, passing through the ``keep`` columns.

    ``position`` sorts listings by source priority and then by ``order_cols``; it determines which row is kept
    during deduplication.
    """
    column_map = {
        _COLUMN_RENAMES.get(name, name): name for name in LISTING_COLUMNS[source]
    }
    exprs = {name: column_map.get(name, "NULL") for name in COMMON_COLUMNS} | {
        "salary_text": "salary_text"
    }
    return df.withColumn("salary_text", _salary_text(df, column_map)).selectExpr(
        f"'{source}' AS source",
        *keep,
        f"struct({SOURCES.index(source)} AS source_rank, {', '.join(order_cols)}) AS position",
        *[
            f"CAST({exprs[name]} AS {data_type}) AS {name}"
            for name, data_type in COMMON_COLUMNS.items()
        ],
    )


def _salary_text(df: DataFrame, column_map: Mapping[str, str]) -> Column:
    """Return the source's salary text, falling back to formatted bounds if no row has salary text."""
    has_bounds = "salary_min" in column_map
    bounds_text = (
        salary.format_bounds(col("salary_min"), col("salary_max"))
        if has_bounds
        else lit(NOT_SPECIFIED)
    )
    if "salary_text" not in column_map:
        return bounds_text
    source_text = col(column_map["salary_text"])
    if df.isStreaming:
        return source_text
    return when(df.filter(source_text.isNotNull()).exists(), source_text).otherwise(
        bounds_text
    )


def conform(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Conform and union the source tables, deriving any missing ``row_id`` from the payload ID and item number."""
    # Rotate the payload ID rather than shifting it, to make room for the item number without losing any bits.
    rotated_id = shiftleft("payload_id", _ITEM_BITS).bitwiseOR(
        shiftrightunsigned("payload_id", 64 - _ITEM_BITS)
    )
    row_id = coalesce("row_id", rotated_id.bitwiseXOR(coalesce("item_no", lit(0))))
    return union_all(
        conform_source(
            df.withColumn("row_id", row_id),
            source,
            list(ARRIVAL_COLUMNS),
            keep=["row_id"],
        )
        for source, df in tables.items()
    )


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_sources(spark, data_dir))


def with_verdict(listings: DataFrame) -> DataFrame:
    """Clean ``url`` and ``title``, and add ``verdict``: the first failed validation check, or ``ok``."""
    has_salary = salary.states_pay(
        col("salary_min"), col("salary_max"), col("salary_text")
    )
    verdict = (
        when(~is_valid_url(col("url")), BAD_URL)
        .when(length(null_to_empty("title")) < MIN_TITLE_LENGTH, SHORT_TITLE)
        .when(~has_salary, NO_SALARY)
        .otherwise(OK)
    )
    cleaned = listings.withColumns({"url": repair_url("url"), "title": strip("title")})
    return cleaned.withColumn("verdict", evaluate_once(verdict))


def with_salary(listings: DataFrame) -> DataFrame:
    """Add ``salary_mid`` from the bounds, falling back to the text, and record which was used in ``basis``."""
    midpoint = salary.midpoint(col("salary_min"), col("salary_max"))
    basis = (
        when(midpoint.isNotNull(), "bounds")
        .when(isnotnull("salary_mid"), "text")
        .otherwise("none")
    )
    estimate = coalesce(midpoint, salary.estimate_from_text("salary_text"))
    return listings.withColumn("salary_mid", evaluate_once(estimate)).withColumn(
        "basis", basis
    )


def with_monthly_roubles(
    listings: DataFrame,
    rates: Mapping[str, float] = ROUBLES_PER_UNIT,
    hours_per_month: float = HOURS_PER_MONTH,
) -> DataFrame:
    """Add ``currency``, ``period`` and ``monthly_rub`` to the result of `with_salary`.

    Bounds are already in monthly roubles; estimates parsed from text use the units in that text. ``rates`` only
    needs to include overrides of `ROUBLES_PER_UNIT`.
    """
    text = when(col("basis") == "text", col("salary_text"))
    period = when(salary.is_hourly(text), "hour").otherwise("month")
    rates = {**ROUBLES_PER_UNIT, **rates}
    rate = coalesce(
        *[
            when(col("currency") == code, float(roubles))
            for code, roubles in rates.items()
        ]
    )
    period_factor = when(col("period") == "hour", hours_per_month).otherwise(1)
    monthly_rub = (
        col("salary_mid")
        * rate
        * period_factor
        * when(salary.is_in_thousands(text), 1000).otherwise(1)
    )
    with_units = listings.withColumns(
        {"currency": salary.infer_salary_currency(text), "period": period}
    )
    return with_units.withColumn("monthly_rub", monthly_rub)


def with_combined_skills(listings: DataFrame) -> DataFrame:
    return listings.withColumn(
        "skills", combine_skills("skills", "requirements_text")
    ).drop("requirements_text")


def with_specialty(
    listings: DataFrame, rules: KeywordRules, only: Column | None = None
) -> DataFrame:
    """Combine the skills columns and add ``specialty``. Rows excluded by ``only`` skip matching and get ``Other``."""
    text = match_text("title", "skills")
    return rules.with_label(
        with_combined_skills(listings), text if only is None else when(only, text)
    )


def with_clean_fields(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {
            "company": fill_unknown("company"),
            "location": clean_location("location"),
            "published_at": written_day("published_text"),
        }
    )


def assess(listings: DataFrame, rules: KeywordRules) -> DataFrame:
    """Add ``verdict`` and all posting columns to each listing. Only valid listings are classified."""
    classified = with_specialty(
        with_verdict(listings), rules, only=col("verdict") == OK
    )
    return with_clean_fields(with_salary(classified))


def is_eligible() -> Column:
    """Return a predicate for assessed listings that are valid and have a specialty and a salary estimate."""
    return (
        (col("verdict") == OK) & (col("specialty") != OTHER) & isnotnull("salary_mid")
    )


def conform_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the six source tables to the common schema, without cleaning or filtering."""
    listings = conform(read_sources(spark, data_dir))
    return listings.select("source", "row_id", "position.source_rank", *COMMON_COLUMNS)


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listing passes merge validation or which check it fails."""
    return with_verdict(read_listings(spark, data_dir)).select(
        "source", "row_id", "url", "title", "verdict"
    )


def estimate_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's salary from its bounds, falling back to its salary text."""
    return with_salary(read_listings(spark, data_dir)).select(
        "source", "row_id", "salary_mid", "basis"
    )


def monthly_rouble_pay(
    spark: SparkSession,
    data_dir: str,
    rates: Mapping[str, float] = ROUBLES_PER_UNIT,
    hours_per_month: float = HOURS_PER_MONTH,
) -> DataFrame:
    """Normalize salaries to monthly roubles so foreign-currency, hourly and abbreviated amounts are comparable."""
    listings = with_salary(read_listings(spark, data_dir)).filter(
        isnotnull("salary_mid")
    )
    normalized = with_monthly_roubles(
        listings, rates, hours_per_month
    ).withColumnRenamed("salary_mid", "stated")
    return normalized.select(
        "source", "row_id", "stated", "currency", "period", "monthly_rub"
    )


def classify_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing's specialty by applying the keyword rules to its title and skills."""
    classified = with_specialty(
        read_listings(spark, data_dir), read_rules(spark, data_dir)
    )
    return classified.select("source", "row_id", "skills", "specialty")


def classify_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing by title only, preserving punctuation. Useful when skill tags are unreliable."""
    classified = read_rules(spark, data_dir).with_label(
        read_listings(spark, data_dir), normalize_text("title")
    )
    return classified.select("source", "row_id", "specialty")


def label_with_default_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listings and add English location names using only the default lookups.

    Russian locations missing from the lookup are transliterated; foreign ones are normalized with generic rules.
    """
    rules = KeywordRules(starter_lookups.specialty_rules(spark))
    classified = with_clean_fields(
        with_specialty(read_listings(spark, data_dir), rules)
    )
    translated = starter_lookups.with_english_location(classified)
    return translated.select(
        "source", "row_id", "title", "specialty", "location", "loc_en"
    )
