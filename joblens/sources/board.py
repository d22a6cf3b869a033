"""Parser for the board source: list pages that only provide vacancy ids, and one detail page per vacancy.

All transformations are stateless, so they support both batch and streaming. Duplicate payloads produce duplicate rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    substring,
    translate,
    when,
)

from joblens.functions.evaluation import evaluate_once
from joblens.functions.links import (
    extract_stored_vacancy_id,
    extract_vacancy_id,
    vacancy_ids_in,
)
from joblens.functions.numbers import to_whole_number
from joblens.functions.text import (
    NOT_SPECIFIED,
    SPACE_CHARACTERS,
    match_text,
    null_to_empty,
)
from joblens.operators.keywords import OTHER, KeywordRules
from joblens.sources.markup import (
    Element,
    repartition_pages,
    parse_html,
    parse_bodies,
    text_fields,
)

# Pages without skill tags fall back to a prefix of the description. These are the prefix lengths, in characters,
# used for storage and for classifying the job as IT.
STORED_DESCRIPTION, MATCHED_DESCRIPTION = 500, 800

# Primary and fallback selectors for each detail page field.
SELECTORS = {
    "title": (
        dict(tag="h1", css_class="vacancy-card__title"),
        dict(css_class="vacancy-card__title"),
    ),
    "company": (
        dict(itemprop="legalName"),
        dict(css_class="vacancy-company-stats__name"),
    ),
    "region": (
        dict(css_class="vacancy-requirements__city"),
        dict(css_class="vacancy-card__location"),
    ),
    "description": (
        dict(itemprop="description"),
        dict(css_class="vacancy-card__description"),
    ),
}
# Reasons a detail page produces no listing, in order of precedence.
PROBLEMS = FAILED, EMPTY, UNTITLED, OTHER_TRADE = (
    "failed",
    "empty",
    "untitled",
    "other_trade",
)

_DETAIL_TYPE = pa.struct(
    [
        *text_fields(*SELECTORS, "salary_text", "salary_min", "salary_max", "skills"),
        ("fallbacks", pa.list_(pa.utf8())),
    ]
)


def board_pages(payloads: DataFrame, kind: str) -> DataFrame:
    """Return the successfully fetched pages of the given kind, ``list`` or ``detail``."""
    return payloads.filter(
        (col("source") == "board") & (col("kind") == kind) & (col("status") == 200)
    )


def extract_sightings(payloads: DataFrame) -> DataFrame:
    """Return one row per vacancy id on each list page, numbered in page order."""
    exploded_ids = posexplode(vacancy_ids_in("body")).alias("id_no", "vacancy_id")
    df = board_pages(payloads, "list").select(
        "payload_id", exploded_ids, "search_term", "fetched_at"
    )
    return df.select(
        "payload_id",
        "vacancy_id",
        (col("id_no") + 1).alias("id_no"),
        "search_term",
        "fetched_at",
    )


def vacancy_pages(payloads: DataFrame) -> DataFrame:
    """Return the non-empty detail pages, with ``vacancy_id`` extracted from the URL."""
    pages = board_pages(payloads, "detail").filter(col("body") != "")
    return pages.withColumn(
        "vacancy_id", evaluate_once(extract_vacancy_id("url"))
    ).filter(isnotnull("vacancy_id"))


def stored_vacancies(board: DataFrame) -> DataFrame:
    """Return the board rows that link to a vacancy page, with its ``vacancy_id``. Links may differ by a slash."""
    return board.withColumn(
        "vacancy_id", evaluate_once(extract_stored_vacancy_id("link"))
    ).filter(isnotnull("vacancy_id"))


def detail_listings(
    pages: DataFrame, rules: KeywordRules, *extra_fields: str
) -> DataFrame:
    """Extract a listing from each titled detail page for an IT job, plus ``extra_fields`` such as ``description``."""
    titled_pages = _parse_detail_pages(
        pages.filter(col("body") != ""), "payload_id", "url"
    ).filter(col("title") != "")
    it_pages = rules.keep_matching(titled_pages, _matched_text())
    return it_pages.select(
        "payload_id",
        col("url").alias("link"),
        "title",
        coalesce("company", lit(NOT_SPECIFIED)).alias("company"),
        *[
            coalesce(to_whole_number(name), lit(0)).alias(name)
            for name in ("salary_min", "salary_max")
        ],
        coalesce("region", lit("Russia")).alias("region"),
        _skills_or_description(STORED_DESCRIPTION).alias("skills_req"),
        coalesce(translate("salary_text", "\xa0", " "), lit(NOT_SPECIFIED)).alias(
            "salary_text"
        ),
        *extra_fields,
    )


def detail_outcomes(payloads: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return every detail page response, with the `PROBLEMS` value that excludes it from `detail_listings`, if any.

    ``fallbacks`` lists the `SELECTORS` fields matched only by the fallback selector, and ``missing`` lists those
    matched by neither selector. Both are null for a page without a title, since it is not a vacancy page.
    """
    problem = when(~col("status").eqNullSafe(200), FAILED).when(
        null_to_empty("body") == "", EMPTY
    )
    pages = payloads.filter((col("source") == "board") & (col("kind") == "detail"))
    pages = pages.withColumns(
        {"problem": problem, "body": when(problem.isNull(), col("body"))}
    )
    labelled = rules.with_label(
        _parse_detail_pages(pages, "batch_id", "payload_id", "url", "problem"),
        _matched_text(),
    )

    has_title = null_to_empty("title") != ""
    content_problem = when(~has_title, UNTITLED).when(
        col("specialty") == OTHER, OTHER_TRADE
    )
    missing_fields = array_compact(
        array(*[when(isnull(name), name) for name in SELECTORS])
    )
    return labelled.select(
        "batch_id",
        "payload_id",
        "url",
        coalesce("problem", content_problem).alias("problem"),
        when(has_title, col("fallbacks")).alias("fallbacks"),
        when(has_title, missing_fields).alias("missing"),
    )


def _parse_detail_pages(pages: DataFrame, *columns: str) -> DataFrame:
    page = evaluate_once(parse_bodies(col("body"), _parse_detail, _DETAIL_TYPE)).alias(
        "page"
    )
    return (
        repartition_pages(pages.select(*columns, "body"))
        .select(*columns, page)
        .select(*columns, "page.*")
    )


def _skills_or_description(prefix_length: int) -> Column:
    return coalesce(
        nullif("skills", lit("")),
        substring(null_to_empty("description"), 1, prefix_length),
    )


def _matched_text() -> Column:
    return match_text("title", _skills_or_description(MATCHED_DESCRIPTION))


def _parse_detail(body: str) -> dict[str, str | list[str] | None]:
    page = parse_html(body)
    primary_matches = {
        name: page.find(**primary) for name, (primary, _) in SELECTORS.items()
    }
    matches = {
        name: primary_matches[name] or page.find(**fallback)
        for name, (_, fallback) in SELECTORS.items()
    }

    def find_salary_bound(name: str) -> str | None:
        spans = page.find_all("span", itemprop="baseSalary")
        meta = next(
            (meta for span in spans for meta in span.find_all("meta", itemprop=name)),
            None,
        )
        return meta and meta.attributes.get("content")

    return {
        **{
            name: _stripped_text(matches[name])
            for name in ("title", "company", "region")
        },
        "salary_text": _stripped_text(page.find(css_class="vacancy-card__salary"), " "),
        "salary_min": find_salary_bound("minValue"),
        "salary_max": find_salary_bound("maxValue"),
        "skills": ", ".join(
            map(_stripped_text, page.find_all(css_class="vacancy-card__skills-item"))
        ),
        "description": _stripped_text(matches["description"], " "),
        "fallbacks": [
            name for name in SELECTORS if matches[name] is not primary_matches[name]
        ],
    }


def _stripped_text(element: Element | None, separator: str = "") -> str | None:
    """Strip and join the element's text nodes, skipping blank ones."""
    return element and separator.join(
        filter(None, (text.strip(SPACE_CHARACTERS) for text in element.texts()))
    )
