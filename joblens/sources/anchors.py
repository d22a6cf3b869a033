"""Parser for the anchor source: HTML without stable markup, where salary and company are inferred from nearby text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    length,
    lit,
    lower,
    split,
    struct,
    transform,
    when,
)

from joblens.functions.links import ANCHOR_ORIGIN
from joblens.functions.text import NOT_SPECIFIED, SPACE_CHARACTERS, strip
from joblens.sources.markup import parse_html, parse_bodies, text_fields

_JOB_PATH = "/vakansii/"
# The rouble sign and the Russian words for "from" and "up to". These also match inside other words.
_SALARY_MARKER_PATTERN = "₽|от|до"
_MIN_COMPANY_LENGTH = 4


def listings_in(body: Column) -> Column:
    """Extract one listing per job link that has text and is nested in a ``div``."""
    blocks = parse_bodies(
        body, _parse_blocks, pa.list_(pa.struct(text_fields("title", "href", "nearby")))
    )
    return transform(blocks, _build_listing)


def guess_salary_and_company(segments: Column, title: Column) -> Column:
    """Infer the salary and company from text segments.

    The salary is the last segment with a salary marker. The company is the last other segment that meets the minimum
    length and is not a substring of the title or of the salary found up to that point.
    """

    def build_guess(salary: Column, company: Column) -> Column:
        return struct(salary.alias("salary"), company.alias("company"))

    def update_guess(acc: Column, segment: Column) -> Column:
        is_redundant = title.contains(segment) | acc["salary"].contains(segment)
        return (
            when(
                lower(segment).rlike(_SALARY_MARKER_PATTERN),
                build_guess(segment, acc["company"]),
            )
            .when(
                (length(segment) >= _MIN_COMPANY_LENGTH) & ~is_redundant,
                build_guess(acc["salary"], segment),
            )
            .otherwise(acc)
        )

    return aggregate(
        segments, build_guess(lit(NOT_SPECIFIED), lit(NOT_SPECIFIED)), update_guess
    )


def _parse_blocks(body: str) -> list[dict[str, str]]:
    blocks = []
    for anchor in parse_html(body).find_all("a"):
        href = anchor.attributes.get("href", "")
        title = anchor.text().strip(SPACE_CHARACTERS)
        if _JOB_PATH in href and title and (block := anchor.enclosing("div")):
            blocks.append(
                {"title": title, "href": href, "nearby": "|".join(block.texts())}
            )
    return blocks


def _build_listing(block: Column) -> Column:
    segments = transform(split(block["nearby"], r"\|"), strip)
    return (
        guess_salary_and_company(segments, block["title"])
        .withField("title", block["title"])
        .withField("region", lit("Russia"))
        .withField("link", concat(lit(ANCHOR_ORIGIN), block["href"]))
    )
