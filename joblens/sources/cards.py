"""Parser for the card source: HTML pages with known markup and one card per listing."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, nullif, struct, transform

from joblens.functions.links import CARD_ORIGIN
from joblens.functions.text import NO_LINK, NOT_SPECIFIED, join_non_blank, strip
from joblens.sources.markup import Element, parse_html, parse_bodies, text_fields

_CARD_TYPE = pa.struct(
    [
        *text_fields("title", "href", "company", "salary", "pub_date"),
        ("meta", pa.list_(pa.string())),
        ("skills", pa.list_(pa.string())),
    ]
)


def listings_in(body: Column) -> Column:
    """One listing per card. An absent element reads as ``Not specified``, an empty one as empty text."""
    return transform(
        parse_bodies(body, _parse_cards, pa.list_(_CARD_TYPE)), _build_listing
    )


def _parse_cards(body: str) -> list[dict]:
    return [
        _parse_card(card) for card in parse_html(body).find_all("div", "vacancy-card")
    ]


def _parse_card(card: Element) -> dict:
    def find_anchor(css_class: str) -> Element | None:
        return next(
            (
                anchor
                for div in card.find_all("div", css_class)
                for anchor in div.find_all("a")
            ),
            None,
        )

    def extract_texts(css_class: str, *selector: str) -> list[str]:
        div = card.find("div", css_class)
        return [element.text() for element in div.find_all(*selector)] if div else []

    title = find_anchor("vacancy-card__title")
    company = find_anchor("vacancy-card__company-title")
    salary = card.find("div", "basic-salary")
    time = card.find("time", "basic-date")
    return {
        "title": title and title.text(),
        "href": title and title.attributes.get("href"),
        "company": company and company.text(),
        "salary": salary and salary.text(),
        "pub_date": time.attributes.get("datetime") if time else NOT_SPECIFIED,
        "meta": extract_texts("vacancy-card__meta", "span", "preserve-line")
        or extract_texts("vacancy-card__meta", "a"),
        "skills": extract_texts("vacancy-card__skills", "span", "preserve-line"),
    }


def _build_listing(card: Column) -> Column:
    def fill_missing(text: Column) -> Column:
        return coalesce(text, lit(NOT_SPECIFIED))

    return struct(
        card["pub_date"].alias("pub_date"),
        *[
            fill_missing(strip(card[name])).alias(name)
            for name in ("company", "title", "salary")
        ],
        join_non_blank(card["skills"], ", ").alias("skills"),
        fill_missing(nullif(join_non_blank(card["meta"], " | "), lit(""))).alias(
            "meta_info"
        ),
        coalesce(concat(lit(CARD_ORIGIN), card["href"]), lit(NO_LINK)).alias("link"),
    )
