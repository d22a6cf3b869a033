"""Build, repair and compare listing URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from joblens.functions.text import SPACE, null_to_empty, strip

# Origins of the sites that use relative links.
BOARD_ORIGIN = "https://board.example"
CARD_ORIGIN = "https://card.example"
ANCHOR_HOST = "anchor.example"
ANCHOR_ORIGIN = f"https://www.{ANCHOR_HOST}"

_VACANCY_PATH = "/vacancy/"
_DUPLICATE_ORIGIN_PATTERN = (
    rf"(?i)\Ahttps?://(?:www\.)?{re.escape(ANCHOR_HOST)}(?=https://[^{SPACE}]+\z)"
)
_MIN_URL_LENGTH = 13


def repair_url(url: Column | str) -> Column:
    """Trim the URL and remove the anchor site's origin if it was prepended to an absolute URL. Never returns null."""
    return regexp_replace(strip(null_to_empty(url)), _DUPLICATE_ORIGIN_PATTERN, "")


def is_valid_url(url: Column) -> Column:
    return url.startswith("http") & (length(url) >= _MIN_URL_LENGTH)


def link_key(link: Column | str) -> Column:
    """Normalize a link for use as a key by removing surrounding whitespace and one trailing slash."""
    return regexp_replace(strip(link), r"/\z", "")


def build_vacancy_link(vacancy_id: Column | str) -> Column:
    return concat(lit(BOARD_ORIGIN + _VACANCY_PATH), vacancy_id, lit("/"))


def extract_vacancy_id(link: Column | str, most_slashes: int = 1) -> Column:
    """Extract the id from a board vacancy link with up to ``most_slashes`` trailing slashes; null for other links."""
    pattern = (
        rf"\A{re.escape(BOARD_ORIGIN + _VACANCY_PATH)}([0-9]+)/{{0,{most_slashes}}}\z"
    )
    return nullif(regexp_extract(link, pattern, 1), lit(""))


def extract_stored_vacancy_id(link: Column | str) -> Column:
    """Extract the id from a board table link, allowing surrounding whitespace and up to two trailing slashes."""
    return extract_vacancy_id(strip(link), most_slashes=2)


def vacancy_ids_in(page: Column | str) -> Column:
    """Extract the distinct vacancy ids linked from a board page, in order of first appearance."""
    return array_distinct(regexp_extract_all(page, lit(f"{_VACANCY_PATH}([0-9]+)/"), 1))
