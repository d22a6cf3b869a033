"""Clean and normalize Russian and English text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)

# Missing-value placeholders written by the sources and the merge step.
NOT_SPECIFIED = "Not specified"
NO_LINK = "No link"
UNKNOWN = "Unknown"
# All missing-value placeholders used by the sources, in lowercase.
PLACEHOLDERS = ("not specified", "no link", "nan", "none", "не указано", "не указана")

# Unicode whitespace, as a regex class and as literal characters. Spark's `trim` and `\s` miss the non-breaking
# spaces that Russian sites use inside numbers.
SPACE = r"\p{IsWhite_Space}"
SPACE_CHARACTERS = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tag delimiters in a skills field, in addition to newline.
TAG_SEPARATORS = ",;/|"
# The non-breaking hyphen, en dash and em dash.
_DASHES = "\u2011–—"


def strip(text: Column | str) -> Column:
    return btrim(text, lit(SPACE_CHARACTERS))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, collapsing consecutive whitespace into a single space."""
    return trim(regexp_replace(lower(text), f"{SPACE}+", " "))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of letters and ASCII digits, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}0-9]+"), 0)


def nullify_placeholders(text: Column | str, *placeholders: str) -> Column:
    """Return the trimmed text, or null if it is blank or matches the lowercase ``placeholders``, ignoring case."""
    stripped = strip(text)
    if not placeholders:
        return nullif(stripped, lit(""))
    max_length = max(len(placeholder) for placeholder in placeholders)
    return when(
        (length(stripped) > max_length) | ~lower(stripped).isin("", *placeholders),
        stripped,
    )


def fill_unknown(text: Column | str, *placeholders: str) -> Column:
    return coalesce(nullify_placeholders(text, *placeholders), lit(UNKNOWN))


def clean_location(location: Column | str) -> Column:
    return fill_unknown(location, "nan", "none")


def match_text(*parts: Column | str) -> Column:
    """Join and lowercase ``parts`` for keyword matching, normalizing dashes and replacing separators with spaces."""
    text = lower(concat_ws(" ", *parts))
    for dash in _DASHES:
        text = replace(text, lit(dash), lit("-"))
    return trim(regexp_replace(text, f"[{SPACE}{TAG_SEPARATORS}]+", " "))


def join_non_blank(texts: Column, separator: str) -> Column:
    """Trim the array elements and join the non-blank ones with ``separator``."""
    return array_join(array_remove(transform(texts, strip), ""), separator)
