"""Normalize company names and locations, and extract seniority from job titles."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    arrow_udf,
    coalesce,
    format_string,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

from joblens.functions.evaluation import let_bind
from joblens.functions.text import SPACE, UNKNOWN, words
from joblens.places import CYRILLIC_TO_LATIN

_LEGAL_FORMS = ("ооо", "ао", "llc", "inc", "ltd")
_EMPLOYER_PLACEHOLDERS = ("", "unknown", "not specified")

# Title keywords for each seniority level. The first matching level takes precedence.
_SENIORITY_WORDS = {
    "lead": ["lead", "ведущий"],
    "senior": ["senior", "старший"],
    "middle": ["middle"],
    "junior": ["junior", "младший"],
    "trainee": ["trainee", "стажёр", "стажер"],
}

# Prefix and suffix patterns in Russian place names, mapped to their English replacements.
_LOCATION_REPLACEMENTS = {
    r"^город |^г\. ?|,$": "",
    "ая область$": " oblast",
    "ий край$": " krai",
    "ий округ$": " okrug",
}
# Matches a "remote" prefix and any punctuation before the place name.
_REMOTE_PATTERN = r"(?i)\Aremote(?!\p{L})[ ,(-]*"
# Lowercase aliases for "USA".
_US_ALIASES = ("us", "u.s.", "united states")


def employer(company: Column | str) -> Column:
    """Lowercase a company name and remove punctuation and legal forms. Return null if no name remains."""
    name = array_join(reduce(array_remove, _LEGAL_FORMS, words(company)), " ")
    return let_bind(name, lambda text: when(~text.isin(*_EMPLOYER_PLACEHOLDERS), text))


def seniority(title: Column | str) -> Column:
    """Extract the seniority level from a job title, defaulting to ``unmarked``."""

    def match_level(title_words: Column) -> Column:
        matches = [
            when(arrays_overlap(title_words, lit(keywords)), name)
            for name, keywords in _SENIORITY_WORDS.items()
        ]
        return coalesce(*matches, lit("unmarked"))

    return let_bind(words(title), match_level)


def is_russian(location: Column | str) -> Column:
    return regexp_like(location, lit(r"[\p{IsCyrillic}&&\p{L}]"))


def normalize_location(location: Column | str) -> Column:
    """Normalize any location to an English name without using a lookup table."""
    return when(is_russian(location), transliterate_location(location)).otherwise(
        normalize_foreign_location(location)
    )


def normalize_foreign_location(location: Column | str) -> Column:
    """Normalize the places in a location string and join them with ``or``. Return ``Unknown`` if there are none.

    Accents, state or country suffixes and notes are removed, and remote work is formatted as ``Remote (PLACE)``:
    ``Kraków, Poland; remote - U.S.`` becomes ``Krakow or Remote (USA)``.
    """

    @arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    def normalize_place(part: Column) -> Column:
        def format_place(place: Column) -> Column:
            place = when(lower(place).isin(*_US_ALIASES), "USA").otherwise(place)
            remote_label = when(place == "", "Remote").otherwise(
                format_string("Remote (%s)", place)
            )
            return when(part.rlike(_REMOTE_PATTERN), remote_label).otherwise(place)

        raw_place = trim(
            regexp_extract(regexp_replace(part, _REMOTE_PATTERN, ""), r"\A[^,()]*", 0)
        )
        return let_bind(regexp_replace(raw_place, r" [A-Z]{2}\z", ""), format_place)

    cleaned = trim(
        regexp_replace(
            regexp_replace(normalize_nfd(location), r"\p{M}", ""), f"{SPACE}+", " "
        )
    )
    places = transform(
        split(cleaned, "(?i);| or "), lambda part: let_bind(trim(part), normalize_place)
    )
    name = array_join(array_distinct(array_remove(places, "")), " or ")
    return let_bind(name, lambda text: when(text != "", text).otherwise(UNKNOWN))


def transliterate_location(location: Column | str) -> Column:
    """Transliterate a Russian place name to Latin script, removing any "city" prefix and trailing comma."""
    name = lower(location)
    for pattern, replacement in _LOCATION_REPLACEMENTS.items():
        name = regexp_replace(name, pattern, replacement)
    single_char_map = {
        letter: latin for letter, latin in CYRILLIC_TO_LATIN.items() if len(latin) == 1
    }
    for letter in sorted(CYRILLIC_TO_LATIN.keys() - single_char_map.keys()):
        name = replace(name, lit(letter), lit(CYRILLIC_TO_LATIN[letter]))
    return initcap(
        translate(name, "".join(single_char_map), "".join(single_char_map.values()))
    )
