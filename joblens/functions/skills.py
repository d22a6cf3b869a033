"""Combine and tokenize skills fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    length,
    lower,
    regexp_replace,
    sort_array,
    split,
    trim,
)

from joblens.functions.text import (
    SPACE,
    TAG_SEPARATORS,
    null_to_empty,
    nullify_placeholders,
)

# Placeholders that sources use for missing skills.
_PLACEHOLDERS = ("nan", "not specified", "не указано", "не указана")
# Tags that are not skills.
_STOP_TOKENS = ("not specified", "nan", "remote", "experience", "years", "engineer")
# Shorter tokens are noise and longer ones are free text.
_TOKEN_LENGTH_RANGE = (3, 39)


def combine_skills(*texts: Column | str) -> Column:
    """Trim the texts and join them with a pipe, skipping blanks and placeholders."""
    return concat_ws(
        " | ", *[nullify_placeholders(text, *_PLACEHOLDERS) for text in texts]
    )


def skill_tokens(text: Column | str) -> Column:
    """Split text into lowercase skill tokens, preserving order and duplicates. Spaces are not delimiters."""
    normalized = regexp_replace(lower(null_to_empty(text)), rf"[{SPACE}&&[^\n]]+", " ")
    tokens = split(trim(normalized), rf" ?[{TAG_SEPARATORS}\n] ?")
    return F.filter(
        tokens,
        lambda token: length(token).between(*_TOKEN_LENGTH_RANGE)
        & ~token.isin(*_STOP_TOKENS),
    )


def extract_skill_set(text: Column | str) -> Column:
    """Return the distinct skills in the text as a sorted array."""
    return sort_array(array_distinct(skill_tokens(text)))
