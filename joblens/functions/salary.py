"""Parse salaries from numeric bounds and free text, without converting currencies or pay periods."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from joblens.functions.evaluation import let_bind
from joblens.functions.text import NOT_SPECIFIED, SPACE, null_to_empty

# Phrases that mark the salary as unspecified, even if the text also contains digits.
_NO_SALARY_PATTERN = f"not specified|по договор[её]нности|не{SPACE}*указ"

# Minimum thresholds for amounts in salary text. The second is a fallback when no number reaches the first.
_USUAL_AMOUNT, _SMALL_AMOUNT = 1000, 100
# Numbers in this range are treated as years.
_YEAR_RANGE = (1900, 2030)

# Currency markers, in order of precedence.
_CURRENCY_MARKERS = {"RUB": ("₽", "руб"), "USD": ("$", "usd"), "EUR": ("€", "eur")}


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of the positive bounds, or null if neither is positive."""
    return (
        when((low > 0) & (high > 0), low / 2 + high / 2)
        .when(low > 0, low)
        .when(high > 0, high)
    )


def estimate_from_text(text: Column | str) -> Column:
    """The mean of the least and the greatest amount in a text such as ``от 100 000 до 150 000 ₽``."""

    def filter_amounts(numbers: Column) -> Column:
        threshold = when(array_max(numbers) >= _USUAL_AMOUNT, _USUAL_AMOUNT).otherwise(
            _SMALL_AMOUNT
        )
        return let_bind(
            threshold,
            lambda cutoff: F.filter(
                numbers, lambda n: (n >= cutoff) & ~n.between(*_YEAR_RANGE)
            ),
        )

    numbers = regexp_extract_all(_remove_whitespace(text), lit("[0-9]+"), 0).cast(
        "array<double>"
    )
    return let_bind(
        let_bind(numbers, filter_amounts),
        lambda values: array_min(values) / 2 + array_max(values) / 2,
    )


def states_pay(low: Column, high: Column, text: Column) -> Column:
    """Check whether a bound is positive, or the text has four consecutive digits and no "not specified" phrase."""
    text = null_to_empty(text)
    text_has_salary = _remove_whitespace(text).rlike("[0-9]{4}") & ~lower(text).rlike(
        _NO_SALARY_PATTERN
    )
    return midpoint(low, high).isNotNull() | text_has_salary


def format_bounds(low: Column, high: Column) -> Column:
    """``A – B``, ``from A``, ``to B`` or ``Not specified``. A bound of zero is absent."""
    low = _format_salary_bound(low)
    high = _format_salary_bound(high)
    return coalesce(
        concat(low, lit(" – "), high),
        concat(lit("from "), low),
        concat(lit("to "), high),
        lit(NOT_SPECIFIED),
    )


def currency(text: Column | str, otherwise: Column | str = "unmarked") -> Column:
    """Detect ``RUB``, ``USD`` or ``EUR`` from the currency markers in salary text."""
    matches = [
        when(lower(text).rlike("|".join(map(re.escape, markers))), code)
        for code, markers in _CURRENCY_MARKERS.items()
    ]
    return coalesce(*matches, lit(otherwise))


def infer_salary_currency(text: Column | str) -> Column:
    """Detect the currency like `currency`, but also recognize ``KZT`` and default to ``RUB``."""
    return currency(text, when(lower(text).rlike("₸|kzt"), "KZT").otherwise("RUB"))


def is_hourly(text: Column | str) -> Column:
    return _contains_word(text, "час|hour")


def is_in_thousands(text: Column | str) -> Column:
    return _contains_word(text, "тыс")


def _contains_word(text: Column | str, pattern: str) -> Column:
    return lower(null_to_empty(text)).rlike(rf"(?:\A|\P{{L}})(?:{pattern})(?!\p{{L}})")


def _remove_whitespace(text: Column | str) -> Column:
    return regexp_replace(text, SPACE, "")


def _format_salary_bound(bound: Column) -> Column:
    overflow_fallback = format_string("%.0f", bound.cast("double"))
    return when(
        bound != 0, coalesce(bound.try_cast("bigint").cast("string"), overflow_fallback)
    )
