"""Strict numeric parsing that rejects strings a plain cast accepts, such as ``NaN``, ``inf`` and ``10d``."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from joblens.functions.text import strip

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return when(F.abs(number) < math.inf, number)


def to_number(text: Column | str) -> Column:
    """Parse a finite decimal with an optional sign and exponent as a double. Return null for any other input."""
    stripped = strip(text)
    return when(
        stripped.rlike(_DECIMAL_PATTERN), finite_or_null(stripped.try_cast("double"))
    )


def to_whole_number(text: Column | str) -> Column:
    """Parse like `to_number` and truncate towards zero to a bigint. Plain integers keep full precision."""
    return coalesce(strip(text).try_cast("bigint"), to_number(text).try_cast("bigint"))
