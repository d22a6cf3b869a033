"""Parse JSON with Spark's variant type, which distinguishes a missing key from an explicit null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from joblens.functions.evaluation import let_bind
from joblens.functions.numbers import to_whole_number


def parse_json_array(body: Column, path: str = "$") -> Column:
    """Return the array at ``path``, or null if the body is invalid JSON or has no array at that path."""
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the body in an array with its
    # own hash as a sentinel, which it cannot contain. If the sentinel parses second, the body was exactly one value.
    sentinel = xxhash64(body).cast("string")

    def extract_if_valid(wrapped: Column) -> Column:
        elements = try_variant_get(
            wrapped, path.replace("$", "$[0]", 1), "array<variant>"
        )
        return when(try_variant_get(wrapped, "$[1]", "string") == sentinel, elements)

    return let_bind(
        try_parse_json(concat(lit("["), body, lit(',"'), sentinel, lit('"]'))),
        extract_if_valid,
    )


def is_object(value: Column, path: str = "$") -> Column:
    return try_variant_get(value, path, "struct<any_key:string>").isNotNull()


def extract_string(value: Column, path: str, default: str) -> Column:
    """Return the string at ``path``, ``default`` if the key or its parent is missing, or null for an explicit null."""
    is_missing = try_variant_get(value, path, "variant").isNull()
    return coalesce(try_variant_get(value, path, "string"), when(is_missing, default))


def extract_salary_bound(value: Column, path: str) -> Column:
    """Parse and truncate a salary bound from a number or decimal string. Return 0 if missing, null if invalid."""
    return to_whole_number(extract_string(value, path, "0"))
