"""Parse scraper CSV files stored as strings, one whole file per row.

Each file has its own header and column order, and a malformed file must be rejected entirely. Spark's CSV reader
applies one header to all files and validates records individually, so the content is split with regexes instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from joblens.functions.evaluation import evaluate_once
from joblens.functions.numbers import to_number
from joblens.functions.text import null_to_empty
from joblens.schemas import LISTING_COLUMNS, SOURCES

EMPTY = "empty"
RECORD_COLUMNS = (
    "title",
    "company",
    "location",
    "region",
    "salary",
    "salary_min",
    "salary_max",
    "salary_text",
    "skills",
    "skills_req",
    "meta_info",
    "pub_date",
    "link",
)
_SALARY_BOUND_COLUMNS = ("salary_min", "salary_max")
# Maps lowercased headers to column names where the two differ.
_HEADER_ALIASES = {"date": "pub_date"}
# Field values that are treated as null.
_NULL_TEXTS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+[^,\n]*+'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_files(source_files: DataFrame) -> DataFrame:
    """Return one row per file from a known source, with its ``header``, ``records`` and any ``problem``."""
    text = replace(
        regexp_replace(null_to_empty("content"), r"\A\ufeff", ""),
        lit("\r\n"),
        lit("\n"),
    )
    lines = array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 0), "")
    header = get("lines", 0)
    problem = file_problem(
        header, regexp_count("content", lit('"')), array_max(transform("lines", size))
    )
    return (
        source_files.filter(col("source").isin(*SOURCES))
        .withColumn("lines", evaluate_once(transform(lines, split_fields)))
        .select(
            "file_id",
            "source",
            problem.alias("problem"),
            column_names(header).alias("header"),
            F.slice("lines", 2, size("lines")).alias("records"),
        )
    )


def parse_records(parsed_files: DataFrame) -> DataFrame:
    """Return one row per record in the valid files. Columns missing from the file or its source schema are null."""
    indexed = parsed_files.filter(isnull("problem")).select(
        "file_id", "source", "records", *column_indexes()
    )
    records = indexed.select(
        "file_id",
        "source",
        *RECORD_COLUMNS,
        posexplode("records").alias("index", "fields"),
    )
    return records.select(
        "file_id", (col("index") + 1).alias("record_no"), "source", *column_values()
    )


def file_problem(
    header: Column, quote_count: Column, max_field_count: Column
) -> Column:
    """Return a file's validation error (no header, unbalanced quotes or too many fields), or null if it is valid."""
    return (
        when(header.isNull(), EMPTY)
        .when(quote_count % 2 == 1, "open_quote")
        .when(max_field_count > size(header), "long_record")
    )


def column_names(header: Column) -> Column:
    return transform(header, _normalize_column_name)


def column_indexes() -> list[Column]:
    """Return the ``header`` index of each column in `RECORD_COLUMNS`, or null if the ``source`` schema lacks it."""

    def get_index(name: str) -> Column:
        source_has_column = col("source").isin(
            *[source for source in SOURCES if name in LISTING_COLUMNS[source]]
        )
        return when(source_has_column, array_position("header", name) - 1).cast("int")

    return [get_index(name).alias(name) for name in RECORD_COLUMNS]


def column_values() -> list[Column]:
    """Return the values in ``fields`` at the positions given by `column_indexes`."""
    return [
        _field_value(name, get("fields", col(name))).alias(name)
        for name in RECORD_COLUMNS
    ]


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field."""
    closed_field_pattern = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
    text = concat(lit('"'), line) if begins_in_quotes else line
    return text.rlike(rf'\A(?:{closed_field_pattern},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def closes_quotes(line: Column) -> Column:
    """Return whether the line would close a quoted field opened on an earlier line."""
    return line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"')


def _field_value(name: str, text: Column) -> Column:
    """Convert a CSV field to a double for salary bounds, and to a string or null for other columns."""
    return (
        to_number(text)
        if name in _SALARY_BOUND_COLUMNS
        else when(~text.isin(*_NULL_TEXTS), text)
    )


def split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        content = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
        return when(
            field.startswith('"'), replace(content, lit('""'), lit('"'))
        ).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1),
        unquote,
    )


def _normalize_column_name(header: Column) -> Column:
    aliases = [
        when(lower(header) == alias, name) for alias, name in _HEADER_ALIASES.items()
    ]
    return coalesce(*aliases, lower(header))
