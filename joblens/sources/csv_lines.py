"""Parse scraper CSV files line by line, so that a file of any size can be split across tasks.

Records and validation results match those of `csv_text`. Whether a line continues a quoted field depends on all
preceding lines, so each file slice is parsed for both initial states: outside and inside quotes. One summary row per
slice is then used to resolve the actual state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    octet_length,
    regexp_count,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from joblens import scratch
from joblens.operators.ordered import SLICE
from joblens.operators.salting import join_salted, salt_mask
from joblens.sources import csv_text

_FILE_KEYS = ["source", "path"]
_QUOTE_STATES = ("outside", "inside")
_BYTE_ORDER_MARK_SIZE = 3


@scratch.tidy
def split_records(lines: DataFrame) -> DataFrame:
    """Return the ``fields`` and ``quotes`` count of each record, including headers, with ``place`` as the sort key.

    ``lines`` comes from `csv_files.scan_source_files`.
    """
    tagged_lines = _with_record_start(scratch.stage(lines))
    line_text = when(col("unterminated"), col("text")).otherwise(
        regexp_replace("text", r"\r\z", "")
    )
    sorted_lines = sort_array(collect_list(struct("place", line_text.alias("text"))))
    records = tagged_lines.groupBy(*_FILE_KEYS, "start").agg(
        array_join(sorted_lines["text"], "\n").alias("text")
    )
    return records.filter("text != ''").select(
        *_FILE_KEYS,
        col("start").alias("place"),
        csv_text.split_fields(col("text")).alias("fields"),
        regexp_count("text", lit('"')).alias("quotes"),
    )


def validate_files(records: DataFrame) -> DataFrame:
    """Return one row per non-empty file, with its ``header``, the number of ``records`` and any ``problem``."""
    header = min_by("fields", "place")
    return records.groupBy(*_FILE_KEYS).agg(
        csv_text.file_problem(header, F.sum("quotes"), F.max(size("fields"))).alias(
            "problem"
        ),
        csv_text.column_names(header).alias("header"),
        F.min("place").alias("header_place"),
        (count("*") - 1).alias("records"),
        salt_mask("place"),
    )


def parse_records(records: DataFrame, file_checks: DataFrame) -> DataFrame:
    """Return one row per record in the valid files. Columns missing from the file or its source schema are null."""
    valid_files = file_checks.filter(isnull("problem")).select(
        *_FILE_KEYS, "header_place", "lanes", *csv_text.column_indexes()
    )
    indexed = join_salted(records, valid_files, _FILE_KEYS, "place").filter(
        "place != header_place"
    )
    return indexed.select(*_FILE_KEYS, "place", *csv_text.column_values())


def _with_record_start(lines: DataFrame) -> DataFrame:
    """Add ``start``, the position where the line's record begins, and ``unterminated``, true if no LF follows."""
    text, position = col("text"), col("place")
    slice_window = Window.partitionBy(*_FILE_KEYS, SLICE).orderBy("place")
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    line_states = (
        lines.withColumn(
            SLICE, struct("place.block", shiftright("place.line", 16).alias("stretch"))
        )
        .withColumns(
            {
                f"open_{state}": csv_text.ends_in_quotes(text, state == "inside")
                for state in _QUOTE_STATES
            }
        )
        .withColumns(
            {
                f"continues_{state}": _begins_in_quotes(slice_window, state == "inside")
                for state in _QUOTE_STATES
            }
        )
        .withColumns(
            {
                f"start_{s}": F.max(when(~col(f"continues_{s}"), position)).over(
                    running_window
                )
                for s in _QUOTE_STATES
            }
        )
    )
    resolved = line_states.join(
        scratch.stage(_resolve_slice_states(line_states)), [*_FILE_KEYS, SLICE]
    )
    record_start = coalesce(
        _select_by_quote_state("start", "continues"), "earlier_start"
    )
    # An unclosed quote is treated as literal text, so each line after it is a separate record.
    return resolved.withColumns(
        {
            "start": when(position <= col("last_closing"), record_start).otherwise(
                position
            ),
            "unterminated": position.eqNullSafe(col("unterminated_place")),
        }
    )


def _resolve_slice_states(line_states: DataFrame) -> DataFrame:
    """Return one row per slice: whether it ``continues`` a quoted field, and the context it needs from other slices."""
    slices = line_states.groupBy(*_FILE_KEYS, SLICE, "file_size").agg(
        *[
            max_by(_select_by_quote_state("open", f"continues_{state}"), "place").alias(
                f"open_{state}"
            )
            for state in _QUOTE_STATES
        ],
        *[F.max(f"start_{state}").alias(f"start_{state}") for state in _QUOTE_STATES],
        F.max(when(csv_text.closes_quotes(col("text")), col("place"))).alias("closing"),
        F.max("place").alias("last"),
        F.sum(octet_length("text") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy(*_FILE_KEYS)
    preceding_window = file_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The scan strips line feeds and the BOM, so a trailing newline can only be detected from the file size.
    has_trailing_newline = (col("file_size") - F.sum("bytes").over(file_window)).isin(
        0, _BYTE_ORDER_MARK_SIZE
    )
    return slices.withColumn(
        "continues", _begins_in_quotes(file_window.orderBy(SLICE), False)
    ).select(
        *_FILE_KEYS,
        SLICE,
        "continues",
        F.max(_select_by_quote_state("start", "continues"))
        .over(preceding_window)
        .alias("earlier_start"),
        F.max("closing").over(file_window).alias("last_closing"),
        when(~has_trailing_newline, F.max("last").over(file_window)).alias(
            "unterminated_place"
        ),
    )


def _begins_in_quotes(window: WindowSpec, initially_in_quotes: bool) -> Column:
    """Return whether a row begins inside quotes, given each row's end states ``open_outside`` and ``open_inside``.

    Each row preserves the quote state, toggles it, or resets it to a fixed value. The result therefore depends only on
    the last reset and the number of toggles since then.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    outside = col("open_outside")
    inside = col("open_inside")
    toggles = count(when(outside & ~inside, 1)).over(preceding_window)
    last_reset = last(
        when(outside == inside, outside.cast("int") + toggles), ignorenulls=True
    ).over(preceding_window)
    return (coalesce(last_reset, lit(int(initially_in_quotes))) + toggles) % 2 == 1


def _select_by_quote_state(prefix: str, state_column: str) -> Column:
    return when(col(state_column), col(f"{prefix}_inside")).otherwise(
        col(f"{prefix}_outside")
    )
