"""Keyword-based classification: the matching rule with the lowest priority value determines a text's specialty."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit, octet_length

from joblens.functions.evaluation import evaluate_once

OTHER = "Other"
RULE_COLUMNS = ("priority", "label", "pattern")
MAX_RULE_BYTES = 64 << 20

# Two characters plus the padding space on each side, which lets a pattern's outer spaces act as word boundaries.
_MIN_PADDED_LENGTH = 4
_BYTES_PER_RULE = 32
_RULE_TYPE = "struct<priority:int,label:string,pattern:string>"

Rule = tuple[int, str, str]


class KeywordRules:
    """A table of ``(priority, label, pattern)`` rules, where each pattern is a literal substring.

    The rules are sent to every task and compiled into one Aho-Corasick automaton, which finds all matches in a
    single pass over the text, in both batch and streaming queries; Spark has no built-in equivalent. Their size is
    checked against ``most_bytes`` before they are collected; the default allows about a million rules.
    """

    def __init__(self, table: DataFrame, most_bytes: int = MAX_RULE_BYTES):
        table = table.select(*RULE_COLUMNS)
        size = table.agg(
            F.sum(octet_length("label") + octet_length("pattern") + _BYTES_PER_RULE)
        ).first()[0]
        if (size or 0) > most_bytes:
            raise ValueError(
                f"The keyword rules take {size} bytes, but only {most_bytes} may be sent to each task"
            )
        self.distinct = table.distinct()
        self._rules = sorted(set(map(tuple, table.collect())))
        self.labels = sorted({label for _, label, _ in self._rules})

    def with_label(
        self, df: DataFrame, text: Column, output_col: str = "specialty"
    ) -> DataFrame:
        """Add the label of the first rule matching ``text``, or ``Other``. Ties go to the label that sorts first."""
        return df.withColumn(
            output_col, evaluate_once(_first_label(self._rules, _pad_with_spaces(text)))
        )

    def with_matches(
        self, df: DataFrame, text: Column, output_col: str = "matches"
    ) -> DataFrame:
        """Add an array of all distinct rules matching ``text``, in order of precedence."""
        return df.withColumn(
            output_col, evaluate_once(_all_matches(self._rules, _pad_with_spaces(text)))
        )

    def keep_matching(self, df: DataFrame, text: Column) -> DataFrame:
        """Return the rows whose ``text`` matches any rule."""
        return (
            self.with_label(df, text, "_label")
            .filter(col("_label") != OTHER)
            .drop("_label")
        )


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _first_label(rules: Sequence[Rule], padded_text: Column) -> Column:
    @arrow_udf("string")
    def first_keyword_label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([label for _, label, _ in rules] + [OTHER])
        for matches in _scan(rules, batches):
            yield labels.take(
                pa.array(
                    [min(indices, default=len(rules)) for indices in matches],
                    pa.int32(),
                )
            )

    return first_keyword_label(padded_text)


def _all_matches(rules: Sequence[Rule], padded_text: Column) -> Column:
    @arrow_udf(f"array<{_RULE_TYPE}>")
    def all_keyword_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rule_structs = pa.array(
            rules, pa.struct(zip(RULE_COLUMNS, (pa.int32(), pa.string(), pa.string())))
        )
        for matches in _scan(rules, batches):
            index_lists = pa.array(
                [sorted(set(indices)) for indices in matches], pa.list_(pa.int32())
            )
            yield pa.ListArray.from_arrays(
                index_lists.offsets, rule_structs.take(index_lists.values)
            )

    return all_keyword_matches(padded_text)


def _scan(
    rules: Sequence[Rule], batches: Iterator[pa.Array]
) -> Iterator[list[list[int]]]:
    """For each batch, yield the indices of the ``rules`` that match each text."""
    indices_by_pattern = defaultdict(list)
    for index, (_, _, pattern) in enumerate(rules):
        # The automaton does not accept empty patterns; a space is equivalent, as it matches every padded text.
        indices_by_pattern[pattern or " "].append(index)
    automaton = ahocorasick.Automaton()
    for pattern, indices in indices_by_pattern.items():
        automaton.add_word(pattern, indices)
    automaton.make_automaton()

    for batch in batches:
        yield [
            (
                [index for _, indices in automaton.iter(text) for index in indices]
                if rules and text and len(text) >= _MIN_PADDED_LENGTH
                else []
            )
            for text in batch.to_numpy(zero_copy_only=False)
        ]
