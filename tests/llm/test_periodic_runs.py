"""All repetitive texts in these tests are synthetic."""

import hashlib
import os
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from joblens.llm import jobs
from joblens.llm.periodic_runs import RunDetector
from joblens.llm.suffix_trees import END, RangeMinimumTable, SuffixTrees
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, split_words
from tests.support import records, values

sequences = st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=4)


def runs_by_brute_force(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        for start, stop in edges.reshape(-1, 2).tolist():
            if stop - start + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed_by_brute_force(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def report_by_brute_force(doc_id: int, words: list[str]) -> tuple:
    runs = runs_by_brute_force(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join("%d,%d,%d\n" % run for run in runs), collapsed_by_brute_force(
        words, runs
    )
    metrics = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    return (
        doc_id,
        len(runs),
        *metrics,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def fibonacci_words(count: int) -> list[str]:
    previous, current = ["b"], ["a"]
    while len(current) < count:
        previous, current = current, current + previous
    return current[:count]


@given(sequences)
@settings(max_examples=300, deadline=None)
def test_suffix_order_and_longest_common_extensions_match_brute_force(parts):
    symbols = [symbol for part in parts for symbol in [*part, END]]
    trees, start = SuffixTrees(np.array(symbols)), 0
    for part in parts:
        suffixes = {
            i: symbols[i : start + len(part) + 1]
            for i in range(start, start + len(part) + 1)
        }
        assert sorted(suffixes, key=suffixes.get) == sorted(
            suffixes, key=trees.order.__getitem__
        )
        pairs = np.array(
            [(a, b) for a in suffixes for b in suffixes if a != b], int
        ).reshape(-1, 2)
        expected = [
            len(os.path.commonprefix([suffixes[a], suffixes[b]])) for a, b in pairs
        ]
        assert trees.common_extension(*pairs.T).tolist() == expected
        start += len(part) + 1


@given(st.lists(st.integers(-9, 9), min_size=1, max_size=40))
def test_next_lesser_returns_index_of_next_smaller_value(numbers):
    expected = [
        next((j for j in range(i, len(numbers)) if numbers[j] < number), len(numbers))
        for i, number in enumerate(numbers)
    ]
    assert (
        RangeMinimumTable(np.array(numbers), len(numbers)).next_lesser().tolist()
        == expected
    )


@given(sequences, st.integers(2, 4))
@settings(max_examples=300, deadline=None)
def test_runs_match_brute_force_on_small_alphabets(parts, min_repeats):
    texts = [" ".join(map(str, part)) for part in parts]
    for text, actual in zip(
        texts, RunDetector(2, min_repeats)._scan(pa.array(texts)).to_pylist()
    ):
        runs = runs_by_brute_force(text.split(), 2, min_repeats)
        assert [tuple(run.values()) for run in actual["runs"]] == runs
        assert actual["collapsed"] == collapsed_by_brute_force(text.split(), runs)


@pytest.mark.parametrize("rotation", range(5))
def test_detects_minimum_length_run_in_any_rotation_among_texts_without_runs(rotation):
    loop = [f"w{(i + rotation) % 5}" for i in range(20)]
    parts = [
        ["no", "run", "here"],
        loop,
        [],
        loop[:-1],
        ["nor", "here"],
        ["first", *loop, "zzz"],
        ["end"],
    ]
    actual = (
        RunDetector()._scan(pa.array(map(" ".join, parts))).field("runs").to_pylist()
    )
    runs = [[tuple(run.values()) for run in text_runs] for text_runs in actual]
    assert runs == [[], [(0, 20, 5)], [], [], [], [(1, 20, 5)], []]


def test_report_matches_brute_force_on_sample(spark, corpus_dir, document_rows):
    expected = [
        report_by_brute_force(doc_id, split_words(row["text"]))
        for doc_id, row in sorted(document_rows.items())
    ]
    assert values(jobs.document_loops(spark, corpus_dir)) == expected
    assert 0 < sum(row[1] > 0 for row in expected) < len(expected) / 2


def test_nested_overlapping_and_tied_runs(spark):
    rng = random.Random(1)
    nested = ["x"]
    for level in range(4):
        nested = nested * rng.randint(4, 7) + [f"level{level}"]
    texts = [
        " ".join(nested),
        "a b " * 4 + "b " * 7,
        "a b " * 6 + "c " * 6 + "d e f " * 6,
        "a " * 5 + "b c " * 3 + "b",
        "Yes yes\tYES " * 4,
        " ".join(word for letter in fibonacci_words(900) for word in [letter] * 3),
    ]
    expected = [
        report_by_brute_force(doc_id, text.split()) for doc_id, text in enumerate(texts)
    ]
    assert values(jobs.loop_report(make_documents(spark, texts))) == expected
    assert [row[1:6] for row in expected[1:5]] == [
        (2, 7, 8, 1, 8000),
        (3, 0, 12, 2, 6000),
        (0, None, None, None, None),
        (1, 0, 12, 3, 4000),
    ]


def test_very_long_runs_and_periods(spark):
    texts = [
        "loop " * 200_000,
        f"{generate_text(1, 10)} {(generate_text(2, 30_000) + ' ') * 5}end",
    ]
    actual = values(
        RunDetector().transform(make_documents(spark, texts)),
        "doc_id",
        "runs",
        "collapsed",
    )
    assert actual == [
        (0, [dict(start=0, length=200_000, period=1)], "loop"),
        (
            1,
            [dict(start=10, length=150_000, period=30_000)],
            f"{generate_text(1, 10)} {generate_text(2, 30_000)} end",
        ),
    ]


def test_collapse_preserves_texts_without_runs(spark):
    texts = ["Buy\n" + "now! " * 9 + "\nThanks", "Two  lines\nstay.", None]
    collapsed_df = RunDetector().collapse(make_documents(spark, texts))
    assert values(collapsed_df, "doc_id", "text") == [
        (0, "Buy now! Thanks"),
        (1, texts[1]),
        (2, None),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    results = records(RunDetector(least_words=4).transform(odd_documents))
    assert len(results) == len(EDGE_CASE_ROWS)
    for row in results:
        words = split_words(row["text"])
        runs = (
            [dict(start=0, length=4, period=1)]
            if words[:4] in (["same"] * 4, ["line"] * 4)
            else []
        )
        assert (row["n_words"], row["runs"], row["a.b"]) == (len(words), runs, "mine")
        assert row["collapsed"] == " ".join(words[3:] if runs else words)
    assert values(RunDetector().collapse(odd_documents)) == values(odd_documents)
    assert jobs.loop_report(no_documents).collect() == []


def test_rejects_repeat_threshold_below_two():
    with pytest.raises(ValueError):
        RunDetector(least_repeats=1.5)
