"""Synthetic corpora and naive reference implementations of the operators."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "Kept",
    "predicted",
    "rejected",
    "lang_pred",
    "n_words",
    "row",
    "size",
    "draw",
    "lane",
    "lanes",
    "label",
    "labels",
    "node",
    "group",
    "copy",
    "target",
    "content",
    "signature",
    "matches",
    "host",
    "verdict",
    "rank",
    "vector",
    "sequence_id",
    "offset",
    "a.b",
    "x`y",
)


def make_documents(spark: SparkSession, texts, sources=None) -> DataFrame:
    rows = [
        (i, text, "en", sources[i] if sources else "web", len(text or ""))
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(num_words))


# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One two",
    "12345 !!! 678",
    "Ünï\u00a0cödé\u2003words \U0001f600 stay\x1cwhole\x00 here\u0085",
    "line\nline\n \n \nline\r\nline\r\n\nother line",
    "a b c a b c a b d # * $ % & | < >",
    "same same same same",
    "x" * 70_000,
    generate_text(0, 250_000),
]
EDGE_CASE_ROWS = [
    *((10**6 + i, text, "en", "web", None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (2 * 10**6, generate_text(1, 80), None, None, 1),
    (2 * 10**6, generate_text(1, 80), None, None, 1),
    (None, generate_text(2, 80), "en", "web", 1),
    (None, None, None, None, None),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def components_by_brute_force(
    texts: dict[int, str | None], shingle_size: int, min_jaccard_pct: int = 80
) -> dict[int, int]:
    shingle_sets = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    neighbours = defaultdict(list)
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= min_jaccard_pct * max(
            len(left), len(right)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= min_jaccard_pct * (
                len(left) + len(right) - intersection_size
            ):
                neighbours[left_id].append(right_id)
                neighbours[right_id].append(left_id)
    component_ids: dict[int, int] = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root_id
                stack += neighbours[node]
    return component_ids


def split_evenly(text: bytes, max_bytes: int) -> list[bytes]:
    num_chunks = math.ceil(len(text) / max_bytes)
    return [
        text[start:stop]
        for start, stop in pairwise(
            len(text) * i // (num_chunks or 1) for i in range(num_chunks + 1)
        )
    ]


def compressed_size(
    text: bytes, dictionary: bytes, window_bytes: int, **settings: int
) -> int:
    """Return the total compressed size in bytes, using a separate compressor for each window."""
    window_log = max((len(dictionary) + window_bytes).bit_length(), 10)
    settings |= dict(
        window_log=window_log,
        chain_log=window_log,
        hash_log=min(window_log + 1, 17),
        write_content_size=0,
        write_dict_id=0,
    )
    parameters = zstandard.ZstdCompressionParameters(**settings)
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=parameters)
    frames = [
        zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=parameters
        ).compress(window)
        for window in split_evenly(text, window_bytes)
    ]
    return sum(len(frame) - len(zstandard.FRAME_HEADER) for frame in frames)


def assert_valid_packing(segments: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity. Return the number of sequences."""
    sequence_lengths: dict[int, int] = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == sequence_lengths[segment["sequence_id"]]
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
