import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from joblens.llm import jobs, pair_index
from joblens.llm.alignment import Aligner, TokenizerPair, parse_groups
from joblens.llm.bitmaps import SEGMENT_SLOTS, Bitmaps
from joblens.llm.pair_index import build_pair_index
from joblens.llm.sentence_pieces import DEFAULT_MODEL
from joblens.llm.tokens import DEFAULT_TOKENIZER, read_tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.llm.test_sentence_pieces import edge_case_texts
from tests.support import values

PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(code): code for code in PRINTABLE}
CHAR_TO_BYTE |= {
    chr(0x100 + i): code
    for i, code in enumerate(sorted(set(range(256)) - set(PRINTABLE)))
}


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_buffer(read_tokenizer_file(None, DEFAULT_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_proto=read_tokenizer_file(None, DEFAULT_MODEL)
    )


@cache
def aligned_by_brute_force(text: str | None) -> tuple[dict, list[tuple[int, int]]]:
    """Return a text's alignment fields and links by finding the token pair that covers each byte."""
    (tokenizer_a, tokenizer_b), prefixed_text = libraries(), f" {text}"
    a = tokenizer_a.encode(prefixed_text, add_special_tokens=False).ids
    b = tokenizer_b.encode(text or "")
    a_bytes = [
        bytes(CHAR_TO_BYTE[symbol] for symbol in tokenizer_a.id_to_token(token_id))
        for token_id in a
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b, map(tokenizer_b.id_to_piece, b))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == prefixed_text.encode():
        return dict(n_a=0, n_b=0, n_groups=0, n_links=0, groups=""), []

    byte_to_token = [
        [i for i, token in enumerate(side) for _ in token]
        for side in (a_bytes, b_bytes)
    ]
    links = [(a[left], b[right]) for left, right in dict.fromkeys(zip(*byte_to_token))]
    a_ends, b_ends = (
        {end: i for i, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in (a_bytes, b_bytes)
    )
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    groups = [
        "|".join(
            ",".join(map(str, ids[ends[start] : ends[stop]]))
            for ids, ends in ((a, a_ends), (b, b_ends))
        )
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    return (
        dict(
            n_a=len(a),
            n_b=len(b),
            n_groups=len(groups),
            n_links=len(links),
            groups=";".join(groups),
        ),
        links,
    )


def pairs_by_brute_force(
    texts: list[str | None],
) -> dict[tuple[int, int], tuple[int, int, bool]]:
    doc_counts = Counter()
    link_counts = Counter()
    max_counts = Counter()
    for text in texts:
        doc_counts.update(set(aligned_by_brute_force(text)[1]))
        link_counts.update(aligned_by_brute_force(text)[1])
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return {
        pair: (count, link_counts[pair], count == max_counts[pair[0]])
        for pair, count in doc_counts.items()
    }


def scores_by_brute_force(rows: list[tuple]) -> list[dict]:
    pairs = pairs_by_brute_force([text for _, text in rows])
    scored = []
    for doc_id, text in rows:
        fields, links = aligned_by_brute_force(text)
        sums = dict(
            n_best=sum(pairs[link][2] for link in links),
            count_sum=sum(pairs[link][0] for link in links),
        )
        scored.append({"doc_id": doc_id, **fields, **sums})
    return scored


def assert_matches_brute_force(index, rows: list[tuple]) -> None:
    scored = index.scored_documents()
    assert values(scored) == values(scores_by_brute_force(rows), *scored.columns)
    pairs = pairs_by_brute_force([text for _, text in rows])
    assert values(index.pairs) == sorted(
        (*pair, *stats) for pair, stats in pairs.items()
    )


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.load()


@pytest.fixture(scope="module")
def aligner(tokenizers):
    return Aligner(tokenizers)


def test_sample_alignments_match_brute_force(spark, corpus_dir, document_rows):
    expected = scores_by_brute_force(
        [(doc_id, row["text"]) for doc_id, row in document_rows.items()]
    )
    for row in expected:
        row["groups_sha256"] = (groups := row.pop("groups")) and hashlib.sha256(
            groups.encode()
        ).hexdigest()
    assert values(jobs.token_alignments(spark, corpus_dir)) == values(expected)


@given(st.lists(edge_case_texts, min_size=1, max_size=5))
@settings(max_examples=400, deadline=None)
def test_edge_case_alignments_match_brute_force(aligner, texts):
    aligned = aligner.align(pa.array(texts))
    expected = list(map(aligned_by_brute_force, texts))
    assert aligned.fields.to_pylist() == [fields for fields, _ in expected]
    assert list(zip(*aligned[1:])) == [
        (i, *link) for i, (_, links) in enumerate(expected) for link in links
    ]


def test_parse_groups_returns_token_id_arrays(spark, tokenizers):
    texts = ["Tokenizers disagree 2025", "a▁b"]
    (_, groups), (_, unaligned) = values(
        tokenizers.transform(make_documents(spark, texts)).select(
            "doc_id", parse_groups()
        )
    )
    tokenizer_a, tokenizer_b = libraries()
    assert [tokenizer_a.decode(group["a"]).strip() for group in groups] == [
        tokenizer_b.decode(group["b"]) for group in groups
    ]
    assert [
        token_id for group in groups for token_id in group["b"]
    ] == tokenizer_b.encode(texts[0])
    assert (len(groups[-1]["a"]), len(groups[-1]["b"]), unaligned) == (1, 5, [])


def test_merged_bitmaps_preserve_counts_and_round_trip_postings():
    rng = random.Random(1)
    slots = [0, 1, 15, 16, 17, 18, 900, SEGMENT_SLOTS - 1]
    counts = {
        (term, slot): rng.choice([1, 2, 3, 1000])
        for term in (0, 7, 1 << 46)
        for slot in rng.sample(slots, 6)
    }
    terms, slot_ids = np.array(list(Counter(counts).elements())).T
    merged = Bitmaps.merged(
        [
            Bitmaps.of(terms[mask], slot_ids[mask])
            for mask in (slot_ids <= 16, slot_ids > 16, slot_ids < 0)
        ]
    )
    assert merged.terms().tolist() == [
        0,
        7,
        1 << 46,
    ] and merged.documents().tolist() == [6, 6, 6]
    assert merged.occurrences().tolist() == [
        sum(terms == term) for term in merged.terms()
    ]

    decoded_counts = Counter()
    for row, slot, weight in zip(*Bitmaps.from_binary(merged.to_binary()).postings()):
        decoded_counts[merged.terms()[row], slot] += weight
    assert decoded_counts == counts


def test_dense_bitmap_uses_two_bits_per_document():
    dense_bitmap = Bitmaps.of(
        np.zeros(SEGMENT_SLOTS, np.int64), np.arange(SEGMENT_SLOTS)
    )
    assert len(dense_bitmap.to_binary()[0].as_py()) == SEGMENT_SLOTS // 4


def test_duplicates_in_one_partition_span_multiple_segments(
    spark, tokenizers, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "0"})
    duplicates = spark.range(80_000, numPartitions=1).selectExpr(
        "id AS doc_id", "concat('ab ab ', id % 30) AS text"
    )
    index = build_pair_index(duplicates, tokenizers)
    assert_matches_brute_force(index, values(duplicates))
    assert (
        index.postings.groupBy("a_id", "b_id").count().agg(F.max("count")).first()[0]
        == 3
    )


def test_small_segments_and_shuffle_joins_preserve_results(
    documents, tokenizers, monkeypatch, many_tasks, configure
):
    monkeypatch.setattr(pair_index, "_SEGMENT_WORDS", 3000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    subset = documents.select("doc_id", "text").filter("doc_id < 150").repartition(3)
    index = build_pair_index(subset, tokenizers)
    rows = values(subset)
    assert_matches_brute_force(index, rows)
    assert index.postings.select("segment").distinct().count() > 6

    pair = Counter(aligned_by_brute_force(rows[0][1])[1]).most_common(1)[0][0]
    expected = [
        (doc_id, count)
        for doc_id, text in rows
        if (count := aligned_by_brute_force(text)[1].count(pair))
    ]
    assert values(index.documents_linking(*pair)) == expected


def test_edge_case_rows(tokenizers, odd_documents, no_documents):
    assert_matches_brute_force(
        build_pair_index(odd_documents, tokenizers), [row[:2] for row in EDGE_CASE_ROWS]
    )
    expected = [
        {"a.b": "mine", **aligned_by_brute_force(row[1])[0]} for row in EDGE_CASE_ROWS
    ]
    assert values(tokenizers.transform(odd_documents), *expected[0]) == values(expected)
    assert_matches_brute_force(build_pair_index(no_documents, tokenizers), [])
    assert_matches_brute_force(
        build_pair_index(odd_documents.filter("text IS NULL"), tokenizers),
        [(10**6, None), (None, None)],
    )
