import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from joblens.llm import agenda, jobs, sentence_pieces
from joblens.llm.agenda import merge_symbols
from joblens.llm.piece_model import (
    CONTROL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)
from joblens.llm.sentence_pieces import PieceCodec, PieceTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support import records, values

# Synthetic fragments that exercise tokenizer edge cases.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r\n",
    "\t",
    "▁",
    "�",
    "\x00",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    "the",
    "ing",
    "é",
    "Ёж",
    "日本語",
    "\U0001f9ec",
    "é",
    "12",
    "====",
    "----",
    ".",
    "”",
    "'s",
    ");",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)


def field(number: int, value: int | bytes) -> bytes:
    """Encode a protobuf field. Only small numbers and short values are supported."""
    return (
        bytes([number << 3, value])
        if isinstance(value, int)
        else bytes([number << 3 | 2, len(value)]) + value
    )


def build_model_proto(
    pieces: list[tuple[str, float, int]],
    model_type: int = 2,
    add_dummy_prefix: int = 1,
    remove_extra_whitespaces: int = 1,
) -> bytes:
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL), *pieces]
    entries = [
        field(1, text.encode()) + struct.pack("<Bf", 0x15, score) + field(3, piece_type)
        for text, score, piece_type in pieces
    ]
    normalizer = field(
        3, field(3, add_dummy_prefix) + field(4, remove_extra_whitespaces)
    )
    return (
        b"".join(field(1, entry) for entry in entries)
        + field(2, field(3, model_type))
        + normalizer
    )


def encode_texts(codec: PieceCodec, texts: list[str]) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts), add_begin=True, add_end=True)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def decode_sequences(codec: PieceCodec, sequences: list[list[int]]) -> list[str]:
    ids = np.array(
        [token_id for sequence in sequences for token_id in sequence], np.uint32
    )
    return codec.decode(ids, np.cumsum([0, *map(len, sequences)])).to_pylist()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.load()


@pytest.fixture(scope="module")
def library(tokenizer):
    return SentencePieceProcessor(
        model_proto=tokenizer.model, add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def codec(tokenizer):
    return PieceCodec(tokenizer.model)


def test_digests_match_sentencepiece(spark, corpus_dir, document_rows, library):
    expected = []
    for doc_id, row in sorted(document_rows.items()):
        ids = library.encode(row["text"] or "")
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(ids), library.decode(ids).encode())
        ]
        expected.append((doc_id, len(ids), *digests, True))
    assert values(jobs.piece_round_trips(spark, corpus_dir)) == expected


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("abc", {"ab": 1, "bc": 1}) == ["ab", "c"]
    assert merge_symbols("aaaaa", {"aa": 1, "aaaa": 0}) == ["aaaa", "a"]
    assert merge_symbols("abcd", {"bc": 1, "abc": 3, "bcd": 2, "ab": 4}) == ["a", "bcd"]


@given(st.lists(edge_case_texts, min_size=1, max_size=5))
@settings(max_examples=500, deadline=None)
def test_edge_case_encoding_and_decoding_match_sentencepiece(codec, library, texts):
    expected = [library.encode(text) for text in texts]
    assert encode_texts(codec, texts) == expected
    assert decode_sequences(codec, expected) == [
        library.decode(ids) for ids in expected
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library):
    rng = random.Random(1)
    edge_case_ids = [
        0,
        1,
        2,
        *library.encode("  the \U0001f9ec"),
        *library.piece_to_id(["▁", "<0x20>", "<0xFF>", "<0xFE>"]),
    ]
    sequences = [
        [
            rng.choice(
                rng.choice([edge_case_ids, edge_case_ids, range(259), range(32_000)])
            )
            for _ in range(rng.randrange(9))
        ]
        for _ in range(5000)
    ]
    assert decode_sequences(codec, sequences) == [
        library.decode(ids) if ids else "" for ids in sequences
    ]


@pytest.mark.parametrize("longest_in_step", [0, 5, 100])
@pytest.mark.parametrize("adds, trims", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_models_with_user_defined_pieces_tied_scores_and_no_byte_fallback(
    adds, trims, longest_in_step, monkeypatch
):
    monkeypatch.setattr(agenda, "_LONGEST_IN_STEP", longest_in_step)
    rng = random.Random(2)
    vocab = {
        "▁",
        "a",
        "b",
        "c",
        *("".join(rng.choices("▁abcé", k=rng.randint(2, 4))) for _ in range(150)),
    }
    pieces = [(text, -rng.randrange(6), NORMAL) for text in sorted(vocab - {"cab"})]
    model = build_model_proto(
        [*pieces, *((text, 0, USER_DEFINED) for text in ("cab", "[x]", "[x]]"))],
        2,
        adds,
        trims,
    )
    codec = PieceCodec(model)
    library = SentencePieceProcessor(model_proto=model, add_bos=True, add_eos=True)
    texts = [
        "".join(rng.choices([*"  aabbcéz]", "[x]"], k=rng.randrange(25)))
        for _ in range(2000)
    ]
    assert encode_texts(codec, texts) == library.encode(texts)
    sequences = [
        rng.choices([0, 1, library.piece_to_id("▁"), rng.randrange(len(pieces))], k=5)
        for _ in range(500)
    ]
    assert decode_sequences(codec, sequences) == library.decode(sequences)


@pytest.mark.parametrize(
    "model",
    [build_model_proto([], model_type=1), build_model_proto([("ab", 0, UNUSED)])],
)
def test_rejects_unsupported_models(model):
    with pytest.raises(ValueError):
        PieceModel.parse(model)


def test_fragment_cache_eviction_does_not_change_encoding(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "_CACHE_BYTES", 0)
    codec = PieceCodec(tokenizer.model)
    for text in ("one two three", "three four"):
        assert encode_texts(codec, [text]) == [library.encode(text)]
    assert len(codec._known) == 2


def test_verification_detects_incorrect_merge(tokenizer, monkeypatch):
    monkeypatch.setattr(agenda, "_LONGEST_IN_STEP", 0)
    monkeypatch.setattr(agenda, "merge_symbols", lambda text, costs: list(text))
    result = tokenizer._round_trip_kernel()(pa.array(["the", "", "1"]))
    assert result.field("verified").to_pylist() == [False, True, True]


def test_encode_and_decode_work_as_column_expressions(spark, tokenizer, library):
    plain_tokenizer = PieceTokenizer(tokenizer.model, add_begin=False, add_end=False)
    texts = ["  Grüße, \U0001f9ec!\n", "", None]
    round_trip_df = (
        make_documents(spark, texts)
        .withColumn("ids", plain_tokenizer.encode())
        .withColumn("back", plain_tokenizer.decode())
    )
    expected = [
        (doc_id, pack_token_ids(library.encode(text or "")[1:-1]), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert values(round_trip_df, "doc_id", "ids", "back") == expected
    assert (
        values(
            plain_tokenizer.transform(make_documents(spark, texts)),
            "doc_id",
            "ids",
            "decoded",
        )
        == expected
    )


def test_replaces_invalid_utf8_bytes(spark, tokenizer):
    invalid_df = spark.sql("SELECT CAST(X'61FFE28262' AS STRING) AS text")
    assert values(
        tokenizer.transform(invalid_df).drop("text"), "decoded", "verified"
    ) == [("a���b", True)]


def test_handles_edge_case_rows_and_empty_input(
    tokenizer, library, odd_documents, no_documents
):
    results = records(tokenizer.transform(odd_documents))
    assert len(results) == len(EDGE_CASE_ROWS)
    for row in results:
        assert row["ids"] == pack_token_ids(library.encode(row["text"] or ""))
        assert (row["decoded"], row["verified"], row["a.b"]) == (
            row["text"] or "",
            True,
            "mine",
        )
    assert tokenizer.transform(no_documents).collect() == []
