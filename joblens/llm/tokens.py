"""Tokenize text with a ``tokenizers`` file and split the token ids into pieces that fit a sequence length."""

from __future__ import annotations

import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from tokenizers import Tokenizer

from joblens.llm.batches import (
    Kernel,
    as_bytes,
    from_raw_bytes,
    to_list_array,
    map_text_batches,
    concat_ranges,
    to_raw_bytes,
    to_struct_array,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "array<struct<piece:int,start:long,length:long,ids:binary>>"
_CHUNK_BYTES = 2 << 20
_CACHE_BYTES = 16 << 20
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ȟЀ-џ]+$"
# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points from U+0100 up.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = [
    0x100 + _UNPRINTABLE.index(code) if code in _UNPRINTABLE else code
    for code in range(256)
]
# UTF-8 lead bytes that can never start a whitespace character.
_IS_NON_SPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_ASCII_ALNUM = np.array([code < 128 and chr(code).isalnum() for code in range(256)])


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize ``documents (doc_id, text)`` into ``(doc_id, piece, start, length, ids)``, ignoring other columns.

    Each text is encoded in full, without adding special tokens, and ``eos_id`` is appended. A document longer than
    ``max_length`` is split into pieces of that length, of which only the first may be shorter. ``start`` is the
    piece's token offset within the document, and ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text yields only the EOS id. Every row is tokenized, even if its ``doc_id`` is null or duplicated.

    The tokenizer file is read on the driver only. It defaults to `DEFAULT_TOKENIZER` in the directory set by the
    ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER).decode()
    splittable = supports_splitting(json.loads(tokenizer_json))

    def make_kernel() -> Kernel:
        encoder = Encoder(tokenizer_json, splittable)
        return lambda texts: _pieces(*encoder.encode(texts), max_length, eos_id)

    pieces = map_text_batches("text", _PIECES_SCHEMA, make_kernel, _CHUNK_BYTES)
    return documents.select(col("doc_id").cast("long"), inline(pieces))


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in ``TOKENIZER_DIR`` if no path is given."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


class Encoder:
    """Encodes texts, using a bounded fragment cache to avoid tokenizing the same word repeatedly."""

    def __init__(self, tokenizer_json: str, splittable: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._divisible = splittable
        self._model = self._tokenizer.model
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = to_raw_bytes(texts)
        is_boundary = (
            _find_token_boundaries(data, offsets)
            if self._divisible
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = from_raw_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = to_raw_bytes(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets)] // _ID_DTYPE.itemsize,
        )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids as bytes, tokenizing cache misses. ``fragments`` must be distinct."""
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known = self._known_ids = pa.array([], pa.binary())
        cache_indices = (
            pc.index_in(fragments, self._known).fill_null(-1).to_numpy().copy()
        )
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        is_word = pc.match_substring_regex(
            misses.view(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        new_ids = [
            array(
                "I", self._word_ids(fragment) if is_plain_word else self._ids(fragment)
            ).tobytes()
            for fragment, is_plain_word in zip(
                as_bytes(misses), (is_word & self._divisible).tolist()
            )
        ]
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.array(new_ids, pa.binary())]
        )
        return self._known_ids.take(cache_indices)

    def _ids(self, fragment: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [fragment.decode(errors="replace")], add_special_tokens=False
        )[0].ids

    def _word_ids(self, word: bytes) -> list[int]:
        """Encode a plain word. It needs no pre-tokenization, and calling the model directly is several times faster."""
        return [
            token.id
            for token in self._model.tokenize(
                word.decode("latin-1").translate(BYTE_SYMBOLS)
            )
        ]


def supports_splitting(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens never cross `_find_token_boundaries`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        not any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(re.fullmatch(r"<[\w|/]+>", token["content"]) for token in added_tokens)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _find_token_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where text can be split without changing its byte-level pre-tokenization.

    Boundaries fall before a space followed by non-whitespace, on both sides of a line feed followed by
    non-whitespace, and between a letter or digit and a comma or period. A "<" does not count as non-whitespace,
    because it may start a special token, and those are extracted first.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_non_space = np.append(
        _IS_NON_SPACE_LEAD_BYTE.take(data) & (data != ord("<")), False
    )
    is_non_space[offsets] = False
    line_feeds = np.flatnonzero((data == ord("\n")) & is_non_space[1:])
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[:-1] = (data == ord(" ")) & is_non_space[1:]
    is_boundary[
        np.concatenate(
            [
                line_feeds,
                line_feeds + 1,
                punctuation[_IS_ASCII_ALNUM[data[punctuation - 1]]],
            ]
        )
    ] = True
    return is_boundary


def _pieces(
    ids: np.ndarray, offsets: np.ndarray, max_length: int, eos_id: int
) -> pa.Array:
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    counts = -(-doc_lengths // max_length)
    piece_index = concat_ranges(np.zeros_like(counts), counts)
    ends = (
        np.repeat(doc_lengths - (counts - 1) * max_length, counts)
        + piece_index * max_length
    )
    lengths = np.minimum(ends, max_length)
    ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(_ID_DTYPE)
    id_bytes = from_raw_bytes(
        ids_with_eos, np.concatenate([[0], np.cumsum(lengths)]) * _ID_DTYPE.itemsize
    )
    return to_list_array(
        to_struct_array(
            piece=piece_index.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids=id_bytes,
        ),
        counts,
    )
