"""Align two tokenizations of the same text by their byte spans.

Tokenizer A is a byte-level ``tokenizers`` file, and B is a SentencePiece model. A *group* ends wherever an A token
and a B token end at the same byte offset. A *link* is a pair of tokens whose byte spans overlap.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, split, struct

from joblens.functions.evaluation import let_bind
from joblens.llm.batches import (
    Kernel,
    from_raw_bytes,
    map_text_batches,
    to_raw_bytes,
    to_struct_array,
)
from joblens.llm.sentence_pieces import PieceCodec, PieceTokenizer
from joblens.llm.tables import with_fields
from joblens.llm.tokens import (
    BYTE_SYMBOLS,
    DEFAULT_TOKENIZER,
    Encoder,
    supports_splitting,
    read_tokenizer_file,
)

ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string"
CHUNK_BYTES = 1 << 20

# Separator after each id in the serialized groups: same side, other side, next group, or end of text.
_SEPARATORS = (",", "|", ";", "")
_SAME_SIDE, _OTHER_SIDE, _NEXT_GROUP, _NOTHING = range(4)


@dataclass(frozen=True)
class TokenizerPair:
    """The definition of tokenizer A, without special tokens, and the model of tokenizer B."""

    definition: str
    model: bytes

    @classmethod
    def load(
        cls, byte_level_path: str | None = None, piece_model_path: str | None = None
    ) -> TokenizerPair:
        """Read both tokenizer files on the submitting machine, by default from ``TOKENIZER_DIR``."""
        config = json.loads(read_tokenizer_file(byte_level_path, DEFAULT_TOKENIZER))
        if (config.get("decoder") or {}).get("type") != "ByteLevel":
            raise ValueError("The first tokenizer must be a byte-level one")
        overrides = {"added_tokens": [], "truncation": None, "padding": None}
        return cls(
            json.dumps(config | overrides), PieceTokenizer.load(piece_model_path).model
        )

    def align(self, text: Column | str = "text") -> Column:
        """Return an alignment struct for the space-prefixed, untruncated text, treating special tokens as plain text.

        - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: the token, group and link counts.
        - ``groups``: the token ids of each group in order, as ``a1,a2|b1;a3|b2,b3``; see `parse_groups`.

        Null or empty text yields no tokens, as does text that fails to round-trip through either tokenizer.
        """

        def make_kernel() -> Kernel:
            aligner = Aligner(self)
            return lambda texts: aligner.align(texts).fields

        return map_text_batches(text, ALIGNMENT_SCHEMA, make_kernel, CHUNK_BYTES)

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the fields from `align` to every row, including duplicates, overwriting columns of the same name.

        Only ``text`` is read, so nulls in other columns have no effect. Empty input produces empty output.
        """
        return with_fields(documents, self.align())


def parse_groups(groups: Column | str = "groups") -> Column:
    """Parse serialized groups into an array of structs with the token id arrays ``a`` and ``b``."""

    def parse_sides(sides: Column) -> Column:
        return struct(
            *[
                split(sides[i], ",").cast("array<int>").alias(name)
                for i, name in enumerate("ab")
            ]
        )

    return F.transform(
        array_remove(split(groups, ";"), ""),
        lambda group: let_bind(split(group, r"\|"), parse_sides),
    )


class Alignment(NamedTuple):
    """The result for a batch: one `ALIGNMENT_SCHEMA` struct per text, plus each link's text index and token ids."""

    fields: pa.Array
    owners: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray


class _TokenBatch(NamedTuple):
    """Flattened token ids for a batch of texts, with offsets marking the text boundaries."""

    ids: np.ndarray
    offsets: np.ndarray

    def spelled(self, token_bytes: pa.Array) -> pa.Array:
        data, byte_offsets = to_raw_bytes(token_bytes.take(self.ids))
        return from_raw_bytes(data, byte_offsets[self.offsets])

    def only_of(self, mask: np.ndarray) -> _TokenBatch:
        counts = np.diff(self.offsets)
        return _TokenBatch(
            self.ids[np.repeat(mask, counts)],
            np.concatenate([[0], np.cumsum(counts * mask)]),
        )


class Aligner:
    """Aligns a batch of concatenated texts within a task. The end of each text is a token boundary on both sides."""

    def __init__(self, tokenizers: TokenizerPair):
        config = json.loads(tokenizers.definition)
        self._a = Encoder(tokenizers.definition, supports_splitting(config))
        self._b = PieceCodec(tokenizers.model)
        token_bytes = (
            _decode_byte_level_vocabulary(config["model"]["vocab"]),
            self._b.model.surfaces(),
        )
        self._surfaces = [pa.array(side, pa.binary()) for side in token_bytes]
        self._lengths = [np.fromiter(map(len, side), np.int64) for side in token_bytes]
        ids = range(max(map(len, token_bytes)))
        self._notation = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS]
        )

    def align(self, texts: pa.Array) -> Alignment:
        a, b = self._tokenize(texts)
        a_ends = np.cumsum(self._lengths[0][a.ids])
        b_ends = np.cumsum(self._lengths[1][b.ids])
        boundary_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        boundary_flags[a_ends] = 1
        boundary_flags[b_ends] |= 2

        # The union of both sides' token boundaries splits the bytes into spans, one per link.
        link_ends = np.flatnonzero(boundary_flags)
        is_a_end = boundary_flags[link_ends] & 1
        is_b_end = boundary_flags[link_ends] >> 1
        a_indices, b_indices = (
            np.cumsum(is_end, dtype=np.int64) - is_end
            for is_end in (is_a_end, is_b_end)
        )
        group_end_links = np.flatnonzero(is_a_end & is_b_end)
        link_offsets = np.searchsorted(a_indices, a.offsets)
        fields = to_struct_array(
            n_a=np.diff(a.offsets),
            n_b=np.diff(b.offsets),
            n_groups=np.diff(np.searchsorted(group_end_links, link_offsets)),
            n_links=np.diff(link_offsets),
            groups=self._write_groups(
                a, b, a_indices[group_end_links] + 1, b_indices[group_end_links] + 1
            ),
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(link_offsets))
        return Alignment(fields, text_indices, a.ids[a_indices], b.ids[b_indices])

    def _tokenize(self, texts: pa.Array) -> list[_TokenBatch]:
        prefixed_texts = pc.binary_join_element_wise(" ", texts, "")
        b_input = texts if self._b.model.adds_space else prefixed_texts
        sides = _TokenBatch(*self._a.encode(prefixed_texts)), _TokenBatch(
            *self._b.encode(b_input)
        )
        is_valid = pc.not_equal(texts, "")
        for side, token_bytes in zip(sides, self._surfaces):
            is_valid = pc.and_(
                is_valid,
                pc.equal(side.spelled(token_bytes), prefixed_texts.view(pa.binary())),
            )
        return [side.only_of(is_valid.to_numpy(zero_copy_only=False)) for side in sides]

    def _write_groups(
        self, a: _TokenBatch, b: _TokenBatch, a_stops: np.ndarray, b_stops: np.ndarray
    ) -> pa.Array:
        """Serialize each text's groups, given each side's cumulative token count at the end of every group."""
        group_stops = a_stops + b_stops
        text_offsets = a.offsets + b.offsets
        side_stops = group_stops - np.diff(b_stops, prepend=0)
        separators = np.full(text_offsets[-1] + 1, _SAME_SIDE, np.uint32)
        separators[side_stops], separators[group_stops] = _OTHER_SIDE, _NEXT_GROUP
        is_b = np.logical_xor.accumulate(separators[:-1] != _SAME_SIDE)
        separators[text_offsets] = _NOTHING
        ids = np.empty(len(is_b), np.uint32)
        ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = a.ids, b.ids
        data, byte_offsets = to_raw_bytes(
            self._notation.take(ids * len(_SEPARATORS) + separators[1:])
        )
        return from_raw_bytes(data, byte_offsets[text_offsets]).view(pa.string())


def _decode_byte_level_vocabulary(vocabulary: dict[str, int]) -> list[bytes]:
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(symbol_to_byte).encode(
            "latin-1", errors="replace"
        )
    return token_bytes
