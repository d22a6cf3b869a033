"""Encoding and decoding with SentencePiece BPE models.

Characters are merged into pieces in score order by the queue in `joblens.llm.agenda`. A merge can never join two
characters that are not adjacent in any piece, so texts are split at those boundaries and each distinct fragment is
encoded once. The ``sentencepiece`` library is used to normalise the input and to verify the result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from joblens.llm.agenda import MergeQueue, to_code_points
from joblens.llm.batches import (
    Kernel,
    as_bytes,
    from_raw_bytes,
    map_text_batches,
    to_raw_bytes,
    to_struct_array,
)
from joblens.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from joblens.llm.tables import with_fields
from joblens.llm.tokens import read_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"

_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES = 64 << 20
_BYTES_PER_CACHE_ENTRY = 128
_BIGRAM_SLOTS = 1 << 20
# Sentinel bytes that never occur in UTF-8. In decoding, the first marks a control piece and the second a literal
# occurrence of either byte.
_CONTROL_MARK, _INVALID_BYTE = b"\xff", b"\xfe"
_INVALID_BYTE_REPLACEMENTS = {
    0xDC00 + code: None if bytes([code]) == _CONTROL_MARK else "�"
    for code in range(0x80, 0x100)
}


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece tokenizer. ``model`` holds the model file's bytes; ids are packed as little-endian uint32."""

    model: bytes
    add_begin: bool = True
    add_end: bool = True

    @classmethod
    def load(cls, path: str | None = None, **options: bool) -> PieceTokenizer:
        """Load a model on the submitting machine. Defaults to `DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory."""
        model = read_tokenizer_file(path, DEFAULT_MODEL)
        PieceModel.parse(model)
        return cls(model, **options)

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as token ids, without truncation. Null is treated as empty and yields only the BOS and EOS ids."""

        def make_kernel() -> Kernel:
            codec = PieceCodec(self.model)
            return lambda texts: _serialize_ids(
                *codec.encode(texts, self.add_begin, self.add_end)
            )

        return map_text_batches(text, "binary", make_kernel)

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode token ids to text. Control ids are dropped, and each invalid UTF-8 byte becomes U+FFFD.

        Null is treated as an empty sequence. An id outside the vocabulary raises an error.
        """

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = PieceCodec(self.model)
            for batch in batches:
                data, offsets = to_raw_bytes(batch.fill_null(b"").cast(pa.binary()))
                yield codec.decode(data.view(_ID_DTYPE), offsets // _ID_DTYPE.itemsize)

        return decode_pieces(ids)

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode in one pass, returning a struct with ``n_tokens``, ``ids`` and the ``decoded`` text.

        The ``verified`` field is true if ``sentencepiece`` produces the same ids and decoded text for the full input.
        """
        return map_text_batches(
            text,
            "n_tokens long, ids binary, decoded string, verified boolean",
            self._round_trip_kernel,
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the fields of `round_trip` to every row, including duplicates, replacing columns of the same name.

        Only ``text`` is read, so nulls in other columns have no effect. Empty input produces empty output.
        """
        return with_fields(documents, self.round_trip())

    def _round_trip_kernel(self) -> Kernel:
        codec = PieceCodec(self.model)
        options = {
            "add_bos": self.add_begin,
            "add_eos": self.add_end,
            "out_type": "numpy",
            "num_threads": 1,
        }

        def round_trip(texts: pa.Array) -> pa.Array:
            ids, offsets = codec.encode(texts, self.add_begin, self.add_end)
            packed = _serialize_ids(ids, offsets)
            decoded = codec.decode(ids, offsets)
            expected_ids = codec.library.encode(as_bytes(texts), **options)
            expected_texts = codec.library.decode(
                expected_ids, out_type=bytes, num_threads=1
            )
            expected_pairs = zip(
                (text_ids.astype(_ID_DTYPE).tobytes() for text_ids in expected_ids),
                expected_texts,
                strict=True,
            )
            verified = [
                actual == expected
                for actual, expected in zip(
                    zip(as_bytes(packed), as_bytes(decoded)), expected_pairs
                )
            ]
            counts = np.diff(offsets).astype(np.int64)
            return to_struct_array(
                n_tokens=counts,
                ids=packed,
                decoded=decoded,
                verified=pa.array(verified),
            )

        return round_trip


class PieceCodec:
    """A per-task encoder and decoder with a bounded cache of encoded fragments."""

    def __init__(self, content: bytes):
        self.library = SentencePieceProcessor(model_proto=content)
        self.model = PieceModel.parse(content)
        model = self.model
        ids = model.ids_of(NORMAL, USER_DEFINED)
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._agenda = MergeQueue(ids, model.scores)
        self._byte_ids = [
            piece_id for _, piece_id in sorted(model.ids_of(BYTE).items())
        ]
        # User-defined pieces are matched whole, longest first, and are never merged.
        self._whole = {
            piece.encode(): self._ids_of(piece_id)
            for piece, piece_id in model.ids_of(USER_DEFINED).items()
        }
        self._whole_pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._whole, key=len, reverse=True)))
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

        # Hash collisions with these bigrams are harmless: they only skip a possible split.
        bigrams = "".join(
            {left + right for piece in ids for left, right in pairwise(piece)}
        )
        self._may_merge = np.zeros(_BIGRAM_SLOTS, bool)
        self._may_merge[_hash_char_bigrams(bigrams)[::2]] = True

        # The second half of the surface table is used at the start of a text and omits the space added by encoding.
        surfaces = [
            _INVALID_BYTE if text == _CONTROL_MARK else text or _CONTROL_MARK
            for text in model.surfaces()
        ]
        strip_flags = [
            (model.adds_space or model.trims_spaces) and piece.startswith(SPACE_MARKER)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(
            [*surfaces, *(text[strip:] for text, strip in zip(surfaces, strip_flags))],
            pa.binary(),
        )
        self._starts_text = np.array(model.kinds) != CONTROL
        if model.trims_spaces and SPACE_MARKER in ids:
            self._starts_text[ids[SPACE_MARKER]] = False

    def encode(
        self, texts: pa.Array, add_begin: bool = False, add_end: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = to_raw_bytes(
            pa.array(map(self.library.normalize, as_bytes(texts)), pa.binary())
        )
        boundaries = self._cuts(data, offsets)
        fragments = from_raw_bytes(data, boundaries).dictionary_encode()
        packed, fragment_offsets = to_raw_bytes(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        ids = packed.view(np.uint32)
        offsets = (
            fragment_offsets[np.searchsorted(boundaries, offsets)] // _ID_DTYPE.itemsize
        )
        if not self._byte_ids:
            ids, offsets = _collapse_repeated_id(ids, offsets, self._unknown_id)
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self.library.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self.library.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        content_counts = np.concatenate([[0], np.cumsum(self._starts_text[ids])])
        at_start = content_counts[:-1] == np.repeat(
            content_counts[offsets[:-1]], np.diff(offsets)
        )
        data, piece_offsets = to_raw_bytes(
            self._surfaces.take(ids + at_start * len(self._starts_text))
        )
        return pa.array(
            map(
                _decode_with_replacement,
                as_bytes(from_raw_bytes(data, piece_offsets[offsets])),
            ),
            pa.string(),
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        content = data.tobytes()
        is_boundary = np.zeros(len(data) + 1, bool)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        is_boundary[char_starts[1:]] = ~self._may_merge.take(
            _hash_char_bigrams(content.decode())
        )
        for start, stop in pairwise(offsets.tolist()) if self._whole else ():
            for match in self._whole_pattern.finditer(content, start, stop):
                is_boundary[match.start() : match.end()] = False
                is_boundary[list(match.span())] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids for each of the distinct ``fragments``, encoding any that are not cached."""
        if not self._known or self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = dict(self._whole), 0
        cache = self._known
        requested = as_bytes(fragments)
        misses = [fragment for fragment in requested if fragment not in cache]
        text = b"".join(misses)
        symbols, offsets = self._agenda.merge(
            text.decode(), pc.utf8_length(pa.array(misses, pa.string())).to_numpy()
        )
        encoded = pa.array(symbols).dictionary_encode()
        ids, symbol_offsets = to_raw_bytes(
            pa.array(map(self._ids_of, encoded.dictionary.tolist()), pa.binary()).take(
                encoded.indices
            )
        )
        cache.update(
            zip(misses, as_bytes(from_raw_bytes(ids, symbol_offsets[offsets])))
        )
        self._known_bytes += len(text) + len(ids) + len(misses) * _BYTES_PER_CACHE_ENTRY
        return pa.array(map(cache.get, requested), pa.binary())

    def _ids_of(self, symbol: int) -> bytes:
        """Return a symbol's packed ids. Out-of-vocabulary characters use byte fallback if the model supports it."""
        if symbol < self._agenda.first_character:
            return array("I", [symbol]).tobytes()
        utf8_bytes = chr(symbol - self._agenda.first_character).encode()
        return array(
            "I",
            (
                [self._byte_ids[byte] for byte in utf8_bytes]
                if self._byte_ids
                else [self._unknown_id]
            ),
        ).tobytes()


def _hash_char_bigrams(text: str) -> np.ndarray:
    """Hash each pair of consecutive characters."""
    code_points = to_code_points(text)
    return (code_points[:-1] * np.uint32(40_503) + code_points[1:]) & np.uint32(
        _BIGRAM_SLOTS - 1
    )


def _collapse_repeated_id(
    ids: np.ndarray, offsets: np.ndarray, repeated_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of ``repeated_id`` within a text into a single occurrence."""
    keep_mask = np.concatenate(
        [[True], (ids[1:] != repeated_id) | (ids[:-1] != repeated_id), [True]]
    )
    keep_mask[offsets] = True
    indices = np.flatnonzero(keep_mask[: len(ids)])
    return ids[indices], np.searchsorted(indices, offsets)


def _serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_raw_bytes(ids.astype(_ID_DTYPE), offsets * _ID_DTYPE.itemsize)


def _decode_with_replacement(text: bytes) -> str:
    try:
        return text.strip(_CONTROL_MARK).decode()
    except UnicodeDecodeError:
        return text.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
