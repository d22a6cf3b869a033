"""Utilities for processing Arrow text batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

CHUNK_BYTES = 1 << 20

Kernel = Callable[[pa.Array], pa.Array]


def map_text_batches(
    text: Column | str,
    result_type: str,
    kernel_factory: Callable[[], Kernel],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel to a text column in chunks of about ``chunk_bytes``, without splitting any text.

    ``kernel_factory`` is called once per task and returns a function that maps an array of texts to an array of
    results. Nulls are passed to it as empty strings.
    """

    @arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield from map(kernel, chunks(batch, chunk_bytes))
            pa.default_memory_pool().release_unused()

    return apply_kernel((col(text) if isinstance(text, str) else text).cast("string"))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, replacing nulls with empty strings. Individual texts are never split."""
    for start, stop in pairwise(compute_chunk_bounds(byte_lengths(texts), chunk_bytes)):
        yield texts.slice(start, stop - start).fill_null("").cast(pa.string())


def compute_chunk_bounds(sizes: np.ndarray, chunk_size: int) -> list[int]:
    """Return boundary indices such that each chunk, excluding its last item, totals at most ``chunk_size``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_size
    return [*find_run_starts(chunk_ids).tolist(), len(sizes)]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the offsets that delimit each value."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, values.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `to_raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply `bytes.translate` to each text. The table must only change ASCII characters."""
    data, offsets = to_raw_bytes(texts)
    return from_raw_bytes(data.tobytes().translate(table), offsets).view(pa.string())


def as_bytes(values: pa.Array) -> list[bytes]:
    return values.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
