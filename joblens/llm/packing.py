"""Pack document pieces into training sequences with almost no padding.

Spark computes a histogram of piece lengths, `joblens.llm.patterns` turns it into a packing plan, and the n-th piece
of each length is assigned to the plan's n-th slot for that length.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from joblens import scratch
from joblens.llm.patterns import Pattern, plan_packing
from joblens.llm.tables import column, columns_except, row_as_struct
from joblens.operators.ordered import SLICE, with_running_total

log = logging.getLogger(__name__)

_MIN_SLICES = 1024
_MAX_PIECES_PER_SLICE = 1 << 16
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    depth: int = 3,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most ``capacity`` tokens.
    Pieces of equal length are ordered by a hash of ``keys``, so reruns are deterministic. Duplicate rows and rows
    with null keys each get their own slot, and empty input returns no rows. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if a length is null or out of range.
    """
    pieces = pieces.select(
        *map(column, columns_except(pieces, "sequence_id", "offset"))
    )
    key_hash = xxhash64(*keys).alias("draw")
    pieces = scratch.stage(
        pieces.select(row_as_struct(pieces), col("length").cast("long"), key_hash)
    )
    histogram = _compute_length_histogram(pieces, capacity)
    plan = plan_packing(histogram, depth)
    log.info(
        "Packing %d tokens into %d sequences",
        histogram @ np.arange(capacity + 1),
        plan.total(),
    )

    # Safe to broadcast: a plan has at most capacity^2 / 12 + 4 * capacity patterns, regardless of the piece count.
    placements = broadcast(pieces.sparkSession.createDataFrame(_build_placements(plan)))
    assigned = (
        _rank_within_length(pieces, histogram)
        .join(placements, "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and their source ``pieces``.

    Piece offsets mark the boundaries that attention must not cross. Group size is bounded by the sequence capacity.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    pieces = transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", concatenated_ids.alias("ids"), pieces.alias("pieces")
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are split into slices to avoid task skew."""
    pieces_per_slice = np.clip(histogram.sum() // _MIN_SLICES, 1, _MAX_PIECES_PER_SLICE)
    slice_counts = from_json(
        lit(str((histogram // pieces_per_slice + 1).tolist())), "array<long>"
    )
    slice_id = pmod("draw", get(slice_counts, col("length").cast("int")))
    numbered = with_running_total(
        pieces.withColumns({SLICE: slice_id, "one": lit(1)}),
        ["length"],
        ["draw"],
        "one",
    )
    return numbered.select("row", "length", (col("running_total") - 1).alias("rank"))


def _build_placements(plan: Counter[Pattern]) -> pa.Table:
    """Return the rank range assigned to each length of each pattern, with ``copies`` pieces per sequence."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for length, copies in pattern:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_sequences * copies,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += num_sequences * copies
            offset += length * copies
        first_sequence += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )
