"""Find which members of a group are connected by a pairwise test, without materializing all pairs.

Each task compares the members of a *tile* (one block or a pair of blocks), skips pairs that are already connected,
and returns one component label per member. A small group fits in one tile. An oversized group takes two passes:

1. The group is hash-partitioned into blocks of bounded size, and a few anchor members are replicated to every
   block. This gives a large cluster of near duplicates a single label at a cost linear in its size.
2. Members without the most frequent label are *unmatched*. Each unmatched block is compared with every other block
   in a separate tile, so no edge is missed. Only this pass is quadratic, and only in the number of unmatched
   members, and it is distributed over many tasks. A group with more than one block of unmatched members is split
   first if the caller provides a split function, which must not separate any matching pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from joblens import scratch
from joblens.llm.batches import (
    byte_lengths,
    compute_chunk_bounds,
    concat_ranges,
    find_run_starts,
)
from joblens.operators.salting import join_salted, salt_mask

# Builds a filter for a table. The filter takes row index pairs, grouped by left index, and returns those that match.
PairTest = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
]

_EXPECTED_ANCHORS = 12
_CHUNK_BYTES = 4 << 20
# Within a tile, each member is compared with all later members, unless both are _LEFT or both are _RIGHT.
_LEFT, _BOTH, _RIGHT = 0, 1, 2


def find_spanning_edges(
    members: DataFrame,
    payload: Sequence[str],
    test: PairTest,
    split_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same connected components as all matching pairs within the groups.

    ``members`` has the numeric ids ``group`` and ``node``, the group's ``size``, its target ``block_size``, and
    the string or binary ``payload`` columns that the test reads. ``split_fn`` takes the members of disjoint groups
    and returns ``(node, group)`` rows that assign smaller groups to the nodes that may have a match.
    """
    is_oversized = col("size") > col("block_size")
    is_primary_block = col("block") == _assign_block(_block_count("size"))
    labeled = _label_blocks(members, payload, test).withColumn(
        "unsettled", is_oversized & is_primary_block
    )
    labeled = labeled.filter(col("unsettled") | (col("label") != col("node")))
    labeled = labeled.withColumns(
        {name: when(col("unsettled"), col(name)) for name in payload}
    )
    labeled = labeled.select(
        "group", "node", "label", "size", "block_size", "unsettled", *payload
    )
    labeled, metrics = scratch.stage_with_metrics(
        labeled, unsettled=count_if("unsettled")
    )
    edges = _labels_to_edges(labeled)
    if metrics["unsettled"]:
        pending = labeled.filter("unsettled")
        edges = edges.union(
            _labels_to_edges(
                _label_unmatched(
                    _split_groups(pending, split_fn) if split_fn else pending,
                    payload,
                    test,
                )
            )
        )
    return edges


def _labels_to_edges(labeled: DataFrame) -> DataFrame:
    return labeled.filter(col("node") != col("label")).select(
        col("node").alias("a"), col("label").alias("b")
    )


def _block_count(size: Column | str) -> Column:
    return ceil(try_divide(size, "block_size"))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _label_blocks(
    members: DataFrame, payload: Sequence[str], test: PairTest
) -> DataFrame:
    num_blocks = _block_count("size")
    is_anchor = pmod(xxhash64("group", "node"), "size") < _EXPECTED_ANCHORS
    block_ids = when(is_anchor, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_assign_block(num_blocks))
    )
    block_members = members.withColumn("block", explode(block_ids))
    tiles = block_members.withColumns(
        {"tile": xxhash64("group", "block"), "side": lit(_BOTH), "label": col("node")}
    )
    # A component takes the label of its first member. Sort anchors first, since their labels are shared by all blocks.
    return _label_tiles(tiles, [~is_anchor, "node"], payload, test)


def _count_unmatched(members: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """Return statistics for the groups that satisfy ``condition``, and the number of those groups.

    Each row has the most frequent label (``main_label``), its count (``main``) and the unmatched count (``strays``).
    """
    label_counts = members.groupBy("group", "block_size", "label").agg(
        count("*").alias("count"), salt_mask("node")
    )
    group_stats = label_counts.groupBy("group", "block_size").agg(
        max_by("label", struct("count", "label")).alias("main_label"),
        F.max("count").alias("main"),
        (F.sum("count") - F.max("count")).alias("strays"),
        bit_or("lanes").alias("lanes"),
    )
    group_stats, metrics = scratch.stage_with_metrics(
        group_stats.filter(condition).drop("block_size"), groups=count("*")
    )
    return group_stats, metrics["groups"]


def _split_groups(
    members: DataFrame, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    groups_to_split, num_groups = _count_unmatched(members, "strays > block_size")
    if not num_groups:
        return members
    members_with_stats = join_salted(members, groups_to_split, "group", "node", "left")
    members_to_split = members_with_stats.filter(isnotnull("strays"))
    regrouped = members_to_split.drop("group").join(split_fn(members_to_split), "node")
    return scratch.stage(
        members_with_stats.filter(isnull("strays"))
        .unionByName(regrouped)
        .select(*members.columns)
    )


def _label_unmatched(
    members: DataFrame, payload: Sequence[str], test: PairTest
) -> DataFrame:
    group_stats, num_groups = _count_unmatched(members, "strays > 0")
    if not num_groups:
        return members.limit(0)

    num_unmatched_blocks = _block_count("strays")
    num_main_blocks = _block_count("main")
    is_unmatched = col("label") != col("main_label")
    block_id = when(is_unmatched, _assign_block(num_unmatched_blocks)).otherwise(
        num_unmatched_blocks + _assign_block(num_main_blocks)
    )
    other_block_ids = sequence(
        lit(0),
        num_unmatched_blocks + when(is_unmatched, num_main_blocks).otherwise(0) - 1,
    )
    tiles = join_salted(members, group_stats, "group", "node").withColumn(
        "other", explode(other_block_ids)
    )
    tiles = tiles.select(
        xxhash64("group", least(block_id, "other"), greatest(block_id, "other")).alias(
            "tile"
        ),
        (signum(block_id - col("other")).cast("int") + _BOTH).alias("side"),
        "node",
        "label",
        *payload,
    )
    return _label_tiles(tiles, ["node"], payload, test)


def _label_tiles(
    tiles: DataFrame,
    order: Sequence[Column | str],
    payload: Sequence[str],
    test: PairTest,
) -> DataFrame:
    """Assign the same ``label`` to members of a tile that are connected or already share a label."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches, payload):
            labels = _merge_labels(
                *(table[name].to_numpy() for name in ("tile", "side", "label")),
                test(table),
            )
            label_idx = table.schema.get_field_index("label")
            yield from table.set_column(
                label_idx, table.schema.field(label_idx), pa.array(labels)
            ).to_batches()

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "side", *order
    )
    return sorted_tiles.mapInArrow(label_partition, tiles.schema)


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], payload: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into tables of a few megabytes, without splitting a tile across tables."""
    carryover: list[pa.Table] = []
    for batch in batches:
        table = pa.concat_tables([*carryover, pa.Table.from_batches([batch])])
        starts = find_run_starts(table["tile"].to_numpy())
        tile_bytes = np.add.reduceat(
            sum(byte_lengths(table[name]) for name in payload), starts
        )
        bounds = np.append(starts, len(table))[
            compute_chunk_bounds(tile_bytes, _CHUNK_BYTES)
        ]
        chunks = [table.slice(start, stop - start) for start, stop in pairwise(bounds)]
        yield from chunks[:-1]
        carryover = chunks[-1:]
    yield from carryover


def _merge_labels(
    tile: np.ndarray, side: np.ndarray, label: np.ndarray, filter_pairs: Callable
) -> np.ndarray:
    """Merge labels in all tiles at once. Round n compares the n-th member of each tile with the members after it."""
    starts = find_run_starts(tile)
    stops = np.append(starts[1:], len(tile))
    num_rounds = np.add.reduceat(side != _RIGHT, starts, dtype=np.int64)
    first_candidate = starts + np.add.reduceat(side == _LEFT, starts, dtype=np.int64)
    _, first_idx, inverse_idx = np.unique(
        np.column_stack([tile, label]), axis=0, return_index=True, return_inverse=True
    )
    root = first_idx[inverse_idx.ravel()]
    for round_idx in range(num_rounds.max()):
        active = num_rounds > round_idx
        starts = starts[active]
        stops = stops[active]
        num_rounds = num_rounds[active]
        first_candidate = first_candidate[active]
        right_starts = np.maximum(starts + round_idx + 1, first_candidate)
        left = np.repeat(starts + round_idx, stops - right_starts)
        right = concat_ranges(right_starts, stops - right_starts)
        is_disconnected = root[left] != root[right]
        left, right = filter_pairs(left[is_disconnected], right[is_disconnected])
        if len(left):
            merged_root = np.arange(len(root))
            np.minimum.at(merged_root, root[left], root[right])
            merged_root[root[right]] = merged_root[root[left]]
            root = merged_root[root]
    return label[root]
