"""Blockwise comparison of sets that share a key, emitting only each set's nearest neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from joblens.operators.salting import TILE_COLUMNS, in_tiles
from joblens.operators.set_subsets import find_neighbours_by_subsets

_ITEMS_PER_BATCH = 4096
_SHORT_SETS_PER_BATCH = 10_000


class _Block(NamedTuple):
    """One side of a tile. ``items`` is flattened across all its sets, and ``holder`` gives each item's set index."""

    ids: pa.Array
    owner: np.ndarray
    size: np.ndarray
    wanted: np.ndarray
    items: np.ndarray
    holder: np.ndarray

    @classmethod
    def of(cls, sets: pa.RecordBatch) -> _Block:
        numeric_columns = (
            sets[name].to_numpy() for name in ("owner", "size", "wanted")
        )
        set_indices = np.repeat(
            np.arange(len(sets)), np.diff(sets["items"].offsets.to_numpy())
        )
        return cls(
            sets["id"],
            *numeric_columns,
            sets["items"].flatten().to_numpy(),
            set_indices,
        )

    def holds(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return a set-by-item indicator matrix over the sorted ``vocabulary``."""
        column_indices = np.minimum(
            np.searchsorted(vocabulary, self.items), len(vocabulary) - 1
        )
        in_vocabulary = vocabulary[column_indices] == self.items
        matrix = np.zeros((len(self.size), len(vocabulary)), np.float32)
        matrix[self.holder[in_vocabulary], column_indices[in_vocabulary]] = 1
        return matrix


def best_in_tiles(
    asking: DataFrame,
    offered: DataFrame,
    threshold: float,
    k: int,
    block_size: int,
    by_subsets: bool = False,
) -> DataFrame:
    """Return ``(id, wanted, other_id, other_owner, similarity)`` for each query's top matches per tile of its ``key``.

    ``asking`` holds the query sets and ``offered`` the candidates. Both have ``key, id, owner, size, wanted, items``,
    all numeric except the id. Each query keeps its ``wanted`` most similar candidates from other owners, at most ``k``
    per owner, with a similarity of at least ``threshold``. Ties go to the lower id.

    Short sets can be searched ``by_subsets``, which needs the counts of items ``passed`` and ``skipped`` up to the key.
    That mode treats skipped items as unshared, so a similarity is exact under the key of the pair's first shared items
    and underestimated under any later key.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if by_subsets:
            yield from (
                find_neighbours_by_subsets(tiles, threshold, k)
                for tiles in _coalesce_tiles(_rebatch_by_tile(batches))
            )
            return
        for tile in _rebatch_by_tile(batches):
            sides = [tile.filter(tile[role]) for role in ("asks", "offers")]
            if all(map(len, sides)):
                yield from _select_top_neighbours(*map(_Block.of, sides), threshold, k)

    left, right = in_tiles(
        asking,
        offered.withColumnRenamed("id", "other_id"),
        "key",
        "id",
        "other_id",
        block_size,
    )
    item_columns = ["items"]
    if by_subsets:
        suffix = F.slice("items", col("passed") + 1, F.size("items"))
        item_columns = [
            suffix.alias("items"),
            (col("size") - col("skipped") - F.size(suffix)).alias("shared"),
        ]
    columns = [
        xxhash64("key", *TILE_COLUMNS).alias("tile"),
        "id",
        "owner",
        "size",
        "wanted",
        *item_columns,
    ]
    # In a self-join, a block paired with itself is shuffled once and serves as both queries and candidates.
    is_diagonal = lit(asking is offered) & (
        col(TILE_COLUMNS[0]) == col(TILE_COLUMNS[1])
    )
    left = left.select(*columns, lit(True).alias("asks"), is_diagonal.alias("offers"))
    right = right.filter(~is_diagonal).withColumnRenamed("other_id", "id")
    combined = left.union(right.select(*columns, lit(False), lit(True)))
    # An explicit partition count stops AQE from coalescing tiles that look small by input size.
    num_partitions = int(asking.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = dict(asking.dtypes)["id"]
    output_schema = f"id {id_type}, wanted int, other_id {id_type}, other_owner long, similarity double"
    return (
        combined.repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "id")
        .mapInArrow(search_partition, output_schema)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by tile into one batch per tile."""

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            tile_ids = batch["tile"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1, len(batch)]
            ):
                yield tile_ids[start], batch.slice(start, end - start)

    for _, tile_chunks in groupby(split_batches(), itemgetter(0)):
        yield from pa.Table.from_batches(
            chunk for _, chunk in tile_chunks
        ).combine_chunks().to_batches()


def _coalesce_tiles(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small tiles into larger batches so they can be processed in one vectorized pass."""
    for first_tile in tiles:
        buffered_tiles = [first_tile]
        row_count = len(first_tile)
        while (
            row_count < _SHORT_SETS_PER_BATCH
            and (tile := next(tiles, None)) is not None
        ):
            buffered_tiles.append(tile)
            row_count += len(tile)
        yield from pa.Table.from_batches(buffered_tiles).combine_chunks().to_batches()


def _jaccard_similarities(asking: _Block, offered: _Block) -> np.ndarray:
    vocabulary = np.intersect1d(asking.items, offered.items)
    overlap = np.zeros((len(asking.size), len(offered.size)))
    for start in range(0, len(vocabulary), _ITEMS_PER_BATCH):
        item_batch = vocabulary[start : start + _ITEMS_PER_BATCH]
        overlap += asking.holds(item_batch) @ offered.holds(item_batch).T
    return overlap / (asking.size[:, None] + offered.size - overlap)


def _select_top_neighbours(
    asking: _Block, offered: _Block, threshold: float, k: int
) -> Iterator[pa.RecordBatch]:
    """Select neighbours in rank order, vectorized across all queries, until no query can add another."""
    scores = _jaccard_similarities(asking, offered) * (
        asking.owner[:, None] != offered.owner
    )
    rows = np.arange(len(scores))
    selected_owners = []
    matches = []
    for rank in range(asking.wanted.max()):
        best_candidates = scores.argmax(axis=1)
        matched_rows = np.flatnonzero(
            (scores[rows, best_candidates] >= threshold) & (rank < asking.wanted)
        )
        if not len(matched_rows):
            break
        matches.append(
            (
                matched_rows,
                best_candidates[matched_rows],
                scores[matched_rows, best_candidates[matched_rows]],
            )
        )
        scores[rows, best_candidates] = 0
        selected_owners.append(offered.owner[best_candidates])
        at_owner_limit = np.equal(selected_owners, selected_owners[-1]).sum(axis=0) == k
        scores[at_owner_limit] *= (
            selected_owners[-1][at_owner_limit, None] != offered.owner
        )
    if matches:
        query_rows, neighbour_rows, similarity = map(np.concatenate, zip(*matches))
        columns = [
            asking.ids.take(query_rows),
            asking.wanted[query_rows],
            offered.ids.take(neighbour_rows),
            offered.owner[neighbour_rows],
            similarity,
        ]
        yield pa.record_batch(
            columns, names=["id", "wanted", "other_id", "other_owner", "similarity"]
        )
