"""Approximate nearest neighbour search: cross-polytope LSH generates candidates, exact Euclidean distance ranks them.

Consecutive buckets form a *shard* (the ``district`` column). A query is sent to a shard once, however many of its
buckets it probes. Rows and queries are cogrouped by *tile*: a whole shard or, if the shard is skewed, one block of its
rows paired with one block of its queries. Each tile returns only the top k per query, so candidate pairs are never
materialized. Duplicate vectors are pruned to their smallest ids, which would win every tie anyway.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    dense_rank,
    exists,
    explode,
    forall,
    inline,
    lit,
    size,
    xxhash64,
)

from joblens import scratch
from joblens.llm.batches import to_list_array, concat_ranges, to_struct_array
from joblens.llm.cross_polytope import CrossPolytopeHash
from joblens.operators.ranking import top_per_group
from joblens.operators.salting import TILE_COLUMNS, join_salted, in_tiles, salt_mask

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_MAX_VALUES_PER_BATCH = 1 << 21
_MAX_BUCKETS_PER_SHARD = 32
_SHARDS_PER_TASK = 2


@dataclass(frozen=True)
class NeighbourIndex:
    """LSH index of all valid vectors and their buckets. ``recall`` was measured with ``probes`` buckets per table."""

    entries: DataFrame
    hashing: CrossPolytopeHash
    neighbours: int
    probes: int
    recall: float

    def search(self, queries: DataFrame, block_size: int = 1024) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for the nearest rows found for ``queries (vec_id, embedding)``.

        The score is the exact distance between the original vectors, with ties broken by the smaller id. A query
        never matches a row with its own id. Invalid queries (see `build_index`) return no rows. Rows and queries
        with duplicate ids count once, at their minimum distance. Each task compares ``block_size`` queries with
        ``block_size`` rows at a time; this setting does not affect the result.
        """
        pending = _filter_valid_embeddings(queries).withColumnRenamed(
            "vec_id", "query_id"
        )
        rows = _prune_duplicate_vectors(self.entries, self.neighbours)
        results = scratch.stage(self._search(pending, rows, self.probes, block_size))
        probes = self.probes
        # Queries in sparse regions return too few rows, so retry them with more probes, up to all buckets.
        while probes < self.hashing.buckets_per_table:
            completed_ids = results.filter(col("rank") == self.neighbours).select(
                "query_id"
            )
            pending = scratch.stage(
                pending.join(completed_ids, "query_id", "left_anti")
            )
            if pending.isEmpty():
                break
            probes = min(4 * probes, self.hashing.buckets_per_table)
            retried = self._search(pending, rows, probes, block_size)
            results = scratch.stage(
                results.join(completed_ids, "query_id", "left_semi").unionByName(
                    retried
                )
            )
        return results

    def _search(
        self, queries: DataFrame, rows: DataFrame, probes: int, block_size: int
    ) -> DataFrame:
        k = self.neighbours
        shard_size = self._buckets_per_district()
        queries = scratch.stage(
            queries.withColumn(
                "route", _route_to_shards(self.hashing, probes, shard_size)
            )
        )
        shard_queries = queries.select("query_id", "vector", inline("route"))
        shard_rows = rows.select("vec_id", "vector", explode("buckets").alias("bucket"))
        shard_rows = shard_rows.selectExpr(
            "vec_id",
            "vector",
            f"bucket DIV {shard_size} district",
            f"bucket % {shard_size} slot",
        )
        shard_rows = shard_rows.join(
            scratch.stage(shard_queries.select("district").distinct()),
            "district",
            "left_semi",
        )

        def search_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
            return _search_probed_buckets(tile_queries, tile_rows, k, block_size)

        tile_size = block_size * max(shard_size // 2, 1)
        shard_queries, shard_rows = in_tiles(
            shard_queries, shard_rows, "district", "query_id", "vec_id", tile_size
        )
        tiles = shard_queries.groupBy("district", *TILE_COLUMNS).cogroup(
            shard_rows.groupBy("district", *TILE_COLUMNS)
        )
        matches = tiles.applyInArrow(search_tile, _RESULT_SCHEMA).groupBy(
            "query_id", "vec_id"
        )
        ranked = top_per_group(
            matches.agg(F.min("score").alias("score")),
            ["query_id"],
            ["score", "vec_id"],
            k,
        )
        return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")

    def _buckets_per_district(self) -> int:
        """Return the largest shard size, in buckets, that keeps every task busy. It does not affect the result."""
        num_tasks = int(
            self.entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = len(self.hashing.signs) * self.hashing.buckets_per_table
        return min(
            max(num_buckets // (_SHARDS_PER_TASK * num_tasks), 1),
            _MAX_BUCKETS_PER_SHARD,
        )


def build_index(
    embeddings: DataFrame,
    neighbours: int = 10,
    target_recall: float = 0.98,
    num_tables: int = 4,
    rows_per_bucket: int = 256,
    sample_size: int = 256,
    seed: int = 0,
) -> NeighbourIndex:
    """Index the valid rows of ``embeddings (vec_id, embedding)`` to return ``neighbours`` rows per query.

    Vectors are centred on the median of a sample of ``sample_size`` rows before hashing. The sample's exact
    neighbours are found by brute force over all rows and used to pick the fewest probes that reach ``target_recall``.

    A row is invalid if its id or vector is null, or the vector is empty, all zeros, or contains a null or
    non-finite value. Shorter vectors are zero-padded. Other columns are ignored, and an empty index returns no
    results.
    """
    rows = _filter_valid_embeddings(embeddings)
    num_rows, dim = rows.agg(count("*"), F.max(size("vector"))).first()
    sample = (
        rows.orderBy(xxhash64(lit(seed), "vec_id"), "vector")
        .limit(sample_size)
        .toArrow()
    )
    centre = (
        np.median(_to_matrix(sample["vector"], dim), axis=0)
        if num_rows
        else np.zeros(1)
    )
    hasher = CrossPolytopeHash.draw(
        centre, num_tables, num_rows / rows_per_bucket, seed
    )
    digest = array(*[xxhash64(lit(hash_seed), "vector") for hash_seed in range(2)])
    entries = scratch.stage(
        rows.withColumns({"buckets": _hash_to_buckets(hasher, 1), "digest": digest})
    )
    probes, recall = _tune_probes(
        hasher,
        sample,
        _find_exact_neighbours(entries, sample, neighbours),
        target_recall,
    )
    log.info(
        "Probing %d of %d buckets per table gives a recall of %.3f",
        probes,
        hasher.buckets_per_table,
        recall,
    )
    return NeighbourIndex(entries, hasher, neighbours, probes, recall)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    # Upcast single precision only inside the tasks, which halves storage and shuffle size.
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    rows = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast(vector_type).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _prune_duplicate_vectors(entries: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. The extra one allows for excluding a query's own id."""
    ids = entries.select("digest", "vec_id")
    ranked = ids.withColumn(
        "place", dense_rank().over(Window.partitionBy("digest").orderBy("vec_id"))
    )
    cutoffs = (
        ranked.filter(col("place") == k + 1)
        .groupBy("digest")
        .agg(F.min("vec_id").alias("last_id"))
    )
    duplicate_groups = scratch.stage(
        cutoffs.join(ids.groupBy("digest").agg(salt_mask("vec_id")), "digest")
    )
    return join_salted(entries, duplicate_groups, "digest", "vec_id", "left").filter(
        "last_id IS NULL OR vec_id <= last_id"
    )


def _hash_to_buckets(hasher: CrossPolytopeHash, probes: int) -> Column:
    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        buckets = hasher.probes(_to_matrix(vectors, len(hasher.centre)), probes)
        return to_list_array(
            pa.array(buckets.ravel()), np.full(len(vectors), buckets[0].size)
        )

    return compute_buckets("vector")


def _route_to_shards(hasher: CrossPolytopeHash, probes: int, shard_size: int) -> Column:
    """Map each query to its shards of ``shard_size`` buckets, each with a bitmask of the slots ``probed`` there."""

    @arrow_udf("array<struct<district:long,probed:long>>")
    def compute_routes(vectors: pa.Array) -> pa.Array:
        buckets = hasher.probes(
            _to_matrix(vectors, len(hasher.centre)), probes
        ).reshape(len(vectors), -1)
        shards, slots = np.divmod(np.sort(buckets), shard_size)
        is_first = np.diff(shards, prepend=-1) != 0
        probe_masks = np.bitwise_or.reduceat(
            1 << slots.ravel(), np.flatnonzero(is_first)
        )
        return to_list_array(
            to_struct_array(district=shards[is_first], probed=probe_masks),
            is_first.sum(axis=1),
        )

    return compute_routes("vector")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``dim`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def _search_probed_buckets(
    queries: pa.Table, rows: pa.Table, k: int, block_size: int
) -> pa.Table:
    """Return each query's ``k`` nearest ids among a shard's ``rows`` whose ``slot`` is in its ``probed`` mask."""

    def split_blocks(table: pa.Table) -> list[pa.Table]:
        return [
            table.slice(offset, block_size)
            for offset in range(0, len(table), block_size)
        ]

    probe_masks = queries["probed"].to_numpy()
    slots = rows["slot"].to_numpy()
    parts = [_find_nearest(queries[:0], rows[:0], k)]
    for slot in np.unique(slots):
        block_pairs = product(
            split_blocks(queries.filter((probe_masks >> slot) & 1 == 1)),
            split_blocks(rows.filter(slots == slot)),
        )
        parts += [
            _find_nearest(query_block, row_block, k)
            for query_block, row_block in block_pairs
        ]
    matches = (
        pa.concat_tables(parts)
        .group_by(["query_id", "vec_id"], use_threads=False)
        .aggregate([("score", "min")])
    )
    matches = matches.rename_columns({"score_min": "score"})
    matches = matches.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    _, starts, counts = np.unique(
        matches["query_id"].to_numpy(), return_index=True, return_counts=True
    )
    return matches.take(concat_ranges(starts, np.minimum(counts, k)))


def _find_nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest ids among ``rows``, with the exact ``score`` and the ``row`` index."""
    query_ids = queries["query_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (queries, rows)
    )
    query_matrix = _to_matrix(queries["vector"], dim)
    row_matrix = _to_matrix(rows["vector"], dim)
    num_duplicates = len(row_ids) - len(np.unique(row_ids))
    query_idx, row_idx = _shortlist_candidates(
        query_matrix, row_matrix, query_ids[:, None] != row_ids, k + num_duplicates
    )

    scores = np.empty(len(query_idx))
    batch_size = max(_MAX_VALUES_PER_BATCH // dim, 1)
    for batch in (
        slice(offset, offset + batch_size)
        for offset in range(0, len(query_idx), batch_size)
    ):
        scores[batch] = np.sqrt(
            np.square(query_matrix[query_idx[batch]] - row_matrix[row_idx[batch]]).sum(
                axis=1
            )
        )
    order = np.lexsort((row_ids[row_idx], scores, query_idx))
    counts = np.bincount(query_idx, minlength=len(queries))
    top = order[
        concat_ranges(
            np.cumsum(counts) - counts, np.minimum(counts, k + num_duplicates)
        )
    ]
    columns = {
        "query_id": query_ids[query_idx[top]],
        "vec_id": row_ids[row_idx[top]],
        "score": scores[top],
        "row": row_idx[top],
    }
    return pa.table(columns)


def _shortlist_candidates(
    queries: np.ndarray, rows: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the index pairs that may be in a query's top ``k``, using one matrix product and its rounding bound."""
    if len(rows) <= k:
        return np.nonzero(allowed)
    norms = np.square(queries).sum(axis=1)[:, None] + np.square(rows).sum(axis=1)
    approx_sq_dist = norms - 2 * queries @ rows.T
    error = norms * (4 * (rows.shape[1] + 2) * np.finfo(float).eps)
    threshold = np.partition(
        np.where(allowed, approx_sq_dist + error, np.inf), k - 1, axis=1
    )[:, [k - 1]]
    return np.nonzero(allowed & ~(approx_sq_dist - error > threshold))


def _find_exact_neighbours(entries: DataFrame, sample: pa.Table, k: int) -> pa.Table:
    """Return ``(query_id, buckets)`` for the ``k`` exact nearest neighbours of each sampled row."""
    queries = sample.rename_columns(["query_id", "vector"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = _find_nearest(queries, pa.Table.from_batches([batch]), k)
            buckets = batch["buckets"].take(matches["row"].to_numpy())
            yield from matches.drop_columns("row").append_column(
                "buckets", buckets
            ).to_batches()

    matches = entries.mapInArrow(
        search_partition, f"{_RESULT_SCHEMA}, buckets array<long>"
    )
    return (
        top_per_group(matches, ["query_id"], ["score", "vec_id"], k)
        .select("query_id", "buckets")
        .toArrow()
    )


def _tune_probes(
    hasher: CrossPolytopeHash,
    sample: pa.Table,
    ground_truth: pa.Table,
    target_recall: float,
) -> tuple[int, float]:
    """Return the fewest probes per table that reach ``target_recall`` on the sample, and the recall achieved."""
    if not len(ground_truth):
        return hasher.buckets_per_table, 1.0
    vectors = _to_matrix(sample["vector"], len(hasher.centre))
    query_indices = pc.index_in(
        ground_truth["query_id"], sample["vec_id"].combine_chunks()
    ).to_numpy()
    true_buckets = np.array(ground_truth["buckets"].to_pylist())
    probes_needed = np.full(len(ground_truth), np.inf)
    probes = 1
    while np.isfinite(probes_needed).mean() < min(target_recall, 1):
        probes = min(4 * probes, hasher.buckets_per_table)
        for idx in np.unique(query_indices[np.isinf(probes_needed)]):
            hits = (
                hasher.probes(vectors[[idx]], probes)
                == true_buckets[query_indices == idx][:, :, None]
            ).any(axis=1)
            probes_needed[query_indices == idx] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
    min_probes = int(
        np.quantile(
            np.minimum(probes_needed, probes),
            min(target_recall, 1),
            method="inverted_cdf",
        )
    )
    return min_probes, float((probes_needed <= min_probes).mean())
