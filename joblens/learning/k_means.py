"""Spherical k-means over sets, with results that do not depend on partitioning.

Spark's k-means samples initial centroids by row position and sums floats in task order. This implementation samples
by hash and uses fixed-point integer sums. Identical sets are deduplicated and weighted by their count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, log, pmod, transform, xxhash64

from joblens import scratch

# Fixed-point representation of a vector norm of 1.
_FIXED_POINT_SCALE = 1 << 16
_CANDIDATES_PER_CENTROID = 200
_CLUSTER_SUMS_SCHEMA = pa.schema(
    {"dimension": pa.int32(), "cluster": pa.int32(), "total": pa.int64()}
)


class _Centroids(NamedTuple):
    """One unit vector per column of ``weights``, over the active ``dimensions``. All others map to a final zero row.

    ``cohesion`` is the sum of cosine similarities between the centroids and the vectors they were computed from.
    """

    dimensions: np.ndarray
    weights: np.ndarray
    cohesion: float

    @classmethod
    def of(cls, cluster_sums: pa.Table) -> _Centroids:
        dimensions, row_indices = np.unique(
            cluster_sums["dimension"].to_numpy(), return_inverse=True
        )
        clusters, col_indices = np.unique(
            cluster_sums["cluster"].to_numpy(), return_inverse=True
        )
        totals = np.zeros((len(dimensions) + 1, len(clusters)))
        totals[row_indices, col_indices] = cluster_sums["total"].to_numpy()
        norms = np.linalg.norm(totals, axis=0)
        return cls(
            dimensions,
            (totals / norms).astype(np.float32),
            norms.sum() / _FIXED_POINT_SCALE,
        )

    def cosines(self, sets: pa.Array) -> np.ndarray:
        items = sets.flatten().to_numpy()
        sizes = sets.value_lengths().to_numpy()
        row_indices = np.searchsorted(self.dimensions, items)
        row_indices[np.append(self.dimensions, -1)[row_indices] != items] = -1
        return (
            np.add.reduceat(self.weights[row_indices], np.cumsum(sizes) - sizes)
            / np.sqrt(sizes)[:, None]
        )

    def nearest(self, sets: pa.Array) -> np.ndarray:
        return self.cosines(sets).argmax(axis=1).astype(np.int32)


def fit_predict_clusters(
    rows: DataFrame,
    items: str,
    k: int,
    dimensions: int = 1 << 18,
    tolerance: float = 1e-3,
    seed: int = 1,
) -> Column:
    """Fit up to ``k`` clusters on the sorted, non-empty arrays in ``items`` and return a cluster id column.

    Items are hashed into ``dimensions`` buckets, which caps the centroids at 4 bytes per dimension and cluster. Each
    iteration scans all sets, and training stops once the relative gain in cohesion is within ``tolerance``.
    """
    sc = rows.sparkSession.sparkContext
    hashed_items = transform(
        items, lambda item: pmod(xxhash64(item), lit(dimensions)).cast("int")
    )
    # An explicit partition count stops AQE from coalescing this data, which is small but scanned many times.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = scratch.stage(
        rows.select(hashed_items.alias("set"))
        .groupBy("set")
        .count()
        .repartition(num_partitions)
    )
    uniform = (pmod(xxhash64(lit(seed), "set"), lit(1 << 52)) + 1) / (1 << 52)
    candidates = (
        sets.orderBy(-log(uniform) / col("count"), "set")
        .limit(k * _CANDIDATES_PER_CENTROID)
        .toArrow()
    )
    if not candidates.num_rows:
        return lit(0)

    centroids = _init_centroids(candidates.combine_chunks().to_batches()[0], k, seed)
    prev_cohesion = 0.0
    while (centroids := _update_centroids(sets, centroids)).cohesion > prev_cohesion * (
        1 + tolerance
    ):
        prev_cohesion = centroids.cohesion
    broadcast_centroids = sc.broadcast(tuple(centroids))

    @arrow_udf("int")
    def predict_cluster(batch: pa.Array) -> pa.Array:
        return pa.array(_Centroids(*broadcast_centroids.value).nearest(batch))

    return predict_cluster(hashed_items)


def _init_centroids(candidates: pa.RecordBatch, k: int, seed: int) -> _Centroids:
    """Seed centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007), then refine them on ``candidates``."""
    sets = candidates["set"]
    rng = np.random.RandomState(seed)
    max_similarity = np.zeros(len(candidates))
    seed_indices = []
    while len(seed_indices) < k and (distance := np.round(1 - max_similarity, 5)).any():
        trial_indices = rng.choice(len(sets), k, p=distance / distance.sum())
        trial_similarity = np.maximum(
            _Centroids.of(
                _accumulate_cluster_sums(sets.take(trial_indices), 1, np.arange(k))
            ).cosines(sets),
            max_similarity[:, None],
        )
        best_trial = trial_similarity.sum(axis=0).argmax()
        max_similarity = trial_similarity[:, best_trial]
        seed_indices = [*seed_indices, trial_indices[best_trial]]
    centroids = _Centroids.of(
        _accumulate_cluster_sums(
            sets.take(seed_indices), 1, np.arange(len(seed_indices))
        )
    )
    prev_cohesion = 0.0
    while (
        centroids := _Centroids.of(
            _accumulate_cluster_sums(sets, 1, centroids.nearest(sets))
        )
    ).cohesion > prev_cohesion:
        prev_cohesion = centroids.cohesion
    return centroids


def _update_centroids(sets: DataFrame, centroids: _Centroids) -> _Centroids:
    """Recompute each centroid from the sets nearest to it. A task emits at most one row per dimension and cluster."""
    broadcast_centroids = sets.sparkSession.sparkContext.broadcast(tuple(centroids))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_centroids = _Centroids(*broadcast_centroids.value)
        cluster_sums = _CLUSTER_SUMS_SCHEMA.empty_table()
        for batch in batches:
            cluster_sums = _accumulate_cluster_sums(
                batch["set"],
                batch["count"].to_numpy(),
                local_centroids.nearest(batch["set"]),
                cluster_sums,
            )
        yield from cluster_sums.to_batches()

    partial_sums = sets.mapInArrow(
        aggregate_partition, "dimension int, cluster int, total long"
    )
    cluster_sums = (
        partial_sums.groupBy("dimension", "cluster")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    broadcast_centroids.destroy()
    return _Centroids.of(cluster_sums)


def _accumulate_cluster_sums(
    sets: pa.Array, counts: np.ndarray | int, clusters: np.ndarray, *prev_sums: pa.Table
) -> pa.Table:
    sizes = sets.value_lengths().to_numpy()
    weights = np.ceil(_FIXED_POINT_SCALE / np.sqrt(sizes)).astype(np.int64) * counts
    contributions = pa.table(
        [sets.flatten(), np.repeat(clusters, sizes), np.repeat(weights, sizes)],
        schema=_CLUSTER_SUMS_SCHEMA,
    )
    grouped = pa.concat_tables([*prev_sums, contributions]).group_by(
        ["dimension", "cluster"], use_threads=False
    )
    return grouped.aggregate([("total", "sum")]).rename_columns(
        _CLUSTER_SUMS_SCHEMA.names
    )
