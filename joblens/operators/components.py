"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the candidate node with the smallest hash. Using only direct neighbours as
candidates already removes a constant fraction of the nodes on any graph, so even a long chain takes a logarithmic
number of iterations, each smaller than the last. Here the candidates are all nodes reachable through the edges
within one task, which avoids a long tail of tiny iterations. The cost of a high-degree node is proportional to its
edges, because its merge target is computed by partial aggregation and attached to them with a salted join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from joblens import scratch
from joblens.operators.salting import join_salted, salt_bit, lookup_join_salted

# Number of Arrow batches of edges a task processes at a time, which bounds its memory use.
_BATCHES_PER_CHUNK = 50


@scratch.tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another node by the edges ``(a, b)``.

    Each component is identified by one of its nodes.
    """
    edges = scratch.stage(_distinct_edges(edges))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        edges = edges.withColumn("edge", F.hash("a", "b"))
        mapping = scratch.stage(_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping.drop("lanes"))
        for endpoint in ("a", "b"):
            joined_edges = join_salted(
                edges, mapping.withColumnRenamed("node", endpoint), endpoint, "edge"
            )
            edges = joined_edges.drop(endpoint).withColumnRenamed("target", endpoint)
        edges = scratch.stage(_distinct_edges(edges))

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        labeled = lookup_join_salted(
            mapping,
            labels.withColumnRenamed("node", "target"),
            "target",
            "node",
            "left",
        )
        labels = labeled.select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.withColumns(
        {f"{endpoint}_draw": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    hashed = hashed.withColumn("lanes", salt_bit("edge"))
    candidates = hashed.mapInArrow(
        _find_local_merge_targets,
        f"node {node_type}, target {node_type}, draw bigint, lanes bigint",
    )
    return candidates.groupBy("node").agg(
        min_by("target", "draw").alias("target"), bit_or("lanes").alias("lanes")
    )


def _find_local_merge_targets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, yield every node with its lowest-hash reachable node and the salt mask of its edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = (
            pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate([edges["a_draw"], edges["b_draw"]])
        hash_order = np.argsort(hashes)
        roots = hash_order[
            _find_component_roots(
                *np.split(np.argsort(hash_order)[endpoints.indices], 2), len(hashes)
            )
        ]
        nodes = endpoints.dictionary.take(hash_order)
        targets = endpoints.dictionary.take(roots)
        salt_masks = np.zeros_like(hashes)
        np.bitwise_or.at(
            salt_masks,
            endpoints.indices.to_numpy(),
            np.tile(edges["lanes"].to_numpy(), 2),
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "target": targets,
                "draw": hashes[roots],
                "lanes": salt_masks[hash_order],
            }
        )


def _find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest index connected to each of ``range(num_nodes)``, using union-find with path compression."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
