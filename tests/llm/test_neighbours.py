import math

import numpy as np
import pytest

from joblens.llm import jobs
from joblens.llm.cross_polytope import CrossPolytopeHash, hadamard_transform, rotate
from joblens.llm.neighbours import build_index
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_stored_table, values

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, vectors: dict[int, list[float]], query_ids) -> float:
    """Validate the result's ranks, distances and ordering, then return recall@10."""
    result, hits = values(result), 0
    assert {row[0] for row in result} == set(query_ids)
    for query_id in query_ids:
        distances = {
            vec_id: math.dist(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        rows = [row for row in result if row[0] == query_id]
        assert [rank for _, rank, _, _ in rows] == list(range(1, 11))
        assert [score for *_, score in rows] == pytest.approx(
            [distances[vec_id] for _, _, vec_id, _ in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (row[3], row[2]))
        hits += len(
            {row[2] for row in rows}
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    return hits / (10 * len(query_ids))


def test_recall_on_sample_embeddings(spark, corpus_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_table(corpus_dir, "embeddings").to_pylist()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        compute_recall(jobs.nearest_embeddings(spark, corpus_dir), vectors, query_ids)
        >= 0.9
    )


def test_recall_on_offset_clusters_with_many_duplicates(spark, many_tasks):
    rng = np.random.RandomState(1)
    points = (
        100
        + rng.normal(size=(60, 24))[rng.randint(60, size=3000)]
        + 0.2 * rng.normal(size=(3000, 24))
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(vectors.items(), EMBEDDING_SCHEMA)
    index = build_index(df, rows_per_bucket=16)
    assert (
        index.recall >= 0.98
        and index.probes <= 4
        and index.hashing.buckets_per_table == 256
    )
    assert (
        compute_recall(
            index.search(df.filter("vec_id % 20 = 0"), block_size=32),
            vectors,
            range(0, 3000, 20),
        )
        >= 0.95
    )


def test_searches_exactly_the_probed_buckets_regardless_of_partitioning(
    spark, configure
):
    points = np.random.RandomState(2).normal(size=(1500, 8))
    df = spark.createDataFrame(enumerate(points.tolist()), EMBEDDING_SCHEMA)
    index = build_index(df, rows_per_bucket=32, target_recall=0.7)
    buckets = index.hashing.probes(points, 1)
    expected = []
    for query_id in range(0, 1500, 20):
        is_candidate = np.isin(
            buckets, index.hashing.probes(points[[query_id]], index.probes)
        ).any(axis=(1, 2))
        nearest = sorted(
            set(np.flatnonzero(is_candidate)) - {query_id},
            key=lambda vec_id: math.dist(points[query_id], points[vec_id]),
        )
        expected += [
            (query_id, rank, vec_id) for rank, vec_id in enumerate(nearest[:10], 1)
        ]
    for num_partitions, block_size in (("2", 1024), ("13", 16), ("100", 1024)):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        result = index.search(df.filter("vec_id % 20 = 0"), block_size)
        assert values(result, "query_id", "rank", "vec_id") == expected


def test_breaks_ties_between_duplicates_by_lowest_id(spark):
    duplicates = [(vec_id, [1.0, 2.0]) for vec_id in [*range(40), 0, 0, 3]]
    df = spark.createDataFrame([*duplicates, (40, [1.0, 2.5])], EMBEDDING_SCHEMA)
    nearest = {
        query_id: [vec_id for vec_id in range(11) if vec_id != query_id][:10]
        for query_id in range(41)
    }
    expected = [
        (query_id, rank, vec_id)
        for query_id, vec_ids in nearest.items()
        for rank, vec_id in enumerate(vec_ids, 1)
    ]
    assert values(build_index(df).search(df), "query_id", "rank", "vec_id") == expected


def test_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (3, [1.0]),
        (4, [5.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        EMBEDDING_SCHEMA,
    )
    df = with_conflicting_columns(df)
    result = values(build_index(df).search(df))
    assert [row for row in result if row[0] == 0] == [
        (0, 1, 3, 0.0),
        (0, 2, 1, 1.0),
        (0, 3, 2, 1.0),
        (0, 4, 4, 5.0),
    ]
    assert len(result) == 5 * 4
    assert build_index(df.filter("vec_id >= 10")).search(df).collect() == []


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    vectors = np.random.RandomState(0).normal(size=(5, 16))
    assert hadamard_transform(vectors) == pytest.approx(vectors @ matrix)


def test_probes_start_at_nearest_signed_axis_and_cover_all_buckets():
    vectors = np.random.RandomState(0).normal(size=(20, 8))
    hasher = CrossPolytopeHash.draw(np.zeros(8), tables=2, least_buckets=50)
    probes = hasher.probes(vectors, 64)
    assert hasher.axes == (8, 2)
    assert (np.sort(probes.reshape(20, -1)) == np.arange(128)).all()
    assert (probes[:, :, :1] == hasher.probes(vectors, 1)).all()
    rotated = rotate(vectors, hasher.signs[0, 0])
    axes = np.vstack([np.eye(8), -np.eye(8)])
    assert (
        probes[:, 0, 0] // 4
        == np.linalg.norm(rotated[:, None] - axes, axis=2).argmin(axis=1)
    ).all()
