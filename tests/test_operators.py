"""Tests for DataFrame operators against brute-force results, using skewed inputs spread across many partitions."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from joblens.operators.components import connected_components
from joblens.operators.dedup import keep_first, keep_last
from joblens.operators.keywords import KeywordRules
from joblens.operators.linear_system import solve_symmetric
from joblens.operators.ordered import (
    SLICE,
    slice_evenly,
    with_previous,
    with_running_total,
)
from joblens.operators.quantiles import group_quantiles, quantile
from joblens.operators.salting import (
    join_salted,
    join_in_tiles,
    salt_mask,
    lookup_join_salted,
)
from joblens.operators.spelling import join_by_edit_distance
from tests.support import assert_same_rows, edits, values

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rng():
    return random.Random(7)


def test_keep_first_and_last_group_null_keys_and_sort_nulls_first(spark):
    df = spark.createDataFrame(
        [(None, 2, "a"), (None, None, "b"), ("k", 1, None), ("k", 5, "d")],
        "k string, at int, v string",
    )
    assert values(keep_first(df, ["k"], ["at"])) == [(None, None, "b"), ("k", 1, None)]
    assert values(keep_last(df, ["k"], ["at"], n=count("*"))) == [
        (None, 2, "a", 2),
        ("k", 5, "d", 2),
    ]


def test_quantiles_are_exact(spark, rng):
    groups = {
        "hot": [rng.lognormvariate(11, 1) for _ in range(3000)],
        "narrow": [1e5 + rng.random() for _ in range(101)],
        "signed": [-1e300, -3.0, -1e-300, 0.0, 0.0, 5e-324, 2.0, 1e300],
        "tied": [7.0] * 50 + [9.0] * 50,
        None: [4.0],
    }
    rows = [
        (key, value) for key, numbers in groups.items() for value in [*numbers, None]
    ] + [("no values", None)]
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "top": 0.995, "greatest": 1}
    actual = group_quantiles(
        spark.createDataFrame(rows, "k string, v double"), ["k"], "v", **probabilities
    )
    expected = [
        {
            "k": key,
            "n": len(numbers),
            **{
                name: float(np.quantile(numbers, p))
                for name, p in probabilities.items()
            },
        }
        for key, numbers in groups.items()
    ]
    assert_same_rows(actual, expected, tolerance=1e-12)


def test_ungrouped_quantile(spark):
    df = spark.createDataFrame(
        [(10.0,), (20.0,), (30.0,), (40.0,), (None,)], "v double"
    )
    assert quantile(df, "v", 0.995) == pytest.approx(39.85)
    assert quantile(df.filter("v > 99"), "v", 0.5) is None


@pytest.mark.parametrize("p", [0, 0.1, 0.5, 0.77, 0.995])
def test_quantile_of_tightly_clustered_values(spark, rng, p):
    numbers = (
        [1e5 + rng.random() * width for width in (1e3, 1e-2, 1e-7) for _ in range(300)]
        + [1e5] * 100
        + [-1.0]
    )
    df = spark.createDataFrame(
        [(number,) for number in [*numbers, math.inf, math.nan]], "v double"
    )
    assert quantile(df, "v", p) == pytest.approx(
        np.quantile([*numbers, 1e300], p), rel=1e-15
    )


def test_skewed_group_is_split_and_scanned_in_order(spark, rng):
    rows = sorted(
        (rng.choice(["hot"] * 8 + ["a", "z"]), i, rng.choice([None, 1, 2]), i % 3)
        for i in range(600)
    )
    sliced = slice_evenly(
        spark.createDataFrame(rows, "k string, at int, v int, amount int"),
        ["k"],
        ["at"],
    )
    assert sliced.filter("k = 'hot'").select(SLICE).distinct().count() >= 5

    expected = []
    for _, group in groupby(rows, lambda row: row[0]):
        group = list(group)
        lagged = [None, *({"v": row[2]} for row in group)]
        expected += zip(
            (row[1] for row in group), lagged, accumulate(row[3] for row in group)
        )
    actual = with_running_total(
        with_previous(sliced, ["k"], ["at"], ["v"]), ["k"], ["at"], "amount"
    )
    assert values(actual, "at", "previous", "running_total") == sorted(expected)


@pytest.mark.parametrize("idle_rules", [0, 120_000])
def test_keyword_rules(spark, idle_rules):
    rules = [
        (2, "QA", " qa "),
        (2, "QA", " qa "),
        (3, "Games", "unity "),
        (1, "Systems", "c++"),
        (1, "Embedded", "c++"),
        (5, "Dead", "Java"),
        (4, "ERP", "1с"),
        (6, "Letter", "x"),
    ]
    expected_labels = {
        "qa": "QA",
        "aqa": "Other",
        "community manager": "Games",
        "unity qa c++": "Embedded",
        "java cxx": "Letter",
        "программист 1с": "ERP",
        "x": "Other",
        "": "Other",
        None: "Other",
    }
    filler_rules_df = spark.range(idle_rules).selectExpr(
        "0", "'Idle'", "concat('#', id)"
    )
    rules_df = spark.createDataFrame(
        rules, "priority int, label string, pattern string"
    ).union(filler_rules_df)
    with pytest.raises(ValueError, match="only 100 may be sent"):
        KeywordRules(rules_df, most_bytes=100)
    matcher = KeywordRules(rules_df)
    texts = spark.createDataFrame([(text,) for text in expected_labels], "text string")
    assert dict(values(matcher.with_label(texts, col("text")))) == expected_labels
    matches = dict(
        values(matcher.with_matches(texts, col("text")).select("text", "matches.label"))
    )
    assert matches["unity qa c++"] == ["Embedded", "Systems", "QA", "Games"]
    assert matches[None] == matches["x"] == []


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark, rng):
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((0, leaf) for leaf in range(1, 400)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in values(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(400)),
        [500, 501],
        sorted(chain),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.fixture
def members(rng):
    """Return similar small and large sets, derived from base sets of 1 to 30 items and skewed towards one owner."""
    vocabulary = [f"item {i}" for i in range(45)]
    base_sets = [
        rng.sample(vocabulary, size) for size in (1, 3, 4, 5, 7, 9, 10, 11, 12, 15, 30)
    ]
    rows = []
    for member_id in range(260):
        base_set = rng.choice(base_sets)
        subset = rng.sample(
            base_set, max(len(base_set) - rng.choice([0, 0, 1, 2, 4]), 1)
        )
        items = sorted({*subset, *rng.sample(vocabulary, rng.choice([0, 0, 1, 2]))})
        rows.append(
            (
                rng.choice("gggh"),
                member_id,
                rng.choice(["giant"] * 12 + list("abcdef")),
                items,
            )
        )
    return rows


MEMBER_SCHEMA = "group string, id int, owner string, items array<string>"


def test_salted_join_matches_unsalted_join_and_spreads_hot_key(spark):
    df = spark.range(4000).withColumn("key", when(col("id") % 10 == 0, col("id") % 50))
    joined = join_salted(
        df,
        df.groupBy("key").agg(count("*").alias("size"), salt_mask("id")),
        "key",
        "id",
    )
    actual = values(joined.select("id", "size", spark_partition_id()))
    assert [row[:2] for row in actual] == [
        (i, 3600 if i % 10 else 80) for i in range(4000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 1200


def test_tiled_join_returns_each_pair_once(spark):
    left = spark.range(40).selectExpr("least(id, 3) AS key", "id AS a")
    right = spark.range(25).selectExpr("least(id, 3) AS key", "id AS b")
    expected = [(a, b) for a in range(40) for b in range(25) if min(a, 3) == min(b, 3)]
    assert (
        values(join_in_tiles(left, right, "key", "a", "b", block_size=8), "a", "b")
        == expected
    )


def test_edit_distance_join_matches_brute_force(spark, rng):
    left, right = (
        {"".join(rng.choices("аб🚀", k=rng.randint(0, 9))) for _ in range(90)}
        for _ in range(2)
    )
    dfs = [
        spark.createDataFrame([(word,) for word in words], [name])
        for words, name in ((left, "a"), (right, "b"))
    ]
    joined = join_by_edit_distance(dfs[0], "a", dfs[1], "b", most_edits=2)
    assert values(joined) == sorted(
        (a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 2
    )


def test_solve_symmetric_matches_numpy(spark, rng):
    size = 9
    off_diagonal = [
        (a, b, rng.uniform(-1, 1))
        for a, b in combinations(range(size - 1), 2)
        if rng.random() < 0.4
    ]
    matrix = np.zeros((size, size))
    for a, b, weight in off_diagonal:
        matrix[a, b] = matrix[b, a] = weight
    matrix += np.diag(np.abs(matrix).sum(axis=1) + 0.1)
    equations = [
        (row, float(matrix[row, row]), rng.uniform(-5, 5)) for row in range(size)
    ]

    solved = solve_symmetric(
        spark.createDataFrame(equations, "unknown int, diagonal double, target double"),
        spark.createDataFrame(off_diagonal, "a int, b int, weight double"),
    )
    expected = np.linalg.solve(matrix, [target for _, _, target in equations])
    assert [
        solution for _, solution in values(solved, "unknown", "solution")
    ] == pytest.approx(expected, rel=1e-7)


def test_salted_lookup_on_composite_key_keeps_unmatched_rows_and_spreads_hot_key(
    spark, many_tasks
):
    df = spark.range(6000).selectExpr(
        "id", "id % 7 AS other", "if(id % 10 = 0, id, NULL) AS key", "'x' AS kind"
    )
    names = spark.createDataFrame(
        [(None, "x", "hot"), (10, "x", "rare"), (20, "y", "unused")],
        ["key", "kind", "name"],
    )
    joined = lookup_join_salted(df, names, ["key", "kind"], ["id", "other"], "left")
    actual = joined.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.name for row in actual) == {"hot": 5400, "rare": 1, None: 599}
    assert max(Counter(row.task for row in actual).values()) < 2000


def test_connected_components_with_hub_edges_across_partitions(spark, many_tasks):
    hub_edges = spark.range(4, 6000).selectExpr("id AS a", "id % 4 AS b")
    edges = hub_edges.union(spark.createDataFrame([(4, 5), (9, 6)], "a long, b long"))
    component_by_node = dict(connected_components(edges).collect())
    assert component_by_node[0] != component_by_node[3]
    assert component_by_node == {
        node: component_by_node[3 if node % 4 == 3 else 0] for node in range(6000)
    }
