"""Tests that broadcast and salted lookup joins agree, and that uncompressed table size determines the strategy."""

import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from joblens import scratch
from joblens.catalog import JOBS
from joblens.operators.linear_system import solve_symmetric
from joblens.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    lookup_join,
)
from tests.support import assert_same_rows, run_reference_sql, values

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def nothing_fits(configure):
    configure(
        {BROADCAST_BYTES_SETTING: "-1", "spark.sql.adaptive.skewJoin.enabled": "false"}
    )


@pytest.mark.parametrize(
    "most_bytes, join", [(1000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_both_strategies_preserve_duplicate_null_and_unmatched_keys(
    rows, configure, most_bytes, join
):
    configure({BROADCAST_BYTES_SETTING: str(most_bytes)})
    lookup_df = rows(("a", 10), (None, 20), ("unused", None)).toDF("key", "found")
    joined = lookup_join(
        rows(("a", 1), ("a", 1), ("a", 2), (None, 3), ("b", None)),
        lookup_df,
        "key",
        "value",
        "left",
    )
    assert values(joined) == [
        (None, 3, 20),
        ("a", 1, 10),
        ("a", 1, 10),
        ("a", 2, 10),
        ("b", None, None),
    ]
    assert join in joined._jdf.queryExecution().executedPlan().toString()


def test_fits_broadcast_uses_uncompressed_size(spark, rows):
    padded_df = scratch.stage(
        spark.range(40_000).withColumn("name", repeat(lit("x"), 1000))
    )
    assert not fits_broadcast(padded_df)
    assert fits_broadcast(padded_df.select("id")) and fits_broadcast(rows())


def test_large_lookup_spreads_hot_key_across_partitions(spark, rows, nothing_fits):
    joined = lookup_join(
        spark.range(4000).withColumn("key", lit("hot")), rows(("hot", 1)), "key", "id"
    )
    partition_sizes = [
        count
        for (count,) in values(joined.groupBy(spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 3


@pytest.mark.parametrize("name", ["load_postings", "stream_live_dashboard"])
def test_jobs_match_reference_sql_with_broadcast_disabled(
    spark, small_dir, nothing_fits, name
):
    assert_same_rows(JOBS[name](spark, small_dir), run_reference_sql(name, small_dir))


def test_solves_star_graph_system_with_broadcast_disabled(spark, nothing_fits):
    # The solution is 2 for the hub node and 1 for each of its 200 leaves.
    equations = spark.range(201).selectExpr(
        "id AS unknown",
        "if(id = 0, 300d, 3d) AS diagonal",
        "if(id = 0, 400d, 1d) AS target",
    )
    solved = solve_symmetric(
        equations, spark.range(1, 201).selectExpr("0L AS a", "id AS b", "-1d AS weight")
    )
    assert dict(values(solved, "unknown", "solution")) == pytest.approx(
        {0: 2} | dict.fromkeys(range(1, 201), 1)
    )
