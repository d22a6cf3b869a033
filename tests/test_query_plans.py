"""Physical plan checks for scaling problems that small inputs would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from joblens.operators.ordered import SLICE, with_running_total
from joblens.operators.quantiles import group_quantiles
from joblens.operators.ranking import top_per_group
from joblens.operators.reshape import join_null_safe
from joblens.plans import archive, crawl, duplicates, listings, merge, pay, skills
from joblens.sources import list_pages
from joblens.sources.board import board_pages, detail_listings
from joblens.sources.markup import PARSE_PARTITIONS_SETTING
from joblens.sources.tables import read_rules, read_sources, read_table
from tests.samples import detail_page, payload
from tests.support import RULES, values


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().rpartition(
        "\n+- == Initial Plan =="
    )[0] or get_executed_plan(df)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assess_listings_avoids_shuffle_and_matches_each_text_once(spark, small_dir):
    conformed_df = listings.conform(read_sources(spark, small_dir, ["registry"]))
    plan = get_executed_plan(
        listings.assess(conformed_df, read_rules(spark, small_dir)).filter(
            listings.is_eligible()
        )
    )
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == plan.count("regexp_extract_all") == 1


def test_json_parsing_avoids_python_udfs_and_list_sources_share_one_scan(
    spark, small_dir
):
    payloads = read_table(spark, small_dir, "payloads")
    assert "Python" not in get_executed_plan(
        list_pages.explode_listings(
            list_pages.parse_pages(payloads, ["remote", "registry"])
        )
    )
    plan = get_executed_plan(
        list_pages.explode_listings(
            list_pages.parse_pages(payloads, list(list_pages.READERS))
        )
    )
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert (
        "EqualTo(source,board), EqualTo(kind,list), EqualTo(status,200)"
        in get_executed_plan(crawl.vacancy_spells(spark, small_dir))
    )
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(skills.skill_frequencies(spark, small_dir)),
    )
    assert (
        schema == "salary_min:double,salary_max:double,salary_mid:double,skills:string"
    )


def test_quantiles_scan_once_without_buffering_groups(spark, small_dir):
    plan = get_final_plan(
        group_quantiles(
            archive.read_postings(spark, small_dir),
            ["specialty"],
            "salary_mid",
            median=0.5,
        )
    )
    assert plan.count("FileScan") == 1
    assert "ObjectHashAggregate" not in plan and "SinglePartition" not in plan


def test_running_total_shuffles_rows_once(spark):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "id % 2 AS key", f"id div 100 AS {SLICE}", "id"
    )
    post_join_plan = get_executed_plan(
        with_running_total(df, ["key"], ["id"], "id")
    ).partition("SortMergeJoin")[0]
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan


def test_deduplication_and_top_n_reduce_rows_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).select(
        (col("id") % 2).alias("url"), col("id").alias("position")
    )
    assert (
        "partial_min_by"
        in get_executed_plan(merge.deduplicate_by_url(df)).partition("Exchange")[2]
    )
    assert (
        "WindowGroupLimit"
        in get_executed_plan(top_per_group(df, ["url"], ["position"], 3)).partition(
            "Exchange"
        )[2]
    )


def test_join_with_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    df = spark.range(20_000, numPartitions=8).withColumn(
        "key", when(col("id") % 20 == 0, col("id"))
    )
    assert "skew=true" in get_final_plan(
        join_null_safe(df, df.groupBy("key").count(), ["key"])
    )


def test_narrow_transformations_do_not_shuffle_small_inputs(spark, sample_root):
    plan = get_executed_plan(
        skills.explode_skills(
            archive.read_postings(spark, str(sample_root / "sf0.1")), "posting_id"
        )
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "operator", [merge.trace_duplicates, pay.rank_among_peers, duplicates.comparables]
)
def test_duplicate_postings_spread_across_tasks_without_aqe_skew_join(
    spark, operator, many_tasks, configure
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    constants = dict.fromkeys(["source", "url", "title", "specialty", "loc_en"], "same")
    constants |= {"skills": "python, docker, linux", "salary_mid": 1.0}
    row_exprs = [
        "id AS posting_id",
        "id AS row_id",
        "id AS position",
        "concat('Firm ', id % 7) AS company",
    ]
    df = (
        spark.range(4000)
        .selectExpr(*row_exprs)
        .withColumns({name: lit(value) for name, value in constants.items()})
    )
    rows_per_task = [
        row["count"]
        for row in operator(df).groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) >= 3999 and max(rows_per_task) < sum(rows_per_task) / 3


@pytest.mark.parametrize("source", ["card", "anchor", "board"])
def test_single_row_group_is_repartitioned_before_parsing(
    spark, data, configure, source
):
    configure({PARSE_PARTITIONS_SETTING: "6"})
    duplicate_pages = [{**detail_page(1), "source": source, "payload_id": 1}] * 60
    data.add("specialty_rules", RULES).add(
        "payloads", [*duplicate_pages, *[payload("feed", "")] * 500]
    )
    payloads = read_table(spark, data.path, "payloads")
    if source == "board":
        parsed_df = detail_listings(
            board_pages(payloads, "detail"), read_rules(spark, data.path)
        )
    else:
        parsed_df = list_pages.parse_pages(payloads, [source])
    assert (
        values(parsed_df.groupBy(spark_partition_id()).count(), "count") == [(10,)] * 6
    )
    post_shuffle, pre_shuffle = get_executed_plan(parsed_df).split("Exchange")
    assert (
        "ArrowEvalPython" in post_shuffle
        and "Python" not in pre_shuffle
        and f"= {source})" in pre_shuffle
    )
