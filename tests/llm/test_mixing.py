from collections import Counter

import pytest
from pyspark.sql.functions import col

from joblens.llm import jobs
from joblens.llm.mixing import assign_cyclic_weights, plan_mixture
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    make_documents,
    split_words,
)
from tests.support import records, values

WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, sum(sizes.values())
    while over_cap := [
        source
        for source in uncapped
        if budget * uncapped[source] / sum(uncapped.values()) > 3 * sizes[source]
    ]:
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return targets | {
        source: budget * weight / sum(uncapped.values())
        for source, weight in uncapped.items()
    }


def totals(rows: list[dict], column: str) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row["source"]] += row[column]
    return sums


def assert_expected_mixture(rows: list[dict]) -> dict:
    sizes = totals(rows, "size")
    targets = compute_expected_targets(sizes)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] == row["size"] * row["repeats"] and row["repeats"] <= 3
        assert abs(row["repeats"] - row["target"] / max(row["source_size"], 1)) < 1
    return targets


def test_source_totals_approximate_targets_regardless_of_partitioning(
    spark, corpus_dir, documents, document_rows
):
    rows = records(jobs.source_mix(spark, corpus_dir))
    assert values(rows, "doc_id", "size") == [
        (doc_id, len(split_words(row["text"]))) for doc_id, row in document_rows.items()
    ]
    assert totals(rows, "taken") == pytest.approx(
        assert_expected_mixture(rows), rel=0.05
    )
    assert values(
        jobs.plan_default_mixture(documents.repartition(5)).report()
    ) == values(rows)


def test_epoch_cap_cascades_across_sources(spark, many_tasks):
    counts = {"a": 2, "b": 20, "c": 200, "empty": 3, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    mixture = jobs.plan_default_mixture(
        make_documents(
            spark, [None if s == "empty" else "x y" for s in sources], sources
        )
    )
    rows = records(mixture.report())
    assert assert_expected_mixture(rows) == {
        "a": 12,
        "b": 120,
        "c": 152,
        "empty": 0,
        None: 240,
    }
    assert totals(rows, "taken") == Counter({"a": 12, "b": 120, "c": 152, None: 240})
    assert Counter(row["doc_id"] for row in records(mixture.rows())) == Counter(
        dict(values(rows, "doc_id", "repeats"))
    )


def test_custom_weights_budget_and_seed(spark):
    documents = make_documents(spark, ["word"] * 300, ["a", "b", "c"] * 100)
    weights = spark.createDataFrame(
        [("a", 1.0), ("a", 3.0), ("b", 1.0), ("c", float("nan")), ("gone", 9.0)],
        WEIGHT_SCHEMA,
    )
    first, second = (
        records(plan_mixture(documents, weights, 0.4, seed=seed).report())
        for seed in (1, 2)
    )
    assert (
        totals(first, "taken") == totals(second, "taken") == Counter({"a": 90, "b": 30})
    )
    assert values(first) != values(second)
    capped_rows = records(
        plan_mixture(documents, weights, budget_share=10, most_epochs=1.5).report()
    )
    assert totals(capped_rows, "taken") == Counter({"a": 150, "b": 150})


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sorted_sources = ["", "Z", "a", "\uff21", "\U0001f600", None]
    weights = dict(
        values(
            assign_cyclic_weights(
                make_documents(spark, [""] * 12, sorted_sources[::-1] * 2), (5, 2, 1)
            )
        )
    )
    assert [weights[source] for source in sorted_sources] == [5, 2, 1, 5, 2, 1]


def test_edge_case_rows(odd_documents):
    mixture = jobs.plan_default_mixture(odd_documents)
    rows = records(mixture.report())
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_expected_mixture(rows)
    mixed = mixture.rows()
    assert mixed.columns == odd_documents.columns
    assert mixed.filter(col("size") == "mine").count() == sum(
        row["repeats"] for row in rows
    )
    assert_no_python_udfs(mixed)


def test_empty_input(no_documents):
    mixture = jobs.plan_default_mixture(no_documents)
    assert mixture.report().collect() == mixture.rows().collect() == []
