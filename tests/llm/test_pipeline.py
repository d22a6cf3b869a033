from collections import Counter
from statistics import mean

import pytest

import corpus_pipeline
from joblens import scratch
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_valid_packing,
    components_by_brute_force,
    split_words,
)
from tests.support import records, values

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outputs(spark, documents, corpus_dir) -> dict[str, list[dict]]:
    docs, rows_by_stage = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = scratch.stage(stage(spark, docs, corpus_dir))
        rows_by_stage[name] = records(docs)
    return rows_by_stage


def ids_of(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def count_words(rows: list[dict]) -> int:
    return sum(len(split_words(row["text"])) for row in rows)


def test_stages_before_packing_emit_unmodified_input_rows(outputs, document_rows):
    input_ids = set(document_rows)
    for name in list(STAGES)[:-1]:
        assert all(
            row["doc_id"] in input_ids and row == document_rows[row["doc_id"]]
            for row in outputs[name]
        )
        input_ids = set(ids_of(outputs[name]))


def test_filters_keep_clean_and_drop_low_quality_documents(
    outputs, document_rows, quality_of
):
    retained_ids = ids_of(outputs["quality_classifier"])
    clean_ids = [
        doc_id
        for doc_id in quality_of
        if quality_of[doc_id] == 1
        and len(split_words(document_rows[doc_id]["text"])) >= 20
    ]
    assert mean(doc_id in retained_ids for doc_id in clean_ids) >= 0.99
    assert (
        mean(doc_id in retained_ids for doc_id in quality_of if quality_of[doc_id] == 0)
        <= 0.05
    )


def test_near_dedup_keeps_one_document_per_component(outputs):
    components = components_by_brute_force(
        {row["doc_id"]: row["text"] for row in outputs["quality_classifier"]}, 5
    )
    assert ids_of(outputs["near_dedup"]) == Counter(set(components.values()))
    assert len(outputs["near_dedup"]) < len(components)


def test_packing_includes_every_copy_from_source_mixing(outputs):
    copy_counts = ids_of(outputs["source_mixing"])
    assert 1 < max(copy_counts.values()) <= 3 and len(copy_counts) < len(
        outputs["near_dedup"]
    )
    assert count_words(outputs["source_mixing"]) == pytest.approx(
        count_words(outputs["near_dedup"]), rel=0.02
    )
    assert (
        ids_of([piece for piece in outputs["packing"] if piece["piece"] == 0])
        == copy_counts
    )
    assert_valid_packing(outputs["packing"], 2048)
    assert all(len(piece["ids"]) == 4 * piece["length"] for piece in outputs["packing"])


def test_end_to_end_run_matches_stage_by_stage_output(spark, corpus_dir, outputs):
    assert values(corpus_pipeline.run(spark, corpus_dir)) == values(outputs["packing"])


@pytest.mark.parametrize("name", STAGES)
def test_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, odd_documents, no_documents, name
):
    result_df = STAGES[name](spark, odd_documents, corpus_dir)
    rows = values(result_df)
    assert rows
    if name != "packing":
        assert result_df.columns == odd_documents.columns and set(rows) <= set(
            values(odd_documents)
        )
    assert STAGES[name](spark, no_documents, corpus_dir).collect() == []


TEXT = "the same six words every time"
ROWS = [
    (None, TEXT, "en", "web", 1),
    (None, TEXT, "en", "web", 2),
    (None, TEXT, None, "web", 2),
    (None, TEXT, None, "web", 2),
    (-1, TEXT, "en", "web", 1),
    (-2, TEXT.upper(), "en", "web", 1),
    (-2, TEXT.upper(), "en", "web", 2),
    (-2, TEXT.upper(), "en", "web", 2),
    (-3, "123", "en", "web", 3),
    (-4, "", "en", "web", 0),
    (None, None, None, "web", None),
]


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", {8, 9, 10}),
        ("quality_classifier", {9, 10}),
        ("near_dedup", {3, 4, 7}),
        ("source_mixing", set()),
    ],
)
def test_each_stage_drops_only_expected_rows(spark, corpus_dir, name, dropped):
    expected = [row for i, row in enumerate(ROWS) if i not in dropped]
    result_df = STAGES[name](
        spark, spark.createDataFrame(ROWS, DOCUMENT_SCHEMA), corpus_dir
    )
    assert Counter(values(result_df)) == Counter(expected)


def test_packing_emits_one_piece_per_edge_case_row(spark, corpus_dir):
    pieces = records(
        STAGES["packing"](
            spark, spark.createDataFrame(ROWS, DOCUMENT_SCHEMA), corpus_dir
        )
    )
    assert (
        ids_of(pieces) == Counter(row[0] for row in ROWS)
        and assert_valid_packing(pieces, 2048) == 1
    )


def test_language_id_retains_documents_when_corpus_has_no_language_labels(
    spark, corpus_dir, caplog
):
    result_df = STAGES["language_id"](
        spark,
        spark.createDataFrame(ROWS, DOCUMENT_SCHEMA).filter("lang IS NULL"),
        corpus_dir,
    )
    assert (
        values(result_df) == ROWS[2:4]
        and "No document names its language" in caplog.text
    )
