"""Tests for the source merge, the board upsert and the jobs that orchestrate them."""

import logging
import statistics

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_distinct

from joblens.plans import archiving, board, listings, merge, refresh, rule_audit
from joblens.sources.list_pages import READERS
from joblens.sources.tables import read_table
from tests import plain_readers
from tests.samples import listing, posting
from tests.support import (
    RULES,
    DataFolder,
    assert_same_rows,
    run_reference_sql,
    parametrize_jobs,
    find_published_paths,
    records,
    read_stored_table,
    utc,
    values,
)


@pytest.fixture
def data(data):
    return data.add("specialty_rules", RULES)


def test_salary_text_is_derived_from_bounds_only_if_null_for_entire_source(spark, data):
    data.add("board_listings", [listing("a", salary_text=None)]).add(
        "card_listings", [listing("b", salary=None)]
    )
    assert values(listings.conform_sources(spark, data.path), "salary_text") == [
        ("Not specified",),
        ("from 100000",),
    ]
    data.add("board_listings", [listing("c", salary_text="own")])
    assert values(listings.conform_sources(spark, data.path), "salary_text") == [
        (None,),
        ("Not specified",),
        ("own",),
    ]


def test_skills_can_override_title_and_only_title_classifier_keeps_punctuation(
    spark, data
):
    rows = [
        dict(title="Backend Developer", skills="Docker"),
        dict(title="CI/CD"),
        dict(title="Back–end Developer"),
    ]
    data.add("remote_listings", rows)

    def get_labels(job):
        return [
            label for _, label in values(job(spark, data.path), "row_id", "specialty")
        ]

    assert get_labels(listings.classify_specialty) == ["DevOps", "Other", "Backend"]
    assert get_labels(listings.classify_title) == ["Backend", "DevOps", "Software"]


def test_deduplication_passes_run_sequentially(spark, data):
    first_url = listing("1")["link"]
    second_url = listing("2")["link"]
    rows = [
        listing("A", link=first_url),
        listing("A", link=second_url),
        listing("B", link=second_url),
    ]
    data.add(
        "card_listings", [{**row, "row_id": row_id} for row_id, row in enumerate(rows)]
    )
    assert values(merge.build_postings(spark, data.path), "url", "title") == [
        (first_url, "Developer A")
    ]
    lineage = values(
        merge.duplicate_lineage(spark, data.path),
        "row_id",
        "reason",
        "kept_row_id",
        "kept_url",
    )
    assert lineage == [(1, "title_company", 0, first_url), (2, "url", 0, first_url)]


def test_merge_filters_invalid_rows_before_deduplication_and_preserves_salaries(
    spark, data, caplog
):
    data.add("anchor_listings", [listing("a", salary="70 000")])
    data.add(
        "remote_listings",
        [listing("a", salary_min=0), listing("b"), listing("c", link="No link")],
    )
    data.add(
        "registry_listings",
        [
            listing("a", salary_min=50_000),
            listing("d"),
            listing("e", salary_min=9_000_000),
        ],
    )
    with caplog.at_level(logging.INFO, "joblens"):
        postings = merge.build_postings(spark, data.path)
    assert values(postings, "title", "source", "salary_mid") == [
        ("Developer a", "registry", 50_000),
        ("Developer b", "remote", 100_000),
        ("Developer d", "registry", 100_000),
    ]
    assert "Table feed_listings is missing" in caplog.text
    assert "Filter on salary: 6 rows in, 5 out" in caplog.text
    assert "Filter on duplicates: 4 rows in, 3 out" in caplog.text


def test_empty_merge_preserves_existing_postings(spark, small_dir, data, out_dir):
    initial_count = merge.build_postings(spark, small_dir, out_dir).count()
    assert merge.build_postings(spark, data.path, out_dir).count() == 0
    assert read_table(spark, out_dir, "postings").count() == initial_count > 0


def test_postings_do_not_depend_on_partitioning(spark, small_dir, many_tasks):
    assert_same_rows(
        merge.build_postings(spark, small_dir),
        run_reference_sql("build_postings", small_dir),
    )


def test_incremental_and_replayed_upserts_match_full_load(
    spark, small_dir, tmp_path, out_dir
):
    batches = records(read_stored_table(small_dir, "board_batches"))
    for i, batch_ids in enumerate(
        [range(20), range(20, 40), range(40, 99), range(40, 99)]
    ):
        inputs = DataFolder(tmp_path / f"delivery{i}").add(
            "board_listings", read_stored_table(small_dir, "board_listings")
        )
        inputs.add(
            "board_batches", [row for row in batches if row["batch_id"] in batch_ids]
        )
        result = board.upsert_by_link(spark, inputs.path, out_dir)
    assert_same_rows(result, run_reference_sql("upsert_by_link", small_dir))


def test_in_place_upsert_replaces_entire_rows_and_is_visible_to_merge(spark, data):
    data.add("board_listings", [listing("a", region="Town"), listing("b")])
    data.add("board_batches", [listing("a", title="Developer z", batch_id=1)])
    board.upsert_by_link(spark, data.path, data.path)
    postings = merge.build_postings(spark, data.path)
    assert values(postings, "title", "location") == [
        ("Developer b", "Unknown"),
        ("Developer z", "Unknown"),
    ]


def test_change_history_handles_hot_key_across_partitions(spark, data, many_tasks):
    scrapes = [
        listing(
            "hot",
            batch_id=1,
            scraped_at=utc(2025, 1, 1, minute // 60, minute % 60),
            salary_max=[None, 5][minute // 70 % 2],
        )
        for minute in reversed(range(400))
    ]
    data.add("board_batches", scrapes + scrapes[:50]).complete()
    history = board.board_change_history(spark, data.path)
    assert values(history, "version_no", "scrapes") == [
        (1, 70),
        (2, 70),
        (3, 70),
        (4, 70),
        (5, 70),
        (6, 50),
    ]
    assert_same_rows(history, run_reference_sql("board_change_history", data.path))


def expected_postings_after_batches(tables_dir: str):
    rows = records(read_stored_table(tables_dir, "board_listings").sort_by("row_id"))
    rows += sorted(
        records(read_stored_table(tables_dir, "board_batches")),
        key=lambda row: (row["batch_id"], row["row_id"]),
    )
    latest_index_by_link = {row["link"]: i for i, row in enumerate(rows)}
    upserted = plain_readers.as_source_tables(
        {"board": [rows[i] for i in sorted(latest_index_by_link.values())]}
    )
    return run_reference_sql(
        "build_postings", tables_dir, board_listings=upserted["board_listings"]
    )


@parametrize_jobs("refresh_postings_after_batches")
def test_refresh_publishes_diff_between_full_builds(result, tables_dir):
    snapshots = run_reference_sql(
        "build_postings", tables_dir
    ), expected_postings_after_batches(tables_dir)
    old, new = ({row["url"]: row for row in records(table)} for table in snapshots)
    expected = [
        {
            "url": url,
            "change": (
                "insert" if url not in old else "delete" if url not in new else "update"
            ),
            **{
                name: new.get(url, old.get(url))[name]
                for name in ("source", "title", "specialty")
            },
            "old_salary": old.get(url, {}).get("salary_mid"),
            "new_salary": new.get(url, {}).get("salary_mid"),
        }
        for url in old.keys() | new.keys()
        if old.get(url) != new.get(url)
    ]
    assert_same_rows(result, expected)


def test_refresh_is_idempotent(spark, small_dir, out_dir):
    changes = records(refresh.refresh_postings_after_batches(spark, small_dir, out_dir))
    assert (
        changes
        and refresh.refresh_postings_after_batches(spark, small_dir, out_dir).count()
        == 0
    )
    assert_same_rows(
        read_table(spark, out_dir, "postings"),
        expected_postings_after_batches(small_dir),
    )
    assert_same_rows(read_table(spark, out_dir, "posting_changes"), changes)


def expected_postings_from_payloads(tables_dir: str) -> list[dict]:
    rows_by_source = {
        source: plain_readers.build_list_source_table(tables_dir, source)
        for source in READERS
    }
    tables = plain_readers.as_source_tables(
        {**rows_by_source, "board": plain_readers.build_board_table(tables_dir)}
    )
    return records(run_reference_sql("build_postings", tables_dir, **tables))


@parametrize_jobs("refresh_market_from_payloads")
def test_full_pipeline_matches_merged_reference_parser_output(result, tables_dir):
    postings = expected_postings_from_payloads(tables_dir)
    english_names = dict(values(read_stored_table(tables_dir, "location_names")))
    expected = []
    for specialty in {row["specialty"] for row in postings}:
        group = [row for row in postings if row["specialty"] == specialty]
        salaries = [row["salary_mid"] for row in group]
        distinct_counts = dict(
            sources=len({row["source"] for row in group}),
            companies=len({row["company"] for row in group}),
            locations=len(
                {english_names.get(row["location"], row["location"]) for row in group}
            ),
        )
        stats = dict(
            min_salary=min(salaries),
            median_salary=statistics.median(salaries),
            max_salary=max(salaries),
        )
        expected.append(
            dict(specialty=specialty, postings=len(group), **distinct_counts, **stats)
        )
    assert_same_rows(result, expected)


def test_full_pipeline_is_idempotent(spark, small_dir, out_dir):
    first_run = records(refresh.refresh_market_from_payloads(spark, small_dir, out_dir))
    assert_same_rows(
        refresh.refresh_market_from_payloads(spark, small_dir, out_dir), first_run
    )
    assert_same_rows(
        read_table(spark, out_dir, "postings"),
        expected_postings_from_payloads(small_dir),
    )
    counts = (
        listings.conform_sources(spark, out_dir)
        .agg(count("*"), count_distinct("source", "row_id"))
        .first()
    )
    assert counts[0] == counts[1] > 0


def test_large_payload_ids_produce_unique_row_ids(spark, data):
    key_columns = {
        "payload_id": [5, 2**62, 2**63 - 1] * 2,
        "item_no": pa.array([1, 1, 1, 2, 2, 2], pa.int32()),
    }
    data.add("card_listings", pa.table(key_columns))
    assert (
        len(
            set(values(listings.conform_sources(spark, data.path), "row_id"))
            - {(None,)}
        )
        == 6
    )


def test_merged_postings_are_archived_once_per_collection_timestamp(
    spark, data, out_dir, caplog
):
    data.add("card_listings", map(listing, "cab")).add(
        "posting_archive", [posting(posting_id=40, title=None)]
    )
    with caplog.at_level(logging.INFO, "joblens"):
        archived = archiving.archive_collections(spark, data.path, out_dir)
    new_rows = [
        (f"Developer {name}", "", utc(2026, 1, day))
        for day in (12, 19)
        for name in "abc"
    ]
    expected = [
        (40, None, None, utc(2025, 3, 3)),
        *((41 + i, *row) for i, row in enumerate(new_rows)),
    ]
    for df in (
        archived,
        spark.read.parquet(
            *map(str, find_published_paths(out_dir, "posting_archive.parquet"))
        ),
    ):
        assert values(df, "posting_id", "title", "skills", "collected_at") == expected
    assert (
        "3 rows added, 7 in all" in caplog.text
        and "0 rows added, 7 in all" in caplog.text
    )
    assert read_stored_table(data.path, "posting_archive").num_rows == 1


def test_reclassification_output_excludes_unmatched_postings(spark, data, out_dir):
    data.add(
        "posting_archive",
        [posting(posting_id=1, skills="Docker"), posting(posting_id=2, title="Baker")],
    )
    rule_audit.reclassify_archive(spark, data.path, out_dir)
    assert values(
        read_table(spark, out_dir, "relabelled_postings"), "posting_id", "specialty"
    ) == [(1, "DevOps")]
