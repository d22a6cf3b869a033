"""Incremental ingestion of list sources: what each batch writes and what downstream jobs read."""

import logging

import pytest

from joblens.plans.ingest import ingest_remote_json
from joblens.plans.merge import build_postings
from joblens.sources.tables import PARTITION_ROWS_SETTING, read_table, upsert_table
from joblens.streaming.listings import stream_source_listings
from tests.samples import listing, payload
from tests.support import RULES, DataFolder, get_file_mtimes, values


def remote_page(payload_id: int, *names: str | None) -> dict:
    links = {name: name and f"https://jobs.example/{name}" for name in names}
    jobs = [
        {"position": f"Developer {name}", "salary_min": 100_000, "url": link}
        for name, link in links.items()
    ]
    return payload("remote", ["notice", *jobs], payload_id=payload_id)


@pytest.fixture
def land(spark, data, out_dir):
    """Return a function that adds a payload file, runs the stream and maps each stored title to its payload ID."""
    data.add("specialty_rules", RULES)

    def ingest_pages(*pages: dict) -> dict[str, int]:
        df = stream_source_listings(spark, data.add("payloads", pages).path, out_dir)
        return {
            title.removeprefix("Developer "): payload_id
            for title, payload_id in values(df, "title", "payload_id")
        }

    return ingest_pages


def test_upserts_only_new_links_and_rows_from_earlier_pages(
    spark, land, out_dir, caplog
):
    blocked = payload("card", "", payload_id=6, status=403)
    assert land(remote_page(5, "a", "b", None), blocked, blocked) == {
        "a": 5,
        "b": 5,
        "None": 5,
    }
    with caplog.at_level(logging.INFO, "joblens"):
        titles = land(
            remote_page(9, "a", "c"),
            remote_page(2, "b", None),
            blocked,
            payload("feed", "<", payload_id=7),
        )
    assert titles == {"a": 5, "b": 2, "c": 9, "None": 2}
    assert "The remote table has 4 rows, 1 of them new" in caplog.text
    skipped = values(
        read_table(spark, out_dir, "skipped_payloads"),
        "payload_id",
        "source",
        "problem",
    )
    assert skipped == [(6, "card", "failed"), (7, "feed", "unreadable")]


def test_batch_writes_only_new_links(spark, land, out_dir, configure):
    configure({PARTITION_ROWS_SETTING: "20"})
    names = list(map(str, range(150)))
    table = upsert_table(spark, out_dir, "remote_listings")
    land(remote_page(1, *names))
    base_parts = set(table.manifest().parts)
    mtimes_before = get_file_mtimes(table.path)
    assert land(remote_page(2, *names)) == dict.fromkeys(names, 1)
    assert get_file_mtimes(table.path) == mtimes_before

    assert land(remote_page(3, *names, "new"))["new"] == 3
    parts = set(table.manifest().parts)
    assert (
        len(base_parts) >= 8
        and base_parts < parts
        and [part.rows for part in parts - base_parts] == [1]
    )


def test_merge_reads_incremental_tables_and_existing_table_of_blocked_source(
    spark, data
):
    data.add("specialty_rules", RULES).add("anchor_listings", [listing("stored")])
    data.add(
        "payloads",
        [remote_page(1, "a"), payload("anchor", "<p>Are you a robot?", payload_id=2)],
    )
    stream_source_listings(spark, data.path, data.path)
    postings = values(build_postings(spark, data.path), "source", "title")
    assert postings == [("anchor", "Developer stored"), ("remote", "Developer a")]


def test_batch_ingest_overwrites_incremental_table_unless_batch_is_empty(
    spark, land, out_dir, tmp_path
):
    def ingest_and_get_titles(folder_name: str, page: dict) -> list[tuple]:
        ingest_remote_json(
            spark,
            DataFolder(tmp_path / folder_name).add("payloads", [page]).path,
            out_dir,
        )
        return values(read_table(spark, out_dir, "remote_listings"), "title")

    land(remote_page(1, "a"))
    assert ingest_and_get_titles("blocked", remote_page(2)) == [("Developer a",)]
    assert ingest_and_get_titles("afresh", remote_page(3, "b")) == [("Developer b",)]
    assert land(remote_page(4, "b", "c")) == {"b": 3, "c": 4}
