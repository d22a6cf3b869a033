"""Upsert tables: row-level results and which files are read, written and deleted."""

import logging
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, substring

from joblens.plans.board import board_upsert_changes, open_board
from joblens.plans.retirement import retire_board_listings
from joblens.sources.skipping import Span, build_span_predicate
from joblens.sources.tables import PARTITION_ROWS_SETTING, read_table
from joblens.sources.upsert_table import UpsertTable
from joblens.sources.versions import WriteConflict
from joblens.streaming.board import ingest_board_incremental
from tests.samples import board_link, detail_page, list_page
from tests.support import (
    RULES,
    DataFolder,
    assert_same_rows,
    run_reference_sql,
    with_failing_column,
    get_file_mtimes,
    crash_on_pointer_write,
    parametrize_crash_points,
    utc,
    values,
)


def make_keyed_rows(count: int, value: int = 0) -> list[tuple[str, int]]:
    return [(f"k{i}", value) for i in range(count)]


def data_files(table: UpsertTable) -> set[str]:
    return set(table.read().inputFiles())


@pytest.fixture
def table(spark, rows, out_dir) -> UpsertTable:
    """Return a table with eight partitions of about 75 rows each."""
    table = UpsertTable(spark, out_dir, ["key"], partition_rows=125, most_changes=2)
    table.replace(rows(*make_keyed_rows(600)))
    return table


def test_upserts_update_insert_and_delete_across_compactions(spark, rows, out_dir):
    table = UpsertTable(spark, out_dir, ["key"], most_changes=2, first_depth=0)
    assert not table.exists()
    table.upsert(rows(("a", 1), (None, 1), ("gone", 1)))
    table.upsert(
        rows((None, 2), ("b", 2)),
        removed_keys=rows(("gone", 0), ("a", 0)).select("key"),
    )
    assert values(table.read()) == [(None, 2), ("b", 2)]
    table.upsert(rows(("a", None)))
    table.upsert(rows(("b", 4)))
    assert values(table.read()) == [(None, 2), ("a", None), ("b", 4)]
    assert [(part.rows, part.is_change) for part in table.manifest().parts] == [
        (3, False),
        (1, True),
    ]


def test_random_upserts_match_reference_dict_across_partition_splits(
    spark, rows, out_dir
):
    rng, expected, depth_counts = random.Random(1), {}, set()
    key_prefix = substring("key", 1, 3)
    table = UpsertTable(
        spark,
        out_dir,
        ["key"],
        key_prefix,
        partition_rows=12,
        most_changes=2,
        first_depth=0,
    )
    table.replace(rows())
    keys = [None, *(f"{i:03d}{suffix}" for i in range(60) for suffix in "ab")]
    for step, size in enumerate([20, 3, 3, 16, 4, 4, 30, 4]):
        sampled, before, previous_manifest = (
            rng.sample(keys, size + 2),
            dict(expected),
            table.manifest(),
        )
        removed_keys = rows(*[(key, 0) for key in sampled[size:]]).select("key")
        table.upsert(rows(*[(key, step) for key in sampled[:size]]), removed_keys)
        expected = {
            key: expected[key] for key in expected.keys() - sampled
        } | dict.fromkeys(sampled[:size], step)
        assert sorted(values(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        depth_counts.add(len({part.depth for part in table.manifest().parts}))
        if step % 2:
            prefixes = {key and key[:3] for key in sampled}
            matched_df = table.read_matching(
                rows(*[(prefix, 0) for prefix in prefixes])
            )
            assert dict(values(matched_df)) == {
                key: value
                for key, value in expected.items()
                if (key and key[:3]) in prefixes
            }
            assert table.count() == len(expected)
        else:
            changes = table.changes_since(previous_manifest).selectExpr(
                "key", "old.value AS old", "new.value AS new"
            )
            expected_diff = {
                (key, before.get(key), expected.get(key))
                for key in sampled
                if key in before | expected
            }
            assert set(values(changes)) == expected_diff
    assert max(depth_counts) > 1 and table.manifest().depth >= 3


def test_lookup_prunes_partitions_by_key(table, rows):
    table.upsert(rows(("k1", 1), ("k2", 1), ("k3", 1)))
    matched_df = table.read_matching(rows(("k1", 0), ("k1", 0)))
    assert values(matched_df) == [("k1", 1)]
    assert (len(matched_df.inputFiles()), len(table.manifest().partitions())) == (2, 8)
    assert (
        values(table.read_matching(rows()))
        == table.read_matching(rows()).inputFiles()
        == []
    )


@pytest.mark.parametrize("count", [0, 1, 200, 600, 5000])
def test_data_skipping_keeps_all_requested_values(spark, count):
    requested = sorted(
        random.Random(count).sample(range(100_000), count) + [0, 99_999] * (count > 1)
    )
    predicate = build_span_predicate(
        "id", [Span(value, value) for value in requested], Span(0, 99_999)
    )
    matched = {value for (value,) in values(spark.range(100_000).filter(predicate))}
    assert matched == set(requested) if count <= 200 else matched > set(requested)


def test_lookups_in_multi_page_files_return_latest_rows(spark, rows, out_dir):
    rng = random.Random(2)
    table = UpsertTable(spark, out_dir, ["key"], partition_rows=20_000)
    expected = dict(make_keyed_rows(50_000)) | {None: 0}
    table.replace(rows(*expected.items()))
    changed_keys = rng.sample(list(expected), 9000)
    table.upsert(rows(*[(key, 1) for key in changed_keys[:6000]]))
    table.delete(rows(*[(key, 0) for key in changed_keys[4000:]]))
    expected = {key: 0 for key in expected.keys() - changed_keys} | dict.fromkeys(
        changed_keys[:4000], 1
    )
    for count in (30, 500):
        keys = [None, *(key for key, _ in rng.sample(make_keyed_rows(60_000), count))]
        matched_df = table.read_matching(rows(*[(key, 0) for key in keys]))
        assert dict(values(matched_df)) == {
            key: expected[key] for key in keys if key in expected
        }
    assert (table.read(version=1).count(), table.count()) == (50_001, len(expected))


def test_minor_compaction_skips_base_files_and_preserves_deletes(table, rows):
    base_files = data_files(table)
    table.upsert(rows(("k1", 1)))
    table.upsert(rows(), removed_keys=rows(("k1", 0)).select("key"))
    assert len(data_files(table) - base_files) == 1 and base_files < data_files(table)
    assert values(table.read()) == sorted(set(make_keyed_rows(600)) - {("k1", 0)})

    table.compact()
    assert (
        len(data_files(table) - base_files) == len(base_files - data_files(table)) == 1
    )
    assert table.count() == sum(part.rows for part in table.manifest().parts) == 599


def test_compacting_one_partition_does_not_rewrite_others(table, rows, out_dir):
    base_files = data_files(table)
    mtimes = get_file_mtimes(out_dir)
    colocated_keys = [
        key
        for key, _ in values(
            table.read().filter("shiftrightunsigned(xxhash64(key), 61) = 3")
        )
    ][:15]
    for value in (1, 2):
        table.upsert(rows(*[(key, value) for key in colocated_keys]))
    retained_files = data_files(table) & base_files
    assert (len(retained_files), len(data_files(table))) == (7, 8) and not any(
        "=3/" in path for path in retained_files
    )
    assert {
        path.as_uri().replace("%3D", "=")
        for path, _ in mtimes.items() & get_file_mtimes(out_dir).items()
    } >= retained_files
    assert dict(values(table.read())) == dict(make_keyed_rows(600)) | dict.fromkeys(
        colocated_keys, 2
    )


def test_schema_evolution_adds_column_without_rewriting_existing_rows(table, rows):
    base_files = data_files(table)
    table.upsert(
        rows(("k1", 1), ("k2", 1)).select(
            lit("remote").alias("mode"), "key", col("value").alias("Value")
        )
    )
    assert base_files < data_files(table) and table.read().columns == [
        "key",
        "value",
        "mode",
    ]
    assert table.read(version=1).columns == ["key", "value"]
    table.upsert(rows(("k2", 2)))
    table.compact()
    assert values(table.read().filter("value > 0 OR mode IS NOT NULL")) == [
        ("k1", 1, "remote"),
        ("k2", 2, None),
    ]
    assert table.count() == 600


def test_empty_upsert_writes_nothing(table, rows, out_dir):
    mtimes_before = get_file_mtimes(out_dir)
    table.upsert(rows())
    assert get_file_mtimes(out_dir) == mtimes_before


def test_failed_commit_leaves_table_unchanged(spark, rows, out_dir):
    table = UpsertTable(spark, out_dir, ["key"])
    table.replace(rows(("a", 1)))
    for write in (table.upsert, table.replace):
        with pytest.raises(PySparkException):
            write(with_failing_column(rows(("a", 2))))
        assert values(table.read()) == [("a", 1)]
    table.upsert(rows(("a", 3)))
    assert values(table.read()) == [("a", 3)]


@parametrize_crash_points
def test_crash_during_compaction_loses_no_data(
    spark, rows, out_dir, monkeypatch, written_share
):
    table = UpsertTable(spark, out_dir, ["key"])
    table.upsert(rows(("a", 1), ("b", 1)))
    table.upsert(rows(("a", 2)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_on_pointer_write(patch, written_share)
        table.compact()
    reopened_table = UpsertTable(spark, out_dir, ["key"])
    reopened_table.upsert(rows(("c", 3)))
    assert values(reopened_table.read()) == [("a", 2), ("b", 1), ("c", 3)]


def test_concurrent_commit_raises_write_conflict(spark, rows, out_dir, monkeypatch):
    slow, fast = (UpsertTable(spark, out_dir, ["key"]) for _ in range(2))
    fast.replace(rows(("a", 1)))
    write = slow._write
    monkeypatch.setattr(
        slow,
        "_write",
        lambda *args, **kwargs: fast.upsert(rows(("b", 1))) or write(*args, **kwargs),
    )
    with pytest.raises(WriteConflict):
        slow.upsert(rows(("a", 2)))
    assert values(slow.read()) == [("a", 1), ("b", 1)]


def test_long_running_writer_cleans_up_only_its_own_old_commits(spark, rows, out_dir):
    UpsertTable(spark, out_dir, ["key"]).replace(rows(("a", 0)))
    table = UpsertTable(spark, out_dir, ["key"])
    for value in range(1, 5):
        table.replace(rows(("a", value)))
    for pattern in ("0*", "_pointers/0*"):
        assert sorted(int(path.name[:10]) for path in Path(out_dir).glob(pattern)) == [
            1,
            4,
            5,
        ]
    assert values(table.read()) == [("a", 4)]


@pytest.fixture
def bytes_so_far(spark, configure):
    """Yield a function returning total bytes read. Hadoop counts only non-vectored reads, including read-ahead."""
    configure({"parquet.hadoop.vectored.io.enabled": "false"})
    fs_class = spark._jvm.org.apache.hadoop.fs.FileSystem
    hadoop_conf = fs_class.getLocal(spark._jsc.hadoopConfiguration()).getConf()
    original_buffer_size = hadoop_conf.get("io.file.buffer.size")
    hadoop_conf.set("io.file.buffer.size", "4096")
    yield lambda: sum(stats.getBytesRead() for stats in fs_class.getAllStatistics())
    hadoop_conf.set("io.file.buffer.size", original_buffer_size)


# Until partitions are full, their Parquet page indexes keep growing with the board table.
@pytest.mark.parametrize(
    "settings, vacancies, board_rows, most_growth",
    [({PARTITION_ROWS_SETTING: "4000"}, 1, 12_000, 1.3), ({}, 25, 100_000, 2)],
    ids=["full partitions", "growing partitions"],
)
def test_small_batch_bytes_read_grow_sublinearly_with_board_size(
    spark,
    tmp_path,
    configure,
    caplog,
    bytes_so_far,
    settings,
    vacancies,
    board_rows,
    most_growth,
):
    configure(settings)

    def measure_bytes_read(size: int) -> tuple[int, int]:
        data = DataFolder(tmp_path / str(size))
        out_dir = str(tmp_path / f"{size}-out")
        data.add(
            "board_listings",
            pa.table({"row_id": range(size), "link": map(board_link, range(size))}),
        )
        data.add("specialty_rules", RULES).add(
            "payloads", [list_page(*range(1, vacancies), size), detail_page(size)]
        )
        open_board(spark, data.path, out_dir)
        bytes_before = bytes_so_far()
        with caplog.at_level(logging.INFO, "joblens"):
            updated_df = ingest_board_incremental(spark, data.path, out_dir)
        batch_bytes = bytes_so_far() - bytes_before
        assert (
            f"{size + 1} rows, 1 of them new" in caplog.text
            and updated_df.count() == size + 1
        )
        return batch_bytes, bytes_so_far() - bytes_before - batch_bytes

    (small, small_scan), (large, large_scan) = measure_bytes_read(
        board_rows
    ), measure_bytes_read(10 * board_rows)
    assert 0 < large < most_growth * small and large_scan > 7 * small_scan


def test_board_changes_across_partitions_are_emitted_once(
    spark, folders, out_dir, configure
):
    configure({PARTITION_ROWS_SETTING: "20"})
    expected = run_reference_sql("board_upsert_changes", folders["awkward"])
    assert_same_rows(board_upsert_changes(spark, folders["awkward"], out_dir), expected)
    assert board_upsert_changes(spark, folders["awkward"], out_dir).count() == 0
    assert_same_rows(read_table(spark, out_dir, "board_changes"), expected)


def test_retiring_closed_vacancies_is_idempotent_after_crash(
    spark, data, out_dir, monkeypatch, configure
):
    configure({PARTITION_ROWS_SETTING: "10"})
    closed_links = [board_link(1), f" {board_link(1)}/"]
    data.add(
        "board_listings",
        [
            {"link": link}
            for link in [*closed_links, None, *map(board_link, range(2, 50))]
        ],
    )
    fetch_times = {
        1: utc(2025, 1, 31, 23, 59),
        2: utc(2025, 2, 1),
        3: utc(2025, 3, 1),
        4: None,
        99: utc(2025, 1, 1),
    }
    data.add(
        "payloads",
        [
            list_page(vacancy, 3, fetched_at=time)
            for vacancy, time in fetch_times.items()
        ],
    )
    board = open_board(spark, data.path, out_dir)
    base_files = data_files(board)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertTable, "delete", lambda *args, **kwargs: 1 / 0)
        retire_board_listings(spark, data.path, out_dir)

    for _ in range(2):
        retired_df = retire_board_listings(spark, data.path, out_dir)
        assert values(retired_df, "link", "last_listed_at") == [
            (link, fetch_times[1]) for link in sorted(closed_links)
        ]
        remaining_links = [link for (link,) in values(board.read(), "link")]
        assert len(remaining_links) == board.count() == 49 and not set(
            closed_links
        ) & set(remaining_links)
    assert base_files < data_files(board) and len(data_files(board) - base_files) == 1
