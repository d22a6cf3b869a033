"""Tests for the maintenance CLI: locating, restoring, compacting and expiring stored outputs."""

import shutil
from pathlib import Path

import pytest

from joblens import maintenance
from joblens.sources import publishing
from joblens.sources.csv_files import write_csv
from joblens.sources.tables import upsert_table
from tests.support import values


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: str) -> list[str]:
        assert maintenance.main(args) == 0
        return capsys.readouterr().out.splitlines()

    return run_command


def test_locates_restores_and_expires_csv_export(spark, rows, out_dir, run):
    path, version_dirs = f"{out_dir}/numbers.csv", []
    for value in (1, 2, 3):
        write_csv(rows(("a", value)), out_dir, "numbers")
        version_dirs += run("locate", path)
    assert [line.split()[0] for line in run("history", path)] == ["3", "2", "1"]

    run("restore", path, "1")
    (current_dir,) = run("locate", f"{path}/")
    assert [part.read_text() for part in Path(current_dir).glob("*.csv")] == [
        "key,value\na,1\n"
    ]
    with publishing.get_versioned_folder(spark, path).new_data():
        assert run("unused", path) == version_dirs[1:]
    assert run("unused", path, "--keep", "2") == version_dirs[1:2]


def test_compaction_and_expiration_preserve_upserted_rows(spark, rows, out_dir, run):
    def make_vacancies(*pairs):
        return rows(*pairs).toDF("vacancy_id", "value")

    table = upsert_table(spark, out_dir, "fetch_queue")
    table.partition_rows, table.first_depth = 30, 0
    table.replace(make_vacancies(*[(str(i), 0) for i in range(100)]))
    table.upsert(make_vacancies(("7", 1)))
    expected = values(table.read())
    assert maintenance.main(["locate", table.path]) == 1

    assert run("compact", table.path)[0].endswith(
        "partitions=4 base_rows=100 changed_rows=0"
    )
    # Expired: the initial load, the delta, and the single base partition it was merged with.
    assert len(expired_dirs := run("unused", table.path)) == 3
    for directory in expired_dirs:
        shutil.rmtree(directory)
    parquet_df = spark.read.parquet(*run("locate", table.path))
    assert values(table.read()) == values(parquet_df, "vacancy_id", "value") == expected


@pytest.mark.parametrize("command", ["locate", "history", "compact", "unused"])
@pytest.mark.parametrize("name", ["postings.parquet", "board_listings.commits"])
def test_missing_output_returns_nonzero_exit_code(
    spark, out_dir, capsys, command, name
):
    assert maintenance.main([command, f"{out_dir}/{name}"]) == 1
    assert capsys.readouterr().err
