"""Table publishing, the shared scratch folder and Spark session settings."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from joblens import files, scratch
from joblens.session import SQL_DEFAULTS, discarding_shuffles
from joblens.sources import publishing
from joblens.sources.csv_files import write_csv
from joblens.sources.tables import read_table, table_path, write_table
from joblens.sources.versions import WriteConflict
from tests.support import (
    with_failing_column,
    get_file_mtimes,
    crash_on_pointer_write,
    parametrize_crash_points,
    read_stored_table,
    values,
)


def test_failed_overwrite_leaves_table_unchanged(spark, rows, out_dir):
    write_table(rows(("a", 1)), out_dir, "numbers")
    with pytest.raises(PySparkException):
        write_table(with_failing_column(rows(("a", 2))), out_dir, "numbers")
    assert values(read_table(spark, out_dir, "numbers")) == [("a", 1)]


@parametrize_crash_points
@pytest.mark.parametrize("kind, write", [("parquet", write_table), ("csv", write_csv)])
def test_overwrite_is_atomic_on_crash(
    spark, rows, out_dir, monkeypatch, kind, write, written_share
):
    def read_current():
        paths = publishing.current_paths(spark, f"{out_dir}/numbers.{kind}")
        return spark.read.load(paths, kind, "key string, value int", header=True)

    write(rows(("a", 1)), out_dir, "numbers")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_on_pointer_write(patch, written_share)
        write(rows(("a", 2)), out_dir, "numbers")
    snapshot_df = read_current()
    mtimes_before = get_file_mtimes(out_dir)
    write(snapshot_df.withColumn("value", lit(3)), out_dir, "numbers")
    assert values(read_current()) == [("a", 3)]
    # No file was moved or modified, so an in-flight reader can still finish.
    assert mtimes_before.items() <= get_file_mtimes(out_dir).items()
    assert values(snapshot_df) == [("a", 2 if written_share == 1 else 1)]


@parametrize_crash_points
def test_append_is_atomic_on_crash(spark, rows, out_dir, monkeypatch, written_share):
    path = table_path(out_dir, "numbers")
    versions = publishing.get_versioned_folder(spark, path)
    appended_count = 2 * (written_share == 1)
    rows(("a", 1)).write.parquet(path)
    mtimes = get_file_mtimes(path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_on_pointer_write(patch, written_share)
        publishing.append(
            rows(("b", 2), ("c", 2)).repartitionByRange(2, "key"),
            path,
            versions.latest(),
        )
    assert read_table(spark, out_dir, "numbers").count() == 1 + appended_count
    publishing.append(rows(("d", 3)), path, versions.latest())
    assert (
        read_stored_table(out_dir, "numbers").num_rows == 2 + appended_count
        and get_file_mtimes(path) == mtimes
    )


def test_conflicting_append_leaves_table_unchanged(spark, rows, out_dir):
    path = table_path(out_dir, "numbers")
    publishing.append(rows(("a", 1)), path, after=None)
    with pytest.raises(WriteConflict):
        publishing.append(rows(("b", 1)), path, after=None)
    assert values(read_table(spark, out_dir, "numbers")) == [("a", 1)]


def test_restores_earlier_version(spark, rows, out_dir):
    path = table_path(out_dir, "numbers")
    for value in (1, 2):
        write_table(rows(("a", value)), out_dir, "numbers")
    publishing.restore(spark, path, 1)
    assert values(read_table(spark, out_dir, "numbers")) == [("a", 1)]
    assert [
        version.number
        for version in publishing.get_versioned_folder(spark, path).history()
    ] == [3, 2, 1]
    with pytest.raises(FileNotFoundError):
        publishing.restore(spark, path, 4)


def test_scratch_tables_use_configured_checkpoint_dir(spark, rows):
    staged_df = scratch.stage(rows(("a", 1)))
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR_SETTING) in path
        for path in staged_df.inputFiles()
    )


def test_shared_folder_falls_back_to_warehouse_dir():
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=lambda folder: None
    )
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}, sparkContext=context
    )
    assert scratch.shared_folder(session).startswith("hdfs:///warehouse/")


def test_operator_cleans_up_intermediate_files(spark, rows):
    intermediate_files = []

    @scratch.tidy
    def duplicate_rows(df):
        intermediate_files.extend((staged_df := scratch.stage(df)).inputFiles())
        return staged_df.union(staged_df)

    assert values(duplicate_rows(rows(("a", 1)))) == [("a", 1)] * 2
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_session_defaults_do_not_override_explicit_settings(spark):
    effective_conf = {name: spark.conf.get(name) for name in SQL_DEFAULTS}
    assert effective_conf == {
        **SQL_DEFAULTS,
        "spark.sql.session.timeZone": "Asia/Vladivostok",
    }


def test_overlapping_shuffle_cleanup_contexts_restore_conf_on_last_exit(spark):
    original_conf = spark.conf.getAll
    first = discarding_shuffles(spark)
    second = discarding_shuffles(spark)
    first.__enter__()
    with second:
        overridden_conf = spark.conf.getAll
        first.__exit__(None, None, None)
        assert spark.conf.getAll == overridden_conf != original_conf
    assert spark.conf.getAll == original_conf
