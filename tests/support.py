"""Test helpers for building input folders, running the reference SQL and comparing tables."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.pandas.types import to_arrow_schema

from joblens import files
from joblens.definitions import definition
from joblens.schemas import (
    LISTING_COLUMNS,
    LONG,
    SOURCES,
    TABLES,
    listings_table_name,
    struct,
)

INPUT_SCHEMAS = {
    **{name: schema for name, schema in TABLES.items() if name != "postings"},
    **{
        listings_table_name(source): struct(row_id=LONG, **LISTING_COLUMNS[source])
        for source in SOURCES
    },
}

ID_COLUMNS = ("row_id", "payload_id", "file_id", "posting_id", "stack_id")

RULES = [
    {"priority": 1, "label": "DevOps", "pattern": "docker"},
    {"priority": 1, "label": "DevOps", "pattern": "ci/cd"},
    {"priority": 2, "label": "QA", "pattern": " qa "},
    {"priority": 3, "label": "Backend", "pattern": "backend"},
    {"priority": 3, "label": "Backend", "pattern": "back-end"},
    {"priority": 4, "label": "Software", "pattern": "developer"},
    {"priority": 4, "label": "Software", "pattern": "программист"},
]

# For statistical quality tests, where the edge-case dataset is too small and too random.
use_sample_data = pytest.mark.parametrize("tables_dir", ["sample"], indirect=True)


def parametrize_jobs(*names: str):
    """Parametrize a test over the jobs that supply its ``result`` fixture."""
    return pytest.mark.parametrize("job", names)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


class DataFolder:
    """Test data folder builder. Each `add` call writes one Parquet file and generates any missing IDs."""

    def __init__(self, root: Path):
        self.root = root
        self.path = str(root)
        self._ids = count(1)
        root.mkdir(parents=True)

    def add(self, table: str, rows: Iterable[Mapping] | pa.Table) -> DataFolder:
        if not isinstance(rows, pa.Table):
            schema = INPUT_SCHEMAS.get(table, TABLES[table])
            rows = pa.Table.from_pylist(
                [{**dict.fromkeys(ID_COLUMNS, next(self._ids)), **row} for row in rows],
                to_arrow_schema(schema),
            )
        folder = self.root / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(rows, folder / f"part-{len(list(folder.iterdir())):04d}.parquet")
        return self

    def complete(self) -> DataFolder:
        """Create an empty table for each missing input table."""
        for table in INPUT_SCHEMAS:
            if not (self.root / f"{table}.parquet").exists():
                self.add(table, [])
        return self


def find_published_paths(data_dir: str, name: str) -> list[Path]:
    """Where an output such as ``postings.csv`` lies, found as a tool without this library would."""
    base_path = Path(data_dir, name)
    pointers = sorted(Path(f"{base_path}.versions", "_pointers").glob("*.json"))
    pointer = (
        json.loads(pointers[-1].read_text())
        if pointers
        else {"with_original": True, "folders": []}
    )
    return [base_path] * pointer["with_original"] + [
        Path(f"{base_path}.versions", folder) for folder in pointer["folders"]
    ]


def read_stored_table(data_dir: str, table: str) -> pa.Table:
    parts = map(pq.read_table, find_published_paths(data_dir, f"{table}.parquet"))
    return pa.concat_tables(parts, promote_options="permissive")


def run_reference_sql(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run a SQL definition in DuckDB over a data folder, with ``overrides`` replacing stored tables."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.register(
                "incoming",
                (
                    overrides[table]
                    if table in overrides
                    else read_stored_table(data_dir, table)
                ),
            )
            conn.execute(f"CREATE TABLE {table} AS SELECT * FROM incoming")
        return pa.table(conn.sql(definition(name)))


def records(table: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return (
        table.to_pylist()
        if isinstance(table, pa.Table)
        else [dict(row) for row in table]
    )


def values(
    table: DataFrame | pa.Table | Iterable[Mapping], *columns: str
) -> list[tuple]:
    """Return the sorted rows as tuples of ``columns`` (all columns by default)."""
    rows = [tuple(row[name] for name in columns or row) for row in records(table)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing floats within a relative ``tolerance``."""
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert set(actual[0]) == set(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    columns = sorted(
        expected[0],
        key=lambda name: any(isinstance(row[name], float) for row in expected),
    )
    for actual_row, expected_row in zip(
        values(actual, *columns), values(expected, *columns)
    ):
        rows_match = all(
            (
                math.isclose(a, b, rel_tol=tolerance)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"{columns}: {actual_row} instead of {expected_row}"


def with_failing_column(df: DataFrame) -> DataFrame:
    return df.withColumn("value", raise_error(lit("made-up failure")).cast("int"))


def crash_on_pointer_write(monkeypatch, written_share: float | None) -> None:
    """Simulate a crash after writing a fraction of the next pointer file, or before creating it if ``None``."""
    create_file = files.OwnFile

    def write_and_crash(spark, path, content):
        if written_share is not None:
            create_file(spark, path, content[: int(len(content) * written_share)])
        raise OSError("made-up stop")

    monkeypatch.setattr(files, "OwnFile", write_and_crash)


parametrize_crash_points = pytest.mark.parametrize("written_share", [None, 0, 0.9, 1])


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def jaccard(a, b) -> float:
    return len(set(a) & set(b)) / len(set(a) | set(b))


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )
