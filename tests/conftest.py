import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest

from joblens.catalog import JOBS
from joblens.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import DataFolder


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR to check the jobs on",
    )
    parser.addoption(
        "--awkward-seed", type=int, default=1, help="draws other awkward rows"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Vladivostok",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(request, sample_root, tmp_path_factory) -> dict[str, str]:
    tmp_dir = tmp_path_factory.mktemp("tables")
    return {
        "sample": str(sample_root / request.config.getoption("--sample")),
        "awkward": write_edge_case_tables(
            tmp_dir / "awkward", request.config.getoption("--awkward-seed")
        ),
        "empty": DataFolder(tmp_dir / "empty").add("postings", []).complete().path,
    }


@pytest.fixture(params=["sample", "awkward"])
def tables_dir(request, folders) -> str:
    """Return a directory with all tables, parametrized over the realistic sample and the edge-case dataset."""
    return folders[request.param]


@pytest.fixture(scope="session")
def run_wanted_jobs(request, spark, folders):
    """Return a function that runs the jobs whose `result` the selected tests need, concurrently to save time."""

    @cache
    def run_jobs(data_dir: str) -> dict[str, Future]:
        cases = [
            item.callspec.params
            for item in request.session.items
            if "result" in item.fixturenames
        ]
        required_jobs = sorted(
            {case["job"] for case in cases if folders[case["tables_dir"]] == data_dir}
        )
        with ThreadPoolExecutor(6) as executor:
            return {
                job: executor.submit(
                    lambda name: JOBS[name](spark, data_dir).toArrow(), job
                )
                for job in required_jobs
            }

    return run_jobs


@pytest.fixture
def result(run_wanted_jobs, tables_dir, job):
    """Return the output of ``job`` on ``tables_dir`` as an Arrow table."""
    return run_wanted_jobs(tables_dir)[job].result()


@pytest.fixture(scope="session")
def small_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture
def data(tmp_path) -> DataFolder:
    """Return an empty input directory for the test to populate."""
    return DataFolder(tmp_path / "input")


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from ``(key, value)`` pairs."""
    schema = pa.struct({"key": pa.string(), "value": pa.int32()})
    return lambda *pairs: spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(pairs, schema))
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark options for the duration of one test."""
    original_conf = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins so that small inputs execute like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
