"""Test invariants shared by all jobs."""

import pyarrow as pa
import pytest

from joblens.catalog import JOBS
from tests.support import parametrize_jobs, use_sample_data

# These jobs report a fixed set of metrics or categories, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "market_report": 4,
    "market_report_filtered": 12,
    "merge_funnel": 56,
    "source_overlap": 30,
    "summary_metrics": 1,
}


@pytest.mark.parametrize("tables_dir", ["empty"], indirect=True)
@parametrize_jobs(*JOBS)
def test_empty_input_returns_typed_results(result, job):
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
    assert pa.null() not in result.schema.types


@use_sample_data
@parametrize_jobs(*[name for name in JOBS if name != "merge_csv_folder"])
def test_sample_data_returns_nonempty_results(result):
    assert result.num_rows > 0
