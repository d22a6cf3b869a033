import json

import pytest

from joblens import cli
from joblens.catalog import JOBS
from joblens.sources.tables import read_table
from tests.samples import payload, posting
from tests.support import values


@pytest.fixture
def archive_dir(spark, data) -> str:
    rows = [
        posting(),
        posting(specialty="QA", salary_mid=5.0),
        posting(specialty="QA", salary_mid=50.0),
    ]
    return data.add("posting_archive", rows).complete().path


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_output_table_is_named_after_job(spark, archive_dir, out_dir):
    args = [
        "top_specialties",
        "--input",
        archive_dir,
        "--output",
        out_dir,
        "--specialty",
        "QA",
        "--salary-to",
        "9",
    ]
    assert cli.main(args) == 0
    assert values(read_table(spark, out_dir, "top_specialties")) == [("QA", 1, 1)]


def test_loads_selections_from_json_file(spark, archive_dir, out_dir, tmp_path):
    selections_path = tmp_path / "selections.json"
    selections_path.write_text(
        json.dumps(
            {"testers": {"specialties": ["QA"]}, "well_paid": {"salary_from": 60}}
        )
    )
    assert (
        cli.main(
            [
                "market_report_filtered",
                "--input",
                archive_dir,
                "--output",
                out_dir,
                "--selections",
                str(selections_path),
            ]
        )
        == 0
    )
    totals_df = read_table(spark, out_dir, "market_report_filtered").filter(
        "metric = 'rows'"
    )
    assert values(totals_df, "selection", "value") == [("testers", 2), ("well_paid", 1)]


def test_prints_rows_when_output_is_omitted(archive_dir, capsys):
    assert cli.main(["compact_archive", "--input", archive_dir]) == 0
    assert "https://jobs.example/1" in capsys.readouterr().out


def test_missing_table_returns_nonzero_exit_code(spark, data, caplog):
    assert cli.main(["market_report", "--input", data.path]) == 1
    assert "posting_archive is missing" in caplog.text


def test_end_to_end_from_raw_payloads_to_analysis(spark, data, out_dir):
    job = {
        "position": "Data Engineer",
        "location": "Город Москва",
        "salary_min": 9000,
        "url": "https://jobs.example/1",
    }
    data.add("payloads", [payload("remote", ["notice", job])])
    assert (
        cli.main(
            ["refresh_market_from_payloads", "--input", data.path, "--output", out_dir]
        )
        == 0
    )
    for name in ("archive_postings", "salary_rank_in_market"):
        assert cli.main([name, "--input", out_dir, "--output", out_dir]) == 0
    assert values(read_table(spark, out_dir, "salary_rank_in_market")) == [
        (1, "Data Engineer", "Moscow", 9000, 1, 9000, 1)
    ]
