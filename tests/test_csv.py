"""Test CSV ingestion and export. All malformed files here are synthetic."""

import csv
import random
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id, substring_index

from joblens.plans.dashboard import (
    Selection,
    export_monthly_csv,
    export_selection_csv,
    market_report,
)
from joblens.plans.ingest import read_source_files
from joblens.plans.merge import merge_csv_folder
from joblens.sources import csv_lines, csv_text
from joblens.sources.csv_files import scan_source_files
from joblens.sources.skipped import warn_in_task
from joblens.sources.tables import read_table
from tests import plain_readers
from tests.samples import posting
from tests.support import (
    RULES,
    assert_same_rows,
    run_reference_sql,
    parametrize_jobs,
    find_published_paths,
    records,
    utc,
    values,
)


def read_written_rows(folder: Path, encoding: str = "utf-8") -> list[dict]:
    rows = []
    for part in folder.glob("part-*"):
        with part.open(encoding=encoding, newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@parametrize_jobs("read_source_files")
def test_records_match_reference_reader(result, tables_dir):
    assert_same_rows(result, plain_readers.read_csv_records(tables_dir))


@parametrize_jobs("merge_csv_files")
def test_csv_merge_matches_reference_sql(result, tables_dir):
    by_source = {}
    for record in plain_readers.read_csv_records(tables_dir):
        by_source.setdefault(record["source"], []).append(record)
    merged = records(
        run_reference_sql(
            "build_postings", tables_dir, **plain_readers.as_source_tables(by_source)
        )
    )
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in merged
    ]
    assert_same_rows(result, expected)


def test_parses_headers_and_quotes_and_skips_malformed_files(spark, data, out_dir):
    long_title = 'x"",' * 50_000
    files = {
        1: (
            "card",
            '\ufeffLINK,Extra,"Title",Date,Region\r\n\r\na,1," Dev, ""Ops""\r\n",N/A,Town\r\nb\r\n,,,\n',
        ),
        2: ("remote", f'Salary_Min,Salary_Max,Title\n 1.2e5 ,inf,"{long_title}"'),
        3: ("card", 'Title\n"cut off'),
        4: ("card", "Title\nfine\ntoo,long"),
        5: ("card", None),
        6: ("card", "Title,Link\n"),
        7: ("elsewhere", "Title\nignored"),
    }
    data.add(
        "source_files",
        [
            dict(file_id=key, source=source, content=text)
            for key, (source, text) in files.items()
        ],
    )
    columns = [
        "file_id",
        "record_no",
        "link",
        "title",
        "pub_date",
        "region",
        "salary_min",
        "salary_max",
    ]
    assert values(read_source_files(spark, data.path, out_dir), *columns) == [
        (1, 1, "a", ' Dev, "Ops"\n', None, None, None, None),
        (1, 2, "b", None, None, None, None, None),
        (1, 3, None, None, None, None, None, None),
        (2, 1, None, 'x",' * 50_000, None, None, 120000.0, None),
    ]
    skipped = values(read_table(spark, out_dir, "skipped_files"), "file_id", "problem")
    assert skipped == [(3, "open_quote"), (4, "long_record"), (5, "empty")]


def test_merges_csv_folder_and_builds_report(spark, data, out_dir):
    data.add("specialty_rules", RULES)
    (data.root / "feed_listings.csv").write_text("")
    (data.root / "remote_listings.csv").write_text(
        "Link,Title,Company,Salary_Min,Unnamed: 0.1\r\n"
        'https://jobs.example/1,"Developer,\nfirst",N/A,1000.5,x\r\n'
        "https://jobs.example/1,Developer second,Acme,1000.5,y\r\n",
        encoding="utf-8-sig",
    )
    audit_df = merge_csv_folder(spark, data.path, out_dir)
    assert values(audit_df) == [
        (None, "feed", "empty", 0, 0, 0),
        (None, "remote", "read", 2, 1, 1000.5),
    ]
    merged = read_written_rows(
        *find_published_paths(out_dir, "postings.csv"), "utf-8-sig"
    )
    assert values(
        merged, "title", "company", "salary_mid", "salary_text", "skills"
    ) == [("Developer,\nfirst", "Unknown", "1000.5", "from 1000", "")]

    report_df = market_report(spark, out_dir, table="postings").filter(
        "section = 'summary'"
    )
    assert dict(values(report_df, "metric", "value")) == {
        "rows": 1,
        "median": 1000.5,
        "specialties": 1,
        "locations": 1,
    }


def test_merge_skips_entire_malformed_files_and_audits_every_file(spark, data, out_dir):
    def make_line(name: str) -> str:
        return f"Developer {name},5000,https://jobs.example/{name}\n"

    header = "Title,Salary,Link\n"
    contents = {
        1: header + make_line("a") + 'Developer,5000,"https://jobs.example/cut',
        2: header + make_line("a") + "too,long,by,one\n",
        3: "\ufeff\r\n\n",
        4: header,
        9: "\ufeff" + header + make_line("a"),
        10: header + make_line("a") + make_line("b") + make_line("c"),
    }
    (data.add("specialty_rules", RULES).root / "card").mkdir()
    for file_id, content in contents.items():
        (data.root / "card" / f"{file_id}.csv").write_bytes(content.encode())
    assert values(merge_csv_folder(spark, data.path, out_dir).drop("source")) == [
        (1, "open_quote", 0, 0, 0),
        (2, "long_record", 0, 0, 0),
        (3, "empty", 0, 0, 0),
        (4, "read", 0, 0, 0),
        (9, "read", 1, 1, 5000),
        (10, "read", 3, 2, 10_000),
    ]
    assert values(read_table(spark, out_dir, "skipped_files"), "file_name") == [
        ("1.csv",),
        ("2.csv",),
        ("3.csv",),
    ]
    parts = list(find_published_paths(out_dir, "postings.csv")[0].glob("part-*"))
    assert parts and all(
        part.read_bytes().startswith("\ufeffurl,".encode()) for part in parts
    )


def test_file_listing_is_distributed_and_not_collected_to_python(
    spark, tmp_path, monkeypatch
):
    names = [f"{i}.csv" for i in range(2100)] + ["a b,+%20[ё].csv"]
    (tmp_path / "card").mkdir()
    for name in [*names, "notes.txt"]:
        (tmp_path / "card" / name).write_text("Title\n" if name in names[-3:] else "")
    responses = []
    gateway = spark.sparkContext._gateway._gateway_client
    original_send = gateway.send_command

    def capture_response(*args, **kwargs):
        responses.append(response := original_send(*args, **kwargs))
        return response

    spark.sparkContext.setJobGroup("listing", "")
    with monkeypatch.context() as patch:
        patch.setattr(gateway, "send_command", capture_response)
        files_df, lines_df = scan_source_files(spark, str(tmp_path))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert responses and not any("7.csv" in response for response in responses)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("listing")

    assert sorted(
        unquote(path.rpartition("/")[2]) for (path,) in values(files_df, "path")
    ) == sorted(names)
    assert files_df.select(spark_partition_id()).distinct().count() > 1
    file_name = substring_index("path", "/", -1)
    assert files_df.select(file_name).intersect(lines_df.select(file_name)).count() == 3


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "card_listings.csv").write_text(
        "Title,Salary\n" + "Developer,5000\n" * 2000
    )
    _, lines_df = scan_source_files(spark, str(tmp_path))
    partition_sizes = [
        count
        for (count,) in values(lines_df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 2001 and max(partition_sizes) < 400


def test_partitioned_parsing_matches_whole_file_parsing(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    # Fuzz inputs built from quotes, commas and line breaks; most are intentionally malformed.
    rng = random.Random(7)
    tokens = ['"', '""', ',"', '",', ",", "\n", "\n", "\r\n", "\r", "a", "ё"]
    texts = [
        rng.choice(["", "\ufeff"]) + "".join(rng.choices(tokens, k=size))
        for size in [9] * 20 + [200] * 8
    ]
    texts += [
        'a,b\n"' + "long\n" * 70 + '",1\n2,3\r',
        'a,b\n5" disk,1\n"never closed,2\n3,4\n',
    ]
    (tmp_path / "card").mkdir()
    for file_id, text in enumerate(texts):
        (tmp_path / "card" / f"{file_id}.csv").write_bytes(text.encode())
    records_df = csv_lines.split_records(scan_source_files(spark, str(tmp_path))[1])
    validations = {
        int(Path(row["path"]).stem): row
        for row in csv_lines.validate_files(records_df).collect()
    }
    parsed_rows = sorted(records_df.collect(), key=lambda row: row["place"])

    whole_files = pa.table(
        {
            "file_id": range(len(texts)),
            "source": ["card"] * len(texts),
            "content": texts,
        }
    )
    for file in csv_text.split_files(spark.createDataFrame(whole_files)).collect():
        validation = validations.get(
            file["file_id"], {"problem": csv_text.EMPTY, "header": None}
        )
        assert (validation["problem"], validation["header"]) == (
            file["problem"],
            file["header"],
        )
        file_records = [
            row["fields"]
            for row in parsed_rows
            if row["path"].endswith(f"/{file['file_id']}.csv")
        ]
        assert file_records[1:] == (file["records"] or [])


def test_logs_warning_for_every_skipped_file(caplog):
    batch = pa.record_batch({"file_id": range(1500)})
    assert list(warn_in_task(iter([batch]))) == [batch]
    assert [record.getMessage() for record in caplog.records] == [
        f"Skipped file_id {i}" for i in range(1500)
    ]


def test_export_round_trips_edge_case_values(spark, data, out_dir):
    unchanged = [
        'a,"b"',
        " padded\t",
        "back\\slash\\",
        '\\"',
        '"',
        '""',
        "#hash",
        "nan",
        "NULL",
        "Ёж 🚀",
        "a\n\nb\n",
        " ",
        "a\x00b",
    ]
    normalized = {"": None, None: None, "a\r\nb\rc": "a\nb\nc"}
    titles = {**dict(zip(unchanged, unchanged)), **normalized}
    rows = [
        posting(
            posting_id=i,
            title=title,
            url=title,
            salary_mid=123456.789,
            published_at=date(2025, 2, 1),
        )
        for i, title in enumerate(titles)
    ]
    data.add("posting_archive", rows).complete()

    exported_df = export_selection_csv(spark, data.path, out_dir, byte_order_mark=True)
    expected = [
        (i, title, title, 123456.789, date(2025, 2, 1))
        for i, title in enumerate(titles.values())
    ]
    assert (
        values(exported_df, "posting_id", "title", "url", "salary_mid", "published_at")
        == expected
    )

    (folder,) = find_published_paths(out_dir, "selection.csv")
    assert all(
        part.read_bytes().startswith("\ufeffposting_id,".encode())
        for part in folder.glob("part-*")
    )
    written_titles = {
        int(row["posting_id"]): row["title"] or None
        for row in read_written_rows(folder, "utf-8-sig")
    }
    assert written_titles == dict(enumerate(titles.values()))

    assert (
        export_selection_csv(spark, data.path, out_dir, Selection(["Nobody"])).count()
        == 0
    )
    assert len(
        read_written_rows(*find_published_paths(out_dir, "selection.csv"))
    ) == len(titles)


def test_export_partitions_by_month_and_drops_stale_partitions(spark, data, out_dir):
    timestamps = [utc(2025, 1, 31, 23), utc(2025, 1, 1), utc(2025, 2, 1), None]
    rows = [
        posting(posting_id=i, salary_mid=10.0 * i, collected_at=ts)
        for i, ts in enumerate(timestamps, 1)
    ]
    data.add("posting_archive", rows).complete()
    totals = [
        ("2025-01", 2, 30, 1, 2),
        ("2025-02", 1, 30, 3, 3),
        ("undated", 1, 40, 4, 4),
    ]
    assert values(export_monthly_csv(spark, data.path, out_dir)) == totals

    export_monthly_csv(spark, data.path, out_dir, Selection(salary_to=20))
    (january_dir,) = find_published_paths(out_dir, "monthly.csv")[0].glob("month=*")
    assert values(read_written_rows(january_dir, "utf-8-sig"), "posting_id") == [
        ("1",),
        ("2",),
    ]
