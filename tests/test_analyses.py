"""Test reports on handcrafted rows, and against brute-force references where SQL cannot express the result."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from joblens.plans import archive, dashboard, duplicates, pay_models
from tests.samples import listing, posting
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    edits,
    jaccard,
    parametrize_jobs,
    records,
    read_stored_table,
    values,
)


def test_load_postings_imputes_midpoint_from_bounds_only(spark, data):
    salaries = [
        (0.0, 5.0, 7.0),
        (math.nan, 5.0, 7.0),
        (math.inf, math.inf, 7.0),
        (None, math.nan, -1.0),
    ]
    rows = [
        posting(salary_mid=mid, salary_min=low, salary_max=high, salary_text="90 000")
        for mid, low, high in salaries
    ]
    data.add("posting_archive", rows).complete()
    assert values(
        archive.load_postings(spark, data.path), "posting_id", "salary_mid"
    ) == [(1, 0), (2, 6), (3, 7)]


def test_location_translation_requires_exact_match(spark, data):
    data.add(
        "posting_archive",
        [posting(location=name) for name in (" Москва, ", "Москва", "None")],
    )
    data.add("location_names", [{"location": "Москва,", "loc_en": "Moscow"}])
    assert values(archive.load_postings(spark, data.path), "loc_en") == [
        ("Moscow",),
        ("Unknown",),
        ("Москва",),
    ]


def test_missing_columns_use_defaults(spark, data):
    spark.createDataFrame(
        [(1, "5.5")], "posting_id long, salary_mid string"
    ).write.parquet(f"{data.path}/posting_archive.parquet")
    postings_df = archive.load_postings(spark, data.complete().path)
    assert values(postings_df, "specialty", "location", "skills", "salary_mid") == [
        ("Unknown", "Unknown", "", 5.5)
    ]


@pytest.mark.parametrize("narrow_first", [True, False])
def test_mixed_file_schemas_preserve_all_columns(spark, data, narrow_first):
    narrow = pa.table({"posting_id": [50], "salary_mid": [5.0]})
    wide = [posting(skills="sql")]
    for rows in (narrow, wide) if narrow_first else (wide, narrow):
        data.add("posting_archive", rows)
    actual = values(
        archive.load_postings(spark, data.complete().path),
        "specialty",
        "location",
        "skills",
    )
    assert actual == [("Backend", "Town", "sql"), ("Unknown", "Unknown", None)]


def test_report_raises_when_archive_is_missing(spark, data):
    with pytest.raises(FileNotFoundError, match="posting_archive is missing"):
        dashboard.market_report(spark, data.path)


def test_selection_bounds_are_inclusive_and_ties_break_by_name(spark, data):
    rows = [posting(location=f"Town {i:02d}", salary_mid=float(i)) for i in range(20)]
    data.add(
        "posting_archive", [*rows, posting(specialty="QA", salary_mid=5.0)]
    ).complete()
    report_df = dashboard.market_report(
        spark, data.path, selection=dashboard.Selection(["Backend"], 3, 17)
    )
    summary = dict(values(report_df.where("section = 'summary'"), "metric", "value"))
    assert summary == {"rows": 15, "median": 10, "specialties": 1, "locations": 15}
    top_locations = values(
        report_df.where("section = 'top_locations'"), "place", "item"
    )
    assert top_locations == [(rank, f"Town {rank + 2:02d}") for rank in range(1, 13)]


@parametrize_jobs("unmapped_locations")
def test_unmapped_locations_get_closest_match_by_edit_distance(result, tables_dir):
    translations = dict(values(read_stored_table(tables_dir, "location_names")))
    expected = []
    for location, postings in Counter(
        run_reference_sql("load_postings", tables_dir)["location"].to_pylist()
    ).items():
        if location not in translations:
            text = location.lower().removesuffix(",")
            match_keys = {
                entry: entry.lower().removesuffix(",") for entry in translations
            }
            candidates = [
                (edits(text, key), entry)
                for entry, key in match_keys.items()
                if len(set(text) ^ set(key)) <= 4
            ]
            distance, entry = min(
                (pair for pair in candidates if pair[0] <= 2), default=(None, None)
            )
            expected.append(
                (location, postings, entry, translations.get(entry), distance)
            )
    assert values(result) == sorted(expected)


@parametrize_jobs("duplicate_clusters")
def test_clusters_match_breadth_first_search(result, tables_dir):
    conformed = {
        (row["source"], row["row_id"]): row
        for row in records(run_reference_sql("conform_sources", tables_dir))
    }
    neighbours, members = defaultdict(set), set()
    for row in records(run_reference_sql("validate_listings", tables_dir)):
        if row["verdict"] in ("ok", "no_salary"):
            original = conformed[row["source"], row["row_id"]]
            member = (original["source_rank"], row["row_id"], row["source"])
            company = (original["company"] or "").strip()
            has_company_and_title = (
                company not in ("", "Unknown", "Not specified")
                and row["title"] != "Not specified"
            )
            members.add(member)
            for match_key in [
                row["url"],
                *([(row["title"], company)] if has_company_and_title else []),
            ]:
                neighbours[member].add(match_key)
                neighbours[match_key].add(member)
    expected, unvisited = [], set(members)
    for root in sorted(members):
        visited, frontier = set(), {root} & unvisited
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
        cluster = visited & members
        unvisited -= cluster
        expected += [
            (source, row_id, root[2], root[1], len(cluster))
            for _, row_id, source in cluster
        ]
    assert values(result) == sorted(expected)


def test_clusters_are_transitive_and_ignore_placeholders(spark, data):
    chain = [
        listing(str(step // 2), link=listing(str((step + 1) // 2))["link"])
        for step in range(40)
    ]
    singletons = [
        listing(name, title="Same title", company=" Unknown") for name in "xy"
    ]
    data.add("card_listings", chain[::2] + singletons).add("feed_listings", chain[1::2])
    sizes = Counter(
        values(
            duplicates.duplicate_clusters(spark, data.path),
            "cluster_source",
            "cluster_size",
        )
    )
    assert sizes == {("feed", 40): 40, ("card", 1): 2}


@parametrize_jobs("comparable_postings")
def test_comparable_postings_match_exact_top_five(result, tables_dir):
    skills = defaultdict(set)
    for posting_id, skill in values(run_reference_sql("skill_mentions", tables_dir)):
        skills[posting_id].add(skill)
    rows = {
        row["posting_id"]: row
        for row in records(run_reference_sql("employer_postings", tables_dir))
    }
    inverted_index = defaultdict(list)
    for posting_id, row in rows.items():
        for skill in skills[posting_id] if len(skills[posting_id]) >= 3 else ():
            inverted_index[row["specialty"], skill].append(posting_id)

    actual = defaultdict(list)
    for posting_id, other_id, similarity, salary in values(result):
        assert (
            similarity == jaccard(skills[posting_id], skills[other_id])
            and salary == rows[other_id]["salary_mid"]
        )
        actual[posting_id].append((similarity, other_id))
    for posting_id, row in rows.items():
        query_skills = skills[posting_id] if len(skills[posting_id]) >= 3 else ()
        overlaps = Counter(
            other
            for skill in query_skills
            for other in inverted_index[row["specialty"], skill]
        )
        scored = {
            (count / (len(query_skills) + len(skills[other]) - count), other)
            for other, count in overlaps.items()
        }
        candidates = {
            (score, other)
            for score, other in scored
            if score >= 0.5 and rows[other]["employer"] != row["employer"]
        }
        assert (
            set(actual[posting_id]) <= candidates
            and len(set(actual[posting_id])) == len(actual[posting_id]) <= 5
        )
        assert (
            sorted(score for score, _ in actual[posting_id])
            == sorted(score for score, _ in candidates)[-5:]
        )


@parametrize_jobs("pay_effects")
def test_pay_effects_match_closed_form_ridge_regression(result, tables_dir):
    salary_pdf = (
        run_reference_sql("load_postings", tables_dir)
        .to_pandas()
        .query("salary_mid > 0")
    )
    dummies = pd.concat(
        {
            "specialty": pd.get_dummies(salary_pdf["specialty"]),
            "location": pd.get_dummies(salary_pdf["loc_en"]),
        },
        axis=1,
    )
    design = dummies.to_numpy(float)
    log_pay = np.log(salary_pdf["salary_mid"].to_numpy())
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (log_pay - log_pay.mean()),
    )
    expected = [
        dict(
            dimension=dimension,
            item=item,
            postings=int(postings),
            pay_factor=math.exp(effect),
        )
        for (dimension, item), postings, effect in zip(
            dummies.columns, design.sum(axis=0), effects
        )
    ]
    assert_same_rows(result, expected, tolerance=1e-7)


@parametrize_jobs("specialty_salary_fences")
def test_fences_match_iterative_sigma_clipping(result, tables_dir):
    expected = []
    for specialty, group in (
        run_reference_sql("load_postings", tables_dir)
        .to_pandas()
        .query("salary_mid > 0")
        .groupby("specialty")
    ):
        pay = inliers = group["salary_mid"].to_numpy()
        iterations = 0
        while (
            np.ptp(inliers)
            and (
                is_outlier := abs(np.log(inliers) - np.log(inliers).mean())
                > 3 * np.log(inliers).std() + 1e-12
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        expected.append(
            (
                specialty,
                len(inliers),
                sum(pay < min(inliers)),
                sum(pay > max(inliers)),
                min(inliers),
                max(inliers),
                iterations,
            )
        )
    assert values(result) == sorted(expected)


def test_fences_retain_constant_salaries_and_boundary_values(spark, data):
    salaries = {
        "equal": [0.1] * 7,
        "on the fence": [100.0] * 9 + [7000.0],
        "beyond": [100.0] * 10 + [7000.0],
    }
    data.add(
        "posting_archive",
        [
            posting(specialty=name, salary_mid=pay)
            for name, amounts in salaries.items()
            for pay in amounts
        ],
    )
    fences = values(
        pay_models.specialty_salary_fences(spark, data.path),
        "specialty",
        "kept",
        "dropped_high",
        "rounds",
    )
    assert fences == [
        ("beyond", 10, 1, 1),
        ("equal", 7, 0, 0),
        ("on the fence", 10, 0, 0),
    ]
