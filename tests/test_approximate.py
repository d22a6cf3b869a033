"""Test that sketch-based estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

from joblens.plans import approximate
from tests.samples import posting
from tests.support import run_reference_sql, parametrize_jobs, records, values


def within_rank_error(
    estimate: float, samples: list[float], p: float, error: float
) -> bool:
    sorted_samples, n = sorted(samples), len(samples)
    min_rank = max(math.floor((p - error) * n), 1)
    max_rank = min(math.ceil((p + error) * n) + 1, n)
    return sorted_samples[min_rank - 1] <= estimate <= sorted_samples[max_rank - 1]


@parametrize_jobs("approx_salary_box")
def test_salary_quartiles_within_rank_error(result, tables_dir):
    groups = defaultdict(list)
    for location, specialty, pay in values(
        run_reference_sql("load_postings", tables_dir),
        "loc_en",
        "specialty",
        "salary_mid",
    ):
        groups["location", location].append(pay)
        groups["specialty", specialty].append(pay)
    box_stats = records(result)
    assert values(box_stats, "dimension", "item") == sorted(groups)
    for row in box_stats:
        pay = groups[row["dimension"], row["item"]]
        assert (row["postings"], row["min_salary"], row["max_salary"]) == (
            len(pay),
            min(pay),
            max(pay),
        )
        for name, p in {"q1": 0.25, "median_salary": 0.5, "q3": 0.75}.items():
            assert within_rank_error(row[name], pay, p, 0.002)


@parametrize_jobs("approx_outlier_cutoff")
def test_outlier_cutoffs_within_rank_error(result, tables_dir):
    groups = defaultdict(list)
    for source, pay in values(
        run_reference_sql("eligible_listings", tables_dir), "source", "salary_mid"
    ):
        groups[source].append(pay)
        groups["all"].append(pay)
    cutoffs = values(result)
    assert [row[0] for row in cutoffs] == sorted(groups)
    for source, listings, cutoff, outlier_count in cutoffs:
        assert within_rank_error(cutoff, groups[source], 0.995, 0.0002)
        assert (listings, outlier_count) == (
            len(groups[source]),
            sum(pay > cutoff for pay in groups[source]),
        )


@parametrize_jobs("approx_active_employers")
def test_active_employer_counts_within_error_bounds(result, tables_dir):
    weekly_employers = defaultdict(list)
    for specialty, collected_at, employer in values(
        run_reference_sql("employer_postings", tables_dir),
        "specialty",
        "collected_at",
        "employer",
    ):
        if collected_at:
            weekly_employers[
                specialty, collected_at.date() - timedelta(collected_at.weekday())
            ].append(employer)
    estimates = values(result)
    assert [row[:2] for row in estimates] == sorted(weekly_employers)
    for specialty, week, postings, employers in estimates:
        window = [
            name
            for lag in range(4)
            for name in weekly_employers.get(
                (specialty, week - timedelta(weeks=lag)), []
            )
        ]
        assert postings == len(window)
        assert abs(employers - len(set(window))) <= max(2, 0.05 * len(set(window)))


def assert_skill_heavy_hitters(
    estimates: list[tuple], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {
        skill for skill, mentions in exact_counts.items() if mentions >= 0.003 * total
    } <= {row[0] for row in estimates}
    for skill, mentions, total_mentions in estimates:
        assert total_mentions == total and exact_counts[skill] >= 0.002 * total
        assert abs(mentions - exact_counts[skill]) <= 0.0005 * total


@parametrize_jobs("approx_top_skills")
def test_top_skills_within_error_bounds(result, tables_dir):
    exact_counts = dict(
        values(run_reference_sql("skill_frequencies", tables_dir), "skill", "mentions")
    )
    assert_skill_heavy_hitters(values(result), exact_counts)


def test_top_skills_when_cardinality_exceeds_sketch_capacity(spark, data):
    skill_lists = [
        [f"rare {row} {slot}" for slot in range(40)] + [f"common {row % 7}", "sql"]
        for row in range(3000)
    ]
    for start in range(3):
        data.add(
            "posting_archive",
            [posting(skills=",".join(skills)) for skills in skill_lists[start::3]],
        )
    estimates = values(approximate.approx_top_skills(spark, data.path))
    assert_skill_heavy_hitters(
        estimates, Counter(skill for skills in skill_lists for skill in skills)
    )
