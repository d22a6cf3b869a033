"""Test jobs against small synthetic inputs with hand-calculated results, mostly covering boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from joblens.catalog import JOBS
from tests.samples import detail_page, list_page, listing, payload, posting
from tests.support import RULES, DataFolder, assert_same_rows, records, utc

EXAMPLES: dict[str, tuple[dict, list[str], list[tuple]]] = {}
MONDAY = utc(2025, 3, 3)


def register_example(
    job_name: str, tables: dict, columns: str, *expected_rows: tuple
) -> None:
    EXAMPLES[job_name] = tables, columns.split(), list(expected_rows)


def make_archive_tables(*postings: dict) -> dict:
    location_names = [
        {"location": spelling, "loc_en": "Moscow"} for spelling in ("Москва", "Москва,")
    ]
    return {"posting_archive": postings, "location_names": location_names}


def postings_with_salaries(*salaries: float, **fields) -> list[dict]:
    return [posting(salary_mid=float(salary), **fields) for salary in salaries]


def after_monday(**offset: float):
    return MONDAY + timedelta(**offset)


# Each merge filter drops one listing. The five salaries give an outlier cutoff of 3000 + 0.98 × 5000.
FUNNEL_TABLES = {
    "card_listings": [
        listing("short", link="http://a.bcd"),
        listing("title", title=" Devs "),
        listing("unpaid", salary="1000, по договорённости"),
        listing("baker", title="Baker"),
        listing("rich", salary="8 000"),
        listing("year", salary="2030"),
        listing("kept", salary="3000", link="http://a.bcde"),
        listing("same url", salary="3000", link="http://a.bcde"),
        listing("kept", salary="3000"),
        listing("backend", title="Backend", salary="3000"),
    ]
}
register_example(
    "validate_listings",
    FUNNEL_TABLES,
    "row_id verdict",
    (1, "bad_url"),
    (2, "short_title"),
    (3, "no_salary"),
    *((row_id, "ok") for row_id in range(4, 11)),
)
register_example(
    "merge_funnel",
    FUNNEL_TABLES,
    "source stage_no rows_in rows_out",
    *(
        (source, stage, 11 - stage, 10 - stage)
        for source in ("card", "all")
        for stage in range(1, 9)
    ),
    *(
        (source, stage, 0, 0)
        for source in ("feed", "remote", "registry", "board", "anchor")
        for stage in range(1, 9)
    ),
)
register_example(
    "salary_outliers", FUNNEL_TABLES, "row_id salary_mid cutoff", (5, 8000.0, 7900.0)
)
register_example(
    "duplicate_lineage",
    FUNNEL_TABLES,
    "row_id reason kept_row_id",
    (8, "url", 7),
    (9, "title_company", 7),
)
register_example(
    "best_paid_specialties",
    FUNNEL_TABLES,
    "specialty place postings median_salary",
    ("Backend", 1, 1, 3000.0),
    ("Software", 2, 1, 3000.0),
)

SALARY_TEXT_TABLES = {
    "board_listings": [
        listing("bounds", salary_min=10, salary_max=30, salary_text="$5000 per hour")
    ],
    "card_listings": [
        listing("", salary=text)
        for text in (
            "100–200 ТЫС. ₽",
            "$100/hour",
            "1000 EUR, 8 часов",
            "5000 ₸",
            "1000 руб ($ тысяч)",
            "2025",
            None,
        )
    ],
}
register_example(
    "estimate_salaries",
    SALARY_TEXT_TABLES,
    "row_id salary_mid basis",
    (1, 20.0, "bounds"),
    (2, 150.0, "text"),
    (3, 100.0, "text"),
    (4, 1000.0, "text"),
    (5, 5000.0, "text"),
    (6, 1000.0, "text"),
    (7, None, "none"),
    (8, None, "none"),
)
register_example(
    "monthly_rouble_pay",
    SALARY_TEXT_TABLES,
    "row_id stated currency period monthly_rub",
    (1, 20.0, "RUB", "month", 20.0),
    (2, 150.0, "RUB", "month", 150_000.0),
    (3, 100.0, "USD", "hour", 1_530_000.0),
    (4, 1000.0, "EUR", "month", 100_000.0),
    (5, 5000.0, "KZT", "month", 1000.0),
    (6, 1000.0, "RUB", "month", 1000.0),
)
register_example(
    "salary_text_disagreements",
    {
        "board_listings": [
            listing("", salary_min=10_000, salary_text=text)
            for text in ("11000", "11001", "5000", "")
        ]
    },
    "from_text ratio",
    (11_001.0, 1.1001),
    (5000.0, 0.5),
)

OVERLAP_TABLES = {
    "feed_listings": [
        dict(title=text, company="Acme")
        for text in ("Ab", " Ab ", "ab", " ", "Not specified", None)
    ],
    "card_listings": [{"title": "Ab", "company": "Acme "}],
}
register_example(
    "source_overlap",
    OVERLAP_TABLES,
    "vacancies shared shared_share",
    (2, 1, 0.5),
    (1, 1, 1.0),
    *[(2, 0, 0.0)] * 4,
    *[(1, 0, 0.0)] * 4,
    *[(0, 0, None)] * 20,
)
register_example(
    "source_quality_profile",
    {"feed_listings": OVERLAP_TABLES["feed_listings"]},
    "field nulls blanks placeholders filled distinct_filled longest",
    ("title", 1, 1, 1, 3, 2, 2),
    ("company", 0, 0, 0, 6, 1, 4),
    ("salary_text", 0, 0, 6, 0, 0, None),
    *(
        (field, 6, 0, 0, 0, 0, None)
        for field in (
            "location",
            "skills",
            "requirements_text",
            "published_text",
            "url",
        )
    ),
)

TITLES = [
    "Backend developer",
    "Back-end backend",
    "Docker developer",
    "Developer chef",
    "Chef chef IT",
]
AUDIT_TABLES = {
    "feed_listings": [
        {"title": title} for title in [*TITLES, "Chef IT", "Chef IT", "Cook", "Cook"]
    ]
}
register_example(
    "rule_hit_audit",
    AUDIT_TABLES,
    "pattern matched winning decisive",
    ("docker", 1, 1, 1),
    ("backend", 2, 2, 1),
    ("back-end", 1, 1, 0),
    ("developer", 3, 1, 1),
    ("ci/cd", 0, 0, 0),
    (" qa ", 0, 0, 0),
    ("программист", 0, 0, 0),
)
register_example(
    "specialty_conflicts",
    AUDIT_TABLES,
    "winner loser listings loser_share",
    ("Backend", "Software", 1, 1 / 3),
    ("DevOps", "Software", 1, 1 / 3),
)
register_example(
    "unclassified_title_words",
    AUDIT_TABLES,
    "word unclassified listings unclassified_share",
    ("chef", 3, 4, 0.75),
)
register_example(
    "suggest_specialty_rules",
    make_archive_tables(
        *[posting(skills="eighty, seventy, nine, docker")] * 7,
        posting(skills="eighty, nine, docker"),
        posting(skills="nine, docker"),
        posting(skills="docker"),
        *[posting(skills="eighty, seventy", specialty="QA")] * 2,
        posting(skills="seventy", specialty="QA"),
        posting(skills="eighty, nine", specialty=None),
    ),
    "skill specialty postings agreeing confidence",
    ("eighty", "Backend", 10, 8, 0.8),
)
register_example(
    "reclassify_archive",
    make_archive_tables(
        posting(title="Backend"),
        *[posting(skills="Docker")] * 3,
        posting(title="Baker", specialty="nan"),
    ),
    "old_specialty new_specialty postings share_of_old",
    ("Backend", "Backend", 1, 0.25),
    ("Backend", "DevOps", 3, 0.75),
    ("Unknown", "Other", 1, 1.0),
)

CRAWL_TABLES = {
    "payloads": [
        *[list_page(7, 3, 7, search_term="go", payload_id=100)] * 2,
        list_page(
            3, 9, search_term="Go", payload_id=50, fetched_at=after_monday(days=2)
        ),
        list_page(4, search_term="go", status=503),
        detail_page(7, fetched_at=after_monday(seconds=3600)),
        detail_page(3, fetched_at=after_monday(seconds=3600.5)),
        payload("board", "", fetched_at=None),
    ]
}
register_example(
    "extract_posting_ids",
    CRAWL_TABLES,
    "payload_id vacancy_id id_no",
    (100, "7", 1),
    (100, "3", 2),
    (50, "3", 1),
    (50, "9", 2),
)
register_example(
    "search_term_yield",
    CRAWL_TABLES,
    "search_term pages sightings vacancies found_first found_only",
    ("go", 1, 2, 2, 1, 1),
    ("Go", 1, 2, 2, 2, 1),
)
register_example(
    "crawl_health",
    CRAWL_TABLES,
    "responses repeats failed empty_bodies usable_share first_fetch last_fetch",
    (6, 1, 1, 1, 4 / 6, MONDAY, after_monday(days=2)),
)
register_example(
    "daily_open_vacancies",
    CRAWL_TABLES,
    "day opened closed open_vacancies",
    (date(2025, 3, 3), 2, 1, 2),
    (date(2025, 3, 4), 0, 0, 1),
    (date(2025, 3, 5), 1, 2, 2),
)
register_example(
    "stream_detail_fetch_lag",
    CRAWL_TABLES,
    "vacancy_id lag_seconds state",
    ("7", 3600.0, "prompt"),
    ("3", 3600.5, "slow"),
    ("9", None, "missing"),
)
SCRAPES = [
    ("a", MONDAY),
    (" a/", MONDAY),
    ("a", after_monday(days=-1)),
    ("a", None),
    ("a//", None),
    (" ", MONDAY),
]
register_example(
    "stream_latest_board",
    {
        "board_batches": [
            {"batch_id": 1, "link": link, "scraped_at": scraped_at}
            for link, scraped_at in SCRAPES
        ]
    },
    "link_key row_id scrapes",
    ("a", 2, 4),
    ("a/", 5, 1),
)

# Backend salaries are 10, 20, 20, 40 and 60 in Moscow and 100 elsewhere; QA salaries are 0 and 50 outside Moscow.
MARKET_TABLES = make_archive_tables(
    *postings_with_salaries(
        10, 20, location="Москва", title="Junior or Senior", skills="sql, SQL, java"
    ),
    *postings_with_salaries(
        20, 40, 60, location="Москва,", title="Seniority", skills="java"
    ),
    *postings_with_salaries(100, title=None),
    *postings_with_salaries(
        0, 50, specialty="QA", title="Стажёр", skills="bash", salary_text="50 USD"
    ),
)
register_example(
    "summary_metrics",
    MARKET_TABLES,
    "postings median_salary specialties locations",
    (8, 30.0, 2, 2),
)
register_example(
    "top_locations",
    MARKET_TABLES,
    "loc_en place postings",
    ("Moscow", 1, 5),
    ("Town", 2, 3),
)
register_example(
    "top_skills",
    MARKET_TABLES,
    "skill place mentions",
    ("java", 1, 5),
    ("sql", 2, 4),
    ("bash", 3, 2),
)
register_example(
    "top_location_medians",
    MARKET_TABLES,
    "loc_en median",
    ("Moscow", 20.0),
    ("Town", 50.0),
)
register_example(
    "salary_box_by_location",
    MARKET_TABLES,
    "loc_en min q1 median q3 max",
    ("Moscow", 10.0, 20.0, 20.0, 40.0, 60.0),
    ("Town", 0.0, 25.0, 50.0, 75.0, 100.0),
)
register_example(
    "salary_box_by_specialty",
    MARKET_TABLES,
    "specialty q1 q3",
    ("Backend", 20.0, 55.0),
    ("QA", 12.5, 37.5),
)
register_example(
    "filter_choices",
    MARKET_TABLES,
    "specialty choice_no salary_lo salary_hi",
    ("Backend", 1, 0.0, 100.0),
    ("QA", 2, 0.0, 100.0),
)
register_example(
    "salary_by_group",
    MARKET_TABLES,
    "specialty loc_en postings median_salary",
    ("Backend", "Moscow", 5, 20.0),
    ("Backend", "Town", 1, 100.0),
    ("QA", "Town", 2, 25.0),
    ("Backend", "*", 6, 30.0),
    ("QA", "*", 2, 25.0),
    ("*", "Moscow", 5, 20.0),
    ("*", "Town", 3, 50.0),
    ("*", "*", 8, 30.0),
)
register_example(
    "salary_rank_in_market",
    MARKET_TABLES,
    "posting_id peers pay_rank",
    (1, 5, 0.2),
    (2, 5, 0.6),
    (3, 5, 0.6),
    (4, 5, 0.8),
    (5, 5, 1.0),
    (6, 1, 1.0),
    (7, 2, 0.5),
    (8, 2, 1.0),
)
register_example(
    "location_specialization",
    MARKET_TABLES,
    "loc_en specialty concentration pay_index",
    ("Moscow", "Backend", 8 / 6, 20 / 30),
)
register_example(
    "seniority_pay_ladder",
    MARKET_TABLES,
    "specialty level postings q1 median_salary to_specialty_median",
    ("Backend", "senior", 2, 12.5, 15.0, 0.5),
    ("Backend", "unmarked", 4, 35.0, 50.0, 50 / 30),
    ("QA", "trainee", 2, 12.5, 25.0, 1.0),
)
register_example(
    "salary_currency_mix",
    MARKET_TABLES,
    "currency source_share median_salary",
    ("USD", 0.25, 25.0),
    ("unmarked", 0.75, 30.0),
)
register_example(
    "skill_frequencies",
    MARKET_TABLES,
    "skill mentions postings",
    ("java", 5, 5),
    ("sql", 4, 2),
    ("bash", 2, 2),
)
register_example(
    "top_skills_by_specialty",
    MARKET_TABLES,
    "specialty skill place posting_share",
    ("Backend", "java", 1, 5 / 6),
    ("Backend", "sql", 2, 2 / 6),
    ("QA", "bash", 1, 1.0),
)
register_example(
    "salary_histogram",
    make_archive_tables(*postings_with_salaries(-1, 24_999.5, 25_000, 10**9)),
    "band_from postings cumulative_share",
    (0, 2, 0.5),
    (25_000, 1, 0.75),
    *((band * 25_000, 0, 0.75) for band in range(2, 20)),
    (500_000, 1, 1.0),
)

# Thirteen specialties tie across the top-12 cutoff. Ties are broken alphabetically, so the last two are excluded.
TIE_BREAK_TABLES = make_archive_tables(
    *(posting(specialty=name) for name in "zzmlkjihgfedcba")
)
register_example(
    "top_specialties",
    TIE_BREAK_TABLES,
    "specialty place",
    *((name, rank) for rank, name in enumerate("zabcdefghijk", 1)),
)
register_example(
    "stream_live_dashboard",
    TIE_BREAK_TABLES,
    "item total",
    ("Town", 15),
    ("z", 2),
    *((name, 1) for name in "abcdefghijk"),
)

STACK_TABLES = make_archive_tables(
    *postings_with_salaries(10, 20, 30, 40, skills="aaa, bbb, ccc, ddd"),
    *postings_with_salaries(50, skills="ccc, bbb, AAA"),
    *postings_with_salaries(*[60] * 4, skills="aaa, bbb"),
    *postings_with_salaries(60, skills="aaa"),
    *postings_with_salaries(*[5] * 5),
)
register_example(
    "skill_salary_premium",
    STACK_TABLES,
    "skill postings median_salary premium",
    ("aaa", 10, 55.0, 55 / 30),
)

EMPLOYER_TABLES = make_archive_tables(
    posting(
        company="ООО «Acme»",
        url="a",
        salary_mid=30.0,
        collected_at=after_monday(days=2),
        specialty="QA",
    ),
    posting(
        company="Acme",
        url="a",
        salary_mid=10.0,
        title=" DEVELOPER",
        specialty="QA",
        location="Москва",
    ),
    posting(company="Acme", url="b", salary_mid=40.0, location="Москва,"),
    posting(company="ACME Inc.", url=None, salary_mid=20.0, collected_at=None),
    posting(company="Once", url="c", salary_mid=1.0),
    posting(company="Once", url="c", salary_mid=2.0, collected_at=after_monday(days=1)),
    posting(company="Unknown LLC"),
)
register_example(
    "employer_aliases",
    EMPLOYER_TABLES,
    "company employer postings spellings main_spelling",
    ("ООО «Acme»", "acme", 1, 3, "Acme"),
    ("Acme", "acme", 2, 3, "Acme"),
    ("ACME Inc.", "acme", 1, 3, "Acme"),
    ("Once", "once", 2, 1, "Once"),
)
register_example(
    "employer_profiles",
    EMPLOYER_TABLES,
    "employer postings market_share vacancies locations top_specialty median_salary last_seen",
    ("acme", 4, 4 / 6, 2, 2, "Backend", 25.0, after_monday(days=2)),
    ("once", 2, 2 / 6, 1, 1, "Backend", 1.5, after_monday(days=1)),
)
register_example(
    "reposted_vacancies",
    EMPLOYER_TABLES,
    "employer title_key urls postings first_salary last_salary raises",
    ("acme", "developer", 2, 3, 10.0, 30.0, 1),
)
register_example(
    "compact_archive",
    make_archive_tables(
        posting(url="a", collected_at=after_monday(days=1)),
        posting(url="a"),
        posting(url="b", collected_at=None),
        posting(url="c", title=None),
        posting(url="d", title=None),
        posting(url=None, title="No url"),
    ),
    "posting_id copies",
    (1, 2),
    (5, 1),
)
register_example(
    "near_duplicate_titles",
    make_archive_tables(
        *(
            posting(title=title)
            for title in ("a b c d", "A, b c d", "a b c d e", "a b c", "!", "?")
        )
    ),
    "title_a title_b similarity",
    ("A, b c d", "a b c d", 1.0),
    ("A, b c d", "a b c d e", 0.8),
    ("a b c d", "a b c d e", 0.8),
)

register_example(
    "skill_trends",
    make_archive_tables(
        posting(collected_at=after_monday(days=89, hours=23)),
        *[posting(skills="rising, nine")] * 9,
        posting(skills="rising", collected_at=after_monday(seconds=-1)),
        *[posting(skills="gone", collected_at=after_monday(days=-5))] * 10,
        posting(skills="nine", collected_at=None),
    ),
    "skill recent_postings earlier_postings recent_share growth",
    ("rising", 9, 1, 0.9, 9.9),
    ("gone", 0, 10, 0.0, 0.0),
)
register_example(
    "monthly_specialty_trend",
    make_archive_tables(
        *postings_with_salaries(10, published_at=date(2025, 1, 31)),
        *postings_with_salaries(20, 40, collected_at=utc(2025, 3, 31, 23)),
        *postings_with_salaries(45, collected_at=utc(2025, 4, 1)),
    ),
    "month postings month_share median_salary salary_growth",
    (date(2025, 1, 1), 1, 1.0, 10.0, None),
    (date(2025, 2, 1), 0, None, None, None),
    (date(2025, 3, 1), 2, 1.0, 30.0, None),
    (date(2025, 4, 1), 1, 1.0, 45.0, 1.5),
)
register_example(
    "stream_weekly_demand",
    make_archive_tables(
        *postings_with_salaries(10, 30),
        *postings_with_salaries(5, collected_at=after_monday(seconds=-1)),
        *postings_with_salaries(7, collected_at=None),
    ),
    "week_start postings mean_salary min_salary max_salary",
    (date(2025, 3, 3), 2, 20.0, 10.0, 30.0),
    (date(2025, 2, 24), 1, 5.0, 5.0, 5.0),
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently to save time, and return their futures keyed by job name."""
    root = tmp_path_factory.mktemp("examples")
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]

    def run_example(job_name: str) -> list[dict]:
        folder = DataFolder(root / job_name)
        for table, rows in {**EXAMPLES[job_name][0], "specialty_rules": RULES}.items():
            folder.add(table, rows)
        return records(JOBS[job_name](spark, folder.complete().path))

    with ThreadPoolExecutor(6) as executor:
        return {
            job_name: executor.submit(run_example, job_name)
            for job_name in selected_jobs
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    _, columns, expected = EXAMPLES[name]
    actual = [
        {column: row[column] for column in columns} for row in outcomes[name].result()
    ]
    assert_same_rows(actual, [dict(zip(columns, row)) for row in expected])
