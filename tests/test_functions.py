"""Test column expressions against manually computed expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, regexp_replace

from joblens.functions import dates, links, names, numbers, salary, skills, text
from tests.support import utc


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against ``(*inputs, expected)`` cases with the given input types."""

    def assert_cases(expression, input_types: str, cases: list[tuple]) -> None:
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(input_types.split())
        )
        df = spark.createDataFrame([case[:-1] for case in cases], schema)
        results = df.select(expression(*map(col, df.columns))).collect()
        assert [(*case[:-1], row[0]) for case, row in zip(cases, results)] == cases

    return assert_cases


def test_strip_trims_unicode_whitespace(check):
    check(
        text.strip,
        "string",
        [
            ("\xa0\t a b  \n\u3000", "a b"),
            (" ", ""),
            (None, None),
            ("\u200ba", "\u200ba"),
        ],
    )


def test_whitespace_regex_matches_character_list(spark):
    characters = "".join(chr(code) for code in range(1, 0x3100))
    spaces = (
        spark.range(1)
        .select(regexp_replace(lit(characters), f"[^{text.SPACE}]", ""))
        .first()[0]
    )
    assert sorted(spaces) == sorted(text.SPACE_CHARACTERS)


def test_match_text_normalizes_case_dashes_and_separators(check):
    cases = [
        (" Front–End\xa0DEV ", "CI/CD;\n1С|x", "front-end dev ci cd 1с x"),
        (None, "Go", "go"),
        (None, None, ""),
    ]
    check(text.match_text, "string string", cases)


def test_location_placeholders_become_unknown(check):
    cases = [
        (" NaN ", "Unknown"),
        ("none", "Unknown"),
        (None, "Unknown"),
        (" Not specified", "Not specified"),
    ]
    check(text.clean_location, "string", cases)


def test_to_number_accepts_only_finite_decimals(check):
    valid_cases = [
        (" 90000.0 ", 90000.0),
        ("1.2e5", 120000.0),
        ("-.5", -0.5),
        ("+7.", 7.0),
    ]
    invalid_inputs = ["inf", "NaN", "10d", "90 000", "1e999", "0x10", "", ".", None]
    check(
        numbers.to_number,
        "string",
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_to_whole_number_truncates_and_preserves_integer_precision(check):
    cases = [
        ("1999.9", 1999),
        ("-1.9", -1),
        ("9007199254740993", 9007199254740993),
        ("1e30", None),
        ("true", None),
    ]
    check(numbers.to_whole_number, "string", cases)


def test_formats_salary_bounds(check):
    cases = [
        (100000.0, 150000.0, "100000 – 150000"),
        (80000.0, 0.0, "from 80000"),
        (None, 90000.0, "to 90000"),
        (0.0, 0.0, "Not specified"),
        (-5.0, 100.0, "-5 – 100"),
        (1999.9, None, "from 1999"),
        (1e20, None, "from 100000000000000000000"),
    ]
    check(salary.format_bounds, "double double", cases)


def test_midpoint_uses_positive_bounds_in_any_order(check):
    max_long = 2**63 - 1
    cases = [
        (150, 100, 125.0),
        (80, 0, 80.0),
        (-5, 100, 100.0),
        (0, None, None),
        (max_long, max_long, float(max_long)),
    ]
    check(salary.midpoint, "bigint bigint", cases)


SALARY_TEXT_CASES = [
    ("от 100 000 до 150\xa0000 ₽", True, 125000.0),
    ("90 000 in 2024", True, 90000.0),
    ("от 2000 до 3000 $", True, 3000.0),
    ("500 in 2024", True, None),
    ("300-500", False, 400.0),
    ("$120,000", False, 120.0),
    ("100 000 150 000", True, 100000150000.0),
    ("1" + "0" * 24, True, 1e24),
    ("50000, по договорённости", False, 50000.0),
    ("Оклад НЕ  УКАЗАН, бонус 10 000", False, 10000.0),
    ("99 a day", False, None),
    (None, False, None),
]


def test_estimate_from_text(check):
    check(
        salary.estimate_from_text,
        "string",
        [(raw_text, estimate) for raw_text, _, estimate in SALARY_TEXT_CASES],
    )


def test_states_pay_requires_positive_bound_or_valid_salary_text(check):
    bound_cases = [(1, None, "Not specified", True), (-1, 0, None, False)]
    check(
        salary.states_pay,
        "bigint bigint string",
        bound_cases
        + [
            (0, None, raw_text, expected) for raw_text, expected, _ in SALARY_TEXT_CASES
        ],
    )


def test_currency_uses_highest_priority_marker(check):
    check(
        salary.currency,
        "string",
        [("$5 or 400 РУБ", "RUB"), ("5 Usd", "USD"), ("5€", "EUR"), (None, "unmarked")],
    )


def test_repair_url_strips_origin_prefix_only_before_absolute_url(check):
    unchanged = [
        "https://www.anchor.example/vakansii/1",
        "https://anchor.examplehttps://a.example/x y",
    ]
    cases = [
        (" HTTP://WWW.anchor.examplehttps://a.example/x\n", "https://a.example/x"),
        (None, ""),
    ]
    check(links.repair_url, "string", cases + [(url, url) for url in unchanged])


def test_valid_urls(check):
    check(
        links.is_valid_url,
        "string",
        [("http://ab.cd", False), ("http://ab.cde", True), ("HTTP://ab.cde", False)],
    )


def test_link_key_strips_one_trailing_slash(check):
    check(
        links.link_key,
        "string",
        [(" https://a.example/a// ", "https://a.example/a/"), ("/", "")],
    )


def test_vacancy_ids_require_both_slashes_and_preserve_order(check):
    cases = [
        ("/vacancy/7/ /vacancy/03/ /vacancy/7/ /vacancy/9 /Vacancy/1/", ["7", "03"]),
        ("/vacancy/1/vacancy/2/", ["1"]),
    ]
    check(links.vacancy_ids_in, "string", cases)


def test_combined_skills_skip_placeholders(check):
    cases = [
        ("SQL", "Не указано", "SQL"),
        (" a ", "b", "a | b"),
        ("NaN", " ", ""),
        (None, "None", "None"),
    ]
    check(skills.combine_skills, "string string", cases)


def test_skill_tokens(check):
    cases = [
        (
            "Python, Go; CI/CD, Remote, Power\xa0 BI, python",
            ["python", "power bi", "python"],
        ),
        (" SQL\r\nДокер , ,|" + "x" * 39 + "/" + "y" * 40, ["sql", "докер", "x" * 39]),
        (None, []),
    ]
    check(skills.skill_tokens, "string", cases)


def test_employer_ignores_case_quotes_and_legal_form(check):
    cases = [
        ("ООО «Ромашка-2»", "ромашка 2"),
        ("Acme, Inc.", "acme"),
        ("LLC", None),
        ("Not specified", None),
        (None, None),
    ]
    check(names.employer, "string", cases)


def test_seniority_returns_highest_matching_level(check):
    cases = [
        ("Junior/Senior dev", "senior"),
        ("СТАЖЁР", "trainee"),
        ("Leader", "unmarked"),
        (None, "unmarked"),
    ]
    check(names.seniority, "string", cases)


def test_written_day_ignores_utc_offset(check):
    invalid = [
        "2025-02-30",
        "2025-3-1",
        " 2025-03-01",
        "0000-01-01",
        "Not specified",
        None,
    ]
    check(
        dates.written_day,
        "string",
        [("2026-03-01T01:30:00+03:00", date(2026, 3, 1))]
        + [(day, None) for day in invalid],
    )


def test_weeks_start_on_monday_utc(check):
    cases = [
        (utc(2025, 3, 2, 23, 59), date(2025, 2, 24)),
        (utc(2025, 3, 3), date(2025, 3, 3)),
    ]
    check(
        dates.utc_week,
        "timestamp",
        cases + [(utc(1969, 12, 28, 23, 59, 59, 1), date(1969, 12, 22))],
    )
