"""Tests for extraction from raw payloads. The malformed response bodies are synthetic."""

import logging
from collections import Counter, defaultdict

import pytest

from joblens.functions.text import PLACEHOLDERS
from joblens.plans import crawl, ingest
from joblens.sources.tables import read_table
from tests import plain_readers
from tests.samples import board_link, detail_page, list_page, payload
from tests.support import (
    RULES,
    assert_same_rows,
    parametrize_jobs,
    records,
    read_stored_table,
    utc,
    values,
)

LIST_JOBS = {
    "feed": ingest.ingest_feed_rss,
    "remote": ingest.ingest_remote_json,
    "registry": ingest.ingest_registry_json,
    "card": ingest.ingest_card_pages,
    "anchor": ingest.ingest_anchor_pages,
}
NOT_SPECIFIED = "Not specified"


@pytest.mark.parametrize(
    "source, job", [(source, job.__name__) for source, job in LIST_JOBS.items()]
)
def test_list_source_matches_reference_parser(result, tables_dir, source):
    assert_same_rows(result, plain_readers.build_list_source_table(tables_dir, source))


@parametrize_jobs("extraction_health")
def test_extraction_health_matches_reference_parsers(result, tables_dir):
    pages = defaultdict(list)
    for source, parse in plain_readers.LIST_READERS.items():
        for raw_page in plain_readers.read_valid_payloads(tables_dir, source):
            pages[source, raw_page["batch_id"]].append(
                list(filter(None, parse(raw_page["body"])))
            )
    assert values(result, "source", "batch_id") == sorted(pages)
    for row in records(result):
        batch = pages[row["source"], row["batch_id"]]
        titled = [
            (item["title"] or "").strip().lower() not in ("", *PLACEHOLDERS)
            for page in batch
            for item in page
        ]
        assert (row["pages"], row["listings"]) == (len(batch), len(titled))
        assert row["unreadable_pages"] + row["pages_without_listings"] == batch.count(
            []
        )
        assert row["title_share"] == (sum(titled) / len(titled) if titled else None)


def test_extraction_health_detects_markup_changes_per_batch(spark, data):
    card = '<div class="vacancy-card"><div class="{}">90 000</div></div>'
    bodies = {
        1: card.format("basic-salary"),
        2: card.format("renamed"),
        3: "<p>Are you a robot?",
    }
    data.add(
        "payloads",
        [payload("card", body, batch_id=batch_id) for batch_id, body in bodies.items()],
    )
    health = values(
        crawl.extraction_health(spark, data.path),
        "batch_id",
        "pages_without_listings",
        "pay_share",
    )
    assert health == [(1, 0, 1), (2, 0, 0), (3, 1, None)]


@parametrize_jobs("extract_detail_pages")
def test_detail_pages_match_reference_parser(result, tables_dir):
    assert_same_rows(result, plain_readers.parse_detail_pages(tables_dir))


@parametrize_jobs("detail_page_health")
def test_detail_page_health_matches_reference_parser(result, tables_dir):
    selectors = {
        "title": ("h1.vacancy-card__title", ".vacancy-card__title"),
        "company": ("[legalName]", ".vacancy-company-stats__name"),
        "region": (".vacancy-requirements__city", ".vacancy-card__location"),
        "description": ("[description]", ".vacancy-card__description"),
    }
    extracted_ids = {
        row["payload_id"] for row in plain_readers.parse_detail_pages(tables_dir)
    }

    def get_metric_names(page: dict) -> list[str]:
        if page["status"] != 200 or not page["body"]:
            return ["empty" if page["status"] == 200 else "failed"]
        root = plain_readers.HtmlTree(page["body"]).root
        hits = {
            name: [plain_readers.select(root, css) for css in pair]
            for name, pair in selectors.items()
        }
        if not any(map(plain_readers.text, sum(hits["title"], [])[:1])):
            return ["untitled"]
        fields = [
            f"{name}_{'fallbacks' if alt else 'missing'}"
            for name, (primary, alt) in hits.items()
            if not primary
        ]
        return [
            "listings" if page["payload_id"] in extracted_ids else "other_trade",
            *fields,
        ]

    payloads_by_id = {
        row["payload_id"]: row
        for row in records(read_stored_table(tables_dir, "payloads"))
    }
    pages = [
        row
        for row in payloads_by_id.values()
        if (row["source"], row["kind"]) == ("board", "detail")
    ]
    expected = Counter(
        (page["batch_id"], name)
        for page in pages
        for name in ["pages", *get_metric_names(page)]
    )
    counts = {
        (row["batch_id"], name): row[name]
        for row in records(result)
        for name in result.column_names[1:]
    }
    assert Counter(counts) == expected


def test_each_detail_page_is_counted_once(spark, data, out_dir):
    fallback_html = '<h2 class="vacancy-card__title">Developer</h2><i class="vacancy-card__location">Town</i>'
    pages = [
        detail_page(1),
        {**detail_page(2), "body": fallback_html},
        detail_page(3, "Baker"),
        detail_page(4, " "),
    ]
    pages += [
        {**detail_page(5), "body": None},
        detail_page(6, status=503),
        detail_page(7, status=None),
        list_page(1),
    ]
    payloads = [
        {**page, "payload_id": payload_id} for payload_id, page in enumerate(pages, 1)
    ]
    data.add("specialty_rules", RULES).add("payloads", payloads * 2)
    (health,) = records(crawl.detail_page_health(spark, data.path, out_dir))
    assert {name: count for name, count in health.items() if count} == {
        **dict(
            batch_id=1,
            pages=7,
            failed=2,
            empty=1,
            untitled=1,
            other_trade=1,
            listings=2,
        ),
        **dict(
            title_fallbacks=1,
            region_fallbacks=1,
            company_missing=3,
            region_missing=2,
            description_missing=3,
        ),
    }
    skipped = values(
        read_table(spark, out_dir, "board_skipped"), "payload_id", "problem"
    )
    assert skipped == [
        (3, "other_trade"),
        (4, "untitled"),
        (5, "empty"),
        (6, "failed"),
        (7, "failed"),
    ]


def rss(*items: str) -> str:
    items_xml = "".join(f"<item>{item}</item>" for item in items)
    return f"<rss><channel><title>Jobs: all</title><link>home</link>{items_xml}</channel></rss>"


def test_feed_parses_items_and_records_skipped_payloads(spark, data, out_dir, caplog):
    valid_feed = rss(
        "<title><![CDATA[A & B]]>: Engineer: Data\xa0</title><title>second</title><link> one </link>",
        "<title>No colon &amp; more</title>",
        "<title>Later: copy</title><link>one</link>",
    )
    stub = rss("<link>lost</link>")
    bodies = [valid_feed, valid_feed, stub[:-3], stub + "<junk", None]
    rows = [
        payload("feed", body, payload_id=payload_id)
        for payload_id, body in zip([1, 1, 2, 3, 4], bodies)
    ]
    data.add(
        "payloads",
        [
            *rows,
            payload("feed", stub, payload_id=5, status=503),
            payload("feed", stub, payload_id=6, status=None),
        ],
    )

    with caplog.at_level(logging.WARNING):
        ingest.ingest_feed_rss(spark, data.path, out_dir)
    assert values(
        read_table(spark, out_dir, "feed_listings"),
        "link",
        "company",
        "title",
        "item_no",
    ) == [
        ("", NOT_SPECIFIED, "No colon & more", 2),
        ("one", "A & B", "Engineer: Data", 1),
    ]
    skipped = values(
        read_table(spark, out_dir, "feed_skipped"), "payload_id", "problem"
    )
    assert skipped == [
        (2, "unreadable"),
        (3, "unreadable"),
        (4, "empty"),
        (5, "failed"),
        (6, "failed"),
    ]
    assert "Skipped 5 inputs" in caplog.text


def test_remote_distinguishes_missing_keys_from_nulls(spark, data):
    jobs = [
        {"position": "First, so a notice", "url": "notice"},
        {},
        {
            "company": None,
            "location": None,
            "salary_min": None,
            "salary_max": "12.9",
            "tags": None,
            "url": None,
        },
        {"position": None, "url": "untitled"},
        '{"url": "text, not an object"}',
        None,
        [{"url": "nested"}],
        {
            "position": " Dev ",
            "salary_min": -7.9,
            "salary_max": True,
            "tags": ["a", None, ""],
            "url": "untitled",
        },
    ]
    invalid_bodies = [
        '[0, {"url": "x"}] trailing',
        "[0, {'url': 'x'}]",
        '{"url": "x"}',
        '[0, {"url": "x"}',
    ]
    data.add("payloads", [payload("remote", body) for body in [jobs, *invalid_bodies]])
    columns = [
        "item_no",
        "link",
        "company",
        "title",
        "location",
        "salary_min",
        "salary_max",
        "skills",
    ]
    assert values(ingest.ingest_remote_json(spark, data.path), *columns) == [
        (1, "", NOT_SPECIFIED, NOT_SPECIFIED, "Remote", 0, 0, ""),
        (2, None, None, NOT_SPECIFIED, None, None, 12, ""),
        (7, "untitled", NOT_SPECIFIED, " Dev ", "Remote", -7, None, "a, "),
    ]


def test_registry_filters_unrelated_jobs_before_deduplicating_by_link(spark, data):
    vacancies = [
        {"vacancy": {"job-name": "Baker", "vac_url": "shared"}},
        {"vacancy": None},
        {
            "vacancy": {
                "job-name": "Программист",
                "company": None,
                "region": {"name": None},
                "vac_url": "shared",
            }
        },
        {
            "vacancy": {
                "job-name": None,
                "requirement": {"qualification": "Docker"},
                "salary_min": "many",
            }
        },
    ]
    bodies = [{"results": {"vacancies": vacancies}}, {"results": {}}, vacancies]
    data.add("specialty_rules", RULES).add(
        "payloads", [payload("registry", body) for body in bodies]
    )
    assert values(
        ingest.ingest_registry_json(spark, data.path),
        "item_no",
        "link",
        "title",
        "company",
        "region",
        "salary_min",
    ) == [
        (3, "shared", "Программист", NOT_SPECIFIED, None, 0),
        (4, "No link", None, NOT_SPECIFIED, NOT_SPECIFIED, None),
    ]


@pytest.mark.parametrize(
    "source, page",
    [
        (
            "remote",
            '[{"a": 1, "a": 2}, {"url": "first", "position": "Developer", "url": "LINK"}]',
        ),
        (
            "registry",
            '{"results": {"vacancies": [{"vacancy": {"vac_url": 1, "job-name": "QA", "vac_url": "LINK"}}]}}',
        ),
    ],
)
def test_json_allows_duplicate_keys_but_rejects_trailing_content(
    spark, data, source, page
):
    suffixes = [" \n", "}] junk", "]", ', "1"] junk', ", 1", " []"]
    pages = [
        payload(source, page.replace("LINK", str(i)) + suffix)
        for i, suffix in enumerate(suffixes)
    ]
    data.add("specialty_rules", RULES).add("payloads", pages)
    assert values(LIST_JOBS[source](spark, data.path), "link") == [("0",)]


def test_card_parser_ignores_false_matches_and_tolerates_malformed_html(spark, data):
    page = """<script>'<div class="vacancy-card">'</script><!-- <div class="vacancy-card"> --><![odd]>
        <div class="vacancy-cards"><div class="top vacancy-card">
          <div class="vacancy-card__title"><img alt="a > b"><a href="/1"> <b>QA</b> &amp; Dev&nbsp;</a></div></i>
          <div class="basic-salary"></div><time class="basic-date">today</time>
          <div class="vacancy-card__meta"><a>Town</a><a> </a><a>Remote</div>
        </div>
        <div class="vacancy-card"><div class="vacancy-card__skills"><span class="preserve-line">R&D<span cla"""
    data.add("payloads", [payload("card", page)])
    columns = [
        "item_no",
        "link",
        "title",
        "company",
        "salary",
        "pub_date",
        "meta_info",
        "skills",
    ]
    assert values(ingest.ingest_card_pages(spark, data.path), *columns) == [
        (
            1,
            "https://card.example/1",
            "QA & Dev",
            NOT_SPECIFIED,
            "",
            None,
            "Town | Remote",
            "",
        ),
        (
            2,
            "No link",
            NOT_SPECIFIED,
            NOT_SPECIFIED,
            NOT_SPECIFIED,
            NOT_SPECIFIED,
            NOT_SPECIFIED,
            "R&D",
        ),
    ]


def test_anchor_parser_infers_fields_from_last_match_in_nearest_block(spark, data):
    page = f"""<a href="/vakansii/">Outside any block</a>{"<section>" * 3000}
        <div>Outer text<div><a href="/vakansii/1"><img></a><a href="/vakansii/1">QA Lead</a>
          <i>90 000 ₽</i>Town | Acme<!-- до 5 ₽ -->Top<u>Lead</u>90 000</div></div>
        <div><a href="https://a.example/vakansii/2">Dev</a><i>от 5 000</i><button>Откликнуться</button>"""
    data.add("payloads", [payload("anchor", page)])
    assert values(
        ingest.ingest_anchor_pages(spark, data.path),
        "item_no",
        "link",
        "salary",
        "company",
    ) == [
        (1, "https://www.anchor.example/vakansii/1", "90 000 ₽", "Acme"),
        (
            2,
            "https://www.anchor.examplehttps://a.example/vakansii/2",
            "Откликнуться",
            NOT_SPECIFIED,
        ),
    ]


def test_detail_page_fallbacks_and_description_truncation(spark, data):
    def make_page(description: str) -> dict:
        body = f"""<div class="vacancy-card__title"> Team <b>member</b></div>
            <span class="vacancy-company-stats__name">Fallback</span><span itemprop="legalName"></span>
            <meta itemprop="maxValue" content="1"><span itemprop="baseSalary"><meta itemprop="minValue" content="9.9">
            </span><p class="vacancy-card__salary">от<b>5&nbsp;000</b></p><p itemprop="description">{description}"""
        return payload("board", body, kind="detail")

    untitled = payload("board", '<p itemprop="description">docker</p>', kind="detail")
    data.add("specialty_rules", RULES).add(
        "payloads",
        [make_page("я" * 794 + "docker"), make_page("я" * 795 + "docker"), untitled],
    )
    (row,) = records(
        ingest.extract_detail_pages(spark, data.path).drop("payload_id", "link")
    )
    assert row == dict(
        title="Teammember",
        company="",
        salary_min=9,
        salary_max=0,
        region="Russia",
        skills_req="я" * 500,
        salary_text="от 5 000",
    )


@pytest.mark.parametrize(
    "source, rows_left", [("remote", True), ("anchor", True), ("card", False)]
)
def test_empty_crawl_preserves_existing_table_for_some_sources(
    spark, small_dir, data, out_dir, source, rows_left
):
    initial_count = LIST_JOBS[source](spark, small_dir, out_dir).count()
    data.add("payloads", [payload(source, "<html>Are you a robot?</html>")])
    assert LIST_JOBS[source](spark, data.path, out_dir).count() == 0
    assert read_table(spark, out_dir, f"{source}_listings").count() == (
        initial_count if rows_left else 0
    )


def test_stored_links_match_with_up_to_two_trailing_slashes(spark, data):
    links = [
        board_link(1)[:-1],
        f" {board_link(2)}\xa0",
        board_link(3) + "/",
        board_link(4) + "//",
        board_link(5).upper(),
        None,
    ]
    data.add("board_listings", [{"link": link} for link in links]).add(
        "payloads", [list_page(1, 2, 3, 4, 5, "01")]
    )
    assert values(crawl.new_board_links(spark, data.path), "vacancy_id") == [
        ("01",),
        ("4",),
        ("5",),
    ]


def test_gap_over_fourteen_days_ends_vacancy_spell(spark, data):
    fetch_times = [utc(2024, 12, 18, 23), utc(2025, 1, 1), utc(2025, 1, 16), None]
    data.add(
        "payloads", [list_page(7, fetched_at=fetched_at) for fetched_at in fetch_times]
    )
    assert values(
        crawl.vacancy_spells(spark, data.path), "spell_no", "days_listed", "days_seen"
    ) == [(1, 15, 2), (2, 1, 1)]
    daily_counts = values(
        crawl.daily_open_vacancies(spark, data.path), "day", "open_vacancies"
    )
    assert [open_vacancies for _, open_vacancies in daily_counts] == [1] * 15 + [
        0
    ] * 14 + [1]
