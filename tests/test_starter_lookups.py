"""Default lookups, used when a data folder does not provide its own."""

from joblens.places import english_names
from joblens.plans.charts import top_locations
from joblens.plans.defaults import default_keyword_coverage, name_foreign_places
from joblens.plans.listings import classify_specialty, label_with_default_lookups
from joblens.starter_lookups import build_keyword_rules
from joblens.streaming.market import stream_live_dashboard
from tests.plain_readers import match_label
from tests.samples import posting
from tests.support import assert_same_rows, run_reference_sql, values

CASES = [
    ("Lead Full Stack Developer (UI/UX)", None, "Full Stack"),
    ("Backend Developer", "Docker", "DevOps / SRE"),
    ("Software Engineer, Design Systems", None, "UX / UI"),
    ("QA", None, "QA / Testing"),
    ("Программист 1С", None, "ERP / 1C / SAP"),
    ("Front–end Developer", None, "Frontend"),
    ("Senior Python", None, "Software Engineer"),
    ("Java-инженер", None, "Software Engineer"),
    ("Developer", "Spring, Java", "Backend"),
    ("Release Engineer", "Python", "DevOps / SRE"),
    ("Senior Analytics Manager", None, "Data Analyst / BI"),
    ("Специалист по вёрстке", None, "Frontend"),
    ("Специалист по верстке", None, "Frontend"),
    ("Cook", "career growth, cloud kitchen", "Other"),
    ("Front Desk Manager", None, "Other"),
    ("Автомобильный механик", None, "Other"),
    ("Community Manager", None, "Other"),
    (None, None, "Other"),
]


def test_classifies_typical_titles(spark, data):
    data.add(
        "card_listings",
        [{"title": title, "skills": skills} for title, skills, _ in CASES],
    )
    labels = [
        label
        for _, label in values(
            classify_specialty(spark, data.path), "row_id", "specialty"
        )
    ]
    assert labels == [label for _, _, label in CASES]


def test_no_keyword_is_unreachable_or_shadowed_by_earlier_specialty():
    rules = build_keyword_rules()
    assert [match_label(rules, rule["pattern"]) for rule in rules] == [
        rule["label"] for rule in rules
    ]


def test_translates_locations_without_stored_lookups(spark, data):
    translations = {
        "г. Москва": "Moscow",
        "Екатеринбург,": "Yekaterinburg",
        "Нижегородская область": "Nizhny Novgorod Oblast",
        "Липецкая область": "Lipetsk Oblast",
        "Тверская область": "Tver Oblast",
        "Пермский край": "Perm Krai",
        "Приморский край": "Primorsky Krai",
        "Республика Карелия": "Karelia",
        # Fictional locations, which can only be handled by transliteration.
        "Город Щучьевск": "Shchuchevsk",
        "Жёлтинская область": "Zhyoltinsk Oblast",
        "USA, CA": "USA",
        "Remote - US": "Remote (USA)",
        "Unknown": "Unknown",
    }
    data.add(
        "remote_listings",
        [{"title": "Docker", "location": location} for location in translations],
    ).complete()
    labelled_df = label_with_default_lookups(spark, data.path).filter(
        "specialty = 'DevOps / SRE'"
    )
    assert dict(values(labelled_df, "location", "loc_en")) == translations


def test_region_name_does_not_imply_city_of_same_name():
    assert {"г. Приморский", "Город Амур"}.isdisjoint(
        english_names()
    ) and "Город Тверь" in english_names()


def test_normalizes_foreign_location_spellings(spark, data):
    aliases = {
        "Remote (USA)": [
            "Remote - US",
            "Remote, USA",
            "remote (United\xa0 States)",
            "REMOTE u.s.",
        ],
        "Remote": ["Remote", "remote; Remote -"],
        "Remote (Europe)": ["Remote - Europe (CET hours)"],
        "Remoteness": ["Remoteness"],
        "Sao Paulo": ["São Paulo, Brazil", "Sao Paulo SP", "SAO PAULO"],
        "OSLO": ["Oslo", "OSLO"],
        "Austin or Dallas or Remote": ["Austin, TX; Dallas TX OR remote; Austin"],
        "Portland": ["Portland, OR", "Portland OR"],
        "Unknown": ["Unknown", ", Texas", "(;)"],
    }
    spellings = [spelling for group in aliases.values() for spelling in group]
    data.add(
        "posting_archive",
        [posting(location=location) for location in [*spellings, "Remote, Москва"]],
    ).complete()
    expected = sorted(
        (spelling, 1, name, len(group))
        for name, group in aliases.items()
        for spelling in group
    )
    assert values(name_foreign_places(spark, data.path)) == expected
    assert values(run_reference_sql("name_foreign_places", data.path)) == expected


def test_dashboard_groups_location_spellings_without_stored_lookup(spark, data):
    locations = ["Remote - US", "Remote - USA", "Remote, USA", "г. Москва", "Москва,"]
    data.add("posting_archive", [posting(location=location) for location in locations])
    assert values(top_locations(spark, data.path)) == [
        ("Moscow", 2, 2),
        ("Remote (USA)", 1, 3),
    ]
    dashboard_df = stream_live_dashboard(spark, data.path).filter(
        "section = 'top_locations'"
    )
    assert values(dashboard_df, "item", "total") == [("Moscow", 2), ("Remote (USA)", 3)]


def test_default_keyword_coverage(spark, data):
    labelled = [("Backend Developer", "Backend")] * 2 + [
        ("Developer", "Backend"),
        ("Baker", "Backend"),
    ]
    labelled += [
        ("Django tester", "Mobile"),
        ("Backend", "Mobile"),
        ("Backend", "Pastry"),
        ("Backend", None),
    ]
    data.add(
        "posting_archive",
        [posting(title=title, specialty=label) for title, label in labelled],
    ).complete()
    coverage_df = default_keyword_coverage(spark, data.path)
    assert values(coverage_df) == [
        ("Backend", 4, 2, 0.75, 0.5, 2 / 3, "Software Engineer"),
        ("Mobile", 2, 0, 1, 0, None, "Backend"),
    ]
    assert_same_rows(
        coverage_df, run_reference_sql("default_keyword_coverage", data.path)
    )
