import re
from fnmatch import fnmatchcase

import pytest
from hypothesis import given, settings, strategies

from joblens.llm import jobs
from joblens.llm.url_filter import ALLOW, BLOCK, UrlFilter, UrlRule
from joblens.llm.wildcards import WildcardAutomaton
from tests.llm.corpus import ascii_lower, with_conflicting_columns
from tests.support import records, read_stored_table, values

# Synthetic test cases: (URL, expected matching rule, expected verdict).
CASES = [
    ("https://WWW.Example.ORG/es/1?x=/en/1", "example.org/es/", BLOCK),
    ("https://example.org/en/1", "example.org/en/1", BLOCK),
    ("https://example.org/EN/1", "org/", ALLOW),
    ("https://notexample.org/es/", "org/", ALLOW),
    ("https://example.org", None, ALLOW),
    ("https://example.org:80/es/", None, ALLOW),
    ("https://example.org?/es/", None, ALLOW),
    ("https://a.net/.org/", None, ALLOW),
    ("https://a.net#.org#/", None, ALLOW),
    ("x://com/de/ü\n://org/", "com/de/", BLOCK),
    ("https://É.casino.com/fr/", "com/fr/", ALLOW),
    ("https://my-casino.com/en/", None, BLOCK),
    ("https://a.net/casino", None, ALLOW),
    ("https://a.net/setup.exe#top", None, BLOCK),
    ("https://a.net/setup.exe.html", None, ALLOW),
    ("https://a.net/" + "deep/" * 20_000 + "wp-admin/", None, BLOCK),
    ("example.org/es/", None, ALLOW),
    ("://", None, ALLOW),
    ("", None, ALLOW),
    (None, None, ALLOW),
]


def compute_expected_verdict(url: str | None) -> dict:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        rule
        for rule in jobs.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return {"host": host, "path": path} | (
        {"rule": best_rule.name, "verdict": best_rule.verdict}
        if best_rule
        else {"rule": None}
    )


def test_verdicts_match_brute_force_on_sample(spark, corpus_dir):
    urls = dict(values(read_stored_table(corpus_dir, "pages"), "page_id", "url"))
    results = records(jobs.url_verdicts(spark, corpus_dir))
    assert len(results) == len(urls)
    for row in results:
        assert row.items() >= compute_expected_verdict(urls[row["page_id"]]).items()
        assert row["rule"] or row["verdict"] == (BLOCK if row["fallback"] else ALLOW)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, *case) for case in CASES] * 2
    pages = with_conflicting_columns(
        spark.createDataFrame(
            rows, "page_id long, url string, wanted string, ruled string"
        )
    )
    url_filter = UrlFilter(jobs.SITE_RULES)
    results = records(url_filter.transform(pages))
    assert len(results) == len(rows)
    for row in results:
        assert row.items() >= compute_expected_verdict(row["url"]).items()
        assert (row["rule"], row["verdict"]) == (row["wanted"], row["ruled"])
    assert values(url_filter.keep_allowed(pages)) == values(
        pages.filter("ruled = 'allow'")
    )
    assert url_filter.transform(pages.filter("page_id = 1")).collect() == []


def test_obfuscated_urls_do_not_bypass_rules(spark):
    obfuscated_urls = [
        "http://user:secret@A.net.:8080/private/x",
        "http://a.net//private/./x",
        "http://a.net/%70rivate%2Fx%23+",
        "http://a.net/../open/deep/../../private/x",
        "http://a.net/private/x/..",
        "http://a.net/private/100%",
        "http://a.net" + "/deep" * 60_000 + "/.." * 60_000 + "/private/x",
    ]
    allowed_urls = [
        "http://a.net@b.net/private/x",
        "http://a.net/private/../open",
        "http://a.net",
    ]
    pages = spark.createDataFrame(
        [(url,) for url in obfuscated_urls + allowed_urls], "url string"
    )
    allowed_df = UrlFilter([UrlRule(BLOCK, "a.net", "/private/")]).keep_allowed(pages)
    assert [url for (url,) in values(allowed_df)] == sorted(allowed_urls)


def test_block_takes_precedence_on_ties_and_default_applies_without_rules(spark):
    pages = spark.createDataFrame([("http://ab.net/",)], "url string")
    tied_filter = UrlFilter([UrlRule(ALLOW, "?b.net"), UrlRule(BLOCK, "A?.net")])
    assert values(tied_filter.transform(pages), "rule", "verdict") == [
        ("A?.net", BLOCK)
    ]
    assert values(
        UrlFilter([], [], default=BLOCK).transform(pages), "rule", "verdict"
    ) == [(None, BLOCK)]
    with pytest.raises(ValueError):
        UrlRule("maybe", "net")


GLOBS = strategies.lists(
    strategies.sampled_from([*"abé**?", "[ab]", "[!a]", "[b-é]"]), max_size=9
).map("".join)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.integers(0, 130),
    strategies.lists(GLOBS, max_size=30),
    strategies.lists(strategies.text("abcé語")),
)
def test_automaton_matches_fnmatch(shift, globs, texts):
    globs = ["x" * (1 + shift), *globs]
    expected = [
        next((i for i, glob in enumerate(globs) if fnmatchcase(text, glob)), len(globs))
        for text in texts
    ]
    assert WildcardAutomaton(globs).first_match(texts).tolist() == expected


def test_patterns_can_span_multiple_machine_words_and_escape_wildcards():
    automaton = WildcardAutomaton(["a" * 100 + "*" + "b" * 100, r"a\*"])
    texts = ["a" * 100 + "-" + "b" * 100, "a" * 100 + "b" * 99, "a*", "ab"]
    assert automaton.first_match(texts).tolist() == [0, 2, 1, 2]
