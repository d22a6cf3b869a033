"""Test phrase matching in free text and skill extraction from full job descriptions."""

import random
import re
from collections import Counter

import pyarrow as pa

from joblens.operators import phrases
from joblens.operators.phrases import count_phrases
from joblens.plans.descriptions import skills_from_descriptions
from tests import plain_readers
from tests.samples import board_link, detail_page, posting
from tests.support import RULES, run_reference_sql, parametrize_jobs, values


def mentions_by_brute_force(text: str, phrase: str) -> int:
    def is_word_char(char: str) -> bool:
        return char.isalpha() or char in set("0123456789+#")

    padded = f" {text} "
    starts = (
        [match.start() for match in re.finditer(f"(?={re.escape(phrase)})", padded)]
        if phrase in text
        else []
    )
    return sum(
        not is_word_char(padded[pos - 1])
        and not is_word_char(padded[pos + len(phrase)])
        for pos in starts
    )


def extract_description(body: str) -> str:
    page = plain_readers.HtmlTree(body).root
    nodes = plain_readers.select(page, "[description]") or plain_readers.select(
        page, ".vacancy-card__description"
    )
    return (
        " ".join(" ".join(plain_readers.texts(nodes[0])).lower().split())
        if nodes
        else ""
    )


def test_phrase_counts_match_brute_force_despite_slot_collisions(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(phrases, "_OPENING_SLOTS", 5)
    # Fuzz inputs that include a letter and a symbol outside the Basic Multilingual Plane.
    rng, alphabet = random.Random(1), [*"aaя1+#..-(   ", "\U00010428", "🚀"]
    texts = ["".join(rng.choices(alphabet, k=size)) for size in [*range(60), 20_000]]
    vocabulary = sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, 5))).strip()
            for _ in range(400)
        }
        - {""}
    )
    texts_df = spark.createDataFrame(
        pa.table({"id": [*range(len(texts)), 7, 99], "text": [*texts, texts[7], None]})
    )
    counts_df = count_phrases(
        texts_df, ["id"], spark.createDataFrame(pa.table({"phrase": vocabulary}))
    )
    expected = [
        (i, phrase, mentions_by_brute_force(text, phrase))
        for i, text in enumerate(texts)
        for phrase in vocabulary
    ]
    assert values(counts_df) == [row for row in expected if row[2]]


@parametrize_jobs("skills_from_descriptions")
def test_extracted_skills_match_brute_force(result, tables_dir):
    sources = dict(
        values(run_reference_sql("load_postings", tables_dir), "posting_id", "source")
    )
    posting_skills = set(values(run_reference_sql("skill_mentions", tables_dir)))
    counts = Counter(
        skill
        for posting_id, skill in posting_skills
        if sources[posting_id] in ("remote", "card")
    )
    vocabulary = [skill for skill, count in counts.items() if count >= 5]
    bodies = {
        page["payload_id"]: page["body"]
        for page in plain_readers.read_valid_payloads(tables_dir, "board")
    }
    expected = []
    for page in plain_readers.parse_detail_pages(tables_dir):
        text = extract_description(bodies[page["payload_id"]])
        tags = {
            " ".join(tag.split())
            for tag in re.split("[,;/|\n]", page["skills_req"].lower())
        }
        mentions = {
            skill: count
            for skill in vocabulary
            if (count := mentions_by_brute_force(text, skill))
        }
        expected += [
            (page["payload_id"], skill, page["link"], count, skill in tags)
            for skill, count in mentions.items()
        ]
    assert values(result) == sorted(expected)


def test_scans_entire_description_using_vocabulary_from_tagged_sources_only(
    spark, data
):
    tagged_postings = [
        posting(source="card", skills="SQL, SQL Server, C++, .NET") for _ in range(5)
    ]
    other_postings = [
        posting(source=source, skills="cobol")
        for source in ["remote"] * 4 + ["board"] * 5
    ]
    text = f"NoSQL, COBOL, C+++ and ASP.NET. {'Words. ' * 9000}<b>SQL</b>\xa0\n Server (sql), C++"
    body = f'{detail_page(1)["body"]}<i class="vacancy-card__skills-item">C++</i><p itemprop="description">{text}'
    data.add("posting_archive", tagged_postings + other_postings).add(
        "specialty_rules", RULES
    )
    data.add(
        "payloads",
        [*[{**detail_page(1), "body": body, "payload_id": 50}] * 2, detail_page(2)],
    )
    assert values(skills_from_descriptions(spark, data.path)) == [
        (50, "c++", board_link(1), 1, True),
        (50, "sql", board_link(1), 2, False),
        (50, "sql server", board_link(1), 1, False),
    ]
