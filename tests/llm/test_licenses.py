import re
from itertools import combinations_with_replacement

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from joblens.llm import jobs
from joblens.llm.licenses import scan_licenses
from joblens.llm.templates import TemplateAutomaton, extract_normalized_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
)
from tests.support import records, values

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The copyright holder in this notice is fictional.
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
 * the following conditions are met: * Redistributions of source code must retain the above copyright notice, this
 * list of conditions and the following disclaimer. * Redistributions in binary form must reproduce the above copyright
 * notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
 * with the distribution. * Neither the name of Heron & Daughters Ltd. nor the names of its contributors may be used to
 * endorse or promote products derived from this software without specific prior written permission."""


def compute_expected_mentions(text: str | None) -> dict:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    names = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for name, label in names
        if words[i : i + len(name)] == name
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_mentions_match_naive_search(spark, document_rows, tmp_path):
    license_edge_cases = [
        "CC-BY cc_by CC cc by",
        "the mit",
        "license",
        "mit licenses, mité license",
    ]
    license_edge_cases.append(f"{EDGE_CASE_TEXTS[-1]} Apache\nLICENSE")
    texts = (
        [row["text"] for row in document_rows.values()]
        + EDGE_CASE_TEXTS
        + license_edge_cases
    )
    make_documents(spark, texts).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = records(jobs.license_findings(spark, str(tmp_path)))
    assert len(findings) == len(texts)
    for row in findings:
        assert row.items() >= compute_expected_mentions(texts[row["doc_id"]]).items()
        labels = row["labels"].split(",")
        assert labels == sorted(set(labels)) and set(labels) >= set(
            row["base_labels"].split(",")
        ) - {""}
        assert 0 <= row["score"] < 1 and bool(row["score"]) == bool(row["labels"])


def test_notices_match_only_with_required_wording(spark):
    cases = {
        BSD: ["bsd-3-clause"],
        BSD.upper().replace("ABOVE ", ""): ["bsd-3-clause"],
        BSD.replace("are permitted", "are not permitted"): [],
        BSD.replace("must retain", "may retain"): [],
        BSD.replace("Heron & Daughters Ltd.", ""): [],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": [
            "cc-by-nc-sa"
        ],
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
        "licensed under the GNU General Public License, version 3": ["gpl", "gpl-3.0"],
        "made available under the terms of the Eclipse Public License v. 2.0": ["epl"],
        "Distributed under the Boost Software License, Version 1.0.": ["bsl-1.0"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
        "# SPDX-License-Identifier: LGPL-2.1-only": ["lgpl"],
        "/* SPDX-License-Identifier: BSD-3-Clause */": ["bsd-3-clause"],
        "SPDX-License-Identifier: CC-BY-SA-4.0": ["cc-by", "cc-by-sa"],
        "Every file needs an SPDX-License-Identifier, such as MIT.": [],
        "Copyright 2031 Nobody. All rights reserved.": ["all-rights-reserved"],
    }
    scanned = {
        row["text"]: row
        for row in records(scan_licenses(make_documents(spark, list(cases))))
    }
    assert {text: row["labels"] for text, row in scanned.items()} == cases
    assert scanned[BSD]["score"] > 0.95
    assert values(scanned[list(cases)[-1]]["matches"]) == [
        ("all-rights-reserved", "notice", 0, 5, 4)
    ]


def test_edge_case_rows(odd_documents, no_documents):
    scanned = records(scan_licenses(odd_documents))
    assert len(scanned) == len(EDGE_CASE_ROWS)
    assert all(
        (row["matches"], row["labels"], row["score"], row["row"]) == ([], [], 0, "mine")
        for row in scanned
    )
    assert scan_licenses(no_documents).collect() == []


# Maps each template to its equivalent regex for texts made of single-letter words.
EQUIVALENT_REGEXES = {
    "a b": "ab",
    "a [[b [[c]] ]] d": "a(bc?)?d",
    "[[a]] b <<1-3>> c": "a?b.{1,3}c",
    "<<a|b c|[[d]] d>> <<0-2>> a [[a]]": "(a|bc|d?d).{0,2}aa?",
    "<<1-2>> d": ".{1,2}d",
}


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.text("abcde", max_size=12), min_size=1, max_size=4))
def test_automaton_matches_equivalent_regexes(texts):
    expected = set()
    for text_index, text in enumerate(texts):
        for template_index, pattern in enumerate(EQUIVALENT_REGEXES.values()):
            spans = combinations_with_replacement(range(len(text)), 2)
            spans = [
                (start, end)
                for start, end in spans
                if re.fullmatch(pattern, text[start : end + 1])
            ]
            start_by_end = {end: start for start, end in reversed(dict(spans).items())}
            expected |= {
                (text_index, template_index, start, end)
                for end, start in start_by_end.items()
            }
    matches = TemplateAutomaton(list(EQUIVALENT_REGEXES)).find(
        extract_normalized_words(pa.array([" ".join(text) for text in texts]))
    )
    assert sorted(
        zip(
            *(matches[name] for name in ("text", "template", "first_word", "last_word"))
        )
    ) == sorted(expected)


@pytest.mark.parametrize(
    "template", ["", "[[a]]", "a [[b", "a ]] b", "a <<b]]", "a | b"]
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        TemplateAutomaton([template])
