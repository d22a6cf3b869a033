import math
from collections import Counter
from itertools import pairwise
from statistics import mean

import pytest

from joblens.llm import jobs
from joblens.llm.quality_rules import count_ngrams, fit_quality_rules
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, split_words
from tests.support import records, values


def compute_expected_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    }


def test_statistics_are_exact_and_verdicts_agree_with_labels(
    spark, corpus_dir, document_rows, quality_of
):
    results = records(jobs.quality_verdicts(spark, corpus_dir))
    assert len(results) == len(document_rows)
    for row in results:
        assert (
            row.items()
            >= compute_expected_statistics(document_rows[row["doc_id"]]["text"]).items()
        )
        assert row["kept"] == (not row["base_failed"] and row["log_ratio"] >= -0.12)
    base_passed_rows = [row for row in results if not row["base_failed"]]
    assert (
        mean(
            row["kept"]
            for row in base_passed_rows
            if quality_of.get(row["doc_id"]) == 0
        )
        <= 0.2
    )


def test_retains_held_out_high_quality_documents(documents, quality_of):
    clean_ids = [doc_id for doc_id, quality in quality_of.items() if quality == 1]
    held_out_ids = set(clean_ids[::5])
    rules = fit_quality_rules(
        documents,
        documents.filter(documents["doc_id"].isin(set(clean_ids) - held_out_ids)),
    )
    results = records(
        rules.transform(documents).select("doc_id", "base_failed", "kept")
    )
    assert (
        mean(
            row["kept"]
            for row in results
            if row["doc_id"] in held_out_ids and not row["base_failed"]
        )
        >= 0.98
    )


def test_log_ratio_matches_unhashed_multinomials(spark):
    raw = ["a b a b c", "x x x a", "c a b"]
    trusted = ["a b c", "b c"]

    def extract_ngrams(*texts):
        return [
            gram for text in texts for gram in (*text.split(), *pairwise(text.split()))
        ]

    raw_probs = {
        gram: count / len(extract_ngrams(*raw))
        for gram, count in Counter(extract_ngrams(*raw)).items()
    }
    trusted_counts = Counter(extract_ngrams(*trusted))
    target = {
        gram: raw_probs[gram]
        * (trusted_counts[gram] + 1)
        / (raw_probs[gram] * trusted_counts.total() + 1)
        for gram in raw_probs
    }
    log_ratios = {
        gram: math.log(target[gram] / sum(target.values()) / raw_probs[gram])
        for gram in raw_probs
    }
    rules = fit_quality_rules(
        make_documents(spark, raw),
        make_documents(spark, trusted),
        prior_count=1,
        least_words=1,
    )
    results = values(
        rules.transform(make_documents(spark, raw)), "doc_id", "log_ratio", "kept"
    )
    assert [row[1] for row in results] == pytest.approx(
        [mean(map(log_ratios.get, extract_ngrams(text))) for text in raw]
    )
    assert [row[2] for row in results] == [True, False, True]


def test_base_rule_thresholds(spark, no_documents):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        f"{generate_text(1, 15)} {generate_text(2, 29)} {generate_text(1, 15)}",
    ]
    result_df = fit_quality_rules(no_documents, no_documents).transform(
        make_documents(spark, texts)
    )
    assert values(result_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert count_ngrams(odd_documents, 1000).sum() == sum(
        max(2 * len(split_words(row[1])) - 1, 0) for row in EDGE_CASE_ROWS
    )
    rules = fit_quality_rules(odd_documents, no_documents)
    results = records(rules.transform(odd_documents))
    assert len(results) == len(EDGE_CASE_ROWS)
    for row in results:
        assert row.items() >= compute_expected_statistics(row["text"]).items()
        assert row["kept"] != row["base_failed"] and row["log_ratio"] == pytest.approx(
            0
        )
    assert rules.keep_passing(odd_documents).schema == odd_documents.schema
    assert rules.transform(no_documents).collect() == []
