import random
import re
import string
import zlib
from statistics import mean

import pytest
import zstandard
from pyspark.sql.functions import col, crc32, when

from joblens.llm import jobs
from joblens.llm.language import LanguageIdentifier, fit_language_identifier
from joblens.llm.sampling import sample_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    compressed_size,
    make_documents,
    split_evenly,
)
from tests.support import records, values

ENGLISH = b" the weather was better than they thought "
GERMAN = b" das wetter war besser als sie dachten "


@pytest.fixture(scope="module")
def predictions(spark, corpus_dir):
    return records(jobs.document_languages(spark, corpus_dir))


def test_predicts_language_of_held_out_documents(predictions, document_rows):
    assert sorted(row["doc_id"] for row in predictions) == sorted(document_rows)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in predictions
    )
    held_out_rows = [row for row in predictions if row["held_out"]]
    assert (
        mean(
            row["lang_pred"] == document_rows[row["doc_id"]]["lang"]
            for row in held_out_rows
        )
        >= 0.98
    )
    assert mean(row["rejected"] for row in held_out_rows) <= 0.02
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, predictions, documents, tmp_path
):
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    relabelled = documents.withColumn(
        "lang", when(held_out, "xx").otherwise(col("lang"))
    )
    relabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(jobs.document_languages(spark, str(tmp_path))) == values(predictions)


def test_rejects_low_margins_and_breaks_ties_alphabetically(spark):
    texts = [
        "THE WEATHER, they thought!",
        "Das Wetter war besser.",
        "погода была лучше",
    ]
    texts.append(ENGLISH.decode() * 20 + GERMAN.decode() * 2000)
    result = LanguageIdentifier({"en": ENGLISH, "de": GERMAN}).transform(
        make_documents(spark, texts)
    )
    expected = [(0, "en", False), (1, "de", False), (2, "de", True), (3, "de", False)]
    assert values(result, "doc_id", "lang_pred", "rejected") == expected


def test_edge_case_rows(odd_documents, no_documents):
    identifier = fit_language_identifier(odd_documents)
    result = records(identifier.transform(odd_documents))
    assert len(result) == len(EDGE_CASE_ROWS)
    for row in result:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        expected = ("en", 1.0, False) if has_letter else ("und", 0.0, True)
        assert (row["lang_pred"], row["score"], row["rejected"]) == expected
    identified = identifier.keep_identified(odd_documents)
    assert identified.schema == odd_documents.schema and identified.count() == sum(
        not row["rejected"] for row in result
    )
    assert identifier.transform(no_documents).collect() == []


def test_empty_training_set_predicts_undetermined(spark, no_documents):
    result = fit_language_identifier(no_documents).transform(
        make_documents(spark, ["some words"])
    )
    assert values(result, "lang_pred", "score", "rejected") == [("und", 0.0, True)]


@pytest.mark.parametrize("bound", [7, 1500])
def test_sample_size_is_capped_per_class(spark, bound):
    labelled = spark.range(9000).selectExpr(
        "id % 4500 AS doc_id", "least(id % 4500 DIV 449, 2) AS label"
    )
    sampled = sample_ids(labelled, bound)
    assert values(sampled.distinct().groupBy("label").count()) == list(
        enumerate([min(449, bound)] * 2 + [bound])
    )
    assert values(sample_ids(labelled.repartition(3), bound)) == values(sampled)


def test_training_uses_end_of_long_text(spark):
    rows = [
        (1, ENGLISH.decode() * 9000 + GERMAN.decode(), "both"),
        (2, ENGLISH.decode() * 9000, "an"),
    ]
    identifier = fit_language_identifier(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    result = identifier.transform(make_documents(spark, [GERMAN.decode()]))
    assert values(result, "lang_pred", "rejected") == [("both", False)]


def test_fits_hundreds_of_languages_unless_over_byte_limit(spark):
    # Synthetic languages of twenty words each.
    rng = random.Random(1)
    texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(20))
        for _ in range(300)
    ]
    documents = make_documents(spark, texts).withColumn("lang", col("doc_id"))
    result = fit_language_identifier(documents).transform(documents)
    assert values(result, "doc_id", "lang_pred") == [
        (doc_id, str(doc_id)) for doc_id in range(300)
    ]
    with pytest.raises(ValueError, match="only 9999"):
        fit_language_identifier(documents, most_bytes=9999)


def test_predictions_and_margins_match_reference_compression(documents, odd_documents):
    identifier = fit_language_identifier(documents)
    assert max(map(len, identifier.dictionaries.values())) <= 1 << 17

    def compute_size(words, dictionary: bytes) -> int:
        settings = dict(strategy=zstandard.STRATEGY_FAST, min_match=5, target_length=1)
        return compressed_size(
            f" {' '.join(words)} ".encode(), dictionary, 512, **settings
        )

    def predict(sizes: dict[str, int]) -> tuple[str, float]:
        best, second = sorted(sorted(sizes), key=sizes.get)[:2]
        return best, 1 - sizes[best] / sizes[second]

    texts = (
        documents.filter("doc_id < 150")
        .select("text")
        .union(odd_documents.select("text"))
    )
    low_margin_count = 0
    for row in records(
        identifier.transform(texts.filter("length(text) < 9000 AND text RLIKE '[a-z]'"))
    ):
        words = re.findall(r"[^\x00-\x60\x7b-\x7f]+", row["text"].lower())
        lang, margin = predict(
            {
                name: compute_size(words, content)
                for name, content in identifier.dictionaries.items()
            }
        )
        if margin < 0.2:
            low_margin_count += 1
            chunks_by_lang = {
                name: split_evenly(content, 8192)
                for name, content in identifier.dictionaries.items()
            }
            indices, unique_words = range(
                max(map(len, chunks_by_lang.values()))
            ), dict.fromkeys(words)
            lang, margin = predict(
                {
                    name: sum(
                        compute_size(unique_words, chunks[i % len(chunks)])
                        for i in indices
                    )
                    for name, chunks in chunks_by_lang.items()
                }
            )
        assert (row["lang_pred"], row["score"], row["rejected"]) == (
            lang,
            pytest.approx(margin),
            margin < 0.02,
        )
    assert low_margin_count
