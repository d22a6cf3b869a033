import math
import random

import numpy as np
import pyarrow as pa
import pytest

from joblens.llm import jobs, linking
from joblens.llm.minhash import BayesianTest, ExactTest, MinHash
from joblens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from joblens.llm.rare_shingles import split_by_rare_shingles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    components_by_brute_force,
    make_documents,
    generate_text,
    get_shingles,
)
from tests.support import jaccard, records, values


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}at{i}"
    return " ".join(words)


def assert_matches_brute_force(result, texts: dict, shingle_size: int) -> None:
    expected = components_by_brute_force(texts, shingle_size)
    assert values(result) == [
        (
            doc_id,
            len(get_shingles(texts[doc_id], shingle_size)),
            expected[doc_id],
            expected[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


def test_components_match_brute_force(spark, corpus_dir, document_rows):
    texts = {doc_id: row["text"] for doc_id, row in document_rows.items()}
    assert_matches_brute_force(jobs.duplicate_components(spark, corpus_dir), texts, 2)


def test_large_groups_chains_and_borderline_pairs_match_brute_force(spark, many_tasks):
    chain = generate_text(2, 400).split()
    texts = [
        *(
            mutate_text(generate_text(1, 100), 1 + seed % 12, seed)
            for seed in range(150)
        ),
        *(mutate_text(generate_text(5, 100), 6, seed) for seed in range(60)),
        *(" ".join(chain[i : i + 100]) for i in range(0, 300, 6)),
        *(
            f"{generate_text(3, 80)} {generate_text(100 + seed, 2 + seed)}"
            for seed in range(40)
        ),
        *[generate_text(4, 30)] * 200,
        "a b c d e",
        "A  B\tC\nD E F",
        "a b c d x y",
        "É x",
        "é x",
        "solo",
        "SOLO",
        "solo solo",
        None,
        "",
        " ",
        "",
    ]
    random.Random(0).shuffle(texts)
    result = find_near_duplicates(
        make_documents(spark, texts), MinHash(shingle_words=2), block_size=16
    )
    assert_matches_brute_force(result, dict(enumerate(texts)), 2)


def make_templated_pages(count: int) -> list[str]:
    """Generate templated pages with Jaccard similarity of about 0.7, plus a near duplicate of every 50th page."""
    pages = [
        f"{generate_text(1, 84)} {generate_text(100 + seed, 17)}"
        for seed in range(count)
    ]
    return pages + [mutate_text(page, 1, seed) for seed, page in enumerate(pages[::50])]


def test_templated_pages_are_split_before_cross_block_comparison(spark, monkeypatch):
    texts = make_templated_pages(600)
    tile_row_counts = []
    label_tiles = linking._label_tiles

    def count_and_label(tiles, order, payload, test):
        tile_row_counts.append(tiles.count() if "text" in payload else 0)
        return label_tiles(tiles, order, payload, test)

    monkeypatch.setattr(linking, "_label_tiles", count_and_label)
    result = find_near_duplicates(
        make_documents(spark, texts), MinHash(shingle_words=2), block_size=32
    )
    assert_matches_brute_force(result, dict(enumerate(texts)), 2)
    assert len(texts) < sum(tile_row_counts) < 2 * len(texts)


@pytest.mark.parametrize("count", [250, 500])
def test_templated_block_needs_fewer_exact_comparisons_than_pages(count, monkeypatch):
    method = MinHash(shingle_words=2)
    texts = make_templated_pages(count)
    compared = []
    exact_test = ExactTest(
        method, compute_signatures(method, texts).append_column("text", pa.array(texts))
    )
    count_shared = exact_test._count_shared
    monkeypatch.setattr(
        exact_test,
        "_count_shared",
        lambda left, right: compared.extend(left) or count_shared(left, right),
    )
    assert (
        len(exact_test(*np.triu_indices(len(texts), 1))[0]) == count // 50
        and len(compared) < count
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_rare_shingle_split_keeps_near_duplicates_together(spark, percent):
    rng = random.Random(1)
    texts = [
        " ".join(
            f"{cluster}w{word}" for word in rng.sample(range(11), rng.randint(4, 10))
        )
        for cluster in range(150)
        for _ in range(3)
    ]
    members = make_documents(spark, texts).selectExpr(
        "0 AS group", "doc_id AS node", "text"
    )
    groups = dict(
        values(
            split_by_rare_shingles(members, MinHash(1, percent / 100)), "node", "group"
        )
    )
    components = components_by_brute_force(dict(enumerate(texts)), 1, percent)
    assert all(
        groups[doc_id] == groups[component_id]
        for doc_id, component_id in components.items()
        if doc_id != component_id
    )
    assert len(set(components.values())) < len(texts) > len(groups)


def test_edge_case_rows(odd_documents, no_documents):
    expected = [
        dict(
            doc_id=doc_id,
            n_shingles=len(get_shingles(text, 5)),
            component_id=doc_id,
            kept=True,
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert values(find_near_duplicates(odd_documents)) == values(expected)
    assert find_near_duplicates(no_documents).collect() == []


def test_deduplication_keeps_one_full_row_per_component(odd_documents):
    duplicates = odd_documents.filter("doc_id = 2000000").withColumn(
        "doc_id", odd_documents["doc_id"] + 1
    )
    deduplicated = drop_near_duplicates(odd_documents.union(duplicates))
    assert deduplicated.columns == odd_documents.columns
    assert values(deduplicated) == list(dict.fromkeys(values(records(odd_documents))))


def compute_signatures(method: MinHash, texts: list[str]) -> pa.Table:
    return pa.table(
        {"signature": method.sketch_texts(pa.array(texts)).field("signature")}
    )


def test_signature_agreement_is_binomial_in_jaccard_similarity():
    method, count = MinHash(shingle_words=1), 500
    pairs = [
        [" ".join(f"{seed}w{i}" for i in range(start, start + 90)) for start in (0, 10)]
        for seed in range(count)
    ]
    assert jaccard(*(text.split() for text in pairs[0])) == 0.8
    signatures = compute_signatures(method, [text for pair in pairs for text in pair])
    matrix = np.array(
        [list(signature) for signature in signatures["signature"].to_pylist()]
    )
    agreement = (matrix[::2] == matrix[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(method.match_rate, abs=0.005)
    assert agreement.std() == pytest.approx(
        math.sqrt(0.8 * 0.2 / matrix.shape[1]), rel=0.15
    )

    left = np.arange(0, 2 * count, 2)
    assert len(BayesianTest(method, signatures)(left, left + 1)[0]) == count
    assert len(BayesianTest(method, signatures)(left, np.roll(left, 1))[0]) == 0


@pytest.mark.parametrize(
    "threshold, miss", [(0.8, 1e-6), (0.8, 0.01), (0.95, 1e-3), (1.0, 1e-3)]
)
def test_banding_and_pruning_respect_false_negative_bound(threshold, miss):
    method = MinHash(threshold=threshold, miss_probability=miss)
    rate = method.match_rate
    survival_probs = np.ones(1)
    for min_matches in method.least_matches():
        survival_probs = np.convolve(
            survival_probs,
            [math.comb(32, k) * rate**k * (1 - rate) ** (32 - k) for k in range(33)],
        )
        survival_probs[:min_matches] = 0
    assert 1 - survival_probs.sum() <= miss
    assert (1 - rate**method.band_width) ** method.bands <= miss


def test_rejects_invalid_minhash_parameters():
    with pytest.raises(ValueError):
        MinHash(threshold=0)
    with pytest.raises(ValueError):
        MinHash(shingle_words=0)
