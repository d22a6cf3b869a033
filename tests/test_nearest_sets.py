"""Tests for top-k set similarity search: correctness against brute force, and scaling with input size."""

import random
from collections import Counter, defaultdict

import pytest

from joblens.operators import nearest_sets, set_tiles
from joblens.operators.nearest_sets import find_cross_owner_neighbours
from joblens.operators.salting import TILE_COLUMNS, in_tiles
from tests.support import values

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rng():
    return random.Random(7)


def search(spark, members, block_size):
    """Find nearest neighbours among ``(group, owner, items)`` tuples, using each index in ``members`` as its ID."""
    rows = [
        (group, i, owner, sorted(map(str, items)))
        for i, (group, owner, items) in enumerate(members)
    ]
    df = spark.createDataFrame(
        rows, "group string, id int, owner string, items array<string>"
    )
    return values(
        find_cross_owner_neighbours(df, 0.5, 3, block_size),
        "id",
        "other_id",
        "similarity",
    )


def assert_exact_nearest_across_owners(spark, members, block_size=1000):
    actual, members = defaultdict(dict), [
        (group, owner, set(items)) for group, owner, items in members
    ]
    for member_id, other_id, similarity in search(spark, members, block_size):
        assert other_id not in actual[member_id]
        actual[member_id][other_id] = similarity
    for member_id, (group, owner, items) in enumerate(members):
        candidates = {
            other_id: len(items & other[2]) / len(items | other[2])
            for other_id, other in enumerate(members)
            if other[0] == group and other[1] != owner
        }
        assert actual[member_id].items() <= candidates.items()
        assert (
            sorted(actual[member_id].values())
            == sorted(score for score in candidates.values() if score >= 0.5)[-3:]
        )


@pytest.fixture
def work_for(spark, monkeypatch):
    """Return a search function that counts rows ``sent`` to tiles, pairs ``compared`` and rows ``returned``."""
    metrics = Counter()

    def spy_in_tiles(*args):
        sides = in_tiles(*args)
        query_counts, candidate_counts = (
            Counter(values(side.select("key", *TILE_COLUMNS))) for side in sides
        )
        metrics["sent"] += query_counts.total() + candidate_counts.total()
        metrics["compared"] += sum(
            count * candidate_counts[tile] for tile, count in query_counts.items()
        )
        return sides

    def spy_best_in_tiles(*args, **kwargs):
        matches = set_tiles.best_in_tiles(*args, **kwargs)
        metrics["returned"] += matches.count()
        return matches

    def measure_search(members, block_size=1000):
        metrics.clear()
        search(spark, members, block_size)
        return metrics.copy()

    monkeypatch.setattr(set_tiles, "in_tiles", spy_in_tiles)
    monkeypatch.setattr(nearest_sets, "best_in_tiles", spy_best_in_tiles)
    return measure_search


@pytest.mark.parametrize("block_size", [1000, 5], ids=["no crowds", "crowds"])
def test_cross_owner_neighbours_match_brute_force(spark, rng, block_size):
    base_sets = [
        rng.sample(range(45), size) for size in (1, 3, 4, 5, 7, 9, 10, 11, 12, 15, 30)
    ]
    members = []
    for base_set in rng.choices(base_sets, k=260):
        subset = rng.sample(
            base_set, max(len(base_set) - rng.choice([0, 0, 1, 2, 4]), 1)
        )
        items = {*subset, *rng.sample(range(45), rng.choice([0, 0, 1, 2]))}
        members.append(
            (rng.choice("gggh"), rng.choice(["giant"] * 12 + list("abcdef")), items)
        )
    assert_exact_nearest_across_owners(spark, members, block_size)


@pytest.mark.parametrize("block_size", [1000, 8], ids=["no crowds", "crowds"])
def test_same_owner_near_duplicates_do_not_displace_cross_owner_matches(
    spark, rng, block_size
):
    owners = ["agency"] * 300 + list("vwxyz")
    base_sets = ["abcd", "ABCDEFGHIJKLMN"]
    members = [
        ("g", owner, [*base_set, f"extra {i}"])
        for base_set in base_sets
        for i, owner in enumerate(owners)
    ]
    members += [
        ("g", f"firm {i % 50}", rng.sample(range(25), rng.randint(3, 6)))
        for i in range(1190)
    ]
    assert_exact_nearest_across_owners(spark, members, block_size)


def test_handles_large_sets_null_groups_and_tiles_spanning_arrow_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    members = [
        ("g", "a", range(4200)),
        ("g", "b", range(50, 4300)),
        ("g", None, "xy"),
        ("g", "a", "xyz"),
    ]
    assert_exact_nearest_across_owners(
        spark, [*members, (None, "a", "xy"), (None, "b", "xyz"), (None, None, "xy")]
    )


@pytest.mark.parametrize("size", [12, 13])
def test_shuffled_rows_scale_linearly(work_for, rng, size):
    members = [("g", str(i), rng.sample(range(60), size)) for i in range(2000)]
    half = work_for(members[:1000])
    full = work_for(members)
    assert (
        0 < full["sent"] + full["returned"] <= 2.2 * (half["sent"] + half["returned"])
    )


def test_tiles_emit_only_top_k_pairs(work_for, rng):
    members = [("g", str(i), rng.sample(range(18), 13)) for i in range(800)]
    half = work_for(members[:400])
    full = work_for(members)
    assert (
        0 < full["returned"] <= 2.2 * half["returned"]
        and full["sent"] <= 2.2 * half["sent"]
    )


@pytest.mark.parametrize(
    "owner_of", [str, lambda i: str(min(i, 2))], ids=["many owners", "one agency"]
)
def test_search_scales_linearly_on_large_near_duplicate_sets(work_for, owner_of):
    members = [("g", owner_of(i), [*"ABCDEFGHIJKLM", i]) for i in range(2000)]
    half = work_for(members[:1000], block_size=50)
    full = work_for(members, block_size=50)
    assert all(
        0 < full[metric] <= 2.2 * half[metric]
        for metric in ("sent", "compared", "returned")
    )


def test_small_set_replication_does_not_grow_with_key_frequency(work_for, rng):
    members = [("g", str(i), rng.sample(range(24), 5)) for i in range(8000)]
    half = work_for(members[:4000])
    full = work_for(members)
    assert 0 < full["sent"] <= 2.2 * half["sent"]
    # A five-item set has three blocking keys, each yielding at most three matches.
    assert 0 < full["returned"] <= 3 * 3 * len(members)


def test_dense_mixed_size_sets_match_brute_force(spark, rng):
    owners = ["agency"] * 10 + list("abcdefghijklmnopqrst")
    sizes = [3, 4, 5, 6, 7, 9, 10, 11, 12]
    members = [
        ("g", rng.choice(owners), rng.sample(range(18), rng.choice(sizes)))
        for _ in range(1500)
    ]
    assert_exact_nearest_across_owners(spark, members)
