"""Exact top-k nearest neighbour search by Jaccard similarity, for sets of any size.

With items sorted rarest first, similar sets must share an item early, because few items can be unshared (prefix
filtering; Chaudhuri, Ganti and Kaushik, 2006). Each set therefore gets an index entry keyed on each prefix item, which
records how many items were ``skipped`` to reach it. Entries with the same key are compared in tiles. Short sets are
searched without comparing every pair, so their tiles can be far larger and entries are rarely replicated across tiles.

A key with many blocks on both the query and candidate sides is a hot key (the ``crowd`` column), and is reduced first:

1. Its queries are compared with one block of sampled candidates. The neighbours found so far give each query a lower
   bound on similarity (``bar``), and entries that have skipped too many items to beat it are pruned. The more densely
   the sets cluster, the sooner they are pruned.
2. The remaining entries are matched on keys extended with the next shared item. An owner that dominates the hot key is
   no longer compared with itself. This repeats while the extended keys are hot and do not increase the pair count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from joblens import scratch
from joblens.operators.ranking import top_per_group
from joblens.operators.reshape import union_all
from joblens.operators.salting import join_salted, salt_mask, with_full_salt_mask
from joblens.operators.set_similarity import as_other, fewest_shared
from joblens.operators.set_subsets import MAX_SHORT_SET_SIZE
from joblens.operators.set_tiles import best_in_tiles

_ENTRY_COLUMNS = ["key", "id", "owner", "size", "wanted", "items", "passed", "skipped"]
_NEIGHBOUR_COLUMNS = ["other_id", "other_owner", "similarity"]
# Extending a key also replicates its entries, so keys with fewer blocks than this are cheaper to compare directly.
_HOT_KEY_BLOCKS = 4
_DOMINANT_SHARE = 0.25


def find_cross_owner_neighbours(
    members: DataFrame, threshold: float, k: int, block_size: int = 1000
) -> DataFrame:
    """Find each member's ``k`` nearest neighbours in the same group that have a different ``owner``.

    ``members`` has ``group``, ``owner``, an ``id`` that is unique across groups, and ``items``, a sorted, non-empty
    array of distinct values. Identical sets are deduplicated and searched once.

    Returns ``(group, id, other_id, similarity)`` for similarities of at least ``threshold``, which must be positive.
    The similarities and the top k are exact; ``block_size`` only affects how ties are broken.
    """
    digest = unhex(md5(to_json(struct("group", "items"))))
    members = scratch.checkpoint(
        members.withColumns({"owner": xxhash64("owner"), "set": digest})
    )
    sets = scratch.stage(_deduplicate_sets(members, k))
    self_matches = sets.select(
        "id", "wanted", *as_other("id", "owner"), lit(1.0).alias("similarity")
    )
    top_matches = _select_top_neighbours(
        [self_matches, *_find_neighbouring_sets(sets, threshold, k, block_size)], k
    ).filter("place <= wanted + 1")
    # Drop self-matches of single-owner sets, whose members cannot be each other's neighbours.
    top_matches = top_matches.filter(
        (col("id") != col("other_id")) | (col("wanted") > k)
    )
    top_matches = scratch.stage(
        top_matches.select("id", "other_id", "similarity", col("place").alias("rank"))
    )

    candidates = (
        top_matches.join(sets.select(*as_other("id", "offer")), "other_id")
        .drop("other_id")
        .repartition("id")
    )
    candidates = candidates.select("id", "rank", "similarity", inline("other_offer"))
    shortlist = _shortlist_candidates(
        candidates, ["id"], ["rank", "other_id"], k, owner="other_owner"
    )
    sorted_neighbours = sort_array(
        collect_list(struct("place", "other_id", "other_owner", "similarity"))
    )
    # One array per field shuffles less data than an array of structs.
    neighbours_per_set = shortlist.groupBy("id").agg(
        *[sorted_neighbours[name].alias(name) for name in _NEIGHBOUR_COLUMNS]
    )
    salt_masks = members.groupBy("set").agg(F.min("id").alias("id"), salt_mask("id"))
    matched = join_salted(
        members, neighbours_per_set.join(salt_masks, "id").drop("id"), "set", "id"
    )
    nearest = F.slice(
        F.filter(
            arrays_zip(*_NEIGHBOUR_COLUMNS),
            lambda neighbour: neighbour["other_owner"] != col("owner"),
        ),
        1,
        k,
    )
    return matched.select("group", "id", inline(nearest)).drop("other_owner")


def _deduplicate_sets(members: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct set, with a member shortlist (``offer``) and a neighbour limit (``wanted``).

    A set with several owners is a valid candidate for every owner, so it is assigned a synthetic owner. It needs twice
    as many neighbours, because each of its members must exclude those with the same owner.
    """
    has_one_owner = F.min("owner") == F.max("owner")
    keys = ["_hash", "group", "items"]
    return (
        _shortlist_candidates(
            members.withColumn("_hash", xxhash64("items")), keys, ["id"], k
        )
        .groupBy(*keys)
        .agg(
            F.min("id").alias("id"),
            when(has_one_owner, F.min("owner"))
            .otherwise(xxhash64(F.min("id"), F.min("owner")))
            .alias("owner"),
            when(has_one_owner, k).otherwise(2 * k).alias("wanted"),
            sort_array(collect_list(struct(*as_other("id", "owner")))).alias("offer"),
        )
        .drop("_hash")
    )


def _find_neighbouring_sets(
    sets: DataFrame, threshold: float, k: int, block_size: int
) -> list[DataFrame]:
    """Return `best_in_tiles` results that together contain the nearest neighbours of every set."""
    is_long = col("size") > MAX_SHORT_SET_SIZE
    entries = _extend_prefixes(_build_root_entries(sets), threshold).select(
        _ENTRY_COLUMNS
    )
    entries, counts = scratch.stage_with_metrics(
        entries, short=count_if(~is_long), long=count_if(is_long)
    )
    results = []
    short_entries = entries.filter(~is_long)
    long_entries = entries.filter(is_long)
    if counts["short"]:
        results += _search(
            short_entries, short_entries, threshold, k, block_size, by_subsets=True
        )
    if counts["long"]:
        sides = long_entries, long_entries
        if counts["short"]:
            mixed_entries = scratch.stage(
                _filter_long_short_candidates(entries, is_long, threshold)
            )
            sides = [
                long_entries.union(
                    mixed_entries.withColumn("key", xxhash64("key", size_flag))
                )
                for size_flag in (is_long, ~is_long)
            ]
        results += _search(*sides, threshold, k, block_size, by_subsets=False)
    return results


def _filter_long_short_candidates(
    entries: DataFrame, is_long: Column, threshold: float
) -> DataFrame:
    """Keep the entries that could match a long set with a short one at or above ``threshold``."""
    upper_bound = (col("size") - col("skipped")) / (
        MAX_SHORT_SET_SIZE + 1 + col("skipped")
    )
    eligible = entries.filter(is_long | (upper_bound >= threshold))
    eligible = eligible.filter(
        fewest_shared(col("size"), threshold) <= MAX_SHORT_SET_SIZE
    )
    keys = eligible.groupBy("key").agg(
        (bool_or(is_long) & bool_or(~is_long)).alias("has_both"), salt_mask("id")
    )
    return join_salted(eligible, keys.filter("has_both"), "key", "id", "left_semi")


def _search(
    queries: DataFrame,
    candidates: DataFrame,
    threshold: float,
    k: int,
    block_size: int,
    by_subsets: bool,
) -> list[DataFrame]:
    """Iteratively prune and split hot keys, then compare the remaining entries."""
    # In both modes a tile holds about ``block_size`` squared pairs: all pairs, or the top 2k of each set.
    tile_size = max(block_size, block_size**2 // (2 * k)) if by_subsets else block_size
    compare = partial(
        best_in_tiles,
        threshold=threshold,
        k=k,
        block_size=tile_size,
        by_subsets=by_subsets,
    )
    results, is_hot = [], isnotnull("crowd")
    while not (
        hot_keys := scratch.stage(_find_hot_keys(queries, candidates, tile_size))
    ).isEmpty():
        queries, candidates = (
            join_salted(side, hot_keys, "key", "id", "left")
            for side in (queries, candidates)
        )
        sampled_candidates = scratch.stage(
            _sample_hot_key_candidates(candidates.filter(is_hot), k, block_size)
        )
        results.append(
            scratch.stage(compare(queries.filter(is_hot), sampled_candidates))
        )
        lower_bounds = (
            _select_top_neighbours(results, k)
            .filter("place = wanted")
            .select("id", col("similarity").alias("bar"))
        )
        queries = scratch.stage(
            queries.join(lower_bounds, "id", "left").filter(_can_improve(threshold))
        )

        hot_sides = queries.filter(is_hot), candidates.filter(is_hot)
        extended_sides = _split_hot_keys(*hot_sides, threshold)
        keys_to_split = _pairs(*hot_sides, "before").join(
            _pairs(*extended_sides, "after"), "crowd", "left"
        )
        keys_to_split = with_full_salt_mask(
            scratch.stage(
                keys_to_split.filter("coalesce(after, 0) <= before").select("crowd")
            )
        )
        unsplit_sides = (
            join_salted(side, keys_to_split, "crowd", "id", "left_anti")
            for side in (queries, candidates)
        )
        results.append(scratch.stage(compare(*unsplit_sides)))
        split_sides = (
            join_salted(side, keys_to_split, "crowd", "id", "left_semi")
            for side in extended_sides
        )
        queries, candidates = (
            scratch.stage(side.select(_ENTRY_COLUMNS)) for side in split_sides
        )
    return [*results, compare(queries, candidates)]


def _build_root_entries(sets: DataFrame) -> DataFrame:
    """Build each set's entry for the empty prefix. Items unique to one owner are dropped and counted as skipped."""
    hashed_items = transform("items", lambda item: xxhash64("group", item))
    set_columns = ["id", "owner", "size", "wanted"]
    items = sets.withColumn("size", size("items")).select(
        *set_columns, explode(hashed_items).alias("item")
    )
    can_be_shared = (F.min("owner") != F.max("owner")).alias("can_be_shared")
    item_frequencies = items.groupBy("item").agg(
        count("*").alias("holders"), can_be_shared, salt_mask("id")
    )
    return (
        join_salted(items, item_frequencies.filter("can_be_shared"), "item", "id")
        .groupBy(*set_columns)
        .agg(sort_array(collect_list(struct("holders", "item")))["item"].alias("items"))
        .withColumns(
            {"key": lit(0), "passed": lit(0), "skipped": col("size") - size("items")}
        )
    )


def _extend_prefixes(entries: DataFrame, threshold: float) -> DataFrame:
    """Emit an entry for each item after the first ``passed`` that could be the next one shared with a similar set."""
    remaining_skips = (
        col("size") - fewest_shared(col("size"), threshold) - col("skipped")
    )
    next_items = F.slice(
        "items", col("passed") + 1, greatest(remaining_skips + 1, lit(0))
    )
    step = col("step")
    updated_columns = {
        "key": xxhash64("key", "item"),
        "passed": col("passed") + step + 1,
        "skipped": col("skipped") + step,
    }
    return entries.select(
        "*", posexplode(next_items).alias("step", "item")
    ).withColumns(updated_columns)


def _find_hot_keys(
    queries: DataFrame, candidates: DataFrame, block_size: int
) -> DataFrame:
    """Return each ``key`` that is hot on both sides, with a copy of it in ``crowd``.

    ``dominant`` is the key's dominant query owner, if any. ``least_skipped`` is its candidates' minimum ``skipped``.
    """
    dominant_owner = when(
        F.max("count") > _DOMINANT_SHARE * F.sum("count"),
        F.max(struct("count", "owner"))["owner"],
    )
    owner_counts = queries.groupBy("key", "owner").count()
    query_stats = owner_counts.groupBy("key").agg(
        F.sum("count").alias("count"), dominant_owner.alias("dominant")
    )
    candidate_stats = candidates.groupBy("key").agg(
        count("*").alias("count"), F.min("skipped").alias("least_skipped")
    )
    is_hot = col("count") > _HOT_KEY_BLOCKS * block_size
    hot_keys = (
        query_stats.filter(is_hot)
        .drop("count")
        .join(candidate_stats.filter(is_hot).drop("count"), "key")
    )
    return with_full_salt_mask(hot_keys.withColumn("crowd", col("key")))


def _sample_hot_key_candidates(
    candidates: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Sample one random block per hot key to establish lower bounds, and add the key's smallest sets.

    Sets that share nothing beyond the key never match on an extended key. The smallest sets cover that case, because
    no such candidate can be more similar than they are.
    """
    sampled = top_per_group(
        candidates, ["key"], [xxhash64("key", "id"), "id"], block_size
    )
    return (
        sampled.union(_shortlist_candidates(candidates, ["key"], ["size", "id"], k))
        .select(_ENTRY_COLUMNS)
        .distinct()
    )


def _can_improve(threshold: float) -> Column:
    upper_bound = (col("size") - col("skipped")) / (
        col("size") + coalesce("least_skipped", lit(0))
    )
    return (upper_bound >= threshold) & (upper_bound > coalesce("bar", lit(0)))


def _split_hot_keys(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> list[DataFrame]:
    """Extend the hot keys on both sides by one shared item.

    A dominant owner's queries get separate keys (``apart``), which hold only candidates from other owners.
    """
    is_dominant = col("owner").eqNullSafe(col("dominant"))
    queries = (
        _extend_prefixes(queries, threshold)
        .filter(_can_improve(threshold))
        .withColumn("apart", is_dominant)
    )
    candidates = _extend_prefixes(candidates, threshold).withColumn(
        "apart", explode(lit([False, True]))
    )
    candidates = candidates.filter(~col("apart") | (col("owner") != col("dominant")))
    return [
        side.withColumn("key", xxhash64("key", "apart"))
        for side in (queries, candidates)
    ]


def _pairs(queries: DataFrame, candidates: DataFrame, name: str) -> DataFrame:
    """Count the query-candidate pairs that share a ``key``, summed per original hot key (``crowd``)."""
    query_counts = queries.groupBy("crowd", "key").agg(
        count("*").cast("double").alias("askers")
    )
    key_counts = query_counts.join(
        candidates.groupBy("crowd", "key").count(), ["crowd", "key"]
    )
    return key_counts.groupBy("crowd").agg(
        F.sum(col("askers") * col("count")).alias(name)
    )


def _select_top_neighbours(results: Sequence[DataFrame], k: int) -> DataFrame:
    # A set has only a few rows for each of its tiles, so one shuffle by set id serves all three steps.
    pairs = (
        union_all(results)
        .repartition("id")
        .groupBy("id", "wanted", "other_id", "other_owner")
    )
    deduplicated = pairs.agg(F.max("similarity").alias("similarity"))
    return _shortlist_candidates(
        deduplicated, ["id"], [desc("similarity"), "other_id"], k, owner="other_owner"
    )


def _shortlist_candidates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    owner: str = "owner",
) -> DataFrame:
    """Keep at most 2k rows per key, enough to recover the top k after excluding any single owner."""
    return top_per_group(
        top_per_group(rows, [*keys, owner], order_by, k), keys, order_by, 2 * k
    )
