"""Record linkage for listings of the same vacancy whose URL, title and company all differ across sources.

There are no labelled pairs, so matching is unsupervised. Listings are compared on four normalised fields:
skills, pay, employer and title. Two things are learned from the data.

*Filler words.* Listings that match on everything but the title reveal which title words are optional, such as
"urgent" or "hybrid". These are removed before titles are compared.

*Rule precision.* A blocking rule requires a match on two or three fields, and a field it does not use validates it
(the ``witness`` column): that field usually agrees for true matches but not for false positives. A shared title is
weak evidence at a staffing agency and strong evidence at a small firm, so precision (the ``trust`` column) is
estimated per rule and per frequency band of the matching values.

Pair counts are derived from group sizes; the pairs themselves are never materialised.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_or,
    bit_xor,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    isnotnull,
    length,
    lit,
    log10,
    min_by,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from joblens import scratch
from joblens.functions.names import employer
from joblens.functions.skills import extract_skill_set
from joblens.functions.text import PLACEHOLDERS, nullify_placeholders, words
from joblens.operators.components import connected_components
from joblens.operators.reshape import constant_rows, explode_variants
from joblens.operators.salting import join_salted, salt_mask, lookup_join_salted
from joblens.plans.listings import (
    MIN_TITLE_LENGTH,
    read_listings,
    with_combined_skills,
    with_salary,
)
from joblens.schemas import SOURCES

# Most discriminative first: a rule's validation field is the first of these that it does not use.
MATCH_FIELDS = ("skill_key", "pay_key", "employer_key", "title_key")
_NON_TITLE_FIELDS = MATCH_FIELDS[:-1]
# Pay has low cardinality (a few round amounts), so it is only used together with two other fields.
BLOCKING_RULES = [
    *combinations(MATCH_FIELDS, 3),
    *combinations(("skill_key", "employer_key", "title_key"), 2),
]


def with_profile(listings: DataFrame) -> DataFrame:
    """Add ``title_words``, the other `MATCH_FIELDS` as nullable hashes, and a per-source dedup key, ``profile``."""
    title = nullify_placeholders("title", *PLACEHOLDERS)
    normalised = with_salary(with_combined_skills(listings)).withColumns(
        {
            "skill_key": nullif(array_join(extract_skill_set("skills"), ","), lit("")),
            "pay_key": col("salary_mid"),
            "employer_key": employer(nullify_placeholders("company", *PLACEHOLDERS)),
            "title_words": when(
                length(title) >= MIN_TITLE_LENGTH,
                sort_array(array_distinct(words(title))),
            ),
        }
    )
    hashed = normalised.withColumns(
        {name: when(isnotnull(name), xxhash64(name)) for name in _NON_TITLE_FIELDS}
    )
    return hashed.withColumn(
        "profile",
        xxhash64(to_json(struct("source", "title_words", *_NON_TITLE_FIELDS))),
    )


def find_filler_words(profiles: DataFrame, min_variability: float = 0.5) -> DataFrame:
    """Return the words that usually appear in only some of the titles of otherwise identical listings."""
    complete_profiles = profiles.dropna(
        subset=[*_NON_TITLE_FIELDS, "title_words"]
    ).withColumn("job", xxhash64(*_NON_TITLE_FIELDS))
    title_counts = (
        complete_profiles.groupBy("job")
        .agg(F.count("*").alias("titles"))
        .filter(col("titles") > 1)
    )
    word_counts = (
        complete_profiles.select("job", explode("title_words").alias("word"))
        .groupBy("job", "word")
        .count()
    )
    # Smooth with a pseudocount of one so that a word seen only once is not classified as filler.
    variability = count_if(col("count") < col("titles")) / (F.count("*") + 1)
    word_scores = (
        word_counts.join(title_counts, "job")
        .groupBy("word")
        .agg(variability.alias("unsteady"))
    )
    return word_scores.filter(col("unsteady") > min_variability)


def with_title_key(profiles: DataFrame, filler_words: DataFrame) -> DataFrame:
    """Replace ``title_words`` with ``title_key``, a hash of the non-filler words, or null if there are none."""
    hashed = profiles.withColumn("wording", xxhash64("title_words"))
    distinct_titles = scratch.stage(
        hashed.groupBy("wording", "title_words").agg(
            salt_mask("profile").alias("profile_lanes")
        )
    )
    exploded_words = distinct_titles.select(
        "wording", "profile_lanes", explode("title_words").alias("word")
    )
    title_keys = (
        lookup_join_salted(exploded_words, filler_words, "word", "wording", "left_anti")
        .groupBy("wording", col("profile_lanes").alias("lanes"))
        .agg(bit_xor(xxhash64("word")).alias("title_key"))
    )
    return join_salted(
        hashed.drop("title_words"), title_keys, "wording", "profile", "left"
    ).drop("wording")


def assign_blocks(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and applicable rule, with the rule's fields hashed into the blocking key ``block``.

    ``band`` is the order of magnitude of the product of the values' frequencies. A value unique to one profile
    cannot match anything, so it produces no block, but it is still used for validation.
    """
    field_values = profiles.unpivot(
        ["profile", "source"], list(MATCH_FIELDS), "field", "value"
    ).filter(isnotnull("value"))
    frequencies = field_values.groupBy("field", "value").agg(
        F.count("*").alias("count"), salt_mask("profile")
    )
    values_with_counts = join_salted(
        field_values, frequencies, ["field", "value"], "profile"
    )
    log_frequency = when(col("count") > 1, log10("count"))
    pivoted = values_with_counts.groupBy("profile", "source").agg(
        *[
            F.max(when(col("field") == name, col("value"))).alias(name)
            for name in MATCH_FIELDS
        ],
        *[
            F.max(when(col("field") == name, log_frequency)).alias(f"{name}_frequency")
            for name in MATCH_FIELDS
        ],
    )
    blocks = [
        {
            "rule": rule_id,
            "block": xxhash64(*rule),
            "band": floor(sum(col(f"{name}_frequency") for name in rule)),
            "witness": col(_get_validation_field(rule)),
        }
        for rule_id, rule in enumerate(BLOCKING_RULES)
    ]
    return pivoted.select("profile", "source", explode_variants(*blocks)).filter(
        isnotnull("band")
    )


def summarize_shared_blocks(blocks: DataFrame) -> DataFrame:
    """For each multi-profile block, count the cross-source pairs with validation values and how many of them agree."""

    def count_cross_source_pairs(counts: list[Column]) -> Column:
        return (sum(counts) ** 2 - sum(count**2 for count in counts)) / 2

    validation_counts = [
        F.count(when(col("source") == source, col("witness"))).alias(source)
        for source in SOURCES
    ]
    return (
        blocks.groupBy("rule", "band", "block", "witness")
        .agg(
            F.count("*").alias("profiles"),
            F.min("profile").alias("first_profile"),
            salt_mask("profile"),
            *validation_counts,
        )
        .groupBy("rule", "band", "block")
        .agg(
            F.sum("profiles").alias("profiles"),
            F.min("first_profile").alias("first_profile"),
            bit_or("lanes").alias("lanes"),
            count_cross_source_pairs([F.sum(source) for source in SOURCES]).alias(
                "pairs"
            ),
            F.sum(count_cross_source_pairs([col(source) for source in SOURCES])).alias(
                "agreeing_pairs"
            ),
        )
        .filter(col("profiles") > 1)
    )


def estimate_rule_precision(shared_blocks: DataFrame) -> DataFrame:
    """Estimate the fraction of candidate pairs that are true matches, per rule and band.

    Sources word things differently, so the validation field disagrees even for some true matches. Its baseline
    agreement rate is measured on the pairs that match on all three other fields.
    """
    rules = [
        {
            "rule": rule_id,
            "field": _get_validation_field(rule),
            "is_sure": len(rule) == 3,
        }
        for rule_id, rule in enumerate(BLOCKING_RULES)
    ]
    pair_counts = shared_blocks.groupBy("rule", "band").agg(
        *[F.sum(name).alias(name) for name in ("pairs", "agreeing_pairs")]
    )

    def sum_baseline_pairs(count_col: str) -> Column:
        return F.sum(when(col("is_sure"), col(count_col))).over(
            Window.partitionBy("field")
        )

    agreement_rate = try_divide("agreeing_pairs", "pairs")
    baseline_rate = try_divide(
        sum_baseline_pairs("agreeing_pairs"), sum_baseline_pairs("pairs")
    )
    rule_stats = pair_counts.join(
        constant_rows(shared_blocks.sparkSession, *rules), "rule"
    )
    return rule_stats.select(
        "rule", "band", try_divide(agreement_rate, baseline_rate).alias("trust")
    )


def _get_validation_field(rule: tuple[str, ...]) -> str:
    return next(name for name in MATCH_FIELDS if name not in rule)


def find_cross_source_matches(
    listings: DataFrame, min_precision: float = 0.7
) -> DataFrame:
    """Return the listings whose vacancy also appears in another source, each linked to the vacancy's first listing."""
    output_cols = ["source", "row_id", "url", "title", "company"]
    match_cols = ["profile", "title_words", *_NON_TITLE_FIELDS]
    profiled_listings = scratch.checkpoint(
        with_profile(listings).select(*output_cols, "position", *match_cols)
    )
    profiles = scratch.checkpoint(
        profiled_listings.select("source", *match_cols).distinct()
    )
    keyed_profiles = scratch.checkpoint(
        with_title_key(profiles, find_filler_words(profiles))
    )

    blocks = scratch.checkpoint(assign_blocks(keyed_profiles))
    shared_blocks = scratch.checkpoint(summarize_shared_blocks(blocks))
    # Safe to broadcast: a band is the order of magnitude of a product of three counts, so a rule has fewer than 60.
    accepted_bands = broadcast(
        scratch.stage(
            estimate_rule_precision(shared_blocks).filter(col("trust") >= min_precision)
        )
    )
    accepted_blocks = shared_blocks.join(accepted_bands, ["rule", "band"]).select(
        "rule", "block", "first_profile", "lanes"
    )
    blocks = blocks.join(accepted_bands, ["rule", "band"], "left_semi")
    edges = join_salted(blocks, accepted_blocks, ["rule", "block"], "profile").select(
        "profile", "first_profile"
    )

    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "profile"
    )
    members = lookup_join_salted(profiled_listings, components, "profile", "row_id")
    members = scratch.checkpoint(members.select(*output_cols, "position", "component"))
    vacancies = members.groupBy("component").agg(
        min_by("source", "position").alias("match_source"),
        min_by("row_id", "position").alias("match_row_id"),
        F.count("*").alias("listings"),
        size(collect_set("source")).alias("sources"),
        salt_mask("row_id"),
    )
    return join_salted(
        members, vacancies.filter("sources > 1"), "component", "row_id"
    ).drop("position", "component")


def match_reworded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings of the same vacancy across sources, even when their URLs and wording differ."""
    return find_cross_source_matches(read_listings(spark, data_dir))
