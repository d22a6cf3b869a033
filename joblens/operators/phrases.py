"""Phrase matching against a dictionary that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_distinct,
    explode,
    left,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    substring,
    xxhash64,
)

from joblens import scratch
from joblens.operators.salting import lookup_join_salted

# Characters treated as part of a word, including the symbols in "c++" and "c#".
_WORD_CHARS = r"\p{L}0-9+#"
_OPENING_SLOTS = 1 << 18


def count_phrases(
    texts: DataFrame, keys: Sequence[str], phrases: DataFrame
) -> DataFrame:
    """Count the occurrences of each phrase in ``text`` that have no adjacent word character.

    Returns ``keys``, ``phrase`` and ``mentions``. Each ``phrase`` in ``phrases`` must be unique and not start with a
    space. Matches may overlap. Rows with the same ``keys`` must have the same text and are counted once.

    The first word of each phrase is hashed into a fixed number of buckets, which record their phrase lengths. Only
    that table is broadcast. The few candidate substrings that match it are then joined to the full dictionary.
    """
    phrases, metrics = scratch.stage_with_metrics(
        phrases.select("phrase"), longest=F.max(length("phrase"))
    )
    lengths_by_bucket = phrases.groupBy(_first_word_bucket("phrase")).agg(
        collect_set(length("phrase")).alias("lengths")
    )

    # Each match starts where no word character precedes it and looks ahead one character past the longest phrase.
    lookahead_pattern = rf"(?s)(?=([^ ].{{0,{metrics['longest'] or 0}}}))(?:[{_WORD_CHARS}]++[^{_WORD_CHARS}]?|[^{_WORD_CHARS}])"
    lookaheads = texts.select(
        *keys,
        posexplode(regexp_extract_all("text", lit(lookahead_pattern), 1)).alias(
            "at", "ahead"
        ),
    )
    candidate_counts = (
        lookaheads.select("*", _first_word_bucket("ahead"))
        .join(broadcast(lengths_by_bucket), "slot")
        .select(*keys, "at", "ahead", explode("lengths").alias("length"))
        .filter(length("ahead") >= col("length"))
        .filter(~substring("ahead", col("length") + 1, 1).rlike(f"[{_WORD_CHARS}]"))
        .groupBy(*keys, left("ahead", "length").alias("phrase"))
        .agg(count_distinct("at").alias("mentions"))
    )
    return lookup_join_salted(scratch.stage(candidate_counts), phrases, "phrase", keys)


def _first_word_bucket(text: str) -> Column:
    first_word = regexp_extract(text, rf"(?s)\A(?:[{_WORD_CHARS}]+|.)", 0)
    return pmod(xxhash64(first_word), lit(_OPENING_SLOTS)).alias("slot")
