"""Mix data sources according to target weights, using only built-in Spark functions.

Targets are computed by capped water-filling: each source gets a share of the budget proportional to its weight.
Sources that would exceed the epoch limit are capped, and the excess is redistributed until no source exceeds it.

Each target is met with full epochs over the source's documents, plus a partial epoch in seeded order that stops at
the target. The remaining gap is filled by the unselected document that fits it best.

The implementation does not assume that there are few sources or that a source fits in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    min_by,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from joblens import scratch
from joblens.llm.tables import row_as_struct
from joblens.llm.words import WORD_PATTERN
from joblens.operators.ordered import (
    SLICE,
    slice_evenly,
    slice_totals,
    with_running_total,
)
from joblens.operators.reshape import join_null_safe
from joblens.operators.salting import join_salted, salt_mask

# Each source is split into 2^10 slices by sampling key, so only the slice containing the cutoff needs to be sorted.
_SLICE_BITS = 10


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture. ``sized`` has one row per document and ``sources`` one row per source."""

    documents: DataFrame
    sized: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns include ``doc_id``, ``size``, the source's size and ``target``, and the sampled word count ``taken``.
        """
        rows_with_plan = join_salted(
            self.sized, self.sources, "source", "draw"
        ).withColumn("repeats", _repeat_count())
        sampled_words = (col("size") * col("repeats")).alias("taken")
        return rows_with_plan.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "repeats",
            "source",
        )

    def rows(self) -> DataFrame:
        """Return the mixed dataset, with each input row unchanged and repeated as many times as it is sampled."""
        keyed_rows = self.documents.select(
            row_as_struct(self.documents), _source_column(), _sampling_key(self.seed)
        )
        rows_with_plan = join_salted(keyed_rows, self.sources, "source", "draw")
        return rows_with_plan.withColumn(
            "copy", explode(array_repeat(lit(True), _repeat_count()))
        ).select("row.*")


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    most_epochs: float = 3.0,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``documents (doc_id, text, source)`` according to ``weights (source, weight)``.

    Sizes are word counts of the full texts, and the budget is ``budget_share`` of the total word count. If every
    source reaches the ``most_epochs`` limit first, the rest of the budget goes unused. The result is deterministic
    for the same rows and seed, regardless of partitioning.

    A null text has size 0, and a null source is treated as a regular source. Sources with no words or no positive
    weight are excluded. If a source has several weights, the largest is used. Duplicate rows are each counted and
    sampled equally often. Empty input gives an empty mixture, and other columns pass through unchanged.
    """
    if budget_share < 0 or most_epochs <= 0:
        raise ValueError(
            "The budget cannot be negative, and the most epochs must be positive"
        )
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    sized = scratch.stage(
        documents.select(
            col("doc_id").cast("long"),
            _source_column(),
            _sampling_key(seed),
            word_count,
        )
    )
    return Mixture(
        documents, sized, _plan_sources(sized, weights, budget_share, most_epochs), seed
    )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, assigning the weights round-robin to sources in code point order, nulls last."""
    sources = (
        documents.select(_source_column())
        .distinct()
        .withColumns({"unnamed": isnull("source"), "one": lit(1)})
    )
    sort_cols = ["unnamed", "source"]
    ranked = with_running_total(
        slice_evenly(sources, [], sort_cols), [], sort_cols, "one"
    )
    weight_idx = ((col("running_total") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in weight_cycle]), weight_idx).alias(
            "weight"
        ),
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _sampling_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _repeat_count() -> Column:
    in_partial_epoch = (col("draw") < col("first_left_out")) | (
        col("draw") == col("closing_draw")
    )
    return (col("whole_epochs") + when(in_partial_epoch, 1).otherwise(0)).cast("int")


@scratch.tidy
def _plan_sources(
    sized: DataFrame, weights: DataFrame, budget_share: float, most_epochs: float
) -> DataFrame:
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), salt_mask("draw")
    )
    weight = col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy(_source_column())
        .agg(F.max(weight).alias("weight"))
    )
    sources, metrics = scratch.stage_with_metrics(
        join_null_safe(sources, valid_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        ),
        words=F.sum("source_size"),
    )
    cap = col("source_size") * float(most_epochs)
    words_per_weight = _solve_words_per_weight(
        sources, cap, budget=(metrics["words"] or 0) * budget_share
    )
    sources = sources.withColumn("target", least(cap, col("weight") * words_per_weight))
    sources = sources.withColumn(
        "whole_epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )

    cutoffs = scratch.stage(_find_partial_epoch_cutoffs(sized, sources))
    source_plans = join_null_safe(
        sources, cutoffs.select("source", "first_left_out"), ["source"], "left"
    )
    return join_null_safe(
        source_plans, _find_gap_filling_keys(sized, cutoffs), ["source"], "left"
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the words per unit of weight for uncapped sources, raising it until no more sources reach their cap."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _group_by_sampling_key(sized: DataFrame) -> DataFrame:
    """Sum sizes by source and sampling key. Duplicate rows share a key, so they are included or excluded together."""
    return sized.groupBy("source", "draw").agg(F.sum("size").alias("size"))


def _find_partial_epoch_cutoffs(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the first sampling key that overshoots each source's partial epoch, and the ``gap`` left to fill."""
    partial_epoch_words = (
        col("target") - col("whole_epochs") * col("source_size")
    ).alias("wanted")
    slice_id = shiftright("draw", 64 - _SLICE_BITS)
    slices = slice_totals(sized.withColumn(SLICE, slice_id), ["source"], "size")
    slices = join_null_safe(
        slices,
        sources.select("source", "lanes", partial_epoch_words).filter("wanted > 0"),
        ["source"],
    )
    cutoff_slices = slices.filter("before <= wanted AND wanted < through")
    key_totals = with_running_total(
        _group_by_sampling_key(sized).withColumn(SLICE, slice_id),
        ["source"],
        ["draw"],
        "size",
        cutoff_slices,
    )
    key_totals = key_totals.withColumn(
        "gap", col("wanted") - (col("running_total") - col("size"))
    )
    return key_totals.filter("0 <= gap AND gap < size").select(
        "source", "lanes", "gap", col("draw").alias("first_left_out")
    )


def _find_gap_filling_keys(sized: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return each source's unselected sampling key whose size is closest to the gap, if adding it reduces the error."""
    candidates = join_salted(
        _group_by_sampling_key(sized), cutoffs, "source", "draw"
    ).filter("draw >= first_left_out AND size < 2 * gap")
    best_fit_key = min_by("draw", struct(F.abs(col("size") - col("gap")), "draw"))
    return candidates.groupBy("source").agg(best_fit_key.alias("closing_draw"))
