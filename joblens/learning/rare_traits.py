"""Linear model coefficients for rare features, stored in a DataFrame because their number grows with the data.

All joins here are sort-merge joins. Spark estimates table sizes from the compressed files, before arrays are exploded,
and would otherwise build a broadcast many times that size on the driver in every iteration.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from joblens import scratch
from joblens.operators.salting import join_salted, salt_mask, lookup_join_salted


def get_most_common_features(feature_counts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows of ``(trait, count)`` with the highest counts."""
    # Stage the result, because collecting a top-N directly sends every task's partial top-N to the driver.
    return scratch.stage(feature_counts.orderBy(desc("count"), "trait").limit(top_n))


def split_rare_features(rows: DataFrame, common_features: DataFrame) -> DataFrame:
    """Keep the features from `get_most_common_features` in ``traits`` and move the rest to ``rare`` as hashes."""
    common_names = [row["trait"] for row in common_features.collect()]
    with_rare = StopWordsRemover(
        inputCol="traits", outputCol="rare", stopWords=common_names, caseSensitive=True
    ).transform(rows)
    rare_hashes = sort_array(transform("rare", lambda feature: xxhash64(feature)))
    return with_rare.withColumns(
        {"traits": array_except("traits", "rare"), "rare": rare_hashes}
    )


@scratch.tidy
def fit_effects(rows: DataFrame, prior_rows: float, tolerance: float) -> DataFrame:
    """Return ``(trait, effect)`` from a ridge regression of the residual ``miss`` on the features in ``rare``.

    ``prior_rows`` is the L2 penalty. All coefficients are updated simultaneously, with each row weighted by its
    feature count in the step denominator to prevent overshooting. Iteration stops once a step's gain is at most
    ``tolerance`` times the cumulative gain.
    """
    residual_sums = (
        rows.filter(size("rare") > 0)
        .groupBy("rare")
        .agg(count("*").alias("rows"), F.sum("miss").alias("miss"))
    )
    initial_effects = transform(
        "rare", lambda feature: struct(feature.alias("trait"), lit(0.0).alias("effect"))
    )
    feature_sets = scratch.stage(
        residual_sums.select(
            xxhash64("rare").alias("bundle"),
            "rows",
            "miss",
            initial_effects.alias("effects"),
        )
    )
    step, total_gain = col("step"), 0.0
    while True:
        exploded = feature_sets.select(
            "bundle", "rows", "miss", size("effects").alias("traits"), inline("effects")
        )
        weight = F.sum(col("rows") * col("traits")) + prior_rows
        updates = exploded.groupBy("trait", "effect").agg(
            ((F.sum("miss") - prior_rows * col("effect")) / weight).alias("step"),
            weight.alias("weight"),
            salt_mask("bundle"),
        )
        updates, metrics = scratch.stage_with_metrics(
            updates.withColumn("effect", col("effect") + step),
            gain=F.sum(col("weight") * step * step),
        )
        gain = metrics["gain"] or 0.0
        total_gain += gain
        if not gain > tolerance * total_gain:
            return updates.select("trait", "effect")
        updates_by_set = join_salted(
            exploded.drop("effect").hint("merge"), updates, "trait", "bundle"
        ).groupBy("bundle", "rows")
        residual = (F.max("miss") - col("rows") * F.sum(step)).alias("miss")
        feature_sets = scratch.stage(
            updates_by_set.agg(
                residual, collect_list(struct("trait", "effect")).alias("effects")
            )
        )


def with_rare_effect(rows: DataFrame, effects: DataFrame) -> DataFrame:
    """Replace ``rare`` with ``rare_effect``, the sum of its features' ``effects``. Unseen features contribute zero."""
    rows = rows.withColumn("bundle", xxhash64("rare"))
    salt_cols = [name for name in rows.columns if name != "rare"]
    feature_sets = scratch.stage(
        rows.groupBy("bundle", "rare").agg(salt_mask(salt_cols).alias("row_lanes"))
    )
    exploded = feature_sets.select(
        "bundle", "row_lanes", explode("rare").alias("trait")
    ).hint("merge")
    effects_by_set = lookup_join_salted(exploded, effects, "trait", "bundle").groupBy(
        "bundle", col("row_lanes").alias("lanes")
    )
    effect_sums = effects_by_set.agg(F.sum("effect").alias("rare_effect")).hint("merge")
    return (
        join_salted(rows.drop("rare"), effect_sums, "bundle", salt_cols, "left")
        .fillna(0.0, "rare_effect")
        .drop("bundle")
    )
