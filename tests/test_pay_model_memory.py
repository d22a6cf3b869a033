"""Driver memory usage of the pay models. All skills and salaries are synthetic."""

import logging
import math
import re

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, explode, lit, percentile_approx

from joblens.learning import features
from joblens.learning.fair_pay import impute_missing_salaries, with_salary_prediction
from joblens.learning.holdout import log_metrics
from tests.samples import listing
from tests.shuffles import measure_shuffle
from tests.support import values


def test_driver_holds_at_most_one_coefficient_per_feature(spark, data, monkeypatch):
    models, original_fit = [], LinearRegression.fit

    def spy_fit(*args):
        models.append(original_fit(*args))
        return models[-1]

    monkeypatch.setattr(LinearRegression, "fit", spy_fit)
    rows = [
        listing(str(i), skills=f"tool {i}", salary_min=80_000 + i) for i in range(100)
    ]
    data.add("remote_listings", rows).add(
        "specialty_rules", [dict(priority=1, label="Backend", pattern="developer")]
    )
    train_count = (
        impute_missing_salaries(spark, data.complete().path)
        .filter("role = 'train'")
        .count()
    )
    # Each listing has a unique skill and title token. All share a source, specialty, location, employer and title token.
    assert [
        train_count / 2 < model.numFeatures <= 2 * train_count + 5 for model in models
    ] == [True]


def test_compact_features_drop_only_dimensions_unused_by_vocabulary(spark):
    skills = [[f"tool {i * step % 300}" for step in range(i % 6)] for i in range(300)]
    df = spark.createDataFrame(enumerate(skills), "id long, skills array<string>")
    train_df = df.filter("id < 100")
    vocabulary = train_df.select(explode("skills")).distinct()
    vocab_size = vocabulary.count()

    def collect_feature_columns(features_df):
        return np.array(
            [row["features"].toArray() for row in features_df.orderBy("id").collect()]
        ).T

    hashed = collect_feature_columns(
        features.with_hashed_features(df, "skills", vocab_size, 128)
    )
    compact = collect_feature_columns(
        features.with_compact_hashed_features(df, "skills", vocabulary, vocab_size, 128)
    )
    assert sorted(compact.tolist()) == sorted(
        hashed[hashed[:, :100].any(axis=1)].tolist()
    )
    assert len(compact) < vocab_size


def test_empty_vocabulary_yields_nonempty_feature_vector(spark):
    df = spark.createDataFrame([([],)], "skills array<string>")
    encoded_df = features.with_compact_hashed_features(
        df, "skills", df.select(explode("skills")), 0, 128
    )
    assert encoded_df.first()["features"].size > 0


def test_rare_feature_tables_are_never_broadcast(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    offers = [
        (i, "train", 80_000.0 * (1 + i % 2), ["source=feed", f"employer={i % 10}"])
        for i in range(300)
    ]
    df = spark.createDataFrame(
        offers, "id long, role string, salary_mid double, traits array<string>"
    )
    predictions = measure_shuffle(
        spark, tmp_path / "log", lambda: with_salary_prediction(df, most_common=1)
    ).result
    assert len(predictions) == 300
    assert all(
        math.isclose(row["predicted"], row["salary_mid"], rel_tol=0.1)
        for row in predictions
    )
    assert (tmp_path / "log" / "events").read_text(encoding="utf-8").count(
        "BroadcastExchange"
    ) == 0


def test_log_metrics_does_not_send_quantile_sketches_to_driver(spark, tmp_path, caplog):
    errors = spark.range(100_000, numPartitions=8).select(
        lit("test").alias("role"), (col("id") / 1e5).alias("by")
    )

    def evaluate():
        return (
            log_metrics(errors, "Model", median=percentile_approx("by", 0.5))
            .groupBy()
            .count()
        )

    with caplog.at_level(logging.INFO, "joblens"):
        assert measure_shuffle(spark, tmp_path / "log", evaluate).result == [(100_000,)]
    assert "Model on 100000 test rows: median 0.500" in caplog.messages
    events = (tmp_path / "log" / "events").read_text(encoding="utf-8")
    assert max(map(int, re.findall(r'"Result Size":(\d+)', events))) < 20_000
