"""Pay models with too many features to keep every coefficient on the driver. All skills and salaries are synthetic."""

import random

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from joblens.learning.fair_pay import impute_missing_salaries, predict_salary_range
from joblens.learning.rare_traits import fit_effects
from tests.samples import listing, posting
from tests.support import values

# Each team's salary can only be predicted from its 30 unique skills, giving 36,000 features in total.
TEAMS = [
    (", ".join(f"tool {team}-{i}" for i in range(30)), 80_000 * (1 + team % 2))
    for team in range(1200)
]


@pytest.fixture
def coefficients_on_driver(monkeypatch):
    feature_counts = []
    original_fit = LinearRegression.fit

    def spy_fit(*args):
        model = original_fit(*args)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(LinearRegression, "fit", spy_fit)
    return feature_counts


def test_salary_range_prediction_learns_all_features_with_bounded_driver_model(
    spark, data, coefficients_on_driver
):
    data.add(
        "posting_archive",
        [
            posting(skills=skills, salary_mid=pay)
            for skills, pay in TEAMS
            for _ in range(5)
        ],
    )
    ranges_df = predict_salary_range(spark, data.complete().path).filter(
        "role = 'test'"
    )
    predicted = [pay for _, pay in values(ranges_df, "posting_id", "predicted")]
    assert predicted == pytest.approx([pay for _, pay in TEAMS], rel=0.1)
    assert max(coefficients_on_driver) <= 1 << 18


def test_rare_feature_effects_match_ridge_regression(spark, many_tasks):
    rng = random.Random(3)
    rows = [
        (sorted(rng.sample(range(30), rng.choice([0, 1, 1, 2]))), rng.gauss(0, 1))
        for _ in range(100)
    ]
    design = np.array(
        [
            [feature in rare_features for feature in range(30)]
            for rare_features, _ in rows
        ],
        float,
    )
    expected = np.linalg.solve(
        design.T @ design + 3 * np.eye(30),
        design.T @ [residual for _, residual in rows],
    )
    effects = dict(
        values(
            fit_effects(
                spark.createDataFrame(rows, "rare array<long>, miss double"), 3.0, 1e-4
            )
        )
    )
    assert [effects.get(feature, 0) for feature in range(30)] == pytest.approx(
        expected, abs=0.02
    )


def test_salary_imputation_learns_all_features_with_bounded_driver_model(
    spark, data, coefficients_on_driver
):
    offers = [
        (skills, stated_pay)
        for skills, pay in TEAMS
        for stated_pay in (pay, pay, pay, pay, None)
    ]
    rows = [
        listing(str(i), skills=skills, salary_min=stated_pay)
        for i, (skills, stated_pay) in enumerate(offers)
    ]
    data.add("remote_listings", rows).add(
        "specialty_rules", [dict(priority=1, label="Backend", pattern="developer")]
    )
    imputed_df = impute_missing_salaries(spark, data.complete().path).filter(
        "role = 'missing'"
    )
    estimates = [pay for _, pay in values(imputed_df, "row_id", "estimate")]
    assert estimates == pytest.approx([pay for _, pay in TEAMS], rel=0.1)
    assert max(coefficients_on_driver) <= 1 << 18
