"""Tests for linear feature selection against NumPy, and for fallback targets and predictors."""

import math
from collections import Counter

import numpy as np
import pytest

from featureloom.learning.fallbacks import with_noisy_target, with_value_class
from featureloom.learning.selection import (
    Covariances,
    recursive_feature_elimination,
    lasso_weights,
)
from featureloom.plans import selection, serving_sql
from featureloom.plans.selection import LINEAR_PREDICTORS
from tests.shop import VECTORS
from tests.support import assert_same_rows, connect, make_df


def load_standardized_data(data_dir) -> tuple[np.ndarray, np.ndarray]:
    with connect(data_dir) as connection:
        pdf = connection.sql(serving_sql.CURRENT_VECTORS).df().dropna()
    x = pdf[list(LINEAR_PREDICTORS)].to_numpy()
    y = pdf["avg_tx_amount_30d"].to_numpy()
    return (x - x.mean(axis=0)) / x.std(axis=0), y - y.mean()


def test_lasso_weights_satisfy_kkt_conditions(spark, data_root):
    x, y = load_standardized_data(data_root / "sf0.01")
    rows = selection.lasso_selection(spark, str(data_root / "sf0.01")).collect()
    assert [row.feature_name for row in rows] == list(LINEAR_PREDICTORS)
    weights = np.array([r.coefficient for r in rows])
    active = np.array([r.selected for r in rows])
    negative_gradient = x.T @ (y - x @ weights) / len(y)
    assert active.any() and not active.all()
    assert negative_gradient[active] == pytest.approx(
        np.sign(weights[active]), abs=1e-8
    )
    assert (abs(negative_gradient[~active]) <= 1).all() and (
        weights[~active] == 0
    ).all()


def test_recursive_elimination_matches_least_squares_refitting(spark, data_root):
    x, y = load_standardized_data(data_root / "sf0.01")
    remaining, expected = list(range(7)), []
    while True:
        weights = dict(zip(remaining, np.linalg.lstsq(x[:, remaining], y)[0].tolist()))
        if len(remaining) == 3:
            break
        weakest = min(weights, key=lambda index: abs(weights[index]))
        remaining.remove(weakest)
        expected.append(
            (LINEAR_PREDICTORS[weakest], False, len(expected) + 1, weights[weakest])
        )
    expected += [
        (LINEAR_PREDICTORS[index], True, None, weights[index]) for index in remaining
    ]
    assert_same_rows(
        selection.recursive_elimination(spark, str(data_root / "sf0.01")), expected
    )


def test_constant_predictors_have_zero_weight_and_are_eliminated_first_in_name_order(
    spark,
):
    rows = [(0.1, 0.3, x, 5 * x) for x in (-1.0, 1.0) * 50] + [(None, 9.0, 9.0, 9.0)]
    df = make_df(spark, "b double, a double, x double, y double", rows).repartition(7)
    assert_same_rows(
        lasso_weights(df, "bax", "y"),
        [("a", 0.0, False), ("b", 0.0, False), ("x", 4.0, True)],
    )
    assert_same_rows(
        recursive_feature_elimination(df, "bax", "y", keep=1),
        [("a", False, 1, 0.0), ("b", False, 2, 0.0), ("x", True, None, 5.0)],
    )
    assert_same_rows(lasso_weights(df.limit(0), "x", "y"), [("x", 0.0, False)])


def test_constant_predictor_has_zero_weight_despite_rounding_error(spark):
    df = spark.range(0, 3 * 49, 1, 3).selectExpr("1D AS x", "double(id) AS y")
    assert_same_rows(lasso_weights(df, "x", "y"), [("x", 0.0, False)])


def test_value_class_is_low_for_median_or_null_values(spark):
    df = make_df(
        spark, "entity_id string, avg_tx_amount_30d double", [*VECTORS, ("idle",)]
    )
    high_value_df = with_value_class(df, "label").filter("label = 'High Value'")
    assert_same_rows(high_value_df.select("entity_id"), [("cust02",), ("cust04",)])


@pytest.mark.parametrize(
    ("names", "factor", "deviation"),
    [
        (["avg_tx_amount_30d", "tx_count_30d", "a"], 1, 10),
        (["tx_count_30d", "a", "avg_tx_amount_30d"], 50, 20),
        (["b", "c", "a"], 10, 50),
    ],
)
def test_noisy_target_uses_highest_priority_populated_feature(
    spark, names, factor, deviation
):
    num_rows = 3001
    columns = ["string(id)", "double(nullif(id, 0))", "1D", "double(null)"]
    vectors_df = spark.range(num_rows).selectExpr(*columns).toDF("entity_id", *names)
    noisy_df = with_noisy_target(vectors_df, "target").select(
        "entity_id", "base_value", "target"
    )
    rows = noisy_df.collect()
    assert all(
        row.base_value == factor * (int(row.entity_id) or num_rows / 2) for row in rows
    )

    noise = np.array([row.target - row.base_value for row in rows]) / deviation
    assert abs(noise.mean()) < 4.5 / math.sqrt(num_rows)
    assert abs(noise.std(ddof=1) - 1) < 3.5 / math.sqrt(num_rows)
    assert (abs(noise) < 1).mean() == pytest.approx(0.683, abs=0.03)
    repartitioned_df = with_noisy_target(vectors_df.repartition(5), "target")
    assert_same_rows(repartitioned_df.select(*noisy_df.columns), rows)


def test_fallback_target_covers_all_entities_with_feature_values(
    spark, awkward_dir, empty_dir
):
    rows = selection.derive_fallback_target(spark, str(awkward_dir)).collect()
    assert len(rows) == len({row.entity_id for row in rows}) > 30
    assert all(0 < abs(row.target - row.base_value) < 50 for row in rows)
    with pytest.raises(ValueError, match="no feature values"):
        selection.derive_fallback_target(spark, str(empty_dir))


def test_id_features_are_sorted_indices_and_stable_uniform_hashes(
    spark, data_root, as_if_large
):
    small, large = (
        sorted(selection.entity_id_features(spark, str(data_root / scale)).collect())
        for scale in ("sf0.001", "sf0.01")
    )
    with connect(data_root / "sf0.01") as connection:
        ids = (
            connection.sql("SELECT DISTINCT entity_id FROM feature_store")
            .df()
            .entity_id.dropna()
        )
    assert [(row.entity_id_numeric, row.entity_id) for row in large] == list(
        enumerate(sorted(ids))
    )
    hashes = {row.entity_id: row.entity_id_hash for row in large}
    assert set(hashes.values()) <= set(range(1000))
    assert max(Counter(hashes.values()).values()) <= 10 + len(hashes) / 500
    common_rows = [row for row in small if row.entity_id in hashes]
    assert common_rows and all(
        hashes[row.entity_id] == row.entity_id_hash for row in common_rows
    )


def test_lasso_raises_on_non_convergence():
    nearly_collinear = Covariances(
        np.array([[1, 1 - 1e-9], [1 - 1e-9, 1]]), np.array([1.0, 2.0])
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        nearly_collinear.lasso(0.1)
