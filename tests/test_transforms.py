"""Tests that fitted transforms can be saved, loaded and applied to unseen data."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException

from featureloom.plans import transforms
from featureloom.plans.monitoring import approx_daily_feature_profile
from featureloom.plans.shared_sql import non_null_latest_values_sql
from featureloom.sources.datasets import read_dataset
from featureloom.transforms.binning import (
    EqualWidthBins,
    FeatureQuantileBins,
    QuantileBins,
)
from featureloom.transforms.encoding import LabelEncoder, TargetEncoder
from featureloom.transforms.imputation import Imputer, LinearRegressionImputer
from featureloom.transforms.scaling import ColumnScale, FeatureScaler, StandardScaler
from tests.support import assert_matches_sql, assert_same_rows, make_df

AMOUNTS = [15.0, 85.0, 200.0, 300.0]


@pytest.fixture
def reloaded(folder):
    """Return a function that saves a fitted transform and loads it back."""

    def save_and_load(transform):
        transform.save(folder)
        return type(transform).load(folder)

    return save_and_load


def make_numeric_df(spark, values):
    return make_df(spark, "x double", zip(values))


def evaluate(spark, column, values) -> list:
    return [
        value for (value,) in make_numeric_df(spark, values).select(column).collect()
    ]


def test_imputer_fills_with_median_mean_and_smallest_mode(spark, reloaded):
    schema = "a double, b double, c string, d double"
    train_df = make_df(
        spark, schema, [(x, x, c) for x, c in zip(AMOUNTS, ["b", "", "b", ""])]
    )
    imputer = reloaded(Imputer.fit(train_df, median=["a", "d"], mean=["b"], mode=["c"]))
    imputed_df = imputer.apply(make_df(spark, schema, [(), (1.0, 2.0, "z", 3.0)]))
    assert_same_rows(imputed_df, [(142.5, 150.0, "", None), (1.0, 2.0, "z", 3.0)])


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1, 3.0), (2, 5.0), (None, 99.0)], 21.0),
        ([(1, 3.0), (1, 5.0)], 4.0),
        ([(1, None)], None),
    ],
    ids=["sloped", "flat", "nothing complete"],
)
def test_linear_regression_imputer(spark, reloaded, points, expected):
    imputer = reloaded(
        LinearRegressionImputer.fit(make_df(spark, "x int, y double", points), "y", "x")
    )
    df = make_df(spark, "x int, y double", [(10, None), (None, None), (10, 1.0)])
    assert_same_rows(df.select(imputer.filled()), [(expected,), (None,), (1.0,)])


def test_standard_scaler_uses_population_stddev_and_handles_zero_variance(
    spark, reloaded
):
    df = make_df(spark, "x int, flat double", [(1, 0.1), (2, 0.1), (3, 0.1)])
    scaled_df = reloaded(StandardScaler.fit(df, ["x", "flat"])).apply(df)
    assert_same_rows(
        scaled_df, [(-math.sqrt(1.5), 0.0), (0.0, 0.0), (math.sqrt(1.5), 0.0)]
    )


def test_column_scale_uses_sample_stddev_and_returns_null_for_zero_variance(
    spark, reloaded
):
    scale = reloaded(ColumnScale.fit(make_numeric_df(spark, AMOUNTS), "x"))
    assert evaluate(spark, scale.min_max(), AMOUNTS) == pytest.approx(
        [0, 70 / 285, 185 / 285, 1]
    )
    assert evaluate(spark, scale.z_score(), [275.7643]) == pytest.approx([1])
    constant_scale = reloaded(ColumnScale.fit(make_numeric_df(spark, [0.1] * 3), "x"))
    assert evaluate(spark, constant_scale.min_max(), [0.1]) == [None]
    assert evaluate(spark, constant_scale.z_score(), [0.1]) == [None]


def test_bins_handle_boundary_and_out_of_range_values(spark, reloaded):
    train_df = make_numeric_df(spark, [0.0, 10.0, 20.0, 30.0, 40.0])
    values = [-1e300, 10.0, 40.0, 1e300, None]
    equal_width_bins = reloaded(EqualWidthBins.fit(train_df, "x", 4))
    assert evaluate(spark, equal_width_bins.bin(), values) == [1, 2, 4, 4, None]
    quantile_bins = reloaded(QuantileBins.fit(train_df, "x", 4))
    assert evaluate(spark, quantile_bins.bin(), values) == [1, 1, 4, 4, None]


def test_long_format_transforms_return_null_for_unseen_features(spark, reloaded):
    schema = "feature_name string, feature_value double"
    train_df = make_df(spark, schema, [("a", 1.0), ("a", 5.0)])
    test_df = make_df(spark, schema, [("a", 7.0), ("new", 7.0)])
    scaled_df = reloaded(FeatureScaler.fit(train_df)).apply(test_df)
    binned_df = reloaded(FeatureQuantileBins.fit(train_df, 2)).apply(scaled_df)
    assert_same_rows(binned_df, [("a", 7.0, 2.0, 2), ("new", 7.0, None, None)])


def test_label_encoder_round_trips_and_rejects_unseen_labels(spark, reloaded):
    df = make_df(
        spark, "label string", zip(["Low Value", "High Value", None, "Low Value"])
    )
    encoder = reloaded(LabelEncoder.fit(df, ["label"], "code"))
    encoded_df = encoder.apply(df).select("code")
    assert_same_rows(encoded_df, zip([1, 0, None, 1]))
    assert_same_rows(encoder.decode(encoded_df).select("label"), df)
    with pytest.raises(SparkRuntimeException, match="no code was fitted.*low value"):
        encoder.apply(make_df(spark, "label string", [("low value",)])).collect()


def test_target_encoder_uses_global_mean_for_unseen_categories(spark, reloaded):
    train_df = make_df(
        spark, "c string, y double", [("a", 1.0), ("a", 3.0), (None, 8.0), ("b", None)]
    )
    encoder = reloaded(TargetEncoder.fit(train_df, "c", "y"))
    encoded_df = encoder.apply(
        make_df(spark, "c string", zip(["a", "b", "new", None])), "mean"
    )
    assert_same_rows(encoded_df, [("a", 2.0), ("b", 4.0), ("new", 4.0), (None, 4.0)])


def test_job_saves_fitted_transform_loadable_only_by_matching_class(
    spark, awkward_dir, folder
):
    transforms.equal_width_age_bins(spark, str(awkward_dir), output=folder.path)
    assert EqualWidthBins.load(folder / "age_bins") == EqualWidthBins("age", 4, -1, 123)
    with pytest.raises(TypeError, match="EqualWidthBins"):
        QuantileBins.load(folder / "age_bins")


def test_approximate_bins_stay_within_rank_error_bound(spark, any_data_dir):
    result_df = transforms.approx_equal_frequency_bins(spark, str(any_data_dir))
    latest_sql = f"SELECT entity_id, feature_name, feature_value FROM {non_null_latest_values_sql()}"
    assert_matches_sql(result_df.drop("value_bin"), latest_sql, any_data_dir)
    pairs_by_feature = defaultdict(list)
    for row in result_df.collect():
        pairs_by_feature[row.feature_name].append((row.feature_value, row.value_bin))
    for pairs in pairs_by_feature.values():
        values, bins = zip(*sorted(pairs))
        assert list(bins) == sorted(bins) and len(set(pairs)) == len(set(values))
        for value, value_bin in pairs:
            pct_rank = bisect_left(values, value) / len(values)
            tol = 0.01 + 1 / len(values)
            assert (
                math.floor(10 * (pct_rank - tol))
                < value_bin
                <= math.floor(10 * (pct_rank + tol)) + 1
            )


def test_daily_sketches_stay_within_error_bounds(spark, any_data_dir):
    rows_by_feature_date = defaultdict(list)
    for row in read_dataset(spark, str(any_data_dir), "feature_store").collect():
        if row.feature_name is not None and row.feature_ts is not None:
            rows_by_feature_date[row.feature_name, row.feature_ts.date()].append(row)
    for profile in approx_daily_feature_profile(spark, str(any_data_dir)).collect():
        rows = rows_by_feature_date.pop((profile.feature_name, profile.feature_date))
        values = sorted(
            row.feature_value for row in rows if row.feature_value is not None
        )
        entity_count = len({row.entity_id for row in rows} - {None})
        assert (profile.version_count, profile.null_count) == (
            len(rows),
            len(rows) - len(values),
        )
        assert abs(profile.approx_entities - entity_count) <= max(
            2, 0.05 * entity_count
        )
        for quantile, estimate in ((0.5, profile.p50), (0.95, profile.p95)):
            assert estimate in (values or [None])
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values)
    assert not rows_by_feature_date


def test_linear_regression_imputer_detects_constant_predictor_across_partitions(spark):
    df = spark.range(0, 3 * 49, 1, 3).selectExpr("1 AS x", "double(id) AS y")
    assert LinearRegressionImputer.fit(df, "y", "x") == LinearRegressionImputer(
        "y", "x", 0.0, 73.0
    )
