"""Jobs that report on the contents and health of the feature log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from featureloom.operators import monitoring, point_in_time, versions
from featureloom.plans.defaults import BASELINE_TIME, CHURN_FEATURES, DEFAULT_AS_OF
from featureloom.sources.datasets import read_dataset


def feature_store_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the store's current entities and values.

    Statistics are aggregated across all features, so use this to sanity-check a load rather than
    to profile the data.
    """
    return monitoring.compute_store_statistics(_read_feature_log(spark, data_dir))


def feature_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each defined or stored feature with its description, sources, coverage and last update.

    Includes both features that are defined but never written and features that are written without
    a definition.
    """
    definitions_df = read_dataset(spark, data_dir, "feature_definitions")
    return monitoring.build_feature_registry(
        definitions_df, _read_feature_log(spark, data_dir)
    )


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature version with its version number, validity interval and value change.

    Intervals are contiguous per entity and feature, and the latest one is open-ended.
    """
    return versions.build_version_history(_read_feature_log(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's null rate, mean, standard deviation, range and exact quartiles.

    Uses only the latest version per entity, so the profile reflects the values being served.
    """
    return monitoring.profile_features(_read_feature_log(spark, data_dir))


def approx_daily_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's daily distribution with approximate quantiles and entity counts.

    Scans the full log in one pass and helps identify the day a producer started writing bad data.
    """
    return monitoring.profile_features_by_day(_read_feature_log(spark, data_dir))


def feature_drift(
    spark: SparkSession, data_dir: str, *, baseline_time: datetime = BASELINE_TIME
) -> DataFrame:
    """Measure each feature's drift since ``baseline_time`` as a population stability index (PSI).

    A PSI of 0 means no drift; values above about 0.25 usually call for retraining.
    """
    return monitoring.compute_drift(_read_feature_log(spark, data_dir), baseline_time)


def feature_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    deviations: float = monitoring.OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return current values whose absolute per-feature z-score exceeds ``deviations`` (default 3).

    These outliers are candidates for review. A feature with a single value has no outliers.
    """
    return monitoring.detect_anomalies(_read_feature_log(spark, data_dir), deviations)


def feature_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find customer features that are missing or have exceeded their TTL.

    Returns one row for each combination of known customer and defined feature that needs a
    refresh.
    """
    customers_df = read_dataset(spark, data_dir, "customers")
    definitions_df = read_dataset(spark, data_dir, "feature_definitions")
    return monitoring.find_missing_or_stale_features(
        customers_df, definitions_df, _read_feature_log(spark, data_dir), as_of
    )


def training_serving_skew(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = CHURN_FEATURES
) -> DataFrame:
    """Count mismatches between each feature's training values and those available at serving time.

    A high count means that offline metrics will overestimate model performance.
    """
    labels_df = read_dataset(spark, data_dir, "label_events")
    definitions_df = read_dataset(spark, data_dir, "feature_definitions")
    feature_ttls = point_in_time.get_feature_ttls(definitions_df, features)
    return point_in_time.compute_serving_skew(
        labels_df, _read_feature_log(spark, data_dir), features, feature_ttls
    )


def _read_feature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "feature_store")
