"""Fallback targets and predictors for when the store lacks those a model requires."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.columns import alias_by_position
from featureloom.functions.hashing import hash_bucket, standard_normal
from featureloom.learning.splits import SEED
from featureloom.learning.training import columns_with_values
from featureloom.operators.activity import MEAN_AMOUNT, TX_COUNT
from featureloom.operators.quantiles import compute_column_medians
from featureloom.operators.serving import pivot_features
from featureloom.operators.versions import get_non_null_latest_values
from featureloom.sources.workspace import materialize
from featureloom.transforms.encoding import build_label_mapping

HIGH_VALUE, LOW_VALUE = VALUE_CLASSES = ("High Value", "Low Value")
ID_HASH_BUCKETS = 1_000

# Base features for a synthetic target in priority order, each with its scale factor and noise
# standard deviation. The default pair applies to any other feature.
_TARGET_BASES = {MEAN_AMOUNT: (1.0, 10.0), TX_COUNT: (50.0, 20.0)}
_DEFAULT_TARGET_BASE = (10.0, 50.0)


def with_value_class(
    features_df: DataFrame, label_col: str, decimals: int | None = None
) -> DataFrame:
    """Label rows ``High Value`` if strictly above the median mean amount, else ``Low Value``.

    If no entity has a mean amount, the first feature by name is used. Rounding to ``decimals``
    first keeps means that differ only by floating-point error in the same class.
    """
    available_features = _features_with_values(features_df)
    base_feature = (
        MEAN_AMOUNT if MEAN_AMOUNT in available_features else available_features[0]
    )
    aliased_df, columns = alias_by_position(features_df)
    value = (
        columns[base_feature]
        if decimals is None
        else F.round(columns[base_feature], decimals)
    )
    value_class = F.when(value > _median(aliased_df, value), HIGH_VALUE).otherwise(
        LOW_VALUE
    )
    return aliased_df.select("*", value_class).toDF(*features_df.columns, label_col)


def target_base_vectors(log_df: DataFrame) -> DataFrame:
    """Return the base feature for ``with_noisy_target`` for each entity with any non-null value."""
    latest_df = materialize(get_non_null_latest_values(log_df))
    feature_name = F.col("feature_name")
    preferred_features = (
        F.min(F.when(feature_name == base_feature, feature_name))
        for base_feature in _TARGET_BASES
    )
    (base_feature,) = latest_df.agg(
        F.coalesce(*preferred_features, F.min(feature_name))
    ).first()
    return pivot_features(latest_df, [] if base_feature is None else [base_feature])


def with_noisy_target(
    features_df: DataFrame, target: str, seed: int = SEED
) -> DataFrame:
    """Add ``base_value``, the scaled preferred feature, and a target of that plus Gaussian noise.

    Nulls are imputed with the feature's median. The noise depends only on ``entity_id`` and seed.
    """
    available_features = _features_with_values(features_df)
    base_feature = next(
        (name for name in _TARGET_BASES if name in available_features),
        available_features[0],
    )
    scale, noise_stddev = _TARGET_BASES.get(base_feature, _DEFAULT_TARGET_BASE)
    aliased_df, columns = alias_by_position(features_df)
    base_value = scale * F.coalesce(
        columns[base_feature], _median(aliased_df, columns[base_feature])
    )
    noisy_target = base_value + noise_stddev * standard_normal(
        columns["entity_id"], seed
    )
    return aliased_df.select("*", base_value, noisy_target).toDF(
        *features_df.columns, "base_value", target
    )


def id_features(entities_df: DataFrame) -> DataFrame:
    """Return each distinct ``entity_id`` with its sorted index and a stable hash bucket."""
    indexed_df = build_label_mapping(entities_df, ["entity_id"], "entity_id_numeric")
    return indexed_df.withColumn(
        "entity_id_hash", hash_bucket("entity_id", ID_HASH_BUCKETS)
    )


def _features_with_values(features_df: DataFrame) -> list[str]:
    if available_features := columns_with_values(features_df):
        return available_features
    raise ValueError("the store holds no feature values")


def _median(df: DataFrame, value: Column) -> Column:
    return F.lit(
        compute_column_medians(df.select(value.alias("value")), ["value"])["value"]
    )
