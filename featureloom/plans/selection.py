"""Jobs for train/test splitting, feature selection and model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.columns import select_exact_columns
from featureloom.functions.times import day_of_week
from featureloom.functions.values import threshold_flag
from featureloom.learning import fallbacks, metrics, selection
from featureloom.learning.splits import SEED, TEST_FRACTION, train_test_split
from featureloom.operators.activity import HIGH_VALUE_COUNT, MEAN_AMOUNT, TX_COUNT
from featureloom.operators.serving import get_feature_vectors
from featureloom.operators.versions import get_latest_values
from featureloom.plans.defaults import PURCHASE_FEATURES, SERVED_FEATURES
from featureloom.sources.datasets import read_dataset

LINEAR_PREDICTORS = (TX_COUNT, HIGH_VALUE_COUNT, *PURCHASE_FEATURES)
CUSTOMER_ATTRIBUTES = ("customer_segment", "gender", "city", "country")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Randomly split the labelled rows into train and test sets of exact sizes.

    The split is deterministic for a given seed, regardless of input order or partitioning.
    """
    return train_test_split(
        _read_labels(spark, data_dir), "label_id", test_share=test_share, seed=seed
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Split the labelled rows into train and test sets, stratified by churn label.

    Without stratification the class balance varies, which makes test scores harder to compare.
    """
    return train_test_split(
        _read_labels(spark, data_dir),
        "label_id",
        test_share=test_share,
        seed=seed,
        stratify="churned",
    )


def entity_id_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive placeholder features from the entity ID: its ordinal index and a hash bucket.

    They carry no signal and exist only so training can run on a store with a single feature.
    """
    return fallbacks.id_features(read_dataset(spark, data_dir, "feature_store"))


def derive_fallback_target(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Build a synthetic regression target: the 30-day mean amount with seeded Gaussian noise.

    Use it to test a training pipeline before real labels are available.
    """
    vectors = fallbacks.target_base_vectors(
        read_dataset(spark, data_dir, "feature_store")
    )
    with_target = fallbacks.with_noisy_target(vectors, "target", seed)
    return select_exact_columns(with_target, ["entity_id", "base_value", "target"])


def correlation_scores(
    spark: SparkSession, data_dir: str, *, target: str = MEAN_AMOUNT
) -> DataFrame:
    """Compute each feature's Pearson correlation with ``target`` (default: 30-day mean amount).

    This is a cheap first-pass ranking that only captures linear relationships. Each correlation
    uses the entities that have both values.
    """
    feature_log = read_dataset(spark, data_dir, "feature_store")
    return selection.correlations(get_latest_values(feature_log), target)


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square statistic of each categorical customer attribute against churn.

    A statistic far above its degrees of freedom indicates an informative attribute.
    """
    # Pre-aggregate to one row per customer and label so that hot keys do not skew the join.
    label_counts = (
        read_dataset(spark, data_dir, "label_events")
        .groupBy(F.col("entity_id").alias("customer_id"), "churned")
        .agg(F.count("*").alias("labels"))
    )
    observations = label_counts.join(
        read_dataset(spark, data_dir, "customers"), "customer_id"
    )
    return selection.chi_square(
        observations, CUSTOMER_ATTRIBUTES, "churned", weight="labels"
    )


def mutual_information_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score channel, customer, weekday and hour by mutual information with the high-value flag.

    The score is biased towards high-cardinality features, even unrelated ones, so the distinct
    count is reported alongside it.
    """
    transactions = read_dataset(spark, data_dir, "customer_transactions").dropna(
        subset="transaction_ts"
    )
    observations = transactions.withColumns(
        {
            "day_of_week": day_of_week("transaction_ts"),
            "hour_of_day": F.hour("transaction_ts"),
            "high_value": threshold_flag("amount"),
        }
    )
    features = ["channel", "customer_id", "day_of_week", "hour_of_day"]
    return selection.mutual_information(observations, features, "high_value")


def lasso_selection(
    spark: SparkSession, data_dir: str, *, penalty: float = 1.0
) -> DataFrame:
    """Select predictors of the 30-day mean amount using lasso (L1) regularization.

    A larger ``penalty`` selects fewer predictors. Only entities with all eight features are used.
    """
    vectors = get_feature_vectors(
        read_dataset(spark, data_dir, "feature_store"), SERVED_FEATURES
    )
    return selection.lasso_weights(vectors, LINEAR_PREDICTORS, MEAN_AMOUNT, penalty)


def recursive_elimination(
    spark: SparkSession, data_dir: str, *, keep: int = 3
) -> DataFrame:
    """Select predictors of the 30-day mean amount using recursive feature elimination.

    Refitting after each step lets a predictor absorb the weight of a dropped, correlated one. Only
    entities with all eight features are used.
    """
    vectors = get_feature_vectors(
        read_dataset(spark, data_dir, "feature_store"), SERVED_FEATURES
    )
    return selection.recursive_feature_elimination(
        vectors, LINEAR_PREDICTORS, MEAN_AMOUNT, keep
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared per model and split from logged predictions.

    A test error well above the training error indicates overfitting.
    """
    predictions = read_dataset(spark, data_dir, "prediction_log")
    group_cols = ["model_name", "split"]
    return metrics.regression_report(
        predictions, group_cols, "actual_value", "predicted_value"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and per-class metrics for each model and split from logged predictions.

    Per-class metrics reveal poor performance on minority classes that accuracy hides.
    """
    predictions = read_dataset(spark, data_dir, "prediction_log")
    group_cols = ["model_name", "split"]
    return metrics.classification_report(
        predictions, group_cols, "actual_class", "predicted_class"
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_dataset(spark, data_dir, "label_events")
    return labels.filter(F.isnotnull("churned")).select("label_id", "churned")
