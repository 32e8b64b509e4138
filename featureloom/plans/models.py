"""Jobs that train, evaluate and apply random forests.

The training jobs save their models in ``output/models``, with medians, scaling, predictor order,
label codes and a ``report.json`` of metrics and importances. Load them with ``ForestModel.load``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.times import timestamp_lit
from featureloom.learning.forest import ForestModel, ForestSettings
from featureloom.learning.promotion import retrain
from featureloom.learning.scoring import score
from featureloom.learning.selection import forest_importances
from featureloom.learning.splits import SEED, SPLIT, TEST_FRACTION, split_by_time
from featureloom.learning.trainer import VALUE_CLASS, ModelTrainer
from featureloom.learning.training import TrainingResult, train_forest
from featureloom.operators.activity import ACTIVITY_FEATURES, MEAN_AMOUNT
from featureloom.operators.point_in_time import join_as_of
from featureloom.operators.purchases import CATEGORIES, summarize_purchases
from featureloom.operators.serving import collect_feature_names, get_feature_vectors
from featureloom.plans.defaults import (
    BASELINE_TIME,
    CHURN_FEATURES,
    DEFAULT_AS_OF,
    COUNT_FEATURES,
    TRAINING_TIME,
)
from featureloom.session import run_concurrently
from featureloom.sources.datasets import read_dataset, repartition_small_scan
from featureloom.sources.files import Location
from featureloom.sources.workspace import resolve_output_folder
from featureloom.store.feature_store import LATEST_VIEW, FeatureStore
from featureloom.store.setup import set_up


def train_spend_regressor(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    target: str = MEAN_AMOUNT,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Predict each entity's 30-day mean amount from its other stored features.

    Returns actual and predicted values for every entity with a ``target`` value. ``test_share`` is
    the fraction of those entities held out for testing.
    """
    trainer = ModelTrainer(read_dataset(spark, data_dir, "feature_store"))
    result = trainer.train_regression_model(target, test_share, seed)
    return _save_model(result, output, "spend_regressor").predictions


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    target: str = MEAN_AMOUNT,
    old_as_of: datetime = BASELINE_TIME,
    as_of: datetime = DEFAULT_AS_OF,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Retrain the spend model, compare it with the previous model and promote the better one.

    Both are evaluated on the same held-out entities using current features. Both are saved as
    versions of ``models/promoted_regressor``; loading that path returns the promoted version.
    """
    log = read_dataset(spark, data_dir, "feature_store")
    comparison = retrain(
        log, target, old_as_of, as_of, test_share, ForestSettings(seed=seed)
    )
    comparison.save(
        resolve_output_folder(spark, output) / "models" / "promoted_regressor"
    )
    return comparison.predictions()


def train_high_value_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    target: str = VALUE_CLASS,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Label entities High or Low Value by a median split on mean amount, and predict the label.

    The mean amount is also a predictor (target leakage), so high accuracy validates the pipeline,
    not predictive power. If ``target`` is a stored feature, its values are the labels instead.
    """
    trainer = ModelTrainer(read_dataset(spark, data_dir, "feature_store"))
    result = trainer.train_classification_model(target, test_share, seed)
    _save_model(result, output, "value_classifier")
    return _select_class_predictions(result, "label", "predicted_label")


def score_entities(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model_path: str | None = None,
    entity_ids: Sequence[str] = (),
) -> DataFrame:
    """Score all entities, or only ``entity_ids``, and return predictions with their inputs.

    Without ``model_path``, a mean amount regressor is first trained on the two 30-day counts.
    Requested IDs missing from the store are written to the ``output/unknown_entities`` table.
    """
    output_dir = resolve_output_folder(spark, output)
    log = read_dataset(spark, data_dir, "feature_store")
    if model_path:
        model = ForestModel.load(Location(spark, model_path))
    else:
        trainer = ModelTrainer(log, [MEAN_AMOUNT, *COUNT_FEATURES])
        model = _save_model(
            trainer.train_regression_model(), output_dir.path, "count_regressor"
        ).model
    return score(model, log, entity_ids, unknown_at=output_dir / "unknown_entities")


def transactions_to_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build a store from raw transactions, train both models on it and score every customer.

    Runs the pipeline end to end and returns each active customer's features, value class and both
    predictions.
    """
    store = FeatureStore(spark, resolve_output_folder(spark, output).path)
    transactions_df = repartition_small_scan(
        read_dataset(spark, data_dir, "customer_transactions")
    )
    set_up(store, transactions_df, as_of).raise_if_failed()

    trainer = ModelTrainer(store.scan(LATEST_VIEW), ACTIVITY_FEATURES)
    vectors_df, output = trainer.vectors, store.location.path
    regression, classification = run_concurrently(
        spark,
        lambda: _save_model(
            trainer.train_regression_model(), output, "spend_regressor"
        ),
        lambda: _save_model(
            trainer.train_classification_model(decimals=6), output, "value_classifier"
        ),
    )
    class_predictions_df = _select_class_predictions(
        classification, "label", "predicted_label"
    )
    scored_df = regression.model.predict(vectors_df).join(
        class_predictions_df, "entity_id"
    )
    predicted_amount = F.col("prediction").alias("predicted_amount")
    return scored_df.select(
        *vectors_df.columns, "label", predicted_amount, "predicted_label"
    )


def train_total_spent_regressor(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Predict each customer's total spend from their age and purchase behaviour.

    Features are computed directly from the sales data, bypassing the feature store.
    """
    features = [
        "total_spent",
        "total_purchases",
        "avg_purchase_amount",
        "days_since_last_purchase",
        "spent_last_30_days",
        "electronics_spent",
    ]
    features_df = _load_buyer_features(spark, data_dir, as_of, features)
    options = {"test_share": test_share, "settings": ForestSettings(seed=seed)}
    result = train_forest(features_df, "customer_id", "total_spent", **options)
    predictions_df = _save_model(result, output, "total_spent_regressor").predictions
    return predictions_df.withColumnRenamed("actual", "total_spent")


def train_segment_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    max_classes: int = ForestSettings.max_classes,
) -> DataFrame:
    """Predict each customer's segment from their age and purchase behaviour.

    Segment names are not normalized, so each spelling is a separate class. Customers with no
    segment or no sales are excluded.
    """
    features = ["total_purchases", "total_spent", "avg_purchase_amount"]
    features += [f"{category.lower()}_purchases" for category in CATEGORIES]
    features_df = _load_buyer_features(spark, data_dir, DEFAULT_AS_OF, features)
    settings = ForestSettings(max_classes=max_classes, seed=seed)
    options = {"classify": True, "test_share": test_share, "settings": settings}
    result = train_forest(features_df, "customer_id", "customer_segment", **options)
    _save_model(result, output, "segment_classifier")
    return _select_class_predictions(result, "customer_segment", "predicted_segment")


def train_churn_point_in_time(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    test_from: datetime = TRAINING_TIME,
    seed: int = SEED,
) -> DataFrame:
    """Train a churn classifier on point-in-time features and score all label events.

    Labels at or after ``test_from`` form an out-of-time test set, which mirrors production use on
    future data.
    """
    labels_df = read_dataset(spark, data_dir, "label_events").dropna(
        subset=["churned", "label_ts"]
    )
    features_df = join_as_of(
        labels_df, read_dataset(spark, data_dir, "feature_store"), CHURN_FEATURES
    )
    split = split_by_time(F.col("label_ts"), timestamp_lit(test_from))
    options = {"classify": True, "split": split, "settings": ForestSettings(seed=seed)}
    result = train_forest(features_df, "label_id", "churned", CHURN_FEATURES, **options)
    churn_probability = F.coalesce(
        F.try_element_at("probabilities", F.lit(1)), F.lit(0.0)
    )
    return _save_model(result, output, "churn_classifier").predictions.select(
        "label_id",
        SPLIT,
        F.col("actual").alias("churned"),
        churn_probability.alias("churn_score"),
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, *, target: str = MEAN_AMOUNT
) -> DataFrame:
    """Rank stored features by random forest importance for ``target`` (default: mean amount).

    Unlike correlation, this captures nonlinear effects and interactions. Importances sum to 1.
    """
    log = read_dataset(spark, data_dir, "feature_store")
    vectors_df = get_feature_vectors(log, sorted({target, *collect_feature_names(log)}))
    return forest_importances(vectors_df, "entity_id", target)


def _load_buyer_features(
    spark: SparkSession, data_dir: str, as_of: datetime, features: Sequence[str]
) -> DataFrame:
    """Load customers with at least one sale, joined with the requested purchase features."""
    summary_df = summarize_purchases(
        read_dataset(spark, data_dir, "sales_data"), as_of, features
    )
    return read_dataset(spark, data_dir, "customers").join(summary_df, "customer_id")


def _save_model(
    result: TrainingResult, output: str | None, name: str
) -> TrainingResult:
    result.save(
        resolve_output_folder(result.rows.sparkSession, output) / "models" / name
    )
    return result


def _select_class_predictions(
    result: TrainingResult, label_col: str, prediction_col: str
) -> DataFrame:
    return result.predictions.select(
        result.key,
        SPLIT,
        F.col("actual").alias(label_col),
        result.model.label_code("actual").alias("label_code"),
        F.col("prediction").alias(prediction_col),
    )
