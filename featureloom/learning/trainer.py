"""Model training and inference directly from a feature log."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from featureloom.functions.columns import select_exact_columns
from featureloom.learning.fallbacks import (
    VALUE_CLASSES,
    id_features,
    with_noisy_target,
    with_value_class,
)
from featureloom.learning.forest import ForestModel, ForestSettings
from featureloom.learning.scoring import score
from featureloom.learning.splits import SEED, TEST_FRACTION
from featureloom.learning.training import TrainingResult, numeric_columns, train_forest
from featureloom.operators.activity import MEAN_AMOUNT
from featureloom.operators.serving import get_feature_vectors, filter_entities
from featureloom.sources.workspace import materialize

VALUE_CLASS = "high_value_customer"


class ModelTrainer:
    """Trains random forests on the current values in a feature log or its latest view.

    Uses all features unless ``features`` is given. The feature vectors are materialized once, so
    every model from the same trainer uses the same snapshot.
    """

    def __init__(
        self,
        log: DataFrame,
        features: Sequence[str] | None = None,
        settings: ForestSettings = ForestSettings(),
    ):
        is_log = "created_at" in log.columns
        self.log = log if is_log else log.withColumn("created_at", log["feature_ts"])
        self.features = features
        self.settings = settings

    @cached_property
    def vectors(self) -> DataFrame:
        """Feature vectors, with one row per entity that has at least one feature value."""
        vectors_df = materialize(get_feature_vectors(self.log, self.features))
        if vectors_df.isEmpty():
            raise ValueError("the store holds no feature values")
        return vectors_df

    def train_regression_model(
        self,
        target_column: str = MEAN_AMOUNT,
        test_size: float = TEST_FRACTION,
        random_state: int = SEED,
        *,
        derive_target: bool = False,
    ) -> TrainingResult:
        """Train a regressor that predicts ``target_column`` from the other features.

        A missing target raises ``ValueError`` unless ``derive_target`` is set, which generates a
        noisy synthetic target. That is only suitable for smoke-testing a pipeline.
        """
        df = self.vectors
        if target_column not in df.columns:
            if not derive_target:
                raise ValueError(f"the store has no feature {target_column}")
            noisy_df = with_noisy_target(df, target_column, random_state)
            df = select_exact_columns(noisy_df, [*df.columns, target_column])
        return self._train(df, target_column, test_size, random_state)

    def train_classification_model(
        self,
        target_column: str = VALUE_CLASS,
        test_size: float = TEST_FRACTION,
        random_state: int = SEED,
        *,
        decimals: int | None = None,
    ) -> TrainingResult:
        """Train a classifier that predicts ``target_column`` from the other features.

        A missing target is derived by ``with_value_class``, which receives ``decimals``.
        """
        df, classes = self.vectors, None
        if target_column not in df.columns:
            df = with_value_class(df, target_column, decimals)
            classes = VALUE_CLASSES
        return self._train(
            df, target_column, test_size, random_state, classify=True, classes=classes
        )

    def predict_for_entity(self, entity_id: str, model: ForestModel) -> dict[str, Any]:
        """Return an entity's prediction, the model inputs used and all its stored features."""
        feature_row = get_feature_vectors(self.log, entity_ids=[entity_id]).first()
        if feature_row is None:
            raise ValueError(f"entity {entity_id} is not in the store")
        scored_row = score(model, filter_entities(self.log, entity_id)).first()
        return {
            "entity_id": entity_id,
            "prediction": scored_row["prediction"],
            "features_used": dict(zip(model.predictors, scored_row[1:])),
            "all_available_features": feature_row.asDict(),
        }

    def _train(
        self, df: DataFrame, target: str, test_share: float, seed: int, **options: Any
    ) -> TrainingResult:
        if not numeric_columns(df, excluding=[target]):
            df = df.join(id_features(df), "entity_id")
        settings = replace(self.settings, seed=seed)
        return train_forest(
            df, "entity_id", target, test_share=test_share, settings=settings, **options
        )
