"""Retrain a regressor on newer features and promote it only if it outperforms the old model."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.columns import filter_not_null
from featureloom.learning.forest import ForestModel, ForestSettings, set_active_version
from featureloom.learning.splits import TEST_FRACTION
from featureloom.learning.training import TrainingResult, assign_splits, train_rows
from featureloom.operators.serving import collect_feature_names, pivot_features
from featureloom.operators.versions import get_non_null_latest_values
from featureloom.session import run_concurrently
from featureloom.sources.files import Location
from featureloom.sources.workspace import materialize

_KEY = "entity_id"


@dataclass(frozen=True)
class ModelComparison:
    """An old and a new model, both evaluated on the same entities' new feature values."""

    old: TrainingResult
    new: TrainingResult

    @property
    def promoted(self) -> bool:
        """Whether the new model's test RMSE is strictly lower."""
        return self.new.metrics["test_rmse"] < self.old.metrics["test_rmse"]

    def save(self, location: Location) -> Location:
        """Publish both models as versions, then activate and return the better version.

        The old one stays active during the write, so a crash never leaves a rejected model active.
        """
        active_version = self.old.save(location)
        set_active_version(location, active_version)
        new_version = self.new.save(location)
        if self.promoted:
            active_version = new_version
            set_active_version(location, active_version)
        return active_version

    def predictions(self) -> DataFrame:
        """Return each entity's split, actual value, both predictions and the ``promoted`` flag."""
        old_df = self.old.predictions.withColumnRenamed("prediction", "old_prediction")
        new_df = self.new.predictions.select(
            _KEY, F.col("prediction").alias("new_prediction")
        )
        return old_df.join(new_df, _KEY).withColumn("promoted", F.lit(self.promoted))


def retrain(
    log_df: DataFrame,
    target: str,
    old_as_of: datetime,
    new_as_of: datetime,
    test_fraction: float = TEST_FRACTION,
    settings: ForestSettings = ForestSettings(),
) -> ModelComparison:
    """Fit a forest on the training split as of each timestamp, using all non-target features.

    Entities with a target at ``new_as_of`` are split once, so neither model trains on test data.
    """
    spark = log_df.sparkSession

    def load_snapshot(as_of: datetime) -> tuple[DataFrame, list[str]]:
        snapshot_df = materialize(get_non_null_latest_values(log_df, as_of))
        return snapshot_df, [
            name for name in collect_feature_names(snapshot_df) if name != target
        ]

    (old_snapshot_df, old_predictors), (new_snapshot_df, new_predictors) = (
        run_concurrently(
            spark, lambda: load_snapshot(old_as_of), lambda: load_snapshot(new_as_of)
        )
    )
    features_df = pivot_features(new_snapshot_df, [target, *new_predictors])
    split_df = assign_splits(
        features_df, _KEY, target, test_share=test_fraction, seed=settings.seed
    )
    new_train_df = train_rows(split_df)
    old_snapshot_df = old_snapshot_df.join(new_train_df.select(_KEY), _KEY, "left_semi")
    old_train_df = materialize(
        filter_not_null(
            pivot_features(old_snapshot_df, [target, *old_predictors]), target
        )
    )

    def fit(train_df: DataFrame, predictors: list[str]) -> TrainingResult:
        if train_df.limit(2).count() < 2:
            raise ValueError(
                f"each model needs at least two train rows with a value of {target}"
            )
        model = ForestModel.fit(train_df, _KEY, target, predictors, settings=settings)
        return TrainingResult(model, split_df, _KEY, target)

    fit_tasks = (
        lambda: fit(old_train_df, old_predictors),
        lambda: fit(new_train_df, new_predictors),
    )
    return ModelComparison(*run_concurrently(spark, *fit_tasks))
