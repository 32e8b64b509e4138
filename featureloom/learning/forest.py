"""A random forest bundled with the preprocessing needed to score raw feature values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.columns import alias_by_position, select_exact_columns
from featureloom.learning.splits import SEED
from featureloom.operators.quantiles import compute_column_medians
from featureloom.sources.files import Location
from featureloom.sources.workspace import cached
from featureloom.transforms.imputation import Imputer
from featureloom.transforms.scaling import StandardScaler

FillStrategy = Literal["zero", "median"]

_ACTIVE_VERSION_RECORD = "_in_service"
_ROWS_PER_TASK = 50_000
_MIN_TASKS = 4


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. MLlib bins the predictors and requires a maximum depth.

    Its histograms grow with the number of classes, so exceeding ``max_classes`` is an error.
    """

    trees: int = 100
    max_depth: int = 8
    max_bins: int = 32
    min_leaf_rows: int = 1
    max_classes: int = 1_000
    seed: int = SEED

    def estimator(self, is_classifier: bool) -> Estimator:
        """Build the MLlib classifier or regressor."""
        params = {
            "featuresCol": "_features",
            "labelCol": "_label",
            "predictionCol": "_predicted",
            "numTrees": self.trees,
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "minInstancesPerNode": self.min_leaf_rows,
            "cacheNodeIds": True,
            "seed": self.seed,
        }
        if not is_classifier:
            return RandomForestRegressor(featureSubsetStrategy="all", **params)
        params |= {"rawPredictionCol": "_votes", "probabilityCol": "_chances"}
        return RandomForestClassifier(featureSubsetStrategy="sqrt", **params)


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest with its ordered predictors, median imputer and scaler.

    A classifier has ``classes``, ordered by label index. A regressor has the
    ``target_range`` of its training data.
    """

    forest: RandomForestRegressionModel | RandomForestClassificationModel
    predictors: list[str]
    medians: Imputer
    scaler: StandardScaler
    classes: list[Any] | None = None
    target_range: list[float] | None = None

    def __post_init__(self) -> None:
        if self.scaler is None or not set(self.predictors) <= set(self.scaler.means):
            raise ValueError("a model needs the scaling that it was trained with")

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str,
        target: str,
        predictors: Sequence[str],
        *,
        classes: Sequence[Any] | None = None,
        settings: ForestSettings = ForestSettings(),
    ) -> ForestModel:
        """Fit the imputer, scaler and forest on the rows of ``train`` with a non-null target.

        Pass ``classes``, which must include every target value, to train a classifier.
        """
        if not predictors:
            raise ValueError("a model needs at least one predictor")
        df, columns = alias_by_position(
            select_exact_columns(train, [key, target, *predictors])
        )
        df = df.filter(columns[target].isNotNull())
        label = _label(columns[target], classes)
        label_stats_df = df.select(label).agg(
            F.count("*"), F.min("_label"), F.max("_label")
        )
        row_count, *target_range = label_stats_df.first()
        if not row_count:
            raise ValueError(f"there are no training rows with a value of {target}")

        # Bootstrap sampling depends on partitioning and row order, so pin both for reproducibility.
        partitioned_df = df.repartition(_num_partitions(row_count), columns[key])
        with cached(
            partitioned_df.sortWithinPartitions(*columns.values())
        ) as sorted_df:
            named_df = sorted_df.toDF(*columns)
            imputer = Imputer(compute_column_medians(named_df, predictors, row_count))
            scaler = StandardScaler.fit(imputer.apply(named_df), predictors)
            feature_vector = _assemble_features(
                {name: columns[name] for name in predictors}, imputer, scaler
            )
            forest = settings.estimator(classes is not None).fit(
                sorted_df.select(label, feature_vector)
            )
        if classes is None:
            return cls(
                forest, list(predictors), imputer, scaler, target_range=target_range
            )
        return cls(forest, list(predictors), imputer, scaler, classes=list(classes))

    def predict(self, df: DataFrame, fill: FillStrategy = "zero") -> DataFrame:
        """Add ``prediction`` and, for classifiers, a ``probabilities`` map keyed by class.

        Null and missing predictors are imputed with 0 or the training median. Nothing is fitted
        on ``df``. Input columns that collide with an output column are prefixed with ``input_``.
        """
        aliased_df, columns = alias_by_position(df)
        raw_features = {
            name: columns.get(name, F.lit(None)) for name in self.predictors
        }
        feature_vector = _assemble_features(raw_features, self.fills(fill), self.scaler)
        scored_df = self.forest.transform(aliased_df.select("*", feature_vector))

        if self.classes is None:
            # Clip to the target range, which the tree average can exceed due to rounding error.
            lower_bound, upper_bound = map(F.lit, self.target_range)
            output_cols = {
                "prediction": F.least(
                    F.greatest("_predicted", lower_bound), upper_bound
                )
            }
        else:
            classes = F.lit(self.classes)
            probabilities = F.slice(vector_to_array("_chances"), 1, len(self.classes))
            output_cols = {
                "prediction": F.get(classes, F.col("_predicted").cast("int")),
                "probabilities": F.map_from_arrays(classes, probabilities),
            }
        input_names = (
            f"input_{name}" if name.lower() in output_cols else name
            for name in df.columns
        )
        return scored_df.select(*aliased_df.columns, *output_cols.values()).toDF(
            *input_names, *output_cols
        )

    def fills(self, fill: FillStrategy) -> Imputer:
        """Return the imputer for the given fill strategy."""
        return {
            "median": self.medians,
            "zero": Imputer(dict.fromkeys(self.predictors, 0.0)),
        }[fill]

    def label_code(self, label_col: str) -> Column:
        """Encode ``label_col`` as its index in the sorted classes, or null for unseen labels."""
        position = F.nullif(
            F.array_position(F.lit(self.classes), F.col(label_col)), F.lit(0)
        )
        return (position - 1).cast("int")

    def importances(self) -> list[tuple[str, float]]:
        """Return the predictors with their impurity-based importances, highest first."""
        importances = zip(
            self.predictors, map(float, self.forest.featureImportances.toArray())
        )
        return sorted(importances, key=lambda pair: (-pair[1], pair[0]))

    def save(self, location: Location) -> Location:
        """Publish the model as the next version at ``location``, and return that version."""
        return location.publish_version(self.write)

    @classmethod
    def load(cls, location: Location) -> ForestModel:
        """Load the active model version from ``location``."""
        return cls.read(get_active_version(location))

    def write(self, folder: Location) -> None:
        """Write the model into a new folder."""
        self.forest.save((folder / "forest").path)
        self.medians.write(folder / "medians")
        self.scaler.write(folder / "scaler")
        metadata_fields = ("predictors", "classes", "target_range")
        (folder / "model.json").write_json(
            {name: getattr(self, name) for name in metadata_fields}
        )

    @classmethod
    def read(cls, folder: Location) -> ForestModel:
        """Read a model from a folder created by ``write``."""
        metadata = (folder / "model.json").read_json()
        is_regressor = metadata["classes"] is None
        model_cls = (
            RandomForestRegressionModel
            if is_regressor
            else RandomForestClassificationModel
        )
        return cls(
            forest=model_cls.load((folder / "forest").path),
            medians=Imputer.read(folder / "medians"),
            scaler=(
                StandardScaler.read(folder / "scaler")
                if (folder / "scaler").exists()
                else None
            ),
            **metadata,
        )


def set_active_version(location: Location, version: Location) -> None:
    """Mark ``version`` as the active model version at ``location``."""
    (location / _ACTIVE_VERSION_RECORD).publish_settings({"version": version.name})


def get_active_version(location: Location) -> Location:
    """Return the active version, or the latest version if none has been activated."""
    name = (location / _ACTIVE_VERSION_RECORD).current_settings().get("version")
    return location / name if name else location.current_version()


def _label(target: Column, classes: Sequence[Any] | None) -> Column:
    """Encode the target for MLlib as a double, or as a label index with class-count metadata."""
    if classes is None:
        return target.cast("double").alias("_label")
    label_index = F.array_position(F.lit(list(classes)), target) - 1
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    return label_index.cast("double").alias("_label", metadata=metadata)


def _assemble_features(
    raw_features: dict[str, Column], imputer: Imputer, scaler: StandardScaler
) -> Column:
    """Build the imputed, scaled feature vector. Predictors that were all null in training are 0."""
    imputed = {
        name: imputer.filled(name, value.cast("double"))
        for name, value in raw_features.items()
    }
    scaled = (
        F.zeroifnull(scaler.scaled(name, value)) for name, value in imputed.items()
    )
    return array_to_vector(F.array(*scaled)).alias("_features")


def _num_partitions(row_count: int) -> int:
    """Return the training partition count, independent of cluster size for reproducibility."""
    return max(math.ceil(row_count / _ROWS_PER_TASK), _MIN_TASKS)
