"""Random forest training, with evaluation on both the train and test splits."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from featureloom.functions.columns import (
    alias_by_position,
    select_exact_columns,
    filter_not_null,
)
from featureloom.learning.forest import ForestModel, ForestSettings
from featureloom.learning.metrics import classification_report, regression_report
from featureloom.learning.splits import (
    SPLIT,
    TEST,
    TEST_FRACTION,
    TRAIN,
    train_test_split,
)
from featureloom.session import run_concurrently
from featureloom.sources.datasets import collect_bounded
from featureloom.sources.files import Location
from featureloom.sources.workspace import cached, materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A trained model and its evaluation data.

    ``rows`` contains the split, key and target columns, followed by the predictors. The first three
    are accessed by position, since a predictor may also be named ``split``.
    """

    model: ForestModel
    rows: DataFrame
    key: str
    target: str

    @cached_property
    def predictions(self) -> DataFrame:
        """The model's predictions, with each row's key, ``split`` and ``actual`` target."""
        scored_df = self.model.predict(self.rows, fill="median")
        aliased_df = alias_by_position(scored_df)[0]
        num_inputs = len(self.rows.columns)
        split, key, actual = aliased_df.columns[:3]
        selected_df = aliased_df.select(
            key, split, actual, *aliased_df.columns[num_inputs:]
        )
        return materialize(
            selected_df.toDF(self.key, SPLIT, "actual", *scored_df.columns[num_inputs:])
        )

    @cached_property
    def metrics(self) -> dict[str, Any]:
        """Evaluation metrics for the train and test splits.

        A regressor has ``train_rmse``, ``train_r2``, ``test_rmse`` and ``test_r2``. A classifier
        has ``train_accuracy``, ``test_accuracy`` and per-class metrics in ``test_report``.
        """
        report_args = (self.predictions, [SPLIT], "actual", "prediction")
        if self.model.classes is None:
            rows = regression_report(*report_args).collect()
            return {
                f"{row[SPLIT]}_{name}": row[name]
                for row in rows
                for name in ("rmse", "r2")
            }
        rows = classification_report(*report_args).collect()
        rows.sort(key=lambda row: (row.row_kind, row.class_name or ""))
        accuracies = {f"{row[SPLIT]}_accuracy": row.accuracy for row in rows}
        return accuracies | {
            "test_report": [row.asDict() for row in rows if row[SPLIT] == TEST]
        }

    def report(self) -> dict[str, Any]:
        """Return the target name, metrics and ranked feature importances."""
        return {
            "target": self.target,
            **self.metrics,
            "importances": self.model.importances(),
        }

    def save(self, location: Location) -> Location:
        """Publish the model and report as the next version at ``location``, and log the report."""

        def write_artifacts(folder: Location) -> None:
            _, report = run_concurrently(
                location.spark, lambda: self.model.write(folder), self.report
            )
            (folder / "report.json").write_json(report)
            logger.info("trained %s: %s", location.path, report)

        return location.publish_version(write_artifacts)


def numeric_columns(df: DataFrame, excluding: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    names = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in names if name not in excluding]


def columns_with_values(df: DataFrame) -> list[str]:
    """Return the sorted names of the numeric columns with at least one non-null value."""
    names = sorted(numeric_columns(df))
    aliased_df, columns = alias_by_position(df)
    counts = (
        aliased_df.agg(*(F.count(columns[name]) for name in names)).first()
        if names
        else ()
    )
    return [name for name, count in zip(names, counts) if count]


def assign_splits(
    df: DataFrame,
    key: str,
    target: str,
    *,
    test_share: float,
    seed: int,
    stratify: bool = False,
) -> DataFrame:
    """Randomly split the labelled rows and materialize them with the split as the first column."""
    with cached(filter_not_null(df, target)) as labelled_df:
        options = {"test_share": test_share, "stratify": target if stratify else None}
        aliased_df, _ = alias_by_position(
            train_test_split(labelled_df, key, seed=seed, **options)
        )
        *input_cols, split = aliased_df.columns
        return materialize(
            aliased_df.select(split, *input_cols).toDF(SPLIT, *df.columns)
        )


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows without the split column, which must be the first column."""
    aliased_df, _ = alias_by_position(split_df)
    split = aliased_df.columns[0]
    return (
        aliased_df.filter(F.col(split) == TRAIN).drop(split).toDF(*split_df.columns[1:])
    )


def train_forest(
    df: DataFrame,
    key: str,
    target: str,
    predictors: Sequence[str] | None = None,
    *,
    classify: bool = False,
    classes: Sequence[Any] | None = None,
    split: Column | None = None,
    test_share: float = TEST_FRACTION,
    settings: ForestSettings = ForestSettings(),
) -> TrainingResult:
    """Train a random forest on the rows with a non-null target.

    ``predictors`` defaults to all numeric columns except the key and target, and ``classes`` to the
    distinct target values. ``split`` labels each row ``train`` or ``test``. If omitted, the split
    is random, and stratified for a classifier. Medians, scaling and the forest are all fitted on
    the training rows only.
    """
    if predictors is None:
        predictors = numeric_columns(df, excluding=[key, target])
    input_cols = [key, target, *predictors]
    if split is None:
        options = {
            "test_share": test_share,
            "seed": settings.seed,
            "stratify": classify,
        }
        split_df = assign_splits(
            select_exact_columns(df, input_cols), key, target, **options
        )
    else:
        aliased_df, columns = alias_by_position(
            filter_not_null(df.select(split, "*"), target)
        )
        selected_df = aliased_df.select(
            aliased_df.columns[0], *(columns[name] for name in input_cols)
        )
        split_df = materialize(selected_df.toDF(SPLIT, *input_cols))
    if classify and not classes:
        labels_df = select_exact_columns(split_df, [target]).distinct()
        label_rows = collect_bounded(
            labels_df, settings.max_classes, "classes; raise max_classes"
        )
        classes = sorted(label for (label,) in label_rows)
    options = {"classes": classes if classify else None, "settings": settings}
    model = ForestModel.fit(train_rows(split_df), key, target, predictors, **options)
    return TrainingResult(model, split_df, key, target)
