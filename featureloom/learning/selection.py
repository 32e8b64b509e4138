"""Feature scoring and selection based on relevance to a target."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.columns import alias_by_position, filter_not_null
from featureloom.learning.forest import ForestModel, ForestSettings
from featureloom.learning.training import columns_with_values
from featureloom.operators.lookup import look_up
from featureloom.schemas import BOOLEAN, DOUBLE, INT, STRING, schema_of
from featureloom.sources.datasets import create_local_df
from featureloom.sources.workspace import materialize

_LASSO_MAX_ITERATIONS = 100_000
_LASSO_TOLERANCE = 1e-13


def correlations(df: DataFrame, target: str) -> DataFrame:
    """Compute the Pearson correlation between ``target`` and each of the other features.

    Each correlation uses only the entities that have both values. ``df`` must contain at most one
    ``feature_value`` per ``entity_id`` and ``feature_name``.
    """
    name = F.col("feature_name")
    value = F.col("feature_value")
    outcome = F.max(F.when(name == target, value)).over(Window.partitionBy("entity_id"))
    paired_df = df.withColumn("outcome", outcome).filter(name != target)
    x = F.when(F.isnotnull("outcome"), value)
    y = F.when(value.isNotNull(), F.col("outcome"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return paired_df.groupBy("feature_name").agg(
        F.count(x).alias("pair_count"), F.when(both_vary, pearson).alias("correlation")
    )


def chi_square(
    df: DataFrame, features: Sequence[str], target: str, weight: str | None = None
) -> DataFrame:
    """Compute each categorical feature's chi-square statistic against the target.

    No continuity correction is applied. ``weight`` names an optional column of frequency weights.
    """
    observed = F.col("observed")
    total = F.col("total")
    expected = F.col("value_total") / total * F.col("class_total")
    # An empty cell contributes its expected count. For each value, these sum to its share of the
    # classes it never occurs with, so the contingency table can stay sparse.
    unobserved_class_total = F.max(total) - F.sum("class_total")
    value_stats_df = (
        _contingency_table(df, features, target, weight)
        .groupBy("feature_name", "value")
        .agg(
            F.sum(observed).alias("observations"),
            F.max("classes").alias("classes"),
            (
                F.sum(F.pow(observed - expected, 2) / expected)
                + F.max("value_total") / F.max(total) * unobserved_class_total
            ).alias("part"),
        )
    )
    scores_df = value_stats_df.groupBy("feature_name").agg(
        F.sum("observations").alias("row_count"),
        F.sum("part").alias("chi_square"),
        ((F.count("*") - 1) * (F.max("classes") - 1)).alias("degrees_of_freedom"),
    )
    return _fill_missing_features(scores_df, features, zero=["row_count"])


def mutual_information(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each discrete feature's unsmoothed mutual information with the target, in nats."""
    observed = F.col("observed")
    total = F.col("total")
    lift = (observed / F.col("value_total")) / (F.col("class_total") / total)
    value_stats_df = (
        _contingency_table(df, features, target)
        .groupBy("feature_name", "value")
        .agg(
            F.sum(observed).alias("observations"),
            F.sum(observed / total * F.log(lift)).alias("part"),
        )
    )
    scores_df = value_stats_df.groupBy("feature_name").agg(
        F.sum("observations").alias("row_count"),
        F.count("*").alias("distinct_values"),
        F.sum("part").alias("mutual_information"),
    )
    return _fill_missing_features(
        scores_df, features, zero=["row_count", "distinct_values"]
    )


@dataclass(frozen=True)
class Covariances:
    """Sufficient statistics for fitting a linear model on standardized predictors.

    They are computed in a single aggregation, so repeated fits do not rescan the data.
    """

    between_predictors: np.ndarray
    with_target: np.ndarray

    @classmethod
    def measure(cls, df: DataFrame, predictors: Sequence[str], target: str) -> Self:
        """Compute covariances over complete rows. Constant predictors are standardized to 0."""
        aliased_df, columns = alias_by_position(df)
        names = [*predictors, target]
        numeric_df, numeric_cols = alias_by_position(
            aliased_df.select(*(columns[name].cast("double") for name in names))
        )
        values = list(numeric_cols.values())
        pairs = list(combinations_with_replacement(range(len(names)), 2))
        # Detect constant columns by their range, as rounding can give them a nonzero variance.
        has_variance, pair_covariances = (
            numeric_df.dropna()
            .agg(
                F.array(*(F.min(value) < F.max(value) for value in values)),
                F.array(*(F.covar_pop(values[i], values[j]) for i, j in pairs)),
            )
            .first()
        )
        covariance = np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, pair_covariances):
            if has_variance[i] and has_variance[j]:
                covariance[i, j] = covariance[j, i] = value
        stddevs = np.sqrt(covariance.diagonal()[:-1])
        scale = np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
        return cls(
            covariance[:-1, :-1] * np.outer(scale, scale), covariance[:-1, -1] * scale
        )

    def least_squares(self, indices: Sequence[int]) -> dict[int, float]:
        """Return the ordinary least-squares coefficients of the predictors at ``indices``."""
        non_constant = [
            index for index in indices if self.between_predictors[index, index] > 0
        ]
        gram_matrix = self.between_predictors[np.ix_(non_constant, non_constant)]
        weights = np.linalg.lstsq(gram_matrix, self.with_target[non_constant])[0]
        return dict.fromkeys(indices, 0.0) | dict(zip(non_constant, weights.tolist()))

    def lasso(self, penalty: float) -> list[float]:
        """Fit lasso coefficients by coordinate descent. Dropped predictors get exactly 0.

        Raises ``ArithmeticError`` if the fit does not converge, which can happen with nearly
        collinear predictors.
        """
        weights = np.zeros_like(self.with_target)
        variances = self.between_predictors.diagonal()
        for _ in range(_LASSO_MAX_ITERATIONS):
            prev_weights = weights.copy()
            for index in np.flatnonzero(variances):
                weights[index] = 0.0
                rho = self.with_target[index] - self.between_predictors[index] @ weights
                if abs(rho) > penalty:
                    weights[index] = (rho - np.copysign(penalty, rho)) / variances[
                        index
                    ]
            if (
                np.abs(weights - prev_weights).max()
                <= _LASSO_TOLERANCE * np.abs(weights).max()
            ):
                return weights.tolist()
        raise ArithmeticError(
            f"the lasso has not converged in {_LASSO_MAX_ITERATIONS} sweeps"
        )


def lasso_weights(
    df: DataFrame, predictors: Sequence[str], target: str, penalty: float = 1.0
) -> DataFrame:
    """Return each standardized predictor's lasso coefficient and whether it was selected."""
    weights = Covariances.measure(df, predictors, target).lasso(penalty)
    return create_local_df(
        df.sparkSession,
        [(name, weight, weight != 0) for name, weight in zip(predictors, weights)],
        schema_of(feature_name=STRING, coefficient=DOUBLE, selected=BOOLEAN),
    )


def recursive_feature_elimination(
    df: DataFrame, predictors: Sequence[str], target: str, keep: int
) -> DataFrame:
    """Refit a linear model, dropping its weakest standardized predictor, until ``keep`` remain.

    Returns each predictor with its coefficient from the last fit that included it.
    """
    covariances = Covariances.measure(df, predictors, target)
    weights = covariances.least_squares(range(len(predictors)))
    dropped = []
    while len(weights) > keep:
        weakest = min(
            weights, key=lambda index: (abs(weights[index]), predictors[index])
        )
        dropped.append(
            (predictors[weakest], False, len(dropped) + 1, weights.pop(weakest))
        )
        weights = covariances.least_squares(list(weights))
    return create_local_df(
        df.sparkSession,
        [(predictors[index], True, None, weight) for index, weight in weights.items()]
        + dropped,
        schema_of(
            feature_name=STRING,
            selected=BOOLEAN,
            dropped_in_round=INT,
            coefficient=DOUBLE,
        ),
    )


def forest_importances(
    df: DataFrame, key: str, target: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank the numeric columns by random forest feature importance for ``target``.

    Columns that are null in every labelled row are excluded.
    """
    labelled_df = materialize(filter_not_null(df, target))
    predictors = [
        name for name in columns_with_values(labelled_df) if name not in (key, target)
    ]
    ranked = []
    if predictors:
        ranked = ForestModel.fit(
            labelled_df, key, target, predictors, settings=settings
        ).importances()
    return create_local_df(
        df.sparkSession,
        [
            (name, importance, rank, rank <= 10)
            for rank, (name, importance) in enumerate(ranked, 1)
        ],
        schema_of(
            feature_name=STRING,
            importance=DOUBLE,
            importance_rank=INT,
            in_top_ten=BOOLEAN,
        ),
    )


def _contingency_table(
    df: DataFrame, features: Sequence[str], target: str, weight: str | None = None
) -> DataFrame:
    """Build each feature's sparse contingency table against the target, with marginal totals."""
    row_weight: Column = F.col(weight) if weight else F.lit(1)
    observations_df = df.filter(F.isnotnull(target)).select(
        F.col(target).alias("class"),
        row_weight.alias("size"),
        *(F.col(name).cast("string") for name in features),
    )
    cells_df = materialize(
        observations_df.unpivot(
            ["class", "size"], list(features), "feature_name", "value"
        )
        .filter(F.isnotnull("value"))
        .groupBy("feature_name", "value", "class")
        .agg(F.sum("size").alias("observed"))
    )
    feature_window = Window.partitionBy("feature_name")
    class_totals_df = materialize(
        cells_df.groupBy("feature_name", "class")
        .agg(F.sum("observed").alias("class_total"))
        .withColumn("total", F.sum("class_total").over(feature_window))
        .withColumn("classes", F.count("*").over(feature_window))
    )
    value_total = F.sum("observed").over(Window.partitionBy("feature_name", "value"))
    joined_df = look_up(cells_df, class_totals_df, ["feature_name", "class"])
    return joined_df.withColumn("value_total", value_total)


def _fill_missing_features(
    scores_df: DataFrame, features: Sequence[str], zero: list[str]
) -> DataFrame:
    """Add a row for each feature without observations, filling the ``zero`` columns with 0."""
    names_df = create_local_df(
        scores_df.sparkSession, zip(features), schema_of(feature_name=STRING)
    )
    return names_df.join(scores_df, "feature_name", "left").fillna(0, subset=zero)
