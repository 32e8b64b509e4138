"""Missing value imputation using column statistics or linear regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.columns import alias_by_position, map_columns
from featureloom.operators.quantiles import compute_column_medians
from featureloom.transforms.fitted import Fitted


@dataclass(frozen=True)
class Imputer(Fitted):
    """Imputes nulls with a per-column fill value. An all-null column gets None and stays null."""

    fills: dict[str, Any]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        *,
        median: Sequence[str] = (),
        mean: Sequence[str] = (),
        mode: Sequence[str] = (),
    ) -> Self:
        """Compute the exact median, mean or mode of the listed columns."""
        fill_values = compute_column_medians(df, median)
        aliased_df, columns = alias_by_position(df)
        if mean:
            means = aliased_df.agg(
                *(F.avg(columns[name].cast("double")) for name in mean)
            ).first()
            fill_values |= dict(zip(mean, means))
        return cls(
            fill_values
            | {name: _compute_mode(aliased_df, columns[name]) for name in mode}
        )

    def filled(self, name: str, column: Column | None = None) -> Column:
        """Return the column ``name``, or ``column`` if given, with nulls imputed."""
        return F.coalesce(
            F.col(name) if column is None else column, F.lit(self.fills[name])
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its imputed version."""
        return map_columns(
            df, {name: partial(self.filled, name) for name in self.fills}
        )


@dataclass(frozen=True)
class LinearRegressionImputer(Fitted):
    """Imputes ``target`` by least-squares regression on ``predictor``.

    The coefficients are None if no training row has both values.
    """

    target: str
    predictor: str
    slope: float | None
    intercept: float | None

    @classmethod
    def fit(cls, df: DataFrame, target: str, predictor: str) -> Self:
        """Fit on rows where both columns are non-null. A constant predictor gives a slope of 0."""
        # Compare min and max, since rounding error can give a constant column nonzero variance.
        is_constant = F.min(predictor) == F.max(predictor)
        slope = F.when(is_constant, 0.0).otherwise(F.regr_slope(target, predictor))
        complete_df = df.filter(F.isnotnull(target) & F.isnotnull(predictor))
        coefficients = complete_df.agg(slope, F.avg(target) - slope * F.avg(predictor))
        return cls(target, predictor, *coefficients.first())

    def filled(self) -> Column:
        """Return the target if non-null, else the prediction, which needs a non-null predictor."""
        prediction = F.lit(self.intercept) + F.lit(self.slope) * F.col(
            self.predictor
        ).cast("double")
        return F.coalesce(self.target, prediction)


def _compute_mode(df: DataFrame, column: Column) -> Any:
    """Return the mode, breaking ties by the smallest value.

    Spark's built-in ``mode`` would collect all distinct values in a single task.
    """
    counts = df.filter(column.isNotNull()).groupBy(column.alias("value")).count()
    mode_row = counts.orderBy(F.desc("count"), "value").first()
    return mode_row.value if mode_row else None
