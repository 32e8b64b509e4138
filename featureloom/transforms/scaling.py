"""Standardization and min-max scaling for numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.columns import alias_by_position, map_columns
from featureloom.operators.lookup import look_up
from featureloom.sources.workspace import materialize
from featureloom.transforms.fitted import Fitted


@dataclass(frozen=True)
class StandardScaler(Fitted):
    """Centres columns and divides by the population standard deviation, or by 1 if constant."""

    means: dict[str, float | None]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> Self:
        """Compute the mean and scale of the named columns in one pass, ignoring nulls."""
        aliased_df, columns = alias_by_position(df)
        values = (columns[name].cast("double") for name in names)
        column_stats = aliased_df.agg(
            *(F.struct(*_mean_and_scale_exprs(value)) for value in values)
        ).first()
        return cls(
            {name: stats.mean for name, stats in zip(names, column_stats)},
            {name: stats.scale for name, stats in zip(names, column_stats)},
        )

    def scaled(self, name: str, column: Column) -> Column:
        """Standardize ``column`` using the mean and scale fitted for ``name``."""
        return (column - F.lit(self.means[name])) / self.scales[name]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its standardized version."""
        return map_columns(
            df, {name: partial(self.scaled, name) for name in self.means}
        )


@dataclass(frozen=True)
class FeatureScaler(Fitted):
    """``StandardScaler`` for long-format data with any number of features."""

    moments: DataFrame

    @classmethod
    def fit(cls, values: DataFrame) -> Self:
        """Compute the mean and scale of ``feature_value`` for each ``feature_name``."""
        moments = values.groupBy("feature_name").agg(
            *_mean_and_scale_exprs(F.col("feature_value"))
        )
        return cls(materialize(moments))

    def apply(self, values: DataFrame) -> DataFrame:
        """Add ``scaled_value``, which is null for a feature that was not fitted."""
        scaled = F.try_divide(F.col("feature_value") - F.col("mean"), "scale")
        return look_up(values, self.moments, ["feature_name"], "left").select(
            *values.columns, scaled.alias("scaled_value")
        )


@dataclass(frozen=True)
class ColumnScale(Fitted):
    """Min-max and z-score scaling for one column. A constant column scales to null."""

    column: str
    minimum: float | None
    maximum: float | None
    mean: float | None
    deviation: float | None

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Self:
        """Compute the min, max, mean and sample standard deviation in one pass, ignoring nulls."""
        value = F.col(column).cast("double")
        stats = df.agg(F.min(value), F.max(value), F.avg(value), F.stddev_samp(value))
        return cls(column, *stats.first())

    def min_max(self) -> Column:
        """Scale the column so that the fitted minimum maps to 0 and the maximum to 1."""
        if self.minimum == self.maximum:
            return F.lit(None).cast("double")
        return (F.col(self.column) - self.minimum) / (self.maximum - self.minimum)

    def z_score(self) -> Column:
        """Return the column's z-score using the fitted mean and sample standard deviation."""
        if self.minimum == self.maximum:
            return F.lit(None).cast("double")
        return F.try_divide(F.col(self.column) - self.mean, F.lit(self.deviation))


def _mean_and_scale_exprs(value: Column) -> list[Column]:
    has_variance = (F.min(value) < F.max(value)) & (F.stddev_pop(value) > 0)
    return [
        F.when(has_variance, F.avg(value)).otherwise(F.min(value)).alias("mean"),
        F.when(has_variance, F.stddev_pop(value)).otherwise(1.0).alias("scale"),
    ]
