"""Binning transforms for numeric columns. Bins are numbered from 1."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.values import flag
from featureloom.operators.lookup import look_up
from featureloom.operators.quantiles import compute_exact_quantiles
from featureloom.sources.workspace import materialize
from featureloom.transforms.fitted import Fitted


@dataclass(frozen=True)
class EqualWidthBins(Fitted):
    """Equal-width bins from ``low`` to ``high``. An inner edge belongs to the upper bin."""

    column: str
    bins: int
    low: float | None
    high: float | None

    @classmethod
    def fit(cls, df: DataFrame, column: str, num_bins: int) -> Self:
        """Fit the bins to the column's minimum and maximum."""
        value = F.col(column).cast("double")
        return cls(column, num_bins, *df.agg(F.min(value), F.max(value)).first())

    def bin(self) -> Column:
        """Return each value's bin number, clamping out-of-range values to the first or last bin."""
        value = F.col(self.column)
        if self.low == self.high:
            return F.when(value.isNotNull(), 1)
        position = self.bins * (value - self.low) / (self.high - self.low)
        clamped = F.least(F.greatest(position, F.lit(0)), F.lit(self.bins - 1))
        return F.when(value.isNotNull(), clamped.cast("int") + 1)


@dataclass(frozen=True)
class QuantileBins(Fitted):
    """Equal-frequency bins between exact quantiles. An edge belongs to the lower bin."""

    column: str
    edges: list[float | None]

    @classmethod
    def fit(cls, df: DataFrame, column: str, num_bins: int) -> Self:
        """Compute the bin edges without interpolation, so each is a value from the column."""
        if num_bins < 2:
            raise ValueError(f"there must be at least two bins, not {num_bins}")
        values = df.select(F.col(column).cast("double"))
        probabilities = {f"edge_{k}": Fraction(k, num_bins) for k in range(1, num_bins)}
        edges = compute_exact_quantiles(
            values, [], column, probabilities, interpolate=False
        ).first()
        return cls(column, list(edges))

    def bin(self) -> Column:
        """Return each value's bin number."""
        return _assign_bin(F.col(self.column), [F.lit(edge) for edge in self.edges])


@dataclass(frozen=True)
class FeatureQuantileBins(Fitted):
    """``QuantileBins`` for long-format data, with approximate edges per feature."""

    bins: int
    edges: DataFrame

    @classmethod
    def fit(
        cls, values: DataFrame, num_bins: int, relative_error: float = 0.001
    ) -> Self:
        """Compute bin edges for all features in one pass, using bounded-size quantile sketches."""
        probabilities = [k / num_bins for k in range(1, num_bins)]
        edges = F.percentile_approx(
            "feature_value", probabilities, round(1 / relative_error)
        )
        return cls(
            num_bins,
            materialize(values.groupBy("feature_name").agg(edges.alias("edges"))),
        )

    def apply(self, values: DataFrame) -> DataFrame:
        """Add ``value_bin``, which is null for a feature that was not fitted."""
        edges = [F.get("edges", index) for index in range(self.bins - 1)]
        value_bin = F.when(
            F.isnotnull("edges"), _assign_bin(F.col("feature_value"), edges)
        )
        return look_up(values, self.edges, ["feature_name"], "left").select(
            *values.columns, value_bin.alias("value_bin")
        )


def _assign_bin(value: Column, edges: list[Column]) -> Column:
    return F.when(
        value.isNotNull(), sum((flag(edge < value) for edge in edges), F.lit(1))
    )
