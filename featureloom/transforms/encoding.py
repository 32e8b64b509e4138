"""Label and target encoding for categorical columns.

Mappings are kept as DataFrames, so there is no limit on a column's cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.operators.lookup import look_up
from featureloom.operators.timeline import Timeline
from featureloom.sources.workspace import materialize
from featureloom.transforms.fitted import Fitted


def build_label_mapping(
    df: DataFrame, columns: Sequence[str], code_col: str
) -> DataFrame:
    """Number the distinct values of ``columns`` from 0 in sort order, skipping any with a null."""
    distinct_df = materialize(
        df.select(*columns).filter(_all_not_null(columns)).distinct()
    )
    numbered_df = (
        Timeline.plan(distinct_df, [], columns)
        .without_ties()
        .number(distinct_df, code_col)
    )
    return numbered_df.withColumn(code_col, F.col(code_col) - 1)


@dataclass(frozen=True)
class LabelEncoder(Fitted):
    """Encodes a column, or a combination of columns, as integer codes in sort order."""

    columns: list[str]
    code: str
    mapping: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], code_col: str) -> Self:
        """Build the label mapping. ``code_col`` is the name of the output column."""
        return cls(list(columns), code_col, build_label_mapping(df, columns, code_col))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the code column. Nulls map to null; unseen values raise an error when evaluated."""
        message = F.concat(
            F.lit("no code was fitted for "), F.to_json(F.struct(*self.columns))
        )
        checked_code = F.coalesce(
            self.code, F.when(_all_not_null(self.columns), F.raise_error(message))
        )
        return look_up(df, self.mapping, self.columns, "left").select(
            *df.columns, checked_code.alias(self.code)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the original category columns by looking up each code."""
        decoded_df = look_up(df, self.mapping, [self.code], "left")
        return decoded_df.select(*df.columns, *self.columns)


@dataclass(frozen=True)
class TargetEncoder(Fitted):
    """Unsmoothed mean target encoder. Null and unseen categories get the overall mean."""

    column: str
    overall_mean: float | None
    means: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, column: str, target: str) -> Self:
        """Compute the means in one pass over the rows with a non-null target."""
        target_value = F.col(target).cast("double")
        category_totals = materialize(
            df.filter(target_value.isNotNull())
            .groupBy(column)
            .agg(F.sum(target_value).alias("_sum"), F.count("*").alias("_count"))
        )
        overall_mean = category_totals.agg(F.sum("_sum") / F.sum("_count")).first()[0]
        mean = F.col("_sum") / F.col("_count")
        return cls(
            column,
            overall_mean,
            category_totals.select(column, mean.alias("category_mean")),
        )

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the encoded category as ``output_col``."""
        encoded = F.coalesce("category_mean", F.lit(self.overall_mean))
        return look_up(df, self.means, [self.column], "left").select(
            *df.columns, encoded.alias(output_col)
        )


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, map(F.isnotnull, columns))
