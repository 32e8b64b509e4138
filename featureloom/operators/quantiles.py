"""Exact quantiles, computed without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.columns import alias_by_position
from featureloom.operators.timeline import WindowFrame, Timeline, running_sum

MEDIAN_QUANTILE = Fraction(1, 2)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    *,
    interpolate: bool = True,
    row_count: int | None = None,
) -> DataFrame:
    """Return one row per key and one column per quantile, ignoring nulls and all-null groups.

    Quantile p is at the zero-based sorted position ``p * (n - 1)``. Fractional positions are
    interpolated linearly, or take the lower value if ``interpolate`` is false. Duplicates are
    counted before the shuffle, and a cumulative count over distinct values locates each position.
    """
    non_null = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    row_count = df.count() if row_count is None else row_count
    timeline = Timeline.plan(
        non_null, keys, [value_col], row_count=row_count
    ).without_ties()
    ranked = timeline.accumulate(
        non_null.groupBy(*keys, value_col).agg(F.count("*").alias("_copies")),
        {
            "_through": running_sum("_copies"),
            "_size": running_sum("_copies", WindowFrame.ALL),
        },
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") > position, F.col(value_col)))

    def quantile(p: Fraction) -> Column:
        position = F.expr(f"(_size - 1) * {p.numerator} div {p.denominator}")
        lower = value_at(position)
        if not interpolate:
            return lower
        remainder = F.max((F.col("_size") - 1) * p.numerator - position * p.denominator)
        gap = value_at(position + 1) - lower
        return F.when(remainder == 0, lower).otherwise(
            lower + gap * (remainder / p.denominator)
        )

    return ranked.groupBy(*keys).agg(
        *(quantile(p).alias(name) for name, p in quantiles.items())
    )


def compute_column_medians(
    df: DataFrame, names: Sequence[str], row_count: int | None = None
) -> dict[str, float | None]:
    """Return the exact median of each named column, or None if it has no non-null values."""
    if not names:
        return {}
    renamed, columns = alias_by_position(df)
    unpivoted = renamed.select(
        F.posexplode(F.array(*(columns[name].cast("double") for name in names))).alias(
            "column_no", "value"
        )
    )
    unpivoted_count = len(names) * (df.count() if row_count is None else row_count)
    medians = compute_exact_quantiles(
        unpivoted,
        ["column_no"],
        "value",
        {"median": MEDIAN_QUANTILE},
        row_count=unpivoted_count,
    )
    median_by_index = dict(medians.collect())
    return {name: median_by_index.get(index) for index, name in enumerate(names)}
