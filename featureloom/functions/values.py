"""Stateless row-level features: constant imputation, flags, binning and interactions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.columns import ColumnOrName, as_column

HIGH_VALUE_AMOUNT = 100.0
CHANNELS = ("web", "app", "pos")


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def fill_constant(column: ColumnOrName, value: float = 0.0) -> Column:
    """Replace nulls with a constant."""
    return F.coalesce(as_column(column), F.lit(value))


def threshold_flag(
    column: ColumnOrName, threshold: float = HIGH_VALUE_AMOUNT
) -> Column:
    """Return 1 for values at or above ``threshold`` and 0 otherwise, including for nulls."""
    return flag(as_column(column) >= threshold)


def missing_indicators(names: Sequence[str]) -> dict[str, Column]:
    """Return a ``<name>_missing`` flag per column. Compute these before imputation."""
    return {f"{name}_missing": flag(F.col(name).isNull()) for name in names}


def one_hot(column: ColumnOrName, categories: Sequence[str]) -> dict[str, Column]:
    """Return an ``is_<category>`` flag per category. Null and unlisted values give all zeros."""
    return {
        f"is_{category.lower()}": flag(as_column(column) == category)
        for category in categories
    }


def age_group(age: ColumnOrName) -> Column:
    """Bin ages into fixed ranges, returning null for a null or negative age."""
    age = as_column(age)
    return (
        F.when(age > 60, "61+")
        .when(age > 40, "41-60")
        .when(age > 20, "21-40")
        .when(age >= 0, "0-20")
    )


def polynomial_terms(names: Sequence[str]) -> dict[str, Column]:
    """Return the squares (``a_sq``) and pairwise products (``a_b``) of numeric columns."""
    squares = {f"{name}_sq": F.col(name) * F.col(name) for name in names}
    return squares | {
        f"{a}_{b}": F.col(a) * F.col(b) for a, b in combinations(names, 2)
    }


def feature_cross(
    first: ColumnOrName, second: ColumnOrName, separator: str = "|"
) -> Column:
    """Concatenate two categorical columns, returning null if either is null."""
    return F.concat(as_column(first), F.lit(separator), as_column(second))
