"""Helpers for referencing columns."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted_col(name: str) -> Column:
    """Reference a column by name, treating dots and backticks as literal characters."""
    return F.col("`{}`".format(name.replace("`", "``")))


def map_lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small dictionary, returning null if it is missing."""
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))[
        key
    ]


def alias_by_position(df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return the DataFrame with positional aliases and a mapping of original names to columns.

    Feature names come from data. They may contain dots or differ only in case, and Spark cannot
    resolve such columns by name.
    """
    aliases = [f"_c{index}" for index in range(len(df.columns))]
    return df.toDF(*aliases), dict(zip(df.columns, map(F.col, aliases)))


def select_exact_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by exact name, in the given order."""
    aliased_df, columns = alias_by_position(df)
    return aliased_df.select(*(columns[name].alias(name) for name in names))


def filter_not_null(df: DataFrame, name: str) -> DataFrame:
    """Keep rows where the column with this exact name is not null."""
    aliased_df, columns = alias_by_position(df)
    return aliased_df.filter(columns[name].isNotNull()).toDF(*df.columns)


def map_columns(
    df: DataFrame, transforms: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Transform columns matched by exact name, preserving column order and all other columns."""
    aliased_df, columns = alias_by_position(df)
    transformed = {
        name: transform(columns[name]) for name, transform in transforms.items()
    }
    return aliased_df.select(
        *(column.alias(name) for name, column in (columns | transformed).items())
    )
