"""Shared DataFrame helpers for the inputs, outputs and intermediate tables of corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.columns import quoted_col
from featureloom.session import session_settings
from featureloom.sources.files import Location
from featureloom.sources.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_frame(df: DataFrame, scratch_dir: Location | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its shuffle files.

    A multi-step operator then needs only enough disk for its largest step rather than all steps
    combined, and losing an executor only recomputes the current step.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, scratch_dir)


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Rebalance and materialize a DataFrame into full-sized files.

    This avoids writing one small file per task when the result is much smaller than its input.
    """
    return materialize_frame(df.hint("rebalance"))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    output_dir = create_scratch_folder(spark)
    with scratch_scope():
        return materialize_frame(compute(), output_dir)


def id_column(name: str) -> Column:
    """Return the named ID column cast to long."""
    return quoted_col(name).cast("long")


def text_column(name: str) -> Column:
    """Return the named text column cast to string."""
    return quoted_col(name).cast("string")


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unnest_row(df: DataFrame, results: Mapping[str, Column] | None = None) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns with the same name."""
    input_cols = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    output_cols = {
        name.lower(): value.alias(name)
        for name, value in (input_cols | dict(results or {})).items()
    }
    return df.select(*output_cols.values())


def total(df: DataFrame, column: Column) -> int:
    """Return the sum of an integer column, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0
