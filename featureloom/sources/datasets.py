"""Input datasets, read with their declared schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureloom.functions.columns import quoted_col
from featureloom.schemas import DATASETS

# Halves the size of the transaction tables compared with Spark's default, without slowing writes.
COMPRESSION = "zstd"

MAX_BROADCAST_BYTES_SETTING = "spark.featureloom.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 10 << 20

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20
_PARSING_BYTES_PER_TASK = 128 << 10


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the input or has the wrong type."""


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset, which may be a Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the datasets declared in ``schemas.DATASETS``."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))


def check_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate that all columns in ``schema`` exist with the expected types, and select them."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*schema.names)


def cast_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the schema's columns cast to their declared types, then the ``keep`` columns."""
    cast_cols = (
        quoted_col(field.name).cast(field.dataType).alias(field.name)
        for field in schema
    )
    return df.select(*cast_cols, *keep)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a stored table's file size is within the broadcast threshold."""
    conf = df.sparkSession.conf
    max_bytes = int(
        conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    return estimate_size_bytes(df) <= max_bytes


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan to increase parallelism before expensive parsing.

    A scan that already has a split for every core is returned unchanged.
    """
    size = estimate_size_bytes(df)
    tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _PARSING_BYTES_PER_TASK
    )
    splits = size // _MIN_SPLIT_BYTES + 1
    # Unlike round-robin, hash partitioning a scan by row ID is deterministic without a sort.
    return (
        df.repartition(tasks, F.monotonically_increasing_id()) if tasks > splits else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as a model report."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating above ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"there are more than {max_rows} {description}")
    return rows
