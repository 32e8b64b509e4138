"""Helpers for building test rows and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureloom import Location
from featureloom.operators.timeline import MIN_SEGMENT_ROWS_SETTING
from featureloom.sources.datasets import MAX_BROADCAST_BYTES_SETTING, create_local_df

# Force large-scale code paths on small inputs: a few rows make a hot key, and no table is broadcast.
LARGE_DATA_CONF = {MIN_SEGMENT_ROWS_SETTING: "3", MAX_BROADCAST_BYTES_SETTING: "0"}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(text)


def make_df(spark, schema: StructType | str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, padding missing trailing values with nulls."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return create_local_df(spark, rows, schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file, padding missing trailing values with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def make_log_row(
    entity_id, feature_name, value, feature_ts, created_at=None, source="test"
) -> tuple:
    """Build a feature log row. Timestamps are ISO strings; ``created_at`` defaults to ``feature_ts``."""
    timestamps = [text and at(text) for text in (created_at or feature_ts, feature_ts)]
    return (
        f"{entity_id}_{feature_name}",
        entity_id,
        feature_name,
        value,
        *timestamps,
        source,
    )


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_write(allowed: int):
    """Let ``allowed`` writes succeed, then crash later ones after staging but before publishing."""
    original_publish = Location.publish
    write_counter = count()

    def publish_or_crash(location, name, write):
        def write_then_crash(folder):
            write(folder)
            has_content = any(Path(folder.path).iterdir())
            if has_content and next(write_counter) >= allowed:
                raise Stopped

        return original_publish(location, name, write_then_crash)

    with patch.object(Location, "publish", publish_or_crash):
        yield


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()


def collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run an action and return Spark's metrics for each of its stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    return list(map(jvm_sc.statusStore().lastStageAttempt, stage_ids))


def collect_write_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run an action and return Spark's metrics for each of its stages that wrote rows to files."""
    return [
        stage for stage in collect_stage_metrics(spark, action) if stage.outputRecords()
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point error."""
    actual, expected = (_sorted_rows(rows) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the DataFrame's columns, types and rows match the reference query's result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result_df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_same_rows(result_df, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second
