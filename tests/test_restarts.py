"""Tests that jobs produce the same results after a crash between writes or executor loss."""

from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from featureloom import Location
from featureloom.plans import sales, serving, store, streams, transactions
from tests.stated_jobs import REFERENCE_SQL_BY_JOB
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    stop_before_write,
)

WRITING_JOBS = [
    store.refresh_stale_features,
    store.store_changed_features,
    store.reset_lapsed_features,
    store.rollback_features,
    store.nightly_feature_backfill,
    store.validate_features,
    store.snapshots_to_feature_log,
    store.publish_customer_snapshot,
    transactions.load_json_transactions,
    transactions.upsert_transactions,
    transactions.clean_transactions,
    sales.rebuild_lifetime_features,
    streams.stream_daily_features,
    streams.stream_sliding_features,
    streams.stream_online_store,
    streams.stream_feature_alerts,
]


def read_output_tables(spark, output_dir: Path) -> dict[str, list]:
    """Return the rows in the current version of each output table, keyed by table name."""
    table_dirs = {path.parent.parent for path in output_dir.rglob("version-*/batch=*")}
    return {
        table_dir.name: spark.read.parquet(
            Location(spark, str(table_dir)).current_version().path
        )
        .drop("batch")
        .collect()
        for table_dir in table_dirs
    }


@pytest.mark.parametrize("job", WRITING_JOBS, ids=lambda job: job.__name__)
def test_rows_are_written_exactly_once_across_crashes_and_reruns(
    spark, awkward_dir, tmp_path, job
):
    job(spark, str(awkward_dir), output=str(tmp_path / "smooth"))

    for attempt in count():
        assert attempt < 8, "the job makes no progress"
        with stop_before_write(1), suppress(Stopped, StreamingQueryException):
            job(spark, str(awkward_dir), output=str(tmp_path / "stopped"))
            break
    job(spark, str(awkward_dir), output=str(tmp_path / "stopped"))

    expected, actual = (
        read_output_tables(spark, tmp_path / name) for name in ("smooth", "stopped")
    )
    assert expected and expected.keys() == actual.keys()
    for name, rows in expected.items():
        assert rows, f"{name} is empty"
        assert_same_rows(actual[name], rows)


@pytest.mark.parametrize(
    "job",
    [sales.cumulative_sales, sales.enrich_sales, serving.point_in_time_join],
    ids=lambda job: job.__name__,
)
def test_result_is_recomputed_after_shuffle_file_loss(
    spark, awkward_dir, as_if_large, job
):
    result = job(spark, str(awkward_dir))
    result.collect()
    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result, REFERENCE_SQL_BY_JOB[job], awkward_dir)
