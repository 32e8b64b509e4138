"""Tests that corpus operators return the same results when shuffle files are lost mid-job."""

from contextlib import contextmanager
from threading import Event, Thread

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featureloom.llm import buckets, jobs
from tests.support import assert_same_rows

FAILURE_INTERVAL_SECONDS = 1.5


@contextmanager
def losing_shuffle_files(spark, losses: int = 3):
    """Simulate executor loss by unregistering all shuffle outputs up to ``losses`` times."""
    spark_env = spark.sparkContext._jsc.env()
    stop_event = Event()

    def remove_shuffle_outputs() -> None:
        for _ in range(losses):
            if not stop_event.wait(FAILURE_INTERVAL_SECONDS):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job",
    [jobs.cut_repeated_passages, jobs.group_near_duplicates, jobs.pack_sequences],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, data_root, job):
    data_dir = str(data_root / "sf0.1")
    with losing_shuffle_files(spark):
        recovered_rows = job(spark, data_dir).collect()
    assert_same_rows(job(spark, data_dir), recovered_rows)


def test_bucket_assignment_is_independent_of_row_order_within_partition(spark):
    def extract_ids(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [batch["id"].to_numpy()]

    def bucket_by_position(records: np.ndarray) -> pa.RecordBatch:
        return buckets.pack(records, np.arange(len(records), dtype=np.uint64), 7)

    ids_df = spark.range(0, 100, 1, 2)
    original_result, reordered_result = (
        buckets.map_and_combine(df, ["id"], extract_ids, bucket_by_position).collect()
        for df in (ids_df, ids_df.withColumn("id", F.expr("id div 50 * 100 + 49 - id")))
    )
    assert original_result == reordered_result
