"""Bucketed shuffles for large numbers of small fixed-width records.

A corpus index has one record for every few words, so Spark's per-row overhead would exceed the
payload. Each task therefore packs the records for the same bucket into one binary value. The number
of buckets scales with the data so that each bucket fits in memory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from featureloom.llm.arrays import from_binary, release_memory, run_offsets, to_binary
from featureloom.llm.shipping import prepare_executors
from featureloom.session import get_shuffle_partitions

PACKED_SCHEMA = "bucket int, records binary"

# Approximate number of records a task holds in memory, on either side of the shuffle.
RECORDS_PER_BATCH = 400_000
_MIN_RECORDS_PER_TASK = 10_000


def bucket_count(spark: SparkSession, num_records: float) -> int:
    """Return the smallest bucket count that fits the records and divides evenly across tasks."""
    num_tasks = min(
        get_shuffle_partitions(spark), int(num_records // _MIN_RECORDS_PER_TASK) + 1
    )
    return num_tasks * (int(num_records // (num_tasks * RECORDS_PER_BATCH)) + 1)


def make_records(dtype: np.dtype, count: int, **fields) -> np.ndarray:
    """Create a structured array of ``count`` records. Unspecified fields default to zero."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack(
    records: np.ndarray, partition_keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack records into ``PACKED_SCHEMA`` rows, bucketed by their 64-bit partition keys."""
    bucket_ids = (partition_keys % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    offsets = run_offsets(bucket_ids)
    columns = [
        bucket_ids[offsets[:-1]].astype(np.int32),
        to_binary(records.take(order), offsets),
    ]
    return pa.record_batch(columns, names=["bucket", "records"])


def map_and_combine(
    df: DataFrame,
    order: Sequence[str],
    mapper: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    combiner: Callable[[np.ndarray], pa.RecordBatch],
) -> DataFrame:
    """Convert rows to records with ``mapper``, then pre-aggregate and pack them with ``combiner``.

    The bucket that ``combiner`` assigns to a record depends on the other records in its batch.
    Each partition is therefore sorted by ``order`` to keep task retries deterministic.
    """
    prepare_executors()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, count = [], 0
        for records in chain.from_iterable(map(mapper, batches)):
            buffer.append(records)
            count += len(records)
            if count >= RECORDS_PER_BATCH:
                yield combiner(np.concatenate(buffer))
                buffer, count = [], 0
        if count:
            yield combiner(np.concatenate(buffer))
        release_memory()

    return df.sortWithinPartitions(*order).mapInArrow(process_partition, PACKED_SCHEMA)


def apply_per_bucket(
    packed_df: DataFrame,
    num_buckets: int,
    dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle packed records by bucket and call ``func`` once with each bucket's records."""

    def process_bucket(table: pa.Table) -> pa.Table:
        records, _ = from_binary(table["records"], dtype)
        return pa.Table.from_batches([func(records.copy())])

    # Assign buckets to partitions round-robin. Hash partitioning so few keys would cause skew.
    num_tasks = min(num_buckets, get_shuffle_partitions(packed_df.sparkSession))
    return (
        packed_df.repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )
