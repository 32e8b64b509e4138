"""Helpers for file stream sources and exactly-once micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from featureloom.sources.files import Location
from featureloom.sources.workspace import scratch_scope

BATCH_BYTES = 1 << 40

BatchHandler = Callable[[DataFrame, str], object]


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read existing and new Parquet files under ``path`` as a stream with the given schema.

    A backlog is processed in micro-batches of ``batch_bytes``, so a failure loses at most one
    micro-batch of work. With None, files that arrive together always share a micro-batch.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


def build_stream_writer(
    stream_df: DataFrame, checkpoint: Location, interval: str | None = None
) -> DataStreamWriter:
    """Build a stream writer that resumes from ``checkpoint``.

    With a trigger ``interval`` such as "5 minutes", the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint.path).trigger(
        **trigger
    )


def start_stream(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    checkpoint: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler(batch_df, batch)`` for each micro-batch.

    A micro-batch replayed after a restart has the same rows and the same ``batch`` name, so a
    handler that appends under that name is idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with each new checkpoint, so include the checkpoint's stable query id.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(batch_df, f"stream-{query_id}-{batch_id:09d}")

    return (
        build_stream_writer(stream_df, checkpoint, interval)
        .foreachBatch(process_batch)
        .start()
    )
