"""The cluster's shared folder, where jobs keep intermediate results and default outputs."""

import logging
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from featureloom.functions.columns import alias_by_position
from featureloom.sources.datasets import COMPRESSION
from featureloom.sources.files import Location, ScratchFolder

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """The library's part of the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = _get_local_temp_folder()
    return Location(spark, path) / "featureloom"


def resolve_output_folder(spark: SparkSession, path: str | None) -> Location:
    """Return a job's output location: ``path`` if given, else a new path in the shared folder."""
    folder = (
        Location(spark, path)
        if path
        else get_shared_folder(spark) / f"output-{uuid4().hex}"
    )
    logger.info("writing under %s", folder.path)
    return folder


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a shared temporary folder, deleted when the scratch scope or application ends."""
    scratch = ScratchFolder(get_shared_folder(spark))
    if (scope := _scratch_scope.get()) is not None:
        scope.append(scratch)
    return scratch.location


def materialize(frame: DataFrame, scratch: Location | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files in the shared folder and read it back.

    The result survives executor loss and has accurate size statistics, which are needed to choose
    a broadcast join. Pass a ``scratch`` folder from an outer scope to keep the result beyond the
    current scope.
    """
    spark = frame.sparkSession
    path = ((scratch or create_scratch_folder(spark)) / "rows").path
    aliased_df, _ = alias_by_position(frame)
    aliased_df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(aliased_df.schema).parquet(path).toDF(*frame.columns)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the context's scratch folders on exit. Long-running applications need this."""
    folders: list[ScratchFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="featureloom-")
