"""Executor setup for the corpus operators, which run Python code on the executors."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from featureloom.sources.files import ScratchFolder
from featureloom.sources.workspace import get_shared_folder

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8_000_000

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def prepare_executors() -> None:
    """Distribute the package to the executors once, and cap the Arrow batch size in bytes.

    Spark batches by row count, so with whole documents every task would hold several copies of tens
    of megabytes off-heap. A limit already configured on the session is left unchanged.
    """
    spark = SparkSession.active()
    _distribute_package(spark.sparkContext)
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, str(ARROW_BATCH_BYTES))


@cache
def _distribute_package(context: SparkContext) -> None:
    # A package loaded from an archive was submitted with `--py-files` and is already on the executors.
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    archive_path = (
        ScratchFolder(get_shared_folder(SparkSession.active())).location
        / f"{_PACKAGE_DIR.name}.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    context.addPyFile(archive_path.uri)
