"""Parquet tables with atomic writes that an interrupted job can safely retry.

A table is an ordinary partitioned Parquet folder::

    <table>/version-000000001/batch=<name>/[month=<first day>/]part-*.parquet

Appending publishes one ``batch`` folder, and is a no-op if that batch already exists. Replacing
publishes a new ``version`` folder. Neither modifies existing files. Concurrent writers are not
supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureloom.functions.times import timestamp_lit, truncate_to_day
from featureloom.schemas import DATE, STRING, VARIANT, schema_of
from featureloom.session import SharedDefaults
from featureloom.sources.datasets import (
    COMPRESSION,
    cast_to_schema,
    is_broadcastable,
    create_local_df,
)
from featureloom.sources.files import Location

BATCH = "batch"
MONTH = "month"
BASE_BATCH = "base"

_BATCH_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"
_ORIGIN_FILE = "_origin.json"

# By default, a task sorts all its rows by partition before writing. With one concurrent writer per
# partition, it only buffers their open row groups. A task that exceeds the writer limit falls back
# to sorting its remaining rows, and small input splits keep that sort small.
_PARTITIONED_WRITE_DEFAULTS = SharedDefaults(
    {
        "spark.sql.maxConcurrentOutputFileWriters": "16",
        "spark.sql.files.maxPartitionBytes": "32m",
    }
)
_ROW_GROUP_BYTES = 16 << 20

ChangeListener = Callable[["Table", str | None], None]


class SeedMismatchError(ValueError):
    """Raised when seeding a table that was already initialized with different data."""


class _EmptyBatchError(Exception):
    """Raised to abort publishing an empty batch."""


def batch_name(label: str, *timestamps: datetime) -> str:
    """Build a batch name from a label and timestamps."""
    return "-".join(
        [label, *(timestamp.strftime(_BATCH_TIME_FORMAT) for timestamp in timestamps)]
    )


def parse_batch_times(name: str) -> list[datetime]:
    """Parse the timestamps from a name built by ``batch_name``."""
    return [datetime.strptime(part, _BATCH_TIME_FORMAT) for part in name.split("-")[1:]]


@dataclass(frozen=True)
class ContentFingerprint:
    """Row counts and an order-independent checksum, computed in a single pass by ``of``."""

    row_count: int
    largest_group: int
    digest: int

    @classmethod
    def of(cls, df: DataFrame, *group_by: Column) -> ContentFingerprint:
        """Count and hash the rows. Only ``largest_group`` depends on ``group_by``."""
        # Variant columns cannot be hashed, and here they only duplicate a string column.
        columns = [field.name for field in df.schema if field.dataType != VARIANT]
        row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns)).cast(
            "decimal(38,0)"
        )
        stats = df.groupBy(*group_by).agg(
            F.count("*").alias("rows"), F.sum(row_hash).alias("hash")
        )
        totals = stats.agg(F.sum("rows"), F.max("rows"), F.sum("hash")).first()
        return cls(*(int(total or 0) for total in totals))


def content_batch_name(data: DataFrame | ContentFingerprint) -> str:
    """Build a batch name from a content fingerprint, independent of row order."""
    fingerprint = (
        data if isinstance(data, ContentFingerprint) else ContentFingerprint.of(data)
    )
    return f"rows-{fingerprint.row_count}-{fingerprint.digest % 2**64:016x}"


def month_partition(timestamp: datetime) -> date:
    """Return the ``month`` partition value for a timestamp."""
    return timestamp.date().replace(day=1)


@dataclass(frozen=True)
class CommitResult:
    """The result of an append. ``written`` is false if there was nothing new to store."""

    table: Table
    batch: str
    written: bool

    @cached_property
    def rows(self) -> DataFrame:
        """The stored rows of the batch, regardless of which run wrote them."""
        return self.table.read(
            batches=[self.batch] if self.table.has_batch(self.batch) else []
        )

    @cached_property
    def appended(self) -> int:
        """The number of rows added by this append."""
        return self.rows.count() if self.written else 0


class Table:
    """A Parquet table with atomic appends and overwrites.

    With a ``time_column``, rows are partitioned by month so that time range reads can prune
    partitions. ``on_change`` is called after every write, with the batch name for an append.

    Superseded versions are retained for active readers. With ``keep_replaced``, only that many are
    retained, except that versions written by earlier runs are never deleted.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        time_column: str | None = None,
        on_change: ChangeListener | None = None,
        keep_replaced: int | None = None,
    ):
        self.spark = location.spark
        self.location = location
        self.schema = schema
        self.time_column = time_column
        self.keep_replaced = keep_replaced
        self.partitions = {BATCH: STRING} | ({MONTH: DATE} if time_column else {})
        self._on_change = on_change or (lambda table, batch: None)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self.location.versions())

    def clear(self) -> None:
        """Publish a new, empty version of the table."""
        self._publish_version(Location.make_folder)

    def batches(self, prefix: str = "") -> list[str]:
        """List the stored batch names that start with ``prefix``."""
        versions = self.location.versions()
        names = versions[-1].names(f"{BATCH}={prefix}") if versions else []
        return [name.removeprefix(f"{BATCH}=") for name in names]

    def batch_folder(self, batch: str) -> Location:
        """Return a batch's folder in the current version. The table must exist."""
        return self.location.current_version() / f"{BATCH}={batch}"

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch exists. Unlike ``batches``, this does not list the others."""
        return self.exists() and self.batch_folder(batch).exists()

    def superseded_paths(self) -> list[str]:
        """List the paths of superseded versions, which can be deleted once they have no readers."""
        return [version.path for version in self.location.versions()[:-1]]

    def append(self, df: DataFrame, batch: str | None = None) -> CommitResult:
        """Append rows as one batch. Appending a named batch is idempotent.

        An unnamed batch is not committed if it is empty.
        """
        is_named = batch is not None
        batch = batch or uuid4().hex
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch):
            raise ValueError(
                f"a batch name may hold letters, digits and '_.-' only: {batch!r}"
            )

        def write_batch(target: Location) -> None:
            self._write(df, target)
            if (
                not is_named
                and self.spark.read.schema(self.schema).parquet(target.path).isEmpty()
            ):
                raise _EmptyBatchError

        if not self.exists():
            self.location.publish_version(Location.make_folder)
        if is_new := not self.has_batch(batch):
            try:
                self.location.current_version().publish(f"{BATCH}={batch}", write_batch)
            except _EmptyBatchError:
                return CommitResult(self, batch, False)
        self._on_change(self, batch)
        return CommitResult(self, batch, is_new)

    def origin(self) -> str | None:
        """Return the ``content_batch_name`` of the table's original base batch, if it had one."""
        if not self.has_batch(BASE_BATCH):
            return None
        origin_file = self.batch_folder(BASE_BATCH) / _ORIGIN_FILE
        if origin_file.exists():
            return origin_file.read_json()
        return content_batch_name(self.read(batches=[BASE_BATCH]))

    def seed(self, df: DataFrame) -> None:
        """Write ``df`` as the base batch, unless the table was already seeded with the same data.

        A different base raises ``SeedMismatchError``, so input is never silently ignored.
        """
        if not self.has_batch(BASE_BATCH):
            self.append(df, BASE_BATCH)
        elif self.origin() != content_batch_name(cast_to_schema(df, self.schema)):
            raise SeedMismatchError(
                f"{self.location.path} started from other rows; set it up again or use a new folder"
            )

    def fold(self, df: DataFrame) -> None:
        """Compact the table into a single base batch holding ``df``, preserving its ``origin``."""

        def write_base(version: Location) -> None:
            base_folder = version / f"{BATCH}={BASE_BATCH}"
            self._write(df, base_folder)
            (base_folder / _ORIGIN_FILE).write_json(self.origin())

        self._publish_version(write_base)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        If ``df`` has a ``batch`` column, rows keep their batches; otherwise they go into ``base``.
        """
        if BATCH in df.columns:
            self._publish_version(lambda target: self._write(df, target, [BATCH]))
        else:
            folder = f"{BATCH}={BASE_BATCH}"
            self._publish_version(lambda target: self._write(df, target / folder))

    def scan(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, including partition columns. Later writes do not affect it.

        Passing ``batches`` lists only their files, which also gives the optimizer an accurate size.
        """
        schema = schema_of(self.schema, **self.partitions)
        versions = self.location.versions()
        if not versions or (batches is not None and not batches):
            return create_local_df(self.spark, [], schema)
        root = versions[-1]
        folders = [root / f"{BATCH}={name}" for name in batches] if batches else [root]
        reader = self.spark.read.schema(schema).option("basePath", root.path)
        return reader.parquet(*(folder.path for folder in folders))

    def read(
        self,
        *,
        since: datetime | None = None,
        until: datetime | None = None,
        batches: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table, optionally filtered by batch or inclusive time range."""
        df = self.scan(batches)
        if since is not None:
            df = df.filter(F.col(MONTH) >= month_partition(since))
            df = df.filter(F.col(self.time_column) >= timestamp_lit(since))
        if until is not None:
            df = df.filter(F.col(MONTH) <= month_partition(until))
            df = df.filter(F.col(self.time_column) <= timestamp_lit(until))
        return df.select(*self.schema.names)

    def _publish_version(self, write_fn: Callable[[Location], None]) -> None:
        self.location.publish_version(write_fn)
        self._on_change(self, None)
        if self.keep_replaced is not None:
            for version in self.location.versions()[: -1 - self.keep_replaced]:
                version.retire()

    def _write(
        self, df: DataFrame, target: Location, partition_cols: Sequence[str] = ()
    ) -> None:
        df = cast_to_schema(df, self.schema, keep=partition_cols)
        if self.time_column:
            df = df.withColumn(
                MONTH, F.trunc(truncate_to_day(self.time_column), "month")
            )
            partition_cols = [*partition_cols, MONTH]
        writer = df.write.partitionBy(*partition_cols).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        with (
            _PARTITIONED_WRITE_DEFAULTS.held(df.sparkSession)
            if partition_cols
            else nullcontext()
        ):
            writer.parquet(target.path, compression=COMPRESSION)


class KeyedTable:
    """A merge-on-read table with one row per key.

    Upsert cost scales with the size of the changes rather than the size of the table.

    ``merge`` reduces its input to one row per (non-null) key, and must give the same result when
    applied incrementally. An upsert appends merged changes, and a read merges them with the
    matching base rows; with ``changes_win``, the changes simply replace those rows.

    Changes are compacted into a new base once there are ``compact_after`` change batches and they
    reach ``compact_share`` of the base size, which bounds write amplification. Of the superseded
    bases written by a run, only the latest is retained for active readers.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 32,
        compact_share: float = 0.25,
        changes_win: bool = False,
    ):
        self.storage = Table(location, schema, keep_replaced=1)
        self.keys = list(keys)
        self.merge = merge
        self.compact_after = compact_after
        self.compact_share = compact_share
        self.changes_win = changes_win

    def seed(self, df: DataFrame) -> None:
        """Merge ``df`` by key and write it as the base batch; see ``Table.seed``."""
        if (
            self.changes_win
            and self.storage.batches()
            and not self.storage.has_batch(BASE_BATCH)
        ):
            raise SeedMismatchError(
                f"{self.storage.location.path} has started without these rows"
            )
        self.storage.seed(self.merge(df))

    def upsert(self, df: DataFrame, batch: str | None = None) -> CommitResult:
        """Upsert rows into the table. Retrying the latest named batch is a no-op."""
        pending = set(self.storage.batches()) - {BASE_BATCH}
        if (
            batch not in pending
            and len(pending) >= self.compact_after
            and self._is_worth_folding()
        ):
            self.storage.fold(self.read())
        return self.storage.append(self.merge(df), batch)

    def read(self) -> DataFrame:
        """Return one row per key.

        Unchanged base rows are not shuffled if the changed keys are small enough to broadcast.
        """
        batches = self.storage.batches()
        if len(batches) <= 1:
            return self.storage.read(batches=batches)
        change_batches = [name for name in batches if name != BASE_BATCH]
        changes_df = self.storage.read(batches=change_batches)
        if BASE_BATCH not in batches:
            return self.merge(changes_df)
        base_df = self.storage.read(batches=[BASE_BATCH])
        changed_keys = changes_df.select(*self.keys)
        if not is_broadcastable(changed_keys):
            return self.merge(base_df.unionByName(changes_df))
        if not self.changes_win:
            matched_df = base_df.join(F.broadcast(changed_keys), self.keys, "left_semi")
            changes_df = self.merge(matched_df.unionByName(changes_df))
        elif len(change_batches) > 1:
            changes_df = self.merge(changes_df)
        unchanged_df = base_df.join(F.broadcast(changed_keys), self.keys, "left_anti")
        return unchanged_df.unionByName(changes_df).select(*self.storage.schema.names)

    def _is_worth_folding(self) -> bool:
        base_folder = self.storage.batch_folder(BASE_BATCH)
        base_bytes = base_folder.size() if base_folder.exists() else 0
        change_bytes = self.storage.location.current_version().size() - base_bytes
        return change_bytes >= self.compact_share * base_bytes
