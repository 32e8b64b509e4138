"""Seeded random ordering of documents, without sorting a whole source in one task.

Rows have a ``queue``, a random sort key (``draw``) and a ``size``. The leading bits of the sort key
split each queue into range buckets (``stretch``). The cumulative sum across a queue runs only over
bucket totals; individual rows are sorted within their bucket.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.hashing import seeded_hash
from featureloom.llm.frames import materialize_frame
from featureloom.operators.lookup import look_up
from featureloom.session import get_shuffle_partitions

_RANGES_PER_TASK = 4


def random_sort_key(doc_id: Column, text: Column, seed: int) -> Column:
    """Return a seeded hash of the document's id, or of its text if the id is null."""
    return seeded_hash(F.coalesce(doc_id, F.xxhash64(text)), seed)


def by_code_point(source: str | None) -> tuple[bool, str]:
    """Return a sort key that orders source names by code point, with nulls last."""
    return source is None, source or ""


@dataclass(frozen=True)
class Queues:
    """Cumulative size offsets for each queue's range buckets. Create them with ``measure``."""

    stretches: DataFrame
    """The ``stretch_start`` and ``stretch_end`` offsets of each bucket (``queue``, ``stretch``)."""
    bits: int

    @classmethod
    def measure(cls, df: DataFrame) -> "Queues":
        """Compute the bucket offsets from a single aggregation of row sizes."""
        bits = (_RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)).bit_length()
        totals = df.groupBy("queue", _range_bucket(bits)).agg(
            F.sum("size").alias("size")
        )
        end = F.sum("size").over(Window.partitionBy("queue").orderBy("stretch"))
        bounds = {"stretch_start": end - F.col("size"), "stretch_end": end}
        return cls(materialize_frame(totals.withColumns(bounds).drop("size")), bits)

    def totals(self) -> DataFrame:
        """Return the total ``size`` of each ``queue``."""
        return self.stretches.groupBy("queue").agg(F.max("stretch_end").alias("size"))

    def with_stretches(self, df: DataFrame) -> DataFrame:
        """Join each row to the offsets of its range bucket."""
        return look_up(
            df.select("*", _range_bucket(self.bits)),
            self.stretches,
            ["queue", "stretch"],
        )


def cumulative_size_before(*tie_breakers: Column | str) -> Column:
    """Return the total size of preceding rows in the queue. Requires ``with_stretches`` columns."""
    bucket_window = Window.partitionBy("queue", "stretch").orderBy(
        "draw", *tie_breakers
    )
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.col("stretch_start") + running_total - F.col("size")


def _range_bucket(bits: int) -> Column:
    return F.shiftright("draw", 64 - bits).alias("stretch")
