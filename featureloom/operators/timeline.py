"""Skew-resistant window computations over ordered rows per key.

A standard window sends all rows of a key to one task. A ``Timeline`` instead range-partitions each
hot key into segments of roughly equal size, evaluates the window within each segment, and merges
in the other segments' partial aggregates from a small summary table. Non-skewed keys have one
segment each and cost the same as a standard window.

Split points are sampled, as in a range shuffle. They only affect how work is distributed: every
row is processed, and the result is the same for any choice of split points.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum
from operator import le, lt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from featureloom.functions.columns import ColumnOrName, as_column, map_lookup
from featureloom.functions.hashing import hash_bucket
from featureloom.functions.values import flag
from featureloom.operators.keyed import join_null_safe
from featureloom.session import get_shuffle_partitions
from featureloom.sources.workspace import materialize

MIN_SEGMENT_ROWS_SETTING = "spark.featureloom.minSegmentRows"
DEFAULT_MIN_SEGMENT_ROWS = 50_000

# Caps the split points in a plan, which also bounds the broadcast table of partial aggregates.
MAX_SPLIT_POINTS = 20_000

_SEGMENTS_PER_TASK = 8
_SAMPLES_PER_SEGMENT = 32
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_SEGMENT = "_segment"


class WindowFrame(Enum):
    """The window frame of an aggregate within a key. Always includes the current row."""

    EARLIER = "earlier"
    LATER = "later"
    ALL = "all"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed per segment and then merged."""

    value: Column
    reach: WindowFrame
    over_rows: Callable[[Column], Column]
    """The window function applied to ordered rows or to ordered partial aggregates."""
    summarize: Callable[[Column, Column], Column]
    """Computes the partial aggregate of an unordered segment from its values and sort keys."""
    merge: Callable[[Column, Column], Column]
    """Merges a segment-local result with the aggregate from other segments."""


def running_sum(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.EARLIER
) -> MergeableAggregate:
    """Sum the non-null values in the window frame. The result is null if there are none."""

    def merge(local_sum: Column, carry_sum: Column) -> Column:
        if frame is WindowFrame.ALL:
            return F.coalesce(carry_sum, local_sum)
        return F.coalesce(local_sum + carry_sum, local_sum, carry_sum)

    return MergeableAggregate(
        as_column(value), frame, F.sum, lambda values, _: F.sum(values), merge
    )


def running_count(frame: WindowFrame = WindowFrame.EARLIER) -> MergeableAggregate:
    """Count the rows in the window frame."""
    return running_sum(F.lit(1), frame)


def running_max(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.EARLIER
) -> MergeableAggregate:
    """Find the maximum non-null value in the window frame."""
    return MergeableAggregate(
        as_column(value), frame, F.max, lambda values, _: F.max(values), F.greatest
    )


def nearest_non_null(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.EARLIER
) -> MergeableAggregate:
    """Find the nearest non-null value in one direction. Tied rows must have the same value."""
    select_by = {WindowFrame.EARLIER: F.max_by, WindowFrame.LATER: F.min_by}[frame]
    return MergeableAggregate(
        as_column(value),
        frame,
        lambda values: F.last(values, ignorenulls=True),
        lambda values, sort_key: select_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        F.coalesce,
    )


def key_bucket(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Hash keys into two buckets per segment, so only buckets with hot keys exceed segment size."""
    num_buckets = min(
        2 * get_shuffle_partitions(spark) * _SEGMENTS_PER_TASK, MAX_SPLIT_POINTS
    )
    return hash_bucket(F.struct(*keys), num_buckets)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and sorted ascending by ``order``. Create with ``plan``.

    Null is treated as a regular key. Without keys, all rows belong to one window partition.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    nulls_last: bool
    segment_rows: int
    cuts_by_key_hash: Mapping[int, int] = field(default_factory=dict)
    cuts: tuple[str, ...] = ()
    """Ascending split points as JSON. A point repeats if its tied rows span several segments."""

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        nulls_last: bool = False,
        row_count: int | None = None,
    ) -> Timeline:
        """Detect the hot keys in ``df`` and compute their split points.

        Triggers a count unless ``row_count`` provides an estimate, then samples the key and order
        columns unless the data is small enough for a single task.
        """
        spark = df.sparkSession
        min_segment_rows = int(
            spark.conf.get(MIN_SEGMENT_ROWS_SETTING, str(DEFAULT_MIN_SEGMENT_ROWS))
        )
        total_rows = df.count() if row_count is None else row_count
        num_segments = min(
            get_shuffle_partitions(spark) * _SEGMENTS_PER_TASK, MAX_SPLIT_POINTS // 2
        )
        timeline = cls(
            tuple(keys),
            tuple(order),
            nulls_last,
            max(min_segment_rows, math.ceil(total_rows / num_segments)),
        )
        return (
            timeline._with_cuts(df)
            if total_rows > min_segment_rows * _SEGMENTS_PER_TASK
            else timeline
        )

    def without_ties(self) -> Timeline:
        """Return a plan with distinct split points, for data deduplicated by key and order."""
        return replace(self, cuts=tuple(dict.fromkeys(self.cuts)))

    def estimated_hot_rows(self) -> int:
        """Estimate the total row count across all hot keys."""
        return (len(self.cuts) + len(self.cuts_by_key_hash)) * self.segment_rows

    def segment_count(self) -> Column:
        """Return the number of segments for each row's key."""
        num_splits = F.when(
            self._is_hot(), map_lookup(self._key_hash(), self.cuts_by_key_hash)
        )
        return F.zeroifnull(num_splits) + 1

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into non-skewed rows and hot-key rows (``None`` if there are no hot keys).

        Hot-key rows are materialized so that repeated passes do not rescan the source.
        """
        if not self.cuts:
            return df, None
        return df.filter(~self._is_hot()), materialize(df.filter(self._is_hot()))

    def accumulate(
        self, df: DataFrame, aggregates: Mapping[str, MergeableAggregate]
    ) -> DataFrame:
        """Add one column per window aggregate."""
        segmented_df, hot_df = self._segmented(df)
        result_df = _apply_window_aggregates(
            segmented_df,
            [*self.keys, _SEGMENT],
            self._sort_order(),
            aggregates,
            frame_end=0,
        )
        if not self.cuts:
            return result_df.drop(_SEGMENT)

        carry_names = {name: f"_carried_{name}" for name in aggregates}
        sort_key = self._position()
        partials_df = hot_df.groupBy(*self.keys, _SEGMENT).agg(
            *(
                agg.summarize(agg.value, sort_key).alias(carry_names[name])
                for name, agg in aggregates.items()
            )
        )
        carry_aggs = {
            carry_names[name]: replace(agg, value=F.col(carry_names[name]))
            for name, agg in aggregates.items()
        }
        carry_df = _apply_window_aggregates(
            partials_df, self.keys, [F.asc(_SEGMENT)], carry_aggs, frame_end=-1
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col(carry_names[name]))
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: one row per hot-key segment, so at most 2 * MAX_SPLIT_POINTS rows.
        joined_df = join_null_safe(
            result_df, F.broadcast(carry_df), [*self.keys, _SEGMENT]
        )
        return joined_df.withColumns(merged_cols).drop(_SEGMENT, *carry_names.values())

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.accumulate(df, {output_col: running_count()})

    def slide(
        self,
        df: DataFrame,
        row_number_col: str,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        *,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add row numbers and columns computed over a bounded sliding window.

        ``build_columns`` receives the ordered window. Hot-key rows are numbered first and then
        processed in blocks of consecutive rows, each padded with copies of its neighbouring rows.
        """
        non_skewed_df, hot_df = self.split(df)
        window = Window.partitionBy(*self.keys).orderBy(*self._sort_order())
        row_numbers = {row_number_col: F.row_number().over(window).cast("long")}
        result_df = non_skewed_df.withColumns(row_numbers | build_columns(window))
        if hot_df is None:
            return result_df

        def get_block_id(offset: int) -> Column:
            return F.floor((F.col(row_number_col) + offset) / self.segment_rows)

        blocks_df = (
            self.number(hot_df, row_number_col)
            .withColumn(
                "_block",
                F.explode(F.sequence(get_block_id(-after), get_block_id(before))),
            )
            .withColumns(
                build_columns(
                    Window.partitionBy(*self.keys, "_block").orderBy(row_number_col)
                )
            )
        )
        return result_df.union(
            blocks_df.filter(F.col("_block") == get_block_id(0)).drop("_block")
        )

    def _with_cuts(self, df: DataFrame) -> Timeline:
        samples_per_segment = min(_SAMPLES_PER_SEGMENT, self.segment_rows)
        sample_df = (
            df.select(*self.keys, *self.order)
            .sample(samples_per_segment / self.segment_rows, seed=0)
            .select(
                self._key_hash().alias("key_hash"), self._position().alias("position")
            )
        )
        rank = F.row_number().over(Window.partitionBy("key_hash").orderBy("position"))
        split_points = (
            sample_df.withColumn("rank", rank)
            .filter(F.pmod("rank", F.lit(samples_per_segment)) == 0)
            .orderBy("position")
            .select(
                "key_hash",
                F.to_json("position", _MICROSECOND_TIMESTAMP_OPTIONS).alias("position"),
            )
            .take(MAX_SPLIT_POINTS)
        )
        return replace(
            self,
            cuts_by_key_hash=Counter(point.key_hash for point in split_points),
            cuts=tuple(point.position for point in split_points),
        )

    def _segmented(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all rows and hot-key rows, with segment IDs non-decreasing in each key's order."""
        if len(set(self.cuts)) == len(self.cuts):
            segmented_df = self._count_cuts(df, _SEGMENT, le)
            return segmented_df, segmented_df.filter(self._is_hot())

        # Tied rows are interchangeable, so salt large groups of ties across the segments they span.
        # The assignment is random, so materialize it to give every read the same segment IDs.
        non_skewed_df = df.filter(~self._is_hot())
        hot_df = df.filter(self._is_hot())
        bounds_df = self._count_cuts(
            self._count_cuts(hot_df, "_first", lt), "_last", le
        )
        num_segments = F.col("_last") - F.col("_first") + 1
        salted_df = bounds_df.withColumn(
            _SEGMENT, F.col("_first") + (F.rand(0) * num_segments).cast("int")
        )
        materialized_df = materialize(salted_df.drop("_first", "_last"))
        return (
            non_skewed_df.withColumn(_SEGMENT, F.lit(0)).union(materialized_df),
            materialized_df,
        )

    def _count_cuts(
        self,
        df: DataFrame,
        output_col: str,
        precedes: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add the number of split points preceding each hot-key row, or 0 for other rows.

        Uses a binary search with one projection per step, which supports Spark code generation.
        """
        df = df.withColumns(
            {
                "_position": F.when(self._is_hot(), self._position()),
                output_col: F.lit(0),
            }
        )
        pivots_schema = ArrayType(df.schema["_position"].dataType)
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            pivot = F.get(
                F.from_json(
                    F.lit(f"[{','.join(pivots)}]"),
                    pivots_schema,
                    _MICROSECOND_TIMESTAMP_OPTIONS,
                ),
                output_col,
            )
            is_past_pivot = flag(precedes(pivot, F.col("_position")))
            df = df.withColumn(output_col, 2 * F.col(output_col) + is_past_pivot)
        return df.drop("_position")

    def _key_hash(self) -> Column:
        return F.xxhash64(*self.keys) if self.keys else F.lit(0)

    def _is_hot(self) -> Column:
        return (
            self._key_hash().isin(*self.cuts_by_key_hash) if self.keys else F.lit(True)
        )

    def _position(self) -> Column:
        """Build a sort key struct that matches the row order within a key."""
        parts = [self._key_hash()]
        for name in self.order:
            parts += [F.isnull(name), F.col(name)] if self.nulls_last else [F.col(name)]
        return F.struct(*(part.alias(f"p{index}") for index, part in enumerate(parts)))

    def _sort_order(self) -> list[Column]:
        sort_fn = F.asc_nulls_last if self.nulls_last else F.asc_nulls_first
        return [sort_fn(name) for name in self.order]


def _apply_window_aggregates(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    aggregates: Mapping[str, MergeableAggregate],
    frame_end: int,
) -> DataFrame:
    """Evaluate aggregates over standard windows ending at the current (0) or previous (-1) row.

    Unbounded following frames take quadratic time in Spark, so they are evaluated as unbounded
    preceding frames over descending row numbers instead.
    """
    base_window = Window.partitionBy(*partition_cols)
    frame_bounds = (Window.unboundedPreceding, frame_end)
    windows = {
        WindowFrame.ALL: base_window,
        WindowFrame.EARLIER: base_window.orderBy(*order).rowsBetween(*frame_bounds),
        WindowFrame.LATER: base_window.orderBy(F.desc("_row")).rowsBetween(
            *frame_bounds
        ),
    }
    numbered_df = df.withColumn(
        "_row", F.row_number().over(base_window.orderBy(*order))
    )
    for frame in (WindowFrame.EARLIER, WindowFrame.ALL, WindowFrame.LATER):
        agg_exprs = {
            name: agg.over_rows(agg.value)
            for name, agg in aggregates.items()
            if agg.reach is frame
        }
        if agg_exprs:
            numbered_df = numbered_df.withColumns(
                {name: expr.over(windows[frame]) for name, expr in agg_exprs.items()}
            )
    return numbered_df.select(*dict.fromkeys([*df.columns, *aggregates]))
