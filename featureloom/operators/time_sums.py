"""Time-windowed sums, evaluated at many timestamps per key without a range join.

Spark recomputes a sliding range frame for every row, which is quadratic for a hot key.
Both operators here use running sums instead, which are linear after sorting.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from featureloom.functions.times import MICROSECOND, epoch_micros
from featureloom.operators.timeline import Timeline, running_sum

# Event order for equal timestamps: add values, read the sums, then subtract expiring values.
_ENTER, _READ, _FIRST_LEAVE = 0, 1, 2

_PART_SCALE = float(2**16)


def compute_interval_sums(
    df: DataFrame,
    keys: Sequence[str],
    sum_specs: Mapping[str, tuple[str, str]],
    *,
    start: str,
    at: str,
    wanted: Column,
    row_count: int | None = None,
) -> DataFrame:
    """For each row matching ``wanted``, sum the same-key rows whose interval contains its ``at``.

    ``sum_specs`` maps each output column to a value column and an interval end column. Intervals
    run from ``start`` to that end, inclusive on both sides. A null end is unbounded, and a row with
    a null start contributes nothing. Empty sums are 0.
    """
    end_cols = dict.fromkeys(end_col for _, end_col in sum_specs.values())
    end_event_codes = {
        end_col: _FIRST_LEAVE + index for index, end_col in enumerate(end_cols)
    }
    event_specs = [(start, _ENTER), (at, _READ), *end_event_codes.items()]
    event_code = F.col("_move")
    events = df.select(
        "*",
        F.inline(
            F.array(
                *(
                    F.struct(F.col(t).alias("_at"), F.lit(code).alias("_move"))
                    for t, code in event_specs
                )
            )
        ),
    ).filter(
        F.when(event_code == _READ, wanted).otherwise(
            F.isnotnull(start) & F.isnotnull("_at")
        )
    )

    parts = {
        name: _split_for_exact_sum(df, value_col, name)
        for name, (value_col, _) in sum_specs.items()
    }
    deltas = {
        part_name: F.when(event_code == _ENTER, part).when(
            event_code == end_event_codes[end_col], -part
        )
        for name, (_, end_col) in sum_specs.items()
        for part_name, part in parts[name].items()
    }
    event_count = len(event_specs) * (df.count() if row_count is None else row_count)
    timeline = Timeline.plan(events, keys, ["_at", "_move"], row_count=event_count)
    summed = timeline.accumulate(
        events, {name: running_sum(delta) for name, delta in deltas.items()}
    )
    totals = [
        reduce(add, map(F.zeroifnull, parts[name])).alias(name) for name in sum_specs
    ]
    return summed.filter(event_code == _READ).select(*df.columns, *totals)


def compute_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sum_specs: Mapping[str, tuple[str, timedelta]],
    *,
    wanted: Column | None = None,
) -> DataFrame:
    """Add per-key trailing window sums, optionally returning only the rows matching ``wanted``.

    ``sum_specs`` maps each output column to a value column and a window duration. The window ends
    at the row's timestamp, and both bounds are inclusive. Empty sums are 0.
    """
    wanted = F.lit(True) if wanted is None else wanted
    timeline = Timeline.plan(df, keys, [time_col])
    regular_rows, hot_key_rows = timeline.split(
        df.withColumn("_micros", epoch_micros(time_col))
    )
    window = Window.partitionBy(*keys).orderBy("_micros")

    def prefix_sum(part: Column, offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return F.zeroifnull(F.sum(part).over(frame))

    def trailing_sum(name: str, value_col: str, duration: timedelta) -> Column:
        parts = _split_for_exact_sum(df, value_col, name).values()
        return reduce(
            add,
            (
                prefix_sum(p, 0) - prefix_sum(p, -(duration // MICROSECOND) - 1)
                for p in parts
            ),
        )

    output_cols = [*df.columns, *sum_specs]
    result = regular_rows.withColumns(
        {name: trailing_sum(name, *spec) for name, spec in sum_specs.items()}
    )
    result = result.filter(wanted).select(*output_cols)
    if hot_key_rows is None:
        return result

    end_cols = {
        duration: f"_end_{duration // MICROSECOND}"
        for _, duration in sum_specs.values()
    }
    intervals = hot_key_rows.withColumns(
        {
            end_col: F.col("_micros") + duration // MICROSECOND
            for duration, end_col in end_cols.items()
        }
    )
    interval_specs = {
        name: (value_col, end_cols[duration])
        for name, (value_col, duration) in sum_specs.items()
    }
    hot_row_count = timeline.estimated_hot_rows()
    hot_key_sums = compute_interval_sums(
        intervals,
        keys,
        interval_specs,
        start="_micros",
        at="_micros",
        wanted=wanted,
        row_count=hot_row_count,
    )
    return result.union(hot_key_sums.select(*output_cols))


def _split_for_exact_sum(
    df: DataFrame, value_col: str, prefix: str
) -> dict[str, Column]:
    """Split a column into additive parts whose running sums do not lose precision.

    Doubles are split by magnitude so that a large value leaves no floating-point error in
    later sums once it falls out of the window.
    """
    column = F.col(value_col)
    if not isinstance(df.schema[value_col].dataType, DoubleType):
        return {f"_{prefix}": column}
    large = F.rint(column / _PART_SCALE) * _PART_SCALE
    medium = F.rint((column - large) * _PART_SCALE) / _PART_SCALE
    return {
        f"_{prefix}_large": large,
        f"_{prefix}_medium": medium,
        f"_{prefix}_small": column - large - medium,
    }
