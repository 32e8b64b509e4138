"""Tests that splitting hot keys reduces partition skew without changing results."""

import random
import statistics
from datetime import timedelta
from fractions import Fraction
from math import fsum

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featureloom.operators.quantiles import (
    compute_column_medians,
    compute_exact_quantiles,
)
from featureloom.operators.time_sums import compute_interval_sums, compute_trailing_sums
from featureloom.operators.timeline import (
    MIN_SEGMENT_ROWS_SETTING,
    WindowFrame,
    Timeline,
    nearest_non_null,
    running_count,
    running_max,
    running_sum,
)
from featureloom.session import session_settings
from tests.support import assert_same_rows, at, make_df


@pytest.fixture(params=["3", "50000"], ids=["split", "whole"])
def either_path(spark, request):
    with session_settings(spark, {MIN_SEGMENT_ROWS_SETTING: request.param}):
        yield


def generate_skewed_rows(seed: int) -> list[tuple]:
    """Generate rows with two hot keys (one null), many duplicates and nulls in the sort columns."""
    choice = random.Random(seed).choice
    keys = ["hot", "hot", "hot", None, None, *"abcdefgh"]
    steps = [None, *range(60)]
    values = [None, None, -2, 1, 7]
    rows = [(choice(keys), choice(steps), choice(values)) for _ in range(400)]
    return (
        rows + [("hot", 30, None)] * 120 + [("hot", 31, 1)] * 120 + [("single", 1, 1)]
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
@pytest.mark.parametrize("nulls_last", [False, True])
def test_running_aggregates_match_native_window_functions(
    spark, as_if_large, keys, nulls_last
):
    df = make_df(spark, "key string, step int, value int", generate_skewed_rows(1))
    sort_cols = ["step", "value", "key"]
    timeline = Timeline.plan(df, keys, sort_cols, nulls_last=nulls_last)
    assert len(set(timeline.cuts)) < len(timeline.cuts)

    aggregates = {
        "number": running_count(),
        "so_far": running_sum("value"),
        "to_come": running_sum("value", WindowFrame.LATER),
        "total": running_sum("value", WindowFrame.ALL),
        "record": running_max("value"),
        "previous": nearest_non_null("value"),
        "next": nearest_non_null("value", WindowFrame.LATER),
    }
    sort_fn = F.asc_nulls_last if nulls_last else F.asc_nulls_first
    window = Window.partitionBy(*keys)
    preceding_window = window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, 0
    )
    following_window = window.orderBy("number").rowsBetween(
        0, Window.unboundedFollowing
    )
    numbered_df = df.withColumn(
        "number", F.row_number().over(window.orderBy(*map(sort_fn, sort_cols)))
    )
    expected_df = numbered_df.select(
        "*",
        F.sum("value").over(preceding_window),
        F.sum("value").over(following_window),
        F.sum("value").over(window),
        F.max("value").over(preceding_window),
        F.last("value", ignorenulls=True).over(preceding_window),
        F.first("value", ignorenulls=True).over(following_window),
    )
    assert_same_rows(timeline.accumulate(df, aggregates), expected_df)


def test_sliding_frames_span_multiple_segments(spark, as_if_large):
    df = make_df(spark, "key string, step int, value int", generate_skewed_rows(2))
    timeline = Timeline.plan(df, ["key"], ["step", "value"])
    assert timeline.segment_rows < 25

    def build_columns(window):
        return {
            "near": F.sum("value").over(window.rowsBetween(-25, 2)),
            "following": F.lead("step").over(window),
        }

    key_window = Window.partitionBy("key").orderBy("step", "value")
    expected_df = df.withColumns(
        {"number": F.row_number().over(key_window)} | build_columns(key_window)
    )
    assert_same_rows(
        timeline.slide(df, "number", build_columns, before=25, after=2), expected_df
    )


@pytest.mark.parametrize("step", ["id", "0"], ids=["distinct", "copies"])
def test_hot_key_is_distributed_across_partitions(spark, step):
    total_rows = 90_000
    df = spark.range(total_rows).selectExpr(
        "if(id < 30000, -1, id) AS key", f"{step} AS step"
    )
    settings = {
        MIN_SEGMENT_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        numbered_df = Timeline.plan(df, ["key"], ["step"]).number(df, "number")
        by_partition = numbered_df.groupBy(F.spark_partition_id())
        partition_stats = by_partition.agg(F.count("*"), F.sum("number")).collect()
    assert max(row_count for _, row_count, _ in partition_stats) < total_rows / 12
    assert sum(number_sum for _, _, number_sum in partition_stats) == 60_000 + sum(
        range(30_001)
    )


def test_small_inputs_are_not_segmented(spark):
    df = make_df(spark, "key string, step int, value int", generate_skewed_rows(3))
    assert Timeline.plan(df, ["key"], ["step"]).cuts == ()


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_exact_quantiles_match_numpy(spark, either_path, method):
    rows = [(key, step and step / 7) for key, step, _ in generate_skewed_rows(4)] + [
        ("unknown", None)
    ]
    quantiles = {f"q{n}": Fraction(n, 8) for n in (0, 1, 4, 6, 8)}
    result_df = compute_exact_quantiles(
        make_df(spark, "key string, value double", rows),
        ["key"],
        "value",
        quantiles,
        interpolate=method == "linear",
    )
    groups = {
        key: [v for k, v in rows if k == key and v is not None] for key, _ in rows
    }
    probs = [float(quantile) for quantile in quantiles.values()]
    expected = [
        (k, *np.quantile(v, probs, method=method) * 1.0) for k, v in groups.items() if v
    ]
    assert_same_rows(result_df, expected)


def test_column_medians_resolve_names_case_sensitively(spark):
    df = make_df(
        spark, "a double, b int, c double", [(15, 1), (85, 2), (200, 9), (300,)]
    )
    medians = compute_column_medians(
        df.toDF("x", "X", "no.values"), ["X", "x", "no.values"]
    )
    assert medians == {
        "x": statistics.median([15, 85, 200, 300]),
        "X": 2,
        "no.values": None,
    }


def test_trailing_sums_match_brute_force_after_large_values_leave_window(
    spark, either_path
):
    choice = random.Random(5).choice
    start = at("2025-03-01")
    day = timedelta(days=1)
    week = timedelta(days=7)
    rows = [
        (
            choice(["hot", "hot", "a", "b", None]),
            start + timedelta(days=choice(range(30)), microseconds=choice([0, 1])),
            choice([0.1, -0.1, 1e-7, 12.34, None]),
        )
        for _ in range(300)
    ] + [("hot", start, 1e18), ("rare", start, 1e300), ("rare", start + 2 * week, 0.1)]

    def sum_window(key, end_time, duration) -> float:
        return fsum(
            v or 0
            for k, t, v in rows
            if k == key and end_time - duration <= t <= end_time
        )

    result_df = compute_trailing_sums(
        make_df(spark, "key string, time timestamp_ntz, value double", rows),
        ["key"],
        "time",
        {"daily": ("value", day), "weekly": ("value", week)},
    )
    assert_same_rows(
        result_df,
        [(k, t, v, sum_window(k, t, day), sum_window(k, t, week)) for k, t, v in rows],
    )


def test_interval_sums_use_inclusive_bounds_and_allow_null_end(spark):
    intervals = [
        ("a", None, 1, 3, 10),
        ("a", None, 3, None, 1),
        ("b", None, None, 9, 100),
    ]
    query_points = [("a", ts) for ts in (0, 1, 3, 4)] + [("b", 5)]
    df = make_df(
        spark,
        "key string, at int, start int, end int, value int",
        intervals + query_points,
    )
    result_df = compute_interval_sums(
        df,
        ["key"],
        {"total": ("value", "end")},
        start="start",
        at="at",
        wanted=F.isnotnull("at"),
    )
    expected = [("a", 0, 0), ("a", 1, 10), ("a", 3, 11), ("a", 4, 1), ("b", 5, 0)]
    assert_same_rows(result_df.select("key", "at", "total"), expected)
