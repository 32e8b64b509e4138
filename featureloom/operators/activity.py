"""The store's core features: mean amount, count and high-value count of recent transactions.

Batch jobs, backfills, training joins and streams all derive them from the same three partial
aggregates, which can be summed in any order. A missing amount counts as 0.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.columns import ColumnOrName
from featureloom.functions.times import (
    DAY,
    MICROSECOND,
    interval_lit,
    timestamp_lit,
    start_of_day,
    truncate_to_day,
)
from featureloom.functions.values import fill_constant, threshold_flag
from featureloom.operators.keyed import partition_before_expanding
from featureloom.operators.lookup import prefilter_by_keys
from featureloom.operators.time_sums import compute_interval_sums, compute_trailing_sums
from featureloom.sources.workspace import materialize

WINDOW = timedelta(days=30)

MEAN_AMOUNT = "avg_tx_amount_30d"
TX_COUNT = "tx_count_30d"
HIGH_VALUE_COUNT = "high_value_tx_count_30d"
ACTIVITY_FEATURES = (MEAN_AMOUNT, TX_COUNT, HIGH_VALUE_COUNT)

# Default feature values for a customer without recent transactions.
INACTIVE_DEFAULTS = {MEAN_AMOUNT: None, TX_COUNT: 0.0, HIGH_VALUE_COUNT: 0.0}

PARTIAL_AGG_COLUMNS = ("amount_sum", "tx_count", "high_value_tx_count")


def partial_agg_columns() -> list[Column]:
    """Return a single transaction's contribution to each partial aggregate."""
    exprs = [fill_constant("amount"), F.lit(1), threshold_flag("amount")]
    return [expr.alias(name) for expr, name in zip(exprs, PARTIAL_AGG_COLUMNS)]


def sum_partial_aggs(
    partial_aggs: DataFrame, keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Sum the partial aggregates per key."""
    return partial_aggs.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in PARTIAL_AGG_COLUMNS)
    )


def features(suffix: str = "_30d") -> list[Column]:
    """Derive feature columns from summed partial aggregates. The mean of no transactions is null."""
    return [
        F.try_divide("amount_sum", "tx_count").alias(f"avg_tx_amount{suffix}"),
        F.col("tx_count").alias(f"tx_count{suffix}"),
        F.col("high_value_tx_count").alias(f"high_value_tx_count{suffix}"),
    ]


def filter_attributable(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-null customer id and timestamp."""
    return transactions.filter(
        F.isnotnull("customer_id") & F.isnotnull("transaction_ts")
    )


def compute_recent_activity(
    transactions: DataFrame,
    as_of: datetime,
    *,
    days: int = WINDOW.days,
    include_future: bool = True,
) -> DataFrame:
    """Compute the features and total spend of each customer active in the last ``days`` days.

    Transactions dated after ``as_of`` are included by default. Historical runs must disable
    ``include_future`` to be point-in-time correct.
    """
    recent = transactions.filter(
        F.col("transaction_ts") >= timestamp_lit(as_of - days * DAY)
    )
    if not include_future:
        recent = recent.filter(F.col("transaction_ts") <= timestamp_lit(as_of))
    totals = sum_partial_aggs(
        recent.select("customer_id", *partial_agg_columns()), ["customer_id"]
    )
    spend = F.col("amount_sum").alias(f"sum_{days}day")
    return totals.select("customer_id", *features(f"_{days}d"), spend)


def compute_nightly_activity(
    transactions: DataFrame, first_run: datetime, last_run: datetime
) -> DataFrame:
    """Backfill the features of every daily run from ``first_run`` to ``last_run`` in one pass."""
    event_time = F.col("transaction_ts")
    time_of_day = (first_run - datetime.min) % DAY
    in_range = filter_attributable(transactions).filter(
        event_time.between(timestamp_lit(first_run - WINDOW), timestamp_lit(last_run))
    )
    next_run = truncate_to_day(
        event_time + interval_lit(DAY - MICROSECOND - time_of_day)
    )
    last_covering_run = truncate_to_day(event_time + interval_lit(WINDOW - time_of_day))
    daily_aggs = _aggregate_by_day(
        in_range,
        F.greatest(next_run, F.lit(first_run.date())),
        F.least(last_covering_run, F.lit((last_run - time_of_day).date())),
    )
    return daily_aggs.select(
        F.col("customer_id").alias("entity_id"),
        (start_of_day("day") + interval_lit(time_of_day)).alias("feature_ts"),
        *features(),
    )


def aggregate_sliding_windows(transactions: DataFrame, days: int) -> DataFrame:
    """Compute partial aggregates per customer in ``days``-day windows starting at every midnight."""
    day = truncate_to_day("transaction_ts")
    if days == 1:
        partial_aggs = filter_attributable(transactions).select(
            "customer_id", day.alias("day"), *partial_agg_columns()
        )
    else:
        partial_aggs = _aggregate_by_day(
            filter_attributable(transactions), F.date_sub(day, days - 1), day
        )
    return partial_aggs.select(
        "customer_id",
        start_of_day("day").alias("window_start"),
        start_of_day(F.date_add("day", days)).alias("window_end"),
        *PARTIAL_AGG_COLUMNS,
    )


def compute_rolling_activity(transactions: DataFrame) -> DataFrame:
    """Compute the customer's trailing 7-day mean and 30-day sum and count at each transaction."""
    id_cols = ["transaction_id", "customer_id", "transaction_ts"]
    week = timedelta(days=7)
    sum_specs = {
        "sum_amount_7d": ("amount_sum", week),
        "tx_count_7d": ("tx_count", week),
        "sum_amount_30d": ("amount_sum", WINDOW),
        "tx_count_30d": ("tx_count", WINDOW),
    }
    partial_aggs = filter_attributable(transactions).select(
        *id_cols, *partial_agg_columns()
    )
    return compute_trailing_sums(
        partial_aggs, ["customer_id"], "transaction_ts", sum_specs
    ).select(
        *id_cols,
        (F.col("sum_amount_7d") / F.col("tx_count_7d")).alias("avg_amount_7d"),
        "sum_amount_30d",
        "tx_count_30d",
    )


def compute_activity_at_labels(
    labels: DataFrame, transactions: DataFrame, time_col: str = "label_ts"
) -> DataFrame:
    """Add point-in-time entity features to each label, using the 30 days up to its timestamp."""
    min_ts, max_ts = _get_time_bounds(labels, time_col)
    is_in_range = F.col("transaction_ts").between(min_ts - interval_lit(WINDOW), max_ts)
    events = filter_attributable(transactions.filter(is_in_range)).select(
        F.col("customer_id").alias("entity_id"),
        F.col("transaction_ts").alias(time_col),
        *partial_agg_columns(),
    )
    combined = labels.withColumn("_is_label", F.lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    sum_specs = {f"_total_{name}": (name, WINDOW) for name in PARTIAL_AGG_COLUMNS}
    summed = compute_trailing_sums(
        combined, ["entity_id"], time_col, sum_specs, wanted=F.col("_is_label")
    )
    return _with_features(summed, labels.columns)


def compute_activity_at_deliveries(
    deliveries: DataFrame, transactions: DataFrame, counts_from: Column
) -> DataFrame:
    """Compute the features at each (``customer_id``, ``received_at``) row of ``deliveries``.

    A transaction is valid from ``counts_from`` (no lower bound if null) until 30 days after its
    timestamp. Rows with no valid transactions are dropped.

    Deliveries span a short period, and most transactions are valid throughout it. Clipping their
    intervals to that period lets them be pre-aggregated into one row per customer before sorting.
    """
    deliveries = materialize(deliveries)
    min_ts, max_ts = _get_time_bounds(deliveries, "received_at")
    event_time = F.col("transaction_ts")
    intervals = (
        filter_attributable(transactions)
        .filter(event_time >= min_ts - interval_lit(WINDOW))
        .select(
            "customer_id",
            F.greatest(counts_from, min_ts).alias("_start"),
            F.least(event_time + interval_lit(WINDOW), max_ts).alias("_end"),
            *partial_agg_columns(),
        )
        .filter(F.col("_start") <= F.col("_end"))
    )
    # False positives from the prefilter belong to other customers and do not affect the result.
    intervals = prefilter_by_keys(intervals, deliveries, "customer_id")
    interval_aggs = sum_partial_aggs(intervals, ["customer_id", "_start", "_end"])
    summed = compute_interval_sums(
        materialize(deliveries.unionByName(interval_aggs, allowMissingColumns=True)),
        ["customer_id"],
        {f"_total_{name}": (name, "_end") for name in PARTIAL_AGG_COLUMNS},
        start="_start",
        at="received_at",
        wanted=F.isnotnull("received_at"),
    )
    return _with_features(summed, deliveries.columns).filter(F.col(TX_COUNT) > 0)


def _get_time_bounds(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return min and max timestamps as literals for predicate pushdown; ``datetime.max`` if none."""
    min_ts, max_ts = df.agg(F.min(time_col), F.max(time_col)).first()
    return timestamp_lit(min_ts or datetime.max), timestamp_lit(max_ts or datetime.max)


def _with_features(summed: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    totals = (F.col(f"_total_{name}").alias(name) for name in PARTIAL_AGG_COLUMNS)
    return summed.select(*passthrough_cols, *totals).select(
        *passthrough_cols, *features()
    )


def _aggregate_by_day(
    transactions: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Sum partial aggregates per customer and ``day``, where each transaction covers a date range.

    Transactions with the same range are pre-aggregated before being exploded into days. That leaves
    about one row per customer and date regardless of skew, so the exploded rows can be generated and
    summed within one task, without a shuffle. Range lengths are computed first to size those tasks.
    """
    ranges = transactions.select(
        "customer_id",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        *partial_agg_columns(),
    ).filter(F.col("first_day") <= F.col("last_day"))
    num_days = F.datediff("last_day", "first_day") + 1
    (max_exploded_rows,) = ranges.agg(F.zeroifnull(F.sum(num_days))).first()
    exploded = (
        sum_partial_aggs(ranges, ["customer_id", "first_day", "last_day"])
        .transform(partition_before_expanding, "customer_id", max_exploded_rows)
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    )
    return sum_partial_aggs(exploded, ["customer_id", "day"])
