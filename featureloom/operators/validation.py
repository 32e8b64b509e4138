"""Data quality checks on raw transactions and on feature rows before they are written."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.payload import parse_payload
from featureloom.functions.times import timestamp_lit
from featureloom.functions.values import CHANNELS
from featureloom.operators.lookup import look_up
from featureloom.operators.timeline import WindowFrame, Timeline, running_count
from featureloom.operators.versions import VERSION_KEY
from featureloom.schemas import FEATURE_LOG

ACCEPTED = "accepted"


def transaction_rules(as_of: datetime) -> dict[str, Column]:
    """Return the violation condition for each raw transaction rule, keyed by rule name."""
    required_cols = ("transaction_id", "customer_id", "transaction_ts", "amount")
    return {f"null_{name}": F.isnull(name) for name in required_cols} | {
        "negative_amount": F.col("amount") < 0,
        "future_ts": F.col("transaction_ts") > timestamp_lit(as_of),
        "unknown_channel": F.isnull("channel") | ~F.col("channel").isin(*CHANNELS),
        "invalid_metadata": F.isnotnull("metadata")
        & parse_payload("metadata").isNull(),
    }


def count_violations(
    df: DataFrame, rules: Mapping[str, Column], unique: str
) -> DataFrame:
    """Count violations per rule. ``repeated_id`` counts duplicates in the ``unique`` column."""
    violation_counts_df = df.agg(
        F.count("*").alias("checked_rows"),
        *(F.count_if(condition).alias(name) for name, condition in rules.items()),
    )
    # Aggregate separately so that only the ID column is shuffled.
    duplicate_counts_df = df.agg(
        F.count("*").alias("checked_rows"),
        (F.count(unique) - F.count_distinct(unique)).alias("repeated_id"),
    )
    counts_df = violation_counts_df.unpivot(
        "checked_rows", None, "rule_name", "violations"
    ).union(
        duplicate_counts_df.unpivot("checked_rows", None, "rule_name", "violations")
    )
    rate = F.try_divide("violations", "checked_rows")
    return counts_df.select(
        "rule_name", "violations", "checked_rows", rate.alias("violation_rate")
    )


def with_validation_status(
    candidates_df: DataFrame,
    definitions_df: DataFrame,
    row_count: int | None = None,
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Add a ``verdict`` column to feature log rows: the first failed rule, or ``accepted``.

    Among otherwise valid rows with the same entity, feature and timestamp, only the latest is
    accepted. Passing ``row_count`` avoids counting the candidates. ``max_rows_per_key``, an upper
    bound on the rows per entity, feature and timestamp, may also avoid the sampling pass.
    """
    rules_df = definitions_df.select(
        "feature_name",
        "min_value",
        "max_value",
        "allow_null",
        F.lit(True).alias("registered"),
    )
    value = F.col("feature_value")
    missing_key = (
        F.isnull("entity_id") | F.isnull("feature_name") | F.isnull("feature_ts")
    )
    status = (
        F.when(missing_key, "missing_key")
        .when(F.isnull("registered"), "unregistered")
        .when(value.isNull() & ~F.col("allow_null"), "null_value")
        .when(
            (value < F.col("min_value")) | (value > F.col("max_value")), "out_of_range"
        )
        .otherwise(ACCEPTED)
    )
    validated_df = look_up(candidates_df, rules_df, ["feature_name"], "left").select(
        *FEATURE_LOG.names, status.alias("verdict")
    )
    plan_timeline = partial(
        Timeline.plan,
        keys=[*VERSION_KEY, "verdict"],
        order=["created_at", "feature_value", "source", "feature_id"],
        row_count=candidates_df.count() if row_count is None else row_count,
    )
    # Planning on an empty DataFrame avoids a scan and suffices if every key fits in one segment.
    timeline = plan_timeline(validated_df.limit(0))
    if max_rows_per_key is None or max_rows_per_key > timeline.segment_rows:
        timeline = plan_timeline(validated_df)
    ranked_df = timeline.accumulate(
        validated_df, {"no": running_count(), "of": running_count(WindowFrame.ALL)}
    )
    is_superseded = (F.col("verdict") == ACCEPTED) & (F.col("no") < F.col("of"))
    final_status = F.when(is_superseded, "repeated_key").otherwise(F.col("verdict"))
    return ranked_df.select(*FEATURE_LOG.names, final_status.alias("verdict"))
