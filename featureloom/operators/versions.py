"""Feature log operations: creating versions, resolving the latest ones and building history.

The log is append-only, with one row per entity, feature and timestamp. The latest version has the
greatest ``feature_ts``, with ties broken by ``created_at`` and then ``feature_value``. Nulls sort
lowest. The latest version supersedes older ones even if its value is null.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.columns import map_lookup
from featureloom.functions.times import timestamp_lit
from featureloom.operators.keyed import get_max_row_per_key
from featureloom.operators.timeline import (
    WindowFrame,
    Timeline,
    nearest_non_null,
    running_count,
)
from featureloom.schemas import FEATURE_LOG

SERIES_KEY = ["entity_id", "feature_name"]
VERSION_KEY = [*SERIES_KEY, "feature_ts"]
VERSION_ORDER = ["feature_ts", "created_at", "feature_value"]
LATEST_COLUMNS = [*SERIES_KEY, "feature_value", "feature_ts"]

# Abbreviated feature names used in feature IDs.
ID_SUFFIXES = {"avg_tx_amount_30d": "avg_tx_30d"}

CHANGE_TOLERANCE = 1e-6


def version() -> Column:
    """Build a struct that sorts log rows from oldest to latest."""
    return F.struct(*VERSION_ORDER)


def feature_id() -> Column:
    """Build the ID shared by all versions of an entity's feature."""
    feature_name = F.col("feature_name")
    return F.concat(
        "entity_id",
        F.lit("_"),
        F.coalesce(map_lookup(feature_name, ID_SUFFIXES), feature_name),
    )


def unpivot_features(
    wide_df: DataFrame,
    entity_col: str,
    feature_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per entity and feature, keeping null values but dropping null entities."""
    features_df = wide_df.filter(F.isnotnull(entity_col)).select(
        F.col(entity_col).alias("entity_id"),
        *keep,
        *(F.col(name).cast("double") for name in feature_cols),
    )
    return features_df.unpivot(
        ["entity_id", *keep], list(feature_cols), "feature_name", "feature_value"
    )


def add_log_metadata(
    features_df: DataFrame,
    source: str,
    created_at: datetime | Column,
    feature_ts: Column | None = None,
) -> DataFrame:
    """Add the feature log's metadata columns. ``feature_ts`` defaults to ``created_at``."""
    if isinstance(created_at, datetime):
        created_at = timestamp_lit(created_at)
    metadata_cols = {
        "feature_id": feature_id(),
        "feature_ts": created_at if feature_ts is None else feature_ts,
        "created_at": created_at,
        "source": F.lit(source),
    }
    return features_df.withColumns(metadata_cols).select(*FEATURE_LOG.names)


def drop_null_keys(log: DataFrame) -> DataFrame:
    """Drop rows with a null ``entity_id`` or ``feature_name``."""
    return log.filter(F.isnotnull("entity_id") & F.isnotnull("feature_name"))


def latest_versions(log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest version per entity and feature, optionally at or before ``as_of``."""
    if as_of is not None:
        log = log.filter(F.col("feature_ts") <= timestamp_lit(as_of))
    return get_max_row_per_key(log, SERIES_KEY, VERSION_ORDER).select(
        *LATEST_COLUMNS, "created_at"
    )


def get_latest_values(log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest value per entity and feature, including nulls."""
    return latest_versions(drop_null_keys(log), as_of).select(
        *SERIES_KEY, "feature_value"
    )


def get_non_null_latest_values(
    log: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest values, dropping nulls without falling back to older versions."""
    return get_latest_values(log, as_of).filter(F.isnotnull("feature_value"))


def filter_stale_values(
    candidates_df: DataFrame, log: DataFrame, as_of: datetime, ttl: timedelta
) -> DataFrame:
    """Return candidates whose entity and feature have no version at or after ``as_of - ttl``."""
    fresh_keys_df = (
        log.filter(F.col("feature_ts") >= timestamp_lit(as_of - ttl))
        .select(*SERIES_KEY)
        .distinct()
    )
    return candidates_df.join(fresh_keys_df, SERIES_KEY, "left_anti")


def detect_changed_values(
    candidates_df: DataFrame, log: DataFrame, tolerance: float = CHANGE_TOLERANCE
) -> DataFrame:
    """Return candidates that are ``new`` or have ``changed`` from the latest logged value."""
    latest_df = get_latest_values(log).select(
        *SERIES_KEY,
        F.col("feature_value").alias("previous_value"),
        F.lit(True).alias("stored"),
    )
    value = F.col("feature_value")
    previous = F.col("previous_value")
    is_new = F.isnull("stored")
    is_changed = F.coalesce(
        F.abs(value - previous) > tolerance, ~value.eqNullSafe(previous)
    )
    change_kind = F.when(is_new, "new").otherwise("changed")
    return (
        candidates_df.join(latest_df, SERIES_KEY, "left")
        .filter(is_new | is_changed)
        .select(*SERIES_KEY, value, previous, change_kind.alias("change_kind"))
    )


def get_inactive_resets(
    log: DataFrame,
    active_entities_df: DataFrame,
    reset_values: Mapping[str, float | None],
) -> DataFrame:
    """Return rows that set inactive entities' features to ``reset_values``, where they differ.

    ``active_entities_df`` must have one row per active ``entity_id``.
    """
    feature_name = F.col("feature_name")
    reset_value = map_lookup(feature_name, reset_values).cast("double")
    return (
        get_latest_values(log.filter(feature_name.isin(*reset_values)))
        .filter(~F.col("feature_value").eqNullSafe(reset_value))
        .join(active_entities_df, "entity_id", "left_anti")
        .withColumn("feature_value", reset_value)
    )


def get_rollback_values(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the value at ``as_of`` for every logged entity and feature; null if it had none."""
    is_effective = F.col("feature_ts") <= timestamp_lit(as_of)
    masked_cols = {name: F.when(is_effective, F.col(name)) for name in VERSION_ORDER}
    return get_latest_values(log.withColumns(masked_cols))


def build_version_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with version numbers, validity intervals and value changes.

    Rows with the same entity, feature and timestamp are corrections; only the latest is kept.
    """
    valid_df = drop_null_keys(log).filter(F.isnotnull("feature_ts"))
    timeline = Timeline.plan(
        valid_df, SERIES_KEY, ["feature_ts"], row_count=log.count()
    ).without_ties()
    history_df = timeline.slide(
        get_max_row_per_key(
            valid_df, VERSION_KEY, ["created_at", "feature_value"]
        ).drop("created_at"),
        "version_no",
        lambda window: {
            "valid_to": F.lead("feature_ts").over(window),
            "value_change": F.col("feature_value")
            - F.lag("feature_value").over(window),
        },
        before=1,
        after=1,
    )
    return history_df.select(
        *SERIES_KEY,
        "version_no",
        F.col("feature_ts").alias("valid_from"),
        "valid_to",
        "feature_value",
        "value_change",
    )


def fill_forward_and_backward(log: DataFrame) -> DataFrame:
    """Forward-fill and backward-fill timestamped log rows per entity and feature."""
    valid_df = (
        drop_null_keys(log)
        .filter(F.isnotnull("feature_ts"))
        .select(*SERIES_KEY, *VERSION_ORDER)
    )
    aggregates = {
        "row_no": running_count(),
        "forward_filled": nearest_non_null("feature_value", WindowFrame.EARLIER),
        "backward_filled": nearest_non_null("feature_value", WindowFrame.LATER),
    }
    timeline = Timeline.plan(valid_df, SERIES_KEY, VERSION_ORDER, row_count=log.count())
    return timeline.accumulate(valid_df, aggregates).select(
        *SERIES_KEY,
        "row_no",
        "feature_ts",
        "feature_value",
        "forward_filled",
        "backward_filled",
    )
