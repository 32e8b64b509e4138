"""Feature serving: pivot the feature log into one wide feature vector per entity."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.columns import alias_by_position
from featureloom.operators.keyed import get_max_row_per_key
from featureloom.operators.lookup import look_up
from featureloom.operators.versions import (
    SERIES_KEY,
    drop_null_keys,
    get_non_null_latest_values,
    latest_versions,
)
from featureloom.sources.datasets import collect_bounded

EntityIds = str | Sequence[str] | DataFrame | None

MAX_VECTOR_WIDTH_SETTING = "spark.featureloom.maxVectorWidth"
DEFAULT_MAX_VECTOR_WIDTH = 10_000


def filter_entities(
    df: DataFrame, ids: EntityIds, id_col: str = "entity_id"
) -> DataFrame:
    """Filter rows by a single ID, a list of IDs or a single-column DataFrame of IDs.

    Passing None or an empty list keeps all rows with a non-null ID.
    """
    df = df.filter(F.isnotnull(id_col))
    if isinstance(ids, DataFrame):
        return look_up(df, ids.toDF(id_col).distinct(), [id_col], "left_semi")
    if isinstance(ids, str):
        ids = [ids]
    return df.filter(F.col(id_col).isin(list(ids))) if ids else df


def collect_feature_names(values: DataFrame) -> list[str]:
    """Collect the distinct feature names, sorted by code point, for use as pivot columns."""
    conf = values.sparkSession.conf
    max_width = int(conf.get(MAX_VECTOR_WIDTH_SETTING, str(DEFAULT_MAX_VECTOR_WIDTH)))
    names = values.select("feature_name").dropna().distinct()
    error_hint = f"features; name the wanted ones or raise {MAX_VECTOR_WIDTH_SETTING}"
    return sorted(
        row.feature_name for row in collect_bounded(names, max_width, error_hint)
    )


def filter_features(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep only the rows for the given feature names."""
    return values.filter(F.col("feature_name").isin(list(names)))


def pivot_aggregates(names: Sequence[str]) -> list[Column]:
    """Build the aggregates that pivot one value per feature into one column per feature."""
    name = F.col("feature_name")
    value = F.col("feature_value")
    return [F.max(F.when(name == feature, value)).alias(feature) for feature in names]


def pivot_features(
    values: DataFrame, names: Sequence[str], keys: Sequence[str] = ("entity_id",)
) -> DataFrame:
    """Pivot ``values`` to one row per key and one column per feature, null where missing."""
    if not names:
        return values.select(*keys).distinct()
    return values.groupBy(*keys).agg(*pivot_aggregates(names))


def get_feature_vectors(
    log: DataFrame,
    names: Sequence[str] | None = None,
    *,
    entity_ids: EntityIds = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each entity's latest feature vector, optionally at ``as_of``, omitting all-null ones.

    If ``names`` is omitted, return all features of the selected entities, ordered by name.
    """
    log = filter_entities(log, entity_ids)
    names = names or collect_feature_names(log)
    return pivot_features(
        get_non_null_latest_values(filter_features(log, names), as_of), names
    )


def build_training_set(
    log: DataFrame,
    features: Sequence[str] | None = None,
    filters: Mapping[str, Any] | Column | None = None,
    attributes: DataFrame | None = None,
    *,
    skip_lacking: bool = True,
) -> DataFrame:
    """Return the latest selected features of entities that have a non-null value and match filters.

    With ``skip_lacking``, requested features that are null or missing for every entity are dropped;
    if none remain, all other features are returned. ``filters`` is either a mapping of equality
    filters on any features or ``attributes`` columns, or a predicate on those columns and the
    requested features. ``attributes`` must have at most one row per ``entity_id``.
    """
    requested = selected = list(features or ())
    if skip_lacking and requested:
        available = collect_feature_names(
            get_non_null_latest_values(filter_features(log, requested))
        )
        selected = [name for name in requested if name in available]
    selected = selected or collect_feature_names(get_non_null_latest_values(log))
    attribute_cols = ["entity_id", *([] if attributes is None else attributes.columns)]
    filter_cols = (
        [n for n in filters if n not in attribute_cols]
        if isinstance(filters, Mapping)
        else []
    )
    df = pivot_features(
        get_non_null_latest_values(log),
        list(dict.fromkeys(selected + requested + filter_cols)),
    )
    if attributes is not None:
        df = df.join(attributes, "entity_id", "left")
    if isinstance(filters, Column):
        df, filters = df.filter(filters), None
    df, columns = alias_by_position(df)
    for name, value in (filters or {}).items():
        df = df.filter(
            columns[name].isNull() if value is None else columns[name] == value
        )
    return df.select(*(columns[name].alias(name) for name in ["entity_id", *selected]))


def get_entity_features(log: DataFrame, entity_ids: EntityIds) -> DataFrame:
    """Return each entity's latest versions as rows, including nulls, numbered by feature name."""
    window = Window.partitionBy("entity_id").orderBy(F.asc_nulls_last("feature_name"))
    return latest_versions(filter_entities(log, entity_ids)).select(
        "entity_id",
        F.row_number().over(window).alias("feature_no"),
        "feature_name",
        "feature_value",
        "feature_ts",
    )


def merge_with_live(log: DataFrame, live: DataFrame, names: Sequence[str]) -> DataFrame:
    """Merge the latest stored and live values into one vector per entity, preferring live on ties.

    ``live`` has a ``feature_value`` and ``feature_ts`` per entity and feature. ``live_features``
    counts the values in each vector that came from ``live``.
    """
    candidates = (
        drop_null_keys(log)
        .withColumn("is_live", F.lit(False))
        .unionByName(live.withColumn("is_live", F.lit(True)), allowMissingColumns=True)
    )
    order_cols = ["feature_ts", "is_live", "created_at", "feature_value"]
    latest_values = get_max_row_per_key(
        filter_features(candidates, names), SERIES_KEY, order_cols
    )
    return (
        latest_values.filter(F.isnotnull("feature_value"))
        .groupBy("entity_id")
        .agg(
            *pivot_aggregates(names),
            F.count_if("is_live").cast("int").alias("live_features"),
        )
    )
