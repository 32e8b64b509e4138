"""Point-in-time (as-of) joins that attach features to labels without leaking future values."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.times import interval_lit
from featureloom.operators.serving import filter_features
from featureloom.operators.timeline import Timeline, running_max
from featureloom.operators.versions import VERSION_ORDER, drop_null_keys, version
from featureloom.sources.datasets import collect_bounded

# A version is visible to training from its event time; serving also requires it to be written.
_TRAINED, _SERVED = 0, 1


def join_as_of(
    labels: DataFrame,
    log: DataFrame,
    names: Sequence[str],
    *,
    time: str = "label_ts",
    as_served: bool = False,
    ttl: Mapping[str, timedelta] | None = None,
) -> DataFrame:
    """Add one column per feature to each label, using the latest version as of its ``time``.

    With ``as_served``, the version must also have been written by then. A feature listed in ``ttl``
    is null if its version is older than the TTL. Null IDs and timestamps never match.

    Labels and versions are unioned into one timeline per entity and the latest version is forward
    filled. Cost scales with the sum of their row counts, versus the product for a range join.
    """
    view = _SERVED if as_served else _TRAINED
    feature_cols = (
        _value_within_ttl(view, names, name, ttl).alias(name) for name in names
    )
    return _forward_fill_versions(labels, log, names, time, [view]).select(
        "label.*", *feature_cols
    )


def compute_serving_skew(
    labels: DataFrame,
    log: DataFrame,
    names: Sequence[str],
    ttl: Mapping[str, timedelta],
) -> DataFrame:
    """Measure training-serving skew per feature by comparing both views at each label's time.

    Late-arriving, retroactively corrected or expired versions cause mismatches, so a model gets
    different values in production than in training. Both views are computed on one timeline.
    """
    label_keys = labels.select("entity_id", "label_ts")
    comparison_structs = (
        F.struct(
            F.lit(name).alias("feature_name"),
            _value_within_ttl(_TRAINED, names, name).alias("trained"),
            _value_within_ttl(_SERVED, names, name, ttl).alias("served"),
        )
        for name in names
    )
    filled = _forward_fill_versions(
        label_keys, log, names, "label_ts", [_TRAINED, _SERVED]
    )
    value_pairs = filled.select(F.inline(F.array(*comparison_structs)))
    trained = F.col("trained")
    served = F.col("served")
    return value_pairs.groupBy("feature_name").agg(
        F.count("*").alias("label_count"),
        F.count_if(~trained.eqNullSafe(served)).alias("mismatch_count"),
        F.count_if(trained.isNotNull() & served.isNull()).alias("unserved_count"),
        F.avg(F.abs(trained - served)).alias("mean_abs_difference"),
    )


def get_feature_ttls(
    definitions: DataFrame, names: Sequence[str]
) -> dict[str, timedelta]:
    """Return the TTL of each requested feature that defines one."""
    feature_ttls = (
        filter_features(definitions, names).select("feature_name", "ttl_hours").dropna()
    )
    rows = collect_bounded(
        feature_ttls, len(names), "definitions of the requested features"
    )
    return {name: timedelta(hours=hours) for name, hours in rows}


def _forward_fill_versions(
    labels: DataFrame,
    log: DataFrame,
    names: Sequence[str],
    time: str,
    views: Sequence[int],
) -> DataFrame:
    """Forward fill the latest version of every feature and view onto each ``label`` row."""
    servable_at = F.when(
        F.isnotnull("created_at"), F.greatest("feature_ts", "created_at")
    )
    available_at = {_TRAINED: F.col("feature_ts"), _SERVED: servable_at}
    view_structs = (
        F.struct(F.lit(v).alias("view"), available_at[v].alias("at")) for v in views
    )
    valid_versions = filter_features(drop_null_keys(log), names).filter(
        F.isnotnull("feature_ts")
    )
    version_events = valid_versions.select(
        "entity_id",
        F.inline(F.array(*view_structs)),
        F.lit(False).alias("is_label"),
        F.array_position(F.lit(list(names)), F.col("feature_name")).alias("feature_no"),
        *VERSION_ORDER,
    )
    label_events = labels.select(
        "entity_id",
        F.col(time).alias("at"),
        F.lit(True).alias("is_label"),
        F.struct("*").alias("label"),
    )
    events = label_events.unionByName(
        version_events.filter(F.isnotnull("at")), allowMissingColumns=True
    )
    running_aggs = {
        f"newest_{view}_{feature_no}": running_max(
            F.when(
                (F.col("view") == view) & (F.col("feature_no") == feature_no), version()
            )
        )
        for view in views
        for feature_no in range(1, len(names) + 1)
    }
    timeline = Timeline.plan(events, ["entity_id"], ["at", "is_label"])
    return timeline.accumulate(events, running_aggs).filter("is_label")


def _value_within_ttl(
    view: int,
    names: Sequence[str],
    name: str,
    ttl: Mapping[str, timedelta] | None = None,
) -> Column:
    """Return a feature's value from a ``_forward_fill_versions`` row, or null if past its TTL."""
    latest_version = F.col(f"newest_{view}_{names.index(name) + 1}")
    if name not in (ttl or {}):
        return latest_version["feature_value"]
    is_fresh = latest_version["feature_ts"] >= F.col("at") - interval_lit(ttl[name])
    return F.when(is_fresh, latest_version["feature_value"])
