"""Append-only feature log table and its write operations."""

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.times import DAY
from featureloom.operators import validation, versions
from featureloom.operators.activity import (
    ACTIVITY_FEATURES,
    HIGH_VALUE_COUNT,
    INACTIVE_DEFAULTS,
    MEAN_AMOUNT,
    TX_COUNT,
    compute_nightly_activity,
)
from featureloom.operators.serving import filter_features, pivot_features
from featureloom.operators.timeline import key_bucket
from featureloom.schemas import FEATURE_LOG, STRING, schema_of
from featureloom.session import run_concurrently
from featureloom.sources.datasets import cast_to_schema, union_all
from featureloom.sources.files import Location
from featureloom.sources.tables import (
    ChangeListener,
    CommitResult,
    ContentFingerprint,
    Table,
    batch_name,
    parse_batch_times,
    content_batch_name,
)
from featureloom.sources.workspace import cached, materialize

logger = logging.getLogger(__name__)

ACTIVITY_SOURCE = "sql_agg_30d"
REFRESH_INTERVAL = timedelta(hours=1)
NIGHTS_PER_BATCH = 31
REJECTED_FEATURES_SCHEMA = schema_of(FEATURE_LOG, verdict=STRING)

_NIGHTS = "nights"


class FeatureLog(Table):
    """An append-only table of feature versions. Every method is safe to retry after a failure."""

    def __init__(self, location: Location, on_change: ChangeListener | None = None):
        super().__init__(location, FEATURE_LOG, "feature_ts", on_change)

    def record(self, activity: DataFrame, as_of: datetime) -> CommitResult:
        """Append the three activity features per customer, skipping any stored for ``as_of``."""
        candidates = versions.unpivot_features(
            activity, "customer_id", ACTIVITY_FEATURES
        )
        existing_df = self.read(since=as_of, until=as_of)
        missing_df = versions.filter_stale_values(
            candidates, existing_df, as_of, timedelta(0)
        )
        return self.append(
            versions.add_log_metadata(missing_df, ACTIVITY_SOURCE, as_of)
        )

    def refresh(
        self,
        activity: DataFrame,
        as_of: datetime,
        features: Sequence[str] = (MEAN_AMOUNT,),
        interval: timedelta = REFRESH_INTERVAL,
    ) -> CommitResult:
        """Append ``features`` for each customer, skipping any refreshed within ``interval``."""
        candidates = versions.unpivot_features(activity, "customer_id", features)
        recent_df = filter_features(self.read(since=as_of - interval), features)
        stale_df = versions.filter_stale_values(candidates, recent_df, as_of, interval)
        commit = self.append(
            versions.add_log_metadata(stale_df, ACTIVITY_SOURCE, as_of)
        )
        logger.info("refreshed %d feature values", commit.appended)
        return commit

    def append_changes(
        self,
        activity: DataFrame,
        as_of: datetime,
        features: Sequence[str] = ACTIVITY_FEATURES,
    ) -> DataFrame:
        """Append new or changed customer feature values and return the changes."""
        candidates = versions.unpivot_features(activity, "customer_id", features)
        # A version dated after `as_of` remains the latest, so a candidate would look changed on
        # every run. Exclude rows written by previous runs for the same `as_of` to stay idempotent.
        batch_prefix = batch_name("changes", as_of)
        previous_batches = self.batches(batch_prefix)
        changes = versions.detect_changed_values(
            candidates, filter_features(self.read(), features)
        )
        changes = materialize(
            changes.join(
                self.read(batches=previous_batches), candidates.columns, "left_anti"
            )
        )
        log_df = versions.add_log_metadata(changes, ACTIVITY_SOURCE, as_of)
        commit = self.append(log_df, f"{batch_prefix}-{len(previous_batches) + 1}")
        logger.info("stored %d new or changed feature values", commit.appended)
        return changes

    def reset_lapsed(self, activity: DataFrame, as_of: datetime) -> CommitResult:
        """Append zero counts and a null mean for customers who are no longer in ``activity``.

        A refresh skips inactive customers, so stale values would otherwise be served indefinitely.
        """
        active_ids = activity.select(F.col("customer_id").alias("entity_id"))
        resets = versions.get_inactive_resets(
            self.read(), active_ids, INACTIVE_DEFAULTS
        )
        return self.append(
            versions.add_log_metadata(resets, "lapse", as_of),
            batch_name("lapse", as_of),
        )

    def append_validated(
        self,
        candidates: DataFrame,
        definitions: DataFrame,
        quarantine: Location,
        batch: str | None = None,
    ) -> DataFrame:
        """Append rows that pass the registry's validation rules and quarantine the rest.

        Returns row counts per feature and verdict. Without ``batch``, a content fingerprint of the
        candidates determines whether they have already been written.
        """
        fingerprint_input = (
            candidates.select(*versions.VERSION_KEY) if batch else candidates
        )
        fingerprint = ContentFingerprint.of(
            fingerprint_input, key_bucket(self.spark, versions.VERSION_KEY)
        )
        batch = batch or content_batch_name(fingerprint)
        quarantine_table = Table(quarantine, REJECTED_FEATURES_SCHEMA)
        is_new_batch = not (self.has_batch(batch) or quarantine_table.has_batch(batch))
        is_accepted = F.col("verdict") == validation.ACCEPTED
        validated_df = validation.with_validation_status(
            candidates, definitions, fingerprint.row_count, fingerprint.largest_group
        )
        with cached(validated_df) as cached_df:
            # Count first to populate the cache; otherwise both concurrent appends would compute it.
            counts = materialize(_count_by_verdict(cached_df)) if is_new_batch else None
            accepted_commit, rejected_commit = run_concurrently(
                self.spark,
                lambda: self.append(cached_df.filter(is_accepted), batch),
                lambda: quarantine_table.append(cached_df.filter(~is_accepted), batch),
            )
        if is_new_batch:
            return counts
        # A previous run may have used different rules, so count the rows actually committed.
        accepted_df = accepted_commit.rows.withColumn(
            "verdict", F.lit(validation.ACCEPTED)
        )
        return _count_by_verdict(accepted_df.unionByName(rejected_commit.rows))

    def roll_back(self, target_ts: datetime, as_of: datetime) -> CommitResult:
        """Append the values in effect at ``target_ts`` as new versions dated ``as_of``."""
        restored_df = versions.add_log_metadata(
            versions.get_rollback_values(self.read(), target_ts), "rollback", as_of
        )
        return self.append(restored_df, batch_name("rollback", target_ts, as_of))

    def backfill(
        self,
        transactions: DataFrame,
        start_ts: datetime,
        end_ts: datetime,
        created_at: datetime,
        nights_per_batch: int = NIGHTS_PER_BATCH,
    ) -> DataFrame:
        """Backfill nightly features from ``start_ts`` to ``end_ts`` and return the feature vectors.

        Nights already backfilled are skipped. The rest are computed in batches of up to
        ``nights_per_batch``, each scanning its transactions once. A failure loses at most one batch.
        """
        requested_nights = _nights_between(start_ts, end_ts)
        nights_by_batch = self._backfilled_nights()
        batches = [
            name
            for name, nights in nights_by_batch.items()
            if nights & requested_nights
        ]
        existing_df = self.read(since=start_ts, until=end_ts, batches=batches)
        existing_vectors = pivot_features(
            existing_df, ACTIVITY_FEATURES, keys=["entity_id", "feature_ts"]
        )
        count_casts = {
            name: F.col(name).cast("long") for name in (TX_COUNT, HIGH_VALUE_COUNT)
        }
        vector_dfs = [existing_vectors.withColumns(count_casts)]

        missing_nights = requested_nights.difference(*nights_by_batch.values())
        for batch_start, batch_end in _consecutive_ranges(
            sorted(missing_nights), nights_per_batch
        ):
            vector_dfs.append(
                materialize(
                    compute_nightly_activity(transactions, batch_start, batch_end)
                )
            )
            feature_values = versions.unpivot_features(
                vector_dfs[-1], "entity_id", ACTIVITY_FEATURES, keep=["feature_ts"]
            )
            log_df = versions.add_log_metadata(
                feature_values, ACTIVITY_SOURCE, created_at, F.col("feature_ts")
            )
            self.append(log_df, batch_name(_NIGHTS, batch_start, batch_end))
        logger.info(
            "backfilled %d of %d nights", len(missing_nights), len(requested_nights)
        )
        return union_all(vector_dfs)

    def _backfilled_nights(self) -> dict[str, set[datetime]]:
        return {
            name: _nights_between(*parse_batch_times(name))
            for name in self.batches(f"{_NIGHTS}-")
        }


def _count_by_verdict(df: DataFrame) -> DataFrame:
    grouped = cast_to_schema(df, REJECTED_FEATURES_SCHEMA).groupBy(
        "feature_name", "verdict"
    )
    return grouped.agg(F.count("*").alias("row_count"))


def _nights_between(start_ts: datetime, end_ts: datetime) -> set[datetime]:
    return {start_ts + DAY * offset for offset in range((end_ts - start_ts).days + 1)}


def _consecutive_ranges(
    nights: Sequence[datetime], max_nights: int
) -> Iterator[tuple[datetime, datetime]]:
    """Yield inclusive (start, end) ranges of at most ``max_nights`` consecutive nights."""
    start_index = 0
    for index, night in enumerate(nights, 1):
        if (
            index == len(nights)
            or nights[index] != night + DAY
            or index - start_index == max_nights
        ):
            yield nights[start_index], night
            start_index = index
