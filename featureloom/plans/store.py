"""Jobs that build a feature store and append feature versions to its log."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.operators.activity import MEAN_AMOUNT, compute_recent_activity
from featureloom.operators.snapshots import snapshots_to_log_rows
from featureloom.plans.defaults import (
    DEFAULT_AS_OF,
    INITIAL_LOAD_TIME,
    BACKFILL_START,
    BACKFILL_END,
    TRAINING_TIME,
)
from featureloom.schemas import DELIVERIES
from featureloom.session import run_concurrently
from featureloom.sources.datasets import read_dataset, repartition_small_scan, union_all
from featureloom.sources.tables import content_batch_name
from featureloom.sources.workspace import resolve_output_folder
from featureloom.store.feature_log import NIGHTS_PER_BATCH, FeatureLog
from featureloom.store.feature_store import LATEST_VIEW, FeatureStore, as_deliveries
from featureloom.store.setup import AUDIT_SCHEMA, audit, set_up
from featureloom.store.snapshot_store import SnapshotStore

logger = logging.getLogger(__name__)


def build_feature_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime | None = DEFAULT_AS_OF,
    drop_existing: bool = False,
    namespace: str | None = None,
) -> DataFrame:
    """Set up a store from raw transactions and return its feature log.

    Run this job first. It loads and cleans the transactions, creates the views, writes three
    30-day features per active customer and audits the result. Raises if any step fails.
    On an existing store, the transactions are overwritten and the log history is preserved.
    """
    store = FeatureStore(spark, resolve_output_folder(spark, output).path, namespace)
    transactions = repartition_small_scan(
        read_dataset(spark, data_dir, "customer_transactions")
    )
    set_up(store, transactions, as_of, drop_existing=drop_existing).raise_if_failed()
    return store.log.read()


def reload_feature_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_as_of: datetime = INITIAL_LOAD_TIME,
    as_of: datetime | None = DEFAULT_AS_OF,
    namespace: str | None = None,
) -> DataFrame:
    """Reload a store from historical transactions and pending batches, and return its log.

    Overwrites the stored transactions and appends the recomputed features to the log. If the store
    does not exist, an initial load of the historical transactions runs first, at ``first_as_of``.
    Superseded table versions written by this run are deleted; those from earlier runs are reported.
    """
    store = FeatureStore(
        spark, resolve_output_folder(spark, output).path, namespace, keep_replaced=0
    )
    history = repartition_small_scan(
        read_dataset(spark, data_dir, "customer_transactions")
    )
    if not store.log.batches():
        set_up(store, history, first_as_of).raise_if_failed()
    pending_batches = read_dataset(spark, data_dir, "transaction_batches")
    set_up(
        store, as_deliveries(history).unionByName(pending_batches), as_of
    ).raise_if_failed()
    return store.log.read()


def verify_feature_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Audit a newly built store and a nonexistent one, and return both results.

    This is an end-to-end installation check. For a read-only audit of an existing store, use the
    ``verify`` command or ``audit(FeatureStore(spark, location))``.
    """
    folder = resolve_output_folder(spark, output)
    store_locations = {name: folder / name for name in ("ready", "absent")}
    build_feature_store(
        spark, data_dir, output=store_locations["ready"].path, as_of=as_of
    )
    return union_all(
        audit(FeatureStore(spark, location.path)).select(
            F.lit(name).alias("store"), *AUDIT_SCHEMA.names
        )
        for name, location in store_locations.items()
    )


def ingest_and_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    batch_path: str | None = None,
    rebuild: bool = True,
    keep_replaced: int | None = None,
) -> DataFrame:
    """Ingest pending transaction batches, refresh stale means and return the latest features view.

    The store is first seeded with the existing transactions and feature log, which fails if it was
    seeded with different data. ``batch_path`` overrides the Parquet files to ingest. With
    ``rebuild=False``, cleaning is incremental and leaves no superseded cleaned table version.
    """
    store = FeatureStore(
        spark, resolve_output_folder(spark, output).path, keep_replaced=keep_replaced
    )
    store.create()
    history = repartition_small_scan(
        read_dataset(spark, data_dir, "customer_transactions")
    )
    run_concurrently(
        spark,
        lambda: store.seed_transactions(history),
        lambda: store.log.seed(read_dataset(spark, data_dir, "feature_store")),
    )
    if batch_path:
        batch = spark.read.schema(DELIVERIES).parquet(batch_path)
    else:
        batch = read_dataset(spark, data_dir, "transaction_batches")
    store.ingest(batch, as_of, rebuild=rebuild)
    return store.scan(LATEST_VIEW)


def refresh_stale_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    features: Sequence[str] = (MEAN_AMOUNT,),
) -> DataFrame:
    """Append and return a new 30-day mean for active customers not refreshed in the last hour.

    The one-hour staleness threshold keeps frequent scheduled runs from bloating the log. Pass
    additional ``features`` to refresh the counts too.
    """
    activity = compute_recent_activity(
        read_dataset(spark, data_dir, "customer_transactions"), as_of
    )
    return (
        _open_seeded_log(spark, data_dir, output)
        .refresh(activity, as_of, features)
        .rows
    )


def store_changed_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Recompute the 30-day features, and append and return only those that are new or changed.

    Most customers' values are unchanged between runs, so this keeps the log small. Each row
    includes the previous value.
    """
    activity = compute_recent_activity(
        read_dataset(spark, data_dir, "customer_transactions"), as_of
    )
    return _open_seeded_log(spark, data_dir, output).append_changes(activity, as_of)


def reset_lapsed_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Reset the 30-day features of inactive customers and return the appended rows.

    Refreshes skip these customers, so their stale values would otherwise make them appear active.
    """
    activity = compute_recent_activity(
        read_dataset(spark, data_dir, "customer_transactions"), as_of
    )
    return _open_seeded_log(spark, data_dir, output).reset_lapsed(activity, as_of).rows


def rollback_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    to: datetime = TRAINING_TIME,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Roll back the log by appending the values as of ``to``, and return the appended rows.

    This reverts a bad run while preserving the audit trail. A feature that did not exist at that
    time gets a null tombstone, which masks its later values.
    """
    return _open_seeded_log(spark, data_dir, output).roll_back(to, as_of).rows


def nightly_feature_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_night: datetime = BACKFILL_START,
    last_night: datetime = BACKFILL_END,
    as_of: datetime = DEFAULT_AS_OF,
    nights_per_batch: int = NIGHTS_PER_BATCH,
) -> DataFrame:
    """Backfill and return point-in-time correct 30-day features for each night in a range.

    This gives a new store the history needed for training. Returns one row per night and customer
    active in the preceding 30 days.
    """
    feature_log = _open_store(spark, output).log
    transactions = read_dataset(spark, data_dir, "customer_transactions")
    return feature_log.backfill(
        transactions, first_night, last_night, as_of, nights_per_batch
    )


def validate_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate feature rows against the registry, appending valid rows and quarantining the rest.

    Run this on rows from external writers before they reach a model. Returns row counts per
    feature and validation status.
    """
    store = _open_store(spark, output)
    return store.log.append_validated(
        read_dataset(spark, data_dir, "feature_store"),
        read_dataset(spark, data_dir, "feature_definitions"),
        quarantine=store.location / "rejected_features",
    )


def snapshots_to_feature_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append the wide snapshot history to a feature log, and return the appended rows.

    The snapshot features can then be served and joined like any others. Each snapshot row is
    unpivoted into four feature versions.
    """
    feature_log = _open_store(spark, output).log
    snapshots = read_dataset(spark, data_dir, "customer_features")
    commit = feature_log.append(
        snapshots_to_log_rows(snapshots, as_of), content_batch_name(snapshots)
    )
    logger.info("appended %d feature versions from snapshots", commit.appended)
    return commit.rows


def publish_customer_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append and return the next snapshot version of purchase features for all ``customers``.

    Customers without purchases get zeros, so every snapshot is complete. The
    ``latest_customer_features`` view exposes the latest row per customer.
    """
    store = SnapshotStore(resolve_output_folder(spark, output))
    store.table.seed(read_dataset(spark, data_dir, "customer_features"))
    customers = read_dataset(spark, data_dir, "customers")
    return store.publish(
        customers, read_dataset(spark, data_dir, "sales_data"), as_of
    ).rows


def _open_store(spark: SparkSession, output: str | None) -> FeatureStore:
    return FeatureStore(spark, resolve_output_folder(spark, output).path).attach()


def _open_seeded_log(
    spark: SparkSession, data_dir: str, output: str | None
) -> FeatureLog:
    """Open the feature log under ``output``, seeded with a copy of the read-only input log."""
    feature_log = _open_store(spark, output).log
    feature_log.seed(read_dataset(spark, data_dir, "feature_store"))
    return feature_log
