"""Jobs that retrieve latest and historical feature values for training and inference."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.operators import point_in_time, serving, snapshots, versions
from featureloom.operators.activity import (
    ACTIVITY_FEATURES,
    MEAN_AMOUNT,
    TX_COUNT,
    compute_activity_at_deliveries,
)
from featureloom.plans.defaults import (
    CHURN_FEATURES,
    SERVED_FEATURES,
    SNAPSHOT_TIME,
    TRAINING_TIME,
)
from featureloom.sources.catalog import parquet_relation
from featureloom.sources.datasets import dataset_path, read_dataset
from featureloom.store.feature_store import LATEST_VIEW
from featureloom.store.views import latest_features_view


def latest_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the ``latest_features`` view, which reflects later appends to the log."""
    query = latest_features_view(
        parquet_relation(dataset_path(data_dir, "feature_store"))
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {LATEST_VIEW} AS {query}")
    return spark.table(LATEST_VIEW)


def serve_latest_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = SERVED_FEATURES,
    entity_ids: Sequence[str] = (),
) -> DataFrame:
    """Return the latest feature vector per entity, for use at inference time.

    Empty ``entity_ids`` selects all entities, and empty ``features`` selects all stored features.
    Entities with no non-null values are excluded.
    """
    return serving.get_feature_vectors(
        _read_feature_log(spark, data_dir), features, entity_ids=entity_ids
    )


def serve_point_in_time_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = TRAINING_TIME,
    features: Sequence[str] = SERVED_FEATURES,
    entity_id: str | None = None,
) -> DataFrame:
    """Return feature vectors as of a given time, for all entities or a single one.

    Use it to explain a past prediction or to rebuild a past training set. A version is effective
    from its ``feature_ts``, regardless of when it was written.
    """
    feature_log = _read_feature_log(spark, data_dir)
    return serving.get_feature_vectors(
        feature_log, features, entity_ids=entity_id, as_of=as_of
    )


def serve_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = ("total_spent", TX_COUNT, MEAN_AMOUNT),
    filters: dict | None = None,
) -> DataFrame:
    """Return the latest ``features`` for customers matching ``filters`` (default: Premium segment).

    Filters can reference features or customer attributes. Missing values stay null because
    imputation is fitted during training. A feature absent from the store is an all-null column.
    """
    filters = {"customer_segment": "Premium"} if filters is None else filters
    customers = read_dataset(spark, data_dir, "customers")
    attributes = customers.withColumnRenamed("customer_id", "entity_id")
    feature_log = _read_feature_log(spark, data_dir)
    return serving.build_training_set(
        feature_log, features, filters, attributes, skip_lacking=False
    )


def serve_entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all latest features, ordered by name, for customers in pending transaction batches.

    Unlike a feature vector, this long-format output includes null values and feature timestamps.
    """
    customer_ids = read_dataset(spark, data_dir, "transaction_batches").select(
        "customer_id"
    )
    return serving.get_entity_features(_read_feature_log(spark, data_dir), customer_ids)


def merge_batch_and_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored and live features into one vector per entity.

    Live features are computed at each entity's latest ``received_at``, so predictions can use
    transactions that have not been ingested yet. The more recent value of each feature takes
    precedence, and ``live_features`` counts the live values used.
    """
    pending_batches = read_dataset(spark, data_dir, "transaction_batches")
    transactions = read_dataset(spark, data_dir, "customer_transactions")
    latest_arrival_times = (
        pending_batches.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(F.max("received_at").alias("received_at"))
    )
    live_activity = compute_activity_at_deliveries(
        latest_arrival_times,
        transactions.unionByName(pending_batches.drop("received_at")),
        counts_from=F.col("transaction_ts"),
    ).withColumnRenamed("received_at", "feature_ts")
    live_values = versions.unpivot_features(
        live_activity, "customer_id", ACTIVITY_FEATURES, ["feature_ts"]
    )
    feature_names = [*ACTIVITY_FEATURES, "total_spent"]
    return serving.merge_with_live(
        _read_feature_log(spark, data_dir), live_values, feature_names
    )


def point_in_time_join(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = CHURN_FEATURES
) -> DataFrame:
    """Join each label to the feature values as of its timestamp.

    Use this to build training data from the feature log. Joining the latest values instead would
    leak future data into the model.
    """
    labels = read_dataset(spark, data_dir, "label_events")
    return point_in_time.join_as_of(
        labels, _read_feature_log(spark, data_dir), features
    )


def point_in_time_join_as_served(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = CHURN_FEATURES
) -> DataFrame:
    """Join each label to the feature values already written and within TTL at its timestamp.

    Training on these rows reproduces the delays and missing values seen in production.
    """
    labels = read_dataset(spark, data_dir, "label_events")
    definitions = read_dataset(spark, data_dir, "feature_definitions")
    ttl = point_in_time.get_feature_ttls(definitions, features)
    feature_log = _read_feature_log(spark, data_dir)
    return point_in_time.join_as_of(
        labels, feature_log, features, as_served=True, ttl=ttl
    )


def latest_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per customer from the wide snapshot table.

    Values are never coalesced across snapshots, so nulls in the latest row are preserved.
    """
    return snapshots.get_latest_snapshots(
        read_dataset(spark, data_dir, "customer_features")
    )


def customer_snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    customer_id: str | None = None,
) -> DataFrame:
    """Return snapshot purchase totals as of a given time, for all customers or a single one."""
    snapshots_as_of = snapshots.get_latest_snapshots(
        read_dataset(spark, data_dir, "customer_features"), as_of
    )
    return serving.filter_entities(snapshots_as_of, customer_id, "customer_id").select(
        "customer_id", "total_purchases", "total_spent", "feature_timestamp"
    )


def snapshot_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows from the latest snapshot and age of each customer with purchases."""
    customers = read_dataset(spark, data_dir, "customers")
    return snapshots.get_buyer_snapshots(
        read_dataset(spark, data_dir, "customer_features"), customers
    )


def _read_feature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "feature_store")
