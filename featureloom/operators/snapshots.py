"""Wide snapshots: one timestamped, versioned row of purchase features per customer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.times import days_between, timestamp_lit
from featureloom.operators.keyed import get_max_row_per_key
from featureloom.operators.purchases import attach_features
from featureloom.operators.versions import add_log_metadata, unpivot_features
from featureloom.schemas import MONEY, SNAPSHOTS
from featureloom.sources.datasets import cast_to_schema

SNAPSHOT_FEATURES = (
    "total_purchases",
    "total_spent",
    "avg_purchase_amount",
    "days_since_last_purchase",
)

# A customer's latest snapshot is the maximum by these columns, with nulls sorting lowest.
SNAPSHOT_ORDER = ("feature_timestamp", "feature_version", *SNAPSHOT_FEATURES)


def take_snapshot(
    customers: DataFrame, sales: DataFrame, as_of: datetime, version: int
) -> DataFrame:
    """Build a snapshot row for each customer in ``customers``, with amounts exact to the cent."""
    total_spent = F.sum(F.col("sale_amount").cast(MONEY)).cast(MONEY)
    features = sales.groupBy("customer_id").agg(
        F.count("*").alias("total_purchases"),
        total_spent.alias("total_spent"),
        F.try_divide(total_spent, F.count("sale_amount")).alias("avg_purchase_amount"),
        days_between(F.max("sale_date"), F.lit(as_of.date())).alias(
            "days_since_last_purchase"
        ),
    )
    customer_features = attach_features(
        customers.select("customer_id"),
        features,
        zero=["total_purchases", "total_spent"],
    )
    metadata_cols = {
        "feature_timestamp": timestamp_lit(as_of),
        "feature_version": F.lit(version),
    }
    return cast_to_schema(customer_features.withColumns(metadata_cols), SNAPSHOTS)


def get_latest_snapshots(
    snapshots: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each customer's latest snapshot row in full, optionally at or before ``as_of``."""
    if as_of is not None:
        snapshots = snapshots.filter(F.col("feature_timestamp") <= timestamp_lit(as_of))
    return get_max_row_per_key(snapshots, ["customer_id"], SNAPSHOT_ORDER).select(
        *SNAPSHOTS.names
    )


def get_buyer_snapshots(snapshots: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the latest snapshots that have a customer ID and a purchase, adding customer age."""
    buyers = get_latest_snapshots(snapshots).filter(
        F.isnotnull("customer_id") & (F.col("total_purchases") > 0)
    )
    return buyers.join(
        customers.select("customer_id", "age"), "customer_id", "left"
    ).select(
        "customer_id",
        "age",
        "total_purchases",
        "total_spent",
        "days_since_last_purchase",
    )


def snapshots_to_log_rows(snapshots: DataFrame, created_at: datetime) -> DataFrame:
    """Unpivot snapshots into feature log rows, keeping nulls so they supersede older values."""
    values = unpivot_features(
        snapshots, "customer_id", SNAPSHOT_FEATURES, ["feature_timestamp"]
    )
    return add_log_metadata(values, "snapshot", created_at, F.col("feature_timestamp"))
