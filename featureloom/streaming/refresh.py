"""Refresh a feature store from a stream of transaction deliveries."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureloom.operators.activity import (
    ACTIVITY_FEATURES,
    WINDOW,
    compute_activity_at_deliveries,
)
from featureloom.operators.versions import add_log_metadata, unpivot_features
from featureloom.session import run_concurrently
from featureloom.store.feature_store import FeatureStore
from featureloom.streaming.runner import start_stream

LIVE_SOURCE = "live_agg_30d"


def start_refresh_stream(
    deliveries: DataFrame, store: FeatureStore, interval: str | None = None
) -> StreamingQuery:
    """Append each delivery's new transactions and refresh features for the affected customers.

    Deliveries must arrive atomically and in ``received_at`` order, each as a single file or as a
    directory that is moved into place.
    """
    # Resetting the store creates a new table version and checkpoint, so all deliveries are reread.
    checkpoint = store.transactions.location.current_version() / "_checkpoint"
    return start_stream(
        deliveries, partial(apply_deliveries, store), checkpoint, interval
    )


def apply_deliveries(store: FeatureStore, deliveries: DataFrame, batch: str) -> None:
    """Apply a batch of complete deliveries, with the same result as applying them sequentially.

    A backlog needs one scan of the stored transactions instead of one per delivery. Accepted rows
    are committed first and the other tables are derived from that batch, so a replay completes any
    writes missed by an interrupted run.
    """
    accepted_df = store.append_transactions(deliveries, batch, new_ids_only=True).rows
    _, min_received_at = run_concurrently(
        store.spark,
        store.extend_cleaned,
        lambda: accepted_df.agg(F.min("received_at")).first()[0],
    )
    if min_received_at is None or store.log.has_batch(batch):
        return

    previous_batches = [name for name in store.cleaned.batches() if name != batch]
    history_df = store.cleaned.read(
        since=min_received_at - WINDOW, batches=previous_batches
    )
    activity = compute_activity_at_deliveries(
        accepted_df.select("customer_id", "received_at").dropna().distinct(),
        history_df.unionByName(accepted_df, allowMissingColumns=True),
        counts_from=F.col("received_at"),
    )
    feature_values = unpivot_features(
        activity, "customer_id", ACTIVITY_FEATURES, keep=["received_at"]
    )
    store.log.append(
        add_log_metadata(feature_values, LIVE_SOURCE, F.col("received_at")), batch
    )
