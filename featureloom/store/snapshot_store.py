"""Versioned storage for wide-format customer snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.operators.snapshots import take_snapshot
from featureloom.schemas import SNAPSHOTS
from featureloom.sources.catalog import Namespace
from featureloom.sources.files import Location
from featureloom.sources.tables import CommitResult, Table, batch_name
from featureloom.store.views import latest_snapshot_view

SNAPSHOT_TABLE = "customer_features"
LATEST_SNAPSHOT_VIEW = "latest_customer_features"


class SnapshotStore:
    """Manages the ``customer_features`` table and the ``latest_customer_features`` view."""

    def __init__(self, location: Location, namespace: str | None = None):
        self.namespace = Namespace(location, namespace)
        self.table = Table(
            location / SNAPSHOT_TABLE, SNAPSHOTS, on_change=self.namespace.register
        )

    def publish(
        self, customers: DataFrame, sales: DataFrame, as_of: datetime
    ) -> CommitResult:
        """Append the ``as_of`` snapshot with the next version number, unless it already exists."""
        latest_version = self.table.read().agg(F.max("feature_version")).first()[0]
        snapshot = take_snapshot(
            customers, sales, as_of, 1 if latest_version is None else latest_version + 1
        )
        commit = self.table.append(snapshot, batch_name("snapshot", as_of))
        query = latest_snapshot_view(self.namespace.qualify(SNAPSHOT_TABLE))
        self.namespace.define_view(LATEST_SNAPSHOT_VIEW, query)
        return commit

    def latest(self) -> DataFrame:
        """Return the latest snapshot row for each customer."""
        return self.table.spark.table(self.namespace.qualify(LATEST_SNAPSHOT_VIEW))
