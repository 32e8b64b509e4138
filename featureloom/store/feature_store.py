"""A feature store: raw and cleaned transactions, the feature log, and views over them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.operators import monitoring, serving
from featureloom.operators.activity import MEAN_AMOUNT
from featureloom.operators.cleaning import clean, get_new_transactions, with_payload
from featureloom.schemas import CLEANED_TRANSACTIONS, DELIVERIES, STORED_TRANSACTIONS
from featureloom.sources.catalog import Namespace
from featureloom.sources.datasets import cast_to_schema
from featureloom.sources.files import Location
from featureloom.sources.tables import CommitResult, Table, content_batch_name
from featureloom.store import views
from featureloom.store.feature_log import FeatureLog

logger = logging.getLogger(__name__)

RAW_TABLE = "customer_transactions"
CLEANED_TABLE = "tx_cleaned"
LOG_TABLE = "feature_store"
ACTIVITY_VIEW = "customer_agg_30d"
LATEST_VIEW = "latest_features"


@dataclass(frozen=True)
class IngestReport:
    """Row counts appended by an ingestion and the store's resulting entity count."""

    transactions_appended: int
    versions_appended: int
    entities: int


def cleaned_table(location: Location, **options: Any) -> Table:
    """Return the cleaned transactions table under ``location``."""
    return Table(
        location / CLEANED_TABLE, CLEANED_TRANSACTIONS, "transaction_ts", **options
    )


def as_deliveries(transactions: DataFrame) -> DataFrame:
    """Cast transactions to the ``DELIVERIES`` schema, adding a null ``received_at`` if missing."""
    if "received_at" not in transactions.columns:
        transactions = transactions.withColumn("received_at", F.lit(None))
    return cast_to_schema(transactions, DELIVERIES)


class FeatureStore:
    """A feature store at a location, with tables and views exposed to SQL in ``namespace.name``.

    The constructor has no side effects. Use ``store.setup.set_up`` to build a store, or ``attach``
    to register an existing one in a catalog. The namespace and the views' as-of time are persisted.
    ``keep_replaced`` limits how many replaced transaction table versions are kept; see ``Table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str | None = None,
        keep_replaced: int | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self._settings = self.location / "_settings"
        namespace = namespace or self._settings.current_settings().get("namespace")
        self.namespace = Namespace(self.location, namespace)
        options = {"on_change": self.namespace.register, "keep_replaced": keep_replaced}
        self.transactions = Table(
            self.location / RAW_TABLE, STORED_TRANSACTIONS, **options
        )
        self.cleaned = cleaned_table(self.location, **options)
        self.log = FeatureLog(self.location / LOG_TABLE, self.namespace.register)
        self.tables = [self.transactions, self.cleaned, self.log]

    def attach(self) -> FeatureStore:
        """Register the store's existing tables and views in the catalog without writing data.

        Required in sessions without a metastore, where the catalog is lost when the session ends.
        """
        for table in self.tables:
            if table.exists():
                self.namespace.register(table)
        if self.namespace.exists() and (settings := self._settings.current_settings()):
            self._enter_views(
                settings["as_of"] and datetime.fromisoformat(settings["as_of"])
            )
        return self

    def drop(self) -> list[str]:
        """Drop the views, tables and namespace, and return the orphaned directories.

        Files written by the current run are deleted. Files from previous runs are no longer
        referenced by any table and are left for their owner to delete.
        """
        orphaned_paths = []
        for table in self.tables:
            for version in table.location.versions():
                version.retire()
            if table.exists():
                table.clear()
                orphaned_paths += table.superseded_paths()
        self.namespace.drop([ACTIVITY_VIEW, LATEST_VIEW], self.tables)
        return orphaned_paths

    def create(self) -> None:
        """Create the namespace and any missing tables with their declared schemas."""
        self.namespace.create()
        for table in self.tables:
            if table.exists():
                self.namespace.register(table)
            else:
                table.clear()

    def seed_transactions(self, df: DataFrame) -> None:
        """Ensure the store is seeded with these transactions; see ``Table.seed``."""
        self.transactions.seed(with_payload(as_deliveries(df)))

    def load_transactions(self, df: DataFrame) -> None:
        """Parse transaction metadata and overwrite the raw transactions table."""
        self.transactions.replace(with_payload(as_deliveries(df)))

    def append_transactions(
        self, df: DataFrame, batch: str | None = None, *, new_ids_only: bool = False
    ) -> CommitResult:
        """Parse metadata and append all transactions, or one row per new id if ``new_ids_only``.

        Idempotent per batch. A batch is identified by its name, or by its content if unnamed.
        """
        deliveries = as_deliveries(df)
        batch = batch or content_batch_name(deliveries)
        if new_ids_only:
            deliveries = get_new_transactions(deliveries, self.transactions.read())
        return self.transactions.append(with_payload(deliveries), batch)

    def rebuild_cleaned(self) -> None:
        """Rebuild the cleaned table from all raw transactions."""
        self.cleaned.replace(clean(self.transactions.scan()))

    def extend_cleaned(self) -> None:
        """Incrementally clean unprocessed batches. The result matches a full rebuild."""
        for batch in sorted(
            set(self.transactions.batches()) - set(self.cleaned.batches())
        ):
            self.cleaned.append(clean(self.transactions.read(batches=[batch])), batch)

    def define_views(self, as_of: datetime | None) -> None:
        """Define both views. The 30-day window is anchored at ``as_of``, or query time if None."""
        settings = {
            "namespace": self.namespace.name,
            "as_of": as_of and as_of.isoformat(),
        }
        if settings != self._settings.current_settings():
            self._settings.publish_settings(settings)
        self._enter_views(as_of)

    def scan(self, name: str) -> DataFrame:
        """Read one of the store's tables or views through the catalog."""
        return self.spark.table(self.namespace.qualify(name))

    def refresh_features(
        self, as_of: datetime, features: Sequence[str] = (MEAN_AMOUNT,)
    ) -> CommitResult:
        """Move the window to ``as_of`` and append the features not refreshed in the last hour."""
        self.define_views(as_of)
        return self.log.refresh(self.scan(ACTIVITY_VIEW), as_of, features)

    def ingest(
        self,
        df: DataFrame,
        as_of: datetime,
        *,
        batch: str | None = None,
        features: Sequence[str] = (MEAN_AMOUNT,),
        rebuild: bool = True,
    ) -> IngestReport:
        """Append a batch, update the cleaned table and refresh stale features.

        A retry completes any unfinished steps without writing duplicates. Set ``rebuild=False`` to
        clean only new batches, which is sufficient unless the cleaning rules have changed.
        """
        appended_count = self.append_transactions(df, batch).appended
        if rebuild:
            self.rebuild_cleaned()
        else:
            self.extend_cleaned()
        refreshed_count = self.refresh_features(as_of, features).appended
        entity_count = monitoring.count_covered_entities(self.log.read())
        report = IngestReport(appended_count, refreshed_count, entity_count)
        logger.info("ingested into %s: %s", self.location.path, report)
        return report

    def get_latest_features(
        self,
        entity_ids: serving.EntityIds = None,
        features: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the latest feature vector per entity. Defaults to all entities and features."""
        return serving.get_feature_vectors(
            self.log.read(), features, entity_ids=entity_ids
        )

    def get_point_in_time_features(
        self,
        entity_ids: serving.EntityIds,
        timestamp: datetime,
        features: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the entities' feature vectors as of ``timestamp``."""
        log_df = self.log.read(until=timestamp)
        return serving.get_feature_vectors(log_df, features, entity_ids=entity_ids)

    def get_features_for_training(
        self,
        filters: Mapping[str, Any] | Column | None = None,
        feature_columns: Sequence[str] | None = None,
        attributes: DataFrame | None = None,
    ) -> DataFrame:
        """Build a training set; see ``operators.serving.build_training_set``."""
        return serving.build_training_set(
            self.log.read(), feature_columns, filters, attributes
        )

    def get_all_features_for_entity(self, entity_id: str) -> DataFrame:
        """Return an entity's latest feature versions as rows, ordered by feature name."""
        return serving.get_entity_features(self.log.read(), entity_id).orderBy(
            "feature_no"
        )

    def get_feature_statistics(self) -> DataFrame:
        """Return a single row of summary statistics for the store's current contents."""
        return monitoring.compute_store_statistics(self.log.read())

    def _enter_views(self, as_of: datetime | None) -> None:
        namespace = self.namespace
        if namespace.has(CLEANED_TABLE):
            query = views.recent_activity_view(namespace.qualify(CLEANED_TABLE), as_of)
            namespace.define_view(ACTIVITY_VIEW, query)
        if namespace.has(LOG_TABLE):
            query = views.latest_features_view(namespace.qualify(LOG_TABLE))
            namespace.define_view(LATEST_VIEW, query)
