"""Build a feature store from raw transactions and audit its tables and views."""

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.times import now
from featureloom.schemas import BOOLEAN, LONG, STRING, schema_of
from featureloom.sources.datasets import create_local_df, union_all
from featureloom.store.feature_store import (
    ACTIVITY_VIEW,
    CLEANED_TABLE,
    LATEST_VIEW,
    LOG_TABLE,
    RAW_TABLE,
    FeatureStore,
)

logger = logging.getLogger(__name__)

AUDIT_SCHEMA = schema_of(
    object_name=STRING, kind=STRING, present=BOOLEAN, row_count=LONG
)

# Maps each catalog object to its kind and its backing table.
STORE_OBJECTS = {
    RAW_TABLE: ("table", RAW_TABLE),
    CLEANED_TABLE: ("table", CLEANED_TABLE),
    LOG_TABLE: ("table", LOG_TABLE),
    ACTIVITY_VIEW: ("view", CLEANED_TABLE),
    LATEST_VIEW: ("view", LOG_TABLE),
}


@dataclass
class SetupReport:
    """Result of a setup run. The final audit populates the last three fields if no step failed."""

    completed: list[str] = field(default_factory=list)
    failed: dict[str, Exception] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)
    namespace_exists: bool = False
    row_counts: dict[str, int] = field(default_factory=dict)
    superseded: list[str] = field(default_factory=list)
    """Directories of superseded table data that are safe to delete."""

    def raise_if_failed(self) -> None:
        """Raise a ``RuntimeError`` if any step failed."""
        for step, error in self.failed.items():
            raise RuntimeError(
                f"setup failed at '{step}' and skipped {self.skipped}"
            ) from error


def set_up(
    store: FeatureStore,
    transactions: DataFrame,
    as_of: datetime | None = None,
    *,
    drop_existing: bool = False,
) -> SetupReport:
    """Load, clean and aggregate ``transactions``, write feature versions and verify the store.

    The input overwrites the stored transactions. The feature log keeps its history and only missing
    versions for ``as_of`` are appended, so a retry completes an interrupted run without duplicates.
    Without ``as_of``, versions use the current time and the 30-day view is anchored at query time.
    ``drop_existing`` drops the store first. If a step fails, the remaining steps are skipped.
    """
    report = SetupReport()
    steps = {"drop the store": store.drop} if drop_existing else {}
    steps |= {
        "create tables": store.create,
        "load transactions": lambda: store.load_transactions(transactions),
        "clean transactions": store.rebuild_cleaned,
        "define views": lambda: store.define_views(as_of),
        "write features": lambda: store.log.record(
            store.scan(ACTIVITY_VIEW), as_of or now()
        ),
        "verify": lambda: _audit_store(store, report),
    }
    for name, step in steps.items():
        if report.failed:
            report.skipped.append(name)
            continue
        try:
            step()
            report.completed.append(name)
        except Exception as error:
            logger.exception("setup step '%s' failed", name)
            report.failed[name] = error
    logger.info("set up %s: %s", store.location.path, report)
    return report


def audit(store: FeatureStore) -> DataFrame:
    """Report whether the namespace and each table and view exist, with row counts. Read-only."""
    has_namespace = store.namespace.exists()
    existing_tables = {
        table.location.name
        for table in store.tables
        if has_namespace and table.exists()
    }
    count_dfs, missing_objects = [], []
    for name, (kind, backing_table) in STORE_OBJECTS.items():
        df = _try_read_object(store, name) if backing_table in existing_tables else None
        if df is None:
            missing_objects.append((name, kind, False, None))
        else:
            count_df = df.select(F.lit(name), F.lit(kind), F.lit(True), F.count("*"))
            count_dfs.append(count_df.toDF(*AUDIT_SCHEMA.names))
    audit_df = union_all(
        [*count_dfs, create_local_df(store.spark, missing_objects, AUDIT_SCHEMA)]
    )
    return audit_df.withColumn("namespace_exists", F.lit(has_namespace))


def _try_read_object(store: FeatureStore, name: str) -> DataFrame | None:
    """Read a table or view. Return None if it is unregistered or its backing table is missing."""
    try:
        return store.scan(name) if store.namespace.has(name) else None
    except AnalysisException:
        return None


def _audit_store(store: FeatureStore, report: SetupReport) -> None:
    audit_rows = audit(store).collect()
    report.namespace_exists = audit_rows[0].namespace_exists
    if missing_objects := [row.object_name for row in audit_rows if not row.present]:
        raise RuntimeError(f"the store lacks {missing_objects}")
    report.row_counts = {row.object_name: row.row_count for row in audit_rows}
    report.superseded = [
        path for table in store.tables for path in table.superseded_paths()
    ]
