"""An online table of the latest feature values, updated from a stream of feature versions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from featureloom.operators.versions import SERIES_KEY, drop_null_keys, latest_versions
from featureloom.schemas import DOUBLE, STRING, TIME, schema_of
from featureloom.sources.files import Location
from featureloom.sources.tables import CommitResult, KeyedTable
from featureloom.streaming.runner import start_stream

ONLINE_FEATURES_SCHEMA = schema_of(
    entity_id=STRING,
    feature_name=STRING,
    feature_value=DOUBLE,
    feature_ts=TIME,
    created_at=TIME,
)


class OnlineTable:
    """Stores the latest version per entity and feature, regardless of arrival order."""

    def __init__(self, location: Location):
        self.location = location
        self.table = KeyedTable(
            location / "online_features",
            ONLINE_FEATURES_SCHEMA,
            SERIES_KEY,
            merge=latest_versions,
        )

    def follow(
        self, versions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts feature log rows into the table."""
        return start_stream(
            versions, self.upsert, self.location / "_checkpoint", interval
        )

    def upsert(self, versions: DataFrame, batch: str | None = None) -> CommitResult:
        """Merge a batch of feature log rows into the table."""
        return self.table.upsert(drop_null_keys(versions), batch)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. Safe to call while the stream runs."""
        return self.table.read()
