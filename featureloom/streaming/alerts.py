"""Outlier alerts for incoming feature versions, measured against a fixed baseline."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureloom.functions.times import timestamp_lit
from featureloom.operators.monitoring import find_outliers, compute_baseline_stats
from featureloom.operators.versions import drop_null_keys, get_non_null_latest_values
from featureloom.schemas import DOUBLE, STRING, TIME, schema_of
from featureloom.sources.files import Location
from featureloom.sources.tables import CommitResult, Table
from featureloom.streaming.runner import start_stream
from featureloom.transforms.fitted import Fitted

_ALERT_KEY_SCHEMA = schema_of(
    entity_id=STRING, feature_name=STRING, feature_ts=TIME, feature_value=DOUBLE
)


@dataclass(frozen=True)
class Baseline(Fitted):
    """Per-feature mean and standard deviation of values in effect at ``cutoff`` (ISO timestamp)."""

    cutoff: str
    usual: DataFrame

    @classmethod
    def fit(cls, log: DataFrame, cutoff: datetime) -> Self:
        """Compute baseline statistics from a feature log."""
        return cls(
            cutoff.isoformat(),
            compute_baseline_stats(get_non_null_latest_values(log, cutoff)),
        )

    def alerts(self, versions: DataFrame) -> DataFrame:
        """Return the distinct outlier versions dated after the cutoff, with their z-scores."""
        is_after_cutoff = F.col("feature_ts") > timestamp_lit(
            datetime.fromisoformat(self.cutoff)
        )
        after_cutoff_df = (
            drop_null_keys(versions)
            .filter(is_after_cutoff)
            .select(*_ALERT_KEY_SCHEMA.names)
        )
        return find_outliers(after_cutoff_df, self.usual).distinct()


class AlertMonitor:
    """Checks feature versions against a persisted baseline and writes alerts to a table."""

    def __init__(self, location: Location):
        self.location = location
        self.alerts = Table(
            location / "alerts", schema_of(_ALERT_KEY_SCHEMA, z_score=DOUBLE)
        )
        self._baseline = location / "baseline"

    def fix_baseline(self, log: DataFrame, cutoff: datetime) -> None:
        """Fit and save the baseline unless one already exists, so restarts reuse it."""
        if not self._baseline.versions():
            Baseline.fit(log, cutoff).save(self._baseline)

    def follow(
        self, versions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that raises alerts from feature log rows."""
        batch_handler = partial(self.check, Baseline.load(self._baseline))
        return start_stream(
            versions, batch_handler, self.location / "_checkpoint", interval
        )

    def check(
        self, baseline: Baseline, versions: DataFrame, batch: str
    ) -> CommitResult:
        """Append the alerts for one batch, skipping any already in the alerts table."""
        new_alerts = baseline.alerts(versions).join(
            self.alerts.read(), _ALERT_KEY_SCHEMA.names, "left_anti"
        )
        return self.alerts.append(new_alerts, batch)
