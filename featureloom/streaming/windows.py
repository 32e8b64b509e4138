"""Per-customer event-time window features over a transaction stream.

There are two ways to bound streaming state. ``WindowTable`` runs a stateless query that upserts
each micro-batch's partial aggregates into a stored table, so it can handle arbitrarily late rows.
``WatermarkedWindowTable`` keeps open windows in Spark's state store and emits each window's final
result once, when the watermark passes it.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureloom.functions.times import as_utc, interval_lit, from_utc
from featureloom.operators import activity
from featureloom.schemas import DELIVERIES, DOUBLE, LONG, STRING, TIME, schema_of
from featureloom.session import run_concurrently
from featureloom.sources.files import Location
from featureloom.sources.tables import CommitResult, KeyedTable, Table
from featureloom.streaming.runner import build_stream_writer, start_stream

ALLOWED_LATENESS = timedelta(hours=48)
ALLOWED_CLOCK_SKEW = timedelta(hours=1)

_WINDOW_SCHEMA = schema_of(customer_id=STRING, window_start=TIME, window_end=TIME)
_WINDOW_AGGREGATES_SCHEMA = schema_of(
    _WINDOW_SCHEMA, amount_sum=DOUBLE, tx_count=LONG, high_value_tx_count=LONG
)
_WINDOW_FEATURES_SCHEMA = schema_of(
    _WINDOW_SCHEMA, avg_tx_amount=DOUBLE, tx_count=LONG, high_value_tx_count=LONG
)
_QUARANTINE_SCHEMA = schema_of(DELIVERIES, reason=STRING)
_OUTCOMES_SCHEMA = schema_of(
    closed=_WINDOW_FEATURES_SCHEMA, set_aside=_QUARANTINE_SCHEMA, kind=STRING
)


class WindowTable:
    """Feature table over sliding windows of ``days`` days, with one starting every midnight.

    If ``allowed_lateness`` is set, rows that arrive later than that go to the ``late`` table.
    """

    def __init__(
        self, location: Location, days: int, allowed_lateness: timedelta | None = None
    ):
        self.location = location
        self.days = days
        self.allowed_lateness = allowed_lateness
        self.late = Table(location / "late_rows", DELIVERIES)
        self.windows = KeyedTable(
            location / "windows",
            _WINDOW_AGGREGATES_SCHEMA,
            _WINDOW_SCHEMA.names,
            lambda partial_aggs: activity.sum_partial_aggs(
                partial_aggs, _WINDOW_SCHEMA.names
            ),
        )

    def follow(
        self, transactions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that keeps the table up to date."""
        return start_stream(
            transactions, self.add, self.location / "_checkpoint", interval
        )

    def add(self, transactions: DataFrame, batch_id: str) -> None:
        """Idempotently merge a batch of transactions into the window aggregates."""
        if self.allowed_lateness is None:
            self._tally(transactions, batch_id)
            return
        is_late = F.col("transaction_ts") < F.col("received_at") - interval_lit(
            self.allowed_lateness
        )
        run_concurrently(
            self.location.spark,
            lambda: self._tally(transactions.filter(~is_late), batch_id),
            lambda: self.late.append(transactions.filter(is_late), batch_id),
        )

    def read(self, suffix: str = "") -> DataFrame:
        """Return the features for all windows, including those still open."""
        return self.windows.read().select(
            *_WINDOW_SCHEMA.names, *activity.features(suffix)
        )

    def _tally(self, transactions: DataFrame, batch_id: str) -> CommitResult:
        return self.windows.upsert(
            activity.aggregate_sliding_windows(transactions, self.days), batch_id
        )


class WatermarkedWindowTable:
    """Feature table in which each window is written once, when the watermark closes it.

    A window closes when the latest event time is ``lateness`` past its end. Its state is then
    evicted, and any further rows for it are dropped. Windows are tumbling unless ``slide`` is set.

    A single bad timestamp could advance the watermark and close every window early. Rows with an
    event time more than ``clock_skew`` after their arrival time are therefore quarantined, as are
    rows with a null customer ID or event time.
    """

    def __init__(
        self,
        location: Location,
        length: timedelta,
        slide: timedelta | None = None,
        lateness: timedelta = ALLOWED_LATENESS,
        clock_skew: timedelta = ALLOWED_CLOCK_SKEW,
    ):
        self.location = location
        self.length = length
        self.slide = slide or length
        self.lateness = lateness
        self.clock_skew = clock_skew
        self._outcomes = location / "outcomes"

    def follow(
        self, deliveries: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that appends closed windows and quarantined rows.

        Both go to one sink so that they are committed atomically. The session's shuffle partition
        count at the first start permanently fixes the number of state partitions.
        """
        event_time = F.col("transaction_ts")
        reason = (
            F.when(F.isnull("customer_id"), "no_customer")
            .when(event_time.isNull(), "no_time")
            .when(
                event_time > F.col("received_at") + interval_lit(self.clock_skew),
                "wrong_clock",
            )
        )
        checked_df = deliveries.select(*DELIVERIES.names, reason.alias("reason"))
        outcomes = _tag_outcome(
            self._closed(checked_df.filter(F.isnull("reason"))), "closed"
        ).unionByName(
            _tag_outcome(checked_df.filter(F.isnotnull("reason")), "set_aside"),
            allowMissingColumns=True,
        )
        writer = build_stream_writer(outcomes, self.location / "_checkpoint", interval)
        return writer.partitionBy("kind").start(self._outcomes.path, format="parquet")

    def read(self) -> DataFrame:
        """Return the features for all closed windows."""
        return self._read("closed")

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows, each with its rejection ``reason``."""
        return self._read("set_aside")

    def _closed(self, valid_df: DataFrame) -> DataFrame:
        partial_aggs = valid_df.select(
            "customer_id",
            as_utc("transaction_ts").alias("event_time"),
            *activity.partial_agg_columns(),
        ).withWatermark("event_time", _format_interval(self.lateness))
        window = F.window(
            "event_time", _format_interval(self.length), _format_interval(self.slide)
        )
        return activity.sum_partial_aggs(partial_aggs, ["customer_id", window]).select(
            "customer_id",
            from_utc("window.start").alias("window_start"),
            from_utc("window.end").alias("window_end"),
            *activity.features(suffix=""),
        )

    def _read(self, kind: str) -> DataFrame:
        outcomes = self.location.spark.read.schema(_OUTCOMES_SCHEMA).parquet(
            self._outcomes.path
        )
        return outcomes.filter(F.col("kind") == kind).select(f"{kind}.*")


def _tag_outcome(df: DataFrame, kind: str) -> DataFrame:
    return df.select(F.struct("*").alias(kind), F.lit(kind).alias("kind"))


def _format_interval(length: timedelta) -> str:
    return f"{length.total_seconds():f} seconds"
