"""Jobs that read a dataset directory as a streaming file source.

Each job processes the available files and returns its output table. Rerunning with the same
``output`` processes only new files. The classes in ``featureloom.streaming`` can also run
continuously.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.learning.trainer import ModelTrainer
from featureloom.operators.activity import ACTIVITY_FEATURES, MEAN_AMOUNT, WINDOW
from featureloom.operators.serving import pivot_features
from featureloom.operators.versions import latest_versions
from featureloom.plans.defaults import BASELINE_TIME, COUNT_FEATURES
from featureloom.schemas import DATASETS
from featureloom.sources.datasets import (
    dataset_path,
    read_dataset,
    repartition_small_scan,
)
from featureloom.sources.workspace import resolve_output_folder
from featureloom.store.feature_store import FeatureStore
from featureloom.streaming.alerts import AlertMonitor
from featureloom.streaming.online import OnlineTable
from featureloom.streaming.refresh import LIVE_SOURCE, start_refresh_stream
from featureloom.streaming.runner import BATCH_BYTES, read_parquet_stream
from featureloom.streaming.scoring import RequestScorer
from featureloom.streaming.windows import (
    ALLOWED_LATENESS,
    WatermarkedWindowTable,
    WindowTable,
)

logger = logging.getLogger(__name__)


def stream_refresh_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Refresh a store from transaction batches and return each affected customer's latest features.

    Rows with null or already stored IDs are dropped, so redelivering a batch is idempotent. A new
    store is first seeded with the existing transactions. If each input batch is a single file,
    ``batch_bytes`` can be used to process a backlog in micro-batches of that size.
    """
    store = FeatureStore(spark, resolve_output_folder(spark, output).path)
    store.create()
    history = repartition_small_scan(
        read_dataset(spark, data_dir, "customer_transactions")
    )
    store.seed_transactions(history)
    store.extend_cleaned()
    transaction_stream = _read_input_stream(
        spark, data_dir, "transaction_batches", batch_bytes
    )
    start_refresh_stream(transaction_stream, store).awaitTermination()
    latest_df = latest_versions(store.log.read().filter(F.col("source") == LIVE_SOURCE))
    return pivot_features(
        latest_df, ACTIVITY_FEATURES, keys=["entity_id", "feature_ts"]
    )


def stream_daily_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate transaction batches by customer and day, quarantining rows over two days late.

    Lateness is measured against each row's own arrival time, so the result is independent of
    micro-batch boundaries.
    """
    table = WindowTable(
        resolve_output_folder(spark, output) / "daily_windows", 1, ALLOWED_LATENESS
    )
    table.follow(
        _read_input_stream(spark, data_dir, "transaction_batches")
    ).awaitTermination()
    return table.read()


def stream_sliding_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay the transaction history to compute features over 30-day windows with a one-day slide.

    Late rows are never dropped. Each transaction contributes to 30 windows, including open ones.
    """
    table = WindowTable(
        resolve_output_folder(spark, output) / "sliding_windows", WINDOW.days
    )
    table.follow(
        _read_input_stream(spark, data_dir, "customer_transactions")
    ).awaitTermination()
    return table.read(suffix="_30d")


def stream_watermarked_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    window_hours: float = 24.0,
    lateness_hours: float = 48.0,
    clock_skew_hours: float = 1.0,
) -> DataFrame:
    """Aggregate event-time windows per customer, emitting each once when the watermark closes it.

    The watermark advances after every micro-batch, and late rows for a closed window are dropped.
    Rows timestamped more than ``clock_skew_hours`` after their arrival, or with a null customer ID
    or timestamp, are quarantined and available through ``WatermarkedWindowTable.set_aside``.
    """
    table = WatermarkedWindowTable(
        resolve_output_folder(spark, output) / "closing_windows",
        timedelta(hours=window_hours),
        lateness=timedelta(hours=lateness_hours),
        clock_skew=timedelta(hours=clock_skew_hours),
    )
    table.follow(
        _read_input_stream(spark, data_dir, "transaction_batches")
    ).awaitTermination()
    quarantine_counts = table.set_aside().groupBy("reason").count()
    logger.info("rows set aside so far: %s", dict(quarantine_counts.collect()))
    return table.read()


def stream_online_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream feature versions into an online table of the latest value per entity and feature.

    A late-arriving version never overwrites a newer one.
    """
    table = OnlineTable(resolve_output_folder(spark, output) / "online_store")
    table.follow(
        _read_input_stream(spark, data_dir, "feature_store")
    ).awaitTermination()
    return table.read()


def stream_score_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score a stream of prediction requests. The first run trains and saves the model.

    Each request gets one response, marked ``unknown_entity`` if the entity has no features.
    Features come from the online table, which is first updated from any new feature log files.
    """
    root = resolve_output_folder(spark, output)
    online_table = OnlineTable(root / "online_store")
    model_dir = root / "request_scorer" / "count_regressor"
    online_table.follow(
        _read_input_stream(spark, data_dir, "feature_store")
    ).awaitTermination()
    if not model_dir.versions():
        trainer = ModelTrainer(online_table.read(), [MEAN_AMOUNT, *COUNT_FEATURES])
        trainer.train_regression_model().save(model_dir)
    scorer = RequestScorer(root / "request_scorer", model_dir)
    scorer.follow(
        _read_input_stream(spark, data_dir, "label_events"), online_table.read
    ).awaitTermination()
    return scorer.answers.read()


def stream_feature_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    baseline_time: datetime = BASELINE_TIME,
) -> DataFrame:
    """Alert on incoming feature versions over three standard deviations from the baseline mean.

    The baseline is fitted once, so gradual drift cannot shift it. Each outlier triggers one alert.
    """
    monitor = AlertMonitor(resolve_output_folder(spark, output) / "alert_monitor")
    monitor.fix_baseline(read_dataset(spark, data_dir, "feature_store"), baseline_time)
    monitor.follow(
        _read_input_stream(spark, data_dir, "feature_store")
    ).awaitTermination()
    return monitor.alerts.read()


def _read_input_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    return read_parquet_stream(
        spark, dataset_path(data_dir, name), DATASETS[name], batch_bytes
    )
