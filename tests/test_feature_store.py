"""Tests for feature store setup, audits, refreshes, reads and crash recovery."""

from datetime import timedelta
from pathlib import Path

import pytest

from featureloom import FeatureStore, audit, set_up
from featureloom.functions.times import now
from featureloom.operators.activity import (
    ACTIVITY_FEATURES,
    WINDOW,
    compute_recent_activity,
)
from featureloom.operators.versions import SERIES_KEY, drop_null_keys
from featureloom.plans.store import build_feature_store, rollback_features
from featureloom.plans.transactions import customer_agg_30d
from featureloom.schemas import TRANSACTIONS
from featureloom.sources.datasets import read_dataset
from tests.shop import PAYMENTS, TODAY, VECTORS
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    make_df,
    stop_before_write,
    write_parquet,
)

HOUR = timedelta(hours=1)
ROW_COUNTS = {
    "customer_transactions": 12,
    "tx_cleaned": 12,
    "feature_store": 15,
    "customer_agg_30d": 5,
    "latest_features": 15,
}


@pytest.fixture
def payments(spark):
    return make_df(spark, TRANSACTIONS, PAYMENTS)


@pytest.fixture
def store(spark, folder, payments):
    store = FeatureStore(spark, folder.path)
    set_up(store, payments, TODAY).raise_if_failed()
    return store


def row_counts(store) -> dict[str, int]:
    return {row.object_name: row.row_count for row in audit(store).collect()}


@pytest.mark.parametrize(
    ("as_of", "include_future", "expected"),
    [
        ("2025-10-11", True, [("cust01", 78.5, 3, 1, 235.5)]),
        ("2025-10-11", False, [("cust01", 97.75, 2, 1, 195.5)]),
        ("2025-11-10", True, [("cust01", 40.0, 1, 0, 40.0)]),
        ("2025-11-20", True, []),
    ],
)
def test_activity_window_is_relative_to_as_of(
    payments, as_of, include_future, expected
):
    activity_df = compute_recent_activity(
        payments, at(as_of), include_future=include_future
    )
    assert_same_rows(activity_df.filter("customer_id = 'cust01'"), expected)


def test_new_store_serves_features(store):
    vectors_df = store.get_latest_features()
    assert vectors_df.columns == ["entity_id", *sorted(ACTIVITY_FEATURES)]
    assert_same_rows(vectors_df, VECTORS)
    assert_same_rows(store.get_latest_features(["cust03", "nobody"]), [VECTORS[2]])
    assert_same_rows(
        store.get_features_for_training({"tx_count_30d": 3}, ["avg_tx_amount_30d"]),
        [("cust02", 475 / 3)],
    )
    entity_features = store.get_all_features_for_entity("cust01").collect()
    assert [row.feature_value for row in entity_features] == list(VECTORS[0][1:])
    statistics = store.get_feature_statistics().first()
    assert statistics == pytest.approx(
        (5, 5, 15, 3, 38.1389, 0, 158.3333, 58.7848), abs=1e-4
    )


def test_setup_is_idempotent_and_drop_existing_resets_store(store, payments):
    assert set_up(store, payments, TODAY).row_counts == ROW_COUNTS
    store.refresh_features(TODAY + 2 * HOUR)
    assert set_up(store, payments, TODAY).row_counts["feature_store"] == 20
    report = set_up(
        store, payments.filter("customer_id = 'cust05'"), TODAY, drop_existing=True
    )
    assert list(report.row_counts.values()) == [2, 2, 3, 1, 3]


def test_setup_reports_failed_step_and_completes_on_rerun(spark, folder, payments):
    store = FeatureStore(spark, folder.path)
    report = set_up(store, payments.drop("amount"), TODAY)
    assert (report.completed, list(report.failed)) == (
        ["create tables"],
        ["load transactions"],
    )
    assert "verify" in report.skipped and not report.row_counts
    with pytest.raises(RuntimeError, match="load transactions"):
        report.raise_if_failed()
    assert set_up(store, payments, TODAY).row_counts == ROW_COUNTS


def test_audit_of_missing_store_creates_nothing(spark, folder):
    store = FeatureStore(spark, folder.path).attach()
    assert_same_rows(audit(store).select("present", "row_count"), [(False, None)] * 5)
    assert not folder.exists() and not store.namespace.exists()


def test_audit_reports_dropped_table_and_dependent_view(spark, store):
    spark.sql(f"DROP TABLE {store.namespace.qualify('tx_cleaned')}")
    assert row_counts(store) == ROW_COUNTS | {
        "tx_cleaned": None,
        "customer_agg_30d": None,
    }


def test_attach_registers_existing_store_without_modifying_files(spark, store):
    def get_file_mtimes() -> dict[Path, float]:
        paths = Path(store.location.path).rglob("*")
        return {path: path.stat().st_mtime for path in paths if path.is_file()}

    original_mtimes = get_file_mtimes()
    reopened_store = FeatureStore(
        spark, store.location.path, f"{store.namespace.name}_again"
    )
    assert_same_rows(
        audit(reopened_store).select("namespace_exists", "present"),
        [(False, False)] * 5,
    )
    assert not reopened_store.namespace.exists()
    assert row_counts(reopened_store.attach()) == ROW_COUNTS
    assert get_file_mtimes() == original_mtimes


def test_subsequent_jobs_update_custom_namespace(spark, awkward_dir, folder):
    job_kwargs = {"spark": spark, "data_dir": str(awkward_dir), "output": folder.path}
    built_log_df = build_feature_store(**job_kwargs, namespace="named_shop")
    input_log_df = read_dataset(spark, str(awkward_dir), "feature_store")
    series_keys_df = (
        drop_null_keys(built_log_df.union(input_log_df)).select(*SERIES_KEY).distinct()
    )
    assert_same_rows(
        rollback_features(**job_kwargs, as_of=at("2026-01-01")).select(*SERIES_KEY),
        series_keys_df,
    )
    latest_df = drop_null_keys(spark.table("named_shop.latest_features"))
    assert_same_rows(latest_df.select("feature_ts").distinct(), [(at("2026-01-01"),)])


def test_setup_rerun_loads_new_customer(spark, store, payments):
    new_customer_df = make_df(
        spark, TRANSACTIONS, [("tx0013", "cust06", at("2025-10-20"), 10.0)]
    )
    report = set_up(store, payments.union(new_customer_df), TODAY)
    assert report.namespace_exists and list(report.row_counts.values()) == [
        13,
        13,
        18,
        6,
        18,
    ]
    assert_same_rows(
        store.get_latest_features(), [*VECTORS, ("cust06", 10.0, 0.0, 1.0)]
    )


def test_reload_overwrites_transactions_and_preserves_feature_history(store, payments):
    set_up(
        store, payments.filter("transaction_id = 'tx0001'"), TODAY + HOUR / 2
    ).raise_if_failed()
    assert list(row_counts(store).values()) == [1, 1, 18, 1, 15]
    assert_same_rows(store.get_latest_features("cust01"), [("cust01", 120.5, 1.0, 1.0)])
    assert_same_rows(store.get_point_in_time_features(None, TODAY), VECTORS)


def test_timestamps_and_window_default_to_current_time(spark, folder):
    start = now()
    store = FeatureStore(spark, folder.path)
    rows = [
        ("t1", "in", start - WINDOW + HOUR, 1.0),
        ("t2", "out", start - WINDOW - HOUR, 1.0),
    ]
    set_up(store, make_df(spark, TRANSACTIONS, rows)).raise_if_failed()
    ((entity_id, feature_ts),) = (
        store.log.read().select("entity_id", "feature_ts").distinct().collect()
    )
    assert entity_id == "in" and start <= feature_ts <= now()
    view = store.namespace.qualify("customer_agg_30d")
    assert "localtimestamp()" in spark.sql(f"SHOW CREATE TABLE {view}").first()[0]


def test_retention_keeps_one_version_per_table_and_preserves_history(
    spark, folder, payments
):
    store = FeatureStore(spark, folder.path, keep_replaced=0)
    set_up(store, payments, TODAY).raise_if_failed()
    for i in (1, 2, 3):
        store.ingest(payments, TODAY + 2 * i * HOUR, batch=f"delivery-{i}")
    assert [len(table.location.versions()) for table in store.tables] == [1, 1, 1]
    assert list(row_counts(store).values()) == [48, 48, 30, 5, 15]


def test_drop_database_preserves_data_files(spark, store):
    spark.sql(f"DROP DATABASE {store.namespace.name} CASCADE")
    assert row_counts(store.attach()) == ROW_COUNTS


def test_drop_store_preserves_paths_not_written_by_current_run(store):
    preexisting_dir = store.cleaned.location / "version-000000000"
    preexisting_dir.make_folder()
    (store.location / "models").make_folder()
    assert store.drop() == [preexisting_dir.path]
    assert not (
        store.namespace.exists() or store.transactions.exists() or store.log.exists()
    )
    assert preexisting_dir.exists() and (store.location / "models").exists()


def test_activity_view_includes_newly_added_files(spark, tmp_path):
    dataset_dir = tmp_path / "customer_transactions.parquet"
    write_parquet(dataset_dir / "first.parquet", TRANSACTIONS, PAYMENTS[:1])
    assert customer_agg_30d(spark, str(tmp_path), as_of=TODAY).count() == 1
    write_parquet(dataset_dir / "second.parquet", TRANSACTIONS, PAYMENTS[1:])
    assert spark.sql("SELECT * FROM customer_agg_30d").count() == 5


def test_refresh_skips_features_at_most_one_hour_old(store):
    assert store.refresh_features(TODAY + HOUR).appended == 0
    assert store.refresh_features(TODAY + 2 * HOUR).appended == 5
    assert store.refresh_features(TODAY + 2 * HOUR, ACTIVITY_FEATURES).appended == 10


@pytest.mark.parametrize("rebuild", [True, False])
def test_ingest_counts_duplicates_and_preserves_history(spark, store, rebuild):
    duplicates_df = make_df(spark, TRANSACTIONS, PAYMENTS[6:])
    ingest_ts = TODAY + 2 * HOUR
    report = store.ingest(duplicates_df, ingest_ts, rebuild=rebuild)
    assert (
        report.transactions_appended,
        report.versions_appended,
        report.entities,
    ) == (6, 5, 5)
    assert_same_rows(
        store.get_latest_features("cust02"), [("cust02", 156.25, 2.0, 3.0)]
    )
    assert_same_rows(store.get_point_in_time_features("cust02", TODAY), [VECTORS[1]])
    assert store.get_point_in_time_features("cust02", TODAY - HOUR).count() == 0


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_ingest_resumes_after_crash(spark, store, writes):
    duplicates_df = make_df(spark, TRANSACTIONS, PAYMENTS[6:])
    ingest_ts = TODAY + 2 * HOUR
    with stop_before_write(writes), pytest.raises(Stopped):
        store.ingest(duplicates_df, ingest_ts)
    store.ingest(duplicates_df.orderBy("amount"), ingest_ts)
    rerun_report = store.ingest(duplicates_df, ingest_ts)
    assert (rerun_report.transactions_appended, rerun_report.versions_appended) == (
        0,
        0,
    )
    updated_counts = {
        "customer_transactions": 18,
        "tx_cleaned": 18,
        "feature_store": 20,
    }
    assert row_counts(store) == ROW_COUNTS | updated_counts
