"""Tests for appending to and reading from the feature log."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from featureloom.operators import serving
from featureloom.operators.activity import compute_recent_activity
from featureloom.operators.point_in_time import join_as_of
from featureloom.operators.timeline import MIN_SEGMENT_ROWS_SETTING, Timeline
from featureloom.operators.versions import get_non_null_latest_values, unpivot_features
from featureloom.plans.selection import derive_fallback_target
from featureloom.plans.serving import latest_feature_values, serve_training_set
from featureloom.schemas import (
    CUSTOMERS,
    FEATURE_DEFINITIONS,
    FEATURE_LOG,
    LABELS,
    TRANSACTIONS,
)
from featureloom.session import session_settings
from featureloom.sources.tables import Table, content_batch_name
from featureloom.store.feature_log import REJECTED_FEATURES_SCHEMA, FeatureLog
from tests.shop import PAYMENTS, TODAY
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    make_df,
    make_log_row,
    collect_stage_metrics,
    stop_before_write,
    write_parquet,
    collect_write_stage_metrics,
)

VERSIONS = [
    make_log_row("o'hara", "visits", 1.0, "2025-10-01"),
    make_log_row("o'hara", "visits", 9.0, "2025-10-05"),
    make_log_row("o'hara", "visits", 2.0, "2025-10-05", created_at="2025-10-07"),
    make_log_row("o'hara", "Visits", 5.0, "2025-10-01"),
    make_log_row("erased", "visits", 3.0, "2025-10-01"),
    make_log_row("erased", "visits", None, "2025-10-09"),
    make_log_row("late", "a.b", 4.0, "2025-10-09"),
    make_log_row(None, "visits", 6.0, "2025-10-01"),
]


@pytest.fixture
def log(spark):
    return make_df(spark, FEATURE_LOG, VERSIONS)


def test_serves_all_features_in_name_order_and_nulls_mask_older_values(log):
    vectors_df = serving.get_feature_vectors(log)
    assert vectors_df.columns == ["entity_id", "Visits", "a.b", "visits"]
    assert_same_rows(
        vectors_df, [("o'hara", 5.0, None, 2.0), ("late", None, 4.0, None)]
    )


@pytest.mark.parametrize(
    ("ids", "expected"),
    [
        (None, 2),
        ([], 2),
        ("o'hara", 1),
        (["late", "late", "nobody"], 1),
        (["' OR ''='"], 0),
    ],
)
def test_entity_ids_are_matched_literally(log, ids, expected):
    assert serving.get_feature_vectors(log, entity_ids=ids).count() == expected


def test_empty_log_returns_no_vectors(log):
    assert serving.get_feature_vectors(log.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("requested", "served"),
    [
        (["visits", "unknown", "a.b"], ["visits", "a.b"]),
        (["unknown"], ["Visits", "a.b", "visits"]),
    ],
)
def test_training_set_skips_missing_features(log, requested, served):
    assert serving.build_training_set(log, requested).columns == ["entity_id", *served]


def test_training_filters_accept_values_and_column_expressions(log):
    assert_same_rows(
        serving.build_training_set(log, ["visits"], {"Visits": 5}), [("o'hara", 2.0)]
    )
    assert_same_rows(
        serving.build_training_set(log, ["a.b"], {"visits": None}), [("late", 4.0)]
    )
    assert_same_rows(
        serving.build_training_set(log, ["a.b"], F.col("`a.b`") > 3), [("late", 4.0)]
    )


def test_feature_is_missing_when_all_latest_values_are_null(log):
    filtered_df = log.filter("entity_id IN ('erased', 'late')")
    assert serving.build_training_set(filtered_df, ["visits", "a.b"]).columns == [
        "entity_id",
        "a.b",
    ]
    training_df = serving.build_training_set(
        filtered_df, ["visits", "a.b"], skip_lacking=False
    )
    assert_same_rows(training_df, [("late", None, 4.0)])


def test_jobs_using_few_features_handle_high_cardinality_feature_names(spark, tmp_path):
    rows = [make_log_row("junk", f"name {i}", 1.0, "2025-10-01") for i in range(10_001)]
    rows.append(make_log_row("buyer", "tx_count_30d", 2.0, "2025-10-01"))
    write_parquet(tmp_path / "feature_store.parquet", FEATURE_LOG, rows)
    customers = [("junk", "Premium"), ("buyer", "Premium")]
    write_parquet(tmp_path / "customers.parquet", CUSTOMERS, customers)
    expected = [("junk", None, None, None), ("buyer", None, 2.0, None)]
    assert_same_rows(serve_training_set(spark, str(tmp_path)), expected)
    targets_df = derive_fallback_target(spark, str(tmp_path)).drop("target")
    assert_same_rows(targets_df, [("junk", 100.0), ("buyer", 100.0)])
    single_entity_df = serving.get_feature_vectors(
        make_df(spark, FEATURE_LOG, rows), entity_ids="buyer"
    )
    assert_same_rows(single_entity_df, [("buyer", 2.0)])


def test_unpivot_pivot_round_trip(spark):
    wide_df = make_df(
        spark, "id string, a double, b double", [("x", 1.0, None), ("y", None, None)]
    )
    assert_same_rows(
        serving.pivot_features(unpivot_features(wide_df, "id", "ab"), "ab"), wide_df
    )


def test_latest_view_reflects_subsequent_appends(spark, tmp_path):
    dataset_dir = tmp_path / "feature_store.parquet"
    write_parquet(dataset_dir / "first.parquet", FEATURE_LOG, VERSIONS[:1])
    assert latest_feature_values(spark, str(tmp_path)).first().feature_value == 1
    write_parquet(dataset_dir / "second.parquet", FEATURE_LOG, VERSIONS[1:3])
    assert (
        spark.sql("SELECT feature_value FROM latest_features").first().feature_value
        == 2
    )


def test_as_served_join_ignores_not_yet_written_and_expired_versions(spark, log):
    label_times = [
        "2025-09-30",
        "2025-10-05",
        "2025-10-07",
        "2025-10-07 00:00:00.000001",
    ]
    labels_df = make_df(
        spark, LABELS, [(n, "o'hara", at(ts)) for n, ts in enumerate(label_times)]
    )

    def get_visits(**options) -> list[float | None]:
        joined_df = join_as_of(labels_df, log, ["visits"], **options).orderBy(
            "label_id"
        )
        return [row.visits for row in joined_df.collect()]

    assert get_visits() == [None, 2, 2, 2]
    assert get_visits(as_served=True, ttl={"visits": timedelta(days=2)}) == [
        None,
        9,
        2,
        None,
    ]


def test_rollback_restores_previous_values_and_preserves_history(log, folder):
    feature_log = FeatureLog(folder)
    rollback_ts = at("2025-10-02")
    initial_append = feature_log.append(log)
    feature_log.roll_back(rollback_ts, TODAY)
    assert_same_rows(
        get_non_null_latest_values(feature_log.read()),
        get_non_null_latest_values(log, rollback_ts),
    )
    assert_same_rows(feature_log.read(batches=[initial_append.batch]), VERSIONS)


def test_only_changes_are_appended(spark, folder):
    feature_log = FeatureLog(folder)
    payments_df = make_df(spark, TRANSACTIONS, PAYMENTS)
    assert (
        feature_log.append_changes(
            compute_recent_activity(payments_df, TODAY), TODAY
        ).count()
        == 15
    )
    later_ts = at("2025-10-31")
    expected = [
        ("cust03", "avg_tx_amount_30d", 85.0, 50.0, "changed"),
        ("cust03", "tx_count_30d", 1.0, 2.0, "changed"),
    ]
    assert_same_rows(
        feature_log.append_changes(
            compute_recent_activity(payments_df, later_ts), later_ts
        ),
        expected,
    )
    assert feature_log.read().count() == 17


def test_validation_keeps_latest_duplicate_and_quarantines_rejected_rows(
    spark, log, folder
):
    definitions_df = make_df(
        spark, FEATURE_DEFINITIONS, [("visits", None, None, 2.0, 9.0, False)]
    )
    feature_log = FeatureLog(folder / "log")
    feature_log.append_validated(log, definitions_df, folder / "rejected")
    assert_same_rows(feature_log.read(), [VERSIONS[2], VERSIONS[4]])
    rejection_reasons = {
        0: "out_of_range",
        1: "repeated_key",
        3: "unregistered",
        5: "null_value",
        6: "unregistered",
        7: "missing_key",
    }
    assert_same_rows(
        Table(folder / "rejected", REJECTED_FEATURES_SCHEMA).read(),
        [(*VERSIONS[index], reason) for index, reason in rejection_reasons.items()],
    )


def run_validated_append(spark, df, folder, max_value=9.0, batch=None) -> list:
    definitions_df = make_df(
        spark, FEATURE_DEFINITIONS, [("visits", None, None, 2.0, max_value, False)]
    )
    feature_log = FeatureLog(folder / "log")
    return feature_log.append_validated(
        df, definitions_df, folder / "rejected", batch
    ).collect()


def test_validation_scans_twice_and_shuffles_once(spark, folder, tmp_path):
    rows = [make_log_row(f"e{i}", "visits", 3.0, "2025-10-01") for i in range(20_000)]
    write_parquet(tmp_path / "candidates.parquet", FEATURE_LOG, rows)
    candidates_df = spark.read.parquet(str(tmp_path / "candidates.parquet"))
    with session_settings(spark, {MIN_SEGMENT_ROWS_SETTING: "100"}):
        stages = collect_stage_metrics(
            spark, lambda: run_validated_append(spark, candidates_df, folder)
        )
    assert 2 <= sum(stage.inputRecords() for stage in stages) / len(rows) < 2.1
    assert 1 <= sum(stage.shuffleReadRecords() for stage in stages) / len(rows) < 1.1


@pytest.mark.parametrize("batch", [None, "named"])
def test_validation_splits_hot_and_null_keys(spark, folder, as_if_large, batch):
    rows = [make_log_row("a", "visits", 2.0 + i % 5, "2025-10-01") for i in range(60)]
    rows += [make_log_row(f"e{i}", "visits", 3.0, "2025-10-01") for i in range(40)]
    candidates_df = make_df(spark, FEATURE_LOG, rows + [()] * 30)
    original_accumulate = Timeline.accumulate
    with patch.object(
        Timeline, "accumulate", autospec=True, side_effect=original_accumulate
    ) as spy:
        counts = run_validated_append(spark, candidates_df, folder, batch=batch)
    assert len(spy.call_args.args[0].cuts_by_key_hash) == 2
    expected = [("visits", "accepted", 41), ("visits", "repeated_key", 59)]
    assert_same_rows(counts, [*expected, (None, "missing_key", 30)])


def test_revalidating_existing_batch_returns_original_counts(spark, log, folder):
    original_counts = run_validated_append(spark, log, folder)
    assert_same_rows(
        run_validated_append(spark, log, folder, max_value=0.0), original_counts
    )
    assert FeatureLog(folder / "log").batches() == [content_batch_name(log)]


def test_validation_of_empty_input_returns_no_counts(spark, folder):
    assert run_validated_append(spark, make_df(spark, FEATURE_LOG, []), folder) == []
    assert FeatureLog(folder / "log").batches() == ["rows-0-0000000000000000"]


def test_backfill_fills_only_gaps_and_matches_nightly_runs(spark, folder):
    feature_log = FeatureLog(folder)
    payments_df = make_df(spark, TRANSACTIONS, PAYMENTS)
    run_times = [at("2025-10-07 10:00") + timedelta(days=i) for i in range(7)]
    feature_log.backfill(payments_df, run_times[3], run_times[3], TODAY)
    with stop_before_write(1), pytest.raises(Stopped):
        feature_log.backfill(
            payments_df, run_times[0], run_times[-1], TODAY, nights_per_batch=2
        )
    result_df = feature_log.backfill(payments_df, run_times[0], run_times[-1], TODAY)

    def compute_nightly_features(run_ts) -> list:
        return compute_recent_activity(
            payments_df, run_ts, include_future=False
        ).collect()

    expected = [
        (customer_id, run_ts, *features)
        for run_ts in run_times
        for customer_id, *features, _ in compute_nightly_features(run_ts)
    ]
    assert_same_rows(result_df, expected)
    assert feature_log.read().count() == 3 * len(expected)
    assert len(feature_log.batches()) == 4


def test_backfill_writes_versions_without_buffering_for_sort(spark, folder):
    feature_log = FeatureLog(folder)
    payments_df = make_df(spark, TRANSACTIONS, PAYMENTS)
    start = at("2025-10-20 02:00")
    end = at("2025-11-02 02:00")
    vectors_stage, log_stage = collect_write_stage_metrics(
        spark, lambda: feature_log.backfill(payments_df, start, end, TODAY)
    )
    assert (
        log_stage.outputRecords()
        == feature_log.read().count()
        == 3 * vectors_stage.outputRecords()
    )
    assert len(feature_log.batch_folder(*feature_log.batches()).names("month=")) == 2
    assert log_stage.peakExecutionMemory() == 0
