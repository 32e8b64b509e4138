"""Tests that compare job output on small synthetic datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal
from math import log, sqrt

import pytest

from featureloom.plans import monitoring, sales, selection, serving, store
from featureloom.plans.defaults import DEFAULT_AS_OF
from featureloom.schemas import DATASETS
from tests.awkward_data import write_empty_data
from tests.support import assert_same_rows, at, make_log_row, write_parquet

OLD = date(2023, 12, 31)
FIRST = date(2025, 10, 1)
LAST = date(2025, 10, 11)
MEAN = "avg_tx_amount_30d"
COUNT = "tx_count_30d"
HIGH = "high_value_tx_count_30d"

SHOP_DATASETS = {
    "customers": [
        ("ann", "Premium", 30, "F", "Oz", "A"),
        ("idle", "Basic", 50, "M", "Oz", None),
    ],
    "products": [
        ("tv", "Set", "Electronics", [1.0, 4.0]),
        ("tea", "Tea", "Food", [4.0]),
    ],
    "sales_data": [
        ("s1", "ann", "tv", FIRST, 300.0, "Electronics"),
        ("s2", "ann", "tea", FIRST, 100.0, "Food"),
        ("s3", "ann", "tea", LAST, -100.0, "Food"),
        ("s4", "bob", "gone", OLD, 500.0, "food"),
        ("s5", "bob", "tv", None, None, "Electronics"),
    ],
    "customer_features": [
        ("ann", at("2024-05-01"), 2, Decimal("10.00"), Decimal("5.00"), 7, 1),
        ("ann", at("2024-08-01"), 3, Decimal("30.00"), None, 9, 2),
        ("bob", at("2024-08-01"), 0, None, None, None, 2),
    ],
}

EXPECTED_SHOP_RESULTS = {
    sales.filter_large_sales: [("ann", "tv", 300.0, FIRST)],
    sales.enrich_sales: [
        ("s1", "ann", FIRST, 300.0, "Premium", "Set"),
        ("s2", "ann", FIRST, 100.0, "Premium", "Tea"),
        ("s3", "ann", LAST, -100.0, "Premium", "Tea"),
    ],
    sales.daily_sales: [
        (LAST, 1, -100.0, -100.0, -100.0, -100.0),
        (FIRST, 2, 400.0, 200.0, 300.0, 100.0),
        (OLD, 1, 500.0, 500.0, 500.0, 500.0),
        (None, 1, None, None, None, None),
    ],
    sales.customer_purchase_aggregates: [
        ("ann", 3, 300.0, 100.0, 21),
        ("bob", 2, 500.0, 500.0, 671),
    ],
    sales.category_features: [
        ("ann", 1, 300.0, 1, 0, 0.0, 0, 2, 0.0, 1, 0, 0.0, 0),
        ("bob", 1, 0.0, 1, 0, 0.0, 0, 0, 0.0, 0, 0, 0.0, 0),
    ],
    sales.spend_profiles: [
        ("customer", "ann", 3, -100.0, 300.0, 100.0, 200.0, FIRST, LAST),
        ("customer", "bob", 2, 500.0, 500.0, 500.0, None, OLD, OLD),
        ("category", "Electronics", 2, 300.0, 300.0, 300.0, None, FIRST, FIRST),
        ("category", "Food", 2, -100.0, 100.0, 0.0, 100 * sqrt(2), FIRST, LAST),
        ("category", "food", 1, 500.0, 500.0, 500.0, None, OLD, OLD),
    ],
    sales.rolling_purchase_features: [
        ("ann", 1, "s1", FIRST, 300.0, 300.0, 300.0, 1),
        ("ann", 2, "s2", FIRST, 100.0, 200.0, 400.0, 2),
        ("ann", 3, "s3", LAST, -100.0, 100.0, 300.0, 3),
        ("bob", 1, "s4", OLD, 500.0, 500.0, 500.0, 1),
        ("bob", 2, "s5", None, None, 500.0, 500.0, 2),
    ],
    sales.cumulative_sales: [
        ("ann", 1, "s1", FIRST, 300.0, 300.0),
        ("ann", 2, "s2", FIRST, 100.0, 400.0),
        ("ann", 3, "s3", LAST, -100.0, 300.0),
        ("bob", 1, "s4", OLD, 500.0, 500.0),
        ("bob", 2, "s5", None, None, 500.0),
    ],
    sales.purchase_gaps: [
        ("ann", 1, "s1", FIRST, None, None),
        ("ann", 2, "s2", FIRST, FIRST, 0),
        ("ann", 3, "s3", LAST, FIRST, 10),
        ("bob", 1, "s4", OLD, None, None),
        ("bob", 2, "s5", None, OLD, None),
    ],
    sales.customer_embeddings: [
        ("ann", 0, 3.0, 3),
        ("ann", 1, 4.0, 1),
        ("bob", 0, 1.0, 1),
        ("bob", 1, 4.0, 1),
    ],
    sales.rebuild_lifetime_features: [("ann", 3, 300.0, 10), ("bob", 2, 500.0, 0)],
    sales.build_customer_feature_table: [
        ("ann", "Premium", 30, "F", "Oz", 3, 300.0, 100.0, -100.0, 300.0, 100.0, 200.0)
        + (
            FIRST,
            LAST,
            10,
            21,
            1,
            300.0,
            1,
            0,
            0.0,
            0,
            2,
            0.0,
            1,
            0,
            0.0,
            0,
            100.0,
            300.0,
            3,
        ),
        ("idle", "Basic", 50, "M", "Oz", 0, 0.0)
        + 9 * (None,)
        + 4 * (0, 0.0, 0)
        + (None, 0.0, 0),
    ],
    serving.latest_customer_snapshot: SHOP_DATASETS["customer_features"][1:],
    serving.customer_snapshot_as_of: [("ann", 2, Decimal("10.00"), at("2024-05-01"))],
    serving.snapshot_training_rows: [("ann", 30, 3, Decimal("30.00"), 9)],
    store.publish_customer_snapshot: [
        ("ann", DEFAULT_AS_OF, 3, Decimal("300.00"), Decimal("100.00"), 21, 3),
        ("idle", DEFAULT_AS_OF, 0, Decimal("0.00"), None, None, 3),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given datasets, leaving all others empty."""

    def run_job(job, **datasets):
        write_empty_data(tmp_path)
        for name, rows in datasets.items():
            write_parquet(tmp_path / f"{name}.parquet", DATASETS[name], rows)
        return job(spark, str(tmp_path))

    return run_job


def versions(feature_name: str, values, day: str = "2025-10-20") -> list[tuple]:
    """Build one feature log row per value, with entity IDs e0, e1 and so on."""
    return [
        make_log_row(f"e{i}", feature_name, value, day)
        for i, value in enumerate(values)
    ]


@pytest.mark.parametrize("job", EXPECTED_SHOP_RESULTS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows_for_shop_datasets(run, job):
    assert_same_rows(run(job, **SHOP_DATASETS), EXPECTED_SHOP_RESULTS[job])


def test_snapshot_row_unpivots_to_four_feature_log_rows(run):
    result_df = run(
        store.snapshots_to_feature_log,
        customer_features=SHOP_DATASETS["customer_features"][1:2],
    )
    values = {
        "total_purchases": 3.0,
        "total_spent": 30.0,
        "days_since_last_purchase": 9.0,
    }
    expected = [
        (f"ann_{name}", "ann", name, value, DEFAULT_AS_OF, at("2024-08-01"), "snapshot")
        for name, value in (values | {"avg_purchase_amount": None}).items()
    ]
    assert_same_rows(result_df, expected)


def test_feature_drift(run):
    # The proportions in the lowest and highest bins shift from 50%/50% to 25%/75%.
    rows = versions("x", [0, 0, 10, 10], "2025-09-01") + versions("x", [50])
    assert_same_rows(
        run(monitoring.feature_drift, feature_store=rows), [("x", 4, 4, log(3) / 4)]
    )


def test_feature_anomalies(run):
    # A single outlier among n values has z-score (n - 1) / sqrt(n): 3.75 for n=16, 2.67 for n=9.
    rows = (
        versions("x", [16] + 15 * [0])
        + versions("y", [9] + 8 * [0])
        + versions("z", [1, 1])
    )
    result_df = run(monitoring.feature_anomalies, feature_store=rows)
    assert_same_rows(result_df, [("e0", "x", 16.0, 3.75)])


def test_feature_freshness(run):
    result_df = run(
        monitoring.feature_freshness,
        customers=[("e0",), ("e1",)],
        feature_definitions=[("daily", None, None, None, None, None, 24), ("lasting",)],
        feature_store=versions("daily", [1, 1], "2025-10-30 23:59:59")
        + versions("daily", [None], "2025-10-31")
        + versions("lasting", [1], "2020-01-01"),
    )
    stale_row = ("e1", "daily", "stale", at("2025-10-30 23:59:59"))
    assert_same_rows(result_df, [stale_row, ("e1", "lasting", "missing", None)])


def test_feature_registry(run):
    result_df = run(
        monitoring.feature_registry,
        feature_definitions=[("planned", "count", "Not built yet")],
        feature_store=[
            *versions("x", [1, None]),
            make_log_row("e0", "x", 2, "2025-10-21", source="B"),
        ],
    )
    planned_row = ("planned", True, "count", "Not built yet", None, 0, 0, None)
    assert_same_rows(
        result_df,
        [planned_row, ("x", False, None, None, "B,test", 2, 3, at("2025-10-21"))],
    )


def test_feature_history(run):
    days = ["2025-10-01", "2025-10-05", "2025-10-09"]
    rows = [
        make_log_row("e", "x", value, day) for value, day in zip([4, 9, None], days)
    ]
    rows.append(make_log_row("e", "x", 6, days[1], created_at="2025-10-06"))
    first, second, third = map(at, days)
    assert_same_rows(
        run(monitoring.feature_history, feature_store=rows).drop(
            "entity_id", "feature_name"
        ),
        [
            (1, first, second, 4.0, None),
            (2, second, third, 6.0, 2.0),
            (3, third, None, None, None),
        ],
    )


def test_correlation_scores(run):
    rows = versions(MEAN, [1, 2, 3]) + versions("half", [1, 3, 2, 99])
    rows += versions("against", [5, None, 1]) + versions("flat", [7, 7, 7])
    expected = [("half", 3, 0.5), ("against", 2, -1.0), ("flat", 3, None)]
    assert_same_rows(run(selection.correlation_scores, feature_store=rows), expected)


def test_chi_square_scores(run):
    # For segment and gender, observed counts are [[3, 1], [0, 2]]; expected are [[2, 2], [1, 1]].
    outcomes = 3 * [("ann", 1)] + [
        ("ann", 0),
        ("idle", 0),
        ("idle", 0),
        ("unlisted", 1),
    ]
    labels = [
        (i, entity_id, None, churned) for i, (entity_id, churned) in enumerate(outcomes)
    ]
    result_df = run(
        selection.chi_square_scores,
        customers=SHOP_DATASETS["customers"],
        label_events=labels,
    )
    informative_scores = [(name, 6, 3.0, 1) for name in ("customer_segment", "gender")]
    assert_same_rows(
        result_df, [*informative_scores, ("city", 6, 0.0, 0), ("country", 4, 0.0, 0)]
    )


def test_mutual_information_scores(run):
    rows = [
        ("t", customer, at("2025-10-01 12:00"), amount, channel)
        for customer in "ab"
        for amount, channel in [(100.0, "web"), (99.0, "pos")]
    ]
    result_df = run(selection.mutual_information_scores, customer_transactions=rows)
    constant_scores = [(name, 4, 1, 0.0) for name in ("day_of_week", "hour_of_day")]
    assert_same_rows(
        result_df,
        [("channel", 4, 2, log(2)), ("customer_id", 4, 2, 0.0), *constant_scores],
    )


def test_classification_metrics(run):
    label_pairs = ["aa", "aa", "ab", "bb"]
    rows = [
        (i, "m", "e", "test", None, None, *pair) for i, pair in enumerate(label_pairs)
    ]
    assert_same_rows(
        run(selection.classification_metrics, prediction_log=rows).drop(
            "model_name", "split"
        ),
        [
            ("class", "a", 1.0, 2 / 3, 0.8, 3, 0.75),
            ("class", "b", 0.5, 1.0, 2 / 3, 1, 0.75),
            ("macro", None, 0.75, 5 / 6, 11 / 15, 4, 0.75),
            ("weighted", None, 0.875, 0.75, 23 / 30, 4, 0.75),
        ],
    )


def test_merge_prefers_live_value_unless_batch_value_is_newer(run):
    result_df = run(
        serving.merge_batch_and_live,
        customer_transactions=[
            ("t", "e0", at(day), 50.0) for day in ("2025-09-01", "2025-10-01")
        ],
        transaction_batches=[
            ("t2", "e0", at("2025-10-29"), 150.0, None, None, at("2025-10-30"))
        ],
        feature_store=versions(MEAN, [1, 2])
        + versions(COUNT, [7], "2025-10-31")
        + versions("total_spent", [9]),
    )
    assert_same_rows(
        result_df, [("e0", 100.0, 7.0, 1.0, 9.0, 2), ("e1", 2.0, None, None, None, 0)]
    )


def test_only_lapsed_customers_are_reset(run):
    result_df = run(
        store.reset_lapsed_features,
        customer_transactions=[
            ("t1", "e0", at("2025-10-02")),
            ("t2", "e1", at("2025-10-01")),
        ],
        feature_store=versions(MEAN, [5, 5])
        + versions(COUNT, [1, 1])
        + versions(HIGH, [0, 0]),
    )
    values_df = result_df.select("entity_id", "feature_name", "feature_value")
    assert_same_rows(values_df, [("e1", MEAN, None), ("e1", COUNT, 0.0)])


def test_training_serving_skew(run):
    # The value for e0 was corrected after the label timestamp, and the value for e1 had expired.
    result_df = run(
        monitoring.training_serving_skew,
        label_events=[(i, f"e{i}", at("2025-10-21")) for i in range(3)],
        feature_definitions=[(COUNT, None, None, None, None, None, 48)],
        feature_store=[
            make_log_row("e0", COUNT, 1, "2025-10-20"),
            make_log_row("e0", COUNT, 4, "2025-10-20", created_at="2025-10-25"),
            make_log_row("e1", COUNT, 2, "2025-10-01"),
            make_log_row("e2", COUNT, 3, "2025-10-20"),
        ],
    )
    assert_same_rows(
        result_df.filter("mismatch_count > 0"), [(COUNT, 3, 2, 1, (3 + 0) / 2)]
    )
