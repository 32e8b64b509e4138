"""Tests for physical plan properties that determine whether a job scales to large data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featureloom.operators import activity, purchases
from featureloom.operators.cleaning import get_new_transactions
from featureloom.operators.keyed import REPLICATED_ROWS_PER_TASK_SETTING, newest_first
from featureloom.operators.lookup import prefilter_by_keys, look_up
from featureloom.operators.timeline import MIN_SEGMENT_ROWS_SETTING
from featureloom.plans import monitoring, sales, serving, transactions
from featureloom.schemas import DELIVERIES
from featureloom.session import SHUFFLE_PARTITIONS, session_settings
from featureloom.sources.datasets import MAX_BROADCAST_BYTES_SETTING, read_dataset
from tests.support import assert_same_rows, at, make_df, physical_plan

OPTIMIZATIONS_DISABLED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
    MIN_SEGMENT_ROWS_SETTING: "100",
}


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


def max_task_share(df) -> float:
    row_counts = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


def thirty_nights(payments):
    return activity.compute_nightly_activity(
        payments, at("2025-09-01 02:00"), at("2025-09-30 02:00")
    )


def thirty_windows(payments):
    return activity.aggregate_sliding_windows(payments, 30)


def thirty_dimensions(payments):
    schema = "product_id string, embedding array<float>"
    products_df = make_df(payments.sparkSession, schema, [("p", [0.5] * 30)])
    return purchases.compute_mean_embeddings(
        payments.withColumn("product_id", F.lit("p")), products_df
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (transactions.transaction_basket_lines, 0),
        (transactions.customer_agg_30d, 1),
        (transactions.rolling_time_features, 1),
        (transactions.features_at_label_time, 1),
        (serving.latest_feature_values, 1),
        (serving.point_in_time_join, 1),
        (sales.rolling_purchase_features, 1),
        (sales.customer_embeddings, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_shuffle_count(spark, data_root, job, expected):
    assert count_shuffles(job(spark, str(data_root / "sf0.001"))) == expected


def test_window_filter_is_pushed_down_and_metadata_column_is_pruned(spark, data_dir):
    plan = physical_plan(transactions.customer_agg_30d(spark, data_dir))
    assert "GreaterThanOrEqual(transaction_ts,2025-10-02T00:00)" in plan
    assert "metadata" not in plan


def test_entity_and_feature_filters_are_pushed_below_aggregation(spark, data_dir):
    df = serving.serve_latest_vectors(
        spark, data_dir, features=["x", "y"], entity_ids=["a", "b"]
    )
    pushed_filters = re.search(r"PushedFilters: (.*)", physical_plan(df))[1]
    assert (
        "In(entity_id, [a,b])" in pushed_filters
        and "In(feature_name, [x,y])" in pushed_filters
    )


def test_latest_sales_limit_is_applied_before_shuffle(spark, data_dir):
    plan = physical_plan(
        purchases.get_latest_rolling_features(
            read_dataset(spark, data_dir, "sales_data")
        )
    )
    assert "row_number(), 30, Partial" in plan


def test_small_delivery_is_broadcast_joined_before_shuffle(spark, data_dir):
    stored_df = read_dataset(spark, data_dir, "customer_transactions")
    plan = physical_plan(
        get_new_transactions(make_df(spark, DELIVERIES, [("t1",)]), stored_df)
    )
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("Exchange")


def test_large_delivery_prefilters_stored_ids_before_shuffle(spark):
    stored_df = spark.range(300_000)
    incoming_df = spark.range(0, 600_000, 20)
    with session_settings(
        spark, OPTIMIZATIONS_DISABLED_CONF | {MAX_BROADCAST_BYTES_SETTING: "0"}
    ):
        filtered_df = prefilter_by_keys(stored_df, incoming_df, "id")
        assert count_shuffles(filtered_df) == 1
        assert (
            15_000
            == filtered_df.filter("id % 20 = 0").count()
            > filtered_df.count() - 100
        )


@pytest.mark.parametrize(
    ("job", "dataset", "most"),
    [
        (sales.rolling_purchase_features, "sales_data", 1),
        (sales.cumulative_sales, "sales_data", 2),
        (sales.spend_profiles, "sales_data", 3),
        (transactions.rolling_time_features, "customer_transactions", 1),
        (transactions.features_at_label_time, "customer_transactions", 1),
        (monitoring.feature_history, "feature_store", 1),
        (monitoring.training_serving_skew, "feature_store", 2),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_source_scan_count_with_hot_key_splitting(spark, data_dir, job, dataset, most):
    with session_settings(
        spark, {MIN_SEGMENT_ROWS_SETTING: "50", SHUFFLE_PARTITIONS: "64"}
    ):
        plan = physical_plan(job(spark, data_dir))
    assert "_segment" in plan and plan.count(f"/{dataset}.parquet") <= most


def test_only_small_lookup_tables_are_broadcast(spark):
    large_df = spark.range(10**9)
    with session_settings(spark, OPTIMIZATIONS_DISABLED_CONF):
        assert "Broadcast" in physical_plan(look_up(large_df, spark.range(100), ["id"]))
        assert "Broadcast" not in physical_plan(
            look_up(spark.range(100), large_df, ["id"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_salts_hot_keys_when_table_is_too_large_to_broadcast(spark, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id END AS key"
    skewed_df = spark.range(0, 30_000, 1, 32).selectExpr(key_expr)
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    with session_settings(
        spark, OPTIMIZATIONS_DISABLED_CONF | {MAX_BROADCAST_BYTES_SETTING: "0"}
    ):
        joined_df = look_up(skewed_df, lookup_df, ["key"], how)
        assert max_task_share(joined_df) < 0.15
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("expand", [thirty_nights, thirty_windows, thirty_dimensions])
@pytest.mark.parametrize("customers", [300, 1500])
def test_expanded_partition_size_stays_bounded_as_customer_count_grows(
    spark, expand, customers
):
    payments = spark.range(customers).selectExpr(
        "string(id) AS customer_id",
        "TIMESTAMP_NTZ '2025-09-01' + make_dt_interval(0, 0, 0, id) AS transaction_ts",
        "double(id) AS amount",
    )
    with session_settings(
        spark, {SHUFFLE_PARTITIONS: "2", REPLICATED_ROWS_PER_TASK_SETTING: "3000"}
    ):
        rows = expand(payments).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 30 * customers
    assert max(Counter(row.task for row in rows).values()) < 4500
    assert_same_rows([row[:-1] for row in rows], expand(payments))


def test_sort_spreads_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "if(id % 3 = 0, 7, id) AS time"
    )
    with session_settings(spark, OPTIMIZATIONS_DISABLED_CONF):
        assert max_task_share(newest_first(skewed_df, "time")) < 0.15


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (transactions.extract_recent_transactions, "transaction_ts"),
        (sales.enrich_sales, "sale_date"),
        (sales.daily_sales, "sale_day"),
    ],
)
def test_output_is_sorted_by_time_descending(spark, data_dir, job, column):
    times = [row[column] for row in job(spark, data_dir).collect() if row[column]]
    assert times == sorted(times, reverse=True)
