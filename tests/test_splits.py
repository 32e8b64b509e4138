"""Tests for plain and stratified train/test splits."""

import math
from collections import Counter

import pytest

from featureloom.learning.splits import allocate_quotas, train_test_split
from featureloom.plans.selection import holdout_split, stratified_split
from featureloom.sources.datasets import read_dataset
from tests.support import assert_same_rows, make_df


def make_labelled_df(spark, labels: str):
    return make_df(spark, "id int, label string", enumerate(labels))


def held_out(split_df) -> list:
    return split_df.filter("split = 'test'").collect()


@pytest.mark.parametrize(
    ("rows", "share", "expected"),
    [(2, 0.2, 1), (4, 0.2, 1), (100, 0.07, 7), (3001, 0.2, 601)],
)
def test_holdout_size_is_exact(spark, rows, share, expected):
    split_df = train_test_split(spark.range(rows), "id", test_share=share)
    assert len(held_out(split_df)) == expected
    assert_same_rows(split_df.select("id"), zip(range(rows)))


def test_holdout_size_is_exact_with_identical_keys(spark, as_if_large):
    assert (
        len(held_out(train_test_split(spark.range(500).selectExpr("7 AS id"), "id")))
        == 100
    )


def test_split_depends_on_seed_not_partitioning_or_row_order(spark):
    df = spark.range(2000)
    test_rows = set(held_out(train_test_split(df, "id")))
    assert (
        set(held_out(train_test_split(df.repartition(3).orderBy(-df.id), "id")))
        == test_rows
    )
    assert (
        len(set(held_out(train_test_split(df, "id", seed=1))) & test_rows)
        < len(test_rows) / 3
    )


def test_quotas_use_largest_remainder_method(spark):
    sizes_df = make_df(spark, "name int, size long", [(1, 14), (2, 8), (3, 3)])
    assert_same_rows(
        allocate_quotas(sizes_df, "name", 5, 25, 3), [(1, 14, 3), (2, 8, 2), (3, 3, 0)]
    )
    split_df = train_test_split(
        make_labelled_df(spark, "a" * 14 + "b" * 9 + "c" * 2), "id", stratify="label"
    )
    assert Counter(row.label for row in held_out(split_df)) == {"a": 3, "b": 2}


def test_stratified_split_handles_high_cardinality_labels(spark):
    df = spark.range(1_200_000).selectExpr("id", "id % 240000 AS label")
    test_df = train_test_split(df, "id", stratify="label").filter("split = 'test'")
    assert test_df.selectExpr("count(*)", "count(DISTINCT label)").first() == (
        240_000,
        240_000,
    )


@pytest.mark.parametrize(
    "classes", ["aabbb", "a" * 19 + "b"], ids=["tiny test set", "lone row"]
)
def test_infeasible_stratification_falls_back_to_plain_split(spark, classes):
    df = make_labelled_df(spark, classes)
    assert_same_rows(
        train_test_split(df, "id", stratify="label"), train_test_split(df, "id")
    )


@pytest.mark.parametrize(
    ("rows", "share"), [(0, 0.2), (1, 0.2), (10, 0), (10, 1), (2, 0.9)]
)
def test_split_rejects_empty_train_or_test_set(spark, rows, share):
    with pytest.raises(ValueError):
        train_test_split(spark.range(rows), "id", test_share=share)


@pytest.mark.parametrize("job", [holdout_split, stratified_split])
def test_label_splits_are_not_biased_by_id_or_timestamp(spark, data_root, job):
    data_dir = str(data_root / "sf0.01")
    labels_df = read_dataset(spark, data_dir, "label_events").dropna(subset="churned")
    split_df = job(spark, data_dir)
    assert_same_rows(split_df.drop("split"), labels_df.select("label_id", "churned"))

    total = labels_df.count()
    test_rows = held_out(split_df)
    assert len(test_rows) == math.ceil(total / 5)
    for sort_col in ("label_id", "label_ts"):
        lower_half = {
            row.label_id for row in labels_df.orderBy(sort_col).take(total // 2)
        }
        assert (
            0.35
            <= sum(row.label_id in lower_half for row in test_rows) / len(test_rows)
            <= 0.65
        )
    if job is stratified_split:
        churn_count = labels_df.filter("churned = 1").count()
        assert (
            abs(
                sum(row.churned for row in test_rows)
                - len(test_rows) * churn_count / total
            )
            <= 0.5
        )
