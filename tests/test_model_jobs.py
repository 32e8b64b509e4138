"""Tests that model jobs return the expected rows and beat a constant baseline on held-out data."""

import math

import pandas as pd
import pytest

from featureloom import ForestModel
from featureloom.plans import models
from featureloom.plans.defaults import COUNT_FEATURES
from featureloom.plans.shared_sql import (
    non_null_latest_values_sql,
    activity_values_sql,
    vectors,
)
from featureloom.plans.streams import stream_score_requests
from tests.support import assert_matches_sql, connect

CURRENT_VECTORS_SQL = vectors(
    ["avg_tx_amount_30d", *COUNT_FEATURES],
    non_null_latest_values_sql(),
    any_feature=True,
)
ZERO_FILLED_COUNTS_SQL = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in COUNT_FEATURES
)


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.01"


def error_ratio(actual: pd.Series, predicted: pd.Series, baseline: float) -> float:
    """Return the median absolute error relative to that of a constant baseline."""
    assert predicted.notna().all()
    return (actual - predicted).abs().median() / (actual - baseline).abs().median()


def split_train_test(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert len(test) == math.ceil(len(pdf) / 5) == len(pdf) - len(train)
    return train, test


def with_targets(pdf: pd.DataFrame, data_dir) -> pd.DataFrame:
    with connect(data_dir) as connection:
        query = (
            f"SELECT entity_id, avg_tx_amount_30d AS actual FROM {CURRENT_VECTORS_SQL}"
        )
        targets = connection.sql(query).df()
    return pdf.drop_duplicates("entity_id").merge(targets.dropna())


def test_spend_regressor(spark, data_dir, folder):
    result = models.train_spend_regressor(spark, str(data_dir), output=folder.path)
    expected_sql = f"SELECT entity_id, avg_tx_amount_30d AS actual FROM {CURRENT_VECTORS_SQL} WHERE actual NOT NULL"
    assert_matches_sql(result.drop("split", "prediction"), expected_sql, data_dir)
    train, test = split_train_test(result.toPandas())
    assert test.prediction.between(train.actual.min(), train.actual.max()).all()
    assert error_ratio(test.actual, test.prediction, train.actual.mean()) <= 0.6
    model = ForestModel.load(folder / "models" / "spend_regressor")
    assert (
        model.forest.getNumTrees == 100 and "avg_tx_amount_30d" not in model.predictors
    )


def test_retraining_and_promotion(spark, data_dir, folder):
    result = models.retrain_and_promote(spark, str(data_dir), output=folder.path)
    expected_sql = f"""
        SELECT entity_id, feature_value AS actual FROM {non_null_latest_values_sql("2025-11-01")}
        WHERE feature_name = 'avg_tx_amount_30d'
    """
    assert_matches_sql(result.select("entity_id", "actual"), expected_sql, data_dir)
    pdf = result.toPandas()
    train, test = split_train_test(pdf)
    old = test.old_prediction
    new = test.new_prediction
    assert (
        max(error_ratio(test.actual, pred, train.actual.mean()) for pred in (old, new))
        <= 0.6
    )
    assert pdf.new_prediction.mean() >= 1.03 * pdf.old_prediction.mean()
    rmses = [math.sqrt(((test.actual - pred) ** 2).mean()) for pred in (old, new)]
    assert set(pdf.promoted) == {rmses[1] < rmses[0]}
    versions = (folder / "models" / "promoted_regressor").versions()
    assert [
        (v / "report.json").read_json()["test_rmse"] for v in versions
    ] == pytest.approx(rmses)


def test_target_and_test_share_are_configurable(spark, data_root):
    data_dir = data_root / "sf0.001"
    result = models.train_spend_regressor(
        spark, str(data_dir), target="tx_count_30d", test_share=0.5, seed=1
    )
    expected_sql = f"SELECT entity_id, tx_count_30d AS actual FROM {CURRENT_VECTORS_SQL} WHERE actual NOT NULL"
    assert_matches_sql(result.drop("split", "prediction"), expected_sql, data_dir)
    assert result.where("split = 'test'").count() == math.ceil(result.count() / 2)


def test_high_value_classifier(spark, data_dir):
    result = models.train_high_value_classifier(spark, str(data_dir))
    expected_sql = f"""
        SELECT entity_id, if(high, 'High Value', 'Low Value') AS label, if(high, 0, 1) AS label_code
        FROM (
            SELECT *, avg_tx_amount_30d > median(avg_tx_amount_30d) OVER () AS high FROM {CURRENT_VECTORS_SQL}
        )
    """
    assert_matches_sql(result.drop("split", "predicted_label"), expected_sql, data_dir)
    pdf = result.toPandas()
    _, test = split_train_test(pdf)
    assert abs(test.label_code.sum() - len(test) * pdf.label_code.mean()) <= 1
    assert (test.label == test.predicted_label).mean() >= 0.9


def test_batch_scoring_covers_all_entities(spark, data_dir, folder):
    result = models.score_entities(spark, str(data_dir), output=folder.path)
    expected_sql = (
        f"SELECT entity_id, {ZERO_FILLED_COUNTS_SQL} FROM {CURRENT_VECTORS_SQL}"
    )
    assert_matches_sql(result.drop("prediction"), expected_sql, data_dir)
    pdf = with_targets(result.toPandas(), data_dir)
    assert pdf.groupby(list(COUNT_FEATURES)).prediction.nunique().max() == 1
    assert error_ratio(pdf.actual, pdf.prediction, pdf.actual.mean()) <= 0.8

    model_path = (folder / "models" / "count_regressor").path
    first_row = pdf.iloc[0]
    rescored_df = models.score_entities(
        spark, str(data_dir), model_path=model_path, entity_ids=[first_row.entity_id]
    )
    assert [row.prediction for row in rescored_df.collect()] == [first_row.prediction]


def test_transactions_to_predictions_end_to_end(spark, data_dir, folder):
    result = models.transactions_to_predictions(
        spark, str(data_dir), output=folder.path
    )
    expected_sql = f"""
        SELECT *, if(
            round(avg_tx_amount_30d, 6) > median(round(avg_tx_amount_30d, 6)) OVER (),
            'High Value',
            'Low Value'
        ) AS label
        FROM {vectors(result.columns[1:4], activity_values_sql())}
    """
    assert_matches_sql(
        result.drop("predicted_amount", "predicted_label"), expected_sql, data_dir
    )
    pdf = result.toPandas()
    assert (pdf.label == pdf.predicted_label).mean() >= 0.9
    avg_amounts = pdf.avg_tx_amount_30d
    assert error_ratio(avg_amounts, pdf.predicted_amount, avg_amounts.mean()) <= 0.7
    for name, metric in (("spend_regressor", "rmse"), ("value_classifier", "accuracy")):
        report = (
            (folder / "models" / name).current_version() / "report.json"
        ).read_json()
        assert {f"train_{metric}", f"test_{metric}"} <= report.keys()


def test_total_spent_regressor(spark, data_dir):
    result = models.train_total_spent_regressor(spark, str(data_dir))
    expected_sql = """
        SELECT customer_id, sum(sale_amount) AS total_spent
        FROM customers JOIN sales_data USING (customer_id)
        WHERE sale_amount IS NOT NULL GROUP BY customer_id
    """
    assert_matches_sql(result.drop("split", "prediction"), expected_sql, data_dir)
    train, test = split_train_test(result.toPandas())
    assert (
        error_ratio(test.total_spent, test.prediction, train.total_spent.mean()) <= 0.3
    )


def test_segment_classifier(spark, data_dir):
    result = models.train_segment_classifier(spark, str(data_dir))
    expected_sql = """
        SELECT customer_id, customer_segment,
               (dense_rank() OVER (ORDER BY customer_segment) - 1)::INT AS label_code
        FROM customers SEMI JOIN sales_data USING (customer_id) WHERE customer_segment IS NOT NULL
    """
    assert_matches_sql(
        result.drop("split", "predicted_segment"), expected_sql, data_dir
    )
    train, test = split_train_test(result.toPandas())
    assert set(test.predicted_segment) <= set(train.customer_segment)
    assert (test.customer_segment == test.predicted_segment).mean() >= 0.6


def test_churn_classifier(spark, data_dir):
    result = models.train_churn_point_in_time(spark, str(data_dir))
    expected_sql = """
        SELECT label_id, if(label_ts < TIMESTAMP '2025-10-15', 'train', 'test') AS split, churned
        FROM label_events WHERE churned IS NOT NULL AND label_ts IS NOT NULL
    """
    assert_matches_sql(result.drop("churn_score"), expected_sql, data_dir)
    test = result.where("split = 'test'").toPandas()
    assert test.churn_score.between(0, 1).all()
    is_churned = test.churned == 1
    mean_rank = test.churn_score.rank()[is_churned].mean()
    roc_auc = (mean_rank - (is_churned.sum() + 1) / 2) / (~is_churned).sum()
    assert roc_auc >= 0.75


def test_feature_importance(spark, data_dir):
    pdf = models.forest_feature_importance(spark, str(data_dir)).toPandas()
    assert list(pdf.importance_rank) == list(range(1, len(pdf) + 1))
    assert (
        pdf.importance.is_monotonic_decreasing
        and pdf.importance.sum() == pytest.approx(1)
    )
    assert "avg_purchase_amount" in set(pdf.feature_name[:2])
    assert pdf.set_index("feature_name").importance["newsletter_flag"] == 0


def test_streaming_request_scoring(spark, data_dir):
    result = stream_score_requests(spark, str(data_dir))
    expected_sql = f"""
        SELECT label_id, entity_id, if(tx_count_30d IS NULL, 'unknown_entity', 'scored') AS status,
               high_value_tx_count_30d, tx_count_30d
        FROM label_events
        LEFT JOIN (SELECT entity_id, {ZERO_FILLED_COUNTS_SQL} FROM {CURRENT_VECTORS_SQL}) USING (entity_id)
    """
    assert_matches_sql(result.drop("prediction"), expected_sql, data_dir)
    pdf = with_targets(result.toPandas(), data_dir)
    assert error_ratio(pdf.actual, pdf.prediction, pdf.actual.mean()) <= 0.8
