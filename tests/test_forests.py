"""Tests for random forest training, persistence and scoring on synthetic data."""

import logging
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureloom import ForestModel, ForestSettings, ModelTrainer
from featureloom.learning.promotion import retrain
from featureloom.learning.scoring import ENTITY_IDS_SCHEMA, score
from featureloom.learning.training import train_forest
from featureloom.schemas import FEATURE_LOG, LABELS
from featureloom.sources.tables import Table
from featureloom.streaming.runner import read_parquet_stream
from featureloom.streaming.scoring import RequestScorer
from tests.support import assert_same_rows, at, make_df, make_log_row, write_parquet

SMALL_FOREST_SETTINGS = ForestSettings(trees=10, max_depth=4)


@pytest.fixture(scope="module")
def log(spark):
    """Feature log where `spend` is 10 * `visits`; `Visits` and `a.flat` are uninformative."""
    features = {
        f"e{n}": {
            "visits": n % 7,
            "Visits": n % 5 or None,
            "a.flat": 1,
            "spend": 10 * (n % 7),
        }
        for n in range(140)
    } | {
        "no target": {"visits": 3},
        "no inputs": {"spend": 30},
        "no values": {"visits": None},
    }
    rows = [
        make_log_row(entity, name, value, "2025-10-01")
        for entity, values in features.items()
        for name, value in values.items()
    ]
    return make_df(spark, FEATURE_LOG, rows)


@pytest.fixture(scope="module")
def trainer(log):
    return ModelTrainer(log, settings=SMALL_FOREST_SETTINGS)


@pytest.fixture(scope="module")
def regression(trainer):
    return trainer.train_regression_model("spend")


@pytest.fixture(scope="module")
def classification(trainer):
    return trainer.train_classification_model("visits")


def test_regressor_learns_signal_and_reports_correct_metrics(regression):
    assert regression.model.predictors == ["Visits", "a.flat", "visits"]
    ranked = regression.model.importances()
    assert (
        ranked[0][0] == "visits" and ranked[0][1] > 0.95 and dict(ranked)["a.flat"] == 0
    )
    pdf = regression.predictions.toPandas()
    assert pdf.split.value_counts().to_dict() == {"train": 112, "test": 29}
    for split, group in pdf.groupby("split"):
        mse = np.mean((group.actual - group.prediction) ** 2)
        assert regression.metrics[f"{split}_rmse"] == pytest.approx(np.sqrt(mse))
        assert regression.metrics[f"{split}_r2"] == pytest.approx(
            1 - mse / np.var(group.actual)
        )
    assert regression.metrics["test_r2"] > 0.95


def test_classifier_supports_multiclass_numeric_target(classification):
    assert classification.model.classes == list(range(7))
    assert classification.metrics["test_accuracy"] > 0.9
    row_kinds = [row["row_kind"] for row in classification.metrics["test_report"]]
    assert row_kinds == ["class"] * 7 + ["macro", "weighted"]


@pytest.mark.parametrize("kind", ["regression", "classification"])
def test_save_and_load_preserves_predictions(request, log, folder, kind):
    result = request.getfixturevalue(kind)
    version = result.save(folder)
    assert_same_rows(score(ForestModel.load(folder), log), score(result.model, log))
    assert (version / "report.json").read_json()["target"] == result.target


def test_training_is_independent_of_test_rows_and_partitioning(spark):
    df = spark.range(60).selectExpr(
        "id",
        "double(nullif(id, 3)) AS x",
        "sin(id) AS y",
        "if(id < 41, 'train', 'test') AS split",
    )
    factor = F.when(F.col("split") == "test", 1e9).otherwise(1.0)
    perturbed_df = df.withColumns(
        {name: F.col(name) * factor for name in "xy"}
    ).repartition(7)
    options = {"split": F.col("split"), "settings": SMALL_FOREST_SETTINGS}
    first, second = (
        train_forest(data, "id", "y", **options).model for data in (df, perturbed_df)
    )
    assert first.medians == second.medians and first.medians.fills == {"x": 20.5}
    assert first.scaler == second.scaler
    assert first.predict(df).collect() == second.predict(df).collect()


def test_scoring_imputes_missing_values_and_reports_unknown_ids(
    regression, log, folder, caplog
):
    unknown_ids = ["no values", *(f"nobody {i}" for i in range(24))]
    with caplog.at_level(logging.WARNING):
        scored_df = score(
            regression.model, log, ["no inputs", *unknown_ids], unknown_at=folder
        )
    assert "25 requested ids" in caplog.text and folder.path in caplog.text
    assert_same_rows(Table(folder, ENTITY_IDS_SCHEMA).read(), zip(unknown_ids))
    assert_same_rows(scored_df, [("no inputs", 0.0, 0.0, 0.0, 0.0)])
    (imputed_row,) = score(regression.model, log, "no inputs", fill="median").collect()
    assert imputed_row[1:4] == tuple(regression.model.medians.fills.values())
    assert score(regression.model, log).count() == 142


def test_predict_for_entity_returns_prediction_and_features(trainer, regression):
    result = trainer.predict_for_entity("no target", regression.model)
    assert result["prediction"] == pytest.approx(30, abs=3)
    assert result["features_used"] == {"Visits": 0, "a.flat": 0, "visits": 3}
    assert result["all_available_features"] == {"entity_id": "no target", "visits": 3}
    with pytest.raises(ValueError, match="not in the store"):
        trainer.predict_for_entity("nobody", regression.model)


def test_model_without_scaler_raises(regression):
    with pytest.raises(ValueError, match="scaling"):
        replace(regression.model, scaler=None)


def test_training_raises_on_insufficient_data_or_missing_target(log, trainer):
    with pytest.raises(ValueError, match="no feature values"):
        ModelTrainer(log.limit(0)).train_regression_model()
    with pytest.raises(ValueError, match="at least two rows"):
        ModelTrainer(log.where("entity_id = 'e1'")).train_regression_model("spend")
    with pytest.raises(ValueError, match="no feature margin"):
        trainer.train_regression_model("margin")


def test_training_uses_fallbacks_for_missing_target_or_predictors(log):
    trainer = ModelTrainer(log, ["spend"], SMALL_FOREST_SETTINGS)
    result = trainer.train_regression_model("margin", derive_target=True)
    assert result.model.predictors == ["spend"]
    predictors = trainer.train_regression_model("spend").model.predictors
    assert predictors == ["entity_id_numeric", "entity_id_hash"]


def test_training_handles_single_class_and_all_null_predictor(spark):
    df = spark.range(2).selectExpr("id", "double(null) AS x", "'only' AS label")
    result = train_forest(
        df, "id", "label", classify=True, settings=SMALL_FOREST_SETTINGS
    )
    predictions_df = result.predictions.select("prediction", "probabilities")
    assert_same_rows(predictions_df, [("only", {"only": 1.0})] * 2)


def test_value_class_encoding_is_stable_with_single_class(log):
    result = ModelTrainer(
        log, ["a.flat"], SMALL_FOREST_SETTINGS
    ).train_classification_model()
    codes_df = result.predictions.select("actual", result.model.label_code("actual"))
    assert_same_rows(codes_df.distinct(), [("Low Value", 1)])


def test_restarted_request_stream_keeps_model_version_and_reads_current_features(
    spark, log, tmp_path, folder
):
    trainer = ModelTrainer(log, ["spend", "visits"], SMALL_FOREST_SETTINGS)
    model_dir = folder / "models"
    trainer.train_regression_model("spend").save(model_dir)

    def score_request(request: tuple, current_log):
        write_parquet(tmp_path / "inbox" / f"{request[0]}.parquet", LABELS, [request])
        scorer = RequestScorer(folder, model_dir)
        requests_df = read_parquet_stream(spark, str(tmp_path / "inbox"), LABELS)
        scorer.follow(requests_df, lambda: current_log).awaitTermination()
        return scorer.answers.read()

    score_request((1, "newcomer"), log)
    trainer.train_regression_model("visits").save(model_dir)
    new_entity_df = make_df(
        spark, FEATURE_LOG, [make_log_row("newcomer", "visits", 6, "2025-10-02")]
    )
    expected = [
        (1, "newcomer", "unknown_entity", None, None),
        (2, "newcomer", "scored", 6.0, 60.0),
    ]
    assert_same_rows(score_request((2, "newcomer"), log.union(new_entity_df)), expected)


@pytest.mark.parametrize("rows", [10, 3_000])
def test_min_leaf_size_is_independent_of_row_count(spark, rows):
    train_df = spark.range(rows).selectExpr("id", "sin(id) AS x", "cos(id) AS y")
    model = ForestModel.fit(
        train_df,
        "id",
        "y",
        ["x"],
        settings=replace(SMALL_FOREST_SETTINGS, min_leaf_rows=4),
    )
    assert model.forest.getMinInstancesPerNode() == 4


@pytest.mark.parametrize(
    "names",
    [
        ("split", "prediction", "actual", "spend"),
        ("actual", "Split", "x", "prediction"),
    ],
)
def test_feature_names_can_match_output_column_names(log, names):
    renamed_df = log.replace(
        ["visits", "Visits", "a.flat", "spend"], list(names), "feature_name"
    )
    result = ModelTrainer(
        renamed_df, settings=SMALL_FOREST_SETTINGS
    ).train_regression_model(names[-1])
    assert result.model.predictors == sorted(names[:-1])
    assert result.predictions.columns == ["entity_id", "split", "actual", "prediction"]
    assert result.metrics["test_r2"] > 0.95
    assert score(result.model, renamed_df, "e6").first().prediction == pytest.approx(
        60, abs=3
    )


def test_value_class_falls_back_to_first_feature_when_avg_amount_is_all_null(
    spark, log
):
    null_avg_df = make_df(
        spark,
        FEATURE_LOG,
        [make_log_row("e1", "avg_tx_amount_30d", None, "2025-10-01")],
    )
    result = ModelTrainer(
        log.union(null_avg_df), settings=SMALL_FOREST_SETTINGS
    ).train_classification_model()
    high_value_df = result.predictions.where("actual = 'High Value'").select(
        "entity_id"
    )
    assert_same_rows(high_value_df, [(f"e{n}",) for n in range(140) if n % 5 > 2])


@pytest.mark.parametrize(("factor", "promoted"), [(2, True), (1, False)])
def test_retrained_model_is_promoted_only_if_strictly_better(
    log, folder, factor, promoted
):
    old_time = at("2025-10-01")
    new_time = at("2025-11-01")
    updates_df = log.where("feature_name = 'spend'").withColumns(
        {
            "feature_ts": F.col("feature_ts") + F.expr("INTERVAL 1 DAY"),
            "feature_value": F.col("feature_value") * factor,
        }
    )
    result = retrain(
        log.union(updates_df),
        "spend",
        old_time,
        new_time,
        settings=SMALL_FOREST_SETTINGS,
    )
    assert result.promoted == promoted
    assert result.save(folder) == folder.versions()[promoted]
    prediction = score(ForestModel.load(folder), log, "e6").first().prediction
    assert prediction == pytest.approx(60 * factor, rel=0.05)
    with pytest.raises(ValueError, match="two train rows"):
        retrain(
            log, "spend", at("2025-09-01"), new_time, settings=SMALL_FOREST_SETTINGS
        )
