"""Evaluation metrics, computed for any number of models and splits at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.operators.keyed import join_null_safe

_CLASS_SCORES = ("precision_score", "recall_score", "f1_score")


def regression_report(
    df: DataFrame, group_cols: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Compute RMSE and R-squared per group, ignoring nulls. Constant labels give null R-squared."""
    mse = F.avg(F.pow(F.col(label_col) - F.col(prediction_col), 2))
    r2 = 1 - F.try_divide(mse, F.var_pop(label_col))
    return (
        df.filter(F.isnotnull(label_col) & F.isnotnull(prediction_col))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.sqrt(mse).alias("rmse"),
            F.when(F.min(label_col) < F.max(label_col), r2).alias("r2"),
        )
    )


def classification_report(
    df: DataFrame, group_cols: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Compute each group's accuracy and per-class precision, recall, F1 and support.

    ``row_kind`` is ``class`` for every class seen in either column, and ``macro`` and ``weighted``
    for the unweighted and support-weighted averages. A score whose denominator is zero is 0.
    """
    label = F.col(label_col).cast("string")
    prediction = F.col(prediction_col).cast("string")
    stacked_df = df.filter(label.isNotNull() & prediction.isNotNull()).select(
        *group_cols,
        (label == prediction).alias("correct"),
        F.stack(F.lit(2), label, F.lit(True), prediction, F.lit(False)).alias(
            "class_name", "is_actual"
        ),
    )
    counts_df = stacked_df.groupBy(*group_cols, "class_name").agg(
        F.count_if("is_actual").alias("support"),
        F.count_if(~F.col("is_actual")).alias("guesses"),
        F.count_if(F.col("is_actual") & F.col("correct")).alias("hits"),
    )
    true_positives = F.col("hits")
    support = F.col("support")
    predicted_count = F.col("guesses")
    scores = [
        _safe_divide(true_positives, predicted_count),
        _safe_divide(true_positives, support),
        _safe_divide(2 * true_positives, support + predicted_count),
    ]
    class_scores_df = counts_df.withColumns(dict(zip(_CLASS_SCORES, scores)))

    def average_scores(row_kind: str, weight: Column) -> Column:
        averages = (
            (F.sum(F.col(s) * weight) / F.sum(weight)).alias(s) for s in _CLASS_SCORES
        )
        return F.struct(F.lit(row_kind).alias("row_kind"), *averages)

    # Compute accuracy as micro-averaged F1 so all branches use the same counts and share one scan.
    overall_df = class_scores_df.groupBy(*group_cols).agg(
        F.sum(support).alias("support"),
        (2 * F.sum(true_positives) / F.sum(support + predicted_count)).alias(
            "accuracy"
        ),
        F.array(
            average_scores("macro", F.lit(1)), average_scores("weighted", support)
        ).alias("means"),
    )
    per_class_df = join_null_safe(
        class_scores_df, overall_df.select(*group_cols, "accuracy"), group_cols
    )
    return (
        per_class_df.withColumn("row_kind", F.lit("class"))
        .unionByName(
            overall_df.select("*", F.inline("means")), allowMissingColumns=True
        )
        .select(
            *group_cols, "row_kind", "class_name", *_CLASS_SCORES, "support", "accuracy"
        )
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
