"""Jobs that impute, scale, bin and encode features.

Jobs that fit a transformer save it under ``output``. Use the transformer class's ``load`` method
to restore it and apply it to new data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions import payload, values
from featureloom.operators import versions
from featureloom.operators.activity import ACTIVITY_FEATURES
from featureloom.operators.cleaning import with_payload
from featureloom.operators.lookup import look_up
from featureloom.operators.serving import get_feature_vectors
from featureloom.plans.defaults import SERVED_FEATURES, TRAINING_TIME
from featureloom.session import run_concurrently
from featureloom.sources.datasets import read_dataset, repartition_small_scan
from featureloom.sources.workspace import materialize, resolve_output_folder
from featureloom.transforms.binning import (
    EqualWidthBins,
    FeatureQuantileBins,
    QuantileBins,
)
from featureloom.transforms.encoding import LabelEncoder, TargetEncoder
from featureloom.transforms.fitted import Fitted
from featureloom.transforms.imputation import Imputer, LinearRegressionImputer
from featureloom.transforms.scaling import ColumnScale, FeatureScaler


def impute_feature_medians(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Impute missing values in the current feature vectors with each feature's exact median.

    The median is robust to outliers, which are common in spend features.
    """
    feature_log = read_dataset(spark, data_dir, "feature_store")
    vectors = materialize(get_feature_vectors(feature_log, SERVED_FEATURES))
    imputer = Imputer.fit(vectors, median=SERVED_FEATURES)
    return _save_transformer(imputer, spark, output, "feature_medians").apply(vectors)


def impute_amount_median(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Impute missing transaction amounts with the exact median and add a missing indicator.

    The indicator lets a model use missingness as a signal.
    """
    df = read_dataset(spark, data_dir, "customer_transactions").select(
        "transaction_id", "amount"
    )
    imputer = _save_transformer(
        Imputer.fit(df, median=["amount"]), spark, output, "amount_median"
    )
    imputed_columns = {"amount_filled": imputer.filled("amount")}
    return df.withColumns(imputed_columns | values.missing_indicators(["amount"]))


def impute_mean_mode(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Impute customer age with the mean, and gender and city with the mode.

    Each column gets a missing indicator. Empty strings are not treated as missing.
    """
    customers = read_dataset(spark, data_dir, "customers")
    customers = customers.withColumn("age", F.col("age").cast("double"))
    fitted_imputer = Imputer.fit(customers, mean=["age"], mode=["gender", "city"])
    imputer = _save_transformer(fitted_imputer, spark, output, "customer_fills")
    column_names = list(imputer.fills)
    columns = {f"{name}_filled": imputer.filled(name) for name in column_names}
    columns |= values.missing_indicators(column_names)
    return customers.withColumns(columns).select("customer_id", *columns)


def impute_amount_by_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Impute missing transaction amounts by linear regression on the basket's item count.

    The model is fitted on rows where both values are present. An amount stays null if the item
    count is also null.
    """
    item_count = F.array_size(payload.extract_basket_items("payload")).alias(
        "item_count"
    )
    df = _materialize_parsed_transactions(
        spark, data_dir, "transaction_id", item_count, "amount"
    )
    imputer = _save_transformer(
        LinearRegressionImputer.fit(df, "amount", "item_count"),
        spark,
        output,
        "amount_line",
    )
    imputed_flag = values.flag(F.isnull("amount") & imputer.filled().isNotNull())
    return df.withColumns({"amount_filled": imputer.filled(), "imputed": imputed_flag})


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add forward-filled and backward-filled values to each feature log row.

    The forward fill is safe for training. The backward fill leaks future values, so use it only
    for reporting.
    """
    return versions.fill_forward_and_backward(
        read_dataset(spark, data_dir, "feature_store")
    )


def standard_scale_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    training_time: datetime = TRAINING_TIME,
) -> DataFrame:
    """Standardize current feature values using statistics as of ``training_time``.

    Using current statistics would hide distribution shift from the model. Features unseen at
    training time get a null scaled value.
    """
    feature_log = read_dataset(spark, data_dir, "feature_store")
    scaler = FeatureScaler.fit(
        versions.get_non_null_latest_values(feature_log, training_time)
    )
    return _save_transformer(scaler, spark, output, "feature_scaling").apply(
        versions.get_non_null_latest_values(feature_log)
    )


def scale_sale_amounts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply min-max normalization and z-score standardization to sale amounts."""
    sales = read_dataset(spark, data_dir, "sales_data").select("sale_id", "sale_amount")
    scaler = _save_transformer(
        ColumnScale.fit(sales, "sale_amount"), spark, output, "sale_amount_scale"
    )
    return sales.withColumns(
        {"normalized_amount": scaler.min_max(), "standardized_amount": scaler.z_score()}
    )


def equal_width_age_bins(
    spark: SparkSession, data_dir: str, *, output: str | None = None, bins: int = 4
) -> DataFrame:
    """Assign customer ages to equal-width bins and fixed age groups.

    The bins span the observed age range, including implausible values; the groups do not depend
    on the data.
    """
    ages = read_dataset(spark, data_dir, "customers").select("customer_id", "age")
    binner = _save_transformer(
        EqualWidthBins.fit(ages, "age", bins), spark, output, "age_bins"
    )
    return ages.withColumns(
        {"age_bin": binner.bin(), "age_group": values.age_group("age")}
    )


def equal_frequency_bins(
    spark: SparkSession, data_dir: str, *, output: str | None = None, bins: int = 10
) -> DataFrame:
    """Bin transaction amounts using exact quantiles as bin edges.

    This handles skewed amounts better than equal-width binning. Tied amounts share a bin, so bins
    can be uneven or empty.
    """
    df = read_dataset(spark, data_dir, "customer_transactions").select(
        "transaction_id", "amount"
    )
    binner = _save_transformer(
        QuantileBins.fit(df, "amount", bins), spark, output, "amount_bins"
    )
    return df.withColumn("amount_bin", binner.bin())


def approx_equal_frequency_bins(
    spark: SparkSession, data_dir: str, *, output: str | None = None, bins: int = 10
) -> DataFrame:
    """Assign current feature values to approximately equal-frequency bins per feature.

    Bin edges come from quantile sketches, so all features are binned without a sort.
    """
    latest_df = materialize(
        versions.get_non_null_latest_values(
            read_dataset(spark, data_dir, "feature_store")
        )
    )
    binner = FeatureQuantileBins.fit(latest_df, bins)
    return _save_transformer(binner, spark, output, "feature_bins").apply(latest_df)


def label_encode_categories(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Label-encode each sale's category and product, assigning integer codes in sorted order.

    Spelling variants get separate codes. The saved encoders support decoding and reject unseen
    values.
    """
    sales = read_dataset(spark, data_dir, "sales_data")

    def fit_encoder(input_col: str, output_col: str) -> LabelEncoder:
        return _save_transformer(
            LabelEncoder.fit(sales, [input_col], output_col),
            spark,
            output,
            f"{output_col}s",
        )

    category_encoder, product_encoder = run_concurrently(
        spark,
        lambda: fit_encoder("category", "category_code"),
        lambda: fit_encoder("product_id", "product_code"),
    )
    encoded_df = product_encoder.apply(category_encoder.apply(sales))
    return encoded_df.select(
        "sale_id", "category", "category_code", "product_id", "product_code"
    )


def cross_country_category(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a feature cross of customer country and sale category, as a string and an integer code.

    The cross lets a model learn country-specific category effects.
    """
    countries = read_dataset(spark, data_dir, "customers").select(
        "customer_id", "country"
    )
    sales = look_up(
        read_dataset(spark, data_dir, "sales_data"), countries, ["customer_id"], "left"
    )
    cross_columns = ["country", "category"]
    crossed_df = sales.select(
        "sale_id", *cross_columns, values.feature_cross(*cross_columns).alias("crossed")
    )
    encoder = LabelEncoder.fit(crossed_df, cross_columns, "cross_code")
    return _save_transformer(encoder, spark, output, "cross_codes").apply(crossed_df)


def one_hot_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each transaction's channel, with one column per known channel.

    Unknown channels are encoded as all zeros, so the output schema does not depend on the data.
    """
    transactions = read_dataset(spark, data_dir, "customer_transactions")
    df = transactions.select("transaction_id", "customer_id", "channel")
    return df.withColumns(values.one_hot("channel", values.CHANNELS))


def target_encode_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Target-encode each transaction's channel and promo code with the mean amount per category.

    Each feature needs only one numeric column, even at high cardinality. A row's own amount is
    included in its mean; when predicting amounts, fit only on training rows to avoid target leakage.
    """
    promo = payload.promo_code("payload", payload.NO_PROMO).alias("promo_code")
    df = _materialize_parsed_transactions(
        spark, data_dir, "transaction_id", "channel", promo, "amount"
    )

    def fit_encoder(input_col: str) -> TargetEncoder:
        return _save_transformer(
            TargetEncoder.fit(df, input_col, "amount"),
            spark,
            output,
            f"{input_col}_means",
        )

    channel_encoder, promo_encoder = run_concurrently(
        spark, lambda: fit_encoder("channel"), lambda: fit_encoder("promo_code")
    )
    return promo_encoder.apply(
        channel_encoder.apply(df, "channel_encoded"), "promo_encoded"
    ).drop("amount")


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the three current 30-day features with their squares and pairwise products.

    These terms let a linear model capture nonlinear effects and interactions.
    """
    column_names = ["x1", "x2", "x3"]
    vectors = get_feature_vectors(
        read_dataset(spark, data_dir, "feature_store"), ACTIVITY_FEATURES
    )
    return vectors.toDF("entity_id", *column_names).withColumns(
        values.polynomial_terms(column_names)
    )


def _save_transformer[T: Fitted](
    fitted: T, spark: SparkSession, output: str | None, name: str
) -> T:
    return fitted.save(resolve_output_folder(spark, output) / name)


def _materialize_parsed_transactions(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Materialize the selected columns so payloads are parsed only once across fit and apply."""
    transactions = repartition_small_scan(
        read_dataset(spark, data_dir, "customer_transactions")
    )
    return materialize(with_payload(transactions).select(*columns))
