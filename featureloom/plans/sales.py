"""Jobs that derive purchase features from the sales data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from featureloom.operators import purchases
from featureloom.operators.snapshots import SNAPSHOT_FEATURES
from featureloom.plans.defaults import DEFAULT_AS_OF, SALES_SINCE
from featureloom.sources.datasets import read_dataset
from featureloom.sources.tables import Table
from featureloom.sources.workspace import resolve_output_folder


def filter_large_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = SALES_SINCE,
    above: float = 100.0
) -> DataFrame:
    """Return sales made on or after ``since`` with an amount greater than ``above``."""
    return purchases.large_sales(_read_sales(spark, data_dir), since, above)


def enrich_sales(
    spark: SparkSession, data_dir: str, *, since: date = SALES_SINCE
) -> DataFrame:
    """Enrich sales since a date with customer segment and product name, sorted latest first.

    Sales with no matching customer or product are dropped.
    """
    customers = read_dataset(spark, data_dir, "customers")
    products = read_dataset(spark, data_dir, "products")
    return purchases.enrich(_read_sales(spark, data_dir), customers, products, since)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count, sum, mean, min and max of sales, sorted by date descending.

    Sales with a null date get their own row, so the counts reconcile with the input.
    """
    return purchases.compute_daily_totals(_read_sales(spark, data_dir))


def customer_purchase_aggregates(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each buyer's purchase count, total and mean spend, and days since last purchase."""
    return purchases.summarize_purchases(
        _read_sales(spark, data_dir), as_of, SNAPSHOT_FEATURES
    )


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's purchase count, spend and buyer flag for the four main categories.

    Uses an exact match on the category recorded on the sale. Customers who only bought from other
    categories get zeros.
    """
    return purchases.summarize_categories(_read_sales(spark, data_dir))


def spend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale amount statistics, including exact medians, per customer and per category.

    Medians show typical spend when outliers skew the mean. ``group_kind`` distinguishes customer
    rows from category rows.
    """
    groupings = {"customer": "customer_id", "category": "category"}
    return purchases.profile_spend(_read_sales(spark, data_dir), groupings)


def rolling_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling mean over 7 sales, and rolling sum and count over 30.

    The windows are row-based despite the "7day" and "30day" column names. For time-based windows,
    see ``rolling_time_features``.
    """
    return purchases.compute_rolling_purchases(_read_sales(spark, data_dir))


def cumulative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's cumulative spend at each sale.

    Refunds reduce the total. Sales on the same day are ordered by sale ID.
    """
    return purchases.compute_cumulative_spend(_read_sales(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the customer's previous sale date and the days elapsed since.

    Growing gaps are an early sign of churn. Both values are null for a customer's first sale.
    """
    return purchases.compute_purchase_gaps(_read_sales(spark, data_dir))


def customer_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise mean embedding of each customer's purchased products.

    The mean represents customer preferences in the product embedding space. Returns one row per
    customer and dimension.
    """
    products = read_dataset(spark, data_dir, "products")
    return purchases.compute_mean_embeddings(_read_sales(spark, data_dir), products)


def rebuild_lifetime_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite and return the table of each buyer's purchase count, spend and lifetime in days."""
    feature_names = ["total_purchases", "total_spent", "customer_lifetime_days"]
    features = purchases.summarize_purchases(
        _read_sales(spark, data_dir), DEFAULT_AS_OF, feature_names
    )
    renamed = features.withColumnRenamed("total_purchases", "purchase_count")
    return _overwrite_table(renamed, output, "customer_lifetime_features")


def build_customer_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Overwrite and return the table of all 30 features for each customer in ``customers``.

    Joins demographics with purchase, time, category and rolling features, for models that do not
    need feature history. Counts and sums are 0 for customers without sales.
    """
    customers = read_dataset(spark, data_dir, "customers")
    features = purchases.build_customer_features(
        customers, _read_sales(spark, data_dir), as_of
    )
    return _overwrite_table(features, output, "customer_feature_table")


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "sales_data")


def _overwrite_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    table = Table(resolve_output_folder(df.sparkSession, output) / name, df.schema)
    table.replace(df)
    return table.read()
