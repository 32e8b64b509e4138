"""Jobs that load, validate, clean and aggregate transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions import payload
from featureloom.functions.times import calendar_columns, weekend_columns
from featureloom.operators import activity, cleaning, validation
from featureloom.plans.defaults import DEFAULT_AS_OF
from featureloom.schemas import TRANSACTIONS
from featureloom.sources.catalog import parquet_relation
from featureloom.sources.datasets import (
    check_schema,
    dataset_path,
    read_dataset,
    repartition_small_scan,
)
from featureloom.sources.exports import read_export_folder
from featureloom.sources.workspace import resolve_output_folder
from featureloom.store.feature_store import ACTIVITY_VIEW, cleaned_table
from featureloom.store.loading import ExportLoader, TransactionLedger
from featureloom.store.views import recent_activity_view


def load_json_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load exported JSON records, or the files in ``folder``, and quarantine malformed records.

    The result includes each record's load status. A malformed line never fails the load, and
    previously loaded records are not written again.
    """
    return _load_exports(spark, data_dir, "json", output, folder)


def load_xml_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load exported XML records, or the files in ``folder``, and quarantine malformed records.

    This works like the JSON load, except that text is trimmed and empty elements are read as null.
    """
    return _load_exports(spark, data_dir, "xml", output, folder)


def upsert_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert transaction batches by ID, deduplicating rows and applying corrections.

    Return the merged table, which holds the most recently received row for each ID in full. Rows
    with a null ID are quarantined.
    """
    ledger = TransactionLedger(resolve_output_folder(spark, output) / "ledger")
    ledger.start_from(_read_transactions(spark, data_dir))
    ledger.merge(read_dataset(spark, data_dir, "transaction_batches"))
    return ledger.read()


def validate_transactions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Validate the raw transaction schema and count violations of each data quality rule.

    No rows are dropped or modified. A scheduler can use the violation rates to decide whether to
    compute features from this data.
    """
    raw_df = spark.read.parquet(dataset_path(data_dir, "customer_transactions"))
    transactions = repartition_small_scan(check_schema(raw_df, TRANSACTIONS))
    rules = validation.transaction_rules(as_of)
    return validation.count_violations(transactions, rules, unique="transaction_id")


def clean_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite ``tx_cleaned`` with the transactions that have a timestamp, adding derived columns.

    Duplicates are retained. A missing or malformed promo code becomes ``NO_PROMO``, and null
    amounts are filled with 0 in a separate column.
    """
    table = cleaned_table(resolve_output_folder(spark, output))
    table.replace(
        cleaning.clean(repartition_small_scan(_read_transactions(spark, data_dir)))
    )
    return table.read()


def extract_recent_transactions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last 30 days of transactions with promo code and basket, newest first.

    Use this to inspect or export the source data for the current features. The basket remains a
    JSON string.
    """
    return cleaning.extract_recent(
        _read_transactions(spark, data_dir), as_of, activity.WINDOW
    )


def transaction_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each transaction's nested basket into typed line items.

    Transactions without a parseable basket keep one row, so they are still included in counts.
    """
    return cleaning.explode_basket_items(
        repartition_small_scan(_read_transactions(spark, data_dir))
    )


def preview_promos(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the first ``count`` transactions by ID with the promo code from their payload.

    Use this to spot-check payload parsing.
    """
    return cleaning.get_first_with_promo_codes(
        _read_transactions(spark, data_dir), count
    )


def customer_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer JSON profiles into typed name, age and city columns.

    Return one row per stored profile. A malformed profile yields nulls rather than a partially
    parsed result.
    """
    return cleaning.parse_profile_fields(
        repartition_small_scan(read_dataset(spark, data_dir, "customer_data"))
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive year, quarter, month, day, hour, weekday and weekend features for each transaction.

    These capture seasonality and weekly patterns. Rows with a null timestamp are retained.
    """
    df = _read_transactions(spark, data_dir).select(
        "transaction_id", "customer_id", "transaction_ts"
    )
    return df.withColumns(
        calendar_columns("transaction_ts") | weekend_columns("transaction_ts")
    )


def customer_agg_30d(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Register and return the ``customer_agg_30d`` view of 30-day features per active customer.

    The view holds the values a refresh would write, plus total spend. Transactions with a null
    customer ID are grouped into one row. The view also picks up files that arrive later.
    """
    relation = parquet_relation(dataset_path(data_dir, "customer_transactions"))
    query = recent_activity_view(relation, as_of, by_month=False)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {ACTIVITY_VIEW} AS {query}")
    return spark.table(ACTIVITY_VIEW)


def rolling_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's rolling 7-day mean and 30-day sum and count at each transaction.

    The windows are time-based and end at the transaction's timestamp, so no future data leaks
    into a row.
    """
    return activity.compute_rolling_activity(_read_transactions(spark, data_dir))


def features_at_label_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time 30-day features for each label from raw transactions.

    Use this when the feature log has no history for the label period. Labels without recent
    transactions get zero counts.
    """
    labels = read_dataset(spark, data_dir, "label_events")
    return activity.compute_activity_at_labels(
        labels, _read_transactions(spark, data_dir)
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "customer_transactions")


def _load_exports(
    spark: SparkSession,
    data_dir: str,
    file_format: str,
    output: str | None,
    folder: str | None,
) -> DataFrame:
    """Load the exported records and return each with its load status."""
    if folder:
        records = read_export_folder(spark, folder, file_format)
    else:
        records = repartition_small_scan(
            read_dataset(spark, data_dir, "transaction_files")
        )
    parsed_df = ExportLoader(resolve_output_folder(spark, output) / "exports").load(
        records, file_format
    )
    is_loaded = F.isnull("reason")
    promo = payload.extract_text("payload", "$.promo")
    if file_format == "json":
        promo = payload.preserve_number_format(promo, "body", "$.metadata.promo")
    return cleaning.with_payload(parsed_df).select(
        "record_id",
        F.when(is_loaded, "loaded").otherwise("rejected").alias("status"),
        *(name for name in TRANSACTIONS.names if name != "metadata"),
        promo.alias("promo"),
        F.when(
            is_loaded,
            F.zeroifnull(F.array_size(payload.extract_basket_items("payload"))),
        ).alias("item_count"),
    )
