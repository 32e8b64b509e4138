"""Parse raw transactions and profiles into typed columns, and deduplicate by id."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions import payload
from featureloom.functions.times import day_of_week, timestamp_lit, truncate_to_day
from featureloom.functions.values import (
    HIGH_VALUE_AMOUNT,
    fill_constant,
    threshold_flag,
)
from featureloom.operators.keyed import (
    aggregate_structs,
    get_max_row_per_key,
    newest_first,
)
from featureloom.operators.lookup import prefilter_by_keys
from featureloom.schemas import DELIVERIES
from featureloom.sources.workspace import materialize

# Upsert precedence: among rows with the same transaction id, keep the greatest by these columns.
_UPSERT_ORDER = (
    "received_at",
    "transaction_ts",
    "amount",
    "customer_id",
    "channel",
    "metadata",
)

# For a new id, keep the first row in ascending order of these columns, nulls last.
_FIRST_SEEN_ORDER = (
    "received_at",
    "transaction_ts",
    "amount",
    "customer_id",
    "channel",
    "metadata",
)


def with_payload(transactions: DataFrame) -> DataFrame:
    """Parse ``metadata`` into a ``payload`` column, unless that column already exists."""
    if "payload" in transactions.columns:
        return transactions
    return transactions.withColumn("payload", payload.parse_payload("metadata"))


def clean(transactions: DataFrame, threshold: float = HIGH_VALUE_AMOUNT) -> DataFrame:
    """Drop undated rows; add promo code, date, weekday, filled amount and high-value flag."""
    derived_cols = {
        "promo_code": payload.promo_code("payload", payload.NO_PROMO),
        "tx_date": truncate_to_day("transaction_ts"),
        "day_of_week": day_of_week("transaction_ts"),
        "amount_filled": fill_constant("amount"),
        "high_value_flag": threshold_flag("amount", threshold),
    }
    dated = transactions.filter(F.col("transaction_ts").isNotNull())
    return with_payload(dated).withColumns(derived_cols).drop("payload")


def one_per_id(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, keeping the latest delivered row unchanged."""
    return get_max_row_per_key(deliveries, ["transaction_id"], _UPSERT_ORDER).select(
        *DELIVERIES.names
    )


def get_rows_to_upsert(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest row per delivered id, unless already stored, with an ``is_new`` flag."""
    existing = prefilter_by_keys(stored, deliveries, "transaction_id").withColumn(
        "held", F.lit(True)
    )
    combined = existing.unionByName(deliveries.withColumn("held", F.lit(False)))
    latest_row = F.max(F.struct(*_UPSERT_ORDER, "held"))
    is_new = ~F.max("held")
    latest_per_id = aggregate_structs(
        combined, ["transaction_id"], latest_row.alias("row"), is_new.alias("is_new")
    )
    upserts = latest_per_id.filter("NOT row.held").select(
        "transaction_id", "row.*", "is_new"
    )
    return upserts.select(*DELIVERIES.names, "is_new")


def get_new_transactions(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first delivered row of each transaction id that is not stored yet.

    Stored ids are prefiltered to approximately the delivered ids during the scan, so the shuffle
    scales with the delivery size rather than the full history.
    """
    arrival_window = Window.partitionBy("transaction_id").orderBy(
        *map(F.asc_nulls_last, _FIRST_SEEN_ORDER)
    )
    first_deliveries = materialize(
        deliveries.filter(F.isnotnull("transaction_id"))
        .withColumn("arrival_no", F.row_number().over(arrival_window))
        .filter(F.col("arrival_no") == 1)
        .drop("arrival_no")
    )
    existing_ids = prefilter_by_keys(
        stored.select("transaction_id"), first_deliveries, "transaction_id"
    ).distinct()
    return first_deliveries.join(existing_ids, "transaction_id", "left_anti")


def extract_recent(
    transactions: DataFrame, as_of: datetime, period: timedelta
) -> DataFrame:
    """Return transactions since ``as_of - period``, with promo code and basket, newest first."""
    recent = transactions.filter(
        F.col("transaction_ts") >= timestamp_lit(as_of - period)
    )
    # Sorting first keeps the sort's sampling pass from parsing every payload a second time.
    ordered = with_payload(newest_first(recent, "transaction_ts"))
    with_item_count = ordered.withColumn(
        "item_count", F.array_size(payload.extract_basket_items("payload"))
    )
    # Read from the raw JSON, since serializing a variant would sort keys and normalize numbers.
    items_json = F.when(
        F.isnotnull("item_count"), F.get_json_object("metadata", "$.items")
    )
    return with_item_count.select(
        "transaction_id",
        "customer_id",
        "transaction_ts",
        "amount",
        "channel",
        payload.promo_code("payload").alias("promo_code"),
        items_json.alias("items_json"),
        "item_count",
    )


def explode_basket_items(transactions: DataFrame) -> DataFrame:
    """Return one row per basket item. A transaction without items gets one with null item columns."""
    items = with_payload(transactions).select(
        "transaction_id",
        "customer_id",
        F.posexplode_outer(payload.extract_basket_items("payload")).alias(
            "position", "item"
        ),
    )
    return items.select(
        "transaction_id",
        "customer_id",
        (F.col("position") + 1).alias("line_no"),
        payload.extract_text("item", "$.sku").alias("sku"),
        payload.extract_int("item", "$.qty").alias("qty"),
    )


def get_first_with_promo_codes(transactions: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` transactions by id, with their promo code.

    The promo code breaks ties. An initial id-only pass finds the cutoff id, so that only the
    payloads up to that id are read and parsed.
    """
    ids = (
        transactions.select("transaction_id")
        .dropna()
        .orderBy("transaction_id")
        .take(count)
    )
    if ids and len(ids) == count:
        transactions = transactions.filter(
            F.col("transaction_id") <= ids[-1].transaction_id
        )
    projected = with_payload(transactions).select(
        "transaction_id",
        "customer_id",
        "amount",
        payload.promo_code("payload").alias("promo_code"),
    )
    return projected.orderBy(*map(F.asc_nulls_last, projected.columns)).limit(count)


def parse_profile_fields(profiles: DataFrame) -> DataFrame:
    """Extract typed name, age and city columns from each saved customer profile."""
    return profiles.withColumn("payload", payload.parse_payload("profile")).select(
        "customer_id",
        "created_at",
        payload.extract_text("payload", "$.name").alias("name"),
        payload.extract_int("payload", "$.age").alias("age"),
        payload.extract_text("payload", "$.city").alias("city"),
    )
