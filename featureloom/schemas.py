"""Declared schemas of the input datasets and of the tables that the library writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
VARIANT = VariantType()


def schema_of(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema of nullable fields, appended to those of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([*(base or []), *new_fields])


TRANSACTIONS = schema_of(
    transaction_id=STRING,
    customer_id=STRING,
    transaction_ts=TIME,
    amount=DOUBLE,
    channel=STRING,
    metadata=STRING,
)

DELIVERIES = schema_of(TRANSACTIONS, received_at=TIME)

# `metadata` keeps the raw text, even if malformed; `payload` is its parsed form.
STORED_TRANSACTIONS = schema_of(DELIVERIES, payload=VARIANT)

CLEANED_TRANSACTIONS = schema_of(
    TRANSACTIONS,
    promo_code=STRING,
    tx_date=DATE,
    day_of_week=INT,
    amount_filled=DOUBLE,
    high_value_flag=INT,
)

EXPORT_RECORDS = schema_of(
    record_id=LONG, file_name=STRING, file_format=STRING, body=STRING
)

FEATURE_LOG = schema_of(
    feature_id=STRING,
    entity_id=STRING,
    feature_name=STRING,
    feature_value=DOUBLE,
    created_at=TIME,
    feature_ts=TIME,
    source=STRING,
)

FEATURE_DEFINITIONS = schema_of(
    feature_name=STRING,
    value_type=STRING,
    description=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    allow_null=BOOLEAN,
    ttl_hours=INT,
)

CUSTOMERS = schema_of(
    customer_id=STRING,
    customer_segment=STRING,
    age=INT,
    gender=STRING,
    city=STRING,
    country=STRING,
)

CUSTOMER_PROFILES = schema_of(customer_id=STRING, profile=STRING, created_at=TIME)

PRODUCTS = schema_of(
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    embedding=ArrayType(FloatType()),
)

SALES = schema_of(
    sale_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    sale_date=DATE,
    sale_amount=DOUBLE,
    category=STRING,
)

SNAPSHOTS = schema_of(
    customer_id=STRING,
    feature_timestamp=TIME,
    total_purchases=INT,
    total_spent=MONEY,
    avg_purchase_amount=MONEY,
    days_since_last_purchase=INT,
    feature_version=INT,
)

LABELS = schema_of(label_id=LONG, entity_id=STRING, label_ts=TIME, churned=INT)

PREDICTION_LOG = schema_of(
    prediction_id=LONG,
    model_name=STRING,
    entity_id=STRING,
    split=STRING,
    actual_value=DOUBLE,
    predicted_value=DOUBLE,
    actual_class=STRING,
    predicted_class=STRING,
)

DATASETS = {
    "customer_transactions": TRANSACTIONS,
    "transaction_batches": DELIVERIES,
    "transaction_files": EXPORT_RECORDS,
    "feature_store": FEATURE_LOG,
    "feature_definitions": FEATURE_DEFINITIONS,
    "customers": CUSTOMERS,
    "customer_data": CUSTOMER_PROFILES,
    "products": PRODUCTS,
    "sales_data": SALES,
    "customer_features": SNAPSHOTS,
    "label_events": LABELS,
    "prediction_log": PREDICTION_LOG,
}
