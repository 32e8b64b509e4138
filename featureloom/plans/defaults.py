"""Default timestamps and feature lists for the jobs."""

from datetime import date, datetime

from featureloom.operators.activity import ACTIVITY_FEATURES, HIGH_VALUE_COUNT, TX_COUNT

DEFAULT_AS_OF = datetime(2025, 11, 1)
INITIAL_LOAD_TIME = datetime(2025, 10, 28)
TRAINING_TIME = datetime(2025, 10, 15)
BASELINE_TIME = datetime(2025, 10, 1)
SNAPSHOT_TIME = datetime(2024, 5, 1)
BACKFILL_START = datetime(2025, 8, 1, 2)
BACKFILL_END = datetime(2025, 10, 31, 2)
SALES_SINCE = date(2024, 1, 1)

PURCHASE_FEATURES = (
    "total_purchases",
    "total_spent",
    "avg_purchase_amount",
    "days_since_last_purchase",
    "customer_lifetime_days",
)
SERVED_FEATURES = tuple(sorted([*ACTIVITY_FEATURES, *PURCHASE_FEATURES]))
COUNT_FEATURES = (HIGH_VALUE_COUNT, TX_COUNT)
CHURN_FEATURES = (*ACTIVITY_FEATURES, "total_purchases", "days_since_last_purchase")
