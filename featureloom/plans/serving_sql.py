"""SQL equivalents of the jobs in ``plans.serving``."""

from featureloom.plans.defaults import CHURN_FEATURES, SERVED_FEATURES
from featureloom.plans.shared_sql import (
    ACTIVITY_COLUMNS,
    LATEST_FIRST_ORDER,
    non_null_latest_values_sql,
    latest_values_sql,
    latest_versions_sql,
    vectors,
)


def _latest_snapshots_sql(condition: str) -> str:
    return f"""(
        SELECT * FROM customer_features WHERE {condition}
        QUALIFY row_number() OVER (
            PARTITION BY customer_id
            ORDER BY feature_timestamp DESC NULLS LAST, feature_version DESC NULLS LAST,
                     total_purchases DESC NULLS LAST, total_spent DESC NULLS LAST,
                     avg_purchase_amount DESC NULLS LAST, days_since_last_purchase DESC NULLS LAST
        ) = 1
    )"""


def _labels_with_features_sql(visible: str, fresh: str) -> str:
    columns = (
        f"max(feature_value) FILTER (feature_name = '{n}') AS {n}"
        for n in CHURN_FEATURES
    )
    return f"""
        WITH in_force AS (
            SELECT * FROM label_events JOIN feature_store USING (entity_id) WHERE {visible}
            QUALIFY row_number() OVER (
                PARTITION BY label_id, feature_name ORDER BY {LATEST_FIRST_ORDER}
            ) = 1
        ), features AS (
            SELECT label_id, {", ".join(columns)}
            FROM in_force LEFT JOIN feature_definitions USING (feature_name)
            WHERE {fresh} GROUP BY label_id
        )
        SELECT * FROM label_events LEFT JOIN features USING (label_id)
    """


LATEST_VERSIONS = f"""
    SELECT entity_id, feature_name, feature_value, feature_ts FROM {latest_versions_sql()}
"""

CURRENT_VECTORS = (
    f"SELECT * FROM {vectors(SERVED_FEATURES, non_null_latest_values_sql())}"
)

PAST_VECTORS = f"SELECT * FROM {vectors(SERVED_FEATURES, non_null_latest_values_sql('2025-10-15'))}"

PREMIUM_TRAINING_SET = f"""
    SELECT *
    FROM {vectors(["total_spent", "tx_count_30d", "avg_tx_amount_30d"], non_null_latest_values_sql(), True)}
    WHERE entity_id IN (SELECT customer_id FROM customers WHERE customer_segment = 'Premium')
"""

REQUESTED_ENTITY_FEATURES = f"""
    SELECT entity_id,
           row_number() OVER (PARTITION BY entity_id ORDER BY feature_name NULLS LAST)::INT
               AS feature_no,
           feature_name, feature_value, feature_ts
    FROM {latest_versions_sql("entity_id IN (SELECT customer_id FROM transaction_batches)")}
"""

BATCH_AND_LIVE_VECTORS = f"""
    WITH live_times AS (
        SELECT customer_id, max(received_at) AS live_time FROM transaction_batches GROUP BY 1
    ), activity AS (
        SELECT customer_id AS entity_id, live_time, {ACTIVITY_COLUMNS}
        FROM (FROM customer_transactions UNION ALL BY NAME FROM transaction_batches)
        JOIN live_times USING (customer_id)
        WHERE transaction_ts BETWEEN live_time - INTERVAL 30 DAY AND live_time
        GROUP BY customer_id, live_time
    ), live AS (
        UNPIVOT (SELECT entity_id, live_time, CAST(COLUMNS('_30d$') AS DOUBLE) FROM activity)
        ON COLUMNS('_30d$') INTO NAME feature_name VALUE live_value
    ), winners AS (
        SELECT entity_id, feature_name,
               live_time IS NOT NULL AND NOT coalesce(feature_ts > live_time, false) AS is_live,
               if(is_live, live_value, stored.feature_value) AS feature_value
        FROM {latest_values_sql()} AS stored FULL JOIN live USING (entity_id, feature_name)
    ), known AS (
        SELECT * FROM winners WHERE feature_value IS NOT NULL
    )
    SELECT * FROM {vectors([*CHURN_FEATURES[:3], "total_spent"], "known")}
    JOIN (SELECT entity_id, count(*) FILTER (is_live)::INT AS live_features FROM winners GROUP BY 1)
    USING (entity_id)
"""

LABELS_WITH_FEATURES = _labels_with_features_sql(
    visible="feature_ts <= label_ts", fresh="true"
)

LABELS_WITH_SERVED_FEATURES = _labels_with_features_sql(
    visible="feature_ts <= label_ts AND created_at <= label_ts",
    fresh="ttl_hours IS NULL OR feature_ts + to_hours(ttl_hours) >= label_ts",
)

LATEST_SNAPSHOTS = f"SELECT * FROM {_latest_snapshots_sql('true')}"

PAST_SNAPSHOTS = f"""
    SELECT customer_id, total_purchases, total_spent, feature_timestamp
    FROM {_latest_snapshots_sql("feature_timestamp <= TIMESTAMP '2024-05-01'")}
    WHERE customer_id IS NOT NULL
"""

BUYER_ROWS = f"""
    SELECT customer_id, age, total_purchases, total_spent, days_since_last_purchase
    FROM {_latest_snapshots_sql("customer_id IS NOT NULL")} LEFT JOIN customers USING (customer_id)
    WHERE total_purchases > 0
"""
