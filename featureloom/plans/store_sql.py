"""Reference SQL for the expected output of the jobs in ``plans.store``."""

from featureloom.plans.shared_sql import (
    ACTIVITY_COLUMNS,
    FEATURE_ID,
    NOW,
    latest_values_sql,
    latest_versions_sql,
    activity_values_sql,
)


def _log_columns_sql(source: str, timestamp_expr: str = NOW) -> str:
    return f"""
        {FEATURE_ID} AS feature_id, entity_id, feature_name, feature_value,
        {timestamp_expr} AS created_at, {timestamp_expr} AS feature_ts, '{source}' AS source
    """


def _refreshed_means_sql(transactions_table: str) -> str:
    return f"""
        SELECT {_log_columns_sql("sql_agg_30d")}
        FROM {activity_values_sql(transactions_table)} AS candidate
        WHERE feature_name = 'avg_tx_amount_30d' AND NOT EXISTS (
            SELECT 1 FROM feature_store AS stored
            WHERE stored.entity_id = candidate.entity_id
              AND stored.feature_name = candidate.feature_name
              AND stored.feature_ts >= TIMESTAMP '2025-10-31 23:00:00'
        )
    """


FIRST_FEATURE_VERSIONS = (
    f"SELECT {_log_columns_sql('sql_agg_30d')} FROM {activity_values_sql()}"
)

_INITIAL_LOAD_TIME = "TIMESTAMP '2025-10-28'"

VERSIONS_AFTER_RELOAD = f"""
    WITH all_transactions AS (FROM customer_transactions UNION ALL BY NAME FROM transaction_batches)
    SELECT {_log_columns_sql("sql_agg_30d", _INITIAL_LOAD_TIME)} FROM {activity_values_sql(clock=_INITIAL_LOAD_TIME)}
    UNION ALL SELECT {_log_columns_sql("sql_agg_30d")} FROM {activity_values_sql("all_transactions")}
"""

STORE_AUDITS = f"""
    WITH objects(object_name, kind, row_count) AS (
        SELECT 'customer_transactions', 'table', count(*) FROM customer_transactions
        UNION ALL SELECT 'tx_cleaned', 'table', count(transaction_ts) FROM customer_transactions
        UNION ALL SELECT 'feature_store', 'table', count(*) FROM {activity_values_sql()}
        UNION ALL SELECT 'latest_features', 'view', count(*) FROM {activity_values_sql()}
        UNION ALL SELECT 'customer_agg_30d', 'view', count(*) FROM (
            SELECT DISTINCT customer_id FROM customer_transactions
            WHERE transaction_ts >= TIMESTAMP '2025-10-02'
        )
    )
    SELECT 'ready' AS store, object_name, kind, true AS present, row_count FROM objects
    UNION ALL SELECT 'absent', object_name, kind, false, NULL FROM objects
"""

LATEST_FEATURES_AFTER_INGESTION = f"""
    WITH all_transactions AS (
        FROM customer_transactions UNION ALL BY NAME FROM transaction_batches
    ),
    grown_log AS (FROM feature_store UNION ALL BY NAME {_refreshed_means_sql("all_transactions")})
    SELECT entity_id, feature_name, feature_value, feature_ts
    FROM {latest_versions_sql(log="grown_log")}
"""

REFRESHED_MEANS = _refreshed_means_sql("customer_transactions")

CHANGED_FEATURES = f"""
    SELECT entity_id, feature_name, candidate.feature_value, stored.feature_value AS previous_value,
           if(stored.entity_id IS NULL, 'new', 'changed') AS change_kind
    FROM {activity_values_sql()} AS candidate
    LEFT JOIN {latest_values_sql()} AS stored USING (entity_id, feature_name)
    WHERE stored.feature_value IS NULL OR abs(candidate.feature_value - stored.feature_value) > 1e-6
"""

INACTIVE_RESET_VERSIONS = f"""
    SELECT {_log_columns_sql("lapse")} FROM (
        SELECT entity_id, feature_name, stored.feature_value AS stored_value,
               if(feature_name = 'avg_tx_amount_30d', NULL, 0)::DOUBLE AS feature_value
        FROM {latest_values_sql()} AS stored ANTI JOIN {activity_values_sql()} USING (entity_id)
        WHERE feature_name IN ('avg_tx_amount_30d', 'tx_count_30d', 'high_value_tx_count_30d')
    )
    WHERE stored_value IS DISTINCT FROM feature_value
"""

ROLLBACK_VERSIONS = f"""
    SELECT {_log_columns_sql("rollback")}
    FROM (SELECT entity_id, feature_name FROM {latest_values_sql()})
    LEFT JOIN {latest_values_sql("2025-10-15")} USING (entity_id, feature_name)
"""

NIGHTLY_FEATURES = f"""
    SELECT customer_id AS entity_id, night AS feature_ts, {ACTIVITY_COLUMNS}
    FROM generate_series(
        TIMESTAMP '2025-08-01 02:00:00', TIMESTAMP '2025-10-31 02:00:00', INTERVAL 1 DAY
    ) AS nights(night)
    JOIN customer_transactions ON transaction_ts BETWEEN night - INTERVAL 30 DAY AND night
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, night
"""

FEATURE_VALIDATION_COUNTS = """
    WITH checked AS (
        SELECT entity_id, feature_name, feature_ts, CASE
            WHEN entity_id IS NULL OR feature_name IS NULL OR feature_ts IS NULL THEN 'missing_key'
            WHEN definition.feature_name IS NULL THEN 'unregistered'
            WHEN feature_value IS NULL AND NOT allow_null THEN 'null_value'
            WHEN feature_value < min_value OR feature_value > max_value THEN 'out_of_range'
        END AS failure
        FROM feature_store LEFT JOIN feature_definitions AS definition USING (feature_name)
    ), numbered AS (
        SELECT *, row_number() OVER (PARTITION BY entity_id, feature_name, feature_ts, failure) AS n
        FROM checked
    )
    SELECT feature_name, coalesce(failure, if(n = 1, 'accepted', 'repeated_key')) AS verdict,
           count(*) AS row_count
    FROM numbered GROUP BY ALL
"""

SNAPSHOT_VERSIONS = f"""
    SELECT customer_id || '_' || feature_name AS feature_id, customer_id AS entity_id, feature_name,
           feature_value, {NOW} AS created_at, feature_timestamp AS feature_ts, 'snapshot' AS source
    FROM (
        SELECT customer_id, feature_timestamp,
               unnest(['total_purchases', 'total_spent', 'avg_purchase_amount',
                       'days_since_last_purchase']) AS feature_name,
               unnest([total_purchases::DOUBLE, total_spent::DOUBLE, avg_purchase_amount::DOUBLE,
                       days_since_last_purchase::DOUBLE]) AS feature_value
        FROM customer_features WHERE customer_id IS NOT NULL
    )
"""

NEXT_SNAPSHOT = f"""
    WITH totals AS (
        SELECT customer_id, count(*) AS sales, count(sale_amount) AS amounts,
               sum(sale_amount::VARCHAR::DECIMAL(18, 2) * 100)::HUGEINT AS cents,
               max(sale_date) AS last_date
        FROM sales_data GROUP BY customer_id
    )
    SELECT customer_id, {NOW} AS feature_timestamp, coalesce(sales, 0)::INT AS total_purchases,
           (coalesce(cents, 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS total_spent,
           ((sign(cents) * ((2 * abs(cents) + amounts) // nullif(2 * amounts, 0)))::BIGINT * 0.01)
               ::DECIMAL(18, 2) AS avg_purchase_amount,
           (DATE '2025-11-01' - last_date)::INT AS days_since_last_purchase,
           (SELECT coalesce(max(feature_version) + 1, 1) FROM customer_features) AS feature_version
    FROM customers LEFT JOIN totals USING (customer_id)
"""
