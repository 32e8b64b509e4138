"""Reference SQL for the expected output of ``plans.streams`` jobs once all input is processed."""

from featureloom.plans.shared_sql import (
    ACTIVITY_COLUMNS,
    non_null_latest_values_sql,
    latest_values_sql,
)

_DAILY_WINDOW_COLUMNS = f"""
    customer_id, transaction_ts::DATE::TIMESTAMP AS window_start,
    window_start + INTERVAL 1 DAY AS window_end, {ACTIVITY_COLUMNS.replace("_30d", "")}
"""

LAST_REFRESHES = f"""
    WITH accepted AS (
        SELECT * FROM transaction_batches ANTI JOIN customer_transactions USING (transaction_id)
        WHERE transaction_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY received_at, transaction_ts NULLS LAST, amount NULLS LAST,
                     customer_id NULLS LAST
        ) = 1
    ), refreshes AS (
        SELECT customer_id AS entity_id, feature_ts, {ACTIVITY_COLUMNS}
        FROM (SELECT DISTINCT customer_id, received_at AS feature_ts FROM accepted)
        JOIN (FROM customer_transactions UNION ALL BY NAME FROM accepted) USING (customer_id)
        WHERE coalesce(received_at <= feature_ts, true)
          AND transaction_ts >= feature_ts - INTERVAL 30 DAY
        GROUP BY customer_id, feature_ts
    )
    SELECT entity_id, feature_ts, CAST(COLUMNS('_30d$') AS DOUBLE) FROM refreshes
    QUALIFY feature_ts = max(feature_ts) OVER (PARTITION BY entity_id)
"""

DAILY_WINDOWS = f"""
    SELECT {_DAILY_WINDOW_COLUMNS} FROM transaction_batches
    WHERE customer_id IS NOT NULL AND transaction_ts >= received_at - INTERVAL 48 HOUR
    GROUP BY customer_id, window_start
"""

SLIDING_WINDOWS = f"""
    SELECT customer_id, window_start, window_start + INTERVAL 30 DAY AS window_end,
           {ACTIVITY_COLUMNS}
    FROM (
        SELECT customer_id, amount,
               (transaction_ts::DATE - unnest(range(30))::INT)::TIMESTAMP AS window_start
        FROM customer_transactions WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL
    )
    GROUP BY customer_id, window_start
"""

CLOSED_DAILY_WINDOWS = f"""
    WITH credible AS (
        SELECT *, max(transaction_ts) OVER () - INTERVAL 48 HOUR AS watermark
        FROM transaction_batches
        WHERE customer_id IS NOT NULL AND transaction_ts <= received_at + INTERVAL 1 HOUR
    )
    SELECT {_DAILY_WINDOW_COLUMNS} FROM credible
    WHERE window_end > TIMESTAMP '1970-01-01' AND window_end <= watermark
    GROUP BY customer_id, window_start
"""

ONLINE_FEATURES = f"""
    SELECT entity_id, feature_name, feature_value, feature_ts, created_at FROM {latest_values_sql()}
"""

FEATURE_ALERTS = f"""
    WITH baseline AS (
        SELECT feature_name, avg(feature_value) AS mean, stddev_samp(feature_value) AS deviation
        FROM {non_null_latest_values_sql("2025-10-01")}
        GROUP BY feature_name HAVING count(DISTINCT feature_value) > 1
    )
    SELECT DISTINCT entity_id, feature_name, feature_ts, feature_value,
           (feature_value - mean) / deviation AS z_score
    FROM feature_store JOIN baseline USING (feature_name)
    WHERE entity_id IS NOT NULL AND feature_ts > TIMESTAMP '2025-10-01' AND abs(z_score) > 3
"""
