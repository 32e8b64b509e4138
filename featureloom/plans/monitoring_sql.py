"""Reference SQL queries for the jobs in ``plans.monitoring``."""

from featureloom.plans.defaults import CHURN_FEATURES
from featureloom.plans.serving_sql import (
    LABELS_WITH_FEATURES,
    LABELS_WITH_SERVED_FEATURES,
)
from featureloom.plans.shared_sql import (
    LATEST_FIRST_ORDER,
    NOW,
    non_null_latest_values_sql,
    latest_values_sql,
    latest_versions_sql,
)

STORE_STATISTICS = f"""
    SELECT count(DISTINCT entity_id) AS covered_entities,
           count(DISTINCT entity_id) FILTER (feature_value IS NOT NULL) AS total_entities,
           count(feature_value) AS total_features,
           count(DISTINCT feature_name) FILTER (feature_value IS NOT NULL) AS unique_feature_names,
           avg(feature_value) AS avg_feature_value, min(feature_value) AS min_feature_value,
           max(feature_value) AS max_feature_value, stddev_samp(feature_value) AS std_feature_value
    FROM {latest_versions_sql()}
"""

FEATURE_REGISTRY = """
    SELECT feature_name, count(definition.feature_name) > 0 AS registered, value_type, description,
           string_agg(DISTINCT source, ',' ORDER BY source) AS sources,
           count(DISTINCT entity_id) AS entity_count, count(stored.feature_name) AS version_count,
           max(feature_ts) AS last_updated
    FROM feature_definitions AS definition FULL JOIN feature_store AS stored USING (feature_name)
    WHERE feature_name IS NOT NULL
    GROUP BY feature_name, value_type, description
"""

VERSION_HISTORY = f"""
    WITH versions AS (
        SELECT * FROM feature_store
        WHERE entity_id IS NOT NULL AND feature_name IS NOT NULL AND feature_ts IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY entity_id, feature_name, feature_ts ORDER BY {LATEST_FIRST_ORDER}
        ) = 1
    )
    SELECT entity_id, feature_name, row_number() OVER series AS version_no,
           feature_ts AS valid_from,
           lead(feature_ts) OVER series AS valid_to, feature_value,
           feature_value - lag(feature_value) OVER series AS value_change
    FROM versions WINDOW series AS (PARTITION BY entity_id, feature_name ORDER BY feature_ts)
"""

FEATURE_PROFILES = f"""
    SELECT feature_name, count(*) AS entity_count, 1 - count(feature_value) / count(*) AS null_rate,
           avg(feature_value) AS mean_value, stddev_samp(feature_value) AS std_value,
           min(feature_value) AS min_value, quantile_cont(feature_value, 0.25) AS p25,
           quantile_cont(feature_value, 0.5) AS p50, quantile_cont(feature_value, 0.75) AS p75,
           max(feature_value) AS max_value
    FROM {latest_values_sql()} GROUP BY feature_name
"""

POPULATION_STABILITY = f"""
    WITH periods AS (
        SELECT feature_name, feature_value AS x, false AS is_current
        FROM {non_null_latest_values_sql("2025-10-01")}
        UNION ALL SELECT feature_name, feature_value, true FROM {non_null_latest_values_sql()}
    ), features AS (
        SELECT feature_name, min(x) FILTER (NOT is_current) AS lo,
               max(x) FILTER (NOT is_current) AS hi,
               count(*) FILTER (NOT is_current) AS baseline_count,
               count(*) FILTER (is_current) AS current_count
        FROM periods GROUP BY feature_name HAVING baseline_count > 0 AND current_count > 0
    ), shares AS (
        SELECT feature_name, baseline_count, current_count,
               CASE WHEN hi = lo THEN if(x > hi, 9, 0)
                    ELSE least(9, greatest(0, floor(10 * (x - lo) / (hi - lo)))) END AS bin,
               greatest(count(*) FILTER (is_current) / current_count, 1e-6) AS p,
               greatest(count(*) FILTER (NOT is_current) / baseline_count, 1e-6) AS q
        FROM periods JOIN features USING (feature_name)
        GROUP BY feature_name, baseline_count, current_count, bin
    )
    SELECT feature_name, baseline_count, current_count, sum((p - q) * ln(p / q)) AS psi
    FROM shares GROUP BY ALL
"""

ANOMALIES = f"""
    SELECT entity_id, feature_name, feature_value,
           (feature_value - avg(feature_value) OVER feature)
               / nullif(stddev_samp(feature_value) OVER feature, 0) AS z_score
    FROM {non_null_latest_values_sql()} WINDOW feature AS (PARTITION BY feature_name)
    QUALIFY abs(z_score) > 3 AND min(feature_value) OVER feature < max(feature_value) OVER feature
"""

OVERDUE_FEATURES = f"""
    WITH expected AS (
        SELECT customer_id AS entity_id,
               unnest((SELECT list(feature_name) FROM feature_definitions)) AS feature_name
        FROM customers
    ), updates AS (
        SELECT entity_id, feature_name, max(feature_ts) AS last_feature_ts
        FROM feature_store GROUP BY ALL
    )
    SELECT entity_id, feature_name, if(last_feature_ts IS NULL, 'missing', 'stale') AS status,
           last_feature_ts
    FROM expected JOIN feature_definitions USING (feature_name)
    LEFT JOIN updates USING (entity_id, feature_name)
    WHERE last_feature_ts IS NULL OR last_feature_ts + to_hours(ttl_hours) < {NOW}
"""

_FEATURE_PIVOT_CLAUSE = f"FOR feature_name IN ({', '.join(CHURN_FEATURES)})"

SERVING_SKEW = f"""
    SELECT feature_name, count(*) AS label_count,
           count(*) FILTER (trained IS DISTINCT FROM served) AS mismatch_count,
           count(trained) FILTER (served IS NULL) AS unserved_count,
           avg(abs(trained - served)) AS mean_abs_difference
    FROM (FROM ({LABELS_WITH_FEATURES}) UNPIVOT INCLUDE NULLS (trained {_FEATURE_PIVOT_CLAUSE}))
    JOIN (FROM ({LABELS_WITH_SERVED_FEATURES}) UNPIVOT INCLUDE NULLS (served {_FEATURE_PIVOT_CLAUSE}))
    USING (label_id, feature_name)
    GROUP BY feature_name
"""
