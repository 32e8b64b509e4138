"""SQL equivalents of the jobs in ``plans.selection`` that can be expressed in SQL."""

from featureloom.plans.shared_sql import latest_values_sql

CORRELATIONS = f"""
    WITH pairs AS (
        SELECT feature.feature_name,
               if(target.feature_value IS NULL, NULL, feature.feature_value) AS x,
               if(feature.feature_value IS NULL, NULL, target.feature_value) AS y
        FROM {latest_values_sql()} AS feature
        LEFT JOIN {latest_values_sql()} AS target
          ON target.entity_id = feature.entity_id AND target.feature_name = 'avg_tx_amount_30d'
        WHERE feature.feature_name <> 'avg_tx_amount_30d'
    )
    SELECT feature_name, count(x) AS pair_count,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
    FROM pairs GROUP BY feature_name
"""

CHI_SQUARE_SCORES = """
    WITH observations AS (
        UNPIVOT (
            SELECT churned, customer_segment, gender, city, country
            FROM label_events JOIN customers ON entity_id = customer_id WHERE churned IS NOT NULL
        ) ON customer_segment, gender, city, country INTO NAME feature_name VALUE value
    ),
    cells AS (SELECT feature_name, value, churned, count(*) AS n FROM observations GROUP BY ALL),
    by_value AS (SELECT feature_name, value, sum(n) AS value_n FROM cells GROUP BY ALL),
    by_label AS (SELECT feature_name, churned, sum(n) AS label_n FROM cells GROUP BY ALL),
    totals AS (SELECT feature_name, sum(n) AS total FROM cells GROUP BY ALL),
    scores AS (
        SELECT feature_name, total,
               sum(pow(coalesce(n, 0) - value_n * label_n / total, 2) / (value_n * label_n / total))
                   AS chi_square,
               (count(DISTINCT value) - 1) * (count(DISTINCT churned) - 1) AS degrees_of_freedom
        FROM totals JOIN by_value USING (feature_name) JOIN by_label USING (feature_name)
        LEFT JOIN cells USING (feature_name, value, churned)
        GROUP BY feature_name, total
    )
    SELECT feature_name, coalesce(total, 0)::BIGINT AS row_count, chi_square, degrees_of_freedom
    FROM (SELECT unnest(['customer_segment', 'gender', 'city', 'country']) AS feature_name)
    LEFT JOIN scores USING (feature_name)
"""

MUTUAL_INFORMATION_SCORES = """
    WITH observations AS (
        UNPIVOT (
            SELECT if(amount >= 100, 1, 0) AS y, channel, customer_id,
                   dayname(transaction_ts) AS day_of_week,
                   hour(transaction_ts)::VARCHAR AS hour_of_day
            FROM customer_transactions WHERE transaction_ts IS NOT NULL
        ) ON channel, customer_id, day_of_week, hour_of_day INTO NAME feature_name VALUE x
    ), cells AS (
        SELECT feature_name, x, y, count(*) AS n, n / sum(n) OVER (PARTITION BY feature_name) AS p
        FROM observations GROUP BY feature_name, x, y
    ), shares AS (
        SELECT *, sum(p) OVER (PARTITION BY feature_name, x) AS px,
               sum(p) OVER (PARTITION BY feature_name, y) AS py
        FROM cells
    )
    SELECT feature_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           count(DISTINCT x) AS distinct_values, sum(p * ln(p / (px * py))) AS mutual_information
    FROM (SELECT unnest(['channel', 'customer_id', 'day_of_week', 'hour_of_day']) AS feature_name)
    LEFT JOIN shares USING (feature_name)
    GROUP BY feature_name
"""

REGRESSION_METRICS = """
    SELECT model_name, split, count(*) AS row_count,
           sqrt(avg(pow(actual_value - predicted_value, 2))) AS rmse,
           if(
               count(DISTINCT actual_value) > 1,
               1 - sum(pow(actual_value - predicted_value, 2)) / sum(pow(actual_value - mean, 2)),
               NULL
           ) AS r2
    FROM (
        SELECT *, avg(actual_value) OVER (PARTITION BY model_name, split) AS mean
        FROM prediction_log WHERE actual_value IS NOT NULL AND predicted_value IS NOT NULL
    )
    GROUP BY model_name, split
"""

CLASSIFICATION_METRICS = """
    WITH outcomes AS (
        SELECT *, dense_rank() OVER (ORDER BY model_name, split) AS group_no
        FROM prediction_log WHERE actual_class IS NOT NULL AND predicted_class IS NOT NULL
    ), names AS (
        SELECT DISTINCT group_no, unnest([actual_class, predicted_class]) AS class_name
        FROM outcomes
    ), counts AS (
        SELECT model_name, split, class_name,
               count(*) FILTER (actual_class = class_name) AS support,
               count(*) FILTER (predicted_class = class_name) AS guesses,
               count(*) FILTER (actual_class = class_name AND predicted_class = class_name) AS hits,
               avg((actual_class = predicted_class)::INT) AS accuracy
        FROM outcomes JOIN names USING (group_no) GROUP BY ALL
    ), classes AS (
        SELECT *, coalesce(hits / nullif(guesses, 0), 0) AS p,
               coalesce(hits / nullif(support, 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM counts
    )
    SELECT model_name, split, 'class' AS row_kind, class_name, p AS precision_score,
           r AS recall_score, f AS f1_score, support, accuracy
    FROM classes
    UNION ALL
    SELECT model_name, split, 'macro', NULL, avg(p), avg(r), avg(f), sum(support)::BIGINT,
           max(accuracy)
    FROM classes GROUP BY model_name, split
    UNION ALL
    SELECT model_name, split, 'weighted', NULL, weighted_avg(p, support), weighted_avg(r, support),
           weighted_avg(f, support), sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY model_name, split
"""
