"""Reference SQL for the expected output of the jobs in ``plans.transforms``."""

from featureloom.operators.activity import ACTIVITY_FEATURES
from featureloom.plans.defaults import SERVED_FEATURES
from featureloom.plans.shared_sql import (
    item_count_sql,
    json_object_sql,
    non_null_latest_values_sql,
    vectors,
)


def _mode_sql(column: str) -> str:
    return f"""(
        SELECT {column} FROM customers WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
    )"""


MEDIAN_FILLED_VECTORS = f"""
    SELECT entity_id,
           {", ".join(f"coalesce({n}, median({n}) OVER ()) AS {n}" for n in SERVED_FEATURES)}
    FROM {vectors(SERVED_FEATURES, non_null_latest_values_sql())}
"""

MEDIAN_FILLED_AMOUNTS = """
    SELECT transaction_id, amount, coalesce(amount, median(amount) OVER ()) AS amount_filled,
           (amount IS NULL)::INT AS amount_missing
    FROM customer_transactions
"""

FILLED_CUSTOMERS = f"""
    SELECT customer_id, coalesce(age, avg(age) OVER ()) AS age_filled,
           coalesce(gender, {_mode_sql("gender")}) AS gender_filled,
           coalesce(city, {_mode_sql("city")}) AS city_filled,
           (age IS NULL)::INT AS age_missing, (gender IS NULL)::INT AS gender_missing,
           (city IS NULL)::INT AS city_missing
    FROM customers
"""

LINE_FILLED_AMOUNTS = f"""
    WITH baskets AS (
        SELECT transaction_id, {item_count_sql("payload")} AS item_count, amount
        FROM (SELECT *, {json_object_sql("metadata")} AS payload FROM customer_transactions)
    ), fitted AS (
        SELECT *, regr_avgy(amount, item_count) OVER ()
            + (item_count - regr_avgx(amount, item_count) OVER ())
            * CASE WHEN regr_sxx(amount, item_count) OVER () > 0
                   THEN regr_slope(amount, item_count) OVER () ELSE 0 END
            AS line
        FROM baskets
    )
    SELECT transaction_id, item_count, amount, coalesce(amount, line) AS amount_filled,
           (amount IS NULL AND line IS NOT NULL)::INT AS imputed
    FROM fitted
"""

FORWARD_BACKWARD_FILLED_VALUES = """
    WITH numbered AS (
        SELECT *, row_number() OVER (
            PARTITION BY entity_id, feature_name
            ORDER BY feature_ts, created_at NULLS FIRST, feature_value NULLS FIRST
        ) AS row_no
        FROM feature_store
        WHERE entity_id IS NOT NULL AND feature_name IS NOT NULL AND feature_ts IS NOT NULL
    )
    SELECT entity_id, feature_name, row_no, feature_ts, feature_value,
           last_value(feature_value IGNORE NULLS)
               OVER (PARTITION BY entity_id, feature_name ORDER BY row_no) AS forward_filled,
           last_value(feature_value IGNORE NULLS)
               OVER (PARTITION BY entity_id, feature_name ORDER BY row_no DESC) AS backward_filled
    FROM numbered
"""

SCALED_FEATURES = f"""
    WITH training AS (
        SELECT feature_name, avg(feature_value) AS mean,
               if(count(DISTINCT feature_value) > 1, stddev_pop(feature_value), 1) AS scale
        FROM {non_null_latest_values_sql("2025-10-15")} GROUP BY feature_name
    )
    SELECT entity_id, feature_name, feature_value, (feature_value - mean) / scale AS scaled_value
    FROM {non_null_latest_values_sql()} LEFT JOIN training USING (feature_name)
"""

SCALED_SALE_AMOUNTS = """
    SELECT sale_id, sale_amount,
           (sale_amount - min(sale_amount) OVER ())
               / nullif(max(sale_amount) OVER () - min(sale_amount) OVER (), 0)
               AS normalized_amount,
           (sale_amount - avg(sale_amount) OVER ())
               / nullif(stddev_samp(sale_amount) OVER (), 0) AS standardized_amount
    FROM sales_data
"""

AGE_BINS = """
    SELECT customer_id, age,
           CASE WHEN age IS NULL THEN NULL WHEN hi = lo THEN 1 WHEN age = hi THEN 4
                ELSE floor(4 * (age::BIGINT - lo) / (hi::BIGINT - lo)) + 1 END::INT AS age_bin,
           CASE WHEN age BETWEEN 0 AND 20 THEN '0-20' WHEN age BETWEEN 21 AND 40 THEN '21-40'
                WHEN age BETWEEN 41 AND 60 THEN '41-60' WHEN age > 60 THEN '61+' END AS age_group
    FROM (SELECT *, min(age) OVER () AS lo, max(age) OVER () AS hi FROM customers)
"""

AMOUNT_DECILES = """
    WITH sorted AS (
        SELECT list(amount ORDER BY amount) AS amounts
        FROM customer_transactions WHERE amount IS NOT NULL
    ), edges AS (
        SELECT unnest([amounts[k * (len(amounts) - 1) // 10 + 1] FOR k IN range(1, 10)]) AS edge
        FROM sorted
    )
    SELECT transaction_id, amount,
           if(amount IS NULL, NULL, 1 + (SELECT count(*) FROM edges WHERE edge < amount))::INT
               AS amount_bin
    FROM customer_transactions
"""

CATEGORY_AND_PRODUCT_CODES = """
    SELECT sale_id, category,
           if(category IS NULL, NULL, dense_rank() OVER (ORDER BY category NULLS LAST) - 1)
               AS category_code,
           product_id,
           if(product_id IS NULL, NULL, dense_rank() OVER (ORDER BY product_id NULLS LAST) - 1)
               AS product_code
    FROM sales_data
"""

COUNTRY_CATEGORY_CODES = """
    SELECT *, if(
        crossed IS NULL,
        NULL,
        dense_rank() OVER (PARTITION BY crossed IS NULL ORDER BY country, category) - 1
    ) AS cross_code
    FROM (
        SELECT sale_id, country, category, country || '|' || category AS crossed
        FROM sales_data LEFT JOIN customers USING (customer_id)
    )
"""

CHANNEL_FLAGS = """
    SELECT transaction_id, customer_id, channel, if(channel = 'web', 1, 0) AS is_web,
           if(channel = 'app', 1, 0) AS is_app, if(channel = 'pos', 1, 0) AS is_pos
    FROM customer_transactions
"""

MEAN_AMOUNT_ENCODINGS = f"""
    SELECT transaction_id, channel, promo_code,
           coalesce(
               if(channel IS NULL, NULL, avg(amount) OVER (PARTITION BY channel)),
               avg(amount) OVER ()
           ) AS channel_encoded,
           coalesce(avg(amount) OVER (PARTITION BY promo_code), avg(amount) OVER ())
               AS promo_encoded
    FROM (
        SELECT *, coalesce(({json_object_sql("metadata")}) ->> '$.promo', 'NO_PROMO') AS promo_code
        FROM customer_transactions
    )
"""

POLYNOMIAL_TERMS = f"""
    SELECT *, x1 * x1 AS x1_sq, x2 * x2 AS x2_sq, x3 * x3 AS x3_sq,
           x1 * x2 AS x1_x2, x1 * x3 AS x1_x3, x2 * x3 AS x2_x3
    FROM {vectors(ACTIVITY_FEATURES, non_null_latest_values_sql())} AS current(entity_id, x1, x2, x3)
"""
