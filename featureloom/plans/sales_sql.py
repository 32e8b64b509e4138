"""SQL equivalents of the jobs in ``plans.sales``."""

_CATEGORY_COLUMNS = ", ".join(f"""
    count(*) FILTER (category = '{category}') AS {category.lower()}_purchases,
    coalesce(sum(sale_amount) FILTER (category = '{category}'), 0) AS {category.lower()}_spent,
    (count(*) FILTER (category = '{category}') > 0)::INT AS is_{category.lower()}_buyer
    """ for category in ("Electronics", "Clothing", "Food", "Books"))

_NUMBERED_SALES = """(
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY sale_date NULLS LAST, sale_id NULLS LAST, sale_amount NULLS LAST
    ) AS purchase_no
    FROM sales_data
)"""

_PURCHASE_WINDOW = "PARTITION BY customer_id ORDER BY purchase_no"

LARGE_SALES = """
    SELECT customer_id, product_id, sale_amount, sale_date
    FROM sales_data WHERE sale_date >= DATE '2024-01-01' AND sale_amount > 100
"""

ENRICHED_SALES = """
    SELECT sale_id, customer_id, sale_date, sale_amount, customer_segment, product_name
    FROM sales_data JOIN customers USING (customer_id) JOIN products USING (product_id)
    WHERE sale_date >= DATE '2024-01-01'
    ORDER BY sale_date DESC
"""

DAILY_SALES = """
    SELECT sale_date AS sale_day, count(*) AS transaction_count, sum(sale_amount) AS total_sales,
           avg(sale_amount) AS avg_sale_amount, max(sale_amount) AS max_sale,
           min(sale_amount) AS min_sale
    FROM sales_data GROUP BY sale_date ORDER BY sale_date DESC
"""

PURCHASE_AGGREGATES = """
    SELECT customer_id, count(*) AS total_purchases, sum(sale_amount) AS total_spent,
           avg(sale_amount) AS avg_purchase_amount,
           (DATE '2025-11-01' - max(sale_date))::INT AS days_since_last_purchase
    FROM sales_data GROUP BY customer_id
"""

CATEGORY_FEATURES = (
    f"SELECT customer_id, {_CATEGORY_COLUMNS} FROM sales_data GROUP BY customer_id"
)

SPEND_PROFILES = """
    SELECT group_kind, group_key, count(*) AS sale_count, min(sale_amount) AS min_amount,
           max(sale_amount) AS max_amount, median(sale_amount) AS median_amount,
           stddev_samp(sale_amount) AS std_amount, min(sale_date) AS first_sale_date,
           max(sale_date) AS last_sale_date
    FROM (
        SELECT 'customer' AS group_kind, customer_id AS group_key, * FROM sales_data
        UNION ALL SELECT 'category', category, * FROM sales_data
    )
    GROUP BY group_kind, group_key
"""

ROLLING_PURCHASES = f"""
    SELECT customer_id, purchase_no, sale_id, sale_date, sale_amount,
           avg(sale_amount) OVER ({_PURCHASE_WINDOW} ROWS 6 PRECEDING) AS avg_7day_purchase,
           sum(sale_amount) OVER ({_PURCHASE_WINDOW} ROWS 29 PRECEDING) AS sum_30day_purchase,
           count(*) OVER ({_PURCHASE_WINDOW} ROWS 29 PRECEDING) AS count_30day_purchase
    FROM {_NUMBERED_SALES}
"""

RUNNING_SPEND = f"""
    SELECT customer_id, purchase_no, sale_id, sale_date, sale_amount,
           sum(sale_amount) OVER ({_PURCHASE_WINDOW}) AS cumulative_sales
    FROM {_NUMBERED_SALES}
"""

PURCHASE_GAPS = f"""
    SELECT customer_id, purchase_no, sale_id, sale_date,
           lag(sale_date) OVER ({_PURCHASE_WINDOW}) AS previous_sale_date,
           (sale_date - previous_sale_date)::INT AS days_since_last_purchase
    FROM {_NUMBERED_SALES}
"""

MEAN_EMBEDDINGS = """
    SELECT customer_id, (position - 1)::INT AS dim_no, avg(element::DOUBLE) AS mean_value,
           count(*) AS value_count
    FROM (
        SELECT customer_id, unnest(embedding) AS element,
               generate_subscripts(embedding, 1) AS position
        FROM sales_data JOIN products USING (product_id)
    )
    WHERE customer_id IS NOT NULL AND element IS NOT NULL
    GROUP BY customer_id, position
"""

LIFETIME_FEATURES = """
    SELECT customer_id, count(*) AS purchase_count, sum(sale_amount) AS total_spent,
           (max(sale_date) - min(sale_date))::INT AS customer_lifetime_days
    FROM sales_data GROUP BY customer_id
"""

CUSTOMER_FEATURE_TABLE = f"""
    WITH sales AS (
        SELECT *, if(
            sale_date IS NULL, NULL, count(sale_date) OVER (PARTITION BY customer_id) - purchase_no
        ) AS sales_after
        FROM {_NUMBERED_SALES}
    )
    SELECT customer_id, customer_segment, age, gender, city,
           count(purchase_no) AS total_purchases, coalesce(sum(sale_amount), 0) AS total_spent,
           avg(sale_amount) AS avg_purchase_amount, min(sale_amount) AS min_purchase,
           max(sale_amount) AS max_purchase, median(sale_amount) AS median_purchase,
           stddev_samp(sale_amount) AS std_purchase, min(sale_date) AS first_purchase_date,
           max(sale_date) AS last_purchase_date,
           (max(sale_date) - min(sale_date))::INT AS customer_lifetime_days,
           (DATE '2025-11-01' - max(sale_date))::INT AS days_since_last_purchase,
           {_CATEGORY_COLUMNS},
           avg(sale_amount) FILTER (sales_after < 7) AS avg_7day_purchase,
           coalesce(sum(sale_amount) FILTER (sales_after < 30), 0) AS sum_30day_purchase,
           count(*) FILTER (sales_after < 30) AS count_30day_purchase
    FROM customers LEFT JOIN sales USING (customer_id)
    GROUP BY customer_id, customer_segment, age, gender, city
"""
