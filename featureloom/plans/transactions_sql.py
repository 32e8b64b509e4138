"""Reference SQL for the expected output of the jobs in ``plans.transactions``."""

from featureloom.plans.shared_sql import (
    ACTIVITY_COLUMNS,
    NOW,
    item_count_sql,
    json_object_sql,
    parse_int_sql,
)

_PARSED_TRANSACTIONS = (
    f"(SELECT *, {json_object_sql('metadata')} AS payload FROM customer_transactions)"
)

JSON_LOAD_OUTCOMES = rf"""
    WITH texts AS (
        SELECT record_id, {json_object_sql("body")} AS record,
               record ->> '$.amount' AS amount, record ->> '$.transaction_ts' AS time
        FROM transaction_files WHERE file_format = 'json'
    ), accepted AS (
        SELECT record_id, CASE
            WHEN (amount IS NULL OR regexp_full_match(amount, '-?\d+(\.\d+)?'))
             AND (time IS NULL OR (
                regexp_full_match(time, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
                AND TRY_CAST(time AS TIMESTAMP) IS NOT NULL
             )) THEN record END AS record
        FROM texts
    )
    SELECT record_id, if(record IS NULL, 'rejected', 'loaded') AS status,
           record ->> '$.transaction_id' AS transaction_id,
           record ->> '$.customer_id' AS customer_id,
           (record ->> '$.transaction_ts')::TIMESTAMP AS transaction_ts,
           (record ->> '$.amount')::DOUBLE AS amount,
           record ->> '$.channel' AS channel,
           record ->> '$.metadata.promo' AS promo,
           if(record IS NULL, NULL, coalesce({item_count_sql("(record -> '$.metadata')")}, 0))
               AS item_count
    FROM accepted
"""

MERGED_TRANSACTIONS = """
    SELECT * FROM (FROM customer_transactions UNION ALL BY NAME FROM transaction_batches)
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC NULLS LAST, transaction_ts DESC NULLS LAST,
                 amount DESC NULLS LAST, customer_id DESC NULLS LAST,
                 channel DESC NULLS LAST, metadata DESC NULLS LAST
    ) = 1
"""

RULE_VIOLATIONS = f"""
    WITH counts AS (
        SELECT count(*) AS checked_rows,
               count(*) FILTER (transaction_id IS NULL) AS null_transaction_id,
               count(*) FILTER (customer_id IS NULL) AS null_customer_id,
               count(*) FILTER (transaction_ts IS NULL) AS null_transaction_ts,
               count(*) FILTER (amount IS NULL) AS null_amount,
               count(*) FILTER (amount < 0) AS negative_amount,
               count(*) FILTER (transaction_ts > {NOW}) AS future_ts,
               count(*) FILTER (coalesce(channel, '') NOT IN ('web', 'app', 'pos'))
                   AS unknown_channel,
               count(*) FILTER (metadata IS NOT NULL AND payload IS NULL) AS invalid_metadata,
               count(transaction_id) - count(DISTINCT transaction_id) AS repeated_id
        FROM {_PARSED_TRANSACTIONS}
    )
    SELECT rule_name, violations, checked_rows,
           violations / nullif(checked_rows, 0) AS violation_rate
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule_name VALUE violations)
"""

CLEANED_TRANSACTIONS = f"""
    SELECT * EXCLUDE payload, coalesce(payload ->> '$.promo', 'NO_PROMO') AS promo_code,
           transaction_ts::DATE AS tx_date, (dayofweek(transaction_ts) + 1)::INT AS day_of_week,
           coalesce(amount, 0) AS amount_filled, if(amount >= 100, 1, 0) AS high_value_flag
    FROM {_PARSED_TRANSACTIONS} WHERE transaction_ts IS NOT NULL
"""

RECENT_TRANSACTIONS = f"""
    SELECT transaction_id, customer_id, transaction_ts, amount, channel,
           payload ->> '$.promo' AS promo_code,
           if(json_type(payload, '$.items') = 'ARRAY', payload ->> '$.items', NULL) AS items_json,
           {item_count_sql("payload")} AS item_count
    FROM {_PARSED_TRANSACTIONS} WHERE transaction_ts >= TIMESTAMP '2025-10-02'
    ORDER BY transaction_ts DESC
"""

BASKET_LINES = f"""
    WITH baskets AS (
        SELECT transaction_id, customer_id, {item_count_sql("payload")} > 0 AS has_items,
               if(has_items, json_extract(payload, '$.items[*]'), [NULL]) AS items
        FROM {_PARSED_TRANSACTIONS}
    ), lines AS (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM baskets
    )
    SELECT transaction_id, customer_id, if(has_items, position, NULL)::INT AS line_no,
           item ->> '$.sku' AS sku, {parse_int_sql("(item ->> '$.qty')")} AS qty
    FROM lines
"""

FIRST_PROMOS = f"""
    SELECT transaction_id, customer_id, amount, payload ->> '$.promo' AS promo_code
    FROM {_PARSED_TRANSACTIONS} ORDER BY ALL NULLS LAST LIMIT 10
"""

PROFILE_FIELDS = f"""
    SELECT customer_id, created_at, fields ->> '$.name' AS name,
           {parse_int_sql("(fields ->> '$.age')")} AS age, fields ->> '$.city' AS city
    FROM (SELECT *, {json_object_sql("profile")} AS fields FROM customer_data)
"""

CALENDAR_FEATURES = """
    SELECT transaction_id, customer_id, transaction_ts,
           year(transaction_ts)::INT AS tx_year, quarter(transaction_ts)::INT AS tx_quarter,
           month(transaction_ts)::INT AS tx_month, day(transaction_ts)::INT AS tx_day,
           hour(transaction_ts)::INT AS tx_hour,
           (dayofweek(transaction_ts) + 1)::INT AS day_of_week,
           if(isodow(transaction_ts) > 5, 'Weekend', 'Weekday') AS day_type,
           if(isodow(transaction_ts) > 5, 1, 0) AS is_weekend
    FROM customer_transactions
"""

RECENT_ACTIVITY = f"""
    SELECT customer_id, {ACTIVITY_COLUMNS}, sum(coalesce(amount, 0)) AS sum_30day
    FROM customer_transactions WHERE transaction_ts >= TIMESTAMP '2025-10-02'
    GROUP BY customer_id
"""

ROLLING_ACTIVITY = """
    SELECT transaction_id, customer_id, transaction_ts,
           avg(coalesce(amount, 0)) OVER last_week AS avg_amount_7d,
           sum(coalesce(amount, 0)) OVER last_month AS sum_amount_30d,
           count(*) OVER last_month AS tx_count_30d
    FROM customer_transactions WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL
    WINDOW last_week AS (
        PARTITION BY customer_id ORDER BY transaction_ts RANGE INTERVAL 7 DAY PRECEDING
    ), last_month AS (
        PARTITION BY customer_id ORDER BY transaction_ts RANGE INTERVAL 30 DAY PRECEDING
    )
"""

ACTIVITY_AT_LABELS = f"""
    WITH activity AS (
        SELECT label_id, {ACTIVITY_COLUMNS}
        FROM label_events JOIN customer_transactions
          ON customer_id = entity_id
         AND transaction_ts BETWEEN label_ts - INTERVAL 30 DAY AND label_ts
        GROUP BY label_id
    )
    SELECT label_events.*, avg_tx_amount_30d, coalesce(tx_count_30d, 0) AS tx_count_30d,
           coalesce(high_value_tx_count_30d, 0) AS high_value_tx_count_30d
    FROM label_events LEFT JOIN activity USING (label_id)
"""
