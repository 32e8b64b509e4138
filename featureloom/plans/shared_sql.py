"""SQL fragments shared across job queries."""

from collections.abc import Sequence

NOW = "TIMESTAMP '2025-11-01'"

LATEST_FIRST_ORDER = """
    feature_ts DESC NULLS LAST, created_at DESC NULLS LAST, feature_value DESC NULLS LAST
"""

ACTIVITY_COLUMNS = """
    avg(coalesce(amount, 0)) AS avg_tx_amount_30d,
    count(*) AS tx_count_30d,
    count(*) FILTER (amount >= 100) AS high_value_tx_count_30d
"""

FEATURE_ID = """
    entity_id || '_' || if(feature_name = 'avg_tx_amount_30d', 'avg_tx_30d', feature_name)
"""


def latest_versions_sql(condition: str = "true", log: str = "feature_store") -> str:
    """Build a subquery for the latest log row matching ``condition`` per entity and feature."""
    return f"""(
        SELECT * FROM {log} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY entity_id, feature_name ORDER BY {LATEST_FIRST_ORDER}) = 1
    )"""


def latest_values_sql(as_of: str | None = None) -> str:
    """Build ``latest_versions_sql`` for rows with non-null keys, optionally as of a date."""
    time_filter = f"AND feature_ts <= TIMESTAMP '{as_of}'" if as_of else ""
    return latest_versions_sql(
        f"entity_id IS NOT NULL AND feature_name IS NOT NULL {time_filter}"
    )


def non_null_latest_values_sql(as_of: str | None = None) -> str:
    """Build a subquery that filters ``latest_values_sql`` to non-null feature values."""
    return f"(SELECT * FROM {latest_values_sql(as_of)} WHERE feature_value IS NOT NULL)"


def vectors(
    feature_names: Sequence[str], source: str, any_feature: bool = False
) -> str:
    """Build a subquery that pivots ``source`` to one column per requested feature.

    Includes entities with at least one requested feature, or all of them if ``any_feature`` is set.
    """
    columns = ", ".join(
        f"max(feature_value) FILTER (feature_name = '{n}') AS {n}"
        for n in feature_names
    )
    feature_filter = "true" if any_feature else f"feature_name IN {list(feature_names)}"
    return f"(SELECT entity_id, {columns} FROM {source} WHERE {feature_filter} GROUP BY entity_id)"


def activity_values_sql(
    transactions: str = "customer_transactions", clock: str = NOW
) -> str:
    """Build a long-format subquery of the three 30-day features for non-null customer IDs."""
    return f"""(
        UNPIVOT (
            SELECT entity_id, CAST(COLUMNS('_30d$') AS DOUBLE)
            FROM (
                SELECT customer_id AS entity_id, {ACTIVITY_COLUMNS} FROM {transactions}
                WHERE customer_id IS NOT NULL AND transaction_ts >= {clock} - INTERVAL 30 DAY
                GROUP BY customer_id
            )
        ) ON COLUMNS('_30d$') INTO NAME feature_name VALUE feature_value
    )"""


def json_object_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to JSON, yielding null unless it is a valid JSON object."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN {expr}::JSON END"


def item_count_sql(json_expr: str) -> str:
    """Build SQL for the length of a JSON object's ``items`` array, or null if there is none."""
    return f"""CASE WHEN json_type({json_expr}, '$.items') = 'ARRAY'
        THEN json_array_length({json_expr}, '$.items')::INT END"""


def parse_int_sql(expr: str) -> str:
    """Build SQL that parses digits with an optional minus sign as a 32-bit integer, else null."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS INT) END"
