"""SQL view definitions. The catalog stores views as SQL text, so they cannot be DataFrames."""

from collections.abc import Sequence
from datetime import datetime

from featureloom.functions.times import timestamp_sql
from featureloom.functions.values import HIGH_VALUE_AMOUNT
from featureloom.operators.activity import (
    HIGH_VALUE_COUNT,
    MEAN_AMOUNT,
    TX_COUNT,
    WINDOW,
)
from featureloom.operators.snapshots import SNAPSHOT_ORDER
from featureloom.operators.versions import LATEST_COLUMNS, SERIES_KEY, VERSION_ORDER
from featureloom.schemas import SNAPSHOTS
from featureloom.sources.tables import MONTH


def recent_activity_view(
    transactions_table: str, as_of: datetime | None, *, by_month: bool = True
) -> str:
    """Build SQL for 30-day features per customer, anchored at ``as_of``, or query time if None.

    ``by_month`` enables partition pruning and requires a table partitioned by month.
    """
    as_of_sql = (
        timestamp_sql(as_of) if as_of else "convert_timezone('UTC', localtimestamp())"
    )
    window_start = f"{as_of_sql} - INTERVAL {WINDOW.days} DAYS"
    partition_filter = (
        f"AND {MONTH} >= trunc(CAST({window_start} AS DATE), 'month')"
        if by_month
        else ""
    )
    return f"""
        SELECT customer_id,
               avg(coalesce(amount, 0)) AS {MEAN_AMOUNT},
               count(*) AS {TX_COUNT},
               count_if(amount >= {HIGH_VALUE_AMOUNT}) AS {HIGH_VALUE_COUNT},
               sum(coalesce(amount, 0)) AS sum_30day
        FROM {transactions_table}
        WHERE transaction_ts >= {window_start} {partition_filter}
        GROUP BY customer_id
    """


def latest_features_view(log_table: str) -> str:
    """Build SQL that selects the latest version per entity and feature."""
    return _greatest_row_sql(log_table, SERIES_KEY, VERSION_ORDER, LATEST_COLUMNS)


def latest_snapshot_view(snapshot_table: str) -> str:
    """Build SQL that selects the latest snapshot row per customer."""
    return _greatest_row_sql(
        snapshot_table, ["customer_id"], SNAPSHOT_ORDER, SNAPSHOTS.names
    )


def _greatest_row_sql(
    relation: str, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> str:
    """Build the SQL equivalent of ``operators.keyed.get_max_row_per_key``."""
    max_struct = f"max(struct({', '.join(order)}))"
    key_list = ", ".join(keys)
    select_exprs = (
        name if name in keys else f"{max_struct}.{name} AS {name}" for name in columns
    )
    return f"SELECT {', '.join(select_exprs)} FROM {relation} GROUP BY xxhash64({key_list}), {key_list}"
