"""Load export records and merge transaction deliveries, quarantining invalid rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.operators.cleaning import one_per_id, get_rows_to_upsert
from featureloom.operators.lookup import look_up
from featureloom.schemas import (
    DELIVERIES,
    EXPORT_RECORDS,
    LONG,
    STRING,
    TRANSACTIONS,
    schema_of,
)
from featureloom.session import run_concurrently
from featureloom.sources.exports import parse_records
from featureloom.sources.files import Location
from featureloom.sources.tables import KeyedTable, Table, content_batch_name
from featureloom.sources.workspace import materialize
from featureloom.store.feature_store import as_deliveries

logger = logging.getLogger(__name__)

_RECORD_KEY_COLUMNS = ["file_name", "record_id"]


class ExportLoader:
    """Loads export records into a transactions table and quarantines rejected records."""

    def __init__(self, location: Location):
        transactions_schema = schema_of(TRANSACTIONS, file_name=STRING, record_id=LONG)
        self.transactions = Table(location / "transactions", transactions_schema)
        self.quarantine = Table(
            location / "quarantine", schema_of(EXPORT_RECORDS, reason=STRING)
        )

    def load(self, records: DataFrame, file_format: str) -> DataFrame:
        """Parse the records, append those not yet stored, and return all parsed records.

        Records are keyed by file name and record id, so identical lines are not deduplicated.
        """
        parsed_df = materialize(parse_records(records, file_format))
        loaded_count, quarantined_count = run_concurrently(
            records.sparkSession,
            lambda: _append_new_records(
                self.transactions, parsed_df.filter(F.isnull("reason"))
            ),
            lambda: _append_new_records(
                self.quarantine, parsed_df.filter(F.isnotnull("reason"))
            ),
        )
        logger.info(
            "loaded %d %s records and quarantined %d",
            loaded_count,
            file_format,
            quarantined_count,
        )
        return parsed_df


@dataclass(frozen=True)
class MergeReport:
    """Counts of ids inserted, ids updated and rows quarantined by a merge."""

    inserted: int
    updated: int
    quarantined: int


class TransactionLedger:
    """Stores the latest delivered row per transaction id and quarantines rows with a null id."""

    def __init__(self, location: Location):
        self.spark = location.spark
        self.table = KeyedTable(
            location / "transactions",
            DELIVERIES,
            ["transaction_id"],
            one_per_id,
            changes_win=True,
        )
        self.quarantine = Table(location / "quarantine", DELIVERIES)

    def start_from(self, transactions: DataFrame) -> None:
        """Seed a new ledger with previously loaded transactions; see ``Table.seed``."""
        seed_df = as_deliveries(transactions)
        run_concurrently(
            self.spark,
            lambda: self.table.seed(seed_df.filter(F.isnotnull("transaction_id"))),
            lambda: self.quarantine.seed(seed_df.filter(F.isnull("transaction_id"))),
        )

    def merge(self, deliveries: DataFrame) -> MergeReport:
        """Upsert deliveries by transaction id. Idempotent and independent of arrival order.

        Only new or changed rows are written.
        """
        incoming_df = as_deliveries(deliveries)
        null_id_df = incoming_df.filter(F.isnull("transaction_id"))
        changes, quarantined_count = run_concurrently(
            self.spark,
            lambda: self._changes(incoming_df.filter(F.isnotnull("transaction_id"))),
            lambda: self.quarantine.append(
                null_id_df, content_batch_name(null_id_df)
            ).appended,
        )
        inserted_count, updated_count = changes.agg(
            F.count_if("is_new"), F.count_if(~F.col("is_new"))
        ).first()
        if inserted_count or updated_count:
            self.table.upsert(changes)
        report = MergeReport(inserted_count, updated_count, quarantined_count)
        logger.info("merged deliveries: %s", report)
        return report

    def read(self) -> DataFrame:
        """Return one row per transaction id."""
        return self.table.read()

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        """Return the latest row for each incoming id, unless that row is already stored."""
        return materialize(get_rows_to_upsert(incoming_df, self.read()))


def _append_new_records(table: Table, df: DataFrame) -> int:
    """Append records missing from ``table``, comparing only against rows from the same files."""
    if table.batches():
        file_names = materialize(df.select("file_name").distinct())
        existing_df = look_up(table.read(), file_names, ["file_name"], "left_semi")
        df = materialize(df.join(existing_df, _RECORD_KEY_COLUMNS, "left_anti"))
        if df.isEmpty():
            return 0
    return table.append(df).appended
