"""Registration of stored tables and views in the Spark SQL catalog."""

import hashlib
import re
from collections.abc import Sequence

from featureloom.schemas import schema_of
from featureloom.sources.files import Location, ScratchFolder
from featureloom.sources.tables import BATCH, MONTH, Table

_CATALOG_FOLDER = "_catalog"

# Spark's placeholder for null values in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parquet_relation(path: str) -> str:
    """Return a SQL relation for a Parquet path. A view over it relists the files on every read."""
    return "parquet.`{}`".format(path.replace("`", "``"))


class Namespace:
    """A catalog database for the tables under one location, named after its URI hash by default.

    The tables are external and the database has its own empty subfolder, so catalog operations
    never touch the data files, even when the database is dropped.
    """

    def __init__(self, location: Location, name: str | None = None):
        self.spark = location.spark
        self.location = location
        self.name = (
            name or f"features_{hashlib.sha256(location.uri.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"[A-Za-z0-9_]+", self.name):
            raise ValueError(
                f"a namespace may hold letters, digits and '_' only: {self.name!r}"
            )

    def qualify(self, name: str) -> str:
        """Return the qualified name of a table or view in this namespace."""
        return f"{self.name}.{name}"

    def exists(self) -> bool:
        """Return whether the namespace exists in the catalog."""
        return self.spark.catalog.databaseExists(self.name)

    def has(self, name: str) -> bool:
        """Return whether the given table or view exists in this namespace."""
        return self.spark.catalog.tableExists(self.qualify(name))

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        location = _quote_literal((self.location / _CATALOG_FOLDER / self.name).uri)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {location}")

    def register(self, table: Table, batch: str | None = None) -> None:
        """Register a table's current version in the catalog under the table's folder name.

        If only ``batch`` is new, only its partitions are listed and added.
        """
        if not self.exists():
            self.create()
        name = self.qualify(table.location.name)
        version_uri = table.location.current_version().uri
        if not self.has(table.location.name):
            self._create_entry(name, table, version_uri)
        elif (registered_uri := self._registered_version(name, table)) != version_uri:
            if registered_uri is None:
                raise ValueError(
                    f"{name} exists and does not belong to {self.location.path}"
                )
            self.spark.sql(f"DROP TABLE {name}")
            self._create_entry(name, table, version_uri)
        elif batch:
            self._add_partitions(name, table, batch)
        else:
            self.spark.catalog.recoverPartitions(name)

    def drop(self, views: Sequence[str], tables: Sequence[Table]) -> None:
        """Drop the given views and tables, then drop the namespace if it is empty."""
        if not self.exists():
            return
        for view in views:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualify(view)}")
        for table in tables:
            name = self.qualify(table.location.name)
            if self.has(table.location.name) and self._registered_version(name, table):
                self.spark.sql(f"DROP TABLE {name}")
        if (
            self.spark.sql(f"SHOW TABLES IN {self.name}")
            .filter("NOT isTemporary")
            .isEmpty()
        ):
            # Dropping a database deletes its folder, so point it at a new, empty one first.
            temp_folder = ScratchFolder(self.location / _CATALOG_FOLDER).location
            self.spark.sql(
                f"ALTER DATABASE {self.name} SET LOCATION {_quote_literal(temp_folder.uri)}"
            )
            self.spark.sql(f"DROP DATABASE {self.name}")

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view, which is recomputed on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(name)} AS {query}")

    def _create_entry(self, name: str, table: Table, version_uri: str) -> None:
        self.spark.sql(f"""
            CREATE TABLE {name} ({schema_of(table.schema, **table.partitions).toDDL()})
            USING parquet
            PARTITIONED BY ({", ".join(table.partitions)})
            LOCATION {_quote_literal(version_uri)}
            TBLPROPERTIES ('featureloom.version' = {_quote_literal(version_uri)})
            """)
        if table.batches():
            self.spark.catalog.recoverPartitions(name)

    def _add_partitions(self, name: str, table: Table, batch: str) -> None:
        partition_specs = [f"{BATCH} = '{batch}'"]
        if table.time_column:
            folders = table.batch_folder(batch).names(f"{MONTH}=")
            months = (folder.removeprefix(f"{MONTH}=") for folder in folders)
            literals = (
                "NULL" if month == _NULL_PARTITION else f"'{month}'" for month in months
            )
            partition_specs = [
                f"{partition_specs[0]}, {MONTH} = {literal}" for literal in literals
            ]
        if partition_specs:
            partition_clauses = " ".join(
                f"PARTITION ({spec})" for spec in partition_specs
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")

    def _registered_version(self, name: str, table: Table) -> str | None:
        """Return a catalog entry's version URI, or None if the entry belongs to another table."""
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        version_uri = properties.get("featureloom.version", "")
        return version_uri if version_uri.startswith(f"{table.location.uri}/") else None


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
