"""Read and write access to the bank's tables.

A source is a directory with one `<table>.parquet` file or directory per table. Jobs leave these
base tables unchanged and commit their changes under a target, so a small load never copies a large
table. The target records its source location and can itself be the source of any other job.
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from txnwatch.schema import STORED_TABLES, SUPPLIED_TABLES, Table
from txnwatch.sources.folders import HadoopFileSystem
from txnwatch.sources.store import Store, Writers, write_parquet

_SOURCE_NOTE = "_source"
_CATALOG_NOTE = "_catalog"


class Database(Store):
    """A store that overlays committed changes on a directory's base tables."""

    @classmethod
    def over(
        cls, spark: SparkSession, source: str, target: str | None = None
    ) -> Database:
        """Open `target` as a writable overlay on `source`. They may be the same directory."""
        database = cls(spark, target)
        source = HadoopFileSystem(spark, str(source)).absolute(str(source))
        saved_source = database._note(_SOURCE_NOTE)
        if source in (saved_source, database.folders.absolute(database.location)):
            return database
        if saved_source:
            raise ValueError(
                f"{database.location} holds changes to {saved_source}, not to {source}"
            )
        database._leave_note(_SOURCE_NOTE, source)
        return database

    def create_if_absent(self, table: Table, df: DataFrame) -> None:
        """Write `df` as the base table if none exists. Transactions are partitioned by day."""
        path = self._opening_path(table)
        if not self.folders.exists(path):
            with self.folders.staged(path) as staging:
                write_parquet(table.laid_out(df), table, staging)

    def enter_in_catalog(self, name: str | None = None) -> str:
        """Register the stored tables as views in a Spark catalog database and return its name.

        Subsequent commits refresh the views to point at the tables' new directories.
        """
        saved_name = self._note(_CATALOG_NOTE)
        if saved_name and name not in (None, saved_name):
            raise ValueError(
                f"{self.location} is in the catalog as {saved_name}, not as {name}"
            )
        location = self.folders.absolute(self.location)
        name = (
            name
            or saved_name
            or f"bank_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        )
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [name, location]
        )
        if unquote(self.spark.catalog.getDatabase(name).locationUri) != unquote(
            location
        ):
            raise ValueError(
                f"the catalog's database {name} does not lie at {self.location}"
            )
        if not saved_name:
            self._leave_note(_CATALOG_NOTE, name)
        for table in STORED_TABLES:
            self._refresh_views(name, table)
        return name

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this database or its source, even if empty."""
        if self.parts(table.name) or self.folders.exists(self._opening_path(table)):
            return True
        source = self._note(_SOURCE_NOTE)
        return bool(source) and Database(self.spark, source).has(table)

    def next_id(self, table: Table) -> int:
        """Return the maximum primary key plus one, or 1 if the table is empty."""
        max_id = self.read(table).agg(F.max(table.key)).first()[0]
        return 1 if max_id is None else max_id + 1

    def parents_of(self, table: Table) -> dict[Table, DataFrame]:
        """Read the tables referenced by the foreign keys of `table`."""
        return {
            field.parent: self.read(field.parent)
            for field in table.fields
            if field.parent
        }

    def _note(self, key: str) -> str | None:
        metadata_path = f"{self.location}/{key}/location"
        return (
            self.folders.read_text(metadata_path)
            if self.folders.exists(metadata_path)
            else None
        )

    def _leave_note(self, key: str, value: str) -> None:
        with self.folders.staged(f"{self.location}/{key}") as staging:
            self.folders.write_text(f"{staging}/location", value)

    def _commit(self, writers: Writers, *args, **kwargs) -> None:
        super()._commit(writers, *args, **kwargs)
        name = self._note(_CATALOG_NOTE)
        changed = {folder.partition("=")[2] for folder in writers}
        if name and self.spark.catalog.databaseExists(name):
            for table in (table for table in STORED_TABLES if table.name in changed):
                self._refresh_views(name, table)

    def _refresh_views(self, database: str, table: Table) -> None:
        def build_select(literal: str) -> str:
            casts = (
                f"CAST({literal or f.name} AS {f.type}) AS {f.name}"
                for f in table.fields
            )
            return f"SELECT {', '.join(casts)}"

        paths = [
            path for path in self._folders_of(table) if self.folders.holds_data(path)
        ]
        scans = [
            f"{build_select('')} FROM parquet.`{path.replace('`', '``')}`"
            for path in paths
        ]
        query = " UNION ALL ".join(scans) or f"{build_select('NULL')} WHERE false"
        view = f"`{database}`.{table.name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        for alias in (f"`{database}`.{alias}" for alias in table.aliases):
            if not self.spark.catalog.tableExists(alias):
                self.spark.sql(f"CREATE VIEW {alias} AS SELECT * FROM {view}")

    def _folders_of(self, table: Table) -> list[str]:
        parts = self.parts(table.name)
        base_paths = (
            [] if _replaces_base_table(table, parts) else [self._opening_path(table)]
        )
        return [self.folders.absolute(path) for path in base_paths + parts]

    def _scans(self, table: Table, parts: list[str]) -> list[DataFrame]:
        scans = super()._scans(table, parts)
        if not _replaces_base_table(table, parts):
            scans = self._opening_scans(table) + scans
        if any(table.partition in scan.columns for scan in scans):
            return [table.laid_out(scan) for scan in scans]
        return scans

    def _opening_path(self, table: Table) -> str:
        paths = [f"{self.location}/{name}.parquet" for name in table.names]
        return next(filter(self.folders.exists, paths), paths[0])

    def _opening_scans(self, table: Table) -> list[DataFrame]:
        path = self._opening_path(table)
        if self.folders.exists(path):
            return [self._scan_whole(table, path)]
        if source := self._note(_SOURCE_NOTE):
            return [
                Database(self.spark, source).read(table).withColumn("commit", lit(0))
            ]
        if table in SUPPLIED_TABLES:
            raise FileNotFoundError(f"there is no table at {path}")
        return []


def register_temp_views(spark: SparkSession, source: str) -> None:
    """Register each stored table's current snapshot as a temp view with only declared columns."""
    for table, df in zip(STORED_TABLES, read_tables(spark, source, *STORED_TABLES)):
        for name in table.names:
            df.select(*table.columns).createOrReplaceTempView(name)


def read_tables(spark: SparkSession, source: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from `source` with their declared schemas."""
    database = Database(spark, source)
    return [database.read(table) for table in tables]


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read a table from `source` with its declared schema."""
    return Database(spark, source).read(table)


def _replaces_base_table(table: Table, parts: list[str]) -> bool:
    return bool(parts) and parts[0].endswith(f"/replace={table.name}")
