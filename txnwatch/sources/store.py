"""Parquet table storage with atomic commits.

A job writes its tables to a hidden staging directory, then renames it to the next commit:

    <location>/commit=00000001/append=alerts/part-...parquet
    <location>/commit=00000002/replace=accounts/part-...parquet

A table consists of its latest `replace` directory plus subsequent `append` directories. Each
commit's manifest records these parts, so reads list no other directories, regardless of the number
of commits. Committed files are never modified or deleted, so readers are isolated from writers.
Only one job may write at a time, and the file system must support atomic directory renames, as it
must for a streaming checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from txnwatch.schema import Table
from txnwatch.session import run_concurrently
from txnwatch.sources.folders import HadoopFileSystem
from txnwatch.sources.scratch import scratch_path

Changes = Mapping[Table, DataFrame]

# Callbacks, keyed by directory name, that each write a new directory at the given path.
Writers = Mapping[str, Callable[[str], None]]

_MANIFEST_FILE = "_contents.json"


class Store:
    """A table store rooted at `location`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or scratch_path(spark, "output")).rstrip("/")
        self.folders = HadoopFileSystem(spark, self.location)
        self._commits = 0
        self._contents: dict[str, dict] = {"parts": {}, "progress": {}}

    def commit(
        self,
        *,
        append: Changes | None = None,
        replace: Changes | None = None,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically append to some tables, replace others and record a job's `progress`."""
        writers = {
            f"{mode}={table.name}": partial(write_parquet, df, table)
            for mode, changes in (("append", append), ("replace", replace))
            for table, df in (changes or {}).items()
        }
        self._commit(writers, progress)

    def commit_folders(self, writers: Writers) -> None:
        """Atomically replace named directories of any format, such as exports or models."""
        self._commit({f"replace={name}": write for name, write in writers.items()})

    def compact(self, tables: Iterable[Table], most_folders: int) -> None:
        """Merge the most recent parts of each table that has at least `most_folders` parts.

        The merged part is sorted for lookups. An older part is included only if it spans at most
        twice as many commits as all later parts, which keeps write amplification logarithmic.
        """
        writers, superseded = {}, []
        for table in tables:
            parts = self.parts(table.name)
            if (
                len(parts) >= most_folders
                and len(to_merge := _select_parts_to_compact(parts)) > 1
            ):
                sort_column = table.lookup_column or table.key
                df = self._combined(table, Store._scans(self, table, to_merge))
                df = df.repartitionByRange(sort_column, table.key).sortWithinPartitions(
                    sort_column
                )
                writers[f"append={table.name}"] = partial(write_parquet, df, table)
                superseded += to_merge
        if writers:
            self._commit(writers, superseded=superseded)

    def folder(self, name: str) -> str:
        """Return the path of the latest directory committed as `name` by `commit_folders`."""
        parts = self.parts(name)
        if not parts:
            raise FileNotFoundError(f"{self.location} holds no {name}")
        return parts[-1]

    def publish(self, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically replace a set of result tables and read them back from storage."""
        tables = {Table.like(name, df): df for name, df in results.items()}
        self.commit(replace=tables)
        return {table.name: self.read(table) for table in tables}

    def progress(self, job: str) -> int:
        """Return the job's last committed step so it can resume, or -1 if there is none."""
        return self._current()["progress"].get(job, -1)

    def parts(self, name: str) -> list[str]:
        """Return the directories in a table's current snapshot, oldest first."""
        return [
            f"{self.location}/{part}" for part in self._current()["parts"].get(name, [])
        ]

    def read(self, table: Table) -> DataFrame:
        """Read a table's current snapshot with its declared schema; empty if never written."""
        return self._combined(table, self._scans(table, self.parts(table.name)))

    def _combined(self, table: Table, scans: list[DataFrame]) -> DataFrame:
        if not scans:
            return table.no_rows(self.spark)
        df = reduce(DataFrame.unionByName, scans)
        if table.upsert_key:
            dedup_window = Window.partitionBy(*table.upsert_key).orderBy(desc("commit"))
            df = df.withColumn("age", row_number().over(dedup_window)).filter("age = 1")
        return table.conform(df)

    def _current(self) -> dict[str, dict]:
        """Return the latest manifest, found by exponential search over gapless commit numbers."""
        latest, step = self._commits, 1
        while step:
            if self.folders.exists(f"{self.location}/{_commit_name(latest + step)}"):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        if latest > self._commits:
            text = self.folders.read_text(
                f"{self.location}/{_commit_name(latest)}/{_MANIFEST_FILE}"
            )
            self._contents, self._commits = json.loads(text), latest
        return self._contents

    def _commit(
        self,
        writers: Writers,
        progress: Mapping[str, int] | None = None,
        superseded: Collection[str] = (),
    ) -> None:
        previous = self._current()
        commit = _commit_name(self._commits + 1)
        parts = dict(previous["parts"])
        for folder in writers:
            mode, _, name = folder.partition("=")
            existing = parts.get(name, []) if mode == "append" else []
            retained = [
                part for part in existing if f"{self.location}/{part}" not in superseded
            ]
            parts[name] = [*retained, f"{commit}/{folder}"]
        manifest = {
            "parts": parts,
            "progress": {**previous["progress"], **(progress or {})},
        }
        with self.folders.staged(f"{self.location}/{commit}") as staging:
            self.folders.write_text(f"{staging}/{_MANIFEST_FILE}", json.dumps(manifest))
            writes = [
                partial(write, f"{staging}/{name}") for name, write in writers.items()
            ]
            run_concurrently(self.spark, writes)

    def _scans(self, table: Table, parts: list[str]) -> list[DataFrame]:
        appended = [part for part in parts if part.endswith(f"/append={table.name}")]
        scans = [
            self._scan_whole(table, part) for part in parts[:1] if part not in appended
        ]
        if appended:
            reader = self.spark.read.schema(f"{table.ddl}, commit int")
            scans.append(
                reader.option("basePath", self.location)
                .parquet(*appended)
                .drop("append")
            )
        return scans

    def _scan_whole(self, table: Table, path: str) -> DataFrame:
        return (
            self.spark.read.schema(table.ddl).parquet(path).withColumn("commit", lit(0))
        )


def write_parquet(rows: DataFrame, table: Table, path: str) -> None:
    """Write `rows` to a new directory, partitioned by the table's partition column if present."""
    rows = table.conform(rows)
    if table.partition in rows.columns:
        # Rebalance to group each partition value into its own files and split skewed partitions.
        rows.hint("rebalance", table.partition).write.partitionBy(
            table.partition
        ).parquet(path)
    else:
        rows.write.parquet(path)


def _commit_name(version: int) -> str:
    return f"commit={version:08d}"


def _select_parts_to_compact(parts: list[str]) -> list[str]:
    versions = [
        0,
        *(int(part.rpartition("/commit=")[2].partition("/")[0]) for part in parts),
    ]
    start = len(parts) - 1
    while start > 0 and parts[start - 1].rpartition("/")[2].startswith("append="):
        if versions[start] - versions[start - 1] > 2 * (versions[-1] - versions[start]):
            break
        start -= 1
    return parts[start:]
