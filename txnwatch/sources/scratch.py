"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import gc
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from txnwatch.session import defaulting, is_local
from txnwatch.sources.folders import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a step is materialized, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_STEPS_PER_GC = 3
_step_numbers: ContextVar[Iterator[int] | None] = ContextVar(
    "step_numbers", default=None
)


class IntermediateTables:
    """A context manager that tracks a computation's intermediate tables and deletes them on exit.

    Use the module-level `materialize` for results that must outlive the `with` block.
    """

    def __init__(self) -> None:
        self._written: dict[int, tuple[DataFrame, ManagedFolder]] = {}

    def __enter__(self) -> IntermediateTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*(table for table, _ in self._written.values()))

    def materialize(
        self, rows: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Materialize `rows` as an intermediate table, then release `replacing` if given."""
        spark = rows.sparkSession
        folder = ManagedFolder(
            spark, _application_folder(spark, shared_folder(spark)), "step"
        )
        table = _written(rows, f"{folder.path}/rows")
        self._written[id(table)] = table, folder
        self.release(replacing)
        return table

    def release(self, *tables: DataFrame | None) -> None:
        """Delete the given intermediate tables, ignoring any not tracked by this instance."""
        for table in tables:
            if id(table) in self._written:
                self._written.pop(id(table))[1].remove()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    return f"{_application_folder(spark, shared_folder(spark))}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives the optimizer the actual size.
    """
    return _written(rows, scratch_path(rows.sparkSession, "table"))


@contextmanager
def forgetting_finished_steps() -> Iterator[None]:
    """Run driver garbage collection after every `_STEPS_PER_GC` materializations in the block.

    Spark frees a completed step's plans and broadcasts only when they are garbage collected.
    Without periodic collection, they accumulate and grow the heap over a long chain of steps.
    """
    token = _step_numbers.set(count(1))
    try:
        yield
    finally:
        _step_numbers.reset(token)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def _written(rows: DataFrame, path: str) -> DataFrame:
    with defaulting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    if (step_counter := _step_numbers.get()) and next(
        step_counter
    ) % _STEPS_PER_GC == 0:
        _collect_garbage(rows.sparkSession)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _collect_garbage(spark: SparkSession) -> None:
    """Run Python GC before JVM GC, since uncollected DataFrames keep their JVM plans alive."""
    gc.collect()
    spark.sparkContext._jvm.java.lang.System.gc()


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "txnwatch")
    folder.remove_at_exit()
    return folder.path
