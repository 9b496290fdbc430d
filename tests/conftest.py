"""Shared pytest fixtures for the SparkSession and source data directories."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward, handmade
from tests.support import account, write_source
from txnwatch.operators.cuts import SLICE_ROWS_SETTING
from txnwatch.schema import ACCOUNTS, ALERTS, TRANSACTIONS
from txnwatch.session import get_session
from txnwatch.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST for the session and the JVM to expose unintended conversions.
    time_zone = "America/New_York"
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone={time_zone} -XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def thin_slices(configure):
    """Lower the slice size so that even small inputs span multiple slices."""
    configure(SLICE_ROWS_SETTING, 3)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def handmade_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("handmade"), handmade.tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["typical_source", "awkward_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows. Only account 1 exists unless `tables` overrides accounts."""

    def run_query(query, transactions, alerts=(), tables=None, **options):
        base_tables = {
            ACCOUNTS: [account(1)],
            TRANSACTIONS: transactions,
            ALERTS: list(alerts),
        }
        return query(
            spark, write_source(tmp_path, base_tables | (tables or {})), **options
        )

    return run_query


@pytest.fixture
def stopped(monkeypatch):
    """Run a job and inject a failure after `commits` successful commits.

    The job fails just before its next commit, or right after the last one if `just_after` is set.
    """

    def run_until_failure(
        job: Callable[[], object], commits: int, just_after: bool = False
    ) -> None:
        original_commit, completed = Store.commit, []

        def commit_or_fail(store: Store, **changes) -> None:
            if len(completed) < commits:
                completed.append(original_commit(store, **changes))
                if len(completed) < commits or not just_after:
                    return
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(Store, "commit", commit_or_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                job()

    return run_until_failure


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, str, list[str]]]:
    """Capture the path, physical plan and columns of every Parquet write in a test."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str, **options) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        captured_writes.append((path, plan, writer._df.columns))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured_writes
