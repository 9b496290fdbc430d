"""Tests for commits, scratch storage, file formats, JDBC and synthetic data."""

from __future__ import annotations

import gzip
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.support import assert_same_rows, ids_of, rows_of, txn, write_source
from txnwatch.jobs import setup
from txnwatch.plans import integrity, worklists
from txnwatch.schema import (
    ACCOUNT_TYPES,
    ACCOUNTS,
    ALERTS,
    TRANSACTIONS,
    TXN_TYPES,
    Table,
)
from txnwatch.sources import scratch
from txnwatch.sources.database import Database, read_table
from txnwatch.sources.files import FILE_FORMATS, read_files, write_files
from txnwatch.sources.folders import HadoopFileSystem
from txnwatch.sources.store import Store
from txnwatch.sources.synthetic import synthetic_accounts, synthetic_transactions

NUMBERS = Table.of("numbers", id="bigint")
OTHERS = Table.of("others", id="bigint")
TODAY = date(2025, 12, 31)


def test_read_returns_latest_replace_and_subsequent_appends(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(append={NUMBERS: spark.range(1)})
    earlier_snapshot = store.read(NUMBERS)
    store.commit(replace={NUMBERS: spark.range(5, 7)})
    store.commit(append={NUMBERS: spark.range(9, 10)}, progress={"count": 3})

    assert ids_of(store.read(NUMBERS), "id") == [5, 6, 9]
    assert ids_of(earlier_snapshot, "id") == [0]
    assert (store.progress("count"), store.progress("other")) == (3, -1)


def test_failed_commit_leaves_no_partial_writes(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(replace={NUMBERS: spark.range(1)})
    failing = spark.range(3).select(raise_error("lost").alias("id"))

    with pytest.raises(Exception, match="lost"):
        store.commit(replace={NUMBERS: spark.range(5, 7), OTHERS: failing})

    assert ids_of(store.read(NUMBERS), "id") == [0]
    assert [path.name for path in tmp_path.iterdir()] == ["commit=00000001"]


def test_compaction_bounds_number_of_folders_to_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Store, "_scans", lambda *_: [])
    monkeypatch.setattr("txnwatch.sources.store.write_parquet", lambda *_: None)
    monkeypatch.delattr(HadoopFileSystem, "matching")
    store = Store(spark, tmp_path)
    df = spark.range(1)
    folder_counts = []
    for batch in range(1, 501):
        store.commit(append={NUMBERS: df}, progress={"count": batch})
        folder_counts.append(len(store.parts(NUMBERS.name)))
        store.compact([NUMBERS], most_folders=25)

    assert max(folder_counts) == max(folder_counts[:50]) == 25
    assert Store(spark, tmp_path).progress("count") == 500


def test_compaction_preserves_rows_and_latest_record_per_key(spark, tmp_path):
    store = Store(spark, tmp_path)
    latest = NUMBERS.extended("latest", batch="int").keyed_by("id")
    for batch in range(6):
        df = spark.range(batch, batch + 2).selectExpr("id", f"{batch} AS batch")
        store.commit(**{"append" if batch else "replace": {NUMBERS: df, latest: df}})
        if batch in (2, 5):
            store.compact([NUMBERS, latest], most_folders=3)

    assert [len(store.parts(table.name)) for table in (NUMBERS, latest)] == [2, 2]
    assert ids_of(store.read(NUMBERS), "id") == sorted([*range(6), *range(1, 7)])
    assert sorted(rows_of(store.read(latest))) == [(n, min(n, 5)) for n in range(7)]


def test_target_rejects_different_source(
    spark, handmade_source, empty_source, tmp_path
):
    Database.over(spark, handmade_source, tmp_path)
    with pytest.raises(ValueError, match="holds changes to"):
        Database.over(spark, empty_source, tmp_path)


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="alerts.parquet"):
        read_table(spark, tmp_path, ALERTS)


def test_conform_defaults_missing_columns_and_preserves_nulls(spark, handmade_source):
    stored = read_table(spark, handmade_source, TRANSACTIONS).where("txn_id = 404")
    defaulted = TRANSACTIONS.conform(stored.drop("merchant", "is_flagged"))
    assert rows_of(defaulted, "merchant", "is_flagged") == [(None, 0)]
    assert rows_of(TRANSACTIONS.conform(stored), "is_flagged") == [(None,)]
    with pytest.raises(ValueError, match="needs the column city"):
        TRANSACTIONS.conform(stored.drop("city"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = scratch.materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_export_round_trips_edge_case_strings_and_timestamps(
    spark, tmp_path, file_format
):
    # Synthetic values that exercise parser edge cases.
    texts = [
        None,
        "",
        " ",
        "NULL",
        "\\N",
        '"',
        '""',
        '\\"',
        "a,b",
        "#",
        "\r",
        "\n",
        "a\r\nb",
    ]
    texts += ["\x00", "﻿a", " ", "é", "\t🛒 ", "x" * 70_000]
    times = [
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00.000001",
        "0001-01-01",
        "1582-10-10",
    ]
    rows = [
        txn(
            i,
            1,
            times[i % len(times)],
            "-9999999999999.99",
            merchant=text,
            is_flagged=None,
        )
        for i, text in enumerate(texts)
    ]
    original = read_table(
        spark, write_source(tmp_path, {TRANSACTIONS: rows}), TRANSACTIONS
    )

    write_files(original, TRANSACTIONS, file_format, f"{tmp_path}/export")

    reloaded = read_files(spark, TRANSACTIONS, file_format, f"{tmp_path}/export")
    assert_same_rows(rows_of(reloaded), [tuple(row.values()) for row in rows])


@pytest.mark.parametrize(
    ("file_format", "start"), [("csv", b"txn_id,"), ("json", b'{"txn_id":')]
)
def test_text_exports_are_compressed(spark, tmp_path, file_format, start):
    rows = [txn(n, n % 9, "2025-01-01", n) for n in range(2_000)]
    original = read_table(
        spark, write_source(tmp_path, {TRANSACTIONS: rows}), TRANSACTIONS
    )

    write_files(original, TRANSACTIONS, file_format, f"{tmp_path}/export")

    (compressed,) = (path.read_bytes() for path in (tmp_path / "export").glob("part-*"))
    text = gzip.decompress(compressed)
    assert text.startswith(start) and 3 * len(compressed) < len(text)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_extreme_timestamps_and_duplicates_round_trip_without_pattern(
    spark, tmp_path, file_format
):
    times = [
        "-0001-12-31 23:59:59.999999",
        "0000-01-01",
        "1969-12-31 23:59:59.00001",
        None,
    ]
    times += [
        "9999-12-31 23:59:59.999999",
        "+10000-01-01",
        "+294247-01-10 04:00:54.775807",
    ]
    rows = [
        txn(txn_id, 1, None, merchant=time) for time in times for txn_id in (1, 1, None)
    ]
    original = read_table(
        spark, write_source(tmp_path, {TRANSACTIONS: rows}), TRANSACTIONS
    )
    original = original.withColumn("txn_date", original.merchant.cast("timestamp_ntz"))

    write_files(original, TRANSACTIONS, file_format, f"{tmp_path}/export")

    reloaded = read_files(spark, TRANSACTIONS, file_format, f"{tmp_path}/export")
    assert reloaded.count() == len(rows) and original.exceptAll(reloaded).isEmpty()
    options = reloaded._jdf.queryExecution().analyzed().relation().options()
    assert not options.contains("timestampNTZFormat")


@pytest.mark.parametrize(
    "time", ["soon", "2025-02-30T10:00:00", "2025-01-01T10:00:00+05:30"]
)
@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_invalid_timestamp_ntz_raises(spark, tmp_path, file_format, time):
    # Synthetic files with a deliberately invalid timestamp.
    contents = {
        "csv": f"{','.join(TRANSACTIONS.columns)}\n1,1,{time},1,ATM,,Pune,0\n",
        "json": f'{{"txn_id": 1, "txn_date": "{time}"}}\n',
    }
    (tmp_path / "part").write_text(contents[file_format])
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING|FAILED_READ_FILE"):
        read_files(spark, TRANSACTIONS, file_format, str(tmp_path)).collect()


def test_synthetic_data_is_in_range_and_independent_of_partitioning(spark):
    accounts = synthetic_accounts(spark, 200, TODAY)
    transactions = synthetic_transactions(accounts, 4_000, TODAY).toArrow()
    regenerated = synthetic_transactions(accounts.repartition(3), 4_000, TODAY)
    assert_same_rows(rows_of(regenerated), rows_of(transactions))

    accounts_pdf = accounts.toArrow().to_pandas()
    txns_pdf = transactions.to_pandas()
    assert set(accounts_pdf.account_type) == set(ACCOUNT_TYPES)
    assert accounts_pdf.balance.between(500, 500_000).all()
    assert accounts_pdf.opened_date.between(date(2016, 1, 1), date(2024, 12, 31)).all()
    assert set(txns_pdf.txn_type) == set(TXN_TYPES)
    assert set(txns_pdf.account_id) == set(accounts_pdf.account_id)
    assert txns_pdf.amount.between(10, 150_000).all()
    assert txns_pdf.txn_date.between(datetime(2024, 1, 1), datetime(2025, 12, 31)).all()
    assert txns_pdf.merchant.isna().mean() == pytest.approx(0.2, abs=0.03)


def test_synthetic_transactions_match_stored_accounts(
    spark, awkward_source, empty_source
):
    home_cities = dict(
        rows_of(read_table(spark, awkward_source, ACCOUNTS), "account_id", "city")
    )
    txns_pdf = setup.generate_transactions(spark, awkward_source).toArrow().to_pandas()

    assert sorted(txns_pdf.txn_id) == list(range(1, 100 * len(home_cities) + 1))
    assert set(txns_pdf.account_id) == set(home_cities)
    assert txns_pdf.is_flagged.sum() == 5 * len(home_cities)
    mismatch = txns_pdf.city != txns_pdf.account_id.map(home_cities)
    assert mismatch.groupby(txns_pdf.is_flagged).mean().tolist() == [
        0,
        pytest.approx(0.4, abs=0.12),
    ]
    assert rows_of(setup.generate_transactions(spark, empty_source)) == []


def test_seeded_database_passes_integrity_audit_and_has_one_alert_per_flag(
    spark, tmp_path
):
    counts = setup.seed_bank_database(
        spark, tmp_path, accounts=10, transactions=100, flag_rate=0.3
    )

    assert rows_of(counts) == [(10, 100, 30, 30, Decimal("30.0"))]
    assert set(
        rows_of(integrity.stored_table_audit(spark, tmp_path), "violations")
    ) == {(0,)}
    assert set(
        rows_of(worklists.city_mismatches_all(spark, tmp_path), "is_flagged")
    ) == {(1,)}
