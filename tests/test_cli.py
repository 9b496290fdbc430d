"""Tests for the CLI and ad hoc SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import at, ids_of, rows_of
from txnwatch.cli import get_commands, main
from txnwatch.plans.adhoc import run_sql
from txnwatch.sources.store import Store


@pytest.fixture
def run(spark, handmade_source, tmp_path):
    def run_command(command: str, *options: str):
        main(
            [
                command,
                "--source",
                handmade_source,
                "--output",
                f"{tmp_path}/result",
                *options,
            ]
        )
        return spark.read.parquet(f"{tmp_path}/result")

    return run_command


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_commands()) <= set(capsys.readouterr().out.split())


def test_prints_result_without_output_option(spark, handmade_source, capsys):
    main(["account_types", "--source", handmade_source])
    assert "Fixed Deposit" in capsys.readouterr().out


def test_accepts_rule_threshold_options(run):
    assert ids_of(run("round_amounts", "--round-multiple", "100000")) == [402]


def test_job_accepts_target_and_date_options(spark, run, tmp_path):
    options = ("--account-type", "Current", "--today", "2024-03-03")
    run("dashboard_refresh", "--target", f"{tmp_path}/board", *options)
    trend = spark.read.parquet(Store(spark, f"{tmp_path}/board").folder("trend"))
    assert rows_of(trend, "total") == [(4,)]


def test_infers_sql_parameter_types(run):
    statement = "SELECT :a AS a, :b AS b, :c AS c, :d AS d, :e AS e"
    parameters = ["a=5", "b=0.10", "c=2024-03-10 02:30:00", "d=x=1", 'e="5"']
    result = run("run_sql", "--statement", statement, "--parameters", *parameters)
    assert rows_of(result) == [
        (5, Decimal("0.10"), at("2024-03-10 02:30:00"), "x=1", "5")
    ]


# Synthetic SQL injection payloads.
@pytest.mark.parametrize(
    "city", ["x' OR '1'='1", "x\\' OR true --", "Pune'; DROP VIEW alerts; --"]
)
def test_parameter_binding_prevents_sql_injection(spark, handmade_source, city):
    statement = "SELECT :city AS asked, count(*) AS n FROM accounts WHERE city = :city"
    assert rows_of(run_sql(spark, handmade_source, statement, {"city": city})) == [
        (city, 0)
    ]
