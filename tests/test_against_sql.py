"""Compare every query and job that can be expressed in plain SQL with its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from txnwatch import crosscheck, presets
from txnwatch.cli import get_commands
from txnwatch.operators.cuts import SLICE_ROWS_SETTING
from txnwatch.session import defaulting

COMMANDS = {
    name: getattr(presets, name, command) for name, command in get_commands().items()
}
STATEMENTS = crosscheck.load_statements()
ORDERED_COMMANDS = {
    "volume_by_account_type",
    "high_frequency_accounts",
    "amount_outliers",
    "rapid_transactions",
    "city_mismatches",
    "alert_summary",
    "account_types",
    "flagged_by_account_type",
    "daily_trend",
    "daily_trend_filtered",
    "alerts_by_rule",
    "recent_alerts",
    "high_frequency_detail",
}

# Force small tables through the code paths used for large ones.
LARGE_DATA_CONFIG = {
    SLICE_ROWS_SETTING: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    source = request.getfixturevalue(f"{tables}_source")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    names = [case["name"] for case in cases if case["tables"] == tables]

    def compare(name: str) -> int:
        df = COMMANDS[name](spark, source)
        return assert_matches_sql(
            df, source, STATEMENTS[name], ordered=name in ORDERED_COMMANDS
        )

    settings = LARGE_DATA_CONFIG if tables == "awkward" else {}
    with defaulting(spark, settings), ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(compare, name) for name in names}


@pytest.mark.parametrize("name", sorted(COMMANDS.keys() & STATEMENTS.keys()))
def test_matches_reference_sql(comparisons, tables, name):
    row_count = comparisons[name].result()
    assert row_count > 0 or tables == "empty"
