"""Synthetic accounts and transactions at any scale, for demos and load tests.

Every value is generated on the executors from the seed and the row ID, so the output is
deterministic for a given seed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    lit,
    make_dt_interval,
    to_date,
    when,
)

from txnwatch.functions.clock import SECONDS_PER_DAY, timestamp_literal
from txnwatch.functions.draws import DEFAULT_SEED, SeededRandom
from txnwatch.operators.numbering import assign_ids, mark_exact_sample
from txnwatch.schema import ACCOUNT_TYPES, ACCOUNTS, TRANSACTIONS, TXN_TYPES

# Word lists for generating customer names, company names and cities.
_GIVEN_NAMES = (
    "Aarav",
    "Anita",
    "Dev",
    "Farah",
    "Ishaan",
    "Kavya",
    "Meera",
    "Rohan",
    "Tara",
)
_FAMILY_NAMES = (
    "Bose",
    "Desai",
    "Gill",
    "Iyer",
    "Khan",
    "Menon",
    "Patel",
    "Rao",
    "Sharma",
)
_BUSINESS_TYPES = (
    "Books",
    "Chemists",
    "Foods",
    "Fuels",
    "Motors",
    "Textiles",
    "Traders",
    "Travels",
)
_CITIES = (
    "Agra",
    "Bhopal",
    "Chennai",
    "Delhi",
    "Jaipur",
    "Kochi",
    "Mumbai",
    "Patna",
    "Pune",
)

# Ranges and probabilities for the generated values.
_ACCOUNT_AGE_DAYS = (365, 3_652)
_BALANCE_RANGE = (500, 500_000)
_HISTORY_DAYS = 730
_AMOUNT_RANGE = (10, 150_000)
_NO_MERCHANT_SHARE = 0.2
_FLAGGED_ELSEWHERE_SHARE = 0.4


def synthetic_accounts(
    spark: SparkSession, count: int, today: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate `count` accounts opened between one and ten years before `today`."""
    rng = SeededRandom("account_id", seed)
    name_parts = rng.one_of("given", _GIVEN_NAMES), rng.one_of("family", _FAMILY_NAMES)
    age_days = rng.integer("age", *_ACCOUNT_AGE_DAYS).cast("int")
    column_exprs = {
        "customer_name": concat_ws(" ", *name_parts),
        "account_type": rng.one_of("account_type", ACCOUNT_TYPES),
        "branch": concat(_random_company_name(rng, "branch"), lit(" Branch")),
        "city": rng.one_of("home", _CITIES),
        "opened_date": date_sub(to_date(timestamp_literal(today)), age_days),
        "balance": _random_amount(rng, "balance", *_BALANCE_RANGE),
    }
    ids = spark.range(1, count + 1).toDF("account_id")
    return ACCOUNTS.conform(ids.withColumns(column_exprs))


def synthetic_transactions(
    accounts: DataFrame,
    count: int,
    today: date,
    flag_rate: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate `count` transactions uniformly across `accounts` and the two years before `today`.

    Exactly `flag_rate` of them are flagged, and only some of those occur outside the home city.
    """
    account_count = accounts.count()
    if count and not account_count:
        raise ValueError("transactions need at least one account")
    rng = SeededRandom("txn_id", seed)
    indexed_accounts = assign_ids(
        accounts.select("account_id", "city"), "holder", ["account_id"]
    )
    ids = accounts.sparkSession.range(1, count + 1).toDF("txn_id")
    transactions = (
        mark_exact_sample(ids, "txn_id", flag_rate, seed)
        .withColumn("holder", rng.integer("holder", 1, account_count))
        .join(indexed_accounts, "holder")
    )
    age_seconds = rng.integer("time", 0, _HISTORY_DAYS * SECONDS_PER_DAY)
    use_random_city = col("picked") & rng.chance("elsewhere", _FLAGGED_ELSEWHERE_SHARE)
    has_merchant = ~rng.chance("no_merchant", _NO_MERCHANT_SHARE)
    column_exprs = {
        "txn_date": timestamp_literal(today) - make_dt_interval(secs=age_seconds),
        "amount": _random_amount(rng, "amount", *_AMOUNT_RANGE),
        "txn_type": rng.one_of("txn_type", TXN_TYPES),
        "merchant": when(has_merchant, _random_company_name(rng, "merchant")),
        "city": when(use_random_city, rng.one_of("visited", _CITIES)).otherwise(
            col("city")
        ),
        "is_flagged": col("picked"),
    }
    return TRANSACTIONS.conform(transactions.withColumns(column_exprs))


def _random_company_name(rng: SeededRandom, salt: str) -> Column:
    owner = rng.one_of(f"{salt}_owner", _FAMILY_NAMES)
    return concat_ws(" ", owner, rng.one_of(f"{salt}_trade", _BUSINESS_TYPES))


def _random_amount(rng: SeededRandom, salt: str, low: int, high: int) -> Column:
    return rng.integer(salt, low * 100, high * 100).cast("decimal(15,0)") / 100
