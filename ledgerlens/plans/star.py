"""Star schema at its grain, and what depends on single customers.

The staged dimensions keep a row for every staged row. Here a customer, an account and
a pair of both have one row each, so no account counts twice in any figure.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.book_history import first_dates
from ledgerlens.operators.customer_history import PROFILE
from ledgerlens.operators.ranking import SortKey, weighted_rank
from ledgerlens.plans.models import account_metrics
from ledgerlens.sources.landing import stage

MEASURES = ["balance", "deposits", "withdrawals", "investments", "loan_amount", "interest_rate"]
TOP_FRACTION = Decimal("0.10")


def star_schema(records: DataFrame, extracts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Customers, accounts and facts, with one row per customer_id, account_id and pair of both.

    Descriptions are each the newest known value on any line of the customer or account;
    measures come from the pair's newest line as they stand. Newest is the latest file date, then
    the greatest file name and line number. Repeated lines change nothing.
    """
    lines = stage(records.join(first_dates(extracts), "source_file"), keep=("as_of_date", "source_file", "line_no")) \
        .withColumn("age_order", F.struct("as_of_date", "source_file", "line_no"))

    def newest(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("age_order"))).alias(column)

    customers = lines.where("customer_id is not null").groupBy("customer_id").agg(*map(newest, PROFILE))
    accounts = lines.where("account_id is not null").groupBy("account_id") \
        .agg(newest("account_type"), newest("transaction_threshold"))
    facts = lines.where("customer_id is not null and account_id is not null").groupBy("customer_id", "account_id") \
        .agg(F.max_by(F.struct(*MEASURES), "age_order").alias("line")).select("customer_id", "account_id", "line.*")
    return customers, accounts, facts


def star_metrics(customers: DataFrame, accounts: DataFrame, facts: DataFrame) -> DataFrame:
    """Each pair with its customer's tier, region and income, its account's type, and derived metrics."""
    joined = facts.join(customers.select("customer_id", "risk_tolerance", "region", "income_level"), "customer_id") \
        .join(accounts.select("account_id", "account_type"), "account_id")
    return account_metrics(joined.select("customer_id", "account_id", "risk_tolerance", "region", "account_type",
                                         *MEASURES, "income_level"))


def exit_impact(staged: DataFrame, dims: list[str], fraction: Decimal = TOP_FRACTION) -> DataFrame:
    """What each segment would lose if the largest `fraction` of customers left with all their accounts.

    One row per dimension and value. Customers are ranked by the sum of their non-negative
    balances, the lower customer_id first among equals.
    """
    money = lambda c: F.coalesce(F.sum(c), F.lit(0))
    flow = F.col("deposits") - F.col("withdrawals")
    sums = {"accounts": F.count(F.lit(1)), "balance": money(F.col("balance")), "loan_amount": money(F.col("loan_amount")),
            "net_flow": money(flow)}
    rows = staged.where("customer_id is not null")
    # A customer with many accounts becomes a few rows before any join.
    held = rows.groupBy("customer_id", *dims).agg(
        *[c.alias(name) for name, c in sums.items()], money(F.when(F.col("balance") >= 0, F.col("balance"))).alias("held"))
    customers = held.groupBy("customer_id").agg((-F.sum("held")).alias("smallness"))
    ranked = weighted_rank(customers, [SortKey("smallness"), SortKey("customer_id")])
    leaving = ranked.select("customer_id", (F.col("rank_before") < F.ceil(
        F.col("group_weight").cast("decimal(38,0)") * F.lit(fraction))).alias("leaves"))
    by_value = held.join(leaving, "customer_id").select(
        "leaves", *sums, F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])))
    kinds = {"accounts": "long", "balance": "decimal(28,2)", "loan_amount": "decimal(28,2)", "net_flow": "decimal(29,2)"}
    total = lambda name, part: F.coalesce(F.sum(part), F.lit(0)).cast(kinds[name])
    return by_value.groupBy("dimension", "value").agg(
        *[total(name, F.col(name)).alias("accounts" if name == "accounts" else f"total_{name}") for name in sums],
        *[total(name, F.when(F.col("leaves"), F.col(name))).alias(f"lost_{name}") for name in sums])
