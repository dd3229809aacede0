"""Small hand-built books for the operator tests.

The edge book has twelve accounts with NULLs, a zero and a negative balance,
a region with a quote in its name and hand-checked expected values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schema import STAGED_SCHEMA

# id, risk, region, type, balance, deposits, withdrawals, investments, loan, rate, income
EDGE_ROWS = [
    (1, "Low", "North", "checking", 1000, 500, 200, 100, 10000, "0.05", 50000),
    (2, "Low", "South", "savings", 2000, 300, 400, 0, 20000, "0.04", 40000),
    (3, "Medium", "North", "credit", 3000, 100, 100, 600, 30000, "0.10", 60000),
    (4, "Medium", "South", "investment", 4000, 900, 100, 2000, 5000, "0.08", 100000),
    (5, "High", "North", "checking", 5000, 0, 700, 500, 40000, "0.12", 20000),
    (6, "High", "South", "savings", 5000, 250, 50, 1000, 15000, "0.06", 50000),
    (7, "Low", "O'Hara", "credit", 0, 50, 150, 10, 8000, "0.15", 80000),
    (8, "Medium", "North", "investment", -500, 0, 500, 0, 12000, "0.20", 30000),
    (9, "High", None, "checking", None, 100, None, 0, 9000, "0.07", 90000),
    (10, None, "South", "savings", 10000, 1000, 0, 5000, 25000, None, 0),
    (11, "Low", "North", "investment", 20000, 4000, 1000, 15000, 60000, "0.03", 100000),
    (12, "High", "South", "credit", 50000, 2000, 5000, 10000, 70000, "0.09", 70000),
]


def _money(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"))


def staged_row(cid, risk, region, acct_type, balance, deposits, withdrawals, investments,
               loan, rate, income, account_id=None):
    values = {
        "transaction_description": f"payment, ref {cid}",
        "customer_id": cid, "age": 40, "occupation": "analyst", "risk_tolerance": risk,
        "investment_goals": "growth", "education_level": "bachelor", "marital_status": "single",
        "dependents": 1, "region": region, "financial_history": "good", "sector": "retail",
        "income_level": _money(income), "employment_history": "5 years",
        "address": "1 Main St", "account_id": account_id if account_id is not None else cid + 100,
        "balance": _money(balance), "deposits": _money(deposits),
        "withdrawals": _money(withdrawals), "transfers": _money(0),
        "international_transfers": _money(0), "investments": _money(investments),
        "account_type": acct_type, "transaction_threshold": _money(1000),
        "loan_amount": _money(loan), "loan_purpose": "home", "employment_status": "employed",
        "loan_term": 12, "interest_rate": None if rate is None else Decimal(rate).quantize(
            Decimal("0.000001")),
        "loan_status": "approved", "ts_dates": "['2024-01-01']", "ts_transactions": "[1.5]",
        "ts_repayments": "[1.0]",
    }
    return tuple(values[f.name] for f in STAGED_SCHEMA.fields)


def edge_staged(spark: SparkSession, rows=EDGE_ROWS) -> DataFrame:
    return spark.createDataFrame([staged_row(*r) for r in rows], STAGED_SCHEMA)


def edge_metrics(spark: SparkSession, rows=EDGE_ROWS) -> DataFrame:
    from ledgerlens.plans import models as m

    staged = edge_staged(spark, rows)
    return m.account_metrics(m.account_spine(m.account_snapshot(staged), m.dim_customer(staged),
                                             m.dim_account(staged)))


def balances_frame(spark: SparkSession, balances, extra=None) -> DataFrame:
    """A metrics-like frame with just keys and balances (and an optional group)."""
    rows = []
    for i, b in enumerate(balances):
        rows.append((i + 1, i + 1001, None if b is None else _money(b),
                     None if extra is None else extra[i]))
    return spark.createDataFrame(
        rows, "customer_id long, account_id long, balance decimal(18,2), region string")
