"""The modelled layer: staged book, dimensions, fact, spine, metrics and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.exprs import mean, safe_ratio
from ledgerlens.operators import concentration as conc
from ledgerlens.operators.ranking import SortKey, tile_start, weighted_rank
from ledgerlens.sources.landing import stage

BALANCE_SUM = T.DecimalType(28, 2)

CUSTOMER_COLUMNS = [
    "customer_id", "age", "occupation", "risk_tolerance", "investment_goals",
    "education_level", "marital_status", "dependents", "region", "sector",
    "income_level", "employment_history", "employment_status", "financial_history",
]
ACCOUNT_COLUMNS = ["account_id", "account_type", "transaction_threshold"]
FACT_COLUMNS = [
    "customer_id", "account_id", "balance", "deposits", "withdrawals", "transfers",
    "international_transfers", "investments", "loan_amount", "interest_rate",
    "loan_purpose", "loan_term", "loan_status", "transaction_description",
    "ts_dates", "ts_transactions", "ts_repayments",
]
SPINE_COLUMNS = [
    "customer_id", "account_id", "risk_tolerance", "region", "account_type", "balance",
    "deposits", "withdrawals", "investments", "loan_amount", "interest_rate", "income_level",
]


def stage_accounts(book: DataFrame) -> DataFrame:
    """Staging model: the current book under staged names, values unchanged."""
    return stage(book)


def dim_customer(staged: DataFrame) -> DataFrame:
    """Customer dimension: one row per staged row (no dedupe), address left out."""
    return staged.select(*CUSTOMER_COLUMNS)


def dim_account(staged: DataFrame) -> DataFrame:
    """Account dimension: account type and transaction threshold per staged row."""
    return staged.select(*ACCOUNT_COLUMNS)


def account_snapshot(staged: DataFrame) -> DataFrame:
    """Fact table: keys, measures, loan descriptors and the raw series strings."""
    return staged.select(*FACT_COLUMNS)


def account_spine(fact: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fact joined to both dimensions on their keys (inner; NULL keys drop out).

    Dimensions are not deduplicated, so a fact row whose customer appears m
    times and whose account appears k times yields m * k rows. Both joins are
    shuffle joins on fact-sized inputs; adaptive execution splits skewed keys.
    """
    f = fact.alias("f")
    c = customers.alias("c")
    a = accounts.alias("a")
    joined = (f.join(c, F.col("f.customer_id") == F.col("c.customer_id"))
              .join(a, F.col("f.account_id") == F.col("a.account_id")))
    return joined.select(
        F.col("f.customer_id").alias("customer_id"), F.col("f.account_id").alias("account_id"),
        F.col("c.risk_tolerance").alias("risk_tolerance"), F.col("c.region").alias("region"),
        F.col("a.account_type").alias("account_type"),
        *[F.col(f"f.{m}").alias(m) for m in ("balance", "deposits", "withdrawals",
                                            "investments", "loan_amount", "interest_rate")],
        F.col("c.income_level").alias("income_level"))


def account_metrics(spine: DataFrame) -> DataFrame:
    """Spine plus net flow and three guarded ratios (double; NULL on 0 or NULL)."""
    return spine.withColumns({
        "net_flow": F.col("deposits") - F.col("withdrawals"),
        "loan_to_income": safe_ratio(F.col("loan_amount"), F.col("income_level")),
        "loan_to_balance": safe_ratio(F.col("loan_amount"), F.col("balance")),
        "investment_to_balance": safe_ratio(F.col("investments"), F.col("balance")),
    })




def portfolio_by_risk(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """KPI per risk tier: counts, balances, loans, mean net flow, loan-weighted rate.

    A fact row counts under the tier of every row of its customer. Facts are totalled per
    customer and tiers counted per customer before they meet, so a customer with m rows on
    both sides doesn't make m * m.
    """
    flow = F.col("deposits") - F.col("withdrawals")
    held = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance").alias("balance"), F.count("balance").alias("balances"),
        F.sum("loan_amount").alias("loans"), F.sum(flow).alias("flow"), F.count(flow).alias("flows"),
        F.sum(F.col("loan_amount") * F.col("interest_rate")).alias("interest"))
    tiers = customers.groupBy("customer_id", "risk_tolerance").agg(
        F.count(F.lit(1)).cast("decimal(10,0)").alias("copies"))
    total = lambda c: F.sum(F.col(c) * F.col("copies"))
    return (held.join(tiers, "customer_id").groupBy("risk_tolerance").agg(
        total("accounts").cast("long").alias("accounts"),
        total("balance").cast(BALANCE_SUM).alias("total_balance"),
        safe_ratio(total("balance"), total("balances")).alias("avg_balance"),
        total("loans").cast(BALANCE_SUM).alias("total_loan_amount"),
        safe_ratio(total("flow"), total("flows")).alias("avg_net_flow"),
        safe_ratio(total("interest"), total("loans")).alias("weighted_avg_interest_rate"))
        .orderBy(F.asc_nulls_last("risk_tolerance")))


def balance_deciles(fact: DataFrame, **rank_options) -> DataFrame:
    """KPI: NTILE(10) of all fact rows by balance, richest first, NULLs last."""
    return conc.balance_deciles(fact, **rank_options).orderBy("balance_decile")


def wealth_concentration(fact: DataFrame, **rank_options) -> DataFrame:
    """KPI: total balance and the share of decile 1 over all fact rows."""
    return conc.wealth_concentration(fact, **rank_options)


LEVERAGE_ORDER = [SortKey("loan_to_income"), SortKey("customer_id"), SortKey("account_id"),
                  SortKey("risk_tolerance")]


def leverage_profile(metrics: DataFrame, group: str = "risk_tolerance", k: int = 4,
                     **rank_options) -> DataFrame:
    """Leverage per group with the share of rows in the book-wide top quartile.

    Quartiles run over the whole book by loan-to-income ascending (NULLs
    last), ties by customer id, account id and risk tier. The rows are first
    collapsed to a histogram of the sort key (plus the group), so only the
    quartile-4 boundary needs positions; membership of a run is the overlap of
    its positions with tile k.
    """
    order = list(LEVERAGE_ORDER)
    if group not in {k_.column for k_ in order}:
        order.append(SortKey(group))
    key_cols = [k_.column for k_ in order]
    hist = metrics.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("c"))
    ranked = weighted_rank(hist, order, weight="c", **rank_options)
    n = F.col("group_weight")
    top_from = tile_start(F.lit(k).cast("long"), n, k)
    s, c = F.col("rank_before"), F.col("c")
    in_top = F.greatest(F.lit(0), s + c - F.greatest(s, top_from - 1))
    top = ranked.groupBy(group).agg(F.sum(in_top).alias("_top"))
    means = metrics.groupBy(group).agg(
        F.count(F.lit(1)).alias("accounts"),
        mean(F.col("income_level")).alias("avg_income"),
        mean(F.col("loan_amount")).alias("avg_loan_amount"),
        F.avg("loan_to_income").alias("avg_loan_to_income"))
    out = means.join(top, means[group].eqNullSafe(top[group]), "left").select(
        means[group], "accounts", "avg_income", "avg_loan_amount", "avg_loan_to_income",
        (F.coalesce(F.col("_top"), F.lit(0)) / F.col("accounts")).cast("double")
        .alias("pct_top_quartile_leverage"))
    return out.orderBy(F.asc_nulls_last(group))


def leverage_by_risk(metrics: DataFrame, **rank_options) -> DataFrame:
    """KPI: leverage profile per risk tier."""
    return leverage_profile(metrics, "risk_tolerance", **rank_options)


def leverage_by_region(metrics: DataFrame, **rank_options) -> DataFrame:
    """Leverage profile per region, with the same book-wide quartiles."""
    return leverage_profile(metrics, "region", **rank_options)
