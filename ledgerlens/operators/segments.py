"""Dashboard segments: filter options, selections and segment aggregates."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.exprs import mean, safe_ratio
from ledgerlens.sources.schema import DIMENSIONS

BALANCE_SUM = T.DecimalType(28, 2)
FLOW_SUM = T.DecimalType(29, 2)
# Display order of risk tiers; anything else sorts after them.
RISK_ORDER = ["Low", "Medium", "High"]

Selection = Mapping[str, Sequence[str] | None]


def filter_options(metrics: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Distinct non-NULL values of each filter dimension: (dimension, value)."""
    long = metrics.unpivot([], list(dims), "dimension", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def active_dimensions(metrics: DataFrame, sel: Selection | None,
                      dims: Sequence[str] = DIMENSIONS) -> dict[str, list[str]]:
    """The dimensions of ``sel`` that narrow the book, with their values.

    A missing or empty list adds nothing; nor does a list naming every option
    of its dimension (so rows with a NULL value stay, as they would with no
    filter). Whether a list covers the options is decided by Spark: only a
    count of uncovered options reaches the driver.
    """
    active: dict[str, list[str]] = {}
    if not sel:
        return active
    listed = {d: sorted({v for v in (sel.get(d) or []) if v is not None}) for d in dims}
    wanted = {d: v for d, v in listed.items() if (sel.get(d) or [])}
    if not wanted:
        return active
    options = filter_options(metrics, list(wanted))
    missing = (options.where(~F.coalesce(_listed_in(wanted), F.lit(False)))
               .groupBy("dimension").count().collect())
    uncovered = {r["dimension"] for r in missing if r["count"] > 0}
    for d, values in wanted.items():
        if d in uncovered:
            active[d] = values
    return active


def _listed_in(wanted: dict[str, list[str]]) -> Column:
    expr = None
    for d, values in wanted.items():
        term = (F.col("dimension") == d) & F.col("value").isin(values) if values else F.lit(False)
        expr = term if expr is None else expr | term
    return expr


def selection_predicate(active: Mapping[str, Sequence[str]]) -> Column:
    """IN within a dimension, AND across dimensions; NULL values never match."""
    pred = F.lit(True)
    for d, values in active.items():
        pred = pred & F.coalesce(F.col(d).isin(list(values)), F.lit(False))
    return pred


def segment_filter(metrics: DataFrame, sel: Selection | None,
                   dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The rows of a dashboard segment."""
    active = active_dimensions(metrics, sel, dims)
    return metrics.where(selection_predicate(active)) if active else metrics


def filter_is_active(sel: Selection | None) -> bool:
    """True when the selection lists any value, even one covering every option."""
    return bool(sel) and any(bool(v) for v in sel.values())


def overview_measures() -> list[Column]:
    """Headline measures of a set of metrics rows (portfolio overview)."""
    return [
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").cast(BALANCE_SUM).alias("total_balance"),
        F.sum("loan_amount").cast(BALANCE_SUM).alias("total_loan_amount"),
        safe_ratio(F.sum(F.col("interest_rate") * F.col("balance")), F.sum("balance"))
        .alias("weighted_avg_interest_rate"),
        mean(F.col("net_flow")).alias("avg_net_flow"),
        F.sum("net_flow").cast(FLOW_SUM).alias("total_net_flow"),
    ]


def portfolio_overview(segment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Accounts, balances, loans, balance-weighted rate and net flows.

    Without ``by``: exactly one row, even for an empty segment.
    """
    if by:
        return segment.groupBy(*by).agg(*overview_measures())
    return segment.agg(*overview_measures())


def risk_breakdown(metrics: DataFrame, sel: Selection | None = None) -> DataFrame:
    """Per risk tier over the whole book; the selection only marks tiers."""
    chosen = [v for v in ((sel or {}).get("risk_tolerance") or []) if v is not None]
    order = F.lit(len(RISK_ORDER) + 1)
    for i, tier in reversed(list(enumerate(RISK_ORDER, start=1))):
        order = F.when(F.col("risk_tolerance") == tier, F.lit(i)).otherwise(order)
    marked = F.lit(True) if not chosen else F.coalesce(
        F.col("risk_tolerance").isin(chosen), F.lit(False))
    agg = metrics.groupBy("risk_tolerance").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").cast(BALANCE_SUM).alias("total_balance"),
        F.sum("loan_amount").cast(BALANCE_SUM).alias("total_loan_amount"),
        mean(F.col("net_flow")).alias("avg_net_flow"))
    return (agg.withColumn("sort_order", order.cast("int"))
            .withColumn("is_selected", marked)
            .orderBy("sort_order", F.asc_nulls_last("risk_tolerance")))


def flow_by(segment: DataFrame, dim: str) -> DataFrame:
    """Net flow, accounts and balance per value of ``dim``, largest flow first."""
    return (segment.groupBy(dim).agg(
        F.sum("net_flow").cast(FLOW_SUM).alias("total_net_flow"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").cast(BALANCE_SUM).alias("total_balance"))
        .orderBy(F.desc_nulls_last("total_net_flow")))


def flow_by_product(segment: DataFrame) -> DataFrame:
    return flow_by(segment, "account_type")


def flow_by_region(segment: DataFrame) -> DataFrame:
    return flow_by(segment, "region")


def segment_overview_cube(metrics: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Overview measures for every subset of the dimensions (a CUBE).

    ``all_<dim>`` flags a rolled-up dimension; a NULL value in a grouped
    dimension is its own group, told apart from the rollup by the flag.
    """
    flags = {"risk_tolerance": "all_risk", "region": "all_region", "account_type": "all_type"}
    cube = metrics.cube(*dims).agg(*overview_measures(),
                                   *[(F.grouping(d) == 1).alias(flags.get(d, f"all_{d}"))
                                     for d in dims])
    return cube.select(*dims, *[flags.get(d, f"all_{d}") for d in dims],
                       "accounts", "total_balance", "total_loan_amount",
                       "weighted_avg_interest_rate", "avg_net_flow", "total_net_flow")
