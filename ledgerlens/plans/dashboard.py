"""One dashboard refresh: every panel for one filter selection.

The segment is filtered once and its non-negative balances are ranked once;
the top share, Gini, Lorenz curve and deciles all read that one ranking
(the panels of a refresh would otherwise sort the balances three times).
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import concentration as conc, segments
from ledgerlens.operators.ranking import split_over_tiles

LONG_COLUMNS = ["section", "item", "metric", "value"]


def _long(df: DataFrame, section: str, item: Column, metrics: Sequence[str]) -> DataFrame:
    stacked = df.select(item.cast("string").alias("item"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
        for m in metrics])).alias("kv"))
    return stacked.select(F.lit(section).alias("section"), "item", "kv.metric", "kv.value")


def panels(metrics: DataFrame, sel: Mapping[str, Sequence[str]] | None) -> dict[str, DataFrame]:
    """The dashboard panels as DataFrames, sharing one filter and one ranking."""
    segment = segments.segment_filter(metrics, sel).persist(StorageLevel.MEMORY_AND_DISK)
    runs = conc.value_runs(conc.nonnegative(segment)).persist(StorageLevel.MEMORY_AND_DISK)
    summary = conc.concentration_from_runs(runs)
    mirrored = (runs.withColumn("_first", F.col("n") - F.col("s") - F.col("c") + 1)
                .withColumn("_last", F.col("n") - F.col("s")))
    tiles = split_over_tiles(mirrored, "_first", "_last", "n", conc.DECILES)
    deciles = tiles.groupBy(F.col("tile").alias("decile")).agg(
        F.sum("overlap").alias("accounts"), F.min("balance").alias("min_balance"),
        (F.sum(F.col("balance") * F.col("overlap")).cast(conc.BALANCE_SUM).cast("double")
         / F.sum("overlap")).alias("avg_balance"),
        F.max("balance").alias("max_balance"),
        F.sum(F.col("balance") * F.col("overlap")).cast(conc.BALANCE_SUM).alias("total_balance"))
    return {
        "overview": segments.portfolio_overview(segment),
        "top_share": summary.select("total_balance", "top_10_balance", "top_10_share"),
        "gini": summary.select("gini"),
        "lorenz": conc.curve_from_runs(runs),
        "risk_breakdown": segments.risk_breakdown(metrics, sel),
        "deciles": deciles,
        "flow_by_product": segments.flow_by_product(segment),
        "flow_by_region": segments.flow_by_region(segment),
    }


def refresh(metrics: DataFrame, sel: Mapping[str, Sequence[str]] | None) -> DataFrame:
    """All panels of one refresh in long form (section, item, metric, value)."""
    p = panels(metrics, sel)
    parts = [
        _long(p["overview"], "overview", F.lit("all"),
              ["accounts", "total_balance", "total_loan_amount", "weighted_avg_interest_rate",
               "avg_net_flow", "total_net_flow"]),
        _long(p["top_share"], "top_share", F.lit("all"),
              ["total_balance", "top_10_balance", "top_10_share"]),
        _long(p["gini"], "gini", F.lit("all"), ["gini"]),
        _long(p["lorenz"], "lorenz", F.col("rn"), ["n", "cum_pop_share", "cum_wealth_share"]),
        _long(p["risk_breakdown"], "risk_breakdown", F.coalesce(F.col("risk_tolerance"),
                                                                F.lit("-")),
              ["accounts", "total_balance", "total_loan_amount", "avg_net_flow", "sort_order",
               "is_selected"]),
        _long(p["deciles"], "deciles", F.col("decile"),
              ["accounts", "min_balance", "avg_balance", "max_balance", "total_balance"]),
        _long(p["flow_by_product"], "flow_by_product",
              F.coalesce(F.col("account_type"), F.lit("-")),
              ["total_net_flow", "accounts", "total_balance"]),
        _long(p["flow_by_region"], "flow_by_region", F.coalesce(F.col("region"), F.lit("-")),
              ["total_net_flow", "accounts", "total_balance"]),
    ]
    return reduce(DataFrame.unionByName, parts)
