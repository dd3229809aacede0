"""The readable dashboard report: headline cards, concentration, deciles and summary sentences.

All reports come from one pass: each metrics row counts for the whole book and for its
region, under a report key, and every measure is grouped by that key.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import exprs
from ledgerlens.operators import concentration as conc, segments

#: Key of the whole book's report; a region's key is "=" and its name.
WHOLE = ""


def report_rows(metrics: DataFrame, dim: str = "region") -> DataFrame:
    """Metrics rows under the key of every report that they count for (`report`).

    A filter that names every option filters nothing, so where there is only one region,
    its report covers the whole book.
    """
    options = metrics.select(dim).where(F.col(dim).isNotNull()).distinct().limit(2).collect()
    own = F.lit("=" + options[0][0]) if len(options) == 1 else F.concat(F.lit("="), dim)
    return metrics.withColumn("report", F.explode(F.array_compact(F.array(F.lit(WHOLE), own))))


def _sentences() -> Column:
    """The summary: size and flow, concentration if there are balances, and a note on the filter."""
    money = lambda c: exprs.format_money(F.coalesce(c, F.lit(0)))
    direction = F.when(F.col("avg_net_flow") > 0, F.lit("growing")).otherwise(F.lit("shrinking"))
    accounts = exprs.format_count(F.coalesce("accounts", F.lit(0)))
    size = F.concat(F.lit("The portfolio currently holds "), accounts, F.lit(" accounts with a combined balance of "),
                    money(F.col("total_balance")), F.lit(". On average, accounts are "), direction,
                    F.lit(" - net contributions are "), money(F.col("avg_net_flow")), F.lit(" per account."))
    balances = F.when(F.col("top_10_balance").isNotNull(), F.concat(
        F.lit("Balance distribution shows "), F.lower(exprs.concentration_band(F.col("gini"))),
        F.lit(": the top 10% of accounts hold "), exprs.format_rate_pct(F.col("top_10_share")), F.lit(" of total assets.")))
    note = F.when(F.col("report") != WHOLE, F.lit("You are viewing a filtered subset of the portfolio."))
    return F.concat_ws(" ", size, balances, note)


def segment_report(metrics: DataFrame) -> DataFrame:
    """(region, item, value) for the whole book (region null) and every region, values as text.

    An empty book has the report of a segment without accounts.
    """
    rows = report_rows(metrics).persist(StorageLevel.MEMORY_AND_DISK)
    reports = rows.select("report").union(metrics.sparkSession.createDataFrame([(WHOLE,)], "report string")).distinct()
    cards = reports.join(segments.portfolio_overview(rows, by=["report"]), "report", "left") \
        .join(conc.concentration_summary(rows, by=["report"]).select("report", "top_10_balance", "top_10_share", "gini"),
              "report", "left")
    money, gini = exprs.format_money, F.col("gini")
    texts = {
        "accounts": exprs.format_count(F.coalesce("accounts", F.lit(0))),
        "total_balance": money(F.coalesce("total_balance", F.lit(0))), "total_loan_amount": money(F.col("total_loan_amount")),
        "weighted_avg_interest_rate": exprs.format_rate_pct(F.col("weighted_avg_interest_rate")),
        "total_net_flow": money(F.coalesce("total_net_flow", F.lit(0))), "avg_net_flow": money(F.coalesce("avg_net_flow", F.lit(0))),
        "top_10_balance": money(F.col("top_10_balance")), "top_10_share": exprs.format_rate_pct(F.col("top_10_share")),
        "gini": F.when(gini.isNull(), F.lit(exprs.MISSING)).otherwise(
            F.concat(exprs.format_fixed(gini), F.lit(" - "), exprs.concentration_band(gini))),
        "summary": _sentences()}
    deciles = conc.decile_profile(rows, by=["report"])
    ranges = [f"{name}_balance" for name in ("min", "avg", "max", "total")]

    def items(frame: DataFrame, named: list[tuple[Column, Column]]) -> DataFrame:
        pairs = F.array(*[F.struct(name.alias("item"), text.alias("value")) for name, text in named])
        return frame.select(F.when(F.col("report") != WHOLE, F.substring("report", 2, 2 ** 31 - 1)).alias("region"), F.inline(pairs))

    label = exprs.decile_label(F.col("decile"))
    return reduce(DataFrame.unionByName, [
        items(cards, [(F.lit(name), text) for name, text in texts.items()]),
        items(deciles, [(F.concat(label, F.lit(" " + c)), money(F.col(c))) for c in ranges])])
