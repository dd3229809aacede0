"""What each delivery changes in the account book, and the figures after each delivery.

A line enters the book with its file's first delivery if it is newer than the line that
its customer-account pair has there by then. Followers can apply the feed instead of
rebuilding the book. Additive figures after every delivery are running totals of what
came in and what was replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import safe_ratio
from ledgerlens.operators.book_history import (
    changes_of, first_dates, metrics_periods, totals_by_date, with_customers)
from ledgerlens.operators.ranking import SortKey, weighted_rank
from ledgerlens.session import write_scratch
from ledgerlens.sources.schema import ACCOUNT_ID, PROFILE_CUSTOMER_ID

PAIR = ["customer_id", "account_id"]
FEED_COLUMNS = ["delivery_id", "source_file", "line_no", *PAIR, "change", "old_source_file", "old_line_no"]
#: End of the time in the book of a line that is still there, as a place in the order of deliveries.
STILL_THERE = 2 ** 62
#: Staged name and landed column of what the figures after each delivery need.
FIGURES = {
    "risk_tolerance": "customer_profile_risk_tolerance", "balance": "account_activity_balance",
    "deposits": "account_activity_deposits", "withdrawals": "account_activity_withdrawals",
    "loan_amount": "loan_application_summary_loan_amount", "interest_rate": "loan_application_summary_interest_rate",
}


def first_deliveries(extracts: DataFrame) -> DataFrame:
    """Each file's first delivery, numbered in order from 1.

    Columns: source_file, delivery_id, delivered_at, place, as_of_date.
    """
    first = extracts.groupBy("source_file").agg(F.min(F.struct("delivered_at", "delivery_id")).alias("d")) \
        .select("source_file", "d.*")
    ranked = weighted_rank(first, [SortKey("delivered_at"), SortKey("delivery_id")])
    return write_scratch(ranked.select("source_file", "delivery_id", "delivered_at", (F.col("rank_before") + 1).alias("place"))
                         .join(first_dates(extracts), "source_file"), "first-deliveries")


def entering_lines(records: DataFrame, deliveries: DataFrame, figures: dict[str, str] | None = None) -> DataFrame:
    """Every line that a delivery puts into the book, with the line that it replaces (`old`).

    Of a pair's lines in one file, only the last can enter. Lines with a missing key always do.
    """
    figures = figures or {}
    names = {"customer_id": PROFILE_CUSTOMER_ID, "account_id": ACCOUNT_ID, **figures}
    lines = records.select("source_file", "line_no", *[F.col(c).alias(name) for name, c in names.items()])
    keyed = F.col("customer_id").isNotNull() & F.col("account_id").isNotNull()
    last = lines.where(keyed).groupBy(*PAIR, "source_file").agg(
        F.max(F.struct("line_no", *figures)).alias("line")).select(*PAIR, "source_file", "line.*")
    newness = F.struct("as_of_date", "source_file", "line_no")
    earlier = Window.partitionBy(*PAIR).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    entered = last.join(deliveries, "source_file").withColumn("newness", newness) \
        .withColumn("old", F.max("newness").over(earlier)) \
        .where(F.col("old").isNull() | (F.col("newness") > F.col("old")))
    loose = lines.where(~keyed).dropDuplicates(["source_file", "line_no"]).join(deliveries, "source_file")
    return entered.drop("newness").unionByName(loose, allowMissingColumns=True)


def change_feed(records: DataFrame, extracts: DataFrame) -> DataFrame:
    """One row per line that enters the book: its delivery, keys, 'new' or 'replaced', and the line replaced."""
    return entering_lines(records, first_deliveries(extracts)).select(
        "delivery_id", "source_file", "line_no", *PAIR,
        F.when(F.col("old").isNull(), F.lit("new")).otherwise(F.lit("replaced")).alias("change"),
        F.col("old.source_file").alias("old_source_file"), F.col("old.line_no").alias("old_line_no"))


def _sums(names: dict[str, Column]) -> dict[str, Column]:
    """Running sums of values over their copies, each with the number of rows that know it."""
    copies = F.col("copies").cast("decimal(10,0)")
    return {name: value * copies for name, value in names.items()} | {
        f"known_{name}": F.when(value.isNotNull(), F.col("copies")).otherwise(0) for name, value in names.items()}


def figures_by_delivery(records: DataFrame, extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The figures per risk tier and those of the whole book after every delivery.

    Each has delivery_id and the columns of the portfolio_by_risk or portfolio_overview figures
    of a book built from the files delivered by then.
    """
    deliveries = first_deliveries(extracts)
    pair = Window.partitionBy(*PAIR).orderBy("place")
    keyed = F.col("customer_id").isNotNull() & F.col("account_id").isNotNull()
    until = F.coalesce(F.when(keyed, F.lead("place").over(pair)), F.lit(STILL_THERE))
    flow = F.col("deposits") - F.col("withdrawals")
    periods = write_scratch(entering_lines(records, deliveries, FIGURES).select(
        *PAIR, *FIGURES, flow.alias("net_flow"), F.lit(0).alias("book"),
        F.col("place").alias("valid_from"), until.alias("valid_to")), "book-deliveries")
    places = deliveries.select("place", "delivery_id")
    order = sorted(row.place for row in places.select("place").collect())
    measures = ["balance", "loan_amount", "net_flow", "interest_rate"]
    rate = F.col("interest_rate").cast("decimal(9,6)")

    def after_each(changes: DataFrame, by: str, weight: str) -> DataFrame:
        sums = _sums({c: F.col(c) for c in measures[:3]}) | {
            "weighted": F.coalesce(rate * F.col(weight), F.lit(0)) * F.col("copies").cast("decimal(9,0)")}
        totals = totals_by_date(write_scratch(changes, "figure-changes"), order, [by], {}, {"accounts": F.col("copies"), **sums})
        return totals.join(places, F.col("as_of_date") == F.col("place"))

    def total(name: str, kind: str) -> Column:
        return F.when(F.col(f"known_{name}") > 0, F.col(name)).cast(kind)

    def mean(name: str) -> Column:
        return safe_ratio(F.col(name), F.col(f"known_{name}"))

    money, loans = total("balance", "decimal(28,2)"), total("loan_amount", "decimal(28,2)")
    by_risk = after_each(changes_of(with_customers(periods, "risk_tolerance", measures), STILL_THERE),
                         "risk_tolerance", "loan_amount")
    whole = after_each(changes_of(metrics_periods(periods, "book", measures), STILL_THERE), "book", "balance")
    return (
        by_risk.where("accounts > 0").select(
            "delivery_id", "risk_tolerance", "accounts", money.alias("total_balance"), mean("balance").alias("avg_balance"),
            loans.alias("total_loan_amount"), mean("net_flow").alias("avg_net_flow"),
            safe_ratio(F.col("weighted"), F.col("loan_amount")).alias("weighted_avg_interest_rate")),
        whole.select(
            "delivery_id", "accounts", money.alias("total_balance"), loans.alias("total_loan_amount"),
            safe_ratio(F.col("weighted"), F.col("balance")).alias("weighted_avg_interest_rate"),
            mean("net_flow").alias("avg_net_flow"), total("net_flow", "decimal(29,2)").alias("total_net_flow")))
