"""Observations of the per-account time series and their monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.series import element_date, element_number, list_elements


def parse_time_series(staged: DataFrame) -> DataFrame:
    """One row per observation: element i of the dates, transactions and repayments.

    A list shorter than another gives NULL at the missing positions; NULL or
    empty lists give no observations.
    """
    lists = staged.select(
        "customer_id", "account_id",
        list_elements(F.col("ts_dates")).alias("_d"),
        list_elements(F.col("ts_transactions")).alias("_t"),
        list_elements(F.col("ts_repayments")).alias("_r"))
    longest = F.greatest(F.size("_d"), F.size("_t"), F.size("_r"))
    positions = (lists.where(longest >= 1)
                 .withColumn("pos", F.explode(F.sequence(F.lit(1), longest))))

    def at(c: str):
        return F.try_element_at(F.col(c), F.col("pos"))

    return positions.select(
        "customer_id", "account_id", F.col("pos").cast("int"),
        element_date(at("_d")).alias("obs_date"),
        element_number(at("_t")).alias("transaction_amount"),
        element_number(at("_r")).alias("repayment_amount"))


def series_monthly_totals(observations: DataFrame) -> DataFrame:
    """Book-wide totals per calendar month of the observation date."""
    dated = observations.where(F.col("obs_date").isNotNull())
    keyed = F.when(F.col("customer_id").isNotNull() & F.col("account_id").isNotNull(),
                   F.struct("customer_id", "account_id"))
    return dated.groupBy(F.trunc("obs_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum("transaction_amount").alias("total_transactions"),
        F.sum("repayment_amount").alias("total_repayments"),
        F.countDistinct(keyed).alias("accounts"))
