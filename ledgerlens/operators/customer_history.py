"""Customer profiles over time: every version with its period of validity.

What is kept per customer and date is the profile on that date's last line. Picking
it is a maximum, so files can be merged in any order and a late one simply joins in;
the versions then follow from comparing each date with the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.book_history import first_dates
from ledgerlens.sources.schema import PROFILE_CUSTOMER_ID, STAGED_COLUMNS

PROFILE = ["age", "occupation", "risk_tolerance", "investment_goals", "education_level", "marital_status",
           "dependents", "region", "sector", "income_level", "employment_history", "employment_status",
           "financial_history"]


def daily_profiles(records: DataFrame, extracts: DataFrame) -> DataFrame:
    """The profile of each customer at each date that sent one: customer_id, as_of_date, line.

    `line` holds the file, line number and profile of the date's greatest file name and line
    number. Lines without a customer and files that the manifest doesn't list are left out.
    """
    landed = {staged: raw for staged, raw, _ in STAGED_COLUMNS}
    lines = records.where(F.col(PROFILE_CUSTOMER_ID).isNotNull()).join(first_dates(extracts), "source_file")
    line = F.struct("source_file", "line_no", *[F.col(landed[c]).alias(c) for c in PROFILE])
    return latest_profiles(lines.select(F.col(PROFILE_CUSTOMER_ID).alias("customer_id"), "as_of_date", line.alias("line")))


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per customer and date: also of daily profiles put together, late files included."""
    return profiles.groupBy("customer_id", "as_of_date").agg(F.max("line").alias("line"))


def profile_versions(profiles: DataFrame) -> DataFrame:
    """Versions of each customer's profile: a new one wherever a date differs from the one before.

    valid_from is the version's first date, valid_to that of the next one (null for the
    current version). Nulls are equal to each other.
    """
    customer = Window.partitionBy("customer_id")
    profile = F.struct(*[f"line.{c}" for c in PROFILE])
    before = F.lag("profile").over(customer.orderBy("as_of_date"))
    changed = profiles.select("customer_id", "as_of_date", profile.alias("profile")) \
        .withColumn("same", F.col("profile").eqNullSafe(before)).where("not same")
    valid_to = F.lead("as_of_date").over(customer.orderBy("as_of_date"))
    return changed.select("customer_id", "profile.*", F.col("as_of_date").alias("valid_from"), valid_to.alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())
