"""Time-series and loan-model jobs: each takes (spark, base)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import series
from ledgerlens.plans.book import Book


def parse_time_series(spark: SparkSession, base: str) -> DataFrame:
    return series.parse_time_series(Book(spark, base).staged)


def series_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    obs = series.parse_time_series(Book(spark, base).staged)
    return series.series_monthly_totals(obs).orderBy("month")


def loan_status_model(spark: SparkSession, base: str) -> DataFrame:
    """Train on decided applications and score the pending ones."""
    from ledgerlens.operators.loan_model import score_pending

    return score_pending(Book(spark, base).staged)
