"""History jobs: how the book and its customers changed from extract to extract.

Each takes (spark, base), the folder of input tables.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import book_history, change_feed, customer_history as customers, restatements
from ledgerlens.plans import release
from ledgerlens.plans.book import Book
from ledgerlens.session import job_folder, write_scratch
from ledgerlens.sources.publish import publish_table, table_name


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each customer's profile, published as a table.

    The daily profiles behind it are published too; merging a late file's profiles
    into them with `latest_profiles` gives the same history as a fresh build.
    """
    b = Book(spark, base)
    profiles = publish_table(customers.daily_profiles(b.records, b.extracts),
                             table_name("customer_profiles", b.tag()))
    return publish_table(customers.profile_versions(profiles), table_name("customer_history", b.tag()))


def balance_bridge_by_region(spark: SparkSession, base: str) -> DataFrame:
    """What explains each region's balance against the extract date before."""
    b = Book(spark, base)
    return book_history.balance_bridge(b.records, b.extracts)


def concentration_history_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Gini and top-tenth share of every region at every extract date."""
    b = Book(spark, base)
    return book_history.concentration_history(b.records, b.extracts)


def kpi_restatements(spark: SparkSession, base: str) -> DataFrame:
    """The headline figures of each extract date as first known and after every later arrival."""
    b = Book(spark, base)
    return restatements.restated_figures(b.records, b.extracts)


def append_by_delivery(table: DataFrame, deliveries: DataFrame, root: str) -> DataFrame:
    """Add the rows of deliveries that ``root`` doesn't hold yet, each delivery once.

    A delivery's rows are a partition of their own, and its id is logged after they are
    written: a run that stopped in between writes the same partition again.
    """
    spark, log = table.sparkSession, os.path.join(root, "done")
    try:
        pending = deliveries.select("delivery_id").join(spark.read.parquet(log), "delivery_id", "left_anti")
    except AnalysisException:  # no run yet
        pending = deliveries.select("delivery_id")
    pending = write_scratch(pending, "pending-deliveries")
    (table.join(pending, "delivery_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery_id").parquet(os.path.join(root, "rows")))
    pending.write.mode("append").parquet(log)
    return spark.read.schema(table.schema).parquet(os.path.join(root, "rows")).select(*table.columns)


def book_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Lines that each delivery adds to the book or replaces in it.

    The feed and the figures per tier and of the whole book after each delivery grow by the
    new deliveries. The figures after the latest one are published as the current tables.
    """
    b = Book(spark, base)
    deliveries = change_feed.first_deliveries(b.extracts)
    root = lambda name: job_folder(spark, f"{name}_{b.tag()}")
    by_risk, overview = change_feed.figures_by_delivery(b.records, b.extracts)
    latest = deliveries.orderBy(F.desc("place")).select("delivery_id").first()
    for name, figures in (("followed_portfolio_by_risk", by_risk), ("followed_portfolio_overview", overview)):
        after_each = append_by_delivery(figures, deliveries, root(name))
        if latest:
            publish_table(after_each.where(F.col("delivery_id") == latest[0]).drop("delivery_id"), table_name(name, b.tag()))
    return append_by_delivery(change_feed.change_feed(b.records, b.extracts), deliveries, root("book_change_feed"))


def release_models(spark: SparkSession, base: str) -> DataFrame:
    """Build and test all models for each extract date, and release those builds that pass as a whole."""
    b = Book(spark, base)
    return release.release_history(b.records, b.extracts, b.rules, table_name("model_release", b.tag()),
                                   job_folder(spark, f"model_builds_{b.tag()}"))
