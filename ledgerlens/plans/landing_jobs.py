"""Landing, export and history jobs: each takes (spark, base)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ledgerlens.operators import book_history
from ledgerlens.plans.book import Book
from ledgerlens.session import job_folder, new_run_folder
from ledgerlens.sources import csv_io, deliveries
from ledgerlens.sources.landing import LANDED_COLUMNS
from ledgerlens.sources.schema import ACCOUNT_ID, LANDED_SCHEMA, PROFILE_CUSTOMER_ID

HISTORY_COLUMNS = ["as_of_date", "accounts", "total_balance", "total_net_flow", "top_10_share",
                   "gini"]
#: What the history's figures depend on.
CONTENT_COLUMNS = [PROFILE_CUSTOMER_ID, ACCOUNT_ID, *book_history.FIGURES.values()]


def _state_root(spark: SparkSession, b: Book, name: str) -> str:
    """A stable folder for a restartable job of one input folder."""
    return job_folder(spark, f"{name}_{b.tag()}")


def ingest_extract_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Land each delivery once, in delivery order, and return the load log."""
    b = Book(spark, base)
    root = _state_root(spark, b, "extract_landing")
    return deliveries.ingest_deliveries(spark, b.records, b.extracts, root)


def raw_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Export all landed lines to CSV and read them back with the fixed schema."""
    b = Book(spark, base)
    folder = new_run_folder(spark, "csv-export")
    return csv_io.csv_roundtrip(b.records.select(*LANDED_COLUMNS), folder, LANDED_SCHEMA)


def replay_history(spark: SparkSession, records: DataFrame, extracts: DataFrame,
                   root: str) -> DataFrame:
    """One KPI row per extract date, kept under ``root``; resumes after a stop.

    Each date is stored with a digest of the lines its book is made from. A rerun
    computes only dates whose digest is missing or differs, all in one pass: it goes on
    after a stop, and a file that arrives late or corrected renews its own date and all later ones.
    """
    content = book_history.content_by_date(records, extracts, CONTENT_COLUMNS)
    try:
        done = {r["as_of_date"]: r["content"] for r in spark.read.parquet(root)
                .select("as_of_date", "content").collect()}
    except AnalysisException:
        done = {}
    pending = [(day, digest) for day, digest in content.items() if done.get(day) != digest]
    if pending:
        digests = spark.createDataFrame(pending, "as_of_date date, content string")
        (book_history.headline_history(records, extracts).join(F.broadcast(digests), "as_of_date")
         .repartition("as_of_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of_date").parquet(root))
    return spark.read.parquet(root).where(F.col("as_of_date").isin(list(content))).select(*HISTORY_COLUMNS)


def replay_kpi_history(spark: SparkSession, base: str) -> DataFrame:
    b = Book(spark, base)
    root = _state_root(spark, b, "kpi_headlines")
    return replay_history(spark, b.records, b.extracts, root)
