"""Streaming jobs over the request log, run to the end of the logged data.

Each job keeps its checkpoint and output in one folder per input folder, so the
next run goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.book import Book, dataset_tag
from ledgerlens.session import job_folder
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming import request_stream as rs


def _folders(spark: SparkSession, base: str, name: str) -> rs.StreamFolders:
    return rs.StreamFolders.under(job_folder(spark, f"{name}_{dataset_tag(base)}"), name)


def answer_filter_stream(spark: SparkSession, base: str) -> DataFrame:
    """Answers of every request, computed as the log streams in."""
    b = Book(spark, base)
    folders = _folders(spark, base, "answers")
    rs.run_to_end(rs.start_answer_stream(spark, table_path(base, "filter_requests"),
                                         b.metrics, folders))
    return rs.read_answers(spark, folders)


def requests_per_hour(spark: SparkSession, base: str) -> DataFrame:
    folders = _folders(spark, base, "hourly")
    rs.run_to_end(rs.start_hourly_counts(spark, table_path(base, "filter_requests"), folders))
    out = rs.read_latest_per_key(spark, folders.output, ["hour_start"])
    return out.select("hour_start", F.col("requests").cast("long"))


def session_windows(spark: SparkSession, base: str) -> DataFrame:
    folders = _folders(spark, base, "bursts")
    rs.run_to_end(rs.start_session_bursts(spark, table_path(base, "filter_requests"), folders))
    out = rs.read_complete(spark, folders.output)
    return out.select("session_id", "burst_start", "burst_end",
                      F.col("requests").cast("long"))
