"""Landing delivered extract files exactly once, with a load log.

Every delivery gets a log row. A file name seen in an earlier delivery is a
duplicate and lands nothing; any other delivery lands the file's distinct
lines. Landing overwrites the file's own partition of the landing table, so
landing a file again (after a stop between landing and logging) leaves the
table unchanged, and a rerun loads only deliveries missing from the log.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ledgerlens.operators.ranking import SortKey, weighted_rank
from ledgerlens.sources.landing import distinct_lines
from ledgerlens.sources.schema import missing_raw_columns

LOG_COLUMNS = ["delivery_id", "source_file", "as_of_date", "delivery_rank", "lines_found",
               "declared_rows", "status", "rows_loaded"]


def delivery_status(records: DataFrame, extracts: DataFrame) -> DataFrame:
    """Status of every delivery, in delivery order (delivered_at, then delivery_id)."""
    schema_gap = missing_raw_columns(records.schema)
    ranked = weighted_rank(extracts, [SortKey("delivered_at"), SortKey("delivery_id")])
    first = extracts.groupBy("source_file").agg(
        F.min(F.struct("delivered_at", "delivery_id")).alias("_first"))
    lines = (distinct_lines(records.select("source_file", "line_no"))
             .groupBy("source_file").agg(F.count(F.lit(1)).alias("lines_found")))
    joined = (ranked.join(first, "source_file", "left").join(lines, "source_file", "left")
              .withColumn("lines_found", F.coalesce(F.col("lines_found"), F.lit(0))))
    is_first = (F.col("_first.delivered_at") == F.col("delivered_at")) & \
        (F.col("_first.delivery_id") == F.col("delivery_id"))
    status = (F.when(~is_first, F.lit("duplicate"))
              .when(F.lit(bool(schema_gap)), F.lit("missing_columns"))
              .when(F.col("declared_rows").isNull(), F.lit("no_trailer"))
              .when(F.col("declared_rows") != F.col("lines_found"), F.lit("count_mismatch"))
              .otherwise(F.lit("loaded")))
    loads = status.isin("no_trailer", "count_mismatch", "loaded")
    return joined.select(
        "delivery_id", "source_file", "as_of_date",
        (F.col("rank_before") + 1).cast("long").alias("delivery_rank"),
        F.col("lines_found").cast("long"), F.col("declared_rows").cast("long"),
        status.alias("status"),
        F.when(loads, F.col("lines_found")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"))


def ingest_deliveries(spark: SparkSession, records: DataFrame, extracts: DataFrame,
                      root: str) -> DataFrame:
    """Land pending deliveries under ``root`` and return the whole load log.

    ``root`` holds ``landing/`` (lines partitioned by source_file) and
    ``load_log/`` (one folder per run). Deliveries already in the log are
    skipped, so calling this again after a stop finishes the work.
    """
    landing_path = os.path.join(root, "landing")
    log_path = os.path.join(root, "load_log")
    status = delivery_status(records, extracts)
    logged = _read_log(spark, log_path)
    pending = status.join(logged.select("delivery_id"), "delivery_id", "left_anti") \
        if logged is not None else status
    pending = pending.persist()
    to_land = pending.where(F.col("rows_loaded") > 0).select("source_file").distinct()
    lines = distinct_lines(records).join(to_land, "source_file", "left_semi")
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(landing_path))
    run = f"run={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:8]}"
    pending.select(*LOG_COLUMNS).write.mode("errorifexists").parquet(os.path.join(log_path, run))
    pending.unpersist()
    return _read_log(spark, log_path).select(*LOG_COLUMNS)


def _read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(log_path).drop("run")
    except AnalysisException:
        return None


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landed lines (all partitions)."""
    return spark.read.parquet(os.path.join(root, "landing"))
