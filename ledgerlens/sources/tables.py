"""Scanning input tables by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("account_records", "extract_files", "filter_requests", "quality_rules")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def scan_table(spark: SparkSession, name_or_path: str, base: str | None = None) -> DataFrame:
    """Read a named input table (``base/name.parquet``), a path, or a catalog table."""
    if base is not None:
        return spark.read.parquet(table_path(base, name_or_path))
    if os.path.sep in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def account_records(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, "account_records", base)


def extract_files(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, "extract_files", base)


def filter_requests(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, "filter_requests", base)


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, "quality_rules", base)
