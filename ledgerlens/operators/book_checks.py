"""Checks and audits over the landed lines and the current book."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import fold
from ledgerlens.sources.landing import dated_lines, distinct_lines
from ledgerlens.sources.schema import (
    ACCOUNT_ID, ENUM_LISTS, PROFILE_CUSTOMER_ID, RAW_COLUMNS, REDUNDANT_CUSTOMER_ID)

MICROS_PER_DAY = 86_400_000_000


def customer_id_disagreements(book: DataFrame) -> DataFrame:
    """Lines whose profile and account customer ids differ (NULL is a value)."""
    return (book.where(~F.col(PROFILE_CUSTOMER_ID).eqNullSafe(F.col(REDUNDANT_CUSTOMER_ID)))
            .select("source_file", "line_no",
                    F.col(PROFILE_CUSTOMER_ID).alias("customer_id"),
                    F.col(REDUNDANT_CUSTOMER_ID).alias("account_customer_id")))


def _canonical_of(value: Column, listed: Sequence[str]) -> tuple[Column, Column]:
    matches = sum((F.when(fold(value) == F.lit(v.strip().lower()), 1).otherwise(0)
                   for v in listed), F.lit(0))
    canonical = F.lit(None).cast("string")
    for v in reversed(listed):
        canonical = F.when(fold(value) == F.lit(v.strip().lower()), F.lit(v)).otherwise(canonical)
    return matches, canonical


def enum_variants(staged: DataFrame,
                  lists: Mapping[str, Sequence[str]] = ENUM_LISTS) -> DataFrame:
    """Enum values off their list only by case or surrounding white space."""
    parts = []
    for column, listed in lists.items():
        counts = (staged.where(F.col(column).isNotNull() & ~F.col(column).isin(list(listed)))
                  .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))
        matches, canonical = _canonical_of(F.col(column), listed)
        parts.append(counts.where(matches == 1).select(
            F.lit(column).alias("column_name"), F.col(column).alias("value"),
            canonical.alias("canonical"), F.col("n_rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_lines(records: DataFrame) -> DataFrame:
    """Groups of lines equal in file and all raw columns, seen two or more times."""
    raw = [n for n, _ in RAW_COLUMNS]
    return (records.groupBy("source_file", *raw)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("line_no").alias("n_lines"))
            .where(F.col("n_rows") >= 2)
            .select("source_file", F.col(PROFILE_CUSTOMER_ID).alias("customer_id"),
                    F.col(ACCOUNT_ID).alias("account_id"), F.col("n_rows").cast("long"),
                    F.col("n_lines").cast("long")))


def delivery_reconciliation(records: DataFrame, extracts: DataFrame) -> DataFrame:
    """Manifest against landed lines per file: deliveries, lateness, line counts."""
    manifest = extracts.groupBy("source_file").agg(
        F.min("as_of_date").alias("as_of_date"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("declared_rows").alias("declared_rows"))
    per_line = records.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_r"))
    landed = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_found"), F.sum("_r").alias("rows_landed"))
    late = F.floor((F.unix_micros(F.col("first_delivered_at"))
                    - F.unix_date(F.col("as_of_date")).cast("long") * MICROS_PER_DAY)
                   / MICROS_PER_DAY).cast("long")
    out = manifest.join(landed, "source_file", "left").select(
        "source_file", "as_of_date", F.col("deliveries").cast("long"), "first_delivered_at",
        late.alias("days_late"), F.col("declared_rows").cast("long"),
        F.coalesce(F.col("lines_found"), F.lit(0)).cast("long").alias("lines_found"),
        F.coalesce(F.col("rows_landed"), F.lit(0)).cast("long").alias("rows_landed"))
    status = (F.when(F.col("declared_rows").isNull(), F.lit("no_trailer"))
              .when(F.col("declared_rows") != F.col("lines_found"), F.lit("mismatch"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status)


def account_version_changes(records: DataFrame, extracts: DataFrame) -> DataFrame:
    """Accounts re-sent in later files, with first and latest balances."""
    lines = dated_lines(records, extracts).where(
        F.col(PROFILE_CUSTOMER_ID).isNotNull() & F.col(ACCOUNT_ID).isNotNull())
    bal = F.col("account_activity_balance")
    first_key = F.struct(F.col("as_of_date"), (-F.col("line_no")).alias("l"),
                         F.col("source_file"))
    last_key = F.struct(F.col("as_of_date"), F.col("line_no"), F.col("source_file"))
    agg = lines.groupBy(PROFILE_CUSTOMER_ID, ACCOUNT_ID).agg(
        F.countDistinct("source_file").alias("versions"),
        F.min("as_of_date").alias("first_as_of"),
        F.max("as_of_date").alias("last_as_of"),
        F.min_by(bal, first_key).alias("first_balance"),
        F.max_by(bal, last_key).alias("last_balance"))
    return agg.where(F.col("versions") >= 2).select(
        F.col(PROFILE_CUSTOMER_ID).alias("customer_id"), F.col(ACCOUNT_ID).alias("account_id"),
        F.col("versions").cast("long"), "first_as_of", "last_as_of", "first_balance",
        "last_balance", (F.col("last_balance") - F.col("first_balance")).alias("balance_change"))
