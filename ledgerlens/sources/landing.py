"""Landing extract lines and merging them into the current account book."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.schema import (
    ACCOUNT_ID, LANDED_SCHEMA, PROFILE_CUSTOMER_ID, STAGED_COLUMNS)

LANDED_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]


def distinct_lines(records: DataFrame) -> DataFrame:
    """Each (source_file, line_no) once: rows equal in those are copies."""
    return records.dropDuplicates(["source_file", "line_no"])


def file_dates(extracts: DataFrame) -> DataFrame:
    """Business date of each extract file name, from the delivery manifest."""
    return extracts.groupBy("source_file").agg(F.max("as_of_date").alias("as_of_date"))


def dated_lines(records: DataFrame, extracts: DataFrame) -> DataFrame:
    """Distinct lines with the as_of_date of their file (NULL if unlisted)."""
    return distinct_lines(records).join(file_dates(extracts), "source_file", "left")


def current_book(records: DataFrame, extracts: DataFrame) -> DataFrame:
    """One latest version per (customer id, account id) pair: an upsert merge.

    Among lines with both keys present, the line with the latest file date,
    then greatest file name, then greatest line number wins. Lines with a
    missing key are all kept once. Winners are chosen on keys, date and place
    alone, so whole lines are shuffled once, to fetch them and drop their
    copies. The choice is a maximum: it combines map-side, so a pair re-sent
    many times cannot overload one task, and the order in which files were
    applied doesn't matter.
    """
    line = ["source_file", "line_no"]
    keyed = F.col(PROFILE_CUSTOMER_ID).isNotNull() & F.col(ACCOUNT_ID).isNotNull()
    newest = (records.where(keyed).select(*line, PROFILE_CUSTOMER_ID, ACCOUNT_ID)
              .join(file_dates(extracts), "source_file", "left")
              .groupBy(PROFILE_CUSTOMER_ID, ACCOUNT_ID)
              .agg(F.max(F.struct("as_of_date", *line)).alias("newest"))
              .select(*[f"newest.{c}" for c in line], F.lit(True).alias("is_newest")))
    kept = records.join(newest, line, "left").where(~keyed | F.col("is_newest"))
    return distinct_lines(kept.select(*LANDED_COLUMNS))


def stage(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged names: section prefixes stripped, the redundant customer id dropped.

    ``keep`` lists extra columns (such as source_file and line_no) to carry
    in front of the staged ones.
    """
    cols = [F.col(c) for c in keep] + [F.col(f"`{raw}`").alias(name)
                                       for name, raw, _ in STAGED_COLUMNS]
    return lines.select(*cols)


def append_extracts(*batches: DataFrame) -> DataFrame:
    """UNION ALL of staged extract batches: repeats and NULL keys stay."""
    return reduce(lambda a, b: a.unionByName(b), batches)
