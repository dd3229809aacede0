"""Landing the source's own CSV files as typed extract lines.

Files carry namespaced headers ("Customer Profile.age"). Fields are found by header
name, so the order of columns and further columns don't matter. Each file is landed once:
a log keeps its size and time, and only new or changed files are read again.
"""

from __future__ import annotations

import csv
import os
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import write_scratch
from ledgerlens.sources.csv_io import READ_OPTIONS
from ledgerlens.sources.schema import LANDED_SCHEMA, RAW_COLUMNS, source_header

LOG_SCHEMA = "source_file string, length long, modified timestamp, status string, missing array<string>"
#: Headers read at a time.
HEADER_READERS = 16


def file_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV file: its first line, which may be quoted but not broken."""
    line = spark.read.text(path, lineSep="\n").first()
    return next(csv.reader([line[0].lstrip("﻿").rstrip("\r")]), []) if line else []


def missing_headers(header: list[str]) -> list[str]:
    return [source_header(name) for name, _ in RAW_COLUMNS if source_header(name) not in header]


def read_source_files(spark: SparkSession, paths: list[str], header: list[str], multi_line: bool = True) -> DataFrame:
    """Typed lines of files that share a header, with the place of each record in its file.

    Columns: source_file (the file's name), line_no (record 1 is line 2, whatever line breaks
    its values hold) and the source columns. Of columns with equal names the first counts. A
    value that doesn't fit its column's type stops the read. `multi_line` allows line breaks
    inside values and reads each file in one task; without it large files are split.
    """
    names = {source_header(name): (name, kind) for name, kind in RAW_COLUMNS}
    fields = []
    for k, title in enumerate(header):
        name, kind = names.pop(title, (f"further_{k}", T.StringType()))
        fields.append(T.StructField(name, kind))
    options = {**READ_OPTIONS, "enforceSchema": "true", "multiLine": str(multi_line).lower()}
    numbered = write_scratch(
        spark.read.schema(T.StructType(fields)).options(**options).csv(paths).select(
            F.element_at(F.split("_metadata.file_path", "/"), -1).alias("encoded_name"),
            F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
            *[name for name, _ in RAW_COLUMNS]), "source-lines")
    # A file's blocks are read in any order, each from start to end.
    earlier = Window.partitionBy("encoded_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("encoded_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("encoded_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return numbered.join(starts, ["encoded_name", "block"]).select(
        F.url_decode(F.replace("encoded_name", F.lit("+"), F.lit("%2B"))).alias("source_file"),
        (F.col("at") + F.col("shift") + 2).alias("line_no"), *[name for name, _ in RAW_COLUMNS])


def land_source_csv(spark: SparkSession, folder: str, root: str, multi_line: bool = True) -> DataFrame:
    """Land the CSV files of a folder under `root` and return all landed lines.

    A file that lacks one of the source's headers is logged as failed with what is missing, and
    lands nothing; the others do. A file replaced under its name replaces its lines. Landing
    overwrites the file's own partition and is logged afterwards, so a run that stopped in between
    can simply be repeated. `load_log` returns the log.
    """
    landing, log = os.path.join(root, "landing"), os.path.join(root, "load_log")
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder) \
        .select("path", "length", F.col("modificationTime").alias("modified")).collect()
    known = {(row.source_file, row.length, row.modified) for row in load_log(spark, root).collect()}
    name = lambda row: row.path.rsplit("/", 1)[-1]
    pending = [row for row in found if (name(row), row.length, row.modified) not in known]
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        headers = list(readers.map(lambda row: file_header(spark, row.path), pending))
    alike, entries = defaultdict(list), []
    for row, header in zip(pending, headers):
        missing = missing_headers(header)
        entries.append((name(row), row.length, row.modified, "failed" if missing else "landed", missing))
        if not missing:
            alike[tuple(header)].append(row.path)
    for header, paths in alike.items():
        (read_source_files(spark, paths, list(header), multi_line).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(landing))
    if entries:
        spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(log, f"run={uuid.uuid4().hex}"))
    return landed_lines(spark, root)


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines landed under `root`."""
    try:
        return spark.read.schema(LANDED_SCHEMA).parquet(os.path.join(root, "landing")).select(LANDED_SCHEMA.names)
    except AnalysisException:  # nothing has landed yet
        return spark.createDataFrame([], LANDED_SCHEMA)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """Every file seen under `root`, with its outcome and the headers it lacks."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(root, "load_log"))
    except AnalysisException:  # no run yet
        return spark.createDataFrame([], LOG_SCHEMA)
