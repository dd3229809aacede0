"""Reading and writing extract lines as CSV without losing any value.

Spark's default CSV options trim blanks on write, treat backslash as the
escape character and split records at line breaks; any of these corrupts
free-text fields (addresses and descriptions hold commas, doubled quotes,
line breaks and edge blanks). These options keep every value intact: quotes
are escaped by doubling, blanks are kept, NULL is an unquoted empty field and
an empty string a quoted one (``""``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.sources.schema import LANDED_SCHEMA, RAW_COLUMNS, source_header

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field reads as NULL by itself; a marker no value holds
    # keeps the quoted empty string ("") an empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header line of the exact column names."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             multi_line: bool = True) -> DataFrame:
    """Read CSV with a declared schema, checking the header against its names.

    ``multi_line`` allows quoted line breaks; it makes each file one split,
    so turn it off for extracts known to have none.
    """
    return (spark.read.schema(schema).options(**READ_OPTIONS)
            .option("multiLine", str(multi_line).lower()).csv(path))


def read_raw_csv(spark: SparkSession, path: str, namespaced_headers: bool = False,
                 multi_line: bool = True) -> DataFrame:
    """Load extract CSV unchanged under the landed column names.

    With ``namespaced_headers`` the files carry the original section headers
    (``Customer Profile.age`` and so on), which are mapped to the flat names.
    """
    if not namespaced_headers:
        return read_csv(spark, path, T.StructType(
            [f for f in LANDED_SCHEMA.fields if f.name not in ("source_file", "line_no")]),
            multi_line)
    header_schema = T.StructType([T.StructField(source_header(n), t, True)
                                  for n, t in RAW_COLUMNS])
    df = read_csv(spark, path, header_schema, multi_line)
    return df.toDF(*[n for n, _ in RAW_COLUMNS])


def csv_roundtrip(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as CSV under ``path`` and read it back with ``schema``."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)
