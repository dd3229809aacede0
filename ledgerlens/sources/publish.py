"""Publishing models as persistent tables that replace earlier versions whole.

Each publish writes a complete new version folder next to the earlier ones and
only then points the catalog table at it, so readers see either the previous
version or the new one, never a half-written table. Earlier version folders
are left for the storage retention policy of the warehouse.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import warehouse_root

_SAFE = re.compile(r"[^A-Za-z0-9_]")
# End of the names of a partitioned table's versions.
_VERSION = re.compile(r"__v\d{8}T\d{6}_[0-9a-f]{8}$", re.IGNORECASE)
# Leads partition values that are blank or begin with it.
_MARK = "="


def table_name(*parts: str) -> str:
    """A catalog-safe table name built from parts."""
    return "_".join(_SAFE.sub("_", p) for p in parts if p)


def _version_folder(base: str, name: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(base, name, f"v{stamp}_{uuid.uuid4().hex[:8]}")


def publish_table(df: DataFrame, name: str, base: str | None = None,
                  partition_by: Sequence[str] = (), file_format: str = "parquet") -> DataFrame:
    """Write ``df`` as table ``name``, replacing its content as one switch.

    ``base`` is the folder holding table versions (default: the session's
    warehouse). ``partition_by`` lays the files out by those columns, so
    filters on them read only matching folders. Returns the published table.
    """
    spark = df.sparkSession
    base = base or _plain(warehouse_root(spark))
    folder = _version_folder(base, name)
    laid_out = df.withColumns({c: _folder_value(F.col(c)) for c in _text_columns(df, partition_by)})
    writer = laid_out.write.mode("errorifexists").format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    _point_table(spark, name, folder, df, partition_by, file_format)
    return spark.table(name)


def _text_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [c for c in names if df.schema[c].dataType.typeName() == "string"]


def _folder_value(value: Column) -> Column:
    """A text as a partition folder keeps it: a leading mark tells a blank from NULL."""
    return F.when((value == "") | value.startswith(_MARK), F.concat(F.lit(_MARK), value)).otherwise(value)


def _point_table(spark: SparkSession, name: str, folder: str, df: DataFrame,
                 partition_by: Sequence[str], file_format: str) -> None:
    if partition_by:
        # The catalog tracks partition folders of a partitioned table, so each
        # version gets its own table and the published name is a view switched
        # to the newest one.
        version = f"{name}__{os.path.basename(folder)}"
        _create_table(spark, version, folder, df, partition_by, file_format)
        texts = _text_columns(df, partition_by)
        columns = ", ".join(
            f"CASE WHEN startswith(`{c}`, '{_MARK}') THEN substring(`{c}`, 2) ELSE `{c}` END AS `{c}`"
            if c in texts else f"`{c}`" for c in df.columns)
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM `{version}`")
        for old in spark.sql(f"SHOW TABLES LIKE '{name}__v*'").collect():
            if _VERSION.search(old.tableName) and old.tableName.lower() != version.lower():
                # Only the catalog entry goes; the version's files stay.
                spark.sql(f"DROP TABLE IF EXISTS `{old.tableName}`")
        return
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes != df.dtypes:
            # The catalog can't replace the columns of a table; its files stay.
            spark.sql(f"DROP TABLE `{name}`")
            _create_table(spark, name, folder, df, partition_by, file_format)
            return
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
        return
    _create_table(spark, name, folder, df, partition_by, file_format)


def _create_table(spark: SparkSession, name: str, folder: str, df: DataFrame,
                  partition_by: Sequence[str], file_format: str) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    ddl = f"CREATE TABLE `{name}` ({columns}) USING {file_format}"
    if partition_by:
        ddl += f" PARTITIONED BY ({parts})"
    ddl += f" LOCATION '{folder}'"
    spark.sql(ddl)
    if partition_by:
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")


def materialize(df: DataFrame, name: str, kind: str = "table", base: str | None = None,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish a model as a temporary view or as a fully rebuilt table."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        return publish_table(df, name, base, partition_by)
    raise ValueError(f"unknown materialization {kind!r}")


def _plain(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
