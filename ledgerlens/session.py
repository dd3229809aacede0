"""Session helpers: a configured SparkSession and the shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution with skew
# splitting and partition coalescing, Arrow for the few pandas steps, stream
# state on disk.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The cluster's warehouse folder, where published tables live."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none (as in a fresh local session), a folder under
    the warehouse is registered, so lineage cuts and stream checkpoints always
    land on storage the whole cluster sees.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = os.path.join(_strip_scheme(warehouse_root(spark)), "_checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def job_folder(spark: SparkSession, name: str) -> str:
    """The stable folder of a restartable job, under the warehouse."""
    return os.path.join(_strip_scheme(warehouse_root(spark)), name)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    root = _strip_scheme(checkpoint_root(spark))
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def write_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Several readers then share one computation, and a lost executor costs them a reread.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
