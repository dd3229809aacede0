"""Streaming forms of the request-log jobs.

The request log is read with ``readStream``; retries are dropped by request_id.
No watermark bounds this: files may land in any order and a retry may come days
later, so every id seen stays in the state store (``build_session`` chooses the
disk-backed one). Each query keeps its state in a checkpoint folder and writes through ``foreachBatch`` into a sink whose writes are keyed
by batch id, so a restart neither loses nor repeats a request.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import requests as rq
from ledgerlens.session import RECOMMENDED_CONF, write_scratch

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("risk_tolerances", T.ArrayType(T.StringType())),
    T.StructField("regions", T.ArrayType(T.StringType())),
    T.StructField("account_types", T.ArrayType(T.StringType())),
])
BURST_GAP = "30 minutes"
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"],
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint and its output."""

    checkpoint: str
    output: str

    @staticmethod
    def under(root: str, name: str) -> "StreamFolders":
        return StreamFolders(os.path.join(root, name, "checkpoint"),
                             os.path.join(root, name, "output"))


def read_requests(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The request log as a stream of Parquet files, oldest file first.

    ``source`` is a folder that files land in, or a single ``.parquet`` file.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.endswith(".parquet"):
        # A file source watches a folder or a glob; a one-file glob keeps the
        # rest of the folder out.
        folder, name = os.path.split(source)
        source = os.path.join(folder, f"{name[:-1]}[{name[-1]}]")
    return reader.parquet(source)



def distinct_requests(stream: DataFrame) -> DataFrame:
    """Drop retries, however late: they repeat the request_id."""
    return stream.dropDuplicates(["request_id"])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, with bounded memory on each executor.

    A query that goes on from a checkpoint keeps the kind of store that it began with.
    """
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    try:
        for key, value in DISK_STATE.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _latest_writer(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id: replaying a batch after a restart rewrites
        # the same folder instead of appending a second copy.
        batch.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))
    return write


def start_answer_stream(spark: SparkSession, source: str, metrics: DataFrame,
                        folders: StreamFolders, files_per_batch: int | None = None,
                        options: dict[str, list[str]] | None = None) -> StreamingQuery:
    """Answer each arriving request against the (static, persisted) book.

    The book's filter options, cell totals and cell structures are prepared
    once when the stream starts; each micro-batch only normalizes and answers
    its own requests. Combinations of lists already in the log at the start
    are numbered, so that their requests are shuffled as two numbers. Every id
    seen is kept on disk.
    """
    prepared = rq.prepare_book(metrics)
    if options is not None:
        prepared.options = options
    answers_out = os.path.join(folders.output, "answers")

    def answer(batch: DataFrame, batch_id: int) -> None:
        # Read more than once below, which would run the stateful step each time.
        b, k = batch.alias("b"), known.alias("k")
        arrived = write_scratch(b.join(k, F.col("b.list_id") == F.col("k.list_id"), "left").select("b.request_id", *[
            F.when(F.col("b.list_id").isNull(), F.col(f"b.{c}")).otherwise(F.col(f"k.{c}")).alias(c)
            for c in rq.SELECTION]), "arrived-requests")
        answered = rq.answer_requests(arrived, metrics, prepared=prepared, distinct=True)
        answered.write.mode("overwrite").parquet(os.path.join(answers_out, f"batch={batch_id}"))

    logged = spark.read.schema(REQUEST_SCHEMA).parquet(source)
    lists = rq.listed_selections(logged, metrics, prepared.options)
    known = rq.broadcast_lists(lists.select("list_id", *rq.SELECTION), lists)
    stream = distinct_requests(rq.numbered_requests(read_requests(spark, source, files_per_batch), lists, keep_unknown=True))
    with state_on_disk(spark):
        return (stream.writeStream.foreachBatch(answer)
                .option("checkpointLocation", folders.checkpoint).start())


def read_answers(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """All answers written so far (one row per request)."""
    path = os.path.join(folders.output, "answers")
    return spark.read.parquet(path).drop("batch")


def start_hourly_counts(spark: SparkSession, source: str, folders: StreamFolders,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Requests per client-clock hour; late arrivals update their own hour.

    The hour aggregate keeps no watermark on requested_at (a request days
    late still counts), so its state is one row per hour seen. Each batch
    writes the hours it changed; the latest write of an hour is its count.
    """
    stream = distinct_requests(read_requests(spark, source, files_per_batch))
    hourly = (stream.where(F.col("requested_at").isNotNull())
              .groupBy(F.date_trunc("hour", F.col("requested_at")).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("requests")))
    return (hourly.writeStream.outputMode("update")
            .foreachBatch(_latest_writer(folders.output))
            .option("checkpointLocation", folders.checkpoint).start())


def read_latest_per_key(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Newest written row per key across the batch folders of an update sink."""
    written = spark.read.parquet(output)
    latest = written.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return written.join(latest, keys + ["batch"]).drop("batch")


def start_session_bursts(spark: SparkSession, source: str, folders: StreamFolders,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Bursts of each session: requests at most 30 minutes apart share a burst.

    Spark joins session windows that touch, so a request exactly 30 minutes
    after the previous one continues the burst. Window state is kept across micro-batches; late requests merge or split
    bursts when they arrive.
    """
    stream = distinct_requests(read_requests(spark, source, files_per_batch))
    bursts = (stream.where(F.col("requested_at").isNotNull())
              .groupBy("session_id", F.session_window("requested_at", BURST_GAP).alias("w"))
              .agg(F.min("requested_at").alias("burst_start"),
                   F.max("requested_at").alias("burst_end"),
                   F.count(F.lit(1)).alias("requests")))
    return (bursts.writeStream.outputMode("complete")
            .foreachBatch(_latest_writer(folders.output))
            .option("checkpointLocation", folders.checkpoint).start())


def read_complete(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete result written by a complete-mode sink."""
    written = spark.read.parquet(output)
    newest = written.agg(F.max("batch")).first()[0]
    return written.where(F.col("batch") == newest).drop("batch")


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (for bounded replays)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
