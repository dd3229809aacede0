"""Streaming jobs over a request log that lands in several arrival-ordered files."""

import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import diff
from fixtures import edge_metrics
from ledgerlens.operators import requests as rq
from ledgerlens.plans import reference_sql
from ledgerlens.plans.book import Book
from ledgerlens.streaming import request_stream as rs


@pytest.fixture(scope="module")
def landed_log(spark, data_root, scratch):
    """The sf0.001 request log split into three files by arrival time.

    Every tenth request is also retried in the next file (an exact copy), so
    retries cross micro-batches.
    """
    base = os.path.join(data_root, "sf0.001")
    reqs = spark.read.parquet(os.path.join(base, "filter_requests.parquet"))
    ordered = reqs.withColumn("_t", F.unix_micros("received_at"))
    q1, q2 = ordered.approxQuantile("_t", [1 / 3, 2 / 3], 0.0)
    parts = [ordered.where(F.col("_t") <= q1), ordered.where((F.col("_t") > q1) & (F.col("_t") <= q2)),
             ordered.where(F.col("_t") > q2)]
    folder = os.path.join(scratch, f"log-{uuid.uuid4().hex}")
    files = []
    for i, part in enumerate(parts):
        extra = parts[i - 1].where(F.col("request_id") % 10 == 0) if i else part.limit(0)
        out = os.path.join(folder, f"part{i}")
        part.unionByName(extra).drop("_t").coalesce(1).write.parquet(out)
        files.append([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")][0])
    return base, folder, files


def _stream_folder(scratch):
    return rs.StreamFolders.under(os.path.join(scratch, f"stream-{uuid.uuid4().hex}"), "q")


def _log_dir(spark, scratch, files, upto):
    """A landing folder holding the first ``upto`` files, added in arrival order."""
    folder = os.path.join(scratch, f"landing-{uuid.uuid4().hex}")
    os.makedirs(folder)
    for i, f in enumerate(files[:upto]):
        os.link(f, os.path.join(folder, f"{i:03d}.parquet"))
    return folder


def test_answer_stream_equals_batch_across_restart(spark, scratch, landed_log):
    base, _, files = landed_log
    b = Book(spark, base)
    folders = _stream_folder(scratch)
    landing = _log_dir(spark, scratch, files, 2)
    rs.run_to_end(rs.start_answer_stream(spark, landing, b.metrics, folders, files_per_batch=1))
    os.link(files[2], os.path.join(landing, "002.parquet"))
    rs.run_to_end(rs.start_answer_stream(spark, landing, b.metrics, folders, files_per_batch=1))
    streamed = rs.read_answers(spark, folders)
    batch = rq.answer_requests(b.requests, b.metrics)
    assert streamed.count() == streamed.select("request_id").distinct().count()
    assert diff(streamed.select(*batch.columns).collect(), batch.collect()) == ""


def _reference(base, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("account_records", "extract_files", "filter_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con.execute(reference_sql.reference_sql(name)).fetchall()


def test_hourly_counts_stream(spark, scratch, landed_log):
    base, _, files = landed_log
    folders = _stream_folder(scratch)
    landing = _log_dir(spark, scratch, files, 3)
    rs.run_to_end(rs.start_hourly_counts(spark, landing, folders, files_per_batch=1))
    got = rs.read_latest_per_key(spark, folders.output, ["hour_start"]).collect()
    assert diff(got, _reference(base, "requests_per_hour")) == ""


def test_session_bursts_stream(spark, scratch, landed_log):
    base, _, files = landed_log
    folders = _stream_folder(scratch)
    landing = _log_dir(spark, scratch, files, 3)
    rs.run_to_end(rs.start_session_bursts(spark, landing, folders, files_per_batch=1))
    got = rs.read_complete(spark, folders.output).select(
        "session_id", "burst_start", "burst_end", "requests").collect()
    assert diff(got, _reference(base, "session_windows")) == ""


def _requests(spark, rows):
    """Made-up requests: (request_id, session_id, seconds after midnight, microseconds)."""
    at = "timestamp_micros(1767225600000000 + s * 1000000 + us)"
    return spark.createDataFrame(rows, "request_id long, session_id long, s long, us long").selectExpr(
        "request_id", "session_id", f"{at} AS requested_at", f"{at} AS received_at",
        "cast(null AS array<string>) AS risk_tolerances", "cast(null AS array<string>) AS regions",
        "cast(null AS array<string>) AS account_types")


def test_late_files_and_retries_are_counted_once_across_restarts(spark, scratch):
    landing = os.path.join(scratch, f"landing-{uuid.uuid4().hex}")
    hourly, bursts = _stream_folder(scratch), _stream_folder(scratch)
    day = 86400
    # Newest first, then two days older, then retries; bursts end after more than 30 minutes.
    files = [[(1, 1, 5 * day, 0), (2, 1, 5 * day + 1800, 0), (3, 1, 5 * day + 3600, 1)],
             [(4, 1, 3 * day, 0), (5, 2, 3 * day, 0)],
             [(1, 1, 5 * day, 0), (6, 2, 3 * day + 60, 0)]]
    for rows in files:
        _requests(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        rs.run_to_end(rs.start_hourly_counts(spark, landing, hourly))
        rs.run_to_end(rs.start_session_bursts(spark, landing, bursts))
    counted = rs.read_latest_per_key(spark, hourly.output, ["hour_start"])
    assert counted.agg(F.sum("requests")).first()[0] == 6
    found = rs.read_complete(spark, bursts.output).select("session_id", "requests").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (1, 1), (1, 2), (2, 2)]


def test_answer_stream_takes_unseen_lists_and_keeps_its_state_on_disk(spark, scratch):
    landing, folders, metrics = os.path.join(scratch, f"landing-{uuid.uuid4().hex}"), _stream_folder(scratch), edge_metrics(spark)
    first, later = _requests(spark, [(1, 1, 0, 0), (2, 1, 5, 0)]), _requests(spark, [(2, 1, 5, 0), (3, 1, 9, 0)]) \
        .withColumn("regions", F.when(F.col("request_id") == 3, F.array(F.lit("North"))))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        first.coalesce(1).write.parquet(landing)
        query = rs.start_answer_stream(spark, landing, metrics, folders)
        query.processAllAvailable()
        later.coalesce(1).write.mode("append").parquet(landing)
        rs.run_to_end(query)
        assert spark.conf.get(provider).endswith("HDFSBackedStateStoreProvider")
    finally:
        spark.conf.set(provider, before)
    with open(os.path.join(folders.checkpoint, "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    want = rq.answer_requests(first.unionByName(later), metrics)
    assert diff(rs.read_answers(spark, folders).select(*want.columns).collect(), want.collect()) == ""
