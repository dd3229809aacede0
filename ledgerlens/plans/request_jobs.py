"""Jobs over the dashboard request log: each takes (spark, base)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import approx, requests as rq, segments
from ledgerlens.plans.book import Book

HEAVY_SHARE = 0.01


def dedupe_requests(spark: SparkSession, base: str) -> DataFrame:
    return rq.dedupe_requests(Book(spark, base).requests)


def normalize_selection(spark: SparkSession, base: str) -> DataFrame:
    b = Book(spark, base)
    return rq.normalize_selection(b.requests, b.metrics).select("request_id", *rq.SELECTION)


def selection_answers(spark: SparkSession, base: str) -> DataFrame:
    b = Book(spark, base)
    return rq.selection_answers(b.requests, b.metrics)


def answer_filter_requests(spark: SparkSession, base: str) -> DataFrame:
    b = Book(spark, base)
    return rq.answer_requests(b.requests, b.metrics)


def session_activity(spark: SparkSession, base: str) -> DataFrame:
    b = Book(spark, base)
    return rq.session_activity(b.requests, b.metrics)


def popular_selections(spark: SparkSession, base: str) -> DataFrame:
    b = Book(spark, base)
    return rq.popular_selections(b.requests, b.metrics).orderBy("rank")


def unknown_filter_values(spark: SparkSession, base: str) -> DataFrame:
    b = Book(spark, base)
    return rq.unknown_filter_values(b.requests, b.metrics)


def segment_demand(spark: SparkSession, base: str) -> DataFrame:
    b = Book(spark, base)
    return rq.segment_demand(b.requests, b.metrics)


def approx_sessions_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct sessions per UTC day of arrival (HyperLogLog++)."""
    reqs = Book(spark, base).requests.withColumn("day", F.to_date("received_at"))
    return approx.approx_distinct(reqs, "session_id", ["day"]).withColumnRenamed("n", "sessions")


def approx_popular_selections(spark: SparkSession, base: str) -> DataFrame:
    """Canonical selections holding at least one percent of the requests.

    Counts per selection are exact (one aggregation with map-side combining),
    which meets the error bound with no false positives.
    """
    b = Book(spark, base)
    counts = rq.selection_counts(rq.normalize_selection(b.requests, b.metrics))
    total = counts.agg(F.sum("n_requests")).first()[0] or 0
    return approx.heavy_hitters(counts, "n_requests", total, HEAVY_SHARE).select(
        *rq.SELECTION, F.col("n_requests").cast("long"))


def latest_request_selection(b: Book) -> dict[str, list[str]]:
    """The selection of the most recently received request, as a dashboard filter."""
    latest = (rq.normalize_selection(b.requests, b.metrics)
              .orderBy(F.desc("received_at"), F.desc("request_id")).limit(1).collect())
    if not latest:
        return {}
    row = latest[0]
    return {d: list(row[c]) if row[c] is not None else [] for c, d in rq.LIST_DIMENSIONS.items()}


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """All dashboard results for the latest filter change, in long form.

    Columns: section, item (the row's label within the section), metric and
    value (as text). Sections: overview, top_share, lorenz, gini,
    risk_breakdown, deciles, flow_by_product, flow_by_region.
    """
    from ledgerlens.plans.dashboard import refresh

    b = Book(spark, base)
    return refresh(b.metrics, latest_request_selection(b))


def request_latency_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Delay from client time to server arrival per UTC day of arrival.

    One row per day: requests (distinct request_id with a client time),
    median_seconds and p95_seconds (approximate percentiles), max_seconds,
    and late_requests (arriving more than an hour after the client time).
    Sizes how long the stream jobs must wait for late requests.
    """
    reqs = rq.dedupe_requests(Book(spark, base).requests).where(
        F.col("requested_at").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / 1_000_000
    timed = reqs.select(F.to_date("received_at").alias("day"), delay.alias("delay"))
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("delay", 0.5, 10_000).alias("median_seconds"),
        F.percentile_approx("delay", 0.95, 10_000).alias("p95_seconds"),
        F.max("delay").alias("max_seconds"),
        F.count_if(F.col("delay") > 3600).alias("late_requests"))
