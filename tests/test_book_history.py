"""Histories of the book and of customers: buckets, late files and the laws of the bridge."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import diff
from test_reference_sql import duck
from ledgerlens.operators import book_history, change_feed, customer_history, restatements, segments
from ledgerlens.plans import models, reference_sql
from ledgerlens.plans.book import Book
from ledgerlens.plans.history_jobs import append_by_delivery
from ledgerlens.sources.landing import current_book


@pytest.fixture(params=["sf0.001", "odd"])
def book(request, spark, data_root):
    return Book(spark, os.path.join(data_root, request.param))


def test_concentration_does_not_depend_on_buckets(book):
    whole = book_history.concentration_history(book.records, book.extracts).collect()
    bucketed = book_history.concentration_history(book.records, book.extracts, rows_per_bucket=37).collect()
    assert whole and diff(bucketed, whole) == ""


def test_bridge_adds_up(book):
    rows = book_history.balance_bridge(book.records, book.extracts).collect()
    moved, closing = {}, {}
    for r in sorted(rows, key=lambda r: r.as_of_date):
        assert r.opening_balance + r.new_balance + r.moved_balance + r.changed_balance == r.closing_balance
        assert r.opening_balance == closing.get(r.region, 0)
        moved[r.as_of_date] = moved.get(r.as_of_date, 0) + r.moved_balance
        closing[r.region] = r.closing_balance
    assert moved and not any(moved.values())
    listed = book.book.join(book.extracts.select("source_file").distinct(), "source_file")
    assert sum(closing.values()) == listed.agg(F.sum("account_activity_balance")).first()[0]


def test_a_late_file_corrects_the_customer_history(book):
    fresh = customer_history.profile_versions(customer_history.daily_profiles(book.records, book.extracts)).collect()
    late = book.extracts.orderBy("as_of_date", "source_file").first().source_file
    early, rest = (customer_history.daily_profiles(book.records.where(c), book.extracts)
                   for c in (F.col("source_file") == late, F.col("source_file") != late))
    spliced = customer_history.profile_versions(customer_history.latest_profiles(rest.unionByName(early))).collect()
    assert diff(spliced, fresh) == ""
    assert len({r.customer_id for r in fresh}) == sum(r.is_current for r in fresh)


def test_figures_after_each_delivery_equal_a_rebuild(spark, book):
    by_risk, overview = (df.collect() for df in change_feed.figures_by_delivery(book.records, book.extracts))
    brought = []
    for delivery in change_feed.first_deliveries(book.extracts).orderBy("place").collect():
        brought.append(delivery.source_file)
        lines = book.records.where(F.col("source_file").isin(brought))
        staged = models.stage_accounts(current_book(lines, book.extracts))
        fact, customers = models.account_snapshot(staged), models.dim_customer(staged)
        metrics = models.account_metrics(models.account_spine(fact, customers, models.dim_account(staged)))
        after = lambda rows: [tuple(r)[1:] for r in rows if r.delivery_id == delivery.delivery_id]
        assert diff(after(by_risk), models.portfolio_by_risk(fact, customers).collect()) == ""
        assert diff(after(overview), segments.portfolio_overview(metrics).collect()) == ""


def test_the_feed_takes_each_delivery_once(spark, book, scratch):
    root = os.path.join(scratch, f"feed-{uuid.uuid4().hex}")
    feed, deliveries = change_feed.change_feed(book.records, book.extracts), change_feed.first_deliveries(book.extracts)
    append_by_delivery(feed, deliveries.where("place = 1"), root)
    for _ in range(2):
        found = append_by_delivery(feed, deliveries, root)
    assert diff(found.collect(), feed.collect()) == ""


def test_late_files_restate_earlier_dates(spark, book, scratch):
    """Each extract cut into three files, some of which arrive after later dates were reported."""
    part = lambda name, n: F.concat(name, F.lit("-"), n.cast("string"))
    records = book.records.withColumn("source_file", part(F.col("source_file"), F.col("line_no") % 3))
    days = {name: day for day, name in enumerate(sorted(r[0] for r in book.extracts.select("source_file").distinct().collect()))}
    arrivals = [(10 * day + n, f"{name}-{n}", day, day + [0, 1, 9 - 3 * day][n]) for name, day in days.items() for n in range(3)]
    again = [(99, *arrivals[0][1:3], 20)]
    extracts = spark.createDataFrame(arrivals + again, "delivery_id long, source_file string, day int, arrival int").select(
        "delivery_id", "source_file", F.date_add(F.lit("2026-03-01").cast("date"), F.col("day")).alias("as_of_date"),
        F.date_add(F.lit("2026-03-02").cast("date"), F.col("arrival")).cast("timestamp").alias("delivered_at"),
        F.lit(None).cast("long").alias("declared_rows"))
    con = duck(os.path.dirname(book.records.inputFiles()[0].removeprefix("file:")))
    for name, table in (("account_records", records), ("extract_files", extracts)):
        folder = os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")
        table.write.parquet(folder)
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{folder}/*.parquet'")
    want = con.execute(reference_sql.reference_sql("kpi_restatements")).fetchall()
    found = restatements.restated_figures(records, extracts, rows_per_bucket=50).collect()
    assert max(r.revision for r in found) >= 4 and diff(found, want) == ""
    last = {r.as_of_date: r for r in sorted(found, key=lambda r: r.revision)}
    by_date = book_history.headline_history(records, extracts).collect()
    assert diff([tuple(r)[:1] + tuple(r)[4:] for r in last.values()], by_date) == ""
