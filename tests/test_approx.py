"""Approximate queries stay within their stated error bounds of the exact values."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import concentration as conc, requests as rq
from ledgerlens.operators.approx import approx_gini as estimated_gini
from ledgerlens.plans import book_jobs, request_jobs
from ledgerlens.plans.book import Book


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_gini_and_top_share(spark, base):
    b = Book(spark, base)
    exact = conc.gini(b.metrics).first()["gini"]
    approx = book_jobs.approx_gini(spark, base).first()["gini"]
    assert abs(approx - exact) <= 0.01 * abs(exact)
    exact_top = {r["region"]: r["top_10_share"] for r in
                 conc.top_share(b.metrics, by=["region"]).collect()}
    for r in book_jobs.approx_top_share_by_region(spark, base).collect():
        want = exact_top[r["region"]]
        if want is None:
            assert r["top_10_share"] is None
        else:
            assert abs(r["top_10_share"] - want) <= 0.01 * want


@pytest.mark.parametrize("value", [
    "1000 + id % 51 / 100", "if(id % 3 = 0, 70, id % 977)", "if(id = 7, 1e9, 5)", "exp(id / 900)", "42", "0", "null"])
def test_approx_gini_holds_for_any_spread(spark, value):
    """Narrow ranges, one value on a third of the rows, one very large value, long tails, all equal."""
    df = spark.range(20_000).selectExpr(f"cast({value} as decimal(18,2)) as balance")
    exact, approx = conc.gini(df).first()["gini"], estimated_gini(df).first()["gini"]
    assert approx is None if exact is None else abs(approx - exact) <= 0.01 * exact + 1e-12


def test_approx_quantiles_rank_error(spark, base):
    nn = conc.nonnegative(Book(spark, base).metrics)
    values = sorted(float(r[0]) for r in nn.select("balance").collect())
    n = len(values)
    for r in book_jobs.approx_balance_quantiles(spark, base).collect():
        v = float(r["balance"])
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        target = r["p"] * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_approx_distinct_counts(spark, base):
    staged = Book(spark, base).staged
    exact = {r["region"]: r["n"] for r in staged.groupBy("region").agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    for r in book_jobs.approx_distinct_customers_by_region(spark, base).collect():
        assert abs(r["customers"] - exact[r["region"]]) <= 0.05 * exact[r["region"]]
    reqs = Book(spark, base).requests
    days = {r["day"]: r["n"] for r in reqs.groupBy(F.to_date("received_at").alias("day")).agg(
        F.countDistinct("session_id").alias("n")).collect()}
    for r in request_jobs.approx_sessions_per_day(spark, base).collect():
        assert abs(r["sessions"] - days[r["day"]]) <= 0.05 * days[r["day"]]


def test_approx_popular_selections(spark, base):
    b = Book(spark, base)
    counts = rq.selection_counts(rq.normalize_selection(b.requests, b.metrics)).collect()
    total = sum(r["n_requests"] for r in counts)
    got = {(tuple(r["risk_tolerances"] or ()), tuple(r["regions"] or ()),
            tuple(r["account_types"] or ())) for r in
           request_jobs.approx_popular_selections(spark, base).collect()}
    for r in counts:
        key = (tuple(r["risk_tolerances"] or ()), tuple(r["regions"] or ()),
               tuple(r["account_types"] or ()))
        if r["n_requests"] >= 0.01 * total:
            assert key in got
        if r["n_requests"] < 0.009 * total:
            assert key not in got
