"""Request answering against a plain-Python computation on a small book."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from compare import diff
from fixtures import EDGE_ROWS, edge_metrics
from ledgerlens.operators import requests as rq

REQUEST_SCHEMA = ("request_id long, session_id long, requested_at timestamp, "
                  "received_at timestamp, risk_tolerances array<string>, regions array<string>, "
                  "account_types array<string>")


def _requests(spark):
    # Made-up request lists: unknown and case-variant values, repeats, full lists, retries.
    lists = [None, [], ["Low"], ["low"], ["Low", "Low", "High"], ["Low", "Medium", "High"],
             ["North", "South", "O'Hara"], ["North"], ["Atlantis"], ["savings", "credit"]]
    rng = random.Random(11)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(120):
        risk = rng.choice(lists[:6])
        region = rng.choice([None, [], ["North"], ["North", "South", "O'Hara"], ["O'Hara"],
                             ["Atlantis"]])
        kind = rng.choice([None, ["savings", "credit"], ["checking"], ["Savings "]])
        t = t0 + dt.timedelta(minutes=7 * i)
        rows.append((i, i % 4, t, t, risk, region, kind))
    rows += rows[:5]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def _expected(requests_rows):
    book = [dict(risk=r[1], region=r[2], type=r[3], balance=r[4], dep=r[5], wd=r[6],
                 loan=r[8], rate=r[9]) for r in EDGE_ROWS]
    options = {d: {b[d] for b in book if b[d] is not None} for d in ("risk", "region", "type")}
    out = {}
    for req in requests_rows:
        sel = {}
        for d, lst in zip(("risk", "region", "type"), req[4:7]):
            if lst and not options[d] <= set(lst):
                sel[d] = set(lst)
        rows = [b for b in book if all(b[d] in v for d, v in sel.items())]
        bal = [b["balance"] for b in rows if b["balance"] is not None]
        flows = [b["dep"] - b["wd"] for b in rows if b["dep"] is not None and b["wd"] is not None]
        nn = sorted(x for x in bal if x >= 0)
        n, total = len(nn), sum(nn)
        top = gini = None
        if n and total:
            m = math.ceil(n / 10)
            top = sum(sorted(nn, reverse=True)[:m]) / total
            gini = 2 * sum((i + 1) * x for i, x in enumerate(nn)) / (n * total) - (n + 1) / n
        rate_w = sum(b["balance"] * float(b["rate"]) for b in rows
                     if b["balance"] is not None and b["rate"] is not None)
        out[req[0]] = (req[0], len(rows), Decimal(sum(bal)) if rows and bal else None,
                       rate_w / sum(bal) if bal and sum(bal) else None,
                       sum(flows) / len(flows) if flows else None, top, gini)
    return list(out.values())


@pytest.mark.parametrize("method,options", [
    ("ranked", {"rows_per_bucket": 250_000}), ("ranked", {"rows_per_bucket": 7}),
    ("cells", {})])
def test_answers_match_plain_python(spark, method, options):
    reqs = _requests(spark)
    metrics = edge_metrics(spark)
    got = rq.answer_requests(reqs, metrics, method=method,
                             **options).select(
        "request_id", "accounts", "total_balance", "weighted_avg_interest_rate", "avg_net_flow",
        "top_10_share", "gini").collect()
    assert diff(got, _expected(reqs.collect())) == ""


def test_popular_selections_keeps_ties(spark):
    rows = []
    t = dt.datetime(2026, 1, 1)
    counts = {"a": 5, "b": 3, "c": 3, "d": 1}
    i = 0
    for region, k in counts.items():
        for _ in range(k):
            rows.append((i, 1, t, t, None, [region], None))
            i += 1
    reqs = spark.createDataFrame(rows, REQUEST_SCHEMA)
    metrics = edge_metrics(spark)
    got = sorted((r["rank"], r["regions"][0], r["n_requests"])
                 for r in rq.popular_selections(reqs, metrics, top=2).collect())
    assert got == [(1, "a", 5), (2, "b", 3), (2, "c", 3)]


def test_unknown_values_and_canonical_guess(spark):
    reqs = _requests(spark)
    got = {(r["dimension"], r["value"]): r["canonical"]
           for r in rq.unknown_filter_values(reqs, edge_metrics(spark)).collect()}
    assert got[("risk_tolerance", "low")] == "Low"
    assert got[("region", "Atlantis")] is None
    assert got[("account_type", "Savings ")] == "savings"


def test_cell_method_matches_ranked_method(spark, data_root):
    import os
    from functools import reduce

    from pyspark.sql import functions as F

    from ledgerlens.operators import cell_concentration as cc
    from ledgerlens.plans.book import Book

    b = Book(spark, os.path.join(data_root, "odd"))
    metrics = b.metrics
    dims = list(rq.LIST_DIMENSIONS.values())
    norm = rq.normalize_selection(b.requests, metrics)
    ids = rq.selection_ids(norm.select(*rq.SELECTION).distinct())
    pairs = rq.selection_cells(ids, rq.book_cells(metrics)).select("sel_id", *dims)
    # many small value buckets and several sweep groups
    st = cc.cell_structures(metrics, dims, rows_per_bucket=16, values_per_sweep=200)
    assert st["buckets"] > 20
    ci = st["ids"].alias("ci")
    sel_cells = pairs.alias("pc").join(ci, reduce(lambda a, c: a & c, [
        F.col(f"pc.{d}").eqNullSafe(F.col(f"ci.{d}")) for d in dims])).select(
        F.col("pc.sel_id").alias("sel_id"), F.col("ci.cell_id").alias("cell_id"))
    cells_way = cc.selection_concentration(sel_cells, st)
    ranked_way = rq._ranked_concentration(pairs, metrics, dims)
    assert diff(cells_way.collect(), ranked_way.collect()) == ""


def test_many_options_are_compared_by_a_join(spark, monkeypatch):
    requests, metrics = _requests(spark), edge_metrics(spark)
    want = rq.normalize_selection(requests, metrics).collect()
    monkeypatch.setattr(rq, "MAX_OPTIONS", 0)
    assert rq.option_lists(metrics) == {}
    assert diff(rq.normalize_selection(requests, metrics).collect(), want) == ""


def test_many_cells_and_values_get_larger_buckets(spark, monkeypatch):
    from ledgerlens.operators import cell_concentration as cc

    monkeypatch.setattr(cc, "MAX_CELL_BUCKETS", 40)
    metrics = edge_metrics(spark)
    found = cc.cell_structures(metrics, list(rq.LIST_DIMENSIONS.values()), rows_per_bucket=1)
    assert found is not None and found["cells"] * found["buckets"] <= max(40, found["cells"])
    reqs = _requests(spark)
    got = rq.answer_requests(reqs, metrics).select("request_id", "accounts", "total_balance", "weighted_avg_interest_rate",
                                                   "avg_net_flow", "top_10_share", "gini").collect()
    assert diff(got, _expected(reqs.collect())) == ""


def test_selections_are_counted_on_numbers(spark):
    reqs, metrics = _requests(spark), edge_metrics(spark)
    lists = rq.listed_selections(reqs, metrics)
    asked = rq.numbered_requests(reqs, lists)
    assert dict(asked.dtypes) == {"request_id": "bigint", "list_id": "bigint"} and asked.count() == reqs.count()
    want = rq.selection_counts(rq.normalize_selection(reqs, metrics)).collect()
    got = rq.selection_answers(reqs, metrics).select(*rq.SELECTION, "n_requests").collect()
    assert diff(got, want) == ""


def test_values_that_no_request_lists_make_no_cells(spark, monkeypatch):
    from ledgerlens.operators import cell_concentration as cc

    t = dt.datetime(2026, 1, 1)
    # Made-up requests: the book has more cells than allowed, but they list two of its values.
    reqs = spark.createDataFrame([(k, 1, t, t, None, region, kind) for k, (region, kind) in enumerate([
        (["North"], None), (["North"], ["savings"]), (None, ["savings"]), (None, None), (["North"], None)])], REQUEST_SCHEMA)
    metrics = edge_metrics(spark)
    assert rq.book_cells(metrics).count() > 4
    monkeypatch.setattr(cc, "MAX_CELLS", 4)
    monkeypatch.setattr(rq, "_ranked_concentration", None)  # ranks each selection's balances anew
    got = rq.selection_answers(reqs, metrics).collect()
    want = {("['North']", "None"): (0, 2), ("['North']", "['savings']"): (1, 1), ("None", "['savings']"): (2, 1), ("None", "None"): (3, 1)}
    places = [want[str(r.regions), str(r.account_types)] for r in got]
    assert [r.n_requests for r in got] == [n for _, n in places]
    answers = [(k, r.accounts, r.total_balance, r.weighted_avg_interest_rate, r.avg_net_flow, r.top_10_share, r.gini)
               for (k, _), r in zip(places, got)]
    assert diff(answers, _expected(reqs.collect())[:4]) == ""
