import os

import pandas as pd
import pytest

from ledgerlens.operators import quality
from ledgerlens.plans import book_jobs, request_jobs
from ledgerlens.plans.book import Book


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_rule_failures_by_file_add_up_to_the_suite(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    per_file = book_jobs.rule_failures_by_file(spark, base).toPandas()
    b = Book(spark, base)
    rules = [r for r in quality.rules_from_table(b.rules)
             if r.model == "staged_accounts" and r.row_level]
    staged = book_jobs.quality_models(b)["staged_accounts"]
    summed = per_file.groupby("rule_id")["failing_lines"].sum()
    for rule in rules:
        failing = staged.where(quality.row_violation(rule)).count()
        assert summed.get(rule.rule_id, 0) == failing


def test_request_latency_by_day(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = request_jobs.request_latency_by_day(spark, base).toPandas().set_index("day")
    reqs = pd.read_parquet(os.path.join(base, "filter_requests.parquet"))
    reqs = reqs.drop_duplicates("request_id").dropna(subset=["requested_at"])
    delay = (reqs["received_at"] - reqs["requested_at"]).dt.total_seconds()
    day = reqs["received_at"].dt.tz_convert("UTC").dt.date
    frame = pd.DataFrame({"day": day, "delay": delay})
    for d, grp in frame.groupby("day"):
        row = got.loc[d]
        assert row["requests"] == len(grp)
        assert row["late_requests"] == int((grp["delay"] > 3600).sum())
        assert row["max_seconds"] == pytest.approx(grp["delay"].max(), abs=1e-6)
        ordered = sorted(grp["delay"])
        pos = ordered.index(min(ordered, key=lambda x: abs(x - row["median_seconds"])))
        assert abs(pos - 0.5 * len(ordered)) <= 1 + 0.001 * len(ordered)
