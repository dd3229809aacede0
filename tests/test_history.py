import os
import uuid

from pyspark.sql import functions as F

from compare import diff
from ledgerlens.operators import concentration as conc
from ledgerlens.plans.book import Book
from ledgerlens.plans.landing_jobs import replay_history


def test_replay_resumes_and_ends_at_current_figures(spark, data_root, scratch):
    b = Book(spark, os.path.join(data_root, "sf0.001"))
    dates = sorted(r[0] for r in b.extracts.select("as_of_date").distinct().collect())
    assert len(dates) >= 2
    resumed = os.path.join(scratch, f"history-{uuid.uuid4().hex}")
    # a run that stopped after the first date, then the full run resuming it
    replay_history(spark, b.records, b.extracts.where(F.col("as_of_date") <= dates[0]), resumed)
    got = replay_history(spark, b.records, b.extracts, resumed).collect()
    fresh = replay_history(spark, b.records, b.extracts,
                           os.path.join(scratch, f"history-{uuid.uuid4().hex}")).collect()
    assert len(got) == len(dates) and diff(got, fresh) == ""
    last = max(got, key=lambda r: r["as_of_date"])
    summary = conc.concentration_summary(b.metrics).first()
    assert last["accounts"] == b.metrics.count()
    shares = ("gini", "top_10_share")
    assert diff([[last[c] for c in shares]], [[summary[c] for c in shares]]) == ""


def test_late_file_renews_its_date_and_later_ones(spark, data_root, scratch):
    b = Book(spark, os.path.join(data_root, "sf0.001"))
    first = b.extracts.orderBy("as_of_date", "source_file").first()["source_file"]
    root = os.path.join(scratch, f"late-{uuid.uuid4().hex}")
    replay_history(spark, b.records, b.extracts.where(F.col("source_file") != first), root).collect()
    got = replay_history(spark, b.records, b.extracts, root).collect()
    fresh = replay_history(spark, b.records, b.extracts, root + "-fresh").collect()
    assert diff(got, fresh) == ""
