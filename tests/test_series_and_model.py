import datetime as dt
import random

from fixtures import staged_row
from ledgerlens.operators import loan_model, series
from ledgerlens.sources.schema import STAGED_SCHEMA


def _staged_with_series(spark, items):
    rows = []
    for i, (d, t, r) in enumerate(items):
        row = list(staged_row(i + 1, "Low", "North", "checking", 100, 0, 0, 0, 1000, "0.05", 1000))
        names = [f.name for f in STAGED_SCHEMA.fields]
        row[names.index("ts_dates")] = d
        row[names.index("ts_transactions")] = t
        row[names.index("ts_repayments")] = r
        rows.append(tuple(row))
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def test_parse_time_series(spark):
    staged = _staged_with_series(spark, [
        ("['2025-04-28', '2025-05-28']", "[107.9, 36.2]", "[190.0, 115.0]"),
        ("[datetime.date(2025, 7, 1), datetime.date(2025, 7, 31)]", "[1.5]", "[2, 3, 4]"),
        (None, None, None),
        ("[]", "[]", "[]"),
        ("['2025-13-40', 'junk']", "[oops, 5]", None),
    ])
    got = sorted((r["customer_id"], r["pos"], r["obs_date"], r["transaction_amount"],
                  r["repayment_amount"]) for r in series.parse_time_series(staged).collect())
    assert got == [
        (1, 1, dt.date(2025, 4, 28), 107.9, 190.0), (1, 2, dt.date(2025, 5, 28), 36.2, 115.0),
        (2, 1, dt.date(2025, 7, 1), 1.5, 2.0), (2, 2, dt.date(2025, 7, 31), None, 3.0),
        (2, 3, None, None, 4.0),
        (5, 1, None, None, None), (5, 2, None, 5.0, None),
    ]
    monthly = {r["month"]: r for r in series.series_monthly_totals(
        series.parse_time_series(staged)).collect()}
    assert monthly[dt.date(2025, 7, 1)]["observations"] == 2
    assert monthly[dt.date(2025, 7, 1)]["accounts"] == 1
    assert monthly[dt.date(2025, 4, 1)]["total_repayments"] == 190.0


def test_loan_model_beats_majority(spark):
    # Made-up applications: approval depends on loan size against income.
    rng = random.Random(3)
    names = [f.name for f in STAGED_SCHEMA.fields]
    rows = []
    for i in range(600):
        income = rng.randint(20, 200) * 1000
        loan = rng.randint(1, 100) * 1000
        row = list(staged_row(i, rng.choice(["Low", "High"]), "North", "savings", 1000, 10, 5, 0,
                              loan, "0.05", income))
        ratio = loan / income
        row[names.index("loan_status")] = ("pending" if i % 10 == 0 else
                                           "approved" if ratio < 0.5 else "rejected")
        rows.append(tuple(row))
    staged = spark.createDataFrame(rows, STAGED_SCHEMA)
    acc, base = loan_model.holdout_accuracy(staged)
    assert acc > base + 0.1
    scored = loan_model.score_pending(staged)
    assert scored.count() == 60
    assert scored.where("approval_probability < 0 or approval_probability > 1").count() == 0
