"""Golden values on a twelve-account book with NULLs, zero and negative balances."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import EDGE_ROWS, balances_frame, edge_metrics, edge_staged, staged_row
from ledgerlens.functions import exprs
from ledgerlens.operators import concentration as conc, quality, segments
from ledgerlens.plans import models as m
from ledgerlens.plans.book_jobs import format_portfolio, summarize_segment


@pytest.fixture(scope="module")
def staged(spark):
    return edge_staged(spark)


@pytest.fixture(scope="module")
def metrics(spark):
    return edge_metrics(spark).cache()


def approx(x, places=6):
    """Equal to a value quoted with ``places`` decimals."""
    return pytest.approx(x, abs=0.51 * 10 ** -places)


def test_portfolio_by_risk(staged):
    out = {r["risk_tolerance"]: r for r in m.portfolio_by_risk(
        m.account_snapshot(staged), m.dim_customer(staged)).collect()}
    assert out["High"]["accounts"] == 4 and out["High"]["total_balance"] == Decimal("60000.00")
    assert out["High"]["avg_balance"] == approx(20000)
    assert out["High"]["total_loan_amount"] == Decimal("134000.00")
    assert out["High"]["avg_net_flow"] == approx(-1166.666667)
    assert out["High"]["weighted_avg_interest_rate"] == approx(0.094254)
    assert out["Low"]["weighted_avg_interest_rate"] == approx(0.043878)
    assert out["Medium"]["avg_balance"] == approx(2166.666667)
    assert out["Medium"]["weighted_avg_interest_rate"] == approx(0.123404)
    assert out[None]["accounts"] == 1 and out[None]["weighted_avg_interest_rate"] is None
    assert list(out) == ["High", "Low", "Medium", None]


def test_leverage_by_risk(metrics):
    out = {r["risk_tolerance"]: r for r in m.leverage_by_risk(metrics).collect()}
    assert out["High"]["pct_top_quartile_leverage"] == approx(0.5)
    assert out["Low"]["pct_top_quartile_leverage"] == 0
    assert out[None]["pct_top_quartile_leverage"] == 1
    assert out["High"]["avg_loan_to_income"] == approx(0.85)
    assert out["Medium"]["avg_loan_to_income"] == approx(0.316667)
    assert out[None]["avg_loan_to_income"] is None and out[None]["avg_income"] == 0


def test_equal_leverage_ties_break_by_id(spark):
    rows = [(i, "Low", "North", "checking", 100, 0, 0, 0, 1000, "0.05", 10000) for i in range(1, 9)]
    out = m.leverage_profile(edge_metrics(spark, rows), "risk_tolerance",
                             rows_per_bucket=3).collect()
    assert out[0]["pct_top_quartile_leverage"] == approx(0.25)


def test_overview_and_flows(metrics):
    o = segments.portfolio_overview(metrics).first()
    assert o["accounts"] == 12 and o["total_balance"] == Decimal("99500.00")
    assert o["total_loan_amount"] == Decimal("304000.00")
    assert o["weighted_avg_interest_rate"] == approx(0.066834)
    assert o["avg_net_flow"] == approx(81.818182) and o["total_net_flow"] == Decimal("900.00")
    product = [(r["account_type"], r["total_net_flow"]) for r in
               segments.flow_by_product(metrics).collect()]
    assert product == [("investment", Decimal("3300.00")), ("savings", Decimal("1100.00")),
                       ("checking", Decimal("-400.00")), ("credit", Decimal("-3100.00"))]
    region = [(r["region"], r["total_net_flow"]) for r in segments.flow_by_region(metrics).collect()]
    assert region == [("North", Decimal("2100.00")), ("O'Hara", Decimal("-100.00")),
                      ("South", Decimal("-1100.00")), (None, None)]


def test_risk_breakdown_order(metrics):
    rows = segments.risk_breakdown(metrics, {"risk_tolerance": ["High"]}).collect()
    assert [r["risk_tolerance"] for r in rows] == ["Low", "Medium", "High", None]
    assert [r["is_selected"] for r in rows] == [False, False, True, False]
    assert all(r["is_selected"] for r in segments.risk_breakdown(metrics, None).collect())


def test_balance_deciles_and_wealth(staged):
    fact = m.account_snapshot(staged)
    rows = m.balance_deciles(fact).collect()
    assert [r["accounts"] for r in rows] == [2, 2] + [1] * 8
    assert [r["total_balance"] for r in rows] == [Decimal(x) if x is not None else None for x in (
        "70000.00", "15000.00", "5000.00", "4000.00", "3000.00", "2000.00", "1000.00", "0.00",
        "-500.00", None)]
    w = m.wealth_concentration(fact).first()
    assert w["total_balance"] == Decimal("99500.00") and w["top_10_balance"] == Decimal("70000.00")
    assert w["top_10_share"] == approx(0.703518)


def test_top_share_deciles_lorenz_gini(metrics):
    t = conc.top_share(metrics).first()
    assert t["total_balance"] == Decimal("100000.00") and t["top_10_share"] == approx(0.5)
    d = conc.decile_profile(metrics).orderBy("decile").collect()
    assert [r["max_balance"] for r in d] == [Decimal(x) for x in (
        "50000.00", "20000.00", "10000.00", "5000.00", "5000.00", "4000.00", "3000.00",
        "2000.00", "1000.00", "0.00")]
    lorenz = conc.lorenz_curve(metrics).orderBy("rn").collect()
    assert [round(r["cum_wealth_share"], 6) for r in lorenz] == [
        0, 0, 0.01, 0.03, 0.06, 0.10, 0.15, 0.20, 0.30, 0.50, 1]
    g = conc.gini(metrics).first()["gini"]
    assert g == approx(0.63)
    band = metrics.sparkSession.range(1).select(exprs.concentration_band(F.lit(g))).first()[0]
    assert band == "High concentration"


def test_selection_variants(metrics):
    assert segments.segment_filter(metrics, {"region": ["North", "South"]}).count() == 10
    everything = {"region": ["North", "South", "O'Hara"]}
    assert segments.segment_filter(metrics, everything).count() == 12
    quoted = segments.segment_filter(metrics, {"region": ["O'Hara"]})
    assert quoted.count() == 1
    s = summarize_segment(quoted, True).first()
    assert s["total_balance"] == 0 and s["top_10_share"] is None and s["gini"] is None
    assert s["concentration_band"] == "-" and s["filter_active"]
    empty = segments.segment_filter(metrics, {"risk_tolerance": ["Medium"],
                                              "account_type": ["checking"]})
    o = segments.portfolio_overview(empty).collect()
    assert len(o) == 1 and o[0]["accounts"] == 0 and o[0]["total_balance"] is None
    assert conc.top_share(empty).count() == 0
    assert conc.decile_profile(empty).count() == 0
    assert conc.lorenz_curve(empty).count() == 0
    assert conc.gini(empty).first()["gini"] is None
    assert segments.risk_breakdown(metrics, None).count() == 4
    assert segments.filter_is_active(everything)
    assert not segments.filter_is_active({"region": []})


def test_small_distributions(spark):
    one = balances_frame(spark, [250])
    assert conc.gini(one).first()["gini"] == 0
    assert conc.top_share(one).first()["top_10_share"] == 1
    assert conc.decile_profile(one).count() == 1
    assert conc.gini(balances_frame(spark, [0, 0, 0, 100])).first()["gini"] == approx(0.75)
    zeros = balances_frame(spark, [0, 0])
    assert conc.gini(zeros).first()["gini"] is None
    assert conc.top_share(zeros).first()["top_10_share"] is None
    assert all(r["cum_wealth_share"] is None for r in conc.lorenz_curve(zeros).collect())


def test_gini_laws(spark):
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 0]
    g1 = conc.gini(balances_frame(spark, vals)).first()["gini"]
    g2 = conc.gini(balances_frame(spark, [v * 7 for v in vals])).first()["gini"]
    assert g1 == approx(g2)
    n = len(vals)
    assert 0 <= g1 <= (n - 1) / n
    # trapezoid rule over the Lorenz curve gives the same value
    xs = sorted(vals)
    total = sum(xs)
    cum, area, prev = 0, 0.0, 0.0
    for x in xs:
        cum += x
        area += (prev + cum / total) / (2 * n)
        prev = cum / total
    assert g1 == approx(1 - 2 * area)


def test_concentration_bands(spark):
    got = spark.createDataFrame([(0.35,), (0.55,), (0.70,), (None,)], "g double").select(
        exprs.concentration_band(F.col("g"))).collect()
    assert [r[0] for r in got] == ["Moderate concentration", "High concentration",
                                   "Extreme concentration", "-"]


def test_money_formatting(spark):
    df = spark.createDataFrame([(Decimal("2.50"),), (Decimal("-1234.50"),), (None,)],
                               "x decimal(18,2)")
    assert [r[0] for r in df.select(exprs.format_money(F.col("x"))).collect()] == [
        "$2", "$-1,234", "-"]
    pct = spark.createDataFrame([(0.0534,), (float("nan"),)], "x double").select(
        exprs.format_rate_pct(F.col("x"))).collect()
    assert [r[0] for r in pct] == ["5.34%", "-"]


def test_format_report_rows(staged):
    kpi = m.portfolio_by_risk(m.account_snapshot(staged), m.dim_customer(staged))
    rows = {r["risk_tolerance"]: r for r in format_portfolio(kpi).collect()}
    assert rows["High"]["total_balance"] == "$60,000"
    assert rows["-"]["weighted_avg_interest_rate"] == "-"
    assert rows["High"]["weighted_avg_interest_rate"] == "9.43%"


def test_repeated_customer_multiplies_spine(spark):
    first = EDGE_ROWS[0]
    staged = spark.createDataFrame(
        [staged_row(*r) for r in EDGE_ROWS] + [staged_row(*first, account_id=999)],
        edge_staged(spark).schema)
    spine = m.account_spine(m.account_snapshot(staged), m.dim_customer(staged),
                            m.dim_account(staged))
    assert spine.where("customer_id = 1").count() == 4
    assert quality.check_unique(staged, "customer_id").count() == 1
    assert quality.check_unique_combination(spine, ["customer_id", "account_id"]).count() == 2


def test_quality_checks(spark, staged):
    bad = staged.withColumn("account_type", F.when(F.col("customer_id") == 2, "Savings")
                            .otherwise(F.col("account_type")))
    assert quality.check_accepted_values(bad, "account_type",
                                         ["checking", "savings", "credit", "investment"]) \
        .collect()[0]["account_type"] == "Savings"
    assert quality.check_range(staged, "balance", 0).count() == 1
    assert quality.check_not_null(staged, "interest_rate").count() == 1
    fact = m.account_snapshot(staged)
    parent = m.dim_customer(staged).where("customer_id <> 3")
    orphan = quality.check_relationship(fact, "customer_id", parent, "customer_id").collect()
    assert [r["customer_id"] for r in orphan] == [3]
    assert m.account_spine(fact, parent, m.dim_account(staged)).count() == 11


def test_quality_report_on_edge_book(spark, staged, metrics):
    fact = m.account_snapshot(staged)
    customers = m.dim_customer(staged)
    models = {"staged_accounts": staged, "account_metrics": metrics,
              "kpi_portfolio_by_risk": m.portfolio_by_risk(fact, customers),
              "kpi_leverage_by_risk": m.leverage_by_risk(metrics)}
    rules = [
        quality.Rule(1, "staged_accounts", "accepted_range", ("balance",), min_value=0.0),
        quality.Rule(2, "staged_accounts", "not_null", ("interest_rate",)),
        quality.Rule(3, "account_metrics", "not_null", ("loan_to_income",)),
        quality.Rule(4, "account_metrics", "not_null", ("investment_to_balance",)),
        quality.Rule(5, "kpi_portfolio_by_risk", "not_null", ("risk_tolerance",)),
        quality.Rule(6, "kpi_leverage_by_risk", "not_null", ("risk_tolerance",)),
        quality.Rule(7, "staged_accounts", "unique", ("customer_id",)),
        quality.Rule(8, "staged_accounts", "accepted_values", ("account_type",),
                     accepted_values=("checking", "savings", "credit", "investment")),
    ]
    report = {r["rule_id"]: r["failures"] for r in
              quality.quality_report(spark, models, rules).collect()}
    assert report == {1: 1, 2: 1, 3: 1, 4: 2, 5: 1, 6: 1, 7: 0, 8: 0}


def test_quarantine_lists_broken_rules(spark, staged):
    rules = [quality.Rule(5, "staged_accounts", "accepted_range", ("balance",), min_value=0.0),
             quality.Rule(2, "staged_accounts", "not_null", ("interest_rate",)),
             quality.Rule(9, "staged_accounts", "not_null", ("region",))]
    valid, bad = quality.quarantine(staged, rules, ["customer_id"])
    got = {r["customer_id"]: r["failed_rules"] for r in bad.collect()}
    assert got == {8: [5], 10: [2], 9: [9]}
    assert valid.count() == 9
