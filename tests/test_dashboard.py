"""A dashboard refresh shares one ranking; each panel equals its stand-alone operator."""

from fixtures import edge_metrics
from ledgerlens.operators import concentration as conc, segments
from ledgerlens.plans.dashboard import panels, refresh

SELECTION = {"region": ["North", "South"], "risk_tolerance": []}


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_panels_match_operators(spark):
    metrics = edge_metrics(spark)
    p = panels(metrics, SELECTION)
    segment = segments.segment_filter(metrics, SELECTION)
    assert p["overview"].collect() == segments.portfolio_overview(segment).collect()
    assert p["top_share"].collect() == conc.top_share(segment).collect()
    assert p["gini"].first()["gini"] == conc.gini(segment).first()["gini"]
    cols = ["rn", "n", "cum_pop_share", "cum_wealth_share"]
    points = _rows(p["lorenz"], cols)
    expected = _rows(conc.lorenz_curve(segment), cols)
    assert points == expected
    dcols = ["decile", "accounts", "min_balance", "avg_balance", "max_balance", "total_balance"]
    assert _rows(p["deciles"], dcols) == _rows(conc.decile_profile(segment), dcols)
    assert _rows(p["flow_by_region"], ["region", "total_net_flow"]) == _rows(
        segments.flow_by_region(segment), ["region", "total_net_flow"])


def test_refresh_long_form(spark):
    metrics = edge_metrics(spark)
    out = refresh(metrics, SELECTION)
    sections = {r["section"] for r in out.select("section").distinct().collect()}
    assert sections == {"overview", "top_share", "gini", "lorenz", "risk_breakdown", "deciles",
                        "flow_by_product", "flow_by_region"}
    accounts = out.where("section = 'overview' and metric = 'accounts'").first()["value"]
    assert accounts == "10"
