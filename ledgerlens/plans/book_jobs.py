"""Jobs over the account book: each takes (spark, base) and returns a DataFrame.

``base`` is a folder holding the input tables as ``<name>.parquet``. Jobs that
publish write their tables under the session's warehouse, named after the
model and a tag of the input folder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import exprs
from ledgerlens.operators import approx, book_checks, concentration as conc, quality, segments
from ledgerlens.operators.ranking import SortKey, expand_runs, weighted_rank
from ledgerlens.plans import models as m, report, star
from ledgerlens.plans.book import Book
from ledgerlens.sources import landing
from ledgerlens.sources.publish import publish_table, table_name
from ledgerlens.sources.schema import DIMENSIONS, RAW_COLUMNS, STAGED_COLUMNS

METRICS_COLUMNS = m.SPINE_COLUMNS + ["net_flow", "loan_to_income", "loan_to_balance",
                                     "investment_to_balance"]
STAGED = [s for s, _, _ in STAGED_COLUMNS]
# What a quarantined row is traced by.
LINE_KEYS = ["source_file", "line_no", "customer_id", "account_id"]

# An example dashboard view used by the single-segment jobs.
EXAMPLE_SELECTION = {
    "risk_tolerance": ["Low", "High"],
    "region": ["Northmere", "Kettle's Reach"],
    "account_type": [],
}
HIGH_RISK_SELECTION = {"risk_tolerance": ["High"]}
LOW_RISK_SELECTION = {"risk_tolerance": ["Low"]}


def _book(spark: SparkSession, base: str) -> Book:
    return Book(spark, base)


# -- landing and models ---------------------------------------------------

def current_book(spark: SparkSession, base: str) -> DataFrame:
    """Merge all landed lines into the current book and publish it."""
    b = _book(spark, base)
    name = table_name("current_book", b.tag())
    return publish_table(b.book, name).select(*landing.LANDED_COLUMNS)


def stage_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The staged book, published as ``staged_accounts``."""
    b = _book(spark, base)
    return publish_table(b.staged, table_name("staged_accounts", b.tag())).select(*STAGED)


def append_extracts(spark: SparkSession, base: str) -> DataFrame:
    """Staged lines of every delivered file, one batch per file, appended."""
    b = _book(spark, base)
    return landing.append_extracts(landing.stage(b.records, keep=("source_file", "line_no")))


def dim_customer(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return publish_table(b.customers, table_name("dim_customer", b.tag()))


def dim_account(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return publish_table(b.accounts, table_name("dim_account", b.tag()))


def account_snapshot(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return publish_table(b.fact, table_name("account_snapshot", b.tag()))


def account_spine(spark: SparkSession, base: str) -> DataFrame:
    return _book(spark, base).spine


def account_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics published as a table; the dashboard jobs reuse the persisted copy."""
    b = _book(spark, base)
    return publish_table(b.metrics, table_name("account_metrics", b.tag()))


def build_star_schema(spark: SparkSession, base: str) -> DataFrame:
    """Publish customers, accounts and facts with one row each, and return the facts described."""
    b = _book(spark, base)
    customers, accounts, facts = star.star_schema(b.records, b.extracts)
    tables = [publish_table(df, table_name(name, b.tag())) for name, df in
              (("star_customers", customers), ("star_accounts", accounts), ("star_facts", facts))]
    return star.star_metrics(*tables)


def customer_exit_impact(spark: SparkSession, base: str) -> DataFrame:
    """What each tier, region and product would lose with the largest tenth of customers."""
    return star.exit_impact(_book(spark, base).staged, list(DIMENSIONS))


def publish_model(spark: SparkSession, base: str) -> DataFrame:
    """Publish account metrics under a name (twice: one copy remains) and read back."""
    b = _book(spark, base)
    name = table_name("published_metrics", b.tag())
    publish_table(b.metrics, name)
    return publish_table(b.metrics, name).select(*METRICS_COLUMNS)


def publish_metrics_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Metrics laid out by region and account type, read back whole."""
    b = _book(spark, base)
    name = table_name("metrics_by_region", b.tag())
    return publish_table(b.metrics, name, partition_by=["region", "account_type"]).select(
        *METRICS_COLUMNS)


def portfolio_by_risk(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return publish_table(m.portfolio_by_risk(b.fact, b.customers),
                         table_name("kpi_portfolio_by_risk", b.tag()))


def balance_deciles(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return publish_table(m.balance_deciles(b.fact), table_name("kpi_balance_deciles", b.tag()))


def wealth_concentration(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return publish_table(m.wealth_concentration(b.fact),
                         table_name("kpi_wealth_concentration", b.tag()))


def leverage_by_risk(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return publish_table(m.leverage_by_risk(b.metrics), table_name("kpi_leverage_by_risk", b.tag()))


def leverage_by_region(spark: SparkSession, base: str) -> DataFrame:
    return m.leverage_by_region(_book(spark, base).metrics)


def rebuild_models(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild and publish all nine models in dependency order; report row counts."""
    b = _book(spark, base)
    tag = b.tag()
    built: list[tuple[str, DataFrame]] = []

    def put(model: str, df: DataFrame) -> DataFrame:
        table = publish_table(df, table_name(model, tag))
        built.append((model, table))
        return table

    staged = put("staged_accounts", b.staged)
    customers = put("dim_customer", m.dim_customer(staged))
    accounts = put("dim_account", m.dim_account(staged))
    fact = put("account_snapshot", m.account_snapshot(staged))
    metrics = put("account_metrics", m.account_metrics(m.account_spine(fact, customers,
                                                                       accounts)))
    metrics = metrics.persist()
    put("kpi_portfolio_by_risk", m.portfolio_by_risk(fact, customers))
    put("kpi_balance_deciles", m.balance_deciles(fact))
    put("kpi_wealth_concentration", m.wealth_concentration(fact))
    put("kpi_leverage_by_risk", m.leverage_by_risk(metrics))
    counts = [(name, df.count()) for name, df in built]
    return spark.createDataFrame(counts, "model string, row_count long")


# -- quality ----------------------------------------------------------------

def quality_models(b: Book) -> dict[str, DataFrame]:
    """The models a rule may name, built from one book."""
    # Read by every staged rule (one aggregation pass plus one per grouped
    # rule), so the merge behind it runs once.
    staged = (landing.stage(b.book, keep=("account_activity_customer_id",))
              .withColumnRenamed("account_activity_customer_id", "account_customer_id")
              .persist(StorageLevel.MEMORY_AND_DISK))
    return {
        "staged_accounts": staged,
        "dim_customer": b.customers,
        "dim_account": b.accounts,
        "account_snapshot": b.fact,
        "account_metrics": b.metrics,
        "kpi_portfolio_by_risk": m.portfolio_by_risk(b.fact, b.customers),
        "kpi_balance_deciles": m.balance_deciles(b.fact),
        "kpi_wealth_concentration": m.wealth_concentration(b.fact),
        "kpi_leverage_by_risk": m.leverage_by_risk(b.metrics),
    }


def quality_suite(spark: SparkSession, base: str, fail_on_error: bool = True) -> DataFrame:
    """Evaluate the rule suite, publish the report, then fail if any rule failed."""
    b = _book(spark, base)
    rules = quality.rules_from_table(b.rules)
    results = quality.quality_report(spark, quality_models(b), rules)
    table = publish_table(results, table_name("quality_report", b.tag()))
    if fail_on_error:
        failed = [r["rule_id"] for r in table.where(~F.col("passed")).select("rule_id").collect()]
        if failed:
            raise quality.QualityFailure(sorted(failed))
    return table


def run_quality_suite(spark: SparkSession, base: str) -> DataFrame:
    """The published rule report (failures are reported, not raised)."""
    return quality_suite(spark, base, fail_on_error=False)


def quarantine_bad_records(spark: SparkSession, base: str) -> DataFrame:
    """Split the book by row-level staging rules; publish both parts."""
    b = _book(spark, base)
    rules = [r for r in quality.rules_from_table(b.rules) if r.model == "staged_accounts"]
    rows = _traced_rows(b).persist(StorageLevel.MEMORY_AND_DISK)
    valid, bad = quality.quarantine(rows, rules, LINE_KEYS)
    publish_table(valid, table_name("valid_records", b.tag()))
    table = publish_table(bad, table_name("quarantined_records", b.tag()))
    rows.unpersist()
    return table


def _traced_rows(b: Book) -> DataFrame:
    """The staged book with each row's file and line, and both customer ids."""
    return landing.stage(b.book, keep=("source_file", "line_no", "account_activity_customer_id")) \
        .withColumnRenamed("account_activity_customer_id", "account_customer_id")


def clean_book(spark: SparkSession, base: str) -> DataFrame:
    """The book that models can rely on: enum spellings repaired, rows that break a rule left out.

    Publishes the clean rows, and the others with the rules they break as a quarantine table.
    """
    b = _book(spark, base)
    rules = [r for r in quality.rules_from_table(b.rules) if r.model == "staged_accounts"]
    rows = quality.repair_spellings(_traced_rows(b), rules).persist(StorageLevel.MEMORY_AND_DISK)
    valid, bad = quality.quarantine(rows, rules, LINE_KEYS)
    publish_table(bad, table_name("clean_book_quarantine", b.tag()))
    table = publish_table(valid.select("source_file", "line_no", *STAGED, "repaired_columns"),
                          table_name("clean_book", b.tag()))
    rows.unpersist()
    return table


def profile_extracts(spark: SparkSession, base: str) -> DataFrame:
    """Counts, NULLs, distinct values and ranges of every column of every extract file.

    A shifted or broken extract stands out before it reaches the book. Lines that arrived
    more than once count once.
    """
    lines = landing.distinct_lines(_book(spark, base).records)
    return quality.column_profile(lines, "source_file", [name for name, _ in RAW_COLUMNS])


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_not_null(_book(spark, base).staged, "interest_rate")


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique(_book(spark, base).staged, "customer_id")


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_accepted_values(_book(spark, base).staged, "account_type",
                                         ["checking", "savings", "credit", "investment"])


def check_range(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_range(_book(spark, base).staged, "balance", min_value=0)


def check_unique_combination(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique_combination(_book(spark, base).staged,
                                            ["customer_id", "account_id"])


def check_customer_id_agreement(spark: SparkSession, base: str) -> DataFrame:
    return book_checks.customer_id_disagreements(_book(spark, base).book)


def enum_variants(spark: SparkSession, base: str) -> DataFrame:
    return book_checks.enum_variants(_book(spark, base).staged)


def duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    return book_checks.duplicate_lines(_book(spark, base).records)


def delivery_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return book_checks.delivery_reconciliation(b.records, b.extracts)


def account_version_changes(spark: SparkSession, base: str) -> DataFrame:
    b = _book(spark, base)
    return book_checks.account_version_changes(b.records, b.extracts)


# -- segments ---------------------------------------------------------------

def filter_options(spark: SparkSession, base: str) -> DataFrame:
    return segments.filter_options(_book(spark, base).metrics).orderBy("dimension", "value")


def segment_filter(spark: SparkSession, base: str, sel=EXAMPLE_SELECTION) -> DataFrame:
    """The accounts of a segment: by default of an example view; with ``sel=None`` all of them."""
    return segments.segment_filter(_book(spark, base).metrics, sel)


def nonnegative_balances(spark: SparkSession, base: str) -> DataFrame:
    return conc.nonnegative(_book(spark, base).metrics)


def portfolio_overview(spark: SparkSession, base: str, sel=None) -> DataFrame:
    b = _book(spark, base)
    return segments.portfolio_overview(segments.segment_filter(b.metrics, sel))


def risk_breakdown(spark: SparkSession, base: str, sel=None) -> DataFrame:
    b = _book(spark, base)
    return segments.risk_breakdown(b.metrics, sel if sel is not None else HIGH_RISK_SELECTION)


def flow_by_product(spark: SparkSession, base: str, sel=None) -> DataFrame:
    b = _book(spark, base)
    return segments.flow_by_product(segments.segment_filter(b.metrics, sel))


def flow_by_region(spark: SparkSession, base: str, sel=None) -> DataFrame:
    b = _book(spark, base)
    return segments.flow_by_region(segments.segment_filter(b.metrics, sel))


def segment_overview_cube(spark: SparkSession, base: str) -> DataFrame:
    return segments.segment_overview_cube(_book(spark, base).metrics)


# -- concentration ------------------------------------------------------------

def top_share(spark: SparkSession, base: str, sel=None) -> DataFrame:
    b = _book(spark, base)
    return conc.top_share(segments.segment_filter(b.metrics, sel))


def decile_profile(spark: SparkSession, base: str, sel=None) -> DataFrame:
    b = _book(spark, base)
    return conc.decile_profile(segments.segment_filter(b.metrics, sel)).orderBy("decile")


def lorenz_curve(spark: SparkSession, base: str, sel=None) -> DataFrame:
    b = _book(spark, base)
    return conc.lorenz_curve(segments.segment_filter(b.metrics, sel))


def gini(spark: SparkSession, base: str, sel=None) -> DataFrame:
    b = _book(spark, base)
    return conc.gini(segments.segment_filter(b.metrics, sel))


def concentration_band(spark: SparkSession, base: str) -> DataFrame:
    """Gini per region with its concentration band."""
    return conc.concentration_by_region_band(_book(spark, base).metrics)


def concentration_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Top share and Gini for every region and every account type, one job each."""
    metrics = _book(spark, base).metrics
    parts = []
    for dim in ("region", "account_type"):
        groups = metrics.groupBy(dim).count().drop("count")
        summary = conc.concentration_summary(metrics, by=[dim])
        joined = groups.join(summary, groups[dim].eqNullSafe(summary[dim]), "left").select(
            F.lit(dim).alias("dimension"), groups[dim].alias("value"),
            F.coalesce(summary["accounts"], F.lit(0)).cast("long").alias("accounts"),
            summary["total_balance"], summary["top_10_share"], summary["gini"])
        parts.append(joined)
    return parts[0].unionByName(parts[1])


def decile_profile_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return conc.decile_profile(_book(spark, base).metrics, by=["region"])


def lorenz_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return conc.lorenz_curve(_book(spark, base).metrics, by=["account_type"])


def lorenz_sampled(spark: SparkSession, base: str) -> DataFrame:
    return conc.lorenz_points(_book(spark, base).metrics).orderBy("j")


def balance_rank(spark: SparkSession, base: str) -> DataFrame:
    """Exact ascending rank and running total of non-negative balances.

    Rows are collapsed to (balance, customer, account) with a count, ranked,
    and expanded back to one row per position, so copies of one row never
    meet in one task.
    """
    nn = conc.nonnegative(_book(spark, base).metrics)
    hist = (nn.groupBy("balance", "customer_id", "account_id")
            .agg(F.count(F.lit(1)).alias("c"))
            .withColumn("wv", F.col("balance") * F.col("c")))
    ranked = weighted_rank(hist, [SortKey("balance"), SortKey("customer_id"),
                                  SortKey("account_id")], weight="c", measures=["wv"])
    rows = expand_runs(ranked, "rank_before", "c", "rn")
    running = (F.coalesce(F.col("wv_before"), F.lit(0))
               + (F.col("rn") - F.col("rank_before")) * F.col("balance"))
    return rows.select("customer_id", "account_id", "balance", F.col("rn").cast("long"),
                       F.col("group_weight").cast("long").alias("n"),
                       running.cast(T.DecimalType(28, 2)).alias("running_balance"))


def largest_accounts(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The ``top`` largest non-negative balances (ties at the cut kept) and their shares."""
    nn = conc.nonnegative(_book(spark, base).metrics)
    leaders = nn.select("balance").orderBy(F.desc("balance")).limit(top)
    cut = leaders.agg(F.min("balance")).first()[0]
    total = nn.agg(F.sum("balance")).first()[0]
    if cut is None:
        return nn.select("customer_id", "account_id", "risk_tolerance", "region",
                         "account_type", "balance", F.lit(None).cast("long").alias("rank"),
                         F.lit(None).cast("double").alias("share")).limit(0)
    kept = nn.where(F.col("balance") >= F.lit(cut))
    # At most ``top`` distinct balances reach the cut.
    levels = kept.groupBy("balance").agg(F.count(F.lit(1)).alias("_ties"))
    ranked = weighted_rank(levels.withColumn("_neg", -F.col("balance")), [SortKey("_neg")],
                           weight="_ties")
    ranks = ranked.select("balance", (F.col("rank_before") + 1).cast("long").alias("rank"))
    share = exprs.safe_ratio(F.col("balance"), F.lit(total))
    return kept.join(F.broadcast(ranks), "balance").select(
        "customer_id", "account_id", "risk_tolerance", "region", "account_type", "balance",
        "rank", share.alias("share"))


# -- approximations -------------------------------------------------------------

def approx_balance_quantiles(spark: SparkSession, base: str) -> DataFrame:
    nn = conc.nonnegative(_book(spark, base).metrics)
    return approx.approx_quantiles(nn, "balance")


def approx_distinct_customers_by_region(spark: SparkSession, base: str) -> DataFrame:
    staged = _book(spark, base).staged
    return approx.approx_distinct(staged, "customer_id", ["region"]) \
        .withColumnRenamed("n", "customers")


def approx_gini(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_gini(_book(spark, base).metrics)


def approx_top_share_by_region(spark: SparkSession, base: str) -> DataFrame:
    est = approx.approx_top_share(_book(spark, base).metrics, by=["region"])
    return est.select("region", "top_10_share")


# -- report columns ---------------------------------------------------------------

def format_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-tier KPIs as display strings."""
    kpi = m.portfolio_by_risk(_book(spark, base).fact, _book(spark, base).customers)
    return format_portfolio(kpi)


def segment_report(spark: SparkSession, base: str) -> DataFrame:
    """Ready-to-read report of the whole book and of every region."""
    return report.segment_report(_book(spark, base).metrics)


def format_portfolio(kpi: DataFrame) -> DataFrame:
    money = ["total_balance", "avg_balance", "total_loan_amount", "avg_net_flow"]
    return kpi.select(
        exprs.text_or_dash(F.col("risk_tolerance")).alias("risk_tolerance"),
        exprs.format_count(F.col("accounts")).alias("accounts"),
        *[exprs.format_money(F.col(c)).alias(c) for c in money],
        exprs.format_rate_pct(F.col("weighted_avg_interest_rate"))
        .alias("weighted_avg_interest_rate"))


def portfolio_summary(spark: SparkSession, base: str, sel=None) -> DataFrame:
    """One-row narrative facts of a segment (default: the low-risk tier)."""
    b = _book(spark, base)
    sel = sel if sel is not None else LOW_RISK_SELECTION
    return summarize_segment(segments.segment_filter(b.metrics, sel),
                             segments.filter_is_active(sel))


def summarize_segment(segment: DataFrame, active: bool) -> DataFrame:
    overview = segments.portfolio_overview(segment)
    summary = conc.concentration_summary(segment).select("top_10_share", "gini")
    o = overview.withColumn("_k", F.lit(0))
    s = summary.withColumn("_k", F.lit(0))
    joined = o.join(s, "_k", "left")
    avg = F.coalesce(F.col("avg_net_flow"), F.lit(0.0))
    return joined.select(
        F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"),
        F.coalesce(F.col("total_balance"), F.lit(Decimal("0")).cast(T.DecimalType(28, 2)))
        .cast(T.DecimalType(28, 2)).alias("total_balance"),
        avg.alias("avg_net_flow"),
        F.when(avg > 0, F.lit("growing")).otherwise(F.lit("shrinking")).alias("flow_direction"),
        "top_10_share", "gini",
        exprs.concentration_band(F.col("gini")).alias("concentration_band"),
        F.lit(bool(active)).alias("filter_active"))


def rule_failures_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Row-level staging rule failures of the current book, counted per source file.

    One row per (source_file, rule_id) with at least one failing line: the
    rule's check kind and column, and how many of the file's current lines
    break it. Traces bad values back to the delivery that carried them.
    """
    b = _book(spark, base)
    rules = [r for r in quality.rules_from_table(b.rules)
             if r.model == "staged_accounts" and r.row_level]
    rows = landing.stage(b.book, keep=("source_file", "line_no",
                                       "account_activity_customer_id")) \
        .withColumnRenamed("account_activity_customer_id", "account_customer_id")
    _, bad = quality.quarantine(rows, rules, ["source_file", "line_no"])
    per_rule = bad.select("source_file", F.explode("failed_rules").alias("rule_id"))
    meta = spark.createDataFrame(
        [(r.rule_id, r.check_kind, ",".join(r.columns)) for r in rules],
        "rule_id long, check_kind string, columns string")
    counted = per_rule.groupBy("source_file", "rule_id").agg(
        F.count(F.lit(1)).alias("failing_lines"))
    return counted.join(F.broadcast(meta), "rule_id").select(
        "source_file", "rule_id", "check_kind", "columns", "failing_lines")
