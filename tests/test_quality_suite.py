"""The rule-suite report against failure counts computed by DuckDB from the rules table."""

import math
import os

import duckdb
import pytest

from compare import diff
from ledgerlens.operators.quality import (
    QualityFailure, Rule, repair_spellings, row_violation, rules_from_table)
from ledgerlens.plans import book_jobs, reference_sql
from ledgerlens.plans.book import dataset_tag
from ledgerlens.sources.publish import table_name
from ledgerlens.sources.tables import quality_rules

MODEL_SQL = {
    "staged_accounts": "staged", "dim_customer": "dim_customer", "dim_account": "dim_account",
    "account_snapshot": "fact", "account_metrics": "metrics",
}
KPI_QUERIES = {
    "kpi_portfolio_by_risk": "portfolio_by_risk", "kpi_balance_deciles": "balance_deciles",
    "kpi_wealth_concentration": "wealth_concentration", "kpi_leverage_by_risk": "leverage_by_risk",
}


def _connect(base):
    con = duckdb.connect()
    for t in ("account_records", "extract_files", "quality_rules"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(base, t)}.parquet'")
    prefix = reference_sql.book_models_sql()
    for model, cte in MODEL_SQL.items():
        con.execute(f"CREATE VIEW {model} AS {prefix} SELECT * FROM {cte}")
    con.execute(f"CREATE VIEW book_rows AS {prefix} SELECT * FROM book")
    for model, query in KPI_QUERIES.items():
        con.execute(f"CREATE VIEW {model} AS {reference_sql.reference_sql(query)}")
    return con


def _failures(con, r):
    cols = list(r["columns"])
    c = cols[0]
    kind = r["check_kind"]
    t = r["model"]
    if kind == "not_null":
        sql = f"SELECT count(*) FROM {t} WHERE {c} IS NULL"
    elif kind == "unique":
        sql = (f"SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
               f"GROUP BY {c} HAVING count(*) > 1)")
    elif kind == "accepted_values":
        listed = ", ".join("'" + v.replace("'", "''") + "'" for v in r["accepted_values"])
        sql = (f"SELECT count(DISTINCT {c}) FROM {t} WHERE {c} IS NOT NULL "
               f"AND {c} NOT IN ({listed})")
    elif kind == "accepted_range":
        conds = []
        if r["min_value"] is not None and not math.isnan(r["min_value"]):
            conds.append(f"{c} < {r['min_value']!r}")
        if r["max_value"] is not None and not math.isnan(r["max_value"]):
            conds.append(f"{c} > {r['max_value']!r}")
        sql = f"SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND ({' OR '.join(conds)})"
    elif kind == "unique_combination":
        keys = ", ".join(cols)
        sql = f"SELECT count(*) FROM (SELECT {keys} FROM {t} GROUP BY {keys} HAVING count(*) > 1)"
    elif kind == "relationships":
        p, pc = r["parent_model"], r["parent_column"]
        sql = (f"SELECT count(*) FROM {t} WHERE {c} IS NOT NULL "
               f"AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)")
    elif kind == "columns_agree":
        sql = ("SELECT count(*) FROM book_rows WHERE customer_profile_customer_id "
               "IS DISTINCT FROM account_activity_customer_id")
    else:
        raise AssertionError(kind)
    return con.execute(sql).fetchone()[0]


def test_failing_suite_raises_after_its_report(spark, data_root):
    base = os.path.join(data_root, "odd")
    with pytest.raises(QualityFailure) as failure:
        book_jobs.quality_suite(spark, base)
    report = spark.table(table_name("quality_report", dataset_tag(base)))
    failed = sorted(r.rule_id for r in report.where("not passed").collect())
    assert failed and failure.value.failed_rules == failed


def test_spellings_are_repaired_when_one_listed_value_fits(spark):
    rules = [Rule(1, "m", "accepted_values", ("tier",), ("Low", "High", "high")),
             Rule(2, "m", "accepted_values", ("kind",), ("savings",)), Rule(3, "m", "not_null", ("kind",))]
    rows = [(1, " LOW ", "Savings"), (2, "HIGH", "savings"), (3, None, None), (4, "high", "saving"),
            (5, "Low", "ſavings")]
    found = repair_spellings(spark.createDataFrame(rows, "id int, tier string, kind string"), rules)
    assert sorted(map(tuple, found.collect()))[:2] == [
        (1, "Low", "savings", ["kind", "tier"]), (2, "HIGH", "savings", [])]
    assert sorted((*r[:3],) for r in found.where("id > 2").collect()) == rows[2:]
    assert found.where("id > 2 and size(repaired_columns) > 0").count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_clean_book_keeps_valid_rows_and_repaired_ones(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    book_jobs.quarantine_bad_records(spark, base)
    valid = spark.table(table_name("valid_records", dataset_tag(base))).drop("account_customer_id")
    clean = book_jobs.clean_book(spark, base)
    unchanged, repaired = (clean.where(f"size(repaired_columns) {x} 0") for x in ("=", ">"))
    assert diff(unchanged.select(valid.columns).collect(), valid.collect()) == ""
    out = spark.table(table_name("clean_book_quarantine", dataset_tag(base)))
    assert clean.count() + out.count() == book_jobs.current_book(spark, base).count()
    listed = [r for r in rules_from_table(quality_rules(spark, base))
              if r.model == "staged_accounts" and r.check_kind == "accepted_values"]
    assert listed and all(repaired.where(row_violation(r)).count() == 0 for r in listed)
