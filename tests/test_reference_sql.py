"""Each query with reference SQL equals that SQL run by DuckDB on the same tables."""

import os

import duckdb
import pytest

from compare import diff
from ledgerlens.plans import (
    book_jobs, history_jobs, landing_jobs, reference_sql, request_jobs, series_jobs, stream_jobs)

JOB_MODULES = (book_jobs, request_jobs, landing_jobs, stream_jobs, series_jobs, history_jobs)
TABLES = ("account_records", "extract_files", "filter_requests", "quality_rules")
DATASETS = ("sf0.001", "odd")


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(base, t)}.parquet'")
    return con


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_sql.reference_names())
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    base = os.path.join(data_root, dataset)
    want = duck(base).execute(reference_sql.reference_sql(name)).fetchall()
    got = job(name)(spark, base).collect()
    assert diff(got, want) == ""
