"""Releases of all models: held back on failing keys, switched as a whole."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import diff
from fixtures import EDGE_ROWS, staged_row
from ledgerlens.operators import model_history, quality
from ledgerlens.operators.ranking import SortKey
from ledgerlens.sources.landing import current_book
from ledgerlens.sources.schema import LANDED_SCHEMA, REDUNDANT_CUSTOMER_ID, STAGED_COLUMNS

CUSTOMER, ACCOUNT = "customer_profile_customer_id", "account_activity_account_id"


def one_to_one(records):
    """Lines of customers with a single account that is theirs alone."""
    keyed = records.where(F.col(CUSTOMER).isNotNull() & F.col(ACCOUNT).isNotNull())
    for key, other in ((CUSTOMER, ACCOUNT), (ACCOUNT, CUSTOMER)):
        single = records.groupBy(key).agg(F.countDistinct(other).alias("n")).where("n = 1").select(key)
        keyed = keyed.join(single, key, "left_semi")
    return keyed.select(*records.columns)


DAYS = [dt.date(2026, month, 1) for month in (1, 2, 3)]
RULES = [
    quality.Rule(1, "staged_accounts", "unique", ("customer_id",)),
    quality.Rule(2, "staged_accounts", "columns_agree", ("customer_id", "account_customer_id")),
    quality.Rule(3, "account_snapshot", "unique_combination", ("customer_id", "account_id")),
    quality.Rule(4, "account_snapshot", "accepted_range", ("balance",), min_value=0.0),
    quality.Rule(5, "dim_account", "relationships", ("account_id",), parent_model="account_metrics", parent_column="account_id"),
    quality.Rule(6, "dim_customer", "accepted_values", ("region",), accepted_values=("North", "South", "O'Hara")),
    quality.Rule(7, "kpi_balance_deciles", "not_null", ("avg_balance",)),
]


@pytest.fixture(scope="module")
def growing_book(spark):
    """Made-up extracts of three dates: pairs sent again with other figures, second accounts, lines without a customer."""
    lines = []
    for k, day in enumerate(DAYS):
        sent = [staged_row(cid, risk if cid % 4 or k < 2 else "High", region if k < 2 else "East", kind,
                           None if balance is None else balance + 700 * k, *rest)
                for cid, risk, region, kind, balance, *rest in EDGE_ROWS if (cid + k) % 3 or k == 1 and cid < 9]
        sent += [staged_row(*EDGE_ROWS[k + 1], account_id=900 + k)]
        if k == 1:
            sent += [staged_row(None, *EDGE_ROWS[4][1:], account_id=950)] * 2
        for number, row in enumerate(sent):
            values = {raw: value for (_, raw, _), value in zip(STAGED_COLUMNS, row)} | {
                REDUNDANT_CUSTOMER_ID: row[1] if number or k < 2 else 0, "source_file": f"{day}.csv", "line_no": number}
            lines += [tuple(values[f.name] for f in LANDED_SCHEMA.fields)] * (1 + number % 2)
    extracts = [(f"{day}.csv", day) for day in DAYS]
    return (spark.createDataFrame(lines, LANDED_SCHEMA).repartition(3),
            spark.createDataFrame(extracts, "source_file string, as_of_date date"))


def test_tiles_do_not_depend_on_buckets(spark, growing_book):
    staged = model_history.staged_history(*growing_book, DAYS[0])
    order = [SortKey("balance"), SortKey("account_id"), SortKey("risk_tolerance")]
    tiles = lambda size: model_history.tiles_by_date(
        staged.where("account_id < 950"), DAYS, order, 4, "risk_tolerance", F.col("balance"), size).collect()
    whole = tiles(10 ** 6)
    assert {r.tile for r in whole} == {1, 2, 3, 4} and diff(tiles(3), whole) == ""
