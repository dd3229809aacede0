import datetime as dt
import os
import re
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from compare import diff
from ledgerlens.sources import csv_io, deliveries
from ledgerlens.sources.landing import current_book
from ledgerlens.sources.publish import publish_table
from ledgerlens.sources.schema import LANDED_SCHEMA, RAW_COLUMNS


def landed_row(source_file, line_no, cid=1, acct=101, balance="10.00", text="plain", **over):
    values = {n: None for n, _ in RAW_COLUMNS}
    values.update({
        "transaction_description": text, "customer_profile_customer_id": cid,
        "account_activity_customer_id": cid, "account_activity_account_id": acct,
        "account_activity_balance": None if balance is None else Decimal(balance),
        "customer_profile_region": "North", "account_activity_account_type": "savings",
    })
    values.update(over)
    return (source_file, line_no, *[values[n] for n, _ in RAW_COLUMNS])


def test_csv_roundtrip_keeps_every_value(spark, scratch):
    # Made-up free text for the test: separators, quotes, line breaks, blanks, accents.
    texts = ['comma, inside', 'say "hi"', "two\nlines", "crlf\r\nend", "  padded  ", "",
             None, "Øster Vale — naïve", '"', "back\\slash", "#hash"]
    rows = [landed_row("f.csv", i + 2, cid=i, text=t, balance="-0.50" if i % 2 else "1234.50",
                       loan_application_summary_interest_rate=Decimal("0.080000"))
            for i, t in enumerate(texts)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    back = csv_io.csv_roundtrip(df, folder, LANDED_SCHEMA)
    assert back.schema == LANDED_SCHEMA
    assert diff(back.collect(), df.collect()) == ""
    got = {r["line_no"]: r["transaction_description"] for r in back.collect()}
    assert got[7] == "" and got[8] is None and got[5] == "crlf\r\nend"


def test_publish_replaces_and_partitions(spark):
    df = spark.createDataFrame(
        [(1, "Kettle's Reach", "savings"), (2, None, "credit"), (3, "Øster Vale", None)],
        "id long, region string, account_type string")
    name = f"t_{uuid.uuid4().hex[:8]}"
    publish_table(df, name)
    assert publish_table(df, name).count() == 3
    parted = publish_table(df, name + "_p", partition_by=["region", "account_type"])
    assert diff(parted.select("id", "region", "account_type").collect(), df.collect()) == ""
    publish_table(df.where("id > 1"), name + "_p", partition_by=["region", "account_type"])
    assert spark.table(name + "_p").count() == 2
    filtered = spark.table(name + "_p").where(F.col("region") == "Øster Vale")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"DataFilters: \[\].*PartitionFilters: \[[^\]]*region", plan)
    assert filtered.count() == 1


def test_current_book_upsert_laws(spark):
    rows = [
        landed_row("a.csv", 2, cid=1, acct=11, balance="1.00"),
        landed_row("b.csv", 2, cid=1, acct=11, balance="2.00"),
        landed_row("b.csv", 2, cid=1, acct=11, balance="2.00"),
        landed_row("c.csv", 5, cid=1, acct=11, balance="3.00"),
        landed_row("c.csv", 7, cid=2, acct=12, balance="4.00"),
        landed_row("a.csv", 3, cid=None, acct=13, balance="5.00"),
        landed_row("b.csv", 3, cid=None, acct=13, balance="6.00"),
    ]
    records = spark.createDataFrame(rows, LANDED_SCHEMA)
    # b and c share a date: the greater file name wins.
    extracts = spark.createDataFrame(
        [(1, "a.csv", dt.date(2026, 1, 1)), (2, "b.csv", dt.date(2026, 2, 1)),
         (3, "c.csv", dt.date(2026, 2, 1)), (4, "b.csv", dt.date(2026, 2, 1))],
        "delivery_id long, source_file string, as_of_date date")
    book = current_book(records, extracts).collect()
    got = sorted((r["customer_profile_customer_id"] or 0, r["account_activity_balance"])
                 for r in book)
    assert got == [(0, Decimal("5.00")), (0, Decimal("6.00")), (1, Decimal("3.00")),
                   (2, Decimal("4.00"))]
    reversed_order = current_book(records.orderBy(F.desc("source_file")), extracts)
    assert diff(reversed_order.collect(), book) == ""


def test_ingest_is_restartable(spark, scratch):
    rows = [landed_row("a.csv", n) for n in (2, 3, 3)] + [landed_row("b.csv", n) for n in (2,)] \
        + [landed_row("c.csv", n) for n in (2, 3)]
    records = spark.createDataFrame(rows, LANDED_SCHEMA)
    t = dt.datetime(2026, 1, 2, 8, 0)
    manifest = [(10, "a.csv", dt.date(2026, 1, 1), t, 2),
                (11, "b.csv", dt.date(2026, 1, 1), t + dt.timedelta(hours=1), None),
                (12, "a.csv", dt.date(2026, 1, 1), t + dt.timedelta(hours=2), 2),
                (13, "c.csv", dt.date(2026, 1, 2), t + dt.timedelta(hours=3), 5)]
    schema = "delivery_id long, source_file string, as_of_date date, delivered_at timestamp, " \
             "declared_rows long"
    root = os.path.join(scratch, f"landing-{uuid.uuid4().hex}")
    first = spark.createDataFrame(manifest[:2], schema)
    deliveries.ingest_deliveries(spark, records, first, root)
    everything = spark.createDataFrame(manifest, schema)
    log = deliveries.ingest_deliveries(spark, records, everything, root)
    again = deliveries.ingest_deliveries(spark, records, everything, root)
    status = {r["delivery_id"]: (r["delivery_rank"], r["status"], r["rows_loaded"])
              for r in log.collect()}
    assert status == {10: (1, "loaded", 2), 11: (2, "no_trailer", 1), 12: (3, "duplicate", 0),
                      13: (4, "count_mismatch", 2)}
    assert again.count() == 4
    landed = deliveries.read_landing(spark, root)
    assert landed.count() == 5
    assert landed.select("source_file", "line_no").distinct().count() == 5


def test_republishing_replaces_the_columns(spark):
    name = f"columns_{uuid.uuid4().hex[:8]}"
    publish_table(spark.sql("SELECT 1 AS id, 2 AS a"), name)
    assert publish_table(spark.sql("SELECT 1 AS id, 'x' AS b"), name).collect() == [(1, "x")]


def test_partitions_tell_blank_from_null_and_keep_one_version(spark):
    rows = [(1, ""), (2, None), (3, "=x"), (4, "x"), (5, "=")]
    df = spark.createDataFrame(rows, "id long, region string")
    name = f"blank_{uuid.uuid4().hex[:8]}"
    publish_table(df, name, partition_by=["region"])
    table = publish_table(df, name, partition_by=["region"])
    assert sorted(map(tuple, table.select("id", "region").collect())) == rows
    assert [r.id for r in table.where("region = ''").collect()] == [1]
    assert spark.sql(f"SHOW TABLES LIKE '{name}__v*'").count() == 1
