"""Landing source CSV files: headers, line numbers and reruns. All lines are made up."""

import csv
import os
import uuid
from decimal import Decimal

import pytest

from ledgerlens.sources import source_csv
from ledgerlens.sources.schema import RAW_COLUMNS, source_header

HEADER = [source_header(name) for name, _ in RAW_COLUMNS]
ID, BALANCE, ADDRESS = "Customer Profile.customer_id", "Account Activity.balance", "Customer Profile.address"


def write(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(header)
        writer.writerows([[row.get(title, "") for title in header] for row in rows])


@pytest.fixture
def folders(scratch):
    run = os.path.join(scratch, f"source-csv-{uuid.uuid4().hex}")
    return os.path.join(run, "in"), os.path.join(run, "out")


def landed(spark, folders, **options):
    return sorted((r.source_file, r.line_no, r.customer_profile_customer_id, r.account_activity_balance,
                   r.customer_profile_address) for r in source_csv.land_source_csv(spark, *folders, **options).collect())


ROWS = [{ID: "1", BALANCE: "-10.50", ADDRESS: 'a "b",\n\\ c \n'}, {ID: "2", ADDRESS: " é "}, {ID: "2", ADDRESS: " é "}]


def test_columns_are_found_by_name_and_records_numbered(spark, folders):
    write(folders[0], "a b+c.csv", HEADER, ROWS)
    write(folders[0], "z.csv", ["Remark", *HEADER[::-1], "Remark"], [{"Remark": "x", **row} for row in ROWS])
    want = [(2, 1, Decimal("-10.50"), 'a "b",\n\\ c \n'), (3, 2, None, " é "), (4, 2, None, " é ")]
    assert landed(spark, folders) == [(name, *row) for name in ("a b+c.csv", "z.csv") for row in want]


def test_a_rerun_lands_only_new_and_replaced_files(spark, folders):
    write(folders[0], "a.csv", HEADER, ROWS)
    first = landed(spark, folders)
    assert landed(spark, folders) == first and source_csv.load_log(spark, folders[1]).count() == 1
    write(folders[0], "a.csv", HEADER, ROWS[1:2])
    write(folders[0], "b.csv", HEADER, ROWS[:1])
    assert [row[:3] for row in landed(spark, folders)] == [("a.csv", 2, 2), ("b.csv", 2, 1)]


def test_a_file_without_a_header_fails_alone(spark, folders):
    write(folders[0], "bad.csv", [title for title in HEADER if title != BALANCE], ROWS)
    assert landed(spark, folders) == []
    write(folders[0], "good.csv", HEADER, ROWS[:1])
    assert [row[:2] for row in landed(spark, folders)] == [("good.csv", 2)]
    log = {row.source_file: (row.status, row.missing) for row in source_csv.load_log(spark, folders[1]).collect()}
    assert log == {"bad.csv": ("failed", [BALANCE]), "good.csv": ("landed", [])}


def test_large_files_are_split_and_numbered_through(spark, folders):
    rows = [{ID: str(k), ADDRESS: "x" * (k % 50)} for k in range(3000)]
    write(folders[0], "a.csv", HEADER, rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = landed(spark, folders, multi_line=False)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(row[1], row[2]) for row in found] == [(k + 2, k) for k in range(3000)]
