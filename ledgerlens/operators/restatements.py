"""How late files restate figures that were already reported.

The figures of an extract date are known with the first file of that date, and again
with each later arrival of a file that belongs to that date or an earlier one. All these
revisions are numbered in one order, by date and then by arrival. A file is in the book
for stretches of that order: dates that were reported before it arrived begin without it.
With each line's stretches known, every revision comes from running totals over one
pass, as for figures by date; no book is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.book_history import headline_figures
from ledgerlens.operators.change_feed import PAIR, STILL_THERE, first_deliveries
from ledgerlens.operators.ranking import ROWS_PER_BUCKET, SortKey, weighted_rank
from ledgerlens.session import write_scratch
from ledgerlens.sources.schema import ACCOUNT_ID, PROFILE_CUSTOMER_ID

FIGURES = {"balance": "account_activity_balance", "deposits": "account_activity_deposits",
           "withdrawals": "account_activity_withdrawals"}
PERIOD = ["valid_from", "valid_to"]


def revisions(extracts: DataFrame) -> DataFrame:
    """Each revision of each extract date's figures, with the first delivery that caused it.

    Columns: as_of_date, revision (from 0), step (number in the order of all revisions, from
    1), source_file, file_date, delivery_id, delivered_at.
    """
    deliveries = first_deliveries(extracts)
    # At most one entry per calendar day.
    opened = deliveries.groupBy("as_of_date").agg(F.min("place").alias("place")).collect()
    if not opened:
        reported = F.array().cast("array<struct<as_of_date:date,place:bigint>>")
    else:
        reported = F.array(*[F.struct(F.lit(o.as_of_date).alias("as_of_date"), F.lit(o.place).cast("long").alias("place"))
                             for o in opened])
    restated = F.filter(reported, lambda o: (o.as_of_date >= F.col("file_date")) & (o.place <= F.col("place")))
    found = deliveries.withColumnRenamed("as_of_date", "file_date").withColumn("as_of_date", F.explode(restated.as_of_date))
    within = Window.partitionBy("as_of_date").orderBy("place")
    numbered = weighted_rank(found.withColumn("revision", (F.row_number().over(within) - 1).cast("long")),
                             [SortKey("as_of_date"), SortKey("revision")])
    return write_scratch(numbered.select(
        "as_of_date", "revision", (F.col("rank_before") + 1).alias("step"), "source_file", "file_date",
        "delivery_id", "delivered_at"), "revisions")


def file_stretches(steps: DataFrame) -> DataFrame:
    """When each file is in the book: from a revision that it caused until the next date reported without it."""
    begins = (F.col("step") - F.col("revision")).alias("begins")
    following = F.lead("begins").over(Window.partitionBy("source_file").orderBy("step"))
    return steps.select("source_file", "file_date", "step", begins).select(
        "source_file", "file_date", F.col("step").alias("valid_from"),
        F.coalesce(following, F.lit(STILL_THERE)).alias("valid_to"))


def line_stretches(records: DataFrame, steps: DataFrame) -> DataFrame:
    """Each line that was ever in the book, with the revisions from valid_from until valid_to that hold it.

    Of a pair's lines that are known, the one of the latest date counts, then that with the
    greatest file name and line number. A pair has at most one such line for each file.
    Lines with a missing key are rows of their own.
    """
    names = {"customer_id": PROFILE_CUSTOMER_ID, "account_id": ACCOUNT_ID, **FIGURES}
    lines = records.select("source_file", "line_no", *[F.col(c).alias(name) for name, c in names.items()])
    stretches = file_stretches(steps)
    keyed = F.col("customer_id").isNotNull() & F.col("account_id").isNotNull()
    sent = lines.where(keyed).groupBy(*PAIR, "source_file").agg(F.max(F.struct("line_no", *FIGURES)).alias("line")) \
        .join(stretches, "source_file").groupBy(*PAIR) \
        .agg(F.collect_list(F.struct("file_date", "source_file", "line", *PERIOD)).alias("known"))
    edges = F.array_sort(F.array_distinct(F.concat("known.valid_from", "known.valid_to")))

    def newest(edge, place):
        there = F.filter("known", lambda k: (k.valid_from <= edge) & (k.valid_to > edge))
        return F.struct(F.array_max(there).line.alias("line"), edge.alias("valid_from"),
                        F.get("edges", place + 1).alias("valid_to"))

    counted = sent.withColumn("edges", edges).select(*PAIR, F.inline(F.transform("edges", newest))) \
        .where("line is not null").select(*PAIR, *[F.col(f"line.{c}").alias(c) for c in FIGURES], *PERIOD)
    loose = lines.where(~keyed).dropDuplicates(["source_file", "line_no"]).join(stretches, "source_file")
    return counted.unionByName(loose.select(*counted.columns))


def restated_figures(records: DataFrame, extracts: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Accounts, balance, net flow, top-tenth share and Gini of the book for every date and revision.

    Revision 0 holds what was known when the date's first file arrived. Each further one adds
    the next file of that date or an earlier one, even if no figure changes. A book without
    accounts has a count of 0 and no other figures. Files that the manifest doesn't list are left out.
    """
    steps = revisions(extracts)
    figures = headline_figures(line_stretches(records, steps), range(1, steps.count() + 1), STILL_THERE, rows_per_bucket)
    return steps.join(figures.withColumnRenamed("as_of_date", "step"), "step", "left").select(
        "as_of_date", "revision", "delivery_id", F.col("delivered_at").alias("known_from"),
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"), "total_balance", "total_net_flow",
        "top_10_share", "gini")
