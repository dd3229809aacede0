"""The models of every extract date, each row written once with the time it is in them.

A row is in its model from `valid_from` until `valid_to` (exclusive), so dates that share
rows share their storage, their joins and their checks. `model_at` gives a model as it is at
one date. Rows of the KPI models are there for a single day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.book_history import OPEN_END, PERIOD, changes_of, first_dates, totals_by_date
from ledgerlens.operators.quality import Rule, row_violation
from ledgerlens.operators.ranking import SortKey, bucket_expression, choose_buckets, key_struct, tile_of
from ledgerlens.session import new_run_folder, write_scratch
from ledgerlens.sources.landing import distinct_lines, stage
from ledgerlens.sources.schema import ACCOUNT_ID, PROFILE_CUSTOMER_ID, REDUNDANT_CUSTOMER_ID

#: The customer id that staging drops: kept beside the staged rows for the rule that compares it.
COMPARED_ID = "account_customer_id"
#: Changes per bucket. A bucket with a tile's edge is gone through date by date, so buckets are small.
ROWS_PER_BUCKET = 50_000


def model_at(history: DataFrame, day: dt.date) -> DataFrame:
    """The model's rows at `day`."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") > F.lit(day))).drop(*PERIOD, COMPARED_ID)


def staged_history(records: DataFrame, extracts: DataFrame, since: dt.date) -> DataFrame:
    """The staged book from `since` on: each line with the time until its pair is sent again.

    Periods are found on keys, dates and places alone; whole lines are shuffled once, to fetch
    those that count and drop their copies. Lines with a missing key stay.
    """
    line, pair = ["source_file", "line_no"], [PROFILE_CUSTOMER_ID, ACCOUNT_ID]
    keyed = F.col(PROFILE_CUSTOMER_ID).isNotNull() & F.col(ACCOUNT_ID).isNotNull()
    following = F.lead("as_of_date").over(Window.partitionBy(*pair).orderBy("as_of_date"))
    dates = first_dates(extracts)
    lasting = (records.where(keyed).select(*line, *pair).join(dates, "source_file")
               .groupBy(*pair, "as_of_date").agg(F.max(F.struct(*line)).alias("line"))
               .select(*[f"line.{c}" for c in line], F.coalesce(following, F.lit(OPEN_END)).alias("valid_to"))
               .where(F.col("valid_to") > F.lit(since)))
    kept = records.join(F.broadcast(dates), "source_file").join(lasting, line, "left").where(~keyed | F.col("valid_to").isNotNull())
    lines = distinct_lines(kept).withColumns({
        "valid_from": F.col("as_of_date"), "valid_to": F.coalesce("valid_to", F.lit(OPEN_END))})
    return stage(lines, keep=(*PERIOD, REDUNDANT_CUSTOMER_ID)).withColumnRenamed(REDUNDANT_CUSTOMER_ID, COMPARED_ID)


def joined_while_valid(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of both sides with an equal key, for the time that they share."""
    other = right.withColumnsRenamed({key: "_key", "valid_from": "_from", "valid_to": "_to"})
    meets = (F.col(key) == F.col("_key")) & (F.col("valid_from") < F.col("_to")) & (F.col("_from") < F.col("valid_to"))
    return left.join(other, meets).withColumns({
        "valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to")}).drop("_key", "_from", "_to")


def sums_by_date(rows: DataFrame, dates: Sequence[dt.date], by: Sequence[str], sums: Mapping[str, Column]) -> DataFrame:
    """Sums over the rows that are there at each of `dates`, per group; rows are first summed per period."""
    spans = write_scratch(rows.groupBy(*by, *PERIOD).agg(*[c.alias(name) for name, c in sums.items()]), "period-sums") \
        .withColumn("copies", F.lit(1))
    signed = {name: F.when(F.col("copies") > 0, F.col(name)).otherwise(-F.col(name)) for name in sums}
    return totals_by_date(changes_of(spans), dates, by, {}, signed) \
        .where(F.col("as_of_date").isin(list(dates))).select(*by, "as_of_date", *sums)


def tiles_by_date(rows: DataFrame, dates: Sequence[dt.date], order: Sequence[SortKey], tiles: int, by: str,
                  value: Column, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """NTILE(tiles) of the rows of each date in `order`, totalled per tile and `by`.

    Columns: as_of_date, tile, `by`, accounts, known (rows with a value) and total. Rows that
    are equal in `order` must agree in `by` and `value`, an amount with two decimals. Rows are
    dealt into buckets of neighbours. A bucket inside one tile counts as a whole;
    only one with an edge of tiles is split, and rows are never repeated for each date.
    """
    keys = [k.column for k in order]
    cents = F.coalesce(value * 100, F.lit(0)).cast("long")
    changes = changes_of(rows.select(*{*keys, by}, cents.alias("cents"), value.isNotNull().cast("int").alias("known"),
                                     *PERIOD, F.lit(1).alias("copies")))
    changes = write_scratch(changes.groupBy(*[c for c in changes.columns if c != "copies"])
                            .agg(F.sum("copies").alias("copies")).where("copies <> 0"), "tile-changes")
    keyed = changes.withColumn("key", key_struct(changes, order))
    bounds = choose_buckets(keyed, "key", changes.count(), rows_per_bucket)
    dealt = keyed.withColumn("bucket", bucket_expression(F.col("key"), bounds)).drop("key")
    copies = F.col("copies").cast("decimal(10,0)")
    totals = totals_by_date(dealt, dates, ["bucket", by], {}, {
        "accounts": F.col("copies"), "known": F.col("known") * F.col("copies"), "total": F.col("cents") * copies})
    day, lower = Window.partitionBy("as_of_date"), Window.partitionBy("as_of_date").orderBy("bucket")
    position = {"n": F.sum("accounts").over(day), "own": F.sum("accounts").over(Window.partitionBy("as_of_date", "bucket")),
                "below": F.coalesce(F.sum("accounts").over(lower.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))}
    placed = write_scratch(
        totals.where(F.col("as_of_date").isin(list(dates)) & (F.col("accounts") > 0)).withColumns(position).withColumns({
            "tile": tile_of(F.col("below") + 1, F.col("n"), tiles),
            "last_tile": tile_of(F.col("below") + F.col("own"), F.col("n"), tiles)}), "tile-buckets")
    days = np.array([(d - dt.date(1970, 1, 1)).days for d in dates], np.int64)

    def split(key: tuple, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        wanted, found = {day: (below, n) for day, below, n in zip(asked["day"], asked["below"], asked["n"])}, []
        if wanted:
            place = rows["place"].to_numpy(np.int64) - 1
            codes, names = pd.factorize(rows["group"], use_na_sentinel=False)
            group, cents, known, there = np.zeros((4, place.max() + 1), np.int64)
            group[place], cents[place], known[place] = codes, rows["cents"], rows["known"]
            when, copies = np.searchsorted(days, rows["day"].to_numpy(np.int64)), rows["copies"].to_numpy(np.int64)
            by_day = np.argsort(when, kind="stable")
            edges = np.searchsorted(when[by_day], np.arange(len(days) + 1))
        for k, day in enumerate(days if wanted else ()):
            changed = by_day[edges[k]:edges[k + 1]]
            np.add.at(there, place[changed], copies[changed])
            if day not in wanted:
                continue
            below, n = wanted[day]
            upto, (size, longer) = below + np.cumsum(there), divmod(n, tiles)
            ends = [t * size + min(t, longer) for t in range(tiles + 1)]
            for tile, (after, end) in enumerate(zip(ends, ends[1:]), 1):
                part = slice(np.searchsorted(upto, after, "right"), np.searchsorted(upto, end) + 1)
                inside = np.minimum(upto[part], end) - np.maximum(upto[part] - there[part], after)
                sums = np.zeros((3, len(names)), np.int64)
                for total, weight in zip(sums, (1, known[part], cents[part])):
                    np.add.at(total, group[part], inside * weight)
                found += [(day, tile, None if pd.isna(name) else name, *map(int, s))
                          for name, s in zip(names, sums.T) if s[0] > 0]
        return pd.DataFrame(found, columns=["day", "tile", "group", "accounts", "known", "total"])

    place = F.dense_rank().over(Window.partitionBy("bucket").orderBy(
        *[F.col(k.column).asc_nulls_last() if k.nulls_last else F.col(k.column).asc_nulls_first() for k in order]))
    members = dealt.select("bucket", place.alias("place"), F.col(by).alias("group"), "cents", "known",
                           F.unix_date("as_of_date").alias("day"), "copies")
    asked = placed.where("tile <> last_tile").select("bucket", F.unix_date("as_of_date").alias("day"), "below", "n").distinct()
    kind = rows.schema[by].dataType.simpleString()
    parts = members.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInPandas(
        split, f"day int, tile long, group {kind}, accounts long, known long, total long")
    columns = ["accounts", "known", "total"]
    return placed.where("tile = last_tile").select("as_of_date", "tile", by, *columns).unionByName(
        parts.select(F.date_from_unix_date("day").alias("as_of_date"), "tile", F.col("group").alias(by), *columns)) \
        .groupBy("as_of_date", "tile", by).agg(
            F.sum("accounts").alias("accounts"), F.sum("known").alias("known"),
            (F.sum("total").cast("decimal(30,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(28,2)").alias("total"))


def repeated_periods(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """When a key is on two or more rows: from a row's start, as long as it and an earlier one last."""
    alike = rows.groupBy(*columns, *PERIOD).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*columns).orderBy(*PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    shared = F.when(F.col("n") > 1, F.col("valid_to")).otherwise(F.least("valid_to", F.col("earlier_to")))
    return alike.withColumn("earlier_to", F.max("valid_to").over(earlier)) \
        .where((F.col("n") > 1) | (F.col("earlier_to") > F.col("valid_from"))).select("valid_from", shared.alias("valid_to"))


def orphan_periods(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """When rows have a key that no parent row has."""
    def changes(rows: DataFrame, key: str, side: str) -> DataFrame:
        known = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), *PERIOD, F.lit(1).alias("copies"))
        return changes_of(known).withColumnRenamed("copies", side)

    both = changes(child, column, "children").unionByName(changes(parent, parent_column, "parents"), allowMissingColumns=True) \
        .groupBy("key", "as_of_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("children", "parents")])
    ordered = Window.partitionBy("key").orderBy("as_of_date")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    return both.select(
        F.col("as_of_date").alias("valid_from"), F.coalesce(F.lead("as_of_date").over(ordered), F.lit(OPEN_END)).alias("valid_to"),
        *[F.sum(c).over(so_far).alias(c) for c in ("children", "parents")]).where("children > 0 and parents = 0").select(*PERIOD)


def checks_by_date(models: Mapping[str, DataFrame], rules: Sequence[Rule], dates: Sequence[dt.date]) -> DataFrame:
    """What is found in each model at each date: its rows (rule_id NULL) and failures of each rule that fails.

    Columns: model, rule_id, as_of_date, found. Rules of single rows share one pass over their
    model. Others are counted one after another, which keeps plans small.
    """
    counted = []
    for model, history in models.items():
        own = [r for r in rules if r.model == model and r.row_level]
        counts = history.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("rows"), *[
            F.count_if(row_violation(r)).alias(f"r{r.rule_id}") for r in own])
        counted.append(counts.select(F.lit(model).alias("model"), *PERIOD, F.inline(F.array(*[
            F.struct(F.lit(rule_id).cast("long").alias("rule_id"), F.col(c).alias("copies"))
            for rule_id, c in ((None, "rows"), *[(r.rule_id, f"r{r.rule_id}") for r in own])]))))
    spark, folder = counted[0].sparkSession, new_run_folder(counted[0].sparkSession, "model-checks")
    found = reduce(DataFrame.unionByName, counted).where("copies > 0")
    found.write.parquet(folder)
    for rule in rules:
        if rule.row_level:
            continue
        history = models[rule.model]
        if rule.check_kind == "relationships":
            failing = orphan_periods(history, rule.columns[0], models[rule.parent_model], rule.parent_column)
        elif rule.check_kind == "unique":
            failing = repeated_periods(history.where(F.col(rule.columns[0]).isNotNull()), rule.columns[:1])
        elif rule.check_kind == "unique_combination":
            failing = repeated_periods(history, rule.columns)
        else:
            raise ValueError(rule.check_kind)
        failing.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("copies")).select(
            F.lit(rule.model).alias("model"), *PERIOD, F.lit(rule.rule_id).cast("long").alias("rule_id"), "copies") \
            .write.mode("append").parquet(folder)
    changes = changes_of(spark.read.schema(found.schema).parquet(folder))
    return totals_by_date(changes, dates, ["model", "rule_id"], {}, {"found": F.col("copies")}) \
        .where(F.col("as_of_date").isin(list(dates)) & (F.col("found") > 0)).select("model", "rule_id", "as_of_date", "found")
