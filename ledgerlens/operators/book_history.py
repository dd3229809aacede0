"""The account book over time, from one pass over its changes.

Every line of an extract is valid from its file's date until a later file sends
its customer-account pair again. These validity periods replace a rebuilt book
for each date: a figure at some date is the running total of what periods that
began and ended by then added and took away, whatever order the files came in.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.exprs import safe_ratio
from ledgerlens.operators.ranking import ROWS_PER_BUCKET, SortKey, bucket_expression, choose_buckets, key_struct
from ledgerlens.session import write_scratch
from ledgerlens.sources.schema import ACCOUNT_ID, PROFILE_CUSTOMER_ID

#: End of a period that has not ended.
OPEN_END = dt.date(9999, 12, 31)
PERIOD = ["valid_from", "valid_to"]
#: Join condition of lines "f" with another side on a key, while both are valid.
_MEETS = "f.{1} = {0}.{1} and f.valid_from < {0}.valid_to and {0}.valid_from < f.valid_to"
TOP_FRACTION = Decimal("0.10")
#: Staged name and landed column of what the book's figures need.
FIGURES = {
    "region": "customer_profile_region", "balance": "account_activity_balance",
    "deposits": "account_activity_deposits", "withdrawals": "account_activity_withdrawals",
}


def first_dates(extracts: DataFrame) -> DataFrame:
    """Business date of each extract file: the earliest that its deliveries name."""
    return extracts.groupBy("source_file").agg(F.min("as_of_date").alias("as_of_date"))


def extract_dates(extracts: DataFrame) -> list[dt.date]:
    """All business dates of the manifest, in order: at most one per calendar day."""
    return [row[0] for row in extracts.select("as_of_date").distinct().orderBy("as_of_date").collect()]


def content_by_date(records: DataFrame, extracts: DataFrame, columns: Sequence[str]) -> dict[dt.date, str]:
    """For each extract date, a digest of the lines (in `columns`) that its book is made from."""
    lines = records.select("source_file", F.xxhash64("source_file", "line_no", *columns).alias("line")) \
        .distinct().groupBy("source_file").agg(F.sum(F.col("line").cast("decimal(38,0)")).alias("lines"))
    files = first_dates(extracts).join(lines, "source_file", "left")
    added = {row.as_of_date: row.added for row in files.groupBy("as_of_date").agg(
        F.sum(F.xxhash64("source_file", "lines").cast("decimal(38,0)")).alias("added")).collect()}
    dates, so_far = extract_dates(extracts), 0
    return {day: str(so_far := so_far + int(added.get(day, 0))) for day in dates}


def book_periods(records: DataFrame, extracts: DataFrame) -> DataFrame:
    """Each line that was ever in the book, with the period it was there.

    Columns: customer_id, account_id, region, balance, deposits, withdrawals,
    valid_from and valid_to (exclusive; OPEN_END while it lasts). Of a pair's lines
    of one date, that with the greatest file name and line number counts. A line with a
    missing key is a row of its own and stays. Files that the manifest doesn't list are left out.
    """
    names = {"customer_id": PROFILE_CUSTOMER_ID, "account_id": ACCOUNT_ID, **FIGURES}
    lines = records.select("source_file", "line_no", *[F.col(c).alias(name) for name, c in names.items()]) \
        .join(first_dates(extracts), "source_file")
    keyed = F.col("customer_id").isNotNull() & F.col("account_id").isNotNull()
    pair = ["customer_id", "account_id"]
    newest = F.max(F.struct("source_file", "line_no", *FIGURES)).alias("line")
    following = F.lead("as_of_date").over(Window.partitionBy(*pair).orderBy("as_of_date"))
    sent = lines.where(keyed).groupBy(*pair, "as_of_date").agg(newest).select(
        *pair, *[F.col(f"line.{c}").alias(c) for c in FIGURES], F.col("as_of_date").alias("valid_from"),
        F.coalesce(following, F.lit(OPEN_END)).alias("valid_to"))
    loose = lines.where(~keyed).dropDuplicates(["source_file", "line_no"]).select(
        *pair, *FIGURES, F.col("as_of_date").alias("valid_from"), F.lit(OPEN_END).alias("valid_to"))
    return sent.unionByName(loose)


def with_customers(periods: DataFrame, dim: str, measures: Sequence[str]) -> DataFrame:
    """Each line's measures under the `dim` of every line of its customer, with how often (`copies`).

    As in the models, a line meets every line of its customer. Those that are alike are counted
    instead of multiplied, so a customer on many lines doesn't multiply rows.
    """
    customers = periods.where("customer_id is not null").groupBy("customer_id", dim, *PERIOD) \
        .agg(F.count(F.lit(1)).alias("copies")).alias("c")
    return _overlap(periods.alias("f").join(customers, F.expr(_MEETS.format("c", "customer_id"))), "c",
                    F.col(f"c.{dim}"), F.col("f.account_id"), *[F.col(f"f.{m}") for m in measures],
                    F.col("c.copies").alias("copies"))


def metrics_periods(periods: DataFrame, dim: str, measures: Sequence[str]) -> DataFrame:
    """The rows of the metrics table over time: as `with_customers`, once for every line of the account."""
    accounts = periods.where("account_id is not null").groupBy("account_id", *PERIOD) \
        .agg(F.count(F.lit(1)).alias("copies")).alias("a")
    facts = with_customers(periods, dim, measures).alias("f")
    return _overlap(facts.join(accounts, F.expr(_MEETS.format("a", "account_id"))), "a",
                    F.col(f"f.{dim}"), *[F.col(f"f.{m}") for m in measures],
                    (F.col("f.copies") * F.col("a.copies")).alias("copies"))


def _overlap(joined: DataFrame, other: str, *columns: Column) -> DataFrame:
    """The columns with the time that both sides share."""
    return joined.select(*columns, F.greatest("f.valid_from", f"{other}.valid_from").alias("valid_from"),
                         F.least("f.valid_to", f"{other}.valid_to").alias("valid_to"))


def changes_of(periods: DataFrame, open_end=OPEN_END) -> DataFrame:
    """Two rows per period: its copies are added at its start and taken away at its end."""
    edges = F.array(F.struct(F.col("valid_from").alias("as_of_date"), F.col("copies").alias("copies")),
                    F.struct(F.col("valid_to").alias("as_of_date"), (-F.col("copies")).alias("copies")))
    kept = [c for c in periods.columns if c not in ("valid_from", "valid_to", "copies")]
    return periods.select(*kept, F.inline(edges)).where(F.col("as_of_date") < F.lit(open_end))


def totals_by_date(changes: DataFrame, dates: Sequence, by: Sequence[str],
                   flows: dict[str, Column], levels: dict[str, Column]) -> DataFrame:
    """One row per group and date of `dates`, from the first date to the last.

    Dates may also be numbers, such as places in an order of deliveries, and then come as a
    list or a range. `flows` are summed over the changes of the date itself, `levels` over all changes up to
    it; each level also has its value at the date before, as `<name>_before`.
    """
    summed = changes.groupBy(*by, "as_of_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in {**flows, **levels}.items()])
    kind = changes.schema["as_of_date"].dataType.simpleString()
    all_dates = (F.sequence(F.lit(dates[0]), F.lit(dates[-1])) if isinstance(dates, range) and dates
                 else F.array(*[F.lit(d) for d in dates]))
    every_date = F.explode(all_dates.cast(f"array<{kind}>")).alias("as_of_date")
    blank = summed.select(*by).distinct().select(
        *by, every_date, *[F.lit(0).cast(summed.schema[c].dataType).alias(c) for c in (*flows, *levels)])
    by_date = summed.unionByName(blank).groupBy(*by, "as_of_date").agg(
        *[F.sum(c).alias(c) for c in (*flows, *levels)])
    so_far = Window.partitionBy(*by).orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    return by_date.select(*by, "as_of_date", *flows, *[F.sum(c).over(so_far).alias(c) for c in levels],
                          *[(F.sum(c).over(so_far) - F.col(c)).alias(f"{c}_before") for c in levels])


def balance_bridge(records: DataFrame, extracts: DataFrame) -> DataFrame:
    """What changed each region's balance since the date before.

    Per date and region in the book at that date or the one before: opening and closing
    balance, accounts that are new with their balance, balances that accounts brought along
    or took away by changing region, and changes of balances that were there already.
    """
    # A line without a key has no earlier version.
    keyed = F.col("customer_id").isNotNull() & F.col("account_id").isNotNull()
    own = F.when(keyed, F.lit(0)).otherwise(F.monotonically_increasing_id() + 1)
    pair = Window.partitionBy("customer_id", "account_id", "own").orderBy("valid_from")
    balance = F.coalesce("balance", F.lit(0)).cast("decimal(18,2)")
    versions = book_periods(records, extracts).withColumn("own", own).select(
        F.col("valid_from").alias("as_of_date"), "region", balance.alias("balance")
        , F.lag(F.struct("region", balance.alias("balance"))).over(pair).alias("old"))
    money = lambda c: c.cast("decimal(19,2)")
    none, is_new = F.lit(0), F.col("old").isNull()
    stays = ~is_new & F.col("region").eqNullSafe(F.col("old.region"))
    before = F.coalesce("old.balance", none)

    def effect(region, rows, new, new_balance, moved, changed, closing):
        return F.struct(region.alias("region"), rows.alias("rows"), new.alias("new"), money(new_balance).alias("new_balance"),
                        money(moved).alias("moved"), money(changed).alias("changed"), money(closing).alias("closing"))

    arrives = effect(
        F.col("region"), F.when(stays, 0).otherwise(1), F.when(is_new, 1).otherwise(0),
        F.when(is_new, F.col("balance")).otherwise(none), F.when(stays, none).otherwise(before),
        F.when(is_new, none).otherwise(F.col("balance") - before),
        F.when(stays, F.col("balance") - before).otherwise(F.col("balance")))
    leaves = effect(F.col("old.region"), F.lit(-1), none, none, -before, none, -before)
    effects = versions.select("as_of_date", F.inline(
        F.when(is_new | stays, F.array(arrives)).otherwise(F.array(arrives, leaves))))
    totals = totals_by_date(
        effects, extract_dates(extracts), ["region"],
        flows={c: F.col(c) for c in ("new", "new_balance", "moved", "changed")},
        levels={"rows": F.col("rows"), "closing": F.col("closing")})
    wide = lambda c, name: F.col(c).cast("decimal(28,2)").alias(name)
    return totals.where((F.col("rows") > 0) | (F.col("rows_before") > 0)).select(
        "as_of_date", "region", wide("closing_before", "opening_balance"), F.col("new").cast("long").alias("new_accounts"),
        wide("new_balance", "new_balance"), wide("moved", "moved_balance"), wide("changed", "changed_balance"),
        wide("closing", "closing_balance"))


def _daily(changes: pd.DataFrame, days: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each day: its number, the distinct values in ascending order, and how often each is there."""
    values, place = np.unique(changes["cents"].to_numpy(np.int64), return_inverse=True)
    when = np.searchsorted(days, changes["day"].to_numpy(np.int64))
    order = np.argsort(when, kind="stable")
    edges = np.searchsorted(when[order], np.arange(len(days) + 1))
    copies, there = changes["copies"].to_numpy(np.int64), np.zeros(len(values), np.int64)
    for k, day in enumerate(days):
        rows = order[edges[k]:edges[k + 1]]
        np.add.at(there, place[rows], copies[rows])
        yield int(day), values / 100, there


def concentration_over_time(changes: DataFrame, dates: Sequence, by: Sequence[str] = (),
                            rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Accounts, top-tenth share and Gini of non-negative balances per group and date.

    `changes` have `balance`, `as_of_date` and signed `copies`. They are dealt into buckets
    of neighbouring balances. A bucket reports its rows, total and rank-weighted total for
    every date, from which the group's Gini and the bucket where its top tenth begins follow;
    only that bucket is then ranked. Rows are never repeated for each date. A date on which
    a group has no such balance is left out; shares of a zero total are null. Dates may also
    be whole numbers.
    """
    dated = isinstance(changes.schema["as_of_date"].dataType, T.DateType)
    days = np.array([(d - dt.date(1970, 1, 1)).days for d in dates] if dated else dates, np.int64)
    by = list(by)
    known = write_scratch(changes.where("balance >= 0").groupBy(*by, "balance", "as_of_date")
                          .agg(F.sum("copies").alias("copies")).where("copies <> 0"), "balance-changes")
    keyed = known.withColumn("key", key_struct(known, [SortKey(c) for c in (*by, "balance")]))
    bounds = choose_buckets(keyed, "key", known.count(), rows_per_bucket)
    buckets = keyed.select(
        *by, bucket_expression(F.col("key"), bounds).alias("bucket"), (F.col("balance") * 100).cast("long").alias("cents"),
        (F.unix_date("as_of_date") if dated else F.col("as_of_date").cast("int")).alias("day"), "copies")
    groups = [*by, "bucket"]
    kinds = ", ".join(f"`{c}` {buckets.schema[c].dataType.simpleString()}" for c in groups)

    def measure(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for day, values, there in _daily(rows, days):
            upto = np.cumsum(there).astype(float)
            ranks = there * (upto - there) + there * (there + 1.0) / 2
            found.append((*key, day, int(there.sum()), float(values @ there), float(values @ ranks)))
        return pd.DataFrame(found, columns=[*groups, "day", "n", "total", "ranked"])

    measured = write_scratch(
        buckets.groupBy(*groups).applyInPandas(measure, f"{kinds}, day int, n long, total double, ranked double")
        .where("n > 0"), "balance-buckets")
    group = Window.partitionBy(*by, "day")
    lower = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    placed = measured.withColumns({
        "accounts": F.sum("n").over(group), "below": F.coalesce(F.sum("n").over(lower), F.lit(0))}).withColumn(
        "wanted", F.ceil(F.col("accounts").cast("decimal(38,0)") * F.lit(TOP_FRACTION)).cast("long")
        - (F.col("accounts") - F.col("below") - F.col("n")))
    boundary = placed.where("wanted > 0 and wanted <= n").select(*groups, "day", "wanted")

    def top_of_bucket(key: tuple, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        wanted, found = dict(zip(asked["day"], asked["wanted"])), []
        for day, values, there in _daily(rows, days) if wanted else ():
            if day in wanted:
                above = np.cumsum(there[::-1])[::-1] - there
                found.append((*key, day, float(values @ np.clip(wanted[day] - above, 0, there))))
        return pd.DataFrame(found, columns=[*groups, "day", "part"])

    parts = buckets.groupBy(*groups).cogroup(boundary.groupBy(*groups)) \
        .applyInPandas(top_of_bucket, f"{kinds}, day int, part double")
    # The boundary bucket's part comes as a row of its own beside the buckets wholly in the top.
    tops = placed.select(*by, "day", "n", "total", "below", "ranked",
                         F.when(F.col("wanted") > F.col("n"), F.col("total")).otherwise(0.0).alias("part")) \
        .unionByName(parts.select(*by, "day", "part"), allowMissingColumns=True)
    n, total = F.col("accounts"), F.col("total")
    return tops.groupBy(*by, "day").agg(
        F.sum("n").alias("accounts"), F.sum("total").alias("total"), F.sum("part").alias("top"),
        F.sum(F.col("below") * F.col("total") + F.col("ranked")).alias("ranked")).select(
        *by, (F.date_from_unix_date("day") if dated else F.col("day")).alias("as_of_date"), "accounts",
        safe_ratio(F.col("top"), total).alias("top_10_share"),
        F.when(total > 0, 2 * F.col("ranked") / (n * total) - (n + 1) / n).alias("gini"))


def concentration_history(records: DataFrame, extracts: DataFrame, by: str = "region",
                          rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Accounts, top-tenth share and Gini of each region's balances at every extract date."""
    dates = extract_dates(extracts)
    periods = write_scratch(book_periods(records, extracts), "book-periods")
    changes = write_scratch(changes_of(metrics_periods(periods, by, ["balance"])), "metrics-changes")
    there = totals_by_date(changes, dates, [by], {}, {"rows": F.col("copies")}).where("rows > 0").alias("t")
    shares = concentration_over_time(changes, dates, [by], rows_per_bucket).alias("s")
    return there.join(shares, F.expr(f"t.`{by}` <=> s.`{by}` and t.as_of_date = s.as_of_date"), "left").select(
        "t.as_of_date", f"t.{by}", F.coalesce("s.accounts", F.lit(0)).cast("long").alias("accounts"),
        "s.top_10_share", "s.gini")


def headline_history(records: DataFrame, extracts: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Accounts, balance, net flow, top-tenth share and Gini of the whole book at every extract date."""
    return headline_figures(book_periods(records, extracts), extract_dates(extracts), OPEN_END, rows_per_bucket)


def headline_figures(periods: DataFrame, dates: Sequence, open_end, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The headline figures at each of `dates`, for lines that are in the book from valid_from until valid_to."""
    periods = write_scratch(periods.withColumns(
        {"book": F.lit(0), "net_flow": F.col("deposits") - F.col("withdrawals")}), "book-periods")
    changes = write_scratch(
        changes_of(metrics_periods(periods, "book", ["balance", "net_flow"]), open_end), "metrics-changes")
    copies = F.col("copies").cast("decimal(10,0)")
    known = lambda c: F.when(F.col(c).isNotNull(), F.col("copies")).otherwise(0)
    totals = totals_by_date(changes, dates, ["book"], {}, {
        "accounts": F.col("copies"), "total_balance": F.col("balance") * copies, "balances": known("balance"),
        "total_net_flow": F.col("net_flow") * copies, "flows": known("net_flow")}).alias("t")
    shares = concentration_over_time(changes, dates, ["book"], rows_per_bucket).alias("s")
    return totals.join(shares, F.expr("t.as_of_date = s.as_of_date"), "left").select(
        "t.as_of_date", "t.accounts",
        F.when(F.col("balances") > 0, F.col("total_balance")).cast("decimal(28,2)").alias("total_balance"),
        F.when(F.col("flows") > 0, F.col("total_net_flow")).cast("decimal(29,2)").alias("total_net_flow"),
        "s.top_10_share", "s.gini")
