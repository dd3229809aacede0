"""Distribution and concentration measures of balances.

All measures work on the value histogram of the balance column (one row per
distinct value and group, with its count), ranked exactly by
:func:`ledgerlens.operators.ranking.weighted_rank`. A run of equal values
occupies ascending positions ``(s, s + c]``, which is all that tiles, the top
fraction, the Gini sum and the Lorenz curve need:

* top fraction: positions above ``n - ceil(n * fraction)``;
* Gini: ``sum(i * x_i) = x * (c * s + c * (c + 1) / 2)`` per run;
* tiles: runs are cut along NTILE boundaries (at most k pieces each);
* Lorenz: runs expand back to one row per position.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.exprs import concentration_band, safe_ratio
from ledgerlens.operators.ranking import (
    SortKey, expand_runs, idiv, split_over_tiles, weighted_rank)

TOP_FRACTION = Decimal("0.10")
DECILES = 10
BALANCE_SUM = T.DecimalType(28, 2)


def value_runs(df: DataFrame, value: str = "balance", by: Sequence[str] = (),
               nulls_last: bool = True, running_sums: bool = True,
               **rank_options) -> DataFrame:
    """Runs of equal values in ascending order, per ``by`` group.

    Columns: ``by``, ``value``, ``c`` (rows), ``s`` (rows before the run),
    ``n`` (rows in the group), ``wv`` (value times c) and, with
    ``running_sums``, ``wv_before`` and ``wv_total`` (NULL values add nothing).
    Measures that need only positions (tiles, top share, Gini) skip the
    running decimal sums.
    """
    hist = (df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("c"))
            .withColumn("wv", F.col(value) * F.col("c")))
    ranked = weighted_rank(hist, [SortKey(value, nulls_last=nulls_last)], weight="c",
                           measures=["wv"] if running_sums else [], by=by, **rank_options)
    return (ranked.withColumnRenamed("rank_before", "s")
            .withColumnRenamed("group_weight", "n"))


def nonnegative(df: DataFrame, value: str = "balance") -> DataFrame:
    """Rows with a known balance of at least zero."""
    return df.where(F.col(value).isNotNull() & (F.col(value) >= 0))


def _top_count(n: Column, fraction: Decimal) -> Column:
    # Exact decimal product: ceil(70 * 0.10) is 7, where doubles give 8 for 0.07.
    return F.ceil(n.cast(T.DecimalType(38, 0)) * F.lit(fraction)).cast("long")


def concentration_from_runs(runs: DataFrame, value: str = "balance",
                            by: Sequence[str] = (),
                            fraction: Decimal = TOP_FRACTION) -> DataFrame:
    """Per group: accounts, total, top-fraction balance and share, Gini.

    One row per group present in ``runs``; ``runs`` come from
    :func:`value_runs` over non-negative values.
    """
    n = F.col("n")
    s = F.col("s")
    c = F.col("c")
    x = F.col(value)
    cut = n - _top_count(n, fraction)
    in_top = F.greatest(F.lit(0), s + c - F.greatest(s, cut))
    # sum over the run's positions i = s+1 .. s+c of i * x, in doubles.
    cd = c.cast("double")
    rank_weighted = x.cast("double") * (cd * s.cast("double") + cd * (cd + 1) / 2)
    agg = runs.groupBy(*by).agg(
        F.first("n").alias("accounts"),
        F.sum("wv").cast(BALANCE_SUM).alias("total_balance"),
        F.sum(x * in_top).cast(BALANCE_SUM).alias("top_10_balance"),
        F.sum(rank_weighted).alias("_iw"),
    ).where(F.col("accounts").isNotNull())  # a global aggregate of no runs: no group
    nd = F.col("accounts").cast("double")
    total = F.col("total_balance").cast("double")
    gini = F.when(total == 0, None).otherwise(
        2 * F.col("_iw") / (nd * total) - (nd + 1) / nd)
    return (agg.withColumn("top_10_share", safe_ratio(F.col("top_10_balance"),
                                                      F.col("total_balance")))
            .withColumn("gini", gini)
            .drop("_iw"))


def top_share(df: DataFrame, value: str = "balance", fraction: Decimal = TOP_FRACTION,
              by: Sequence[str] = (), **rank_options) -> DataFrame:
    """Share of the non-negative total held by the largest ``fraction`` of rows.

    ``ceil(n * fraction)`` rows form the top set; ties never extend it. One row
    per group (no row when a group has no non-negative balance).
    """
    runs = value_runs(nonnegative(df, value), value, by, running_sums=False, **rank_options)
    out = concentration_from_runs(runs, value, by, fraction)
    return out.select(*by, "total_balance", "top_10_balance", "top_10_share")


def gini(df: DataFrame, value: str = "balance", by: Sequence[str] = (),
         **rank_options) -> DataFrame:
    """Gini coefficient of non-negative values without small-sample correction.

    ``2 * sum(i * x_i) / (n * sum(x)) - (n + 1) / n`` over ascending values,
    equal to one minus twice the trapezoid area under the Lorenz curve. NULL
    when there are no rows or the total is zero. Without ``by`` the result is
    always exactly one row.
    """
    runs = value_runs(nonnegative(df, value), value, by, running_sums=False, **rank_options)
    out = concentration_from_runs(runs, value, by).select(*by, "gini")
    if by:
        return out
    spark = df.sparkSession
    one = spark.range(1).select(F.lit(1).alias("_one"))
    return one.join(out.withColumn("_one", F.lit(1)), "_one", "left").select("gini")


def concentration_summary(df: DataFrame, value: str = "balance", by: Sequence[str] = (),
                          fraction: Decimal = TOP_FRACTION, **rank_options) -> DataFrame:
    """Accounts, total, top-fraction share and Gini of non-negative values per group."""
    runs = value_runs(nonnegative(df, value), value, by, running_sums=False, **rank_options)
    return concentration_from_runs(runs, value, by, fraction)


def concentration_by_region_band(df: DataFrame, value: str = "balance",
                                 dim: str = "region", **rank_options) -> DataFrame:
    """Gini per group value with its concentration band (NULL Gini gives '-')."""
    groups = df.select(dim).distinct()
    g = gini(df, value, by=[dim], **rank_options)
    out = groups.join(g, groups[dim].eqNullSafe(g[dim]), "left").select(groups[dim], g["gini"])
    return out.withColumn("concentration_band", concentration_band(F.col("gini")))


def _tiled_runs(df: DataFrame, value: str, by: Sequence[str], k: int,
                descending: bool, nulls_last: bool, **rank_options) -> DataFrame:
    # Descending order with NULLs last is the reverse of ascending order with
    # NULLs first, so rank ascending and mirror the positions.
    runs = value_runs(df, value, by, nulls_last=not nulls_last if descending else nulls_last,
                      running_sums=False, **rank_options)
    if descending:
        first = F.col("n") - F.col("s") - F.col("c") + 1
        last = F.col("n") - F.col("s")
    else:
        first = F.col("s") + 1
        last = F.col("s") + F.col("c")
    runs = runs.withColumn("_first", first).withColumn("_last", last)
    return split_over_tiles(runs, "_first", "_last", "n", k)


def tile_profile(df: DataFrame, value: str = "balance", k: int = DECILES,
                 by: Sequence[str] = (), descending: bool = True,
                 nulls_last: bool = True, **rank_options) -> DataFrame:
    """NTILE(k) of rows by value; per tile: accounts, min, avg, max, total.

    NULL values count as rows of their tile but not in the value measures.
    """
    tiles = _tiled_runs(df, value, by, k, descending, nulls_last, **rank_options)
    x = F.col(value)
    known = F.when(x.isNotNull(), F.col("overlap")).otherwise(0)
    agg = tiles.groupBy(*by, "tile").agg(
        F.sum("overlap").alias("accounts"),
        F.min(x).alias("min_balance"),
        F.max(x).alias("max_balance"),
        F.sum(x * F.col("overlap")).cast(BALANCE_SUM).alias("total_balance"),
        F.sum(known).alias("_known"),
    )
    avg = F.when(F.col("_known") > 0,
                 F.col("total_balance").cast("double") / F.col("_known"))
    return agg.withColumn("avg_balance", avg).drop("_known")


def decile_profile(df: DataFrame, value: str = "balance", k: int = DECILES,
                   by: Sequence[str] = (), **rank_options) -> DataFrame:
    """Deciles of non-negative values, richest first, with range and totals."""
    prof = tile_profile(nonnegative(df, value), value, k, by, **rank_options)
    return prof.select(*by, F.col("tile").alias("decile"), "accounts", "min_balance",
                       "avg_balance", "max_balance", "total_balance")


def balance_deciles(fact: DataFrame, value: str = "balance", k: int = DECILES,
                    **rank_options) -> DataFrame:
    """Decile tiling of every fact row by balance descending, NULLs last."""
    prof = tile_profile(fact, value, k, **rank_options)
    return prof.select(F.col("tile").alias("balance_decile"), "accounts", "total_balance",
                       "avg_balance")


def wealth_concentration(fact: DataFrame, value: str = "balance", k: int = DECILES,
                         **rank_options) -> DataFrame:
    """Total balance of all fact rows and the share held by decile 1.

    One row, all NULL on empty input. Negative balances count in both sums.
    """
    tiles = _tiled_runs(fact, value, (), k, True, True, **rank_options)
    x = F.col(value)
    in_first = F.when(F.col("tile") == 1, x * F.col("overlap")).otherwise(F.lit(0))
    agg = tiles.agg(
        F.sum(x * F.col("overlap")).cast(BALANCE_SUM).alias("total_balance"),
        F.when(F.count(F.lit(1)) > 0, F.coalesce(F.sum(in_first), F.lit(0)))
        .cast(BALANCE_SUM).alias("top_10_balance"),
    )
    return agg.withColumn("top_10_share", safe_ratio(F.col("top_10_balance"),
                                                     F.col("total_balance")))


def lorenz_curve(df: DataFrame, value: str = "balance", by: Sequence[str] = (),
                 **rank_options) -> DataFrame:
    """Lorenz curve of non-negative values: one row per ascending position.

    Columns: ``by``, rn, n, cum_pop_share, cum_wealth_share (NULL when the
    total is 0), plus an origin row ``rn = 0`` per non-empty group.
    """
    return curve_from_runs(value_runs(nonnegative(df, value), value, by, **rank_options), value, by)


def curve_from_runs(runs: DataFrame, value: str = "balance", by: Sequence[str] = ()) -> DataFrame:
    """The Lorenz curve of already ranked runs of equal values."""
    rows = expand_runs(runs, "s", "c", "rn")
    x = F.col(value)
    cum = F.coalesce(F.col("wv_before"), F.lit(0)) + (F.col("rn") - F.col("s")) * x
    total = F.col("wv_total")
    points = rows.select(
        *by, F.col("rn").cast("long").alias("rn"), F.col("n").cast("long").alias("n"),
        (F.col("rn") / F.col("n")).cast("double").alias("cum_pop_share"),
        safe_ratio(cum, total).alias("cum_wealth_share"))
    origins = runs.where(F.col("s") == 0).select(
        *by, F.lit(0).cast("long").alias("rn"), F.col("n").cast("long").alias("n"),
        F.lit(0.0).alias("cum_pop_share"),
        F.when(total == 0, F.lit(None).cast("double")).otherwise(F.lit(0.0))
        .alias("cum_wealth_share"))
    return points.unionByName(origins)


def lorenz_points(df: DataFrame, value: str = "balance", points: int = 100,
                  **rank_options) -> DataFrame:
    """The Lorenz curve sampled at ``j / points`` for j = 0..points, exactly.

    Point j is the curve at ``rn = ceil(j * n / points)``. Each run covers the j
    with ``100 s // n + 1 <= j <= 100 (s + c) // n``, so no row expansion or
    non-equi join is needed.
    """
    runs = value_runs(nonnegative(df, value), value, (), **rank_options)
    s, c, n, x = F.col("s"), F.col("c"), F.col("n"), F.col(value)
    j_lo = idiv(s * points, n) + 1
    j_hi = idiv((s + c) * points, n)
    hit = runs.where(j_lo <= j_hi).withColumn("j", F.explode(F.sequence(j_lo, j_hi)))
    rn = idiv(F.col("j") * n + (points - 1), points)
    hit = hit.withColumn("rn", rn)
    cum = F.coalesce(F.col("wv_before"), F.lit(0)) + (F.col("rn") - s) * x
    sampled = hit.select(
        F.col("j").cast("int").alias("j"), F.col("rn"),
        (F.col("j") / F.lit(points)).cast("double").alias("cum_pop_share"),
        safe_ratio(cum, F.col("wv_total")).alias("cum_wealth_share"))
    origin = runs.where(s == 0).select(
        F.lit(0).cast("int").alias("j"), F.lit(0).cast("long").alias("rn"),
        F.lit(0.0).alias("cum_pop_share"),
        F.when(F.col("wv_total") == 0, F.lit(None).cast("double")).otherwise(F.lit(0.0))
        .alias("cum_wealth_share"))
    return sampled.unionByName(origin)
