"""Approximate measures with stated error bounds, each one aggregation pass.

* Quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary) with
  accuracy A has rank error at most n / A; A = 10,000 keeps it within 0.001 n
  with room to spare, and the answer is always a value present in the input.
* Distinct counts: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation, so a 5% bound sits five deviations out.
* Top share: balances are binned on a geometric grid of ratio 1 + eps. Each bin
  holds values within a factor 1 + eps of each other, so treating a bin as
  copies of its mean moves every partial sum by less than a factor 1 + eps. The
  bin table is small (its size depends on the value range, not on the row count).
* Gini: the coefficient adds up the differences of all pairs, and bin totals give
  those between bins exactly. With quantiles as bin edges, and values equal to
  an edge in bins of their own, a bin with a share s of the rows hides at most
  that share of all differences, however narrow the range of the values is.
"""

from __future__ import annotations

import math
from decimal import Decimal
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.concentration import _top_count, nonnegative
from ledgerlens.operators.ranking import SortKey, bucket_expression, weighted_rank

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
GRID_RATIO = 1e-3
# Bins between quantiles: each holds 1/400 of the rows, give or take the rank
# error of the quantiles, so under 0.5% of the Gini is hidden.
GINI_BINS = 400


def approx_quantiles(df: DataFrame, value: str = "balance",
                     probabilities: Sequence[float] = tuple(i / 10 for i in range(1, 10)),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability p with an input value near rank p * n."""
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(value, probs, accuracy).alias("q"))
    pairs = q.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("v"))).alias("z"))
    return pairs.select(F.col("z.p").alias("p"), F.col("z.v").alias(value))


def approx_distinct(df: DataFrame, column: str, by: Sequence[str],
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).cast("long").alias("n"))


def _grid_bins(df: DataFrame, value: str, by: Sequence[str], eps: float) -> DataFrame:
    x = F.col(value).cast("double")
    step = math.log1p(eps)
    b = F.when(x == 0, F.lit(-(2 ** 62))).otherwise(F.floor(F.log(x) / F.lit(step)))
    return (nonnegative(df, value).groupBy(*by, b.cast("long").alias("bin"))
            .agg(F.count(F.lit(1)).alias("c"), F.sum(x).alias("sx")))


def approx_top_share(df: DataFrame, value: str = "balance", by: Sequence[str] = (),
                     eps: float = GRID_RATIO, fraction: Decimal = Decimal("0.10")) -> DataFrame:
    """Approximate top-fraction share of non-negative values per group.

    Bins are ranked per group (a small table), then each bin stands for ``c``
    copies of its mean. NULL exactly when the exact value is NULL (zero total).
    """
    bins = _grid_bins(df, value, by, eps)
    ranked = weighted_rank(bins, [SortKey("bin")], weight="c", by=by)
    s, c, n = F.col("rank_before"), F.col("c"), F.col("group_weight")
    cut = n - _top_count(n, fraction)
    in_top = F.greatest(F.lit(0), s + c - F.greatest(s, cut))
    agg = ranked.groupBy(*by).agg(
        F.first("group_weight").alias("accounts"), F.sum("sx").alias("total"),
        F.sum(F.col("sx") / c * in_top).alias("top")).where(F.col("accounts").isNotNull())
    share = F.when(F.col("total") == 0, None).otherwise(F.col("top") / F.col("total"))
    return agg.select(*by, share.alias("top_10_share"))


def approx_gini(df: DataFrame, value: str = "balance", bins: int = GINI_BINS) -> DataFrame:
    """One row: approximate Gini of the non-negative values (NULL if undefined)."""
    x = nonnegative(df, value).select(F.col(value).alias("x"))
    found = x.agg(F.percentile_approx("x", [i / bins for i in range(bins + 1)], QUANTILE_ACCURACY)).first()[0]
    edges = [F.lit(e) for e in sorted(set(found or ()))]
    # Even numbers hold the values between two edges, odd ones those equal to an edge.
    above = bucket_expression(F.col("x"), edges)
    equal = F.coalesce(F.col("x") == F.get(F.array(*edges), F.col("above") - 1), F.lit(False)) if edges else F.lit(False)
    binned = x.withColumn("above", above).groupBy((2 * F.col("above") - equal.cast("int")).alias("bin")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("x").cast("double").alias("sx"))
    # At most two bins per edge, so one task ranks them. Ranks count from the middle of all
    # rows, which keeps small differences between large values exact.
    upto, rows = F.sum("c").over(Window.orderBy("bin")), F.sum("c").over(Window.partitionBy())
    n, total = F.sum("c"), F.sum("sx")
    return binned.withColumn("off_middle", 2 * upto - F.col("c") - rows).agg(
        F.when(total > 0, F.sum(F.col("sx") * F.col("off_middle")) / (n * total)).alias("gini"))


def heavy_hitters(counts: DataFrame, count_col: str, total: int, share: float) -> DataFrame:
    """Rows whose count is at least ``share`` of ``total``."""
    return counts.where(F.col(count_col) >= F.lit(total * share))
