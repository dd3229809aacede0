"""Exact Gini and top share for many segments that are unions of book cells.

A dashboard segment is a union of cells (risk x region x type). Ranking each
segment's merged balances costs the sum over segments of their distinct
balances, which grows with segments times book size. This module instead
works from two small per-cell structures built in one pass over the book:

* D, the cell-pair dispersion: ``D[c, c'] = sum over i in c, j in c' of
  |x_i - x_j|``. For a segment with cell set M, the Gini coefficient without
  small-sample correction is ``(1/2) sum_{c, c' in M} D[c, c'] / (n * total)``
  (the mean-absolute-difference form, equal to the rank formula). D comes
  from a sweep over the book's values cut into value buckets: each bucket's
  task starts from the per-cell counts and sums of all lower buckets and
  accumulates ``K[c, c'] = sum over x_j < x_i of (x_i - x_j)``; then
  ``D = 2K + n_c T_c' - n_c' T_c``.
* Per-cell counts and sums per value bucket. A segment's top set (its
  ``ceil(n * 0.10)`` largest balances) ends inside one bucket, found from the
  bucket totals; only that bucket's values of the segment's cells are then
  ranked exactly.

Work: the sweep touches each (cell, value) once with a C-vector, segments cost
``|M|^2`` from D, and the boundary step ranks about ``segments x bucket size``
rows. D and the bucket totals are broadcast; both are bounded by the cell and
bucket counts, which are checked.
"""

from __future__ import annotations

import math
from decimal import Decimal
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import SortKey, weighted_rank

# Largest cell count for which D (cells^2 doubles) is broadcast: 2048 cells is 32 MiB.
MAX_CELLS = 2048
# Largest cells x buckets table broadcast for the top-set search, and the most buckets:
# books with more cells or values get larger buckets.
MAX_CELL_BUCKETS = 4_000_000
MAX_BUCKETS = 4096
SWEEP_CHUNK = 2048
TOP_FRACTION = Decimal("0.10")
# Values per fine bucket: the top-set search ranks one such bucket per segment.
VALUES_PER_BUCKET = 512
# The sweep runs over coarse groups of buckets: each group's task emits one
# C x C partial sum, so their number is kept small.
VALUES_PER_SWEEP = 200_000
MAX_SWEEPS = 256


def cell_index(metrics: DataFrame, dims: list[str]) -> DataFrame:
    """Dense ids 0..C-1 of the book's cells (NULL values are cells of their own)."""
    keys = metrics.select(*dims).distinct()
    ranked = weighted_rank(keys, [SortKey(d) for d in dims])
    return ranked.select(*dims, F.col("rank_before").cast("int").alias("cell_id"))


def _sweep(cells: int, start_n, start_t):
    """Per sweep group: K contributions, one row per cell with an array of C sums.

    ``start_n`` / ``start_t`` are broadcast C x B tables of each cell's count
    and sum in all lower buckets; a group starts at its lowest bucket.
    """

    def run(values: pd.DataFrame) -> pd.DataFrame:
        if values.empty:
            return pd.DataFrame({"cell_id": pd.Series([], dtype="int32"),
                                 "k": pd.Series([], dtype=object)})
        b = int(values["bucket"].min())
        below_n = start_n.value[:, b].copy()
        below_t = start_t.value[:, b].copy()
        values = values.sort_values("v", kind="mergesort")
        v = values["v"].to_numpy(dtype=float)
        c = values["cell_id"].to_numpy(dtype=np.int64)
        h = values["h"].to_numpy(dtype=float)
        k = np.zeros((cells, cells))
        start = 0
        while start < len(v):
            stop = min(len(v), start + SWEEP_CHUNK)
            # keep runs of equal values inside one chunk
            while stop < len(v) and v[stop] == v[stop - 1]:
                stop += 1
            vs, cs, hs = v[start:stop], c[start:stop], h[start:stop]
            onehot_n = np.zeros((len(vs), cells))
            onehot_n[np.arange(len(vs)), cs] = hs
            inc_n = np.cumsum(onehot_n, axis=0)
            inc_t = np.cumsum(onehot_n * vs[:, None], axis=0)
            # rows strictly below a row's value: everything before its tie group
            first = np.searchsorted(vs, vs, side="left")
            has_prev = (first > 0)[:, None]
            prev = np.maximum(first - 1, 0)
            ln = below_n + np.where(has_prev, inc_n[prev], 0.0)
            lt = below_t + np.where(has_prev, inc_t[prev], 0.0)
            np.add.at(k, cs, hs[:, None] * (vs[:, None] * ln - lt))
            below_n += inc_n[-1]
            below_t += inc_t[-1]
            start = stop
        rows = np.nonzero(k.any(axis=1))[0]
        return pd.DataFrame({"cell_id": rows.astype("int32"),
                             "k": [k[r].tolist() for r in rows]})

    return run


def value_bounds(values: DataFrame, buckets: int) -> list[float]:
    """Distinct bounds that cut the values ``v`` into about equal buckets, at most so many."""
    if buckets <= 1:
        return []
    cuts = values.approxQuantile("v", [b / buckets for b in range(1, buckets)], 0.25 / buckets)
    return sorted(set(cuts))


def cell_structures(metrics: DataFrame, dims: list[str],
                    rows_per_bucket: int = VALUES_PER_BUCKET,
                    values_per_sweep: int = VALUES_PER_SWEEP) -> dict | None:
    """Cell ids, value buckets, D and per-bucket totals; None beyond MAX_CELLS cells."""
    ids = cell_index(metrics, dims).persist(StorageLevel.MEMORY_AND_DISK)
    cells = ids.count()
    if cells > MAX_CELLS:
        return None
    nonneg = metrics.where(F.col("balance").isNotNull() & (F.col("balance") >= 0))
    cond = None
    for d in dims:
        term = nonneg[d].eqNullSafe(ids[d])
        cond = term if cond is None else cond & term
    values = (nonneg.join(ids, cond).groupBy("cell_id", nonneg["balance"])
              .agg(F.count(F.lit(1)).cast("double").alias("h"))
              .withColumn("v", F.col("balance").cast("double"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    rows = values.count()
    bounds = value_bounds(values, min(MAX_BUCKETS, MAX_CELL_BUCKETS // max(1, cells),
                                      math.ceil(rows / rows_per_bucket)))
    buckets = len(bounds) + 1
    bucketed = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="v", outputCol="bucket") \
        .transform(values).withColumn("bucket", F.col("bucket").cast("int")) if bounds \
        else values.withColumn("bucket", F.lit(0))
    totals = (bucketed.groupBy("bucket", "cell_id")
              .agg(F.sum("h").alias("n"), F.sum(F.col("h") * F.col("v")).alias("t")).toArrow())
    cb_n = np.zeros((cells, buckets))
    cb_t = np.zeros((cells, buckets))
    place = (totals["cell_id"].to_numpy(), totals["bucket"].to_numpy())
    cb_n[place] = totals["n"].to_numpy()
    cb_t[place] = totals["t"].to_numpy()
    sc = metrics.sparkSession.sparkContext
    start_n = sc.broadcast(np.cumsum(cb_n, axis=1) - cb_n)
    start_t = sc.broadcast(np.cumsum(cb_t, axis=1) - cb_t)
    sweeps = max(1, min(MAX_SWEEPS, math.ceil(rows / values_per_sweep), buckets))
    group = F.floor(F.col("bucket") * sweeps / buckets).cast("int")
    k_parts = (bucketed.select("bucket", "cell_id", "v", "h").withColumn("sweep", group)
               .groupBy("sweep")
               .applyInPandas(_sweep(cells, start_n, start_t), "cell_id int, k array<double>"))
    k_rows = (k_parts.groupBy("cell_id").agg(F.collect_list("k").alias("parts"))
              .select("cell_id", F.aggregate(
                  "parts", F.array_repeat(F.lit(0.0), cells),
                  lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)).alias("k"))
              .collect())
    k = np.zeros((cells, cells))
    for r in k_rows:
        k[r["cell_id"]] = np.asarray(r["k"])
    n_c = cb_n.sum(axis=1)
    t_c = cb_t.sum(axis=1)
    d = 2 * k + np.outer(n_c, t_c) - np.outer(t_c, n_c)
    return {"ids": ids, "cells": cells, "buckets": buckets, "bucketed": bucketed,
            "d": d, "cb_n": cb_n, "cb_t": cb_t}


def _top_count(n: int, fraction: Decimal) -> int:
    return int(math.ceil(Decimal(n) * fraction))


def selection_concentration(pairs: DataFrame, structures: dict,
                            fraction: Decimal = TOP_FRACTION) -> DataFrame:
    """(sel_id, top_10_share, gini) for selections given as (sel_id, cell_id) pairs.

    Selections without a non-negative balance get no row.
    """
    sc = pairs.sparkSession.sparkContext
    d = sc.broadcast(structures["d"])
    cb_n = sc.broadcast(structures["cb_n"])
    cb_t = sc.broadcast(structures["cb_t"])

    def per_selection(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dm, bn, bt = d.value, cb_n.value, cb_t.value
        cells = dm.shape[0]
        for batch in batches:
            if batch.empty:
                continue
            # indicator rows of the batch's selections over the cells
            u = np.zeros((len(batch), cells))
            for row, cell_list in enumerate(batch["cells"]):
                u[row, np.asarray(cell_list, dtype=np.int64)] = 1.0
            counts = u @ bn
            sums = u @ bt
            pair_sum = ((u @ dm) * u).sum(axis=1)
            n = np.rint(counts.sum(axis=1)).astype(np.int64)
            total = sums.sum(axis=1)
            out = []
            for row, sel_id in enumerate(batch["sel_id"]):
                if n[row] == 0:
                    continue
                gini = None if total[row] == 0 else pair_sum[row] / 2 / (n[row] * total[row])
                m = _top_count(int(n[row]), fraction)
                from_top = np.cumsum(counts[row, ::-1])
                pos = int(np.searchsorted(from_top, m - 0.5))
                bstar = counts.shape[1] - 1 - pos
                above_n = int(round(from_top[pos - 1])) if pos > 0 else 0
                above_t = float(sums[row, bstar + 1:].sum())
                out.append((sel_id, int(n[row]), float(total[row]), bstar, m - above_n, above_t,
                            gini))
            yield pd.DataFrame(out, columns=["sel_id", "n", "total", "bstar", "k_left",
                                             "above_t", "gini"])

    grouped = pairs.groupBy("sel_id").agg(F.collect_list("cell_id").alias("cells"))
    schema = ("sel_id long, n long, total double, bstar int, k_left long, above_t double, "
              "gini double")
    heads = grouped.mapInPandas(per_selection, schema).persist(StorageLevel.MEMORY_AND_DISK)
    heads.count()
    # The boundary bucket: rank the selection's values there, largest first.
    vals = structures["bucketed"].alias("vals")
    wanted = pairs.join(heads.select("sel_id", "bstar"), "sel_id").alias("w")
    edge = (wanted.join(vals, (F.col("w.cell_id") == F.col("vals.cell_id"))
                        & (F.col("w.bstar") == F.col("vals.bucket")))
            .groupBy(F.col("w.sel_id").alias("sel_id"), F.col("vals.balance").alias("balance"))
            .agg(F.sum(F.col("vals.h")).cast("long").alias("c")))
    # One bucket of one selection is bounded by the bucket size (plus ties of
    # at most one row per cell), so a plain per-selection window is safe here.
    largest_first = (Window.partitionBy("sel_id").orderBy(F.desc("balance"))
                     .rowsBetween(Window.unboundedPreceding, -1))
    ranked = edge.withColumn("rank_before", F.coalesce(F.sum("c").over(largest_first), F.lit(0)))
    taken = ranked.join(heads.select("sel_id", "k_left"), "sel_id").withColumn(
        "_take", F.least(F.col("c"), F.greatest(F.lit(0), F.col("k_left") - F.col("rank_before"))))
    inside = taken.groupBy("sel_id").agg(
        F.sum(F.col("_take") * F.col("balance").cast("double")).alias("inside_t"))
    return (heads.join(inside, "sel_id", "left")
            .select("sel_id",
                    F.when(F.col("total") == 0, F.lit(None).cast("double"))
                    .otherwise((F.col("above_t") + F.coalesce(F.col("inside_t"), F.lit(0.0)))
                               / F.col("total")).alias("top_10_share"),
                    "gini"))
