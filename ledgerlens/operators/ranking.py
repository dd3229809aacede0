"""Exact ordering statistics without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` runs in one task. The helpers
here give the same exact positions and running totals on a cluster:

1. Sample the composite sort key (a bounded, seeded sample) and fix bucket
   boundaries as literals. Boundaries only balance the load; the result never
   depends on them. Because the key includes the tie-break columns, a value
   shared by many rows still spreads over many buckets.
2. Total the weight and the measures per bucket (a tiny table), and prefix-sum
   it into per-bucket offsets.
3. Join the offsets back (adaptive execution broadcasts the small table) and
   finish with a running window partitioned by bucket.

Callers usually rank a histogram (one row per distinct key with a count as the
weight), so copies of a hot value collapse map-side before any shuffle, and a
row's position range is ``(before, before + weight]``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Target rows of the ranked table per bucket, and the bucket-count ceiling
# (the bucket expression is a binary search, so its cost grows with log2).
ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 4096
# Sampled keys per bucket when choosing boundaries, and the fixed sample seed.
OVERSAMPLE = 24
SAMPLE_SEED = 7211
# Rows per generated chunk when a run of equal keys is expanded back to rows.
EXPAND_CHUNK = 100_000


@dataclass(frozen=True)
class SortKey:
    """One ascending sort column and where its NULLs go."""

    column: str
    nulls_last: bool = True


def _null_filler(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast(T.LongType())
    if isinstance(dtype, T.BinaryType):
        return F.lit(bytearray())
    if isinstance(dtype, T.ArrayType):
        return F.array().cast(dtype)
    return F.lit(0).cast(dtype)


def _comparable(col: Column, dtype: T.DataType) -> Column:
    # Dates and timestamps rank by their integer encodings, which round-trip
    # through the driver exactly.
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast(T.LongType())
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast(T.TimestampType()))
    return col


def key_struct(df: DataFrame, keys: Sequence[SortKey]) -> Column:
    """A struct that sorts like the keys, with NULL placement made explicit.

    Each key contributes a flag (False sorts first) and its value with NULL
    replaced by a filler, so struct comparison never meets a NULL field.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, k in enumerate(keys):
        dtype = types[k.column]
        c = _comparable(F.col(k.column), dtype)
        flag = c.isNull() if k.nulls_last else c.isNotNull()
        filler = _null_filler(dtype)
        fields.append(flag.alias(f"f{i}"))
        fields.append(F.coalesce(c, filler).alias(f"v{i}"))
    return F.struct(*fields)


def _literal_struct(values: Sequence, types: Sequence[T.DataType]) -> Column:
    parts = []
    for i, (v, t) in enumerate(zip(values, types)):
        name = f"f{i // 2}" if i % 2 == 0 else f"v{i // 2}"
        parts.append(F.lit(v).cast(t).alias(name))
    return F.struct(*parts)


def bucket_expression(key: Column, bounds: Sequence[Column]) -> Column:
    """Number of boundaries not above ``key``: a binary search of depth log2."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key < bounds[mid - 1], build(lo, mid - 1)).otherwise(build(mid, hi))

    return build(0, len(bounds))


def choose_buckets(df: DataFrame, key_col: str, rows: int,
                   rows_per_bucket: int = ROWS_PER_BUCKET,
                   max_buckets: int = MAX_BUCKETS) -> list[Column]:
    """Literal bucket boundaries for the struct column ``key_col``.

    The sample holds about ``OVERSAMPLE`` keys per bucket, so what reaches the
    driver is bounded by ``OVERSAMPLE * max_buckets`` keys whatever the input size.
    """
    buckets = max(1, min(max_buckets, math.ceil(rows / max(1, rows_per_bucket))))
    if buckets <= 1:
        return []
    fraction = min(1.0, OVERSAMPLE * buckets / rows)
    cap = OVERSAMPLE * buckets * 2
    sample = (df.select(key_col).sample(False, fraction, SAMPLE_SEED)
              .orderBy(key_col).limit(cap).collect())
    if not sample:
        return []
    key_type = df.schema[key_col].dataType
    field_types = [f.dataType for f in key_type.fields]
    step = len(sample) / buckets
    chosen = []
    previous = None
    for b in range(1, buckets):
        row = tuple(sample[min(len(sample) - 1, int(b * step))][0])
        if row != previous:
            chosen.append(row)
            previous = row
    return [_literal_struct(v, field_types) for v in chosen]


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def weighted_rank(df: DataFrame, keys: Sequence[SortKey], weight: str | None = None,
                  measures: Sequence[str] = (), by: Sequence[str] = (),
                  rows_per_bucket: int = ROWS_PER_BUCKET,
                  max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """Exact prefix totals in key order, within each ``by`` group.

    Adds ``rank_before`` (total weight of rows strictly before the row; weight
    1 per row when ``weight`` is None), ``group_weight`` (the group's total
    weight), and for each measure ``m``: ``m_before`` and ``m_total``. Rows
    with equal keys get an arbitrary but consistent order between them.
    """
    by = list(by)
    w = F.col(weight) if weight else F.lit(1).cast(T.LongType())
    keyed = df.withColumn("_rk", key_struct(df, [SortKey(c) for c in by] + list(keys)))
    # The input is read three times (row count, key sample, ranking); keep it
    # after the first pass. Lost blocks are recomputed from lineage.
    keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    bounds = choose_buckets(keyed, "_rk", keyed.count(), rows_per_bucket, max_buckets)
    if not bounds:
        # One bucket's rows are cheap to compute again; don't hold storage for them.
        keyed.unpersist()
    bucketed = keyed.withColumn("_bucket", bucket_expression(F.col("_rk"), bounds)
                                if bounds else F.lit(0))
    # The struct key has served its purpose; keep it out of the shuffles.
    bucketed = bucketed.withColumn("_w", w.cast(T.LongType())).drop("_rk")

    stats = bucketed.groupBy(*by, "_bucket").agg(
        F.sum("_w").alias("_bw"), *[F.sum(m).alias(f"_bm_{m}") for m in measures])
    in_group = Window.partitionBy(*by)
    ordered = in_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *by, "_bucket",
        F.coalesce(F.sum("_bw").over(ordered), F.lit(0)).alias("_ow"),
        F.sum("_bw").over(in_group).alias("group_weight"),
        *[F.sum(f"_bm_{m}").over(ordered).alias(f"_om_{m}") for m in measures],
        *[F.sum(f"_bm_{m}").over(in_group).alias(f"{m}_total") for m in measures],
    )
    join_cols = by + ["_bucket"]
    joined = bucketed.join(offsets, _null_safe_on(bucketed, offsets, join_cols), "inner")
    joined = joined.select(bucketed["*"], *[offsets[c] for c in offsets.columns
                                            if c not in join_cols])

    # Inside a window partition the by-columns are constant, so ordering by the
    # key columns themselves (primitive, prefix-sortable) equals ordering by
    # the struct key.
    order = [F.col(k.column).asc_nulls_last() if k.nulls_last else F.col(k.column).asc_nulls_first()
             for k in keys]
    running = (Window.partitionBy(*by, "_bucket").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    out = joined.withColumn(
        "rank_before", F.col("_ow") + F.coalesce(F.sum("_w").over(running), F.lit(0)))
    for m in measures:
        inside = F.sum(m).over(running)
        # NULL-skipping like SQL SUM: a missing part counts as nothing.
        out = out.withColumn(f"{m}_before", _add_nullable(F.col(f"_om_{m}"), inside))
    drop = ["_bucket", "_w", "_ow"] + [f"_om_{m}" for m in measures]
    return out.drop(*drop)


def _add_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def expand_runs(df: DataFrame, start: str, count: str, position: str = "pos",
                chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per position ``start + 1 .. start + count`` of each input row.

    Long runs are cut into chunks that are spread over tasks before they are
    expanded, so a run holding most of the rows still expands in parallel.
    """
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                       idiv(F.col(count) - 1, chunk))))
    chunks = chunks.repartition(F.col("_chunk"), F.col(start))
    first = F.col(start) + 1 + F.col("_chunk") * chunk
    last = F.least(F.col(start) + F.col(count), F.col(start) + (F.col("_chunk") + 1) * chunk)
    return (chunks.withColumn(position, F.explode(F.sequence(first, last)))
            .drop("_chunk"))


def idiv(a: Column, b) -> Column:
    """Exact integer division of non-negative longs."""
    b = b if isinstance(b, Column) else F.lit(b)
    return ((a - a % b) / b).cast("long")


def tile_of(pos: Column, n: Column, k: int) -> Column:
    """NTILE(k) bucket (1-based) of 1-based position ``pos`` among ``n`` rows.

    The first ``n mod k`` tiles hold one row more than the rest; fewer rows
    than tiles give one tile per row.
    """
    q = idiv(n, k)
    r = (n % k).cast("long")
    cut = r * (q + 1)
    return (F.when(pos <= cut, idiv(pos - 1, q + 1) + 1)
            .otherwise(r + idiv(pos - cut - 1, F.greatest(q, F.lit(1))) + 1)
            .cast("long"))


def tile_start(t: Column, n: Column, k: int) -> Column:
    """First 1-based position of tile ``t``."""
    q = idiv(n, k)
    r = (n % k).cast("long")
    cut = r * (q + 1)
    return F.when(t <= r, (t - 1) * (q + 1) + 1).otherwise(cut + (t - r - 1) * q + 1)


def tile_end(t: Column, n: Column, k: int) -> Column:
    """Last 1-based position of tile ``t``."""
    q = idiv(n, k)
    r = (n % k).cast("long")
    cut = r * (q + 1)
    return F.when(t <= r, t * (q + 1)).otherwise(cut + (t - r) * q)


def split_over_tiles(runs: DataFrame, first: str, last: str, n: str, k: int,
                     tile: str = "tile") -> DataFrame:
    """Cut each run of positions ``[first, last]`` along NTILE(k) boundaries.

    Adds ``tile`` and ``overlap`` (positions of the run inside that tile). A
    run meets at most k tiles, so this multiplies rows by at most k.
    """
    t0 = tile_of(F.col(first), F.col(n), k)
    t1 = tile_of(F.col(last), F.col(n), k)
    out = runs.withColumn(tile, F.explode(F.sequence(t0, t1)))
    lo = F.greatest(F.col(first), tile_start(F.col(tile), F.col(n), k))
    hi = F.least(F.col(last), tile_end(F.col(tile), F.col(n), k))
    return out.withColumn("overlap", (hi - lo + 1).cast("long"))
