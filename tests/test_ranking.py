import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import (
    SortKey, expand_runs, split_over_tiles, tile_of, weighted_rank)


def _brute_positions(rows, key):
    """For each row index: (#rows strictly before, #rows tied) within its group."""
    out = {}
    for i, r in enumerate(rows):
        same = [s for s in rows if s[0] == r[0]]
        before = sum(1 for s in same if key(s) < key(r))
        ties = sum(1 for s in same if key(s) == key(r))
        out[i] = (before, ties, len(same))
    return out


@pytest.mark.parametrize("rows_per_bucket", [10_000_000, 97])
def test_weighted_rank_matches_brute_force(spark, rows_per_bucket):
    rng = random.Random(5)
    # One value holds about a third of the rows; NULL values and a NULL group are mixed in.
    rows = []
    for i in range(3000):
        g = rng.choice(["a", "b", None])
        v = 0 if rng.random() < 0.33 else rng.choice([None, *range(60)])
        rows.append((g, v, rng.randint(1, 40), i))
    df = spark.createDataFrame(rows, "g string, v long, k long, id long")
    ranked = weighted_rank(df, [SortKey("v"), SortKey("k")], measures=["v"], by=["g"],
                           rows_per_bucket=rows_per_bucket)
    got = {r["id"]: r for r in ranked.collect()}

    def key(r):
        return (r[1] is None, r[1] or 0, r[2])

    expect = _brute_positions(rows, key)
    for i, r in enumerate(rows):
        before, ties, n = expect[i]
        row = got[r[3]]
        assert before <= row["rank_before"] <= before + ties - 1
        assert row["group_weight"] == n
    # positions within a group are a permutation of 0..n-1
    for g in ("a", "b", None):
        ranks = sorted(v["rank_before"] for v in got.values() if v["g"] == g)
        assert ranks == list(range(len(ranks)))


def test_weighted_rank_with_weights_and_sums(spark):
    df = spark.createDataFrame([(1, 3), (2, 1), (5, 2), (None, 4)], "v long, c long")
    out = {r["v"]: r for r in weighted_rank(df, [SortKey("v", nulls_last=False)],
                                            weight="c", measures=["v"], rows_per_bucket=1)
           .collect()}
    assert out[None]["rank_before"] == 0
    assert out[1]["rank_before"] == 4 and out[2]["rank_before"] == 7
    assert out[5]["rank_before"] == 8 and out[5]["group_weight"] == 10
    assert out[5]["v_before"] == 3 and out[5]["v_total"] == 8


def test_tile_of_matches_ntile(spark):
    rows = []
    for n in range(1, 61):
        for pos in range(1, n + 1):
            rows.append((n, pos))
    df = spark.createDataFrame(rows, "n long, pos long")
    for k in (4, 10):
        w = Window.partitionBy("n").orderBy("pos")
        got = df.select("n", "pos", tile_of(F.col("pos"), F.col("n"), k).alias("t"),
                        F.ntile(k).over(w).alias("ref"))
        assert got.where(F.col("t") != F.col("ref")).count() == 0


def test_split_over_tiles_counts(spark):
    # One run of 25 positions over n = 25 and k = 4 tiles: sizes 7, 6, 6, 6.
    df = spark.createDataFrame([(1, 25, 25)], "first long, last long, n long")
    got = sorted((r["tile"], r["overlap"]) for r in split_over_tiles(df, "first", "last", "n", 4)
                 .collect())
    assert got == [(1, 7), (2, 6), (3, 6), (4, 6)]


def test_expand_runs_spreads_chunks(spark):
    df = spark.createDataFrame([(0, 7), (7, 1), (8, 0)], "start long, c long")
    got = sorted(r["pos"] for r in expand_runs(df.where("c > 0"), "start", "c", chunk=3)
                 .collect())
    assert got == list(range(1, 9))


def test_row_level_window_is_partitioned_by_bucket(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    ranked = weighted_rank(df, [SortKey("v"), SortKey("id")], rows_per_bucket=100)
    ranked.collect()
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    # The running window over rows is split by bucket; only the per-bucket
    # totals (at most one row per bucket) meet in one partition.
    assert "windowspecdefinition(_bucket" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
