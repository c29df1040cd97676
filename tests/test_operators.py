"""Operators against brute-force versions on small made-up inputs with ties, NULLs and repeats."""

import random
from collections import Counter

from pyspark.sql import functions as F

from strata.operators.dedup import pick_one, rows_of_latest_load
from strata.operators.ranking import exact_positions, rank_desc_topk
from strata.operators.surrogate import assign_surrogate_keys
from strata.plans.approx import heavy_hitters


def test_surrogate_keys_dense_and_unique(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("g", F.col("id") % 3)
    keyed = assign_surrogate_keys(df, "sk", start=101)
    keys = sorted(r.sk for r in keyed.collect())
    assert keys == list(range(101, 1101))


def test_surrogate_keys_follow_order(spark):
    df = spark.range(0, 500, numPartitions=5).withColumn("load", (F.col("id") * 7919) % 5)
    rows = assign_surrogate_keys(df, "sk", 1, order_by=["load", "id"]).collect()
    by_load = {}
    for r in rows:
        by_load.setdefault(r.load, []).append(r.sk)
    loads = sorted(by_load)
    for a, b in zip(loads, loads[1:]):
        assert max(by_load[a]) < min(by_load[b])


def test_exact_positions_match_brute_force(spark):
    rng = random.Random(7)
    data = [(rng.choice(["a", "b", None]), rng.choice([7, rng.randint(0, 20)])) for _ in range(400)]  # half share a value
    df = spark.createDataFrame(data, "g string, v int").repartition(5)
    got = exact_positions(df, "v", ["g"], partitions=4).select("g", "v", "_below", "_equal", "_group_n").collect()
    assert len(got) == len(data)
    for r in got:
        same = [v for g, v in data if g == r.g]
        assert r._below == sum(1 for v in same if v < r.v)
        assert r._equal == sum(1 for v in same if v == r.v)
        assert r._group_n == len(same)


def test_topk_keeps_ties(spark):
    df = spark.createDataFrame([("x", 10), ("x", 9), ("x", 9), ("x", 1), ("y", 5)], "g string, v int")
    got = sorted((r.g, r.v, r["rank"]) for r in rank_desc_topk(df, "v", 2, ["g"]).collect())
    assert got == [("x", 9, 2), ("x", 9, 2), ("x", 10, 1), ("y", 5, 1)]


def test_pick_one_is_repeatable_across_partitionings(spark):
    rows = [(k % 5, f"v{k % 3}", k) for k in range(60)] + [(None, "n", 1), (None, "m", 2)]
    base = spark.createDataFrame(rows, "k int, s string, n int")
    a = sorted(map(tuple, pick_one(base.repartition(3), ["k"]).collect()), key=str)
    b = sorted(map(tuple, pick_one(base.repartition(7, "n"), ["k"]).collect()), key=str)
    assert a == b and len(a) == 6


def test_rows_of_latest_load(spark):
    df = spark.createDataFrame([("A", 1, 1), ("A", 1, 2), ("A", 2, 3), ("B", 1, 4)], "k string, d int, x int")
    got = sorted((r.k, r.x) for r in rows_of_latest_load(df, ["k"], "d").collect())
    assert got == [("A", 3), ("B", 4)]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    keys = ["hot"] * 3000 + [f"w{i % 40}" for i in range(2000)] + [f"c{rng.randint(0, 5000)}" for _ in range(5000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(6)
    k = 50
    got = {r.key: r["count"] for r in heavy_hitters(df, share=0.01, k=k).collect()}
    exact = Counter(keys)
    n = len(keys)
    for key, f in exact.items():
        if f >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] - n / (k + 1) <= est <= exact[key]
        assert exact[key] >= (0.01 - 1 / (k + 1)) * n
