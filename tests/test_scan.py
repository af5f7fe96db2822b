"""The two-level running aggregates agree with a plain sequential scan."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from voltline.operators.scan import bucketed_running, checkpoint_partitioned, range_buckets


def rows_for(seed: int, n: int = 500):
    # Values made up for the test: one group holds most rows.
    rnd = random.Random(seed)
    return [("hot" if rnd.random() < 0.7 else f"g{rnd.randrange(4)}", i, rnd.randrange(-20, 20)) for i in range(n)]


def sequential(rows, include_current=True):
    acc_sum, acc_max, out = defaultdict(int), {}, {}
    for g, i, v in sorted(rows, key=lambda r: r[1]):
        if not include_current:
            out[i] = (acc_sum[g], acc_max.get(g))
        acc_sum[g] += v
        acc_max[g] = v if g not in acc_max else max(acc_max[g], v)
        if include_current:
            out[i] = (acc_sum[g], acc_max[g])
    return out


def test_offset_buckets_match_sequential_scan(spark):
    rows = rows_for(5)
    df = spark.createDataFrame(rows, "g string, i long, v long").withColumn("b", F.expr("i div 16"))
    for include in (True, False):
        got = bucketed_running(df, by=["g"], buckets=["b"], order=["i"], include_current=include,
                               aggregates={"s": ("sum", F.col("v")), "m": ("max", F.col("v"))})
        assert {r.i: (r.s, r.m) for r in got.collect()} == sequential(rows, include)


def test_range_buckets_split_a_dominant_group(spark):
    rows = rows_for(6)
    df = spark.createDataFrame(rows, "g string, i long, v long")
    bucketed = range_buckets(df, ["g", "i"])
    assert bucketed.filter("g = 'hot'").select("_rb").distinct().count() > 1
    got = bucketed_running(bucketed, by=["g"], buckets=["_rb"], order=["i"],
                           aggregates={"s": ("sum", F.col("v")), "m": ("max", F.col("v"))})
    assert {r.i: (r.s, r.m) for r in got.collect()} == sequential(rows)


def test_checkpoint_keeps_partitioning_and_restores_the_session(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    df = spark.range(1000).withColumn("g", F.col("id") % 5).repartition(4, "g")
    held = checkpoint_partitioned(df)
    assert spark.conf.get("spark.sql.adaptive.enabled") == before
    plan = held.groupBy("g").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert held.count() == 1000
