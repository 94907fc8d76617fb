"""Statistics against brute-force versions computed with NumPy on the same rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from moundlab.operators import stats as ST
from moundlab.plans import reports as R


def _values(seed, n, dup=False):
    rnd = random.Random(seed)
    vals = [round(rnd.gauss(90, 4), 1) for _ in range(n)]
    if dup:
        vals += [vals[0]] * (n // 3)
    return vals


def _brute_box(vals):
    a = np.array(sorted(vals))
    q1, med, q3 = (float(np.quantile(a, p)) for p in (0.25, 0.5, 0.75))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = a[(a >= lo) & (a <= hi)]
    return len(a), q1, med, q3, float(inside.min()), float(inside.max()), int(((a < lo) | (a > hi)).sum())


def test_box_stats_match_brute_force(spark):
    groups = {"FF": _values(1, 500, dup=True), "SL": _values(2, 7), "KN": [50.0, 90.0, 91.0, 92.0, 140.0], "EP": [None, None]}
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r["k"]: r for r in ST.box_stats(df, ["k"], "v").collect()}
    for k, vs in groups.items():
        r = got[k]
        vals = [v for v in vs if v is not None]
        if not vals:
            assert r["n"] == 0 and r["q1"] is None and r["outliers"] is None
            continue
        exp = _brute_box(vals)
        act = (r["n"], r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["outliers"])
        assert act[0] == exp[0] and act[6] == exp[6]
        assert all(math.isclose(a, e, rel_tol=1e-12, abs_tol=1e-12) for a, e in zip(act[1:6], exp[1:6]))


def test_approx_quantiles_within_rank_error(spark):
    groups = {"A": _values(3, 20000), "B": _values(4, 60)}
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    got = {r["k"]: r for r in ST.approx_quantiles(df, ["k"], "v", (0.1, 0.5, 0.9), ("p10", "p50", "p90")).collect()}
    for k, vs in groups.items():
        a = sorted(vs)
        n = len(a)
        assert got[k]["n"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            est = got[k][name]
            lo = sum(1 for x in a if x < est) + 1
            hi = sum(1 for x in a if x <= est)
            if n < 100:
                assert est == a[target - 1]
            else:
                assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_within_bound(spark):
    rnd = random.Random(5)
    rows = [(p, rnd.randrange(0, 3000 if p == 0 else 40)) for p in range(5) for _ in range(20000 if p == 0 else 300)]
    df = spark.createDataFrame(rows, "pitcher long, batter long")
    exact = {r[0]: r[1] for r in df.groupBy("pitcher").agg(F.count_distinct("batter")).collect()}
    for r in ST.approx_distinct(df, "pitcher", "batter", volume="pa", estimate="batters_est").collect():
        e = exact[r["pitcher"]]
        assert abs(r["batters_est"] - e) <= max(0.05 * e, 2)
        assert r["batters_est"] <= r["pa"]


def test_minmax_scale_is_null_when_flat(spark):
    df = spark.createDataFrame([(1, 0.5, 2.0), (2, 0.5, 4.0), (3, None, 3.0)], "id int, a double, b double")
    got = {r["id"]: (r["a_norm"], r["b_norm"]) for r in ST.minmax_scale(df, ["a", "b"]).collect()}
    assert got == {1: (None, 0.0), 2: (None, 100.0), 3: (None, 50.0)}


def test_linear_trend_fills_nulls_for_the_fit_only(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (None, 5.0), (2.0, None)], "x double, y double")
    slope, intercept = ST.linear_trend(df, "x", "y")
    row = df.select(slope.alias("s"), intercept.alias("i")).first()
    xs, ys = np.array([0.0, 1.0, 0.0, 2.0]), np.array([1.0, 3.0, 5.0, 0.0])
    b, a = np.polyfit(xs, ys, 1)
    assert math.isclose(row["s"], b, abs_tol=1e-9) and math.isclose(row["i"], a, abs_tol=1e-9)
    flat = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    s2, i2 = ST.linear_trend(flat, "x", "y")
    r2 = flat.select(s2.alias("s"), i2.alias("i")).first()
    assert r2["s"] is None and r2["i"] is None


def test_seeded_sample_is_repeatable_and_without_replacement(spark):
    df = spark.createDataFrame([(i, f"n{i}") for i in range(300)], "pitcher long, player_name string")
    a = [tuple(r) for r in R.seeded_sample(df, ["pitcher", "player_name"], 50, 3).orderBy("pair").collect()]
    b = [tuple(r) for r in R.seeded_sample(df.repartition(7), ["pitcher", "player_name"], 50, 3).orderBy("pair").collect()]
    assert a == b and len({r[0] for r in a}) == 50 and [r[2] for r in a] == list(range(1, 51))
    c = [tuple(r) for r in R.seeded_sample(df, ["pitcher", "player_name"], 50, 4).orderBy("pair").collect()]
    assert a != c
    assert R.seeded_sample(df.limit(10), ["pitcher"], 50, 0).count() == 10


def test_quadrants(spark):
    df = spark.createDataFrame([(1, 0.9, 0.9), (2, 0.1, 0.9), (3, 0.9, 0.1), (4, 0.1, 0.1), (5, None, 0.5)], "id int, x double, y double")
    out = ST.median_labels(df, "x", "y", "xm", "ym").withColumn("q", ST.quadrant("x", "y", "xm", "ym", ("both", "y", "x", "none")))
    got = {r["id"]: r["q"] for r in out.collect()}
    assert got == {1: "both", 2: "y", 3: "x", 4: "none", 5: None}
