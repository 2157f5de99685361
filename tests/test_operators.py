"""Operators against brute-force versions on small inputs built here."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.stats import t_two_sided_p
from tessera.operators.quantiles import exact_median, order_statistics
from tessera.operators.stats import paired_ttest, pearson, two_sample_ttest
from tessera.operators.timeseries import last_known, previous_row, running_sum, year_segment


def test_t_tail_probability_known_values():
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert t_two_sided_p(1.0, 1) == pytest.approx(0.5)
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347, rel=1e-7)
    assert t_two_sided_p(-2.0, 10) == pytest.approx(0.0733880347, rel=1e-7)
    assert t_two_sided_p(3.5, 200) == pytest.approx(0.000573, rel=2e-3)
    assert t_two_sided_p(None, 3) is None


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_order_statistics_equal_sorting(spark, coalesced):
    rng = random.Random(3)
    rows = [(g, float(rng.choice([rng.randint(0, 50), rng.random() * 1e6])))
            for g in ("a", "b", "c") for _ in range(rng.randint(1, 300))]
    rows += [("d", 5.0)] * 700 + [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    wanted = {}
    for g in "abcd":
        vals = sorted(v for gg, v in rows if gg == g and v is not None and not math.isnan(v))
        wanted[g] = vals
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    try:
        counts, stats = order_statistics(df, "v", "g", lambda n: sorted({1, (n + 1) // 2, n}))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for g, vals in wanted.items():
        n = len(vals)
        assert counts[g] == n
        for k in sorted({1, (n + 1) // 2, n}):
            assert stats[g][k] == vals[k - 1]


def test_exact_median_even_and_odd(spark):
    odd = spark.createDataFrame([(float(x),) for x in [5, 1, 3]], "v double")
    even = spark.createDataFrame([(float(x),) for x in [4, 1, 3, 10]], "v double")
    none = spark.createDataFrame([(None,)], "v double")
    assert exact_median(odd, "v") == 3.0
    assert exact_median(even, "v") == 3.5
    assert exact_median(none, "v") is None


def _daily(spark, n_days=200, seed=5):
    rng = random.Random(seed)
    start = dt.date(2023, 12, 20)
    rows = []
    for company in (1, 2, 3):
        for i in range(n_days):
            if rng.random() < 0.3:
                continue  # irregular days, including month ends
            v = None if rng.random() < 0.4 else rng.random()
            rows.append((company, start + dt.timedelta(days=i), v))
    return spark.createDataFrame(rows, "company_id long, date date, v double")


def test_previous_row_matches_a_plain_window(spark):
    df = _daily(spark)
    got = previous_row(df, ["company_id"], "date", ["v"])
    w = Window.partitionBy("company_id").orderBy("date")
    want = df.select("company_id", "date", "v", F.lag("date").over(w).alias("prev_date"),
                     F.lag("v").over(w).alias("prev_v"))
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_last_known_matches_a_plain_window(spark):
    df = _daily(spark)
    got = last_known(df, ["company_id"], "date", "v", "filled")
    w = Window.partitionBy("company_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("filled", F.last("v", ignorenulls=True).over(w))
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_running_sum_matches_a_plain_window(spark):
    df = _daily(spark).withColumn("x", F.coalesce(F.col("v"), F.lit(0.0)))
    got = running_sum(df, ["company_id"], ["date"], {"cum": F.col("x")}, segment=year_segment("date"))
    w = Window.partitionBy("company_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.company_id, r.date): r.cum for r in df.withColumn("cum", F.sum("x").over(w)).collect()}
    for r in got.collect():
        assert r.cum == pytest.approx(want[(r.company_id, r.date)])


def test_pearson_against_numpy_and_constant_side(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=50)
    y = 0.5 * x + rng.normal(size=50)
    rows = [("g", float(a), float(b)) for a, b in zip(x, y)] + [("c", float(a), 1.0) for a in x[:10]]
    out = {r.k: r for r in pearson(spark.createDataFrame(rows, "k string, x double, y double"),
                                   "x", "y", ["k"]).collect()}
    r = np.corrcoef(x, y)[0, 1]
    assert out["g"].r == pytest.approx(r)
    assert out["g"].t == pytest.approx(r * math.sqrt(48 / (1 - r * r)))
    assert out["g"].p == pytest.approx(t_two_sided_p(out["g"].t, 48))
    assert out["c"].r is None and out["c"].p is None


def test_pooled_and_paired_t_tests_against_formulas(spark):
    a = [1.0, 2.0, 4.0, 7.0]
    b = [2.0, 3.0, 3.5]
    rows = [("A", v) for v in a] + [("B", v) for v in b] + [("C", 9.0)]
    got = two_sample_ttest(spark.createDataFrame(rows, "s string, v double"), "v", "s", "A", "B").first()
    na, nb = len(a), len(b)
    sp2 = ((na - 1) * np.var(a, ddof=1) + (nb - 1) * np.var(b, ddof=1)) / (na + nb - 2)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(sp2 * (1 / na + 1 / nb))
    assert (got.na, got.nb, got.df) == (4, 3, 5)
    assert got.t == pytest.approx(t)
    d = [0.5, -0.25, 1.0, 0.75]
    pair = paired_ttest(spark.createDataFrame([("x", v) for v in d], "k string, d double"), "d", ["k"]).first()
    assert pair.t == pytest.approx(np.mean(d) / (np.std(d, ddof=1) / math.sqrt(4)))
    assert pair.df == 3


def test_asof_join_matches_brute_force_across_buckets(spark):
    from tessera.operators.joins import asof_join
    rng = random.Random(11)
    start = dt.date(2024, 1, 1)
    right = [(k, start + dt.timedelta(days=rng.randint(0, 200)), float(i), None if i % 5 == 0 else i)
             for k in (1, 2) for i in range(12)]
    left = [(k, start + dt.timedelta(days=d)) for k in (1, 2, 3) for d in range(-10, 230, 3)]
    r = spark.createDataFrame(right, "k long, t date, x double, y long")
    lf = spark.createDataFrame(left, "k long, d date")
    got = {(row.k, row.d): (row.x, row.y) for row in
           asof_join(lf, r, ["k"], "d", "t", ["x", "y"], bucket="month").collect()}
    for k, d in left:
        cands = sorted((t, x, y) for kk, t, x, y in right if kk == k and t <= d)
        want = (cands[-1][1], cands[-1][2]) if cands else (None, None)
        assert got[(k, d)] == want
