"""Statistical tests reduced to moments by Spark, then finished on one row per test.

Every test here is an aggregation (counts, sums, sample variances or
covariances) that Spark computes with partial aggregation; only the final
t statistic and its p-value are evaluated on the reduced rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.stats import t_test_p

div = F.try_divide


def pearson(df: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """Correlation of complete (x, y) pairs per group with a two-sided t test.

    Columns: by..., n, r, t, df, p.  ``corr`` is avoided because it fails on a
    constant column; sample variances and covariance are computed per group
    with Spark's numerically stable aggregates.
    """
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    m = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"),
        F.covar_samp(x, y).alias("_cxy"))
    r = F.when(F.col("n") >= 3, F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
                                       F.least(F.lit(1.0), F.greatest(F.lit(-1.0), div(
                                           F.col("_cxy"), F.sqrt(F.col("_vx") * F.col("_vy")))))))
    m = m.withColumn("r", r).withColumn("df", (F.col("n") - 2).cast("long"))
    t = F.when(F.col("r").isNotNull() & (F.abs(F.col("r")) < 1),
               F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    m = m.withColumn("t", t)
    return m.select(*by, "n", "r", "t", "df", t_test_p(F.col("t"), F.col("df")).alias("p"))


def pooled_t(na: Column, nb: Column, ma: Column, mb: Column, va: Column, vb: Column
             ) -> tuple[Column, Column]:
    """(t, df) of the pooled-variance two-sample t test from group moments."""
    dof = na + nb - 2
    sp2 = div((na - 1) * va + (nb - 1) * vb, dof.cast("double"))
    ok = (na >= 2) & (nb >= 2) & (sp2 > 0)
    t = F.when(ok, (ma - mb) / F.sqrt(sp2 * (1.0 / na + 1.0 / nb)))
    return t, dof.cast("long")


def two_sample_ttest(df: DataFrame, value: str, group: str, a: str, b: str,
                     by: list[str] | None = None) -> DataFrame:
    """Pooled-variance t test of ``value`` between ``group == a`` and ``group == b``.

    Columns: by..., na, nb, mean_a, mean_b, t, df, p; one row per ``by`` group
    (one row overall without ``by``).
    """
    by = by or []
    v, g = F.col(value), F.col(group)
    pick = lambda side: F.when(g == side, v)
    m = df.filter(v.isNotNull() & g.isin(a, b)).groupBy(*by).agg(
        F.count(pick(a)).alias("na"), F.count(pick(b)).alias("nb"),
        F.avg(pick(a)).alias("mean_a"), F.avg(pick(b)).alias("mean_b"),
        F.var_samp(pick(a)).alias("va"), F.var_samp(pick(b)).alias("vb"))
    t, dof = pooled_t(F.col("na"), F.col("nb"), F.col("mean_a"), F.col("mean_b"),
                      F.col("va"), F.col("vb"))
    return m.withColumn("t", t).withColumn("df", dof).withColumn("p", t_test_p(F.col("t"), F.col("df"))) \
        .select(*by, "na", "nb", "mean_a", "mean_b", "t", "df", "p")


def paired_ttest(diffs: DataFrame, diff: str, by: list[str]) -> DataFrame:
    """One-sample t test of paired differences per group: by..., n, mean_diff, t, df, p."""
    d = F.col(diff)
    m = diffs.filter(d.isNotNull()).groupBy(*by).agg(
        F.count(d).alias("n"), F.avg(d).alias("mean_diff"), F.stddev_samp(d).alias("_sd"))
    t = F.when((F.col("n") >= 2) & (F.col("_sd") > 0),
               F.col("mean_diff") / (F.col("_sd") / F.sqrt(F.col("n"))))
    m = m.withColumn("t", t).withColumn("df", (F.col("n") - 1).cast("long"))
    return m.select(*by, "n", "mean_diff", "t", "df", t_test_p(F.col("t"), F.col("df")).alias("p"))
