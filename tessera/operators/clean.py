"""Row cleaning: keep-last deduplication, numeric coercion, masking, imputation, tiers, bins.

Each operator is ``DataFrame -> DataFrame`` with column names as arguments, so
it applies to any table.  Where a step is one Spark call (``na.fill``,
``na.drop``, ``isin``, ``between``) call it directly instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import parse_decimal
from tessera.operators.quantiles import exact_median
from tessera.session import checkpoint_root


def dedup_keep_last(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order`` (an explicit order, never file order).

    A grouped ``max_by`` over a struct keeps the whole row and aggregates
    partially before the shuffle, so a key with many repeats costs no more
    than one row per partition.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), ordering).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Text columns to doubles; junk (``-``, ``n.a.``, empty) and NaN become NULL."""
    return df.withColumns({c: F.nanvl(parse_decimal(c), F.lit(None).cast("double")) for c in cols})


def nullify_values(df: DataFrame, col: str, sentinels: list[str], ignore_case: bool = True) -> DataFrame:
    """Turn sentinel texts (``n/a``, ``-``...) into NULL."""
    c = F.col(col)
    probe = F.lower(F.trim(c)) if ignore_case else c
    values = [s.lower() for s in sentinels] if ignore_case else sentinels
    return df.withColumn(col, F.when(~probe.isin(*values) | probe.isNull(), c))


def mask_where(df: DataFrame, cols: list[str], keep: Column) -> DataFrame:
    """Keep every row, but blank ``cols`` where ``keep`` is false (NULL ``keep`` keeps)."""
    ok = F.coalesce(keep, F.lit(True))
    return df.withColumns({c: F.when(ok, F.col(c)) for c in cols})


def impute(df: DataFrame, col: str, by: list[str], truncate: bool = True,
           flag: str | None = None) -> DataFrame:
    """Fill NULL ``col`` with its group mean (truncated toward zero), else the exact overall median."""
    median = exact_median(df, col)
    means = df.groupBy(*by).agg(F.avg(col).alias("_mean"))
    mean = F.col("_mean")
    if truncate:
        mean = F.when(mean >= 0, F.floor(mean)).otherwise(F.ceil(mean)).cast("double")
    fill = F.coalesce(mean, F.lit(median).cast("double"))
    out = df.join(means, by, "left")
    cols = {col: F.coalesce(F.col(col), fill)}
    if flag:
        cols[flag] = F.col(col).isNull() & fill.isNotNull()
    return out.withColumns(cols).drop("_mean")


def case_tiers(df: DataFrame, col: str, rules: list[tuple[str, float]], default: str,
               out: str, rank_out: str | None = None) -> DataFrame:
    """Label by thresholds, highest first: ``rules = [(label, minimum), ...]``.

    With ``rank_out``, an ordinal rank is added (the default tier is 1, each
    higher tier one more), so tiers sort and compare in their declared order.
    """
    label, rank = F.lit(default), F.lit(1)
    for i, (name, low) in enumerate(reversed(rules)):
        label = F.when(F.col(col) >= low, F.lit(name)).otherwise(label)
        rank = F.when(F.col(col) >= low, F.lit(i + 2)).otherwise(rank)
    cols = {out: F.when(F.col(col).isNotNull(), label)}
    if rank_out:
        cols[rank_out] = F.when(F.col(col).isNotNull(), rank).cast("int")
    return df.withColumns(cols)


def ordinal_rank(col: str | Column, levels: list[str]) -> Column:
    """Position of a value in a declared order (1-based; NULL when not a level)."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), c)
    return F.when(pos > 0, pos.cast("int"))


def cut_bins(values: DataFrame, col: str, n: int) -> DataFrame:
    """``n`` equal-width, right-closed bins over the observed range, empty bins kept.

    Columns: bin (1..n), lower, upper, n_values.  The minimum falls in bin 1;
    when every value is equal they all fall in bin 1.  The values are
    checkpointed once (to the shared checkpoint folder), so the range and the
    counts read them instead of re-running the plan that produced them.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    v = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull()) \
        .checkpoint(eager=True)
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    spine = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return spine.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n_values"))
    width = (hi - lo) / n
    # The quotient can round to the wrong side of an edge, so the returned edges decide.
    near = F.ceil((F.col("v") - F.lit(lo)) / F.lit(width)) if hi > lo else F.lit(1)
    near = (near - (F.col("v") <= F.lit(lo) + (near - 1) * F.lit(width)).cast("int")
            + (F.col("v") > F.lit(lo) + near * F.lit(width)).cast("int"))
    b = F.least(F.greatest(near, F.lit(1)), F.lit(n)).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_values"))
    return spine.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"))
