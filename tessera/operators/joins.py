"""Joins beyond a plain equi join: lookups, indicator joins and a bucketed as-of join.

Plain inner, outer, semi and anti joins are single Spark calls and are used
directly in the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup_map(df: DataFrame, col: str, mapping: DataFrame, key: str, value: str,
               out: str | None = None) -> DataFrame:
    """Map ``col`` through a two-column mapping table; unknown keys give NULL.

    The mapping is a DataFrame, so Spark's size-checked broadcast decides how
    to join it and a large mapping still works.
    """
    m = mapping.select(F.col(key).alias("_k"), F.col(value).alias(out or value))
    return df.join(m, df[col] == m["_k"], "left").drop("_k")


def join_with_indicator(left: DataFrame, right: DataFrame, keys: list[str],
                        indicator: str = "_merge") -> DataFrame:
    """Left join that tags each row ``left_only`` or ``both`` (one row per match)."""
    marked = right.withColumn("_present", F.lit(True))
    out = left.join(marked, keys, "left")
    return out.withColumn(indicator, F.when(F.col("_present"), "both").otherwise("left_only")) \
        .drop("_present")


_BUCKET_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH",
                "quarter": "INTERVAL 3 MONTHS", "year": "INTERVAL 1 YEAR"}


def _bucket(col: str, unit: str):
    if unit == "day":
        return F.col(col).cast("date")
    if unit == "week":
        return F.date_trunc("week", F.col(col)).cast("date")
    return F.trunc(F.col(col), unit)


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_on: str, right_on: str,
              right_cols: list[str], bucket: str = "month", prefix: str = "") -> DataFrame:
    """For each left row, the right row of the same ``by`` with the latest ``right_on <= left_on``.

    The right row is carried whole, so its NULL fields stay NULL instead of
    being filled from older rows; on equal ``right_on`` the row sorting last
    by ``right_cols`` wins.  Left rows are kept one for one.

    The right side becomes a small bucket table (``bucket``: day, week,
    month, quarter or year): one row per ``by`` and bucket from the group's
    first to its last right bucket, holding that bucket's right rows (sorted)
    and the last right row of any earlier bucket, plus one tail row per
    ``by`` for days after its last bucket.  Each left row makes one equi join
    to its bucket's row and picks its match with array functions, so the left
    side is read once, never regrouped and never windowed.  Choose the bucket
    so that a bucket holds few right rows.
    """
    lb = left.withColumn("_b", _bucket(left_on, bucket))
    rrow = F.struct(F.col(right_on).alias("_on"), *[F.col(c) for c in right_cols])
    rb = right.select(*by, _bucket(right_on, bucket).alias("_b"), rrow.alias("_r"))

    bounds = rb.groupBy(*by).agg(F.min("_b").alias("_b0"), F.max("_b").alias("_b1"),
                                 F.max("_r").alias("_tail"))
    dense = bounds.select(*by, F.explode(F.sequence("_b0", "_b1", F.expr(_BUCKET_STEP[bucket])))
                          .alias("_b"))
    in_bucket = rb.groupBy(*by, "_b").agg(F.sort_array(F.collect_list("_r")).alias("_rows"))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    table = (dense.join(in_bucket, [*by, "_b"], "left")
             .select(*by, "_b", "_rows",
                     F.last(F.element_at("_rows", -1), ignorenulls=True).over(w).alias("_carry")))

    joined = (lb.join(table, [*by, "_b"], "left")
              .join(bounds.select(*by, "_b1", "_tail"), by, "left"))
    usable = F.filter(F.coalesce("_rows", F.array()), lambda r: r["_on"] <= F.col(left_on))
    in_range = F.coalesce(F.when(F.size(usable) > 0, F.element_at(usable, -1)), F.col("_carry"))
    match = F.when(F.col("_b") > F.col("_b1"), F.col("_tail")).otherwise(in_range)
    picked = [match[c].alias(f"{prefix}{c}") for c in right_cols]
    return joined.select(*left.columns, *picked)
