"""Ordered operations per group that stay balanced when one group is huge.

A window partitioned by company alone sends all of a company's rows to one
task; the benchmark company holds a large share of the daily table, so such a
window would not scale.  The operators here split each group into segments
(calendar months by default): the row-level window runs per (group, segment),
and what crosses a segment boundary -- the last row, the last non-null value,
the running total -- is computed on one row per (group, segment) and joined
back.  The per-segment table is small (groups x segments), and no task holds
more than one segment of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_segment(order_col: str) -> Column:
    return F.trunc(F.col(order_col), "month")


def year_segment(order_col: str) -> Column:
    return F.year(F.col(order_col))


def previous_row(df: DataFrame, by: list[str], order: str, cols: list[str],
                 segment: Column | None = None, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<col>``: the values of the group's previous row.

    Rows are ordered by ``order`` (unique within a group); the first row of a
    group gets NULLs.  The segment ends come from the same window output as
    the rows, so the input is shuffled once.
    """
    seg = segment if segment is not None else month_segment(order)
    carried = [order] + [c for c in cols if c != order]
    w = Window.partitionBy(*by, "_seg").orderBy(order)
    within = (df.withColumn("_seg", seg)
              .withColumns({f"_in_{c}": F.lag(c).over(w) for c in carried})
              .withColumn("_is_last", F.lead(order).over(w).isNull()))
    last = within.filter("_is_last").select(*by, "_seg", F.struct(*carried).alias("_last"))
    ws = Window.partitionBy(*by).orderBy("_seg")
    carry = last.select(*by, "_seg", F.lag("_last").over(ws).alias("_carry"))
    joined = within.join(carry, [*by, "_seg"], "left")
    first_in_segment = F.col(f"_in_{order}").isNull()
    out = joined.withColumns({
        f"{prefix}{c}": F.when(first_in_segment, F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}"))
        for c in carried})
    return out.drop("_seg", "_carry", "_is_last", *[f"_in_{c}" for c in carried])


def last_known(df: DataFrame, by: list[str], order: str, col: str, out: str,
               segment: Column | None = None) -> DataFrame:
    """Add ``out``: ``col`` when non-null, else the latest non-null ``col`` on an earlier row."""
    seg = segment if segment is not None else month_segment(order)
    w = Window.partitionBy(*by, "_seg").orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    within = (df.withColumn("_seg", seg)
              .withColumn("_in", F.last(col, ignorenulls=True).over(before))
              .withColumn("_seg_last", F.last(col, ignorenulls=True).over(whole))
              .withColumn("_is_last", F.lead(order).over(w).isNull()))
    segments = within.filter("_is_last").select(*by, "_seg", "_seg_last")
    ws = Window.partitionBy(*by).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = segments.select(*by, "_seg", F.last("_seg_last", ignorenulls=True).over(ws).alias("_carry"))
    joined = within.join(carry, [*by, "_seg"], "left")
    return joined.withColumn(out, F.coalesce(F.col(col), F.col("_in"), F.col("_carry"))) \
        .drop("_seg", "_in", "_seg_last", "_is_last", "_carry")


def running_sum(df: DataFrame, by: list[str], order: list[str], sums: dict[str, Column],
                segment: Column) -> DataFrame:
    """Add one running total per entry of ``sums`` (name -> summand), over ``order``.

    ``order`` must be a total order within a group and ``segment`` monotone in it.
    """
    w = Window.partitionBy(*by, "_seg").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = df.withColumn("_seg", segment).withColumns({f"_x_{n}": e for n, e in sums.items()})
    within = (base.withColumns({f"_in_{n}": F.sum(f"_x_{n}").over(upto) for n in sums})
              .withColumns({f"_t_{n}": F.sum(f"_x_{n}").over(whole) for n in sums})
              .withColumn("_is_last", F.row_number().over(w) == F.count(F.lit(1)).over(whole)))
    totals = within.filter("_is_last").select(*by, "_seg", *[f"_t_{n}" for n in sums])
    ws = Window.partitionBy(*by).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*by, "_seg", *[F.coalesce(F.sum(f"_t_{n}").over(ws), F.lit(0))
                                         .alias(f"_c_{n}") for n in sums])
    joined = within.join(carry, [*by, "_seg"], "left")
    out = joined.withColumns({n: F.col(f"_in_{n}") + F.col(f"_c_{n}") for n in sums})
    return out.drop("_seg", "_is_last", *[f"_x_{n}" for n in sums], *[f"_in_{n}" for n in sums],
                    *[f"_t_{n}" for n in sums], *[f"_c_{n}" for n in sums])


def running_max(df: DataFrame, by: list[str], order: str, col: str, out: str,
                segment: Column | None = None) -> DataFrame:
    """Add ``out``: the greatest ``col`` of the group's rows up to and including this one."""
    w = Window.partitionBy(*by, "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = df.withColumn("_seg", segment if segment is not None else month_segment(order))
    segments = rows.groupBy(*by, "_seg").agg(F.max(col).alias("_top"))
    ws = Window.partitionBy(*by).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = segments.select(*by, "_seg", F.max("_top").over(ws).alias("_carry"))
    return rows.join(carry, [*by, "_seg"], "left").withColumn(
        out, F.greatest(F.max(col).over(w), "_carry")).drop("_seg", "_carry")
