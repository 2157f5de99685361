"""Reshaping: wide to long, long to wide, cross-tabs with margins, small transposes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: list[str], values: list[str], name: str = "variable",
         value: str = "value", drop_nulls: bool = False) -> DataFrame:
    """Wide to long.  Column names with dots are quoted; ``drop_nulls`` mimics ``stack``."""
    quoted = [f"`{v}`" if "." in v else v for v in values]
    long = df.unpivot(ids, quoted, name, value)
    return long.filter(F.col(value).isNotNull()) if drop_nulls else long


def pivot_mean(df: DataFrame, index: list[str], column: str, value: str,
               labels: list[str], names: list[str] | None = None) -> DataFrame:
    """Long to wide with duplicates averaged; rows whose labels are all NULL are dropped.

    ``labels`` is the explicit list of pivot values, so no extra job discovers
    them; the pivot is one conditional aggregation.
    """
    names = names or labels
    aggs = [F.avg(F.when(F.col(column) == lab, F.col(value))).alias(n) for lab, n in zip(labels, names)]
    wide = df.groupBy(*index).agg(*aggs)
    present = F.greatest(*[F.col(n).isNotNull() for n in names])
    return wide.filter(present)


def crosstab_with_margins(df: DataFrame, row: str, column: str, value: str,
                          labels: list, total_label: str = "All", null_label: str = "(none)",
                          prefix: str = "c") -> DataFrame:
    """Sum of ``value`` by ``row`` and ``column`` with row totals and a grand-total row.

    One ``rollup`` aggregation; every total is a sum over base rows, and
    empty cells are 0.
    """
    label = F.coalesce(F.col(row).cast("string"), F.lit(null_label))
    cells = [F.coalesce(F.sum(F.when(F.col(column) == lab, F.col(value))), F.lit(0)).alias(f"{prefix}{lab}")
             for lab in labels]
    total = F.coalesce(F.sum(value), F.lit(0)).alias("total")
    table = df.withColumn("_label", label).rollup("_label").agg(*cells, total,
                                                                F.grouping("_label").alias("_g"))
    return table.select(F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(F.col("_label")).alias(row),
                        *[f"{prefix}{lab}" for lab in labels], "total")


def transpose(df: DataFrame, index: str) -> DataFrame:
    """Swap rows and columns of a small summary (one row per ``index`` value)."""
    return df.transpose(F.col(index))


def stack_columns(df: DataFrame, ids: list[str], named: dict[str, Column], name: str,
                  value: str) -> DataFrame:
    """Long form of computed columns: one row per input row and entry of ``named``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias(name), c.alias(value)) for k, c in named.items()]))
    return df.select(*ids, pairs.alias("_x")).select(*ids, f"_x.{name}", f"_x.{value}")
