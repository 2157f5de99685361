"""Incremental loads: which incoming rows are new, which changed, and an audit of both.

The warehouse's partition-wise ``upsert`` applies the result; these operators
decide what to apply and report it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_rows(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose key is not stored (a left anti join)."""
    return batch.join(stored.select(*keys), keys, "left_anti")


def _differs(cols: list[str], a: str, b: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def changed_rows(batch: DataFrame, stored: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Incoming rows whose key is stored with any of ``cols`` different (NULL equals NULL)."""
    cond = [F.col(f"n.{k}") == F.col(f"s.{k}") for k in keys] + [_differs(cols, "n", "s")]
    return batch.alias("n").join(stored.alias("s"), cond, "left_semi")


def load_audit(batch: DataFrame, stored: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Every incoming key with status ``insert``, ``update`` or ``unchanged``, plus counts.

    Returns (rows, counts): per-key statuses and one row per status with ``n``.
    """
    marked = stored.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols],
                           F.lit(True).alias("_stored"))
    joined = batch.join(marked, keys, "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    status = (F.when(F.col("_stored").isNull(), "insert").when(same, "unchanged").otherwise("update"))
    rows = joined.select(*keys, status.alias("status"))
    return rows, rows.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def update_columns(df: DataFrame, assignments: dict[str, Column]) -> DataFrame:
    """Table-wide ``UPDATE ... SET``: the rows with ``assignments`` applied (write with overwrite)."""
    return df.withColumns(assignments)
