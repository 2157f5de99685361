"""Constraint checks as queries, and a gate that fails a write with its violations.

Parquet tables cannot enforce keys, NOT NULL, CHECK or foreign keys, so each
constraint is a query that returns the violating rows.  ``require_none``
evaluates them with ``isEmpty`` (a short-circuiting limit-1 job) and raises
with a small sample of the offending rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(Exception):
    """A write was refused because the rows break a table constraint."""

    def __init__(self, table: str, failures: dict[str, list]):
        self.table = table
        self.failures = failures
        detail = "; ".join(f"{name}: {rows}" for name, rows in failures.items())
        super().__init__(f"{table}: {detail}")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def null_required(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a NULL in any required column."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def failing_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows failing a CHECK-style rule (a NULL rule result passes, as in SQL)."""
    cond = F.lit(False)
    for rule in rules.values():
        cond = cond | ~F.coalesce(rule, F.lit(True))
    return df.filter(cond)


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key has no parent row."""
    return child.filter(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")


def require_none(table: str, checks: dict[str, DataFrame], sample: int = 5) -> None:
    """Raise ``ConstraintViolation`` when any check returns rows.

    All checks run as one job: each contributes up to ``sample`` rows, tagged
    with its name and rendered as JSON, to a single union that is collected.
    """
    tagged = None
    for name, rows in checks.items():
        part = rows.limit(sample).select(F.lit(name).alias("check"),
                                         F.to_json(F.struct(*rows.columns)).alias("row"))
        tagged = part if tagged is None else tagged.unionByName(part)
    if tagged is None:
        return
    failures: dict[str, list] = {}
    for r in tagged.collect():
        failures.setdefault(r.check, []).append(r.row)
    if failures:
        raise ConstraintViolation(table, failures)


# Range rules of the stored tables (a NULL value passes).
def price_rules() -> dict[str, Column]:
    return {f"{c}_not_negative": F.col(c) >= 0 for c in ("open", "close", "high", "low", "volume")}


def portfolio_rules() -> dict[str, Column]:
    return {"shares_positive": F.col("shares") > 0,
            "purchase_price_not_negative": F.col("purchase_price") >= 0}
