"""Escape hatches for a user's own Python function, always Arrow-batched.

Prefer the built-in column functions: they stay in the JVM and in generated
code.  When a function genuinely cannot be expressed that way, these run it
on Arrow batches (a vectorised pandas UDF, ``mapInPandas`` or a grouped
``applyInPandas``) rather than row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def apply_column(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series],
                 return_type: DataType, out: str | None = None) -> DataFrame:
    """Apply a Series-to-Series function to one column, in Arrow batches."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out or col, udf(F.col(col)))


def apply_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: StructType) -> DataFrame:
    """Apply a frame-to-frame function to every batch of rows (``mapInPandas``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def apply_groups(df: DataFrame, by: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: StructType) -> DataFrame:
    """Apply a function to each whole group (``applyInPandas``).

    One group is one pandas frame in one task, so use it only for groups of
    bounded size (per company-quarter, not per company-history); for large
    groups, express the work as aggregations instead.
    """
    return df.groupBy(*by).applyInPandas(fn, schema)
