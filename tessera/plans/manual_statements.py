"""Statements typed in by hand, whose figures are display text such as ``5,400,000 TL``.

A sheet has the columns of the statement feed: a row for each item, a text column for each
period.  Its figures are read as numbers, what cannot be read is logged, and the rest goes
through the same restatement as provider statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.text import number_text
from tessera.plans.refresh import restate
from tessera.sources.warehouse import Warehouse


def plain_figures(sheets: DataFrame) -> DataFrame:
    """``sheets`` with each entry as plain digits, NULL where it begins with no number."""
    return sheets.withColumns({p: number_text(p) for p in schemas.period_columns(sheets.columns)})


def unread_entries(sheets: DataFrame) -> DataFrame:
    """Entries that hold text but no number: symbol, text and how often it stands there."""
    entries = sheets.unpivot(["symbol"], schemas.period_columns(sheets.columns), "period", "text")
    text = F.regexp_replace("text", r"(?U)^\s+|\s+$", "")
    return (entries.where(number_text("text").isNull()).select("symbol", text.alias("text")).where("text <> ''")
            .groupBy("symbol", "text").agg(F.count("*").alias("n")))


def load_sheets(wh: Warehouse, sheets: DataFrame) -> DataFrame:
    """Upsert the quarters that ``sheets`` change; unreadable entries are named in ``app_logs``."""
    wh.append("app_logs", unread_entries(sheets).select(
        F.localtimestamp().alias("ts"), F.lit("load_manual_statements").alias("action"), F.lit("WARNING").alias("level"),
        F.format_string("symbol %s: %d entries without a number: %s", "symbol", "n", F.left("text", F.lit(200))).alias("message")))
    return restate(wh, plain_figures(sheets))
