"""Patterns in free text: phone numbers, hashtags and numbers, with their places."""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERNS = {
    "phone": regex.compile(r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}(?![0-9])"),
    "hashtag": regex.compile(r"#[\p{L}0-9_]++(?=[ \t\r\n])"),
    "number": regex.compile(r"[0-9](?:[0-9.,]*[0-9])?"),
}


def number_value(text: str) -> float | None:
    """``'1,250.5'`` -> 1250.5: commas group digits; two or more dots are no number."""
    return float(text.replace(",", "")) if text.count(".") < 2 else None


def matches_in(text: str | None) -> list[dict]:
    return [{"kind": kind, "position": m.start() + 1, "matched": m.group(),
             "value": number_value(m.group()) if kind == "number" else None}
            for kind, pattern in PATTERNS.items() for m in pattern.finditer(text or "")]


MATCHES = "array<struct<kind:string,position:long,matched:string,value:double>>"


def _matches(texts: pd.Series) -> pd.Series:
    return texts.map(matches_in)


def pattern_matches(documents: DataFrame) -> DataFrame:
    """One row per match of each pattern in ``text``; positions count code points from 1.

    Spark's own functions return matches without their places, so the search runs in
    Arrow batches.
    """
    return documents.select("doc_id", F.inline(F.pandas_udf(_matches, MATCHES)("text")))


def document_pattern_matches(spark: SparkSession, landing: str) -> DataFrame:
    return pattern_matches(spark.read.parquet(f"{landing}/documents.parquet"))
