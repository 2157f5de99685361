"""Quality of documents: fixed counts, and likeness to trusted text.

Words and word pairs are hashed to a fixed number of buckets.  Their frequencies in
trusted documents and in the whole corpus give two multinomial models; a document's
score is its log-likelihood ratio between them for each of its n-grams.  Documents
below a threshold, set on labelled documents that the models have not seen, fail.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of hashed n-grams.
BUCKETS = 16384
#: Labelled documents for the trusted model and the threshold; a hash of the id picks them.
SAMPLE_ROWS = 20_000
#: Share of good documents that the threshold must keep.
LEAST_KEPT = 0.999
#: Documents with fewer words fail.
LEAST_WORDS = 50

_WHITE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"


@dataclass
class TrustedText:
    """Log-ratio of each bucket, and the lowest accepted mean of them."""

    ratios: list[float]
    threshold: float


def fit_trusted(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                good_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> TrustedText:
    """Learn from all texts and from at most ``sample_rows`` labelled ones.

    Half of the good documents are the trusted model; the others and the bad ones set
    the threshold.  Without labels of both kinds every document is accepted.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(good_col).cast("int").alias("good")).dropna()
    chosen = (known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
              .withColumn("held_out", (F.col("good") == 0) | (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0)))
    texts = _with_words(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    # The sample's size is bounded.
    marked = texts.join(F.broadcast(chosen), "doc_id", "left")
    # explode_outer: explode would add a filter that splits the text for every word.
    counts = (marked.select(F.explode_outer(_ngrams()).alias("bucket"), (~F.col("held_out")).alias("trusted"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("trusted").alias("trusted"))
              .collect())  # at most BUCKETS rows
    seen, trusted = [1.0] * BUCKETS, [1.0] * BUCKETS
    for r in (r for r in counts if r["bucket"] is not None):
        seen[r["bucket"]] += r["n"]
        trusted[r["bucket"]] += r["trusted"]
    scale = sum(seen) / sum(trusted)
    ratios = [math.log(scale * t / s) for t, s in zip(trusted, seen)]

    held = texts.join(F.broadcast(chosen.where("held_out")), "doc_id").select(
        "good", F.size("words").alias("n_words"), _score(ratios).alias("score"))
    scores = [r for r in held.collect() if r["n_words"] >= LEAST_WORDS]  # at most ``sample_rows``
    return TrustedText(ratios, _threshold(sorted(r["score"] for r in scores if r["good"]),
                                          sorted(r["score"] for r in scores if not r["good"])))


def rate_quality(docs: DataFrame, trusted: TrustedText, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Counts, score and verdict for every row of ``docs``.

    Words are runs of characters other than white space.  Returns the id, ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that repeat an earlier line), ``n_repeat_words`` (words in three-word windows
    that occur twice or more), ``base_failed`` (under 50 words, or over half of them
    repeated), ``kept`` and ``score``.  Null, empty and blank texts have no words and
    fail.  Other columns are ignored.
    """
    texts = _with_words(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITE)) != "")
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    counted = texts.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(_without("text", _WHITE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without("text", _SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _score(trusted.ratios).alias("score"), windows.alias("windows"))
    ordered = counted.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.sort_array(F.transform(F.filter("windows", lambda w, i: (
        w["h"].eqNullSafe(F.get("windows", i - 1)["h"]) | w["h"].eqNullSafe(F.get("windows", i + 1)["h"]))),
        lambda w: w["i"]))
    # Each window covers three words, less those that the one before it has covered.
    covered = F.aggregate(repeated, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda done, i: F.struct(
        i.alias("last"), (done["n"] + F.least(F.lit(3), i - done["last"])).alias("n")), lambda done: done["n"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(trusted.threshold)))
            .select(F.col("doc_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "score"))


def _with_words(texts: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    inner = F.btrim(text, F.lit(_WHITE))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t\n\x0B\f\r]+"))
    return texts.select("doc_id", text.alias("text"), words.alias("words"))


def _without(text: str, characters: str) -> Column:
    left = F.col(text)
    for c in characters:
        left = F.replace(left, F.lit(c), F.lit(""))
    return left


def _ngrams() -> Column:
    """Buckets of the words, then of the pairs of neighbouring words."""
    words = F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    pairs = F.transform("words", lambda w, i: F.pmod(
        F.xxhash64(w, F.get("words", i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(words, pairs)


def _score(ratios: list[float]) -> Column:
    """Mean log-ratio of a text's n-grams; null without words."""
    table = F.split(F.lit(" ".join(map(repr, ratios))), " ").cast("array<double>")
    total = F.aggregate(_ngrams(), F.lit(0.0), lambda done, bucket: done + F.get(table, bucket))
    return F.try_divide(total, 2 * F.size("words"))


def _threshold(good: list[float], bad: list[float]) -> float:
    """The cut that tells most labelled documents apart and keeps nearly all good ones."""
    if not good or not bad:
        return float("-inf")
    lowest = good[int(len(good) * (1 - LEAST_KEPT))]
    scores = sorted([*good, *bad])
    cuts = [scores[0] - 1.0, *((a + b) / 2 for a, b in zip(scores, scores[1:]) if b <= lowest)]
    return max(cuts, key=lambda cut: bisect_left(bad, cut) / len(bad) - bisect_left(good, cut) / len(good))
