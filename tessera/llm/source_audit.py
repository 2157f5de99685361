"""How far the sources of a corpus differ in their words.

Every source of a language gives each common term a share, smoothed so that none is zero.
Two sources are compared over all terms.  As most terms have the same few counts in most
sources, terms are put in an order that brings equal counts together, and each source's
column is kept as runs.  Two columns are then compared run by run: where both have one
count for a stretch of terms, the difference is found once and multiplied by its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.word_columns import word_column
from tessera.llm.word_hashes import text_groups
from tessera.session import scratch_folder

#: Bytes of text counted in one go, unless one text is longer.
BLOCK_BYTES = 8 << 20
#: Counts (of one term in one source) that one comparing task holds, on average.
TASK_COUNTS = 4_000_000

_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_SHARE = "1 + (1000000000 * CAST({count} + 2 AS decimal(28, 0))) DIV ({total} + 2 * terms)"


def audit_sources(docs: DataFrame, *, least_documents: int = 10, top_terms: int = 10, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare each source with the others of its language, and name its most telling terms.

    Terms are runs of letters, ``A-Z`` as lower case (all characters beyond ASCII count as
    letters); those in ``least_documents`` rows of a language or more are kept.  A source
    gives a term that it has ``c`` times the share ``p = 1 + floor(10**9 * (c + 2) / (N + 2 * V))``,
    with ``N`` for all its kept terms and ``V`` for the number of these in the language.  Shares
    ``p`` and ``q`` differ by ``floor((p - q)**2 / (p + q))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has
    a row for every other source of the language, the value summed over all kept terms.  Part
    ``term`` has up to ``top_terms`` terms that the source has more of than its language.

    Null texts, languages and sources count as empty ones; sources without terms are compared
    too; repeated rows count each.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "sources")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    found = stored(texts.mapInArrow(_count_terms, "lang string, term string, documents long, sources array<string>, "
                                                  "counts array<long>"), "found")
    kept = stored(found.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
                  .where(F.col("documents") >= least_documents)
                  .select("lang", "term", F.monotonically_increasing_id().alias("id")), "kept")
    counts = stored(found.join(kept, ["lang", "term"]).selectExpr("lang", "id", "inline(arrays_zip(sources, counts))")
                    .groupBy("lang", "id", F.col("sources").alias("source")).agg(F.sum("counts").alias("count")), "counts")

    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
               .join(terms, "lang", "left").na.fill(0, ["total", "terms"]))
    sources = stored(sources, "sources")

    order = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    pairs = _compared(counts, sources).selectExpr("lang", "source", "'pair' AS part", "item", "value", order)
    telling = _telling_terms(counts, sources).join(kept.select("id", F.col("term").alias("item")), "id").selectExpr(
        "lang", "source", "'term' AS part", "item", "value", order).where(F.col("rank") <= top_terms)
    return pairs.unionAll(telling)


def _telling_terms(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Terms that a source has a greater share of than its language, and by how much they differ."""
    overall = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    in_lang = counts.groupBy("id").agg(F.sum("count").alias("lang_count"))
    shares = (counts.join(in_lang, "id").join(sources, ["lang", "source"]).join(overall, "lang").selectExpr(
        "lang", "source", "id", f"{_SHARE.format(count='count', total='total')} AS p",
        f"{_SHARE.format(count='lang_count', total='lang_total')} AS q"))
    return shares.where("p > q").selectExpr("lang", "source", "id", "(p - q) * (p - q) DIV (p + q) AS value")


def _compared(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """The difference of every two sources of a language, summed over all kept terms."""
    # Terms with the same counts everywhere are one row with their number.
    columns = counts.groupBy("lang", "id").agg(F.array_sort(F.collect_list(F.struct("source", "count"))).alias("column"))
    columns = columns.groupBy("lang", "column").agg(F.count("*").alias("terms"))
    tasks = sources.groupBy("lang").agg(
        F.expr(f"1 + max(terms) * count(*) DIV {TASK_COUNTS}").alias("tasks"))
    columns = columns.join(tasks, "lang").selectExpr(
        "lang AS in_lang", "pmod(hash(column), tasks) AS in_task", "column.source AS has", "column.count AS counts",
        "terms AS weight")
    every = sources.join(tasks, "lang").selectExpr("lang", "source", "total", "terms", "explode(sequence(0, tasks - 1)) AS task")
    parts = every.groupBy("lang", "task").cogroup(columns.groupBy("in_lang", "in_task")).applyInArrow(
        _compare_runs, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _count_terms(batches):
    """Terms of each language in a block: the rows that have them, and their counts by source."""
    for batch in batches:
        codes = [batch[c].dictionary_encode() for c in ("lang", "source")]
        for first, data, bounds in text_groups(batch["text"], BLOCK_BYTES):
            words, starts = word_column(data, bounds, _LETTERS[data])
            if not len(words):
                continue
            words = words.dictionary_encode()
            word, n_words = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
            text = np.searchsorted(bounds, starts, "right") - 1
            lang, source = (c.indices.to_numpy()[first:first + len(bounds) - 1].astype(np.int64) for c in codes)
            n_sources = len(codes[1].dictionary)
            once = np.unique(text * n_words + word)
            terms, documents = np.unique(lang[once // n_words] * n_words + once % n_words, return_counts=True)
            cells, counts = np.unique((lang[text] * n_words + word) * n_sources + source[text], return_counts=True)
            ends = pa.array(np.append(np.searchsorted(cells, terms * n_sources), len(cells)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [codes[0].dictionary.take(pa.array(terms // n_words)),
                 words.dictionary.take(pa.array(terms % n_words)).cast(pa.string()), pa.array(documents),
                 pa.ListArray.from_arrays(ends, codes[1].dictionary.take(pa.array(cells % n_sources))),
                 pa.ListArray.from_arrays(ends, pa.array(counts))],
                ["lang", "term", "documents", "sources", "counts"])


def _compare_runs(sources: pa.Table, columns: pa.Table) -> pa.Table:
    """Compare all sources of a language over some of its terms."""
    sources = sources.sort_by([("total", "descending"), ("source", "ascending")])
    names = sources["source"].combine_chunks()
    n, lengths = len(names), columns["weight"].to_numpy()
    values = np.zeros((n, n), np.int64)
    if len(lengths):
        counts = np.zeros((n, len(lengths)), np.int64)
        has = columns["has"].combine_chunks()
        term = np.repeat(np.arange(len(lengths)), np.diff(has.offsets.to_numpy()))
        counts[pa.compute.index_in(has.flatten(), names).to_numpy(), term] = columns["counts"].combine_chunks().flatten()
        order = np.lexsort(counts[::-1])  # the largest source's counts first
        counts, ends = counts[:, order], np.append(0, np.cumsum(lengths[order]))
        runs = []
        for column, total, terms in zip(counts, sources["total"].to_pylist(), sources["terms"].to_pylist()):
            starts = np.flatnonzero(np.diff(column, prepend=-1))
            known, which = np.unique(column[starts], return_inverse=True)
            shares = [1 + 10**9 * (count + 2) // (total + 2 * terms) for count in known.tolist()]
            runs.append((starts, np.array(shares, np.int64)[which]))
        for i, (starts, p) in enumerate(runs):
            for j, (others, q) in enumerate(runs[:i]):
                both = np.union1d(starts, others)
                a = p[np.searchsorted(starts, both, "right") - 1]
                b = q[np.searchsorted(others, both, "right") - 1]
                length = np.diff(ends[np.append(both, len(order))])
                values[i, j] = values[j, i] = ((a - b) ** 2 // (a + b) * length).sum()
    one, other = np.nonzero(~np.eye(n, dtype=bool))
    return pa.table({"lang": sources["lang"].combine_chunks().take(pa.array(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": values[one, other]})
