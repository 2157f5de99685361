"""Passages that several documents share, found with sparse suffixes.

A suffix is the text from some word on.  Of all suffixes only those are kept that begin
at a minimiser: the word whose hash, with the next few, is the least of its window.
Copies of a passage have the same minimisers, so every stretch of ``LEAST_WORDS`` words
belongs to one kept suffix, the same in each copy.  The stretches of one suffix form a
*run*.  Where several documents have a suffix's first words, their runs are compared: as
a whole first, and, where they differ, one copy of each is extended stretch by stretch.
What several documents have is joined to passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.word_hashes import mix, text_groups, window_hashes, word_hashes
from tessera.session import materialized

#: Words from which a shared passage is reported.
LEAST_WORDS = 50
#: Words hashed to choose a minimiser, and the least number of words to a passage.
_SEED, _SHORTEST = 5, 26

_BASE = 0x9E3779B97F4A7C15


def repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least_words`` words that stand in two or more rows of ``docs``.

    Words count as equal regardless of the case of ``A-Z``.  Returns one row per passage:
    the id, ``start`` and ``end`` (code points, end exclusive), ``n_words`` and
    ``other_id``, a row that shares the part of it that the fewest have; overlapping
    passages are merged.  Every place of a passage is reported, but repeats inside one row
    alone are not.  Null, empty and short texts have no passages.  Ids must be unique and
    not null.  Other columns are ignored.
    """
    if least_words < _SHORTEST:
        raise ValueError(f"least_words must be {_SHORTEST} or more")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    suffixes = materialized(texts.mapInArrow(
        _suffixes(least_words),
        "doc_id long, start_words array<long>, run array<long>, first array<int>, n array<int>"))
    suffixes = suffixes.selectExpr("doc_id", "inline(arrays_zip(start_words, run, first, n))")
    several = (suffixes.groupBy("start_words")
               .agg(*(how(c).alias(f"{name}_{c}") for c in ("doc_id", "run") for name, how in (("low", F.min), ("high", F.max))))
               .where("low_doc_id < high_doc_id").selectExpr("start_words", "low_run < high_run AS differ"))
    places = materialized(suffixes.join(several, "start_words").drop("start_words"))
    runs = materialized(places.groupBy("run", "differ").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("places"),
        F.min(F.struct("doc_id", "first", "n")).alias("copy")))
    whole = runs.where("NOT differ").selectExpr("run", "0 AS begin", "copy.n - 1 AS last", "places", "low", "high")
    shared = places.join(whole.unionByName(_shared_parts(texts, runs.where("differ"), least_words)), "run").selectExpr(
        "doc_id", "first + begin AS at", "first + last AS last", "if(doc_id = low, high, low) AS other_id", "places")
    passages = _passages(shared, least_words).groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "last", "other_id")).alias("passages"))
    # Word lengths take a fraction of the texts' room in the shuffle.
    return texts.mapInArrow(_word_lengths, "doc_id long, lengths binary").join(passages, "doc_id").mapInArrow(
        _positions(least_words), "doc_id long, start long, end long, n_words long, other_id long"
    ).withColumnRenamed("doc_id", id_col)


def _shared_parts(texts: DataFrame, runs: DataFrame, least: int) -> DataFrame:
    """First and last stretch of each run that several documents have, and who has the rarest."""
    copies = runs.groupBy("copy.doc_id").agg(F.collect_list(F.struct(
        "run", "low", "high", "places", "copy.first", "copy.n")).alias("runs"))
    stretches = materialized(texts.join(copies, "doc_id").mapInArrow(
        _stretches(least), "run long, low long, high long, places long, words array<long>"))
    stretches = stretches.select("run", "low", "high", "places", F.posexplode("words").alias("at", "words"))
    found = stretches.groupBy("words").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("places").alias("places")).where("low < high")
    return (stretches.select("run", "at", "words").join(found, "words").groupBy("run")
            .agg(F.min("at").alias("begin"), F.max("at").alias("last"),
                 F.min(F.struct("places", "low", "high")).alias("rarest"))
            .select("run", "begin", "last", "rarest.*"))


def _passages(shared: DataFrame, least: int) -> DataFrame:
    """Join parts of one row whose stretches of ``least`` words overlap."""
    ordered = "OVER (PARTITION BY doc_id ORDER BY at)"
    opens = shared.selectExpr("*", f"coalesce(at - lag(last) {ordered} >= {least}, true) AS opens")
    by_other = opens.selectExpr("*", f"count_if(opens) {ordered} AS passage").groupBy("doc_id", "passage", "other_id").agg(
        F.min("at").alias("at"), F.max("last").alias("last"), F.min("places").alias("places"),
        F.sum(F.expr("last - at + 1")).alias("n"))
    return by_other.groupBy("doc_id", "passage").agg(
        F.min("at").alias("at"), F.max("last").alias("last"),
        F.max_by("other_id", F.struct(-F.col("places"), "n", "other_id")).alias("other_id"))


def stretch_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, put together from stretches of doubling length."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, part, length, power = np.zeros(len(words), np.uint64), 0, words, 1, _BASE
    while True:
        if size & length:
            fits = len(words) - done - length + 1
            out = out[:fits] * np.uint64(power) + part[done:done + fits]
            done += length
        if done == size:
            return mix(out)
        part = part[:-length] * np.uint64(power) + part[length:]
        length, power = 2 * length, power * power % (1 << 64)


def minimisers(words: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` positions, the one with the least seed hash (the first of equal ones)."""
    seeds = window_hashes(words, _SEED)
    if len(seeds) < window:
        return np.zeros(0, np.int64)
    least = seeds >> np.uint64(32) << np.uint64(32) | np.arange(len(seeds), dtype=np.uint64)
    length = 1
    while length < window:
        step = min(length, window - length)
        least = np.minimum(least[:-step], least[step:])
        length += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _lists(lengths: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), pa.array(values, kind))


def _suffixes(least: int):
    """Kept suffixes of each text: hashes of their first words and of their run, and where it is."""
    window = least * 3 // 5

    def run(batches):
        for batch in batches:
            ids = batch["doc_id"].cast(pa.int64())
            for group, data, bounds in text_groups(batch["text"]):
                hashes, at, _ = word_hashes(data, bounds)
                stretches = stretch_hashes(hashes, least)
                places = np.arange(len(stretches))
                owner = np.searchsorted(at, places, "right") - 1
                places = places[places + least <= at[owner + 1]]
                if not len(places):
                    continue
                chosen = minimisers(hashes, window)[places]
                opens = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
                n = np.diff(np.append(opens, len(places)))
                first, chosen = places[opens], chosen[opens]
                # No run is longer than a stretch, so its first and last stretch have all its words.
                runs = mix(stretches[first] ^ mix(stretches[first + n - 1] + n.astype(np.uint64)))
                starts = stretch_hashes(hashes, least - window + 1)[chosen]
                docs, sizes = np.unique(owner[first], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(group + docs)), _lists(sizes, starts.view(np.int64), pa.int64()),
                     _lists(sizes, runs.view(np.int64), pa.int64()), _lists(sizes, first - at[owner[first]], pa.int32()),
                     _lists(sizes, n, pa.int32())], ["doc_id", "start_words", "run", "first", "n"])
    return run


def _words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points where the words of one text start and end."""
    _, data, bounds = next(text_groups(text))
    starts = word_hashes(data, bounds)[2]
    white = np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13)))
    ends = np.append(white, len(data))[np.searchsorted(white, starts)]
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return points[starts], points[ends]


def _stretches(least: int):
    """Hashes of all stretches of ``least`` words in the given runs."""
    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                _, data, bounds = next(text_groups(batch["text"].slice(i, 1)))
                stretches = stretch_hashes(word_hashes(data, bounds)[0], least)
                runs = batch["runs"][i].values
                first, n = (runs.field(name).to_numpy() for name in ("first", "n"))
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [*(runs.field(name) for name in ("run", "low", "high", "places")),
                     _lists(n, stretches[at].view(np.int64), pa.int64())], ["run", "low", "high", "places", "words"])
    return run


def _word_lengths(batches):
    """Code points before and in each word in turn, a byte each; 255 stands for 255 and what follows."""
    for batch in batches:
        lengths = []
        for i in range(len(batch)):
            edges = np.stack(_words(batch["text"].slice(i, 1)), 1).ravel()
            more, rest = np.divmod(np.diff(edges, prepend=0), 255)
            ends = np.cumsum(more + 1)
            steps = np.full(ends[-1] if len(ends) else 0, 255, np.uint8)
            steps[ends - 1] = rest
            lengths.append(steps.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(lengths, pa.binary())], ["doc_id", "lengths"])


def _positions(least: int):
    """Passages with the code points where they start and end."""
    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                steps = np.frombuffer(batch["lengths"][i].as_py(), np.uint8)
                edges = np.cumsum(steps, dtype=np.int64)[steps < 255]
                begin, end = edges[::2], edges[1::2]
                found = batch["passages"][i].values
                at, last = (found.field(name).to_numpy() for name in ("at", "last"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["doc_id"][i].as_py()] * len(at), pa.int64()),
                     *(pa.array(c, pa.int64()) for c in (begin[at], end[last + least - 1], last - at + least)),
                     found.field("other_id").cast(pa.int64())], ["doc_id", "start", "end", "n_words", "other_id"])
    return run
