"""Phrases whose words occur together more often than their parts suggest.

Texts are turned into blocks of word numbers.  Phrases are then counted by length: each
block counts its own in a counting quotient filter, slices of the filters are merged across
blocks, and every block learns which of its phrases are frequent.  A longer phrase is
counted only where the two phrases that make it up are frequent, which loses none, as a
phrase is never more frequent than its parts.  A phrase is written as the numbers of these
two, so one number of bounded width stands for it whatever its length.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import quotient_filter
from tessera.llm.word_columns import word_column
from tessera.llm.word_hashes import text_groups
from tessera.session import scratch_folder

#: Bytes of text in a block, unless one text is longer.
BLOCK_BYTES = 8 << 20
#: Places in texts that one merging task handles, on average.
SLICE_PLACES = 2_000_000
#: Phrases that one task ranks, on average.
RANKED_ROWS = 50_000

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_INSIDE = ~_BREAKS & ~np.isin(np.arange(256), list(b" \t"))


def mine_phrases(docs: DataFrame, *, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, best score first.

    Words end at spaces and tabs, phrases also at ``.,;:!?`` and line ends; ``A-Z`` count as
    lower case.  A phrase occurs ``a`` times, ``least`` or more.  Cut in two parts that occur
    ``l`` and ``r`` times, it scores ``2000000 * a / (l + r)``, rounded down; the worst cut
    counts, the first of equal ones.  A phrase is left out if a longer one around it occurs
    at least ``covered`` % as often.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``.

    A null language is ``und``; null and empty texts have no words; repeated rows count each.
    Other columns are ignored.  One length may have up to 2**32 frequent phrases.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "phrases")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text"))
    found = stored(texts.mapInArrow(
        _blocks, "block long, item long, lang string, phrase string, a long, places binary"), "blocks")
    blocks, words = found.where("places IS NOT NULL"), found.where("item IS NOT NULL")
    frequent = stored(words.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
                      .withColumn("place", F.monotonically_increasing_id()), "words")
    # Ids below 2**32 from the table's partitions, without counting the rows before each.
    parts = 1 + (frequent.agg(F.max(F.shiftright("place", 33))).first()[0] or 0)
    frequent = frequent.selectExpr(
        "lang", "phrase", "a", f"(place & {2**33 - 1}) * {parts} + shiftright(place, 33) + 1 AS id",
        "phrase AS last", "CAST(array() AS array<bigint>) AS heads", "CAST(array() AS array<bigint>) AS tails")
    known = words.select("block", "item", "lang", "phrase").join(
        frequent.select("lang", "phrase", "id"), ["lang", "phrase"]).selectExpr("block AS owner", "item", "id")

    lengths, width = [frequent], 0
    for size in range(2, longest + 1):
        blocks = stored(blocks.select("block", "places").groupBy("block").cogroup(known.groupBy("owner")).applyInArrow(
            _number_pairs(width) if width else _number_words, "block long, places binary"), f"places-{size}")
        width, slices = _id_bits(lengths[-1]), _places(blocks) // SLICE_PLACES + 1
        filters = blocks.mapInArrow(_count_pairs(width, slices), "slice int, block long, bits int, quotients binary, "
                                                                 "remainders binary, counts binary")
        counted = stored(filters.groupBy("slice").applyInArrow(
            _merge_slice(width, slices, least), "item long, id long, a long, owner long, slice int, ids binary"), f"counts-{size}")
        known = counted.where("owner IS NOT NULL").select("owner", "slice", "ids")
        lengths.append(stored(_described(counted.where("item IS NOT NULL"), lengths[-1], width), f"phrases-{size}"))

    candidates = None
    for shorter, longer in zip(lengths[1:], [*lengths[2:], None]):
        if longer is not None:
            around = longer.selectExpr("explode(array(left, right)) AS id", "a AS around").groupBy("id").agg(
                F.max("around").alias("around"))
            shorter = shorter.join(around, "id", "left").where(
                f"around IS NULL OR 100 * CAST(around AS decimal(38, 0)) < {covered} * CAST(a AS decimal(38, 0))")
        shorter = shorter.select("lang", "phrase", "a", "heads", "tails")
        candidates = shorter if candidates is None else candidates.unionAll(shorter)
    scored = candidates.selectExpr("lang", "phrase", "a", """array_min(transform(heads, (l, k) -> struct(
        (2000000 * CAST(a AS decimal(31, 0))) DIV (l + tails[k]) AS score, k, l, tails[k] AS r))) AS cut""")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    # The best of each part of a language first, as one language may have most phrases.
    parts = sum(phrases.count() for phrases in lengths[1:]) // RANKED_ROWS + 1
    order = "ORDER BY cut.score DESC, a DESC, phrase"
    best = scored.selectExpr("*", f"row_number() OVER (PARTITION BY lang, pmod(hash(phrase), {parts}) {order}) AS place"
                             ).where(F.col("place") <= top)
    ranked = best.selectExpr("*", f"row_number() OVER (PARTITION BY lang {order}) AS rank").where(F.col("rank") <= top)
    return ranked.join(totals, "lang").selectExpr(
        "lang", "CAST(rank AS bigint) AS rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _id_bits(phrases: DataFrame) -> int:
    most = phrases.agg(F.max("id")).first()[0] or 0
    if most >= 1 << 32:
        raise OverflowError(f"{most} frequent phrases of one length are more than ids of 32 bits can tell apart")
    return max(most.bit_length(), 1)


def _places(blocks: DataFrame) -> int:
    return (blocks.agg(F.sum(F.octet_length("places"))).first()[0] or 0) // 4


def _described(counted: DataFrame, shorter: DataFrame, width: int) -> DataFrame:
    """Words and parts' counts of phrases that are given by the two shorter ones in them."""
    pairs = counted.selectExpr("id", "a", f"shiftrightunsigned(item, {width}) AS left", f"item & {2**width - 1} AS right")
    left = shorter.selectExpr("id AS left", "lang", "phrase", "concat(heads, array(a)) AS heads")
    right = shorter.selectExpr("id AS right", "last", "concat(array(a), tails) AS tails")
    return pairs.join(left, "left").join(right, "right").selectExpr(
        "id", "a", "left", "right", "lang", "concat(phrase, ' ', last) AS phrase", "last", "heads", "tails")


def _blocks(batches):
    """Each block's distinct words with their counts, then a row with its texts as numbers of these.

    Numbers count from 1; 0 stands where no phrase goes on.
    """
    task, number = TaskContext.get().partitionId(), count()
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for first, data, bounds in text_groups(batch["text"], BLOCK_BYTES):
            words, starts = word_column(data, bounds, _INSIDE[data])
            if not len(words):
                continue
            words = words.dictionary_encode()
            text = np.searchsorted(bounds, starts, "right") - 1
            lang = langs.indices.to_numpy()[first + text].astype(np.int64)
            items, place, counts = np.unique(lang * len(words.dictionary) + words.indices.to_numpy(),
                                             return_inverse=True, return_counts=True)
            piece = np.cumsum(_BREAKS[data], dtype=np.int32)[starts] + text
            new = np.diff(piece, prepend=-1) > 0
            places = np.zeros(len(starts) + np.count_nonzero(new), "<u4")
            places[np.arange(len(starts)) + np.cumsum(new)] = place + 1
            lang, word = np.divmod(items, len(words.dictionary))
            columns = (pa.array(np.arange(1, len(items) + 1)), langs.dictionary.take(pa.array(lang)),
                       words.dictionary.take(pa.array(word)).cast(pa.string()), pa.array(counts))
            block = task << 32 | next(number)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(items) + 1, block)), *(pa.concat_arrays([c, pa.nulls(1, c.type)]) for c in columns),
                 pa.concat_arrays([pa.nulls(len(items), pa.binary()), pa.array([places.tobytes()])])],
                ["block", "item", "lang", "phrase", "a", "places"])


def _pairs(places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where two neighbours are both frequent, and the number that stands for the two."""
    at = np.flatnonzero((places[:-1] > 0) & (places[1:] > 0))
    return at, places[at].astype(np.uint64) << np.uint64(width) | places[at + 1]


def _number_words(block: pa.Table, known: pa.Table) -> pa.Table:
    """Give a block's places the ids of their words; words that are not frequent become 0."""
    places = np.frombuffer(block["places"][0].as_py(), "<u4")
    ids = np.zeros(int(places.max()) + 1, "<u4")
    ids[known["item"].to_numpy()] = known["id"].to_numpy()
    return _block(block, ids[places])


def _number_pairs(width: int):
    """Give each place the id of the pair that begins there; pairs that are not frequent become 0."""
    def run(block: pa.Table, known: pa.Table) -> pa.Table:
        places = np.frombuffer(block["places"][0].as_py(), "<u4")
        at, pairs = _pairs(places, width)
        new = np.zeros(len(places), "<u4")
        if len(at):
            # One id for each item of the block's filter, in its order.
            _, which = np.unique(quotient_filter.scramble(pairs, 2 * width), return_inverse=True)
            ids = b"".join(known.sort_by("slice")["ids"].to_pylist())
            new[at] = np.frombuffer(ids, "<u4")[which]
        return _block(block, new)
    return run


def _block(block: pa.Table, places: np.ndarray) -> pa.Table:
    # One 0 is enough to part two phrases.
    places = places[(places > 0) | np.append(True, places[:-1] > 0)]
    return pa.table({"block": block["block"], "places": pa.array([places.tobytes()], pa.binary())})


def _count_pairs(width: int, slices: int):
    """Each block's filter of neighbouring ids, cut at the same items in every block."""
    lows = [s * 4**width // slices for s in range(slices)]

    def run(batches):
        for batch in batches:
            for block, places in zip(batch["block"], batch["places"]):
                _, pairs = _pairs(np.frombuffer(places.as_py(), "<u4"), width)
                items, counts = np.unique(quotient_filter.scramble(pairs, 2 * width), return_counts=True)
                ends = [*np.searchsorted(items, np.array(lows, np.uint64)).tolist(), len(items)]
                rows = [(s, block.as_py(), *quotient_filter.pack(items[a:b], counts[a:b], lows[s]))
                        for s, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(zip(*rows), (
                            pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                        ["slice", "block", "bits", "quotients", "remainders", "counts"])
    return run


def _merge_slice(width: int, slices: int, least: int):
    """Add up a slice of all blocks' filters.

    Returns the frequent pairs with new ids, and for each block its own items' ids, 0 for those
    that are not frequent.
    """
    def run(key: tuple, table: pa.Table) -> pa.Table:
        number = key[0].as_py()
        low = number * 4**width // slices
        filters = [quotient_filter.unpack(tuple(row), low) for row in zip(*(
            table[c].to_pylist() for c in ("bits", "quotients", "remainders", "counts")))]
        items, counts = quotient_filter.merge(filters)
        frequent = counts >= least
        ids = np.zeros(len(items), "<u4")
        ids[frequent] = np.arange(np.count_nonzero(frequent)) * slices + number + 1
        pairs = pa.table({
            "item": quotient_filter.unscramble(items[frequent], 2 * width).view(np.int64),
            "id": ids[frequent].astype(np.int64), "a": counts[frequent]})
        for_blocks = pa.table({
            "owner": table["block"], "slice": pa.array(np.full(len(filters), number), pa.int32()),
            "ids": pa.array([ids[np.searchsorted(items, own)].tobytes() for own, _ in filters], pa.binary())})
        return pa.concat_tables([pairs, for_blocks], promote_options="default")
    return run
