"""Exact duplicates of texts, ignoring white space, with a two-pass Bloom filter.

The first pass counts how often each cell of a hashed bit array is hit and keeps
the cells hit twice or more as bitmaps.  The second pass looks every row up: a row
with a cell hit only once has no copy and passes straight through.  Only the other
rows are shuffled by digest, where copies are told from chance collisions.

The filter's size is bounded, so it can be broadcast at any input size.  Past about
30 million rows it lets more single rows through to the shuffle; results stay equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialized

#: Bits of one bitmap, as Spark's bitmap functions lay them out.
BLOCK_BITS = 32768
#: At most 64 MB of bitmaps.
MOST_BLOCKS = 16384
#: Cells for each row, below the bound.
CELLS_PER_ROW = 16

_WHITE = (" ", "\t", "\n", "\v", "\f", "\r")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as 32 bytes; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in _WHITE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return F.unhex(F.sha2(text.cast("binary"), 256))


def duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of equal texts stays, for every row of ``docs``.

    Returns the id, ``keep_id`` (the row with the longest original text, then the
    smallest id), ``group_size``, ``kept`` and ``text_sha256``.  Rows that share an
    id and a text stay or go together.  Null ids rank last.  Other columns are ignored.
    """
    rows, filled = _digests_and_filter(docs, id_col, text_col)
    looked_up = with_repeats(rows, filled)
    single = looked_up.where("NOT maybe_repeated").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "digest")
    several = looked_up.where("maybe_repeated")
    found = several.join(_keepers(several), "digest").select("doc_id", "keep_id", "group_size", "digest")
    return single.unionByName(found).select(
        F.col("doc_id").alias(id_col), "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row repeats; columns as they came.

    Rows that cannot have a copy are not shuffled.
    """
    rows, filled = _digests_and_filter(docs, id_col, text_col)
    keepers = _keepers(with_repeats(rows, filled).where("maybe_repeated")).select("digest", "keep_id")
    whole = with_repeats(docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
                                      text_digest(F.col(text_col)).alias("digest")), filled)
    several = whole.where("maybe_repeated").alias("r").join(
        keepers.alias("k"), F.expr("r.digest = k.digest AND r.doc_id <=> k.keep_id"), "left_semi")
    return whole.where("NOT maybe_repeated").select("row.*").unionAll(several.select("row.*"))


def _digests_and_filter(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    text = F.col(text_col)
    rows = materialized(docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
        text_digest(text).alias("digest")))
    return rows, repeat_filter(rows)


def repeat_filter(rows: DataFrame) -> DataFrame:
    """Bitmaps of the cells that several of the rows' ``digest`` values hit.

    ``rows`` is read twice, so it should be stored.
    """
    blocks = min(MOST_BLOCKS, rows.count() * CELLS_PER_ROW // BLOCK_BITS + 1)
    hits = (rows.select(_block(blocks), F.explode(F.array(_cell(1), _cell(2))).alias("cell"))
            .groupBy("block", "cell").count().where("count > 1"))
    bitmaps = hits.groupBy("block").agg(F.bitmap_construct_agg(F.col("cell")).alias("repeated"))
    return materialized(bitmaps.withColumn("blocks", F.lit(blocks)))


def _block(blocks: int | Column) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(blocks) if isinstance(blocks, int) else blocks).alias("block")


def _cell(number: int) -> Column:
    # Two different cells, so that a row never hits one cell twice.
    half = BLOCK_BITS // 2
    return F.pmod(F.xxhash64(F.lit(number), "digest"), F.lit(half)) + F.lit((number - 1) * half)


def with_repeats(rows: DataFrame, filled: DataFrame) -> DataFrame:
    """Add ``maybe_repeated``: false only for rows whose digest is surely single."""
    def hit(number: int) -> Column:
        byte = F.conv(F.hex(F.substring("repeated", F.floor(_cell(number) / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), F.pmod(_cell(number), F.lit(8)).cast("int")) == 1

    first = filled.select("blocks").first()
    found = rows.withColumn("block", _block(first["blocks"] if first else 1))
    # At most MOST_BLOCKS bitmaps of 4 KB each.
    return (found.join(F.broadcast(filled.drop("blocks")), "block", "left")
            .withColumn("maybe_repeated", F.coalesce(hit(1) & hit(2), F.lit(False)))
            .drop("repeated", "block"))


def _keepers(rows: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    return rows.groupBy("digest").agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
