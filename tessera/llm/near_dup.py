"""Near-duplicate documents: an exact Jaccard join over word shingles.

1. Documents with equal shingle sets share a fingerprint and count as one set.
2. ``jaccard_index`` gives each set signatures such that similar sets share one.
   Sets that meet in a signature form *families*; all links lie inside them.
3. A family's texts meet in one task, which computes the exact similarities that
   its components need.  A family too large for one task is dealt out in blocks.

Nothing is lost on the way: the index misses no similar pair, and every link is
checked on the whole shingle sets (as 64-bit hashes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.jaccard_index import signatures
from tessera.llm.word_hashes import mix, text_groups, window_hashes, word_hashes
from tessera.session import materialized

#: Shingles of a family that one task compares at once (8 bytes each).
FAMILY_SHINGLES = 4_000_000
#: Sets that every block of a large family holds, so that its blocks join up.
PIVOTS = 8


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``words``-word shingles.

    A shorter text has one shingle, all its words; one without words has none.
    """
    for _, data, bounds in text_groups(column):
        hashes, first, _ = word_hashes(data, bounds)
        windows = window_hashes(hashes, words)
        for start, end in zip(first[:-1], first[1:]):
            if end - start >= words:
                found = np.sort(windows[start:end - words + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield window_hashes(hashes[start:end], end - start) if end > start else hashes[:0]


def fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80,
                    family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """Component of every document under links of at least ``percent`` similarity.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of the
    shingle set) and ``component_id`` (smallest id reachable over links, itself
    included).  Null, empty and blank texts have no shingles and link with
    nothing, nor do rows without an id.  Repeated rows link with each other.  Rows that
    share an id but not a text are linked each by its own text.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_hash"))
    sized = materialized(texts.mapInArrow(
        _measure(words), "doc_id long, text_hash long, n_shingles long, set_key long"))
    linkable = "n_shingles > 0 AND doc_id IS NOT NULL"
    filled = sized.where(linkable)
    # An id alone may stand for several texts.
    sets = filled.groupBy("set_key").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"),
                                         F.first("n_shingles").alias("n_shingles"))

    met = texts.where("doc_id IS NOT NULL").select("text").mapInArrow(_index(words, percent), "signature long, set_key long")
    pivot = F.expr("min(set_key) OVER (PARTITION BY signature)")
    edges = met.select(F.col("set_key").alias("a"), pivot.alias("b")).where("a <> b")
    families = materialized(connected_components(edges).selectExpr("node AS set_key", "component AS family"))
    linked = _links(texts, sets, families, words, percent, family_shingles)

    groups = (sets.join(linked, "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    least = groups.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    known = groups.join(least, "component").select("set_key", "component_id")
    return (filled.join(known, "set_key").select("doc_id", "n_shingles", "component_id")
            .unionByName(sized.where(f"NOT ({linkable})")
                         .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
            .withColumnRenamed("doc_id", id_col))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates."""
    id_col = options.get("id_col", "doc_id")
    found = near_duplicates(docs, **options)
    kept = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(
        F.col(id_col).alias("_kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")


def _measure(words: int):
    def run(batches):
        for batch in batches:
            sizes, keys = [], []
            for found in shingle_sets(batch["text"], words):
                sizes.append(len(found))
                keys.append(fingerprint(found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                ["doc_id", "text_hash", "n_shingles", "set_key"])
    return run


def _index(words: int, percent: int):
    def rows(found, keys):
        own = np.repeat(np.array(keys, np.int64), [len(x) for x in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found).view(np.int64)), pa.array(own)], ["signature", "set_key"])

    def run(batches):
        for batch in batches:
            found, keys, held = [], [], 0
            for shingles in shingle_sets(batch["text"], words):
                found.append(signatures(shingles, percent))
                keys.append(fingerprint(shingles))
                held += len(found[-1])
                if held > 100_000:
                    yield rows(found, keys)
                    found, keys, held = [], [], 0
            if held:
                yield rows(found, keys)
    return run


def _links(texts: DataFrame, sets: DataFrame, families: DataFrame, words: int, percent: int,
           most: int) -> DataFrame:
    """Component of every set that has a family, as ``set_key`` and ``component``."""
    members = families.join(sets, "set_key")
    weight = members.groupBy("family").agg(F.sum("n_shingles").alias("weight"))
    members = materialized(members.join(weight, "family").select(
        "family", "set_key", "first.*",
        F.ceil(F.col("weight") / most).cast("long").alias("blocks")))
    whole = materialized(members.join(texts, ["doc_id", "text_hash"]).select(
        "family", "set_key", "blocks", "text",
        F.expr("pmod(xxhash64(set_key), blocks)").alias("block")))
    compare = _compare(words, percent)
    schema = "set_key long, component long"
    pairs = (whole.where("blocks = 1").select("family", "block", "set_key", "text")
             .groupBy("family", "block").applyInArrow(compare, schema))
    large = whole.where("blocks > 1")
    if large.isEmpty():
        return pairs

    # Blocks of a large family share a few sets, which joins most of it at once.
    picks = F.array_distinct(F.array(*[F.min_by("set_key", F.xxhash64("set_key", F.lit(i)))
                                       for i in range(PIVOTS)]))
    shared = (members.where("blocks > 1").groupBy("family").agg(picks.alias("keys"))
              .select(F.explode("keys").alias("set_key")))
    spread = (large.join(shared, "set_key")
              .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))))
    first = materialized(large.unionByName(spread).select("family", "block", "set_key", "text")
                         .groupBy("family", "block").applyInArrow(compare, schema))
    labels = materialized(_labels(members.where("blocks > 1"), first))

    # What the largest component left out is compared with every block.
    size = labels.groupBy("family", "component").agg(F.count("*").alias("n"))
    main = size.groupBy("family").agg(F.max_by("component", "n").alias("main"))
    rest = labels.join(main, "family").where("component <> main").select("set_key")
    left = large.join(rest, "set_key").withColumn("part", F.col("block"))
    left = left.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
    parts = left.select("family", "block", "part").distinct()
    against = large.join(parts, ["family", "block"])
    second = (left.select("family", "block", "part", "set_key", "text")
              .unionByName(against.select("family", "block", "part", "set_key", "text"))
              .groupBy("family", "block", "part").applyInArrow(compare, schema))
    return pairs.unionByName(_labels(members.where("blocks > 1"), first.unionByName(second))
                             .select("set_key", "component"))


def _labels(members: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links.selectExpr("set_key AS a", "component AS b"))
    return (members.join(found, members["set_key"] == found["node"], "left")
            .select("family", "set_key", F.coalesce("component", "set_key").alias("component")))


def _compare(words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        keys = table["set_key"].to_numpy()
        _, once = np.unique(keys, return_index=True)
        table, keys = table.take(once), keys[once]
        sets = [s for chunk in table["text"].chunks for s in shingle_sets(chunk, words)]
        return pa.table({"set_key": keys, "component": keys[linked_sets(sets, percent)]})
    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each set, as the position of the component's first set.

    Each step takes a set outside the largest component and counts what it shares
    with every other set.  Sets inside the largest component need no step of their
    own: a link between two of them joins nothing, and any other link is found
    from its other end.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[ids] > 1
    ids, owners = ids[common], owners[common]
    own = np.searchsorted(owners, np.arange(len(sets) + 1))
    order = np.argsort(ids, kind="stable")
    posted, at = owners[order], np.searchsorted(ids[order], np.arange(len(counts) + 1))

    label = np.arange(len(sets))
    members = np.ones(len(sets), np.int64)
    waiting = np.ones(len(sets), bool)
    while True:
        open_ones = np.flatnonzero(waiting & (label != members.argmax()))
        if not len(open_ones):
            return label
        one = open_ones[0]
        waiting[one] = False
        mine = ids[own[one]:own[one + 1]]
        lengths = at[mine + 1] - at[mine]
        places = np.repeat(at[mine] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        shared = np.bincount(posted[places + np.arange(len(places))], minlength=len(sets))
        links = 100 * shared >= percent * (sizes + sizes[one] - shared)
        links[one] = True
        joined = np.unique(label[links])
        if len(joined) > 1:
            total = members[joined].sum()
            members[joined] = 0
            members[joined[0]] = total
            label[np.isin(label, joined)] = joined[0]
