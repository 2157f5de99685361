"""Pack tokenized documents into training sequences with little padding.

Documents longer than a sequence are cut at its length.  The pieces are packed over
the histogram of their lengths: longest first, each length into the packs that are
shortest so far.  A whole class of equal packs is filled at a time, so the plan
depends on the number of lengths and not on the number of documents.  Pieces then
find their place by their rank among the pieces of equal length.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialized

#: Words whose ids a Python worker remembers.
KNOWN_WORDS = 700_000
#: Bytes of text that are encoded at a time, but for longer texts.
ENCODED_BYTES = 8 << 20
#: Pieces that one task ranks, on average.
RANKED_ROWS = 50_000

_KEY_SHIFT = 44
_MARKED = r"^(?P<core>[^<]*[0-9A-Za-zÀ-ÖØ-öø-ſ])(?P<mark>[!-/:-@\[-`{-~]+)$"
_SMALL_LETTERS = "^[a-zß-öø-ÿά-ώа-џ]+$"
_WORD_END = "</w>"


class WordTokenizer:
    """Token ids of whole texts, for lower-casing byte-level tokenizers that split at white space.

    Texts repeat most of their words, so each different word of many texts is looked up
    once, and only words not known yet are encoded.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer, self._plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # The other steps leave small letters as they are.
        self._plain.normalizer, self._plain.pre_tokenizer = None, ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self._most = known_words

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        lowered = pa.array([_lowered((t or "").encode()) for t in texts], pa.large_string())
        split = pc.ascii_split_whitespace(lowered)
        words = split.flatten().dictionary_encode()
        _, ends, data = self._ids_of_words(words.dictionary).take(words.indices).buffers()
        bounds, data = np.frombuffer(ends, np.int64)[split.offsets].tolist(), memoryview(data)
        return [data[start:end].tobytes() for start, end in pairwise(bounds)]

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        # A mark after a letter or digit is a token of its own: "word," is "word" and ",".
        marked = pc.extract_regex(words, _MARKED)
        parts = pa.concat_arrays([pc.coalesce(pc.struct_field(marked, "core"), words),
                                  pc.struct_field(marked, "mark").fill_null("")]).dictionary_encode()
        ids = self._ids_of_parts(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], pa.scalar(b"", pa.large_binary()))

    def _ids_of_parts(self, parts: pa.Array) -> pa.Array:
        if len(self._words) > self._most:
            self._words, self._ids = self._words[:0], self._ids[:0]
        at = pc.index_in(parts, self._words)
        ids, new, small = self._ids.take(at), at.is_null(), pc.match_substring_regex(parts, _SMALL_LETTERS)
        for which, encode in ((pc.and_(new, small), self._encode_letters), (pc.and_not(new, small), self._encode_others)):
            words = parts.filter(which)
            found = encode(words.to_pylist())
            ids = pc.replace_with_mask(ids, which, found)
            self._words, self._ids = pa.concat_arrays([self._words, words]), pa.concat_arrays([self._ids, found])
        return ids

    def _encode_letters(self, words: list[str]) -> pa.Array:
        # Many at a time, as one token of each ends it.
        found = (self._plain.encode_batch_fast([some], is_pretokenized=True, add_special_tokens=False)[0].ids
                 for some in _thousands(words))
        ids = np.fromiter(chain.from_iterable(found), "<u4")
        return _binary(ids, np.flatnonzero(self._ends[ids]) + 1)

    def _encode_others(self, words: list[str]) -> pa.Array:
        found = [np.array(e.ids, "<u4") for some in _thousands(words)
                 for e in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        return _binary(np.concatenate([np.array([], "<u4"), *found]), np.cumsum([len(ids) for ids in found]))


def _thousands(words: list[str]) -> Iterator[list[str]]:
    return (words[first:first + 1000] for first in range(0, len(words), 1000))


def _binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``ids``, cut at ``ends``."""
    bounds = np.append(0, 4 * ends).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])


def _lowered(text: bytes) -> bytes:
    """``text`` in lower case, but as it is if it has combining accents (U+0300 to U+036F) or ``<|``.

    Some capitals, such as J with a caron, are one character with their accent only in lower
    case, and the tokenizer joins characters before it lowers them.  Special tokens, such as
    ``<|endoftext|>``, are none in capitals.
    """
    return text if b"\xcc" in text or b"\xcd" in text or b"<|" in text else text.lower()


@cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with the words it has learnt."""
    return WordTokenizer(path)


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int]]:
    """Places for all pieces, as (length, first rank, first sequence, offset).

    From its first rank on, up to the next entry of that length, pieces go to
    consecutive sequences.  Sorted by length and first rank.
    """
    packs: list[tuple[int, int, int]] = []  # minus free space, first sequence, number of sequences
    places, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and -packs[0][0] >= length:
                free, first, count = heapq.heappop(packs)
            else:
                free, first, count = -size, sequences, left
                sequences += left
            used = min(count, left)
            places.append((length, rank, first, size + free))
            if used < count:
                heapq.heappush(packs, (free, first + used, count - used))
            if -free > length:
                heapq.heappush(packs, (free + length, first, used))
            rank, left = rank + used, left - used
    return sorted(places)


def pack_documents(docs: DataFrame, tokenizer_path: str, *, size: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every row of ``docs`` into sequences of at most ``size`` token ids.

    A row's ids are its text's, then ``end_id``; null and empty texts have that
    alone.  Returns one row per piece: the id, ``start`` and ``length`` of the piece
    among its row's ids, ``ids_crc32`` over them, ``doc_tokens``, and where it goes:
    ``sequence_id`` and ``offset``.  Repeated rows are packed each.  Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    pieces = materialized(texts.mapInArrow(
        _cut(tokenizer_path, size, end_id),
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"))

    # At most ``size`` lengths.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = plan_packs(histogram, size)

    # Ranks are counted in parts, as one length may have very many pieces.
    parts = sum(histogram.values()) // RANKED_ROWS + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = dealt.groupBy("length", "part").count().selectExpr(
        "length", "part", "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS before")
    ranked = dealt.join(before, ["length", "part"]).selectExpr(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        "before + row_number() OVER (PARTITION BY length, part ORDER BY doc_id, start) - 1 AS rank")
    return ranked.mapInArrow(
        _place(places), f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long").withColumnRenamed("doc_id", id_col)


def _cut(tokenizer_path: str, size: int, end_id: int):
    def run(batches):
        tokenizer, end = shared_tokenizer(tokenizer_path), array("I", [end_id]).tobytes()
        for batch in batches:
            rows: list[list[int]] = [[], [], [], [], []]
            read = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(read // ENCODED_BYTES)) + 1
            for first, last in pairwise([0, *cuts.tolist(), len(batch)]):
                texts = batch["text"].slice(first, last - first).to_pylist()
                for i, ids in enumerate(tokenizer.encode(texts), first):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, size):
                        piece = ids[4 * start:4 * (start + size)]
                        for column, value in zip(rows, (i, start, len(piece) // 4, crc32(piece), total)):
                            column.append(value)
            numbers = [pa.array(column, pa.int64()) for column in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(numbers[0]), *numbers[1:]],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def _place(places: list[tuple[int, int, int, int]]):
    length, rank, sequence, offset = np.array(places, np.int64).reshape(-1, 4).T
    keys = (length << _KEY_SHIFT) + rank

    def run(batches):
        for batch in batches:
            ranks = batch["rank"].to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << _KEY_SHIFT) + ranks, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + ranks - rank[at]), pa.array(offset[at])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return run
