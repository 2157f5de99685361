"""Encode texts to the pieces of a SentencePiece BPE vocabulary, and decode them.

A text starts as its characters.  Of all neighbours that together are a piece, those
whose piece has the best score are joined first, the leftmost of equal ones, until none
are left: a score is the piece's rank in the order of merges.  Characters without a piece
are written as the pieces of their bytes, so that decoding gives back every text exactly.
"""

from __future__ import annotations

import heapq
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Encoded words that a Python worker remembers.
KNOWN_WORDS = 700_000

_SPACE = "▁"
# Ways to cut a text, finest first; one is exact if no piece goes across its cuts.
_MARKS = r"\x00-\x1f!-@\[-`{-\xbf\u2000-\u206f"
_CUTS = (re.compile(f" *[^ {_MARKS}]+| *[{_MARKS}]+| +"), re.compile(" *[^ ]+| +"), re.compile(".+", re.S))
#: Characters from which a word's merges are kept in a heap, which is slower for short ones.
_LONG = 200
_NONE = float("inf")


class PieceEncoder:
    """Segmentation of texts into the pieces of a vocabulary, by merges in order of score."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int]):
        """``pieces`` has text and score by id (an empty text for ids that are never matched)."""
        self._texts = [text.replace(_SPACE, " ").encode() for text, _ in pieces]
        for value, i in enumerate(byte_ids):
            self._texts[i] = bytes([value])
        self._byte_ids = byte_ids
        usable = [(text.replace(_SPACE, " "), i, score) for i, (text, score) in enumerate(pieces) if text]
        self._ids = {text: i for text, i, _ in usable}
        self._ranks = {text: -score for text, _, score in usable}
        self._cut = next(cut for cut in _CUTS if all(cut.fullmatch(text) and len(cut.findall(text)) == 1
                                                     for text in self._ids))
        self._known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> PieceEncoder:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
        return cls([("" if i in special else model.id_to_piece(i), model.get_score(i)) for i in ids],
                   [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, to which a leading space is added."""
        words = self._cut.findall(" " + text)
        known = self._known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = array("i", self._word_ids(word)).tobytes()
        return np.frombuffer(b"".join([known[word] for word in words]), np.int32)

    def decode(self, ids) -> str:
        """The text that ``encode`` got."""
        return b"".join([self._texts[i] for i in ids]).decode("utf-8", "replace")[1:]

    def _word_ids(self, word: str) -> list[int]:
        ids: list[int] = []
        for part in self._merge(word) if len(word) < _LONG else self._merge_long(word):
            piece = self._ids.get(part)
            ids += [self._byte_ids[b] for b in part.encode()] if piece is None else [piece]
        return ids

    def _merge(self, word: str) -> list[str]:
        rank = self._ranks.get
        parts = list(word)
        ranks = [rank(a + b, _NONE) for a, b in zip(parts, parts[1:])]  # of each part with the next
        while ranks and (least := min(ranks)) < _NONE:
            i = ranks.index(least)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], _NONE)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], _NONE)
        return parts

    def _merge_long(self, word: str) -> list[str]:
        """The same merges in a time that hardly grows faster than the word."""
        parts, n = list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[float, int, int]] = []  # rank, first part and length of the merged one

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < n and (rank := self._ranks.get(parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (rank, i, len(parts[i]) + len(parts[j])))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            _, i, length = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j >= n or len(parts[i]) + len(parts[j]) != length:
                continue  # one of the two has been merged with another part
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [part for part in parts if part]


@cache
def shared_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, with the words it has seen."""
    return PieceEncoder.from_file(path)


def encode_texts(docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``token_ids`` of every row; null and empty texts have a space's."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches):
        encoder = shared_encoder(model_path)
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500)
                ids = [encoder.encode(text.as_py() or "") for text in some["text"]]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["doc_id", "token_ids"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, token_ids array<int>").withColumnRenamed("doc_id", id_col)


def decode_texts(tokens: DataFrame, model_path: str, *, ids_col: str = "token_ids",
                 text_col: str = "text") -> DataFrame:
    """``tokens`` with the text of its ids in ``text_col``; null ids have a null text."""
    @F.pandas_udf("string")
    def decode(ids):
        encoder = shared_encoder(model_path)
        return ids.map(lambda row: None if row is None else encoder.decode(row))

    return tokens.withColumn(text_col, decode(F.col(ids_col)))
