"""Encode texts to the ids of a byte-level BPE vocabulary, and decode them.

A text is first cut into slices: a contraction's end, letters, digits or other signs with
the space before them, or white space.  The cuts come from a small automaton over classes
of characters.  Each character is a function from the state before it to the state after
it, and as functions can be joined in any order, the states of a whole group of texts are
found block by block at once, without a regular expression.  Each new slice's bytes are
then merged by rank; a worker remembers what it has merged.
"""

from __future__ import annotations

import base64
import heapq
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.word_hashes import text_groups

#: Merged slices that a Python worker remembers, and the longest of these in bytes.
KNOWN_SLICES, KNOWN_BYTES = 300_000, 64

# Kinds of characters.  White space is INNER before other white space or the text's end;
# before anything else it is a JOINING space or a LONE sign.  An apostrophe that may begin
# a contraction of one or two letters has a kind of its own.
_OTHER, _LETTER, _NUMBER, _INNER, _JOINING, _LONE, _ONE_LETTER, _TWO_LETTERS = range(8)
_FIRST = 8  # added for a text's first character
# States: what the slice so far is.  OVER: complete; ONE and TWO: letters still missing.
_OTHERS, _LETTERS, _NUMBERS, _WHITE, _JOIN, _OVER, _ONE, _TWO = range(8)
_BLOCK = 256


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """State after each (kind, state before), and whether a slice begins there."""
    # By kind: the state that a new slice gets, and those that the character continues.
    rules = {
        _OTHER: (_OTHERS, {_OTHERS: _OTHERS, _JOIN: _OTHERS}),
        _LETTER: (_LETTERS, {_LETTERS: _LETTERS, _JOIN: _LETTERS, _ONE: _OVER, _TWO: _ONE}),
        _NUMBER: (_NUMBERS, {_NUMBERS: _NUMBERS, _JOIN: _NUMBERS}),
        _INNER: (_WHITE, {_WHITE: _WHITE}),
        _JOINING: (_JOIN, {}),
        _LONE: (_OVER, {}),
        _ONE_LETTER: (_ONE, {_OTHERS: _OTHERS, _JOIN: _OTHERS}),
        _TWO_LETTERS: (_TWO, {_OTHERS: _OTHERS, _JOIN: _OTHERS}),
    }
    after, begins = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    for kind, (new, continued) in rules.items():
        after[[kind, kind + _FIRST]] = new
        for state, following in continued.items():
            after[kind, state], begins[kind, state] = following, False
    return after.ravel(), begins.ravel()


_AFTER, _BEGINS = _automaton()


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point, by the tokenizer library's own Unicode tables."""
    import tiktoken

    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_LONE, r"\s+")):
        found = tiktoken.Encoding(pattern, pat_str=pattern, special_tokens={},
                                  mergeable_ranks={bytes([b]): b for b in range(256)}).encode_ordinary(every)
        kinds[np.frombuffer(bytes(found).decode().encode("utf-32-le"), np.uint32)] = kind
    return kinds


def _states(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before each character."""
    n = len(symbols)
    rows = -(-n // _BLOCK)
    steps = np.zeros(rows * _BLOCK, np.int16)
    steps[:n] = symbols * 8
    steps = np.ascontiguousarray(steps.reshape(rows, _BLOCK).T)
    # Each block as one function of the state before it.
    joined = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for step in steps:
        joined = _AFTER[step[:, None] + joined]
    reach = 1
    while reach < rows:  # each joined with all blocks before it, in doubling steps
        joined[reach:] = np.take_along_axis(joined[reach:], joined[:-reach], 1)
        reach *= 2
    state = np.concatenate((np.full(1, _OVER, np.uint8), joined[:-1, _OVER]))
    before = np.empty((_BLOCK, rows), np.uint8)
    for i, step in enumerate(steps):
        before[i] = state
        state = _AFTER[step + state]
    return before.T.ravel()[:n]


def slice_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First byte of every slice of some texts, given their UTF-8 bytes and where each text starts."""
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(points) + 2, bool)
    first[np.searchsorted(at, bounds)] = True
    first[len(points):] = True
    kinds = _kinds()[points]

    white = np.append(kinds == _LONE, True)
    ends = first[1:-1]  # the text ends with this character
    kinds[white[:-1] & (points == 32)] = _JOINING
    kinds[white[:-1] & (white[1:] | ends)] = _INNER

    quote = np.flatnonzero((points == 39) & ~ends)
    one, two = (np.append(points, [0, 0])[quote + k] for k in (1, 2))
    kinds[quote[np.isin(one, list(map(ord, "stmd")))]] = _ONE_LETTER
    pairs = [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]
    kinds[quote[np.isin(one << 8 | two, pairs) & (one < 128) & (two < 128) & ~first[quote + 2]]] = _TWO_LETTERS

    symbols = kinds + _FIRST * first[:-2].astype(np.uint8)
    return at[_BEGINS[symbols * np.int16(8) + _states(symbols)]]


class ByteEncoder:
    """The vocabulary of a rank file: a line each with a token's bytes in base 64 and its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._known: dict[bytes, np.ndarray] = {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens], np.int32)

    @classmethod
    def from_file(cls, path: str) -> ByteEncoder:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts, one after the other, and where each text's begin."""
        starts = slice_starts(data, bounds)
        slices = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        which = slices.indices.to_numpy()
        found = [self._slice_ids(part) for part in slices.dictionary.to_pylist()]
        sizes = np.array([len(ids) for ids in found], np.int64)
        before = np.cumsum(sizes) - sizes
        sizes = sizes[which]
        ends = np.append(0, np.cumsum(sizes))
        flat = np.concatenate([np.zeros(0, np.int32), *found])
        ids = flat[np.repeat(before[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, bounds)]

    def _slice_ids(self, part: bytes) -> np.ndarray:
        ids = self._known.get(part)
        if ids is None:
            whole = self._ranks.get(part)
            ids = np.array(self._merge(part) if whole is None else [whole], np.int32)
            if len(part) <= KNOWN_BYTES:
                if len(self._known) >= KNOWN_SLICES:
                    self._known.clear()
                self._known[part] = ids
        return ids

    def _merge(self, part: bytes) -> list[int]:
        """Merge the neighbours of least rank, the leftmost of equal ones, until none are a token."""
        n = len(part)
        end = list(range(1, n + 1))  # where the token that starts at a byte ends; 0 if none does
        before = list(range(-1, n))
        rank = self._ranks.get
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(part[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = end[i]
            if not j or j >= n or end[j] != stop:
                continue  # one of the two has been merged with another neighbour
            end[i], end[j], before[stop] = stop, 0, i
            if i and (r := rank(part[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
            if stop < n and (r := rank(part[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        return [self._ranks[part[i:stop]] for i, stop in enumerate(end) if stop]


@cache
def shared_encoder(path: str) -> ByteEncoder:
    """One encoder for all tasks of a Python worker, with the slices it has merged."""
    return ByteEncoder.from_file(path)


def encode_texts(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row, its text's ``token_ids`` and ``starts``.

    ``starts`` has the byte of the text's UTF-8 form at which each token begins, so that a
    part of the tokens can be traced to its place in the text.  Null and empty texts have no
    tokens; repeated rows are encoded each.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches):
        encoder = shared_encoder(ranks_path)
        for batch in batches:
            for first, data, bounds in text_groups(batch["text"]):
                ids, at = encoder.encode(data, bounds)
                lengths = encoder.lengths[ids]
                starts = np.cumsum(lengths, dtype=np.int64) - lengths
                starts -= np.repeat(bounds[:-1], np.diff(at))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(bounds) - 1),
                     *(pa.ListArray.from_arrays(at.astype(np.int32), pa.array(c, pa.int32())) for c in (ids, starts))],
                    ["doc_id", "token_ids", "starts"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, token_ids array<int>, starts array<int>").withColumnRenamed(
        "doc_id", id_col)


def decode_tokens(tokens: DataFrame, ranks_path: str, *, ids_col: str = "token_ids",
                  bytes_col: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that its ids stand for in ``bytes_col``; null ids have null bytes.

    The bytes of a whole text's ids are its UTF-8 form.
    """
    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        missing = ids.is_null()
        ids = ids.fill_null([]) if ids.null_count else ids
        at = ids.offsets.to_numpy()
        found = shared_encoder(ranks_path).tokens.take(ids.values.slice(at[0], at[-1] - at[0]))
        _, ends, data = found.buffers()
        ends = np.frombuffer(ends, np.int64)[at - at[0]]
        whole = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data])
        return pa.compute.if_else(missing, None, whole).cast(pa.binary())

    return tokens.withColumn(bytes_col, decode(F.col(ids_col)))
