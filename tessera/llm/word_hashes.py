"""Hash the words of many texts at once, straight from an Arrow column's bytes.

A word is a run of characters other than space and ``\\t\\n\\v\\f\\r``; ``A-Z``
count as lower case.  Hashes are 64 bits wide and depend on the word alone, so
they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed in one go; a longer text is hashed alone.
GROUP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_WHITE = (32, 9, 10, 11, 12, 13)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    codes[list(_WHITE)] = 0
    return codes


_CODES = _byte_codes()
_LETTER_CODES = np.where([chr(c).isalpha() or c > 127 for c in range(256)], _CODES, np.uint64(0))
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, GROUP_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def text_groups(column: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into groups of at most ``size`` bytes or one text.

    Yields the position of the group's first text, the group's bytes and each
    text's start among them (with the end as last element).  Nulls are empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a group's words, each text's first word (end last), and each word's first byte."""
    codes = _CODES[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), starts
    up, down = _powers(len(data))
    codes *= up[:len(data)]
    hashes = mix(np.add.reduceat(codes, starts) * down[starts])
    return hashes, np.searchsorted(starts, bounds), starts


def letter_prefix_hashes(data: np.ndarray, bounds: np.ndarray,
                         lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first bytes of every run of letters, and the text each belongs to.

    Runs shorter than a length have no hash for it; length 0 stands for the whole run.
    """
    codes = _LETTER_CODES[data]
    inside = codes != 0
    change = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    inner = np.unique(inner[inside[inner - 1] & inside[inner]])  # a text ends where the next begins
    change = np.sort(np.concatenate((change, inner, inner)))
    starts, ends = change[::2], change[1::2]
    up, down = _powers(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * up[:len(data)])))
    owner = np.searchsorted(bounds, starts, "right") - 1
    found, owners = [], []
    for length in lengths:
        long = ends - starts >= length
        first = starts[long]
        last = first + length if length else ends
        found.append(mix((sums[last] - sums[first]) * down[first] + np.uint64(length)))
        owners.append(owner[long])
    return np.concatenate(found), np.concatenate(owners)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words; empty when there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out *= np.uint64(_BASE)
        out += words[j:j + n]
    return mix(out)
