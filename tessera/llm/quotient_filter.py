"""Counting quotient filters: compact sorted counters that lose nothing.

An item is a number of a known width.  It is scrambled by a permutation that can be
undone, so that items spread evenly, and then split: the upper part, the quotient, says
where in the filter it lies and is kept as one bit an item and one a quotient; only the
lower part, the remainder, is stored.  As no bit is dropped, counts are exact, and filters
merge like sorted lists.
"""

from __future__ import annotations

import numpy as np

_ODD = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_REMAINDERS = {8: np.dtype("u1"), 16: np.dtype("<u2"), 32: np.dtype("<u4"), 64: np.dtype("<u8")}


def scramble(items: np.ndarray, width: int) -> np.ndarray:
    """A permutation of the numbers below ``2**width``."""
    mask, half = np.uint64(2**width - 1), np.uint64((width + 1) // 2)
    for odd in _ODD:
        items = (items * np.uint64(odd)) & mask
        items = items ^ (items >> half)
    return items


def unscramble(items: np.ndarray, width: int) -> np.ndarray:
    """The numbers that ``scramble`` got."""
    mask, half = np.uint64(2**width - 1), np.uint64((width + 1) // 2)
    for odd in reversed(_ODD):
        items = items ^ (items >> half)
        items = (items * np.uint64(pow(odd, -1, 1 << 64))) & mask
    return items


def pack(items: np.ndarray, counts: np.ndarray, low: int) -> tuple[int, bytes, bytes, bytes]:
    """A filter of sorted distinct scrambled ``items``, all ``low`` or more.

    Returns the remainders' bits, the quotients, the remainders and the counts.
    """
    items = items - np.uint64(low)
    # Remainders just so wide that there is about one quotient for each item or two.
    spread = int(items[-1]).bit_length() - len(items).bit_length() if len(items) else 0
    bits = next((b for b in _REMAINDERS if b >= spread), 64)
    quotients = (items >> np.uint64(bits)).astype(np.int64)
    ones = np.zeros(int(quotients[-1]) + len(items) + 1 if len(items) else 0, bool)
    ones[quotients + np.arange(len(items))] = True
    small = np.minimum(counts, 255).astype(np.uint8)
    return (bits, np.packbits(ones).tobytes(), items.astype(_REMAINDERS[bits]).tobytes(),
            small.tobytes() + counts[counts >= 255].astype("<i8").tobytes())


def unpack(packed: tuple[int, bytes, bytes, bytes], low: int) -> tuple[np.ndarray, np.ndarray]:
    """The items and counts that ``pack`` got."""
    bits, quotients, remainders, stored = packed
    items = np.frombuffer(remainders, _REMAINDERS[bits]).astype(np.uint64)
    n = len(items)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))
    items += (ones - np.arange(n)).astype(np.uint64) << np.uint64(bits)
    counts = np.frombuffer(stored, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(stored, "<i8", offset=n)
    return items + np.uint64(low), counts


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The items of several unpacked filters, sorted and distinct, with their counts added up."""
    items = np.concatenate([f[0] for f in filters])
    order = np.argsort(items, kind="stable")
    items = items[order]
    first = np.flatnonzero(np.append(True, items[1:] != items[:-1])) if len(items) else np.zeros(0, np.int64)
    counts = np.concatenate([f[1] for f in filters])[order]
    return items[first], np.add.reduceat(counts, first) if len(first) else counts
