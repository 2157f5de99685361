"""Signatures of a shingle set: similar sets always share at least one.

The universe of shingle hashes is cut into equal intervals, the segments.  Two
sets whose Jaccard similarity reaches the threshold differ in at most a known
number of elements, their *budget*; so of more segments than that, some segment
holds the same subset in both.

- Sizes are grouped into bands.  A pair meets in the band of its larger set, which
  fixes the number of segments; a smaller set is indexed there as well.
- Allocation by cost: a subset with few elements matches much of the corpus, one
  with many matches little.  Every set ranks its subsets by the same order, most
  elements first, and indexes only the first ``budget + 1``.  Sets that agree in
  all but ``budget`` subsets meet among those (the prefix argument).
- Small sets would get segments of one or two elements.  There each segment is
  larger and indexed with all its one-deletion variants, which also finds subsets
  that differ in one element; so it pays for two differences.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from tessera.llm.word_hashes import mix

#: Bands up to this size use one-deletion variants.
SMALL = 40
#: Ratio between the largest sizes of neighbouring bands.
BAND = 1.6
#: Segments for each needed one; the costliest are left out.
SPARE = 1.2


@cache
def bands(size: int, percent: int) -> tuple[int, ...]:
    """Largest sizes of the bands in which a set of this size meets its partners."""
    found, top, below = [], 4, 0
    while below < size * 100 // percent:
        if top >= size:
            found.append(top)
        below, top = top, int(top * BAND)
    return tuple(found)


def budget(top: int, percent: int) -> int:
    """Most elements in which similar sets of up to ``top`` elements differ."""
    return 2 * top * (100 - percent) // (100 + percent)


def signatures(shingles: np.ndarray, percent: int = 80) -> np.ndarray:
    """Signatures of a sorted set of 64-bit hashes.

    Sets so small that only equal ones are similar have none in their band:
    equal sets are recognised by their fingerprint.
    """
    mixed = mix(shingles)
    found = [np.zeros(0, np.uint64)]
    for top in bands(len(shingles), percent):
        most = budget(top, percent)
        if most:
            cut = _with_deletions if top <= SMALL else _largest_subsets
            found.append(cut(shingles, mixed, top, most, percent))
    return np.unique(np.concatenate(found))


@cache
def _edges(segments: int) -> np.ndarray:
    step = np.uint64(((1 << 64) - 1) // segments)
    return np.arange(1, segments, dtype=np.uint64) * step


def _cuts(shingles: np.ndarray, segments: int) -> np.ndarray:
    return np.concatenate(([0], np.searchsorted(shingles, _edges(segments)), [len(shingles)]))


def _largest_subsets(shingles: np.ndarray, mixed: np.ndarray, top: int, most: int,
                     percent: int) -> np.ndarray:
    # A partner may be larger by 100 / percent.
    need = min(most, len(shingles) * (100 - percent) // percent) + 1
    segments = int(SPARE * (most + 1)) + 1
    cuts = _cuts(shingles, segments)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed)))
    places = np.arange(1, segments + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    names = mix(sums[cuts[1:]] - sums[cuts[:-1]] + places + np.uint64(top))
    rank = (255 - np.minimum(np.diff(cuts), 255)).astype(np.uint64) << np.uint64(56)
    return np.partition(rank | (names >> np.uint64(8)), need - 1)[:need]


def _with_deletions(shingles: np.ndarray, mixed: np.ndarray, top: int, most: int,
                    percent: int) -> np.ndarray:
    segments = most // 2 + 1
    cuts = _cuts(shingles, segments)
    found = []
    for i in range(segments):
        own = mixed[cuts[i]:cuts[i + 1]]
        total = own.sum(dtype=np.uint64)
        place = np.uint64((top << 20 | i + 1) * 0xA24BAED4963EE407 & (1 << 64) - 1)
        found.append(mix(np.append(total - own, total) + place))
    return np.concatenate(found)
