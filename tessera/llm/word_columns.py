"""The words of many texts as one Arrow column, cut from the texts' bytes at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Every byte, with ``A-Z`` as lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_column(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Runs of the bytes marked in ``inside`` and where each begins; none goes beyond its text.

    ``data`` has the texts' UTF-8 bytes and ``bounds`` where each text starts, the end last.
    ``A-Z`` become lower case.
    """
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    letters = LOWER[data[inside]]
    ends = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return words, starts
