"""Hashed features of the letters in texts: whole words and the ways they begin."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tessera.llm.word_hashes import letter_prefix_hashes, text_groups

#: Bytes of a word's beginning that are features of their own; 0 is the whole word.
PREFIXES = (0, 4, 5, 6, 7, 8)
BUCKETS = 1 << 20


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Feature buckets of a group of texts, as (texts in it, text of each feature, bucket)."""
    for _, data, bounds in text_groups(column):
        hashes, owner = letter_prefix_hashes(data, bounds, PREFIXES)
        yield len(bounds) - 1, owner, (hashes & np.uint64(BUCKETS - 1)).astype(np.int32)
