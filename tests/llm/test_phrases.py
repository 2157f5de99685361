"""Phrases against plain counting, and filters that lose nothing."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import phrases, quotient_filter
from tessera.llm.phrases import mine_phrases


def plain_phrases(rows, least, longest, top):
    """All phrases of each language by counting every run of words."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return found


@pytest.mark.parametrize("least, longest, top, block", [(2, 4, 2000, 300), (3, 5, 7, 8 << 20), (9, 2, 40, 1)])
def test_phrases_equal_plain_counting(spark, monkeypatch, least, longest, top, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    monkeypatch.setattr(phrases, "SLICE_PLACES", 500)
    monkeypatch.setattr(phrases, "RANKED_ROWS", 50)
    rng = random.Random(least)
    words = ["a", "b", "A", "the", "çok", "日本", "é", "x-y", "'s"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ;"]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 40))),
             rng.choice(["en", "en", "de", "", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("one two " * 500, "en"), ("word" * 2000, "fr")] + [("same old words", "fr")] * 9
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS a", "2 AS block", "3 AS phrase")
    found = [tuple(r) for r in mine_phrases(docs.repartition(3), least=least, longest=longest, top=top).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_phrases(rows, least, longest, top)


def test_no_rows_and_no_frequent_phrases(spark):
    docs = spark.createDataFrame([("only words once", "en"), (None, None)], "text string, lang string")
    assert mine_phrases(docs).count() == 0
    assert mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width", [2, 9, 35, 36, 64])
def test_filters_keep_every_item_and_count(width):
    rng = np.random.default_rng(width)
    for n in (0, 1, 3, 3000):
        drawn = np.unique(rng.integers(0, 2**width, n, np.uint64, endpoint=False)) if width < 64 else \
            np.unique(rng.integers(0, 2**64 - 1, n, np.uint64))
        items = np.sort(quotient_filter.scramble(drawn, width))
        assert len(np.unique(items)) == len(drawn)
        assert sorted(quotient_filter.unscramble(items, width).tolist()) == drawn.tolist()
        counts = rng.choice([1, 2, 254, 255, 256, 2**40], len(items))
        for low in {0, int(items[0]) if n else 0}:
            back, back_counts = quotient_filter.unpack(quotient_filter.pack(items, counts, low), low)
            assert back.tolist() == items.tolist() and back_counts.tolist() == counts.tolist()
        merged, sums = quotient_filter.merge([(items, counts), (items[::2], counts[::2])])
        assert merged.tolist() == items.tolist() and sums[::2].tolist() == (2 * counts[::2]).tolist()
