"""Near-duplicate components against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from tessera.llm.jaccard_index import signatures
from tessera.llm.near_dup import keep_one_of_each, linked_sets, near_duplicates


def shingles(text):
    words = (text or "").translate({ord(c): " " for c in "\t\n\v\f\r"}).split(" ")
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words if w]
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return {i: (len(sets[i]), low[i]) for i in sets}


def made_up_corpus(seed, groups=12):
    """Invented texts: groups of edited copies of every length, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=40)
    texts = [None, "", " \t\n", "one", "One", "one two three four", "one two three four five",
             "ÄÖ é x", "same same same same same same same same", "x" * 3000]
    for _ in range(groups):
        base = rng.choices(words, k=rng.choice([6, 9, 14, 25, 45, 60, 120, 400]))
        if rng.random() < 0.4:
            base[3:3] = passage
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choices(words, k=rng.choice([0, 1, 2]))
            texts.append(rng.choice([" ", "\n", "  "]).join(copy).upper() if rng.random() < 0.2
                         else " ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("most", [4_000_000, 150])
def test_components_equal_brute_force(spark, most):
    rows = made_up_corpus(most)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "id")
    found = near_duplicates(docs, id_col="id", family_shingles=most).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(rows)


def test_similar_sets_share_a_signature_at_every_size():
    rng = np.random.default_rng(5)
    for size in [4, 5, 6, 9, 10, 19, 20, 33, 39, 40, 41, 42, 55, 56, 57, 90, 200, 700, 3000]:
        for _ in range(30):
            base = rng.integers(0, 1 << 64, size * 2, dtype=np.uint64)
            extra = int(rng.integers(0, size // 4 + 1))
            union = size + extra
            both = -(-80 * union // 100)
            if both > size:
                continue
            one, other = np.unique(base[:size]), np.unique(np.append(base[:both], base[size:union]))
            if 100 * both < 80 * len(np.union1d(one, other)):
                continue
            if len(np.setxor1d(one, other)):
                assert np.intersect1d(signatures(one), signatures(other)).size


def test_links_join_over_a_middle_set():
    a = np.arange(100, dtype=np.uint64)
    assert linked_sets([a, a[12:], a[24:], a[60:]], 80).tolist() == [0, 0, 0, 3]


def test_one_row_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "a"), (1, text + " more", None), (2, "something else", "b"), (4, None, "c"), (None, text, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["component_id"] or "" for r in kept.collect()) == ["", "b", "c", "d"]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0


def test_an_id_with_several_texts_hides_no_link(spark):
    """Two similar texts link although another row has the id of one of them."""
    words = [f"w{i}" for i in range(300)]
    rows = [(1, "z " * 9 + "other text"), (1, " ".join(words)), (2, " ".join(words + ["more"])), (1, "a b c d e f g")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1), (1, 1), (1, 1), (2, 1)]
