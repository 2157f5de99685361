"""Shared passages against a brute-force search of all windows."""

import random
from collections import defaultdict

import pytest

from tessera.llm.repeats import repeated_passages


def brute_force(rows, least):
    """Words of each row that lie in a window which another row has as well."""
    where, covered = defaultdict(set), defaultdict(set)
    split = {i: (t or "").lower().split(" ") for i, t in rows}
    for i, words in split.items():
        for at in range(len(words) - least + 1):
            where[tuple(words[at:at + least])].add((i, at))
    for found in where.values():
        if len({i for i, _ in found}) > 1:
            for i, at in found:
                covered[i].update(range(at, at + least))
    return {i: c for i, c in covered.items()}


def covered_words(docs, texts):
    """Words of each row in the passages found."""
    found = defaultdict(set)
    for r in repeated_passages(docs).collect():
        first = texts[r["doc_id"]][:r["start"]].count(" ")
        assert len(texts[r["doc_id"]][r["start"]:r["end"]].split()) == r["n_words"] >= 50
        assert r["other_id"] != r["doc_id"]
        found[r["doc_id"]].update(range(first, first + r["n_words"]))
    return found


def test_passages_equal_brute_force(spark):
    rng = random.Random(8)
    # Invented texts into which passages of 30 to 90 words are planted.
    prose = lambda n: [f"w{rng.randrange(5000)}é" for _ in range(n)]
    passages = [prose(n) for n in (30, 49, 50, 51, 60, 90)]
    rows = [(0, None), (1, ""), (2, "short text")]
    for i in range(3, 60):
        words = prose(rng.randint(0, 60))
        for passage in rng.sample(passages, rng.choice([0, 0, 1, 2])):
            words += passage + prose(rng.randint(1, 40))
        rows.append((i, " ".join(words).replace("w1", "W1" if i % 2 else "w1")))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS word")
    assert covered_words(docs, dict(rows)) == brute_force(rows, 50)


def test_every_place_of_a_passage_is_found(spark):
    rng = random.Random(4)
    # Invented texts: one holds a passage three times, others hold runs of one or two words.
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage = prose(55)
    rows = [(1, prose(9) + passage), (2, passage + prose(30) + passage + prose(5) + passage + prose(9)),
            (3, prose(20) + ["ha"] * 70 + prose(3)), (4, ["ha"] * 52), (5, prose(4) + ["ha"] * 300),
            (6, ["x" * 255, "é" * 700] + ["tick", "tock"] * 40), (7, prose(8) + ["tock", "tick"] * 33), (8, passage[:49] + prose(2) + passage[:49])]
    rows = [(i, " ".join(words)) for i, words in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = brute_force(rows, 50)
    assert set(wanted) == set(range(1, 8))
    assert covered_words(docs, dict(rows)) == wanted


def test_a_variant_between_two_copies_hides_nothing(spark):
    rng = random.Random(5)
    # Invented texts: of three rows, the second has the passage with its last word changed.
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows = []
    for i in range(0, 60, 3):
        passage = prose(50)
        rows += [(i, prose(9) + passage + prose(9)), (i + 1, prose(5) + passage[:49] + prose(9)), (i + 2, passage)]
    rows = [(i, " ".join(words)) for i, words in rows]
    found = covered_words(spark.createDataFrame(rows, "doc_id long, text string"), dict(rows))
    assert found == brute_force(rows, 50)
    assert set(found) == {i for i, _ in rows if i % 3 != 1}


def test_limits(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(docs).count() == 0
    with pytest.raises(ValueError):
        repeated_passages(docs, least_words=10)
