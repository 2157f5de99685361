"""Quality counts against a brute-force version, and held-out verdicts."""

import random
import re
from collections import Counter

from tessera.llm.quality_rules import fit_trusted, rate_quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def made_up_text(rng, good):
    """Invented prose, or the same words between symbols and shouted."""
    words = [rng.choice("bdgklmnprst") + rng.choice("aeiou") + rng.choice(["n", "s", "r", ""]) for _ in range(rng.randint(60, 200))]
    return " ".join(words if good else [w.upper() + rng.choice(["!!", "##", "$"]) for w in words])


def test_counts_equal_brute_force_and_verdicts_hold_on_unseen_rows(spark):
    rng = random.Random(7)
    schema = "doc_id long, text string, quality int"
    known = [(i, made_up_text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    odd = [None, "", " \n\t", "a b", "a b c a b c", "x\nx\n x\n\n\nx", "é😀 #|<", "go " * 3000, "one two\n" * 40]
    odd += [" ".join(rng.choices("abcd", k=rng.randint(1, 90))) for _ in range(60)]
    fresh = [(1000 + i, t, None) for i, t in enumerate(odd)]
    fresh += [(2000 + i, made_up_text(rng, i % 2), i % 2) for i in range(100)]
    docs = spark.createDataFrame(known, schema)
    model = fit_trusted(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    table = spark.createDataFrame(fresh, schema).selectExpr("*", "1 AS words", "2 AS good")
    found = {r["doc_id"]: r for r in rate_quality(table, model).collect()}
    assert {i: tuple(r)[1:7] for i, r in found.items()} == {i: counts(t) for i, t, _ in fresh}
    assert not any(r["kept"] for r in found.values() if r["base_failed"])
    right = [found[i]["kept"] == bool(good) for i, _, good in fresh if good is not None]
    assert sum(right) >= 0.95 * len(right)


def test_without_labels_only_the_counts_decide(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60))))], "doc_id long, text string")
    model = fit_trusted(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert rate_quality(docs, model).first()["kept"]
    assert rate_quality(docs.limit(0), model).count() == 0
