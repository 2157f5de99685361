"""Exact duplicates against a brute-force grouping."""

import hashlib
import random
import re

from tessera.llm.exact_dedup import drop_duplicates, duplicate_groups


def made_up_rows():
    """Invented texts with copies that differ in white space, odd ones among them."""
    rng = random.Random(1)
    texts = [None, "", " ", "\t\r\n\v\f", "a b", "ab", "a b", "A b", "é" * 4000, "é" * 4000 + " "]
    for i in range(300):
        base = [f"w{rng.randrange(50)}" for _ in range(rng.randint(1, 4))]
        texts.append(rng.choice([" ", "", "\n", "  "]).join(base))
    texts += ["the same"] * 400
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


def brute_force(rows):
    groups = {}
    for i, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, digest) for digest, g in groups.items() for _, i in g}


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS digest", "2 AS block")
    found = {r["doc_id"]: tuple(r)[1:] for r in duplicate_groups(docs).collect()}
    assert found == brute_force(rows)


def test_one_copy_stays_with_its_columns(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS digest", "2 AS row")
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["digest"] for r in kept.collect()) == sorted(
        i for i, (_, _, stays, _) in brute_force(rows).items() if stays)


def test_single_rows_are_not_shuffled(spark, capsys):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    drop_duplicates(docs).explain()
    plan = capsys.readouterr().out
    single, several = plan.split("LeftSemi")[0], plan
    assert "Union" in single and "Exchange hashpartitioning" not in single and "Exchange" in several


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "x"), (5, "x"), (None, "y")], "doc_id long, text string")
    assert sorted((r["text"], r["doc_id"]) for r in drop_duplicates(docs).collect()) == [("x", 5), ("y", None)]
    assert duplicate_groups(docs.limit(0)).count() == 0
