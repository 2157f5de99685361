"""The toxicity chain on held-out documents with planted words."""

import random

from tessera.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


def made_up_documents(count, seed):
    """Invented texts; ``rude`` ones hold inflected made-up insults, ``vile`` ones two kinds of them."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}"
                 for _ in range(rng.randint(5, 120))]
        rude = int(rng.random() < 0.3)
        vile = int(rude and rng.random() < 0.5)
        for stem in ["grumpf"] * rude + ["snarkl"] * vile:
            words[rng.randrange(len(words))] = stem + rng.choice(["", "s", "ig", "eur", "en"])
        rows.append((i, " ".join(words), rude, vile))
    return rows


def test_held_out_documents_are_told_apart(spark):
    schema = "doc_id long, text string, rude int, vile int"
    known = spark.createDataFrame(made_up_documents(900, 1), schema)
    chain = fit_toxicity(known.select("doc_id", "text"), known.drop("text"), categories=("rude", "vile"))
    fresh = made_up_documents(600, 2)
    found = {r["doc_id"]: r for r in score_toxicity(spark.createDataFrame(fresh, schema), chain).collect()}
    right = [(found[i]["p_rude"] >= 0.5) == rude and (found[i]["p_vile"] >= 0.5) == vile for i, _, rude, vile in fresh]
    assert sum(right) >= 0.97 * len(fresh)
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "mola rine", "c"), (3, "grumpfs " * 30, "d")],
                                 "doc_id long, text string, p_rude string")
    kept = drop_toxic(docs, chain, "rude")
    assert kept.columns == docs.columns and sorted(r["p_rude"] for r in kept.collect()) == ["a", "b", "c"]


def test_without_labels_nothing_is_sure(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, toxic int")
    chain = fit_toxicity(docs, labels, categories=("toxic",))
    assert score_toxicity(docs, chain).first()["p_toxic"] == 0.5
