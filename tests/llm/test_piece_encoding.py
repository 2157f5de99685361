"""Piece encoding against plain merging and SentencePiece, and its exact round trip."""

import os
import random

import pyarrow.parquet as pq
import sentencepiece

from tessera.llm.piece_encoding import PieceEncoder, decode_texts, encode_texts

from tests.conftest import data_folder

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def merged(text, scores):
    """Join the best-scoring neighbours, leftmost first, looking at all of them each time."""
    parts = list(text)
    while pairs := [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]:
        i = min(pairs)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_merges_follow_the_scores():
    rng = random.Random(6)
    for kind in range(12):
        letters = ("ab", "ab.", "ab.▁")[kind % 3]
        pieces = {"".join(rng.choices(letters, k=rng.randint(1, 4))): -rng.randint(1, 20) for _ in range(40)}
        pieces |= {"▁" + p: -rng.randint(1, 20) for p in list(pieces)[::2]}
        encoder = PieceEncoder([("", 0.0)] * 256 + list(pieces.items()), list(range(256)))
        scores = {p.replace("▁", " "): s for p, s in pieces.items()}
        ids = {p: i for i, p in enumerate(scores, 256)}
        for n in [*range(10)] * 20 + [199, 200, 450]:
            text = "".join(rng.choices("aabb. cé▁", k=n)) if n < 99 else "".join(rng.choices("ab", k=n))
            wanted = [i for p in merged(" " + text, scores) for i in ([ids[p]] if p in ids else p.encode())]
            assert encoder.encode(text).tolist() == wanted
            assert encoder.decode(wanted) == text


def test_ids_equal_sentencepiece():
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoder = PieceEncoder.from_file(MODEL)
    texts = ["information", "", "  two   spaces ", "日本 😀 \x01\n\t", "a" * 5000, " " * 300, "“Quoted.” «Ça», 3²."]
    for scale in ("sf0.001", "odd"):
        texts += pq.read_table(f"{data_folder(scale)}/documents.parquet")["text"].to_pylist()
    # SentencePiece reads this sign as a space and gives an empty text no ids; here both decode to what they were.
    texts = [t for t in texts if t and "▁" not in t]
    assert len(texts) > 200
    for text in texts:
        assert encoder.encode(text).tolist() == model.encode(text), text[:80]


def test_round_trip_of_odd_texts(spark):
    texts = [None, "", " ", "  two  spaces ", "▁ literal", "日本 😀 \x00\x01\n\t", "a" * 20_000, " " * 3000, "Word, word."]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("*", "1 AS token_ids")
    found = decode_texts(encode_texts(docs, MODEL, id_col="id"), MODEL).collect()
    assert {r["id"]: r["text"] for r in found} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_texts(docs.limit(0), MODEL, id_col="id").count() == 0
