"""Packed sequences: every token in exactly one place, little padding."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.packing import WordTokenizer, pack_documents, plan_packs

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    """Invented texts with marks, letters and spaces that tokenizers treat differently."""
    parts = ["Word", "it's", "don't!", "x", "é", "é", "İ", "ΟΔΟΣ", "ß", "<|endoftext|>", "a<|endoftext|>", "...", "…,",
             "12", "3.14", " ", " ", "#tag", "***", "'s", "o'clock'", "日本", "😀", "\x1c", "\x85", "un-do", "J\u030c", "H\u0331Or", "T\u0308", "W\u030a", "aY\u030a", "X\u0301Y"]
    rng = random.Random(2)
    return [None, "", " \n"] + [rng.choice([" ", "", "\n"]).join(rng.choices(parts, k=rng.randint(1, 12)))
                                for _ in range(400)] + ["long " * 9000]


def whole_ids(texts):
    found = Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array(e.ids + [2], "<u4") for e in found]


def test_word_by_word_ids_equal_those_of_the_whole_text():
    texts = odd_texts()
    found = WordTokenizer(TOKENIZER, known_words=100)
    got = [ids for i in range(0, len(texts), 50) for ids in found.encode(texts[i:i + 50])]
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [w[:-1].tolist() for w in whole_ids(texts)]


def test_words_of_many_scripts_and_special_tokens_in_capitals():
    # Invented words, each with and without marks.
    words = ["straße", "garçon", "ÉTÉ", "ſt", "žena", "λόγος", "ΛΌΓΟΣ", "слово", "Ёж", "йод", "שלום", "한국", "각", "ǅ", "a×b", "x÷",
             "<|ENDOFTEXT|>", "<|StartOfText|>", "<|endoftext|>", "don't", "we'll", "R2D2", "a_b", "5", "²", "<b>"]
    texts = [" ".join(w + mark for w in words) for mark in ("", ",", "'s.", "!?", "<", "|>", "…", ")…")] + words
    got = WordTokenizer(TOKENIZER).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [w[:-1].tolist() for w in whole_ids(texts)]


@pytest.mark.parametrize("most", [None, 1000])
def test_words_of_many_texts_are_looked_up_together(monkeypatch, most):
    sizes = []

    class Recorded(WordTokenizer):
        def encode(self, texts):
            sizes.append(sum(len(t or "") for t in texts))
            return super().encode(texts)

    monkeypatch.setattr(packing, "shared_tokenizer", Recorded)
    if most:
        monkeypatch.setattr(packing, "ENCODED_BYTES", most)
    texts = ["word " * (i % 30) for i in range(250)] + [None, "long " * 900, "x"]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    rows = pa.Table.from_batches(packing._cut(TOKENIZER, 4096, 2)([batch])).to_pydict()
    assert rows["doc_id"] == batch["doc_id"].to_pylist()
    assert rows["ids_crc32"] == [zlib.crc32(ids.tobytes()) for ids in whole_ids(texts)]
    if most:
        assert len(sizes) > 10 and sorted(sizes)[-2] < 1150
    else:
        assert len(sizes) == 1


def test_each_token_has_one_place(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS length")
    rows = pack_documents(docs, TOKENIZER, size=256).collect()
    want = whole_ids(texts)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        ids = want[r["doc_id"]]
        assert r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == {i: len(w) for i, w in enumerate(want)}
    for spans in (*pieces.values(), *sequences.values()):
        spans.sort()
        assert [s for s, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]]
    assert all(sum(n for _, n in s) <= 256 for s in sequences.values())


def test_padding_is_small():
    rng = random.Random(4)
    lengths = Counter(min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    places = plan_packs(lengths, 4096)
    sequences = 1 + max(first + (after[1] if after and after[0] == length else lengths[length]) - rank - 1
                        for (length, rank, first, _), after in zip(places, [*places[1:], None]))
    assert sum(n * c for n, c in lengths.items()) / (4096 * sequences) > 0.99


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
