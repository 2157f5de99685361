"""Byte-level encoding against the tokenizer library, and its exact round trip."""

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from tessera.llm.byte_bpe import ByteEncoder, decode_tokens, encode_texts
from tessera.llm.word_hashes import text_groups

from tests.conftest import data_folder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoded(texts):
    encoder = ByteEncoder.from_file(RANKS)
    for _, data, bounds in text_groups(pa.array(texts, pa.string())):
        ids, at = encoder.encode(data, bounds)
        yield from (part.tolist() for part in np.split(ids, at[1:-1]))


def test_ids_equal_the_library_on_random_texts(library):
    rng = random.Random(11)
    signs = ["'", "s", "t", "re", "ve", "ll", "m", "d", " ", "  ", "\n", "\t", " ", "　", "a", "Z", "é", "日本",
             "7", "²", "٣", ".", "!?", "😀", "é", "\x1c", " ", "S", "r", "l"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(30_000)]
    texts += ["", "a" * 3000, " " * 700 + "x", "'" * 300 + "s", "日" * 2000, "'r", "'", "x '", "ab " * 400]
    assert list(encoded(texts)) == library.encode_ordinary_batch(texts)


def test_ids_equal_the_library_on_whole_documents(library):
    texts = [t or "" for scale in ("sf0.01", "odd")
             for t in pq.read_table(f"{data_folder(scale)}/documents.parquet")["text"].to_pylist()]
    assert list(encoded(texts)) == library.encode_ordinary_batch(texts)


def test_round_trip_starts_and_odd_rows(spark, library):
    texts = [None, "", " ", "It's  two\n\n lines", "日本 😀 \x00\x01\n\t", "a" * 20_000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id")], "id long, text string").selectExpr(
        "*", "1 AS token_ids", "2 AS starts", "3 AS doc_id")
    tokens = encode_texts(docs, RANKS, id_col="id")
    found = {r["id"]: r for r in decode_tokens(tokens, RANKS).collect()}
    for i, text in [*enumerate(texts), (None, "no id")]:
        data = (text or "").encode()
        assert bytes(found[i]["decoded"]) == data
        lengths = [len(library.decode_single_token_bytes(t)) for t in found[i]["token_ids"]]
        assert found[i]["starts"] == np.cumsum([0, *lengths])[:-1].tolist()
    assert encode_texts(docs.limit(0), RANKS, id_col="id").count() == 0
    missing = spark.sql("SELECT CAST(null AS array<int>) AS token_ids UNION ALL SELECT array(64)")
    assert sorted(r["decoded"] is None for r in decode_tokens(missing, RANKS).collect()) == [False, True]
