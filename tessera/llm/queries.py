"""The text operators over the landed ``documents``, ``pages`` and ``labels`` tables.

Each function takes a session and the folder of landed tables, works on every row
and returns one table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    byte_bpe, exact_dedup, html_text, near_dup, packing, personal_data, phrases, piece_encoding, quality_rules, repeats,
    source_audit, toxicity, warc,
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.duplicate_groups(_read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group under links of 80 % shared five-word shingles."""
    return near_dup.near_duplicates(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.find_personal_data(_read(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    base = F.filter("spans", lambda s: s["kind"] != personal_data.IN_CONTEXT)
    return found.select("doc_id", *counts, F.sha2(personal_data.span_names(base), 256).alias("base_sha256"),
                        personal_data.span_names(F.col("spans")).alias("spans"))


def fitted_toxicity(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityChain:
    """The chain from poor quality to toxicity, learnt from the labelled documents."""
    labels = _read(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    return toxicity.fit_toxicity(docs, labels, categories=("poor", "toxic"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of each category, and whether it counts as toxic."""
    docs = _read(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, fitted_toxicity(spark, folder, docs))
    return scores.withColumn("toxic", F.col("p_toxic") >= toxicity.THRESHOLD)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and the SHA-256 of the text they decode to."""
    docs, model = _read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")
    decoded = piece_encoding.decode_texts(piece_encoding.encode_texts(docs, model), model)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                          F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, folder, "pages")
    found = html_text.extract_text(pages.select(F.struct("page_id", "url").alias("page"), "html"),
                                   html_text.fit_weights(pages), id_col="page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it reads like trusted text."""
    docs = _read(spark, folder, "documents")
    return quality_rules.rate_quality(docs, quality_rules.fit_trusted(docs, _read(spark, folder, "labels")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record in WARC archives, after writing them and reading them back."""
    found = warc.archive_pages(_read(spark, folder, "pages"))

    def page(column: str):
        return F.substring_index(column, ":", -1).try_cast("long")

    return found.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that several documents have."""
    return repeats.repeated_passages(_read(spark, folder, "documents"))


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(_read(spark, folder, "documents"), ranks), ranks)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of two to four words in each language."""
    return phrases.mine_phrases(_read(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words differ from other sources', and its most telling terms."""
    return source_audit.audit_sources(_read(spark, folder, "documents"))
