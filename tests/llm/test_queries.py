"""The digest columns that the text queries derive from their operators' results."""

import hashlib

from tessera.llm import queries


def test_personal_data_counts_and_digest(spark, tmp_path):
    # made-up contact data for the test
    spark.createDataFrame([(1, "😀 ann@mail.example or bob@mail.example, 10.0.0.1, +90 212 555 01 01"), (2, None)],
                          "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, two = queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    spans = "email:2:18,email:22:38,ip:40:48,phone:50:67"
    assert one.spans == spans and one.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (2, 1, 0, 1)
    assert (two.n_email, two.spans, two.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_byte_encoding_digests(spark, tmp_path):
    text = "It's 12 o'clock,  çok geç\n"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, two = queries.byte_encoded_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert one.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest() and one.n_tokens > 5
    assert (two.n_tokens, two.ids_sha256, two.decoded_sha256) == (0, *[hashlib.sha256(b"").hexdigest()] * 2)


def test_archived_pages_without_or_with_repeated_ids(spark, tmp_path):
    same = "é" * 60
    rows = [(None, same), (1, same), (5, same), (5, same), (5, "other " * 30), (None, None)]
    spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' AS url").write.parquet(
        str(tmp_path / "pages.parquet"))
    found = [(r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to)
             for r in queries.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == [
        (0, 0, "response", None), (0, 120, "response", None), (1, 120, "response", None), (5, 120, "revisit", 1),
        (5, 120, "revisit", 1), (5, 180, "response", None)]
