"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline


def landed(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    labels = [(doc, 1 - toxic, toxic) for doc, *_ in rows for toxic in [int(doc % 10 == 9)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_all_stages_on_copies_nulls_and_toxic_texts(spark, tmp_path):
    # Invented texts; every tenth stands for a toxic one.
    rows = []
    for i in range(200):
        words = [f"{'vile' if i % 10 == 9 else 'calm'}{(i * 7 + k) % 50}x{i if k % 3 else 0}" for k in range(40)]
        rows.append((i, " ".join(words), "en", "made up", 0))
    text = rows[0][1]
    rows += [(200, text + " ", "en", None, 0), (201, text + " one more", None, "b", 0), (202, None, None, None, None),
             (203, "", "en", "b", 0), (204, "write to ann@mail.example " + rows[1][1][::-1], "en", "b", 0)]
    found = corpus_pipeline.run(spark, landed(spark, tmp_path, rows)).collect()
    kept = {r["doc_id"] for r in found}
    assert not {i for i in range(200) if i % 10 == 9} & kept  # toxic
    assert {i for i in range(1, 200) if i % 10 != 9} | {204} <= kept
    assert len(kept & {0, 200, 201}) == 1 and len(kept & {202, 203}) == 1
    assert sum(r["length"] for r in found if r["start"] == 0 and r["doc_tokens"] <= 4096) == sum(
        r["doc_tokens"] for r in found if r["start"] == 0)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, landed(spark, tmp_path, [])).count() == 0
