"""Ticker maps, loads for chosen days and years, wide frames and text patterns, worked by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans import documents, refresh
from tests.conftest import data_folder

D, T = dt.date, dt.datetime


def test_patterns_are_found_with_their_places(spark):
    # made-up texts for the test
    docs = spark.createDataFrame([(1, "😀 call (212) 555-0101, #geç_1 now 1,250.5. v1.2.3 #end"), (2, None), (3, "")],
                                 "doc_id long, text string")
    got = {(r.kind, r.position, r.matched, r.value) for r in documents.pattern_matches(docs).collect()}
    assert got == {("phone", 8, "(212) 555-0101", None), ("hashtag", 24, "#geç_1", None),
                   ("number", 9, "212", 212.0), ("number", 14, "555", 555.0), ("number", 18, "0101", 101.0),
                   ("number", 29, "1", 1.0), ("number", 35, "1,250.5", 1250.5), ("number", 45, "1.2.3", None)}


def test_a_second_load_inserts_and_quarantines_nothing(spark, tmp_path):
    folder, root = data_folder("sf0.001"), str(tmp_path / "wh")
    before = set(refresh.load_prices(spark, folder, root).collect())
    wh = refresh.open_warehouse(spark, root)
    rejected = spark.read.parquet(f"{root}/price_quarantine").count()
    logged = wh.read("app_logs").filter(F.col("message").endswith("insert")).count()
    assert set(refresh.load_prices(spark, folder, root).collect()) == before
    assert spark.read.parquet(f"{root}/price_quarantine").count() == rejected
    assert wh.read("app_logs").filter(F.col("message").endswith("insert")).count() == logged
    for table in schemas.WAREHOUSE:
        assert spark.read.parquet(f"{root}/{table}").columns
