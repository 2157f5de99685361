"""Writes of the warehouse touch only what they must, and survive a stop at any moment."""

import datetime as dt
import glob
import os
import re

import pytest

from tessera import schemas
from tessera.plans import prices, refresh
from tessera.sources import replacement
from tessera.sources.warehouse import Warehouse

D, T = dt.date, dt.datetime


def ticks(spark, batch, days, companies=("AAA", "BBB"), value=1.0):
    return spark.createDataFrame(
        [(batch, T(2025, 3, batch), day, f"Close_{c}.IS", value) for day in days for c in companies], schemas.PRICE_TICKS)


@pytest.fixture
def loaded(spark, tmp_path):
    """A warehouse with prices of two companies in three months; the second has none in January."""
    companies = spark.createDataFrame([(1, "AAA.IS", "A", None, None), (2, "BBB.IS", "B", None, None)],
                                      schemas.LISTED_COMPANIES)
    wh = refresh.open_warehouse(spark, str(tmp_path / "wh"))
    refresh.seed_companies(wh, companies)
    loader = prices.PriceLoader(wh, companies)
    no_caps = spark.createDataFrame([], schemas.CAP_FEED)
    days = [D(2025, m, d) for m in (2, 3) for d in (3, 4, 5)]
    loader.apply(ticks(spark, 1, days).unionAll(ticks(spark, 1, [D(2025, 1, 6)], ["AAA"])), no_caps)
    return wh, loader, no_caps


def files(wh, table="price"):
    return {m: set(glob.glob(f"{m}/*.parquet")) for m in glob.glob(f"{wh.path(table)}/month=*")}


def changed(before, after):
    return sorted(os.path.basename(m) for m in after if after[m] != before.get(m))


def test_a_load_of_one_day_reads_and_rewrites_one_month(spark, loaded):
    wh, loader, no_caps = loaded
    before, batch = files(wh), ticks(spark, 2, [D(2025, 2, 4)], value=9.0)
    stored = loader.stored_days(batch)
    assert stored.count() == 2
    scan = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters: \[(.*?)\]",
                     stored._jdf.queryExecution().executedPlan().toString())
    # Columns have numbers too, such as month#127546.
    assert re.findall(r"(?<![#\d])\d{6}", scan[1]) == ["202502"] and "GreaterThanOrEqual(date,2025-02-04)" in scan[2]
    loader.apply(batch, no_caps)
    assert changed(before, files(wh)) == ["month=202502"]
    rows = {(r.company_id, r.date): r.close for r in wh.read("price").collect()}
    assert len(rows) == 13 and rows[1, D(2025, 2, 4)] == 9.0 and rows[1, D(2025, 2, 3)] == 1.0


def test_a_delete_rewrites_only_partitions_with_the_company(spark, loaded):
    wh, _, _ = loaded
    before = files(wh)
    assert wh.delete("price", spark.createDataFrame([(99,)], "company_id long")) == 0
    assert files(wh) == before
    assert wh.delete("price", spark.createDataFrame([(2,)], "company_id long")) == 2
    assert changed(before, files(wh)) == ["month=202502", "month=202503"]
    assert {r.company_id for r in wh.read("price").collect()} == {1}
    assert wh.delete("price", spark.createDataFrame([(1,)], "company_id long")) == 3
    assert wh.read("price").count() == 0


@pytest.mark.parametrize("moment", ["before", "after"])
def test_a_stop_while_partitions_are_replaced_loses_no_row(spark, loaded, monkeypatch, moment):
    wh, loader, no_caps = loaded
    write = replacement.write_ranged

    def stopped(rows, path, parts, *args):
        if moment == "after":
            write(rows, path, parts, *args)
        else:  # the old files are gone and the new ones not there yet
            spark.createDataFrame([], "company_id long").write.mode("overwrite").parquet(f"{path}/month=202502")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(replacement, "write_ranged", stopped)
        loader.apply(ticks(spark, 2, [D(2025, 2, 4)], value=9.0), no_caps)
    again = refresh.open_warehouse(spark, wh.root)
    rows = {(r.company_id, r.date): r.close for r in again.read("price").collect()}
    assert len(rows) == 13 and rows[2, D(2025, 2, 4)] == 9.0 and rows[2, D(2025, 2, 5)] == 1.0
    assert again.resume() == []


def test_files_hold_ranges_of_companies(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    days = spark.sql("SELECT id % 40 AS company_id, date_add(DATE'2025-01-01', CAST(id / 40 AS int)) AS date, "
                     "1.0D AS close FROM range(1200)")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh.upsert("price", days, ["company_id", "date"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spans = sorted(tuple(spark.read.parquet(f).selectExpr("min(company_id)", "max(company_id)").first())
                   for f in glob.glob(f"{tmp_path}/price/month=202501/*.parquet"))
    assert len(spans) > 3 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_tickers_that_differ_in_white_space_are_kept_and_logged(spark, tmp_path):
    # made-up register rows
    spark.createDataFrame([(1, "AAA.IS", "A", None, None), (2, " AAA.IS", "B", None, None)],
                          schemas.LISTED_COMPANIES).write.parquet(str(tmp_path / "listed_companies.parquet"))
    root = str(tmp_path / "wh")
    cleaned = refresh.normalize_company_records(spark, str(tmp_path), root).collect()
    assert [r.ticker for r in cleaned] == ["AAA.IS"] * 2
    logged = Warehouse(spark, root).read("app_logs").collect()
    assert [r.message for r in logged] == ["several companies have the ticker AAA.IS"]
