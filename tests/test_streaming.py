import datetime as dt
import glob
import random
import shutil

from tessera import schemas
from tessera.plans import prices as px
from tessera.plans.refresh import open_warehouse, seed_companies
from tessera.streaming.prices import PriceStream, landed_files

D = dt.date
T = dt.datetime


def _land(spark, rows, schema, folder, name, scratch):
    """Write ``rows`` as one parquet file ``folder/name``."""
    out = scratch / name
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(out))
    part = glob.glob(str(out / "part-*.parquet"))[0]
    shutil.copy(part, folder / name)


def _batches():
    """Three overlapping fetch runs; the last landing run revises 01-03."""
    ticks = {
        1: [(1, T(2025, 1, 6), D(2025, 1, 2), "Close_AAA.IS", 10.0),
            (1, T(2025, 1, 6), D(2025, 1, 3), "Close_AAA.IS", 11.0),
            (1, T(2025, 1, 6), D(2024, 12, 31), "Close_BBB.IS", 5.0)],
        2: [(2, T(2025, 1, 8), D(2025, 1, 3), "Close_AAA.IS", 12.0),
            (2, T(2025, 1, 8), D(2025, 1, 3), "Open_AAA.IS", -1.0)],   # rejected
        3: [(3, T(2025, 1, 9), D(2025, 1, 3), "Close_AAA.IS", 13.0),
            (3, T(2025, 1, 9), D(2025, 1, 6), "Close_AAA.IS", 14.0)],
    }
    caps = {
        1: [(1, 1, "AAA", "02-01-2025", 100.0, None), (1, 2, "AAA", "03-01-2025", 110.0, None)],
        3: [(3, 1, "AAA", "03-01-2025", 130.0, None), (3, 2, "AAA", "31-02-2025", 1.0, None)],
    }
    return ticks, caps


def test_stream_equals_batch_load_whatever_the_landing_order(spark, tmp_path):
    ticks, caps = _batches()
    landing, scratch = tmp_path / "landing", tmp_path / "scratch"
    landing.mkdir()
    companies = spark.createDataFrame([(1, "AAA.IS", "A", None, None), (2, "BBB.IS", "B", None, None)],
                                      schemas.LISTED_COMPANIES)
    wh = open_warehouse(spark, str(tmp_path / "wh"))
    seed_companies(wh, companies)
    stream = PriceStream(spark, wh, wh.read("company"))
    checkpoint = str(tmp_path / "ckpt")

    # cap rows of run 3 and the prices of run 3 land before run 1; run 2 lands last
    files = [("cap_feed-3.parquet", caps[3], schemas.CAP_FEED),
             ("price_ticks-3.parquet", ticks[3], schemas.PRICE_TICKS),
             ("price_ticks-1.parquet", ticks[1], schemas.PRICE_TICKS)]
    random.Random(7).shuffle(files)
    for name, rows, schema in files:
        _land(spark, rows, schema, landing, name, scratch)
    stream.run_available(landed_files(str(landing), "price_ticks"),
                         landed_files(str(landing), "cap_feed"), checkpoint, max_files_per_trigger=1)

    # stop, land the rest, restart from the same checkpoint
    _land(spark, caps[1], schemas.CAP_FEED, landing, "cap_feed-1.parquet", scratch)
    _land(spark, ticks[2], schemas.PRICE_TICKS, landing, "price_ticks-2.parquet", scratch)
    got = stream.run_available(landed_files(str(landing), "price_ticks"),
                               landed_files(str(landing), "cap_feed"), checkpoint)

    all_ticks = spark.createDataFrame([r for b in ticks.values() for r in b], schemas.PRICE_TICKS)
    all_caps = spark.createDataFrame([r for b in caps.values() for r in b], schemas.CAP_FEED)
    want = px.daily_prices(all_ticks, all_caps, companies)
    assert sorted(got.collect()) == sorted(want.collect())
    rows = {(r.company_id, r.date): r for r in got.collect()}
    assert rows[(1, D(2025, 1, 3))].close == 13.0 and rows[(1, D(2025, 1, 3))].market_cap == 130.0
    assert rows[(1, D(2025, 1, 2))].market_cap == 100.0


def test_replaying_an_epoch_does_not_double_rows(spark, tmp_path):
    ticks, caps = _batches()
    companies = spark.createDataFrame([(1, "AAA.IS", "A", None, None)], schemas.LISTED_COMPANIES)
    wh = open_warehouse(spark, str(tmp_path / "wh"))
    stream = PriceStream(spark, wh, companies)
    # a repeated value would change the mean if the epoch landed twice
    rows = ticks[1] + [(1, T(2025, 1, 6), D(2025, 1, 2), "Close_AAA.IS", 20.0)]
    from tessera.streaming.prices import _unified
    batch = _unified(spark.createDataFrame(rows, schemas.PRICE_TICKS),
                     spark.createDataFrame([], schemas.CAP_FEED))
    stream.apply_epoch(batch, 0)
    stream.apply_epoch(batch, 0)
    close = {r.date: r.close for r in wh.read("price").collect()}
    assert close[D(2025, 1, 2)] == 15.0


def test_a_key_whose_batch_row_becomes_rejected_disappears(spark, tmp_path):
    companies = spark.createDataFrame([(1, "AAA.IS", "A", None, None)], schemas.LISTED_COMPANIES)
    wh = open_warehouse(spark, str(tmp_path / "wh"))
    stream = PriceStream(spark, wh, companies)
    from tessera.streaming.prices import _unified
    no_caps = spark.createDataFrame([], schemas.CAP_FEED)
    first = [(1, T(2025, 1, 6), D(2025, 1, 2), "Close_AAA.IS", 10.0),
             (1, T(2025, 1, 6), D(2025, 1, 3), "Close_AAA.IS", 11.0),
             (1, T(2025, 1, 6), D(2025, 2, 3), "Close_AAA.IS", 12.0)]
    stream.apply_epoch(_unified(spark.createDataFrame(first, schemas.PRICE_TICKS), no_caps), 0)
    assert {r.date for r in wh.read("price").collect()} == {D(2025, 1, 2), D(2025, 1, 3), D(2025, 2, 3)}
    # the rest of batch 1 arrives: a negative low makes its 01-03 row rejected
    rest = [(1, T(2025, 1, 6), D(2025, 1, 3), "Low_AAA.IS", -5.0)]
    stream.apply_epoch(_unified(spark.createDataFrame(rest, schemas.PRICE_TICKS), no_caps), 1)
    got = {r.date: r.close for r in wh.read("price").collect()}
    assert got == {D(2025, 1, 2): 10.0, D(2025, 2, 3): 12.0}


def test_a_month_whose_only_row_becomes_rejected_is_emptied(spark, tmp_path):
    from tessera.streaming.prices import _unified
    companies = spark.createDataFrame([(1, "AAA.IS", "A", None, None)], schemas.LISTED_COMPANIES)
    wh = open_warehouse(spark, str(tmp_path / "wh"))
    stream = PriceStream(spark, wh, companies)
    no_caps = spark.createDataFrame([], schemas.CAP_FEED)
    for epoch, (series, value) in enumerate([("Close_AAA.IS", 10.0), ("Low_AAA.IS", -5.0)]):
        rows = [(1, T(2025, 1, 6), D(2024, 12, 31), series, value)]
        stream.apply_epoch(_unified(spark.createDataFrame(rows, schemas.PRICE_TICKS), no_caps), epoch)
        assert wh.read("price").count() == (1, 0)[epoch]


def test_landed_rows_stay_in_few_partitions_over_many_batches(spark, tmp_path, monkeypatch):
    from tessera.streaming import prices as stream_prices
    monkeypatch.setattr(stream_prices, "SLOTS", 3)
    companies = spark.createDataFrame([(1, "AAA.IS", "A", None, None)], schemas.LISTED_COMPANIES)
    wh = open_warehouse(spark, str(tmp_path / "wh"))
    stream = PriceStream(spark, wh, companies)
    no_caps = spark.createDataFrame([], schemas.CAP_FEED)
    batches = [[(b, T(2025, 2, 1 + b), D(2025, 1, 1 + day), "Close_AAA.IS", float(10 * b + day)) for day in (b, b + 1)]
               for b in range(9)]
    for epoch, rows in enumerate(batches):
        batch = stream_prices._unified(spark.createDataFrame(rows, schemas.PRICE_TICKS), no_caps)
        for _ in range(1 + (epoch == 4)):  # one epoch is replayed
            stream.apply_epoch(batch, epoch)
    assert len(glob.glob(f"{stream.landing}/month=202501/slot=*")) == 3
    assert len(glob.glob(f"{stream.landing}/month=*/slot=*/*.parquet")) <= 6
    ticks = spark.createDataFrame([r for rows in batches for r in rows], schemas.PRICE_TICKS)
    assert sorted(wh.read("price").collect()) == sorted(px.daily_prices(ticks, no_caps, companies).collect())
