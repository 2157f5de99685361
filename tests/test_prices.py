import datetime as dt

from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans import prices
from tests.compare import assert_same_rows

D = dt.date
T = dt.datetime


def test_daily_prices_match_reference_sql(spark, landing, duck):
    got = prices.prices_from_feeds(spark, landing).toPandas()
    want = duck.execute(prices.DAILY_PRICES_SQL).df()
    assert_same_rows(got, want)


def _feeds(spark, ticks, caps):
    companies = spark.createDataFrame(
        [(1, "AAA.IS", "A Corp", "Banking", None), (2, "BBB.IS", "B Corp", None, None)],
        schemas.LISTED_COMPANIES)
    t = spark.createDataFrame(ticks, schemas.PRICE_TICKS)
    c = spark.createDataFrame(caps, schemas.CAP_FEED)
    return t, c, companies


def test_batches_apply_in_landing_order_and_reject_negative_rows(spark):
    early, late = T(2025, 1, 5), T(2025, 1, 9)
    ticks = [
        # batch 10 lands first: two Close values for one day are averaged.
        (10, early, D(2025, 1, 2), "Close_AAA.IS", 10.0),
        (10, early, D(2025, 1, 2), "Close_AAA.IS", 12.0),
        (10, early, D(2025, 1, 2), "Volume_AAA.IS", 100.5),
        (10, early, D(2025, 1, 3), "Close_AAA.IS", float("nan")),
        (10, early, D(2025, 1, 3), "Open_AAA.IS", 5.0),
        # batch 11 lands later and revises 01-02, but its 01-03 row is negative.
        (11, late, D(2025, 1, 2), "Close_AAA.IS", 20.0),
        (11, late, D(2025, 1, 3), "Low_AAA.IS", -1.0),
        # batch 9 has a smaller id but lands last: it wins.
        (9, T(2025, 1, 10), D(2025, 1, 4), "High_BBB.IS", 7.0),
        # unknown ticker and unknown field are ignored.
        (9, T(2025, 1, 10), D(2025, 1, 4), "High_ZZZ.IS", 7.0),
        (9, T(2025, 1, 10), D(2025, 1, 4), "Bid_BBB.IS", 7.0),
    ]
    caps = [
        (10, 1, "AAA", "02-01-2025", 1.0, None),
        (10, 2, "AAA", "02-01-2025", 2.0, None),   # the later line of a repeat wins
        (11, 1, "AAA", "2025-01-02", 9.0, None),   # wrong layout never matches
        (9, 1, "BBB", "04-01-2025", None, None),
    ]
    t, c, companies = _feeds(spark, ticks, caps)
    got = {(r.company_id, r.date): r for r in prices.daily_prices(t, c, companies).collect()}
    assert set(got) == {(1, D(2025, 1, 2)), (1, D(2025, 1, 3)), (2, D(2025, 1, 4))}
    r = got[(1, D(2025, 1, 2))]
    # batch 11 replaces all six values of the key, NULLs included
    assert (r.close, r.volume, r.market_cap, r.open) == (20.0, None, None, None)
    r = got[(1, D(2025, 1, 3))]
    assert (r.open, r.close, r.low) == (5.0, None, None)
    assert got[(2, D(2025, 1, 4))].high == 7.0


def test_volume_rounds_half_up(spark):
    ticks = [(1, T(2025, 1, 1), D(2025, 1, 2), "Volume_AAA.IS", 2.5)]
    t, c, companies = _feeds(spark, ticks, [])
    assert prices.daily_prices(t, c, companies).first().volume == 3


def test_audit_counts_statuses_against_earlier_state(spark):
    ticks = [
        (1, T(2025, 1, 1), D(2025, 1, 2), "Close_AAA.IS", 10.0),
        (2, T(2025, 1, 2), D(2025, 1, 2), "Close_AAA.IS", 10.0000000001),
        (2, T(2025, 1, 2), D(2025, 1, 3), "Close_AAA.IS", 3.0),
        (3, T(2025, 1, 3), D(2025, 1, 2), "Close_AAA.IS", -1.0),
        (4, T(2025, 1, 4), D(2025, 1, 3), "Close_AAA.IS", 4.0),
    ]
    t, c, companies = _feeds(spark, ticks, [])
    audit = prices.price_load_audit(prices.batch_price_rows(t, c, companies))
    got = {(r.batch_id, r.status): r.n for r in audit.collect()}
    assert got == {(1, "insert"): 1, (2, "unchanged"): 1, (2, "insert"): 1,
                   (3, "rejected"): 1, (4, "update"): 1}


def test_loader_writes_month_partitions_and_is_idempotent(spark, tmp_path):
    from tessera.sources.warehouse import Warehouse
    ticks = [
        (1, T(2025, 1, 1), D(2024, 12, 31), "Close_AAA.IS", 10.0),
        (1, T(2025, 1, 1), D(2025, 1, 2), "Close_AAA.IS", 11.0),
        (1, T(2025, 1, 1), D(2025, 1, 3), "Close_AAA.IS", -11.0),
    ]
    t, c, companies = _feeds(spark, ticks, [])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_all()
    loader = prices.PriceLoader(wh, companies)
    first = sorted(loader.apply(t, c).collect())
    # an older batch landing afterwards never overwrites the newer row
    older = spark.createDataFrame([(0, T(2024, 12, 31), D(2025, 1, 2), "Close_AAA.IS", 1.0)],
                                  schemas.PRICE_TICKS)
    second = sorted(loader.apply(older, c).collect())
    again = sorted(loader.apply(t, c).collect())
    assert first == second == again
    assert len(first) == 2
    months = sorted(p.name for p in (tmp_path / "wh" / "price").iterdir() if p.name.startswith("month="))
    assert months == ["month=202412", "month=202501"]
    quarantined = spark.read.parquet(str(tmp_path / "wh" / "price_quarantine"))
    assert quarantined.filter(F.col("batch_id") == 1).count() >= 1
