"""Index, falls from a peak and hand-typed statements, with values worked out by hand."""

import datetime as dt

import pytest

from tessera import schemas
from tessera.functions.text import parse_number
from tessera.plans import manual_statements, performance, refresh

D = dt.date


def test_deepest_fall_and_recovery(spark):
    closes = {1: [10, 20, 15, 20, 5, 10, 20, 30], 2: [1, 1, 2], 3: [4, 2, 1], 4: [8, 4, 8, 4]}
    rows = [(c, D(2025, 1, 28) + dt.timedelta(days=i), float(v)) for c, vs in closes.items() for i, v in enumerate(vs)]
    found = {r.company_id: tuple(r)[1:] for r in performance.deepest_falls(
        spark.createDataFrame(rows, "company_id long, date date, close double")).collect()}
    day = lambda i: D(2025, 1, 28) + dt.timedelta(days=i)
    assert found == {1: (-0.75, day(3), day(4), day(6)), 2: (0.0, None, None, None), 3: (-0.75, day(0), day(2), None),
                     4: (-0.5, day(0), day(1), day(2))}


def test_sector_index_weighs_by_the_cap_before(spark):
    day = lambda d: D(2025, 1, d)
    prices = spark.createDataFrame([
        (1, day(1), 10.0, 300.0), (1, day(2), 11.0, None), (1, day(3), 22.0, 1.0),
        (2, day(1), 10.0, 100.0), (2, day(2), 5.0, 50.0), (2, day(3), 10.0, 50.0), (3, day(1), 1.0, 1.0), (3, day(2), 9.0, 1.0)],
        "company_id long, date date, close double, market_cap double")
    sectors = spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "company_id long, sector string")
    one, two = performance.index_of_sectors(prices, sectors).orderBy("date").collect()
    # Day 2: (0.1 * 300 - 0.5 * 100) / 400; day 3: company 1 has no cap on day 2.
    assert (one.n_companies, two.n_companies) == (2, 1)
    assert one.day_return == pytest.approx(-0.05) and one.index_level == pytest.approx(95)
    assert two.day_return == pytest.approx(1.0) and two.index_level == pytest.approx(190)


def test_numbers_in_display_text(spark):
    texts = {"5,400,000 TL": 5400000.0, " -1,234.5\u00a0TL": -1234.5, "85 puan": 85.0, "12": 12.0, "TL 5": None, "5TL": None,
             "-": None, "": None, ",": None, "1.2.3 x": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_number("text").alias("v"))
    assert {r.text: r.v for r in rows.collect()} == texts


def test_hand_typed_statements_are_loaded_and_unread_entries_logged(spark, tmp_path):
    # made-up entries
    wh = refresh.open_warehouse(spark, str(tmp_path))
    refresh.seed_companies(wh, spark.createDataFrame([(1, "AAA.IS", "A", None, None)], schemas.LISTED_COMPANIES))
    entries = [("3C", "1,500,000 TL", "4,000,000.5 TL"), ("3L", " 200 ", "about 5"), ("1A", "n.a.", "n.a. "), ("2A", None, "")]
    sheets = spark.createDataFrame([(1, dt.datetime(2025, 9, 1), c, "x", "x", a, b, "AAA") for c, a, b in entries],
                                   "fetch_id long, fetched_at timestamp_ntz, financial_item_code string, financial_item_name_tr string,"
                                   "financial_item_name_en string, p2025_03 string, p2025_06 string, symbol string")
    rows = {r.period_month: r for r in manual_statements.load_sheets(wh, sheets).collect()}
    assert (rows[3].revenue_c, rows[3].net_income_c, rows[6].revenue_q, rows[6].net_income_c) == (1.5e6, 200.0, 2500000.5, None)
    assert {r.message for r in wh.read("app_logs").collect()} == {
        "symbol AAA: 2 entries without a number: n.a.", "symbol AAA: 1 entries without a number: about 5"}
