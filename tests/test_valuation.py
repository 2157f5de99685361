import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans import valuation as val
from tests.compare import assert_same_rows

D = dt.date


def test_ratios_match_reference_sql(spark, landing, duck):
    got = val.ratios_from_feeds(spark, landing).toPandas()
    assert_same_rows(got, duck.execute(val.RATIOS_SQL).df(), rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("alignment,sql", [
    ("lagged", val.LAGGED_MULTIPLES_SQL), ("asof", val.ASOF_MULTIPLES_SQL),
    ("clamped", val.CLAMPED_MULTIPLES_SQL)])
def test_multiples_match_reference_sql(spark, landing, duck, alignment, sql):
    got = val.multiples_from_feeds(spark, landing, alignment).toPandas()
    assert_same_rows(got, duck.execute(sql).df(), rel=1e-9, abs_tol=1e-9)


def _financial(spark, rows):
    """rows: (company_id, year, month, net_income_ttm, date_of_publish)."""
    full = []
    for cid, y, m, ni, pub in rows:
        values = {c: None for c in schemas.FINANCIAL_COLUMNS}
        values.update(net_income_ttm=ni, equity=10.0, revenue_ttm=20.0)
        full.append((cid, y, m, pub, *[values[c] for c in schemas.FINANCIAL_COLUMNS]))
    return spark.createDataFrame(full, schemas.FINANCIAL)


def _prices(spark, days):
    return spark.createDataFrame([(1, d, None, None, None, None, None, 100.0) for d in days],
                                 schemas.PRICE)


def test_lag_boundaries_pick_the_quarter_published_by_then(spark):
    fin = _financial(spark, [(1, 2024, 12, 1.0, None), (1, 2025, 3, 2.0, None),
                             (1, 2025, 6, 4.0, None), (1, 2025, 9, 5.0, None)])
    days = [D(2025, 5, 15), D(2025, 5, 16), D(2025, 8, 14), D(2025, 8, 15),
            D(2025, 11, 14), D(2025, 11, 15)]
    got = {r.date_of_price: (r.period_year, r.period_month)
           for r in val.align_lagged(_prices(spark, days), fin).collect()}
    assert got == {D(2025, 5, 15): (2024, 12), D(2025, 5, 16): (2025, 3),
                   D(2025, 8, 14): (2025, 3), D(2025, 8, 15): (2025, 6),
                   D(2025, 11, 14): (2025, 6), D(2025, 11, 15): (2025, 9)}


def test_lagged_alignment_has_no_fallback_but_asof_falls_back(spark):
    fin = _financial(spark, [(1, 2024, 12, 1.0, None)])
    day = [D(2025, 6, 1)]  # wants 2025/3, which is missing
    lagged = val.align_lagged(_prices(spark, day), fin).first()
    asof = val.align_asof(_prices(spark, day), fin).first()
    assert (lagged.period_year, lagged.pe) == (None, None)
    assert (asof.period_year, asof.period_month, asof.pe) == (2024, 12, 100.0)


def test_asof_never_uses_a_report_available_after_the_day(spark):
    # 2024/12 is published early; 2024/9 is restated late and must not replace it.
    fin = _financial(spark, [(1, 2024, 9, 1.0, D(2025, 3, 1)), (1, 2024, 12, 2.0, D(2025, 1, 10))])
    days = [D(2025, 1, 9), D(2025, 1, 10), D(2025, 3, 2)]
    got = {r.date_of_price: (r.period_year, r.period_month)
           for r in val.align_asof(_prices(spark, days), fin).collect()}
    assert got == {D(2025, 1, 9): (None, None), D(2025, 1, 10): (2024, 12),
                   D(2025, 3, 2): (2024, 12)}


def test_zero_earnings_give_null_pe_and_growth_feeds_peg(spark):
    fin = _financial(spark, [(1, 2024, 3, 0.0, None), (1, 2025, 3, 2.0, None)])
    rows = {r.date_of_price: r for r in
            val.align_clamped(_prices(spark, [D(2024, 2, 1), D(2025, 2, 1)]), fin).collect()}
    assert rows[D(2024, 2, 1)].pe is None
    # growth from a zero base is undefined, so PEG is NULL too
    assert rows[D(2025, 2, 1)].pe == 50.0 and rows[D(2025, 2, 1)].peg is None


def test_clamped_alignment_looks_ahead_and_clamps(spark):
    fin = _financial(spark, [(1, 2025, 3, 1.0, None), (1, 2025, 6, 2.0, None)])
    days = [D(2025, 2, 1), D(2025, 5, 1), D(2025, 9, 1)]
    got = {r.date_of_price: (r.period_year, r.period_month)
           for r in val.align_clamped(_prices(spark, days), fin).collect()}
    assert got == {D(2025, 2, 1): (2025, 3), D(2025, 5, 1): (2025, 6), D(2025, 9, 1): (2025, 6)}


def test_multiples_keep_one_row_per_price_row(spark, landing):
    for alignment in ("lagged", "asof", "clamped"):
        m = val.multiples_from_feeds(spark, landing, alignment)
        assert m.count() == m.select("company_id", "date_of_price").distinct().count()
        assert m.filter(F.col("date_of_price").isNull()).count() == 0
