import datetime as dt

import pytest

from pyspark.sql.types import StringType, StructField, StructType

from tessera import schemas
from tessera.plans import financials as fin
from tests.compare import assert_same_rows

T = dt.datetime


@pytest.mark.parametrize("which", ["first_loaded", "legacy", "restated"])
def test_statement_loads_match_reference_sql(spark, landing, duck, which):
    if which == "restated":
        got = fin.restated_from_feeds(spark, landing)
        sql = fin.RESTATED_FINANCIALS_SQL
    else:
        got = fin.financials_from_feeds(spark, landing, legacy=(which == "legacy"))
        sql = fin.LEGACY_FINANCIALS_SQL if which == "legacy" else fin.FIRST_LOADED_FINANCIALS_SQL
    assert_same_rows(got.toPandas(), duck.execute(sql).df(), rel=1e-9, abs_tol=1e-6)


def _feed(spark, rows):
    """rows: (fetch_id, fetched_at, code, label, {period column: text}, symbol)."""
    periods = sorted({p for row in rows for p in row[4]})
    out = []
    for fetch_id, fetched_at, code, label, cells, symbol in rows:
        out.append((fetch_id, fetched_at, code, code, label,
                    *[cells.get(p) for p in periods], symbol))
    *fixed, last = schemas.STATEMENT_FEED.fields
    return spark.createDataFrame(out, StructType([*fixed, *(StructField(p, StringType()) for p in periods), last]))


def _companies(spark):
    return spark.createDataFrame([(1, "AAA.IS", "A", None, None)], schemas.LISTED_COMPANIES)


def test_year_to_date_resets_each_year(spark):
    ytd = {"p2023_03": "100", "p2023_06": "250", "p2023_09": "450", "p2023_12": "700",
           "p2024_03": "200", "p2024_06": "300", "p2024_09": "350", "p2024_12": "700"}
    feed = _feed(spark, [(1, T(2025, 1, 1), "3C", "Net Sales", ytd, "AAA")])
    rows = sorted(fin.restated_financials(feed, _companies(spark)).collect(),
                  key=lambda r: (r.period_year, r.period_month))
    assert [r.revenue_q for r in rows] == [100, 150, 200, 250, 200, 100, 50, 350]
    assert [r.revenue_ttm for r in rows] == [None, None, None, 700, 800, 750, 600, 700]


def test_missing_quarter_gives_null_not_a_shifted_value(spark):
    ytd = {"p2024_03": "100", "p2024_09": "450", "p2024_12": "700"}
    feed = _feed(spark, [(1, T(2025, 1, 1), "3C", "Net Sales", ytd, "AAA")])
    calendar = {r.period_month: r.revenue_q for r in
                fin.restated_financials(feed, _companies(spark)).collect()}
    legacy = {r.period_month: r.revenue_q for r in
              fin.first_loaded(fin.per_fetch_financials(feed, _companies(spark), legacy=True)).collect()}
    assert calendar == {3: 100, 9: None, 12: 250}
    assert legacy == {3: 100, 9: 350, 12: 250}


def test_shared_label_is_summed_by_code_and_averaged_by_label(spark):
    period = "p2024_09"
    rows = [(1, T(2025, 1, 1), code, label, {period: value}, "AAA") for code, label, value in [
        ("2AA", "Short-Term Financial Loans", "127784000000"),
        ("2BA", "Long-Term Financial Loans", "367179000000"),
        ("2AAG", "Other Short-Term Financial Liabilities", "1000000"),
        ("2BB", "Other Short-Term Financial Liabilities", "0"),
        ("2AAGB", "Short-Term Loans from Financial Operations", "0"),
        ("2BC", "Long-Term Loans from Financial Operations", "0"),
    ]]
    feed = _feed(spark, rows)
    ours = fin.restated_financials(feed, _companies(spark)).first().gross_debt
    legacy = fin.first_loaded(fin.per_fetch_financials(feed, _companies(spark), legacy=True)).first()
    assert ours == 494964000000
    assert legacy.gross_debt == 494963500000


def test_first_fetch_wins_and_latest_value_restates(spark):
    rows = [
        (1, T(2025, 1, 1), "3C", "Net Sales", {"p2024_03": "10"}, "AAA"),
        (2, T(2025, 2, 1), "3C", "Net Sales", {"p2024_03": "12", "p2024_06": "n.a."}, "AAA"),
        (3, T(2025, 3, 1), "3C", "Net Sales", {"p2024_03": "-"}, "AAA"),
    ]
    feed = _feed(spark, rows)
    first = fin.first_loaded(fin.per_fetch_financials(feed, _companies(spark))).collect()
    restated = fin.restated_financials(feed, _companies(spark)).collect()
    assert [(r.period_month, r.revenue_c) for r in first] == [(3, 10.0)]
    assert [(r.period_month, r.revenue_c) for r in restated] == [(3, 12.0)]


def test_zero_pretax_profit_gives_null_tax_rate_and_zero_dividend_is_positive(spark):
    cells = {p: "0" for p in ("p2024_03", "p2024_06", "p2024_09", "p2024_12")}
    rows = [(1, T(2025, 1, 1), code, fin.ITEM_LABELS[code], cells, "AAA")
            for code in ("3I", "3IA", "4CBB")]
    feed = _feed(spark, rows)
    dec = [r for r in fin.restated_financials(feed, _companies(spark)).collect()
           if r.period_month == 12][0]
    assert dec.effective_tax_rate_ttm is None
    assert dec.dividend_ttm == 0.0 and str(dec.dividend_ttm) == "0.0"
