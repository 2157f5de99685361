"""Hand-worked edge cases of single reports."""

import pytest

from tessera.functions.text import case_fold
from tessera.operators.clean import cut_bins
from tessera.plans.access_log import parse_lines, requested_ticker
from tessera.plans.financials import statement_cells
from tessera.sources.feeds import read_feed


def test_every_landed_period_is_read(spark, tmp_path):
    ids = ("1L AS fetch_id, timestamp_ntz'2026-05-01' AS fetched_at, '3C' AS financial_item_code, "
           "'x' AS financial_item_name_tr, 'Revenue' AS financial_item_name_en, 'AAAAA' AS symbol")
    folder = str(tmp_path / "statement_feed.parquet")
    for period, value in (("p2014_12", "5"), ("p2026_03", "7")):
        spark.range(1).selectExpr(*[c.strip() for c in ids.split(",")], f"'{value}' AS {period}") \
            .write.mode("append").parquet(folder)
    cells = statement_cells(read_feed(spark, str(tmp_path), "statement_feed"))
    assert sorted((r["period_year"], r["period_month"], r["value"]) for r in cells.collect()) == [
        (2014, 12, 5.0), (2026, 3, 7.0)]


def test_values_on_an_edge_fall_in_the_bin_below(spark):
    lo, hi, n = -0.1, 0.2, 20
    width = (hi - lo) / n
    edges = [lo + i * width for i in range(1, n)]
    values = spark.createDataFrame([(v,) for v in [lo, hi, *edges]], "v double")
    found = {r["bin"]: r["n_values"] for r in cut_bins(values, "v", n).collect()}
    assert found == {1: 2, **{i: 1 for i in range(2, n + 1)}}


@pytest.mark.parametrize("end, size", [("12", 12), ("-", None), ("9" * 25, None)])
def test_log_lines_fit_as_a_whole(spark, end, size):
    # A made-up line of an access log.
    line = f'host - - [01/Feb/2025:10:00:00 +0300] "GET /a HTTP/1.1" 200 {end}'
    rows = spark.createDataFrame([(1, line), (2, line + "\n"), (3, line + "\r")], "line_no long, line string")
    assert [(r["line_no"], r["size"]) for r in parse_lines(rows).collect()] == [(1, size)]


def test_final_sigma_folds(spark):
    row = spark.createDataFrame([("ΟΔΟΣ", "οδοσ", "οδος")], "a string, b string, c string")
    assert len(set(row.select(*(case_fold(c) for c in "abc")).first())) == 1


def test_tickers_named_by_requests(spark):
    # made-up request paths
    paths = {"/api/prices?ticker=AAA.IS&ticker=B": "AAA.IS", "/api/prices?a=1&&ticker=x=y": "x=y", "/api/prices?ticker": None,
             "/api/prices?ticker&ticker=A": None, "/api/prices": None, "/api/prices?ticker=": "", "/api/pricesx?ticker=A": None,
             "/company/AAA/news?ticker=B": "AAA.IS", "/company/": None, "/company?x": None, "/company/A?b": "A.IS"}
    rows = spark.createDataFrame([(p,) for p in paths], "path string").select("path", requested_ticker().alias("ticker"))
    assert {r.path: r.ticker for r in rows.collect()} == paths
