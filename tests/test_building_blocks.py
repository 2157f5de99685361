"""Cleaning, reshaping, incremental and source operators on small inputs built here."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas
from tessera.functions.text import format_thousands, parse_number
from tessera.operators import clean, incremental, reshape, udfs
from tessera.plans import prices as px
from tessera.sources import files
from tessera.sources.warehouse import Warehouse

D = dt.date


def _price_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE)


def test_upsert_case_two_inserts_one_update_four_rows(spark, tmp_path):
    stored = _price_rows(spark, [
        (1, D(2025, 9, 1), 500.0, 505.0, 510.0, 490.0, 1000, 1.0),
        (2, D(2025, 9, 1), 300.0, 305.0, 310.0, 290.0, 2000, 2.0)])
    batch = _price_rows(spark, [
        (1, D(2025, 9, 1), 490.0, 505.0, 510.0, 490.0, 1000, 1.0),
        (2, D(2025, 9, 1), 300.0, 305.0, 310.0, 290.0, 2000, 2.0),
        (1, D(2025, 9, 2), 530.5, 523.5, 530.2, 520.1, 1500, 1.5),
        (2, D(2025, 9, 2), 320.5, 339.5, 336.8, 331.3, 2500, 2.5)])
    keys, cols = ["company_id", "date"], list(px.VALUE_COLUMNS)
    assert incremental.new_rows(batch, stored, keys).count() == 2
    changed = incremental.changed_rows(batch, stored, keys, cols).collect()
    assert [(r.company_id, r.open) for r in changed] == [(1, 490.0)]
    _, counts = incremental.load_audit(batch, stored, keys, cols)
    assert {r.status: r.n for r in counts.collect()} == {"insert": 2, "update": 1, "unchanged": 1}
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.upsert("price", stored, keys)
    wh.upsert("price", incremental.new_rows(batch, stored, keys)
              .unionByName(incremental.changed_rows(batch, stored, keys, cols)), keys)
    final = {(r.company_id, r.date): r.open for r in wh.read("price").collect()}
    assert len(final) == 4 and final[(1, D(2025, 9, 1))] == 490.0


def test_dedup_keep_last_uses_the_order_column(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, None)],
                               "k long, seq long, v string")
    got = sorted(clean.dedup_keep_last(df, ["k"], ["seq"]).collect())
    assert [tuple(r) for r in got] == [(1, 3, "c"), (2, 1, None)]


def test_coerce_numeric_and_sentinels(spark):
    df = spark.createDataFrame([("1.5", " n/a "), ("-", "Banking"), ("#N/A", "-"), (None, None)],
                               "x string, s string")
    out = clean.nullify_values(clean.coerce_numeric(df, ["x"]), "s", ["n/a", "-"]).collect()
    assert [r.x for r in out] == [1.5, None, None, None]
    assert [r.s for r in out] == [None, "Banking", None, None]


def test_impute_tiers_ordinals_and_bins(spark):
    df = spark.createDataFrame([(1, 10.0), (1, None), (1, 13.0), (2, None), (3, 2.0)],
                               "g long, v double")
    imputed = {(r.g, r.v) for r in clean.impute(df, "v", ["g"], flag="filled").collect()}
    assert (1, 11.0) in imputed and (2, 10.0) in imputed  # group mean truncated; overall median
    tiers = clean.case_tiers(df, "v", [("large", 12.0), ("mid", 5.0)], "small", "tier", "rank")
    assert {(r.v, r.tier, r.rank) for r in tiers.collect()} == {
        (10.0, "mid", 2), (13.0, "large", 3), (2.0, "small", 1), (None, None, None)}
    lv = spark.createDataFrame([("mid",), ("large",), ("huge",)], "t string")
    assert [r.o for r in lv.select(clean.ordinal_rank("t", ["small", "mid", "large"]).alias("o")).collect()] \
        == [2, 3, None]
    bins = {r.bin: r.n_values for r in clean.cut_bins(df, "v", 4).collect()}
    assert bins == {1: 1, 2: 0, 3: 1, 4: 1}


def test_pivot_mean_averages_duplicates_and_crosstab_totals(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 3.0), ("a", "y", 5.0), ("b", "y", None),
                                (None, "x", 4.0)], "r string, c string, v double")
    wide = {r.r: (r.x, r.y) for r in reshape.pivot_mean(df, ["r"], "c", "v", ["x", "y"]).collect()}
    assert wide == {"a": (2.0, 5.0), None: (4.0, None)}
    tab = {r.r: r for r in reshape.crosstab_with_margins(df, "r", "c", "v", ["x", "y"]).collect()}
    assert (tab["a"].cx, tab["a"].cy, tab["a"].total) == (4.0, 5.0, 9.0)
    assert (tab["(none)"].cx, tab["All"].cx, tab["All"].total) == (4.0, 8.0, 13.0)
    long = reshape.melt(spark.createDataFrame([(1, 2.0, None)], "id long, `a.b` double, c double"),
                        ["id"], ["a.b", "c"], drop_nulls=True).collect()
    assert [(r.variable, r.value) for r in long] == [("a.b", 2.0)]


def test_read_csv_with_preamble_and_quoted_numbers(spark, tmp_path):
    # made up for the test: two preamble lines, a byte-order mark, quoted numbers
    path = tmp_path / "coffee.csv"
    path.write_text("﻿source: field census\nunits: pounds\nYear,State,Value\n"
                    '2020,Alpha,"5,400,000"\n2021,Beta," (D)"\n', encoding="utf-8")
    schema = T.StructType([T.StructField("Year", T.IntegerType()), T.StructField("State", T.StringType()),
                           T.StructField("Value", T.StringType())])
    df = files.read_csv(spark, str(path), schema, skip_rows=2)
    rows = df.select("Year", "State", parse_number("Value").alias("v")).collect()
    assert [tuple(r) for r in rows] == [(2020, "Alpha", 5400000.0), (2021, "Beta", None)]


def test_ticker_map_file_and_missing_file(spark, tmp_path):
    path = tmp_path / "tickers.json"
    path.write_text('{"AAA.IS": 1, "BBB.IS": 2}')
    got = {r.ticker: r.company_id for r in files.read_ticker_map(spark, str(path)).collect()}
    assert got == {"AAA.IS": 1, "BBB.IS": 2}
    assert files.read_ticker_map(spark, str(tmp_path / "absent.json")).count() == 0


def test_wide_price_frame_goes_through_the_batch_rules(spark):
    wide = spark.createDataFrame([(D(2025, 1, 2), 10.0, 11.0, 1e6), (D(2025, 1, 3), None, 12.0, 2e6)],
                                 "Date date, `Close_AAA.IS` double, `High_AAA.IS` double, "
                                 "`Volume_AAA.IS` double")
    ticks = files.long_price_ticks(wide, batch_id=7, fetched_at="2025-01-04 00:00:00")
    companies = spark.createDataFrame([(1, "AAA.IS", "A", None, None)], schemas.LISTED_COMPANIES)
    rows = {r.date: r for r in px.daily_prices(ticks, spark.createDataFrame([], schemas.CAP_FEED),
                                               companies).collect()}
    assert rows[D(2025, 1, 2)].close == 10.0 and rows[D(2025, 1, 3)].close is None
    assert rows[D(2025, 1, 3)].volume == 2000000


def test_user_function_escape_hatches(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (2, 5.0)], "g long, v double")
    doubled = udfs.apply_column(df, "v", lambda s: s * 2, T.DoubleType(), "w")
    assert sorted(r.w for r in doubled.collect()) == [2.0, 6.0, 10.0]
    rows = udfs.apply_rows(df, lambda p: p.assign(v=p.v + 1), df.schema)
    assert sorted(r.v for r in rows.collect()) == [2.0, 4.0, 6.0]
    means = udfs.apply_groups(df, ["g"], lambda p: pd.DataFrame({"g": [p.g.iloc[0]], "m": [p.v.mean()]}),
                              "g long, m double")
    assert sorted(tuple(r) for r in means.collect()) == [(1, 2.0), (2, 5.0)]


def test_format_thousands_rounds_half_up(spark):
    df = spark.createDataFrame([(1234567.4,), (-1234567.5,), (999.5,)], "x double")
    assert [r.t for r in df.select(format_thousands("x").alias("t")).collect()] == \
        ["1,234,567", "-1,234,568", "1,000"]


def test_range_scan_is_inclusive_and_prunes_month_partitions(spark, tmp_path, capsys):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.upsert("price", _price_rows(spark, [
        (1, D(2023, 12, 31), 1.0, 1.0, 1.0, 1.0, 1, None), (1, D(2024, 1, 2), 2.0, 2.0, 2.0, 2.0, 2, None),
        (1, D(2024, 3, 1), 3.0, 3.0, 3.0, 3.0, 3, None)]), ["company_id", "date"])
    df = wh.read_range("price", "date", "2024-01-02", "2024-03-01")
    assert sorted(r.date for r in df.collect()) == [D(2024, 1, 2), D(2024, 3, 1)]
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(month" in plan


def test_filtered_feed_reads(spark, capsys):
    from tessera.sources import feeds
    from tests.conftest import data_folder
    folder = data_folder("sf0.001")
    companies = feeds.read_feed(spark, folder, "listed_companies")
    one = companies.orderBy("company_id").limit(1).select("ticker")
    ticker = one.first().ticker
    ticks = feeds.read_price_feed(spark, folder, one, "2024-01-01", "2024-03-31")
    rows = ticks.collect()
    assert rows and all(r.series.split("_", 1)[1] == ticker for r in rows)
    assert all(D(2024, 1, 1) <= r.trade_date <= D(2024, 3, 31) for r in rows)
    capsys.readouterr()
    ticks.explain("formatted")
    assert "GreaterThanOrEqual(trade_date" in capsys.readouterr().out
    caps = feeds.read_cap_feed(spark, folder, one, "2024-01-01", "2024-03-31").collect()
    assert caps and all(r.ticker == ticker and r.date.year == 2024 for r in caps)
    wide = feeds.read_statement_feed(spark, folder, 2023, 2024)
    periods = [c for c in wide.columns if c.startswith("p")]
    assert periods == [f"p{y}_{m:02d}" for y in (2023, 2024) for m in (3, 6, 9, 12)]


def test_statement_load_over_a_year_restricted_feed(spark):
    from tessera.plans import financials as fin
    from tessera.sources import feeds
    from tests.conftest import data_folder
    folder = data_folder("sf0.001")
    wide = feeds.read_statement_feed(spark, folder, 2024, 2025)
    rows = fin.first_loaded(fin.per_fetch_financials(
        wide, feeds.read_feed(spark, folder, "listed_companies"))).collect()
    assert rows and {r.period_year for r in rows} <= {2024, 2025}
