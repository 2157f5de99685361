"""Warehouse jobs: setup, refresh, restatement and deletes keep their laws."""

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.quality import ConstraintViolation
from tessera.plans import refresh
from tessera.sources.feeds import LandedFeeds
from tessera.sources.warehouse import Warehouse
from tests.conftest import data_folder

FOLDER = "sf0.001"


def _snapshot(wh, names):
    return {n: sorted(wh.read(n).collect()) for n in names}


def test_init_tables_is_idempotent_and_rejects_ticker_clashes(spark, tmp_path):
    folder = data_folder(FOLDER)
    root = str(tmp_path / "wh")
    first = sorted(refresh.init_tables(spark, folder, root).collect())
    second = sorted(refresh.init_tables(spark, folder, root).collect())
    assert first == second
    assert len(first) == LandedFeeds(spark, folder).listed_companies.count()
    wh = Warehouse(spark, root)
    for name in schemas.WAREHOUSE:
        assert wh.exists(name)
    clash = spark.createDataFrame([(999999, first[0].ticker, "Other", None, None)],
                                  schemas.LISTED_COMPANIES)
    with pytest.raises(ConstraintViolation):
        refresh.seed_companies(wh, clash)


def test_refresh_twice_leaves_tables_unchanged(spark, tmp_path):
    folder = data_folder(FOLDER)
    root = str(tmp_path / "wh")
    refresh.valuation_refresh(spark, folder, root)
    wh = Warehouse(spark, root)
    tables = ("company", "price", "financial", "ratio", "multiple")
    before = _snapshot(wh, tables)
    again = refresh.valuation_refresh(spark, folder, root)
    assert _snapshot(wh, tables) == before
    assert again.count() == len(before["multiple"]) == len(before["price"])


def test_restate_twice_is_stable_and_insert_only_load_never_duplicates(spark, tmp_path):
    folder = data_folder(FOLDER)
    root = str(tmp_path / "wh")
    first = sorted(refresh.restate_financials(spark, folder, root).collect())
    assert first == sorted(refresh.restate_financials(spark, folder, root).collect())
    root2 = str(tmp_path / "wh2")
    a = refresh.load_financials(spark, folder, root2)
    n = a.count()
    b = refresh.load_financials(spark, folder, root2)
    assert b.count() == n == b.select(*schemas.PERIOD_KEY).distinct().count()


def test_cascade_delete_statuses_and_counts(spark, tmp_path):
    folder = data_folder(FOLDER)
    feeds = LandedFeeds(spark, folder)
    held = {r.company_id for r in feeds.portfolio_lots.select("company_id").collect()}
    register = [r.company_id for r in feeds.listed_companies.collect()]
    free = [c for c in register if c not in held]
    blocked = [c for c in register if c in held]
    ids = free[:1] + blocked[:1] + [987654321]
    root = str(tmp_path / "wh")
    status = {r.company_id: r for r in
              refresh.cascade_delete_company(spark, folder, ids, root).collect()}
    wh = Warehouse(spark, root)
    assert status[987654321].status == "not_found" and status[987654321].removed_rows == 0
    if blocked:
        b = status[blocked[0]]
        assert b.status == "blocked" and b.blocking_lots > 0 and b.removed_rows == 0
        assert wh.read("price").filter(F.col("company_id") == blocked[0]).count() > 0
    if free:
        d = status[free[0]]
        assert d.status == "deleted" and d.blocking_lots == 0 and d.removed_rows >= 1
        for t in ("company", "price", "financial", "ratio", "multiple"):
            assert wh.read(t).filter(F.col("company_id") == free[0]).count() == 0


@pytest.mark.parametrize("job,sql", [
    ("price_load_audit", "PRICE_LOAD_AUDIT_SQL"), ("init_tables", "INIT_TABLES_SQL"),
    ("cascade_delete_company", "CASCADE_DELETE_SQL")])
def test_setup_audit_and_delete_match_reference_sql(spark, landing, duck, job, sql):
    from tessera.plans import prices as px
    from tests.compare import assert_same_rows
    text = px.PRICE_LOAD_AUDIT_SQL if job == "price_load_audit" else getattr(refresh, sql)
    got = getattr(refresh, job)(spark, landing).toPandas()
    assert_same_rows(got, duck.execute(text).df())


def test_refresh_stopped_midway_then_rerun_ends_in_the_clean_state(spark, tmp_path):
    folder = data_folder(FOLDER)
    feeds = LandedFeeds(spark, folder)
    clean_root, broken_root = str(tmp_path / "clean"), str(tmp_path / "broken")
    refresh.valuation_refresh(spark, folder, clean_root)
    wh = refresh.open_warehouse(spark, broken_root)
    refresh.seed_companies(wh, feeds.listed_companies)
    refresh.write_prices(wh, feeds)          # stops here: statements never loaded
    refresh.valuation_refresh(spark, folder, broken_root)
    tables = ("company", "price", "financial", "ratio", "multiple")
    assert _snapshot(Warehouse(spark, broken_root), tables) == _snapshot(Warehouse(spark, clean_root), tables)


def test_name_search_ignores_pattern_case_and_turkish_i(spark):
    from tessera.plans.register import search_names
    # made-up register rows for the test
    companies = spark.createDataFrame(
        [(1, "AAA.IS", "  Koç Holding A.Ş. ", None, None), (2, "BBB.IS", "HOLDİNG BANK", None, None),
         (3, "CCC.IS", "Holdıng Ltd", None, None), (4, "DDD.IS", "Retail 100% A_B", None, None)],
        schemas.LISTED_COMPANIES)
    ids = lambda pattern, mode="infix": sorted(r.company_id for r in
                                               search_names(companies, pattern, mode).collect())
    assert ids("holding") == ids("HOLDİNG") == ids("HoLdInG") == [1, 2, 3]
    assert ids("holding", "prefix") == [2, 3] and ids("a.ş.", "suffix") == [1]
    assert ids("0% a_") == [4] and ids("_") == [4]


def test_register_cleaning_is_idempotent(spark):
    from tessera.plans.register import normalize_companies
    # made-up register rows with padded names, odd case and sentinels
    companies = spark.createDataFrame(
        [(1, " AAA.IS ", "  Alpha   Beta  Gamma ", " BANKING ", None),
         (2, "BBB.IS", "Beta", "n/A", None), (3, "CCC.IS", "Gamma", "  ", None),
         (4, "DDD.IS", "Delta", None, None)], schemas.LISTED_COMPANIES)
    once = normalize_companies(companies)
    twice = normalize_companies(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = {r.company_id: r for r in once.collect()}
    assert (rows[1].ticker, rows[1].company_name, rows[1].sector) == ("AAA.IS", "Alpha Beta Gamma", "Banking")
    assert rows[2].sector is None and rows[3].sector is None and rows[4].sector is None
