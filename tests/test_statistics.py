"""Statistical queries against pandas brute force over the same returns."""

import math

import numpy as np
import pytest

from tessera.functions.stats import t_two_sided_p
from tessera.plans import market, statistics
from tessera.plans.register import company_sectors
from tessera.sources.feeds import LandedFeeds
from tests.conftest import data_folder

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def returns(spark):
    folder = data_folder(FOLDER)
    rets = market.daily_returns(spark, folder).toPandas()
    sectors = company_sectors(LandedFeeds(spark, folder).listed_companies).toPandas()
    return folder, rets.merge(sectors, on="company_id", how="left")


def test_return_correlation_brute_force(spark, returns):
    folder, rets = returns
    got = {r.company_id: r for r in statistics.return_correlation(spark, folder).collect()}
    bench = rets[rets.company_id == 1][["date", "ret"]].rename(columns={"ret": "b"})
    pairs = rets[rets.company_id != 1].merge(bench, on="date").dropna(subset=["ret", "b"])
    assert set(got) == set(pairs.company_id.unique())
    for cid, grp in pairs.groupby("company_id"):
        r = np.corrcoef(grp.ret, grp.b)[0, 1]
        row = got[cid]
        assert row.n == len(grp) and row.df == len(grp) - 2
        assert row.r == pytest.approx(r, rel=1e-9)
        t = r * math.sqrt((len(grp) - 2) / (1 - r * r))
        assert row.t == pytest.approx(t, rel=1e-7)
        assert row.p == pytest.approx(t_two_sided_p(t, len(grp) - 2), rel=1e-6)


def test_sector_return_ttest_brute_force(spark, returns):
    folder, rets = returns
    sectors = sorted(rets.sector.dropna().unique())
    a_name, b_name = sectors[0], sectors[1]
    got = statistics.sector_return_ttest(spark, folder, a_name, b_name).first()
    a = rets[(rets.sector == a_name)].ret.dropna()
    b = rets[(rets.sector == b_name)].ret.dropna()
    sp2 = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    assert (got.na, got.nb) == (len(a), len(b))
    assert got.t == pytest.approx(t, rel=1e-7)


def test_paired_sector_tests_are_antisymmetric(spark, returns):
    folder, _ = returns
    rows = {(r.sector_a, r.sector_b): r for r in statistics.sector_paired_ttests(spark, folder).collect()}
    for (a, b), r in rows.items():
        if a == b:
            assert r.n is None and r.t is None
        elif r.t is not None:
            assert rows[(b, a)].t == pytest.approx(-r.t)
            assert rows[(b, a)].p == pytest.approx(r.p)


def test_ratio_ttests_cover_all_ratios(spark):
    rows = statistics.ratio_ttests(spark, data_folder(FOLDER)).collect()
    assert len(rows) == 28
    for r in rows:
        assert (r.significant is None) == (r.p is None)


def test_approx_quantiles_within_one_percent_of_rank(spark):
    folder = data_folder(FOLDER)
    prices = market._prices(spark, folder).toPandas()
    got = {r.company_id: r for r in market.approx_volume_quantiles(spark, folder).collect()}
    for cid, grp in prices.groupby("company_id"):
        vols = np.sort(grp.volume.dropna().to_numpy())
        n = len(vols)
        assert got[cid].n_values == n
        for q, value in ((0.5, got[cid].q50), (0.9, got[cid].q90)):
            target = math.ceil(q * n)
            ranks = np.nonzero(vols == value)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n


def test_paired_sector_test_by_hand(spark):
    returns = [("A", 1, 1.0), ("A", 1, 3.0), ("A", 2, 2.0), ("A", 3, 3.0), ("B", 1, 1.0), ("B", 2, 2.0), ("B", 3, 1.0),
               ("B", 4, 9.0), ("C", 4, 1.0), ("C", 5, None), (None, 1, 5.0)]
    rows = {(r.sector_a, r.sector_b): r for r in statistics.paired_by_day(
        spark.createDataFrame(returns, "sector string, date int, ret double")).collect()}
    assert len(rows) == 9
    # Day means 2, 2, 3 and 1, 2, 1: differences 1, 0, 2 with mean 1 and deviation 1.
    one = rows["A", "B"]
    assert (one.n, one.mean_diff, one.df) == (3, 1.0, 2)
    assert one.t == pytest.approx(math.sqrt(3)) and one.p == pytest.approx(0.2254033, rel=1e-6)
    assert rows["B", "A"].t == pytest.approx(-one.t)
    assert (rows["A", "C"].n, rows["A", "C"].df, rows["B", "C"].n, rows["B", "C"].t) == (0, -1, 1, None)
    assert tuple(rows["A", "A"])[2:] == (None,) * 5
