"""Physical plans of the core jobs: no Python evaluation, Cartesian product or global window."""

import re

import pytest

from tessera.plans import access_log, financials, market, prices, register, statistics, valuation
from tests.conftest import data_folder

BAD = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


JOBS = {
    "daily_prices": lambda s, f: prices.prices_from_feeds(s, f),
    "first_loaded_financials": lambda s, f: financials.financials_from_feeds(s, f),
    "restated_financials": lambda s, f: financials.restated_from_feeds(s, f),
    "ratios": lambda s, f: valuation.ratios_from_feeds(s, f),
    "lagged_multiples": lambda s, f: valuation.multiples_from_feeds(s, f, "lagged"),
    "asof_multiples": lambda s, f: valuation.multiples_from_feeds(s, f, "asof"),
    "clamped_multiples": lambda s, f: valuation.multiples_from_feeds(s, f, "clamped"),
    "daily_returns": market.daily_returns,
    "forward_fill_caps": market.forward_fill_caps,
    "monthly_bars": market.monthly_bars,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_core_plans_stay_in_the_jvm_and_partitioned(spark, capsys, name):
    plan = _plan(JOBS[name](spark, data_folder("sf0.001")), capsys)
    assert not BAD.search(plan), BAD.search(plan).group(0)
    # a window or sort over the whole table would need a single-partition exchange
    assert "SinglePartition" not in plan


def test_year_filter_reaches_the_tick_scan(spark, capsys):
    plan = _plan(market.top_k_market_cap(spark, data_folder("sf0.001")), capsys)
    scan = plan[plan.index("price_ticks.parquet"):]
    pushed = re.search(r"PushedFilters: \[(.*?)\]\n", scan).group(1)
    assert "GreaterThanOrEqual(trade_date" in pushed and "LessThanOrEqual(trade_date" in pushed


def test_cap_feed_scan_prunes_the_unused_dollar_column(spark, capsys):
    plan = _plan(prices.prices_from_feeds(spark, data_folder("sf0.001")), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    cap = [s for s in schemas if "hgdg_tarih" in s]
    assert cap and all("pd_usd" not in s for s in cap)


@pytest.mark.parametrize("job, scans", [
    (register.resolve_company_names, {"reference_quotes": 1, "listed_companies": 1}),
    (access_log.ticker_request_counts, {"access_lines": 1}),
    (market.median_volume_flag, {"price_ticks": 0}),  # reads what it stored once
    (statistics.sector_paired_ttests, {"price_ticks": 0})])
def test_inputs_are_read_once(spark, capsys, job, scans):
    plan = _plan(job(spark, data_folder("sf0.001")), capsys)
    for table, n in scans.items():
        assert len(re.findall(rf"Location: .*/{table}\.parquet", plan)) == n


def test_a_log_line_is_matched_once(spark, capsys):
    plan = _plan(access_log.parse_access_log(spark, data_folder("sf0.001")), capsys)
    assert len(re.findall(r"(?:RLIKE|rlike|regexp_extract|regexp_replace)\(", plan)) == plan.count("regexp_replace(line") == 1
