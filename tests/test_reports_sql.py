"""Each report job against its reference SQL, on the sf0.01 and odd tables."""

import pytest

from tessera.plans import access_log, market, peers, performance, portfolio, quality, refresh, register, statements
from tests.compare import assert_same_rows

CASES = {
    "sector_index": (performance.sector_index, performance.SECTOR_INDEX_SQL),
    "company_risk": (performance.company_risk, performance.COMPANY_RISK_SQL),
    "market_summary": (market.market_summary, market.MARKET_SUMMARY_SQL),
    "sector_price_stats": (market.sector_price_stats, market.SECTOR_PRICE_STATS_SQL),
    "sector_trading_days": (market.sector_trading_days, market.SECTOR_TRADING_DAYS_SQL),
    "liquid_companies": (market.liquid_companies, market.LIQUID_COMPANIES_SQL),
    "volume_by_weekday": (market.volume_by_weekday, market.VOLUME_BY_WEEKDAY_SQL),
    "mean_of_yearly_means": (market.mean_of_yearly_means, market.MEAN_OF_YEARLY_MEANS_SQL),
    "up_day_share": (market.up_day_share, market.UP_DAY_SHARE_SQL),
    "median_volume_flag": (market.median_volume_flag, market.MEDIAN_VOLUME_FLAG_SQL),
    "largest_company": (market.largest_company, market.LARGEST_COMPANY_SQL),
    "monthly_bars": (market.monthly_bars, market.MONTHLY_BARS_SQL),
    "drop_incomplete_days": (market.drop_incomplete_days, market.DROP_INCOMPLETE_DAYS_SQL),
    "mask_implausible_prices": (market.mask_implausible_prices, market.MASK_IMPLAUSIBLE_PRICES_SQL),
    "fill_missing_volume": (market.fill_missing_volume, market.FILL_MISSING_VOLUME_SQL),
    "impute_missing_caps": (market.impute_missing_caps, market.IMPUTE_MISSING_CAPS_SQL),
    "market_cap_tiers": (market.market_cap_tiers, market.MARKET_CAP_TIERS_SQL),
    "return_histogram": (market.return_histogram, market.RETURN_HISTOGRAM_SQL),
    "sector_year_crosstab": (market.sector_year_crosstab, market.SECTOR_YEAR_CROSSTAB_SQL),
    "describe_prices": (market.describe_prices, market.DESCRIBE_PRICES_SQL),
    "daily_range_stats": (market.daily_range_stats, market.DAILY_RANGE_STATS_SQL),
    "market_cap_display": (market.market_cap_display, market.MARKET_CAP_DISPLAY_SQL),
    "above_average_volume_days": (market.above_average_volume_days,
                                  market.ABOVE_AVERAGE_VOLUME_DAYS_SQL),
    "companies_with_full_history": (market.companies_with_full_history,
                                    market.COMPANIES_WITH_FULL_HISTORY_SQL),
    "top_k_market_cap": (market.top_k_market_cap, market.TOP_K_MARKET_CAP_SQL),
    "sector_deviation": (market.sector_deviation, market.SECTOR_DEVIATION_SQL),
    "business_day_gaps": (market.business_day_gaps, market.BUSINESS_DAY_GAPS_SQL),
    "daily_returns": (market.daily_returns, market.DAILY_RETURNS_SQL),
    "forward_fill_caps": (market.forward_fill_caps, market.FORWARD_FILL_CAPS_SQL),
    "implied_share_jumps": (market.implied_share_jumps, market.IMPLIED_SHARE_JUMPS_SQL),
    "distinct_sectors": (register.distinct_sectors, register.DISTINCT_SECTORS_SQL),
    "normalize_company_records": (refresh.normalize_company_records,
                                  register.NORMALIZE_COMPANY_RECORDS_SQL),
    "company_name_search": (register.company_name_search, register.COMPANY_NAME_SEARCH_SQL),
    "duplicate_company_names": (register.duplicate_company_names,
                                register.DUPLICATE_COMPANY_NAMES_SQL),
    "resolve_company_names": (register.resolve_company_names, register.RESOLVE_COMPANY_NAMES_SQL),
    "company_labels": (register.company_labels, register.COMPANY_LABELS_SQL),
    "company_age_years": (register.company_age_years, register.COMPANY_AGE_YEARS_SQL),
    "known_tickers": (register.known_tickers, register.KNOWN_TICKERS_SQL),
    "unmapped_tickers": (register.unmapped_tickers, register.UNMAPPED_TICKERS_SQL),
    "companies_not_held": (register.companies_not_held, register.COMPANIES_NOT_HELD_SQL),
    "companies_without_prices": (register.companies_without_prices,
                                 register.COMPANIES_WITHOUT_PRICES_SQL),
    "company_coverage": (register.company_coverage, register.COMPANY_COVERAGE_SQL),
    "portfolio_valuation": (portfolio.portfolio_valuation, portfolio.PORTFOLIO_VALUATION_SQL),
    "holdings_prices": (portfolio.holdings_prices, portfolio.HOLDINGS_PRICES_SQL),
    "cumulative_position": (portfolio.cumulative_position, portfolio.CUMULATIVE_POSITION_SQL),
    "holding_periods": (portfolio.holding_periods, portfolio.HOLDING_PERIODS_SQL),
    "portfolio_violations": (portfolio.portfolio_violations, portfolio.PORTFOLIO_VIOLATIONS_SQL),
    "tidy_statement_items": (statements.tidy_statement_items, statements.TIDY_STATEMENT_ITEMS_SQL),
    "missing_statement_quarters": (statements.missing_statement_quarters,
                                   statements.MISSING_STATEMENT_QUARTERS_SQL),
    "shared_statement_labels": (statements.shared_statement_labels,
                                statements.SHARED_STATEMENT_LABELS_SQL),
    "complete_reporting_years": (statements.complete_reporting_years,
                                 statements.COMPLETE_REPORTING_YEARS_SQL),
    "nth_largest_company": (statements.nth_largest_company, statements.NTH_LARGEST_COMPANY_SQL),
    "parse_access_log": (access_log.parse_access_log, access_log.PARSE_ACCESS_LOG_SQL),
    "url_query_params": (access_log.url_query_params, access_log.URL_QUERY_PARAMS_SQL),
    "ticker_request_counts": (access_log.ticker_request_counts, access_log.TICKER_REQUEST_COUNTS_SQL),
    "feed_violations": (quality.feed_violations, quality.FEED_VIOLATIONS_SQL),
    "reconcile_prices": (quality.reconcile_prices, quality.RECONCILE_PRICES_SQL),
    "profile_nulls": (quality.profile_nulls, quality.PROFILE_NULLS_SQL),
    "parse_cap_dates": (quality.parse_cap_dates, quality.PARSE_CAP_DATES_SQL),
    "price_reference_coverage": (quality.price_reference_coverage,
                                 quality.PRICE_REFERENCE_COVERAGE_SQL),
    "implied_share_stability": (market.implied_share_stability, market.IMPLIED_SHARE_STABILITY_SQL),
    "infer_company_sectors": (register.infer_company_sectors, register.INFER_COMPANY_SECTORS_SQL),
    "portfolio_value_history": (portfolio.portfolio_value_history, portfolio.PORTFOLIO_VALUE_HISTORY_SQL),
    "sector_ratio_ranks": (peers.sector_ratio_ranks, peers.SECTOR_RATIO_RANKS_SQL),
    "value_backtest": (peers.value_backtest, peers.VALUE_BACKTEST_SQL),
    "tagged_quotes_union": (quality.tagged_quotes_union, quality.TAGGED_QUOTES_UNION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, landing, duck, name):
    job, sql = CASES[name]
    got = job(spark, landing).toPandas()
    want = duck.execute(sql).df()
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-9)
