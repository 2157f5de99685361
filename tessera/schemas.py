"""Explicit schemas of the landed feeds and of the seven warehouse tables."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Name of a statement feed's column for one period, such as p2025_12.
PERIOD_COLUMN = re.compile(r"p\d{4}_\d{2}")


def period_columns(names: list[str]) -> list[str]:
    """The period columns among ``names``, oldest first."""
    return sorted(name for name in names if PERIOD_COLUMN.fullmatch(name))


# ---------------------------------------------------------------- landed feeds
LISTED_COMPANIES = _struct(
    ("company_id", LongType()), ("ticker", StringType()), ("company_name", StringType()),
    ("sector", StringType()), ("created_at", TimestampNTZType()))

PRICE_TICKS = _struct(
    ("batch_id", LongType()), ("fetched_at", TimestampNTZType()), ("trade_date", DateType()),
    ("series", StringType()), ("value", DoubleType()))

CAP_FEED = _struct(
    ("batch_id", LongType()), ("line_no", LongType()), ("hgdg_hs_kodu", StringType()),
    ("hgdg_tarih", StringType()), ("pd", DoubleType()), ("pd_usd", DoubleType()))

# Without its period columns, which differ between files and are read as they come.
STATEMENT_FEED = _struct(
    ("fetch_id", LongType()), ("fetched_at", TimestampNTZType()),
    ("financial_item_code", StringType()), ("financial_item_name_tr", StringType()),
    ("financial_item_name_en", StringType()),
    ("symbol", StringType()))

REFERENCE_QUOTES = _struct(
    ("ticker", StringType()), ("vendor_name", StringType()), ("quote_date", DateType()),
    ("open", DoubleType()), ("close", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("volume", LongType()), ("market_cap", DoubleType()))

PORTFOLIO_LOTS = _struct(
    ("lot_id", LongType()), ("company_id", LongType()), ("date_purchased", DateType()),
    ("shares", LongType()), ("purchase_price", DoubleType()))

ACCESS_LINES = _struct(("line_no", LongType()), ("line", StringType()))

FEEDS: dict[str, StructType] = {
    "listed_companies": LISTED_COMPANIES,
    "price_ticks": PRICE_TICKS,
    "cap_feed": CAP_FEED,
    "statement_feed": STATEMENT_FEED,
    "reference_quotes": REFERENCE_QUOTES,
    "portfolio_lots": PORTFOLIO_LOTS,
    "access_lines": ACCESS_LINES,
}

# ------------------------------------------------------------ warehouse tables
COMPANY = LISTED_COMPANIES

PRICE = _struct(
    ("company_id", LongType()), ("date", DateType()), ("open", DoubleType()),
    ("close", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
    ("volume", LongType()), ("market_cap", DoubleType()))

# Flow measures carry three bases: year to date (_c), one quarter (_q) and the
# trailing four quarters (_ttm).
FLOW_MEASURES = ("revenue", "gross_profit", "operating_profit", "ebitda", "net_income")
BALANCE_MEASURES = ("cash_and_cash_equivalents", "current_assets", "fixed_assets",
                    "long_term_debt", "short_term_debt", "gross_debt", "net_debt", "equity")

FINANCIAL_COLUMNS = (
    [f"{m}_ttm" for m in FLOW_MEASURES]
    + [f"{m}_q" for m in FLOW_MEASURES]
    + [f"{m}_c" for m in FLOW_MEASURES]
    + ["effective_tax_rate_ttm"]
    + list(BALANCE_MEASURES)
    + ["eps_c", "eps_q", "eps_ttm", "dividend_ttm"])

PERIOD_KEY = ("company_id", "period_year", "period_month")

FINANCIAL = StructType(
    [StructField("company_id", LongType()), StructField("period_year", IntegerType()),
     StructField("period_month", IntegerType()), StructField("date_of_publish", DateType())]
    + [StructField(c, DoubleType()) for c in FINANCIAL_COLUMNS])

RATIO_COLUMNS = (
    ["current_ratio", "debt_to_equity", "debt_to_assets", "debt_to_ebitda"]
    + [f"{r}_{b}" for b in ("ttm", "q", "c")
       for r in ("net_income_margin", "gross_profit_margin", "operating_margin")]
    + ["roe_ttm", "roe_q", "roa_ttm", "roa_q", "roic_ttm", "asset_turnover"]
    + [f"{m}_growth_{g}" for m in ("revenue", "net_income", "eps")
       for g in ("ttm_yoy", "q_yoy", "q_qoq")])

RATIO = StructType(
    [StructField("company_id", LongType()), StructField("period_year", IntegerType()),
     StructField("period_month", IntegerType()), StructField("date_of_publish", DateType())]
    + [StructField(c, DoubleType()) for c in RATIO_COLUMNS])

MULTIPLE_COLUMNS = ("pe", "pb", "ps", "ev_ebitda", "dividend_yield", "peg")

MULTIPLE = StructType(
    [StructField("company_id", LongType()), StructField("date_of_price", DateType()),
     StructField("period_year", IntegerType()), StructField("period_month", IntegerType())]
    + [StructField(c, DoubleType()) for c in MULTIPLE_COLUMNS])

PORTFOLIO = _struct(
    ("lot_id", LongType()), ("company_id", LongType()), ("date_purchased", DateType()),
    ("shares", LongType()), ("purchase_price", DoubleType()))

APP_LOGS = _struct(
    ("ts", TimestampNTZType()), ("action", StringType()), ("level", StringType()),
    ("message", StringType()))

# Table name -> (schema, partition columns).  A partition column missing from
# the schema is derived on write (the calendar month of the table's date) and
# dropped on read.
WAREHOUSE: dict[str, tuple[StructType, tuple[str, ...]]] = {
    "company": (COMPANY, ()),
    "price": (PRICE, ("month",)),
    "financial": (FINANCIAL, ("period_year",)),
    "ratio": (RATIO, ()),
    "multiple": (MULTIPLE, ("month",)),
    "portfolio": (PORTFOLIO, ()),
    "app_logs": (APP_LOGS, ()),
}
