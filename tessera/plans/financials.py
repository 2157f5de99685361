"""Quarterly statements: the wide statement feed to the financial table.

The provider sends, per symbol and fetch, 147 line items by 44 period columns
(``pYYYY_MM``) of text.  Flow items (codes starting 3 or 4) are year to date;
the rest are period-end balances.  This module

- unpivots the period columns and parses cell text as numbers
  (``statement_cells``, ``tidy_statement_items``);
- picks cell values either per fetch (``load_financials``: insert-only, a
  period keeps the values of the first fetch that yields it) or from the
  latest landed value of every item (``restate_financials``);
- pivots the 25 used item codes into one row per company and quarter and
  derives EBITDA, debt, quarterly (``_q``) and trailing-twelve-month
  (``_ttm``) figures, the tax rate and dividends (``derive_measures``).

Quarterly and trailing figures are range windows over a consecutive quarter
index, so a missing quarter yields NULL instead of silently shifting rows.
Windows are partitioned by company (or fetch and company): at most 44 rows per
partition, whatever the scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.dates import quarter_index
from tessera.functions.text import add_suffix, parse_decimal
from tessera.sources.feeds import LandedFeeds

# Line-item codes used by the warehouse and the column each is pivoted into.
ITEM_CODES = {
    "1A": "i_current_assets", "1AA": "i_cash", "1AB": "i_st_investments",
    "1BL": "i_total_assets", "2A": "i_st_liabilities", "2AA": "i_st_loans",
    "2AAG": "i_other_st_fin_liab", "2AAGB": "i_st_fin_ops_loans",
    "2B": "i_lt_liabilities", "2BA": "i_lt_loans", "2BB": "i_other_st_fin_liab_2",
    "2BC": "i_lt_fin_ops_loans", "2N": "i_equity", "3C": "i_revenue",
    "3D": "i_gross_profit", "3DA": "i_marketing", "3DB": "i_admin", "3DC": "i_rnd",
    "3DF": "i_operating_profit", "3I": "i_pretax", "3IA": "i_tax", "3L": "i_net_income",
    "3ZE": "i_eps", "4B": "i_depreciation", "4CBB": "i_dividends_paid",
}

# English labels of the used items as the provider writes them; the legacy load
# selects items by these labels.  The cash label has no-break spaces (U+00A0)
# between its words, and two codes share the "Other Short-Term Financial
# Liabilities" label.
ITEM_LABELS = {
    "1A": "CURRENT ASSETS",
    "1AA": "Cash and Cash Equivalents",
    "1AB": "Short-Term Financial Investments",
    "1BL": "TOTAL ASSETS",
    "2A": "SHORT TERM LIABILITIES",
    "2AA": "Short-Term Financial Loans",
    "2AAG": "Other Short-Term Financial Liabilities",
    "2AAGB": "Short-Term Loans from Financial Operations",
    "2B": "LONG TERM LIABILITIES",
    "2BA": "Long-Term Financial Loans",
    "2BB": "Other Short-Term Financial Liabilities",
    "2BC": "Long-Term Loans from Financial Operations",
    "2N": "SHAREHOLDERS EQUITY",
    "3C": "Net Sales",
    "3D": "GROSS PROFIT (LOSS)",
    "3DA": "Marketing Selling & Distrib. Expenses (-)",
    "3DB": "General Administrative Expenses (-)",
    "3DC": "Research & Development Expenses (-)",
    "3DF": "OPERATING PROFITS",
    "3I": "PROFIT BEFORE TAX FROM CONTINUING OPERATIONS",
    "3IA": "Taxation on Continuing Operations",
    "3L": "NET PROFIT AFTER TAXES",
    "3ZE": "Diluted Earnings per Share",
    "4B": "Depreciation & Amortization",
    "4CBB": "Dividends Paid",
}

# Year-to-date flows derived from items (besides the five stored flow measures,
# eps, tax, pre-tax profit and dividends paid also get _q and _ttm).
YTD_FLOWS = ("revenue", "gross_profit", "operating_profit", "ebitda", "net_income",
             "eps", "tax", "pretax", "dividend")

FINANCIAL_OUTPUT = ("company_id", "period_year", "period_month", "date_of_publish",
                    *schemas.FINANCIAL_COLUMNS)


# ------------------------------------------------------------------ cells
def statement_cells(feed: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Long form of the feed: one row per feed row and period with a numeric value.

    Columns: fetch_id, fetched_at, symbol, financial_item_code,
    financial_item_name_en, period_year, period_month, value.  Cells that are
    NULL, empty or not a plain decimal number give no row.
    """
    if codes is not None:
        feed = feed.filter(F.col("financial_item_code").isin(*codes))
    ids = ["fetch_id", "fetched_at", "symbol", "financial_item_code", "financial_item_name_en"]
    periods = schemas.period_columns(feed.columns)
    long = feed.unpivot(ids, periods, "period", "text")
    return (long
            .select(*ids,
                    F.substring("period", 2, 4).cast("int").alias("period_year"),
                    F.substring("period", 7, 2).cast("int").alias("period_month"),
                    parse_decimal("text").alias("value"))
            .filter(F.col("value").isNotNull()))


def tidy_statement_items(feed: DataFrame) -> DataFrame:
    """One numeric row per (fetch, item, period): repeats within a fetch averaged."""
    cells = statement_cells(feed)
    return (cells.groupBy("fetch_id", "financial_item_code", "period_year", "period_month")
            .agg(F.max("fetched_at").alias("fetched_at"), F.max("symbol").alias("symbol"),
                 F.max("financial_item_name_en").alias("financial_item_name_en"),
                 F.avg("value").alias("value"))
            .select("fetch_id", "fetched_at", "symbol", "financial_item_code",
                    "financial_item_name_en", "period_year", "period_month", "value"))


def fetch_item_values(feed: DataFrame) -> DataFrame:
    """Per (fetch, symbol, used code, period) the fetch's value: repeats averaged."""
    return (statement_cells(feed, list(ITEM_CODES))
            .groupBy("fetch_id", "symbol", "financial_item_code", "period_year", "period_month")
            .agg(F.max("fetched_at").alias("fetched_at"), F.avg("value").alias("value")))


def latest_item_values(feed: DataFrame) -> DataFrame:
    """Per (symbol, code, period) the value of the latest fetch that has one."""
    per_fetch = fetch_item_values(feed)
    return (per_fetch.groupBy("symbol", "financial_item_code", "period_year", "period_month")
            .agg(F.max_by("value", F.struct("fetched_at", "fetch_id")).alias("value")))


def map_symbols(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach company_id by ticker = symbol + '.IS'; unmapped symbols are dropped."""
    tickers = companies.select(F.col("ticker").alias("_ticker"), "company_id")
    return df.join(tickers, add_suffix(df["symbol"]) == tickers["_ticker"]).drop("_ticker")


def pivot_items(values: DataFrame, group: list[str]) -> DataFrame:
    """One row per ``group`` + period with one column per used item code."""
    aggs = [F.max(F.when(F.col("financial_item_code") == code, F.col("value"))).alias(col)
            for code, col in ITEM_CODES.items()]
    return values.groupBy(*group, "period_year", "period_month").agg(*aggs)


# ------------------------------------------------------------------ measures
def _abs(c: str) -> Column:
    return F.abs(F.col(c))


def ytd_columns(legacy: bool = False) -> dict[str, Column]:
    """Year-to-date flows (``_c``) from the pivoted items."""
    other_st = (F.col("i_other_st_fin_liab") if legacy
                else F.col("i_other_st_fin_liab") + F.col("i_other_st_fin_liab_2"))
    return {
        "revenue_c": F.col("i_revenue"),
        "gross_profit_c": F.col("i_gross_profit"),
        "operating_profit_c": F.col("i_operating_profit"),
        "net_income_c": F.col("i_net_income"),
        "eps_c": F.col("i_eps"),
        "ebitda_c": (F.col("i_gross_profit") - _abs("i_marketing") - _abs("i_admin")
                     - _abs("i_rnd") + F.col("i_depreciation")),
        "tax_c": F.col("i_tax"),
        "pretax_c": F.col("i_pretax"),
        "dividend_c": F.col("i_dividends_paid"),
        "cash_and_cash_equivalents": F.col("i_cash"),
        "current_assets": F.col("i_current_assets"),
        "fixed_assets": F.col("i_total_assets") - F.col("i_current_assets"),
        "short_term_debt": F.col("i_st_liabilities"),
        "long_term_debt": F.col("i_lt_liabilities"),
        "equity": F.col("i_equity"),
        "gross_debt": (F.col("i_st_loans") + other_st + F.col("i_st_fin_ops_loans")
                       + F.col("i_lt_loans") + F.col("i_lt_fin_ops_loans")),
    }


def quarterly_and_trailing(df: DataFrame, partition: list[str]) -> DataFrame:
    """Add ``_q`` and ``_ttm`` for every year-to-date flow, by calendar quarter.

    ``_q`` is ``_c`` at month 3, else ``_c`` minus the previous quarter's
    ``_c`` (NULL when that quarter is absent).  ``_ttm`` sums ``_q`` over the
    quarter and the three before it, NULL unless all four are present.
    """
    qi = quarter_index("period_year", "period_month")
    df = df.withColumn("_qi", qi)
    w = Window.partitionBy(*partition).orderBy("_qi")
    prev = w.rangeBetween(-1, -1)
    df = df.withColumns({
        f"{m}_q": F.when(F.col("period_month") == 3, F.col(f"{m}_c"))
                   .otherwise(F.col(f"{m}_c") - F.max(f"{m}_c").over(prev))
        for m in YTD_FLOWS})
    last4 = w.rangeBetween(-3, 0)
    df = df.withColumns({
        f"{m}_ttm": F.when(F.count(f"{m}_q").over(last4) == 4, F.sum(f"{m}_q").over(last4))
        for m in YTD_FLOWS})
    return df.drop("_qi")


def legacy_quarterly_and_trailing(df: DataFrame, partition: list[str]) -> DataFrame:
    """Row-based ``_q`` and ``_ttm``, as the original load computed them.

    ``_q`` subtracts the previous existing row of the same year; ``_ttm`` sums
    the row and the three previous existing rows.  Equal to the calendar
    version when no quarter is missing.
    """
    w = Window.partitionBy(*partition).orderBy("period_year", "period_month")
    prev_year = F.lag("period_year").over(w)
    df = df.withColumns({
        f"{m}_q": F.when(F.col("period_month") == 3, F.col(f"{m}_c"))
                   .when(prev_year == F.col("period_year"),
                         F.col(f"{m}_c") - F.lag(f"{m}_c").over(w))
        for m in YTD_FLOWS})
    last4 = w.rowsBetween(-3, 0)
    df = df.withColumns({
        f"{m}_ttm": F.when((F.count(F.lit(1)).over(last4) == 4)
                           & (F.count(f"{m}_q").over(last4) == 4),
                           F.sum(f"{m}_q").over(last4))
        for m in YTD_FLOWS})
    return df


def derive_measures(items: DataFrame, partition: list[str], legacy: bool = False) -> DataFrame:
    """Pivoted items to the financial table's columns (plus ``partition`` keys)."""
    df = items.withColumns(ytd_columns(legacy))
    df = (legacy_quarterly_and_trailing(df, partition) if legacy
          else quarterly_and_trailing(df, partition))
    if legacy:
        tax_rate = F.col("tax_ttm") + F.col("pretax_ttm")
        dividend = -F.col("dividend_ttm")
    else:
        tax_rate = F.try_divide(-F.col("tax_ttm"), F.col("pretax_ttm"))
        dividend = F.lit(0.0) - F.col("dividend_ttm")
    return df.withColumns({
        "net_debt": F.col("gross_debt") - F.col("i_cash") - F.col("i_st_investments"),
        "effective_tax_rate_ttm": tax_rate,
        "dividend_ttm": dividend,
        "date_of_publish": F.lit(None).cast("date"),
    })


def _present(cols: list[str]) -> Column:
    return F.greatest(*[F.col(c).isNotNull() for c in cols])


# ------------------------------------------------------------------ jobs
def restated_financials(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """The financial table from the full history: each item's latest landed value."""
    values = map_symbols(latest_item_values(feed), companies)
    items = pivot_items(values, ["company_id"])
    items = items.filter(_present(list(ITEM_CODES.values())))
    return derive_measures(items, ["company_id"]).select(*FINANCIAL_OUTPUT)


def per_fetch_financials(feed: DataFrame, companies: DataFrame, legacy: bool = False) -> DataFrame:
    """Measures computed for each fetch alone, with the fetch's landing order.

    Columns: the financial table's, plus fetch_id and fetched_at.
    """
    if legacy:
        items = legacy_fetch_items(feed)
    else:
        per_fetch = fetch_item_values(feed)
        items = pivot_items(per_fetch, ["fetch_id", "fetched_at", "symbol"])
        items = items.filter(_present(list(ITEM_CODES.values())))
    items = map_symbols(items, companies)
    derived = derive_measures(items, ["fetch_id", "company_id"], legacy=legacy)
    return derived.select("fetch_id", "fetched_at", *FINANCIAL_OUTPUT)


def legacy_fetch_items(feed: DataFrame) -> DataFrame:
    """Per fetch and period, items taken by English label (codes sharing a label averaged).

    A period exists when any of the fetch's 147 items has a value there.
    """
    cells = statement_cells(feed)
    label_cols = {}
    for code, col in ITEM_CODES.items():
        label_cols.setdefault(ITEM_LABELS[code], col)
    aggs = [F.avg(F.when(F.col("financial_item_name_en") == label, F.col("value"))).alias(col)
            for label, col in label_cols.items()]
    items = (cells.groupBy("fetch_id", "symbol", "period_year", "period_month")
             .agg(F.max("fetched_at").alias("fetched_at"), *aggs))
    for code, col in ITEM_CODES.items():
        if col not in items.columns:
            items = items.withColumn(col, F.lit(None).cast("double"))
    return items


def first_loaded(per_fetch: DataFrame) -> DataFrame:
    """Insert-only application: each period keeps the row of the first fetch yielding it."""
    payload = F.struct(*[c for c in FINANCIAL_OUTPUT if c not in schemas.PERIOD_KEY])
    first = (per_fetch.groupBy(*schemas.PERIOD_KEY)
             .agg(F.min_by(payload, F.struct("fetched_at", "fetch_id")).alias("row")))
    return first.select(*schemas.PERIOD_KEY, "row.*").select(*FINANCIAL_OUTPUT)


def financials_from_feeds(spark: SparkSession, landing: str, legacy: bool = False) -> DataFrame:
    """The insert-only financial table over one landing folder (no write)."""
    feeds = LandedFeeds(spark, landing)
    return first_loaded(per_fetch_financials(feeds.statement_feed, feeds.listed_companies,
                                             legacy=legacy))


def restated_from_feeds(spark: SparkSession, landing: str) -> DataFrame:
    feeds = LandedFeeds(spark, landing)
    return restated_financials(feeds.statement_feed, feeds.listed_companies)


# ------------------------------------------------------------------ reference SQL
# The three statement loads written as SQL over the landed feeds (DuckDB
# dialect), assembled from the code and label tables above; tests compare the
# Spark jobs with them.
def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_CELLS_SQL = r"""
cells AS (
    SELECT fetch_id, fetched_at, symbol, financial_item_code AS code,
           financial_item_name_en AS label,
           CAST(substr(period, 2, 4) AS INTEGER) AS period_year,
           CAST(substr(period, 7, 2) AS INTEGER) AS period_month,
           CAST(trim(text) AS DOUBLE) AS value
    FROM (UNPIVOT statement_feed ON COLUMNS('^p[0-9]{4}_[0-9]{2}$') INTO NAME period VALUE text)
    WHERE regexp_full_match(trim(text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)"""

_USED_CODES_SQL = ", ".join(_sql_text(c) for c in ITEM_CODES)

_FETCH_VALUES_SQL = f"""
fetch_values AS (
    SELECT fetch_id, symbol, code, period_year, period_month,
           max(fetched_at) AS fetched_at, avg(value) AS value
    FROM cells WHERE code IN ({_USED_CODES_SQL})
    GROUP BY fetch_id, symbol, code, period_year, period_month
)"""

_PIVOT_BY_CODE_SQL = ",\n".join(
    f"           max(value) FILTER (WHERE code = {_sql_text(code)}) AS {col}"
    for code, col in ITEM_CODES.items())


def _pivot_by_label_sql() -> str:
    lines, seen = [], {}
    for code, col in ITEM_CODES.items():
        label = ITEM_LABELS[code]
        if label in seen:
            lines.append(f"           {seen[label]} AS {col}")
            continue
        seen[label] = col
        lines.append(f"           avg(value) FILTER (WHERE label = {_sql_text(label)}) AS {col}")
    return ",\n".join(lines)


def _measures_sql(source: str, partition: str, legacy: bool) -> str:
    other = "i_other_st_fin_liab" if legacy else "(i_other_st_fin_liab + i_other_st_fin_liab_2)"
    if legacy:
        prev = {m: f"CASE WHEN period_month = 3 THEN {m}_c WHEN lag(period_year) OVER w = period_year "
                   f"THEN {m}_c - lag({m}_c) OVER w END AS {m}_q" for m in YTD_FLOWS}
        window = f"w AS (PARTITION BY {partition} ORDER BY period_year, period_month)"
        w4 = f"w4 AS (PARTITION BY {partition} ORDER BY period_year, period_month " \
             f"ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"
        ttm = {m: f"CASE WHEN count(*) OVER w4 = 4 AND count({m}_q) OVER w4 = 4 "
                  f"THEN sum({m}_q) OVER w4 END AS {m}_ttm" for m in YTD_FLOWS}
        tax = "tax_ttm + pretax_ttm"
        dividend = "-dividend_ttm"
    else:
        prev = {m: f"CASE WHEN period_month = 3 THEN {m}_c ELSE {m}_c - max({m}_c) OVER w END AS {m}_q"
                for m in YTD_FLOWS}
        window = f"w AS (PARTITION BY {partition} ORDER BY qi RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
        w4 = f"w4 AS (PARTITION BY {partition} ORDER BY qi RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)"
        ttm = {m: f"CASE WHEN count({m}_q) OVER w4 = 4 THEN sum({m}_q) OVER w4 END AS {m}_ttm"
               for m in YTD_FLOWS}
        tax = "-tax_ttm / NULLIF(pretax_ttm, 0)"
        dividend = "0.0 - dividend_ttm"
    outputs = ", ".join(c for c in FINANCIAL_OUTPUT if c not in (
        "date_of_publish", "effective_tax_rate_ttm", "dividend_ttm", "net_debt"))
    return f"""
ytd AS (
    SELECT *, period_year * 4 + (period_month - 1) // 3 AS qi,
           i_revenue AS revenue_c, i_gross_profit AS gross_profit_c,
           i_operating_profit AS operating_profit_c, i_net_income AS net_income_c, i_eps AS eps_c,
           i_gross_profit - abs(i_marketing) - abs(i_admin) - abs(i_rnd) + i_depreciation AS ebitda_c,
           i_tax AS tax_c, i_pretax AS pretax_c, i_dividends_paid AS dividend_c,
           i_cash AS cash_and_cash_equivalents, i_current_assets AS current_assets,
           i_total_assets - i_current_assets AS fixed_assets,
           i_st_liabilities AS short_term_debt, i_lt_liabilities AS long_term_debt,
           i_equity AS equity,
           i_st_loans + {other} + i_st_fin_ops_loans + i_lt_loans + i_lt_fin_ops_loans AS gross_debt
    FROM {source}
), quarterly AS (
    SELECT *, {", ".join(prev.values())}
    FROM ytd WINDOW {window}
), ttm_rows AS (
    SELECT *, {", ".join(ttm.values())}
    FROM quarterly WINDOW {w4}
), measures AS (
    SELECT {partition.replace("company_id", "").strip(", ") + ", " if partition != "company_id" else ""}
           fetched_at_or_null AS fetched_at, {outputs.replace("date_of_publish, ", "")},
           CAST(NULL AS DATE) AS date_of_publish,
           {tax} AS effective_tax_rate_ttm, {dividend} AS dividend_ttm,
           gross_debt - i_cash - i_st_investments AS net_debt
    FROM ttm_rows
)"""


def _final_select() -> str:
    return "SELECT " + ", ".join(FINANCIAL_OUTPUT) + " FROM "


def _per_fetch_sql(legacy: bool) -> str:
    if legacy:
        items = f"""
items AS (
    SELECT fetch_id, symbol, period_year, period_month, max(fetched_at) AS fetched_at_or_null,
{_pivot_by_label_sql()}
    FROM cells GROUP BY fetch_id, symbol, period_year, period_month
)"""
    else:
        items = f"""
items AS (
    SELECT fetch_id, symbol, period_year, period_month, max(fetched_at) AS fetched_at_or_null,
{_PIVOT_BY_CODE_SQL}
    FROM fetch_values GROUP BY fetch_id, symbol, period_year, period_month
)"""
    return f"""WITH {_CELLS_SQL}, {_FETCH_VALUES_SQL}, {items},
mapped AS (
    SELECT c.company_id, i.* FROM items i JOIN listed_companies c ON c.ticker = i.symbol || '.IS'
), {_measures_sql("mapped", "fetch_id, company_id", legacy)}
{_final_select()} measures
QUALIFY row_number() OVER (PARTITION BY company_id, period_year, period_month
                           ORDER BY fetched_at, fetch_id) = 1
"""


FIRST_LOADED_FINANCIALS_SQL = _per_fetch_sql(legacy=False)
LEGACY_FINANCIALS_SQL = _per_fetch_sql(legacy=True)

RESTATED_FINANCIALS_SQL = f"""WITH {_CELLS_SQL}, {_FETCH_VALUES_SQL},
latest AS (
    SELECT * FROM fetch_values
    QUALIFY row_number() OVER (PARTITION BY symbol, code, period_year, period_month
                               ORDER BY fetched_at DESC, fetch_id DESC) = 1
), items AS (
    SELECT symbol, period_year, period_month, CAST(NULL AS TIMESTAMP) AS fetched_at_or_null,
{_PIVOT_BY_CODE_SQL}
    FROM latest GROUP BY symbol, period_year, period_month
), mapped AS (
    SELECT c.company_id, i.* FROM items i JOIN listed_companies c ON c.ticker = i.symbol || '.IS'
), {_measures_sql("mapped", "company_id", legacy=False)}
{_final_select()} measures
"""
