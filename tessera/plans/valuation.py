"""Accounting ratios per company quarter and daily valuation multiples.

Ratios are row-wise arithmetic on the financial table plus growth against the
same company's quarter one or four calendar quarters earlier (range windows on
a quarter index, partitioned by company: at most 44 rows per partition).

Multiples put each daily price row beside one quarterly report.  Three
alignments are offered:

- ``lagged``: the last quarter end strictly before ``date - 45 days``; an equi
  join on (company, quarter end).  No fallback when that quarter is missing.
- ``asof``: the latest report already available on the day, where a report is
  available on its publish date or 46 days after its period end.  The
  availability step function is computed on the small quarterly table (one
  row per change point and company), then matched to the prices with a
  bucketed as-of join -- each price row meets only its quarter's steps, and no
  window ever runs over the daily table.
- ``clamped``: the price day's own calendar quarter, or the company's latest
  quarter once the day is past it (looks ahead; kept for comparison).

The daily side is never windowed or shuffled by company alone inside these
plans, so the benchmark company's large share of price rows does not end up in
one task; growth for PEG is computed on the quarterly table before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.dates import (
    REPORTING_LAG_DAYS, effective_quarter_end, period_end, quarter_end, quarter_index,
)
from tessera.operators.joins import asof_join
from tessera.plans import financials as fin
from tessera.plans import prices as px
from tessera.session import checkpoint_root

div = F.try_divide

# Days after its period end at which a report without a publish date counts as available.
AVAILABILITY_DAYS = REPORTING_LAG_DAYS + 1

RATIO_OUTPUT = ("company_id", "period_year", "period_month", "date_of_publish",
                *schemas.RATIO_COLUMNS)
MULTIPLE_OUTPUT = ("company_id", "date_of_price", "period_year", "period_month",
                   *schemas.MULTIPLE_COLUMNS)


def _growth(col: str, frame) -> Column:
    return div(F.col(col), F.max(col).over(frame)) - 1


def ratios(financial: DataFrame) -> DataFrame:
    """The 28 ratios of every company quarter (one output row per input row)."""
    c = F.col
    assets = c("current_assets") + c("fixed_assets")
    w = Window.partitionBy("company_id").orderBy("_qi")
    year_ago, quarter_ago = w.rangeBetween(-4, -4), w.rangeBetween(-1, -1)
    cols = {
        "current_ratio": div(c("current_assets"), c("short_term_debt")),
        "debt_to_equity": div(c("gross_debt"), c("equity")),
        "debt_to_assets": div(c("gross_debt"), assets),
        "debt_to_ebitda": div(c("gross_debt"), c("ebitda_ttm")),
    }
    for b in ("ttm", "q", "c"):
        cols[f"net_income_margin_{b}"] = div(c(f"net_income_{b}"), c(f"revenue_{b}"))
        cols[f"gross_profit_margin_{b}"] = div(c(f"gross_profit_{b}"), c(f"revenue_{b}"))
        cols[f"operating_margin_{b}"] = div(c(f"operating_profit_{b}"), c(f"revenue_{b}"))
    cols.update({
        "roe_ttm": div(c("net_income_ttm"), c("equity")),
        "roe_q": div(c("net_income_q"), c("equity")),
        "roa_ttm": div(c("net_income_ttm"), assets),
        "roa_q": div(c("net_income_q"), assets),
        "roic_ttm": div(c("operating_profit_ttm") * (1 - c("effective_tax_rate_ttm")),
                        c("gross_debt") + c("equity")),
        "asset_turnover": div(c("revenue_ttm"), assets),
    })
    for m in ("revenue", "net_income", "eps"):
        cols[f"{m}_growth_ttm_yoy"] = _growth(f"{m}_ttm", year_ago)
        cols[f"{m}_growth_q_yoy"] = _growth(f"{m}_q", year_ago)
        cols[f"{m}_growth_q_qoq"] = _growth(f"{m}_q", quarter_ago)
    return (financial.withColumn("_qi", quarter_index("period_year", "period_month"))
            .withColumns(cols).select(*RATIO_OUTPUT))


# ------------------------------------------------------------------ multiples
def report_inputs(financial: DataFrame) -> DataFrame:
    """Per company quarter: the values multiples need, its period end and TTM growth."""
    w = Window.partitionBy("company_id").orderBy("_qi")
    growth = div(F.col("net_income_ttm"), F.max("net_income_ttm").over(w.rangeBetween(-4, -4))) - 1
    return (financial
            .withColumn("_qi", quarter_index("period_year", "period_month"))
            .select("company_id", "period_year", "period_month", "date_of_publish",
                    period_end("period_year", "period_month").alias("period_end"),
                    "net_income_ttm", "equity", "revenue_ttm", "gross_debt",
                    "cash_and_cash_equivalents", "ebitda_ttm", "dividend_ttm",
                    growth.alias("net_income_growth_ttm_yoy")))


def multiple_columns() -> dict[str, Column]:
    c = F.col
    pe = div(c("market_cap"), c("net_income_ttm"))
    return {
        "pe": pe,
        "pb": div(c("market_cap"), c("equity")),
        "ps": div(c("market_cap"), c("revenue_ttm")),
        "ev_ebitda": div(c("market_cap") + c("gross_debt") - c("cash_and_cash_equivalents"),
                         c("ebitda_ttm")),
        "dividend_yield": div(c("dividend_ttm"), c("market_cap")),
        "peg": div(div(pe, c("net_income_growth_ttm_yoy")), F.lit(100)),
    }


def _finish(joined: DataFrame) -> DataFrame:
    return (joined.withColumns(multiple_columns())
            .select("company_id", F.col("date").alias("date_of_price"),
                    "period_year", "period_month", *schemas.MULTIPLE_COLUMNS))


def _price_side(prices: DataFrame) -> DataFrame:
    return prices.select("company_id", "date", "market_cap")


def align_lagged(prices: DataFrame, financial: DataFrame,
                     lag_days: int = REPORTING_LAG_DAYS) -> DataFrame:
    """Multiples from the quarter assumed published under a fixed reporting lag."""
    reports = report_inputs(financial).drop("date_of_publish")
    day = _price_side(prices).withColumn("period_end", effective_quarter_end("date", lag_days))
    return _finish(day.join(reports, ["company_id", "period_end"], "left"))


def availability_steps(financial: DataFrame) -> DataFrame:
    """Per company, the report in force from each availability date until the next.

    Columns: company_id, valid_from, valid_to (exclusive, NULL for the last),
    period_end.  The report in force is the latest period end among reports
    available by then, so a late restatement of an old quarter never replaces
    a newer quarter.
    """
    avail = report_inputs(financial).select(
        "company_id", "period_end",
        F.coalesce("date_of_publish", F.date_add("period_end", AVAILABILITY_DAYS)).alias("avail"))
    by_day = avail.groupBy("company_id", "avail").agg(F.max("period_end").alias("latest_end"))
    w = Window.partitionBy("company_id").orderBy("avail")
    steps = by_day.select(
        "company_id", F.col("avail").alias("valid_from"),
        F.max("latest_end").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("period_end"),
        F.lead("avail").over(w).alias("valid_to"))
    return steps


def align_asof(prices: DataFrame, financial: DataFrame) -> DataFrame:
    """Multiples from the latest report available on each price day.

    The step in force on a day is found with a bucketed as-of join (by
    company, calendar-quarter buckets), so each price row meets only its own
    quarter's availability steps plus one carried row.
    """
    steps = availability_steps(financial).select("company_id", "valid_from", "period_end")
    matched = asof_join(_price_side(prices), steps, by=["company_id"], left_on="date",
                        right_on="valid_from", right_cols=["period_end"], bucket="quarter")
    reports = report_inputs(financial).drop("date_of_publish")
    return _finish(matched.join(reports, ["company_id", "period_end"], "left"))


def align_clamped(prices: DataFrame, financial: DataFrame) -> DataFrame:
    """Multiples from the day's own quarter, or the company's latest once past it."""
    reports = report_inputs(financial).drop("date_of_publish")
    latest = reports.groupBy("company_id").agg(F.max("period_end").alias("latest_end"))
    day = _price_side(prices).join(latest, "company_id", "left")
    target = F.when(F.col("date") > F.col("latest_end"), F.col("latest_end")) \
        .otherwise(quarter_end("date"))
    day = day.withColumn("period_end", target).drop("latest_end")
    return _finish(day.join(reports, ["company_id", "period_end"], "left"))


# ------------------------------------------------------------------ over feeds
def ratios_from_feeds(spark: SparkSession, landing: str) -> DataFrame:
    return ratios(fin.financials_from_feeds(spark, landing))


def multiples_from_feeds(spark: SparkSession, landing: str, alignment: str = "lagged") -> DataFrame:
    """Multiples over one landing folder.  The quarterly table feeds several
    branches of the plan, so it is checkpointed once (to the shared checkpoint
    folder) instead of being recomputed from the statement feed per branch."""
    prices = px.prices_from_feeds(spark, landing)
    checkpoint_root(spark)
    financial = fin.financials_from_feeds(spark, landing).checkpoint(eager=True)
    return {"lagged": align_lagged, "asof": align_asof,
            "clamped": align_clamped}[alignment](prices, financial)


def asof_multiples(spark: SparkSession, landing: str) -> DataFrame:
    """Daily multiples from the latest report available on each day."""
    return multiples_from_feeds(spark, landing, "asof")


def clamped_quarter_multiples(spark: SparkSession, landing: str) -> DataFrame:
    """Daily multiples from the day's own quarter, clamped to the latest (looks ahead)."""
    return multiples_from_feeds(spark, landing, "clamped")


# ------------------------------------------------------------------ reference SQL
_RATIO_SQL_BODY = """
SELECT company_id, period_year, period_month, date_of_publish,
       current_assets / NULLIF(short_term_debt, 0) AS current_ratio,
       gross_debt / NULLIF(equity, 0) AS debt_to_equity,
       gross_debt / NULLIF(current_assets + fixed_assets, 0) AS debt_to_assets,
       gross_debt / NULLIF(ebitda_ttm, 0) AS debt_to_ebitda,
       net_income_ttm / NULLIF(revenue_ttm, 0) AS net_income_margin_ttm,
       gross_profit_ttm / NULLIF(revenue_ttm, 0) AS gross_profit_margin_ttm,
       operating_profit_ttm / NULLIF(revenue_ttm, 0) AS operating_margin_ttm,
       net_income_q / NULLIF(revenue_q, 0) AS net_income_margin_q,
       gross_profit_q / NULLIF(revenue_q, 0) AS gross_profit_margin_q,
       operating_profit_q / NULLIF(revenue_q, 0) AS operating_margin_q,
       net_income_c / NULLIF(revenue_c, 0) AS net_income_margin_c,
       gross_profit_c / NULLIF(revenue_c, 0) AS gross_profit_margin_c,
       operating_profit_c / NULLIF(revenue_c, 0) AS operating_margin_c,
       net_income_ttm / NULLIF(equity, 0) AS roe_ttm,
       net_income_q / NULLIF(equity, 0) AS roe_q,
       net_income_ttm / NULLIF(current_assets + fixed_assets, 0) AS roa_ttm,
       net_income_q / NULLIF(current_assets + fixed_assets, 0) AS roa_q,
       operating_profit_ttm * (1 - effective_tax_rate_ttm) / NULLIF(gross_debt + equity, 0) AS roic_ttm,
       revenue_ttm / NULLIF(current_assets + fixed_assets, 0) AS asset_turnover,
       revenue_ttm / NULLIF(max(revenue_ttm) OVER y, 0) - 1 AS revenue_growth_ttm_yoy,
       revenue_q / NULLIF(max(revenue_q) OVER y, 0) - 1 AS revenue_growth_q_yoy,
       revenue_q / NULLIF(max(revenue_q) OVER q, 0) - 1 AS revenue_growth_q_qoq,
       net_income_ttm / NULLIF(max(net_income_ttm) OVER y, 0) - 1 AS net_income_growth_ttm_yoy,
       net_income_q / NULLIF(max(net_income_q) OVER y, 0) - 1 AS net_income_growth_q_yoy,
       net_income_q / NULLIF(max(net_income_q) OVER q, 0) - 1 AS net_income_growth_q_qoq,
       eps_ttm / NULLIF(max(eps_ttm) OVER y, 0) - 1 AS eps_growth_ttm_yoy,
       eps_q / NULLIF(max(eps_q) OVER y, 0) - 1 AS eps_growth_q_yoy,
       eps_q / NULLIF(max(eps_q) OVER q, 0) - 1 AS eps_growth_q_qoq
FROM fin
WINDOW y AS (PARTITION BY company_id ORDER BY period_year * 4 + (period_month - 1) // 3
             RANGE BETWEEN 4 PRECEDING AND 4 PRECEDING),
       q AS (PARTITION BY company_id ORDER BY period_year * 4 + (period_month - 1) // 3
             RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
"""

RATIOS_SQL = f"WITH fin AS ({fin.FIRST_LOADED_FINANCIALS_SQL})\n{_RATIO_SQL_BODY}"

_REPORTS_SQL = """
reports AS (
    SELECT company_id, period_year, period_month, date_of_publish,
           last_day(make_date(period_year, period_month, 1)) AS period_end,
           net_income_ttm, equity, revenue_ttm, gross_debt, cash_and_cash_equivalents,
           ebitda_ttm, dividend_ttm,
           net_income_ttm / NULLIF(max(net_income_ttm) OVER (
               PARTITION BY company_id ORDER BY period_year * 4 + (period_month - 1) // 3
               RANGE BETWEEN 4 PRECEDING AND 4 PRECEDING), 0) - 1 AS g
    FROM fin
)"""

_MULTIPLES_SELECT = """
SELECT m.company_id, m.date AS date_of_price, r.period_year, r.period_month,
       m.market_cap / NULLIF(r.net_income_ttm, 0) AS pe,
       m.market_cap / NULLIF(r.equity, 0) AS pb,
       m.market_cap / NULLIF(r.revenue_ttm, 0) AS ps,
       (m.market_cap + r.gross_debt - r.cash_and_cash_equivalents) / NULLIF(r.ebitda_ttm, 0) AS ev_ebitda,
       r.dividend_ttm / NULLIF(m.market_cap, 0) AS dividend_yield,
       m.market_cap / NULLIF(r.net_income_ttm, 0) / NULLIF(r.g, 0) / 100 AS peg
FROM matched m LEFT JOIN reports r ON r.company_id = m.company_id AND r.period_end = m.period_end
"""


def _multiples_sql(matched: str) -> str:
    return (f"WITH fin AS ({fin.FIRST_LOADED_FINANCIALS_SQL}),\n"
            f"prices AS ({px.DAILY_PRICES_SQL}),\n{_REPORTS_SQL},\nmatched AS ({matched})"
            f"{_MULTIPLES_SELECT}")


LAGGED_MULTIPLES_SQL = _multiples_sql(f"""
    SELECT company_id, date, market_cap,
           CAST(date_trunc('quarter', date - INTERVAL {REPORTING_LAG_DAYS} DAY) - INTERVAL 1 DAY AS DATE)
               AS period_end
    FROM prices""")

ASOF_MULTIPLES_SQL = _multiples_sql(f"""
    SELECT p.company_id, p.date, p.market_cap,
           (SELECT max(r.period_end) FROM reports r
            WHERE r.company_id = p.company_id
              AND coalesce(r.date_of_publish, r.period_end + INTERVAL {AVAILABILITY_DAYS} DAY) <= p.date)
               AS period_end
    FROM prices p""")

CLAMPED_MULTIPLES_SQL = _multiples_sql("""
    SELECT p.company_id, p.date, p.market_cap,
           CASE WHEN p.date > l.latest_end THEN l.latest_end
                ELSE CAST(date_trunc('quarter', p.date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
           END AS period_end
    FROM prices p
    LEFT JOIN (SELECT company_id, max(period_end) AS latest_end FROM reports GROUP BY company_id) l
      ON l.company_id = p.company_id""")
