"""Statement-feed reports: the tidy long form, coverage gaps, shared labels, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import quarter_index
from tessera.plans import financials as fin
from tessera.session import materialized
from tessera.sources.feeds import LandedFeeds


def tidy_statement_items(spark: SparkSession, landing: str) -> DataFrame:
    return fin.tidy_statement_items(LandedFeeds(spark, landing).statement_feed)


def quarter_gaps(financial: DataFrame) -> DataFrame:
    """Calendar quarters strictly inside each company's first..last period that have no row."""
    qi = quarter_index("period_year", "period_month")
    have = materialized(financial.select("company_id", qi.alias("qi")))
    spans = have.groupBy("company_id").agg(F.min("qi").alias("q0"), F.max("qi").alias("q1"))
    inside = spans.filter(F.col("q1") - F.col("q0") > 1).select(
        "company_id", F.explode(F.sequence(F.col("q0") + 1, F.col("q1") - 1)).alias("qi"))
    missing = inside.join(have, ["company_id", "qi"], "left_anti")
    return missing.select("company_id", F.floor(F.col("qi") / 4).cast("int").alias("period_year"),
                          ((F.col("qi") % 4) * 3 + 3).cast("int").alias("period_month"))


def missing_statement_quarters(spark: SparkSession, landing: str) -> DataFrame:
    return quarter_gaps(fin.restated_from_feeds(spark, landing))


def shared_statement_labels(spark: SparkSession, landing: str) -> DataFrame:
    pairs = LandedFeeds(spark, landing).statement_feed.select(
        F.col("financial_item_name_en").alias("label"), F.col("financial_item_code").alias("code")
    ).distinct()
    return (pairs.groupBy("label").agg(F.count(F.lit(1)).alias("n_codes"),
                                       F.sort_array(F.collect_list("code")).alias("codes"))
            .filter(F.col("n_codes") >= 2))


def complete_reporting_years(spark: SparkSession, landing: str) -> DataFrame:
    rows = fin.financials_from_feeds(spark, landing)
    years = (rows.filter(F.col("period_month").isin(3, 6, 9, 12))
             .groupBy("company_id", "period_year")
             .agg(F.count_distinct("period_month").alias("n")))
    return years.filter(F.col("n") == 4).select("company_id", "period_year")


def nth_largest_company(spark: SparkSession, landing: str, period_year: int = 2024,
                        period_month: int = 12, n: int = 3) -> DataFrame:
    rows = fin.financials_from_feeds(spark, landing).filter(
        (F.col("period_year") == period_year) & (F.col("period_month") == period_month)
        & F.col("revenue_ttm").isNotNull())
    ranked = rows.orderBy(F.col("revenue_ttm").desc(), F.col("company_id").asc())
    return ranked.offset(n - 1).limit(1).select("company_id", "revenue_ttm")


# ------------------------------------------------------------------ reference SQL
# Statement reports as SQL over the landed feed (DuckDB dialect), for tests.
TIDY_STATEMENT_ITEMS_SQL = f"""WITH {fin._CELLS_SQL}
SELECT fetch_id, max(fetched_at) AS fetched_at, max(symbol) AS symbol, code AS financial_item_code,
       max(label) AS financial_item_name_en, period_year, period_month, avg(value) AS value
FROM cells GROUP BY fetch_id, code, period_year, period_month"""

MISSING_STATEMENT_QUARTERS_SQL = f"""WITH restated AS ({fin.RESTATED_FINANCIALS_SQL}),
q AS (SELECT company_id, period_year * 4 + (period_month - 1) // 3 AS qi FROM restated),
spans AS (SELECT company_id, min(qi) AS q0, max(qi) AS q1 FROM q GROUP BY company_id),
inside AS (SELECT company_id, unnest(generate_series(q0 + 1, q1 - 1)) AS qi FROM spans WHERE q1 - q0 > 1)
SELECT company_id, CAST(qi // 4 AS INTEGER) AS period_year, CAST((qi % 4) * 3 + 3 AS INTEGER) AS period_month
FROM inside WHERE (company_id, qi) NOT IN (SELECT company_id, qi FROM q)"""

SHARED_STATEMENT_LABELS_SQL = """
SELECT financial_item_name_en AS label, count(DISTINCT financial_item_code) AS n_codes,
       list_sort(list(DISTINCT financial_item_code)) AS codes
FROM statement_feed GROUP BY financial_item_name_en
HAVING count(DISTINCT financial_item_code) >= 2"""

COMPLETE_REPORTING_YEARS_SQL = f"""WITH fin AS ({fin.FIRST_LOADED_FINANCIALS_SQL})
SELECT company_id, period_year FROM fin WHERE period_month IN (3, 6, 9, 12)
GROUP BY company_id, period_year HAVING count(DISTINCT period_month) = 4"""

NTH_LARGEST_COMPANY_SQL = f"""WITH fin AS ({fin.FIRST_LOADED_FINANCIALS_SQL})
SELECT company_id, revenue_ttm FROM fin
WHERE period_year = 2024 AND period_month = 12 AND revenue_ttm IS NOT NULL
ORDER BY revenue_ttm DESC, company_id LIMIT 1 OFFSET 2"""
