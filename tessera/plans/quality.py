"""Data-quality jobs: feed rule violations, vendor reconciliation, profiles, coverage.

Each check returns the violating rows (or counts), so it can gate a write or
feed a quarantine, and each is one scan plus grouped aggregations or joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas
from tessera.functions.dates import parse_day_layouts
from tessera.plans import prices as px
from tessera.plans.prices import PRICE_FIELDS, split_series
from tessera.sources.feeds import LandedFeeds

div = F.try_divide

# Price-feed rules, in report order.
FEED_RULES = ("null_value", "negative_value", "unknown_ticker", "bad_field", "repeated")


def feed_rule_violations(ticks: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per rule and (batch, series, day) breaking it; ``n`` counts offending rows."""
    rows = split_series(ticks)
    per_key = rows.groupBy("batch_id", "series", "trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull() | F.isnan("value")).alias("n_null"),
        F.count_if(F.col("value") < 0).alias("n_negative"),
        F.first("ticker").alias("ticker"), F.first("field").alias("field"))
    known = companies.select("ticker", F.lit(True).alias("_known")).distinct()
    keyed = per_key.join(known, "ticker", "left")
    counts = {
        "null_value": F.col("n_null"),
        "negative_value": F.col("n_negative"),
        "unknown_ticker": F.when(F.col("_known").isNull(), F.col("n_rows")).otherwise(0),
        "bad_field": F.when(~F.coalesce(F.col("field").isin(*PRICE_FIELDS), F.lit(False)),
                            F.col("n_rows")).otherwise(0),
        "repeated": F.when(F.col("n_rows") > 1, F.col("n_rows")).otherwise(0),
    }
    per_rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), counts[r].cast("long").alias("n"))
                                   for r in FEED_RULES]))
    return (keyed.select("batch_id", "series", "trade_date", per_rule.alias("x"))
            .select("x.rule", "batch_id", "series", "trade_date", "x.n")
            .filter(F.col("n") > 0))


def feed_violations(spark: SparkSession, landing: str) -> DataFrame:
    feeds = LandedFeeds(spark, landing)
    return feed_rule_violations(feeds.price_ticks, feeds.listed_companies)


# Fields reconciled against the vendor and their relative tolerance.
RECONCILE_TOLERANCES = {"open": 0.01, "close": 0.01, "high": 0.01, "low": 0.01,
                        "volume": 0.05, "market_cap": 0.05}


def reconcile(actual: DataFrame, truth: DataFrame) -> DataFrame:
    """Every vendor field that is missing, NULL or outside tolerance in the loaded prices."""
    fields = list(RECONCILE_TOLERANCES)
    t = truth.select("ticker", "quote_date", *[F.col(f).cast("double").alias(f"t_{f}") for f in fields])
    a = actual.select("ticker", F.col("date").alias("quote_date"), F.lit(True).alias("_found"),
                      *[F.col(f).cast("double").alias(f"a_{f}") for f in fields])
    joined = t.join(a, ["ticker", "quote_date"], "left")
    per_field = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"a_{f}").alias("actual"),
                 F.col(f"t_{f}").alias("truth"), F.lit(tol).alias("tol")) for f, tol in
        RECONCILE_TOLERANCES.items()]))
    long = joined.select("ticker", "quote_date", "_found", per_field.alias("x")).select(
        "ticker", "quote_date", "_found", "x.*")
    rel = div(F.abs(F.col("actual") - F.col("truth")), F.abs(F.col("truth")))
    status = (F.when(F.col("_found").isNull(), "missing")
              .when(F.col("actual").isNull() | F.col("truth").isNull(), "null")
              .when((F.col("truth") != 0) & (rel < F.col("tol")), "ok")
              .otherwise("mismatch"))
    return (long.select("ticker", "quote_date", "field", "actual", "truth",
                        rel.alias("rel_error"), status.alias("status"))
            .filter(F.col("status") != "ok"))


def prices_with_ticker(spark: SparkSession, landing: str) -> DataFrame:
    tickers = LandedFeeds(spark, landing).listed_companies.select("company_id", "ticker")
    return px.prices_from_feeds(spark, landing).join(tickers, "company_id")


def reconcile_prices(spark: SparkSession, landing: str) -> DataFrame:
    truth = LandedFeeds(spark, landing).reference_quotes_clean()
    return reconcile(prices_with_ticker(spark, landing), truth)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """NULL and NaN counts of every column of one table, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"{f.name}__null"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(f.name)).alias(f"{f.name}__nan"))
    wide = df.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"{f.name}__null").alias("n_null"),
                 (F.col(f"{f.name}__nan") if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                  else F.lit(0).cast("long")).alias("n_nan"))
        for f in df.schema.fields]))
    return wide.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("n_rows"),
                       per_col.alias("x")).select("table_name", "x.column_name", "n_rows",
                                                  "x.n_null", "x.n_nan")


def profile_nulls(spark: SparkSession, landing: str) -> DataFrame:
    feeds = LandedFeeds(spark, landing)
    out = None
    for name in schemas.FEEDS:
        p = profile_table(getattr(feeds, name), name)
        out = p if out is None else out.unionByName(p)
    return out


def parse_cap_dates(spark: SparkSession, landing: str) -> DataFrame:
    caps = LandedFeeds(spark, landing).cap_feed
    date, layout = parse_day_layouts(F.regexp_replace("hgdg_tarih", r"(?U)^\s+|\s+$", ""))
    return caps.select("batch_id", "line_no", date.alias("cap_date"), layout.alias("layout"))


def price_reference_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Days held by the loaded prices, the vendor or both, for each ticker the vendor covers."""
    vendor = LandedFeeds(spark, landing).reference_quotes.select(
        "ticker", F.col("quote_date").alias("date"), F.lit(True).alias("_v")).distinct()
    # Only prices of the vendor's tickers take part in the full join.
    loaded = prices_with_ticker(spark, landing).select("ticker", "date", F.lit(True).alias("_l")).join(
        vendor.select("ticker").distinct(), "ticker", "left_semi")
    both = loaded.join(vendor, ["ticker", "date"], "full")
    return both.groupBy("ticker").agg(
        F.count_if(F.col("_l").isNotNull() & F.col("_v").isNotNull()).alias("n_both"),
        F.count_if(F.col("_l").isNotNull() & F.col("_v").isNull()).alias("n_loaded_only"),
        F.count_if(F.col("_l").isNull() & F.col("_v").isNotNull()).alias("n_vendor_only"))


def tagged_quotes_union(spark: SparkSession, landing: str) -> DataFrame:
    feed = prices_with_ticker(spark, landing).select(
        F.lit("feed").alias("source"), "ticker", F.lit(None).cast("string").alias("vendor_name"),
        "date", "open", "close", "high", "low", "volume", "market_cap")
    vendor = LandedFeeds(spark, landing).reference_quotes.select(
        F.lit("vendor").alias("source"), "ticker", "vendor_name",
        F.col("quote_date").alias("date"), "open", "close", "high", "low", "volume", "market_cap")
    return feed.unionByName(vendor)



# ------------------------------------------------------------------ reference SQL
# Quality jobs as SQL over the landed tables (DuckDB dialect), for tests.
FEED_VIOLATIONS_SQL = """
WITH t AS (
    SELECT batch_id, series, trade_date, value,
           CASE WHEN strpos(series, '_') > 0 THEN substr(series, 1, strpos(series, '_') - 1)
                ELSE series END AS field,
           CASE WHEN strpos(series, '_') > 0 THEN substr(series, strpos(series, '_') + 1) END AS ticker
    FROM price_ticks
), k AS (
    SELECT batch_id, series, trade_date, count(*) AS n_rows,
           count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_null,
           count(*) FILTER (WHERE value < 0) AS n_negative,
           any_value(field) AS field, any_value(ticker) AS ticker
    FROM t GROUP BY batch_id, series, trade_date
)
SELECT 'null_value' AS rule, batch_id, series, trade_date, n_null AS n FROM k WHERE n_null > 0
UNION ALL SELECT 'negative_value', batch_id, series, trade_date, n_negative FROM k WHERE n_negative > 0
UNION ALL SELECT 'unknown_ticker', batch_id, series, trade_date, n_rows FROM k
          WHERE ticker IS NULL OR ticker NOT IN (SELECT ticker FROM listed_companies)
UNION ALL SELECT 'bad_field', batch_id, series, trade_date, n_rows FROM k
          WHERE field NOT IN ('Open', 'High', 'Low', 'Close', 'Volume')
UNION ALL SELECT 'repeated', batch_id, series, trade_date, n_rows FROM k WHERE n_rows > 1"""

_PRICES_WITH_TICKER = """, loaded AS (
    SELECT c.ticker, p.* FROM prices p JOIN listed_companies c USING (company_id)
)"""


def _reconcile_sql() -> str:
    parts = []
    for f, tol in RECONCILE_TOLERANCES.items():
        a, t = f"CAST(a.{f} AS DOUBLE)", f"CAST(CASE WHEN isnan(q.{f}) THEN NULL ELSE q.{f} END AS DOUBLE)"
        parts.append(f"""
    SELECT q.ticker, q.quote_date, '{f}' AS field, {a} AS actual, {t} AS truth,
           abs({a} - {t}) / NULLIF(abs({t}), 0) AS rel_error,
           CASE WHEN a.ticker IS NULL THEN 'missing'
                WHEN {a} IS NULL OR {t} IS NULL THEN 'null'
                WHEN {t} <> 0 AND abs({a} - {t}) / abs({t}) < {tol} THEN 'ok'
                ELSE 'mismatch' END AS status
    FROM reference_quotes q LEFT JOIN loaded a ON a.ticker = q.ticker AND a.date = q.quote_date""")
    return px.with_daily_prices(_PRICES_WITH_TICKER + "\nSELECT * FROM (" + "\n    UNION ALL".join(parts)
                                + "\n) WHERE status <> 'ok'")


RECONCILE_PRICES_SQL = _reconcile_sql()


def _profile_sql() -> str:
    parts = []
    for table, schema in schemas.FEEDS.items():
        for f in schema.fields:
            nan = (f"count(*) FILTER (WHERE isnan({f.name}))"
                   if isinstance(f.dataType, T.DoubleType) else "0")
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
                         f"count(*) FILTER (WHERE {f.name} IS NULL) AS n_null, "
                         f"CAST({nan} AS BIGINT) AS n_nan FROM {table}")
    parts.append(r"""SELECT 'statement_feed', period, count(*), count(*) FILTER (WHERE value IS NULL), 0
FROM (FROM statement_feed UNPIVOT INCLUDE NULLS (value FOR period IN (COLUMNS('^p[0-9]{4}_[0-9]{2}$'))))
GROUP BY period""")
    return "\nUNION ALL\n".join(parts)


PROFILE_NULLS_SQL = _profile_sql()

PARSE_CAP_DATES_SQL = r"""
WITH t AS (SELECT batch_id, line_no, regexp_replace(hgdg_tarih, '^\s+|\s+$', '', 'g') AS s FROM cap_feed),
p AS (
    SELECT batch_id, line_no,
           CASE WHEN regexp_full_match(s, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN CAST(try_strptime(s, '%d-%m-%Y') AS DATE) END AS d1,
           CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END AS d2,
           CASE WHEN regexp_full_match(s, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN CAST(try_strptime(s, '%Y/%m/%d') AS DATE) END AS d3
    FROM t
)
SELECT batch_id, line_no, coalesce(d1, d2, d3) AS cap_date,
       CASE WHEN d1 IS NOT NULL THEN 'dd-MM-yyyy' WHEN d2 IS NOT NULL THEN 'yyyy-MM-dd'
            WHEN d3 IS NOT NULL THEN 'yyyy/MM/dd' ELSE 'none' END AS layout
FROM p"""

PRICE_REFERENCE_COVERAGE_SQL = px.with_daily_prices(_PRICES_WITH_TICKER + """
, v AS (SELECT DISTINCT ticker, quote_date AS date FROM reference_quotes),
j AS (SELECT coalesce(l.ticker, v.ticker) AS ticker, l.ticker IS NOT NULL AS in_l, v.ticker IS NOT NULL AS in_v
      FROM (SELECT ticker, date FROM loaded) l FULL OUTER JOIN v ON l.ticker = v.ticker AND l.date = v.date)
SELECT ticker, count(*) FILTER (WHERE in_l AND in_v) AS n_both,
       count(*) FILTER (WHERE in_l AND NOT in_v) AS n_loaded_only,
       count(*) FILTER (WHERE in_v AND NOT in_l) AS n_vendor_only
FROM j WHERE ticker IN (SELECT ticker FROM reference_quotes) GROUP BY ticker""")

TAGGED_QUOTES_UNION_SQL = px.with_daily_prices(_PRICES_WITH_TICKER + """
SELECT 'feed' AS source, ticker, CAST(NULL AS VARCHAR) AS vendor_name, date, open, close, high, low,
       volume, market_cap FROM loaded
UNION ALL
SELECT 'vendor', ticker, vendor_name, quote_date, open, close, high, low, volume, market_cap
FROM reference_quotes""")
