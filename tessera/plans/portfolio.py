"""Purchase lots: valuation at the latest close, holdings, running positions and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import whole_months_between
from tessera.operators.timeseries import last_known, month_segment, running_sum
from tessera.plans import prices as px
from tessera.session import materialized
from tessera.sources.feeds import LandedFeeds


def _lots(spark: SparkSession, landing: str) -> DataFrame:
    return LandedFeeds(spark, landing).portfolio_lots_clean()


def latest_close(prices: DataFrame) -> DataFrame:
    """Per company, the latest day with a close and that close."""
    return (prices.filter(F.col("close").isNotNull()).groupBy("company_id")
            .agg(F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close")))


def portfolio_valuation(spark: SparkSession, landing: str) -> DataFrame:
    feeds = LandedFeeds(spark, landing)
    lots = _lots(spark, landing)
    valued = (lots.join(feeds.listed_companies.select("company_id", "ticker"), "company_id")
              .join(latest_close(px.prices_from_feeds(spark, landing)), "company_id"))
    return valued.select(
        "lot_id", "company_id", "ticker", "shares", "purchase_price", "last_date", "last_close",
        (F.col("shares") * F.col("last_close")).alias("market_value"),
        (F.col("shares") * (F.col("last_close") - F.col("purchase_price"))).alias("gain"))


def holdings_prices(spark: SparkSession, landing: str) -> DataFrame:
    held = _lots(spark, landing).filter(F.col("shares") > 0).select("company_id")
    return px.prices_from_feeds(spark, landing).join(held, "company_id", "left_semi")


def cumulative_position(spark: SparkSession, landing: str) -> DataFrame:
    """Running shares and cost per company over lots in purchase order (lot id breaks ties)."""
    lots = _lots(spark, landing)
    cost = F.coalesce(F.col("shares") * F.col("purchase_price"), F.lit(0.0))
    out = running_sum(lots, ["company_id"], ["date_purchased", "lot_id"],
                      {"cum_shares": F.col("shares"), "cum_cost": cost},
                      segment=F.col("date_purchased"))
    return out.select("lot_id", "company_id", "date_purchased", "shares",
                      F.col("cum_shares").cast("long").alias("cum_shares"), "cum_cost")


def holding_periods(spark: SparkSession, landing: str) -> DataFrame:
    last = px.prices_from_feeds(spark, landing).groupBy("company_id").agg(F.max("date").alias("last_date"))
    lots = _lots(spark, landing).join(last, "company_id", "left")
    days = F.datediff("last_date", "date_purchased")
    return lots.select(
        "lot_id", "date_purchased", "last_date", days.cast("int").alias("days_held"),
        F.expr("datediff(last_date, date_purchased) div 7").cast("int").alias("weeks_held"),
        whole_months_between("date_purchased", "last_date").cast("int").alias("months_held"))


# Constraint rules of the portfolio table: (rule, failing condition).
def portfolio_rules():
    return (
        ("shares_not_positive", F.col("shares") <= 0),
        ("negative_price", F.col("purchase_price") < 0),
        ("missing_price", F.col("purchase_price").isNull()),
        ("unknown_company", F.col("_known").isNull()),
    )


def checked_lots(spark: SparkSession, landing: str) -> DataFrame:
    """Lots with the names of the rules they break (``broken``)."""
    known = LandedFeeds(spark, landing).listed_companies.select(
        "company_id", F.lit(True).alias("_known")).distinct()
    lots = _lots(spark, landing).join(known, "company_id", "left")
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule))
                                       for rule, cond in portfolio_rules()]))
    return lots.withColumn("broken", broken).drop("_known")


def portfolio_violations(spark: SparkSession, landing: str) -> DataFrame:
    return checked_lots(spark, landing).select("lot_id", F.explode("broken").alias("rule"))


def value_by_day(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Number, cost and market value of the lots held on each trading day.

    A lot counts from its purchase on, once its company has a close; the latest close
    is its price.  Held companies get one row per calendar day from their first close or
    purchase, on which closes are carried forward and purchases add up, both in month
    segments; the trading days are then summed.
    """
    prices = materialized(prices.select("company_id", "date", "close"))
    bought = (lots.filter(F.col("date_purchased").isNotNull())
              .groupBy("company_id", F.col("date_purchased").alias("date"))
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("shares").alias("_shares"),
                   F.sum(F.col("shares") * F.col("purchase_price")).alias("_cost")))
    closes = (prices.filter(F.col("close").isNotNull())
              .join(bought.select("company_id"), "company_id", "left_semi"))
    last_day = prices.agg(F.max("date")).first()[0]
    span = (closes.select("company_id", "date").unionByName(bought.select("company_id", "date"))
            .groupBy("company_id").agg(F.min("date").alias("_from")).filter(F.col("_from") <= F.lit(last_day)))
    days = span.select("company_id", F.explode(F.sequence("_from", F.lit(last_day))).alias("date"))
    filled = last_known(days.join(closes, ["company_id", "date"], "left")
                        .join(bought, ["company_id", "date"], "left"),
                        ["company_id"], "date", "close", "price")
    held = running_sum(filled, ["company_id"], ["date"],
                       {"n": F.coalesce("_n", F.lit(0)), "held_shares": F.coalesce("_shares", F.lit(0)),
                        "paid": F.coalesce("_cost", F.lit(0.0))}, segment=month_segment("date"))
    return (held.filter(F.col("price").isNotNull() & (F.col("n") > 0))
            .join(prices.select("date").distinct(), "date", "left_semi")
            .groupBy("date").agg(F.sum("n").cast("long").alias("n_lots"), F.sum("paid").alias("cost"),
                                 F.sum(F.col("held_shares") * F.col("price")).alias("market_value"))
            .withColumn("gain", F.col("market_value") - F.col("cost")))


def portfolio_value_history(spark: SparkSession, landing: str) -> DataFrame:
    """Value, cost and gain of all valid lots on every trading day since the first purchase."""
    lots = checked_lots(spark, landing).filter(F.size("broken") == 0)
    return value_by_day(lots, px.prices_from_feeds(spark, landing))


# ------------------------------------------------------------------ reference SQL
# Portfolio jobs as SQL over the landed tables (DuckDB dialect), for tests.
_LOTS_CTE = """, lots AS (
    SELECT lot_id, company_id, date_purchased, shares,
           CASE WHEN isnan(purchase_price) THEN NULL ELSE purchase_price END AS purchase_price
    FROM portfolio_lots
)"""

PORTFOLIO_VALUATION_SQL = px.with_daily_prices(_LOTS_CTE + """
, latest AS (SELECT company_id, max(date) AS last_date, arg_max(close, date) AS last_close
             FROM prices WHERE close IS NOT NULL GROUP BY company_id)
SELECT l.lot_id, l.company_id, c.ticker, l.shares, l.purchase_price, t.last_date, t.last_close,
       l.shares * t.last_close AS market_value, l.shares * (t.last_close - l.purchase_price) AS gain
FROM lots l JOIN listed_companies c USING (company_id) JOIN latest t USING (company_id)""")

HOLDINGS_PRICES_SQL = px.with_daily_prices("""
SELECT * FROM prices WHERE company_id IN (SELECT company_id FROM portfolio_lots WHERE shares > 0)""")

CUMULATIVE_POSITION_SQL = "WITH " + _LOTS_CTE[2:] + """
SELECT lot_id, company_id, date_purchased, shares,
       CAST(sum(shares) OVER w AS BIGINT) AS cum_shares,
       sum(coalesce(shares * purchase_price, 0.0)) OVER w AS cum_cost
FROM lots
WINDOW w AS (PARTITION BY company_id ORDER BY date_purchased, lot_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

HOLDING_PERIODS_SQL = px.with_daily_prices("""
, last AS (SELECT company_id, max(date) AS last_date FROM prices GROUP BY company_id),
j AS (SELECT l.lot_id, l.date_purchased, t.last_date FROM portfolio_lots l LEFT JOIN last t USING (company_id)),
m AS (
    SELECT *, least(date_purchased, last_date) AS s, greatest(date_purchased, last_date) AS e,
           CASE WHEN last_date >= date_purchased THEN 1 ELSE -1 END AS sign
    FROM j
)
SELECT lot_id, date_purchased, last_date,
       CAST(datediff('day', date_purchased, last_date) AS INTEGER) AS days_held,
       CAST(datediff('day', date_purchased, last_date) // 7 AS INTEGER) AS weeks_held,
       CAST(sign * ((year(e) - year(s)) * 12 + month(e) - month(s)
            - CASE WHEN day(e) >= least(day(s), day(last_day(e))) THEN 0 ELSE 1 END) AS INTEGER)
           AS months_held
FROM m""")

PORTFOLIO_VIOLATIONS_SQL = "WITH " + _LOTS_CTE[2:] + """
SELECT lot_id, 'shares_not_positive' AS rule FROM lots WHERE shares <= 0
UNION ALL SELECT lot_id, 'negative_price' FROM lots WHERE purchase_price < 0
UNION ALL SELECT lot_id, 'missing_price' FROM lots WHERE purchase_price IS NULL
UNION ALL SELECT lot_id, 'unknown_company' FROM lots
          WHERE company_id NOT IN (SELECT company_id FROM listed_companies)"""

PORTFOLIO_VALUE_HISTORY_SQL = px.with_daily_prices(_LOTS_CTE + """
, valid AS (SELECT * FROM lots WHERE coalesce(shares > 0, true) AND purchase_price >= 0
            AND company_id IN (SELECT company_id FROM listed_companies)),
days AS (SELECT DISTINCT date FROM prices),
held AS (SELECT d.date, v.* FROM days d JOIN valid v ON v.date_purchased <= d.date),
priced AS (SELECT h.*, p.close FROM held h
           ASOF JOIN (SELECT company_id, date AS day, close FROM prices WHERE close IS NOT NULL) p
           ON h.company_id = p.company_id AND h.date >= p.day)
SELECT date, count(*) AS n_lots, sum(shares * purchase_price) AS cost,
       sum(shares * close) AS market_value, sum(shares * close) - sum(shares * purchase_price) AS gain
FROM priced GROUP BY date""")
