"""How sectors and companies have done: a weighted index, volatility and falls from a peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.timeseries import running_max
from tessera.plans import market
from tessera.plans import prices as px
from tessera.plans.register import company_sectors
from tessera.session import materialized
from tessera.sources.feeds import LandedFeeds


def index_of_sectors(prices: DataFrame, sectors: DataFrame) -> DataFrame:
    """Daily return and index level (100 before the first day) of every sector.

    A company's return counts with the market cap of the day before it; companies without
    either, or without a sector, are left out.
    """
    caps = prices.where("market_cap > 0").select("company_id", F.col("date").alias("prev_date"), "market_cap")
    returns = market.returns_of(prices).where("ret IS NOT NULL").select("company_id", "date", "prev_date", "ret")
    days = (returns.join(caps, ["company_id", "prev_date"]).join(sectors.where("sector IS NOT NULL"), "company_id")
            .groupBy("sector", "date").agg(
                F.count("*").alias("n_companies"),
                (F.sum(F.col("ret") * F.col("market_cap")) / F.sum("market_cap")).alias("day_return")))
    # One row for a sector and day: the window is as long as the calendar, whatever the number of companies.
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("index_level", 100 * F.product(1 + F.col("day_return")).over(so_far))


def sector_index(spark: SparkSession, landing: str) -> DataFrame:
    prices = materialized(px.prices_from_feeds(spark, landing).select("company_id", "date", "close", "market_cap"))
    return index_of_sectors(prices, company_sectors(LandedFeeds(spark, landing).listed_companies))


def deepest_falls(closes: DataFrame) -> DataFrame:
    """Each company's deepest fall from an earlier highest close, with its dates.

    ``closes`` has one row with a close above 0 for a company and day, and is read twice.
    A company that never closed below an earlier day has a fall of 0 and no dates.
    """
    falls = running_max(closes, ["company_id"], "date", "close", "peak").groupBy("company_id").agg(
        F.min(F.struct((F.col("close") / F.col("peak") - 1).alias("fall"), "date", "peak")).alias("low"))
    at_peak = (F.col("date") < F.col("low.date")) & (F.col("close") == F.col("low.peak"))
    recovered = (F.col("date") > F.col("low.date")) & (F.col("close") >= F.col("low.peak"))
    dated = closes.join(falls, "company_id").groupBy("company_id", "low").agg(
        F.max(F.when(at_peak, F.col("date"))).alias("peak_date"),
        F.min(F.when(recovered, F.col("date"))).alias("recovery_date"))
    fell = F.col("low.fall") < 0
    return dated.select("company_id", F.col("low.fall").alias("max_drawdown"),
                        F.when(fell, F.col("peak_date")).alias("peak_date"),
                        F.when(fell, F.col("low.date")).alias("trough_date"),
                        F.when(fell, F.col("recovery_date")).alias("recovery_date"))


def company_risk(spark: SparkSession, landing: str) -> DataFrame:
    """Volatility of each company's daily returns, and its deepest fall from a peak."""
    returns = materialized(market.daily_returns(spark, landing).select("company_id", "date", "close", "ret"))
    spread = returns.groupBy("company_id").agg(F.count("ret").alias("n_returns"), F.stddev_samp("ret").alias("volatility"))
    return spread.join(deepest_falls(returns.where("close > 0").drop("ret")), "company_id")


# ------------------------------------------------------------------ reference SQL
# The same reports as SQL over the landed feeds (DuckDB dialect), for tests.
SECTOR_INDEX_SQL = market._on_prices("""
, days AS (
    SELECT s.sector, r.date, count(*) AS n_companies, sum(r.ret * p.market_cap) / sum(p.market_cap) AS day_return
    FROM returns r JOIN prices p ON p.company_id = r.company_id AND p.date = r.prev_date
    JOIN sectors s ON s.company_id = r.company_id
    WHERE r.ret IS NOT NULL AND p.market_cap > 0 AND s.sector IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * product(1 + day_return) OVER (PARTITION BY sector ORDER BY date) AS index_level FROM days""",
                                      sectors=True, returns=True)

COMPANY_RISK_SQL = market._on_prices("""
, peaks AS (
    SELECT company_id, date, close, max(close) OVER (PARTITION BY company_id ORDER BY date) AS peak
    FROM returns WHERE close > 0
), lows AS (
    SELECT company_id, date AS low_date, peak AS high, close / peak - 1 AS fall FROM peaks
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY close / peak - 1, date) = 1
), spread AS (
    SELECT company_id, count(ret) AS n_returns, stddev_samp(ret) AS volatility FROM returns GROUP BY company_id
)
SELECT company_id, any_value(n_returns) AS n_returns, any_value(volatility) AS volatility, any_value(fall) AS max_drawdown,
       max(date) FILTER (WHERE fall < 0 AND date < low_date AND close = high) AS peak_date,
       any_value(low_date) FILTER (WHERE fall < 0) AS trough_date,
       min(date) FILTER (WHERE fall < 0 AND date > low_date AND close >= high) AS recovery_date
FROM lows JOIN peaks USING (company_id) JOIN spread USING (company_id) GROUP BY company_id""", returns=True)
