"""Companies against each other: ratios among sector peers, and cheap against dear shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans import financials as fin
from tessera.plans import prices as px
from tessera.plans import valuation as val
from tessera.plans.register import SECTORS_CTE, company_sectors
from tessera.session import materialized
from tessera.sources.feeds import LandedFeeds


# ------------------------------------------------------------------ sector peers
def ranks_among_peers(ratios: DataFrame, sectors: DataFrame) -> DataFrame:
    """Each ratio value with the median, number and rank among its sector's companies.

    The highest value ranks first and equal values share a rank.
    """
    values = (ratios.unpivot(list(schemas.PERIOD_KEY), list(schemas.RATIO_COLUMNS), "ratio", "value")
              .filter(F.col("value").isNotNull())
              .join(sectors.filter(F.col("sector").isNotNull()), "company_id"))
    peers = Window.partitionBy("sector", "period_year", "period_month", "ratio")
    return values.select(
        *schemas.PERIOD_KEY, "ratio", "sector", "value",
        F.count(F.lit(1)).over(peers).alias("n_peers"),
        F.percentile("value", F.lit(0.5)).over(peers).alias("sector_median"),
        F.rank().over(peers.orderBy(F.desc("value"))).cast("long").alias("value_rank"))


def sector_ratio_ranks(spark: SparkSession, landing: str) -> DataFrame:
    return ranks_among_peers(val.ratios_from_feeds(spark, landing),
                             company_sectors(LandedFeeds(spark, landing).listed_companies))


# ------------------------------------------------------------------ value backtest
def month_ends(prices: DataFrame) -> DataFrame:
    """Each company's last row with a close in each calendar month, and the next month's close."""
    last = (prices.filter(F.col("close").isNotNull())
            .groupBy("company_id", F.trunc("date", "month").alias("month"))
            .agg(F.max_by(F.struct("date", "close", "market_cap"), "date").alias("row"))
            .select("company_id", "month", "row.*"))
    w = Window.partitionBy("company_id").orderBy("month")
    follows = F.lead("month").over(w) == F.add_months("month", 1)
    return last.withColumn("next_close", F.when(follows, F.lead("close").over(w)))


def backtest(ends: DataFrame, financial: DataFrame, groups: int = 5) -> DataFrame:
    """Next month's mean return of equal groups by price-earnings multiple, cheapest first.

    ``ends`` are ``month_ends``: the daily table is reduced to one row per company and
    month before any multiple is computed.
    """
    pe = val.align_lagged(ends, financial).select("company_id", F.col("date_of_price").alias("date"), "pe")
    taking_part = (ends.join(pe, ["company_id", "date"])
                   .filter((F.col("pe") > 0) & (F.col("close") > 0) & F.col("next_close").isNotNull()))
    month = Window.partitionBy("month")
    rank = F.row_number().over(month.orderBy("pe", "company_id"))
    grouped = taking_part.select(
        "month", (F.col("next_close") / F.col("close") - 1).alias("ret"),
        (F.floor(groups * (rank - 1) / F.count(F.lit(1)).over(month)) + 1).cast("int").alias("portfolio"))
    returns = grouped.groupBy("month", "portfolio").agg(
        F.count(F.lit(1)).alias("n_companies"), F.avg("ret").alias("mean_return"))
    so_far = Window.partitionBy("portfolio").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return returns.withColumn("growth", F.product(1 + F.col("mean_return")).over(so_far))


def value_backtest(spark: SparkSession, landing: str) -> DataFrame:
    """Do companies that are cheap by price-earnings multiple return more in the next month?"""
    ends = materialized(month_ends(px.prices_from_feeds(spark, landing)))
    return backtest(ends, materialized(fin.financials_from_feeds(spark, landing)))


# ------------------------------------------------------------------ reference SQL
# The same reports as SQL over the landed feeds (DuckDB dialect), for tests.
SECTOR_RATIO_RANKS_SQL = f"""WITH ratios AS ({val.RATIOS_SQL}){SECTORS_CTE},
long AS (UNPIVOT (SELECT * EXCLUDE (date_of_publish) FROM ratios)
         ON {", ".join(schemas.RATIO_COLUMNS)} INTO NAME ratio VALUE value),
peers AS (SELECT * FROM long JOIN sectors USING (company_id) WHERE sector IS NOT NULL)
SELECT company_id, period_year, period_month, ratio, sector, value, count(*) OVER g AS n_peers,
       median(value) OVER g AS sector_median,
       rank() OVER (PARTITION BY sector, period_year, period_month, ratio ORDER BY value DESC) AS value_rank
FROM peers WINDOW g AS (PARTITION BY sector, period_year, period_month, ratio)"""

VALUE_BACKTEST_SQL = px.with_daily_prices(f"""
, multiples AS ({val.LAGGED_MULTIPLES_SQL}),
ends AS (SELECT company_id, date_trunc('month', date) AS month, max(date) AS date, arg_max(close, date) AS close
         FROM prices WHERE close IS NOT NULL GROUP BY ALL),
part AS (SELECT e.month, e.company_id, m.pe, n.close / e.close - 1 AS ret
         FROM ends e JOIN multiples m ON m.company_id = e.company_id AND m.date_of_price = e.date
         JOIN ends n ON n.company_id = e.company_id AND n.month = e.month + INTERVAL 1 MONTH
         WHERE m.pe > 0 AND e.close > 0),
grouped AS (SELECT month, ret, CAST(1 + (5 * (row_number() OVER (PARTITION BY month ORDER BY pe, company_id) - 1))
                   // count(*) OVER (PARTITION BY month) AS INTEGER) AS portfolio FROM part),
returns AS (SELECT CAST(month AS DATE) AS month, portfolio, count(*) AS n_companies, avg(ret) AS mean_return
            FROM grouped GROUP BY ALL)
SELECT *, product(1 + mean_return) OVER (PARTITION BY portfolio ORDER BY month) AS growth FROM returns""")
