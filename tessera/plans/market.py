"""Reports over the daily price table: summaries, bars, cleaning views and rankings.

Every job takes the price table as the load produces it (``daily_prices``) and
is expressed with grouped aggregations, joins and windows over keys that are
at least (company, day) fine, or over segmented windows
(``tessera.operators.timeseries``) where an order per company is needed.
Scalar thresholds (a benchmark mean, the observed range of returns) are scalar
subqueries, so each job stays one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import in_year, iso_weekday, weekday_name
from tessera.functions.text import format_thousands
from tessera.operators.clean import case_tiers, cut_bins, impute
from tessera.operators.quantiles import (
    exact_median, interpolated_quantile, interpolation_ranks, order_statistics,
)
from tessera.operators.timeseries import last_known, previous_row
from tessera.plans import prices as px
from tessera.plans.register import prices_with_sector
from tessera.session import materialized
from tessera.sources.feeds import LandedFeeds

div = F.try_divide

# Company that appears in every feed and serves as the market benchmark.
BENCHMARK_COMPANY = 1


def _prices(spark: SparkSession, landing: str) -> DataFrame:
    return px.prices_from_feeds(spark, landing)


def _with_sector(spark: SparkSession, landing: str) -> DataFrame:
    return prices_with_sector(_prices(spark, landing), LandedFeeds(spark, landing).listed_companies)


# ------------------------------------------------------------------ summaries
def summarize_market(prices: DataFrame) -> DataFrame:
    return prices.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("company_id").alias("n_companies"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("volume").cast("long").alias("total_volume"),
        F.avg("close").alias("mean_close"),
        F.count_if(F.col("market_cap").isNull()).alias("n_missing_cap"),
        F.avg(F.when(F.year("date") == 2025, F.col("market_cap"))).alias("mean_cap_2025"))


def market_summary(spark: SparkSession, landing: str) -> DataFrame:
    return summarize_market(_prices(spark, landing))


def sector_price_stats(spark: SparkSession, landing: str) -> DataFrame:
    rows = _with_sector(spark, landing)
    return (rows.groupBy("sector", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("company_id").alias("n_companies"),
        F.sum("volume").cast("long").alias("total_volume"), F.avg("close").alias("mean_close"),
        F.max("close").alias("max_close"), F.stddev_samp("close").alias("std_close")))


def sector_trading_days(spark: SparkSession, landing: str) -> DataFrame:
    return _with_sector(spark, landing).groupBy("sector").agg(
        F.count_distinct("date").alias("n_days"),
        F.count_distinct("company_id").alias("n_companies"))


def liquid_companies(spark: SparkSession, landing: str, min_days: int = 250,
                     min_value: float = 1_000_000.0) -> DataFrame:
    stats = _prices(spark, landing).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.col("close") * F.col("volume")).alias("mean_value"))
    return stats.filter((F.col("n_days") >= min_days) & (F.col("mean_value") >= min_value))


def volume_by_weekday(spark: SparkSession, landing: str) -> DataFrame:
    rows = _prices(spark, landing).withColumn("iso_weekday", iso_weekday("date").cast("int"))
    return (rows.groupBy("iso_weekday").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("volume").cast("long").alias("total_volume"),
        F.avg("volume").alias("mean_volume"))
        .select("iso_weekday", weekday_name("iso_weekday").alias("weekday_name"),
                "n_rows", "total_volume", "mean_volume"))


def mean_of_yearly_means(spark: SparkSession, landing: str) -> DataFrame:
    yearly = (_prices(spark, landing).filter(F.col("close").isNotNull())
              .groupBy("company_id", F.year("date").alias("year"))
              .agg(F.avg("close").alias("yearly_close")))
    return yearly.groupBy("company_id").agg(F.count(F.lit(1)).alias("n_years"),
                                            F.avg("yearly_close").alias("mean_yearly_close"))


def up_day_share(spark: SparkSession, landing: str) -> DataFrame:
    rows = _with_sector(spark, landing).filter(F.col("open").isNotNull() & F.col("close").isNotNull())
    counts = rows.groupBy("sector").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count_if(F.col("close") > F.col("open")).alias("n_up"))
    return counts.withColumn("up_share", F.col("n_up") / F.col("n_rows"))


def median_volume_flag(spark: SparkSession, landing: str) -> DataFrame:
    """1 where volume is at or above the exact median volume of all rows."""
    # Stored, as the median and the flags both read it.
    prices = materialized(_prices(spark, landing).select("company_id", "date", "volume"))
    median = exact_median(prices, "volume")
    threshold = F.lit(median).cast("double")
    flag = F.when(F.col("volume").isNotNull(),
                  F.when(F.col("volume") >= threshold, 1).otherwise(0)).cast("int")
    return prices.select("company_id", "date", "volume", flag.alias("flag"))


def largest_company(spark: SparkSession, landing: str) -> DataFrame:
    """The largest market cap on the latest day that has any cap (ties to the smaller id).

    One aggregate: the maximum of (day, cap, -company_id) over rows with a
    cap is exactly that row, so no scalar subquery re-reads the prices.
    """
    capped = _prices(spark, landing).filter(F.col("market_cap").isNotNull())
    best = capped.agg(F.max(F.struct("date", "market_cap", (-F.col("company_id")).alias("neg_id")))
                      .alias("b")).filter(F.col("b").isNotNull())
    top = best.select((-F.col("b.neg_id")).alias("company_id"), F.col("b.date").alias("date"),
                      F.col("b.market_cap").alias("market_cap"))
    tickers = LandedFeeds(spark, landing).listed_companies.select("company_id", "ticker")
    return top.join(tickers, "company_id", "left").select("company_id", "ticker", "date", "market_cap")


def month_bars(prices: DataFrame) -> DataFrame:
    """Monthly OHLCV bars per company, with empty months between first and last kept."""
    rows = prices.withColumn("month_end", F.last_day("date"))
    bars = materialized(rows.groupBy("company_id", "month_end").agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "date").alias("close"),
        F.sum("volume").cast("long").alias("volume"), F.count(F.lit(1)).alias("n_days")))
    span = bars.groupBy("company_id").agg(F.min("month_end").alias("m0"), F.max("month_end").alias("m1"))
    months = span.select("company_id", F.explode(F.sequence(
        F.trunc("m0", "month"), F.trunc("m1", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    spine = months.select("company_id", F.last_day("m").alias("month_end"))
    return (spine.join(bars, ["company_id", "month_end"], "left")
            .select("company_id", "month_end", "open", "high", "low", "close", "volume",
                    F.coalesce("n_days", F.lit(0)).alias("n_days")))


def monthly_bars(spark: SparkSession, landing: str) -> DataFrame:
    return month_bars(_prices(spark, landing))


# ------------------------------------------------------------------ cleaning views
def drop_incomplete_days(spark: SparkSession, landing: str) -> DataFrame:
    return _prices(spark, landing).na.drop(subset=["open", "close", "high", "low", "volume"])


def mask_implausible(prices: DataFrame) -> DataFrame:
    """Blank open/close outside the day's low-high range (kept when a bound is NULL)."""
    def outside(c: str) -> Column:
        bounded = F.col("high").isNotNull() & F.col("low").isNotNull()
        return bounded & F.coalesce((F.col(c) > F.col("high")) | (F.col(c) < F.col("low")),
                                    F.lit(False))
    return prices.select(
        "company_id", "date",
        F.when(~outside("open"), F.col("open")).alias("open"),
        F.when(~outside("close"), F.col("close")).alias("close"),
        "high", "low", "volume", "market_cap",
        (outside("open").cast("int") + outside("close").cast("int")).alias("n_masked"))


def mask_implausible_prices(spark: SparkSession, landing: str) -> DataFrame:
    return mask_implausible(_prices(spark, landing))


def fill_missing_volume(spark: SparkSession, landing: str) -> DataFrame:
    return _prices(spark, landing).na.fill({"volume": 0, "market_cap": -1.0})


def impute_caps(prices: DataFrame) -> DataFrame:
    """NULL caps from the company's mean cap (truncated) or else the exact overall median."""
    rows = materialized(prices.select("company_id", "date", "market_cap"))
    return impute(rows, "market_cap", ["company_id"], truncate=True, flag="imputed") \
        .select("company_id", "date", "market_cap", "imputed")


def impute_missing_caps(spark: SparkSession, landing: str) -> DataFrame:
    return impute_caps(_prices(spark, landing))


# Size tiers by mean market cap, largest first: (tier, minimum mean cap).
CAP_TIERS = [("large", 1e10), ("mid", 1e9)]
SMALLEST_TIER = "small"


def market_cap_tiers(spark: SparkSession, landing: str, year: int = 2025) -> DataFrame:
    """Tier per company by its mean cap in ``year``, with an ordinal rank (small 1 .. large 3)."""
    means = (_prices(spark, landing).filter(in_year("date", year))
             .groupBy("company_id").agg(F.avg("market_cap").alias("mean_cap"))
             .filter(F.col("mean_cap").isNotNull()))
    return case_tiers(means, "mean_cap", CAP_TIERS, SMALLEST_TIER, "tier", "tier_rank")


def return_histogram(spark: SparkSession, landing: str, n: int = 20) -> DataFrame:
    return cut_bins(returns_of(_prices(spark, landing)), "ret", n)


# Years shown as columns of the sector-by-year cross-tab.
CROSSTAB_YEARS = tuple(range(2015, 2026))


def sector_year_crosstab(spark: SparkSession, landing: str) -> DataFrame:
    """Volume by sector (rows) and year (columns) with row, column and grand totals."""
    rows = _with_sector(spark, landing).withColumn(
        "label", F.coalesce("sector", F.lit("(none)"))).withColumn("year", F.year("date"))
    cells = [F.coalesce(F.sum(F.when(F.col("year") == y, F.col("volume"))), F.lit(0))
             .cast("long").alias(f"y{y}") for y in CROSSTAB_YEARS]
    total = F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("all_years")
    table = rows.rollup("label").agg(*cells, total, F.grouping("label").alias("_g"))
    return table.select(F.when(F.col("_g") == 1, F.lit("All")).otherwise(F.col("label")).alias("sector"),
                        *[f"y{y}" for y in CROSSTAB_YEARS], "all_years")


DESCRIBED_FIELDS = ("open", "close", "high", "low", "volume", "market_cap")
DESCRIBE_STATISTICS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def describe(prices: DataFrame, fields=DESCRIBED_FIELDS) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per field."""
    spark, prices = prices.sparkSession, materialized(prices.select(*fields))
    moments = prices.agg(*[e for f in fields for e in (
        F.count(f).alias(f"{f}__count"), F.avg(f).alias(f"{f}__mean"),
        F.stddev_samp(f).alias(f"{f}__std"), F.min(f).cast("double").alias(f"{f}__min"),
        F.max(f).cast("double").alias(f"{f}__max"))]).first()
    long = prices.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("v")) for f in fields
    ])).alias("x")).select("x.field", "x.v")
    probs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

    def wanted(n: int) -> list[int]:
        return sorted({k for p in probs.values() for k in interpolation_ranks(p)(n)})
    counts, at_rank = order_statistics(long, "v", "field", wanted)
    rows = []
    for stat in DESCRIBE_STATISTICS:
        vals = []
        for f in fields:
            if stat in probs:
                n = counts.get(f, 0)
                vals.append(interpolated_quantile(n, at_rank.get(f, {}), probs[stat]) if n else None)
            else:
                v = moments[f"{f}__{stat}"]
                vals.append(None if v is None else float(v))
        rows.append((stat, *vals))
    schema = "statistic string, " + ", ".join(f"{f} double" for f in fields)
    return spark.createDataFrame(rows, schema)


def describe_prices(spark: SparkSession, landing: str) -> DataFrame:
    return describe(_prices(spark, landing))


def daily_range_stats(spark: SparkSession, landing: str) -> DataFrame:
    four = [F.col(c) for c in ("open", "high", "low", "close")]
    present = F.array_compact(F.array(*four))
    mean = F.when(F.size(present) > 0,
                  F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / F.size(present))
    return _prices(spark, landing).select(
        "company_id", "date", F.least(*four).alias("row_min"), F.greatest(*four).alias("row_max"),
        mean.alias("row_mean"), div(F.col("high") - F.col("low"), F.col("low")).alias("range_pct"))


def market_cap_display(spark: SparkSession, landing: str) -> DataFrame:
    return (_prices(spark, landing).filter(F.col("market_cap").isNotNull())
            .select("company_id", "date", format_thousands("market_cap").alias("cap_text")))


def above_average_volume_days(spark: SparkSession, landing: str) -> DataFrame:
    prices = materialized(_prices(spark, landing).select("company_id", "date", "volume"))
    threshold = prices.filter(F.col("company_id") == BENCHMARK_COMPANY).select(F.avg("volume")).scalar()
    return prices.filter(F.col("volume") > threshold).select("company_id", "date", "volume")


def companies_with_full_history(spark: SparkSession, landing: str, min_days: int = 2000) -> DataFrame:
    prices = materialized(_prices(spark, landing))
    long_enough = (prices.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
                   .filter(F.col("n") >= min_days).select("company_id"))
    return prices.join(long_enough, "company_id", "left_semi")


def top_k_market_cap(spark: SparkSession, landing: str, year: int = 2025, k: int = 10) -> DataFrame:
    means = (_prices(spark, landing).filter(in_year("date", year))
             .groupBy("company_id").agg(F.avg("market_cap").alias("mean_cap"))
             .filter(F.col("mean_cap").isNotNull()))
    top = means.orderBy(F.col("mean_cap").desc(), F.col("company_id").asc()).limit(k)
    w = Window.orderBy(F.col("mean_cap").desc(), F.col("company_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "company_id", "mean_cap")


def approx_volume_quantiles(spark: SparkSession, landing: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of volume per company (bounded-memory sketches)."""
    q = F.percentile_approx("volume", [0.5, 0.9], accuracy)
    return (_prices(spark, landing).filter(F.col("volume").isNotNull())
            .groupBy("company_id").agg(F.count("volume").alias("n_values"), q.alias("q"))
            .select("company_id", "n_values", F.col("q")[0].cast("long").alias("q50"),
                    F.col("q")[1].cast("long").alias("q90")))


def sector_deviation(spark: SparkSession, landing: str) -> DataFrame:
    """Close beside the sector's mean close that day.

    The means are a grouped aggregate (one row per sector and day, bounded by
    the calendar, not by the number of companies) joined back null-safely on
    the sector, instead of a window whose partitions would hold every company
    of a sector.
    """
    rows = materialized(_with_sector(spark, landing).select("company_id", "date", "sector", "close"))
    means = rows.groupBy("sector", "date").agg(F.avg("close").alias("sector_mean_close")).alias("m")
    r = rows.alias("r")
    joined = r.join(means, F.col("r.sector").eqNullSafe(F.col("m.sector"))
                    & (F.col("r.date") == F.col("m.date")), "left")
    return joined.select(
        "r.company_id", "r.date", "r.sector", "r.close", "m.sector_mean_close",
        F.abs(F.col("r.close") - F.col("m.sector_mean_close")).alias("abs_dev"))


def trading_day_gaps(prices: DataFrame) -> DataFrame:
    """Weekdays traded by anyone, inside a company's first..last day, on which it has no row."""
    days = (prices.select("date").distinct().filter(F.weekday("date") < 5)
            .withColumn("year", F.year("date")))
    spans = prices.groupBy("company_id").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    span_years = spans.select("company_id", "d0", "d1",
                              F.explode(F.sequence(F.year("d0"), F.year("d1"))).alias("year"))
    inside = (span_years.join(days, "year")
              .filter((F.col("date") > F.col("d0")) & (F.col("date") < F.col("d1")))
              .select("company_id", "date"))
    return inside.join(prices.select("company_id", "date"), ["company_id", "date"], "left_anti")


def business_day_gaps(spark: SparkSession, landing: str) -> DataFrame:
    return trading_day_gaps(materialized(_prices(spark, landing).select("company_id", "date")))


# ------------------------------------------------------------------ ordered per company
def returns_of(prices: DataFrame) -> DataFrame:
    """Day-over-day change and simple return against the company's previous dated row."""
    narrow = materialized(prices.select("company_id", "date", "close"))
    prev = previous_row(narrow, ["company_id"], "date", ["close"])
    return prev.select(
        "company_id", "date", "close", "prev_date", "prev_close",
        (F.col("close") - F.col("prev_close")).alias("change"),
        (div(F.col("close"), F.col("prev_close")) - 1).alias("ret"))


def daily_returns(spark: SparkSession, landing: str) -> DataFrame:
    return returns_of(_prices(spark, landing))


def forward_fill_caps(spark: SparkSession, landing: str) -> DataFrame:
    narrow = materialized(_prices(spark, landing).select("company_id", "date", "market_cap"))
    filled = last_known(narrow, ["company_id"], "date", "market_cap", "market_cap_filled")
    return filled.select("company_id", "date", "market_cap", "market_cap_filled",
                         (F.col("market_cap").isNull() & F.col("market_cap_filled").isNotNull())
                         .alias("filled"))


def implied_shares(prices: DataFrame) -> DataFrame:
    """Market cap / close of each company day that has both, stored once."""
    return materialized(
        prices.select("company_id", "date", div(F.col("market_cap"), F.col("close")).alias("implied_shares"))
        .filter(F.col("implied_shares").isNotNull()))


def share_jumps(implied: DataFrame, tol: float = 0.01) -> DataFrame:
    prev = previous_row(implied, ["company_id"], "date", ["implied_shares"])
    rel = div(F.col("implied_shares"), F.col("prev_implied_shares")) - 1
    return (prev.withColumn("rel_change", rel)
            .filter(F.abs("rel_change") > tol)
            .select("company_id", "date", "prev_date", "implied_shares", "prev_implied_shares",
                    "rel_change"))


def implied_share_jumps(spark: SparkSession, landing: str, tol: float = 0.01) -> DataFrame:
    """Days where market cap / close moves by more than ``tol`` from the previous such day."""
    return share_jumps(implied_shares(_prices(spark, landing)), tol)


def implied_share_stability(spark: SparkSession, landing: str) -> DataFrame:
    """Spread and jumps of each company's market cap / close over its whole history.

    The share count of a company rarely changes, so a wide spread or many jumps point
    to bad caps or prices.
    """
    implied = implied_shares(_prices(spark, landing))
    jumps = share_jumps(implied).groupBy("company_id").agg(F.count(F.lit(1)).alias("_jumps"))
    stats = implied.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("implied_shares").alias("min_shares"),
        F.max("implied_shares").alias("max_shares"), F.avg("implied_shares").alias("mean_shares"))
    return stats.join(jumps, "company_id", "left").select(
        *stats.columns, div(F.col("max_shares") - F.col("min_shares"), F.col("mean_shares")).alias("rel_spread"),
        F.coalesce("_jumps", F.lit(0)).cast("long").alias("n_jumps"))


# ------------------------------------------------------------------ reference SQL
# The reports as SQL over the landed feeds (DuckDB dialect), each on top of the
# daily price table; tests compare the Spark jobs with them.
def _on_prices(body: str, sectors: bool = False, returns: bool = False) -> str:
    from tessera.plans.register import SECTORS_CTE
    ctes = (SECTORS_CTE if sectors else "") + (RETURNS_CTE if returns else "")
    return px.with_daily_prices(ctes + "\n" + body)


RETURNS_CTE = """, returns AS (
    SELECT company_id, date, close, prev_date, prev_close, close - prev_close AS change,
           close / NULLIF(prev_close, 0) - 1 AS ret
    FROM (SELECT company_id, date, close,
                 lag(date) OVER (PARTITION BY company_id ORDER BY date) AS prev_date,
                 lag(close) OVER (PARTITION BY company_id ORDER BY date) AS prev_close
          FROM prices)
)"""

MARKET_SUMMARY_SQL = _on_prices("""
SELECT count(*) AS n_rows, count(DISTINCT company_id) AS n_companies, min(date) AS first_date,
       max(date) AS last_date, CAST(sum(volume) AS BIGINT) AS total_volume, avg(close) AS mean_close,
       count(*) FILTER (WHERE market_cap IS NULL) AS n_missing_cap,
       avg(market_cap) FILTER (WHERE year(date) = 2025) AS mean_cap_2025
FROM prices""")

SECTOR_PRICE_STATS_SQL = _on_prices("""
SELECT s.sector, CAST(year(p.date) AS INTEGER) AS year, count(*) AS n_rows,
       count(DISTINCT p.company_id) AS n_companies, CAST(sum(p.volume) AS BIGINT) AS total_volume,
       avg(p.close) AS mean_close, max(p.close) AS max_close, stddev_samp(p.close) AS std_close
FROM prices p LEFT JOIN sectors s USING (company_id)
GROUP BY s.sector, year(p.date)""", sectors=True)

SECTOR_TRADING_DAYS_SQL = _on_prices("""
SELECT s.sector, count(DISTINCT p.date) AS n_days, count(DISTINCT p.company_id) AS n_companies
FROM prices p LEFT JOIN sectors s USING (company_id) GROUP BY s.sector""", sectors=True)

LIQUID_COMPANIES_SQL = _on_prices("""
SELECT company_id, count(*) AS n_days, avg(close * volume) AS mean_value
FROM prices GROUP BY company_id
HAVING count(*) >= 250 AND avg(close * volume) >= 1000000""")

VOLUME_BY_WEEKDAY_SQL = _on_prices("""
SELECT CAST(isodow(date) AS INTEGER) AS iso_weekday, dayname(min(date)) AS weekday_name,
       count(*) AS n_rows, CAST(sum(volume) AS BIGINT) AS total_volume, avg(volume) AS mean_volume
FROM prices GROUP BY isodow(date)""")

MEAN_OF_YEARLY_MEANS_SQL = _on_prices("""
SELECT company_id, count(*) AS n_years, avg(m) AS mean_yearly_close
FROM (SELECT company_id, year(date) AS y, avg(close) AS m FROM prices
      WHERE close IS NOT NULL GROUP BY company_id, year(date))
GROUP BY company_id""")

UP_DAY_SHARE_SQL = _on_prices("""
SELECT s.sector, count(*) AS n_rows, count(*) FILTER (WHERE p.close > p.open) AS n_up,
       count(*) FILTER (WHERE p.close > p.open) / count(*) AS up_share
FROM prices p LEFT JOIN sectors s USING (company_id)
WHERE p.open IS NOT NULL AND p.close IS NOT NULL GROUP BY s.sector""", sectors=True)

MEDIAN_VOLUME_FLAG_SQL = _on_prices("""
SELECT company_id, date, volume,
       CAST(CASE WHEN volume IS NULL THEN NULL
                 WHEN volume >= (SELECT quantile_cont(volume, 0.5) FROM prices) THEN 1 ELSE 0 END
            AS INTEGER) AS flag
FROM prices""")

LARGEST_COMPANY_SQL = _on_prices("""
SELECT p.company_id, c.ticker, p.date, p.market_cap
FROM prices p LEFT JOIN listed_companies c USING (company_id)
WHERE p.market_cap IS NOT NULL
  AND p.date = (SELECT max(date) FROM prices WHERE market_cap IS NOT NULL)
ORDER BY p.market_cap DESC, p.company_id LIMIT 1""")

MONTHLY_BARS_SQL = _on_prices("""
, bars AS (
    SELECT company_id, last_day(date) AS month_end, arg_min_null(open, date) AS open,
           max(high) AS high, min(low) AS low, arg_max_null(close, date) AS close,
           CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_days
    FROM prices GROUP BY company_id, last_day(date)
), spine AS (
    SELECT company_id, CAST(last_day(m) AS DATE) AS month_end
    FROM (SELECT company_id, unnest(generate_series(date_trunc('month', min(date)),
                                                   date_trunc('month', max(date)),
                                                   INTERVAL 1 MONTH)) AS m
          FROM prices GROUP BY company_id)
)
SELECT s.company_id, s.month_end, b.open, b.high, b.low, b.close, b.volume,
       coalesce(b.n_days, 0) AS n_days
FROM spine s LEFT JOIN bars b USING (company_id, month_end)""")

DROP_INCOMPLETE_DAYS_SQL = _on_prices("""
SELECT * FROM prices WHERE open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL
  AND low IS NOT NULL AND volume IS NOT NULL""")

MASK_IMPLAUSIBLE_PRICES_SQL = _on_prices("""
, flags AS (
    SELECT *, coalesce(high IS NOT NULL AND low IS NOT NULL AND (open > high OR open < low), false) AS bo,
              coalesce(high IS NOT NULL AND low IS NOT NULL AND (close > high OR close < low), false) AS bc
    FROM prices
)
SELECT company_id, date, CASE WHEN bo THEN NULL ELSE open END AS open,
       CASE WHEN bc THEN NULL ELSE close END AS close, high, low, volume, market_cap,
       CAST(CAST(bo AS INTEGER) + CAST(bc AS INTEGER) AS INTEGER) AS n_masked
FROM flags""")

FILL_MISSING_VOLUME_SQL = _on_prices("""
SELECT company_id, date, open, close, high, low, coalesce(volume, 0) AS volume,
       coalesce(market_cap, -1.0) AS market_cap FROM prices""")

IMPUTE_MISSING_CAPS_SQL = _on_prices("""
, means AS (SELECT company_id, trunc(avg(market_cap)) AS m FROM prices GROUP BY company_id)
SELECT p.company_id, p.date,
       coalesce(p.market_cap, m.m, (SELECT quantile_cont(market_cap, 0.5) FROM prices)) AS market_cap,
       p.market_cap IS NULL AND coalesce(m.m, (SELECT quantile_cont(market_cap, 0.5) FROM prices))
           IS NOT NULL AS imputed
FROM prices p LEFT JOIN means m USING (company_id)""")

MARKET_CAP_TIERS_SQL = _on_prices("""
SELECT company_id, mean_cap,
       CASE WHEN mean_cap >= 1e10 THEN 'large' WHEN mean_cap >= 1e9 THEN 'mid' ELSE 'small' END AS tier,
       CAST(CASE WHEN mean_cap >= 1e10 THEN 3 WHEN mean_cap >= 1e9 THEN 2 ELSE 1 END AS INTEGER) AS tier_rank
FROM (SELECT company_id, avg(market_cap) AS mean_cap FROM prices WHERE year(date) = 2025
      GROUP BY company_id)
WHERE mean_cap IS NOT NULL""")

RETURN_HISTOGRAM_SQL = _on_prices("""
, r AS (SELECT ret AS v FROM returns WHERE ret IS NOT NULL),
st AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20 AS w FROM r),
binned AS (
    SELECT CAST(CASE WHEN st.hi = st.lo THEN 1
                     ELSE least(greatest(ceil((r.v - st.lo) / st.w), 1), 20) END AS INTEGER) AS bin
    FROM r, st
), spine AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT s.bin, st.lo + (s.bin - 1) * st.w AS lower, st.lo + s.bin * st.w AS upper,
       count(b.bin) AS n_values
FROM spine s CROSS JOIN st LEFT JOIN binned b ON b.bin = s.bin
GROUP BY s.bin, st.lo, st.w""", returns=True)

_CROSSTAB_CELLS = ",\n       ".join(
    f"CAST(coalesce(sum(volume) FILTER (WHERE year(date) = {y}), 0) AS BIGINT) AS y{y}"
    for y in CROSSTAB_YEARS)

SECTOR_YEAR_CROSSTAB_SQL = _on_prices(f"""
SELECT CASE WHEN grouping(label) = 1 THEN 'All' ELSE label END AS sector,
       {_CROSSTAB_CELLS},
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS all_years
FROM (SELECT p.*, coalesce(s.sector, '(none)') AS label
      FROM prices p LEFT JOIN sectors s USING (company_id))
GROUP BY ROLLUP (label)""", sectors=True)


def _describe_sql() -> str:
    stats = {"count": "CAST(count({f}) AS DOUBLE)", "mean": "avg({f})", "std": "stddev_samp({f})",
             "min": "CAST(min({f}) AS DOUBLE)", "p25": "quantile_cont({f}, 0.25)",
             "p50": "quantile_cont({f}, 0.5)", "p75": "quantile_cont({f}, 0.75)",
             "max": "CAST(max({f}) AS DOUBLE)"}
    selects = []
    for name, expr in stats.items():
        cols = ", ".join(f"CAST({expr.format(f=f)} AS DOUBLE) AS {f}" for f in DESCRIBED_FIELDS)
        selects.append(f"SELECT '{name}' AS statistic, {cols} FROM prices")
    return _on_prices("\n" + "\nUNION ALL\n".join(selects))


DESCRIBE_PRICES_SQL = _describe_sql()

DAILY_RANGE_STATS_SQL = _on_prices("""
SELECT company_id, date, least(open, high, low, close) AS row_min,
       greatest(open, high, low, close) AS row_max,
       (coalesce(open, 0) + coalesce(high, 0) + coalesce(low, 0) + coalesce(close, 0))
           / NULLIF(CAST(open IS NOT NULL AS INTEGER) + CAST(high IS NOT NULL AS INTEGER)
                    + CAST(low IS NOT NULL AS INTEGER) + CAST(close IS NOT NULL AS INTEGER), 0) AS row_mean,
       (high - low) / NULLIF(low, 0) AS range_pct
FROM prices""")

MARKET_CAP_DISPLAY_SQL = _on_prices("""
SELECT company_id, date, format('{:,}', CAST(round(market_cap) AS HUGEINT)) AS cap_text
FROM prices WHERE market_cap IS NOT NULL""")

ABOVE_AVERAGE_VOLUME_DAYS_SQL = _on_prices("""
SELECT company_id, date, volume FROM prices
WHERE volume > (SELECT avg(volume) FROM prices WHERE company_id = 1)""")

COMPANIES_WITH_FULL_HISTORY_SQL = _on_prices("""
SELECT * FROM prices
WHERE company_id IN (SELECT company_id FROM prices GROUP BY company_id HAVING count(*) >= 2000)""")

TOP_K_MARKET_CAP_SQL = _on_prices("""
SELECT CAST(row_number() OVER (ORDER BY mean_cap DESC, company_id) AS INTEGER) AS rank,
       company_id, mean_cap
FROM (SELECT company_id, avg(market_cap) AS mean_cap FROM prices WHERE year(date) = 2025
      GROUP BY company_id HAVING avg(market_cap) IS NOT NULL)
QUALIFY rank <= 10""")

SECTOR_DEVIATION_SQL = _on_prices("""
SELECT p.company_id, p.date, s.sector, p.close,
       avg(p.close) OVER (PARTITION BY s.sector, p.date) AS sector_mean_close,
       abs(p.close - avg(p.close) OVER (PARTITION BY s.sector, p.date)) AS abs_dev
FROM prices p LEFT JOIN sectors s USING (company_id)""", sectors=True)

BUSINESS_DAY_GAPS_SQL = _on_prices("""
, days AS (SELECT DISTINCT date FROM prices WHERE isodow(date) <= 5),
spans AS (SELECT company_id, min(date) AS d0, max(date) AS d1 FROM prices GROUP BY company_id)
SELECT s.company_id, d.date FROM spans s JOIN days d ON d.date > s.d0 AND d.date < s.d1
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.company_id = s.company_id AND p.date = d.date)""")

DAILY_RETURNS_SQL = _on_prices("SELECT * FROM returns", returns=True)

FORWARD_FILL_CAPS_SQL = _on_prices("""
SELECT company_id, date, market_cap,
       coalesce(market_cap, last_value(market_cap IGNORE NULLS) OVER (
           PARTITION BY company_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           AS market_cap_filled,
       market_cap IS NULL AND last_value(market_cap IGNORE NULLS) OVER (
           PARTITION BY company_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           IS NOT NULL AS filled
FROM prices""")

IMPLIED_SHARE_JUMPS_SQL = _on_prices("""
, implied AS (SELECT company_id, date, market_cap / NULLIF(close, 0) AS implied_shares FROM prices
              WHERE market_cap / NULLIF(close, 0) IS NOT NULL),
prev AS (SELECT *, lag(date) OVER w AS prev_date, lag(implied_shares) OVER w AS prev_implied_shares
         FROM implied WINDOW w AS (PARTITION BY company_id ORDER BY date))
SELECT company_id, date, prev_date, implied_shares, prev_implied_shares,
       implied_shares / NULLIF(prev_implied_shares, 0) - 1 AS rel_change
FROM prev WHERE abs(implied_shares / NULLIF(prev_implied_shares, 0) - 1) > 0.01""")

IMPLIED_SHARE_STABILITY_SQL = _on_prices(f"""
, implied AS (SELECT company_id, market_cap / NULLIF(close, 0) AS s FROM prices
              WHERE market_cap / NULLIF(close, 0) IS NOT NULL),
jumps AS (SELECT company_id, count(*) AS n FROM ({IMPLIED_SHARE_JUMPS_SQL}) GROUP BY company_id)
SELECT company_id, count(*) AS n_days, min(s) AS min_shares, max(s) AS max_shares, avg(s) AS mean_shares,
       (max(s) - min(s)) / NULLIF(avg(s), 0) AS rel_spread, coalesce(any_value(jumps.n), 0) AS n_jumps
FROM implied LEFT JOIN jumps USING (company_id) GROUP BY company_id""")
