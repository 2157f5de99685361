"""Statistical tests over returns and ratios: correlation with the benchmark, sector tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.stats import paired_ttest, pearson, two_sample_ttest
from tessera.plans import market
from tessera.plans.register import company_sectors
from tessera.plans.valuation import ratios_from_feeds
from tessera.session import materialized
from tessera.sources.feeds import LandedFeeds


def _returns(spark: SparkSession, landing: str) -> DataFrame:
    return market.returns_of(market._prices(spark, landing))


def return_correlation(spark: SparkSession, landing: str) -> DataFrame:
    """Each company's daily returns against the benchmark's on the same days.

    The benchmark side is one row per trading day, so its size is bounded by
    the calendar, not by the data.
    """
    rets = _returns(spark, landing).select("company_id", "date", "ret")
    bench = rets.filter(F.col("company_id") == market.BENCHMARK_COMPANY).select(
        "date", F.col("ret").alias("bench_ret"))
    pairs = rets.filter(F.col("company_id") != market.BENCHMARK_COMPANY).join(bench, "date")
    return pearson(pairs, "ret", "bench_ret", ["company_id"])


def _returns_with_sector(spark: SparkSession, landing: str) -> DataFrame:
    sectors = company_sectors(LandedFeeds(spark, landing).listed_companies)
    return _returns(spark, landing).join(sectors, "company_id", "left")


def sector_return_ttest(spark: SparkSession, landing: str, sector_a: str = "Banking",
                        sector_b: str = "Retail") -> DataFrame:
    return two_sample_ttest(_returns_with_sector(spark, landing), "ret", "sector", sector_a, sector_b)


def ratio_ttests(spark: SparkSession, landing: str, sector_a: str = "Banking",
                 sector_b: str = "Retail", alpha: float = 0.05) -> DataFrame:
    """Pooled t test per ratio column between two sectors, flagged at ``alpha``."""
    sectors = company_sectors(LandedFeeds(spark, landing).listed_companies)
    rows = ratios_from_feeds(spark, landing).join(sectors, "company_id", "left")
    long = rows.select("sector", F.explode(F.array(*[
        F.struct(F.lit(r).alias("ratio"), F.col(r).alias("value")) for r in schemas.RATIO_COLUMNS
    ])).alias("x")).select("sector", "x.ratio", "x.value")
    tested = two_sample_ttest(long, "value", "sector", sector_a, sector_b, by=["ratio"])
    names = long.sparkSession.createDataFrame([(r,) for r in schemas.RATIO_COLUMNS], "ratio string")
    out = names.join(tested, "ratio", "left")
    return out.select("ratio", F.coalesce("na", F.lit(0)).alias("na"),
                      F.coalesce("nb", F.lit(0)).alias("nb"), "t", F.coalesce("df", F.lit(-2)).alias("df"), "p",
                      F.when(F.col("p").isNotNull(), F.col("p") <= alpha).alias("significant"))


def sector_paired_ttests(spark: SparkSession, landing: str) -> DataFrame:
    return paired_by_day(_returns_with_sector(spark, landing))


def paired_by_day(returns: DataFrame) -> DataFrame:
    """Paired t tests of every two sectors' mean daily returns over their common days.

    Each day is one row with all sectors' means.  A day's differences between its
    sectors come from that row alone and are added up where they arise, so the only
    rows that move are one for each two sectors and task.
    """
    rets = returns.filter(F.col("sector").isNotNull() & F.col("ret").isNotNull())
    days = materialized(rets.groupBy("sector", "date").agg(F.avg("ret").alias("mean_ret")).groupBy("date").agg(
        F.array_sort(F.collect_list(F.struct("sector", "mean_ret"))).alias("means")))
    differences = days.select(F.explode("means").alias("a"), "means").select("a", F.explode("means").alias("b")).where(
        "a.sector < b.sector").selectExpr("a.sector AS sector_a", "b.sector AS sector_b", "a.mean_ret - b.mean_ret AS d")
    tested = paired_ttest(differences, "d", ["sector_a", "sector_b"])
    # The other order of two sectors only turns the sign.
    both = tested.select(F.explode(F.array(
        F.struct("sector_a", "sector_b", "n", "mean_diff", "t", "p"),
        F.struct(F.col("sector_b").alias("sector_a"), F.col("sector_a").alias("sector_b"), "n",
                 (-F.col("mean_diff")).alias("mean_diff"), (-F.col("t")).alias("t"), "p"))).alias("x")).select("x.*")
    # Every ordered pair has a row, also without a common day, and a sector with itself an empty one.
    names = days.select(F.explode("means.sector").alias("sector")).distinct().agg(
        F.array_sort(F.collect_list("sector")).alias("names"))
    pairs = (names.select(F.explode("names").alias("sector_a"), "names")
             .select("sector_a", F.explode("names").alias("sector_b")))
    n = F.when(F.col("sector_a") != F.col("sector_b"), F.coalesce("n", F.lit(0)))
    return pairs.join(both, ["sector_a", "sector_b"], "left").select(
        "sector_a", "sector_b", n.alias("n"), "mean_diff", "t", (n - 1).alias("df"), "p")
