"""Readers for the landed provider feeds, always with an explicit schema.

Each feed is one parquet dataset named ``<feed>.parquet`` inside a landing
folder.  Reading with the declared schema (instead of inferring it) keeps the
plan stable when a landing folder holds files written by different provider
versions, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed feed with its declared schema.

    Statement files bring a column for each period they cover; all of them are read.
    """
    if name == "statement_feed":
        feed = spark.read.option("mergeSchema", "true").parquet(feed_path(root, name))
        *fixed, symbol = schemas.FEEDS[name].fields
        return feed.select(*(F.col(f.name).cast(f.dataType) for f in fixed),
                           *(F.col(c).cast("string") for c in schemas.period_columns(feed.columns)), symbol.name)
    return spark.read.schema(schemas.FEEDS[name]).parquet(feed_path(root, name))


def nan_to_null(col: str | Column) -> Column:
    """Doubles from the providers use NaN and NULL alike for 'missing'; keep NULL only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


class LandedFeeds:
    """Lazy accessors for every feed of one landing folder.

    Attribute access returns a fresh DataFrame over the feed; nothing is read
    until an action runs, so unused feeds cost nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.FEEDS:
            return read_feed(self.spark, self.root, name)
        raise AttributeError(name)

    # Cleaned views: NaN turned into NULL at the edge.
    def price_ticks_clean(self) -> DataFrame:
        return self.price_ticks.withColumn("value", nan_to_null("value"))

    def cap_feed_clean(self) -> DataFrame:
        return self.cap_feed.withColumn("pd", nan_to_null("pd"))

    def portfolio_lots_clean(self) -> DataFrame:
        return self.portfolio_lots.withColumn("purchase_price", nan_to_null("purchase_price"))

    def reference_quotes_clean(self) -> DataFrame:
        return self.reference_quotes.withColumns(
            {c: nan_to_null(c) for c in ("open", "close", "high", "low", "market_cap")})


# ------------------------------------------------------------------ filtered reads
def in_range(col: str, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return cond


def read_price_feed(spark: SparkSession, root: str, tickers: DataFrame | None = None,
                    start=None, end=None) -> DataFrame:
    """Price ticks for some tickers and an inclusive day range.

    The day range is a plain comparison on ``trade_date``, so it reaches the
    parquet scan; ``tickers`` (a one-column ``ticker`` DataFrame) restricts
    rows with a semi join.  Empty or partial feeds are valid results.
    """
    ticks = read_feed(spark, root, "price_ticks").filter(in_range("trade_date", start, end))
    if tickers is None:
        return ticks
    parts = F.split(F.col("series"), "_", 2)
    keyed = ticks.withColumn("_ticker", F.try_element_at(parts, F.lit(2)))
    wanted = tickers.select(F.col("ticker").alias("_ticker"))
    return keyed.join(wanted, "_ticker", "left_semi").drop("_ticker")


def read_cap_feed(spark: SparkSession, root: str, tickers: DataFrame | None = None,
                  start=None, end=None) -> DataFrame:
    """Cap lines with ticker (symbol + exchange suffix) and parsed day for some tickers and days.

    Lines whose day text does not parse are dropped, as they can never match a price day.
    """
    from tessera.functions.dates import strict_date
    from tessera.functions.text import add_suffix
    caps = read_feed(spark, root, "cap_feed").select(
        "batch_id", "line_no", add_suffix("hgdg_hs_kodu").alias("ticker"),
        strict_date("hgdg_tarih", "dd-MM-yyyy", r"^\d{2}-\d{2}-\d{4}$").alias("date"),
        nan_to_null("pd").alias("market_cap"))
    caps = caps.filter(F.col("date").isNotNull() & in_range("date", start, end))
    if tickers is not None:
        caps = caps.join(tickers.select("ticker"), "ticker", "left_semi")
    return caps


def read_statement_feed(spark: SparkSession, root: str, first_year: int | None = None,
                        last_year: int | None = None) -> DataFrame:
    """The statement feed keeping only the period columns of the inclusive year range."""
    feed = read_feed(spark, root, "statement_feed")
    keep = [c for c in schemas.period_columns(feed.columns)
            if (first_year is None or int(c[1:5]) >= first_year)
            and (last_year is None or int(c[1:5]) <= last_year)]
    ids = ["fetch_id", "fetched_at", "financial_item_code", "financial_item_name_tr",
           "financial_item_name_en"]
    return feed.select(*ids, *keep, "symbol")
