"""The company register: cleaning, lookups, name matching and seeding.

The register is a small dimension (hundreds of rows per unit of scale), but
every job here is still written as joins and aggregations, so it keeps working
when the register is large; joins against it use Spark's size-checked
broadcast and fall back to shuffle joins beyond the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import (
    add_suffix, case_fold, collapse_spaces, name_key, strip_suffix,
)
from tessera.plans import prices as px
from tessera.plans.prices import split_series
from tessera.sources.feeds import LandedFeeds

# Sector texts that mean "no sector" (compared ignoring case).
SECTOR_SENTINELS = ("n/a", "na", "none", "-")

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def clean_sector(col: str | Column) -> Column:
    """Trimmed, sentinels and empty text to NULL, first letter upper and the rest lower."""
    s = F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")
    sentinel = F.lower(s).isin(*SECTOR_SENTINELS) | (s == "")
    return F.when(~sentinel, F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30))))


def normalize_companies(companies: DataFrame) -> DataFrame:
    """Register rows with tidy tickers, names and sectors (idempotent)."""
    return companies.select(
        "company_id", collapse_spaces("ticker").alias("ticker"),
        collapse_spaces("company_name").alias("company_name"),
        clean_sector("sector").alias("sector"), "created_at")


def company_sectors(companies: DataFrame) -> DataFrame:
    return normalize_companies(companies).select("company_id", "sector")


def prices_with_sector(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Price rows with their company's cleaned sector (NULL when unknown)."""
    return prices.join(company_sectors(companies), "company_id", "left")


# ------------------------------------------------------------------ queries
def distinct_sectors(spark: SparkSession, landing: str) -> DataFrame:
    """Cleaned sector labels with the number of register rows carrying each."""
    return (normalize_companies(LandedFeeds(spark, landing).listed_companies)
            .groupBy("sector").agg(F.count(F.lit(1)).alias("n_companies")))


def search_names(companies: DataFrame, pattern: str, mode: str = "infix") -> DataFrame:
    """Companies whose trimmed name starts with, ends with or contains ``pattern`` (literal, any case)."""
    name = case_fold(F.regexp_replace("company_name", _EDGE_SPACE, ""))
    pat = case_fold(F.lit(pattern))
    test = {"prefix": name.startswith(pat), "suffix": name.endswith(pat),
            "infix": name.contains(pat)}[mode]
    return companies.filter(test).select("company_id", "company_name")


def company_name_search(spark: SparkSession, landing: str, pattern: str = "holding",
                        mode: str = "infix") -> DataFrame:
    return search_names(LandedFeeds(spark, landing).listed_companies, pattern, mode)


def duplicate_names(companies: DataFrame) -> DataFrame:
    """Pairs of companies whose names share a key; the self join is on the key (an equi join)."""
    keyed = companies.select("company_id", name_key("company_name").alias("name_key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    pairs = a.join(b, (F.col("a.name_key") == F.col("b.name_key"))
                   & (F.col("a.company_id") < F.col("b.company_id")))
    return pairs.select(F.col("a.company_id").alias("company_id_a"),
                        F.col("b.company_id").alias("company_id_b"),
                        F.col("a.name_key").alias("name_key"))


def duplicate_company_names(spark: SparkSession, landing: str) -> DataFrame:
    return duplicate_names(LandedFeeds(spark, landing).listed_companies)


MATCH_LEVELS = ("full", "two_words", "one_word")


def _first_words(key: Column, n: int) -> Column:
    words = F.split(key, " ")
    return F.when(F.size(words) >= n, F.array_join(F.slice(words, 1, n), " "))


def _keys_by_level(names: DataFrame, name: str) -> DataFrame:
    """``names`` with a row for each level's key; the key is NULL where the name is too short."""
    key = name_key(name)
    return names.select("*", F.posexplode(F.array(key, _first_words(key, 2), _first_words(key, 1))).alias("_level", "_key"))


def resolve_names(vendor_names: DataFrame, companies: DataFrame) -> DataFrame:
    """Vendor name -> registered companies at the best matching level.

    Levels, best first: the whole name key, its first two words (names of at
    least two words), its first word.  One index holds every company's keys with
    their level, so all levels take one equi join, and both inputs are read once.
    """
    names = _keys_by_level(vendor_names.select("vendor_name").distinct(), "vendor_name")
    index = _keys_by_level(companies.select("company_id", "company_name"), "company_name").select(
        "company_id", "_level", "_key").distinct()
    found = names.join(index, ["_level", "_key"], "left")
    best = F.min(F.when(F.col("company_id").isNotNull(), F.col("_level"))).over(Window.partitionBy("vendor_name"))
    # A name without a match keeps the row of its first level.
    chosen = found.withColumn("_best", best).filter(F.col("_level") == F.coalesce("_best", F.lit(0)))
    level = F.element_at(F.array(*map(F.lit, MATCH_LEVELS)), F.col("_best") + 1)
    return chosen.select("vendor_name", "company_id", F.coalesce(level, F.lit("none")).alias("match_level"))


def resolve_company_names(spark: SparkSession, landing: str) -> DataFrame:
    feeds = LandedFeeds(spark, landing)
    return resolve_names(feeds.reference_quotes, feeds.listed_companies)


# Parts of company names and the sector each one tells, the most telling first.
NAME_SECTORS = (
    ("Bankası", "Banking"), ("Holding", "Holding"), ("Enerji", "Energy"), ("Gıda", "Food"),
    ("Tekstil", "Textiles"), ("Havacılık", "Airlines"), ("Teknoloji", "Technology"),
    ("İnşaat", "Construction"), ("Cam Sanayi", "Glass"),
)


def sectors_from_names(companies: DataFrame) -> DataFrame:
    """Each company's cleaned sector, and the one its name tells where that is missing."""
    key = name_key("company_name")
    named = F.coalesce(*[F.when(key.contains(name_key(F.lit(part))), F.lit(sector))
                         for part, sector in NAME_SECTORS])
    return companies.select(
        "company_id", clean_sector("sector").alias("sector"), named.alias("name_sector")) \
        .withColumn("sector_filled", F.coalesce("sector", "name_sector"))


def infer_company_sectors(spark: SparkSession, landing: str) -> DataFrame:
    return sectors_from_names(LandedFeeds(spark, landing).listed_companies)


def labels(companies: DataFrame) -> DataFrame:
    """Display label ``SYMBOL - Name (Sector)`` (NULL if any part is) and a short upper name."""
    clean = normalize_companies(companies)
    label = F.concat(strip_suffix("ticker"), F.lit(" - "), F.col("company_name"),
                     F.lit(" ("), F.col("sector"), F.lit(")"))
    return clean.select("company_id", label.alias("label"),
                        F.upper(F.substring("company_name", 1, 20)).alias("short_name"))


def company_labels(spark: SparkSession, landing: str) -> DataFrame:
    return labels(LandedFeeds(spark, landing).listed_companies)


def company_age_years(spark: SparkSession, landing: str, as_of: str = "2025-12-31") -> DataFrame:
    """Calendar-year difference to ``as_of`` and whole days registered."""
    companies = LandedFeeds(spark, landing).listed_companies
    day = F.to_date(F.lit(as_of))
    return companies.select(
        "company_id", (F.year(day) - F.year("created_at")).cast("int").alias("age_years"),
        F.datediff(day, F.to_date("created_at")).cast("int").alias("days_registered"))


def feed_tickers(feeds: LandedFeeds) -> DataFrame:
    """(source, ticker) of every feed row that names a ticker."""
    price = split_series(feeds.price_ticks).select(F.lit("price").alias("source"), "ticker")
    cap = feeds.cap_feed.select(F.lit("cap").alias("source"),
                                add_suffix("hgdg_hs_kodu").alias("ticker"))
    statement = feeds.statement_feed.select(F.lit("statement").alias("source"),
                                            add_suffix("symbol").alias("ticker"))
    return price.unionByName(cap).unionByName(statement)


def known_tickers(spark: SparkSession, landing: str) -> DataFrame:
    """Every distinct ticker named anywhere, flagged when the register has it."""
    feeds = LandedFeeds(spark, landing)
    register = feeds.listed_companies.select("ticker")
    named = feed_tickers(feeds).select("ticker").unionByName(register) \
        .filter(F.col("ticker").isNotNull()).distinct()
    flagged = named.join(register.distinct().withColumn("in_register", F.lit(True)), "ticker", "left")
    return flagged.select("ticker", F.coalesce("in_register", F.lit(False)).alias("in_register"))


def unmapped_tickers(spark: SparkSession, landing: str) -> DataFrame:
    """Feed tickers the register does not know, with the number of rows carrying each."""
    feeds = LandedFeeds(spark, landing)
    counts = feed_tickers(feeds).filter(F.col("ticker").isNotNull()) \
        .groupBy("source", "ticker").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(feeds.listed_companies.select("ticker"), "ticker", "left_anti") \
        .select("source", "ticker", "n_rows")


def companies_without_prices(spark: SparkSession, landing: str) -> DataFrame:
    feeds = LandedFeeds(spark, landing)
    priced = px.prices_from_feeds(spark, landing).select("company_id")
    return feeds.listed_companies.join(priced, "company_id", "left_anti").select("company_id", "ticker")


def companies_not_held(spark: SparkSession, landing: str) -> DataFrame:
    """Register rows whose id is NOT IN the lots' company ids (SQL NULL semantics)."""
    feeds = LandedFeeds(spark, landing)
    held = feeds.portfolio_lots.select("company_id").distinct()
    register = feeds.listed_companies.select("company_id", "ticker")
    if not held.where("company_id IS NULL").isEmpty():
        return register.limit(0)  # NOT IN a list with a NULL is never true
    # An ordinary anti join; NOT IN would broadcast the lots at any size.
    return register.join(held, "company_id", "left_anti")


def company_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Per registered company: loaded price days, their range, and days with a cap."""
    feeds = LandedFeeds(spark, landing)
    stats = px.prices_from_feeds(spark, landing).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.count("market_cap").alias("n_with_cap"))
    return (feeds.listed_companies.select("company_id", "ticker")
            .join(stats, "company_id", "left")
            .select("company_id", "ticker", F.coalesce("n_days", F.lit(0)).alias("n_days"),
                    "first_date", "last_date",
                    F.coalesce("n_with_cap", F.lit(0)).alias("n_with_cap")))


# ------------------------------------------------------------------ reference SQL
# Register jobs as SQL over the landed tables (DuckDB dialect); tests compare
# the Spark jobs with them.  SECTORS_CTE is the cleaned sector of each company.
SECTORS_CTE = r""", sectors AS (
    SELECT company_id,
           CASE WHEN s = '' OR lower(s) IN ('n/a', 'na', 'none', '-') THEN NULL
                ELSE upper(substr(s, 1, 1)) || lower(substr(s, 2)) END AS sector
    FROM (SELECT company_id, regexp_replace(sector, '^\s+|\s+$', '', 'g') AS s
          FROM listed_companies)
)"""

_COLLAPSE = r"regexp_replace(regexp_replace({0}, '\s+', ' ', 'g'), '^ | $', '', 'g')"
_NAME_KEY = "upper(replace(replace(" + _COLLAPSE.format("{0}") + ", 'İ', 'I'), 'ı', 'I'))"

DISTINCT_SECTORS_SQL = f"""WITH {SECTORS_CTE[2:]}
SELECT sector, count(*) AS n_companies FROM sectors GROUP BY sector
"""

NORMALIZE_COMPANY_RECORDS_SQL = f"""WITH {SECTORS_CTE[2:]}
SELECT c.company_id, {_COLLAPSE.format('c.ticker')} AS ticker,
       {_COLLAPSE.format('c.company_name')} AS company_name, s.sector, c.created_at
FROM listed_companies c JOIN sectors s USING (company_id)
"""

INFER_COMPANY_SECTORS_SQL = f"""WITH {SECTORS_CTE[2:]},
named AS (
    SELECT company_id, CASE {" ".join(
        f"WHEN strpos({_NAME_KEY.format('company_name')}, {_NAME_KEY.format(repr(part))}) > 0 THEN '{sector}'"
        for part, sector in NAME_SECTORS)} END AS name_sector
    FROM listed_companies
)
SELECT company_id, sector, name_sector, coalesce(sector, name_sector) AS sector_filled
FROM sectors JOIN named USING (company_id)
"""

COMPANY_NAME_SEARCH_SQL = r"""
SELECT company_id, company_name FROM listed_companies
WHERE strpos(lower(replace(replace(regexp_replace(company_name, '^\s+|\s+$', '', 'g'),
                                   'İ', 'i'), 'ı', 'i')), 'holding') > 0
"""

DUPLICATE_COMPANY_NAMES_SQL = f"""
WITH k AS (SELECT company_id, {_NAME_KEY.format('company_name')} AS name_key FROM listed_companies)
SELECT a.company_id AS company_id_a, b.company_id AS company_id_b, a.name_key
FROM k a JOIN k b ON a.name_key = b.name_key AND a.company_id < b.company_id
"""

RESOLVE_COMPANY_NAMES_SQL = f"""
WITH v AS (SELECT DISTINCT vendor_name, {_NAME_KEY.format('vendor_name')} AS k FROM reference_quotes),
r AS (SELECT company_id, {_NAME_KEY.format('company_name')} AS k FROM listed_companies),
vw AS (SELECT *, string_split(k, ' ') AS w FROM v),
rw AS (SELECT *, string_split(k, ' ') AS w FROM r),
m AS (
    SELECT vw.vendor_name, rw.company_id, 'full' AS match_level, 1 AS rnk
    FROM vw JOIN rw ON vw.k = rw.k
    UNION ALL
    SELECT vw.vendor_name, rw.company_id, 'two_words', 2
    FROM vw JOIN rw ON len(vw.w) >= 2 AND len(rw.w) >= 2
                    AND vw.w[1] = rw.w[1] AND vw.w[2] = rw.w[2]
    UNION ALL
    SELECT vw.vendor_name, rw.company_id, 'one_word', 3
    FROM vw JOIN rw ON vw.w[1] = rw.w[1]
), best AS (SELECT vendor_name, min(rnk) AS rnk FROM m GROUP BY vendor_name)
SELECT DISTINCT m.vendor_name, m.company_id, m.match_level
FROM m JOIN best USING (vendor_name, rnk)
UNION ALL
SELECT vendor_name, NULL, 'none' FROM v WHERE vendor_name NOT IN (SELECT vendor_name FROM best)
"""

COMPANY_LABELS_SQL = f"""WITH {SECTORS_CTE[2:]}
SELECT c.company_id,
       regexp_replace({_COLLAPSE.format('c.ticker')}, '\\.IS$', '') || ' - '
           || {_COLLAPSE.format('c.company_name')} || ' (' || s.sector || ')' AS label,
       upper(substr({_COLLAPSE.format('c.company_name')}, 1, 20)) AS short_name
FROM listed_companies c JOIN sectors s USING (company_id)
"""

COMPANY_AGE_YEARS_SQL = """
SELECT company_id, CAST(2025 - year(created_at) AS INTEGER) AS age_years,
       CAST(datediff('day', CAST(created_at AS DATE), DATE '2025-12-31') AS INTEGER) AS days_registered
FROM listed_companies
"""

_FEED_TICKERS_SQL = """
feed AS (
    SELECT 'price' AS source, substr(series, strpos(series, '_') + 1) AS ticker
    FROM price_ticks WHERE strpos(series, '_') > 0
    UNION ALL SELECT 'cap', hgdg_hs_kodu || '.IS' FROM cap_feed
    UNION ALL SELECT 'statement', symbol || '.IS' FROM statement_feed
)"""

KNOWN_TICKERS_SQL = f"""WITH {_FEED_TICKERS_SQL},
t AS (SELECT ticker FROM feed UNION SELECT ticker FROM listed_companies)
SELECT ticker, ticker IN (SELECT ticker FROM listed_companies) AS in_register
FROM t WHERE ticker IS NOT NULL
"""

UNMAPPED_TICKERS_SQL = f"""WITH {_FEED_TICKERS_SQL}
SELECT source, ticker, count(*) AS n_rows FROM feed
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM listed_companies)
GROUP BY source, ticker
"""

COMPANIES_NOT_HELD_SQL = """
SELECT company_id, ticker FROM listed_companies
WHERE company_id NOT IN (SELECT company_id FROM portfolio_lots)
"""

COMPANIES_WITHOUT_PRICES_SQL = px.with_daily_prices("""
SELECT company_id, ticker FROM listed_companies
WHERE company_id NOT IN (SELECT company_id FROM prices)
""")

COMPANY_COVERAGE_SQL = px.with_daily_prices("""
SELECT c.company_id, c.ticker, count(p.date) AS n_days, min(p.date) AS first_date,
       max(p.date) AS last_date, count(p.market_cap) AS n_with_cap
FROM listed_companies c LEFT JOIN prices p USING (company_id)
GROUP BY c.company_id, c.ticker
""")
