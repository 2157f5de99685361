"""The daily price load: long-form provider ticks and the cap feed to the price table.

A fetch run (batch) lands price ticks as ``(trade_date, series, value)`` rows,
``series`` being ``<Field>_<ticker>``, and a cap file of ``(symbol, day text,
cap)`` lines.  Runs overlap and re-send days with revised values; some land
late.  The load:

1. splits ``series``, keeps the five OHLCV fields, drops NaN/NULL values and
   tickers the company register does not know;
2. averages repeats of one (batch, ticker, day, field) and pivots the fields
   into one row per (batch, company, day) -- a key is present in a batch when
   any field is;
3. attaches the cap of the same batch (last line wins for a repeated
   symbol-day; junk day text never matches);
4. rejects batch rows with a negative price or volume (they are quarantined);
5. applies accepted rows in landing order (fetched_at, then batch_id): the
   latest accepted row of a key supplies all six values, NULLs included.

Step 5 is computed declaratively as "latest accepted row per key" with a
``max_by`` aggregate, which equals applying the batches one by one and runs as
one shuffle on (company_id, date) with map-side partial aggregation.  The same
rule orders an incremental upsert against the stored provenance of each row,
so loading batches one at a time, all at once, or out of order ends in the same
table.

Scale notes: the benchmark ticker holds about a tenth of all rows, but every
aggregation here is keyed at least by (ticker, day), so no task sees more than
one key's handful of rows; the register join is left to Spark's size-checked
broadcast (it is a small dimension, and falls back to a shuffle join when it
is not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import strict_date
from tessera.functions.text import add_suffix
from tessera.operators.quality import (
    duplicate_keys, failing_rules, null_required, orphans, price_rules, require_none,
)
from tessera.sources.feeds import LandedFeeds, nan_to_null
from tessera.sources.replacement import path_exists
from tessera.sources.warehouse import Warehouse, month_of

# Provider field names in the series column, and the price-table column each fills.
PRICE_FIELDS = {"Open": "open", "High": "high", "Low": "low", "Close": "close",
                "Volume": "volume"}
VALUE_COLUMNS = ("open", "close", "high", "low", "volume", "market_cap")
PRICE_COLUMNS = ("company_id", "date") + VALUE_COLUMNS

# Day text layout of the cap feed.
CAP_DAY_LAYOUT = ("dd-MM-yyyy", r"^\d{2}-\d{2}-\d{4}$")


def split_series(ticks: DataFrame) -> DataFrame:
    """Add ``field`` and ``ticker``: ``series`` split at its first underscore."""
    parts = F.split(F.col("series"), "_", 2)
    return ticks.withColumns({"field": parts.getItem(0),
                              "ticker": F.try_element_at(parts, F.lit(2))})


def company_tickers(companies: DataFrame) -> DataFrame:
    return companies.select("ticker", "company_id")


def batch_cap_rows(caps: DataFrame) -> DataFrame:
    """One cap per (batch, ticker, day): the pd of the highest line_no of that symbol-day."""
    layout, shape = CAP_DAY_LAYOUT
    return (caps
            .select("batch_id", "line_no",
                    add_suffix("hgdg_hs_kodu").alias("ticker"),
                    strict_date("hgdg_tarih", layout, shape).alias("date"),
                    nan_to_null("pd").alias("pd"))
            .filter(F.col("date").isNotNull())
            .groupBy("batch_id", "ticker", "date")
            .agg(F.max_by("pd", "line_no").alias("market_cap")))


def batch_price_rows(ticks: DataFrame, caps: DataFrame, companies: DataFrame,
                     last_ticker_only: bool = False) -> DataFrame:
    """Per (batch, company, day) the batch's six values and whether the row is rejected.

    Columns: batch_id, fetched_at, company_id, date, open, close, high, low,
    volume (double, unrounded mean), market_cap, rejected.  With
    ``last_ticker_only``, of several tickers of one company on a batch's day only the
    last in code-point order counts.
    """
    values = (split_series(ticks)
              .withColumn("value", nan_to_null("value"))
              .filter(F.col("field").isin(*PRICE_FIELDS) & F.col("value").isNotNull())
              .join(company_tickers(companies), "ticker"))
    pivoted = (values
               .groupBy("batch_id", "ticker", F.col("trade_date").alias("date"))
               .agg(F.max("fetched_at").alias("fetched_at"),
                    F.max("company_id").alias("company_id"),
                    *[F.avg(F.when(F.col("field") == f, F.col("value"))).alias(c)
                      for f, c in PRICE_FIELDS.items()]))
    rows = pivoted.join(batch_cap_rows(caps), ["batch_id", "ticker", "date"], "left")
    negative = F.lit(False)
    for c in ("open", "close", "high", "low", "volume"):
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    if last_ticker_only:
        key = ["batch_id", "company_id", "date"]
        values = F.struct("fetched_at", *VALUE_COLUMNS)
        rows = rows.groupBy(*key).agg(F.max_by(values, "ticker").alias("row")).select(*key, "row.*")
    return rows.select("batch_id", "fetched_at", "company_id", "date",
                       *VALUE_COLUMNS, negative.alias("rejected"))


def load_order() -> list:
    """Batches apply in landing order: fetched_at, then batch_id."""
    return [F.col("fetched_at"), F.col("batch_id")]


def round_volume(df: DataFrame) -> DataFrame:
    return df.withColumn("volume", F.round("volume", 0).cast("long"))


def latest_accepted(batch_rows: DataFrame) -> DataFrame:
    """Final state of the price table: per key, the latest accepted batch row.

    Keeps the winning batch's ``fetched_at``/``batch_id`` as provenance columns
    ``src_fetched_at``/``src_batch_id``.
    """
    payload = F.struct(*VALUE_COLUMNS, "fetched_at", "batch_id")
    order = F.struct("fetched_at", "batch_id")
    latest = (batch_rows.filter(~F.col("rejected"))
              .groupBy("company_id", "date")
              .agg(F.max_by(payload, order).alias("row")))
    return round_volume(latest.select(
        "company_id", "date", *[F.col(f"row.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("row.fetched_at").alias("src_fetched_at"),
        F.col("row.batch_id").alias("src_batch_id")))


def daily_prices(ticks: DataFrame, caps: DataFrame, companies: DataFrame) -> DataFrame:
    """The price table that loading every landed batch produces (contract columns only)."""
    return latest_accepted(batch_price_rows(ticks, caps, companies)).select(*PRICE_COLUMNS)


def prices_from_feeds(spark: SparkSession, landing: str) -> DataFrame:
    """``daily_prices`` over the feeds of one landing folder."""
    feeds = LandedFeeds(spark, landing)
    return daily_prices(feeds.price_ticks, feeds.cap_feed, feeds.listed_companies)


# ------------------------------------------------------------------ audit
def annotate_batches(batch_rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every batch row with its load status and whether it has to be written.

    One window, keyed by (company_id, date) -- a few rows per key -- and
    ordered by landing order, gives each row the state left by earlier
    batches (the latest earlier *accepted* row) and whether a later accepted
    row replaces it.  ``status`` is insert, update, unchanged or rejected;
    ``final`` marks the accepted row that the price table takes over.

    ``stored`` holds price rows with their provenance.  A batch older than the
    one a key is stored from leaves it unchanged, and the stored values are
    what newer batches are compared with.
    """
    accepted = ~F.col("rejected")
    w = Window.partitionBy("company_id", "date").orderBy(*load_order())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    outdated = resent = F.lit(False)
    rows = batch_rows
    if stored is not None:
        source = F.struct(F.col("src_fetched_at").alias("fetched_at"), F.col("src_batch_id").alias("batch_id"))
        rows = rows.join(stored.select("company_id", "date", F.struct(*VALUE_COLUMNS).alias("_stored"),
                                       source.alias("_source")), ["company_id", "date"], "left")
        landed = F.struct("fetched_at", "batch_id")
        outdated = F.coalesce(landed < F.col("_source"), F.lit(False))
        resent = F.coalesce(landed == F.col("_source"), F.lit(False))
    prev = F.last(F.when(accepted & ~outdated, F.struct(*VALUE_COLUMNS)), ignorenulls=True).over(before)
    if stored is not None:
        known = F.struct(*[F.col(f"_stored.{c}").cast("double").alias(c) for c in VALUE_COLUMNS])
        prev = F.coalesce(prev, F.when(F.col("_source").isNotNull(), known))
    later = F.first(F.when(accepted, F.lit(1)), ignorenulls=True).over(after)
    rows = rows.withColumn("_prev", prev).withColumn("_later", later)
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        digits = 0 if c == "volume" else 6
        same = same & F.round(F.col(c), digits).eqNullSafe(F.round(F.col(f"_prev.{c}"), digits))
    status = (F.when(F.col("rejected"), "rejected").when(outdated, "unchanged")
              .when(F.col("_prev").isNull(), "insert")
              .when(same, "unchanged").otherwise("update"))
    final = accepted & F.col("_later").isNull() & ~outdated & ~(resent & same)
    return rows.select(*batch_rows.columns, status.alias("status"), final.alias("final"))


def audit_statuses(batch_rows: DataFrame) -> DataFrame:
    """Status of every (batch, key) row against the state left by earlier batches."""
    return annotate_batches(batch_rows).select("batch_id", "fetched_at", "company_id", "date", "status")


def final_rows(annotated: DataFrame) -> DataFrame:
    """The stored state from annotated batch rows (with provenance columns)."""
    kept = annotated.filter(F.col("final"))
    return round_volume(kept.select(
        "company_id", "date", *VALUE_COLUMNS, F.col("fetched_at").alias("src_fetched_at"),
        F.col("batch_id").alias("src_batch_id")))


def price_load_audit(batch_rows: DataFrame) -> DataFrame:
    """Key counts per batch and status."""
    return (audit_statuses(batch_rows).groupBy("batch_id", "status")
            .agg(F.count(F.lit(1)).alias("n")))


def audit_log_rows(audit: DataFrame, action: str = "load_prices") -> DataFrame:
    """Audit counts as app_logs rows: one line per batch and status."""
    level = F.when(F.col("status") == "rejected", "WARNING").otherwise("INFO")
    return audit.select(
        F.localtimestamp().alias("ts"), F.lit(action).alias("action"), level.alias("level"),
        F.format_string("batch %d: %d %s", "batch_id", "n", "status").alias("message"))


# ------------------------------------------------------------------ the job
class PriceLoader:
    """Applies landed batches to the warehouse price table.

    Each ``apply`` call takes any set of batches (one run, a day's runs, or the
    whole history): it computes their batch rows against the stored state, checks
    what it is about to write, quarantines rejected rows, upserts accepted rows by
    landing order (reading and rewriting only the months the batches touch), and
    appends the per-batch audit to ``app_logs``.  Applying the same batches again
    changes no price and quarantines nothing twice.
    """

    def __init__(self, warehouse: Warehouse, companies: DataFrame):
        self.warehouse = warehouse
        self.companies = companies

    def apply(self, ticks: DataFrame, caps: DataFrame) -> DataFrame:
        wh = self.warehouse
        staged = self._stage_rows(annotate_batches(
            batch_price_rows(ticks, caps, self.companies), self.stored_days(ticks)))
        new = final_rows(staged)
        self.check(new)
        self.quarantine(staged.drop("status", "final"))
        audit = staged.groupBy("batch_id", "status").agg(F.count(F.lit(1)).alias("n"))
        wh.append("app_logs", audit_log_rows(audit))
        wh.upsert("price", new, keys=["company_id", "date"],
                  order=[F.col("src_fetched_at"), F.col("src_batch_id")], staged=True)
        return wh.read("price")

    def stored_days(self, ticks: DataFrame) -> DataFrame | None:
        """Stored rows between the first and last day of ``ticks``, from the months that these touch."""
        if not self.warehouse.partition_values("price"):
            return None
        spans = ticks.groupBy(month_of("trade_date").alias("month")).agg(
            F.min("trade_date").alias("first"), F.max("trade_date").alias("last")).collect()
        if not spans:
            return None
        stored = self.warehouse.read_partitions("price", [s["month"] for s in spans], with_provenance=True)
        return stored.filter(F.col("date").between(min(s["first"] for s in spans), max(s["last"] for s in spans)))

    def check(self, rows: DataFrame) -> None:
        """Refuse rows that break a rule of the price table before anything is written."""
        require_none("price", {
            "duplicate_key": duplicate_keys(rows, ["company_id", "date"]),
            "missing_required": null_required(rows, ["company_id", "date"]),
            "range": failing_rules(rows, price_rules()),
            "unknown_company": orphans(rows, self.companies, "company_id"),
        })

    def quarantine(self, batch_rows: DataFrame) -> None:
        """Keep rejected batch rows aside, each (batch, company, day) once."""
        path = f"{self.warehouse.root}/price_quarantine"
        rejected = batch_rows.filter(F.col("rejected")).drop("rejected")
        if path_exists(rejected.sparkSession, path):
            known = rejected.sparkSession.read.schema(rejected.schema).parquet(path)
            rejected = rejected.join(known, ["batch_id", "company_id", "date"], "left_anti")
        rejected.write.mode("append").parquet(path)

    def _stage_rows(self, rows: DataFrame) -> DataFrame:
        """Write the annotated batch rows once; quarantine, audit and upsert all read them."""
        path = self.warehouse.staging_path("price-batch-rows")
        rows.write.mode("errorifexists").parquet(path)
        return rows.sparkSession.read.parquet(path)


# ------------------------------------------------------------------ reference SQL
# The same price table written as one SQL statement over the landed feeds
# (DuckDB dialect); tests compare the Spark job with it.
BATCH_ROWS_SQL = """
WITH ticks AS (
    SELECT batch_id, fetched_at, trade_date AS date,
           substr(series, 1, strpos(series, '_') - 1) AS field,
           substr(series, strpos(series, '_') + 1) AS ticker,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM price_ticks
    WHERE strpos(series, '_') > 0
), mapped AS (
    SELECT t.*, c.company_id
    FROM ticks t JOIN listed_companies c ON c.ticker = t.ticker
    WHERE t.field IN ('Open', 'High', 'Low', 'Close', 'Volume') AND t.value IS NOT NULL
), batch AS (
    SELECT batch_id, ticker, date, max(fetched_at) AS fetched_at, max(company_id) AS company_id,
           avg(value) FILTER (WHERE field = 'Open') AS open,
           avg(value) FILTER (WHERE field = 'Close') AS close,
           avg(value) FILTER (WHERE field = 'High') AS high,
           avg(value) FILTER (WHERE field = 'Low') AS low,
           avg(value) FILTER (WHERE field = 'Volume') AS volume
    FROM mapped GROUP BY batch_id, ticker, date
), caps AS (
    SELECT batch_id, hgdg_hs_kodu || '.IS' AS ticker,
           CAST(try_strptime(hgdg_tarih, '%d-%m-%Y') AS DATE) AS date,
           CASE WHEN isnan(pd) THEN NULL ELSE pd END AS market_cap
    FROM cap_feed
    WHERE regexp_full_match(hgdg_tarih, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND try_strptime(hgdg_tarih, '%d-%m-%Y') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, ticker, date ORDER BY line_no DESC) = 1
), batch_rows AS (
    SELECT b.*, c.market_cap,
           coalesce(b.open < 0, false) OR coalesce(b.close < 0, false)
               OR coalesce(b.high < 0, false) OR coalesce(b.low < 0, false)
               OR coalesce(b.volume < 0, false) AS rejected
    FROM batch b LEFT JOIN caps c USING (batch_id, ticker, date)
)"""

DAILY_PRICES_SQL = BATCH_ROWS_SQL + """
SELECT company_id, date, open, close, high, low, CAST(round(volume) AS BIGINT) AS volume, market_cap
FROM batch_rows WHERE NOT rejected
QUALIFY row_number() OVER (PARTITION BY company_id, date ORDER BY fetched_at DESC, batch_id DESC) = 1
"""

_SAME_STATE_SQL = " AND ".join(
    f"round({c}, {0 if c == 'volume' else 6}) IS NOT DISTINCT FROM round(prev_{c}, {0 if c == 'volume' else 6})"
    for c in VALUE_COLUMNS)

PRICE_LOAD_AUDIT_SQL = BATCH_ROWS_SQL + f""", accepted AS (
    SELECT *, lag(batch_id) OVER w AS prev_batch,
           {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in VALUE_COLUMNS)}
    FROM batch_rows WHERE NOT rejected
    WINDOW w AS (PARTITION BY company_id, date ORDER BY fetched_at, batch_id)
), statuses AS (
    SELECT batch_id, CASE WHEN prev_batch IS NULL THEN 'insert'
                          WHEN {_SAME_STATE_SQL} THEN 'unchanged' ELSE 'update' END AS status
    FROM accepted
    UNION ALL SELECT batch_id, 'rejected' FROM batch_rows WHERE rejected
)
SELECT batch_id, status, count(*) AS n FROM statuses GROUP BY batch_id, status
"""


def with_daily_prices(sql: str) -> str:
    """Prefix ``sql`` with the daily price table as a CTE named ``prices``.

    ``sql`` is either a SELECT or further CTEs (``, name AS (...)``) then a SELECT.
    """
    return f"WITH prices AS ({DAILY_PRICES_SQL})\n{sql}"
