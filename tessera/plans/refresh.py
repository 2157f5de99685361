"""Jobs that write the warehouse: setup, the stage-by-stage refresh, restatement, deletes.

Every stage validates what it is about to write (keys, NOT NULL, ranges and
foreign keys) and refuses the write with the violations instead of storing
bad rows.  Stages read the tables the previous stage wrote, so each stage's
lineage starts at stored parquet; a refresh that stops midway and runs again
recomputes each stage from its inputs and ends in the same state, and a second
refresh over the same input leaves every table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators.quality import (
    duplicate_keys, null_required, orphans, require_none,
)
from tessera.plans import financials as fin
from tessera.plans import prices as px
from tessera.plans import valuation as val
from tessera.plans.register import normalize_companies
from tessera.session import materialized, scratch_folder
from tessera.sources.feeds import LandedFeeds
from tessera.sources.warehouse import Warehouse


def open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    """The warehouse at ``root``, or a new one under the session's checkpoint folder.

    A write that an earlier run left half done is finished first.
    """
    wh = Warehouse(spark, root or scratch_folder(spark, "warehouse"))
    wh.resume()
    wh.create_all()
    return wh


# ------------------------------------------------------------------ company table
def seed_companies(wh: Warehouse, register: DataFrame) -> DataFrame:
    """Add register rows whose company is not stored yet; refuse ticker clashes."""
    stored = wh.read("company")
    new = register.join(stored.select("company_id"), "company_id", "left_anti")
    clash = (new.alias("n").join(stored.alias("s"), F.col("n.ticker") == F.col("s.ticker"))
             .select("n.company_id", "n.ticker", F.col("s.company_id").alias("stored_company_id")))
    everything = stored.select("company_id", "ticker").unionByName(new.select("company_id", "ticker"))
    require_none("company", {
        "ticker_clash": clash,
        "duplicate_company_id": duplicate_keys(new, ["company_id"]),
        "duplicate_ticker": duplicate_keys(everything, ["ticker"]),
        "missing_required": null_required(new, ["company_id", "ticker", "company_name"]),
    })
    wh.append("company", new)
    return wh.read("company")


def init_tables(spark: SparkSession, landing: str, warehouse_root: str | None = None) -> DataFrame:
    """Create the seven tables when absent and seed the company table, idempotently."""
    wh = open_warehouse(spark, warehouse_root)
    return seed_companies(wh, LandedFeeds(spark, landing).listed_companies)


# ------------------------------------------------------------------ stages
def write_prices(wh: Warehouse, feeds: LandedFeeds) -> DataFrame:
    return px.PriceLoader(wh, wh.read("company")).apply(feeds.price_ticks, feeds.cap_feed)


class FinancialLoader:
    """Insert-only statement loads: new periods are appended, stored periods reported."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def apply(self, feed: DataFrame, legacy: bool = False, tickers: DataFrame | None = None,
              years: tuple[int, int] | None = None) -> DataFrame:
        """Load ``feed``; ``tickers`` (ticker, company_id) and the first and last of
        ``years`` restrict which companies and periods are loaded, never their values."""
        wh = self.warehouse
        keys = list(schemas.PERIOD_KEY)
        wanted = F.lit(True) if years is None else F.col("period_year").between(*years)
        companies = wh.read("company") if tickers is None else tickers
        # Staged once: the stored-period report, the checks and the append all read it.
        rows = wh.stage("financial", fin.first_loaded(
            fin.per_fetch_financials(feed, companies, legacy=legacy).filter(wanted)))
        stored = wh.read("financial").filter(wanted).select(*keys)
        known = rows.join(stored, keys, "left_semi")
        new = rows.join(stored, keys, "left_anti")
        require_none("financial", {
            "duplicate_key": duplicate_keys(rows, keys),
            "unknown_company": orphans(rows, wh.read("company"), "company_id"),
        })
        wh.append("app_logs", known.groupBy("company_id").agg(F.count(F.lit(1)).alias("n")).select(
            F.localtimestamp().alias("ts"), F.lit("load_financials").alias("action"),
            F.lit("INFO").alias("level"),
            F.format_string("company %d: %d periods already stored", "company_id", "n").alias("message")))
        wh.append("financial", new)
        return wh.read("financial").filter(wanted)


def restate(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Recompute every period from the full history and upsert the changed periods."""
    companies = wh.read("company")
    feed_symbols = fin.map_symbols(feed.select("symbol").distinct(), companies)
    unmapped = feed.select("symbol").distinct().join(feed_symbols.select("symbol"), "symbol", "left_anti")
    wh.append("app_logs", unmapped.select(
        F.localtimestamp().alias("ts"), F.lit("restate_financials").alias("action"),
        F.lit("WARNING").alias("level"),
        F.concat(F.lit("unmapped symbol "), F.col("symbol")).alias("message")))
    rows = wh.stage("financial", fin.restated_financials(feed, companies))
    require_none("financial", {"duplicate_key": duplicate_keys(rows, list(schemas.PERIOD_KEY))})
    stored = wh.read("financial")
    # Set difference compares NULLs as equal, so only periods whose values moved remain.
    changed = rows.select(*fin.FINANCIAL_OUTPUT).exceptAll(stored.select(*fin.FINANCIAL_OUTPUT))
    wh.upsert("financial", changed, keys=list(schemas.PERIOD_KEY))
    return wh.read("financial")


def write_ratios(wh: Warehouse) -> DataFrame:
    ratios = wh.stage("ratio", val.ratios(wh.read("financial")))
    require_none("ratio", {
        "duplicate_key": duplicate_keys(ratios, list(schemas.PERIOD_KEY)),
        "unknown_company": orphans(ratios, wh.read("company"), "company_id"),
    })
    wh.overwrite("ratio", ratios, derived=True)
    return wh.read("ratio")


def write_multiples(wh: Warehouse) -> DataFrame:
    multiples = wh.stage("multiple", val.align_lagged(wh.read("price"), wh.read("financial")))
    require_none("multiple", {
        "duplicate_key": duplicate_keys(multiples, ["company_id", "date_of_price"]),
        "unknown_company": orphans(multiples, wh.read("company"), "company_id"),
    })
    wh.overwrite("multiple", multiples, derived=True)
    return wh.read("multiple")


def refresh(wh: Warehouse, feeds: LandedFeeds) -> DataFrame:
    """Prices, statements, ratios and multiples, each written and validated in turn."""
    seed_companies(wh, feeds.listed_companies)
    write_prices(wh, feeds)
    FinancialLoader(wh).apply(feeds.statement_feed)
    write_ratios(wh)
    return write_multiples(wh)


# ------------------------------------------------------------------ registered jobs
def load_prices(spark: SparkSession, landing: str, warehouse_root: str | None = None) -> DataFrame:
    """Apply every landed price and cap batch to the warehouse price table."""
    wh = open_warehouse(spark, warehouse_root)
    feeds = LandedFeeds(spark, landing)
    seed_companies(wh, feeds.listed_companies)
    write_prices(wh, feeds)
    wh.discard_staging()
    return wh.read("price")


def load_financials(spark: SparkSession, landing: str, warehouse_root: str | None = None,
                    legacy: bool = False) -> DataFrame:
    wh = open_warehouse(spark, warehouse_root)
    feeds = LandedFeeds(spark, landing)
    seed_companies(wh, feeds.listed_companies)
    out = FinancialLoader(wh).apply(feeds.statement_feed, legacy=legacy)
    wh.discard_staging()
    return out


def load_financials_legacy(spark: SparkSession, landing: str,
                           warehouse_root: str | None = None) -> DataFrame:
    return load_financials(spark, landing, warehouse_root, legacy=True)


def restate_financials(spark: SparkSession, landing: str,
                       warehouse_root: str | None = None) -> DataFrame:
    wh = open_warehouse(spark, warehouse_root)
    feeds = LandedFeeds(spark, landing)
    seed_companies(wh, feeds.listed_companies)
    out = restate(wh, feeds.statement_feed)
    wh.discard_staging()
    return out


def compute_ratios(spark: SparkSession, landing: str, warehouse_root: str | None = None) -> DataFrame:
    wh = open_warehouse(spark, warehouse_root)
    feeds = LandedFeeds(spark, landing)
    seed_companies(wh, feeds.listed_companies)
    FinancialLoader(wh).apply(feeds.statement_feed)
    out = write_ratios(wh)
    wh.discard_staging()
    return out


def compute_multiples(spark: SparkSession, landing: str,
                      warehouse_root: str | None = None) -> DataFrame:
    wh = open_warehouse(spark, warehouse_root)
    feeds = LandedFeeds(spark, landing)
    seed_companies(wh, feeds.listed_companies)
    write_prices(wh, feeds)
    FinancialLoader(wh).apply(feeds.statement_feed)
    out = write_multiples(wh)
    wh.discard_staging()
    return out


def valuation_refresh(spark: SparkSession, landing: str,
                      warehouse_root: str | None = None) -> DataFrame:
    wh = open_warehouse(spark, warehouse_root)
    out = refresh(wh, LandedFeeds(spark, landing))
    wh.discard_staging()
    return out


def price_load_audit(spark: SparkSession, landing: str,
                     warehouse_root: str | None = None) -> DataFrame:
    """Key counts per fetch run and status, also written to ``app_logs``."""
    feeds = LandedFeeds(spark, landing)
    rows = px.batch_price_rows(feeds.price_ticks, feeds.cap_feed, feeds.listed_companies)
    audit = materialized(px.price_load_audit(rows))
    open_warehouse(spark, warehouse_root).append(
        "app_logs", px.audit_log_rows(audit, "price_load_audit"))
    return audit


def normalize_company_records(spark: SparkSession, landing: str,
                              warehouse_root: str | None = None) -> DataFrame:
    """Clean the stored company table in place, after adding the register's new companies.

    Companies whose tickers turn out equal once cleaned all stay, and are named in ``app_logs``.
    """
    wh = open_warehouse(spark, warehouse_root)
    companies = seed_companies(wh, LandedFeeds(spark, landing).listed_companies)
    cleaned = wh.stage("company", normalize_companies(companies))
    wh.append("app_logs", duplicate_keys(cleaned, ["ticker"]).select(
        F.localtimestamp().alias("ts"), F.lit("normalize_company_records").alias("action"),
        F.lit("WARNING").alias("level"), F.concat(F.lit("several companies have the ticker "), "ticker").alias("message")))
    wh.overwrite("company", cleaned)
    wh.discard_staging()
    return wh.read("company")


# ------------------------------------------------------------------ deletes
CHILD_TABLES = ("price", "financial", "ratio", "multiple")


def cascade_delete(wh: Warehouse, company_ids: DataFrame, lots: DataFrame) -> DataFrame:
    """Delete companies and their rows in the four child tables unless lots reference them.

    ``company_ids`` has one column, ``company_id``.  Returns one status row
    per requested id, computed and stored before anything is removed.  Partitions
    without a row of a deleted company are not rewritten.
    """
    spark = wh.spark
    requested = company_ids.select("company_id").distinct()
    known = wh.read("company").select("company_id", F.lit(True).alias("_known"))
    blocking = lots.groupBy("company_id").agg(F.count(F.lit(1)).alias("blocking_lots"))
    child_counts = None
    for t in CHILD_TABLES:
        c = wh.read(t).join(requested, "company_id", "left_semi").groupBy("company_id").agg(F.count(F.lit(1)).alias(f"_n_{t}"))
        child_counts = c if child_counts is None else child_counts.join(c, "company_id", "full")
    status = (requested.join(known, "company_id", "left").join(blocking, "company_id", "left")
              .join(child_counts, "company_id", "left"))
    state = (F.when(F.col("_known").isNull(), "not_found")
             .when(F.col("blocking_lots").isNotNull(), "blocked").otherwise("deleted"))
    removed = sum((F.coalesce(F.col(f"_n_{t}"), F.lit(0)) for t in CHILD_TABLES), F.lit(1))
    status = status.select(
        "company_id", state.alias("status"),
        F.coalesce("blocking_lots", F.lit(0)).cast("long").alias("blocking_lots"),
        F.when(state == "deleted", removed).otherwise(0).cast("long").alias("removed_rows"))
    # The status is returned to the caller, so its folder is not a tracked staging folder.
    path = f"{wh.root}/_staging/cascade-status-{uuid.uuid4().hex[:12]}"
    status.write.parquet(path)
    status = spark.read.parquet(path)
    deleted = status.filter(F.col("status") == "deleted").select("company_id")
    for t in CHILD_TABLES + ("company",):
        wh.delete(t, deleted)
    wh.discard_staging()
    return status


def cascade_delete_company(spark: SparkSession, landing: str, company_ids: list[int] | None = None,
                           warehouse_root: str | None = None) -> DataFrame:
    """Refresh a warehouse from ``landing``, then delete ``company_ids`` (default: every
    registered company, so each one ends deleted or blocked)."""
    wh = open_warehouse(spark, warehouse_root)
    feeds = LandedFeeds(spark, landing)
    refresh(wh, feeds)
    ids = (feeds.listed_companies.select("company_id") if company_ids is None
           else spark.createDataFrame([(int(i),) for i in company_ids], "company_id long"))
    return cascade_delete(wh, ids, feeds.portfolio_lots)


# ------------------------------------------------------------------ reference SQL
# What the setup and delete jobs return, as SQL over the landed tables (DuckDB
# dialect), for tests.  The delete runs with its default id list (every
# registered company) after a refresh; the ratio table has one row per
# financial row and the multiple table one per price row.
INIT_TABLES_SQL = "SELECT company_id, ticker, company_name, sector, created_at FROM listed_companies"


def _cascade_sql() -> str:
    return f"""WITH prices AS ({px.DAILY_PRICES_SQL}),
fin AS ({fin.FIRST_LOADED_FINANCIALS_SQL}),
p AS (SELECT company_id, count(*) AS n FROM prices GROUP BY company_id),
f AS (SELECT company_id, count(*) AS n FROM fin GROUP BY company_id),
lots AS (SELECT company_id, count(*) AS n FROM portfolio_lots GROUP BY company_id)
SELECT c.company_id, CASE WHEN lots.n IS NOT NULL THEN 'blocked' ELSE 'deleted' END AS status,
       coalesce(lots.n, 0) AS blocking_lots,
       CASE WHEN lots.n IS NOT NULL THEN 0
            ELSE 1 + 2 * coalesce(p.n, 0) + 2 * coalesce(f.n, 0) END AS removed_rows
FROM (SELECT DISTINCT company_id FROM listed_companies) c
LEFT JOIN lots USING (company_id) LEFT JOIN p USING (company_id) LEFT JOIN f USING (company_id)"""


CASCADE_DELETE_SQL = _cascade_sql()
