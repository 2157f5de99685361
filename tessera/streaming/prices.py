"""The price load as a Structured Streaming job over landed feed files.

Price-tick and cap files are read as file streams with explicit schemas and
unioned into one stream, so one checkpoint tracks the progress of both.  Each
micro-batch (``apply_epoch``):

1. lands its raw rows in a landing table partitioned by the month of the row's day
   and by ``slot``, the epoch's number modulo ``SLOTS``.  The slot's partition is
   rewritten with its earlier epochs' rows and the new ones, so a month never has
   more than ``SLOTS`` of them however long the stream runs, a batch rewrites only a
   part of a month, and replaying an epoch after a failure adds nothing twice;
2. finds the calendar months its rows touch (trade day of price rows, parsed
   day of cap rows; cap rows with junk day text never match and touch none);
3. recomputes the price state of those months from *all* landed rows of those
   months with the batch load's rules (``latest accepted batch row per key``),
   and replaces those months of the price table.

A key's state depends only on landed rows of its own day, so step 3 is exact:
the final table does not depend on the order files arrive in, on whether a
batch's cap rows come before or after its prices, or on how often an epoch is
replayed, and once every file has been read it equals the batch load over the
same input.  A late, older batch recomputes its months and loses to the newer
batch by (fetched_at, batch_id), exactly as in the batch load.  Per
micro-batch, only the landed rows of the touched months are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera import schemas
from tessera.functions.dates import strict_date
from tessera.plans import prices as px
from tessera.sources.replacement import path_exists
from tessera.sources.warehouse import Warehouse, month_of

#: Partitions of one month's landed rows.
SLOTS = 8

# One stream carries both feeds: a kind tag plus the columns of either feed.
_PRICE_COLS = [f.name for f in schemas.PRICE_TICKS.fields]
_CAP_COLS = [f.name for f in schemas.CAP_FEED.fields]
_LANDING = "_landed_feeds"


def _unified(ticks: DataFrame, caps: DataFrame) -> DataFrame:
    layout, shape = px.CAP_DAY_LAYOUT
    t = ticks.select(F.lit("price").alias("kind"), *_PRICE_COLS,
                     month_of("trade_date").alias("month"))
    day = strict_date("hgdg_tarih", layout, shape)
    c = caps.select(F.lit("cap").alias("kind"), *[F.col(n).alias(f"cap_{n}") for n in _CAP_COLS],
                    month_of(day).alias("month"))
    return t.unionByName(c, allowMissingColumns=True)


def landed_files(landing: str, feed: str) -> str:
    """File pattern of one feed's landed files in a landing folder."""
    return f"{landing.rstrip('/')}/{feed}*.parquet"


class PriceStream:
    """Keeps ``warehouse``'s price table current from streams of landed feed files."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, companies: DataFrame):
        self.spark = spark
        self.warehouse = warehouse
        self.companies = companies
        self.landing = f"{warehouse.root}/{_LANDING}"

    # ------------------------------------------------------------ per epoch
    def apply_epoch(self, batch: DataFrame, epoch_id: int) -> None:
        slot = epoch_id % SLOTS
        rows = batch.filter(F.col("month").isNotNull()).withColumns(
            {"epoch": F.lit(int(epoch_id)), "slot": F.lit(slot)})
        months = sorted(r.month for r in rows.select("month").distinct().collect())
        if not months:
            return
        if path_exists(self.spark, self.landing):
            rows = rows.unionByName(self._landed(months).filter((F.col("slot") == slot) & (F.col("epoch") != epoch_id)))
        self.warehouse.replacements.replace(_LANDING, rows, ["month", "slot"], [(m, slot) for m in months])
        self.recompute_months(months)

    def _landed(self, months: list[int]) -> DataFrame:
        return self.spark.read.parquet(self.landing).filter(F.col("month").isin(*months))

    def landed(self, months: list[int]) -> tuple[DataFrame, DataFrame]:
        """Landed price ticks and cap rows of ``months`` (partition-pruned reads)."""
        rows = self._landed(months)
        ticks = rows.filter(F.col("kind") == "price").select(*_PRICE_COLS)
        caps = rows.filter(F.col("kind") == "cap").select(*[F.col(f"cap_{n}").alias(n) for n in _CAP_COLS])
        return ticks, caps

    def recompute_months(self, months: list[int]) -> None:
        ticks, caps = self.landed(months)
        state = px.latest_accepted(px.batch_price_rows(ticks, caps, self.companies))
        self.warehouse.replace_partitions("price", state, months)
        self.warehouse.discard_staging()

    # ------------------------------------------------------------ the query
    def start(self, ticks_path: str, caps_path: str, checkpoint: str,
              available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        ticks = reader.schema(schemas.PRICE_TICKS).parquet(ticks_path)
        caps = reader.schema(schemas.CAP_FEED).parquet(caps_path)
        writer = (_unified(ticks, caps).writeStream.foreachBatch(self.apply_epoch)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run_available(self, ticks_path: str, caps_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
        """Process every file landed so far, then return the price table."""
        self.warehouse.create("price")
        query = self.start(ticks_path, caps_path, checkpoint,
                           max_files_per_trigger=max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self.warehouse.read("price")


def stream_price_load(spark: SparkSession, landing: str, warehouse_root: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Run the price stream over the feed files of ``landing`` until caught up.

    ``landing`` receives the feeds as files named ``price_ticks*.parquet`` and
    ``cap_feed*.parquet`` (one per fetch run, or a few large ones).  Progress
    is kept in ``checkpoint``; calling again with the same warehouse and
    checkpoint resumes where the last run stopped and reads only new files.
    """
    from tessera.plans.refresh import open_warehouse, seed_companies
    from tessera.session import scratch_folder
    from tessera.sources.feeds import LandedFeeds
    wh = open_warehouse(spark, warehouse_root)
    seed_companies(wh, LandedFeeds(spark, landing).listed_companies)
    stream = PriceStream(spark, wh, wh.read("company"))
    return stream.run_available(landed_files(landing, "price_ticks"), landed_files(landing, "cap_feed"),
                                checkpoint or scratch_folder(spark, "price-stream-checkpoint"))
