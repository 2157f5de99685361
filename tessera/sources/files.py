"""Other landed inputs: delimited text files, raw text, the ticker map, wide price frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
             skip_rows: int = 0, header: bool = True) -> DataFrame:
    """Delimited files with a declared schema; quoted fields and a leading BOM are handled.

    With ``skip_rows`` (a preamble before the header), lines are read as text,
    numbered per file, the preamble dropped and the rest parsed with
    ``from_csv`` -- still one distributed pass.
    """
    if skip_rows == 0:
        return (spark.read.schema(schema).option("header", header).option("sep", sep)
                .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").csv(path))
    lines = spark.read.text(path).select(F.input_file_name().alias("_file"), "value")
    numbered = lines.withColumn("_n", F.monotonically_increasing_id())
    first = numbered.groupBy("_file").agg(F.min("_n").alias("_first"))
    body = (numbered.join(first, "_file")
            .filter(F.col("_n") >= F.col("_first") + skip_rows + (1 if header else 0)))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = body.select(F.from_csv("value", ddl, {"sep": sep}).alias("r"))
    return parsed.select("r.*")


def read_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """Raw text: one row per line (``value``), or one row per file with ``whole``."""
    return spark.read.text(path, wholetext=whole)


def read_ticker_map(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object of ticker to company id as rows (ticker, company_id).

    A missing file gives an empty map rather than an error.
    """
    from tessera.sources.warehouse import path_exists
    if not path_exists(spark, path):
        return spark.createDataFrame([], "ticker string, company_id long")
    raw = spark.read.text(path, wholetext=True)
    mapping = F.from_json("value", "map<string,bigint>")
    return raw.select(F.explode(mapping).alias("ticker", "company_id"))


def long_price_ticks(wide: DataFrame, date_col: str = "Date", batch_id: int = 0,
                     fetched_at: str | None = None) -> DataFrame:
    """A wide provider frame (one ``Field_TICKER`` column per series) as long price ticks.

    The result has the landed ``price_ticks`` shape, so the batch load's
    rules (averaging, rejection, landing order) apply unchanged.
    """
    series = [c for c in wide.columns if c != date_col]
    quoted = [f"`{c}`" for c in series]
    long = wide.unpivot([date_col], quoted, "series", "value")
    when = F.to_timestamp_ntz(F.lit(fetched_at)) if fetched_at else F.localtimestamp()
    return long.select(F.lit(batch_id).cast("long").alias("batch_id"), when.alias("fetched_at"),
                       F.col(date_col).cast("date").alias("trade_date"), "series",
                       F.col("value").cast("double").alias("value"))
