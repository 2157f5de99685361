"""The parquet warehouse: seven fixed-schema tables under one root folder.

Tables are plain parquet datasets, partitioned by month where they are daily
(``price``, ``multiple``) or by period year (``financial``), with files that
each hold a range of companies and days.  Parquet cannot enforce keys or run
``UPDATE``/``MERGE``, so:

- keys and foreign keys are checked as queries before a write
  (``tessera.operators.quality``);
- an upsert or a delete computes the next state of only the partitions it
  touches, stores it aside and then replaces exactly those partitions
  (``tessera.sources.replacement``).  There is one writer at a time.  After a
  stop, ``resume`` finishes the replacement that was under way, so no stored row
  is lost; re-running the stopped job then ends in the same state as an
  undisturbed run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera import schemas
from tessera.sources.replacement import (
    Replacements, child_names, file_system, path_exists, write_ranged,
)

# Date column from which each table's derived ``month`` partition (yyyymm) is taken.
_MONTH_SOURCE = {"price": "date", "multiple": "date_of_price"}

# Range of rows in each written file, within the partition.
_FILE_ORDER = {"price": ("company_id", "date"), "multiple": ("company_id", "date_of_price"),
               "financial": ("company_id", "period_month"), "ratio": ("company_id", "period_year")}

# Provenance kept beside each stored price row: the batch that wrote it, so a
# later upsert (or a late, older batch) is ordered against it correctly.
PRICE_PROVENANCE = (StructField("src_fetched_at", schemas.TimestampNTZType()),
                    StructField("src_batch_id", schemas.LongType()))


def month_of(day: str | Column) -> Column:
    """The calendar month of a date as one number, such as 202501."""
    return F.year(day) * 100 + F.month(day)


def _remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = file_system(spark, path)
    fs.delete(hadoop_path, True)


class Warehouse:
    """Fixed-schema parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []
        self.replacements = Replacements(spark, self.root)

    # ------------------------------------------------------------ staging
    def staging_path(self, label: str) -> str:
        """A new staging folder for this run; ``discard_staging`` removes it later."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        self._staged.append(path)
        return path

    def discard_staging(self) -> None:
        """Remove the staging folders this object made, once their rows are written.

        Only folders created by this object in this run are removed; call it when
        no returned DataFrame reads from them any more.
        """
        self._staged += self.replacements.made()
        while self._staged:
            _remove(self.spark, self._staged.pop())

    # ------------------------------------------------------------ layout
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> StructType:
        schema, _ = schemas.WAREHOUSE[name]
        if name == "price":
            return StructType(list(schema.fields) + list(PRICE_PROVENANCE))
        return schema

    def partitions(self, name: str) -> tuple[str, ...]:
        return schemas.WAREHOUSE[name][1]

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    # ------------------------------------------------------------ create
    def create(self, name: str) -> bool:
        """Create an empty table if absent; True when created.

        An empty table is one file without rows, so any reader finds its columns.
        """
        if self.exists(name):
            return False
        self._no_rows(self._stored_schema(name)).write.parquet(self.path(name))
        return True

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def partition_values(self, name: str) -> set[str]:
        """Names of the table's top-level partition folders, e.g. ``{'month=202401'}``."""
        return {n for n in child_names(self.spark, self.path(name)) if "=" in n}

    def resume(self) -> list[str]:
        """Finish a write that a stopped run left half done; for writers, before they read."""
        return self.replacements.resume()

    def create_all(self) -> list[str]:
        return [name for name in schemas.WAREHOUSE if self.create(name)]

    # ------------------------------------------------------------ read
    def read(self, name: str, with_provenance: bool = False) -> DataFrame:
        """The table with its declared column order; derived partitions dropped."""
        schema = self.schema(name)
        df = self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))
        cols = [f.name for f in schema.fields]
        if name == "price" and not with_provenance:
            cols = [f.name for f in schemas.PRICE.fields]
        return df.select(*cols)

    def read_partitions(self, name: str, values: list, with_provenance: bool = False) -> DataFrame:
        """Rows of the partitions in ``values`` (only those folders are read)."""
        df = self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))
        cols = [f.name for f in self.schema(name).fields]
        if name == "price" and not with_provenance:
            cols = [f.name for f in schemas.PRICE.fields]
        return df.filter(F.col(self.partitions(name)[0]).isin(*values)).select(*cols)

    def read_range(self, name: str, col: str, lo, hi) -> DataFrame:
        """Rows with ``lo <= col <= hi`` (both inclusive).

        For a date column that feeds the month partition, the matching months
        are filtered too, so only those partition folders are listed and read.
        """
        df = self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))
        cond = F.col(col).between(F.lit(lo), F.lit(hi))
        if _MONTH_SOURCE.get(name) == col:
            cond = cond & F.col("month").between(*(month_of(F.lit(day).cast("date")) for day in (lo, hi)))
        cols = [f.name for f in self.schema(name).fields]
        if name == "price":
            cols = [f.name for f in schemas.PRICE.fields]
        return df.filter(cond).select(*cols)

    # ------------------------------------------------------------ write
    def _with_partitions(self, name: str, df: DataFrame) -> DataFrame:
        for p in self.partitions(name):
            if p not in df.columns:
                df = df.withColumn(p, month_of(_MONTH_SOURCE[name]))
        return df

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        """Columns by name, cast to the declared types, in declared order."""
        cols = []
        for f in self.schema(name).fields:
            cols.append((F.col(f.name) if f.name in df.columns else F.lit(None))
                        .cast(f.dataType).alias(f.name))
        return self._with_partitions(name, df.select(*cols))

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        write_ranged(rows, self.path(name), list(self.partitions(name)), list(_FILE_ORDER.get(name, ())), mode)

    def append(self, name: str, df: DataFrame) -> None:
        self._write(name, self._conform(name, df), "append")

    def overwrite(self, name: str, df: DataFrame, derived: bool = False) -> None:
        """Replace the whole table; ``df`` may be computed from it.

        Rows ``derived`` from other stored tables alone are written without a copy
        aside, as running the job again brings them back.
        """
        rows, parts, order = self._conform(name, df), list(self.partitions(name)), list(_FILE_ORDER.get(name, ()))
        if derived:
            write_ranged(rows, self.path(name), parts, order, "overwrite", "static")
            return
        stored = [(int(v.split("=")[1]),) for v in self.partition_values(name)] if parts else []
        self.replacements.replace(name, rows, parts, stored, order)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` (conformed to the table) to a staging folder and read it back.

        Validation then runs on stored rows, and the final write does not
        recompute the plan.
        """
        staging = self.staging_path(name)
        self._conform(name, df).write.parquet(staging)
        return self.spark.read.schema(self._stored_schema(name)).parquet(staging)

    def replace_partitions(self, name: str, df: DataFrame, values: list) -> None:
        """Replace the partitions in ``values`` with the rows of ``df``, which lie in these.

        A partition without rows ends up empty.
        """
        self.replacements.replace(name, self._conform(name, df), self.partitions(name),
                                  [(v,) for v in values], _FILE_ORDER.get(name, ()))

    def upsert(self, name: str, incoming: DataFrame, keys: list[str], order: list[Column] | None = None,
               staged: bool = False) -> int:
        """Merge ``incoming`` into a partitioned table, rewriting only the partitions it touches.

        Per key, the incoming row replaces the stored one.  With ``order``
        (expressions over both sides), the row that sorts last wins instead and
        incoming wins ties, so applying an older batch after a newer one keeps
        the newer values.  ``incoming`` holds at most one row per key; say that it is
        ``staged`` if it only selects from stored rows, so that they are not written again.
        Returns the number of partitions written.
        """
        self.create(name)
        part, = self.partitions(name)
        new = self._conform(name, incoming) if staged else self.stage(name, incoming)
        touched = [r[0] for r in new.select(part).distinct().collect()]
        present = self.partition_values(name)
        overlapping = [v for v in touched if f"{part}={v}" in present]
        if not overlapping:
            # Nothing stored can be lost, so the rows go in without a copy aside.
            self._write(name, new, "append")
            return len(touched)
        stored = self.read_partitions(name, overlapping, with_provenance=True)
        both = stored.withColumn("_incoming", F.lit(0)).unionByName(
            new.select(*stored.columns).withColumn("_incoming", F.lit(1)))
        rank_order = [o.desc() for o in (order or [])] + [F.col("_incoming").desc()]
        w = Window.partitionBy(*keys).orderBy(*rank_order)
        merged = both.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
        self.replace_partitions(name, merged, touched)
        return len(touched)

    def delete(self, name: str, keys: DataFrame) -> int:
        """Delete the rows whose values in the columns of ``keys`` are there.

        Only partitions that hold such a row are read in full and rewritten.
        Returns the number of these (or 1 for a changed table without partitions).
        """
        stored = self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))
        hit, parts = stored.join(keys, keys.columns, "left_semi"), self.partitions(name)
        if not parts:
            if hit.isEmpty():
                return 0
            self.overwrite(name, self.read(name).join(keys, keys.columns, "left_anti"))
            return 1
        touched = [r[0] for r in hit.select(*parts).distinct().collect()]
        if touched:
            kept = self.read_partitions(name, touched, with_provenance=True)
            self.replace_partitions(name, kept.join(keys, keys.columns, "left_anti"), touched)
        return len(touched)

    def _stored_schema(self, name: str) -> StructType:
        """Schema of the files as laid out on disk: data columns, then partition columns."""
        schema = self.schema(name)
        parts = self.partitions(name)
        by_name = {f.name: f for f in schema.fields}
        return StructType(
            [f for f in schema.fields if f.name not in parts]
            + [by_name.get(p, StructField(p, schemas.IntegerType())) for p in parts])
