"""Replace partitions of stored tables so that a stop at any moment loses no row.

Overwriting a partition first deletes its files and then moves the new ones in; a job that
ends in between would lose the rows that only the old files had.  So the partitions' whole
next state is written aside first, with a plan that says where it belongs.  Only then is it
copied over, and marked as applied.  A later run that finds a plan without that mark copies
the state again, which gives the same result as often as it is done.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it wants it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def write_ranged(rows: DataFrame, path: str, parts: list[str], order: list[str], mode: str,
                 partitions: str = "dynamic") -> None:
    """Write ``rows`` so that each file holds a range of ``order`` within its partition.

    Statistics of a file or row group then rule most of them out for one company or a few days.
    An overwrite replaces the ``partitions`` that get rows (``dynamic``) or all (``static``).
    """
    if parts or order:
        rows = rows.repartitionByRange(*parts, *order).sortWithinPartitions(*parts, *order)
    writer = rows.write.mode(mode).option("partitionOverwriteMode", partitions if parts else "static")
    (writer.partitionBy(*parts) if parts else writer).parquet(path)


class Replacements:
    """Replacements of tables that lie under one root, made by one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._made: list[str] = []

    def replace(self, table: str, rows: DataFrame, parts: list[str] = (), values: list[tuple] = (),
                order: list[str] = ()) -> None:
        """Replace the partitions of ``table`` that ``values`` lists by ``rows``, which all lie in these.

        A listed partition without rows ends up empty.  Without ``parts`` the whole table is
        replaced.  ``rows`` may be computed from the table.
        """
        folder = f"{self.root}/_next/{uuid.uuid4().hex[:12]}"
        self._made.append(folder)
        rows.write.parquet(f"{folder}/rows")
        self._note(f"{folder}/plan", json.dumps(
            {"table": table, "parts": list(parts), "values": [list(v) for v in values], "order": list(order)}))
        self._apply(folder)

    def resume(self) -> list[str]:
        """Finish what a stopped run had planned; returns the tables concerned."""
        finished = []
        for name in child_names(self.spark, f"{self.root}/_next"):
            folder = f"{self.root}/_next/{name}"
            found = child_names(self.spark, folder)
            if "plan" in found and "applied" not in found:
                finished.append(self._apply(folder))
        return finished

    def made(self) -> list[str]:
        """Folders that this object wrote and that are no longer needed; each is named once."""
        made, self._made = self._made, []
        return made

    def _note(self, path: str, text: str) -> None:
        """Write a small file under another name first, so that it is there whole or not at all."""
        fs, target = file_system(self.spark, path)
        _, draft = file_system(self.spark, f"{path}-draft")
        out = fs.create(draft, True)
        out.write(bytearray(text.encode()))
        out.close()
        fs.rename(draft, target)

    def _apply(self, folder: str) -> str:
        plan = json.loads(self.spark.read.text(f"{folder}/plan", wholetext=True).first()[0])
        rows, parts, path = self.spark.read.parquet(f"{folder}/rows"), plan["parts"], f"{self.root}/{plan['table']}"
        write_ranged(rows, path, parts, plan["order"], "overwrite")
        if parts:
            # An overwrite leaves a partition alone that gets no row: empty it here.
            filled = {tuple(r) for r in rows.select(*parts).distinct().collect()}
            columns = StructType([f for f in rows.schema.fields if f.name not in parts])
            for values in {tuple(v) for v in plan["values"]} - filled:
                place = "/".join(f"{p}={v}" for p, v in zip(parts, values))
                if path_exists(self.spark, f"{path}/{place}"):
                    self.spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{place}")
        self._note(f"{folder}/applied", "")
        return plan["table"]

