"""WARC archives as a Spark data source, for reading and writing.

    use_warc(spark)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

A read plans one partition for each file.  It parses a record's headers first.  The
payloads of records that the pushed filters on header columns rule out, and all payloads
if none are asked for (option ``payload`` = ``false``), are not decompressed beyond what
is read with the headers.  Each record is a gzip member whose extra field holds its size,
so that the next one is found without inflating it, and a header holds its payload's;
archives by other writers are read as well, only slower.
"""

from __future__ import annotations

import datetime
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage,
)

from tessera.llm.exact_dedup import repeat_filter, with_repeats
from tessera.session import materialized, scratch_folder

#: ``payload_bytes`` and ``payload_digest`` (SHA-256, hex) are of the full payload, also
#: for revisit records, which hold none.
SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "refers_to string, payload_bytes long, payload binary")
_COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]

#: Smaller payloads are always stored, as a reference would save nothing.
LEAST_SHARED_BYTES = 100

_SIZE_FIELD = b"SZ"  # gzip extra field: size of the whole member
_PAYLOAD_SIZE = "WARC-Payload-Bytes"  # header of our own, which other readers ignore
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20


class WarcSource(DataSource):
    """A folder of ``.warc.gz`` files, one row for each record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true", schema.names)

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode 'append'")
        return WarcWriter(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Make format ``warc`` known to a session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool, names: list[str]):
        self.path, self.payload, self.names = path, payload, names
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        """Take equality and list filters on header columns; Spark applies the rest."""
        for one in filters:
            column = one.attribute[0] if len(getattr(one, "attribute", ())) == 1 else None
            if isinstance(one, (EqualTo, In)) and column in _COLUMNS[:5]:
                values = set(one.value) if isinstance(one, In) else {one.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield one

    def partitions(self):
        store, folder = _open(self.path)
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
        return [InputPartition(f.path) for f in found if f.path.endswith(".warc.gz")] or [InputPartition(None)]

    def read(self, partition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        store, _ = _open(self.path)
        rows, held = [], 0
        with store.open_input_file(partition.value) as file:
            for headers, body in read_records(file):
                row = _header_columns(headers)
                if any(row[c] not in values for c, values in self.wanted.items()):
                    continue
                if self.payload or row["payload_bytes"] is None:
                    row |= _http_columns(body(True), row["record_type"], self.payload)
                rows.append(row)
                held += len(row["payload"] or b"")
                if held > _BATCH_BYTES or len(rows) == 10_000:
                    yield self._batch(rows)
                    rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays(
            [pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in self.names], self.names)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file under a name of its own; the commit gives it its final one."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator) -> WriterCommitMessage:
        store, folder = _open(self.path)
        store.create_dir(folder, recursive=True)
        message = WriterCommitMessage()
        message.file = None
        sink = None
        for batch in iterator:
            for row in batch.to_pylist():
                if sink is None:
                    message.file = f"{folder}/part-{uuid.uuid4().hex}.warc.gz.open"
                    sink = store.open_output_stream(message.file, compression=None)
                sink.write(gzip_member(format_record(row)))
        if sink is not None:
            sink.close()
        return message

    def commit(self, messages) -> None:
        store, _ = _open(self.path)
        for message in messages:
            if message is not None and message.file:
                store.move(message.file, message.file.removesuffix(".open"))

    def abort(self, messages) -> None:
        store, _ = _open(self.path)
        for message in messages:
            if message is not None and message.file:
                store.delete_file(message.file)


def gzip_member(data: bytes) -> bytes:
    """Compress a record to a gzip member that states its own size."""
    deflate = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    head = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
    size = len(head) + 10 + len(body) + 8
    return (head + struct.pack("<H2sHI", 8, _SIZE_FIELD, 4, size) + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def read_records(file) -> Iterator[tuple[dict[str, str], object]]:
    """Each record's headers, and a function that inflates its block (or, if false, only its start)."""
    at, end = 0, file.size()
    while at < end:
        file.seek(at)
        head = file.read(20)
        size = None
        if head[3] & 4 and head[12:14] == _SIZE_FIELD:
            size = struct.unpack("<I", head[16:20])[0]
        inflate = zlib.decompressobj(31)
        data = inflate.decompress(head)
        while b"\r\n\r\n" not in data and not inflate.eof:
            data += inflate.decompress(file.read(4096))
        top, _, start = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in top.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
        length = int(headers.get("Content-Length", 0))

        def body(whole: bool, start=start, inflate=inflate, length=length) -> bytes:
            parts, held = [start], len(start)
            while whole and held < length and not inflate.eof:
                parts.append(inflate.decompress(file.read(1 << 16)))
                held += len(parts[-1])
            return b"".join(parts)[:length]

        before = at
        yield headers, body
        if size is None:
            while not inflate.eof:
                inflate.decompress(file.read(1 << 16))
            size = file.tell() - len(inflate.unused_data) - before
        at = before + size


def format_record(row: dict) -> bytes:
    """A response record with its payload, or a revisit record that refers to one."""
    payload = row["payload"] or b""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    block = http + (payload if row["record_type"] == "response" else b"")
    headers = [
        "WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {datetime.datetime.now(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}", f"{_PAYLOAD_SIZE}: {row['payload_bytes']}"]
    if row["target_uri"]:
        headers.append("WARC-Target-URI: " + " ".join(row["target_uri"].split()))
    if row["refers_to"]:
        headers += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {_REVISIT}"]
    headers += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _header_columns(headers: dict[str, str]) -> dict:
    size = headers.get(_PAYLOAD_SIZE, "")
    return {"record_id": headers.get("WARC-Record-ID", "").strip("<>"), "record_type": headers.get("WARC-Type"),
            "target_uri": headers.get("WARC-Target-URI"),
            "payload_digest": headers.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None,
            "refers_to": headers.get("WARC-Refers-To", "").strip("<>") or None,
            "payload_bytes": int(size) if size.isdecimal() else None, "payload": None}


def _http_columns(block: bytes, record_type: str | None, payload: bool) -> dict:
    if record_type not in ("response", "revisit"):
        return {"payload": block if payload else None, "payload_bytes": len(block) if payload else None}
    top, _, rest = block.partition(b"\r\n\r\n")
    length = next((int(line.split(b":")[1]) for line in top.split(b"\r\n")
                   if line.lower().startswith(b"content-length:")), None)
    return {"payload": rest if payload and record_type == "response" else None, "payload_bytes": length}


def archive_pages(pages: DataFrame, folder: str | None = None, *, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Write one record for each page and return the archives' records.

    Of equal pages of at least ``LEAST_SHARED_BYTES`` bytes, the one with the smallest id
    is stored and the others refer to it; smaller pages are all stored.  Null pages count
    as empty; a null url is left out.  Pages without an id are stored, with an empty one, and
    so is each row that repeats the id and content of a stored page.  ``folder`` defaults to a new
    one under the session's checkpoint folder.
    """
    spark = pages.sparkSession
    folder = folder or scratch_folder(spark, "warc")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    shared = materialized(rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("id", "digest"))
    first = (shared.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    again = shared.join(first, "digest").where("id <> first_id").selectExpr(
        "id AS id", "digest AS digest", "first_id").distinct()

    # Pages that surely have no copy are written where they are read.
    looked_up = with_repeats(rows, repeat_filter(shared))
    single = looked_up.where("NOT maybe_repeated")
    several = looked_up.where("maybe_repeated").join(again, ["id", "digest"], "left")
    known = F.col("first_id").isNotNull()
    name = "concat('urn:page:', coalesce(cast({} AS string), ''))".format
    records = single.unionByName(several, allowMissingColumns=True).select(
        F.expr(name("id")).alias("record_id"), F.when(known, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.col("digest").alias("payload_digest"),
        F.when(known, F.expr(name("first_id"))).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(~known, F.col("payload")).alias("payload"))
    use_warc(spark)
    records.write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").load(folder)


def payload_digest(payload: bytes) -> str:
    """SHA-256 as the archives state it."""
    return hashlib.sha256(payload).hexdigest()
