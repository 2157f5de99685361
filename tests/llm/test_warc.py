"""Archives: an exact round trip, references between equal pages, and filters on headers."""

import gzip
import io

import pyarrow as pa

from tessera.llm import warc
from tessera.llm.exact_dedup import with_repeats
from tessera.llm.warc import archive_pages, format_record, gzip_member, payload_digest, read_records


def test_round_trip(spark, tmp_path):
    same, small = "é" * 60, "x" * 99
    rows = [(3, "http://a.example/", same), (1, None, same), (2, "http://b.example/\r\nX: 1", same), (4, "", small),
            (5, "u", small), (6, "u", None), (7, "u", ""), (8, "u", "long \r\n\r\n" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS payload")
    found = {r["record_id"]: r for r in archive_pages(pages, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        data, r = (html or "").encode(), found[f"urn:page:{i}"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), payload_digest(data))
        again = html == same and i != 1
        assert r["record_type"] == ("revisit" if again else "response")
        assert r["refers_to"] == ("urn:page:1" if again else None)
        assert r["payload"] == (None if again else data)

    source = spark.read.format("warc").option("payload", "false").load(str(tmp_path))
    some = source.where("record_type = 'revisit' AND payload_bytes > 1").collect()
    assert sorted(r["record_id"] for r in some) == ["urn:page:2", "urn:page:3"]
    assert {r["payload"] for r in source.collect()} == {None}


def test_archives_of_other_writers_are_read():
    row = {"record_id": "a", "record_type": "response", "target_uri": "u", "payload_digest": "d", "refers_to": None,
           "payload": b"text" * 9000, "payload_bytes": 36000}
    data = gzip.compress(format_record(row)) + gzip_member(format_record(row)) + gzip.compress(format_record(row))
    blocks = [body(i != 1) for i, (_, body) in enumerate(read_records(pa.PythonFile(io.BytesIO(data), "r")))]
    assert len(blocks) == 3 and blocks[0] == blocks[2] and blocks[0].endswith(row["payload"])


def test_payloads_not_asked_for_are_not_inflated(tmp_path, monkeypatch):
    rows = [{"record_id": str(i), "record_type": kind, "target_uri": "u", "payload_digest": "d", "refers_to": None,
             "payload": b"text" * 9000, "payload_bytes": 36000} for i, kind in enumerate(("response", "revisit"))]
    file = tmp_path / "a.warc.gz"
    file.write_bytes(b"".join(gzip_member(format_record(row)) for row in rows))
    inflated = []

    def watched(file):
        for headers, body in read_records(file):
            yield headers, lambda whole, body=body: inflated.append(whole) or body(whole)

    monkeypatch.setattr(warc, "read_records", watched)
    for payload, bodies in ((False, []), (True, [True, True])):
        reader = warc.WarcReader(str(tmp_path), payload, ["record_id", "payload_bytes", "payload"])
        found = [r for part in reader.partitions() for batch in reader.read(part) for r in batch.to_pylist()]
        assert [(r["record_id"], r["payload_bytes"]) for r in found] == [("0", 36000), ("1", 36000)]
        assert [r["payload"] for r in found] == [rows[0]["payload"] if payload else None, None]
        assert inflated == bodies


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_pages(pages, str(tmp_path)).count() == 0


def test_only_possible_repeats_are_shuffled(spark, tmp_path, monkeypatch):
    """Of many different pages and one pair of equal ones, few reach the join that seeks references."""
    pages = spark.range(3000).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(concat('page ', if(id = 7, 9, id), ' '), 30) AS html")
    looked_up = []

    def watched(*args):
        looked_up.append(with_repeats(*args))
        return looked_up[-1]

    monkeypatch.setattr(warc, "with_repeats", watched)
    found = archive_pages(pages, str(tmp_path)).where("record_type = 'revisit'").collect()
    assert [(r["record_id"], r["refers_to"]) for r in found] == [("urn:page:9", "urn:page:7")]
    assert 2 <= looked_up[0].where("maybe_repeated").count() < 300
