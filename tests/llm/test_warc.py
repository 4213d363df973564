"""Web archives: round trips, files of other writers, and filters in the reader.  All pages are made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

import pytest

from seekframe.llm import warc

PAGES = "page_id bigint, url string, html string, payload string, sha1 string"


def test_pages_round_trip(spark, tmp_path):
    long, other = "é" * 600, "y" * 999
    texts = {1: long, 2: None, 3: long, 4: "", 5: "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n" * 40, 6: other, 7: other, 9: long, None: long, 10: "z" * 3_000_000}
    rows = [(i, f"http://a/{i}\r\nX: y ", t, "p", "s") for i, t in texts.items()] + [(9, None, long, "p", "s")]
    folder = f"file://{tmp_path}/archive"
    warc.write_pages(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    got = sorted(map(tuple, warc.archived_payloads(spark, folder).collect()), key=repr)
    want = []
    for i, _, t, _, _ in rows:
        data = (t or "").encode()
        revisit = t == long and i != 9
        want.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None))
    assert got == sorted(want, key=repr)
    read = warc.read_archives(spark, folder)
    assert read.where("record_type = 'response' and record_id = '<urn:x-page:5>'").first().payload == texts[5].encode()
    assert read.where("record_id = '<urn:x-page:1>'").first().target_uri == "http://a/1%0D%0AX:%20y%20"
    assert read.where("refers_to is not null and payload_bytes > 5").count() == 3
    assert read.where("record_type in ('warcinfo', 'x')").count() == len(list((tmp_path / "archive").glob("*.warc.gz")))


def test_no_pages(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    warc.write_pages(spark.createDataFrame([], PAGES), folder)
    assert warc.archived_payloads(spark, folder).count() == 0


def test_files_of_an_unfinished_write_are_not_read(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([(1, "u", "text", "", "")], PAGES), f"file://{tmp_path}")
    (tmp_path / "lost.warc.gz").write_bytes(b"half a file")
    assert warc.archived_payloads(spark, f"file://{tmp_path}").count() == 1


def foreign(n: int) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + b"line\n" * (n * 30_000)
    head = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:{n}>\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


@pytest.mark.parametrize("kind", ["plain", "members", "whole"])
def test_archives_of_other_writers(kind):
    parts = [foreign(n) for n in range(5)]
    data = {"plain": b"".join(parts), "members": b"".join(map(gzip.compress, parts)), "whole": gzip.compress(b"".join(parts))}[kind]
    got = list(warc.records(io.BytesIO(data)))
    assert [(r["record_id"], r["payload_bytes"], len(r["payload"])) for r in got] == [(f"<urn:uuid:{n}>", 150_000 * n, 150_000 * n) for n in range(5)]
    got = list(warc.records(io.BytesIO(data), lambda row: row["record_id"] in ("<urn:uuid:2>", "<urn:uuid:4>"), with_payload=False))
    assert [(r["record_id"], r["payload_bytes"], r["payload"]) for r in got] == [("<urn:uuid:2>", 300_000, None), ("<urn:uuid:4>", 600_000, None)]


class Counted(io.BytesIO):
    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


def test_unwanted_payloads_are_passed_over():
    row = {"record_type": "response", "record_id": "a", "payload": os.urandom(2_000_000)}
    source = Counted(b"".join(warc.gzip_member(warc.page_record(row)) for _ in range(4)))
    assert gzip.decompress(source.getvalue()).count(b"WARC/1.1\r\n") == 4
    assert list(warc.records(source, lambda row: False)) == []
    assert source.taken < 1_000_000
