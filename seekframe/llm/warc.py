"""Web archives (WARC files) as a Spark data source.

``spark.dataSource.register(WarcSource)`` makes the format ``warc`` known;
:func:`read_archives` does so and reads a folder.  Small files share a task.
Filters on header columns go to the reader: it parses a record's headers first
and passes over the payload of a record that nobody asked for.

Each record is a gzip member of its own, as readers of such files expect.  The
writer notes the member's size in its header, in an extra field that other
readers ignore, so that passing over a payload takes a seek instead of
decompressing it.  Files without that field, whole files in one member and
files that are not compressed are read as well.

A task that runs again writes files of other names, and only files named by a
finished write are read, so lost executors leave no gap or repeat.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage,
)

from seekframe.llm.tables import join_facts, shared_file

#: Columns that come from a record's headers, and the header of each.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes bigint, payload binary"
#: Profile of a revisit whose payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MEMBER = struct.Struct("<4BI2BH2BHQ")  # magic, method, flags, time, level, system, extra size, field name, field size, member size
FIELD = (ord("L"), ord("X"))
CHUNK = 1 << 16
TASK_BYTES = 128 << 20
BATCH_BYTES = 8 << 20


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member that says how long it is."""
    squeezed = zlib.compress(data, 1, wbits=-15)
    size = MEMBER.size + len(squeezed) + 8
    head = MEMBER.pack(0x1F, 0x8B, 8, 4, 0, 0, 255, 12, *FIELD, 8, size)
    return head + squeezed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def member_size(head: bytes) -> int | None:
    """The size a gzip member gives for itself, if it does."""
    if len(head) < MEMBER.size:
        return None
    one, two, _, flags, _, _, _, _, first, second, length, size = MEMBER.unpack_from(head)
    return size if (one, two) == (0x1F, 0x8B) and flags & 4 and (first, second, length) == (*FIELD, 8) else None


class Content:
    """The decompressed bytes of an archive, read in order or passed over."""

    def __init__(self, source):
        self.source, self.held, self.at = source, b"", 0
        self.inflate, self.next_member = None, None
        first = source.read(CHUNK)
        self.packed = first[:2] == b"\x1f\x8b"
        self.raw = first  # read but not decompressed yet

    def more(self) -> bool:
        """Hold more bytes; false at the end."""
        if not self.packed:
            new, self.raw = self.raw or self.source.read(CHUNK), b""
        else:
            new = b""
            while not new:
                if not self.raw:
                    self.raw = self.source.read(CHUNK)
                    if not self.raw:
                        break
                if self.inflate is None:
                    begin = self.source.tell() - len(self.raw)
                    if len(self.raw) < MEMBER.size:
                        self.raw += self.source.read(CHUNK)
                    size = member_size(self.raw)
                    self.inflate, self.next_member = zlib.decompressobj(31), size and begin + size
                new = self.inflate.decompress(self.raw, 4 * CHUNK)
                self.raw = self.inflate.unconsumed_tail
                if self.inflate.eof:
                    self.raw, self.inflate = self.inflate.unused_data, None
        self.held, self.at = self.held[self.at :] + new, 0
        return bool(new)

    def line(self) -> bytes:
        """The next line without its end; empty at the end of the file."""
        while (end := self.held.find(b"\n", self.at)) < 0:
            if not self.more():
                end = len(self.held)
                break
        found, self.at = self.held[self.at : end], min(end + 1, len(self.held))
        return found.rstrip(b"\r")

    def ended(self) -> bool:
        return self.at == len(self.held) and not self.more()

    def read(self, size: int) -> bytes:
        parts = []
        while size > 0 and (self.at < len(self.held) or self.more()):
            parts.append(self.held[self.at : self.at + size])
            self.at += len(parts[-1])
            size -= len(parts[-1])
        return b"".join(parts)

    def skip(self, size: int) -> None:
        """Pass over ``size`` bytes, the rest of a record."""
        if self.next_member and self.inflate:  # the record is a member of known size
            self.source.seek(self.next_member)
            self.held, self.at, self.raw, self.inflate = b"", 0, b"", None
            return
        passed = min(size, len(self.held) - self.at)
        self.at += passed
        if size > passed and not self.packed:
            self.source.seek(self.source.tell() - len(self.raw) + size - passed)
            self.held, self.at, self.raw = b"", 0, b""
        while self.packed and size > passed and self.more():
            step = min(size - passed, len(self.held))
            self.at, passed = step, passed + step


def headers(content: Content) -> dict[str, str]:
    """Header lines up to the next empty one, by name in lower case."""
    found = {}
    while line := content.line():
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found[name.strip().lower()] = value.strip()
    return found


def records(source, accept=lambda row: True, with_payload: bool = True) -> Iterator[dict]:
    """Records of an open archive whose header columns ``accept`` takes."""
    content = Content(source)
    while not content.ended():
        if not content.line().startswith(b"WARC/"):
            continue  # the empty lines after a record
        found = headers(content)
        row = {column: found.get(header.lower()) for column, header in HEADERS.items()}
        left = int(found.get("content-length") or 0)
        if not accept(row):
            content.skip(left)
            continue
        length = left
        if found.get("content-type", "").startswith("application/http"):
            block = Block(content, left)
            block.line()
            told = headers(block).get("content-length") or ""
            left = block.left
            length = int(told) if row["record_type"] == "revisit" and told.isdecimal() else left
        row["payload_bytes"] = length
        if with_payload and row["record_type"] != "revisit":
            row["payload"] = content.read(left)
        else:
            row["payload"] = None
            content.skip(left)
        yield row


class Block:
    """Lines of a record's content, never beyond its end."""

    def __init__(self, content: Content, size: int):
        self.content, self.left = content, size

    def line(self) -> bytes:
        if self.left <= 0:
            return b""
        while self.content.held.find(b"\n", self.content.at) < 0 and len(self.content.held) - self.content.at < self.left and self.content.more():
            pass
        end = self.content.held.find(b"\n", self.content.at, self.content.at + self.left)
        found = self.content.read((end + 1 - self.content.at) if end >= 0 else self.left)
        self.left -= len(found)
        return found.rstrip(b"\r\n")


class Files(InputPartition):
    def __init__(self, files: list[str]):
        super().__init__(files)


def holds(row: dict, wanted: Filter) -> bool:
    """Whether a header column passes a filter that the reader took over."""
    value = row[wanted.attribute[0]]
    if value is None:
        return False
    if isinstance(wanted, EqualTo):
        return value == wanted.value
    if isinstance(wanted, In):
        return value in wanted.value
    return isinstance(wanted, IsNotNull) or value.startswith(wanted.value)


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, with_payload: bool):
        self.folder, self.with_payload, self.filters = folder, with_payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for wanted in filters:
            if isinstance(wanted, (EqualTo, In, IsNotNull, StringStartsWith)) and len(wanted.attribute) == 1 and wanted.attribute[0] in HEADERS:
                self.filters.append(wanted)
            else:
                yield wanted

    def partitions(self) -> Sequence[InputPartition]:
        parts, size = [[]], 0
        for file, length in archive_files(self.folder):
            if parts[-1] and size + length > TASK_BYTES:
                parts.append([])
                size = 0
            parts[-1].append(file)
            size += length
        return [Files(files) for files in parts]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        fields = [(c, pa.string()) for c in HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
        rows, size = [], 0
        for file in partition.value:
            system, path = shared_file(file)
            with system.open_input_file(path) as source:
                for row in records(source, lambda row: all(holds(row, f) for f in self.filters), self.with_payload):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def archive_files(folder: str) -> list[tuple[str, int]]:
    """Archives in a folder and their sizes: those that finished writes name,
    or all where no such list lies in the folder; or the one file of that path."""
    system, path = shared_file(folder)
    if system.get_file_info(path).type == pafs.FileType.File:
        return [(folder, system.get_file_info(path).size)]
    held = {f.base_name: f.size for f in system.get_file_info(pafs.FileSelector(path))}
    lists = [name for name in held if name.startswith("_written-")]
    named = []
    for name in lists:
        with system.open_input_stream(f"{path}/{name}") as source:
            named += json.loads(source.read())
    return [(f"{folder}/{name}", held[name]) for name in sorted(named if lists else held) if re.search(r"\.warc(\.gz)?$", name)]


class Written(NamedTuple):
    names: list[str]


class WrittenFiles(WriterCommitMessage, Written):
    """Names of the files a task wrote."""


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        names, sink, now = [], None, dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        system, path = shared_file(self.folder)
        for batch in iterator:
            for row in batch.to_pylist():
                if sink is None or sink.tell() > TASK_BYTES:
                    if sink:
                        sink.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    system.create_dir(path, recursive=True)
                    sink = system.open_output_stream(f"{path}/{names[-1]}", compression=None)
                    about = {"record_type": "warcinfo", "record_id": f"<urn:uuid:{uuid.uuid4()}>", "date": now}
                    sink.write(gzip_member(record(about, b"format: WARC File Format 1.1\r\n", "application/warc-fields")))
                sink.write(gzip_member(page_record(row | {"date": row.get("date") or now})))
        if sink:
            sink.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, path = shared_file(self.folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/_written-{uuid.uuid4().hex}.json") as sink:
            sink.write(json.dumps([name for m in messages if m for name in m.names]).encode())

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Nothing to undo: files that no finished write names are not read."""


def record(row: dict, block: bytes, content_type: str) -> bytes:
    lines = ["WARC/1.1", *(f"{header}: {header_value(row[column])}" for column, header in HEADERS.items() if row.get(column) is not None)]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def header_value(text: str) -> str:
    """Text that keeps to its header line: white space and control characters by their codes."""
    return re.sub(r"[\x00-\x20\x7f-\x9f  ]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), text)


def page_record(row: dict) -> bytes:
    """A response with its payload, or a revisit with that of another record left out."""
    payload = row.get("payload") or b""
    size = row["payload_bytes"] if row.get("payload_bytes") is not None else len(payload)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    return record(row, head + (b"" if row["record_type"] == "revisit" else payload), "application/http; msgtype=response")


class WarcSource(DataSource):
    """Format ``warc``.  Option ``payload`` set to ``false`` leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], str(self.options.get("payload", "true")).lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write to a new one")
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, *, payload: bool = True) -> DataFrame:
    """Records of the archives in a folder or of one file: header columns,
    ``payload_bytes`` (of a revisit: those of the record it refers to) and
    ``payload``, null for revisits or without ``payload``.

    Turns on filter pushdown for Python data sources in the session.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_pages(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 1000) -> None:
    """Archive every row of ``pages`` under ``folder``, a payload of
    ``least_bytes`` or more once: of records with equal payloads that with the
    largest key (an integer) is a response, the others are revisits of it.

    A null text is an empty payload.  Repeated rows are archived each; where
    several have the largest key, all of them are responses.  A null key sorts
    below all others.  Other columns are ignored; an empty table writes no archive.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    rows = pages.select(F.col(key).cast("bigint").alias("key"), F.col(url).cast("string").alias("target_uri"), F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("bigint")})
    same = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1").agg(F.max("key").alias("latest"), F.count("*").alias("times")).where("times > 1")
    known = join_facts(rows, same, "sha1", "times")
    revisits = F.col("latest").isNotNull() & (F.col("key").isNull() | (F.col("key") < F.col("latest")))
    named = lambda c: F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    known.select(
        F.when(revisits, "revisit").otherwise("response").alias("record_type"), named("key").alias("record_id"), "target_uri", F.lit(None).cast("string").alias("date"),
        F.when(revisits, named("latest")).alias("refers_to"), F.concat(F.lit("sha1:"), "sha1").alias("payload_digest"), "payload_bytes",
        F.when(~revisits, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(folder)


def archived_payloads(spark: SparkSession, folder: str, *, key: str = "page_id") -> DataFrame:
    """What archives written by :func:`write_pages` hold, a row for each page:
    ``key``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and
    ``refers_to``.  Size and digest of a response are worked out from its
    payload, those of a revisit are its headers'."""
    number = lambda c: F.regexp_extract(c, "^<urn:x-page:(.*)>$", 1).try_cast("bigint")
    responses = read_archives(spark, folder).where("record_type = 'response'").withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.length("payload").cast("bigint")})
    revisits = read_archives(spark, folder, payload=False).where("record_type = 'revisit'").withColumn("payload_digest", F.substring_index("payload_digest", ":", -1))
    both = responses.drop("payload").unionByName(revisits.drop("payload"))
    return both.select(number("record_id").alias(key), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
