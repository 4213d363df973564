"""Token ids as bit-packed binary files.

Each id takes the fewest bits that hold every id of the vocabulary.  Ids are
packed in blocks; after the blocks a file holds the blocks' byte offsets, each
document's key and first id, and a fixed-size trailer.  A reader loads the
trailer and the tables, then any block on its own, and unpacks it with a few
numpy operations, so training jobs can read any range of ids at random.

Layout, all integers little-endian::

    blocks | block offsets u64 | document keys i64 | document starts u64 | trailer
    trailer: blocks u64, documents u64, ids u64, tables' offset u64, ids a block u32, bits u32, magic 8 bytes

Document starts count from the file's first id and end with the file's total.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from seekframe.llm.pieces import PieceEncoder, slices
from seekframe.llm.tables import bound_batches, lean, saved, shared_file
from seekframe.sources import storage

MAGIC = b"IDBLOCKS"
#: Stands between pieces that are encoded as one text, this many at a time.
MARK, RUN = " \x01 ", 100
TRAILER = struct.Struct("<QQQQII8s")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids at ``bits`` bits each, the first in the lowest bits; eight ids fill ``bits`` bytes."""
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    eights.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(eights), bits + 8), np.uint8)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        value = eights[:, i] << np.uint64(shift)
        for k in range((shift + bits + 7) // 8):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out[:, :bits].tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    eights = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.empty((len(eights), 8), np.uint32)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        value = np.zeros(len(eights), np.uint64)
        for k in range((shift + bits + 7) // 8):
            value |= eights[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, i] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count]


class TokenWriter:
    """Writes one file; documents are added in order."""

    def __init__(self, sink, bits: int, block_ids: int = 1 << 16):
        self.sink, self.bits, self.block_ids = sink, bits, block_ids // 8 * 8
        self.offsets, self.keys, self.starts = [0], [], [np.zeros(1, np.int64)]
        self.waiting, self.total = np.zeros(0, np.int32), 0

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.keys.append(keys)
        self.starts.append(self.total + np.cumsum(sizes))
        self.total += len(ids)
        self.waiting = np.concatenate([self.waiting, ids])
        while len(self.waiting) >= self.block_ids:
            self._put(self.waiting[: self.block_ids])
            self.waiting = self.waiting[self.block_ids :]

    def _put(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.sink.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> None:
        if len(self.waiting):
            self._put(self.waiting)
        keys = np.concatenate([np.zeros(0, np.int64), *self.keys]).astype("<i8")
        for table in (np.array(self.offsets, "<u8"), keys, np.concatenate(self.starts).astype("<u8")):
            self.sink.write(table.tobytes())
        self.sink.write(TRAILER.pack(len(self.offsets) - 1, len(keys), self.total, self.offsets[-1], self.block_ids, self.bits, MAGIC))


class TokenReader:
    """Random access to one file: ``keys``, ``starts`` and :meth:`ids`."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - TRAILER.size)
        blocks, documents, self.total, tables, self.block_ids, self.bits, magic = TRAILER.unpack(source.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        source.seek(tables)
        held = source.read(size - TRAILER.size - tables)
        self.offsets = np.frombuffer(held, "<u8", blocks + 1).astype(np.int64)
        self.keys = np.frombuffer(held, "<i8", documents, 8 * (blocks + 1))
        self.starts = np.frombuffer(held, "<u8", documents + 1, 8 * (blocks + 1 + documents)).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file, reading only their blocks."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, (end - 1) // self.block_ids
        self.source.seek(int(self.offsets[first]))
        data = self.source.read(int(self.offsets[last + 1] - self.offsets[first]))
        held = min(self.total, (last + 1) * self.block_ids) - first * self.block_ids
        return unpack(data, self.bits, held)[start - first * self.block_ids : end - first * self.block_ids]


class LibraryEncoder(PieceEncoder):
    """Encodes by the ``tokenizers`` library, without added special tokens, truncation or padding."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = self.ids("a b\nc") == [i for x in "abc" for i in self.ids(x)]
        self.fold = self.ids("The (DOG)") == self.ids("the (dog)")
        self.cut_plain = all(self.ids(x) == [i for part in re.findall("[A-Za-z]+|[^A-Za-z]+", x) for i in self.ids(part)] for x in ("a,B)", "the1st", "x=y_z.", "(ab)12-cd;"))
        mark = self.ids(MARK)
        self.mark = mark[0] if len(mark) == 1 and mark != self.ids("\x02") and self.ids(f"a{MARK}b") == self.ids("a") + mark + self.ids("b") else None
        self.top = max(self.tokenizer.get_vocab(with_added_tokens=True).values())

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [array("i", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode_list(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many pieces go to the library as one text, with a mark after each."""
        if self.mark is not None:
            runs = [MARK.join([*pieces[i : i + RUN], ""]) for i in range(0, len(pieces), RUN)]
            ids = np.frombuffer(b"".join(self.encode_pieces(runs)), np.int32)
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) == len(pieces):  # else a piece holds the mark itself
                return np.diff(ends, prepend=-1).astype(np.int32) - 1, np.delete(ids, ends)
        return super().encode_list(pieces)

    def encode(self, column: pa.Array) -> pa.Array:
        if self.by_piece:
            return super().encode(column)
        texts = column.cast(pa.string()).fill_null("").to_pylist()
        return pa.array([x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], pa.large_list(pa.int32()))


_encoders: dict[str, LibraryEncoder] = {}

FILES = "file string, documents bigint, ids bigint, first_key bigint, bits int"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, *, key: str = "doc_id", text: str = "text", end_id: int | None = None) -> DataFrame:
    """Encode every whole text and write the ids under ``folder`` in ascending
    order of ``key`` (an integer), ``end_id`` after each document.

    Returns the table of files, one row a file: ``file``, ``documents``,
    ``ids``, ``start`` (ids in all files before it), ``first_key``, ``bits``.
    A null or empty text has no ids but the end id; rows with the same key stay
    apart, ordered by text; a null key is written as the lowest integer.  An
    empty table gives no files.

    A task that runs again writes a file of another name, and only files named
    in the returned table count, so lost executors leave no gap or repeat.
    """
    bound_batches(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rpartition("/")[2]
    ordered = (
        docs.select(F.coalesce(docs[key].cast("bigint"), F.lit(-(1 << 63))).alias("key"), docs[text].cast("string").alias("text"))
        .repartitionByRange("key").sortWithinPartitions("key", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders[name] = LibraryEncoder(SparkFiles.get(name))
        own, writer = _encoders[name], None
        bits = max(own.top, end_id or 0).bit_length()
        for batch in batches:
            for part in slices(batch):
                if writer is None:
                    first = part.column(0)[0].as_py()
                    system, path = shared_file(folder)
                    system.create_dir(path, recursive=True)
                    name_of_file = f"{uuid.uuid4().hex}.ids"
                    file, sink = f"{folder}/{name_of_file}", system.open_output_stream(f"{path}/{name_of_file}")
                    writer = TokenWriter(sink, bits)
                found = own.encode(part.column(1))
                ids, ends = np.asarray(found.values), np.asarray(found.offsets)[1:]
                sizes = np.diff(ends, prepend=0)
                if end_id is not None:
                    ids, sizes = np.insert(ids, ends, end_id), sizes + 1
                writer.add(np.asarray(part.column(0)), sizes, ids)
        if writer:
            writer.close()
            sink.close()
            documents = sum(map(len, writer.keys))
            yield pa.RecordBatch.from_pylist([{"file": file, "documents": documents, "ids": writer.total, "first_key": first, "bits": bits}], pa.schema(
                [("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64()), ("first_key", pa.int64()), ("bits", pa.int32())]))

    files = saved(ordered.mapInArrow(lean(write), FILES), "token_files")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """One row for each document in the files, read back from them: ``key``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``,
    the checksum of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = shared_file(row["file"])
                with system.open_input_file(path) as source:
                    held = TokenReader(source)
                    document = 0
                    while document < len(held.keys):  # about a million ids at a time
                        end = max(document + 1, int(np.searchsorted(held.starts, held.starts[document] + (1 << 20), "right")) - 1)
                        starts = held.starts[document : end + 1]
                        ids = held.ids(int(starts[0]), int(starts[-1])).astype("<u4", copy=False)
                        bounds = (starts - starts[0]).tolist()
                        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(held.keys[document:end]), pa.array(starts[:-1] + row["start"]), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                            [key, "start", "n_tokens", "ids_crc32"])
                        document = end

    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, f"`{key}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the documents' token files to the shared work folder and read them back."""
    folder = storage.new_run_dir(spark, "token_ids")
    return read_token_files(write_token_files(docs, folder, tokenizer_file, end_id=end_id))
